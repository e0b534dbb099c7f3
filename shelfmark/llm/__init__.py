"""LLM training data preparation: text extraction, filtering, deduplication, scoring and packing.

Operators take and return DataFrames; `shelfmark.llm.queries` applies them to a directory of tables.
Documents have ``doc_id`` (bigint) and ``text`` columns. Unless documented otherwise, extra
columns pass through, and output columns overwrite input columns of the same name.
"""
