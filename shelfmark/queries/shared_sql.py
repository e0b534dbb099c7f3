"""Common table expressions, in DuckDB's dialect, shared by the reference queries."""

from shelfmark.schemas import BOOK_FIELDS

FIELDS = ", ".join(BOOK_FIELDS)

# Matches a sequence of characters that are not Unicode whitespace.
WORD_PATTERN = r"'[^\t-\r\x{85}\p{Z}]+'"


def to_lowercase(text: str) -> str:
    """Return SQL that lowercases ``text`` with full Unicode case mapping, which DuckDB lacks for dotted I and final sigma."""
    return rf"lower(regexp_replace(replace({text}, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def parse_integer(text: str, data_type: str) -> str:
    return rf"try_cast(regexp_extract({text}, '^ *([+-]?[0-9]+)(\.0+)? *$', 1) AS {data_type})"


def parse_date(text: str, day: str = "[0-9]{1,2}") -> str:
    matches_format = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{1,2}}-{day}') AND {text} NOT LIKE '0000%'"
    return f"if({matches_format}, try_cast(replace({text}, ' ', '') AS DATE), NULL)"


def parse_submitted_date(text: str) -> str:
    return parse_date(text, day="[ 0-9]?[0-9]")


TYPED_FIELDS = FIELDS.replace(
    "submission_date", f"{parse_date('submission_date')} AS submission_date"
)

FIELD_PREDICATES = {field: f"{field} IS NOT NULL" for field in BOOK_FIELDS} | {
    "book_id": f"{parse_integer('book_id', 'BIGINT')} > 0",
    "isbn": "isbn != ''",
    "title": f"regexp_matches(title, {WORD_PATTERN})",
    "language": "language IN ('Arabic', 'English')",
    "publication_year": f"{parse_integer('publication_year', 'INT')} <= 2026",
    "submission_date": f"{parse_submitted_date('submission_date')} IS NOT NULL",
}


def with_validation(source: str) -> str:
    """Return SQL that adds a list of ``failed`` fields and an ``ok`` flag to each row of ``source``."""
    field_checks = ", ".join(
        f"if({predicate}, NULL, '{field}')"
        for field, predicate in FIELD_PREDICATES.items()
    )
    failed_fields = f"list_filter([{field_checks}], lambda f: f IS NOT NULL)"
    return f"SELECT *, {failed_fields} AS failed, len(failed) = 0 AS ok FROM {source}"


def accepted(validated_source: str) -> str:
    integer_casts = f"{parse_integer('book_id', 'BIGINT')} AS book_id, {parse_integer('publication_year', 'INT')} AS publication_year"
    return f"SELECT * REPLACE ({integer_casts}) FROM {validated_source} WHERE ok"


def select_latest(source: str, partition_keys: str, *order_by: str) -> str:
    descending = ", ".join(f"{column} DESC" for column in order_by)
    return f"SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY {partition_keys} ORDER BY {descending}) = 1"


def json_object(text: str) -> str:
    return (
        f"if(json_valid({text}) AND regexp_matches({text}, '^\\s*[{{]'), {text}, NULL)"
    )


ACCEPTED = (
    f"judged AS ({with_validation('submissions')}), accepted AS ({accepted('judged')})"
)

DECODED = f"""
decoded_messages AS (
    SELECT message_id, sent_at, body IS NOT NULL AS decoded,
           {", ".join(f"body ->> '$.{field}' AS {field}" for field in BOOK_FIELDS)}
    FROM (SELECT *, {json_object("payload")} AS body FROM book_messages)
),
judged_messages AS ({with_validation("(SELECT DISTINCT * FROM decoded_messages)")}),
accepted_messages AS ({accepted("judged_messages")})
"""

LANDED_LAYERS = f"""
bronze AS (FROM landed_books),
silver AS ({select_latest("landed_books", "isbn", "ingestion_time", "record_id")}),
gold AS (SELECT category, language, count(*) AS number_of_books FROM silver GROUP BY ALL)
"""

INITIAL_BOOKS = f"""
starting AS ({select_latest("landed_books WHERE book_id IS NOT NULL", "book_id", "ingestion_time", "record_id")})
"""

_GATE_CHECKS = (
    ("bronze", "book_id_not_null", "book_id IS NULL"),
    ("bronze", "isbn_not_null", "isbn IS NULL"),
    ("silver", "book_id_not_null", "book_id IS NULL"),
    ("silver", "language_valid", "language NOT IN ('Arabic', 'English')"),
    (
        "silver",
        "publication_year_reasonable",
        "publication_year NOT BETWEEN 1900 AND 2026",
    ),
    ("gold", "number_of_books_positive", "number_of_books < 1"),
)


def gate_checks(by: str = "") -> str:
    """Return a CTE of the six quality checks on ``bronze``, ``silver`` and ``gold``, optionally grouped by one column."""
    checks = (
        f"""SELECT '{layer}' AS layer, '{name}' AS check_name, count(*) AS element_count,
                   count(*) FILTER ({failure_condition}) AS unexpected_count, unexpected_count = 0 AS success, {by}
            FROM {layer} GROUP BY ({by})"""
        for layer, name, failure_condition in _GATE_CHECKS
    )
    return f"checks AS ({' UNION ALL '.join(checks)})"


def _cells(layer: str, record_expr: str, day: str, columns: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{layer}' AS layer, '{name}' AS column_name, {record_expr} AS record,
                   {day} AS landing_day, {name}::VARCHAR AS value FROM {layer}"""
        for name in columns
    )


_LANDED_KINDS = dict.fromkeys(BOOK_FIELDS, "in_set") | {"ingestion_time": "not_null"}
_LANDED_KINDS |= dict.fromkeys(
    ("record_id", "load_no", "book_id", "publication_year"), "between"
)
_KINDS = {
    "bronze": _LANDED_KINDS,
    "silver": _LANDED_KINDS,
    "gold": {"category": "in_set", "language": "in_set", "number_of_books": "between"},
}
_CHECKABLE = ", ".join(
    str((layer, *column)) for layer, kinds in _KINDS.items() for column in kinds.items()
)
_RECORD = "struct_pack(record_id, book_id, isbn)"

# Unpivot each layer and evaluate every value against the valid rules for its column. ``broken`` flags violations.
RULE_EVALUATIONS = f"""
{LANDED_LAYERS},
cells AS (
    {_cells("bronze", _RECORD, "ingestion_time::DATE", _KINDS["bronze"])} UNION ALL
    {_cells("silver", _RECORD, "NULL", _KINDS["silver"])} UNION ALL
    {_cells("gold", "NULL", "NULL", _KINDS["gold"])}
),
valid_rules AS (
    SELECT r.* FROM quality_rules r JOIN (VALUES {_CHECKABLE}) c(layer, column_name, fits) USING (layer, column_name)
    WHERE kind IN ('not_null', fits)
),
verdicts AS (
    SELECT rule_id, layer, record, landing_day, value, coalesce(CASE kind
        WHEN 'not_null' THEN value IS NULL
        WHEN 'in_set' THEN NOT list_contains(coalesce(allowed, []), value)
        ELSE try_cast(value AS BIGINT) < min_value OR try_cast(value AS BIGINT) > max_value END, false) AS broken
    FROM cells JOIN valid_rules USING (layer, column_name)
)
"""

RUNS = """
runs AS (
    SELECT run_id, min(job_name) AS job_name,
           min(event_time) FILTER (event_type = 'START') AS started_at,
           max(event_time) FILTER (event_type != 'START') AS ended_at,
           coalesce(last(event_type ORDER BY event_time, event_type) FILTER (event_type != 'START'), 'OPEN') AS status,
           epoch_us(ended_at) - epoch_us(started_at) AS duration_us, count(DISTINCT event_id) AS event_count
    FROM run_events WHERE event_type IN ('START', 'COMPLETE', 'FAIL') GROUP BY run_id
)
"""

# Generate one document per row of the ``gold`` table.
GOLD_DOCUMENTS = """
gold_documents AS (
    SELECT category, language, number_of_books,
           row_number() OVER (ORDER BY category NULLS FIRST, language NULLS FIRST) - 1 AS doc_id,
           coalesce(category, 'None') AS c, coalesce(language, 'None') AS l,
           format('The {} category contains {} books in {}.', c, number_of_books, l) AS short_text,
           format('In the {0} category, the Smart Library holds {1} books, most of them written in {2}. '
                  || 'This reflects the demand and popularity of {0} titles among readers who prefer {2} content. '
                  || 'Librarians use this data to decide which {0} titles to restock in {2} for the upcoming semester.',
                  c, number_of_books, l) AS long_text
    FROM gold
)
"""

CURRENT_TEXTS = f"current_texts AS ({select_latest('book_texts', 'book_id', 'written_at', 'doc_id')})"


def chunks(
    source: str, text: str = "doc_text", size: int = 15, overlap: int = 5
) -> str:
    step = size - overlap
    return f"""
    SELECT * EXCLUDE (words), format('doc_{{}}_chunk_{{}}', doc_id, chunk_index) AS chunk_id,
           array_to_string(words[chunk_index * {step} + 1 : chunk_index * {step} + {size}], ' ') AS chunk_text
    FROM (
        SELECT *, unnest(range(1 + greatest(0, ceil((len(words) - {size}) / {step}))::INT))::INT AS chunk_index
        FROM (SELECT * EXCLUDE ({text}), regexp_extract_all({text}, {WORD_PATTERN}) AS words FROM {source})
        WHERE len(words) > 0
    )"""


def postings(source: str, key: str, text: str) -> str:
    """Return the BM25 ``terms`` and ``postings`` CTEs for a corpus, using the expression ``key`` as the passage ID."""
    return f"""
tokens AS (SELECT {key} AS passage, unnest(regexp_extract_all({text}, {WORD_PATTERN})) AS term FROM {source}),
lengths AS (SELECT passage, count(*)::INT AS passage_length FROM tokens GROUP BY ALL),
corpus AS (SELECT count(*) AS corpus_size, avg(passage_length) AS mean_length FROM lengths),
terms AS (
    SELECT *, raw < 0 AS floored, if(floored, 0.25 * avg(raw) OVER (), raw) AS idf
    FROM (
        SELECT *, ln((corpus_size - df + 0.5) / (df + 0.5)) AS raw
        FROM (SELECT term, count(DISTINCT passage) AS df, count(*) AS occurrences FROM tokens GROUP BY ALL), corpus
    )
),
postings AS (
    SELECT term, passage, tf, passage_length,
           idf * tf * 2.5 / (tf + 1.5 * (0.25 + 0.75 * passage_length / mean_length)) AS weight
    FROM (SELECT term, passage, count(*)::INT AS tf FROM tokens GROUP BY ALL)
    JOIN lengths USING (passage) JOIN terms USING (term)
)"""


def keyword_scores(
    questions: str = "test_questions",
    key: str = "question_id",
    text: str = to_lowercase("question"),
) -> str:
    return f"""
scores AS (
    SELECT {key}, passage, sum(weight) AS score
    FROM (SELECT {key}, unnest(regexp_extract_all({text}, {WORD_PATTERN})) AS term FROM {questions})
    JOIN postings USING (term) GROUP BY ALL
)"""


# ``best`` holds the top-ranked chunk of the ``gold`` documents for each reader question, by keyword score.
BEST_GOLD_CHUNKS = f"""
{GOLD_DOCUMENTS}, chunks AS ({chunks("gold_documents", "long_text")}),
{postings("chunks", "chunk_id", to_lowercase("chunk_text"))}, {keyword_scores("reader_questions", "ask_id")},
best AS (
    SELECT *, '[Source: doc_' || doc_id || ' | Category=' || c || ', Language=' || l || ']' AS citation
    FROM scores JOIN chunks ON passage = chunk_id
    QUALIFY row_number() OVER (PARTITION BY ask_id ORDER BY round(score, 6) DESC, doc_id, chunk_index) = 1
)
"""
