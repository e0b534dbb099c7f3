"""Tests for removing boilerplate lines repeated across a site's pages."""

from shelfmark.llm import queries, queries_sql
from shelfmark.llm.line_dedup import drop_site_boilerplate
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows


def test_drops_only_lines_exceeding_per_site_max_ratio(spark, either_join):
    unique_lines = [f"line {i}" for i in range(50_000)]
    cases = [
        (None, "a", "Menu\nno id", "no id", 2, 1),
        (1, "a", "Menu\n\nhalf\n  Menu\t\r\nend\n", "\nhalf\nend\n", 6, 2),
        (2, "a", "half\nMenu\n", "half\n", 3, 1),
        (2, "a", "half\nMenu\n", "half\n", 3, 1),
        (3, "a", "Menu", "", 1, 1),
        (4, "a", None, None, 0, 0),
        (5, "a", "", "", 1, 0),
        (
            6,
            "a",
            "\nMenu\n".join(["", "half", "menu", *unique_lines]),
            "\n".join(["", "half", "menu", *unique_lines]),
            100_005,
            50_002,
        ),
        (7, "b", "Menu\nMenu\nMenu", "Menu\nMenu\nMenu", 3, 0),
        *[(8, None, "Menu", "Menu", 1, 0)] * 3,
    ]
    rows = [(doc_id, text, None, site) for doc_id, site, text, *_ in cases]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "dropped")
    cleaned_df = drop_site_boilerplate(docs, "source", max_ratio=0.5, min_pages=2)
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == [(case[0], *case[3:]) for case in cases]
    assert_conflicting_columns_preserved(cleaned_df, "dropped")


def test_empty_input_returns_no_rows(spark):
    assert drop_site_boilerplate(make_documents_df(spark, []), "source").isEmpty()


def test_sample_corpus_matches_sql_without_python_udfs(spark, sample_dir):
    cleaned_df = queries.texts_without_boilerplate(spark, sample_dir)
    assert_same_rows(
        cleaned_df, run_sql(queries_sql.TEXTS_WITHOUT_BOILERPLATE, sample_dir)
    )
    assert "Python" not in get_executed_plan(
        cleaned_df
    ) and "Arrow" not in get_executed_plan(cleaned_df)
