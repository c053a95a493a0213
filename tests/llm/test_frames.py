"""Tests for filtering documents by id."""

from tests.llm.support import create_df, with_conflicting_columns
from tests.support.results import to_sorted_tuples
from wayfold.llm.frames import filter_documents_by_id

ID_SCHEMA = "doc_id BIGINT"


def test_keeps_each_selected_document_once_with_sparse_or_full_bitmap(any_session):
    rows = [
        (doc_id, [None, "", f"text {doc_id}"][doc_id % 3]) for doc_id in range(2000)
    ]
    docs = create_df(
        any_session,
        [*rows, *rows[:8] * 100, (None, "no id")],
        "doc_id INT, text STRING",
    )
    docs = with_conflicting_columns(
        docs, "document", "word", "word_no", "place", "stays"
    ).selectExpr("*", "map(1, 2) AS tags")
    selected_ids = create_df(
        any_session, zip([*range(0, 2000, 2), 0, None, 5000]), ID_SCHEMA
    )
    result = filter_documents_by_id(docs, selected_ids)
    assert result.dtypes == docs.dtypes
    assert to_sorted_tuples(result, "doc_id", "text", "place") == [
        (*row, "extra") for row in rows[::2]
    ]


def test_duplicate_id_resolution_is_independent_of_row_order(spark):
    rows = [
        (doc_id, text, lang)
        for doc_id in range(5)
        for text in ("a", "b", None)
        for lang in ("en", "de", None)
    ]
    docs, reversed_docs = (
        create_df(spark, ordered_rows, f"{ID_SCHEMA}, text STRING, lang STRING", 1)
        for ordered_rows in (rows, rows[::-1])
    )
    result = to_sorted_tuples(filter_documents_by_id(docs, docs))
    assert len(result) == 5 and result == to_sorted_tuples(
        filter_documents_by_id(reversed_docs, reversed_docs)
    )
