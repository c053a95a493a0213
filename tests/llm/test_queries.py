"""Tests for the operators with production settings on the sample corpus, against reference SQL or held-out labels."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support.results import assert_same_rows, run_sql_definition, to_sorted_tuples
from wayfold.llm import queries


def known(data_dir, table, column):
    return dict(
        to_sorted_tuples(pq.read_table(f"{data_dir}/{table}.parquet"), "doc_id", column)
    )


@pytest.mark.parametrize(
    "name",
    ["exact_duplicates", "closest_embeddings", "repeated_passages", "near_duplicates"],
)
def test_query_matches_reference_sql(spark, sample_tables, name):
    assert_same_rows(
        getattr(queries, name)(spark, sample_tables),
        run_sql_definition(name, sample_tables),
    )


def test_language_accuracy_on_held_out_documents(spark, sample_tables):
    labels = known(sample_tables, "documents", "lang")
    rows = to_sorted_tuples(queries.document_languages(spark, sample_tables))
    assert [row[0] for row in rows] == list(labels)
    assert (
        np.mean(
            [
                labels[doc_id] == language
                for doc_id, held_out, language, _ in rows
                if held_out
            ]
        )
        >= 0.97
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, large_tables
):
    labels = known(large_tables, "labels", "toxic")
    rows = to_sorted_tuples(
        queries.toxicity_scores(spark, large_tables).filter("held_out"),
        "doc_id",
        "predicted",
    )
    recall, false_positive_rate = (
        np.mean(
            [predicted for doc_id, predicted in rows if labels.get(doc_id) == label]
        )
        for label in (1, 0)
    )
    assert recall >= 0.9 and false_positive_rate <= 0.005
