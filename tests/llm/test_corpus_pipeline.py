"""End-to-end pipeline tests on a synthetic corpus with toxic documents, duplicates and edge cases."""

import random

import pytest

import corpus_pipeline
from tests.llm.support import create_df, with_conflicting_columns
from tests.support.results import to_sorted_tuples
from wayfold.llm.pieces import PieceTokenizer

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
CLEAN, TOXIC = range(120), range(120, 150)
COPY, NEAR_COPY, NULL_TEXT, EMPTY_TEXT, LONG_TEXT = range(150, 155)


def make_corpus():
    rng = random.Random(0)

    def make_text(num_words):
        return " ".join(
            "".join(rng.choices(["ma", "lo", "ren", "ti", "sa"], k=3))
            for _ in range(num_words)
        )

    texts = [make_text(80) for _ in CLEAN] + [
        f"{make_text(40)} numbskull {make_text(40)}" for _ in TOXIC
    ]
    texts += [
        texts[0].replace(" ", "\n"),
        texts[1] + " more",
        None,
        "",
        make_text(30_000),
    ]
    return [
        (doc_id, text, None, ["a", "b", None][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]


def write_input_tables(spark, input_dir, rows):
    docs = with_conflicting_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA),
        "score",
        "predicted",
        "document",
        "kept",
        "copies",
        "size",
    )
    docs.write.parquet(f"{input_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id, *_ in rows]
    create_df(spark, labels, "doc_id BIGINT, toxic INT").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return docs.columns


@pytest.fixture
def inputs(monkeypatch):
    """Capture each stage's input as an Arrow table, keyed by stage name."""
    stage_inputs = {}

    def wrap_stage(name, stage):
        def capture_input(spark, docs, sf_dir):
            stage_inputs[name] = docs.toArrow()
            return stage(spark, docs, sf_dir)

        return name, capture_input

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [wrap_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    return stage_inputs


def test_each_stage_drops_only_expected_rows(spark, output, inputs):
    rows = make_corpus()
    columns = write_input_tables(
        spark, output, [*rows, rows[5], (None, "malo renti", None, None)]
    )
    encoded = corpus_pipeline.run(spark, output)

    def get_input_ids(stage):
        return [doc_id for (doc_id,) in to_sorted_tuples(inputs[stage], "doc_id")]

    assert all(table.column_names == columns for table in inputs.values())
    assert get_input_ids("exact_dedup") == [
        None,
        *sorted([5, *CLEAN]),
        COPY,
        NEAR_COPY,
        NULL_TEXT,
        EMPTY_TEXT,
        LONG_TEXT,
    ]
    assert get_input_ids("jaccard_join") == [*CLEAN, NEAR_COPY, NULL_TEXT, LONG_TEXT]
    assert get_input_ids("source_mix") == [*CLEAN, NULL_TEXT, LONG_TEXT]
    mixed_ids = get_input_ids("sentencepiece")
    assert (
        all(mixed_ids.count(doc_id) == 2 for doc_id in CLEAN if doc_id % 3 != 1)
        and mixed_ids.count(LONG_TEXT) == 1
    )
    decoded = PieceTokenizer().decode(encoded.filter("parity AND round_trip"))
    assert to_sorted_tuples(decoded, "doc_id", "text", "score") == [
        (doc_id, rows[doc_id][1], "extra") for doc_id in mixed_ids
    ]


def test_pipeline_handles_empty_corpus(spark, output):
    write_input_tables(spark, output, [])
    assert corpus_pipeline.run(spark, output).isEmpty()
