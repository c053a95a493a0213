"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Every stage except the
last preserves its input columns. Null and empty texts pass the toxicity filter, are treated as duplicates of each
other and contribute nothing to the mix. Exact deduplication also drops duplicate rows and rows with a null id.
When different rows share an id, one is chosen deterministically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from wayfold.llm.exact_dedup import deduplicate_corpus
from wayfold.llm.frames import filter_documents_by_id, materialize_and_clean_shuffle
from wayfold.llm.jaccard_join import find_similarity_components
from wayfold.llm.mixing import apply_mix_plan, plan_mix
from wayfold.llm.pieces import PieceTokenizer
from wayfold.llm.queries import TRAINING_MIX, read_table, train_toxicity_model
from wayfold.llm.toxicity import score_toxicity
from wayfold.sources.workspace import drop_materialized


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table in `sf_dir`."""
    model = train_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    scored = score_toxicity(docs.select("text", struct("*").alias("document")), model)
    return scored.filter("predicted = 0").select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the smallest id."""
    return filter_documents_by_id(docs, deduplicate_corpus(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each connected component of near-duplicates."""
    return filter_documents_by_id(
        docs,
        find_similarity_components(docs, width=5, percent=75).filter(
            "doc_id = component_id"
        ),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their id."""
    return apply_mix_plan(docs, plan_mix(docs, TRAINING_MIX))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and the validation flags `parity` and `round_trip`."""
    return PieceTokenizer().encode_verified(docs).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each as Parquet in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
        drop_materialized(previous_docs)
    return docs
