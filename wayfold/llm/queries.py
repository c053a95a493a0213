"""Queries that run each operator with its production settings on a full table from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from wayfold.llm import (
    exact_dedup,
    jaccard_join,
    language_id,
    mixing,
    substring_dedup,
    top_k,
    toxicity,
    url_filter,
)
from wayfold.llm.pieces import PieceTokenizer
from wayfold.llm.url_filter import ALLOW, BLOCK, Rule

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
TRAINING_MIX = mixing.MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for membership in `fold`. Uses the CRC32 of `doc_id` so any tool can reproduce the split."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents, holding out one third."""
    return toxicity.fit_toxicity(docs, labels.filter(~in_fold(1, 3)))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by the URL rules, falling back to a tree model trained on the rule-labelled pages."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    model = url_filter.fit_url_model(url_filter.apply_rules(pages, URL_RULES))
    return url_filter.classify_urls(pages, URL_RULES, model).drop("url")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize every document, checking parity with SentencePiece and round-trip decoding."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return PieceTokenizer().encode_verified(docs).drop("text")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the first document with the same text, ignoring whitespace differences."""
    return exact_dedup.deduplicate_corpus(read_table(spark, folder, "documents")).drop(
        "seen_before"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, holding out one quarter of the documents from training."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", in_fold(2, 4))
    filters = language_id.fit_languages(docs.filter("NOT held_out"))
    return language_id.identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def closest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th embedding, excluding self-matches."""
    vectors = top_k.quantize(read_table(spark, folder, "embeddings"))
    return top_k.top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity."""
    docs = read_table(spark, folder, "documents")
    scored = toxicity.score_toxicity(
        docs, train_toxicity_model(docs, read_table(spark, folder, "labels"))
    )
    return scored.select(
        "doc_id", in_fold(1, 3).alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that fall in a previously seen 20-word span, and hash the remaining text."""
    docs = read_table(spark, folder, "documents")
    deduplicated = substring_dedup.remove_spans(
        docs, substring_dedup.find_repeated_spans(docs, width=20)
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 75%."""
    return jaccard_join.find_similarity_components(
        read_table(spark, folder, "documents"), width=5, percent=75
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the number of words each document contributes to the training mix."""
    return mixing.plan_mix(read_table(spark, folder, "documents"), TRAINING_MIX)
