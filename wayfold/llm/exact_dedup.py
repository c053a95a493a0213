"""Exact deduplication against an index of previously seen texts.

Texts are compared after collapsing each run of whitespace to one space; null is treated as empty. The index is a
table of shards, each a minimal perfect hash function with one slot per distinct digest. A slot stores the full digest
and its canonical document id (`winner`). Unknown digests hash to arbitrary slots, so a lookup compares all 32 bytes.
Digests missing from the index form new groups, whose smallest id becomes canonical.

Texts are read once and never shuffled, and duplicates are aggregated map-side before the lookup.
Rows with a null id are dropped, rows with the same id and text count as one document, and other columns are ignored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    pmod,
    regexp_replace,
    sha2,
    unhex,
    xxhash64,
)

from wayfold.llm.frames import select_texts_with_id, materialize_and_clean_shuffle
from wayfold.llm.perfect_hash import PerfectHash
from wayfold.operators.skew import KeySalter

DIGESTS_PER_SHARD = 250_000

_DIGEST_BYTES = 32
_SHARD_SCHEMA = "shard BIGINT, level_sizes ARRAY<BIGINT>, bits BINARY, digests BINARY, winners ARRAY<BIGINT>"
# Matches any run of whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def text_digests(docs: DataFrame) -> DataFrame:
    """Return materialized `doc_id, digest` rows, where `digest` is the SHA-256 of the normalised UTF-8 text."""
    normalised = regexp_replace(
        coalesce("text", lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
    )
    return materialize_and_clean_shuffle(
        select_texts_with_id(docs)
        .select("doc_id", unhex(sha2(normalised, 256)).alias("digest"))
        .distinct()
    )


@dataclass(frozen=True)
class DigestIndex:
    """An index from digest to canonical document id, split into `shard_count` shards. Empty shards have no row."""

    shards: DataFrame
    shard_count: int

    @classmethod
    def build(
        cls, history: DataFrame, shard_digests: int = DIGESTS_PER_SHARD
    ) -> DigestIndex:
        """Build an index from materialized `doc_id, digest` rows, keeping the smallest id for each digest."""
        shard_count = max(
            math.ceil(history.count() / shard_digests),
            history.sparkSession.sparkContext.defaultParallelism,
        )
        canonical_ids = history.groupBy("digest").agg(F.min("doc_id").alias("winner"))
        by_shard = canonical_ids.withColumn(
            "shard", pmod(xxhash64("digest"), shard_count)
        ).groupBy("shard")
        return cls(
            materialize_and_clean_shuffle(
                by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA)
            ),
            shard_count,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DigestIndex:
        """Load an index written by `save`."""
        index_df = spark.read.parquet(path)
        return cls(
            index_df.drop("shard_count"),
            index_df.agg(F.max("shard_count")).first()[0] or 1,
        )

    def save(self, path: str) -> None:
        """Write the index to a new Parquet folder."""
        self.shards.withColumn("shard_count", lit(self.shard_count)).write.parquet(path)

    def entries(self) -> DataFrame:
        """Return one `doc_id, digest` row per slot."""
        slots = self.shards.selectExpr(
            "digests", "posexplode(winners) AS (slot, doc_id)"
        )
        return slots.selectExpr(
            "doc_id",
            f"substring(digests, slot * {_DIGEST_BYTES} + 1, {_DIGEST_BYTES}) AS digest",
        )

    def extended(self, dedup_results: DataFrame) -> DigestIndex:
        """Return a new index that adds the unseen texts from a `deduplicate` result, preserving existing canonical ids."""
        new_entries = dedup_results.filter("kept AND NOT seen_before").selectExpr(
            "doc_id", "unhex(text_sha256) AS digest"
        )
        return DigestIndex.build(
            materialize_and_clean_shuffle(self.entries().union(new_entries))
        )

    def look_up(
        self, df: DataFrame, task_digests: int = DIGESTS_PER_SHARD
    ) -> DataFrame:
        """Add `winner`, the canonical id for each row's `digest`, or null if the digest is not indexed.

        `df` must be materialized and have distinct digests. If it has far more rows than the index was built for,
        each shard is salted across several tasks.
        """
        num_salts = max(math.ceil(df.count() / (self.shard_count * task_digests)), 1)
        group_keys = {
            "shard": f"pmod(xxhash64(digest), {self.shard_count})",
            "lane": f"pmod(hash(digest), {num_salts})",
        }
        probes = df.withColumns(
            {name: F.expr(expr) for name, expr in group_keys.items()}
        )
        shards = self.shards.withColumn(
            "lane", F.expr(f"explode(sequence(0, {num_salts - 1}))")
        )
        cogrouped = probes.groupBy(*group_keys).cogroup(shards.groupBy(*group_keys))
        return cogrouped.applyInArrow(
            _probe_shard, f"{probes.schema.toDDL()}, winner BIGINT"
        ).drop(*group_keys)


def deduplicate(digests: DataFrame, index: DigestIndex) -> DataFrame:
    """Return `doc_id, keep_id, group_size, kept, text_sha256, seen_before` for each row of `text_digests`.

    `keep_id` is the canonical id from the index if the text was `seen_before`, and otherwise the smallest input id
    with that text. `group_size` counts the input documents with that text. Empty input produces an empty result.
    """
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("group_size")
    )
    resolved = materialize_and_clean_shuffle(
        index.look_up(materialize_and_clean_shuffle(groups))
    )
    return (
        KeySalter(digests, ["digest"])
        .look_up(digests, resolved)
        .selectExpr(
            "doc_id",
            "coalesce(winner, first_id) AS keep_id",
            "group_size",
            "doc_id = coalesce(winner, first_id) AS kept",
            "lower(hex(digest)) AS text_sha256",
            "winner IS NOT NULL AS seen_before",
        )
    )


def deduplicate_corpus(docs: DataFrame) -> DataFrame:
    """Run `deduplicate` on a corpus with no existing index, keeping the smallest id for each text.

    The index is built from the lower half of the id range, and all documents are then looked up in it.
    """
    digests = text_digests(docs)
    min_id, max_id = digests.selectExpr(
        "coalesce(min(doc_id), 0)", "coalesce(max(doc_id), 0)"
    ).first()
    return deduplicate(
        digests,
        DigestIndex.build(digests.filter(col("doc_id") <= (min_id + max_id) // 2)),
    )


def _build_shard(winners: pa.Table) -> pa.Table:
    digests = _as_matrix(winners["digest"].to_pylist())
    perfect_hash = PerfectHash.build(digests)
    slot_order = np.argsort(perfect_hash.slots(digests))
    return pa.table(
        {
            "shard": winners["shard"][:1],
            "level_sizes": [perfect_hash.level_sizes],
            "bits": [perfect_hash.bits],
            "digests": [digests[slot_order].tobytes()],
            "winners": [winners["winner"].to_numpy()[slot_order]],
        }
    )


def _probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
    if not len(shard):
        return probes.append_column("winner", pa.nulls(len(probes), pa.int64()))
    digests = _as_matrix(probes["digest"].to_pylist())
    slots = PerfectHash(
        shard["level_sizes"][0].as_py(), shard["bits"][0].as_py()
    ).slots(digests)
    is_missing = (_as_matrix(shard["digests"].to_pylist())[slots] != digests).any(
        axis=1
    )
    return probes.append_column(
        "winner",
        pa.array(shard["winners"][0].values.to_numpy()[slots], mask=is_missing),
    )


def _as_matrix(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, _DIGEST_BYTES // 8)
