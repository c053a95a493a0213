"""Mix sources to target weights using Sainte-Lague apportionment.

Each source's documents are concatenated in a seeded random order, and that stream is split into blocks with equal
word counts. The budget's blocks are allocated to the sources, and each source's blocks to the shards of its stream. A
shard fills its quota with consecutive blocks from a seeded offset, wrapping around as often as needed. The random
order makes the sample random, yet at most two documents inside a shard are partially sampled.

Only ids and sizes are shuffled. The allocation collects one row per source, up to `MAX_SOURCES`.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    explode,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from wayfold.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from wayfold.llm.frames import (
    deduplicate_by_id,
    materialize_and_clean_shuffle,
    unique_column_name,
    split_text_column,
)

MAX_SOURCES = 500_000

# Shrink blocks until the average source has this many, so that rounding to whole blocks stays close to each target.
_BLOCKS_PER_SOURCE = 1024
_DOCUMENTS_PER_BUCKET = 200_000
_MIN_BUCKETS = 128
_QUOTA_SCHEMA = "source STRING, source_size BIGINT, target DOUBLE, block BIGINT, blocks BIGINT, shards BIGINT, quota BIGINT"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix.

    `weights` is either a mapping from source to weight, where missing sources get 0, or a sequence that is cycled
    over the sources in code point order, nulls last. The total word budget is `budget` times the corpus word count,
    but no source is sampled for more than `max_epochs` epochs.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 2
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.budget < 0:
            raise ValueError(
                "a recipe needs weights and a budget that are not negative"
            )
        if min(self.max_epochs, self.block_words, self.shard_blocks) < 1:
            raise ValueError(
                "max_epochs, block_words and shard_blocks must be at least 1"
            )

    def weights_of(self, sources: Sequence[str | None]) -> list[Fraction]:
        """Return the weight of each source. `sources` must already be sorted."""
        if isinstance(self.weights, Mapping):
            return [Fraction(self.weights.get(source, 0)) for source in sources]
        return list(islice(cycle(map(Fraction, self.weights)), len(sources)))


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return `doc_id, size, source_size, target, taken, source` for each document, with all sizes in words.

    `target` is the source's target size, and `taken` is the number of words sampled from the document, including
    repeats. The result depends on the seed, not on row order or partitioning. Null is treated as a regular source,
    and empty or null texts are never sampled. Rows with a null id are dropped, rows with the same id, source and size
    count as one document, and other columns are ignored. Empty input produces an empty result.
    """
    word_counts = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", "source", F.size(split_text_column()).cast("long")
    )
    doc_sizes = materialize_and_clean_shuffle(
        word_counts.toDF("doc_id", "source", "size").distinct()
    )
    quotas = _compute_source_quotas(doc_sizes, config).withColumnRenamed(
        "source", "party"
    )
    doc_offsets = _with_start_offsets(doc_sizes, config.seed).join(
        broadcast(quotas), F.expr("source <=> party")
    )
    plan = _with_taken_before(doc_offsets, "start", config.seed).withColumnRenamed(
        "taken_before", "skipped"
    )
    plan = _with_taken_before(plan, "start + size", config.seed)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken_before - skipped AS taken",
        "source",
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document as many times as the plan samples it, preserving all columns.

    Texts are never truncated: the few partially sampled ones are rounded to the nearest number of copies. Input rows
    are deduplicated by id. The output is partitioned by id, so each partition holds the mix rather than one source.
    """
    copies_col = unique_column_name(docs, "copies")
    copy_counts = (
        plan.filter("size > 0")
        .groupBy("doc_id")
        .agg(F.expr("int(max(round(taken / size)))").alias(copies_col))
    )
    sampled_docs = deduplicate_by_id(
        docs.join(copy_counts.filter(col(copies_col) > 0), "doc_id")
    )
    return sampled_docs.withColumn(
        copies_col, explode(array_repeat(lit(0), col(copies_col)))
    ).drop(copies_col)


def _compute_source_quotas(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's `block` size in words, number of `blocks` and `shards`, and `quota` of blocks to sample."""
    totals = (
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"a mix can weigh at most {MAX_SOURCES} sources; merge the small ones first"
        )
    totals.sort(key=lambda row: (row.source is None, row.source))
    sources = [source for source, _ in totals]
    source_sizes = [size for _, size in totals]

    weights = config.weights_of(sources)
    caps = [config.max_epochs * size for size in source_sizes]
    targets = allocate_capped_shares(
        Fraction(config.budget) * sum(source_sizes), weights, caps
    )
    block_size = min(
        max(sum(source_sizes) // (_BLOCKS_PER_SOURCE * max(len(sources), 1)), 1),
        config.block_words,
    )
    block_counts = [
        max(math.ceil(Fraction(size, block_size)), 1) for size in source_sizes
    ]
    # Capped sources get their full block limit. The remaining budget is allocated among the others.
    block_limits = [config.max_epochs * count for count in block_counts]
    uncapped_targets = [
        target if target < cap else 0 for target, cap in zip(targets, caps)
    ]
    allocations = allocate_sainte_lague(
        round(sum(uncapped_targets) / block_size), uncapped_targets, block_limits
    )
    quota_columns = {
        "source": pa.array(sources, pa.string()),
        "source_size": source_sizes,
        "target": [float(target) for target in targets],
        "block": [block_size] * len(sources),
        "blocks": block_counts,
        "shards": [math.ceil(count / config.shard_blocks) for count in block_counts],
        "quota": [
            allocated if target < cap else limit
            for allocated, limit, target, cap in zip(
                allocations, block_limits, targets, caps
            )
        ],
    }
    return doc_sizes.sparkSession.createDataFrame(
        pa.table(quota_columns), _QUOTA_SCHEMA
    )


def _with_start_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add `start`, the word offset of each document in its source's stream.

    The cumulative sum is computed per bucket of the sort key, so a very large source is spread over many tasks.
    """
    num_buckets = max(doc_sizes.count() // _DOCUMENTS_PER_BUCKET, _MIN_BUCKETS)
    hashed_docs = doc_sizes.withColumn("draw", xxhash64(lit(seed), "doc_id"))
    hashed_docs = hashed_docs.withColumn(
        "lane", shiftright("draw", 64 - (num_buckets - 1).bit_length())
    )

    def sum_preceding_sizes(window):
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    bucket_sizes = hashed_docs.groupBy("source", "lane").agg(
        F.sum("size").alias("size")
    )
    bucket_offsets = bucket_sizes.select(
        struct("source", "lane").alias("place"),
        sum_preceding_sizes(Window.partitionBy("source").orderBy("lane")).alias(
            "lane_start"
        ),
    )
    bucketed_docs = hashed_docs.withColumn("place", struct("source", "lane")).join(
        bucket_offsets, "place"
    )
    start = col("lane_start") + sum_preceding_sizes(
        Window.partitionBy("place").orderBy("draw", "doc_id", "size")
    )
    return bucketed_docs.select(*doc_sizes.columns, start.alias("start"))


def _with_taken_before(df: DataFrame, position_expr: str, seed: int) -> DataFrame:
    """Add `taken_before`, the number of words sampled from the source's stream up to the given position.

    Shard sizes differ by at most one block, with the longer shards first. For such sizes, highest-quotient
    apportionment gives every shard all its blocks in each full epoch and assigns the `extra` blocks of a partial
    epoch round-robin.
    """
    column_exprs = {
        "position": position_expr,
        "short": "blocks DIV shards",
        "block_no": "least(position DIV block, blocks - 1)",
        "shard": "greatest(block_no DIV (short + 1), (block_no - blocks % shards) DIV short)",
        "length": "short + int(shard < blocks % shards)",
        "inside": "position - block * (shard * short + least(shard, blocks % shards))",
        "extra": "quota % blocks",
        "earlier_extra": "shard * (extra DIV shards) + least(shard, extra % shards)",
        "shard_extra": "extra DIV shards + int(shard < extra % shards)",
        "run_start": f"block * pmod(xxhash64({seed}, source, shard), length)",
        "run_end": "run_start + block * shard_extra",
        "in_run": "greatest(least(inside, run_end) - run_start, 0)",
        "wrapped": "greatest(least(inside, run_end - block * length), 0)",
        "taken_before": "position * (quota DIV blocks) + block * earlier_extra + in_run + wrapped",
    }
    computed = df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )
    return computed.select(*df.columns, "taken_before")
