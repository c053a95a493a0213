"""Exact substring deduplication using De Bruijn graph compaction.

Each sliding window of `width` words is an edge, and each document is a walk. An edge is keyed by its source: the
document and position of an earlier occurrence. Consecutive edges traversed by exactly the same walks form a
nonbranching path, whose boundaries are found by self-joining the repeated edges. Each traversal of a path is a
candidate duplicate span, which is verified against the words at the path's source.

Windows are matched by fingerprint. If verification detects a hash collision, the affected windows are regrouped by
their actual words, so the result is exact.

Positions are 1-based word indices. "Earlier" means a smaller `doc_id`, or a smaller position in the same document.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    lead,
    sha2,
    shiftright,
    struct,
    unhex,
    xxhash64,
)

from wayfold.llm.arrays import concat_ranges, run_offsets
from wayfold.llm.frames import (
    select_texts_with_id,
    materialize_and_clean_shuffle,
    unique_column_name,
    with_computed_columns,
    split_text_column,
)
from wayfold.llm.packing import Buckets
from wayfold.llm.words import Words, filter_words, split_words
from wayfold.operators.narrowing import prefilter_by_keys, split_by_keys
from wayfold.sources.workspace import drop_materialized

_EDGE_KEYS = ["source_id", "source_start"]
_TRAVERSAL_SCHEMA = "doc_id BIGINT, start INT, source_id BIGINT, source_start INT"


def find_repeated_spans(
    docs: DataFrame,
    width: int = 20,
    fingerprint_bits: int = 64,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Find spans of at least `width` words that also occur earlier in the corpus.

    Returns `doc_id, start, length, source_id, source_start`. Spans may overlap, and together cover exactly the windows
    that have an earlier occurrence. Null texts and texts shorter than a window produce no spans. Rows with a null id
    are skipped, rows with the same id and text count as one document, and other columns are ignored. Lowering
    `fingerprint_bits` reduces shuffle size but increases verification work.
    """
    if width < 1 or not 1 <= fingerprint_bits <= 64:
        raise ValueError("width must be at least 1, and fingerprint_bits from 1 to 64")
    texts = select_texts_with_id(docs)
    buckets = buckets or Buckets.for_words_of(texts)
    blocks = buckets.pack_texts(
        texts, partial(_build_window_records, width, fingerprint_bits)
    )
    traversals = materialize_and_clean_shuffle(
        buckets.apply(
            blocks, _build_traversals, _TRAVERSAL_SCHEMA, combine=_with_sources
        )
    )
    paths = materialize_and_clean_shuffle(
        find_nonbranching_paths(traversals).selectExpr(
            *_EDGE_KEYS, f"edges + {width - 1} AS length"
        )
    )
    candidate_starts = prefilter_by_keys(traversals, paths.select(*_EDGE_KEYS))
    spans = materialize_and_clean_shuffle(
        candidate_starts.join(paths, _EDGE_KEYS).select(
            "doc_id", "start", "length", *_EDGE_KEYS
        )
    )
    drop_materialized(traversals)

    occurrences = spans.union(paths.select(*_EDGE_KEYS, "length", *_EDGE_KEYS))
    digests = _with_words(occurrences, texts).withColumn(
        "digest", unhex(sha2(array_join("words", " "), 256))
    )
    digest_checks = digests.groupBy(*_EDGE_KEYS).agg(
        (F.min("digest") == F.max("digest")).alias("verified")
    )
    collision_keys = materialize_and_clean_shuffle(
        digest_checks.filter("NOT verified").select(*_EDGE_KEYS)
    )
    if collision_keys.isEmpty():
        return spans
    collision_spans = _with_words(
        materialize_and_clean_shuffle(
            occurrences.join(collision_keys, _EDGE_KEYS, "left_semi")
        ),
        texts,
    )
    return (
        spans.join(collision_keys, _EDGE_KEYS, "left_anti")
        .select(*spans.columns)
        .union(_find_exact_repeats(collision_spans, width))
    )


def find_nonbranching_paths(traversals: DataFrame) -> DataFrame:
    """Return `source_id, source_start, edges` for the maximal paths that no walk enters or exits partway.

    The edge at position `i` connects node `i` to node `i + 1`. A node is internal to a path if its incoming and
    outgoing walks match. All other nodes are junctions, which delimit the paths within a source document.
    """
    walk_hash = xxhash64("doc_id", col("start") - col("source_start"))
    walk_set_hash = xxhash64(
        F.sum(shiftright(walk_hash, 32)), F.sum(walk_hash.bitwiseAND(2**32 - 1))
    )
    edges = traversals.groupBy(*_EDGE_KEYS).agg(walk_set_hash.alias("walks"))
    outgoing = edges.selectExpr("source_id", "source_start AS node", "walks AS leaving")
    incoming = edges.selectExpr(
        "source_id", "source_start + 1 AS node", "walks AS arriving"
    )
    junctions = outgoing.join(incoming, ["source_id", "node"], "full").filter(
        "NOT leaving <=> arriving"
    )
    path_bounds = junctions.withColumn(
        "end", lead("node").over(Window.partitionBy("source_id").orderBy("node"))
    )
    return path_bounds.filter("leaving IS NOT NULL").selectExpr(
        "source_id", "node AS source_start", "end - node AS edges"
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the given spans from each row's `text`, and add `n_words` and `n_removed`.

    The remaining words are joined with single spaces. Null text becomes an empty string, and no words are removed
    from rows with a null id. Other columns are preserved unless they share a name with an output column. Empty input
    produces empty output.

    Only texts that may contain a span are shuffled. Both inputs are read twice, so they should be materialized or
    cheap to recompute.
    """
    spans_column = unique_column_name(docs, "cuts")
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "length")).alias(spans_column)
    )
    key = col("doc_id").try_cast("bigint").alias("doc_id")
    splits = split_by_keys(
        docs.select(key, struct("*").alias("document")), spans.select(key)
    )
    candidate_docs, unaffected_docs = (split.select("document.*") for split in splits)
    docs_with_spans = candidate_docs.join(spans_by_doc, "doc_id", "left").unionByName(
        unaffected_docs, allowMissingColumns=True
    )
    return with_computed_columns(
        docs_with_spans,
        "text STRING, n_words BIGINT, n_removed BIGINT",
        _cut,
        ["text", spans_column],
    ).drop(spans_column)


def _with_words(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the `words` of each span. Paths are edge-disjoint, so at most two spans start at any word."""
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "length", *_EDGE_KEYS)).alias("wanted")
    )
    matched_texts = prefilter_by_keys(texts, spans.select("doc_id")).join(
        spans_by_doc, "doc_id"
    )
    exploded_spans = matched_texts.withColumn("words", split_text_column()).selectExpr(
        "doc_id", "words", "inline(wanted)"
    )
    return exploded_spans.withColumn("words", F.slice("words", "start", "length"))


def _find_exact_repeats(spans: DataFrame, width: int) -> DataFrame:
    """Find duplicate windows within `spans` by comparing their words, and return one span per duplicate.

    A window assigned the wrong source either has no true source, or has the same words as an earlier window that is
    also part of a false match. It is therefore sufficient to search the spans of the paths that failed verification.
    """
    window_offsets = spans.selectExpr(
        "*", f"explode(sequence(0, length - {width})) AS shift"
    )
    window_exprs = (
        f"slice(words, shift + 1, {width}) AS words",
        "struct(doc_id, start + shift AS start) AS place",
    )
    windows = materialize_and_clean_shuffle(
        window_offsets.selectExpr(*window_exprs).distinct()
    )
    first_occurrences = materialize_and_clean_shuffle(
        windows.groupBy("words").agg(F.min("place").alias("first"))
    )
    duplicates = windows.join(first_occurrences, "words").filter("place > first")
    return duplicates.selectExpr("place.*", str(width), "first.*").toDF(
        "doc_id", "start", "length", *_EDGE_KEYS
    )


def _build_window_records(
    width: int, fingerprint_bits: int, ids: np.ndarray, texts: pa.Array
) -> np.ndarray:
    """Build one `key, doc_id, start, source_id, source_start` record per window, with zeros for a missing source."""
    words = Words.of(texts)
    window_counts = np.maximum(words.counts - width + 1, 0)
    records = np.zeros((5, window_counts.sum()), np.int64)
    records[0] = (
        words.window_hashes(width, window_counts) >> np.uint64(64 - fingerprint_bits)
    ).view(np.int64)
    records[1], records[2] = np.repeat(ids, window_counts), concat_ranges(
        1, window_counts
    )
    return _with_sources(records)


def _with_sources(records: np.ndarray) -> np.ndarray:
    """Assign a source to each unmatched window in `records`, except the first with each fingerprint.

    Matched windows are rekeyed by document id. Each task therefore shuffles only one window per fingerprint to that
    fingerprint's bucket, which avoids skew from common passages.
    """
    keys, ids, starts, source_ids, source_starts = records
    unmatched = np.flatnonzero(source_starts == 0)
    unmatched = unmatched[np.argsort(keys[unmatched])]
    group_sizes = np.diff(run_offsets(keys[unmatched]))
    matches = unmatched[np.repeat(group_sizes > 1, group_sizes)]
    matches = matches[np.lexsort((starts[matches], ids[matches], keys[matches]))]
    matches = matches[run_offsets(keys[matches], ids[matches], starts[matches])[:-1]]

    offsets = run_offsets(keys[matches])
    first = np.repeat(matches[offsets[:-1]], np.diff(offsets))
    previous = np.roll(matches, 1)
    # Within a document, link to the previous occurrence so that periodic text unrolls into a single path.
    duplicates = matches[matches != first]
    sources = np.where(ids[previous] == ids[matches], previous, first)[matches != first]
    keys[duplicates], source_ids[duplicates], source_starts[duplicates] = (
        ids[duplicates],
        ids[sources],
        starts[sources],
    )
    return records


def _build_traversals(records: np.ndarray) -> pa.Table:
    records = _with_sources(records)
    _, ids, starts, source_ids, source_starts = records[:, records[4] > 0]
    columns = [ids, starts.astype(np.int32), source_ids, source_starts.astype(np.int32)]
    return pa.table(columns, ["doc_id", "start", *_EDGE_KEYS]).sort_by(
        [(name, "ascending") for name in _EDGE_KEYS]
    )


def _cut(
    texts: pa.Array, cuts: pa.ListArray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    words, spans = split_words(texts), cuts.flatten()
    offsets = words.offsets.to_numpy()
    text_indices = pc.list_parent_indices(cuts).to_numpy()
    starts = np.minimum(
        offsets[text_indices] + spans.field("start").to_numpy() - 1,
        offsets[text_indices + 1],
    )
    ends = np.minimum(
        starts + spans.field("length").to_numpy(), offsets[text_indices + 1]
    )
    start_counts, end_counts = (
        np.bincount(positions, minlength=offsets[-1] + 1)
        for positions in (starts, ends)
    )
    remaining_words = filter_words(
        words, np.cumsum(start_counts - end_counts)[:-1] == 0
    )
    return (
        pc.binary_join(remaining_words, " "),
        np.diff(offsets),
        np.diff(offsets) - np.diff(remaining_words.offsets.to_numpy()),
    )
