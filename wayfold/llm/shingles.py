"""Represent documents as sets of word shingles, ordered by ascending document frequency for prefix filtering.

A shingle that occurs in only one document cannot contribute to an overlap, so it is only counted. The rest are encoded
as *tokens*, with the log document frequency in the high bits and the shingle hash in the low 56 bits, so rare shingles
sort first. Most documents have too few tokens to reach the similarity threshold and are pruned at this stage.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode

from wayfold.limits import Limit
from wayfold.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_run_ids,
    run_offsets,
)
from wayfold.llm.frames import materialize_and_clean_shuffle, with_computed_columns
from wayfold.llm.packing import BLOCK_SCHEMA, Buckets
from wayfold.llm.words import Words

_HASH_BITS = 56
_SHINGLE_SET_SCHEMA = (
    "doc_id BIGINT, size BIGINT, tokens ARRAY<BIGINT>, signature BINARY"
)
# Hot shingles are shipped in the task closure. Any shingle beyond this cap accounts for under a millionth of all records.
_MAX_HOT_SHINGLES = 1_000_000
_SAMPLED_DOC_FREQ_AT_LIMIT = 100


def build_shingle_sets(
    texts: DataFrame, width: int, percent: int, buckets: Buckets
) -> DataFrame:
    """Compute and materialise `doc_id, size, tokens, signature` for each document.

    `size` is the number of distinct shingles. The sorted `tokens` and the `signature` are populated only if at least
    `percent` percent of the shingles are tokens. Documents with the same signature meet that similarity threshold with
    each other and have identical similarity to any other document.
    """
    hot_lookup = _find_hot_shingles(texts, width)
    postings = buckets.pack_texts(
        texts, partial(_build_posting_records, width, *hot_lookup)
    )
    doc_blocks = buckets.apply(
        postings,
        lambda records: buckets.pack(_build_token_records(records)),
        BLOCK_SCHEMA,
    )
    return materialize_and_clean_shuffle(
        buckets.apply(doc_blocks, partial(_assemble_sets, percent), _SHINGLE_SET_SCHEMA)
    )


def _find_hot_shingles(texts: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles that occur in too many documents to fit in one bucket, along with their tokens.

    Frequencies are estimated from a sample. Sampling affects only partitioning and token order, and the result is
    the same for any order.
    """
    limit = Limit.LOOKUP_ROWS.of(texts)
    fraction = min(_SAMPLED_DOC_FREQ_AT_LIMIT / limit, 1.0)
    sampled = texts.select("text").sample(fraction, seed=0)
    shingle_sets = with_computed_columns(
        sampled,
        "shingles ARRAY<BIGINT>",
        lambda texts: [to_list_array(*_hash_shingles(texts, width))],
    )
    doc_freqs = (
        shingle_sets.select(explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    hot_shingles = (
        doc_freqs.filter(col("count") > limit * fraction)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_SHINGLES)
    )
    shingles, counts = (column.to_numpy() for column in hot_shingles.toArrow().columns)
    return shingles, _encode_tokens(shingles, counts / fraction)


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct shingles and the count per text."""
    words = Words.of(pc.ascii_lower(texts))
    window_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = (
        words.window_hashes(width, window_counts) >> np.uint64(64 - _HASH_BITS)
    ).view(np.int64)
    for start, end in pairwise(lengths_to_offsets(window_counts).tolist()):
        hashes[start:end].sort()
    doc_indices = lengths_to_run_ids(window_counts)
    distinct = run_offsets(doc_indices, hashes)[:-1]
    return hashes[distinct], np.bincount(doc_indices[distinct], minlength=len(texts))


def _encode_tokens(shingles: np.ndarray, doc_freqs: np.ndarray) -> np.ndarray:
    return (3 * np.log2(doc_freqs)).clip(max=127).astype(
        np.int64
    ) << _HASH_BITS | shingles


def _build_posting_records(
    width: int,
    hot_shingles: np.ndarray,
    hot_tokens: np.ndarray,
    ids: np.ndarray,
    texts: pa.Array,
) -> np.ndarray:
    """Build (key, doc_id, payload) records.

    Shingles whose document frequency is not yet known are keyed by shingle, with payload 0. Known values are keyed by
    document and passed through: either a hot shingle's token or the set size encoded as a negative number.
    """
    shingles, sizes = _hash_shingles(texts, width)
    postings = np.stack([shingles, np.repeat(ids, sizes), np.zeros_like(shingles)])
    lookup_indices = (
        pc.index_in(shingles, pa.array(hot_shingles)).fill_null(-1).to_numpy()
    )
    hot = np.flatnonzero(lookup_indices >= 0)
    postings[0, hot], postings[2, hot] = (
        postings[1, hot],
        hot_tokens[lookup_indices[hot]],
    )
    return np.hstack([postings, [ids, ids, ~sizes]])


def _build_token_records(records: np.ndarray) -> np.ndarray:
    """Build (doc_id, payload) records, encoding shingles that occur in multiple documents as tokens."""
    shingles, ids, payloads = records
    uncounted = np.flatnonzero(payloads == 0)
    uncounted = uncounted[np.argsort(shingles[uncounted])]
    doc_freqs = np.diff(run_offsets(shingles[uncounted]))
    doc_freqs = np.repeat(doc_freqs, doc_freqs)
    shared = uncounted[doc_freqs > 1]
    payloads[shared] = _encode_tokens(shingles[shared], doc_freqs[doc_freqs > 1])
    return np.stack([ids[payloads != 0], payloads[payloads != 0]])


def _assemble_sets(percent: int, records: np.ndarray) -> pa.Table:
    ids, payloads = records[:, np.lexsort(records[::-1])]
    distinct = run_offsets(ids, payloads)[:-1]
    ids, payloads = ids[distinct], payloads[distinct]
    offsets = run_offsets(ids)
    starts, ends = offsets[:-1], offsets[1:]
    token_counts = np.add.reduceat(payloads > 0, starts, dtype=np.int64)
    sizes = np.maximum(~payloads[starts], token_counts)
    token_counts[100 * token_counts < percent * sizes] = 0

    signatures = [None] * len(starts)
    for row in np.flatnonzero(token_counts):
        meets_threshold = 100 * token_counts[row] >= percent * (
            2 * sizes[row] - token_counts[row]
        )
        header = [
            sizes[row],
            meets_threshold,
            0 if meets_threshold else ids[starts[row]],
        ]
        signatures[row] = xxhash.xxh3_128_digest(
            np.append(header, payloads[ends[row] - token_counts[row] : ends[row]])
        )
    tokens = to_list_array(
        payloads[concat_ranges(ends - token_counts, token_counts)], token_counts
    )
    columns = [ids[starts], sizes, tokens, pa.array(signatures, pa.binary())]
    return pa.table(columns, ["doc_id", "size", "tokens", "signature"])
