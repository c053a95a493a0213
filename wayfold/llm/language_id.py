"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters use the same size and hash functions and
are stored bit-sliced: a cell holds one bit per language. ANDing an n-gram's cells therefore gives a bitmask of all
languages that contain it. A text's hits are counted per language, each count is corrected for that filter's expected
false positive rate, and the highest-scoring language is predicted.

N-grams are extracted from the lowercased letters of each word, padded with a space at both ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from wayfold.llm.arrays import run_sums, splitmix64
from wayfold.llm.frames import (
    limit_arrow_batch_size,
    release_buffers,
    materialize_and_clean_shuffle,
    with_computed_columns,
)
from wayfold.llm.words import Letters, Words, chunk_slices
from wayfold.sources.workspace import drop_materialized

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

_MAX_ORDER = 4
_PROBES = 3
_PROBE_BITS = 64 // _PROBES


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, most frequent language first. `languages[i]` uses bit `i % 8` of `slices[i // 8]`."""

    languages: list[str]
    slices: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def sliced(cls, filters: dict[str, bytes], num_cells: int) -> LanguageFilters:
        """Combine bit-packed, per-language Bloom filters into the bit-sliced layout."""
        slices = np.zeros(((len(filters) + 7) // 8, num_cells), np.uint8)
        false_positive_rates = []
        for i, packed in enumerate(filters.values()):
            bits = np.unpackbits(np.frombuffer(packed, np.uint8))
            slices[i // 8] |= bits << i % 8
            false_positive_rates.append(bits.mean() ** _PROBES)
        return cls(list(filters), slices, np.array(false_positive_rates))


def fit_languages(
    labelled_docs: DataFrame,
    cell_bits: int = 20,
    min_rate: float = 5e-6,
    min_share: float = 0.2,
) -> LanguageFilters:
    """Fit filters for up to `MAX_LANGUAGES` languages on the `text` of all rows with a non-null `lang`.

    An n-gram is added to a language's filter if its relative frequency there is at least `min_rate`, and at least
    `min_share` of its highest relative frequency in any language. This keeps quotations and boilerplate out of the
    wrong filters, and limits each filter to `1 / min_rate` n-grams. Each filter has `2 ** cell_bits` cells.
    """
    if not 3 <= cell_bits <= _PROBE_BITS or min_rate <= 0:
        raise ValueError(
            f"cell_bits must be from 3 to {_PROBE_BITS}, and min_rate above 0"
        )
    examples = labelled_docs.filter("lang IS NOT NULL").select("lang", "text")
    limit_arrow_batch_size(examples)
    partial_counts = examples.mapInArrow(
        _count_ngrams, "lang STRING, gram BIGINT, uses BIGINT"
    )
    counts = materialize_and_clean_shuffle(
        partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    )
    totals = counts.groupBy("lang").agg(F.sum("uses").alias("total"))
    if totals.count() > MAX_LANGUAGES:
        raise ValueError(f"at most {MAX_LANGUAGES} languages can be learned")
    rates = counts.join(broadcast(totals), "lang").selectExpr(
        "*", "uses / total AS rate"
    )
    frequent_ngrams = rates.filter(f"rate >= {min_rate}").selectExpr(
        "*", "max(rate) OVER (PARTITION BY gram) AS highest_rate"
    )
    selected_ngrams = frequent_ngrams.filter(
        f"rate >= {min_share} * highest_rate"
    ).select("lang", "total", "gram")
    filters = selected_ngrams.groupBy("lang").applyInArrow(
        lambda ngrams: _build_bloom_filter(1 << cell_bits, ngrams),
        "lang STRING, total BIGINT, bits BINARY",
    )
    sorted_filters = sorted(filters.collect(), key=lambda row: (-row.total, row.lang))
    drop_materialized(counts)
    return LanguageFilters.sliced(
        {row.lang: row.bits for row in sorted_filters}, 1 << cell_bits
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred`, predicted from the full `text`, and `score`, the corrected fraction of n-grams that match it.

    The result is `UNDETERMINED` with score 0 if the text is null or has no letters, or if no languages were fitted.
    Ties go to the language with the most training text. Returns one row per input row, without a shuffle. Existing
    columns pass through unless an output column of the same name replaces them.
    """
    return with_computed_columns(
        docs, "lang_pred STRING, score DOUBLE", partial(_predict_languages, filters)
    )


def _hash_ngrams(letters: Letters) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the hash of the n-gram starting at each character and a validity mask."""
    remaining_chars = letters.room
    has_letters = np.repeat(letters.lengths > 2, letters.lengths)
    code_points = np.pad(letters.points, (0, _MAX_ORDER))
    hashes = np.zeros(len(remaining_chars), np.uint64)
    for order in range(1, _MAX_ORDER + 1):
        hashes = splitmix64(hashes + code_points[order - 1 :][: len(remaining_chars)])
        yield hashes, (
            (remaining_chars >= order) & has_letters
            if order > 1
            else letters.points != ord(" ")
        )


def _bloom_bit_indices(hashes: np.ndarray, num_cells: int) -> list[np.ndarray]:
    return [
        (hashes.view(np.int64) >> probe * _PROBE_BITS) & (num_cells - 1)
        for probe in range(_PROBES)
    ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = (
                batch["text"]
                .filter(pc.equal(batch["lang"], language))
                .cast(pa.string())
            )
            for chunk in chunk_slices(texts):
                words = Words.of(texts[chunk])
                letters = Letters.of(words.distinct)
                word_counts = np.repeat(np.bincount(words.codes), letters.lengths)
                for hashes, is_valid in _hash_ngrams(letters):
                    ngrams = pa.array(
                        hashes[is_valid].view(np.int64)
                    ).dictionary_encode()
                    ngram_counts = np.bincount(
                        ngrams.indices.to_numpy(), word_counts[is_valid]
                    ).astype(np.int64)
                    columns = [
                        pa.repeat(language, len(ngram_counts)),
                        ngrams.dictionary,
                        ngram_counts,
                    ]
                    yield pa.record_batch(columns, ["lang", "gram", "uses"])
    release_buffers()


def _build_bloom_filter(num_cells: int, ngrams: pa.Table) -> pa.Table:
    bits = np.zeros(num_cells, bool)
    bits[np.concatenate(_bloom_bit_indices(ngrams["gram"].to_numpy(), num_cells))] = (
        True
    )
    return ngrams.select(["lang", "total"])[:1].append_column(
        "bits", [[np.packbits(bits).tobytes()]]
    )


def _predict_languages(
    filters: LanguageFilters, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    if not filters.languages:
        return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
    words = Words.of(texts)
    letters = Letters.of(words.distinct)
    ngrams = list(_hash_ngrams(letters))

    def sum_per_text(char_values: np.ndarray) -> np.ndarray:
        return run_sums(
            run_sums(char_values, letters.offsets)[words.codes], words.offsets
        )

    totals = sum_per_text(sum(is_valid.view(np.uint8) for _, is_valid in ngrams))
    hits = []
    for cells in filters.slices:
        masks = [
            np.bitwise_and.reduce(
                [cells[indices] for indices in _bloom_bit_indices(hashes, len(cells))]
            )
            * is_valid
            for hashes, is_valid in ngrams
        ]
        for bit in range(min(len(filters.languages) - len(hits), 8)):
            hits.append(sum_per_text(sum(mask >> bit & 1 for mask in masks)))

    false_positive_rates = filters.false_positive_rates[:, None]
    scores = (np.array(hits) / np.maximum(totals, 1) - false_positive_rates).clip(
        min=0
    ) / np.maximum(1 - false_positive_rates, 1e-9)
    predicted_indices = np.where(
        totals > 0, scores.argmax(axis=0), len(filters.languages)
    )
    return pa.array([*filters.languages, UNDETERMINED]).take(
        predicted_indices
    ), scores.max(axis=0)
