"""Tokenisation of text batches into array layouts for vectorised processing.

Most words in a batch repeat, so they are dictionary-encoded and expensive work runs once per distinct word.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wayfold.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    run_sums,
    splitmix64,
)

# Approximate amount of text a task processes at a time. A single longer text is processed whole.
CHUNK_BYTES = 4 << 20

_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices that split the texts into chunks of roughly equal byte size."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    num_chunks = offsets[-1] // chunk_bytes + 1
    return [
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(offsets[:-1] * num_chunks // max(offsets[-1], 1)).tolist()
        )
    ]


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into a list of words on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    return filter_words(tokens, pc.binary_length(tokens.values).to_numpy() > 0)


def filter_words(words: pa.ListArray, mask: np.ndarray) -> pa.ListArray:
    """Filter the word lists with a boolean mask over the flattened words."""
    return (
        words
        if mask.all()
        else to_list_array(
            words.values.filter(mask), run_sums(mask, words.offsets.to_numpy())
        )
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text `i` consists of `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenise and dictionary-encode the texts."""
        return cls.numbered(split_words(texts))

    @classmethod
    def numbered(cls, word_lists: pa.ListArray) -> Words:
        """Dictionary-encode texts that are already tokenised."""
        encoded = word_lists.values.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_lists.offsets.to_numpy(),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def window_hashes(self, width: int, window_counts: np.ndarray) -> np.ndarray:
        """Return 64-bit hashes of each text's first `window_counts` shingles of `width` words, truncated at its end."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        padded_offsets = lengths_to_offsets(self.counts + width)
        padded_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], self.counts)] = word_hashes[
            self.codes
        ]
        rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for shift in range(width):
            rolling_hashes *= _ROLLING_HASH_MULTIPLIER
            rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]
        return splitmix64(
            rolling_hashes[concat_ranges(padded_offsets[:-1], window_counts)]
        )


@dataclass(frozen=True)
class Letters:
    """Words as code points. `points[offsets[i]:...]` is word `i`: lowercase, letters only, a space on each side."""

    points: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> Letters:
        """Encode the letters of each word as code points."""
        text = (
            f" {'  '.join(pc.utf8_lower(words).to_numpy(zero_copy_only=False))} "
            if len(words)
            else ""
        )
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        code_points = code_points[
            np.strings.isalpha(code_points.view("<U1")) | (code_points == ord(" "))
        ]
        return cls(
            code_points,
            np.append(np.flatnonzero(code_points == ord(" "))[::2], len(code_points)),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each word, including its two padding spaces."""
        return np.diff(self.offsets)

    @property
    def room(self) -> np.ndarray:
        """The number of code points from each position to the end of its word."""
        return (
            np.repeat(self.offsets[1:], self.lengths) - np.arange(len(self.points))
        ).astype(np.int32)

    def spellings(self) -> pa.Array:
        """Decode the words back to strings, without padding."""
        return pa.array(
            self.points.tobytes().decode("utf-32-le").split(" ")[1::2], pa.string()
        )
