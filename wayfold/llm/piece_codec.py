"""Worker-side batch encoding and decoding with a converted SentencePiece model.

A token cannot span two characters that are never adjacent in any piece. Texts are split at these boundaries into
*segments* (mostly words), and segment encodings are cached. This does not affect the resulting token ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from wayfold.llm.arrays import to_list_array, lengths_to_offsets, run_sums
from wayfold.llm.piece_model import (
    BYTE,
    CONTROL,
    SPACE_MARKER,
    UNKNOWN,
    PieceModel,
    without_normalizer,
)
from wayfold.llm.words import Words, chunk_slices

_BYTES_PER_CALL = 16 << 10
_MAX_CACHE_BYTES = 32 << 20
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_UNKNOWN_SURFACE = " ⁇ "


class PieceCodec:
    """Batch encoder and decoder that uses `threads` threads for encoding.

    With `verify`, the encoding of every uncached segment is checked against the reference SentencePiece library. So
    is the normalisation of every text, if the model maps characters or collapses spaces.
    """

    def __init__(self, serialized: bytes, threads: int, verify: bool) -> None:
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        self._model = PieceModel.parse(serialized)
        self._tokenizer = self._model.tokenizer()
        self._original = sentencepiece.SentencePieceProcessor(
            model_proto=without_normalizer(serialized)
        )
        self._original_normalizer = sentencepiece.SentencePieceProcessor(
            model_proto=serialized
        ).normalize
        self._rewrites = bool(self._model.character_map or self._model.squeeze_spaces)
        self._verify = verify
        self._separable = _build_token_boundary_table(self._model)
        self._surfaces = pa.array(
            map(_decode_piece, self._model.pieces, self._model.kinds), pa.binary()
        )
        self._remembered = self._encoded(pa.array([], pa.string()))

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return each text's token ids and a parity flag that is true unless verification found a mismatch."""
        texts = texts.fill_null("")
        normalized = self._normalized(texts)
        segments = self._segments(normalized)
        segment_indices = (
            pc.index_in(self._remembered["segment"], segments.distinct)
            .fill_null(-1)
            .to_numpy()
        )
        cache_rows = np.full(len(segments.distinct), -1, np.int32)
        cache_rows[segment_indices[segment_indices >= 0]] = np.flatnonzero(
            segment_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_rows < 0)
        cache_rows[cache_misses] = len(self._remembered) + np.arange(len(cache_misses))
        cache = pa.concat_batches(
            [self._remembered, self._encoded(segments.distinct.take(cache_misses))]
        )
        if cache.nbytes <= _MAX_CACHE_BYTES:
            self._remembered = cache

        cache_rows = cache_rows[segments.codes]
        encodings = cache["ids"].take(cache_rows)
        mismatches = cache["differs"].to_numpy(zero_copy_only=False)[cache_rows]
        ids = pa.ListArray.from_arrays(
            encodings.offsets.take(segments.offsets), encodings.values
        )
        parity = run_sums(mismatches, segments.offsets) == 0
        if self._verify and self._rewrites:
            parity &= pc.equal(
                normalized, _normalize_without_markers(self._original_normalizer, texts)
            ).to_numpy(zero_copy_only=False)
        return ids, parity

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids into text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unk_id = self._model.kinds.index(UNKNOWN)
        surfaces = self._surfaces.take(
            np.where(
                (flat_ids >= 0) & (flat_ids < len(self._surfaces)), flat_ids, unk_id
            )
        )
        joined = pc.binary_join(
            to_list_array(surfaces, ids.value_lengths().fill_null(0).to_numpy()), b""
        )
        texts = (text.decode(errors="replace") for text in joined.to_pylist())
        return pa.array(
            [text.removeprefix(" " * self._model.dummy_prefix) for text in texts],
            pa.string(),
        )

    def _normalized(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalisation, replacing space markers with plain spaces."""
        if self._rewrites:
            return _normalize_without_markers(
                self._model.normalizer().normalize_str, texts
            )
        prefixes = pc.if_else(pc.equal(texts, ""), "", " " * self._model.dummy_prefix)
        return pc.binary_join_element_wise(
            prefixes, pc.replace_substring(texts, SPACE_MARKER, " "), ""
        )

    def _segments(self, texts: pa.Array) -> Words:
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        data_buffer = texts.buffers()[2]
        text_bytes = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        is_boundary[1:-1] = self._separable[text_bytes[:-1], text_bytes[1:]]
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(segment_offsets) - 1, pa.py_buffer(segment_offsets), data_buffer
        )
        return Words.numbered(
            to_list_array(
                segments, np.diff(np.searchsorted(segment_offsets, text_offsets))
            )
        )

    def _encoded(self, segments: pa.Array) -> pa.RecordBatch:
        def encode_batch(batch: list[str]) -> list[list[int]]:
            return [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]

        escaped = pc.replace_substring(segments, " ", SPACE_MARKER)
        ids = expected = _encode_in_batches(escaped, encode_batch)
        if self._verify:
            expected = _encode_in_batches(
                escaped, lambda batch: self._original.encode(batch, num_threads=1)
            )
        mismatches = (
            np.zeros(len(ids), bool)
            if ids == expected
            else [a != b for a, b in zip(ids, expected)]
        )
        return pa.record_batch({"segment": segments, "ids": ids, "differs": mismatches})


def _normalize_without_markers(
    normalize: Callable[[str], str], texts: pa.Array
) -> pa.Array:
    return pc.replace_substring(
        pa.array(map(normalize, texts.to_pylist()), pa.string()), SPACE_MARKER, " "
    )


def _encode_in_batches(
    segments: pa.Array, encode: Callable[[list[str]], list[list[int]]]
) -> pa.ListArray:
    batches = (
        segments[chunk].to_numpy(zero_copy_only=False).tolist()
        for chunk in chunk_slices(segments, _BYTES_PER_CALL)
    )
    return pa.chunked_array(
        [pa.array(encode(batch), _TOKEN_IDS_TYPE) for batch in batches], _TOKEN_IDS_TYPE
    ).combine_chunks()


def _build_token_boundary_table(model: PieceModel) -> np.ndarray:
    """Build a lookup table of which adjacent UTF-8 byte pairs are guaranteed to have a token boundary between them."""
    piece_bytes = [
        piece.replace(SPACE_MARKER, " ").encode()
        for piece, kind in zip(model.pieces, model.kinds)
        if kind not in (BYTE, CONTROL, UNKNOWN)
    ]
    is_boundary = np.full((256, 256), model.byte_fallback)
    # Unknown characters merge into one token unless byte fallback is enabled or a known character separates them.
    single_byte_pieces = [encoded[0] for encoded in piece_bytes if len(encoded) == 1]
    is_boundary[single_byte_pieces, :] = is_boundary[:, single_byte_pieces] = True
    is_boundary[:, 0x80:0xC0] = False
    for pair in {pair for encoded in piece_bytes for pair in zip(encoded, encoded[1:])}:
        is_boundary[pair] = False
    return is_boundary


def _decode_piece(piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(piece.strip("<>"), 16)])
    return (
        {CONTROL: "", UNKNOWN: _UNKNOWN_SURFACE}
        .get(kind, piece)
        .replace(SPACE_MARKER, " ")
        .encode()
    )
