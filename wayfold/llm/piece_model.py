"""Parse a SentencePiece model file and convert it to a `tokenizers` tokenizer."""

from __future__ import annotations

import struct
from collections import defaultdict
from dataclasses import dataclass

from tokenizers import Regex, Tokenizer, decoders, models, normalizers

SPACE_MARKER = "▁"

# Field numbers and enum values from SentencePiece's public protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_SPELLING, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
UNIGRAM, BPE = 1, 2
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6

_VARINT, _DELIMITED = 0, 2
_WIRE_TYPE_SIZES = {1: 8, 5: 4}


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, indexed by token id, and the settings that affect encoding."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    algorithm: int
    byte_fallback: bool
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        """Parse a unigram or BPE model that prefixes words with the space marker. Raise ValueError for other models."""
        model = _parse_fields(serialized)
        pieces = [_parse_last_values([piece]) for piece in model[_PIECES]]
        trainer = _parse_last_values(model[_TRAINER])
        normalizer = _parse_last_values(model[_NORMALIZER])
        algorithm = trainer.get(_ALGORITHM, UNIGRAM)
        marker_is_prefix = normalizer.get(_ESCAPE_SPACES, True) and not trainer.get(
            _MARKER_AS_SUFFIX
        )
        if not pieces or algorithm not in (UNIGRAM, BPE) or not marker_is_prefix:
            raise ValueError(
                "expected a unigram or BPE SentencePiece model that marks the starts of words"
            )
        return cls(
            pieces=[piece[_SPELLING].decode() for piece in pieces],
            scores=[
                struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
            ],
            kinds=[piece.get(_KIND, NORMAL) for piece in pieces],
            algorithm=algorithm,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
        )

    def normalizer(self) -> normalizers.Normalizer:
        """Build a normaliser that maps characters and collapses spaces if configured, then adds space markers."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            steps += [
                normalizers.Replace(Regex(rf"\A +|[ {SPACE_MARKER}]+\z"), ""),
                normalizers.Replace(Regex(" +"), " "),
            ]
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(SPACE_MARKER))
        return normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE_MARKER)])

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer for pre-normalised text. Attaching `normalizer` would also put markers on added tokens."""
        tokenizer = Tokenizer(self._bpe() if self.algorithm == BPE else self._unigram())
        tokenizer.add_tokens(list(self._of_kind(USER_DEFINED)))
        decode_steps = [
            decoders.Replace(SPACE_MARKER, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
        ]
        tokenizer.decoder = decoders.Sequence(
            [*decode_steps, decoders.Strip(" ", left=int(self.dummy_prefix))]
        )
        return tokenizer

    def _of_kind(self, target_kind: int) -> dict[str, float]:
        return {
            piece: score
            for piece, score, kind in zip(self.pieces, self.scores, self.kinds)
            if kind == target_kind
        }

    def _bpe(self) -> models.BPE:
        """Build a BPE model that merges any two pieces whose concatenation is also a piece.

        Merges are ranked by the merged piece's score, with ties going to the longer left piece.
        """
        scores = self._of_kind(NORMAL)
        merges = sorted(
            (-score, -split, piece[:split], piece[split:])
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in scores and piece[split:] in scores
        )
        return models.BPE(
            {piece: token_id for token_id, piece in enumerate(self.pieces)},
            [merge[2:] for merge in merges],
            cache_capacity=0,
            unk_token=self.pieces[self.kinds.index(UNKNOWN)],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )

    def _unigram(self) -> models.Unigram:
        """Build a unigram model.

        Control and byte pieces must never match literal text, so they score below any other segmentation of their names.
        """
        penalty_score = (min(self.scores) - 20) * max(map(len, self.pieces))
        vocab = [
            (piece, score if kind in (NORMAL, USER_DEFINED) else penalty_score)
            for piece, score, kind in zip(self.pieces, self.scores, self.kinds)
        ]
        return models.Unigram(vocab, self.kinds.index(UNKNOWN), self.byte_fallback)


def without_normalizer(serialized: bytes) -> bytes:
    """Return the model for pre-normalised text. Appends overrides, since later protobuf fields take precedence."""
    overrides = [
        _CHARACTER_MAP << 3 | _DELIMITED,
        0,
        _DUMMY_PREFIX << 3,
        False,
        _SQUEEZE_SPACES << 3,
        False,
    ]
    return serialized + bytes(
        [_NORMALIZER << 3 | _DELIMITED, len(overrides), *overrides]
    )


def _parse_last_values(messages: list[bytes]) -> dict[int, int | bytes]:
    return {
        field_number: values[-1]
        for field_number, values in _parse_fields(b"".join(messages)).items()
    }


def _parse_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number. Varints are decoded; other values stay as raw bytes."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _read_varint(message, offset)
        elif wire_type == _DELIMITED or wire_type in _WIRE_TYPE_SIZES:
            size, start = (
                _read_varint(message, offset)
                if wire_type == _DELIMITED
                else (_WIRE_TYPE_SIZES[wire_type], offset)
            )
            value = message[start : start + size]
            offset = start + size
        else:
            raise ValueError(
                "expected a SentencePiece model, which is a protocol buffer"
            )
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("the SentencePiece model is cut short")
