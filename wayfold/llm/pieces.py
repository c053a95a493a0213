"""SentencePiece encoding and decoding of a corpus, with the `tokenizers` library as the backend.

The model file is read once on the driver and broadcast. There is no shuffle, and each input row produces one output
row, so duplicates are preserved. Other columns pass through unless an output column has the same name.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from wayfold.llm.frames import with_computed_columns
from wayfold.llm.piece_codec import PieceCodec
from wayfold.llm.piece_model import PieceModel

DEFAULT_MODEL = "piece_bpe_32k.model"


class PieceTokenizer:
    """Tokenizer for a unigram or BPE model. Defaults to `DEFAULT_MODEL` in the `TOKENIZER_DIR` directory.

    `version` identifies the model by its name and content hash. Each task encodes with `threads` threads.
    """

    def __init__(self, path: str | os.PathLike | None = None, threads: int = 2) -> None:
        path = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        self._serialized = path.read_bytes()
        self._threads = threads
        self.model = PieceModel.parse(self._serialized)
        self.version = (
            f"{path.stem}@{hashlib.sha256(self._serialized).hexdigest()[:12]}"
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode `text` without truncation, adding `token_ids` and `n_tokens` columns.

        Null or empty text yields no tokens. No control tokens are added, and their names are encoded as plain text.
        """
        get_codec = self._worker_codec(docs)

        def encode(texts: pa.Array) -> list[pa.Array]:
            ids, _ = get_codec().encode(texts)
            return [ids, ids.value_lengths()]

        return with_computed_columns(
            docs, "token_ids ARRAY<INT>, n_tokens BIGINT", encode
        )

    def encode_verified(self, docs: DataFrame) -> DataFrame:
        """Encode as in `encode` and add two validation columns.

        `parity`: the reference SentencePiece library produces the same normalised text and the same ids for every word.
        The two libraries can differ when a character map is applied to combining marks. `round_trip`: decoding
        reproduces the input, which holds unless normalisation changes the text or it contains the space marker.
        """
        get_codec = self._worker_codec(docs, verify=True)

        def encode(texts: pa.Array) -> list[pa.Array]:
            ids, parity = get_codec().encode(texts)
            return [
                ids,
                ids.value_lengths(),
                parity,
                pc.equal(get_codec().decode(ids), texts.fill_null("")),
            ]

        return with_computed_columns(
            docs,
            "token_ids ARRAY<INT>, n_tokens BIGINT, parity BOOLEAN, round_trip BOOLEAN",
            encode,
        )

    def count(self, docs: DataFrame) -> DataFrame:
        """Add only `n_tokens`, avoiding the cost of transferring the token ids."""
        get_codec = self._worker_codec(docs)
        return with_computed_columns(
            docs,
            "n_tokens BIGINT",
            lambda texts: [get_codec().encode(texts)[0].value_lengths()],
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode `token_ids` into a `text` column.

        Null lists and control tokens decode to an empty string, null or out-of-vocabulary ids to the unknown-token
        placeholder, and invalid UTF-8 bytes to replacement characters.
        """
        get_codec = self._worker_codec(df)

        def decode(ids: pa.Array) -> pa.Array:
            return get_codec().decode(ids)

        return df.withColumn("text", arrow_udf(decode, "STRING")("token_ids"))

    def _worker_codec(
        self, df: DataFrame, verify: bool = False
    ) -> Callable[[], PieceCodec]:
        """Return a getter that lazily builds one codec per worker, cached with its copy of the broadcast model."""
        broadcast = df.sparkSession.sparkContext.broadcast({"model": self._serialized})
        threads = self._threads

        def get_codec() -> PieceCodec:
            if "codec" not in broadcast.value:
                broadcast.value["codec"] = PieceCodec(
                    broadcast.value["model"], threads, verify
                )
            return broadcast.value["codec"]

        return get_codec
