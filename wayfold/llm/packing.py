"""Group word-level records by key without the overhead of one Spark row per record.

Records are the columns of an integer matrix whose first row holds their keys. Tasks pack them into one compressed
block per key hash range, and Spark shuffles the blocks. When the bucket count is so high that blocks would hold only
a few records, the data is repartitioned into progressively smaller ranges over multiple shuffles instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from wayfold.llm.arrays import lengths_to_offsets, run_offsets, splitmix64
from wayfold.llm.frames import limit_arrow_batch_size, release_buffers
from wayfold.llm.words import chunk_slices

BLOCK_SCHEMA = "bucket BIGINT, records BIGINT, planes BINARY, content BINARY"

_BUCKET_TEXT_BYTES = 3 << 20
_MAX_FAN_OUT = 1024


@dataclass(frozen=True)
class Buckets:
    """Hash-partitions records into `fan_out ** shuffles` buckets, each small enough to fit in a task's memory."""

    fan_out: int
    shuffles: int = 1

    @classmethod
    def for_words_of(cls, docs: DataFrame) -> Buckets:
        """Size buckets to about 500,000 records each, assuming one record per word. Scans the texts once."""
        total_bytes = docs.selectExpr(
            "coalesce(sum(octet_length(text)), 0) + 8 * count(*)"
        ).first()[0]
        min_buckets = max(
            total_bytes / _BUCKET_TEXT_BYTES,
            docs.sparkSession.sparkContext.defaultParallelism,
            2,
        )
        num_shuffles = math.ceil(math.log(min_buckets, _MAX_FAN_OUT))
        return cls(math.ceil(min_buckets ** (1 / num_shuffles)), num_shuffles)

    def pack(self, records: np.ndarray) -> pa.Table:
        """Pack records into compressed blocks for `apply`."""
        return self._blocks(records, self.fan_out ** (self.shuffles - 1))

    def pack_texts(
        self,
        texts: DataFrame,
        build_records: Callable[[np.ndarray, pa.Array], np.ndarray],
    ) -> DataFrame:
        """Call `build_records` on each chunk of `doc_id, text` and pack the results into blocks."""

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in chunk_slices(batch["text"]):
                    records = build_records(
                        batch["doc_id"][chunk].to_numpy(),
                        batch["text"][chunk].cast(pa.string()),
                    )
                    yield from self.pack(records).to_batches()
            release_buffers()

        limit_arrow_batch_size(texts)
        # Sorting keeps chunk boundaries deterministic across task retries and helps the ids compress.
        return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
            pack_partition, BLOCK_SCHEMA
        )

    def apply(
        self,
        blocks: DataFrame,
        func: Callable[[np.ndarray], pa.Table],
        schema: str,
        combine: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ) -> DataFrame:
        """Apply `func` to each bucket's records. `combine` partially aggregates records between shuffles."""

        def make_repartitioner(target_span: int) -> Callable[[pa.Table], pa.Table]:
            return lambda group: self._blocks(combine(_unpack(group)), target_span)

        for span in (self.fan_out**power for power in range(self.shuffles - 1, 0, -1)):
            salted_groups = blocks.withColumn(
                "portion", spark_partition_id() % span
            ).groupBy("bucket", "portion")
            blocks = salted_groups.applyInArrow(
                make_repartitioner(span // self.fan_out), BLOCK_SCHEMA
            )
        return blocks.groupBy("bucket").applyInArrow(
            lambda group: func(_unpack(group)), schema
        )

    def _blocks(self, records: np.ndarray, span: int) -> pa.Table:
        """Build one block per `span` buckets, storing records as byte planes and omitting all-zero planes."""
        num_buckets = self.fan_out**self.shuffles
        block_ids = (
            splitmix64(records[0]) % np.uint64(num_buckets) // np.uint64(span)
        ).astype(np.min_scalar_type(num_buckets))
        order = np.argsort(block_ids, kind="stable")
        offsets = run_offsets(block_ids[order])
        plane_mask = (
            np.bitwise_or.reduce(records, axis=1).view(np.uint8).reshape(-1, 8) != 0
        )
        planes = _byte_planes(records.take(order, axis=1))[plane_mask]
        compress = zstandard.ZstdCompressor(level=1).compress
        payloads = [
            compress(planes[:, start:end].tobytes()) for start, end in pairwise(offsets)
        ]
        return pa.table(
            {
                "bucket": block_ids[order[offsets[:-1]]].astype(np.int64),
                "records": np.diff(offsets),
                "planes": pa.array([plane_mask.tobytes()] * len(payloads), pa.binary()),
                "content": pa.array(payloads, pa.binary()),
            }
        )


def _unpack(blocks: pa.Table) -> np.ndarray:
    offsets = lengths_to_offsets(blocks["records"].to_numpy())
    plane_masks = [
        np.frombuffer(mask, bool).reshape(-1, 8)
        for mask in blocks["planes"].to_pylist()
    ]
    records = np.zeros((len(plane_masks[0]), offsets[-1]), np.int64)
    planes = _byte_planes(records)
    decompress = zstandard.ZstdDecompressor().decompress
    for plane_mask, payload, (start, end) in zip(
        plane_masks, blocks["content"].to_pylist(), pairwise(offsets)
    ):
        planes[plane_mask, start:end] = np.frombuffer(
            decompress(payload), np.uint8
        ).reshape(-1, end - start)
    return records


def _byte_planes(records: np.ndarray) -> np.ndarray:
    """Return a view of the records indexed by (field, byte, record)."""
    return records.view(np.uint8).reshape(*records.shape, 8).transpose(0, 2, 1)
