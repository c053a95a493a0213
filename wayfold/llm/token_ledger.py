"""Incrementally maintained token totals by source, language and tokenizer version.

Each batch of changes is written to a journal as signed entries: negative entries reverse the previous counts of the
changed documents, and positive entries record their new counts. Totals are additive, so they are updated by adding the
batch's entries. Only changed texts are tokenized, and deletes don't need the text. Every `period` batches, the journal
is compacted into a snapshot of per-document balances, and later batches never read the entries that precede it.

Totals are written last and act as the commit marker. An interrupted batch is overwritten on retry, and a committed
batch is never reapplied. A ledger supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    map_from_arrays,
    size,
    struct,
)

from wayfold.llm.frames import materialize_and_clean_shuffle, split_text_column
from wayfold.operators.narrowing import prefilter_by_keys
from wayfold.sources import files
from wayfold.sources.batches import AppendTable
from wayfold.sources.workspace import scratch_space

_PERIOD = "_PERIOD"
_GROUP_KEYS = ["source", "lang", "tokenizer"]
_TOTALS_SCHEMA = (
    "source STRING, lang STRING, tokenizer STRING, n_documents BIGINT, n_tokens BIGINT"
)


class TokenCounter(Protocol):
    """Interface for token counters. `version` must change whenever the counting behavior changes."""

    version: str

    def count(self, docs: DataFrame) -> DataFrame:
        """Add an `n_tokens` column with the token count of `text`."""


class WordCounter:
    """Token counter that counts words, the unit used to plan data mixes."""

    version = "words"

    def count(self, docs: DataFrame) -> DataFrame:
        """Add an `n_tokens` column with the word count of `text`."""
        return docs.withColumn("n_tokens", size(split_text_column()).cast("long"))


class TokenLedger:
    """Manages the journal, balance snapshots and totals under `path`. An existing ledger keeps its original `period`."""

    def __init__(self, spark: SparkSession, path: str, period: int = 16) -> None:
        if period < 1:
            raise ValueError("a period must have at least one batch")
        markers = files.glob_paths(spark, path, f"{_PERIOD}-*")
        self._spark, self._path = spark, path
        self._period = int(markers[0].rpartition("-")[2]) if markers else period
        self._totals = AppendTable(spark, f"{path}/totals", _TOTALS_SCHEMA)

    def totals(self) -> DataFrame:
        """Return `source, lang, tokenizer, n_documents, n_tokens` for each non-empty group."""
        return self._totals.read_batches(self._totals.batches()[-1:]).drop("batch")

    def commit(
        self,
        batch_id: int,
        counters: Sequence[TokenCounter],
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch of changes, or return False if it is already committed. New batch ids must be increasing.

        `upserts` contains `doc_id, source, lang, text` for new or updated documents. They are counted by each counter,
        and their counts under any other tokenizer version are removed. `deletes` contains `doc_id`; unknown ids are
        ignored, and a delete takes precedence over an upsert in the same batch. Null is a valid source or language,
        and null text has zero tokens. Rows with a null id are dropped, duplicate ids are deduplicated by keeping the
        longest text, and other columns are ignored. An empty batch leaves the totals unchanged.
        """
        committed_batches = self._totals.batches()
        if batch_id in committed_batches:
            return False
        if batch_id < max(committed_batches, default=0) or not counters:
            raise ValueError(
                f"a batch needs a counter and a number above the earlier ones: {batch_id}"
            )
        if not committed_batches:
            files.touch(self._spark, f"{self._path}/{_PERIOD}-{self._period}")
        empty_df = self._spark.range(0).selectExpr(
            "id AS doc_id", "'' AS source", "'' AS lang", "'' AS text"
        )
        upserts, deletes = (empty_df if df is None else df for df in (upserts, deletes))
        deleted_ids = deletes.selectExpr("CAST(doc_id AS BIGINT) AS doc_id")
        with scratch_space(self._spark):
            entries = materialize_and_clean_shuffle(
                _build_credit_entries(upserts, counters).join(
                    deleted_ids, "doc_id", "left_anti"
                )
            )
            if committed_batches:
                changed_ids = materialize_and_clean_shuffle(
                    entries.select("doc_id").union(deleted_ids).distinct()
                )
                entries = entries.unionByName(
                    _build_reversal_entries(
                        self._entries(self._open_folders(committed_batches)),
                        changed_ids,
                    )
                )
            journal_path = self._journal_folder(batch_id)
            entries.write.parquet(journal_path, mode="overwrite")
            if (len(committed_batches) + 1) % self._period == 0:
                self._close_period(
                    len(committed_batches) + 1,
                    [*self._open_folders(committed_batches), journal_path],
                )
            self._totals.append(
                batch_id,
                _sum_entries(
                    self.totals().unionByName(
                        self._entries([journal_path]).drop("doc_id")
                    ),
                    _GROUP_KEYS,
                ),
            )
        return True

    def _close_period(self, num_batches: int, paths: Sequence[str]) -> None:
        """Write a balance snapshot, sorted by id so that batches with a narrow id range can skip most files."""
        balances = materialize_and_clean_shuffle(
            _sum_entries(self._entries(paths), ["doc_id", *_GROUP_KEYS])
        )
        balances.orderBy("doc_id").write.parquet(
            self._balance_folder(num_batches), mode="overwrite"
        )

    def _open_folders(self, batch_ids: Sequence[int]) -> list[str]:
        """Return the paths needed to compute current per-document counts: the latest snapshot and later journals."""
        num_compacted = len(batch_ids) - len(batch_ids) % self._period
        snapshot_paths = [self._balance_folder(num_compacted)] if num_compacted else []
        return [*snapshot_paths, *map(self._journal_folder, batch_ids[num_compacted:])]

    def _entries(self, paths: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(f"doc_id BIGINT, {_TOTALS_SCHEMA}").parquet(
            *paths
        )

    def _journal_folder(self, batch_id: int) -> str:
        return f"{self._path}/journal/{batch_id}"

    def _balance_folder(self, num_batches: int) -> str:
        """Return the snapshot path. Two paths alternate, so an interrupted write leaves the previous snapshot intact."""
        return f"{self._path}/balances/{num_batches // self._period % 2}"


def _build_credit_entries(
    upserts: DataFrame, counters: Sequence[TokenCounter]
) -> DataFrame:
    """Build one positive journal entry per document and tokenizer version."""
    docs = upserts.filter("doc_id IS NOT NULL").selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "source", "lang", "text"
    )
    counters_by_version = {counter.version: counter for counter in counters}
    for index, counter in enumerate(counters_by_version.values()):
        docs = counter.count(docs).withColumnRenamed("n_tokens", f"count_{index}")
    counts = array(
        *(f"count_{index}" for index in range(len(counters_by_version)))
    ).alias("counts")
    deduplicated = docs.groupBy("doc_id").agg(
        F.max(struct(counts, "source", "lang")).alias("longest")
    )
    counts_by_version = map_from_arrays(
        lit(list(counters_by_version)), "longest.counts"
    )
    return deduplicated.select(
        "doc_id",
        "longest.source",
        "longest.lang",
        lit(1).cast("long").alias("n_documents"),
        explode(counts_by_version).alias("tokenizer", "n_tokens"),
    )


def _build_reversal_entries(journal: DataFrame, changed_ids: DataFrame) -> DataFrame:
    """Build entries that reverse the changed documents' current counts. Only their journal rows are shuffled."""
    min_id, max_id = changed_ids.selectExpr("min(doc_id)", "max(doc_id)").first()
    candidate_entries = prefilter_by_keys(
        journal.filter(col("doc_id").between(min_id, max_id)), changed_ids
    )
    balances = _sum_entries(
        candidate_entries.join(changed_ids, "doc_id", "left_semi"),
        ["doc_id", *_GROUP_KEYS],
    )
    return balances.withColumns(
        {name: -col(name) for name in ("n_documents", "n_tokens")}
    )


def _sum_entries(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    sums = entries.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("n_documents", "n_tokens"))
    )
    return sums.filter("n_documents != 0")
