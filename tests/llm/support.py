"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id BIGINT, text STRING"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r",
    "one",
    " one ",
    "ONE",
    "É",
    "é",
    "a b",
    "a b",
    "a\x00b",
    "🙂 中文",
]


def create_df(
    spark: SparkSession, rows, schema_ddl: str = TEXT_SCHEMA, partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from `rows` with the given schema and number of partitions."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema).repartition(partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a column with a dotted name, plus `names`, which are meant to collide with an operator's own columns."""
    return df.withColumns({name: lit("extra") for name in ("odd.name", *names)})


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, length: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random replacements, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = random_words(
            rng, rng.randrange(2)
        )
    return words


def numbered(rng: random.Random, texts) -> list[tuple[int, str | None]]:
    """Pair texts with shuffled ids that include the minimum and maximum BIGINT values."""
    ids = [-(2**63), 2**63 - 1, *range(-5, len(texts))][: len(texts)]
    rng.shuffle(ids)
    return list(zip(ids, texts))
