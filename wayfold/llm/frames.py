"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    lit,
    row_number,
    split,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wayfold.llm.words import CHUNK_BYTES, chunk_slices
from wayfold.operators.narrowing import split_by_keys
from wayfold.sources.workspace import materialize

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

TextFunction = Callable[..., Sequence[np.ndarray | pa.Array]]


def split_text_column(text_col: str = "text") -> Column:
    """Split a text column on whitespace into an array of words."""
    return array_remove(split(coalesce(text_col, lit("")), WHITESPACE_PATTERN), "")


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id, text` from the rows with a non-null id."""
    return docs.where("doc_id IS NOT NULL").selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "text"
    )


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to shared storage and delete the shuffle files used to compute it.

    Spark otherwise keeps them until garbage collection, so they would accumulate on executor disks during a job.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per `doc_id`, chosen by content hash so that the result is deterministic."""
    content_hash = xxhash64("text", to_json(struct("*").dropFields("text")))
    rank_col = unique_column_name(docs, "place")
    window = Window.partitionBy("doc_id").orderBy(rank_col)
    ranked = docs.withColumn(rank_col, content_hash).withColumn(
        rank_col, row_number().over(window)
    )
    return ranked.where(col(rank_col) == 1).drop(rank_col)


def filter_documents_by_id(docs: DataFrame, ids_to_keep: DataFrame) -> DataFrame:
    """Filter materialized documents to `ids_to_keep` and apply `deduplicate_by_id`, preserving all columns.

    Intended for filters that most documents pass. A text is shuffled only if a fixed-size bitmap flags its id as
    possibly excluded or duplicated; all others bypass the shuffle. Rows with a null id are dropped.
    """
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    packed = docs.where("doc_id IS NOT NULL").select(
        doc_id, struct("*").alias("document")
    )
    tagged_ids = packed.selectExpr("doc_id", "false AS wanted").union(
        ids_to_keep.select(doc_id, lit(True))
    )
    id_stats = tagged_ids.groupBy("doc_id").agg(
        expr("any(wanted) AS stays"), expr("count_if(NOT wanted) AS copies")
    )
    flagged_ids = materialize_and_clean_shuffle(
        id_stats.where("copies > 1 OR NOT stays")
    )
    candidates, passthrough = split_by_keys(packed, flagged_ids.select("doc_id"))
    retained = candidates.join(flagged_ids.where("NOT stays"), "doc_id", "left_anti")
    return passthrough.select("document.*").union(
        deduplicate_by_id(retained.select("document.*"))
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def limit_arrow_batch_size(df: DataFrame) -> None:
    """Cap the session's Arrow batch size below one chunk, unless a size is already configured.

    Spark's default spans many chunks, and each batch and its result are held in both the JVM and the Python worker.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, CHUNK_BYTES * 3 // 4)


def release_buffers() -> None:
    """Release unused Arrow pool memory. Workers are reused across tasks, so it would accumulate over stages."""
    pa.default_memory_pool().release_unused()


def with_computed_columns(
    df: DataFrame,
    output_ddl: str,
    compute: TextFunction,
    input_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Add the columns declared in `output_ddl` by applying `compute` to chunks of `input_cols`.

    The first input column must be text. Existing columns with the same names are replaced. All others stay in the
    JVM and pass through unchanged.
    """
    schema = StructType.fromDDL(output_ddl)
    arrow_type = to_arrow_type(schema)

    def evaluate(*arrays: pa.Array) -> pa.Array:
        output_chunks = [pa.array([], arrow_type)]
        for chunk in chunk_slices(arrays[0]):
            results = compute(
                arrays[0][chunk].cast(pa.string()),
                *(array[chunk] for array in arrays[1:]),
            )
            field_arrays = [
                pa.array(result, field.type)
                for result, field in zip(results, arrow_type, strict=True)
            ]
            output_chunks.append(
                pa.StructArray.from_arrays(field_arrays, fields=list(arrow_type))
            )
        release_buffers()
        return pa.concat_arrays(output_chunks)

    limit_arrow_batch_size(df)
    struct_col = unique_column_name(df, "computed")
    computed = arrow_udf(evaluate, schema)(*input_cols)
    # Wrap the UDF in a generator so the optimizer can't inline it into later filters and evaluate it twice.
    with_struct = df.withColumn(struct_col, explode(F.array(computed)))
    return with_struct.withColumns(
        {field: col(struct_col)[field] for field in schema.fieldNames()}
    ).drop(struct_col)
