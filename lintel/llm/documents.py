"""Document join keys, and helpers for applying vectorized functions to text in size-bounded chunks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lintel.llm.packed import PackedBytes
from lintel.operators.sizing import broadcast_if_small
from lintel.sources.workspace import materialize

CHUNK_BYTES = 2**20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "8m"

ChunkFunction = Callable[[PackedBytes], Sequence[Any]]
Value = TypeVar("Value")


def sanitize_text(col_name: str = "text") -> Column:
    """Return the text column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def document_key() -> Column:
    """Build a document join key that tolerates null or duplicate ids. Keys sort by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Keep the documents whose key is ('left_semi') or is not ('left_anti') in the `key` column of `keys`.

    Texts are shuffled only if the key set is too large to broadcast.
    """
    keys = broadcast_if_small(materialize(keys.select("key").distinct()))
    return (
        docs.select(document_key().alias("key"), F.struct("*").alias("row"))
        .join(keys, "key", how)
        .select("row.*")
    )


def share(spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast a bounded-size object along with its code, so executors do not need this package installed.

    Python workers cache the object across the tasks of a stage.
    """

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def map_texts(
    docs: DataFrame, func: ChunkFunction, schema: str, **passthrough_cols: Column
) -> DataFrame:
    """Apply `func` to the sanitized texts and return the passthrough columns followed by its output columns."""
    return map_bytes(docs, sanitize_text(), func, schema, **passthrough_cols)


def map_bytes(
    rows: DataFrame,
    values: Column,
    func: ChunkFunction,
    schema: str,
    **passthrough_cols: Column,
) -> DataFrame:
    """Apply `func` to chunks of a string or binary column. It must return one array or list per schema field.

    Each task would hold several copies of Spark's default 64 MB batches in memory, so this sets a
    smaller batch size unless the session already configures one.
    """
    conf = rows.sparkSession.conf
    conf.set(BATCH_SETTING, conf.get(BATCH_SETTING, BATCH_BYTES))
    input_df = rows.select(
        *[column.alias(name) for name, column in passthrough_cols.items()],
        values.alias("_values"),
    )
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_schema(output_schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "_values"):
            result = chunk.drop_columns("_values")
            for field, column in zip(
                arrow_fields, func(PackedBytes.of(chunk["_values"])), strict=True
            ):
                array = (
                    column.cast(field.type)
                    if isinstance(column, pa.Array)
                    else pa.array(column, field.type)
                )
                result = result.append_column(field, array)
            yield result

    return input_df.mapInArrow(
        process_batches,
        StructType([*input_df.schema.fields[:-1], *output_schema.fields]),
    )


def split_batches(
    batches: Iterator[pa.RecordBatch], col_name: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that `col_name` holds at most CHUNK_BYTES plus one value per slice."""
    for batch in batches:
        if batch.num_rows:
            split_points = (
                np.flatnonzero(
                    np.diff(PackedBytes.of(batch[col_name]).bounds[:-1] // CHUNK_BYTES)
                )
                + 1
            )
            for start, end in pairwise([0, *split_points.tolist(), batch.num_rows]):
                yield batch.slice(start, end - start)
            # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation indefinitely.
            pa.default_memory_pool().release_unused()
