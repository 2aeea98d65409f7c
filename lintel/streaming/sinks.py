"""Streaming sinks with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lintel.sources.commits import Table
from lintel.sources.tables import create_local_dataframe


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by key, without a watermark. Only the keys are kept in state.

    Spark deduplicates streams only after the shuffle, so a scraper that keeps emitting the same
    row would overload a single task. To avoid this skew, duplicates within each Arrow batch are
    dropped first. Only the keys are sent to Python; the other columns stay in the JVM.
    """

    @F.arrow_udf("boolean")
    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        is_first = np.zeros(len(keys), dtype=bool)
        is_first[
            np.unique(keys.dictionary_encode("encode").indices, return_index=True)[1]
        ] = True
        return pa.array(is_first)

    return stream_df.where(is_first_in_batch.asNondeterministic()(key)).dropDuplicates(
        [key]
    )


def append_new_rows(
    stream_df: DataFrame, output_dir: str, partition_by: Sequence[str] = ()
) -> str:
    """Append through Spark's file sink, which commits each micro-batch exactly once. Returns the data path."""
    writer = (
        stream_df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", f"{output_dir}/rows")
    )
    _run_available_now(writer, output_dir)
    return f"{output_dir}/rows"


def upsert_changes(
    aggregated_df: DataFrame,
    output_dir: str,
    key: Sequence[str],
    then: Callable[[DataFrame, Table], None] | None = None,
) -> DataFrame:
    """Upsert a streaming aggregation into a keyed table and return the table's contents.

    Each micro-batch writes the new totals of the changed keys rather than increments, so replaying
    it after a failure is idempotent. `then` is called with the upserted rows and the updated table.
    """
    spark = aggregated_df.sparkSession
    table = Table(spark, f"{output_dir}/table", key)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        written_df = table.upsert(batch_df)
        if then is not None:
            then(written_df, table)

    _run_available_now(
        aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output_dir,
    )
    return (
        table.read()
        if table.exists()
        else create_local_dataframe(spark, [], aggregated_df.schema.toDDL())
    )


def _run_available_now(writer: DataStreamWriter, output_dir: str) -> None:
    writer.option("checkpointLocation", f"{output_dir}/progress").trigger(
        availableNow=True
    ).start().awaitTermination()
