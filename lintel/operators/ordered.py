"""Skew-tolerant running aggregates and exact order statistics.

A window function sorts each group in one task, and Spark's exact percentile holds a group's
values in one task's memory. Neither scales to a skewed key, such as a city or model version with
a third of all rows. This module range-partitions rows by (group, order) into roughly equal sizes,
runs windows within each partition, and merges in carry-over aggregates for the few groups that
span a partition boundary.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lintel.functions.basics import ColumnOrName, column
from lintel.sources.workspace import materialize

_RANGE_COLUMN = "_range"
_GROUP_COLUMN = "_group"


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over the window frame from a group's first row to `last_row`, an offset from the current row."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]
    last_row: int


def running_sum(value: ColumnOrName) -> WindowAggregate:
    """Return the cumulative sum up to and including the current row."""
    return WindowAggregate(
        value, F.sum, lambda a, b: F.coalesce(a + b, a, b), Window.currentRow
    )


def running_count() -> WindowAggregate:
    """Return the one-based row number within the group."""
    return running_sum(F.lit(1))


def running_max(value: ColumnOrName) -> WindowAggregate:
    """Return the maximum up to and including the current row."""
    return WindowAggregate(value, F.max, F.greatest, Window.currentRow)


def preceding_max(value: ColumnOrName) -> WindowAggregate:
    """Return the maximum before the current row. Equivalent to `lag` for a struct that starts with the sort key."""
    return WindowAggregate(value, F.max, F.greatest, -1)


def group_aggregate(
    agg_func: Callable[[ColumnOrName], Column], value: ColumnOrName
) -> WindowAggregate:
    """Return the sum, minimum or maximum over the whole group."""
    return WindowAggregate(value, agg_func, F.coalesce, Window.unboundedFollowing)


def group_size() -> WindowAggregate:
    """Return the number of rows in the group."""
    return group_aggregate(F.sum, F.lit(1))


def with_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over rows grouped by `keys` and sorted by `order`."""
    # Range bounds are sampled, so materialize to keep the partitioning stable across both uses.
    partitioned_df = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            _RANGE_COLUMN, F.spark_partition_id()
        )
    )
    n_partitions = max(partitioned_df.rdd.getNumPartitions(), 1)
    local_window = Window.partitionBy(_RANGE_COLUMN, *keys).orderBy(*order)
    windowed_df = partitioned_df.repartitionById(
        n_partitions, _RANGE_COLUMN
    ).withColumns(
        {
            name: spec.aggregate(spec.value).over(
                local_window.rowsBetween(Window.unboundedPreceding, spec.last_row)
            )
            for name, spec in aggregates.items()
        }
    )
    if n_partitions == 1:
        return windowed_df.drop(_RANGE_COLUMN)

    group_key = F.struct(F.lit(0), *keys)
    keyed_df = partitioned_df.withColumn(_GROUP_COLUMN, group_key)
    carry_over_df = _carried(
        _filter_boundary_groups(keyed_df) if keys else keyed_df, aggregates
    )
    return (
        windowed_df.withColumn(_GROUP_COLUMN, group_key)
        .join(F.broadcast(carry_over_df), [_RANGE_COLUMN, _GROUP_COLUMN], "left")
        .withColumns(
            {
                name: spec.merge(F.col("_carried")[name], F.col(name))
                for name, spec in aggregates.items()
            }
        )
        .drop(_RANGE_COLUMN, _GROUP_COLUMN, "_carried")
    )


def _filter_boundary_groups(partitioned_df: DataFrame) -> DataFrame:
    """Keep the groups that sort first in some partition, which includes every group that spans a boundary.

    There is at most one such group per partition, so the broadcast size is bounded by the
    number of partitions, regardless of data volume.
    """
    first_groups = (
        partitioned_df.groupBy(_RANGE_COLUMN)
        .agg(F.min(_GROUP_COLUMN).alias(_GROUP_COLUMN))
        .select(_GROUP_COLUMN)
    )
    return partitioned_df.join(F.broadcast(first_groups), _GROUP_COLUMN, "left_semi")


def _carried(
    partitioned_df: DataFrame, aggregates: dict[str, WindowAggregate]
) -> DataFrame:
    """Compute the carry-over per group and partition.

    It aggregates the group's preceding partitions, or all of them for a whole-group aggregate.
    """
    partials_df = partitioned_df.groupBy(_GROUP_COLUMN, _RANGE_COLUMN).agg(
        *[spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items()]
    )
    cross_partition_window = Window.partitionBy(_GROUP_COLUMN).orderBy(_RANGE_COLUMN)
    carry_over_columns = []
    for name, spec in aggregates.items():
        frame_end = spec.last_row if spec.last_row == Window.unboundedFollowing else -1
        frame = cross_partition_window.rowsBetween(Window.unboundedPreceding, frame_end)
        carry_over_columns.append(spec.aggregate(name).over(frame).alias(name))
    return partials_df.select(
        _RANGE_COLUMN, _GROUP_COLUMN, F.struct(*carry_over_columns).alias("_carried")
    )


def with_row_number(
    rows: DataFrame, order: Sequence[ColumnOrName], keys: Sequence[str] = ()
) -> DataFrame:
    """Add `ordinal`, the one-based row number within each group."""
    numbered_df = with_window_aggregates(rows, keys, order, ordinal=running_count())
    return numbered_df.withColumn("ordinal", F.col("ordinal").cast("int"))


def rank_distinct_values(
    rows: DataFrame, keys: Sequence[str], value: ColumnOrName
) -> DataFrame:
    """Return one row per group and distinct non-null `value`, as input for `value_at_rank` and `quantile`.

    `n` is the value's frequency, `rank` is the cumulative frequency in ascending
    order, and `size` is the number of non-null values in the group.
    """
    value_counts = (
        rows.select(*keys, column(value).alias("value"))
        .where(F.col("value").isNotNull())
        .groupBy(*keys, "value")
        .agg(F.count("*").alias("n"))
    )
    return with_window_aggregates(
        value_counts,
        keys,
        ["value"],
        rank=running_sum("n"),
        size=group_aggregate(F.sum, "n"),
    )


def value_at_rank(rank: Column) -> Column:
    """Aggregate `rank_distinct_values` output to the value at a one-based rank, counting ties separately."""
    return F.min(F.when(F.col("rank") >= rank, F.col("value")))


def quantile(fraction: float) -> Column:
    """Aggregate `rank_distinct_values` output to the value interpolated at position (size - 1) * fraction.

    The position is kept as a ratio of integers. Floating-point rounding could shift it slightly
    and put a value on the wrong side of a quantile edge.
    """
    numerator, denominator = Fraction(str(fraction)).as_integer_ratio()
    scaled_position = (F.col("size") - 1) * numerator
    lower = F.min(F.when(F.col("rank") * denominator > scaled_position, F.col("value")))
    upper = F.min(
        F.when((F.col("rank") - 1) * denominator >= scaled_position, F.col("value"))
    )
    return lower + (upper - lower) * (
        F.max(scaled_position % denominator) / denominator
    )
