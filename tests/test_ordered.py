import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lintel.operators import ordered
from lintel.sources.tables import create_local_dataframe
from tests.helpers import assert_same_rows, index_by_key, records


@pytest.fixture
def skewed(spark):
    """Return skewed data with a hot key on half of the rows, a null key, many small groups, ties and null values."""
    key = (
        F.when(F.col("id") % 2 == 0, "hot")
        .when(F.col("id") % 3 == 0, None)
        .otherwise((F.col("id") % 97).cast("string"))
    )
    value = F.when(F.col("id") % 11 > 0, (F.xxhash64("id") % 50).cast("double"))
    return spark.range(3_000).select("id", key.alias("key"), value.alias("x"))


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_aggregates_match_native_window_functions(skewed, as_if_large, keys):
    actual_df = ordered.with_window_aggregates(
        skewed,
        keys,
        [F.desc("id")],
        position=ordered.running_count(),
        total=ordered.running_sum("x"),
        record=ordered.running_max("x"),
        previous=ordered.preceding_max(F.struct((-F.col("id")).alias("order"), "x")),
        lowest=ordered.group_aggregate(F.min, "x"),
        size=ordered.group_size(),
    ).withColumn("previous", F.col("previous.x"))
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy(F.desc("id"))
    expected_df = skewed.withColumns(
        {
            "position": F.row_number().over(running_window),
            "total": F.sum("x").over(running_window),
            "record": F.max("x").over(running_window),
            "previous": F.lag("x").over(running_window),
            "lowest": F.min("x").over(group_window),
            "size": F.count("*").over(group_window),
        }
    )
    assert_same_rows(records(actual_df), records(expected_df))


def test_window_aggregates_spread_hot_key_across_partitions(skewed, as_if_large):
    result_df = ordered.with_window_aggregates(
        skewed, ["key"], ["id"], position=ordered.running_count()
    )
    partition_ids = pd.Series(
        row["task"]
        for row in records(result_df.withColumn("task", F.spark_partition_id()))
    )
    assert partition_ids.value_counts(normalize=True).max() < 0.2


def test_quantiles_match_numpy(skewed, as_if_large):
    probabilities = [0.0, 0.2, 0.5, 0.75, 1.0]
    quantiles_df = (
        ordered.rank_distinct_values(skewed, ["key"], "x")
        .groupBy("key")
        .agg(F.array(*map(ordered.quantile, probabilities)).alias("q"))
    )
    rows = records(skewed.where("x IS NOT NULL"))
    for key, row in index_by_key(quantiles_df, "key").items():
        assert row["q"] == pytest.approx(
            np.quantile([r["x"] for r in rows if r["key"] == key], probabilities)
        )


def test_value_at_rank_counts_ties_separately(spark):
    ranked_df = ordered.rank_distinct_values(
        create_local_dataframe(spark, zip([5.0, 1.0, 5.0, 9.0, None]), "x double"),
        [],
        "x",
    )
    assert ranked_df.agg(
        *[ordered.value_at_rank(F.lit(rank)) for rank in range(1, 6)]
    ).first() == (1, 5, 5, 9, None)


def test_window_aggregates_handle_empty_input(spark):
    assert (
        ordered.with_window_aggregates(
            spark.range(0), [], ["id"], position=ordered.running_count()
        ).count()
        == 0
    )
