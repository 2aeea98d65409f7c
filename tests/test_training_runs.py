import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from lintel.models.boosting import Boosting
from lintel.models.price import PriceModel
from lintel.plans import retraining
from lintel.sources.commits import CommitLog, load_table
from lintel.sources.tables import read_table
from tests import brute_force
from tests.helpers import write_table


def format_statuses(outcomes):
    return " ".join(outcome.status for outcome in outcomes)


def test_month_without_unseen_listings_retrains_but_skips_challenger_evaluation(
    spark, small_tables, tmp_path
):
    listings_df = read_table(spark, small_tables, "listings")
    drifted_columns = {
        "surface_m2": F.col("surface_m2") * 9,
        "loaded_at": F.lit("2025-07-15").cast("timestamp"),
    }
    write_table(tmp_path, "listings", listings_df)
    (month,) = retraining.retrain_on_drift(
        spark,
        write_table(
            tmp_path, "recent_listings", listings_df.withColumns(drifted_columns)
        ),
    ).collect()
    assert (month.retrained, month.n_holdout, month.challenger_r2, month.promoted) == (
        True,
        0,
        None,
        False,
    )


def test_retraining_promotes_only_better_challengers_and_updates_reference_data(
    spark, small_tables, tmp_path
):
    months = (
        retraining.retrain_on_drift(spark, small_tables, str(tmp_path))
        .toPandas()
        .sort_values("load_month")
    )
    assert months.cur_size.sum() == len(
        brute_force.read_priced_listings(small_tables, "recent_listings")
    )
    assert not (months.retrained & (months.recommendation == "ok")).any()
    assert months.promoted.any() and months.promoted.equals(
        months.challenger_r2 > months.production_r2
    )
    assert list(months.production_version) == list(1 + months.promoted.cumsum())
    assert list(months.ref_size.diff()[1:] != 0) == list(months.promoted[:-1])
    assert (
        len(list(CommitLog(spark, f"{tmp_path}/production_model").newest_first()))
        == months.production_version.max()
    )
    production_model = PriceModel.load(spark, f"{tmp_path}/production_model")
    assert (
        production_model.preprocessor.n_rows
        == load_table(spark, f"{tmp_path}/reference").count()
    )
