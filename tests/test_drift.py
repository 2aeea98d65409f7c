import math

import numpy as np
import pandas as pd
import pytest

from lintel.columns import NUMERIC_COLUMNS
from lintel.operators.drift import (
    DriftThresholds,
    compute_categorical_drift,
    compute_numeric_drift,
    approx_ks_distance,
)
from lintel.operators.drift_reports import psi_trend, get_retraining_decisions
from lintel.plans import drift
from lintel.sources.commits import load_table
from lintel.sources.tables import create_local_dataframe, read_reports
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    index_by_key,
    records,
    load_saved_reports,
    session_settings,
)


def make_listings_df(spark, seed, size, surface, rooms, age, cities):
    rng = np.random.default_rng(seed)
    columns = {
        "surface_m2": rng.normal(*surface, size).clip(20, 500),
        "nb_chambres": rng.integers(*rooms, size).astype(float),
        "age_bien": rng.normal(*age, size).clip(0, 80),
        "ville": rng.choice(cities, size),
    }
    return spark.createDataFrame(pd.DataFrame(columns))


@pytest.fixture(scope="module")
def markets(spark):
    cities = ["Nord", "Centre", "Sud"]
    return {
        "reference": make_listings_df(
            spark, 42, 500, (100, 25), (1, 6), (15, 8), cities
        ),
        "similar": make_listings_df(
            spark, 99, 200, (102, 26), (1, 6), (15.5, 8), cities
        ),
        "shifted": make_listings_df(
            spark, 77, 200, (250, 60), (4, 7), (2, 1), ["Est", "Ouest"]
        ),
    }


def test_reports_accumulate_and_trigger_retraining(spark, markets, tmp_path):
    stable_report, drifted_report = (
        drift.check_drift(markets["reference"], markets[name], f"{tmp_path}/model")
        for name in ("similar", "shifted")
    )
    assert (
        stable_report["recommendation"],
        stable_report["n_drifted"],
        stable_report["dataset_psi"],
    ) == ("ok", 0, pytest.approx(0.039847, abs=1e-6))
    assert (
        drifted_report["recommendation"],
        drifted_report["n_drifted"],
        drifted_report["n_features_checked"],
    ) == ("retrain", 4, 4)
    assert {row["feature"]: row["statistic"] for row in stable_report["features"]}[
        "ville"
    ] == pytest.approx(2.017935, abs=1e-6)

    reports_df = read_reports(spark, str(tmp_path))
    (decision,), (trend,) = records(get_retraining_decisions(reports_df)), records(
        psi_trend(reports_df)
    )
    assert (decision["n_reports"], decision["triggered"]) == (2, True)
    assert (trend["psi_history"], trend["psi_trend"]) == (
        [stable_report["dataset_psi"], drifted_report["dataset_psi"]],
        "increasing",
    )


def test_applies_custom_thresholds_and_skips_missing_features(markets, tmp_path):
    current_df = markets["similar"].drop("age_bien")
    report = drift.check_drift(
        markets["reference"],
        current_df,
        str(tmp_path),
        limits=DriftThresholds(psi_warning=0.035),
    )
    assert (
        report["n_features_checked"],
        report["warning_features"],
        report["recommendation"],
    ) == (3, ["surface_m2"], "monitor")


@pytest.mark.parametrize(
    ("shift", "recommendation"), [(0.0, "ok"), (0.38, "monitor"), (1.0, "retrain")]
)
def test_prediction_drift_alone_changes_recommendation(
    spark, tmp_path, shift, recommendation
):
    values = np.random.default_rng(1).normal(size=4000)
    dfs = (
        spark.createDataFrame(
            pd.DataFrame(
                {"surface_m2": values, "prediction": (values + offset).clip(-2.5, 2.5)}
            )
        )
        for offset in (0, shift)
    )
    report = drift.check_drift(*dfs, str(tmp_path))
    assert (
        report["recommendation"],
        report["n_features_checked"],
        report["dataset_psi"],
    ) == (recommendation, 1, 0)


def test_id_and_free_text_columns_are_not_monitored_by_default(spark, tmp_path):
    df = spark.range(400).selectExpr(
        "id", "string(id) AS titre", "id % 5 AS etage", "string(id % 4) AS ville"
    )
    report = drift.check_drift(
        df.where("id < 200"), df.where("id >= 200"), str(tmp_path)
    )
    assert (report["recommendation"], report["n_features_checked"]) == ("ok", 2)


def test_truncated_report_counts_and_saves_all_findings(
    spark, markets, tmp_path, monkeypatch
):
    monkeypatch.setattr("lintel.operators.drift.MAX_LISTED_FINDINGS", 1)
    report = drift.check_drift(markets["reference"], markets["shifted"], str(tmp_path))
    assert (report["n_drifted"], len(report["features"]), report["recommendation"]) == (
        4,
        1,
        "retrain",
    )
    assert load_table(spark, f"{tmp_path}/findings").count() == 4


def test_report_with_duplicate_json_key_parses_under_default_session_config(spark):
    body = '{"recommendation": "ok", "note": 1, "note": 2}'
    reports_df = create_local_dataframe(
        spark,
        [("f/1.json", "f", body)],
        "report_path string, folder string, body string",
    )
    with session_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        assert not get_retraining_decisions(reports_df).first().triggered


def test_constant_sparse_and_empty_features_are_stable(spark):
    schema = "same double, sparse double, nothing double, one string, rare string"
    reference_df = create_local_dataframe(
        spark, [(1.0, float(n), math.nan, "a", "a") for n in range(20)], schema
    )
    current_df = create_local_dataframe(
        spark,
        [
            (1.0, 99.0 if n < 9 else math.inf, None, "a", "b" if n < 4 else None)
            for n in range(12)
        ],
        schema,
    )
    numeric_drift = index_by_key(
        compute_numeric_drift(reference_df, current_df, ["same", "sparse", "nothing"]),
        "feature",
    )
    assert {
        name: (row["n_cur"], row["psi"], row["ks"], row["severity"])
        for name, row in numeric_drift.items()
    } == {
        "same": (12, 0, 0, "stable"),
        "sparse": (9, 0, None, "stable"),
        "nothing": (0, 0, None, "stable"),
    }
    categorical_drift = records(
        compute_categorical_drift(reference_df, current_df, ["one", "rare"])
    )
    assert [
        (row["chi2"], row["p_value"], row["severity"]) for row in categorical_drift
    ] == [(0, 1, "stable")] * 2


def test_rolling_reference_drift_matches_pandas_implementation(spark, tables, tmp_path):
    reference_name, reference_pdf, expected = (
        "listings",
        pd.read_parquet(f"{tables}/listings.parquet"),
        [],
    )
    recent_pdf = pd.read_parquet(f"{tables}/recent_listings.parquet")
    for month, month_pdf in recent_pdf.groupby(
        recent_pdf.loaded_at.dt.strftime("%Y-%m")
    ):
        psi = float(
            np.mean(
                [
                    brute_force.psi(reference_pdf[feature], month_pdf[feature])
                    for feature in NUMERIC_COLUMNS
                ]
            )
        )
        sizes = {"ref_size": len(reference_pdf), "cur_size": len(month_pdf)}
        expected.append(
            {
                "load_month": month,
                "reference_name": reference_name,
                **sizes,
                "dataset_psi": psi,
                "replaced": psi > 0.2,
            }
        )
        if psi > 0.2:
            reference_name, reference_pdf = month, month_pdf
    assert_same_rows(
        records(drift.rolling_reference_drift(spark, tables, str(tmp_path))), expected
    )
    assert reference_name != "listings" and load_table(
        spark, f"{tmp_path}/reference"
    ).count() == len(reference_pdf)
    assert [
        report["load_month"] for report in load_saved_reports(tmp_path, "drift_report")
    ] == [row["load_month"] for row in expected]


def test_approx_ks_distance_is_within_error_bound_with_and_without_ties(spark):
    def make_sample_df(size, salt, scale):
        value_expr = f"abs(hash(id, {salt})) / 2e9 * {scale}"
        return spark.range(size, numPartitions=16).selectExpr(
            f"{value_expr} AS smooth",
            f"floor({value_expr} * 4) AS tied",
            "if(id < 9, id, NULL) AS few",
        )

    reference_df = make_sample_df(150_000, 1, 1.0)
    current_df = make_sample_df(40_000, 2, 1.07)
    actual = index_by_key(
        approx_ks_distance(reference_df, current_df, ["smooth", "tied", "few"]),
        "feature",
    )
    reference_df = reference_df.toPandas()
    current_df = current_df.toPandas()
    for name in ("smooth", "tied"):
        assert actual[name]["ks"] == pytest.approx(
            brute_force.ks_distance(reference_df[name], current_df[name]), abs=0.003
        )
    assert actual["few"] == {"feature": "few", "n_ref": 9, "n_cur": 9, "ks": None}


def test_approx_ks_matches_exact_ks(spark, tables):
    approx, exact = (
        index_by_key(job(spark, tables), "feature")
        for job in (drift.approx_ks_by_feature, drift.numeric_drift_by_feature)
    )
    assert len(approx) == 9
    for name in approx.keys() & exact.keys():
        assert approx[name] == pytest.approx(
            {column: exact[name][column] for column in approx[name]}, abs=0.003
        )
