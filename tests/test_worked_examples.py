"""Test jobs on small synthetic datasets against hand-calculated results."""

import json
import math
from datetime import UTC, datetime

import pytest

from lintel.plans import (
    feature_store,
    monitoring,
    price_evaluation,
    serving,
    type_evaluation,
)
from lintel.sources.tables import (
    FEATURE_VALUE_SCHEMA,
    LISTING_SCHEMA,
    PRICE_PREDICTION_SCHEMA,
    TRAINING_RUN_SCHEMA,
)
from tests.helpers import (
    assert_same_rows,
    make_dataframe,
    records,
    load_saved_reports,
    write_table,
)

SCHEMAS = {
    "listings": LISTING_SCHEMA,
    "recent_listings": LISTING_SCHEMA,
    "price_predictions": PRICE_PREDICTION_SCHEMA,
    "feature_values": FEATURE_VALUE_SCHEMA,
    "training_runs": TRAINING_RUN_SCHEMA,
    "drift_reports": "report_path string, folder string, body string",
    "price_model": "term string, weight double, fill double, center double, spread double",
    "feature_writes": """write_id bigint, group_name string, version string, written_at timestamp,
        overwrites boolean, features array<string>, description string""",
    "type_predictions": """prediction_id bigint, listing_id bigint, model_version string, predicted_at timestamp,
        type_bien string, predicted string, scores array<struct<label: string, probability: double>>""",
}


def utc_day(day):
    return datetime(2024, 1, day, tzinfo=UTC)


def rows_to_dicts(columns, rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def assert_rows(result_df, columns, *expected_rows):
    assert_same_rows(
        records(result_df.select(*columns.split())),
        rows_to_dicts(columns, expected_rows),
    )


@pytest.fixture
def given(spark, tmp_path):
    """Return a function that writes a table from rows and constant columns, then returns the data directory."""

    def write_input_table(table_name, columns, *rows, **constants):
        merged_rows = [constants | row for row in rows_to_dicts(columns, rows)]
        return write_table(
            tmp_path,
            table_name,
            make_dataframe(spark, SCHEMAS[table_name], merged_rows),
        )

    return write_input_table


@pytest.fixture
def classified(given):
    """Write predictions for three villas and two riads, with a duplicate, an unknown type and a zero-support class."""

    def make_scores(villa_prob):
        return rows_to_dicts(
            "label probability",
            [("villa", villa_prob), ("riad", 1 - villa_prob), ("ferme", 0.0)],
        )

    return given(
        "type_predictions",
        "prediction_id type_bien predicted scores",
        (1, "villa", "villa", make_scores(0.875)),
        (1, "villa", "villa", make_scores(0.875)),
        (2, " VILLA ", "villa", make_scores(0.75)),
        (3, "villa", "riad", make_scores(0.25)),
        (4, "riad", "villa", make_scores(0.75)),
        (5, "riad", "Riad", make_scores(0.125)),
        (6, "studio", "villa", make_scores(1.0)),
        model_version="m",
    )


def test_confusion_matrix_includes_all_class_pairs_and_unknown_predicted_labels(
    spark, classified
):
    classes = ("villa", "riad", "ferme")
    counts = {(actual, predicted): 0 for actual in classes for predicted in classes}
    counts |= {
        ("villa", "villa"): 2,
        ("villa", "riad"): 1,
        ("riad", "villa"): 1,
        ("riad", "Riad"): 1,
    }
    result_df = type_evaluation.confusion_matrix(spark, classified)
    assert_rows(
        result_df,
        "actual predicted n_rows",
        *[(*pair, count) for pair, count in counts.items()],
    )


def test_classes_without_true_positives_or_support_score_zero(spark, classified):
    assert_rows(
        type_evaluation.per_class_report(spark, classified),
        "label support n_predicted class_precision class_recall class_f1",
        ("villa", 3, 3, 2 / 3, 2 / 3, 2 / 3),
        ("riad", 2, 1, 0.0, 0.0, 0.0),
        ("ferme", 0, 0, 0.0, 0.0, 0.0),
    )


def test_roc_curve_groups_tied_scores_into_one_threshold(spark, classified):
    assert_rows(
        type_evaluation.roc_curve_points(spark, classified),
        "label threshold fpr tpr",
        ("villa", 0.875, 0.0, 1 / 3),
        ("villa", 0.75, 0.5, 2 / 3),
        ("villa", 0.25, 0.5, 1.0),
        ("villa", 0.125, 1.0, 1.0),
        ("riad", 0.875, 0.0, 0.5),
        ("riad", 0.75, 1 / 3, 0.5),
        ("riad", 0.25, 2 / 3, 1.0),
        ("riad", 0.125, 1.0, 1.0),
    )


def test_roc_auc_gives_tied_pairs_half_weight(spark, classified):
    expected_auc = (4 + 0.5) / 6
    assert_rows(
        type_evaluation.roc_auc_by_class(spark, classified),
        "label n_positive n_negative auc weighted_auc",
        ("villa", 3, 2, expected_auc, expected_auc),
        ("riad", 2, 3, expected_auc, expected_auc),
        ("ferme", 0, 5, None, expected_auc),
    )


def test_point_in_time_join_uses_latest_features_as_of_prediction_time(spark, given):
    given(
        "feature_values",
        "id group_name version written_at features",
        (9, "property_base", "v1", utc_day(2), '{"surface_m2": 50, "nb_chambres": 1}'),
        (2, "property_base", "v1", utc_day(4), '{"surface_m2": 60, "nb_chambres": 2}'),
        (
            3,
            "property_base",
            "v1",
            utc_day(4),
            '{"surface_m2": 70, "nb_chambres": NaN}',
        ),
        (4, "property_base", "v2", utc_day(3), '{"surface_m2": 999}'),
        (5, "pricing", "v1", utc_day(3), '{"prix": 1000}'),
        (6, "pricing", "v1", utc_day(5), '{"prix": 20'),
        entity_id=7,
    )
    predictions = [(day, 7, utc_day(day)) for day in (1, 3, 4, 4, 5)]
    data_dir = given(
        "price_predictions",
        "prediction_id listing_id predicted_at",
        *predictions,
        (6, 8, utc_day(6)),
    )
    assert_rows(
        feature_store.point_in_time_features(spark, data_dir),
        "prediction_id base_written_at surface_m2 nb_chambres pricing_written_at asking_prix",
        (1, None, None, None, None, None),
        (3, utc_day(2), 50.0, 1.0, utc_day(3), 1000.0),
        (4, utc_day(4), 70.0, None, utc_day(3), 1000.0),
        (5, utc_day(4), 70.0, None, utc_day(5), None),
        (6, None, None, None, None, None),
    )


def test_training_column_uses_only_first_feature_group_containing_it(spark, given):
    given(
        "feature_writes",
        "write_id group_name written_at overwrites",
        (1, "pricing", utc_day(2), True),
        version="v1",
    )
    data_dir = given(
        "feature_values",
        "id group_name entity_id written_at features",
        (1, "property_base", 1, utc_day(1), '{"surface_m2": 50, "etage": 2}'),
        (2, "property_base", 2, utc_day(1), '{"surface_m2": "80"}'),
        (3, "amenities", 2, utc_day(1), '{"etage": 9, "piscine": true}'),
        (4, "amenities", 3, utc_day(1), '{"piscine": false}'),
        (5, "geographic", 1, utc_day(1), json.dumps({"ville": "Fès"})),
        (6, "pricing", 1, utc_day(1), '{"prix": 100}'),
        (7, "pricing", 2, utc_day(2), '{"prix": 200, "surface_m2": 81}'),
        version="v1",
    )
    assert_rows(
        feature_store.assemble_training_set(spark, data_dir),
        "entity_id surface_m2 etage ville piscine garage prix",
        (1, 50.0, 2.0, "Fès", None, None, None),
        (2, None, None, None, True, None, 200.0),
    )


def test_residual_bins_are_left_closed_and_last_bin_includes_upper_edge(spark, given):
    rows = [
        (i, "wide", 99 - residual)
        for i, residual in enumerate([0.0, 0.5, 1.0, 44.0, 45.0, math.nan])
    ]
    rows.append((9, "flat", -201.0))
    data_dir = given(
        "price_predictions",
        "prediction_id model_version prediction",
        *rows,
        prix=99.0,
        dataset="test",
    )
    result_df = price_evaluation.residual_histograms(spark, data_dir)
    assert result_df.count() == 2 * 2 * 45
    assert_rows(
        result_df.where(
            "n_rows > 0 AND (measure = 'residual' OR model_version = 'flat')"
        ),
        "model_version measure bin bin_low n_rows",
        ("wide", "residual", 0, 0.0, 2),
        ("wide", "residual", 1, 1.0, 1),
        ("wide", "residual", 44, 44.0, 2),
        ("flat", "residual", 22, 299.5 + 22 / 45, 1),
        ("flat", "relative_pct", 22, 99.5 + 22 / 45, 1),
    )


def test_errors_by_city_counts_each_test_prediction_once(spark, given):
    given("listings", "id ville", (1, "Rabat"), (1, "Rabat"), (2, None), (3, "rabat"))
    data_dir = given(
        "price_predictions",
        "prediction_id listing_id dataset prix prediction",
        (1, 1, "test", 100.0, 110.0),
        (1, 1, "test", 100.0, 110.0),
        (2, 1, "test", 300.0, 230.0),
        (3, 1, "live", 300.0, 0.0),
        (4, 2, "test", 100.0, 200.0),
        (5, 404, "test", 200.0, 100.0),
        (6, 3, "test", 100.0, 95.0),
        model_version="m",
    )
    assert_rows(
        price_evaluation.errors_by_city(spark, data_dir),
        "ville n_rows mae rmse r2 alert",
        ("Rabat", 2, 40.0, 50.0, 0.75, False),
        ("inconnu", 2, 100.0, 100.0, -3.0, True),
        ("rabat", 1, 5.0, 5.0, None, False),
    )


def test_interval_report_counts_each_invalid_prediction_once(spark, given, tmp_path):
    rows = [
        (i, "calibration", 100.0, prediction)
        for i, prediction in enumerate([100.0, 100.0, None, math.inf])
    ]
    rows += [(5, "live", None, 70.0), (6, "live", None, -1.0), (7, "test", None, 70.0)]
    data_dir = given(
        "price_predictions",
        "prediction_id dataset prix prediction",
        *rows,
        *rows,
        model_version="m",
    )
    result_df = price_evaluation.conformal_intervals(
        spark, data_dir, str(tmp_path / "output")
    )
    assert_rows(
        result_df,
        "prediction_id radius lower_bound upper_bound",
        (5, 0.0, 70.0, 70.0),
        (6, 0.0, None, None),
    )
    (report,) = load_saved_reports(tmp_path, "interval_report")
    assert (report["n_calibration_left_out"], report["n_zero_width"]) == (2, 1)


def test_each_serving_rule_shifts_price_by_its_model_term(spark, given):
    terms = (
        ("intercept", 1000.0),
        ("nb_chambres", 10.0),
        ("ville_Rabat", 400.0),
        ("quartier_Autre Secteur", -8.0),
    )
    given("price_model", "term weight", *terms, fill=3.0, center=0.0, spread=1.0)
    listings = (1, " rabat", None, None), (2, "Rabat", "Agdal", 2)
    data_dir = given(
        "recent_listings", "id ville quartier nb_chambres", *listings, *listings
    )
    assert_rows(
        serving.train_serve_skew(spark, data_dir),
        "serving_rule n_rows n_changed mean_shift mean_abs_shift max_abs_shift",
        ("rooms", 2, 1, -15.0, 15.0, 30.0),
        ("quartier", 2, 1, -4.0, 4.0, 8.0),
        ("ville", 2, 1, 200.0, 200.0, 400.0),
        ("all", 2, 1, 181.0, 181.0, 362.0),
    )


def test_model_does_not_beat_baseline_with_equal_score(spark, given):
    metrics = {
        "regression": {"R2": 0.5, "MAE": 10},
        "baselines_reg": {
            "mean": {"R2": 0, "MAE": 30},
            "median": {"R2": 0.5},
            "broken": {"R2": math.nan},
        },
        "classification": {"F1": 0.75},
        "baselines_clf": {"commonest": {"F1": 0.5}, "quoted": {"F1": "0.9"}},
    }
    data_dir = given(
        "training_runs",
        "run_id results",
        ("a", json.dumps(metrics)),
        ("b", json.dumps(metrics)[:-1]),
    )
    assert_rows(
        monitoring.runs_versus_baselines(spark, data_dir),
        "run_id task baseline score_gain mae_gain beaten beats_best",
        ("a", "regression", "mean", 0.5, 20.0, True, False),
        ("a", "regression", "median", 0.0, None, False, False),
        ("a", "classification", "commonest", 0.25, None, True, True),
    )


def test_latest_drift_report_does_not_fall_back_when_latest_is_malformed(spark, given):
    stats = rows_to_dicts(
        "feature statistic",
        [("etage", math.nan), ("ville", 0.1), ("prix", 0.3), ("age_bien", 0.1)],
    )
    body = json.dumps({"features": stats})
    reports = (
        ("a/1", "a", "{"),
        ("a/2", "a", body),
        ("b/1", "b", body),
        ("b/2", "b", "{"),
    )
    assert_rows(
        monitoring.latest_drift_report(
            spark, given("drift_reports", "report_path folder body", *reports)
        ),
        "report_path n_reports ordinal feature statistic",
        ("a/2", 2, 1, "prix", 0.3),
        ("a/2", 2, 2, "ville", 0.1),
        ("a/2", 2, 3, "age_bien", 0.1),
        ("a/2", 2, 4, "etage", None),
    )


def test_drift_trend_preserves_history_order_across_partitions(
    spark, given, as_if_large, monkeypatch
):
    monkeypatch.setattr("lintel.operators.drift_reports.REPORTS_PER_STRETCH", 7)
    history = [i * 37 % 101 / 100 for i in range(100)]
    bodies = [
        json.dumps(
            {"dataset_psi": psi, "recommendation": "retrain" if psi > 0.9 else "ok"}
        )
        for psi in history
    ]
    reports = [(f"busy/{i:03d}", "busy", body) for i, body in enumerate([*bodies, "{"])]
    data_dir = given(
        "drift_reports",
        "report_path folder body",
        *reversed(reports),
        ("lone/1", "lone", bodies[0]),
    )
    assert_rows(
        monitoring.drift_trend(spark, data_dir),
        "folder n_reports psi_history psi_trend retrain_triggered",
        ("busy", 100, history, "increasing", 10),
    )
