import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lintel.operators.cleaning import clean
from lintel.operators.extraction import sample_rows, filter_listings
from lintel.operators.validation import (
    QualityThresholds,
    ValidationFailed,
    evaluate_expectations,
    validate,
)
from lintel.plans import extraction, quality
from lintel.sources.commits import load_table
from lintel.sources.tables import create_local_dataframe, read_table
from tests.helpers import index_by_key, load_saved_reports, write_table

MINIMAL_LISTING_SCHEMA = "id bigint, prix double, surface_m2 double, ville string"


def get_validation_results(df, thresholds=QualityThresholds()):
    return {rule.rule_name: rule[1:4] for rule in validate(df, thresholds).results}


def test_extract_is_idempotent_and_snapshot_matches_source(
    spark, small_tables, tmp_path
):
    for _ in range(2):
        extraction.extract_stage(spark, small_tables, "listings", str(tmp_path))
    source_df = read_table(spark, small_tables, "listings")
    snapshot_df = load_table(spark, str(tmp_path))
    assert (
        snapshot_df.schema == source_df.schema
        and snapshot_df.count() == source_df.count()
    )
    assert snapshot_df.exceptAll(source_df).isEmpty()


def test_extract_rejects_disallowed_tables_and_reports_missing_and_available_columns(
    spark, small_tables, tmp_path
):
    with pytest.raises(ValueError, match="may not be extracted"):
        extraction.extract_stage(spark, small_tables, "price_model", str(tmp_path))
    write_table(
        tmp_path,
        "listings",
        create_local_dataframe(spark, [(1.0, "x")], "prix double, titre string"),
    )
    with pytest.raises(ValueError, match=r"\['surface_m2', 'ville'\].*'titre'"):
        extraction.extract_listings(spark, str(tmp_path))


def test_filter_values_are_treated_as_literals(spark):
    # Synthetic SQL injection payload.
    payload = "x' OR '1'='1"
    df = create_local_dataframe(
        spark,
        [(2, 1.0, 1.0, "x"), (1, 1.0, 1.0, payload), (3, 1.0, 1.0, None)],
        MINIMAL_LISTING_SCHEMA,
    )
    assert [row.id for row in filter_listings(df, "ville", payload).collect()] == [1]
    assert (
        filter_listings(df, "ville").count()
        == filter_listings(df, None, "x").count()
        == 3
    )
    assert [row.id for row in filter_listings(df, limit=2).collect()] == [1, 2]
    with pytest.raises(ValueError, match="Cannot filter"):
        filter_listings(df, "prix", 1.0)


@pytest.mark.parametrize("size", [0, -1, 2.0, "3", True])
def test_sizes_must_be_positive_integers(spark, size):
    df = create_local_dataframe(spark, [], MINIMAL_LISTING_SCHEMA)
    with pytest.raises(ValueError, match="positive integer"):
        filter_listings(df, limit=size)
    with pytest.raises(ValueError, match="positive integer"):
        sample_rows(df, size)


def test_sample_has_exact_size_is_representative_and_ignores_partitioning(
    spark, tables
):
    listings_df = read_table(spark, tables, "listings")
    full_pdf = listings_df.toPandas()
    sample_pdf = extraction.sample_listings(spark, tables).toPandas()
    assert len(sample_pdf) == 1000 and list(sample_pdf.columns) == listings_df.columns
    assert Counter(sample_pdf.id) <= Counter(full_pdf.id)
    for group_key in (
        lambda pdf: pdf.ville,
        lambda pdf: pdf.loaded_at.dt.to_period("M"),
    ):
        proportion_diffs = (
            group_key(sample_pdf)
            .value_counts(normalize=True)
            .sub(group_key(full_pdf).value_counts(normalize=True), fill_value=0)
        )
        assert proportion_diffs.abs().max() < 0.06
    assert Counter(
        sample_rows(listings_df.repartition(5, "titre"), 1000).toPandas().id
    ) == Counter(sample_pdf.id)


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS id", "1D AS prix", "1D AS surface_m2", "'x' AS ville"
    )
    assert sample_rows(df, 900).where("id = 0").count() == pytest.approx(300, abs=45)
    assert sample_rows(df.limit(7), 900).count() == 7


def test_cleaning_is_idempotent_and_reports_row_counts(spark, small_tables, tmp_path):
    cleaned_df = extraction.clean_listings(spark, small_tables, str(tmp_path))
    (report,) = load_saved_reports(tmp_path, "cleaning_report")
    assert report["n_remaining"] == cleaned_df.count() == clean(cleaned_df).count()
    assert report["n_removed"] + report["n_remaining"] == len(
        pd.read_parquet(f"{small_tables}/listings.parquet")
    )


def test_empty_extract_fails_only_non_empty_rule(spark):
    report = validate(create_local_dataframe(spark, [], MINIMAL_LISTING_SCHEMA))
    assert report.failures("error") == ["non_empty"] and not report.failures("warning")


def test_missing_and_mistyped_columns_fail_validation_without_raising(spark):
    df = create_local_dataframe(
        spark, [("cher", "x"), ("5", "y")], "prix string, `note.libre` string"
    )
    results = get_validation_results(df)
    assert results["required_columns"] == (2, False, "error")
    assert results["dtype_prix"] == (1, False, "error")
    assert results["missing_note.libre"] == (0, True, "info")
    assert (
        index_by_key(evaluate_expectations(df.drop("prix")), "expectation")["has_prix"][
            "n_unexpected"
        ]
        == 1
    )


def test_duplicate_check_compares_full_rows_and_treats_nan_as_null(spark):
    rows = [
        (1, None, 5.0, "x"),
        (1, math.nan, 5.0, "x"),
        (1, 5.0, None, "x"),
        (1, 5.0, None, "y"),
    ]
    assert get_validation_results(
        create_local_dataframe(spark, rows, MINIMAL_LISTING_SCHEMA)
    )["duplicates"] == (1, False, "warning")


@pytest.mark.parametrize(
    ("n_bad", "n_missing", "range_verdict", "missing_verdict"),
    [
        (4, 30, (True, "warning"), (True, "info")),
        (5, 50, (False, "warning"), (False, "warning")),
        (10, 51, (False, "error"), (False, "error")),
    ],
)
def test_rule_results_at_threshold_boundaries(
    spark, n_bad, n_missing, range_verdict, missing_verdict
):
    rows = [
        (n, 999.0 if n < n_bad else 1000.0, 5.0, None if n < n_missing else "")
        for n in range(100)
    ]
    results = get_validation_results(
        create_local_dataframe(spark, rows, MINIMAL_LISTING_SCHEMA)
    )
    assert results["price_range"] == (n_bad, *range_verdict)
    assert results["missing_ville"] == (n_missing, *missing_verdict)


def test_counts_nulls_in_every_column_of_wide_extract(spark):
    wide_df = spark.range(100).select(
        *[F.when(F.col("id") >= n, F.col("id")).alias(f"c{n}") for n in range(70)]
    )
    results = get_validation_results(wide_df)
    assert [results[f"missing_c{n}"][0] for n in range(70)] == list(range(70))


def test_failed_validation_saves_report_before_raising(spark, tables, tmp_path):
    recent_df = read_table(spark, tables, "recent_listings")
    with pytest.raises(ValidationFailed, match="missing_annee_construction"):
        quality.validate_stage(recent_df, str(tmp_path))
    (report,) = load_saved_reports(tmp_path, "validation_report")
    assert not report["passed"]
    assert report["n_passed"] + report["n_failed"] + report["n_warnings"] == len(
        report["results"]
    )
    assert quality.validate_stage(
        recent_df, str(tmp_path), QualityThresholds(missing_error=1.0)
    ).passed
