import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lintel.operators.features import with_row_features, with_temporal_features
from lintel.operators.geography import fit_location_prices, with_location_prices
from lintel.operators.splits import (
    validate_split_sizes,
    with_sequential_folds,
    with_stratified_folds,
    with_holdout,
    with_split,
)
from lintel.plans import featurization, splitting
from lintel.plans.featurization import PreparedSplits
from lintel.sources.commits import load_table
from lintel.sources.tables import create_local_dataframe, read_table
from tests import brute_force
from tests.helpers import index_by_key


def test_split_fractions_hold_overall_and_per_city_and_month(spark, tables):
    listings = brute_force.read_priced_listings(tables)
    listings["split"] = (
        splitting.split_listings(spark, tables).toPandas().set_index("id").split
    )
    groups = [
        listings,
        *(
            subset
            for key in (listings.ville, listings.loaded_at.dt.strftime("%Y%m"))
            for _, subset in listings.groupby(key)
        ),
    ]
    assert listings.split.notna().all()
    for group in groups:
        for name, fraction in {"train": 0.64, "calibration": 0.16, "test": 0.2}.items():
            assert abs(
                (group.split == name).sum() - fraction * len(group)
            ) <= 3 * math.sqrt(len(group))


def test_split_rejects_invalid_fractions_and_too_few_rows(spark):
    for fraction in (0, 1):
        with pytest.raises(ValueError, match="strictly between"):
            with_split(spark.range(100), fraction)
    with pytest.raises(ValueError, match="At least 2"):
        validate_split_sizes(with_split(spark.range(1)))
    with pytest.raises(ValueError, match="Calibration needs"):
        validate_split_sizes(with_split(spark.range(11)))
    assert (
        validate_split_sizes(
            with_split(spark.range(11), calibrate=False), calibrate=False
        )["calibration"]
        == 0
    )


@pytest.mark.parametrize("n_rows", [3, 10, 13])
def test_sequential_folds_assign_remainder_to_first_folds(spark, n_rows):
    folds_df = with_sequential_folds(
        spark.range(n_rows).selectExpr("id * id AS id").repartition(3)
    ).orderBy("id")
    expected = [
        fold
        for fold, indices in enumerate(np.array_split(range(n_rows), 5))
        for _ in indices
    ]
    assert [row.fold for row in folds_df.collect()] == expected


def test_stratified_folds_are_balanced_shuffled_and_independent_of_partitioning(
    spark, tables, as_if_large
):
    folds_df = splitting.assign_stratified_folds(spark, tables)
    folds_pdf = folds_df.toPandas().set_index("id").sort_index()
    assert folds_pdf.label.equals(
        brute_force.read_labelled_listings(tables).label
    ) and set(folds_pdf.n_folds) == {5}
    fold_sizes = folds_pdf.groupby(["label", "fold"]).size().unstack()
    assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1)).max() <= 1
    assert (folds_pdf.fold.diff() == 0).mean() == pytest.approx(0.2, abs=0.03)
    repartitioned_pdf = (
        with_stratified_folds(folds_df.select("id", "label").repartition(3), 5)
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    assert repartitioned_pdf.fold.equals(folds_pdf.fold)


def test_holdout_is_stratified_and_keeps_a_training_row_per_label(spark, tables):
    counts = (
        splitting.stratified_holdout(spark, tables)
        .toPandas()
        .groupby("label")
        .held_out.agg(["sum", "size"])
    )
    assert ((counts["sum"] - 0.15 * counts["size"]).abs() < 1).all()
    assert (
        with_holdout(
            create_local_dataframe(spark, [(1, "a")], "id bigint, label string"), 0.9
        )
        .first()
        .held_out
        is False
    )


def test_features_with_missing_source_columns_are_skipped(spark):
    df = create_local_dataframe(
        spark,
        [(1, 2, 1, True, "cher")],
        "id int, nb_chambres int, nb_salles_bain int, jardin boolean, categorie_prix string",
    )
    (row,) = with_temporal_features(with_row_features(df, F.lit(True))).collect()
    assert row.asDict() == {
        "id": 1,
        "nb_chambres": 2,
        "nb_salles_bain": 1,
        "jardin": True,
        "ratio_chambres_bains": 1.0,
        "score_luxe": 1,
    }


def test_tied_cities_share_a_rank_and_unseen_cities_rank_last(spark):
    schema = "ville string, prix double"
    location_prices = fit_location_prices(
        create_local_dataframe(
            spark, [("a", 9.0), ("b", 8.0), ("b", 10.0), ("", 1.0), (None, 2.0)], schema
        )
    )
    new_df = create_local_dataframe(
        spark, [(city, None) for city in ("a", "b", "", "A", None)], schema
    )
    ranks = {
        row.ville: (row.ville_rang_prix, row.ville_prix_mean)
        for row in with_location_prices(new_df, location_prices).collect()
    }
    assert ranks == {
        "a": (1.5, 9),
        "b": (1.5, 9),
        "": (3, 1),
        "A": (4, 8),
        None: (4, 8),
    }
    null_city_prices = fit_location_prices(
        create_local_dataframe(spark, [(None, 2.0)], schema)
    )
    assert {
        row.ville_rang_prix
        for row in with_location_prices(new_df, null_city_prices).collect()
    } == {999}


def test_featurized_splits_use_training_prices_only(spark, tables, tmp_path):
    actual = (
        featurization.featurize_listings(spark, tables, str(tmp_path))
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    listings = brute_force.read_priced_listings(tables)
    assert actual.index.equals(listings.index)
    train = listings[actual.split == "train"]
    city_prices = train[train.ville != "inconnu"].groupby("ville").prix
    ranks = city_prices.median().rank(ascending=False)
    expected = {
        "ville_prix_median": listings.ville.map(city_prices.median()).fillna(
            train.prix.median()
        ),
        "ville_prix_mean": listings.ville.map(city_prices.mean()).fillna(
            train.prix.median()
        ),
        "ville_rang_prix": listings.ville.map(ranks).fillna(ranks.max() + 1),
        "region_prix_median": listings.region.map(
            train.groupby("region").prix.median()
        ).fillna(train.prix.median()),
        "log_prix": np.log1p(listings.prix).where(actual.split == "train"),
        "surface_par_chambre": listings.surface_par_chambre,
    }
    for name, values in expected.items():
        np.testing.assert_allclose(actual[name], values, err_msg=name)

    saved_splits = PreparedSplits.load(spark, f"{tmp_path}/sets")
    derived_columns = {
        "trimestre",
        "est_weekend",
        "jours_depuis_annonce",
        "log_prix_par_m2",
    }
    assert set(saved_splits.test.columns) >= {
        *read_table(spark, tables, "listings").columns,
        *derived_columns,
    }
    assert index_by_key(
        load_table(spark, f"{tmp_path}/place_prices"), "geo_level", "place"
    )["global", "all"]["n_rows"] == len(train)


def test_disabled_calibration_writes_empty_split_with_same_schema(
    spark, small_tables, tmp_path
):
    featurization.featurize_stage(
        read_table(spark, small_tables, "listings"), str(tmp_path), calibrate=False
    )
    splits = PreparedSplits.load(spark, f"{tmp_path}/sets")
    assert (
        splits.calibration.isEmpty()
        and splits.calibration.schema == splits.train.schema
    )


def test_approximate_medians_are_within_rank_error(spark, tmp_path):
    df = spark.range(200_000).selectExpr(
        "id",
        "if(id % 3 = 0, 'hot', string(id % 50)) AS ville",
        "exp(hash(id) / 1e9) AS prix",
    )
    df.write.parquet(f"{tmp_path}/listings.parquet")
    actual = index_by_key(
        featurization.approx_city_medians(spark, str(tmp_path)), "ville"
    )
    for city, prices in df.toPandas().groupby("ville").prix:
        assert (actual[city]["n_rows"], actual[city]["prix_mean"]) == (
            len(prices),
            pytest.approx(prices.mean()),
        )
        assert (prices <= actual[city]["prix_median"]).mean() == pytest.approx(
            0.5, abs=0.001
        )
