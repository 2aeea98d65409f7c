import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from lintel.explain.trees import TreeExplainer
from lintel.models import boosting
from lintel.models.boosting import Boosting, fit_boosted_models
from lintel.models.bootstrap import refit_on_resamples, with_resample_counts
from lintel.models.forest import Forest
from lintel.models.preprocessing import BIN_QUANTILES, Preprocessor
from lintel.models.price import PriceModel, LinearTermModel, build_price_training_set
from lintel.models.ridge import Ridge
from lintel.plans.model_inputs import new_rows, load_price_training_rows
from lintel.sources.tables import create_local_dataframe
from tests.helpers import assert_same_rows, get_physical_plan, records

FAST_LEARNERS = [
    Ridge(),
    Forest(n_estimators=5),
    Boosting(n_estimators=6, subsample=0.8),
]


def to_pandas_by_id(df):
    return df.toPandas().set_index("id").sort_index()


def fit_predict_greedy_tree(matrix, residual, depth):
    """Fit a regression tree to a dense matrix by exhaustive split search and return its fitted values."""
    best_mask = None
    best_gain = residual.sum() ** 2 / len(residual) * (1 + 1e-9)
    for values in matrix.T if depth else []:
        for threshold in np.unique(values)[:-1]:
            right_mask = values > threshold
            gain = sum(
                residual[mask].sum() ** 2 / mask.sum()
                for mask in (right_mask, ~right_mask)
            )
            if gain > best_gain:
                best_mask, best_gain = right_mask, gain
    fitted = np.full(len(residual), residual.mean())
    for mask in [] if best_mask is None else (best_mask, ~best_mask):
        fitted[mask] = fit_predict_greedy_tree(matrix[mask], residual[mask], depth - 1)
    return fitted


@pytest.fixture(scope="module")
def training(spark, small_tables):
    return load_price_training_rows(spark, small_tables)


def test_preprocessing_uses_only_allowed_predictors_that_have_values(spark):
    schema = "prix double, log_prix double, type_bien string, surface_m2 double, etage int, age_bien int, ville string"
    areas = [1.0, 2.0, 4.0, 10.0, math.inf]
    preprocessor = Preprocessor.fit(
        create_local_dataframe(
            spark, [(9.0, 9.0, "villa", area, 3, None, None) for area in areas], schema
        )
    )
    imputed_areas = np.array([1, 2, 4, 10, 3])
    assert preprocessor.features().orderBy("ordinal").collect() == [
        (
            "surface_m2",
            0,
            4,
            3.0,
            pytest.approx(imputed_areas.mean()),
            pytest.approx(imputed_areas.std()),
        ),
        ("etage", 1, 5, 3.0, 3.0, 1.0),
        ("ville_inconnu", 2, 5, None, None, None),
    ]
    with pytest.raises(ValueError, match="empty"):
        Preprocessor.fit(create_local_dataframe(spark, [], schema))
    with pytest.raises(ValueError, match="allowed predictor"):
        Preprocessor.fit(spark.range(3))


def test_high_cardinality_ridge_converges_with_small_plan_and_batched_refits(spark):
    df = spark.range(200_000).selectExpr(
        "id", "string(id % 100000) AS ville", "1000D + id % 100000 % 77 AS prix"
    )
    training_set = build_price_training_set(df)
    predictions_df = PriceModel(
        "Ridge", training_set.preprocessor, Ridge().fit(training_set)
    ).predict(df)
    actual = to_pandas_by_id(predictions_df)
    # With two rows per city and an L2 penalty of 1, each city's deviation from the mean shrinks to two thirds.
    np.testing.assert_allclose(
        actual.prediction, (2 * actual.prix + actual.prix.mean()) / 3
    )
    assert len(get_physical_plan(predictions_df)) < 10_000

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "resamples")
    assert (
        len(refit_on_resamples(Ridge(), training_set.where(F.col("id") < 3_000), 30))
        == 30
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("resamples")) < 30


def test_boosting_finds_high_cardinality_split_on_executors(spark, monkeypatch):
    monkeypatch.setattr(boosting, "MAX_FETCHED_CELLS", 0)
    df = spark.range(70_000).selectExpr(
        "id", "lpad(id, 5, '0') AS ville", "if(id = 69999, 1e7, 1e5) AS prix"
    )
    model = PriceModel.fit(df, Boosting(n_estimators=1, learning_rate=1.0, max_depth=2))
    np.testing.assert_allclose(
        to_pandas_by_id(model.predict(df.where("id >= 69998"))).prediction,
        [1e5, 1e7],
        rtol=1e-6,
    )


def test_resamples_are_independent_of_core_count(spark, monkeypatch):
    training_set = build_price_training_set(
        spark.range(5_000).selectExpr(
            "id", "id % 9 AS etage", "1D + abs(hash(id)) % 99 AS prix"
        )
    )
    intercepts = []
    for n_cores in (2, 4):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        intercepts.append(
            [
                predictor.intercept
                for predictor in refit_on_resamples(Ridge(), training_set, 2)
            ]
        )
    np.testing.assert_allclose(*intercepts)


def test_linear_term_model_matches_ridge_predictions(training):
    model = PriceModel.fit(training, Ridge())
    assert_same_rows(
        records(LinearTermModel.from_ridge(model).predict(training)),
        records(model.predict(training)),
    )


@pytest.mark.parametrize("learner", FAST_LEARNERS, ids=lambda learner: learner.name)
def test_predictions_are_unchanged_by_save_load_and_repartitioned_refit(
    spark, small_tables, training, tmp_path, learner
):
    model = PriceModel.fit(training, learner, log_target=True)
    recent_df = new_rows(spark, small_tables)
    model.save(str(tmp_path))
    expected = to_pandas_by_id(model.predict(recent_df))
    assert to_pandas_by_id(
        PriceModel.load(spark, str(tmp_path)).predict(recent_df)
    ).equals(expected)
    refitted_model = PriceModel.fit(training.repartition(3), learner, log_target=True)
    np.testing.assert_allclose(
        to_pandas_by_id(refitted_model.predict(recent_df)).prediction,
        expected.prediction,
    )


@pytest.mark.parametrize("learner", FAST_LEARNERS, ids=lambda learner: learner.name)
@pytest.mark.parametrize("only", ["surface_m2", "ville"])
def test_fits_with_single_predictor(training, learner, only):
    df = training.select("id", "prix", only)
    assert (
        PriceModel.fit(df, learner)
        .predict(df)
        .agg(F.corr("prix", "prediction"))
        .first()[0]
        > 0.2
    )


def test_boosting_matches_exhaustive_greedy_trees_across_many_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr("lintel.models.training_set.MAX_ROWS_PER_TASK", 100)
    monkeypatch.setattr("lintel.models.boosting.CHECKPOINT_INTERVAL", 2)
    monkeypatch.setattr("lintel.models.boosting.REDUCE_FAN_IN", 3)
    df = spark.range(900).selectExpr(
        "id",
        "abs(hash(id, 1)) % 6 AS etage",
        "abs(hash(id, 2)) % 9 AS age_bien",
        "string(abs(hash(id, 3)) % 7) AS ville",
    )
    df = df.withColumn(
        "prix",
        F.expr(
            "100D + etage * age_bien + if(ville = '3', 9 * etage, 0) + hash(id) % 10"
        ),
    )
    pdf = to_pandas_by_id(df)
    matrix = np.column_stack(
        [pdf.etage, pdf.age_bien, *[pdf.ville == city for city in set(pdf.ville)]]
    )
    expected = np.full(len(pdf), pdf.prix.mean())
    for _ in range(5):
        expected += 0.3 * fit_predict_greedy_tree(
            matrix, pdf.prix.to_numpy() - expected, 3
        )
    model = PriceModel.fit(df, Boosting(n_estimators=5, learning_rate=0.3))
    np.testing.assert_allclose(
        to_pandas_by_id(model.predict(df)).prediction, expected, rtol=1e-6
    )


def test_batched_boosting_matches_individual_fits(training):
    full_set = build_price_training_set(training)
    half_set = full_set.where(F.col("id") % 2 == 0)
    base_learner = Boosting(n_estimators=2)
    jobs = [
        (base_learner, full_set),
        (replace(base_learner, n_estimators=4), full_set),
        (replace(base_learner, max_depth=5, subsample=0.5), half_set),
    ]
    for (learner, training_set), batched_model in zip(
        jobs, fit_boosted_models(jobs), strict=True
    ):
        individual_model = learner.fit(training_set)
        assert len(batched_model.rounds) == learner.n_estimators
        np.testing.assert_allclose(
            *[
                to_pandas_by_id(model.apply(full_set.rows).select("id", "output"))
                for model in (batched_model, individual_model)
            ]
        )


def test_boosting_recovers_from_cache_eviction(training, monkeypatch):
    learner = Boosting(n_estimators=5, subsample=0.8)
    original_grow_round = boosting._grow_round
    expected = to_pandas_by_id(PriceModel.fit(training, learner).predict(training))

    def grow_round_then_unpersist(blocks, *args):
        trees = original_grow_round(blocks, *args)
        blocks.unpersist(blocking=True)
        return trees

    monkeypatch.setattr(boosting, "CHECKPOINT_INTERVAL", 3)
    monkeypatch.setattr(boosting, "_grow_round", grow_round_then_unpersist)
    assert to_pandas_by_id(PriceModel.fit(training, learner).predict(training)).equals(
        expected
    )


def test_forest_hyperparameters_affect_node_count(training):
    training_set = build_price_training_set(training)
    base_learner = Forest(n_estimators=1, max_depth=10)
    overrides = [{"max_depth": 3}, {"min_samples_split": 10}, {}, {"n_estimators": 3}]
    node_counts = [
        replace(base_learner, **params).fit(training_set).model.totalNumNodes
        for params in overrides
    ]
    assert node_counts == sorted(set(node_counts))


def test_forest_splits_at_exact_bin_edges_on_large_input(spark):
    df = spark.range(30_000).selectExpr(
        "id", "double(id + 1) AS surface_m2", "double(id + 1000) AS prix"
    )
    model = PriceModel.fit(df, Forest(n_estimators=1, max_depth=12))
    thresholds = sorted(
        node.threshold
        for node in TreeExplainer.of(model).trees[0].values()
        if node.children
    )
    assert thresholds == model.preprocessor.cuts[0]
    leaf_upper_bounds = (
        model.predict(df)
        .groupBy("prediction")
        .agg(F.max("surface_m2").alias("end"))
        .collect()
    )
    assert sorted(row.end for row in leaf_upper_bounds) == [
        math.ceil(30_000 * quantile) for quantile in [*BIN_QUANTILES, 1]
    ]


def test_min_samples_split_skips_small_nodes_but_allows_small_leaves(training):
    full_nodes, pruned_nodes = (
        TreeExplainer.of(
            PriceModel.fit(
                training, Forest(n_estimators=1, min_samples_split=min_samples)
            )
        )
        .trees[0]
        .values()
        for min_samples in (2, 10)
    )
    split_sizes = [
        sorted(node.weight for node in nodes if node.children)
        for nodes in (full_nodes, pruned_nodes)
    ]
    assert split_sizes[0][0] < 10 and split_sizes[1] == [
        n_rows for n_rows in split_sizes[0] if n_rows >= 10
    ]
    assert min(node.weight for node in pruned_nodes) == 1


def test_resamples_match_input_size_and_are_unbiased_across_partitions(spark):
    df = spark.range(25_000, numPartitions=1).union(
        spark.range(25_000, 25_500, numPartitions=3)
    )
    resample_counts = np.stack(
        to_pandas_by_id(with_resample_counts(df, 40)).copies
    ).astype(int)
    assert set(resample_counts.sum(axis=0)) == {25_500}
    assert (resample_counts == 0).mean() == pytest.approx(math.exp(-1), abs=0.003)
    assert resample_counts[25_000:].mean() == pytest.approx(1, abs=0.03)


@pytest.mark.parametrize(
    "learner",
    [Ridge(), Boosting(n_estimators=2, subsample=0.8)],
    ids=lambda learner: learner.name,
)
def test_weighted_rows_match_repeated_rows(training, learner):
    training_set = build_price_training_set(training)
    weighted_df = training_set.rows.withColumn(
        "copies", F.expr("array(1Y, tinyint(pmod(hash(id), 4)))")
    )
    repeated_df = weighted_df.withColumn(
        "copies", F.explode(F.expr("array_repeat(array(1Y), int(copies[1]))"))
    )
    predictors = learner.fit_resamples(replace(training_set, rows=weighted_df), 2)[
        1
    ], learner.fit(replace(training_set, rows=repeated_df))
    np.testing.assert_allclose(
        *[
            to_pandas_by_id(predictor.apply(training_set.rows).select("id", "output"))
            for predictor in predictors
        ],
        rtol=1e-6,
    )


@pytest.mark.parametrize("learner", FAST_LEARNERS, ids=lambda learner: learner.name)
def test_bootstrap_bounds_are_percentiles_of_resample_predictions(training, learner):
    training_set = build_price_training_set(training)
    model = PriceModel(
        learner.name,
        training_set.preprocessor,
        learner.fit(training_set),
        resamples=refit_on_resamples(learner, training_set, 3),
    )
    actual = to_pandas_by_id(model.predict_with_interval(training)).query(
        "prediction >= 0"
    )
    resample_predictions = [
        to_pandas_by_id(
            replace(model, predictor=predictor).predict(training)
        ).prediction[actual.index]
        for predictor in model.resamples
    ]
    assert not resample_predictions[0].equals(resample_predictions[1])
    np.testing.assert_allclose(
        actual.upper_bound,
        np.maximum(actual.prediction, np.quantile(resample_predictions, 0.975, axis=0)),
    )
