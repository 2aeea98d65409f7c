"""Tests for forests of unbounded depth: brute-force parity, execution plan equivalence and hyperparameter search."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from lintel.models import deep_forest
from lintel.models.binned_trees import Bins
from lintel.models.deep_forest import MIN_FORKED_LEVELS, DeepForest
from lintel.models.fitting import fit_all, with_outputs
from lintel.models.price import build_price_training_set
from lintel.models.subtrees import TreeLimits, NodeSplitter
from lintel.plans.model_inputs import load_price_training_rows

UNLIMITED = TreeLimits(math.inf, 2)


@pytest.fixture(scope="module")
def data(spark, small_tables):
    return build_price_training_set(load_price_training_rows(spark, small_tables))


def outputs(data, predictors):
    scored_df = with_outputs(data.rows, list(predictors)).select("id", "outputs")
    return np.array([row.outputs for row in sorted(scored_df.collect())])


def test_subtree_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    bins = Bins([[-1.0, -0.5, 0.0, 0.5, 1.0]] * 2, [4])
    numeric = rng.normal(size=(2, 90))
    categorical = rng.integers(4, size=(1, 90))
    target = rng.normal(size=90)
    conditions = [values > edge for values in numeric for edge in bins.edges[0]] + [
        categorical[0] == n for n in range(4)
    ]

    def predict_brute_force(mask, depth):
        candidate_splits = [
            (mask & right, mask & ~right)
            for right in conditions
            if 0 < (mask & right).sum() < mask.sum()
        ]
        if depth == 4 or mask.sum() < 7 or not candidate_splits:
            return mask * target[mask].mean()
        best_split = min(
            candidate_splits,
            key=lambda split: sum(child.sum() * target[child].var() for child in split),
        )
        return sum(predict_brute_force(child, depth + 1) for child in best_split)

    codes = bins.codes(numeric, categorical)
    expected = predict_brute_force(np.ones(90, dtype=bool), 0)
    for fit_limits, prune_limits in (
        (TreeLimits(4, 7), UNLIMITED),
        (UNLIMITED, TreeLimits(4, 7)),
    ):
        nodes = NodeSplitter(bins, bins.width, fit_limits).grow(
            codes, target + 1j, key=1, depth=0
        )
        assert nodes.outputs(bins, codes, 0, [prune_limits])[0] == pytest.approx(
            expected
        )


def test_unlimited_tree_grows_until_leaves_are_pure():
    bins, target = Bins([], [80]), np.arange(80.0)
    codes = bins.codes(np.zeros((0, 80)), np.arange(80)[None])
    nodes = NodeSplitter(bins, 1, UNLIMITED).grow(codes, target + 1j, key=1, depth=0)
    unpruned, pruned = nodes.outputs(bins, codes, 0, [UNLIMITED, TreeLimits(30, 2)])
    assert unpruned == pytest.approx(target)
    assert len(set(pruned)) == 31


@pytest.mark.parametrize(
    ("max_features", "n_drawn"), [("log2", 6), ("sqrt", 8), (0.5, 32), ("all", 64)]
)
def test_best_feature_is_selected_at_feature_sampling_rate(max_features, n_drawn):
    bins = Bins([], [64])
    target = 100.0 * (np.arange(64) == 5)
    codes = bins.codes(np.zeros((0, 64)), np.arange(64)[None])
    splitter = NodeSplitter(
        bins, DeepForest(max_features=max_features).n_drawn(64), TreeLimits(1, 2)
    )
    keys = [shift << 32 | stride for shift in range(64) for stride in range(32)]
    is_best_split = [
        splitter.grow(codes, target + 1j, key, 0).split[0] == codes[0, 5]
        for key in keys
    ]
    assert splitter.n_drawn == n_drawn
    assert np.mean(is_best_split) == n_drawn / 64


def test_shared_trees_and_distributed_splits_match_separate_fits(data, monkeypatch):
    forests = [
        DeepForest(3, 1, 2, 0.5),
        DeepForest(2, None, 10, 0.5),
        DeepForest(1, 6, 2, 0.5),
    ]
    expected = outputs(data, [forest.fit(data) for forest in forests])
    monkeypatch.setattr("lintel.models.deep_forest.MAX_GATHERED_ROWS", 300)
    shared_predictors = list(fit_all([(forest, data) for forest in forests]).values())
    assert len({predictor.trees for predictor in shared_predictors}) == 1
    assert shared_predictors[0].trees.n_forked > MIN_FORKED_LEVELS
    assert outputs(data, shared_predictors) == pytest.approx(expected)


def test_trees_are_split_across_tasks_even_for_small_inputs(data, monkeypatch):
    forest = DeepForest(3, None, 5, 0.5)
    predictor = forest.fit(data)
    assert (
        predictor.trees.pieces.where(F.size("split") > 1).agg(F.min("depth")).first()[0]
        == 2
    )
    monkeypatch.setattr("lintel.models.deep_forest.MIN_FORKED_LEVELS", 0)
    assert outputs(data, [predictor]) == pytest.approx(
        outputs(data, [forest.fit(data)])
    )


def test_large_node_with_constant_target_becomes_leaf(data, monkeypatch):
    monkeypatch.setattr("lintel.models.deep_forest.MAX_GATHERED_ROWS", 300)
    predictor = DeepForest(n_estimators=2).fit(
        replace(data, rows=data.rows.withColumn("target", F.lit(7.0)))
    )
    assert [subtree.value for subtree in predictor.trees.pieces.collect()] == [
        [7.0],
        [7.0],
    ]


def test_bootstrap_samples_are_scanned_once_per_distributed_level_plus_final_pass(
    spark, monkeypatch
):
    train_df = spark.range(200).selectExpr(
        "id", "id % 16 AS etage", "1D + id % 16 AS prix"
    )
    n_reads = spark.sparkContext.accumulator(0)
    original_resampled = deep_forest._resampled
    sample_sizes = []

    @F.udf("boolean")
    def count_read(_):
        n_reads.add(1)
        return True

    def resample_with_counter(df, seed):
        sample_sizes.append(original_resampled(df, seed).count())
        return original_resampled(df, seed).where(
            count_read.asNondeterministic()("tree")
        )

    monkeypatch.setattr(deep_forest, "_resampled", resample_with_counter)
    trees = DeepForest(n_estimators=2).fit(build_price_training_set(train_df)).trees
    assert n_reads.value == (trees.n_forked + 1) * sum(sample_sizes)
