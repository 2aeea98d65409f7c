import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lintel.explain import trees
from lintel.explain.trees import TreeExplainer
from lintel.models.boosting import Boosting
from lintel.models.forest import Forest
from lintel.models.price import PriceModel
from lintel.plans.model_inputs import load_price_training_rows


def exact_shapley_values(players, value_fn):
    """Compute exact Shapley values by enumerating all coalitions."""
    return {
        player: sum(
            (value_fn({*coalition, player}) - value_fn(set(coalition)))
            / (len(players) * math.comb(len(players) - 1, size))
            for size in range(len(players))
            for coalition in combinations(set(players) - {player}, size)
        )
        for player in players
    }


def expected_output(tree, values, coalition, node_id=0):
    node = tree[node_id]
    if not node.children:
        return node.value
    if node.feature in coalition:
        return expected_output(
            tree,
            values,
            coalition,
            node.children[int(values[node.feature] > node.threshold)],
        )
    return sum(
        tree[child].weight
        / node.weight
        * expected_output(tree, values, coalition, child)
        for child in node.children
    )


def read_csv_output(output_dir):
    return pd.concat(
        pd.read_csv(path, keep_default_na=False)
        for path in sorted(output_dir.rglob("*.csv"))
    )


def assert_additivity(contributions):
    totals = contributions.groupby("id").agg(
        {"contribution": "sum", "base_value": "first", "prediction": "first"}
    )
    np.testing.assert_allclose(
        totals.contribution + totals.base_value, totals.prediction, rtol=1e-8, atol=1e-4
    )


@pytest.mark.parametrize(
    "learner",
    [Boosting(n_estimators=6), Forest(n_estimators=3, max_depth=4)],
    ids=lambda learner: learner.name,
)
def test_tree_contributions_match_exact_shapley_values(spark, small_tables, learner):
    train_df = load_price_training_rows(spark, small_tables).withColumn(
        "prix", F.col("prix") * F.length(F.coalesce("ville", F.lit("x")))
    )
    model = PriceModel.fit(train_df, learner)
    sample_df = train_df.orderBy(F.desc("prix")).limit(6)
    explainer = TreeExplainer.of(model)
    contributions = explainer.explain(sample_df).toPandas()
    assert_additivity(contributions)
    assert dict(
        zip(contributions.id, contributions.prediction, strict=True)
    ) == pytest.approx(
        dict(model.predict(sample_df).select("id", "prediction").collect())
    )
    assert (
        contributions[contributions.predictor == "ville"].contribution.abs().max() > 0
    )

    feature_names = dict(
        model.preprocessor.features().select("ordinal", "feature").collect()
    )
    for row in model.preprocessor.encode(sample_df).collect():
        actual = (
            contributions[contributions.id == row.id]
            .set_index("predictor")
            .contribution
        )
        expected, values = dict.fromkeys(actual.index, 0.0), np.zeros(
            model.preprocessor.width
        )
        values[: len(row.numbers)], values[np.add(row.slots, len(row.numbers))] = (
            row.numbers,
            1,
        )
        for tree in explainer.trees:
            players = {node.feature for node in tree.values() if node.children}
            for ordinal, shap_value in exact_shapley_values(
                players, lambda coalition: expected_output(tree, values, coalition)
            ).items():
                expected[
                    (
                        feature_names[ordinal]
                        if feature_names[ordinal] in expected
                        else feature_names[ordinal].partition("_")[0]
                    )
                ] += shap_value
        assert actual.to_dict() == pytest.approx(expected, abs=1e-3)


class InteractionModel:
    """Price model with a three-way interaction, whose Shapley values low-order coalitions can only approximate."""

    @staticmethod
    def price(row):
        return (
            row["surface_m2"] * row["nb_chambres"] * row["etage"]
            + row["age_bien"] * row["nb_salles_bain"]
        )

    def predict(self, df):
        return df.withColumn("prediction", self.price(df))


def test_batched_pattern_lookup_matches_per_row_contributions():
    rng = np.random.default_rng(2)
    tree = {
        node_id: trees.Node(rng.integers(1, 9), rng.normal(size=3))
        for node_id in range(63, 127)
    }
    for node_id in reversed(range(63)):
        children = 2 * node_id + 1, 2 * node_id + 2
        tree[node_id] = trees.Node(
            sum(tree[child].weight for child in children),
            0.0,
            node_id % 7,
            rng.normal(),
            children,
        )
    leaves = list(trees._iter_leaves(tree, 0, {}, range(7)))
    values = rng.normal(size=(7, 300))
    feature_to_predictor = {feature: min(feature, 4) for feature in range(7)}
    batched = trees._compute_shapley_values(leaves, values, feature_to_predictor)
    for row in range(5):
        exact = exact_shapley_values(
            range(7), lambda coalition: expected_output(tree, values[:, row], coalition)
        )
        by_predictor = [
            sum(
                exact[feature]
                for feature in exact
                if feature_to_predictor[feature] == predictor
            )
            for predictor in range(5)
        ]
        single_row = trees._compute_shapley_values(
            leaves, values[:, [row]], feature_to_predictor
        )
        np.testing.assert_allclose(batched[1:6, :, row], by_predictor, atol=1e-12)
        np.testing.assert_allclose(batched[:, :, [row]], single_row, atol=1e-12)
