"""Tests for the boosting data layout, which balances work across tasks because each pass waits for the slowest."""

import numpy as np

from lintel.models import boosting
from lintel.models.fitting import with_outputs
from lintel.models.price import build_price_training_set


def test_fit_many_on_shared_folds_matches_separate_fits(spark):
    df = spark.range(900).selectExpr(
        "id", "id % 9 AS etage", "int(id / 200) AS part", "9D + hash(id) % 8 AS prix"
    )
    data = build_price_training_set(df)
    learner = boosting.Boosting(n_estimators=2, subsample=0.8)
    fold_sets = [[0], [0, 2], [2, 3, 4], [0]]
    separate_models = boosting.fit_boosted_models(
        [(learner, data.where(data.rows.part.isin(folds))) for folds in fold_sets]
    )
    outputs = np.array(
        [
            row.outputs
            for row in with_outputs(
                data.rows, learner.fit_many(data, fold_sets) + separate_models
            ).collect()
        ]
    )
    np.testing.assert_allclose(*np.hsplit(outputs, 2))
