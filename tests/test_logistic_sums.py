"""Check the logistic model's per-term-pair sums against a dense matrix reference."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa

from lintel.models import logistic


def test_batch_sums_match_dense_reference_with_one_sort_per_slot_pair(monkeypatch):
    rng, n_rows = np.random.default_rng(0), 300
    ordinals = [
        [0, 1, 2, *sorted(3 + rng.permutation(8)[: 2 + row % 3])]
        for row in range(n_rows)
    ]
    values = [rng.random(len(terms)) for terms in ordinals]
    target = rng.integers(2, size=n_rows)
    weights = rng.normal(size=(12, 2))
    dense = np.zeros((n_rows, 12))
    for row, terms, term_values in zip(dense, ordinals, values, strict=True):
        row[0], row[np.add(terms, 1)] = 1, term_values
    batch = pa.record_batch(
        [target, ordinals, values], ["target", "ordinals", "values"]
    )
    monkeypatch.setattr(np, "argsort", Mock(wraps=np.argsort))
    pairs, sums = logistic._compute_batch_sums(batch, weights, 4)
    assert np.argsort.call_count <= 10

    prob = 1 / (1 + np.exp(dense @ (weights[:, 0] - weights[:, 1])))
    loss = -np.log(np.where(target, prob, 1 - prob))
    gradient = prob - target
    hessian = prob * (1 - prob)
    row_stats = np.column_stack([loss, -gradient, gradient, hessian, -hessian, hessian])
    expected = np.einsum(
        "na,nb,ab,nm->abm", dense, dense, np.triu(np.ones((12, 12))), row_stats
    ).reshape(-1, 6)
    actual = np.zeros_like(expected)
    np.add.at(actual, pairs, sums)
    np.testing.assert_allclose(actual, expected, atol=1e-10)
