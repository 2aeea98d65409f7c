"""NumPy and pandas reference implementations of the library's Spark computations."""

from __future__ import annotations

import numpy as np
import pandas as pd

NUMERIC_COLUMNS = ["surface_m2", "nb_chambres", "nb_salles_bain", "etage", "age_bien"]
NUMERIC_COLUMNS += ["surface_x_chambres", "surface_par_chambre", "ratio_chambres_bains"]
LOCATION_COLUMNS = ["ville", "quartier"]


def listings(data_dir: str, table: str = "listings") -> pd.DataFrame:
    """Read deduplicated listings sorted by id, with interaction features, imputed locations and a label."""
    df = (
        pd.read_parquet(f"{data_dir}/{table}.parquet")
        .drop_duplicates("id")
        .set_index("id")
        .sort_index()
    )
    df["surface_x_chambres"] = df.surface_m2 * df.nb_chambres
    df["surface_par_chambre"] = df.surface_m2 / (df.nb_chambres + 1)
    df["ratio_chambres_bains"] = df.nb_chambres / (df.nb_salles_bain + 1)
    df[NUMERIC_COLUMNS] = (
        df[NUMERIC_COLUMNS].astype(float).replace([np.inf, -np.inf], np.nan)
    )
    df[LOCATION_COLUMNS] = df[LOCATION_COLUMNS].fillna("inconnu")
    df["label"] = df.type_bien.fillna("").str.strip().str.lower()
    return df


def read_priced_listings(data_dir: str, table: str = "listings") -> pd.DataFrame:
    df = listings(data_dir, table)
    return df[np.isfinite(df.prix) & (df.prix > 0)]


def read_labelled_listings(data_dir: str, table: str = "listings") -> pd.DataFrame:
    return read_priced_listings(data_dir, table).query("label != ''")


def encode(train_df: pd.DataFrame, df: pd.DataFrame) -> pd.DataFrame:
    """Impute, standardize and one-hot encode `df` into a dense feature matrix using statistics from `train_df`."""
    medians = train_df[NUMERIC_COLUMNS].median()
    imputed_df = train_df[NUMERIC_COLUMNS].fillna(medians)
    scaled_df = (
        df[NUMERIC_COLUMNS].fillna(medians) - imputed_df.mean()
    ) / imputed_df.std(ddof=0).replace(0, 1)
    one_hot = {
        f"{column}_{value}": df[column] == value
        for column in LOCATION_COLUMNS
        for value in sorted(set(train_df[column]))
    }
    return scaled_df.join(pd.DataFrame(one_hot).astype(float))


def add_intercept(matrix: pd.DataFrame | np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(matrix)), matrix])


def fit_ridge(
    matrix: pd.DataFrame | np.ndarray, target: pd.Series | np.ndarray
) -> np.ndarray:
    """Fit a ridge regression and return the intercept followed by the coefficients."""
    design = add_intercept(matrix)
    return np.linalg.solve(
        design.T @ design + np.diag([0] + [1] * matrix.shape[1]),
        design.T @ np.asarray(target),
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_logistic(matrix: pd.DataFrame, labels: pd.Series) -> np.ndarray:
    """Fit L2-regularized logistic regression by damped Newton steps. Returns (1 + n_features, n_classes) weights."""
    design = add_intercept(matrix)
    targets = pd.get_dummies(labels).to_numpy(float)
    n_coefs = design.shape[1]
    n_classes = targets.shape[1]
    penalty = np.array([1e-9] + [1.0] * (n_coefs - 1))

    def objective(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            np.logaddexp.reduce(logits, axis=1).sum()
            - (logits * targets).sum()
            + (penalty @ weights**2).sum() / 2
        )

    weights = np.zeros((n_coefs, n_classes))
    for _ in range(50):
        p = softmax(design @ weights)
        gradient = design.T @ (p - targets) + penalty[:, None] * weights
        if np.abs(gradient).max() < 1e-5:
            return weights
        hessian_blocks = [
            [
                (design.T * (p[:, a] * ((a == b) - p[:, b]))) @ design
                for b in range(n_classes)
            ]
            for a in range(n_classes)
        ]
        step = np.linalg.solve(
            np.block(hessian_blocks) + np.diag(np.tile(penalty, n_classes)),
            gradient.T.ravel(),
        )
        weights = min(
            (
                weights - step.reshape(n_classes, n_coefs).T / 2**n_halvings
                for n_halvings in range(10)
            ),
            key=objective,
        )
    raise AssertionError("Newton's method did not converge")


def r_squared(actual: np.ndarray, predicted: np.ndarray) -> float:
    return 1 - np.sum((actual - predicted) ** 2) / np.sum((actual - actual.mean()) ** 2)


def weighted_f1(actual: pd.Series, predicted: pd.Series) -> float:
    def f1(label: str) -> float:
        is_actual = actual == label
        is_predicted = predicted == label
        return (
            2
            * (is_actual & is_predicted).sum()
            / (is_actual.sum() + is_predicted.sum())
        )

    return sum(
        weight * f1(label)
        for label, weight in actual.value_counts(normalize=True).items()
    )


def psi(reference: np.ndarray, current: np.ndarray) -> float:
    reference, current = (
        np.asarray(sample, float)[np.isfinite(sample)]
        for sample in (reference, current)
    )
    if min(len(reference), len(current)) < 10:
        return 0.0
    edges = np.histogram_bin_edges(np.concatenate([reference, current]), 10)
    r, c = (
        np.maximum(np.histogram(sample, edges)[0], 1e-4)
        for sample in (reference, current)
    )
    return float(
        np.sum((c / c.sum() - r / r.sum()) * np.log((c / c.sum()) / (r / r.sum())))
    )


def ks_distance(reference: np.ndarray, current: np.ndarray) -> float:
    reference, current = (
        np.sort(np.asarray(sample, float)[np.isfinite(sample)])
        for sample in (reference, current)
    )
    points = np.concatenate([reference, current])
    cdfs = [
        np.searchsorted(sample, points, "right") / len(sample)
        for sample in (reference, current)
    ]
    return float(np.abs(cdfs[0] - cdfs[1]).max())
