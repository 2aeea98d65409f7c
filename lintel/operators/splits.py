"""Train, calibration and test splits, and cross-validation folds. Rows must have unique ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.functions.basics import first_match, total
from lintel.functions.randomness import SEED, random_bits, uniform
from lintel.operators.ordered import running_count, group_size, with_window_aggregates

N_FOLDS = 5
CALIBRATION_FRACTION = 0.2
MIN_ROWS_TO_CALIBRATE = 12


def is_calibration_row(seed: int = SEED) -> Column:
    """Return whether a row is in the random 20% of training data reserved for interval calibration."""
    return uniform("calibration", "id", seed=seed) < CALIBRATION_FRACTION


def with_split(
    df: DataFrame, test_fraction: float = 0.2, calibrate: bool = True, seed: int = SEED
) -> DataFrame:
    """Add `split`: 'test' for a random fraction, optionally 'calibration' for 20% of the rest, else 'train'.

    The assignment is deterministic per id, so a listing stays in its split as the table grows.
    """
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"The test share must lie strictly between 0 and 1, not {test_fraction}"
        )
    split_conditions = {"test": uniform("test", "id", seed=seed) < test_fraction}
    if calibrate:
        split_conditions["calibration"] = is_calibration_row(seed)
    return df.withColumn("split", first_match(split_conditions, "train"))


def validate_split_sizes(df: DataFrame, calibrate: bool = True) -> dict[str, int]:
    """Return the row count of each split from `with_split`, raising ValueError if there are too few rows."""
    sizes = {"train": 0, "calibration": 0, "test": 0} | dict(
        df.groupBy("split").count().collect()
    )
    if sum(sizes.values()) < 2:
        raise ValueError("At least 2 rows are needed for a split")
    if calibrate and sizes["train"] + sizes["calibration"] < MIN_ROWS_TO_CALIBRATE:
        raise ValueError(
            f"Calibration needs at least {MIN_ROWS_TO_CALIBRATE} rows beside the test set"
        )
    return sizes


def with_sequential_folds(df: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Add a zero-based `position` in id order and a contiguous `fold`. Remainder rows go to the first folds."""
    numbered_df = with_window_aggregates(
        df, [], ["id"], position=running_count(), size=group_size()
    )
    position = F.col("position") - 1
    size = F.col("size")
    fold_starts = [
        fold * F.floor(size / n_folds) + F.least(F.lit(fold), size % n_folds)
        for fold in range(1, n_folds)
    ]
    fold = total((position >= start).cast("int") for start in fold_starts)
    return numbered_df.withColumns({"position": position, "fold": fold}).drop("size")


def with_stratified_folds(
    df: DataFrame, n_folds: int, label_col: str = "label", seed: int = SEED
) -> DataFrame:
    """Add `fold`, assigning each label's rows to folds round-robin in random order."""
    fold = ((F.col("position") - 1) % n_folds).cast("int")
    return (
        _with_random_position(df, label_col, "folds", seed)
        .withColumn("fold", fold)
        .drop("position", "size")
    )


def with_holdout(
    df: DataFrame, fraction: float = 0.15, label_col: str = "label", seed: int = SEED
) -> DataFrame:
    """Add `held_out`, marking a stratified sample rounded to whole rows. At least one row per label is not held out."""
    holdout_size = F.least(F.round(F.col("size") * fraction), F.col("size") - 1)
    shuffled_df = _with_random_position(df, label_col, "holdout", seed)
    return shuffled_df.withColumn("held_out", F.col("position") <= holdout_size).drop(
        "position", "size"
    )


def _with_random_position(
    df: DataFrame, label_col: str, salt: str, seed: int
) -> DataFrame:
    order = [random_bits(salt, "id", seed=seed), "id"]
    return with_window_aggregates(
        df, [label_col], order, position=running_count(), size=group_size()
    )
