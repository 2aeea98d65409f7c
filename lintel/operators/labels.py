"""Class labels derived from property types, with label indexing and class balance checks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.columns import PROPERTY_TYPE
from lintel.functions.text import normalize_label
from lintel.operators.cleaning import deduplicate_listings, has_valid_price
from lintel.operators.ordered import running_count, with_window_aggregates, running_sum
from lintel.sources.workspace import materialize

# Classes are imbalanced when the minority-to-majority size ratio is below this threshold.
IMBALANCE_RATIO = 0.5
MAX_NEIGHBOURS = 5


def select_labelled_listings(
    listings: DataFrame, columns: Iterable[str] = ()
) -> DataFrame:
    """Return id, `label` and the given columns for deduplicated listings with a valid price and a property type."""
    labelled_df = listings.where(has_valid_price()).withColumn(
        "label", normalize_label(PROPERTY_TYPE)
    )
    return deduplicate_listings(
        labelled_df.where(F.col("label") != ""), ["label", *columns]
    )


def build_class_table(df: DataFrame) -> DataFrame:
    """Return each label's zero-based `class_index`, row count (`size`) and cumulative row count (`end`)."""
    class_sizes = df.groupBy("label").agg(F.count("*").alias("size"))
    indexed_df = with_window_aggregates(
        class_sizes, [], ["label"], class_index=running_count(), end=running_sum("size")
    )
    return materialize(indexed_df.withColumn("class_index", F.col("class_index") - 1))


def collect_class_sizes(df: DataFrame) -> dict[str, int]:
    """Collect the row count of each label to the driver, sorted by label.

    Intended only for a classifier's label index. Use `build_class_table` elsewhere.
    """
    return dict(sorted(df.groupBy("label").count().collect()))


def can_classify(class_sizes: dict[str, int]) -> bool:
    """Return whether there are at least two classes, each with enough rows for validation."""
    return len(class_sizes) >= 2 and min(class_sizes.values()) >= 2


def build_label_index(train_df: DataFrame, eval_df: DataFrame) -> DataFrame:
    """Index the training labels, count each label in both sets and flag whether a classifier can be evaluated."""
    combined_df = train_df.select("label", F.lit(True).alias("trains")).union(
        eval_df.select("label", F.lit(False))
    )
    counts = combined_df.groupBy("label").agg(
        F.count_if("trains").alias("n_train"),
        F.count_if(~F.col("trains")).alias("n_eval"),
    )
    in_training = F.col("n_train") > 0
    indexed_df = with_window_aggregates(
        counts, [], ["label"], n_known=running_sum(in_training.cast("int"))
    )
    enabled_df = indexed_df.where(in_training).agg(
        (F.count("*") >= 2) & (F.min("n_train") >= 2) & (F.sum("n_eval") > 0)
    )
    return indexed_df.select(
        "label",
        F.when(in_training, F.col("n_known") - 1).cast("int").alias("class_index"),
        "n_train",
        "n_eval",
        enabled_df.scalar().alias("classification_enabled"),
    )


def should_oversample(
    minority_size: int, majority_size: int, force: bool = False
) -> bool:
    """Return whether to oversample. Interpolation needs two rows per class, even with `force`."""
    return minority_size >= 2 and (
        force or minority_size / majority_size < IMBALANCE_RATIO
    )


def get_neighbour_count(minority_size: int) -> int:
    """Return the number of same-class nearest neighbours that oversampling draws from."""
    return max(1, min(MAX_NEIGHBOURS, minority_size - 1))


def compute_class_balance(df: DataFrame, force: bool = False) -> DataFrame:
    """Compute each label's count and percentage before and after oversampling, and whether it would be applied."""
    class_sizes = materialize(df.groupBy("label").agg(F.count("*").alias("n_before")))
    n_classes, *size_stats = class_sizes.agg(
        F.count("*"), F.min("n_before"), F.max("n_before"), F.sum("n_before")
    ).first()
    minority_size, majority_size, n_rows = size_stats if n_classes else (1, 1, 1)
    oversample = should_oversample(minority_size, majority_size, force)
    n_after = F.lit(majority_size).cast("bigint") if oversample else F.col("n_before")
    return class_sizes.withColumns(
        {
            "pct_before": 100.0 * F.col("n_before") / n_rows,
            "n_after": n_after,
            "pct_after": 100.0
            * n_after
            / (majority_size * n_classes if oversample else n_rows),
            "imbalance_ratio": F.lit(minority_size / majority_size),
            "applied": F.lit(oversample),
            "k_neighbors": F.lit(get_neighbour_count(minority_size)),
        }
    )
