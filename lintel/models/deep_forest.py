"""Random forest regression with unlimited depth, with the trees stored in a DataFrame.

`Forest` is limited to depth 30 and holds every node in one process, but a fully grown forest has
more nodes than training rows. As in PLANET (Panda et al. 2009), large nodes are split using
histograms aggregated by Spark, and the subtree of each sufficiently small node is grown in a single
task. Both methods produce the same splits. The subtrees stay in a DataFrame, and rows are joined
to it for scoring.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from itertools import accumulate
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lintel.functions.basics import explode_records, total
from lintel.functions.randomness import random_bits, uniform
from lintel.functions.vectors import matrix_to_arrow, arrow_to_matrix
from lintel.models.binned_trees import Bins, Histogram
from lintel.models.forest import Forest
from lintel.models.subtrees import LEAF, TreeLimits, TreeNodes, NodeSplitter
from lintel.models.training_set import TrainingSet
from lintel.operators.sizing import broadcast_if_small, spread
from lintel.sources.workspace import materialize

# Maximum rows of a node loaded into one task. Affects the execution plan, never the result.
MAX_GATHERED_ROWS = 100_000
# The top levels always use distributed splits, so that no task loads a tree's entire bootstrap sample.
MIN_FORKED_LEVELS = 2

# Each record is either a complete subtree or a single node whose `fork` (split) references two child records.
_SPLIT_FIELDS = {
    "predictor": pa.int32(),
    "first": pa.int32(),
    "last": pa.int32(),
    "left": pa.int64(),
    "right": pa.int64(),
}
_SUBTREE_SCHEMA = pa.schema(
    {
        "tree": pa.int32(),
        "node": pa.int64(),
        "depth": pa.int32(),
        "split": pa.list_(pa.int32()),
        "weight": pa.list_(pa.float32()),
        "value": pa.list_(pa.float64()),
        "gain": pa.list_(pa.float32()),
        "fork": pa.struct(_SPLIT_FIELDS),
    }
)
_NODE_KEY = ["tree", "node"]


@dataclass(frozen=True)
class DeepForest(Forest):
    """Random forest regressor supporting unlimited depth. `max_features` is 'all', 'sqrt', 'log2' or a fraction."""

    max_depth: int | None = None

    @property
    def limits(self) -> TreeLimits:
        """The stopping criteria for tree growth."""
        return TreeLimits(self.max_depth or math.inf, self.min_samples_split)

    def n_drawn(self, n_features: int) -> int:
        """Return the number of candidate features to sample for each split."""
        counts_by_strategy = {
            "all": n_features,
            "sqrt": math.sqrt(n_features),
            "log2": math.log2(n_features),
        }
        return max(
            1,
            int(
                counts_by_strategy[self.max_features]
                if self.max_features in counts_by_strategy
                else self.max_features * n_features
            ),
        )

    def fit(self, data: TrainingSet) -> DeepForestPredictor:
        """Fit a regressor."""
        return fit_nested([self], data)[0]


@dataclass(frozen=True, eq=False)
class TreeTable:
    """Fitted trees stored as subtrees (`pieces`), with distributed splits in the first `n_forked` levels.

    `mean` is the mean of the training target.
    """

    bins: Bins
    pieces: DataFrame
    n_forked: int
    mean: float

    def with_outputs(
        self, encoded_df: DataFrame, forests: dict[str, DeepForest]
    ) -> DataFrame:
        """Add a prediction column for each forest sharing these trees. Rows with identical bin codes are scored once."""
        binned_df = _with_bin_codes(encoded_df, self.bins)
        limits = [forest.limits for forest in forests.values()]
        largest_forest = max(forests.values(), key=lambda forest: forest.n_estimators)
        rows = _assign_root_nodes(
            materialize(spread(binned_df.select("_codes").distinct(), "_codes")),
            largest_forest,
        )
        mean_cols = [
            F.avg(
                F.when(F.col("tree") < forest.n_estimators, F.col("outputs")[index])
            ).alias(name)
            for index, (name, forest) in enumerate(forests.items())
        ]
        predictions_df = (
            self._through_subtrees(self._through_forks(rows, limits), limits)
            .groupBy("_codes")
            .agg(*mean_cols)
        )
        # Fall back to the mean, since with very few training rows every tree's bootstrap sample can be empty.
        return (
            binned_df.join(predictions_df, "_codes", "left")
            .fillna(self.mean, list(forests))
            .drop("_codes")
        )

    def _through_forks(self, rows: DataFrame, cuts: Sequence[TreeLimits]) -> DataFrame:
        """Route rows to their subtrees. For each limit in `cuts`, `outputs` is the node value if it stops early, else NaN."""
        rows = rows.withColumn("outputs", F.array_repeat(F.lit(math.nan), len(cuts)))
        for depth in range(self.n_forked):
            splits_df = _get_root_nodes(
                self.pieces.where((F.col("depth") == depth) & F.isnotnull("fork"))
            )
            stop_conditions = [
                F.lit(depth >= limits.max_depth)
                | (F.col("weight") < limits.min_samples_split)
                for limits in cuts
            ]
            values = F.array(
                *[
                    F.coalesce(F.when(should_stop, F.col("value")), F.lit(math.nan))
                    for should_stop in stop_conditions
                ]
            )
            rows = rows.join(splits_df, _NODE_KEY, "left").withColumn(
                "outputs", F.zip_with("outputs", values, F.nanvl)
            )
            rows = _route_to_children(rows)
        return materialize(rows) if self.n_forked else rows

    def _through_subtrees(
        self, rows: DataFrame, cuts: Sequence[TreeLimits]
    ) -> DataFrame:
        """Fill in the remaining `outputs`. Skewed subtrees are salted and replicated to bound the rows per task."""
        bins = self.bins

        def score_subtree(group: pa.Table, subtree: pa.Table) -> pa.Table:
            if not (group.num_rows and subtree.num_rows):
                return group.select(["tree", "_codes", "outputs"]).slice(0, 0)
            nodes = TreeNodes(
                *[subtree[name][0].values.to_numpy() for name in TreeNodes._fields]
            )
            subtree_outputs = nodes.outputs(
                bins,
                arrow_to_matrix(group["_codes"]),
                subtree["depth"][0].as_py(),
                cuts,
            )
            existing_outputs = arrow_to_matrix(group["outputs"])
            outputs = matrix_to_arrow(
                np.where(np.isnan(existing_outputs), subtree_outputs, existing_outputs)
            )
            return group.select(["tree", "_codes"]).append_column("outputs", outputs)

        salt_counts_df = rows.groupBy(*_NODE_KEY).agg(
            F.ceil(F.count("*") / MAX_GATHERED_ROWS).alias("n_parts")
        )
        salt_counts_df = broadcast_if_small(materialize(salt_counts_df))
        salted_key = F.struct(*_NODE_KEY, "number").alias("part")
        salted_df = rows.join(salt_counts_df, _NODE_KEY).withColumn(
            "number", F.pmod(F.xxhash64("_codes"), "n_parts")
        )
        replicated_df = self.pieces.join(salt_counts_df, _NODE_KEY).withColumn(
            "number", F.expr("explode(sequence(0, n_parts - 1))")
        )
        return (
            spread(salted_df.select(salted_key, "tree", "_codes", "outputs"), "part")
            .groupBy("part")
            .cogroup(
                spread(
                    replicated_df.select(
                        salted_key.alias("copy"), "depth", *TreeNodes._fields
                    ),
                    "copy",
                ).groupBy("copy")
            )
            .applyInArrow(
                score_subtree, "tree int, _codes array<int>, outputs array<double>"
            )
        )


@dataclass(frozen=True)
class DeepForestPredictor:
    """Predictor that uses shared `trees`, truncated according to the hyperparameters of `forest`."""

    trees: TreeTable
    forest: DeepForest

    def apply(self, encoded_df: DataFrame) -> DataFrame:
        """Add predictions as the `output` column."""
        return self.trees.with_outputs(encoded_df, {"output": self.forest})

    def importances(self, n_features: int) -> list[float]:
        """Return each feature's share of the squared error reduction across all splits of the untruncated trees."""
        splits_df = self.trees.pieces.select(
            F.inline(F.arrays_zip("split", "gain"))
        ).where(F.col("split") != LEAF)
        split_bins, split_gains = (
            splits_df.groupBy("split").sum("gain").toArrow().columns
        )
        gains = np.bincount(
            self.trees.bins.ordinals[split_bins.to_numpy()],
            split_gains.to_numpy(),
            n_features,
        )
        return (gains / (gains.sum() or 1)).tolist()

    def save(self, folder: str) -> dict[str, Any]:
        """Write the subtrees as Parquet and return the model metadata."""
        trees = self.trees
        trees.pieces.write.parquet(folder)
        metadata = {
            "bins": asdict(trees.bins),
            "n_forked": trees.n_forked,
            "mean": trees.mean,
        }
        return {"kind": "deep_forest", "forest": asdict(self.forest), **metadata}

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, forest: dict, bins: dict, **shape: Any
    ) -> DeepForestPredictor:
        """Load a predictor from the Parquet files and metadata produced by `save`."""
        subtrees_df = spark.read.schema(from_arrow_schema(_SUBTREE_SCHEMA)).parquet(
            folder
        )
        return cls(TreeTable(Bins(**bins), subtrees_df, **shape), DeepForest(**forest))


def fit_nested(
    forests: Sequence[DeepForest], data: TrainingSet
) -> list[DeepForestPredictor]:
    """Fit forests with the same `max_features` and seed at the cost of one, since each is a truncation of the largest."""
    if data.n_classes:
        raise ValueError("A deep forest learns numbers, not classes")
    depths = [forest.max_depth for forest in forests]
    largest_forest = replace(
        forests[0],
        n_estimators=max(forest.n_estimators for forest in forests),
        max_depth=None if None in depths else max(depths),
        min_samples_split=min(forest.min_samples_split for forest in forests),
    )
    trees = _grow_trees(largest_forest, data)
    return [DeepForestPredictor(trees, forest) for forest in forests]


def _grow_trees(forest: DeepForest, data: TrainingSet) -> TreeTable:
    bins = Bins(data.preprocessor.cuts, data.preprocessor.place_sizes)
    splitter = NodeSplitter(bins, forest.n_drawn(bins.width), forest.limits)
    binned_df = materialize(
        spread(_with_bin_codes(data.rows, bins).select("id", "_codes", "target"))
    )
    n_rows, mean = binned_df.agg(F.count("*"), F.avg("target")).first()
    # Per-tree rows are never materialized: each level routes the single stored copy through the splits again.
    rows = _resampled(_assign_root_nodes(binned_df, forest), forest.seed)
    levels = []
    while n_rows > (
        max_rows := MAX_GATHERED_ROWS if len(levels) >= MIN_FORKED_LEVELS else 0
    ):
        large_node_rows = rows
        if levels:
            large_nodes_df = materialize(
                _get_child_nodes(levels[-1]).where(F.col("n_rows") > max_rows)
            )
            if large_nodes_df.isEmpty():
                break
            large_node_rows = rows.join(
                broadcast_if_small(large_nodes_df), _NODE_KEY, "left_semi"
            )
        levels.append(
            materialize(_split_large_nodes(large_node_rows, splitter, len(levels)))
        )
        in_large_leaf = F.isnotnull("weight") & F.isnull("fork")
        rows = _route_to_children(
            rows.join(_get_root_nodes(levels[-1]), _NODE_KEY, "left").where(
                ~in_large_leaf
            )
        )
    subtrees_df = materialize(
        reduce(
            DataFrame.union,
            [level_df.drop("sizes") for level_df in levels],
            _grow_subtrees(rows, splitter),
        )
    )
    return TreeTable(bins, subtrees_df, len(levels), mean)


def _with_bin_codes(encoded_df: DataFrame, bins: Bins) -> DataFrame:
    @F.arrow_udf("array<int>")
    def bin_codes_udf(numbers: pa.Array, slots: pa.Array) -> pa.Array:
        return matrix_to_arrow(
            bins.codes(arrow_to_matrix(numbers), arrow_to_matrix(slots)).astype(
                np.int32
            )
        )

    return encoded_df.withColumn("_codes", bin_codes_udf("numbers", "slots"))


def _assign_root_nodes(rows: DataFrame, forest: DeepForest) -> DataFrame:
    exploded_df = rows.withColumn(
        "tree", F.explode(F.sequence(F.lit(0), F.lit(forest.n_estimators - 1)))
    )
    return exploded_df.withColumns(
        {"node": random_bits("root", "tree", seed=forest.seed), "depth": F.lit(0)}
    )


def _resampled(rows: DataFrame, seed: int) -> DataFrame:
    """Draw a Poisson(1) bootstrap count, `copies`, for each row in each tree, and drop rows with a count of zero."""
    poisson_cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(16))
    resample_count = total(
        (F.col("draw") >= threshold).cast("int") for threshold in poisson_cdf
    )
    sampled_df = rows.withColumn(
        "draw", uniform("resample", "id", "tree", seed=seed)
    ).where(F.col("draw") >= math.exp(-1))
    return sampled_df.select(
        *_NODE_KEY, "depth", "_codes", "target", resample_count.alias("copies")
    )


def _grow_subtrees(rows: DataFrame, splitter: NodeSplitter) -> DataFrame:
    """Grow the complete subtree of each small node within a single task."""

    def grow_subtree(group: pa.Table) -> pa.Table:
        sums = group["copies"].to_numpy() * (group["target"].to_numpy() + 1j)
        node_id = group["node"][0].as_py()
        depth = group["depth"][0].as_py()
        return _build_subtree_table(
            group,
            depth,
            splitter.grow(arrow_to_matrix(group["_codes"]), sums, node_id, depth),
        )

    return (
        spread(rows, "node")
        .groupBy(*_NODE_KEY)
        .applyInArrow(grow_subtree, from_arrow_schema(_SUBTREE_SCHEMA))
    )


def _split_large_nodes(
    rows: DataFrame, splitter: NodeSplitter, depth: int
) -> DataFrame:
    """Split each large node using its per-bin histogram. `sizes` holds the left and right child row counts."""

    def split_node(group: pa.Table) -> pa.Table:
        bins = group["bin"].to_numpy()
        n_rows = group["n_rows"].to_numpy()
        histogram = Histogram.of(
            bins, group["total"].to_numpy() + 1j * group["n"].to_numpy()
        )
        nodes, children = splitter.split(histogram, group["node"].to_numpy()[:1], depth)
        predictor, first_bin, last_bin = splitter.bins.splits(nodes.split)[
            :, 0
        ].tolist()
        split_values = [predictor, first_bin, last_bin, *children.tolist()]
        node_table = _build_subtree_table(
            group,
            depth,
            nodes,
            (
                dict(zip(_SPLIT_FIELDS, split_values, strict=True))
                if len(children)
                else None
            ),
        )
        n_right = n_rows[(bins >= first_bin) & (bins <= last_bin)].sum()
        n_left = n_rows[splitter.bins.splits(bins)[0] == predictor].sum() - n_right
        return node_table.append_column("sizes", pa.array([[n_left, n_right]]))

    grouped_by_bin = rows.withColumn("bin", F.explode("_codes")).groupBy(
        *_NODE_KEY, "bin"
    )
    histograms_df = grouped_by_bin.agg(
        *map(
            F.expr,
            ["sum(copies * target) AS total", "sum(copies) AS n", "count(*) AS n_rows"],
        )
    )
    schema = _SUBTREE_SCHEMA.append(pa.field("sizes", pa.list_(pa.int64())))
    return histograms_df.groupBy(*_NODE_KEY).applyInArrow(
        split_node, from_arrow_schema(schema)
    )


def _get_child_nodes(level_df: DataFrame) -> DataFrame:
    """Return the child nodes of the splits from `_split_large_nodes`, with their `n_rows`."""
    children = [
        {"node": F.col("fork")[side], "n_rows": F.col("sizes")[index]}
        for index, side in enumerate(["left", "right"])
    ]
    return level_df.where(F.isnotnull("fork")).select("tree", explode_records(children))


def _build_subtree_table(
    group: pa.Table, depth: int, nodes: TreeNodes, fork: dict[str, int] | None = None
) -> pa.Table:
    arrays = {
        name: matrix_to_arrow(values[:, None])
        for name, values in nodes._asdict().items()
    }
    columns = {name: group[name][:1] for name in _NODE_KEY} | {
        "depth": [depth],
        **arrays,
        "fork": [fork],
    }
    return pa.table(columns, _SUBTREE_SCHEMA)


def _get_root_nodes(subtrees_df: DataFrame) -> DataFrame:
    roots_df = subtrees_df.selectExpr(
        *_NODE_KEY, "fork", "weight[0] AS weight", "value[0] AS value"
    )
    return broadcast_if_small(materialize(roots_df))


def _route_to_children(rows: DataFrame) -> DataFrame:
    """Route each row that is joined to a split (`fork`) to the left or right child node."""
    goes_right = F.col("_codes")[F.col("fork.predictor")].between(
        F.col("fork.first"), F.col("fork.last")
    )
    child = F.when(goes_right, F.col("fork.right")).otherwise(F.col("fork.left"))
    updated_cols = {
        "node": F.coalesce(child, "node"),
        "depth": F.col("depth") + F.isnotnull("fork").cast("int"),
    }
    return rows.withColumns(updated_cols).drop("fork", "weight", "value")
