"""Depth-limited random forests, trained level by level from histograms aggregated in Spark.

MLlib's forests visit every one-hot slot of every row, for every tree and level. A row falls in
only one bin per predictor, so here a level costs the same with a thousand categories as with two.
Each pass aggregates the rows of each partition by tree, node and bin, shuffles the histograms by
tree, and selects each tree's splits on the executors. Only the new nodes are collected. Below the
roots, only the smaller child of each split is aggregated: its sibling is derived by subtraction
from the parent's histogram, which is kept in a DataFrame.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.randomness import SEED
from lintel.functions.vectors import matrix_to_arrow, arrow_to_matrix
from lintel.models.binned_trees import Bins
from lintel.models.forest_tasks import (
    ForestSplits,
    NodeSplitter,
    pack_sums,
    split_gain,
    sum_by_cell,
    unpack_sums,
)
from lintel.models.packed_rows import FeatureBundle, bundled, warm_up_allocator
from lintel.models.subtrees import LEAF
from lintel.models.training_set import TrainingSet
from lintel.sources.workspace import materialize

# Depth limit used when `max_depth` is not set. `DeepForest` has no such limit.
MAX_TREE_DEPTH = 30


@dataclass(frozen=True, eq=False)
class ForestModel(ForestSplits):
    """Fitted trees, with each node's `weight` and a (node, output) `value` matrix of means or class probabilities."""

    weight: np.ndarray
    value: np.ndarray

    @property
    def totalNumNodes(self) -> int:
        """Total number of nodes in the forest, named to match MLlib's ensemble models."""
        return len(self.split)


@dataclass(frozen=True)
class ForestPredictor:
    """Averages the trees of `model` into class probabilities if `classifies` is set, or else a regression value."""

    model: ForestModel
    classifies: bool

    def apply(self, encoded: DataFrame) -> DataFrame:
        """Add the predictions as an `output` column."""
        model = self.model

        @F.arrow_udf("array<double>")
        def predict_batch(numbers: pa.Array, slots: pa.Array) -> pa.Array:
            codes = model.bins.codes(arrow_to_matrix(numbers), arrow_to_matrix(slots))
            tree_preds = (
                model.value.take(model.node_of(tree, codes), axis=0)
                for tree in range(model.n_trees)
            )
            # Clip so that rounding error cannot push the mean outside the range of the node values.
            return matrix_to_arrow(
                np.clip(
                    sum(tree_preds).T / model.n_trees,
                    model.value.min(),
                    model.value.max(),
                )
            )

        output = predict_batch("numbers", "slots")
        return encoded.withColumn("output", output if self.classifies else output[0])

    def importances(self, width: int) -> list[float]:
        """Return each feature's fraction of a tree's total split gain, averaged over the trees."""
        model = self.model
        (nodes,) = np.nonzero(model.split != LEAF)
        left = model.left_child[nodes]
        tree = np.concatenate(model.levels)[nodes]
        gain = split_gain(
            model.weight[left],
            model.value[left],
            model.weight[left + 1],
            model.value[left + 1],
        )
        scores = np.bincount(
            model.bins.ordinals[model.split[nodes]],
            gain / np.bincount(tree, gain)[tree],
            width,
        )
        return (scores / (scores.sum() or 1)).tolist()

    def save(self, folder: str) -> dict[str, Any]:
        """Write the nodes as Parquet and return the model metadata."""
        model = self.model
        nodes = {
            "node": np.arange(len(model.split)),
            "split": model.split,
            "weight": model.weight,
        }
        table = pa.table(nodes | {"value": matrix_to_arrow(model.value.T)})
        SparkSession.active().createDataFrame(table).write.parquet(folder)
        return {
            "kind": "forest",
            "classifies": self.classifies,
            "bins": asdict(model.bins),
            "n_trees": model.n_trees,
        }

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        classifies: bool,
        bins: dict,
        n_trees: int,
    ) -> ForestPredictor:
        """Load a predictor from the Parquet files and metadata produced by `save`."""
        nodes = spark.read.parquet(folder).toArrow().sort_by("node")
        arrays = (
            nodes["split"].to_numpy(),
            nodes["weight"].to_numpy(),
            arrow_to_matrix(nodes["value"]).T.copy(),
        )
        return cls(ForestModel(Bins(**bins), n_trees, *arrays), classifies)


@dataclass(frozen=True)
class Forest:
    """A random forest estimator trained on bootstrap samples.

    `max_features` is 'all', 'onethird', 'sqrt', 'log2', 'auto', a fraction or a count, as in MLlib.
    Every one-hot slot is a split candidate, however rare. A node with fewer than `min_samples_split`
    rows of its tree's bootstrap sample is not split; there is no minimum leaf size.
    Numeric features are split at the preprocessor's cut points, which are exact quantiles of all its rows.
    """

    name: ClassVar[str] = "RandomForest"
    n_estimators: int = 100
    max_depth: int | None = 8
    min_samples_split: int = 2
    max_features: str | float = "all"
    seed: int = SEED

    def fit(self, data: TrainingSet) -> ForestPredictor:
        """Fit a regression or classification forest."""
        bins = Bins(data.preprocessor.cuts, data.preprocessor.place_sizes)
        n_sampled = self._features_per_split(bins.width, data.n_classes)
        splitter = NodeSplitter(
            bins, data.n_classes, n_sampled, self.min_samples_split, self.seed
        )
        blocks_df = _build_blocks(data, bins)
        splits = []
        sums = []
        n_frontier = self.n_estimators
        child_sums = None
        parents_df = None
        while n_frontier and len(splits) < (self.max_depth or MAX_TREE_DEPTH):
            forest = ForestSplits(
                bins,
                self.n_estimators,
                np.concatenate([*splits, np.full(n_frontier, LEAF)]),
            )
            split, side_sums, parents_df = _split_last_level(
                blocks_df, splitter, forest, child_sums, parents_df
            )
            child_sums = side_sums[split != LEAF].reshape(-1, splitter.n_channels)
            sums += [child_sums] if splits else [side_sums.sum(axis=1), child_sums]
            splits.append(split)
            n_frontier = len(child_sums)

        weight, value = splitter.weight_and_mean(np.concatenate(sums))
        if not weight.all():
            # With very few training rows, a bootstrap sample can be empty. Use the class priors or the global mean.
            priors = [
                F.avg((F.col("target") == index).cast("double"))
                for index in range(data.n_classes)
            ]
            value[weight == 0] = data.rows.agg(*(priors or [F.avg("target")])).first()[
                :
            ]
        split = np.concatenate([*splits, np.full(n_frontier, LEAF)])
        return ForestPredictor(
            ForestModel(bins, self.n_estimators, split, weight, value),
            data.n_classes > 0,
        )

    def _features_per_split(self, width: int, n_classes: int) -> int:
        presets = {
            "all": width,
            "onethird": width / 3,
            "sqrt": math.sqrt(width),
            "log2": max(1, math.log2(width)),
        }
        presets["auto"] = presets[
            "all" if self.n_estimators == 1 else "sqrt" if n_classes else "onethird"
        ]
        setting = str(self.max_features).lower()
        if setting in presets:
            return math.ceil(presets[setting])
        n_requested = (
            min(int(setting), width) if setting.isdigit() else float(setting) * width
        )
        if not 0 < n_requested <= width:
            raise ValueError(f"A split cannot choose from {setting} of the features")
        return math.ceil(n_requested)


def _build_blocks(data: TrainingSet, bins: Bins) -> DataFrame:
    """Serialize each partition's binned rows into one block, keyed by partition ID. Partitioning bounds its size."""

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, targets = [], []
        for batch in batches:
            codes.append(
                bins.codes(
                    arrow_to_matrix(batch["numbers"]), arrow_to_matrix(batch["slots"])
                )
            )
            targets.append(batch["target"].to_numpy().copy())
        if codes:
            codes = np.hstack(codes)
            packed = pickle.dumps(
                [codes, [*map(tuple, bundled(codes))], np.hstack(targets)]
            )
            yield pa.record_batch([batch["number"][:1], [packed]], ["number", "rows"])

    df = data.laid_out(["target", "numbers", "slots"], rows_per_task=1_500)
    return materialize(
        df.withColumn("number", F.spark_partition_id()).mapInArrow(
            pack_partition, "number int, rows binary"
        )
    )


def _split_last_level(
    blocks_df: DataFrame,
    splitter: NodeSplitter,
    forest: ForestSplits,
    child_sums: np.ndarray | None,
    parents_df: DataFrame | None,
) -> tuple[np.ndarray, np.ndarray, DataFrame]:
    """Run `NodeSplitter.split` on the last level of all trees, returning its results and the next pass's `parents_df`.

    Below the roots, `child_sums` holds that level's (node, channel) sums and `parents_df` its parents' histograms.
    """
    active_trees = np.unique(forest.levels[-1]).tolist()
    depth = len(forest.levels) - 1
    smaller = {
        tree: splitter.smaller_children(child_sums[forest.levels[-1] == tree])
        for tree in active_trees
        if depth
    }

    def compute_histograms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        warm_up_allocator()
        for block in (block for batch in batches for block in batch.to_pylist()):
            codes, raw_bundles, target = pickle.loads(block["rows"])
            bundles = [
                FeatureBundle(predictors, bins.astype(int), of_row.astype(int))
                for predictors, bins, of_row in raw_bundles
            ]
            # NumPy's `add.at` fast path does not recognise an unpickled float dtype.
            target = target.view(float)
            for tree in active_trees:
                counts = splitter.copies(tree, block["number"], len(target))
                hist = splitter.histogram(
                    forest,
                    tree,
                    codes,
                    target,
                    counts,
                    bundles,
                    smaller.get(tree, slice(None)),
                )
                yield pa.record_batch(
                    [[tree], [False], [pack_sums(hist)]], ["tree", "of_parents", "sums"]
                )

    def find_splits(group: pa.Table) -> pa.Table:
        warm_up_allocator()
        sorted_group = group.sort_by(
            [("of_parents", "ascending"), ("sums", "ascending")]
        )
        tree = group["tree"][0].as_py()
        histograms = [*map(unpack_sums, sorted_group["sums"].to_pylist())]
        parent_sums = histograms.pop() if depth else None
        sums = sum_by_cell(*map(np.concatenate, zip(*histograms, strict=True)))
        if depth:
            sums = splitter.with_siblings(sums, parent_sums, smaller[tree])
        splits, side_sums = splitter.split(tree, depth, len(forest.newest(tree)), *sums)
        nodes = pickle.dumps((splits, side_sums))
        next_parents = pack_sums(splitter.of_parents(sums, splits))
        return pa.table(
            [[tree], [(splits != LEAF).any()], [next_parents], [nodes]],
            ["tree", "of_parents", "sums", "nodes"],
        )

    n_tasks = min(
        len(active_trees), blocks_df.sparkSession.sparkContext.defaultParallelism
    )
    partials_df = blocks_df.mapInArrow(
        compute_histograms, "tree bigint, of_parents boolean, sums binary"
    )
    by_tree = (
        (partials_df.union(parents_df) if depth else partials_df)
        .repartition(n_tasks, "tree")
        .groupBy("tree")
    )
    level_df = materialize(
        by_tree.applyInArrow(
            find_splits, "tree bigint, of_parents boolean, sums binary, nodes binary"
        )
    )
    tree_rows = sorted(level_df.select("tree", "nodes").collect())
    splits, side_sums = zip(
        *[pickle.loads(row.nodes) for row in tree_rows], strict=True
    )
    return (
        np.concatenate(splits),
        np.concatenate(side_sums),
        level_df.where("of_parents").drop("nodes"),
    )
