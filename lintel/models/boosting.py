"""Gradient boosting that trains many models in shared passes over the data.

MLlib trains one boosted model at a time, supports at most two classes, uses dense features, and
has no patience-based early stopping. Cross-validating its one-vs-rest models scans the data over
ten thousand times. Here one Spark job grows the next tree level for every class, fold and
hyperparameter setting: tasks aggregate residuals into sparse histograms, Spark merges them, and
splits are chosen from the merged histograms. The job count equals that of the longest single model.
Below the root, only the smaller child of each split is aggregated, since its sibling's histogram
can be derived by subtraction from the parent's.

Rows stay partitioned and are cached as blocks of binned features with their running scores. These
blocks are state that changes every round, which is why this is the only place that uses an RDD.
They are checkpointed regularly, so losing an executor only recomputes a few rounds for its rows.
"""

from __future__ import annotations

import math
import pickle
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import chain, count, cycle
from operator import add
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lintel.functions.randomness import SEED, random_bits, uniform
from lintel.functions.vectors import matrix_to_arrow, arrow_to_matrix
from lintel.models import boosting_tasks as tasks
from lintel.models.binned_trees import Bins, Histogram, Tree, iter_leaf_indices
from lintel.models.boosting_tasks import Block, ModelKey
from lintel.models.packed_rows import bundled
from lintel.models.training_set import TrainingSet, get_min_task_count
from lintel.operators.sizing import run_concurrently
from lintel.operators.splits import with_holdout
from lintel.sources.workspace import materialize

# Log loss has almost no curvature where a class has low predicted probability, so an unregularized
# Newton step overshoots in a leaf dominated by that class, and the next round overshoots further.
CLASS_PENALTY = 1.0
MAX_CLASS_STEP = 4.0

CHECKPOINT_INTERVAL = 20

# Target rows per block. Larger blocks amortize more work, while smaller ones fit in the CPU cache.
BLOCK_ROWS = 125_000

# Minimum number of (row, tree) pairs needed to justify a task's overhead.
MIN_TASK_WORK = 15_000

# Number of partial aggregates that each reducer merges.
REDUCE_FAN_IN = 32

# Histograms with at most this many cells in total are cheaper to collect to the driver than to shuffle.
MAX_FETCHED_CELLS = 16_000_000

# Identifies a tree within a round: (model key, score index).
TreeKey = tuple[ModelKey, int]


@dataclass(frozen=True)
class BoostedPredictor:
    """Initial scores and the trees of each round: one tree for regression, one per class for classification."""

    bins: Bins
    start: Sequence[float]
    rounds: list[list[Tree]]

    def apply(self, encoded_df: DataFrame) -> DataFrame:
        """Add predictions as the `output` column."""
        bins = self.bins
        initial_scores = np.array(self.start)[:, None]
        trees = list(chain(*self.rounds))

        @F.arrow_udf("array<double>")
        def predict_udf(numbers: pa.Array, slots: pa.Array) -> pa.Array:
            codes = bins.codes(arrow_to_matrix(numbers), arrow_to_matrix(slots))
            updates = np.zeros((len(initial_scores), len(numbers)))
            for score_update, tree, leaf_indices in zip(
                cycle(updates), trees, iter_leaf_indices(trees, codes)
            ):
                score_update += tree.values.take(leaf_indices)
            return matrix_to_arrow(
                tasks.scores_to_predictions(initial_scores + updates)
            )

        output = predict_udf("numbers", "slots")
        return encoded_df.withColumn(
            "output", output if len(initial_scores) > 1 else output[0]
        )

    def importances(self, n_features: int) -> list[float]:
        """Return each feature's share of the total split gain (weighted between-child sum of squares)."""
        gains = np.zeros(n_features)
        for tree in (tree for trees in self.rounds for tree in trees):
            weights, sums = tree.node_totals(tree.weights), tree.node_totals(
                tree.weights * tree.values
            )
            for node, (feature, _) in tree.conditions(self.bins).items():
                parent, left, right = (
                    sums[i] ** 2 / weights[i]
                    for i in (node, 2 * node + 1, 2 * node + 2)
                )
                gains[feature] += left + right - parent
        return (gains / (gains.sum() or 1)).tolist()

    def save(self, folder: str) -> dict[str, Any]:
        """Serialize the model to a dict. The trees are small enough that no separate files are written."""
        return {
            "kind": "boosted",
            "edges": self.bins.edges,
            "place_sizes": self.bins.place_sizes,
            "start": self.start,
            "rounds": [
                [[array.tolist() for array in tree] for tree in trees]
                for trees in self.rounds
            ],
        }

    @classmethod
    def load(
        cls, edges: list, place_sizes: list, start: list[float], rounds: list
    ) -> BoostedPredictor:
        """Rebuild a predictor from the values returned by `save`."""
        loaded_rounds = [
            [Tree(*map(np.array, tree)) for tree in trees] for trees in rounds
        ]
        return cls(Bins(edges, place_sizes), start, loaded_rounds)


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees using squared error for regression and multinomial log loss for classification."""

    name: ClassVar[str] = "GradientBoosting"
    n_estimators: int = 100
    learning_rate: float = 0.1
    max_depth: int = 3
    subsample: float = 1.0
    seed: int = SEED

    def fit(self, data: TrainingSet) -> BoostedPredictor:
        """Fit a regressor or a classifier."""
        return fit_boosted_models([(self, data)])[0]

    def fit_many(
        self, data: TrainingSet, fits: Sequence[Sequence[int]]
    ) -> list[BoostedPredictor]:
        """Fit one regressor per list in `fits`, on the rows whose `part` is in that list. Rows are cached only once."""
        bins = Bins(data.preprocessor.cuts, data.preprocessor.place_sizes)
        totals_df = data.rows.groupBy("part").agg(
            F.count("*").alias("n_rows"), F.sum("target").alias("total")
        )
        part_totals = [
            row
            for row in sorted(totals_df.collect())
            if any(row.part in parts for parts in fits)
        ]
        hyperparams = (self.learning_rate, self.max_depth, self.subsample, self.seed)
        keys = []
        for parts in fits:
            model_totals = {
                index: row for index, row in enumerate(part_totals) if row.part in parts
            }
            if not model_totals:
                raise ValueError("Cannot fit a model on no rows")
            mean = sum(row.total for row in model_totals.values()) / sum(
                row.n_rows for row in model_totals.values()
            )
            keys.append(
                ModelKey(0, len(bins), (mean,), *hyperparams, parts=tuple(model_totals))
            )
        sources = [
            replace(
                data, rows=data.rows.where(F.col("part") == row.part), n_rows=row.n_rows
            )
            for row in part_totals
        ]
        max_rounds = dict.fromkeys(keys, self.n_estimators)
        fitted_rounds = _run_boosting_rounds(
            _build_blocks(sources, [bins] * len(sources), list(max_rounds)),
            [bins],
            max_rounds,
            patience=0,
        )
        return [BoostedPredictor(bins, key.start, fitted_rounds[key]) for key in keys]

    def fit_resamples(
        self, data: TrainingSet, n_resamples: int
    ) -> list[BoostedPredictor]:
        """Fit one regressor per resample, weighting rows by their `copies` array. Rows are cached only once."""
        bins = Bins(data.preprocessor.cuts, data.preprocessor.place_sizes)
        weight_cols = [F.col("copies")[index] for index in range(n_resamples)]
        means = data.rows.agg(
            *[F.sum(weight * F.col("target")) / F.sum(weight) for weight in weight_cols]
        ).first()
        hyperparams = self.learning_rate, self.max_depth, self.subsample, self.seed
        keys = [
            ModelKey(0, len(bins), (mean,), *hyperparams, resample)
            for resample, mean in enumerate(means)
        ]
        fitted_rounds = _run_boosting_rounds(
            _build_blocks([data], [bins], keys),
            [bins],
            dict.fromkeys(keys, self.n_estimators),
            patience=0,
        )
        return [BoostedPredictor(bins, key.start, fitted_rounds[key]) for key in keys]


@dataclass(frozen=True)
class EarlyStoppedBoosting:
    """Gradient-boosted classifier that stops early when the loss on a stratified holdout set stops improving."""

    name: ClassVar[str] = Boosting.name
    boosting: Boosting = Boosting(n_estimators=500, learning_rate=0.3)
    patience: int = 20
    holdout_share: float = 0.15

    def fit(self, data: TrainingSet) -> BoostedPredictor:
        """Fit a classifier on the rows outside the holdout set and truncate it at the best round."""
        split_df = materialize(
            with_holdout(data.rows, self.holdout_share, "target", self.boosting.seed)
        )
        if split_df.where("held_out").isEmpty():
            raise ValueError("Too few rows to hold any out for early stopping")
        return fit_boosted_models(
            [(self.boosting, replace(data, rows=split_df))], self.patience
        )[0]


def fit_boosted_models(
    jobs: Sequence[tuple[Boosting, TrainingSet]], patience: int = 0
) -> list[BoostedPredictor]:
    """Fit every (learner, training set) job in shared passes over the data.

    Jobs that differ only in `n_estimators` share a model, since the shorter ensemble is a prefix
    of the longer one. With `patience`, a model stops after that many rounds without improvement
    on the `held_out` rows and is truncated at the round with the lowest loss.
    """
    sources = list(dict.fromkeys(data for _, data in jobs))
    spark = sources[0].rows.sparkSession
    bins = [
        Bins(data.preprocessor.cuts, data.preprocessor.place_sizes) for data in sources
    ]
    initial_scores = run_concurrently(spark, _compute_initial_scores, sources)

    keys, max_rounds = [], {}
    for learner, data in jobs:
        source_index = sources.index(data)
        key = ModelKey(
            source_index,
            len(bins[source_index]),
            initial_scores[source_index],
            learner.learning_rate,
            learner.max_depth,
            learner.subsample,
            learner.seed,
        )
        keys.append(key)
        max_rounds[key] = max(learner.n_estimators, max_rounds.get(key, 0))

    fitted_rounds = _run_boosting_rounds(
        _build_blocks(sources, bins, list(max_rounds)), bins, max_rounds, patience
    )
    return [
        BoostedPredictor(
            bins[key.source], key.start, fitted_rounds[key][: learner.n_estimators]
        )
        for key, (learner, _) in zip(keys, jobs, strict=True)
    ]


def _run_boosting_rounds(
    blocks: RDD[Block],
    bins: Sequence[Bins],
    max_rounds: Mapping[ModelKey, int],
    patience: int,
) -> dict[ModelKey, list[list[Tree]]]:
    rounds: dict[ModelKey, list[list[Tree]]] = {key: [] for key in max_rounds}
    best_round = dict(max_rounds)
    best_loss = dict.fromkeys(max_rounds, math.inf)
    cached_rdds = []
    try:
        for round_number in count():
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if round_number % CHECKPOINT_INTERVAL == 0:
                blocks.checkpoint()
            losses = (
                _tree_sum_by_key(blocks.map(tasks.holdout_losses))
                if patience and round_number
                else {}
            )
            for key, loss in losses.items():
                if loss < best_loss[key]:
                    best_round[key], best_loss[key] = round_number, loss

            active_models = [
                key
                for key, limit in max_rounds.items()
                if round_number < min(limit, best_round[key] + patience)
            ]
            if not active_models:
                return {
                    key: model_rounds[: best_round[key]]
                    for key, model_rounds in rounds.items()
                }
            trees = _grow_round(blocks, bins, active_models, round_number)
            for key in active_models:
                rounds[key].append(trees[key])
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            blocks = blocks.map(partial(tasks.advance, trees))
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _grow_round(
    blocks: RDD[Block], bins: Sequence[Bins], models: Sequence[ModelKey], number: int
) -> dict[ModelKey, list[Tree]]:
    """Grow one boosting round's trees for all models, using one Spark job per tree level."""
    trees = {key: [Tree()] * len(key.start) for key in models}
    parents = {}
    for depth in range(max(key.max_depth for key in models)):
        active_trees = {key: trees[key] for key in models if depth < key.max_depth}
        updated_trees, parents = _grow_level(
            blocks, bins, active_trees, number, parents
        )
        for index, key in enumerate(active_trees):
            trees[key] = [
                updated_trees[index, score_index]
                for score_index in range(len(key.start))
            ]
    return trees


def _grow_level(
    blocks: RDD[Block],
    bins: Sequence[Bins],
    active_trees: tasks.Round,
    number: int,
    parents: Mapping[TreeKey, Histogram],
) -> tuple[dict[tuple[int, int], Tree], dict[TreeKey, Histogram]]:
    """Grow each tree by one level. Return the trees by (model index, score index) and the next level's `parents`.

    Large histograms stay on the executors. Histogram subtraction is then unavailable, so both
    children of each split are aggregated.
    """
    models, n_cells = list(active_trees), Counter()
    for key, trees in active_trees.items():
        n_cells[key.source] += key.n_bins * sum(len(tree.values) for tree in trees)

    def split_leaves(
        entry: tuple[tuple[int, int], Histogram],
    ) -> tuple[tuple[int, int], Tree]:
        (index, score_index), histogram = entry
        key = models[index]
        regularization = (
            (CLASS_PENALTY, MAX_CLASS_STEP) if len(key.start) > 1 else (0.0, math.inf)
        )
        return (index, score_index), active_trees[key][score_index].deepened(
            histogram, bins[key.source], key.learning_rate, *regularization
        )

    def merge_histograms() -> RDD[tuple[tuple[int, int], Histogram]]:
        n_tasks = min(sum(map(len, active_trees.values())), blocks.getNumPartitions())
        return partials_rdd.mapValues(lambda arrays: Histogram(*arrays)).reduceByKey(
            add, n_tasks
        )

    # The driver holds a level's histograms in memory along with their partial aggregates and parents.
    exceeds_collect_limit = 4 * n_cells.total() > MAX_FETCHED_CELLS
    partials_rdd = blocks.mapPartitions(
        partial(
            tasks.histograms,
            active_trees,
            number,
            bool(parents) and not exceeds_collect_limit,
        )
    )
    if exceeds_collect_limit:
        return dict(merge_histograms().map(split_leaves).collect()), {}
    # Each partition holds rows from a single training set, unless it spans the boundary between two.
    if (
        n_cells.total() + max(n_cells.values()) * blocks.getNumPartitions()
        > MAX_FETCHED_CELLS
    ):
        partials_rdd = merge_histograms().mapValues(
            lambda histogram: (histogram.cells, histogram.sums)
        )
    partials_by_tree = defaultdict(list)
    updated_trees = []
    histograms = {}
    for tree_id, partial_histogram in partials_rdd.collect():
        partials_by_tree[tree_id].append(partial_histogram)
    for (index, score_index), tree_partials in partials_by_tree.items():
        key, histogram = models[index], Histogram.of_parts(tree_partials)
        if parents:
            histogram = histogram.with_siblings(
                parents[key, score_index],
                active_trees[key][score_index].lighter_leaves,
                key.n_bins,
            )
        histograms[key, score_index] = histogram
        updated_trees.append(split_leaves(((index, score_index), histogram)))
    return dict(updated_trees), histograms


def _compute_initial_scores(data: TrainingSet) -> tuple[float, ...]:
    """Return the baseline scores: the target mean for regression, smoothed log class counts for classification."""
    priors = [
        F.log1p(F.count_if(F.col("target") == index)) for index in range(data.n_classes)
    ]
    return tuple(
        data.rows.where(~_is_held_out(data)).agg(*(priors or [F.avg("target")])).first()
    )


def _build_blocks(
    sources: Sequence[TrainingSet], bins: Sequence[Bins], models: Sequence[ModelKey]
) -> RDD[Block]:
    """Pack the rows into an RDD of blocks, transferred from Arrow as one value per block rather than row by row.

    A pass is only as fast as its slowest task. To avoid skew, the training sets are concatenated,
    weighted by rows times trees, and split into partitions of equal work. If there are more
    partitions than cores, their count is rounded up to a multiple of the core count.
    """
    uses_subsampling = any(key.subsample != 1 for key in models)
    target_types = [
        np.min_scalar_type(data.n_classes) if data.n_classes else float
        for data in sources
    ]
    n_trees = [
        sum(len(key.start) for key in models if key.reads(source_index))
        for source_index in range(len(sources))
    ]
    workloads = [
        max(1, data.n_rows * tree_count)
        for data, tree_count in zip(sources, n_trees, strict=True)
    ]
    n_cores = sources[0].rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        min(n_cores, sum(workloads) // MIN_TASK_WORK),
        get_min_task_count(sum(data.n_rows for data in sources)),
    )
    if n_tasks > n_cores:
        n_tasks += -n_tasks % n_cores

    def assign_partitions(source_index: int) -> DataFrame:
        data = sources[source_index]
        offset = n_tasks * sum(workloads[:source_index]) / sum(workloads)
        span = n_tasks * workloads[source_index] / sum(workloads)
        position = offset + span * uniform("layout", "id")
        return data.rows.select(
            F.least(position.cast("int"), F.lit(n_tasks - 1)).alias("task"),
            F.lit(source_index).alias("source"),
            (position * math.ceil(data.n_rows / span / BLOCK_ROWS))
            .cast("int")
            .alias("number"),
            *("id", "numbers", "slots", "target"),
            (
                "copies"
                if "copies" in data.rows.columns
                else F.expr("array(1Y) AS copies")
            ),
            _is_held_out(data).alias("held_out"),
            random_bits("subsample", "id").alias("random_bits"),
        )

    def serialize_block(table: pa.Table) -> pa.Table:
        source_index = table["source"][0].as_py()
        order = pc.sort_indices(table["id"]).to_numpy()
        codes = (
            bins[source_index]
            .codes(arrow_to_matrix(table["numbers"]), arrow_to_matrix(table["slots"]))
            .take(order, axis=1)
        )
        target, held_out, bits = (
            table[name].to_numpy()[order]
            for name in ("target", "held_out", "random_bits")
        )
        resample_counts = arrow_to_matrix(table["copies"]).take(order, axis=1)
        other_fields = (
            resample_counts,
            target.astype(target_types[source_index]),
            held_out,
            bits if uses_subsampling else [],
        )
        return pa.table(
            [
                [source_index],
                [pickle.dumps([[*map(tuple, bundled(codes))], *other_fields])],
            ],
            ["source", "block"],
        )

    def deserialize_block(row: Row) -> Block:
        block = Block(*pickle.loads(row.block), scores={}, normalizers={})
        initial_scores = {
            key: np.float32(key.start)[:, None]
            for key in models
            if key.reads(row.source)
        }
        return block.with_scores(
            {
                key: np.tile(scores, len(block.target))
                for key, scores in initial_scores.items()
            }
        )

    partitioned_df = reduce(
        DataFrame.union, map(assign_partitions, range(len(sources)))
    ).repartitionById(n_tasks, "task")
    return (
        partitioned_df.groupBy("task", "source", "number")
        .applyInArrow(serialize_block, "source bigint, block binary")
        .rdd.map(deserialize_block)
    )


def _is_held_out(data: TrainingSet) -> Column:
    return F.col("held_out") if "held_out" in data.rows.columns else F.lit(False)


def _tree_sum_by_key(parts: RDD[dict]) -> dict:
    """Sum dictionaries by key with a tree reduction deep enough to keep each reducer's fan-in small."""

    def merge(left: dict, right: dict) -> dict:
        return left | {
            key: left[key] + value if key in left else value
            for key, value in right.items()
        }

    return parts.treeReduce(
        merge,
        depth=max(1, math.ceil(math.log(parts.getNumPartitions(), REDUCE_FAN_IN))),
    )
