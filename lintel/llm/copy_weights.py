"""Sample weights that make a text and all its duplicates count as one training example.

Near-duplicates are texts that share a MinHash LSH band, directly or transitively. Two texts share a
band with 98% probability at a shingle Jaccard similarity of 0.8, and under 0.1% at a similarity of 0.1.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lintel.llm.components import find_connected_components
from lintel.llm.documents import map_texts, sanitize_text
from lintel.llm.packed import PackedBytes, sizes_to_bounds, concat_ranges, to_list
from lintel.llm.simhash import SEPARATORS
from lintel.operators.sizing import broadcast_if_small
from lintel.sources.workspace import materialize

SHINGLE_WORDS = 3
N_BANDS, HASHES_PER_BAND = 8, 4
# Quantize weights to multiples of this step so that floating-point sums do not depend on row order.
_WEIGHT_STEP = 2.0**-24


def with_duplicate_weights(examples: DataFrame, label_col: str) -> DataFrame:
    """Return doc_id, text, the label and a `weight` that sums to 1 per cluster of same-label near-duplicates.

    Exact duplicates are kept only under their smallest doc_id. Ids must not be null. The text column
    is shuffled only if the weights table is too large to broadcast.
    """
    keyed = examples.select(
        "doc_id",
        "text",
        label_col,
        F.xxhash64(label_col, sanitize_text()).alias("node"),
    )
    passthrough_cols = {name: F.col(name) for name in ("doc_id", label_col, "node")}
    distinct_texts = materialize(
        map_texts(
            keyed, _compute_band_hashes, "bands array<bigint>", **passthrough_cols
        )
        .groupBy("node", label_col, "bands", "doc_id")
        .count()
        .groupBy("node", label_col, "bands")
        .agg(
            F.min(F.struct("doc_id", "count")).alias("kept"),
            F.sum("count").alias("n_rows"),
        )
    )
    bands = distinct_texts.select("node", label_col, F.explode("bands").alias("band"))
    buckets = (
        bands.groupBy(label_col, "band")
        .agg(F.min("node").alias("hub"), F.count("*").alias("n"))
        .where("n > 1")
    )
    edges = bands.join(
        broadcast_if_small(materialize(buckets)), [label_col, "band"]
    ).selectExpr("node AS a", "hub AS b")
    components = find_connected_components(edges.distinct())
    cluster_sizes = components.groupBy("root").agg((F.count("*") + 1).alias("n_texts"))
    weight = (
        F.ceil(1 / (F.col("n_texts") * F.col("kept.count") * _WEIGHT_STEP))
        * _WEIGHT_STEP
    )
    duplicate_weights = (
        distinct_texts.join(broadcast_if_small(components), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
        .join(broadcast_if_small(cluster_sizes), "root", "left")
        .fillna(1, "n_texts")
        .where("n_texts > 1 OR n_rows > 1")
        .select("node", F.col("kept.doc_id").alias("kept_id"), weight.alias("weight"))
    )
    return (
        keyed.join(broadcast_if_small(materialize(duplicate_weights)), "node", "left")
        .where(F.isnull("kept_id") | (F.col("kept_id") == F.col("doc_id")))
        .select(
            "doc_id",
            "text",
            label_col,
            F.coalesce("weight", F.lit(1.0)).alias("weight"),
        )
    )


def _compute_band_hashes(texts: PackedBytes) -> list[pa.Array]:
    """Compute the MinHash LSH band hashes of each text. Texts shorter than a shingle are padded to one shingle."""
    words = texts.lower_ascii().words(SEPARATORS)
    dict_encoded = words.values.dictionary_encode()
    n_words = np.diff(words.bounds)
    word_hashes = np.fromiter(
        map(xxh64_intdigest, to_list(dict_encoded.dictionary)), np.uint64
    )
    padded_bounds = sizes_to_bounds(np.maximum(n_words, SHINGLE_WORDS))
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[concat_ranges(padded_bounds[:-1], n_words)] = word_hashes[
        dict_encoded.indices.to_numpy()
    ]

    n_shingles = np.diff(padded_bounds) - SHINGLE_WORDS + 1
    starts = concat_ranges(padded_bounds[:-1], n_shingles)
    text_offsets = sizes_to_bounds(n_shingles)[:-1]
    shingle_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(SHINGLE_WORDS):
        shingle_hashes = _mix64(shingle_hashes + padded[starts + offset])
    bands = np.zeros((N_BANDS, len(texts)), np.uint64)
    for band in np.repeat(range(N_BANDS), HASHES_PER_BAND):
        shingle_hashes = _mix64(shingle_hashes)
        bands[band] = _mix64(
            bands[band] + np.minimum.reduceat(shingle_hashes, text_offsets)
        )
    return [
        pa.LargeListArray.from_arrays(
            np.arange(len(texts) + 1) * N_BANDS, bands.T.ravel().view(np.int64)
        )
    ]


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function."""
    return (values ^ values >> 31) * np.uint64(0xBF58476D1CE4E5B9) + 1
