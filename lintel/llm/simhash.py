"""Near-duplicate detection using SimHash and a meet-in-the-middle join on fingerprints.

Two fingerprints within a given Hamming distance share a variant within half that distance of each.
Each distinct fingerprint is exploded into that Hamming ball of variants, so a single shuffle on the
variant co-locates all close pairs. Variants are full 64-bit values, so there are no chance collisions
and the number of fingerprints per join key is bounded, regardless of corpus size or skew.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lintel.llm.components import find_connected_components
from lintel.llm.documents import document_key, filter_by_keys, map_texts
from lintel.llm.packed import PackedBytes, sizes_to_bounds, concat_ranges, to_list
from lintel.operators.sizing import broadcast_if_small
from lintel.sources.workspace import materialize

SEPARATORS = b" \t\n\v\f\r"
SEED = 42
# A distance of 6 would require 43,745 variants per fingerprint.
MAX_DISTANCE = 5
VARIANTS_PER_TASK = 5_000_000

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, the 64-bit `fingerprint` and `component_id` for each row.

    Two documents are connected if their fingerprints differ in at most `max_distance` bits.
    `component_id` is the smallest `doc_id` in the connected component.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle. Null texts and texts without words get fingerprint 0
    and are matched normally. Rows with a null `doc_id` are also matched; `component_id` is null only
    if every `doc_id` in the component is null.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per connected component, one with the smallest `doc_id`, preserving all columns."""
    duplicate_keys = materialize(
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("key", (F.col("key") == F.col("leader")).alias("leads"))
        .count()
        .where(~F.col("leads") | (F.col("count") > 1))
    )
    unique_leaders = filter_by_keys(docs, duplicate_keys, "left_anti")
    if duplicate_keys.where("leads").isEmpty():
        return unique_leaders
    # Break ties between rows with the same ID and text using a hash of all columns.
    tied_leaders = filter_by_keys(docs, duplicate_keys.where("leads"), "left_semi")
    tied_leaders = tied_leaders.select(
        document_key().alias("key"), F.struct("*").alias("row")
    )
    min_hash_row = F.min_by("row", F.xxhash64(F.col("row").cast("string")))
    return unique_leaders.union(
        tied_leaders.groupBy("key").agg(min_hash_row.alias("row")).select("row.*")
    )


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return distinct edges (`a`, `b`) that transitively connect all fingerprints within `max_distance` bits.

    The input must have distinct `fingerprint` values and be stored or materialized. Fingerprints that
    share a variant are linked to a single hub fingerprint instead of pairwise.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}")
    radius, is_odd = divmod(max_distance, 2)
    ball_masks = [
        mask for n_flips in range(radius + 1) for mask in _generate_bit_masks(n_flips)
    ]
    # An odd distance has no exact midpoint, so one side must flip an extra bit. In any such pair, one
    # fingerprint has most of the differing bits set, so these larger masks only need to clear set bits.
    outer_masks = _generate_bit_masks(radius + 1) if is_odd else []
    mask_filter = (F.bit_count("mask") <= radius) | (
        F.col("fingerprint").bitwiseAND(F.col("mask")) == F.col("mask")
    )

    spark = fingerprints.sparkSession
    n_variants = fingerprints.count() * (
        len(ball_masks) + len(outer_masks) // 2 ** (radius + 1)
    )
    n_partitions = max(
        2 * spark.sparkContext.defaultParallelism, n_variants // VARIANTS_PER_TASK
    )
    repartitioned = fingerprints.select("fingerprint").repartition(
        n_partitions, "fingerprint"
    )

    def generate_variants(masks: list[int]) -> DataFrame:
        mask_array = F.split(F.lit(",".join(map(str, masks))), ",").cast(
            "array<bigint>"
        )
        return (
            repartitioned.withColumn("mask", F.explode(mask_array))
            .where(mask_filter)
            .select(
                "fingerprint",
                F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"),
            )
            .repartition(n_partitions, "variant")
        )

    hubs = (
        generate_variants(ball_masks)
        .groupBy("variant")
        .agg(F.min("fingerprint").alias("hub"))
    )
    return (
        generate_variants(ball_masks + outer_masks)
        .join(hubs.hint("shuffle_hash"), "variant")
        .where(F.col("fingerprint") != F.col("hub"))
        .select(
            F.least("fingerprint", "hub").alias("a"),
            F.greatest("fingerprint", "hub").alias("b"),
        )
        .distinct()
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `leader` (the smallest key in its connected component)."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    simhash_fn = partial(_compute_simhashes, shingle_words=shingle_words)
    hashed_docs = materialize(
        map_texts(docs, simhash_fn, "fingerprint bigint", key=document_key())
    )
    # Collapse identical fingerprints into a single graph node, however many duplicates there are.
    nodes = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("key").alias("first"), F.count("*").alias("n")
        )
    )
    roots = find_connected_components(
        link_fingerprints(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")

    members = nodes.join(broadcast_if_small(roots), "fingerprint", "left")
    members = members.withColumn("root", F.coalesce("root", "fingerprint"))
    clusters = (
        members.groupBy("root")
        .agg(F.min("first").alias("leader"), F.sum("n").alias("size"))
        .where("size > 1")
    )
    leaders = materialize(
        members.join(clusters, "root").select("fingerprint", "leader")
    )
    joined = hashed_docs.join(broadcast_if_small(leaders), "fingerprint", "left")
    return joined.withColumn("leader", F.coalesce("leader", "key"))


def _generate_bit_masks(n_bits: int) -> list[int]:
    """Return all signed 64-bit integers with exactly `n_bits` bits set."""
    return [
        sum(bits)
        for bits in combinations([*(1 << bit for bit in range(63)), -(1 << 63)], n_bits)
    ]


def _compute_simhashes(texts: PackedBytes, shingle_words: int) -> list[np.ndarray]:
    """Compute each text's SimHash: a bit is set if more than half of its shingles' XXH64 hashes have it set."""
    words = texts.lower_ascii().words(SEPARATORS)
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    text_indices = np.repeat(np.arange(len(texts)), n_shingles)
    shingle_sizes = np.minimum(n_words, shingle_words)[text_indices]
    tokens = words.values.take(
        concat_ranges(concat_ranges(words.bounds[:-1], n_shingles), shingle_sizes)
    )
    shingles = pc.binary_join(
        pa.LargeListArray.from_arrays(sizes_to_bounds(shingle_sizes), tokens),
        pa.scalar(b" ", tokens.type),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, to_list(shingles), repeat(SEED)), "<u8", len(shingles)
    )

    bit_counts = [
        np.bincount(
            text_indices * 256 + byte_values, minlength=256 * len(texts)
        ).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return [np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()]
