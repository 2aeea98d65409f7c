"""Finding benchmark items in a corpus with a prefix-filtered set join.

Items are cut into windows of consecutive words, and a window is a set of shingles at known
offsets. A passage that holds t of its n shingles must hold one of any n - t + 1 of them, so only
that many, the rarest in the corpus, are joined (Chaudhuri, Ganti and Kaushik, 2006). Length and
positional bounds then fix the one passage that each candidate can be, and its words are compared.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from lintel.llm.documents import (
    split_batches,
    document_key,
    filter_by_keys,
    map_texts,
    share,
    sanitize_text,
)
from lintel.llm.packed import (
    PackedBytes,
    PackedWords,
    sizes_to_bounds,
    concat_ranges,
    to_list,
)
from lintel.operators.sizing import broadcast_if_small
from lintel.sources.workspace import materialize

# Words are runs of ASCII letters, digits and anything beyond ASCII.
SEPARATORS = bytes(
    value
    for value in range(128)
    if chr(value) not in string.ascii_letters + string.digits
)
# The sieve never outgrows 2**22 cells of 8 bytes. A fuller one only lets more shingles through to the join.
MAX_SIEVE_BITS = 22
PROBES_PER_BATCH = 50_000

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MatchConfig:
    """What counts as an occurrence of a window.

    A passage of the window's size must have at least `min_containment` of its shingles in their
    places. At 1 the words are equal; lower values also find passages in which words were replaced.
    """

    window_words: int = 10
    shingle_words: int = 3
    min_containment: float = 1.0

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.window_words
            and 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "Shingles must fit into windows, and containment must lie in (0, 1]"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Per row: doc_id, n_words, n_hit, the hit `spans` by word position, and the sorted `item_ids`.

    The benchmark has item_id and text. A to Z match in either case. An item shorter than a window
    is one window, and a null or wordless text has no words and no windows. Items with a null id
    hit words but are not listed; a repeated id is listed once.
    """
    windows = _build_benchmark_windows(benchmark, matching)
    scanned = _scan(docs, windows, matching)
    occurrences = scanned.where(F.col("window").isNotNull())
    items = (
        occurrences.select("key", "window")
        .distinct()
        .join(broadcast_if_small(windows.select("window", "item_id")), "window")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return (
        scanned.where(F.col("window").isNull())
        .join(_merge_hit_spans(occurrences).join(items, "key"), "key", "left")
        .select(
            "key.doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("spans", F.array()).alias("spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """The rows in which no window of the benchmark occurs, with all their columns."""
    scanned = _scan(docs, _build_benchmark_windows(benchmark, matching), matching)
    return filter_by_keys(docs, scanned.where(F.col("window").isNotNull()), "left_anti")


def _build_benchmark_windows(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """One row per item and distinct window: item_id, its `words`, and their hash as `window`."""

    def listed(texts: PackedBytes) -> list[pa.Array]:
        words = _split_words(texts)
        return [pa.LargeListArray.from_arrays(words.bounds, words.values)]

    n_windows = F.greatest(F.size("item") - matching.window_words + 1, F.lit(1))
    return materialize(
        map_texts(benchmark, listed, "item array<string>", item_id=F.col("item_id"))
        .where(F.size("item") > 0)
        .withColumn("first", F.explode(F.sequence(F.lit(1), n_windows)))
        .select(
            "item_id",
            F.slice("item", F.col("first"), matching.window_words).alias("words"),
        )
        .distinct()
        .withColumn("window", F.xxhash64(F.array_join("words", " ")))
    )


def _scan(docs: DataFrame, windows: DataFrame, matching: MatchConfig) -> DataFrame:
    """A row (key, n_words) per document, and one that also has window, start and end per occurrence."""
    prefixes = _select_prefix_shingles(docs, windows, matching)
    start = F.col("position") - F.col("offset")
    long_enough = F.col("n_words") >= F.size("words")
    in_place = (start >= 0) & (start + F.size("words") <= F.col("n_words"))

    def has_shingle(offset: Column) -> Column:
        there = F.slice(
            "context",
            (start - F.col("context_start") + offset + 1).cast("int"),
            F.col("width"),
        )
        return there == F.slice("words", offset + 1, F.col("width"))

    contained = F.size(F.filter(_shingle_offsets(), has_shingle)) >= F.col("needed")
    # The rows that stand for whole documents match nothing. Their own keys keep them from piling up in one task.
    probes = _build_probe_rows(
        docs, _ShingleBloomFilter.of(prefixes), matching.window_words
    ).withColumn(
        "probe",
        F.coalesce(
            "probe", F.concat(F.lit("#"), F.col("key.text_hash").cast("string"))
        ),
    )
    verified = (F.col("probe") == F.col("shingle")) & F.when(
        long_enough & in_place, contained
    )
    return materialize(
        probes.join(broadcast_if_small(prefixes), verified, "left")
        .where(F.col("position").isNull() | F.col("window").isNotNull())
        .select(
            "key",
            "n_words",
            "window",
            start.alias("start"),
            (start + F.size("words")).alias("end"),
        )
    )


def _select_prefix_shingles(
    docs: DataFrame, windows: DataFrame, matching: MatchConfig
) -> DataFrame:
    """The rarest shingles of each distinct window, as many as an occurrence cannot all lack."""
    n_shingles = F.size("words") - F.col("width") + 1
    shingles = materialize(
        windows.select("window", "words")
        .distinct()
        .withColumn("width", F.least(F.size("words"), F.lit(matching.shingle_words)))
        .withColumn(
            "needed",
            F.greatest(
                F.ceil(F.round(n_shingles * matching.min_containment, 9)), F.lit(1)
            ),
        )
        .withColumn("offset", F.explode(_shingle_offsets()))
        .withColumn(
            "shingle",
            F.array_join(F.slice("words", F.col("offset") + 1, F.col("width")), " "),
        )
    )
    rarity = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("n"), "shingle", "offset"
    )
    return materialize(
        shingles.join(
            _count_corpus_shingles(docs, _ShingleBloomFilter.of(shingles)),
            "shingle",
            "left",
        )
        .withColumn("place", F.row_number().over(rarity))
        .where(F.col("place") <= n_shingles - F.col("needed") + 1)
        .drop("n", "place")
    )


def _shingle_offsets() -> Column:
    return F.sequence(F.lit(0), F.size("words") - F.col("width"))


def _count_corpus_shingles(
    docs: DataFrame, sieve: Broadcast[_ShingleBloomFilter]
) -> DataFrame:
    """How often each shingle that passes the sieve occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            for _, shingles in sieve.value.passing(
                _split_words(PackedBytes.of(chunk["text"]))
            ):
                yield pa.record_batch(
                    shingles.value_counts().flatten(), ["shingle", "n"]
                )

    counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count, "shingle string, n bigint"
    )
    return counts.groupBy("shingle").agg(F.sum("n").alias("n"))


def _build_probe_rows(
    docs: DataFrame, sieve: Broadcast[_ShingleBloomFilter], window_words: int
) -> DataFrame:
    """A row per document, and one per shingle that passes the sieve, with the words within a window's reach."""
    source = docs.select(document_key().alias("key"), sanitize_text().alias("text"))
    fields = "n_words bigint, probe string, position bigint, context_start bigint, context array<string>"
    schema = StructType([source.schema["key"], *StructType.fromDDL(fields)])
    probe_types = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string())]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            words = _split_words(PackedBytes.of(chunk["text"]))
            keys, n_words = chunk["key"], np.diff(words.bounds)
            yield pa.record_batch(
                [keys, n_words, *[pa.nulls(len(keys), kind) for kind in probe_types]],
                schema.names,
            )
            for starts, shingles in sieve.value.passing(words):
                owners = np.searchsorted(words.bounds, starts, "right") - 1
                origins = words.bounds[owners]
                firsts = np.maximum(starts - window_words + 1, origins)
                context = _build_word_lists(
                    words,
                    firsts,
                    np.minimum(starts + window_words, words.bounds[owners + 1]),
                )
                columns = [
                    keys.take(owners),
                    n_words[owners],
                    shingles,
                    starts - origins,
                    firsts - origins,
                    context,
                ]
                yield pa.record_batch(columns, schema.names)

    return source.mapInArrow(probe, schema)


def _merge_hit_spans(occurrences: DataFrame) -> DataFrame:
    """Per document: its occurrences, merged where they overlap or touch, and the number of words in them."""
    in_order = Window.partitionBy("key").orderBy("start", "end")
    reach = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        occurrences.select("key", "start", "end")
        .distinct()
        .withColumn("after_gap", F.col("start") > reach)
        .withColumn("span", F.count_if("after_gap").over(in_order))
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        )
    )


@dataclass(frozen=True)
class _ShingleBloomFilter:
    """A blocked Bloom filter of shingles, which keeps nearly all that cannot join from becoming rows."""

    cells: np.ndarray
    n_bits: int
    widths: list[int]

    @classmethod
    def of(cls, shingles: DataFrame) -> Broadcast[_ShingleBloomFilter]:
        n, widths = shingles.agg(F.count("*"), F.collect_set("width")).first()
        n_bits = min(n.bit_length() + 3, MAX_SIEVE_BITS)

        def locate(texts: PackedBytes) -> tuple[np.ndarray, np.ndarray]:
            words = _split_words(texts)
            hashes = np.stack(_hash_shingles(words, max(widths)))[
                np.diff(words.bounds) - 1, words.bounds[:-1]
            ]
            return _bucket_index(hashes, n_bits), _pattern(hashes).view(np.int64)

        located = map_texts(
            shingles.select(F.col("shingle").alias("text")),
            locate,
            "cell bigint, pattern bigint",
        )
        filled = (
            located.groupBy("cell").agg(F.bit_or("pattern").alias("pattern")).toArrow()
        )
        cells = np.zeros(2**n_bits, np.int64)
        cells[filled["cell"].to_numpy()] = filled["pattern"].to_numpy()
        return share(
            shingles.sparkSession, cls(cells.view(np.uint64), n_bits, sorted(widths))
        )

    def passing(self, words: PackedWords) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Batches of the shingles that may be in the filter: the index of each one's first word, and its text."""
        by_width = _hash_shingles(words, max(self.widths, default=1))
        for width in self.widths:
            hashes = by_width[width - 1]
            cells = self.cells.take(_bucket_index(hashes, self.n_bits))
            starts = np.flatnonzero(cells)
            starts = starts[~cells[starts] & _pattern(hashes[starts]) == 0]
            starts = starts[
                starts + width
                <= words.bounds[np.searchsorted(words.bounds, starts, "right")]
            ]
            for first in range(0, len(starts), PROBES_PER_BATCH):
                some = starts[first : first + PROBES_PER_BATCH]
                yield some, pc.binary_join(
                    _build_word_lists(words, some, some + width), " "
                )


def _bucket_index(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    return (hashes >> 64 - n_bits).view(np.int64)


def _pattern(hashes: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduce(
        [1 << (hashes >> shift & 63) for shift in (8, 14, 20, 26)]
    )


def _split_words(texts: PackedBytes) -> PackedWords:
    return texts.lower_ascii().words(SEPARATORS)


def _build_word_lists(
    words: PackedWords, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    values = words.values.take(concat_ranges(starts, ends - starts)).cast(pa.string())
    return pa.ListArray.from_arrays(
        sizes_to_bounds(ends - starts).astype(np.int32), values
    )


def _hash_shingles(words: PackedWords, max_width: int) -> list[np.ndarray]:
    """For each width from 1, the hash of that many words from each word on, ignoring the ends of texts."""
    coded = words.values.dictionary_encode()
    single = np.fromiter(
        map(xxh64_intdigest, to_list(coded.dictionary)), np.uint64
    ).take(coded.indices.to_numpy())
    hashes = [single]
    for offset in range(1, max_width):
        hashes.append(hashes[-1] * _HASH_MULTIPLIER + np.roll(single, -offset))
    return hashes
