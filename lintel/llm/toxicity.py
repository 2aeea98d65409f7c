"""Detect toxic passages as maximal-scoring segments of per-word log-odds.

Words that match a learned cue (a lexicon term) score the cue's log-odds of toxic versus clean text,
and all others score slightly below zero. The maximal segments of that sequence are the candidate
passages (Ruzzo and Tompa, 1999). Extreme-value statistics estimate how often clean text of the same
length would reach each score (Karlin and Altschul, 1990), so a short toxic passage is not diluted
by a long document, and a long document is not flagged by chance.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lintel.llm.copy_weights import with_duplicate_weights
from lintel.llm.documents import map_texts, share
from lintel.llm.packed import NUMBER, PackedCharacters, PackedBytes, runs
from lintel.operators.sizing import broadcast_if_small
from lintel.sources.workspace import materialize

# A cue is a whole word, or a stem with a trailing "*" that matches all longer words with that prefix.
STEM_LENGTHS = range(4, 9)
# Strength, in words, of the Dirichlet prior that shrinks both classes towards their pooled frequencies.
PRIOR_WORDS = 1_000
# Minimum likelihood-ratio statistic for a cue (p < 0.001), regardless of effect size or the class it favours.
MIN_SIGNIFICANCE = 10.83
MAX_PASSAGE_P_VALUE = 0.05
THRESHOLD = 0.7

_SEGMENTS_SCHEMA = "n_words bigint, segments array<struct<start: bigint, end: bigint, log_odds: double>>"


@dataclass(frozen=True)
class Lexicon:
    """Log-odds per cue, plus the `neutral` default for words that match no cue."""

    cues: Mapping[str, float]
    neutral: float

    def segments(self, docs: DataFrame, **passthrough: Column) -> DataFrame:
        """Return the word count and maximal-scoring segments of each text."""
        shared = share(docs.sparkSession, self)
        return map_texts(
            docs,
            lambda texts: shared.value._scan(texts),
            _SEGMENTS_SCHEMA,
            **passthrough,
        )

    def _scan(self, texts: PackedBytes) -> tuple[np.ndarray, list[list[tuple]]]:
        words = _WordSpans.of(texts)
        scores = self._word_scores(words.vocabulary)[words.codes]
        hits = np.flatnonzero(scores > 0)
        hit_bounds = np.searchsorted(hits, words.bounds)
        segments: list[list[tuple]] = [[] for _ in range(len(texts))]
        for doc_idx in np.flatnonzero(np.diff(hit_bounds)).tolist():
            doc_hits = hits[hit_bounds[doc_idx] : hit_bounds[doc_idx + 1]]
            # Collapse each gap between hits into one score, then interleave the hits and gaps.
            gap_scores = np.add.reduceat(
                np.minimum(scores[doc_hits[0] : doc_hits[-1] + 1], 0),
                doc_hits - doc_hits[0],
            )
            interleaved = np.column_stack([scores[doc_hits], gap_scores])
            for first, last, total in maximal_segments(interleaved.ravel().tolist()):
                segments[doc_idx].append(
                    (
                        words.starts[doc_hits[first // 2]],
                        words.ends[doc_hits[last // 2]],
                        total,
                    )
                )
        return np.diff(words.bounds), segments

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        """Return the log-odds of each word's most specific matching cue."""
        scores = np.full(len(words), self.neutral)

        def assign_scores(
            keys: pa.Array, cues: Mapping[str, float], eligible: np.ndarray | bool
        ) -> None:
            cue_indices = (
                pc.index_in(keys, pa.array(list(cues), keys.type))
                .fill_null(-1)
                .to_numpy()
            )
            is_match = (cue_indices >= 0) & eligible
            scores[is_match] = np.fromiter(cues.values(), float)[cue_indices[is_match]]

        stems = {
            cue[:-1]: score for cue, score in self.cues.items() if cue.endswith("*")
        }
        lengths = pc.utf8_length(words).to_numpy()
        for length in sorted(set(map(len, stems))):
            assign_scores(
                pc.utf8_slice_codeunits(words, 0, length), stems, lengths > length
            )
        assign_scores(words, self.cues, True)
        return scores


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its calibration parameters.

    Clean text of n words is expected to have `rate * n * exp(-s)` segments that score s or more. A
    document's score is a logistic function of the combined surprisal (negative log p-value) of its segments.
    """

    lexicon: Lexicon
    rate: float
    intercept: float
    slope: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, a toxicity score from 0 to 1, and all significant passages for each row.

        Each passage has start and end offsets in code points, log_odds and p_value. Null and empty
        texts have no passages and get the minimum score, like any other text that matches no cue.
        """
        return self._judge(docs, doc_id=F.col("doc_id"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold, preserving all columns. Does not shuffle."""
        return (
            self._judge(docs, row=F.struct("*"))
            .where(F.col("score") < threshold)
            .select("row.*")
        )

    def _judge(self, docs: DataFrame, **passthrough: Column) -> DataFrame:
        evidence_df = _with_evidence(
            self.lexicon.segments(docs, **passthrough), self.rate
        )
        return evidence_df.select(
            *passthrough,
            (1 / (1 + F.exp(-self.intercept - self.slope * F.col("evidence")))).alias(
                "score"
            ),
            F.filter(
                "segments", lambda segment: segment["p_value"] <= MAX_PASSAGE_P_VALUE
            ).alias("passages"),
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labels: int = 200_000
) -> ToxicityModel:
    """Fit a model on the documents that `labels` (doc_id, toxic) marks as toxic (1) or clean (0).

    At most `max_labels` labelled ids are sampled by hash. Every significant word and stem in their
    texts is learned. Labels with a null or no matching document are ignored, and an id with conflicting
    labels counts as toxic. Unless both classes are present, no cue is learned and no text scores above 0.5.

    Exact and near duplicates with the same label are downweighted to count as one text, in both the
    lexicon and its calibration. Otherwise harmless words in a heavily duplicated text would look significant.
    """
    sampled_labels = (
        labels.select("doc_id", F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    labelled_df = docs.select("doc_id", "text").join(
        broadcast_if_small(materialize(sampled_labels)), "doc_id"
    )
    train_df = with_duplicate_weights(labelled_df, "toxic")
    lexicon = _fit_lexicon(train_df)

    weight = F.col("weight")
    segments_df = materialize(
        lexicon.segments(train_df, toxic=F.col("toxic"), weight=weight)
    )
    clean_df = segments_df.where(~F.col("toxic"))
    n_segments, n_words = clean_df.agg(
        F.sum(weight * F.size("segments")), F.sum(weight * F.col("n_words"))
    ).first()
    # Every segment scores at least the minimum toxic cue score, so the segment count calibrates the tail there.
    min_toxic_score = min(
        (score for score in lexicon.cues.values() if score > 0), default=0
    )
    rate = ((n_segments or 0) + 1) / ((n_words or 0) + 1) * math.exp(min_toxic_score)
    histogram = (
        _with_evidence(segments_df, rate)
        .groupBy(F.round("evidence", 2), "toxic")
        .sum("weight")
    )
    return ToxicityModel(
        lexicon,
        rate,
        *_fit_sigmoid(*np.array(histogram.collect(), float).reshape(-1, 3).T),
    )


def maximal_segments(scores: Iterable[float]) -> list[tuple[int, int, float]]:
    """Find all maximal-scoring segments in linear time, as (first index, last index, total score)."""
    # Each entry holds its index range, the prefix sums before and after it, and a pointer to the
    # nearest earlier entry with a lower starting sum.
    stack: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for index, score in enumerate(scores):
        first, start_sum, total = index, total, total + score
        if score <= 0:
            continue
        lower_idx = len(stack) - 1
        while lower_idx >= 0:
            prev_first, _, prev_start_sum, prev_end_sum, prev_lower_idx = stack[
                lower_idx
            ]
            if prev_start_sum < start_sum:
                if prev_end_sum >= total:
                    break
                first, start_sum = prev_first, prev_start_sum
                del stack[lower_idx:]
            lower_idx = prev_lower_idx
        stack.append((first, index, start_sum, total, lower_idx))
    return [
        (first, last, end_sum - start_sum)
        for first, last, start_sum, end_sum, _ in stack
    ]


@dataclass(frozen=True)
class _WordSpans:
    """Alphanumeric tokens, dictionary-encoded against a lowercase vocabulary, with their offsets in each text."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: PackedBytes) -> _WordSpans:
        characters = PackedCharacters.of(texts)
        starts, ends = runs(characters.kinds <= NUMBER, characters.bounds)
        encoded = texts.slices(
            characters.offsets[starts], characters.offsets[ends]
        ).dictionary_encode()
        bounds = np.searchsorted(starts, characters.bounds)
        text_starts = np.repeat(characters.bounds[:-1], np.diff(bounds))
        vocabulary = pc.utf8_lower(encoded.dictionary.cast(pa.string()))
        return cls(
            vocabulary,
            encoded.indices.to_numpy(),
            starts - text_starts,
            ends - text_starts,
            bounds,
        )


def _explode_distinct_words(docs: DataFrame, **passthrough: Column) -> DataFrame:
    """Return one row per document and distinct word, so that repeated lines do not inflate word counts."""

    def tokenize(texts: PackedBytes) -> list[pa.Array]:
        words = _WordSpans.of(texts)
        return [
            pa.LargeListArray.from_arrays(
                words.bounds, words.vocabulary.take(words.codes)
            )
        ]

    words_df = map_texts(docs, tokenize, "words array<string>", **passthrough)
    return words_df.select(
        *passthrough, F.explode(F.array_distinct("words")).alias("word")
    )


def _explode_cues(words_df: DataFrame) -> DataFrame:
    stems = [
        F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("*")))
        for n in STEM_LENGTHS
    ]
    return words_df.withColumn("cue", F.explode(F.array("word", *stems))).where(
        F.col("cue").isNotNull()
    )


def _fit_lexicon(train_df: DataFrame) -> Lexicon:
    toxic = F.col("toxic").cast("int")
    weight = F.col("weight")
    word_counts = materialize(
        _explode_distinct_words(train_df, toxic=F.col("toxic"), weight=weight)
        .groupBy("word")
        .agg(
            F.sum(weight * toxic).alias("n_toxic"),
            F.sum(weight * (1 - toxic)).alias("n_clean"),
        )
    )
    total_toxic, total_clean = word_counts.agg(
        F.sum("n_toxic"), F.sum("n_clean")
    ).first()
    if not total_toxic or not total_clean:
        return Lexicon({}, 0.0)
    cues = _deduplicate_cues(
        _select_significant_cues(word_counts, total_toxic, total_clean).collect()
    )
    # To first order, the log-odds of words matching no toxic cue equal the difference between
    # the relative frequencies of those cues in clean and toxic text.
    toxic_cues = {name: cue for name, cue in cues.items() if cue.log_odds > 0}
    root_cues = [
        cue for name, cue in toxic_cues.items() if not _find_stem_cues(toxic_cues, name)
    ]
    neutral = sum(
        cue.n_clean / total_clean - cue.n_toxic / total_toxic for cue in root_cues
    )

    def is_redundant(cue: Row) -> bool:
        """Return whether the cue has the same log-odds as its longest stem."""
        return any(
            math.isclose(stem.log_odds, cue.log_odds)
            for stem in _find_stem_cues(cues, cue.cue)[-1:]
        )

    return Lexicon(
        {name: cue.log_odds for name, cue in cues.items() if not is_redundant(cue)},
        float(neutral),
    )


def _deduplicate_cues(cue_rows: Iterable[Row]) -> dict[str, Row]:
    """Index cues by name, keeping only the longest of those that match exactly the same training words."""
    cues = {cue.cue: cue for cue in sorted(cue_rows)}
    duplicate_stems = {
        stem.cue
        for name, cue in cues.items()
        for stem in _find_stem_cues(cues, name)
        if (stem.n_toxic, stem.n_clean) == (cue.n_toxic, cue.n_clean)
    }
    return {name: cue for name, cue in cues.items() if name not in duplicate_stems}


def _find_stem_cues(cues: Mapping[str, Row], name: str) -> list[Row]:
    """Return the stem cues that are proper prefixes of a word or stem, shortest first."""
    stems = (
        f"{name[:length]}*" for length in STEM_LENGTHS if length < len(name.rstrip("*"))
    )
    return [cues[stem] for stem in stems if stem in cues]


def _select_significant_cues(
    word_counts: DataFrame, total_toxic: float, total_clean: float
) -> DataFrame:
    toxic, clean = F.col("n_toxic"), F.col("n_clean")
    pooled_freq = (toxic + clean) / (total_toxic + total_clean)

    def smoothed_log_freq(n: Column, total: float) -> Column:
        return F.log((n + PRIOR_WORDS * pooled_freq) / (total + PRIOR_WORDS))

    def deviance(n: Column, total: float) -> Column:
        return F.when(n > 0, 2 * n * F.log(n / (pooled_freq * total))).otherwise(0.0)

    return (
        _explode_cues(word_counts)
        .groupBy("cue")
        .agg(F.sum(toxic).alias("n_toxic"), F.sum(clean).alias("n_clean"))
        .withColumn(
            "log_odds",
            smoothed_log_freq(toxic, total_toxic)
            - smoothed_log_freq(clean, total_clean),
        )
        .withColumn(
            "significance", deviance(toxic, total_toxic) + deviance(clean, total_clean)
        )
        .where(F.col("significance") >= MIN_SIGNIFICANCE)
    )


def _with_evidence(segments_df: DataFrame, rate: float) -> DataFrame:
    """Add a Gumbel p_value to each segment, and an `evidence` column that aggregates each row's segments."""

    def surprisal(segment: Column) -> Column:
        excess = segment["log_odds"] - F.log(rate * F.col("n_words"))
        # Far in the tail the p-value underflows, but its negative logarithm converges to the excess.
        return F.when(excess > 30, excess).otherwise(-F.log(-F.expm1(-F.exp(-excess))))

    return segments_df.withColumns(
        {
            "evidence": F.log1p(
                F.aggregate("segments", F.lit(0.0), lambda acc, s: acc + surprisal(s))
            ),
            "segments": F.transform(
                "segments", lambda s: s.withField("p_value", F.exp(-surprisal(s)))
            ),
        }
    )


def _fit_sigmoid(
    evidence: np.ndarray, toxic: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling on a histogram. Label smoothing keeps the slope finite if the classes are separable."""
    n_toxic = counts @ toxic
    n_clean = counts @ (1 - toxic)
    target = np.where(toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    design = np.column_stack([np.ones_like(evidence), evidence])
    weights = np.zeros(2)
    for _ in range(100):
        fitted = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T @ (
            design * (counts * fitted * (1 - fitted))[:, None]
        ) + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (counts * (target - fitted)))
        weights += step / max(1.0, np.abs(step).max())
    return min(float(weights[0]), 0.0), max(float(weights[1]), 0.0)
