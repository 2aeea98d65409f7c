"""Reconstruct conversation threads from messages that quote each other, and strip the quoted text.

Messages have conv_id, turn, role and text. Quoted passages are hashed and joined to the earlier
source messages that contain them to find each message's parent. The reply trees are then numbered
in preorder. Long conversations use pointer jumping, so they are never collected into a single task.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lintel.llm.documents import map_texts
from lintel.llm.packed import PackedBytes, to_list
from lintel.operators.ordered import group_size, preceding_max, with_window_aggregates
from lintel.operators.sizing import broadcast_if_small
from lintel.sources.workspace import materialize

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
# Conversations up to this size are collected into one row and traversed, which gives the same order in one shuffle.
MAX_WALKED_MESSAGES = 1_000

_QUOTE_PREFIX = re.compile(r"[ \t>]*>|")
_ATTRIBUTION = re.compile(r"\b(wrote|writes|a écrit|schrieb|escribió)\s?:\s*$")
_SENTENCE_END = re.compile(r"[.!?。！？]\s")
_WORD = re.compile(r"\w+")
_PARSED_SCHEMA = "text string, written array<bigint>, quoted array<struct<passage: bigint, level: int, n_words: int>>"


def link_replies(messages: DataFrame) -> DataFrame:
    """Return conv_id, turn, role, `text` with quotes stripped, reply_to, position and depth per distinct message.

    A message's parent is the earlier message in its conversation that it quotes at the shallowest level,
    with ties broken by most words quoted and then by recency. reply_to is the parent's turn. A message
    that quotes no earlier message is the root of a new tree. `position` is the zero-based preorder index
    within the conversation, with roots and siblings ordered by turn.

    Input rows are deduplicated. Null turns sort first, and ties are broken by a hash of role and text. Null
    text is treated as empty, and all rows with a null conv_id form one conversation. Other columns are ignored.
    """
    content_hash = F.xxhash64(F.isnull("role"), "role", "text").alias("content")
    message_key = F.struct("conv_id", "turn", content_hash)
    parsed = materialize(
        map_texts(
            messages,
            _parse_messages,
            _PARSED_SCHEMA,
            message=message_key,
            role=F.col("role"),
        )
    )
    nodes = (
        parsed.select("message").distinct().join(_parents(parsed), "message", "left")
    )
    return (
        parsed.select("message", "role", "text")
        .dropDuplicates(["message"])
        .join(_with_preorder(materialize(nodes)), "message")
        .withColumn("reply_to", F.col("parent.turn"))
        .select(
            "message.conv_id",
            "message.turn",
            "role",
            "text",
            "reply_to",
            "position",
            "depth",
        )
    )


def format_conversations(
    linked_messages: DataFrame,
    messages_per_part: int = 256,
    template: str = CHAT_TEMPLATE,
) -> DataFrame:
    """Render the output of `link_replies` as transcripts with conv_id, part, n_messages, turns, reply_to and text.

    Long conversations are split into multiple parts, which bounds row size without dropping messages.
    The template is formatted with role and text; a null role is rendered as 'unknown'.
    """
    rendered = F.format_string(
        template, F.coalesce("role", F.lit("unknown")), "text"
    ).alias("rendered")
    return (
        linked_messages.groupBy(
            "conv_id", F.floor(F.col("position") / messages_per_part).alias("part")
        )
        .agg(
            F.sort_array(
                F.collect_list(F.struct("position", "turn", "reply_to", rendered))
            ).alias("messages")
        )
        .select(
            "conv_id",
            "part",
            F.size("messages").alias("n_messages"),
            F.col("messages.turn").alias("turns"),
            F.col("messages.reply_to").alias("reply_to"),
            F.array_join("messages.rendered", "").alias("text"),
        )
    )


def parse_message(text: str) -> tuple[str, list[int], list[tuple[int, int, int]]]:
    """Return the unquoted text, its passage hashes, and (hash, quote level, word count) for each quoted passage."""
    blocks = [
        (level, [line for _, line in lines])
        for level, lines in groupby(_iter_quote_levels(text), itemgetter(0))
    ]
    unquoted_lines = []
    unquoted_hashes = set()
    quoted_passages = set()
    for index, (level, lines) in enumerate(blocks):
        introduces_quote = index + 1 < len(blocks) and blocks[index + 1][0] > level
        if introduces_quote:
            body, _, last_line = "\n".join(lines).rstrip().rpartition("\n")
            lines = body.split("\n") if _ATTRIBUTION.search(last_line) else lines
        if level == 0:
            unquoted_lines += lines
            unquoted_hashes.update(
                passage_hash for passage_hash, _ in _hash_passages(lines)
            )
        else:
            quoted_passages.update(
                (passage_hash, level, n_words)
                for passage_hash, n_words in _hash_passages(lines)
            )
    return (
        "\n".join(unquoted_lines).strip(),
        sorted(unquoted_hashes),
        sorted(quoted_passages),
    )


def _parse_messages(texts: PackedBytes) -> list[tuple]:
    return list(zip(*map(parse_message, texts.strings()), strict=True))


def _iter_quote_levels(text: str) -> Iterator[tuple[int, str]]:
    """Yield each line's quote level (number of leading '>') and remaining text. A '>' in a code fence is literal."""
    in_code_fence = False
    for line in re.split(r"\r?\n", text):
        prefix = "" if in_code_fence else _QUOTE_PREFIX.match(line)[0]
        in_code_fence ^= line.lstrip().startswith("```") and line.count("```") == 1
        yield prefix.count(">"), line[len(prefix) :]


def _hash_passages(lines: list[str]) -> Iterator[tuple[int, int]]:
    """Yield the hash and word count of each line and sentence, ignoring case, whitespace and punctuation.

    Line hashes match quotes that were trimmed, and sentence hashes match quotes that were rewrapped.
    """
    normalized = unicodedata.normalize("NFKC", "\n".join(lines)).casefold()
    for passage in {*normalized.split("\n"), *_SENTENCE_END.split(normalized)}:
        if words := _WORD.findall(passage):
            yield xxh64_intdigest(" ".join(words).encode()) - 2**63, len(words)


def _parents(parsed: DataFrame) -> DataFrame:
    """Find the `parent` of each `message` that quotes an earlier one."""
    passage_key = F.struct("message.conv_id", "passage").alias("passage")
    sources = parsed.select("message", F.explode("written").alias("passage"))
    sources = sources.select(passage_key, F.col("message").alias("original"))
    source_stats = sources.groupBy("passage").agg(
        F.min("original").alias("original"), F.count("*").alias("n_writers")
    )
    quotes = materialize(
        parsed.select("message", F.inline("quoted"))
        .withColumn("passage", passage_key)
        .join(source_stats, "passage")
        .where(F.col("original") < F.col("message"))
        .withColumn("shallowest", F.min("level").over(Window.partitionBy("message")))
        .where("level = shallowest")
        .drop("level", "shallowest")
        .distinct()
    )
    single_source = quotes.where("n_writers = 1")
    multi_source = quotes.where("n_writers > 1")
    if not multi_source.isEmpty():
        ambiguous_passages = broadcast_if_small(
            materialize(multi_source.select("passage").distinct())
        )
        sources = materialize(sources.join(ambiguous_passages, "passage", "left_semi"))
        ambiguous_messages = broadcast_if_small(
            materialize(multi_source.select("message").distinct())
        )
        latest_source_quotes = _resolve_latest_sources(
            multi_source, sources
        ).unionByName(single_source.join(ambiguous_messages, "message", "left_semi"))
        resolved_quotes = single_source.join(ambiguous_messages, "message", "left_anti")
        quotes = _add_candidate_sources(
            materialize(latest_source_quotes), sources
        ).unionByName(resolved_quotes)
    return _select_most_quoted(quotes).select(
        "message", F.col("best.original").alias("parent")
    )


def _select_most_quoted(quotes: DataFrame) -> DataFrame:
    """Return each message's most-quoted source as `best` = (n_words, original), with ties going to the latest."""
    totals = quotes.groupBy("message", "original").agg(
        F.sum("n_words").alias("n_words")
    )
    return totals.groupBy("message").agg(
        F.max(F.struct("n_words", "original")).alias("best")
    )


def _resolve_latest_sources(quotes: DataFrame, sources: DataFrame) -> DataFrame:
    """Set each quote's `original` to the latest source of its passage that precedes the quoting message."""
    source_events = sources.withColumn("message", F.col("original"))
    events = quotes.drop("original").unionByName(
        source_events, allowMissingColumns=True
    )
    # Quote rows have a null `original`, so they sort before source rows from the same message.
    with_latest = with_window_aggregates(
        events, ["passage"], ["message", "original"], latest=preceding_max("original")
    )
    return (
        with_latest.where(F.isnull("original"))
        .drop("original")
        .withColumnRenamed("latest", "original")
    )


def _add_candidate_sources(quotes: DataFrame, sources: DataFrame) -> DataFrame:
    """Given quotes resolved to their latest sources, add rows for each earlier source that could be the most quoted.

    Each message's quoted passages are ordered from most to least common. A source whose rarest match is
    passage P matches at most the cumulative word count up to P, and is no later than P's latest source.
    P's other sources are looked up only if this upper bound beats a known candidate. This pruning avoids
    a many-to-many join explosion on common phrases.
    """
    multi_source = quotes.where("n_writers > 1").drop("original")

    def add_candidate_quotes(candidates: DataFrame) -> DataFrame:
        matches = multi_source.join(candidates, "message").join(
            sources, ["passage", "original"], "left_semi"
        )
        return quotes.unionByName(matches).distinct()

    rarity = F.struct(-F.col("n_writers"), "passage")
    initial_candidates = quotes.groupBy("message").agg(
        F.max_by("original", rarity).alias("original")
    )
    cumulative_words = F.sum("n_words").over(
        Window.partitionBy("message").orderBy(rarity)
    )
    additional_candidates = (
        quotes.withColumn("n_words", cumulative_words)
        .join(_select_most_quoted(add_candidate_quotes(initial_candidates)), "message")
        .where(F.struct("n_words", "original") > F.col("best"))
        .select("message", "passage", F.col("original").alias("latest"))
        .join(broadcast_if_small(sources), "passage", "left")
        .select("message", F.coalesce("original", "latest").alias("original"))
        .where(F.col("original") < F.col("message"))
    )
    return add_candidate_quotes(
        additional_candidates.union(initial_candidates).distinct()
    )


def _with_preorder(nodes: DataFrame) -> DataFrame:
    """Add the preorder `position` and `depth` to a forest of (message, parent) rows."""
    keyed_nodes = nodes.withColumn("conversation", F.struct("message.conv_id"))
    long_conversations = materialize(
        keyed_nodes.groupBy("conversation")
        .count()
        .where(F.col("count") > MAX_WALKED_MESSAGES)
    )
    if long_conversations.isEmpty():
        return _preorder_by_traversal(nodes)
    long_conversations = broadcast_if_small(long_conversations)
    short_conv_nodes, long_conv_nodes = (
        keyed_nodes.join(long_conversations, "conversation", how).select(nodes.columns)
        for how in ("left_anti", "left_semi")
    )
    return _preorder_by_traversal(short_conv_nodes).unionByName(
        _preorder_by_pointer_jumping(long_conv_nodes)
    )


def _preorder_by_traversal(nodes: DataFrame) -> DataFrame:
    """Implement `_with_preorder` for short conversations. Relies on parents always sorting before their replies."""

    @F.arrow_udf("array<array<bigint>>")
    def preorder_udf(forests: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_positions_and_depths(parents.tolist())
                for parents in to_list(forests)
            ],
            pa.list_(pa.list_(pa.int64())),
        )

    parent_indices = F.transform(
        "parents",
        lambda parent: F.coalesce(F.array_position("messages", parent), F.lit(0)),
    )
    return (
        nodes.groupBy("message.conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("message", "parent"))).alias("links"))
        .select(
            F.col("links.message").alias("messages"),
            F.col("links.parent").alias("parents"),
        )
        .withColumn("places", preorder_udf(parent_indices))
        .select(F.inline(F.arrays_zip("messages", "parents", "places")))
        .selectExpr(
            "messages AS message",
            "parents AS parent",
            "places[0] AS position",
            "places[1] AS depth",
        )
    )


def _compute_positions_and_depths(parents: list[int]) -> list[list[int]]:
    """Return each node's preorder position and depth. Nodes are numbered from 1, and roots have parent 0."""
    subtree_sizes = [1] * (len(parents) + 1)
    for node in range(len(parents), 0, -1):
        subtree_sizes[parents[node - 1]] += subtree_sizes[node]
    positions_and_depths = [[-1, -1]]
    next_position = [0]
    for node, parent in enumerate(parents, start=1):
        positions_and_depths.append(
            [next_position[parent], positions_and_depths[parent][1] + 1]
        )
        next_position.append(next_position[parent] + 1)
        next_position[parent] += subtree_sizes[node]
    return positions_and_depths[1:]


def _preorder_by_pointer_jumping(nodes: DataFrame) -> DataFrame:
    """Implement `_with_preorder` for conversations of any length, using list ranking on their Euler tours.

    Each tour step points to its predecessor and holds partial sums over the steps it skips. Every
    iteration doubles the jump distance. No two steps point to the same target, so the joins have no hot keys.
    """
    steps = materialize(_build_euler_tour(nodes))
    finished = []
    max_tour_length = steps.agg(F.max("n_steps")).first()[0] or 0
    jump_distance = 1
    while jump_distance < max_tour_length:
        finished.append(steps.where(F.col("n_steps") <= jump_distance))
        steps = steps.where(F.col("n_steps") > jump_distance)
        targets = steps.select(
            F.col("step").alias("target"),
            F.struct("before", "entered", "depth").alias("skipped"),
        )
        joined = steps.join(targets, F.coalesce("before", "step") == F.col("target"))
        partial_sums = {
            name: F.col(name)
            + F.when(F.isnull("before"), 0).otherwise(F.col("skipped")[name])
            for name in ("entered", "depth")
        }
        steps = materialize(
            joined.withColumns(
                {**partial_sums, "before": F.col("skipped.before")}
            ).drop("target", "skipped")
        )
        jump_distance *= 2
    return (
        reduce(DataFrame.unionByName, finished, steps)
        .where("step.enters")
        .select(
            "step.message",
            "parent",
            (F.col("entered") - 1).alias("position"),
            (F.col("depth") - 1).alias("depth"),
        )
    )


def _build_euler_tour(nodes: DataFrame) -> DataFrame:
    """Build an enter step and an exit step per message, each with its predecessor in the `before` column."""
    neighbours = with_window_aggregates(
        nodes.withColumn("conv_id", F.col("message.conv_id")),
        ["conv_id"],
        ["parent", "message"],
        previous=preceding_max(F.struct("parent", "message")),
        size=group_size(),
    )
    last_children = nodes.groupBy(F.col("parent")).agg(
        F.max("message").alias("youngest")
    )
    neighbours = neighbours.join(
        last_children.withColumnRenamed("parent", "message"), "message", "left"
    )
    previous_sibling = F.when(
        F.col("previous.parent").eqNullSafe(F.col("parent")), F.col("previous.message")
    )

    def build_step_key(message: Column, is_enter: bool) -> Column:
        return F.when(
            message.isNotNull(),
            F.struct(message.alias("message"), F.lit(is_enter).alias("enters")),
        )

    def build_step(is_enter: bool, predecessor: Column) -> Column:
        return F.struct(
            build_step_key(F.col("message"), is_enter).alias("step"),
            predecessor.alias("before"),
            F.lit(int(is_enter)).cast("long").alias("entered"),
            F.lit(1 if is_enter else -1).cast("long").alias("depth"),
        )

    enter_step = build_step(
        True,
        F.coalesce(
            build_step_key(previous_sibling, False),
            build_step_key(F.col("parent"), True),
        ),
    )
    exit_step = build_step(
        False,
        F.coalesce(
            build_step_key(F.col("youngest"), False),
            build_step_key(F.col("message"), True),
        ),
    )
    return neighbours.select(
        "parent",
        (2 * F.col("size")).alias("n_steps"),
        F.inline(F.array(enter_step, exit_step)),
    )
