"""Document Merkle trees built entirely from Spark SQL expressions.

The hierarchy is root, section, paragraph, sentence, so even a single-paragraph text has branches.
Every node has a SHA-256 `digest` and `n_chars`, and non-leaf nodes also have `children`. The leaves
cover the text with no gaps or overlaps, so equal root digests imply equal texts.

Each line is a paragraph. Sections use content-defined chunking: a section ends at a blank line, or
after a paragraph whose digest meets the boundary condition (about one in four). Because boundaries
depend on content rather than position, inserting a paragraph leaves all other sections unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lintel.llm.documents import sanitize_text

PARAGRAPH_PATTERN = r"[^\n]+(?:\n[\r\n]*)?|\n+"
SENTENCE_PATTERN = r"[^.!?。！？]+[.!?。！？\s]*|[.!?。！？\s]+"
LEVELS = ("section", "paragraph", "sentence")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each row's doc_id, `fingerprint` (root digest) and `tree`. Null or empty text gives a childless root."""
    trees = docs.select("doc_id", merkle_tree(sanitize_text()).alias("tree"))
    return trees.select("doc_id", F.col("tree.digest").alias("fingerprint"), "tree")


def merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a text, treating null as empty."""
    lines = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(PARAGRAPH_PATTERN), 0
    )
    sections = _let(
        lines,
        lambda texts: _let(
            F.transform(texts, _build_paragraph_node),
            lambda nodes: _build_section_nodes(texts, nodes),
        ),
    )
    return _build_branch_node("root", sections)


def dice_similarity(tree: Column, other: Column) -> Column:
    """Compute the Dice coefficient of two trees' digests: 1 only for equal texts, 0 if they share no sentence."""

    def dice(left: Column, right: Column) -> Column:
        return (
            2 * F.size(F.array_intersect(left, right)) / (F.size(left) + F.size(right))
        )

    similarity = _let(
        _distinct_digests(tree),
        lambda left: _let(_distinct_digests(other), lambda right: dice(left, right)),
    )
    return F.when(tree["digest"] == other["digest"], 1.0).otherwise(similarity)


def first_difference(tree: Column, other: Column) -> Column:
    """Return the code point offset of the first differing subtree, or null if the texts are equal."""

    def descend(left: Column, right: Column, n_levels: int) -> Column:
        digest_matches = F.zip_with(
            left["children"]["digest"],
            right["children"]["digest"],
            lambda a, b: a.eqNullSafe(b),
        )

        def compute_offset(child_position: Column) -> Column:
            prefix_chars = _total_chars(
                F.slice(left["children"], 1, child_position - 1)
            )
            if n_levels == 1:
                return prefix_chars
            subtrees = [
                F.try_element_at(node["children"], child_position)
                for node in (left, right)
            ]
            return prefix_chars + F.coalesce(descend(*subtrees, n_levels - 1), F.lit(0))

        return _let(F.array_position(digest_matches, False).cast("int"), compute_offset)

    return F.when(tree["digest"] != other["digest"], descend(tree, other, len(LEVELS)))


def locate_edits(pairs: DataFrame) -> DataFrame:
    """Diff the `old` and `new` trees of each doc_id and return the sentences present in only one of them.

    Output rows have doc_id, `side` ('old' or 'new'), and start and end as code point offsets in that side's text.
    Only differing subtrees are expanded. Moving a subtree is not an edit, but adding or removing a
    copy of one is. A null tree is treated as empty, and duplicate pairs are compared once.
    """
    pair_key = F.struct(
        "doc_id", F.col("old.digest").alias("old"), F.col("new.digest").alias("new")
    )
    sides = [
        F.struct(F.lit(side).alias("side"), F.col(side).alias("node"))
        for side in ("old", "new")
    ]
    nodes = (
        pairs.where(~F.col("old.digest").eqNullSafe(F.col("new.digest")))
        .select(pair_key.alias("pair"), "old", "new")
        .dropDuplicates(["pair"])
        .select("pair", F.lit(0).alias("start"), F.inline(F.array(*sides)))
    )
    # Every window below partitions by `pair` first, so the deduplication above is the only shuffle.
    sibling_window = Window.partitionBy("pair", "side", "start").orderBy("place")
    duplicate_window = Window.partitionBy("pair", "node.digest", "side").orderBy(
        "start"
    )
    for _ in LEVELS:
        nodes = (
            nodes.select(
                "pair",
                "side",
                "start",
                F.posexplode("node.children").alias("place", "node"),
            )
            .withColumn(
                "start",
                F.col("start")
                + F.sum("node.n_chars").over(sibling_window)
                - F.col("node.n_chars"),
            )
            .withColumn("copy", F.row_number().over(duplicate_window))
            .withColumn(
                "n_sides",
                F.count("*").over(Window.partitionBy("pair", "node.digest", "copy")),
            )
            .where(F.col("n_sides") == 1)
        )
    return nodes.select(
        "pair.doc_id",
        "side",
        "start",
        (F.col("start") + F.col("node.n_chars")).alias("end"),
    )


def _build_paragraph_node(line: Column) -> Column:
    def build_leaf(sentence: Column) -> Column:
        return F.struct(
            _digest("sentence", sentence),
            F.length(sentence).cast("long").alias("n_chars"),
        )

    return _build_branch_node(
        "paragraph",
        F.transform(F.regexp_extract_all(line, F.lit(SENTENCE_PATTERN), 0), build_leaf),
    )


def _build_section_nodes(lines: Column, paragraphs: Column) -> Column:
    def mark_section_end(line: Column, index: Column) -> Column:
        is_last = index == F.size(lines) - 1
        is_hash_boundary = paragraphs[index]["digest"] < "4"
        return F.when(
            is_last
            | is_hash_boundary
            | line.endswith("\n\n")
            | line.endswith("\n\r\n"),
            index + 1,
        )

    def split_sections(ends: Column) -> Column:
        def build_section(end: Column, index: Column) -> Column:
            start = F.coalesce(F.get(ends, index - 1), F.lit(0))
            return _build_branch_node(
                "section", F.slice(paragraphs, start + 1, end - start)
            )

        return F.transform(ends, build_section)

    return _let(
        F.filter(F.transform(lines, mark_section_end), F.isnotnull), split_sections
    )


def _build_branch_node(level: str, children: Column) -> Column:
    def build_node(nodes: Column) -> Column:
        digest = _digest(level, F.array_join(nodes["digest"], ""))
        return F.struct(
            digest, _total_chars(nodes).alias("n_chars"), nodes.alias("children")
        )

    return _let(children, build_node)


def _digest(level: str, content: Column) -> Column:
    """Hash the content with its level as a domain separator, so a leaf cannot collide with a branch node."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256).alias("digest")


def _total_chars(nodes: Column) -> Column:
    return F.aggregate(
        nodes["n_chars"], F.lit(0).cast("long"), lambda total, n: total + n
    )


def _distinct_digests(tree: Column) -> Column:
    levels = [F.array(tree)]
    for _ in LEVELS:
        levels.append(F.flatten(levels[-1]["children"]))
    return F.array_distinct(F.concat(*[nodes["digest"] for nodes in levels]))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise recompute it at each use inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
