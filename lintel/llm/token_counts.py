"""Exact token counts, updated incrementally after edits without re-encoding entire documents.

Each document has a segment tree over its pre-tokens (pieces). A leaf covers a short run of pieces,
and each node stores the character and token counts of its subtree. An edit locates the affected leaves
by character count, re-encodes only those plus a little context, and updates their ancestors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lintel.llm.documents import split_batches, map_texts, share, sanitize_text
from lintel.llm.packed import PackedCharacters, PackedBytes, to_list
from lintel.llm.pieces import (
    PIECE_PATTERN,
    PieceCache,
    split_pieces,
    find_piece_boundaries,
    read_ranks,
)

PIECES_PER_LEAF = 32
# Maximum number of characters the split pattern reads past a piece to determine where it ends.
LOOKAHEAD = 2

_TREE_SCHEMA = (
    "text string, n_tokens bigint, tree_chars array<int>, tree_tokens array<int>"
)
_EDIT_STATS_SCHEMA = (
    "token_change bigint, n_applied bigint, n_rejected bigint, reencoded_chars bigint"
)


def build_count_trees(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Count tokens using a .tiktoken vocabulary and build a segment tree for each row.

    Returns `doc_id`, `text`, `n_tokens`, and the tree as `tree_chars` and `tree_tokens`. Store the
    result and pass it to `apply_edits` when texts change. A null text becomes an empty string with zero tokens.
    """
    counter = share(docs.sparkSession, _TokenCounter(read_ranks(ranks_path)))
    return map_texts(
        docs,
        lambda texts: counter.value.build(texts),
        _TREE_SCHEMA,
        doc_id=F.col("doc_id"),
    )


def apply_edits(trees: DataFrame, edits: DataFrame, ranks_path: str) -> DataFrame:
    """Return the updated trees, with `token_change`, `n_applied`, `n_rejected` and `reencoded_chars` added.

    Each edit (doc_id, start, end, replacement) replaces a code point range of the text as it was before
    this call, like a hunk in a patch. A document's edits are therefore collected into a single row,
    roughly the size of the old and new text combined.

    Edits are deduplicated, a null replacement is a deletion, and insertions at the same offset are
    ordered by replacement text. An edit is rejected if either offset is null or out of range, or if it
    overlaps an accepted edit that starts earlier. Edits apply to every row with a matching `doc_id`;
    edits with a null or unmatched `doc_id` are ignored.
    """
    counter = share(trees.sparkSession, _TokenCounter(read_ranks(ranks_path)))
    offset_cols = [
        F.coalesce(F.col(name).cast("long"), F.lit(-1)).alias(name)
        for name in ("start", "end")
    ]
    hunk = F.struct(*offset_cols, sanitize_text("replacement").alias("replacement"))
    patches = (
        edits.where(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.collect_set(hunk).alias("patch"))
    )
    joined = trees.select("doc_id", "text", "tree_chars", "tree_tokens").join(
        patches, "doc_id", "left"
    )
    result_schema = StructType.fromDDL(f"{_TREE_SCHEMA}, {_EDIT_STATS_SCHEMA}")
    row_type = pa.struct(to_arrow_schema(result_schema))

    def apply_patches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            columns = [
                to_list(chunk[name])
                for name in ("text", "tree_chars", "tree_tokens", "patch")
            ]
            updated_rows = pa.array(
                [counter.value.revise(*row) for row in zip(*columns, strict=True)],
                row_type,
            )
            yield pa.RecordBatch.from_struct_array(updated_rows).add_column(
                0, "doc_id", chunk["doc_id"]
            )

    return joined.mapInArrow(
        apply_patches, StructType([joined.schema["doc_id"], *result_schema])
    )


@dataclass
class SegmentTree:
    """Character and token sums in heap order: node 1 is the root, and the second half of each list holds the leaves."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaf_chars: Sequence[int], leaf_tokens: Sequence[int]) -> SegmentTree:
        """Build a tree from leaf counts, zero-padding the number of leaves to a power of two."""
        width = 1 << max(len(leaf_chars) - 1, 0).bit_length()
        sums = [
            [0] * width + [*leaves] + [0] * (width - len(leaves))
            for leaves in (leaf_chars, leaf_tokens)
        ]
        for node in range(width - 1, 0, -1):
            for values in sums:
                values[node] = values[2 * node] + values[2 * node + 1]
        return cls(*sums)

    @property
    def width(self) -> int:
        """The number of leaves, which is also the index of the first leaf."""
        return len(self.chars) // 2

    def find(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at `position`."""
        node, start, width = 1, 0, self.width
        while node < width:
            node *= 2
            if start + self.chars[node] <= position:
                start += self.chars[node]
                node += 1
        return node, start

    def replace(
        self, first: int, last: int, leaf_chars: list[int], leaf_tokens: list[int]
    ) -> None:
        """Replace leaves `first` to `last` inclusive, rebuilding the tree if the new leaves do not fit."""
        updates = ((self.chars, leaf_chars), (self.tokens, leaf_tokens))
        if len(leaf_chars) > last - first + 1:
            spliced = [
                values[self.width : first] + leaves + values[last + 1 :]
                for values, leaves in updates
            ]
            rebuilt = SegmentTree.over(
                *[list(filter(None, leaves)) for leaves in spliced]
            )
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
            return
        for values, leaves in updates:
            for node, value in enumerate(leaves, first):
                delta = value - values[node]
                while node and delta:
                    values[node] += delta
                    node //= 2


class _TokenCounter:
    """Counts tokens for a given vocabulary. Each Python worker builds its own encoder and cache."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self._pattern = regex.compile(PIECE_PATTERN)
        self._cache = PieceCache()

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "pieces", pat_str=r"(?s).+", mergeable_ranks=self.ranks, special_tokens={}
        )

    def _count(self, piece: str) -> int:
        return (
            1
            if piece.encode() in self.ranks
            else len(self._encoding.encode_ordinary(piece))
        )

    def build(self, texts: PackedBytes) -> list:
        characters = PackedCharacters.of(texts)
        offsets = find_piece_boundaries(characters)
        pieces = split_pieces(texts, characters, offsets)
        # Emit one dummy byte per token, so the encodings' bounds are cumulative token counts.
        counts = self._cache.encode(
            pieces.values,
            lambda misses: [bytes(self._count(p.decode())) for p in misses],
        ).bounds
        trees = []
        for first, last in pairwise(pieces.bounds.tolist()):
            splits = np.array([*range(first, last, PIECES_PER_LEAF), last])
            trees.append(
                SegmentTree.over(
                    np.diff(offsets[splits]).tolist(), np.diff(counts[splits]).tolist()
                )
            )
        return [
            texts.to_arrow(),
            np.diff(counts[pieces.bounds]),
            [t.chars for t in trees],
            [t.tokens for t in trees],
        ]

    def revise(
        self,
        text: str,
        chars: np.ndarray,
        tokens: np.ndarray,
        patch: Sequence[dict] | None,
    ) -> tuple:
        tree = SegmentTree(chars.tolist(), tokens.tolist())
        hunks = (
            []
            if patch is None
            else sorted(
                (hunk["start"], hunk["end"], hunk["replacement"]) for hunk in patch
            )
        )
        accepted, prev_end = [], 0
        for start, end, replacement in hunks:
            if prev_end <= start <= end <= len(text):
                accepted.append((start, end, replacement))
                prev_end = end
        reencoded_chars = 0
        # Apply edits in reverse order so the offsets of the remaining edits stay valid.
        for start, end, replacement in reversed(accepted):
            text = text[:start] + replacement + text[end:]
            reencoded_chars += self._recount(
                tree, text, start, end, len(replacement) - (end - start)
            )
        edit_stats = (
            tree.tokens[1] - tokens[1],
            len(accepted),
            len(hunks) - len(accepted),
            reencoded_chars,
        )
        return text, tree.tokens[1], tree.chars, tree.tokens, *edit_stats

    def _recount(
        self, tree: SegmentTree, text: str, start: int, end: int, length_delta: int
    ) -> int:
        """Update the tree after one span was replaced in `text`. Return the number of characters re-encoded."""
        first, scan_start = tree.find(max(start - LOOKAHEAD, 0))
        last = first
        old_leaf_end = scan_start + tree.chars[first]
        offsets, counts = [scan_start], [0]
        for match in self._pattern.finditer(text, scan_start):
            offsets.append(match.end())
            counts.append(counts[-1] + self._count(match[0]))
            while old_leaf_end < end or old_leaf_end + length_delta < offsets[-1]:
                last += 1
                old_leaf_end += tree.chars[last]
            # The pattern has no lookbehind, so once boundaries realign after the edit, later pieces are unchanged.
            if old_leaf_end + length_delta == offsets[-1]:
                break
        else:
            last = 2 * tree.width - 1

        n_pieces, n_leaves = len(offsets) - 1, last - first + 1
        if n_pieces > 2 * PIECES_PER_LEAF * n_leaves:
            n_leaves = n_pieces // PIECES_PER_LEAF
        spans = list(
            pairwise(n_pieces * leaf // n_leaves for leaf in range(n_leaves + 1))
        )
        tree.replace(
            first,
            last,
            [offsets[b] - offsets[a] for a, b in spans],
            [counts[b] - counts[a] for a, b in spans],
        )
        return offsets[-1] - scan_start
