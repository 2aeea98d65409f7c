import random
from collections import Counter
from itertools import accumulate

import regex

from lintel.llm.pieces import PIECE_PATTERN
from lintel.llm.token_counts import apply_edits, build_count_trees
from lintel.sources.commits import save_table
from lintel.sources.tables import create_local_dataframe
from tests.helpers import index_by_key
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [*"   \n'''slre.1é😀", "'ll", " the", "word", "\n\n"]


def make_edits_df(spark, rows):
    df = create_local_dataframe(
        spark, rows, "doc_id bigint, start int, end int, replacement string"
    )
    return with_conflicting_columns(df, ["text", "patch", "n_tokens"])


def assert_tree_invariants(tree: dict, library_bpe) -> None:
    """Assert that internal nodes sum their children and leaves end on piece boundaries with correct token counts."""
    char_counts = tree["tree_chars"]
    token_counts = tree["tree_tokens"]
    n_leaves = len(char_counts) // 2
    assert all(
        sums[n] == sums[2 * n] + sums[2 * n + 1]
        for sums in (char_counts, token_counts)
        for n in range(1, n_leaves)
    )
    pieces = ["", *regex.findall(PIECE_PATTERN, tree["text"])]
    token_offsets = accumulate(
        len(library_bpe.encode_ordinary(piece)) for piece in pieces
    )
    piece_boundaries = set(
        zip(accumulate(map(len, pieces)), token_offsets, strict=True)
    )
    assert (
        set(
            zip(
                accumulate(char_counts[n_leaves:]),
                accumulate(token_counts[n_leaves:]),
                strict=True,
            )
        )
        <= piece_boundaries
    )
    assert (char_counts[1], tree["n_tokens"]) == (
        len(tree["text"]),
        len(library_bpe.encode_ordinary(tree["text"])),
    )


def test_saved_trees_remain_exact_across_revisions(
    spark, tmp_path, ranks_path, library_bpe, monkeypatch
):
    monkeypatch.setattr("lintel.llm.token_counts.PIECES_PER_LEAF", 1)
    rng = random.Random(1)
    texts = {i: "".join(rng.choices(TEXT_FRAGMENTS, k=i % 30)) for i in range(1_500)}
    trees_df = build_count_trees(documents(spark, texts.items()), ranks_path)
    for _ in range(4):
        edits = []
        for doc_id, text in texts.items():
            edit_starts = sorted(
                rng.sample(range(len(text) + 1), min(len(text) + 1, rng.randrange(4)))
            )
            for start, max_end in reversed(
                list(zip(edit_starts, [*edit_starts[1:], len(text)], strict=False))
            ):
                end = min(max_end, start + rng.choice([0, 1, 2, 100]))
                replacement = "".join(
                    rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 1, 2, 20]))
                )
                edits.append((doc_id, start, end, replacement))
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
        trees_df = save_table(
            apply_edits(trees_df, make_edits_df(spark, edits), ranks_path),
            str(tmp_path),
        )
        for doc_id, tree in index_by_key(trees_df, "doc_id").items():
            assert (tree["text"], tree["n_rejected"]) == (texts[doc_id], 0)
            assert_tree_invariants(tree, library_bpe)


def test_small_edit_reencodes_only_a_small_span_of_long_text(
    spark, ranks_path, library_bpe
):
    text = generate_text(50_000, seed=3)
    trees_df = build_count_trees(documents(spark, [(1, text), (2, text)]), ranks_path)
    updated_trees = index_by_key(
        apply_edits(
            trees_df,
            make_edits_df(spark, [(1, 200_000, 200_003, " new words ")]),
            ranks_path,
        ),
        "doc_id",
    )
    assert_tree_invariants(updated_trees[1], library_bpe)
    assert (
        0
        == updated_trees[2]["reencoded_chars"]
        < updated_trees[1]["reencoded_chars"]
        < 500
    )
    assert (
        updated_trees[1]["token_change"]
        == updated_trees[1]["n_tokens"] - updated_trees[2]["n_tokens"]
    )


def test_handles_edge_case_rows_and_edits(spark, ranks_path, library_bpe, small_chunks):
    trees_df = build_count_trees(documents(spark, EDGE_CASE_ROWS), ranks_path)
    edits = [
        (1, 0, 0, "b"),
        (1, 0, 0, "a"),
        (1, 0, 0, "a"),
        (6, 0, 2, None),
        (6, 1, 4, "overlaps"),
    ]
    edits += [
        (4, None, 1, "x"),
        (4, 0, None, "x"),
        (4, 2, 1, "x"),
        (4, 2, 9, "x"),
        (None, 0, 1, "x"),
        (99, 0, 0, "x"),
    ]
    expected_changes = {
        1: ("ab", 2, 0),
        6: ("row that comes twice", 1, 1),
        4: ("One", 0, 4),
    }
    expected = [
        (doc_id, *expected_changes.get(doc_id, (text, 0, 0)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    updated_df = apply_edits(trees_df, make_edits_df(spark, edits), ranks_path)
    assert collect_row_counts(
        updated_df, "doc_id", "text", "n_applied", "n_rejected", "n_tokens"
    ) == Counter((*row, len(library_bpe.encode_ordinary(row[1]))) for row in expected)


def test_handles_empty_inputs(spark, ranks_path):
    for rows in ([], [(1, "some text")]):
        trees_df = build_count_trees(documents(spark, rows), ranks_path)
        assert collect_row_counts(
            apply_edits(trees_df, make_edits_df(spark, []), ranks_path),
            "doc_id",
            "text",
        ) == Counter(rows)
