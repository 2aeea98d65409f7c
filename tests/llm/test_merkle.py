import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F

from lintel.llm.merkle import (
    PARAGRAPH_PATTERN,
    SENTENCE_PATTERN,
    fingerprint_documents,
    first_difference,
    dice_similarity,
    locate_edits,
    merkle_tree,
)
from lintel.sources.tables import create_local_dataframe
from tests.helpers import index_by_key, get_physical_plan
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
)

SAMPLE_TEXT = generate_text(2_000, seed=4, vocabulary=10**6)


def reference_root_hash(text: str) -> str:
    def hash_node(level: str, content: str) -> str:
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for paragraph in re.findall(PARAGRAPH_PATTERN, text):
        paragraph_hash = hash_node(
            "paragraph",
            "".join(
                hash_node("sentence", s)
                for s in re.findall(SENTENCE_PATTERN, paragraph, re.ASCII)
            ),
        )
        sections[-1] += paragraph_hash
        if paragraph_hash < "4" or paragraph.endswith(("\n\n", "\n\r\n")):
            sections.append("")
    return hash_node(
        "root",
        "".join(hash_node("section", section) for section in sections if section),
    )


def build_tree_pairs(spark, rows):
    pairs_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id bigint, old string, new string"),
        ["node", "side"],
    )
    return pairs_df.withColumns(
        {side: merkle_tree(F.col(side)) for side in ("old", "new")}
    )


def test_root_hashes_match_iff_texts_are_equal(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [
                "a\nb",
                "a\nb\n",
                "a\n\nb",
                "\na\nb",
                "a b",
                "a. b",
                "a.b",
                "b\na",
                "...",
                "\n\n",
            ]
        ),
    ]
    fingerprints_df = fingerprint_documents(documents(spark, rows))
    expected = Counter(
        (doc_id, reference_root_hash(text or ""), len(text or ""))
        for doc_id, text in rows
    )
    assert (
        collect_row_counts(fingerprints_df, "doc_id", "fingerprint", "tree.n_chars")
        == expected
    )
    assert len({root for _, root, _ in expected}) == len(
        {text or "" for _, text in rows}
    )
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", get_physical_plan(fingerprints_df)
    )
    assert fingerprint_documents(documents(spark, [])).count() == 0


def test_similarity_decreases_with_edit_size_and_first_difference_is_sentence_start(
    spark,
):
    other_text = generate_text(2_000, seed=5, vocabulary=10**6)
    edit_offsets = [
        0,
        len(SAMPLE_TEXT) // 4,
        len(SAMPLE_TEXT) // 2,
        len(SAMPLE_TEXT) - 5,
    ]
    rows = [
        (
            offset,
            SAMPLE_TEXT,
            SAMPLE_TEXT[:offset] + "#" + other_text[offset : len(SAMPLE_TEXT)],
        )
        for offset in edit_offsets
    ]
    rows += [
        (-1, SAMPLE_TEXT, SAMPLE_TEXT),
        (-2, None, ""),
        (-3, "", "new"),
        (-4, "One. ", "One. Two."),
        (-5, "a\n\nb", "a\n\n"),
    ]
    old_tree, new_tree = F.col("old"), F.col("new")
    comparison_df = build_tree_pairs(spark, rows).select(
        "doc_id",
        dice_similarity(old_tree, new_tree),
        first_difference(old_tree, new_tree),
    )
    results = index_by_key(comparison_df.toDF("doc_id", "near", "first"), "doc_id")

    similarities = [results[key]["near"] for key in [*edit_offsets, -1]]
    assert (
        similarities == sorted(set(similarities))
        and (similarities[0], similarities[-1]) == (0, 1)
        and 0.4 < similarities[2] < 0.6
    )
    assert (results[-2]["near"], results[-3]["near"]) == (1, 0)
    sentence_starts = [0, *(match.end() for match in re.finditer(r"\.\s", SAMPLE_TEXT))]
    assert [results[offset]["first"] for offset in edit_offsets] == [
        max(start for start in sentence_starts if start <= offset)
        for offset in edit_offsets
    ]
    assert [results[key]["first"] for key in (-1, -2, -3, -4, -5)] == [
        None,
        None,
        0,
        5,
        3,
    ]


def test_locate_edits_returns_exactly_the_edited_sentences(spark):
    lines = SAMPLE_TEXT.splitlines(keepends=True)
    old_text = "".join([*lines[:20], "Stays. Was this. Stays too.\n", *lines[20:]])
    new_text = "".join(
        [
            *lines[:3],
            "Inserted.\n",
            *lines[3:20],
            "Stays. Is that. Stays too.\n",
            *lines[20:],
        ]
    )
    text_pairs = {
        1: (old_text, new_text),
        2: (SAMPLE_TEXT, SAMPLE_TEXT),
        3: ("a\n\nb\n\n", "b\n\na\n\n"),
    }
    text_pairs |= {4: ("x\n\n", "x\n\n" * 2), None: (None, "z")}
    edits_df = locate_edits(
        build_tree_pairs(
            spark,
            [(key, *pair) for key, pair in text_pairs.items()]
            + [(1, old_text, new_text)],
        )
    )
    actual = Counter(
        (e.doc_id, e.side, text_pairs[e.doc_id][e.side == "new"][e.start : e.end])
        for e in edits_df.collect()
    )
    assert actual == Counter(
        [
            (1, "new", "Inserted.\n"),
            (1, "old", "Was this. "),
            (1, "new", "Is that. "),
            (4, "new", "x\n\n"),
        ]
        + [(None, "new", "z")]
    )
    assert locate_edits(build_tree_pairs(spark, [])).count() == 0
