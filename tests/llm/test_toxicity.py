"""The insults and surrounding text in these tests are synthetic."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lintel.llm.jobs import score_toxicity
from lintel.llm.toxicity import THRESHOLD, Lexicon, fit_toxicity, maximal_segments
from lintel.sources.tables import create_local_dataframe, read_table
from tests.helpers import index_by_key, get_physical_plan
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    hypothesis_settings,
    generate_text,
    collect_row_counts,
)

INSULTS = [
    "dolt",
    "oaf",
    *(
        f"grump{suffix}"
        for suffix in ("y", "ish", "ier", "ette", "ling", "ster", "oid")
    ),
]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(100, seed).split(" ")
    for insult in rng.sample(INSULTS[:2] if seed % 2 else INSULTS[2:], 2):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_toxic_text(i) if i < 40 else generate_text(100, i))
        for i in range(240)
    ]
    rows += [
        (i, f"{generate_toxic_text(1)} harmless rarity {i}") for i in range(240, 255)
    ]
    labels = [(i, int(not 40 <= i < 240)) for i in range(255)] + [
        (0, 0),
        (50, None),
        (None, 1),
        (999, 1),
        (1, 1),
    ]
    return fit_toxicity(
        documents(spark, rows), create_local_dataframe(spark, labels, LABEL_SCHEMA)
    )


def fit_toxicity_model(spark, toxic_texts: list[str], clean_texts: list[str]):
    labels = [
        (i, int(i < len(toxic_texts)))
        for i in range(len(toxic_texts) + len(clean_texts))
    ]
    return fit_toxicity(
        documents(spark, list(enumerate(toxic_texts + clean_texts))),
        create_local_dataframe(spark, labels, LABEL_SCHEMA),
    )


def brute_force_segments(
    scores: list[int], offset: int = 0
) -> list[tuple[int, int, int]]:
    spans = [
        (sum(scores[i : j + 1]), i - j, i, j)
        for i in range(len(scores))
        for j in range(i, len(scores))
    ]
    total, _, i, j = max(spans, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    left = brute_force_segments(scores[:i], offset)
    right = brute_force_segments(scores[j + 1 :], offset + j + 1)
    return [*left, (offset + i, offset + j, total), *right]


@hypothesis_settings
@given(st.lists(st.integers(-6, 5), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(scores) == brute_force_segments(scores)


def test_cues_include_insults_but_not_other_words_from_duplicated_text(model):
    assert set(model.lexicon.cues) == {"dolt", "oaf", "grump*"}
    assert model.lexicon.neutral < 0


@pytest.mark.parametrize("ending", ["", " copy {}"], ids=["exact", "near"])
def test_heavily_duplicated_toxic_text_does_not_reduce_recall(spark, ending):
    toxic_texts = [f"{generate_text(100, i)} lout lout" for i in range(60)]
    clean_texts = [
        generate_text(100, i) + " lout" * (i % 40 == 0) for i in range(60, 280)
    ]
    duplicates = [generate_toxic_text(999) + ending.format(i) for i in range(120)]
    model = fit_toxicity_model(spark, toxic_texts[:40] + duplicates, clean_texts[:200])
    filtered_df = model.drop_toxic(
        documents(spark, list(enumerate(toxic_texts[40:] + clean_texts[200:])))
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(20, 40))
    assert model.lexicon.cues == pytest.approx(
        fit_toxicity_model(
            spark, toxic_texts[:40] + duplicates[:1], clean_texts[:200]
        ).lexicon.cues,
        1e-4,
    )


def test_significant_words_are_cues_regardless_of_effect_size_or_class(spark):
    toxic_texts = [
        f"{generate_text(30, i)} {'bah' if i % 5 else 'hug'}" for i in range(100)
    ]
    clean_texts = [
        f"{generate_text(30, i)} {'hug' if i % 5 else 'bah'}" for i in range(100, 200)
    ]
    lexicon = fit_toxicity_model(spark, toxic_texts, clean_texts).lexicon
    assert lexicon.cues["hug"] < lexicon.neutral < 0 < lexicon.cues["bah"] < 1.5


def test_learns_insult_that_only_cooccurs_with_more_frequent_insults(spark):
    toxic_texts = [
        f"{generate_text(100, i)} dolt oaf" + " lout" * (i < 8) for i in range(40)
    ]
    model = fit_toxicity_model(
        spark, toxic_texts, [generate_text(100, i) for i in range(40, 240)]
    )
    assert (
        model.score(documents(spark, [(1, f"{generate_text(100, 999)} lout lout")]))
        .first()
        .score
        >= THRESHOLD
    )


def test_insult_is_not_masked_by_more_frequent_benign_stem(spark):
    toxic_texts = [generate_text(100, i) + " kindlout" * (i < 10) for i in range(40)]
    cues = fit_toxicity_model(
        spark,
        toxic_texts,
        [f"{generate_text(100, i)} kindly kindness" for i in range(40, 240)],
    ).lexicon.cues
    assert cues["kind*"] < 0 < cues["kindlout"]


def test_words_between_matches_contribute_their_own_log_odds(spark):
    lexicon = Lexicon({"dolt": 4.0, "dear": -1.0, "sorry": -5.0}, neutral=-0.25)
    docs_df = documents(spark, [(1, "dolt my dear dolt"), (2, "dolt sorry dolt")])
    results = index_by_key(lexicon.segments(docs_df, doc_id=docs_df.doc_id), "doc_id")
    assert [
        [segment["log_odds"] for segment in results[i]["segments"]] for i in (1, 2)
    ] == [[6.75], [4.0, 4.0]]


def test_reports_offsets_of_all_toxic_passages_in_long_text(spark, model):
    toxic_passages = ["DOLT, you “oaf", "Grumpnik and dolt"]
    text = f"{generate_text(20_000, 5)} {toxic_passages[0]}” {generate_text(20_000, 6)} {toxic_passages[1]}"
    scored_docs = index_by_key(
        model.score(documents(spark, [(1, text), (2, generate_text(40_000, 7))])),
        "doc_id",
    )
    assert [
        text[passage["start"] : passage["end"]]
        for passage in scored_docs[1]["passages"]
    ] == toxic_passages
    assert scored_docs[1]["score"] >= THRESHOLD > scored_docs[2]["score"]


def test_same_passage_scores_lower_in_longer_text(spark, model):
    rows = [(n, f"dolt {generate_text(n, 1)}") for n in (10, 1_000)] + [
        (0, "dolt " * 5_000)
    ]
    scored_docs = index_by_key(model.score(documents(spark, rows)), "doc_id")
    assert (
        1
        >= scored_docs[0]["score"]
        > scored_docs[10]["score"]
        > scored_docs[1_000]["score"]
    )


def test_drop_toxic_preserves_edge_case_rows_and_columns(spark, model, small_chunks):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (7, "oaf and dolt"), (None, "dolt and oaf")]
    )
    filtered_df = model.drop_toxic(docs_df)
    assert collect_row_counts(filtered_df, "*") == collect_row_counts(
        documents(spark, EDGE_CASE_ROWS), "*"
    )
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert model.score(documents(spark, [])).count() == 0


@pytest.mark.parametrize("labels", [[], [(4, 1), (5, 1), (6, 1)], [(1, 1), (4, 0)]])
def test_flags_nothing_without_training_words_from_both_classes(spark, labels):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    scored_df = fit_toxicity(
        docs_df, create_local_dataframe(spark, labels, LABEL_SCHEMA)
    ).score(docs_df)
    assert all(0 <= row.score <= 0.5 for row in scored_df.collect())


def test_held_out_f1_score_meets_minimum(spark, tables):
    scored_df = (
        score_toxicity(spark, tables)
        .where("held_out")
        .join(read_table(spark, tables, "labels"), "doc_id")
    )
    confusion_matrix = collect_row_counts(scored_df, "toxic", "predicted")
    assert (
        2
        * confusion_matrix[1, 1]
        / (2 * confusion_matrix[1, 1] + confusion_matrix[0, 1] + confusion_matrix[1, 0])
        >= 0.85
    )
