import random
import re
from collections import Counter

import pytest

from lintel.llm import jobs_sql
from lintel.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from lintel.llm.jobs import report_contamination
from lintel.sources.tables import create_local_dataframe
from tests.helpers import assert_matches_sql
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
)


def benchmark(spark, items):
    return with_conflicting_columns(
        create_local_dataframe(spark, items, "item_id bigint, text string")
    )


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_matches(
    text: str | None, items: list[tuple], config: MatchConfig
) -> tuple:
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        window_size = min(len(item_words), config.window_words)
        shingle_size = min(window_size, config.shingle_words)
        for window in [
            item_words[i : i + window_size]
            for i in range(len(item_words) - window_size + 1)
            if item_words
        ]:
            for start in range(len(words) - window_size + 1):
                shingle_matches = [
                    words[start + i : start + i + shingle_size]
                    == window[i : i + shingle_size]
                    for i in range(window_size - shingle_size + 1)
                ]
                if sum(shingle_matches) >= config.min_containment * len(
                    shingle_matches
                ):
                    matched_positions.update(range(start, start + window_size))
                    matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(matched_positions)),
        tuple(sorted(matched_item_ids - {None})),
    )


def assert_matches_brute_force(spark, rows, items, config):
    actual = Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            tuple(i for span in row.spans for i in range(*span)),
            tuple(row.item_ids),
        )
        for row in find_contamination(
            documents(spark, rows), benchmark(spark, items), config
        ).collect()
    )
    assert actual == Counter(
        (doc_id, *brute_force_matches(text, items, config)) for doc_id, text in rows
    )


@pytest.mark.parametrize("matching", [MatchConfig(5, 3), MatchConfig(7, 2, 0.6)])
def test_dense_overlaps_with_saturated_prefilter_and_shuffle_join(
    spark, as_if_large, monkeypatch, matching
):
    monkeypatch.setattr("lintel.llm.decontamination.MAX_SIEVE_BITS", 1)
    monkeypatch.setattr("lintel.llm.decontamination.PROBES_PER_BATCH", 100)
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices("aBcé", k=i % 40))) for i in range(120)]
    items = [(n, "-".join(rng.choices("Abcé", k=n))) for n in (2, 4, 5, 7, 9, 12, 20)]
    assert_matches_brute_force(spark, rows, items, matching)


def test_handles_edge_case_documents_and_benchmark_items(spark, small_chunks):
    suffix = EDGE_CASE_ROWS[-2][1][-90:]
    items = [
        (1, None),
        (2, "?!"),
        (3, "ONE"),
        (4, "comes twice"),
        (4, "comes twice"),
        (None, "any id"),
        (10, suffix),
    ]
    assert_matches_brute_force(
        spark,
        EDGE_CASE_ROWS,
        items + [(9, "row that comes"), (11, "ας")],
        MatchConfig(),
    )


def test_drops_only_documents_matching_a_full_window(spark):
    item_words = generate_text(30, seed=9, vocabulary=10**6).split()
    clean_rows = [
        *EDGE_CASE_ROWS,
        (20, " ".join(item_words[:9])),
        (21, " ".join(item_words[9:18])),
        (22, " ".join(reversed(item_words))),
    ]
    contaminated_rows = [
        (7, "So: " + "\n".join(item_words[20:])),
        (None, ", ".join(item_words)),
    ]
    decontaminated_df = drop_contaminated(
        documents(spark, clean_rows + contaminated_rows),
        benchmark(spark, [(1, " ".join(item_words))]),
    )
    assert collect_row_counts(decontaminated_df, "*") == collect_row_counts(
        documents(spark, clean_rows), "*"
    )


def test_handles_empty_inputs(spark):
    assert_matches_brute_force(spark, [], [(1, "an item")], MatchConfig())
    assert_matches_brute_force(spark, EDGE_CASE_ROWS[:5], [], MatchConfig())


def test_job_matches_sql(spark, small_tables):
    report_df = report_contamination(spark, small_tables)
    assert_matches_sql(report_df, small_tables, jobs_sql.CONTAMINATION_SQL)
    assert report_df.where("contaminated").count() > 0
