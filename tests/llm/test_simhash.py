import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from lintel.llm.components import find_connected_components
from lintel.llm.jobs import report_near_duplicates
from lintel.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from lintel.sources.tables import create_local_dataframe, read_table
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_row_counts,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - 2**64 * (value >> 63)


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_component_roots(edges) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4])
def test_hamming_ball_components_match_brute_force(spark, max_distance):
    rng = random.Random(max_distance)
    fingerprints = set()
    for fingerprint in [
        0,
        2**64 - 1,
        2**63,
        *(rng.getrandbits(64) for _ in range(200)),
    ]:
        fingerprints.add(to_signed_int64(fingerprint))
        for _ in range(rng.choice([1, 1, 1, 6])):
            fingerprint ^= sum(
                1 << bit
                for bit in rng.sample(range(64), max_distance + rng.choice([0, 0, 1]))
            )
            fingerprints.add(to_signed_int64(fingerprint))
    fingerprints.update(range(1_000, 1_040))
    fingerprints_df = create_local_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = list(map(tuple, link_fingerprints(fingerprints_df, max_distance).collect()))
    assert len(set(edges)) == len(edges) and all(
        hamming_distance(*edge) <= max_distance for edge in edges
    )
    close_pairs = (
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    )
    assert reference_component_roots(edges) == reference_component_roots(close_pairs)


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(range(100)),
        *pairwise(rng.sample(range(100, 300), 200)),
        (7, 7),
        (900, 900),
        (1, 0),
    ]
    edges += [(350, leaf) for leaf in range(300, 400)] + [
        rng.sample(range(-200, 0), 2) for _ in range(120)
    ]
    roots_df = find_connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert collect_row_counts(roots_df, "node", "root") == Counter(
        reference_component_roots(edges).items()
    )


def test_assigns_fingerprints_and_groups_to_edge_case_rows(
    spark, small_chunks, as_if_large
):
    rows = [*EDGE_CASE_ROWS, (None, "ONE"), (9, "two\x0bWORDS"), (8, "Two words")]
    canonical_ids = {2: 1, 3: 1, 9: 8}
    expected = Counter(
        (
            i,
            to_signed_int64(reference_simhash(text)),
            4 if text == "ONE" else canonical_ids.get(i, i),
        )
        for i, text in rows
    )
    assert (
        collect_row_counts(group_near_duplicates(documents(spark, rows)), "*")
        == expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    original_text = generate_text(5_000, seed=2)
    near_duplicates = [(100 + i, f"{original_text} {i % 50}") for i in range(300)]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*EDGE_CASE_ROWS, *near_duplicates])
    )
    expected = [
        row for row in dict.fromkeys(EDGE_CASE_ROWS) if row[0] not in (2, 3)
    ] + near_duplicates[:1]
    assert collect_row_counts(deduplicated_df, "*") == collect_row_counts(
        documents(spark, expected), "*"
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_job_matches_brute_force(spark, tables):
    fingerprints = {
        row.doc_id: reference_simhash(row.text)
        for row in read_table(spark, tables, "documents").collect()
    }
    roots = reference_component_roots(
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    )
    assert roots
    expected = Counter(
        (doc_id, f"{value:016x}", roots.get(doc_id, doc_id))
        for doc_id, value in fingerprints.items()
    )
    assert collect_row_counts(report_near_duplicates(spark, tables), "*") == expected
