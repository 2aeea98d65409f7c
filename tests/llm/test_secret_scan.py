"""All credentials in these tests are fake and grant no access."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lintel.llm.automaton import compile_matcher, compile_start_finder
from lintel.llm.jobs import scan_secrets
from lintel.llm.secret_scan import BASE_RULES, RULES, Rule, find_secrets, redact_secrets
from lintel.sources.tables import read_table
from tests.helpers import index_by_key, get_physical_plan
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    hypothesis_settings,
    collect_row_counts,
)

PATTERNS = ["(a|b)*abb", "a{2,4}c?", "(?i)b[^a]+A", r"c.\d|\s+b", "(ab|a)(bc)+"]
SAMPLE_SECRETS = {
    "assign": "API_Key' : \"" + "Zz" * 6,
    "access": "AKIA" + "X" * 14,
    "hex": "0f" * 8,
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "x-" * 8,
    "google": "AIza" + "x" * 35,
    "stripe": "sk_live_" + "x" * 24,
    "jwt": "eyJx.eyJx.x",
    "bearer": "Authorization: Bearer " + "x" * 20,
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\n"
    + "xxxx\n" * 900
    + "-----END TEST PRIVATE KEY-----",
}


def by_regex(text: str, rules=RULES) -> list[tuple[str, int, int, int]]:
    matches = [
        (match.start(), rule_index, match.end(), match.start(1))
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f"{rule.context}({rule.value})", text, re.ASCII)
        if len(match[1]) >= rule.min_length
    ]
    return [
        (rules[rule_index].kind, start, end, value_start)
        for start, rule_index, end, value_start in sorted(matches)
    ]


@pytest.fixture(scope="module")
def automata():
    return compile_start_finder(PATTERNS), [
        compile_matcher(pattern) for pattern in PATTERNS
    ]


@hypothesis_settings
@given(text=st.text("abcAB1 \n", max_size=25))
def test_automata_match_backtracking_regex(automata, text):
    finder, matchers = automata
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("lintel.llm.automaton.LANE_BYTES", 3)
        accept_masks = finder.accepts[
            finder.run(np.frombuffer(text.encode()[::-1], np.uint8))
        ][::-1]
    for pattern_index, pattern in enumerate(PATTERNS):
        for start in range(len(text)):
            match_ends = [
                end
                for end in range(start, len(text) + 1)
                if re.fullmatch(pattern, text[start:end])
            ]
            assert accept_masks[start] >> pattern_index & 1 == bool(match_ends)
            assert matchers[pattern_index].longest_match(
                text.encode(), start, len(text)
            ) == max(match_ends, default=start)


def test_automata_are_minimal():
    assert len(compile_matcher("(a|b)*abb").transitions) == 5
    assert len(compile_matcher("ax|bx|cx|a(x|x)").transitions) == 4


@pytest.mark.parametrize("pattern", [r"(a)\1", "a(?=b)", r"\ba", "a+?", "a*"])
def test_rejects_patterns_unsupported_by_automata(spark, pattern):
    with pytest.raises(ValueError):
        find_secrets(documents(spark, []), [Rule("odd", pattern)])


def test_combined_scan_matches_per_rule_regexes(spark):
    fragments = [
        *SAMPLE_SECRETS.values(),
        "token",
        "Secret",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "AKIA",
        "abcdef01",
        "é😀",
        "\n",
        "7",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=12)) for seed in range(300)
    ]
    texts += [
        *SAMPLE_SECRETS.values(),
        *(sample[:-1] for sample in SAMPLE_SECRETS.values()),
        "ab" * 100_000,
    ]
    texts += [
        "token=secret: swallowed-by-a-short-match",
        "01234567",
        "89abcdef",
        "password=",
        "x" * 20,
    ]
    secrets_df = find_secrets(documents(spark, enumerate(texts)))
    assert [
        list(map(tuple, row.secrets)) for row in sorted(secrets_df.collect())
    ] == list(map(by_regex, texts))
    assert [by_regex(sample)[0][0] for sample in SAMPLE_SECRETS.values()] == [
        rule.kind for rule in RULES
    ]
    assert "Exchange" not in get_physical_plan(secrets_df)


def test_redaction_changes_only_secrets_and_lengths(spark, small_chunks):
    def make_docs_df(text: str):
        return documents(spark, [*EDGE_CASE_ROWS, (7, text), (7, text)]).withColumn(
            "n_chars", F.length("text").cast("long")
        )

    docs_df = make_docs_df(f"é password={'ab' * 9}, 😀 {SAMPLE_SECRETS['access']}")
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_row_counts(redacted_df, "*") == collect_row_counts(
        make_docs_df("é password=[SECRET], 😀 [SECRET]"), "*"
    )
    assert find_secrets(documents(spark, EDGE_CASE_ROWS)).where(
        "size(secrets) = 0"
    ).count() == len(EDGE_CASE_ROWS)
    assert redact_secrets(documents(spark, [])).count() == 0


def test_job_reports_counts_and_digests(spark, tables):
    report = index_by_key(scan_secrets(spark, tables), "doc_id")
    for row in read_table(spark, tables, "documents").collect():
        base_matches = by_regex(row.text, BASE_RULES)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end, _ in base_matches
        )
        assert (
            report[row.doc_id]["base_sha256"]
            == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert all(
            report[row.doc_id][f"n_{rule.kind}"] == serialized_spans.count(rule.kind)
            for rule in BASE_RULES
        )
    assert any(row["spans"] for row in report.values())
