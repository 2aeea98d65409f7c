"""Secret detection and redaction using a single automaton for all rules.

The combined automaton scans each byte once, regardless of the number of rules. It scans in reverse,
so it reports match start offsets; only the matched bytes are rescanned to find the end offsets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.llm.automaton import (
    SEPARATOR,
    Automaton,
    compile_matcher,
    compile_start_finder,
)
from lintel.llm.documents import map_texts
from lintel.llm.packed import PackedBytes


@dataclass(frozen=True)
class Rule:
    """A detection rule that matches a `value` regex immediately after a `context` regex.

    Matches whose value is shorter than `min_length` bytes are discarded.
    """

    kind: str
    value: str
    min_length: int = 1
    context: str = ""

    @property
    def pattern(self) -> str:
        """The regex for the full match: context followed by value."""
        return f"(?:{self.context})(?:{self.value})"


# Password and token assignments, access key IDs, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        12,
        context=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Common credential types with publicly documented formats.
FORMAT_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 24),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule(
        "bearer",
        r"[A-Za-z0-9+/_.=-]+",
        20,
        context=r"(?i:authorization:\x20*bearer)\x20+",
    ),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----",
    ),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return `doc_id` and a `secrets` array for each row, with secrets sorted by start offset, then rule.

    Each secret has a `kind`, the `start` and `end` of the full match, and the `value_start` that
    follows the context. Offsets are in code points. Null and empty texts yield an empty array.

    Each rule produces non-overlapping, leftmost-longest matches, which are selected before the
    `min_length` filter is applied. Matches from different rules may overlap.
    """
    scanner = _compile_scanner(rules)
    schema = "secrets array<struct<kind: string, start: bigint, end: bigint, value_start: bigint>>"
    return map_texts(
        docs, lambda texts: [scanner.spans(texts)], schema, doc_id=F.col("doc_id")
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret value with `placeholder`, preserving all rows and columns.

    Overlapping values are merged into one placeholder. If an `n_chars` column exists, it is
    recomputed for redacted rows. Rows without secrets, including those with null text, are unchanged.
    """
    scanner = _compile_scanner(rules)
    scanned = map_texts(
        docs,
        lambda texts: [scanner.redact(texts, placeholder)],
        "redacted string",
        row=F.struct("*"),
    )
    updated = F.col("row").withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        updated = updated.withField(
            "n_chars", F.length("redacted").cast(docs.schema["n_chars"].dataType)
        )
    return scanned.select(
        F.when(F.isnull("redacted"), F.col("row")).otherwise(updated).alias("row")
    ).select("row.*")


class _Match(NamedTuple):
    """A match in a batch of packed texts. `text` and `rule` are indices; offsets are bytes into the batch buffer."""

    text: int
    start: int
    rule: int
    value_start: int
    end: int


def _compile_scanner(rules: Sequence[Rule]) -> _Scanner:
    if invalid_kinds := [rule.kind for rule in rules if re.fullmatch(rule.value, "")]:
        raise ValueError(f"These rules match an empty value: {invalid_kinds}")
    matchers = [
        (compile_matcher(rule.context), compile_matcher(rule.pattern)) for rule in rules
    ]
    return _Scanner(
        rules, compile_start_finder([rule.pattern for rule in rules]), matchers
    )


@dataclass(frozen=True)
class _Scanner:
    rules: Sequence[Rule]
    start_finder: Automaton
    matchers: Sequence[tuple[Automaton, Automaton]]

    def spans(self, texts: PackedBytes) -> list[list[tuple]]:
        continuation_bytes = np.flatnonzero(texts.data & 0xC0 == 0x80)
        text_spans: list[list[tuple]] = [[] for _ in range(len(texts))]
        for match in sorted(self._matches(texts)):
            byte_offsets = np.array(
                [texts.bounds[match.text], match.start, match.end, match.value_start]
            )
            char_offsets = byte_offsets - np.searchsorted(
                continuation_bytes, byte_offsets
            )
            text_spans[match.text].append(
                (
                    self.rules[match.rule].kind,
                    *(char_offsets[1:] - char_offsets[0]).tolist(),
                )
            )
        return text_spans

    def redact(self, texts: PackedBytes, placeholder: str) -> list[str | None]:
        redacted: list[str | None] = [None] * len(texts)
        sorted_matches = sorted(
            self._matches(texts), key=lambda match: match.value_start
        )
        for text_idx, matches in groupby(sorted_matches, lambda match: match.text):
            segments, position = [], texts.bounds[text_idx]
            for match in matches:
                if match.value_start >= position:
                    segments.append(texts.data[position : match.value_start])
                position = max(position, match.end)
            segments.append(texts.data[position : texts.bounds[text_idx + 1]])
            redacted[text_idx] = (
                placeholder.encode().join(segments).decode(errors="replace")
            )
        return redacted

    def _matches(self, texts: PackedBytes) -> Iterator[_Match]:
        states = self.start_finder.run(
            np.insert(texts.data, texts.bounds[1:], SEPARATOR)[::-1].copy()
        )[::-1]
        hits = np.flatnonzero((self.start_finder.accepts > 0).take(states))
        text_indices = np.searchsorted(texts.bounds[1:] + np.arange(len(texts)), hits)
        rule_masks = self.start_finder.accepts[states[hits]]
        data = texts.data.tobytes()
        for rule_idx, (context_matcher, full_matcher) in enumerate(self.matchers):
            is_hit = rule_masks >> rule_idx & 1 == 1
            end = 0
            for text_idx, start in zip(
                text_indices[is_hit].tolist(),
                (hits - text_indices)[is_hit].tolist(),
                strict=True,
            ):
                if start >= end:
                    end = full_matcher.longest_match(
                        data, start, texts.bounds[text_idx + 1]
                    )
                    value_start = context_matcher.longest_match(data, start, end - 1)
                    if end - value_start >= self.rules[rule_idx].min_length:
                        yield _Match(text_idx, start, rule_idx, value_start, end)
