"""Small document datasets covering typical and edge cases. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.llm.packed import PackedBytes
from lintel.sources.tables import create_local_dataframe

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "score",
    "words",
    "start",
    "fingerprint",
    "tree",
    "toxic",
    "n_tokens",
    "_values",
    "a.b",
)

hypothesis_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)
edge_case_texts = st.lists(
    st.sampled_from(
        [
            *" \n\t'stdmre.!1é中\xa0\x1c\x85😀A",
            "'ll",
            "'ve",
            "  ",
            " the",
            "ing",
            "\r\n",
        ]
    ),
    max_size=30,
).map("".join)


def generate_text(n_words: int, seed: int, vocabulary: int = 400) -> str:
    """Generate reproducible text from synthetic words, punctuation and line breaks."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1], k=n_words)
    return "".join(
        f"{_make_word(rng.randrange(vocabulary))}{separator}"
        for separator in separators
    ).strip()


def _make_word(word_id: int) -> str:
    return "".join(
        "ka lo mi ré su ta ne vo zu ßi".split()[int(digit)] for digit in str(word_id)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "One"),
    (
        5,
        "It's 12 o'clock; ΑΣ İstanbul 中文 😀 e\u0301 \x00\x01 <|endoftext|>\r\n\r\nThey'll  go\xa0on  ",
    ),
    (6, "a row that comes twice"),
    (6, "a row that comes twice"),
    (7, "one of two texts with the same id"),
    (7, "quite another body under that number"),
    (None, "a text without any id"),
    (None, "yet more words that nobody numbered"),
    (-(2**63), generate_text(60_000, seed=1)),
    (2**63 - 1, "z" * 20_000),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition (doc_id, text) DataFrame with extra columns to test for name collisions."""
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id bigint, text string")
    )


def with_conflicting_columns(
    df: DataFrame, names: Iterable[str] = CONFLICTING_COLUMNS
) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in names}).coalesce(3)


def packed(texts: Iterable[str]) -> PackedBytes:
    return PackedBytes.of(pa.array(texts, pa.string()))


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the selected columns and count the occurrences of each row."""
    return Counter(map(tuple, df.select(*columns).collect()))
