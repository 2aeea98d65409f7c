"""Pipeline that turns raw documents into training tokens.

Each stage takes (spark, docs, sf_dir) and processes all rows output by the previous stage. All but
the last preserve the input columns, regardless of their names. Null texts are treated as
empty, null ids are passed through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lintel.llm.byte_bpe import round_trip
from lintel.llm.decontamination import drop_contaminated
from lintel.llm.jobs import BYTE_RANKS, round_trip_digests, train_toxicity_model
from lintel.llm.pieces import resolve_tokenizer_path
from lintel.llm.secret_scan import redact_secrets
from lintel.llm.simhash import drop_near_duplicates
from lintel.sources.commits import save_table
from lintel.sources.tables import read_table
from lintel.sources.workspace import resolve_output_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in `sf_dir`.

    Empty texts and non-toxic duplicate rows are kept.
    """
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest id. All texts without words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update n_chars. No rows are dropped."""
    return redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, their digest, and the digest of the decoded text. Empty texts have no tokens."""
    return round_trip(docs, resolve_tokenizer_path(BYTE_RANKS)).select(
        "doc_id", "n_tokens", *round_trip_digests(), "token_ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", remove_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages in order, saving each output as a Parquet table that the next stage reads."""
    base_dir = resolve_output_dir(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs
