"""Jobs that run the text operators on a directory of tables and return one row per document or page.

Along with the operator's results, rows include digests for comparing two runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.llm.byte_bpe import round_trip
from lintel.llm.decontamination import find_contamination
from lintel.llm.pieces import resolve_tokenizer_path
from lintel.llm.secret_scan import BASE_RULES, find_secrets
from lintel.llm.simhash import group_near_duplicates
from lintel.llm.token_files import read_token_files, write_token_files
from lintel.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity
from lintel.llm.warc import write_warc
from lintel.sources.tables import read_table
from lintel.sources.workspace import resolve_output_dir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT_ID = 1


def is_held_out() -> Column:
    """Return whether a doc_id is in the one-third split held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model to the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and list its toxic passages."""
    scored = train_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "passages",
    )


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token files, then read them back and report each document's offset and checksum."""
    path = resolve_output_dir(spark, output_dir)
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        path,
        tokenizer_path,
        END_OF_DOCUMENT_ID,
        by_word=True,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets per base kind, and list secrets of every kind as kind:start:end."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from a benchmark item, and the number of matching items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to an indexed WARC archive, then look up and report each page's record via the index."""
    pages = read_table(spark, data_dir, "pages")
    records = write_warc(pages, resolve_output_dir(spark, output_dir)).read_pages(pages)
    payload_bytes = F.octet_length("payload").cast("long").alias("payload_bytes")
    return records.select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to"
    )


def check_byte_bpe(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report digests of its token ids and decoded bytes."""
    round_tripped = round_trip(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir),
    )
    return round_tripped.select("doc_id", "n_tokens", *round_trip_digests())


def round_trip_digests() -> list[Column]:
    """Return SHA-256 digests of the `token_ids` and `decoded` columns."""
    return [
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def report_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash as a hex string, along with its near-duplicate group id."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
