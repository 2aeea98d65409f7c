"""Write web pages to WARC 1.1 archives and read them back by byte range using a capture index.

Each record is a separate gzip member. A published folder contains `records/*.warc.gz` and an
`index` with one line per record:

    url key, page id, record type, payload digest, file, offset, length[, url key and page id of the original]
"""

from __future__ import annotations

import gzip
import hashlib
import string
import uuid
from collections.abc import Callable, Iterator, Mapping
from datetime import UTC, datetime
from itertools import batched, chain, tee
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lintel.llm.blobs import BlobDirectory
from lintel.llm.capture_index import CaptureIndex, IndexReader, url_key, write_index
from lintel.llm.documents import split_batches, map_texts, share, sanitize_text
from lintel.operators.sizing import broadcast_if_small, spread
from lintel.sources.commits import CommitLog
from lintel.sources.workspace import materialize

MIN_REVISIT_BYTES = 100
MAX_FILE_BYTES = 2**30
STRETCH_BYTES = 2**20
RECORDS_PER_BATCH = 256
COMPRESSION_LEVEL = 3

# Constants defined by the WARC 1.1 standard.
VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_BYTE_RANGE_TYPE = "struct<file: string, offset: bigint, length: bigint>"
_LOCATION_SCHEMA = f"record {_BYTE_RANGE_TYPE}, original {_BYTE_RANGE_TYPE}"
_RECORD_SCHEMA = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload binary"


def write_warc(
    pages: DataFrame, path: str, captured_at: datetime | None = None
) -> WarcArchive:
    """Write one WARC record per (page_id, url, html) row and publish the archive with its index.

    Identical payloads of at least MIN_REVISIT_BYTES are deduplicated: the row with the smallest page_id
    becomes a response record, and the others become revisit records that refer to it. Rows tied for that
    id are all responses, and a row with a null id is never used as the original. Null html becomes an
    empty payload and a null URL becomes 'about:blank'; characters that are invalid in a header are
    percent-encoded. Other columns are ignored, and empty input produces an empty archive.
    """
    spark = pages.sparkSession
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    captures_df = pages.select(
        F.col("page_id").cast("long"),
        _url_or_default().alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("capture", F.struct("page_id", F.sha2("payload", 256).alias("digest")))
    # Join on capture rather than digest to avoid skew from heavily duplicated payloads.
    records_df = captures_df.join(
        broadcast_if_small(_find_revisits(captures_df)), "capture", "left"
    ).select(
        "capture.*", "url", url_key(F.col("url")).alias("key"), "payload", "original"
    )
    with CommitLog(spark, path).commit() as commit:
        records_dir = BlobDirectory.at(spark, f"{commit.folder}/records")
        index_df = records_df.mapInArrow(
            lambda batches: _write_records(batches, records_dir, date), "line string"
        )
        write_index(materialize(index_df), f"{commit.folder}/index")
    return WarcArchive(spark, path)


class WarcArchive:
    """Reader for the latest archive published at a path.

    Reads return one row per record: page_id, url, record_type, refers_to (the page_id of a revisit's
    original), payload_digest, and the full payload, which for a revisit is read from its original. A digest
    mismatch fails the job. Requests are deduplicated, and unmatched requests return no rows.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        folder = CommitLog(spark, path).latest().folder
        self._records = BlobDirectory.at(spark, f"{folder}/records")
        self._index = share(spark, CaptureIndex(spark, f"{folder}/index"))

    def read_pages(self, pages: DataFrame) -> DataFrame:
        """Read the records that match each row's `url` and `page_id`."""
        page_id = F.coalesce(F.col("page_id").cast("long").cast("string"), F.lit("-"))
        return self._read(
            pages,
            F.array(F.format_string("%s %s ", url_key(_url_or_default()), page_id)),
        )

    def read_urls(self, urls: DataFrame) -> DataFrame:
        """Read all captures of each `url`, matching on the canonicalized URL key."""
        return self._read(
            urls, F.array(F.concat(url_key(_url_or_default()), F.lit(" ")))
        )

    def read_domains(self, domains: DataFrame) -> DataFrame:
        """Read all captures of each `domain` and its subdomains. A capture matching two domains is returned twice."""
        host = F.substring_index(url_key(sanitize_text("domain")), ")", 1)
        return self._read(
            domains, F.array(*[F.concat(host, F.lit(delimiter)) for delimiter in "),:"])
        )

    def _read(self, requests: DataFrame, prefixes: Column) -> DataFrame:
        index, records_dir = self._index, self._records
        # A prefix with many captures can span several shards, so look up each shard separately.
        lookups_df = map_texts(
            requests.select(F.explode(prefixes).alias("text")).distinct(),
            lambda texts: [
                [list(index.value.shards_with(prefix)) for prefix in texts.strings()]
            ],
            "shards array<int>",
            prefix=F.col("text"),
        ).select("prefix", F.explode("shards").alias("shard"))
        lookups_df = lookups_df.hint("rebalance", "shard").sortWithinPartitions(
            "shard", "prefix"
        )
        ranges_df = _map_rows(
            lookups_df,
            lambda rows: _locate_records(rows, index.value),
            _LOCATION_SCHEMA,
        )
        # Byte ranges are cheap to shuffle but expensive to read, so colocate nearby ranges in one partition.
        partition_key = F.struct(
            "record.file", F.floor(F.col("record.offset") / STRETCH_BYTES)
        )
        ranges_df = spread(
            ranges_df.withColumn("stretch", partition_key), "stretch"
        ).sortWithinPartitions("record")
        return _map_rows(
            ranges_df.drop("stretch"),
            lambda rows: _read_records(rows, records_dir),
            _RECORD_SCHEMA,
        )


def format_record(headers: Mapping[str, Any], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    lines = [
        VERSION,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
        + _BLANK_LINE
        + block
        + _BLANK_LINE
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its headers and content block."""
    head, _, rest = record.partition(_BLANK_LINE)
    version, *lines = head.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    if version != VERSION or rest[int(headers["Content-Length"]) :] != _BLANK_LINE:
        raise ValueError("Not a whole WARC record")
    return headers, rest[: -len(_BLANK_LINE)]


def _url_or_default() -> Column:
    return F.when(F.isnull("url"), "about:blank").otherwise(sanitize_text("url"))


def _find_revisits(df: DataFrame) -> DataFrame:
    """Return each `capture` that is a revisit, with its `original`. Payloads are not shuffled."""
    eligible_df = materialize(
        df.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).select(
            "capture.*", "url"
        )
    )
    originals_df = (
        eligible_df.groupBy("digest")
        .agg(
            F.min(F.when(F.isnotnull("page_id"), F.struct("page_id", "url"))).alias(
                "first"
            ),
            F.count("*").alias("n"),
        )
        .where((F.col("n") > 1) & F.isnotnull("first"))
        .select(
            "digest",
            F.col("first")
            .withField("key", url_key(F.col("first.url")))
            .alias("original"),
        )
    )
    revisits_df = (
        eligible_df.select("page_id", "digest").distinct().join(originals_df, "digest")
    )
    revisits_df = revisits_df.where(
        ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    )
    return materialize(
        revisits_df.select(F.struct("page_id", "digest").alias("capture"), "original")
    )


def _write_records(
    batches: Iterator[pa.RecordBatch], folder: BlobDirectory, date: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition's records and yield their index lines, rolling over to a new file at MAX_FILE_BYTES."""
    chunks = split_batches(batches, "payload")
    for first_chunk in chunks:
        filename, file = folder.create(".warc.gz")
        with file:
            file.write(gzip.compress(_format_info_record(filename, date)))
            for chunk in chain([first_chunk], chunks):
                lines = []
                for page in chunk.to_pylist():
                    offset = file.tell()
                    length = file.write(
                        gzip.compress(
                            _format_page_record(page, date), COMPRESSION_LEVEL, mtime=0
                        )
                    )
                    lines.append(
                        _format_index_line(page, f"{filename} {offset} {length}")
                    )
                yield pa.record_batch({"line": lines})
                if file.tell() >= MAX_FILE_BYTES:
                    break


def _format_info_record(filename: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return format_record(
        headers, b"software: lintel\r\nformat: WARC File Format 1.1\r\n"
    )


def _format_page_record(page: Mapping[str, Any], date: str) -> bytes:
    def build_record_id(capture: Mapping[str, Any]) -> str:
        name = f"{capture['url']} {capture['page_id']} {page['digest']} {date}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], string.punctuation),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": quote(original["url"], string.punctuation),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}"
    return format_record(
        headers,
        http_header.encode() + _BLANK_LINE + (b"" if original else page["payload"]),
    )


def _format_index_line(page: Mapping[str, Any], location: str) -> str:
    capture_key = f"{page['key']} {'-' if page['page_id'] is None else page['page_id']}"
    if original := page["original"]:
        return f"{capture_key} revisit {page['digest']} {location} {original['key']} {original['page_id']}"
    return f"{capture_key} response {page['digest']} {location}"


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[tuple]], schema: str
) -> DataFrame:
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for output_rows in batched(
            func(row for batch in batches for row in batch.to_pylist()),
            RECORDS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return df.mapInArrow(map_partition, schema)


def _locate_records(lookups: Iterator[dict], index: CaptureIndex) -> Iterator[tuple]:
    """Yield the byte range of each record matching a prefix and, for a revisit, the range of its original."""
    reader = IndexReader(index)

    def resolve(line: str) -> tuple:
        _, _, _, digest, filename, offset, length, *original = line.split(" ")
        original_range = (
            resolve(next(reader.lines(" ".join([*original, "response", digest]))))[0]
            if original
            else None
        )
        return (filename, int(offset), int(length)), original_range

    return (
        resolve(line)
        for lookup in lookups
        for line in reader.lines(lookup["prefix"], [lookup["shard"]])
    )


def _read_records(locations: Iterator[dict], folder: BlobDirectory) -> Iterator[tuple]:
    locations, lookahead = tee(locations)
    members = folder.read_ranges(
        tuple(location["record"].values()) for location in lookahead
    )
    for location, member in zip(locations, members, strict=True):
        headers, block = parse_record(gzip.decompress(member))
        if location["original"]:
            _, block = parse_record(
                gzip.decompress(folder.read_range(*location["original"].values()))
            )
        payload = block.partition(_BLANK_LINE)[2]
        digest = hashlib.sha256(payload).hexdigest()
        if headers["WARC-Payload-Digest"] != f"sha256:{digest}":
            raise ValueError(
                f"The payload of {headers['WARC-Record-ID']} does not match its digest"
            )
        page_id, refers_to = (
            int(headers[key]) if key in headers else None
            for key in ("Page-ID", "Refers-To-Page-ID")
        )
        yield page_id, headers["WARC-Target-URI"], headers[
            "WARC-Type"
        ], refers_to, digest, payload
