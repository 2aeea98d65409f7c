"""All pages and URLs in these tests are synthetic."""

import gzip
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from lintel.llm import jobs_sql
from lintel.llm.capture_index import (
    MAX_KEY_CHARS,
    CaptureIndex,
    IndexReader,
    url_key,
    write_index,
)
from lintel.llm.jobs import archive_pages
from lintel.llm.warc import write_warc
from lintel.sources.tables import create_local_dataframe
from tests.helpers import assert_matches_sql
from tests.llm.samples import collect_row_counts, with_conflicting_columns

LARGE, SMALL = "é" * 50, "x" * 99


def pages(spark, rows):
    df = create_local_dataframe(spark, rows, "page_id bigint, url string, html string")
    return with_conflicting_columns(
        df, ["payload", "capture", "original", "key", "text", "digest"]
    )


def make_string_df(spark, column_name, values):
    return create_local_dataframe(
        spark, [(value,) for value in values], f"{column_name} string"
    )


def test_url_key_reverses_host_and_canonicalizes_url(spark):
    expected_keys = {
        "HTTPS://me@WWW.Blog.Example.org:443/Post?b=2&a=1#top": "org,example,blog)/post?a=1&b=2",
        "example.org": "org,example)/",
        "http://example.org.:8080?q=a b\n": "org,example:8080)/?q=a%20b%20",
        "http://[::1]/é": "[::1])/é",
        None: ")/",
    }
    long_urls = [f"http://example.org/{'x' * 10_000}{suffix}" for suffix in "ab"]
    actual_keys = dict(
        make_string_df(spark, "url", [*expected_keys, *long_urls])
        .select("url", url_key(F.col("url")))
        .collect()
    )
    assert {url: actual_keys[url] for url in expected_keys} == expected_keys
    assert (
        actual_keys[long_urls[0]] != actual_keys[long_urls[1]]
        and len(actual_keys[long_urls[0]]) == MAX_KEY_CHARS
    )


def test_index_lookups_match_full_scan_and_read_few_blocks(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr("lintel.llm.capture_index.LINES_PER_BLOCK", 4)
    lines = sorted(
        [f"k{i * 7 % 300}" for i in range(300)] + ["hot"] * 50 + ["é", "😀", "\uffff"]
    )
    write_index(make_string_df(spark, "line", reversed(lines)), str(tmp_path))
    index = CaptureIndex(spark, str(tmp_path))
    assert len(index.first_lines) > 4
    reader = IndexReader(index)
    for prefix in {"", "a", "k", "k99x", "z", *lines}:
        assert list(reader.lines(prefix)) == [
            line for line in lines if line.startswith(prefix)
        ]

    read_calls = []
    original_read_range = index.folder.read_range
    monkeypatch.setattr(
        index.folder,
        "read_range",
        lambda *args: read_calls.append(args) or original_read_range(*args),
    )
    assert list(IndexReader(index).lines("k123")) == ["k123"] and len(read_calls) <= 4


def test_edge_case_pages_round_trip(
    spark, tmp_path, as_if_large, small_chunks, monkeypatch
):
    monkeypatch.setattr("lintel.llm.warc.MAX_FILE_BYTES", 500)
    warc_like_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 30_000
    refers_to_by_row = {
        (3, "http://a.example/", LARGE): None,
        (10, "http://a.example/", LARGE): 3,
        (30, "http://a.example/", warc_like_payload): None,
        (4, "http://b.example/\r\nWARC-Type: revisit", SMALL): None,
        (5, "", SMALL): None,
        (6, None, None): None,
        (7, None, ""): None,
        (None, None, LARGE): 3,
    }
    pages_df = pages(spark, [*refers_to_by_row, *list(refers_to_by_row)[:2]])
    records_df = write_warc(pages_df, str(tmp_path)).read_pages(pages_df)
    assert collect_row_counts(
        records_df, "page_id", "record_type", "refers_to", "payload"
    ) == Counter(
        (
            row[0],
            "revisit" if refers_to_by_row[row] else "response",
            refers_to_by_row[row],
            (row[2] or "").encode(),
        )
        for row in [*refers_to_by_row, *list(refers_to_by_row)[:2]]
    )
    file_contents = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.rglob("*.warc.gz")
    ]
    assert all(
        content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for content in file_contents
    )
    assert b"".join(file_contents).count(LARGE.encode()) == 2


def test_reads_captures_by_url_and_domain_and_detects_truncation(spark, tmp_path):
    hosts = [
        "example.org",
        "www.example.org",
        "blog.example.org",
        "example.org:81",
        "examples.org",
        "example.net",
    ]
    archive = write_warc(
        pages(spark, [(i, f"http://{host}/p", LARGE) for i, host in enumerate(hosts)]),
        str(tmp_path),
    )
    urls_df = make_string_df(
        spark,
        "url",
        [
            "https://EXAMPLE.org/p#x",
            "http://example.org/p",
            "http://example.org/",
            None,
        ],
    )
    assert collect_row_counts(archive.read_urls(urls_df), "page_id") == Counter(
        [(0,), (1,)]
    )
    domain_captures_df = archive.read_domains(
        make_string_df(spark, "domain", ["example.org"])
    )
    assert collect_row_counts(domain_captures_df, "page_id", "payload") == Counter(
        (i, LARGE.encode()) for i in range(4)
    )

    for path in tmp_path.rglob("*.warc.gz"):
        path.write_bytes(path.read_bytes()[:-10])
    with pytest.raises(PythonException, match="ends before"):
        domain_captures_df.collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive = write_warc(pages(spark, []), str(tmp_path))
    assert (
        archive.read_urls(make_string_df(spark, "url", ["http://example.org/"])).count()
        == 0
    )


def test_job_matches_sql(spark, tables):
    assert_matches_sql(
        archive_pages(spark, tables), tables, jobs_sql.ARCHIVED_RECORDS_SQL
    )
