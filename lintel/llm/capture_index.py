"""A two-level index of sorted text lines for looking up web archive captures by URL.

Lines are range-partitioned into shards. Each shard is a file of gzip blocks of a few hundred lines,
followed by a directory: a sparse index of each block's first line and byte range. A lookup
binary-searches the shard list, then the shard's directory, and range-reads only the blocks
that may contain the requested prefix.
"""

from __future__ import annotations

import gzip
import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.llm.blobs import BlobDirectory
from lintel.llm.packed import to_list

LINES_PER_BLOCK = 256
BLOCK_CACHE_SIZE = 256
DIRECTORY_CACHE_SIZE = 32
# Longer keys are truncated and suffixed with a hash of the full key to bound the size of shard directories.
MAX_KEY_CHARS = 512

_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?(\[[^\]]*\]|[^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"
_SHARD_SCHEMA = "first_line string, file string, offset bigint, length bigint"


def url_key(url: Column) -> Column:
    """A key that sorts the pages of a domain together: 'org,example,blog)/post?a=1&b=2'.

    Case, scheme, user, 'www', the usual ports, the order of arguments and the fragment make no
    difference. A key has no blanks or line breaks. Null counts as empty.
    """
    normalized = F.regexp_replace(
        F.lower(F.trim(F.coalesce(url, F.lit("")))), r"[\x00-\x20\x7f]", "%20"
    )
    host, port, path, query = (
        F.regexp_extract(normalized, _URL_PATTERN, group) for group in range(1, 5)
    )
    key = F.concat(
        F.array_join(F.reverse(F.array_remove(F.split(host, r"\."), "")), ","),
        F.regexp_replace(port, r"^:(80|443)?$", ""),
        F.regexp_replace(path, "^/?", ")/"),
        F.regexp_replace(
            F.array_join(F.sort_array(F.split(query, "&")), "&"), "^(?=.)", "?"
        ),
    )
    truncated_key = F.concat(
        F.left(key, F.lit(MAX_KEY_CHARS - 65)), F.lit("#"), F.sha2(key, 256)
    )
    return F.when(F.length(key) > MAX_KEY_CHARS, truncated_key).otherwise(key)


def write_index(lines: DataFrame, path: str) -> None:
    """Write an index of the `line` column to `path`.

    The input should be read from storage or materialized. Lines must not contain line feeds.
    """
    blob_dir = BlobDirectory.at(lines.sparkSession, f"{path}/blocks")

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = batched(
            chain.from_iterable(to_list(batch["line"]) for batch in batches),
            LINES_PER_BLOCK,
        )
        if (first_block := next(blocks, None)) is None:
            return
        name, file = blob_dir.create(".cdx.gz")
        with file:
            directory = []
            for block in chain([first_block], blocks):
                content = gzip.compress(
                    "".join(f"{line}\n" for line in block).encode(), 6
                )
                directory.append((block[0], file.tell(), len(content)))
                file.write(content)
            shard = {"first_line": first_block[0], "file": name, "offset": file.tell()}
            shard["length"] = file.write(gzip.compress(json.dumps(directory).encode()))
        yield pa.RecordBatch.from_pylist([shard])

    sorted_lines = (
        lines.select("line").repartitionByRange("line").sortWithinPartitions("line")
    )
    sorted_lines.mapInArrow(write_shard, _SHARD_SCHEMA).write.parquet(f"{path}/shards")


class CaptureIndex:
    """Metadata of a stored index. Holds one row per shard, so it grows with the partition count, not the line count."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = BlobDirectory.at(spark, f"{path}/blocks")
        shards = sorted(
            map(
                tuple,
                spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards").collect(),
            )
        )
        self.first_lines = [shard[0] for shard in shards]
        self.directory_ranges = [shard[1:] for shard in shards]

    def shards_with(self, prefix: str) -> range:
        """Return the indices of the shards that may contain lines starting with `prefix`."""
        return _find_parts_for_prefix(self.first_lines, prefix)


class IndexReader:
    """Per-task index reader with LRU caches for shard directories and blocks."""

    def __init__(self, index: CaptureIndex) -> None:
        self.index = index
        self._directory = lru_cache(DIRECTORY_CACHE_SIZE)(self._read_directory)
        self._block = lru_cache(BLOCK_CACHE_SIZE)(self._read_block)

    def lines(self, prefix: str, shards: Sequence[int] | None = None) -> Iterator[str]:
        """Yield the lines starting with `prefix` in order, optionally restricted to the given shards."""
        for shard in self.index.shards_with(prefix) if shards is None else shards:
            first_lines, offsets, lengths = self._directory(shard)
            for block in _find_parts_for_prefix(first_lines, prefix):
                lines = self._block(
                    self.index.directory_ranges[shard][0],
                    offsets[block],
                    lengths[block],
                )
                yield from lines[
                    bisect_left(lines, prefix) : _find_prefix_end(lines, prefix)
                ]

    def _read_directory(self, shard: int) -> list[tuple]:
        content = self.index.folder.read_range(*self.index.directory_ranges[shard])
        return list(zip(*json.loads(gzip.decompress(content)), strict=True))

    def _read_block(self, name: str, offset: int, length: int) -> list[str]:
        return (
            gzip.decompress(self.index.folder.read_range(name, offset, length))
            .decode()
            .split("\n")[:-1]
        )


def _find_parts_for_prefix(first_lines: Sequence[str], prefix: str) -> range:
    """Return the shards or blocks whose first line has `prefix`, plus the preceding one, which may end in matches."""
    return range(
        max(bisect_left(first_lines, prefix) - 1, 0),
        _find_prefix_end(first_lines, prefix),
    )


def _find_prefix_end(lines: Sequence[str], prefix: str) -> int:
    return bisect_right(lines, prefix, key=lambda line: line[: len(prefix)])
