"""Blob storage for task output, with byte-range reads, in a directory shared by all executors."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from lintel.sources.files import qualified_uri


@dataclass
class BlobDirectory:
    """A directory on a mounted disk, HDFS or an object store.

    Each task attempt writes uniquely named files and returns their names as rows. A file becomes visible
    only once a table committed by Spark references it, so orphan files from lost executors are never read.
    """

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> BlobDirectory:
        """Return the directory at `path`, resolved the same way as by Spark's own writers."""
        return cls(re.sub(r"^s3[an]:", "s3:", qualified_uri(spark, path)))

    def create(self, suffix: str) -> tuple[str, pa.NativeFile]:
        """Create a file for the current task and return its name and output stream."""
        file_system, directory = self._location
        if isinstance(file_system, LocalFileSystem):
            file_system.create_dir(directory)
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:16]}{suffix}"
        return name, file_system.open_output_stream(
            f"{directory}/{name}", compression=None, buffer_size=2**20
        )

    def read_ranges(self, ranges: Iterable[tuple[str, int, int]]) -> Iterator[bytes]:
        """Yield the bytes of each (file name, offset, length). Consecutive ranges of a file reuse one handle."""
        file_system, directory = self._location
        for name, file_ranges in groupby(ranges, itemgetter(0)):
            with file_system.open_input_file(f"{directory}/{name}") as file:
                for _, offset, length in file_ranges:
                    content = file.read_at(length, offset)
                    if len(content) != length:
                        raise EOFError(f"{name} ends before byte {offset + length}")
                    yield content

    def read_range(self, name: str, offset: int, length: int) -> bytes:
        """Read a single byte range from a file."""
        [content] = self.read_ranges([(name, offset, length)])
        return content

    @cached_property
    def _location(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(self.uri)
