"""Tables and file outputs with atomic commits.

Each write goes to a new directory and is committed by writing a small manifest afterwards.
If a job fails midway, readers still see the previous version. Overwriting an output deletes
no files, so it is safe with concurrent readers. Only one writer per path is supported at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lintel.operators.sizing import broadcast_if_small
from lintel.sources import files

# Compact a keyed table once readers would have to merge more than this many commits.
MAX_PENDING_UPSERTS = 16


@dataclass
class Commit:
    """The output directory and metadata of a single write."""

    folder: str
    note: dict[str, Any] = field(default_factory=dict)


class CommitLog:
    """The log of committed writes under a path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._manifests = f"{path}/commits"

    @contextmanager
    def commit(self, **note: Any) -> Iterator[Commit]:
        """Yield a pending commit with a new output directory, and publish it if the block succeeds."""
        version = len(files.list_names(self.spark, self._manifests)) + 1
        dir_name = f"{version:08d}-{uuid.uuid4().hex[:8]}"
        pending = Commit(f"{self.path}/{dir_name}", note)
        yield pending
        manifest = {"folder": dir_name, "note": pending.note}
        files.write_json(self.spark, f"{self._manifests}/{version:08d}.json", manifest)

    def newest_first(self) -> Iterator[Commit]:
        """Yield commits from newest to oldest, reading each manifest lazily."""
        for name in reversed(files.list_names(self.spark, self._manifests)):
            manifest = files.read_json(self.spark, f"{self._manifests}/{name}")
            yield Commit(f"{self.path}/{manifest['folder']}", manifest["note"])

    def latest(self) -> Commit:
        """Return the latest commit."""
        for commit in self.newest_first():
            return commit
        raise FileNotFoundError(f"Nothing has been written to {self.path}")

    def is_empty(self) -> bool:
        """Return whether the log has no commits."""
        return not files.list_names(self.spark, self._manifests)


class Table:
    """A Parquet table that supports full overwrites and, if it has a key, upserts."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()) -> None:
        self.spark = spark
        self.key = list(key)
        self.log = CommitLog(spark, path)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return not self.log.is_empty()

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table and return the rows read back from storage."""
        return self._write(rows, replaces=True, partition_by=partition_by)

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Insert or update rows by key. Keys must be unique within `rows`.

        Only the new rows are written, so the cost is independent of table size until enough
        commits accumulate to trigger compaction. Returns the new rows read back from storage.
        """
        if not self.key:
            raise ValueError("Only a table with a key can be upserted")
        written_df = self._write(rows, replaces=False)
        if len(self._current_commits()) > MAX_PENDING_UPSERTS:
            self._write(self.read(), replaces=True, merges=True)
        return written_df

    def insert_new(self, rows: DataFrame) -> DataFrame:
        """Like `upsert`, but skip rows whose key already exists."""
        return self.upsert(
            rows.join(self.read(), self.key, "left_anti") if self.exists() else rows
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Only upserted rows are shuffled, provided their keys can be broadcast."""
        *upsert_dfs, base_df = map(
            self._rows, self._current_commits() or [self.log.latest()]
        )
        if not upsert_dfs:
            return base_df
        updates_df = _union_by_name(
            [df.withColumn("_age", F.lit(age)) for age, df in enumerate(upsert_dfs)]
        )
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy("_age")
        )
        join_key = F.struct(*self.key)
        unchanged_df = base_df.join(
            broadcast_if_small(updates_df.select(join_key.alias("_key"))),
            join_key == F.col("_key"),
            "left_anti",
        )
        return _union_by_name(
            [
                updates_df.withColumn("_age", recency_rank)
                .where("_age = 1")
                .drop("_age"),
                unchanged_df,
            ]
        )

    def history(self) -> DataFrame:
        """Return every row ever written, excluding the copies made by compaction."""
        commits = list(self.log.newest_first()) or [self.log.latest()]
        return _union_by_name(
            [self._rows(commit) for commit in commits if not commit.note.get("merges")]
        )

    def _write(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **note: bool
    ) -> DataFrame:
        with self.log.commit(**note, schema=rows.schema.jsonValue()) as commit:
            rows.write.parquet(commit.folder, partitionBy=list(partition_by) or None)
        return self._rows(commit)

    def _current_commits(self) -> list[Commit]:
        commits = []
        for commit in self.log.newest_first():
            commits.append(commit)
            if commit.note["replaces"]:
                break
        return commits

    def _rows(self, commit: Commit) -> DataFrame:
        return self.spark.read.schema(
            StructType.fromJson(commit.note["schema"])
        ).parquet(commit.folder)


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` and return the rows read back from storage."""
    return Table(rows.sparkSession, path).replace(rows)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by `save_table`."""
    return Table(spark, path).read()


def save_csv(rows: DataFrame, path: str) -> str:
    """Atomically write rows as CSV with a header and return the output directory."""
    with CommitLog(rows.sparkSession, path).commit() as commit:
        rows.write.csv(
            commit.folder,
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    return commit.folder


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
