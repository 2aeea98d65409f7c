import re
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lintel.operators.sizing import broadcast_if_small, run_concurrently
from lintel.sources import commits, files
from lintel.sources.commits import CommitLog, Table
from lintel.sources.tables import (
    file_fingerprint,
    create_local_dataframe,
    read_database_table,
    read_reports,
)
from lintel.sources.workspace import resolve_output_dir, get_checkpoint_dir
from tests.helpers import get_physical_plan, write_table


def make_key_value_df(spark, *rows):
    return create_local_dataframe(spark, rows, "k int, v string")


def test_replace_preserves_earlier_snapshots_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    table = Table(spark, str(tmp_path))
    snapshot_df = table.replace(make_key_value_df(spark, (1, "a")))
    table.replace(make_key_value_df(spark, (2, "b")))
    assert (snapshot_df.collect(), table.read().collect()) == ([(1, "a")], [(2, "b")])
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(PySparkException, match="lost"):
        table.replace(
            spark.range(100).select(
                F.when(F.col("id") < 90, F.col("id"))
                .otherwise(F.raise_error("lost"))
                .alias("id")
            )
        )
    assert table.read().count() == 3


def test_upserts_replace_whole_rows_and_survive_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(commits, "MAX_PENDING_UPSERTS", 2)
    table = Table(spark, str(tmp_path), key=["k"])
    for rows in (
        [(1, "a"), (None, "n")],
        [(1, None), (2, "b")],
        [(None, "m")],
        [(3, "c")],
    ):
        table.upsert(make_key_value_df(spark, *rows))
    assert dict(table.read().collect()) == {1: None, 2: "b", 3: "c", None: "m"}
    assert [commit.note["replaces"] for commit in table.log.newest_first()] == [
        False,
        True,
        False,
        False,
        False,
    ]
    assert table.history().count() == 6


def test_read_after_small_upsert_does_not_shuffle_base_table(spark, tmp_path):
    table = Table(spark, str(tmp_path), key=["id"])
    table.replace(spark.range(1_000).withColumn("v", F.lit("old")))
    table.upsert(spark.range(1).withColumn("v", F.lit("new")))
    assert dict(table.read().groupBy("v").count().collect()) == {"old": 999, "new": 1}
    base_subplan = (
        get_physical_plan(table.read())
        .partition("BroadcastHashJoin LeftAnti")[2]
        .partition("\n\n")[0]
    )
    assert base_subplan and not re.search(r"\bExchange", base_subplan)


def test_jdbc_read_is_partitioned_by_key_range_within_connection_limit():
    mock_spark = Mock(sparkContext=Mock(defaultParallelism=100))
    mock_spark.read.jdbc.return_value.first.return_value = (5, 9)
    read_database_table(mock_spark, "jdbc:made-up", "listings", max_connections=4)
    mock_spark.read.jdbc.assert_called_with("jdbc:made-up", "listings", "id", 5, 10, 4)


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    stored_df = Table(spark, str(tmp_path)).replace(
        make_key_value_df(spark), partition_by=["v"]
    )
    assert (stored_df.dtypes, stored_df.count()) == ([("k", "int"), ("v", "string")], 0)


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_concurrent_commit_conflict_fails_slower_writer(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    with pytest.raises(FileExistsError), log.commit(writer="slow"), log.commit(
        writer="fast"
    ):
        pass
    assert [commit.note for commit in log.newest_first()] == [{"writer": "fast"}]


def test_report_paths_sort_in_write_order(spark, tmp_path):
    for number in range(3):
        files.save_report(
            spark, f"{tmp_path}/model", "drift_report", {"number": number}
        )
    reports_df = read_reports(spark, str(tmp_path)).orderBy("report_path")
    actual_df = reports_df.select(
        F.get_json_object("body", "$.number"), F.col("folder").endswith("/model")
    )
    assert actual_df.collect() == [("0", True), ("1", True), ("2", True)]


def test_fingerprint_changes_when_files_change(spark, tmp_path):
    write_table(tmp_path, "one", make_key_value_df(spark, (1, "a")))
    initial_fingerprint = file_fingerprint(spark, str(tmp_path))
    assert file_fingerprint(spark, str(tmp_path)) == initial_fingerprint
    write_table(tmp_path, "two", make_key_value_df(spark, (1, "a")))
    assert file_fingerprint(spark, str(tmp_path)) != initial_fingerprint


def test_output_dir_defaults_to_unique_path_under_checkpoint_dir(spark):
    first_dir = resolve_output_dir(spark, None)
    second_dir = resolve_output_dir(spark, None)
    assert first_dir != second_dir and first_dir.startswith(get_checkpoint_dir(spark))


def test_only_small_dataframes_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr("lintel.operators.sizing.MAX_BROADCAST_BYTES", 100)
    small_df = make_key_value_df(spark, (1, "a"))
    large_df = make_key_value_df(spark, (1, "a" * 200))
    assert (
        broadcast_if_small(small_df) is not small_df
        and broadcast_if_small(large_df) is large_df
    )


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda size: 1 / size, [1, 0])
