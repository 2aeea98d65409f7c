import hashlib
import json
import math
import re
from datetime import UTC, datetime, timedelta

import pandas as pd

from lintel.operators import feature_log
from lintel.operators.feature_store import FeatureStore
from lintel.plans import feature_store
from lintel.sources.commits import Table
from lintel.sources.tables import FEATURE_VALUE_SCHEMA, create_local_dataframe
from tests.helpers import assert_same_rows, make_dataframe, index_by_key, records

WRITE_SCHEMA = "write_id bigint, group_name string, version string, written_at timestamp, overwrites boolean"


def utc_day(day):
    return datetime(2025, 1, day, tzinfo=UTC)


def test_store_supports_upserts_time_travel_and_catalog_updates(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    schema = "id bigint, area double, city string"
    store.write(
        create_local_dataframe(spark, [(1, 50.0, "a"), (2, math.nan, "b")], schema),
        "homes/all",
        description="first",
    )
    as_of, (initial_entry,) = datetime.now(UTC), records(store.catalog())
    store.write(
        create_local_dataframe(
            spark,
            [("b", None, 2), (None, 70.0, 1)],
            "city string, area double, id bigint",
        ),
        "homes/all",
        overwrite=False,
    )
    before = index_by_key(store.read_as_of("homes/all", as_of), "entity_id")
    after = index_by_key(store.read("homes/all"), "entity_id")
    assert (before["1"]["area"], after["1"]["area"], after["1"]["city"]) == (
        50.0,
        70.0,
        None,
    )
    assert (
        before["1"]["checksum"] != after["1"]["checksum"]
        and before["2"]["checksum"] == after["2"]["checksum"]
    )

    store.write(
        create_local_dataframe(spark, [(3, 1.0, "c"), (4, 2.0, "d")], schema),
        "homes/all",
    )
    assert records(
        store.read("homes/all", entities=spark.range(4), features=["city"])
    ) == [{"entity_id": "3", "city": "c"}]
    assert store.read_as_of("homes/all", as_of).count() == 2
    (entry,) = records(store.catalog())
    assert entry["created_at"] == initial_entry["created_at"] < entry["updated_at"]
    assert [
        (row["n_rows"], row["n_features"]) for row in records(store.write_statistics())
    ] == [(2, 2)] * 3


def test_training_set_skips_missing_groups_and_deduplicates_features(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    store.write(
        create_local_dataframe(spark, [(1, None), (2, 3)], "id bigint, floor int"),
        "base",
    )
    store.write(
        create_local_dataframe(
            spark, [(1, 9, True), (7, 9, True)], "id bigint, floor int, pool boolean"
        ),
        "extras",
    )
    training_df = store.training_set(["unwritten", "base", "extras"])
    assert sorted(training_df.collect()) == [("1", None, True), ("2", 3, None)]
    tomorrow = datetime.now(UTC) + timedelta(hours=25)
    assert {
        row.group_name: row.stale for row in store.freshness(tomorrow).collect()
    } == {"base": True, "extras": True}


def test_republishing_yields_same_groups_and_single_drift_reference(
    spark, small_tables, tmp_path
):
    first_run, second_run = (
        records(
            feature_store.publish_feature_groups(spark, small_tables, str(tmp_path))
        )
        for _ in range(2)
    )
    assert_same_rows(second_run, first_run)
    store = FeatureStore(spark, str(tmp_path))
    catalog_features = {
        (row["group_name"], feature)
        for row in records(store.catalog())
        for feature in row["features"]
    }
    assert catalog_features == {
        (row["group_name"], row["feature"]) for row in first_run
    }
    assert store.drift_reference.read().count() == first_run[0]["n_entities"]
    assert store.write_statistics().count() == 2 * store.catalog().count()


def test_upsert_listings_is_idempotent(spark, small_tables, tmp_path):
    first_run, second_run = (
        records(
            feature_store.feature_store_upsert_listings(
                spark, small_tables, str(tmp_path)
            )
        )
        for _ in range(2)
    )
    assert_same_rows(second_run, first_run)


def test_apply_writes_is_idempotent(spark, small_tables, tmp_path):
    first_run, second_run = (
        records(
            feature_store.feature_store_apply_writes(spark, small_tables, str(tmp_path))
        )
        for _ in range(2)
    )
    assert_same_rows(second_run, first_run)
    pricing_df = feature_store.read_materialized_group(spark, str(tmp_path), "pricing")
    assert_same_rows(
        records(pricing_df),
        [row for row in first_run if row["group_name"] == "pricing"],
    )
    history_df = Table(spark, f"{tmp_path}/history", key=["id"]).history()
    assert history_df.count() == len(
        pd.read_parquet(f"{small_tables}/feature_values.parquet")
    )


def test_empty_overwrite_supersedes_only_strictly_earlier_rows_of_same_version(spark):
    rows = [
        (1, "v1", 1, utc_day(1)),
        (2, "v1", 2, utc_day(2)),
        (3, "v1", 2, utc_day(2)),
        (4, "v1", 2, utc_day(1)),
        (5, "v2", 1, utc_day(1)),
    ]
    values_df = make_dataframe(
        spark,
        FEATURE_VALUE_SCHEMA,
        [
            {
                "id": row_id,
                "group_name": "g",
                "version": version,
                "entity_id": entity_id,
                "written_at": written_at,
            }
            for row_id, version, entity_id, written_at in rows
        ],
    )
    writes_df = create_local_dataframe(
        spark,
        [(1, "g", "v1", utc_day(2), True), (2, "g", "v2", utc_day(3), False)],
        WRITE_SCHEMA,
    )
    assert sorted(
        row.id for row in feature_log.get_current_rows(values_df, writes_df).collect()
    ) == [3, 5]
    assert sorted(
        row.id for row in feature_log.get_rows_as_of(values_df, utc_day(1)).collect()
    ) == [1, 4, 5]


def test_row_checksums_and_change_flags_match_python_implementation(
    spark, tables, as_if_large
):
    def compute_checksum(payload):
        try:
            return hashlib.md5(
                json.dumps(
                    json.loads(payload), sort_keys=True, ensure_ascii=payload.isascii()
                ).encode()
            ).hexdigest()[:8]
        except ValueError:
            return None

    expected, previous = [], {}
    for row in (
        pd.read_parquet(f"{tables}/feature_values.parquet")
        .sort_values(["written_at", "id"])
        .itertuples()
    ):
        key = (row.group_name, row.version, row.entity_id)
        current = compute_checksum(row.features)
        expected.append(
            {
                "id": row.id,
                "checksum": current,
                "changed": (
                    current != previous[key] if current and previous.get(key) else None
                ),
            }
        )
        previous[key] = current
    assert_same_rows(
        records(feature_store.feature_row_checksums(spark, tables)), expected
    )


def test_write_history_summarizes_latest_writes(spark, tables):
    values_pdf = pd.read_parquet(f"{tables}/feature_values.parquet")
    writes_pdf = pd.read_parquet(f"{tables}/feature_writes.parquet").sort_values(
        ["written_at", "write_id"], ascending=False
    )
    writes_pdf["recency"] = writes_pdf.groupby("group_name").cumcount() + 1
    history = index_by_key(
        feature_store.feature_write_history(spark, tables), "write_id"
    )
    checksum_payload_pairs = set()
    assert history.keys() == set(writes_pdf[writes_pdf.recency <= 10].write_id)
    for call in writes_pdf[writes_pdf.recency <= 10].itertuples():
        payloads = values_pdf.query(
            "group_name == @call.group_name and version == @call.version and written_at == @call.written_at"
        ).features
        row = history[call.write_id]
        assert (row["recency"], row["n_features"]) == (call.recency, len(call.features))
        assert (row["n_rows"], row["size_chars"]) == (
            len(payloads),
            sum(map(len, payloads)),
        )
        assert re.fullmatch("[0-9a-f]{16}", row["checksum"])
        checksum_payload_pairs.add((row["checksum"], tuple(sorted(payloads))))
    assert (
        len(checksum_payload_pairs)
        == len(dict(checksum_payload_pairs))
        == len({payloads for _, payloads in checksum_payload_pairs})
    )
    global_history_df = feature_store.feature_write_history(
        spark, tables, per_group=False
    ).orderBy("recency")
    assert [row.write_id for row in global_history_df.collect()] == list(
        writes_pdf.write_id[:50]
    )
