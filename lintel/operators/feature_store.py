"""Feature groups stored as typed Parquet tables, with a catalog and per-write statistics."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.basics import ColumnOrName, column, first_match
from lintel.functions.missing import nan_to_null
from lintel.functions.statistics import multiset_checksum
from lintel.operators.feature_log import freshness, merge_catalog
from lintel.sources import files
from lintel.sources.commits import Table
from lintel.sources.tables import create_local_dataframe

# A model feature belongs to the first group with a pattern that is a substring of its name.
GROUP_PATTERNS = {
    "property_base": (
        "surface_m2",
        "nb_chambres",
        "nb_salles_bain",
        "etage",
        "age_bien",
        "type_bien",
    ),
    "geographic": ("ville", "region", "median_", "rank_", "prix_median", "geo_"),
    "temporal": ("mois", "annee", "saison", "jour", "trimestre", "anciennete"),
}
DEFAULT_GROUP = "property_derived"

_CATALOG_SCHEMA = """
    group_name string, description string, version string, features array<string>,
    created_at timestamp, updated_at timestamp
"""


def get_feature_group(feature: ColumnOrName) -> Column:
    """Return the feature group that a model feature is published to."""
    name = F.lower(feature)
    matches = {
        group: name.rlike("|".join(map(re.escape, patterns)))
        for group, patterns in GROUP_PATTERNS.items()
    }
    return first_match(matches, DEFAULT_GROUP)


class FeatureStore:
    """A feature store backed by a directory of feature group tables.

    Each stored row has `entity_id`, its features, `written_at` and a `checksum` of the features.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._catalog = Table(spark, f"{path}/catalog")
        self._writes = Table(
            spark, f"{path}/writes", key=["group_name", "version", "write_id"]
        )
        self.drift_reference = Table(spark, f"{path}/drift_reference")

    def write(
        self,
        df: DataFrame,
        group: str,
        entity_key: str = "id",
        version: str = "v1",
        description: str | None = None,
        overwrite: bool = True,
        feature_names: DataFrame | None = None,
    ) -> DataFrame:
        """Overwrite or upsert a group with one row per entity, and return the write's statistics.

        Every column except the entity key is a feature. If many sparse features are packed into one
        map column, list them in `feature_names`, a DataFrame with `feature` and `ordinal` columns.
        """
        features = [name for name in df.columns if name != entity_key]
        if feature_names is None:
            feature_names = create_local_dataframe(
                self.spark, enumerate(features), "ordinal int, feature string"
            )
        payload = F.to_json(
            F.struct(*map(column, sorted(features))),
            {"ignoreNullFields": "false", "timeZone": "UTC"},
        )
        now = F.lit(datetime.now(UTC))
        records_df = nan_to_null(df).select(
            column(entity_key).cast("string").alias("entity_id"),
            *map(column, features),
            now.alias("written_at"),
            F.substring(F.md5(payload), 1, 8).alias("checksum"),
        )
        table = self._table(group, version)
        written_df = (
            table.replace(records_df) if overwrite else table.upsert(records_df)
        )
        commit_dir = next(
            commit.folder
            for commit in table.log.newest_first()
            if commit.note["replaces"] == overwrite
        )

        content_checksum = multiset_checksum(F.concat_ws(":", "entity_id", "checksum"))
        row_stats_df = written_df.agg(
            F.count("*").alias("n_rows"), content_checksum.alias("checksum")
        )
        ordered_features = F.sort_array(F.collect_list(F.struct("ordinal", "feature")))[
            "feature"
        ]
        feature_list_df = feature_names.agg(ordered_features.alias("features"))
        statistics = self._writes.upsert(
            row_stats_df.unionByName(feature_list_df, allowMissingColumns=True).agg(
                F.unix_micros(now).alias("write_id"),
                F.lit(group).alias("group_name"),
                F.lit(version).alias("version"),
                now.alias("written_at"),
                F.lit(overwrite).alias("overwrites"),
                F.max("features").alias("features"),
                F.lit(description).cast("string").alias("description"),
                F.max("n_rows").alias("n_rows"),
                F.size(F.max("features")).alias("n_features"),
                F.lit(files.size_in_bytes(self.spark, commit_dir))
                .cast("bigint")
                .alias("size_bytes"),
                F.max("checksum").alias("checksum"),
            )
        )
        self._catalog.replace(merge_catalog(self.catalog(), statistics))
        return statistics

    def read(
        self,
        group: str,
        version: str = "v1",
        entities: DataFrame | None = None,
        features: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read a group's current rows, optionally limited to `features` or to the ids in single-column `entities`."""
        df = self._table(group, version).read()
        if entities is not None:
            entity_ids = entities.toDF("entity_id").select(
                F.col("entity_id").cast("string")
            )
            df = df.join(entity_ids.distinct(), "entity_id", "left_semi")
        return (
            df if features is None else df.select("entity_id", *map(column, features))
        )

    def read_as_of(
        self, group: str, as_of: datetime | Column, version: str = "v1"
    ) -> DataFrame:
        """Read each entity's latest row written at or before `as_of`, even if it has since been overwritten."""
        history_df = (
            self._table(group, version).history().where(F.col("written_at") <= as_of)
        )
        return (
            history_df.groupBy("entity_id")
            .agg(F.max_by(F.struct("*"), "written_at").alias("row"))
            .select("row.*")
        )

    def training_set(self, groups: Sequence[str], version: str = "v1") -> DataFrame:
        """Left-join the groups onto the first one that exists, taking each feature from the first group that has it."""
        existing_groups = [
            group for group in groups if self._table(group, version).exists()
        ]
        if not existing_groups:
            raise FileNotFoundError(
                f"None of the groups {list(groups)} has been written"
            )
        wide_df, *other_dfs = (
            self.read(group, version).drop("written_at", "checksum")
            for group in existing_groups
        )
        for other_df in other_dfs:
            new_columns = [
                column(name) for name in other_df.columns if name not in wide_df.columns
            ]
            wide_df = wide_df.join(
                other_df.select("entity_id", *new_columns), "entity_id", "left"
            )
        return wide_df

    def freshness(self, as_of: datetime, max_age_hours: float = 24) -> DataFrame:
        """Return each group's last write time, ignoring overwritten rows, and whether it is stale at `as_of`."""
        writes = self.write_statistics()
        return freshness(
            self.catalog(), writes.where("n_rows > 0"), writes, as_of, max_age_hours
        )

    def catalog(self) -> DataFrame:
        """Return one row per group that has been written."""
        return (
            self._catalog.read()
            if self._catalog.exists()
            else create_local_dataframe(self.spark, [], _CATALOG_SCHEMA)
        )

    def write_statistics(self) -> DataFrame:
        """Return one row of statistics per write."""
        return self._writes.read()

    def _table(self, group: str, version: str) -> Table:
        name = f"{quote(group, safe='')}@{quote(version, safe='')}"
        return Table(self.spark, f"{self.path}/groups/{name}", key=["entity_id"])
