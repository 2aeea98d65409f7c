"""Batch and streaming readers for the input tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lintel.functions.statistics import multiset_checksum
from lintel.sources import files

LISTING_SCHEMA = """
    id bigint, prix double, ville string, quartier string, region string, type_bien string,
    surface_m2 double, nb_chambres int, nb_salles_bain int, etage int, age_bien int,
    annee_construction int, piscine boolean, ascenseur boolean, garage boolean, concierge boolean,
    terrasse boolean, jardin boolean, climatisation boolean, categorie_prix string,
    region_label string, is_grande_ville boolean, titre string, description string, lien string,
    date_annonce string, scraped_at timestamp, loaded_at timestamp
"""
REQUEST_SCHEMA = """
    request_id bigint, caller string, received_at timestamp, surface_m2 double, ville string,
    type_bien string, quartier string, nb_chambres int, nb_salles_bain int, etage int, age_bien int,
    extra_fields array<string>
"""
PRICE_PREDICTION_SCHEMA = """
    prediction_id bigint, listing_id bigint, model_version string, dataset string,
    predicted_at timestamp, prediction double, prix double
"""
FEATURE_VALUE_SCHEMA = """
    id bigint, group_name string, entity_id bigint, version string, features string,
    written_at timestamp
"""
TRAINING_RUN_SCHEMA = "run_id string, experiment string, started_at timestamp, status string, results string"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table using its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Read a Parquet table as a streaming file source."""
    path = table_path(data_dir, name)
    if files.is_file(spark, path):
        # The streaming file source accepts a directory or a glob, but not a single file path.
        path = table_path(data_dir, "{" + name + "}")
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def read_database_table(
    spark: SparkSession, url: str, name: str, key: str = "id", max_connections: int = 32
) -> DataFrame:
    """Read a JDBC table in parallel, range-partitioned on a numeric key."""
    min_key, max_key = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS low, MAX({key}) AS high FROM {name}) b"
    ).first()
    if min_key is None:
        return spark.read.jdbc(url, name)
    return spark.read.jdbc(
        url,
        name,
        key,
        min_key,
        max_key + 1,
        min(spark.sparkContext.defaultParallelism, max_connections),
    )


def read_reports(
    spark: SparkSession, root: str, name: str = "drift_report"
) -> DataFrame:
    """Recursively read the JSON reports under `root` as (report_path, folder, body)."""
    raw_df = spark.read.text(
        root, wholetext=True, recursiveFileLookup=True, pathGlobFilter=f"{name}_*.json"
    )
    path = F.col("_metadata.file_path")
    return raw_df.select(
        path.alias("report_path"),
        F.regexp_replace(path, r"/[^/]*\z", "").alias("folder"),
        F.col("value").alias("body"),
    )


def file_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a checksum of a table's file paths, sizes and modification times without reading any data."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    file_metadata = F.concat_ws(
        "|", "path", "length", F.unix_micros("modificationTime")
    )
    return files_df.agg(multiset_checksum(file_metadata)).first()[0]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as model scores, through Arrow so that it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
