"""Validation and normalisation of price requests, received as rows or as raw JSON batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.functions.basics import first_match
from lintel.functions.json_values import (
    as_list,
    as_object,
    as_text,
    as_typed_in_number,
    is_present,
    is_object,
    get_path,
    with_parsed_json,
)
from lintel.functions.text import normalize_label, has_content, strip, title_case

# Request schema: the surface area, three text fields, and integer fields from 0 up to these limits.
MAX_SURFACE = 10_000
TEXT_FIELDS = ("ville", "quartier", "type_bien")
COUNT_LIMITS = {"nb_chambres": 20, "nb_salles_bain": 10, "etage": 50, "age_bien": 150}
REQUEST_FIELDS = ("surface_m2", *TEXT_FIELDS, *COUNT_LIMITS)

MAX_BATCH_SIZE = 100
DEFAULT_NEIGHBOURHOOD = "Autre Secteur"


def with_bad_fields(
    requests: DataFrame, rejected_col: str = "extra_fields"
) -> DataFrame:
    """Add `bad_fields`: the sorted names of the fields that fail validation or are listed in `rejected_col`."""
    surface = F.col("surface_m2")
    field_checks = {
        "surface_m2": (surface > 0) & (surface <= MAX_SURFACE),
        "ville": has_content("ville"),
        "type_bien": has_content("type_bien"),
        **{
            name: F.col(name).isNull() | F.col(name).between(0, limit)
            for name, limit in COUNT_LIMITS.items()
        },
    }
    failed_checks = F.array(
        *[
            F.when(is_valid, None).otherwise(name)
            for name, is_valid in field_checks.items()
        ]
    )
    bad_fields = F.array_except(
        F.concat(failed_checks, F.coalesce(rejected_col, F.array())),
        F.array(F.lit(None).cast("string")),
    )
    return requests.withColumn("bad_fields", F.sort_array(bad_fields))


def get_serving_rules() -> dict[str, dict[str, Column]]:
    """Return the column transformations applied to a request before inference, keyed by rule name."""
    return {
        "rooms": {
            name: F.coalesce(name, F.lit(0))
            for name in ("nb_chambres", "nb_salles_bain")
        },
        "quartier": {
            "quartier": F.coalesce(
                F.nullif("quartier", F.lit("")), F.lit(DEFAULT_NEIGHBOURHOOD)
            )
        },
        "ville": {"ville": title_case(strip("ville"))},
    }


def normalise_requests(requests: DataFrame) -> DataFrame:
    """Apply all serving rules, and normalise the property type to a class label."""
    updates = {
        name: value
        for rule in get_serving_rules().values()
        for name, value in rule.items()
    }
    return requests.withColumns({**updates, "type_bien": normalize_label("type_bien")})


def explode_batches(batches: DataFrame) -> DataFrame:
    """Return one validated request per record of an accepted batch, and one row per rejected batch.

    `batch_status` distinguishes them. Only rejected batches keep their `body`, and only records have
    an `item_index`. There is no shuffle, so duplicate batches are not removed.
    """
    records = F.col("records")
    rejection_rules = {
        "unreadable": ~is_object("document"),
        "no_list": records.isNull(),
        "bad_size": ~F.size(records).between(1, MAX_BATCH_SIZE),
        "bad_entry": F.exists(records, lambda entry: ~is_object(entry)),
    }
    is_accepted = F.col("batch_status") == "accepted"
    exploded_df = (
        with_parsed_json(batches, "body", "document")
        .withColumn("records", as_list(get_path("document", "properties")))
        .withColumn("batch_status", first_match(rejection_rules, "accepted"))
        .select(
            "batch_id",
            "batch_status",
            F.when(~is_accepted, F.col("body")).alias("body"),
            F.posexplode_outer(F.when(is_accepted, records)).alias(
                "item_index", "record"
            ),
        )
    )
    return with_bad_fields(_with_record_fields(exploded_df), "refused").drop(
        "record", "refused"
    )


def validate_batches(batches: DataFrame) -> DataFrame:
    """Return the status of each distinct batch and, if accepted, a summary of its validation errors.

    The aggregates are unaffected by duplicates, which avoids shuffling bodies just to deduplicate batches.
    """
    has_errors = F.size("bad_fields") > 0
    aggregates = {
        "n_properties": F.max("item_index") + 1,
        "n_invalid": F.size(F.collect_set(F.when(has_errors, F.col("item_index")))),
        "bad_fields": F.sort_array(
            F.array_distinct(F.flatten(F.collect_set("bad_fields")))
        ),
    }
    return (
        explode_batches(batches)
        .withColumnRenamed("batch_status", "status")
        .groupBy("batch_id", "status")
        .agg(
            *[
                F.when(F.col("status") == "accepted", value).alias(name)
                for name, value in aggregates.items()
            ]
        )
    )


def _with_record_fields(records: DataFrame) -> DataFrame:
    """Parse each `record` into typed request columns, and list its unknown and wrongly typed keys in `refused`."""
    raw_columns = {name: f"_sent_{name}" for name in REQUEST_FIELDS}
    parsed_columns = {
        name: (as_text if name in TEXT_FIELDS else as_typed_in_number)(
            raw_columns[name]
        )
        for name in REQUEST_FIELDS
    }
    # The lambda also keeps its projection out of whole-stage code generation, which would put
    # all of this into one method too long for the JVM to compile.
    unknown_keys = F.filter(
        F.map_keys(as_object("record")), lambda key: ~key.isin(*REQUEST_FIELDS)
    )
    wrong_type_keys = [
        F.when(F.col(name).isNull() & is_present(raw_columns[name]), name)
        for name in REQUEST_FIELDS
    ]
    return (
        records.withColumns(
            {
                raw_name: get_path("record", name)
                for name, raw_name in raw_columns.items()
            }
        )
        .withColumns({**parsed_columns, "refused": unknown_keys})
        .withColumns(
            {
                name: F.when(F.col(name) % 1 == 0, F.col(name).try_cast("int"))
                for name in COUNT_LIMITS
            }
        )
        .withColumn("refused", F.concat("refused", F.array(*wrong_type_keys)))
        .drop(*raw_columns.values())
    )
