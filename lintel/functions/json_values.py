"""Strict, type-aware JSON parsing.

Documents are parsed once into variants. The accessors return null on a JSON type mismatch,
whereas Spark's casts would coerce true to 1 and 7 to '7'. Unquoted NaN and Infinity parse
successfully, but are not treated as finite numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.functions.basics import ColumnOrName, column
from lintel.functions.missing import finite_or_null

_END_SENTINEL = "end of document"

# Grammar for a flat JSON object (no nested values). Possessive quantifiers keep Java's
# regex engine from recursing on long inputs.
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_PAIR = rf"({_STRING}){_SPACE}:{_SPACE}({_STRING}|{_NUMBER}|true|false|null|NaN|-?Infinity){_SPACE}"
_FLAT_OBJECT = rf"\A{_SPACE}\{{{_SPACE}(?:{_PAIR}(?:,{_SPACE}{_PAIR})*+)?+\}}{_SPACE}\z"


def with_parsed_json(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse `input_col` into a variant column, which is null unless the input is exactly one JSON value.

    Spark's parser ignores trailing content after the first value, so the input is wrapped in an
    array that ends with a sentinel. Passing the result through a generator blocks predicate
    pushdown, which would otherwise re-parse the input for every downstream filter.

    For duplicate keys, the last value wins. Spark only exposes this as a session config, so it is set here.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = F.concat(F.lit("["), input_col, F.lit(f',"{_END_SENTINEL}"]'))
    pair = F.from_json(wrapped, "array<variant>", {"allowSingleQuotes": "false"})
    is_complete = (F.size("_pair") == 2) & (as_text(F.get("_pair", 1)) == _END_SENTINEL)
    return (
        df.withColumn("_pair", F.explode_outer(F.array(pair)))
        .withColumn(output_col, F.when(is_complete, F.get("_pair", 0)))
        .drop("_pair")
    )


def get_path(value: ColumnOrName, *keys: str) -> Column:
    """Return the value at a path of case-sensitive keys, or null if the path does not exist."""
    return F.try_variant_get(
        value, "$" + "".join(f'["{key}"]' for key in keys), "variant"
    )


def is_present(value: ColumnOrName) -> Column:
    """Return true unless the value is missing or JSON null."""
    return column(value).isNotNull() & ~F.is_variant_null(value)


def is_object(value: ColumnOrName) -> Column:
    """Return true for JSON objects and false otherwise."""
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def as_object(value: ColumnOrName) -> Column:
    """Extract a JSON object as a map of variants."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def as_list(value: ColumnOrName) -> Column:
    """Extract a JSON array as an array of variants."""
    return F.try_variant_get(value, "$", "array<variant>")


def as_text(value: ColumnOrName) -> Column:
    """Extract a JSON string, decoding its escape sequences."""
    return F.when(
        F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")
    )


def as_flag(value: ColumnOrName) -> Column:
    """Extract a JSON boolean."""
    return F.when(
        F.schema_of_variant(value) == "BOOLEAN",
        F.try_variant_get(value, "$", "boolean"),
    )


def as_number(value: ColumnOrName) -> Column:
    """Extract a finite JSON number as a double."""
    is_not_string_or_bool = ~F.schema_of_variant(value).isin("STRING", "BOOLEAN")
    return F.when(
        is_not_string_or_bool, finite_or_null(F.try_variant_get(value, "$", "double"))
    )


def as_typed_in_number(value: ColumnOrName) -> Column:
    """Extract a finite JSON number, also accepting plain decimal strings such as form input."""
    decimal_string = F.regexp_extract(as_text(value), r"\A[+-]?\d+(\.\d+)?\z", 0)
    return F.coalesce(as_number(value), decimal_string.try_cast("double"))


def canonicalize_json(text: ColumnOrName) -> Column:
    """Sort a flat JSON object by key and normalize its whitespace. Return null for any other input.

    Keys and values are preserved verbatim, so the result does not depend on how a parser
    serializes numbers or escape sequences.
    """
    keys, values = (F.regexp_extract_all(text, F.lit(_PAIR), group) for group in (1, 2))
    pairs = F.zip_with(
        keys,
        values,
        lambda key, value: F.struct(
            _unquote(key).alias("key"), F.concat_ws(": ", key, value).alias("text")
        ),
    )
    body = F.array_join(F.sort_array(pairs)["text"], ", ")
    return F.when(
        column(text).rlike(_FLAT_OBJECT), F.concat(F.lit("{"), body, F.lit("}"))
    )


def _unquote(string: Column) -> Column:
    decoded = F.try_parse_json(string).cast("string")
    return F.when(string.contains("\\"), decoded).otherwise(
        F.substring(string, 2, F.length(string) - 2)
    )
