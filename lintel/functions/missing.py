"""Missing value handling. Spark distinguishes NaN from null; this library treats both as missing."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from lintel.functions.basics import ColumnOrName, column


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinities, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(column(value)) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast the value to double, returning null if it is not finite."""
    number = column(value).cast("double")
    return F.when(is_finite(number), number)


def is_missing(field: StructField) -> Column:
    """Return true where the field is null or NaN. Blank strings do not count as missing."""
    value = column(field.name)
    return value.isNull() | F.isnan(value) if _is_float_field(field) else value.isNull()


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [field.name for field in df.schema if _is_float_field(field)]
    return df.withColumns(
        {name: F.when(~F.isnan(column(name)), column(name)) for name in float_cols}
    )


def _is_float_field(field: StructField) -> bool:
    return isinstance(field.dataType, (DoubleType, FloatType))
