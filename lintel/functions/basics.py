"""Building blocks for other column expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a name to a Column, quoting it so that dots are literal. A Column is returned unchanged."""
    return (
        F.col("`" + value.replace("`", "``") + "`") if isinstance(value, str) else value
    )


def typed_literal(value: Any, data_type: str) -> Column:
    """Encode a list or dict as a single literal, avoiding one expression node per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or 0 if there are none."""
    return reduce(operator.add, terms, F.lit(0))


def array_sum(values: ColumnOrName) -> Column:
    """Return the sum of an array's elements as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def ratio_or_zero(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if the divisor is 0 or either input is null."""
    return F.coalesce(F.try_divide(dividend, divisor), F.lit(0.0))


def first_match(cases: Mapping[str, Column], otherwise: str | None = None) -> Column:
    """Return the name of the first true condition, or `otherwise` if none matches."""
    return F.coalesce(
        *[F.when(condition, name) for name, condition in cases.items()],
        F.lit(otherwise),
    )


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Explode each input row into one row per record. All records must have the same fields."""
    structs = [
        F.struct(*[value.alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))
