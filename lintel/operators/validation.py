"""Data quality rules for a listing extract.

Spark aggregates the extract into a single row of counts, and the rules are evaluated on those counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import batched
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lintel.columns import PRICE, REQUIRED_COLUMNS
from lintel.functions.basics import column, first_match, explode_records, total
from lintel.functions.missing import is_missing, nan_to_null


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the data quality rules. Rates are fractions between 0 and 1."""

    price_range: tuple[float, float] = (1_000, 100_000_000)
    surface_range: tuple[float, float] = (5, 10_000)
    out_of_range_warning: float = 0.05
    out_of_range_error: float = 0.10
    missing_warning: float = 0.30
    missing_error: float = 0.50
    required_missing: float = 0.80
    outlier_deviations: float = 4.0
    outlier_share: float = 0.01
    min_prices_for_outliers: int = 10


class RuleResult(NamedTuple):
    """Result of a single rule. The severity is "info", "warning" or "error"."""

    rule_name: str
    n_bad: int
    passed: bool
    severity: str
    message: str


@dataclass(frozen=True)
class ValidationReport:
    """Results of all validation rules for one extract."""

    n_rows: int
    n_columns: int
    results: list[RuleResult]

    def failures(self, severity: str) -> list[str]:
        """Return the names of the failed rules with the given severity."""
        return [
            result.rule_name
            for result in self.results
            if not result.passed and result.severity == severity
        ]

    @property
    def passed(self) -> bool:
        """Whether downstream stages may use the extract. Warnings are non-blocking."""
        return not self.failures("error")

    def summary(self) -> dict[str, Any]:
        """Return the overall status with row, column and rule counts."""
        return {
            "passed": self.passed,
            "n_rows": self.n_rows,
            "n_columns": self.n_columns,
            "n_passed": sum(result.passed for result in self.results),
            "n_failed": len(self.failures("error")),
            "n_warnings": len(self.failures("warning")),
        }


class ValidationFailed(ValueError):
    """Raised when an extract fails a rule with error severity."""

    def __init__(self, report: ValidationReport) -> None:
        super().__init__(
            f"The extract failed these rules: {', '.join(report.failures('error'))}"
        )
        self.report = report


def validate(
    df: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> ValidationReport:
    """Run all validation rules. Only the price column is scanned twice."""
    price = _numeric_column(df, PRICE)
    surface = _numeric_column(df, "surface_m2")
    mean, stddev = df.agg(F.avg(price), F.stddev_pop(price)).first()
    flags = {
        "prices": price.isNotNull(),
        "surfaces": surface.isNotNull(),
        "price_range": _is_out_of_range(price, limits.price_range),
        "surface_range": _is_out_of_range(surface, limits.surface_range),
        "outliers": (
            F.abs(price - mean) > limits.outlier_deviations * stddev
            if stddev
            else F.lit(False)
        ),
        **{f"missing_{field.name}": is_missing(field) for field in df.schema},
    }
    counts = _count_rows(df, flags)
    results = [
        *_check_structure(df, counts, limits),
        _check_range("price_range", counts["price_range"], counts["prices"], limits),
        _check_range(
            "surface_range", counts["surface_range"], counts["surfaces"], limits
        ),
        _check_outliers(counts["outliers"], counts["prices"], limits),
        *(_check_missing(f"missing_{name}", counts, limits) for name in df.columns),
    ]
    return ValidationReport(counts["rows"], len(df.columns), results)


def evaluate_expectations(
    df: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Evaluate the strict expectations, each of which fails on a single invalid row."""
    unexpected_counts = {
        "has_prix": F.lit(int(PRICE not in df.columns)).cast("bigint"),
        "prix_not_null": F.count_if(_is_missing_or_absent(df, PRICE)),
        "prix_positive": F.count_if(
            _is_out_of_range(_numeric_column(df, PRICE), limits.price_range)
        ),
        "surface_positive": F.count_if(
            _is_out_of_range(_numeric_column(df, "surface_m2"), limits.surface_range)
        ),
        "ville_not_null": F.count_if(_is_missing_or_absent(df, "ville")),
    }
    return df.agg(
        *[count.alias(name) for name, count in unexpected_counts.items()]
    ).select(
        explode_records(
            {
                "expectation": F.lit(name),
                "n_unexpected": F.col(name),
                "success": F.col(name) == 0,
            }
            for name in unexpected_counts
        ),
        total((F.col(name) == 0).cast("int") for name in unexpected_counts).alias(
            "n_passed"
        ),
    )


def validate_by_period(
    listings: DataFrame, period: Column, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Apply the range and missing-value rules to the required columns per period. Supports streaming input."""
    counts_df = listings.groupBy(period).agg(
        F.count("*").alias("n_rows"),
        F.count_if(_is_missing_or_absent(listings, PRICE)).alias("n_missing_prix"),
        F.count_if(_is_missing_or_absent(listings, "surface_m2")).alias(
            "n_missing_surface"
        ),
        F.count_if(_is_missing_or_absent(listings, "ville")).alias("n_missing_ville"),
        F.count_if(
            _is_out_of_range(_numeric_column(listings, PRICE), limits.price_range)
        ).alias("n_bad_prix"),
        F.count_if(
            _is_out_of_range(
                _numeric_column(listings, "surface_m2"), limits.surface_range
            )
        ).alias("n_bad_surface"),
    )
    missing_rate = F.greatest(
        "n_missing_prix", "n_missing_surface", "n_missing_ville"
    ) / F.col("n_rows")
    out_of_range_rate = F.greatest(
        F.try_divide("n_bad_prix", F.col("n_rows") - F.col("n_missing_prix")),
        F.try_divide("n_bad_surface", F.col("n_rows") - F.col("n_missing_surface")),
    )
    severity_conditions = {
        "error": (missing_rate > limits.missing_error)
        | (out_of_range_rate >= limits.out_of_range_error),
        "warning": (missing_rate > limits.missing_warning)
        | (out_of_range_rate >= limits.out_of_range_warning),
    }
    return counts_df.withColumn("verdict", first_match(severity_conditions, "ok"))


def _count_rows(df: DataFrame, flags: Mapping[str, Column]) -> dict[str, int]:
    """Count total rows, distinct rows and rows matching each flag in a single scan.

    Detecting duplicates requires a shuffle. To keep it small, each wide row is reduced to a
    128-bit hash and its flags packed into bitmasks. The flags also record which columns are
    missing, since Spark's hash skips nulls.
    """
    flag_batches = list(batched(flags, 62))
    bitmasks = [
        total(
            F.when(flags[name], 1 << bit).otherwise(0).cast("bigint")
            for bit, name in enumerate(names)
        ).alias(f"word_{index}")
        for index, names in enumerate(flag_batches)
    ]
    input_cols = [column(name) for name in df.columns]
    hash_cols = [
        F.xxhash64(F.lit(salt), *input_cols).alias(salt) for salt in ("high", "low")
    ]
    hashed_df = nan_to_null(df).select(*hash_cols, *bitmasks)
    flag_counts = [
        F.expr(f"sum(count * getbit(word_{index}, {bit}))")
        for index, names in enumerate(flag_batches)
        for bit in range(len(names))
    ]
    totals = (
        hashed_df.groupBy(hashed_df.columns)
        .count()
        .agg(F.sum("count"), F.count("*"), *flag_counts)
        .first()
    )
    return {
        name: count or 0
        for name, count in zip(["rows", "distinct_rows", *flags], totals, strict=True)
    }


def _check_structure(
    df: DataFrame, counts: Mapping[str, int], limits: QualityThresholds
) -> Iterator[RuleResult]:
    n_rows = counts["rows"]
    yield RuleResult(
        "non_empty", int(n_rows == 0), n_rows > 0, "error", f"{n_rows} rows"
    )

    missing_cols = [
        name
        for name in REQUIRED_COLUMNS
        if name not in df.columns
        or _safe_ratio(counts[f"missing_{name}"], n_rows) > limits.required_missing
    ]
    yield RuleResult(
        "required_columns",
        len(missing_cols),
        not missing_cols,
        "error",
        f"absent or empty: {missing_cols}",
    )

    dtypes = {field.name: field.dataType for field in df.schema}
    for name in (PRICE, "surface_m2"):
        type_mismatch = name in dtypes and not isinstance(dtypes[name], NumericType)
        actual_type = dtypes[name].simpleString() if name in dtypes else "absent"
        yield RuleResult(
            f"dtype_{name}",
            int(type_mismatch),
            not type_mismatch,
            "error" if type_mismatch else "info",
            actual_type,
        )

    n_duplicates = n_rows - counts["distinct_rows"]
    yield RuleResult(
        "duplicates",
        n_duplicates,
        n_duplicates == 0,
        "warning",
        f"{n_duplicates} repeated rows",
    )


def _check_range(
    rule_name: str, n_bad: int, n_values: int, limits: QualityThresholds
) -> RuleResult:
    rate = _safe_ratio(n_bad, n_values)
    severity = "warning" if rate < limits.out_of_range_error else "error"
    return RuleResult(
        rule_name,
        n_bad,
        rate < limits.out_of_range_warning,
        severity,
        f"{rate:.1%} out of range",
    )


def _check_outliers(
    n_outliers: int, n_prices: int, limits: QualityThresholds
) -> RuleResult:
    if n_prices < limits.min_prices_for_outliers:
        return RuleResult("price_outliers", 0, True, "info", "too few prices to judge")
    rate = _safe_ratio(n_outliers, n_prices)
    return RuleResult(
        "price_outliers",
        n_outliers,
        rate < limits.outlier_share,
        "warning",
        f"{rate:.1%} outliers",
    )


def _check_missing(
    rule_name: str, counts: Mapping[str, int], limits: QualityThresholds
) -> RuleResult:
    rate = _safe_ratio(counts[rule_name], counts["rows"])
    passed = rate <= limits.missing_warning
    severity = (
        "error" if rate > limits.missing_error else "info" if passed else "warning"
    )
    return RuleResult(
        rule_name, counts[rule_name], passed, severity, f"{rate:.1%} missing"
    )


def _safe_ratio(numerator: int, denominator: int) -> float:
    return numerator / denominator if denominator else 0.0


def _numeric_column(df: DataFrame, name: str) -> Column:
    """Cast a column to double, returning null for NaN, unparseable strings or an absent column."""
    if name not in df.columns:
        return F.lit(None).cast("double")
    return F.nanvl(F.col(name).try_cast("double"), F.lit(None))


def _is_missing_or_absent(df: DataFrame, name: str) -> Column:
    return is_missing(df.schema[name]) if name in df.columns else F.lit(True)


def _is_out_of_range(value: Column, bounds: tuple[float, float]) -> Column:
    return ~value.between(*bounds)
