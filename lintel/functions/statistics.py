"""Tail probabilities and aggregate functions not built into Spark SQL."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from lintel.functions.basics import ColumnOrName, column, ratio_or_zero, total


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate function: return the frequency-weighted mean, ignoring nulls."""
    value, weight = column(value), column(weight)
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def weighted_sum_squared_deviations(
    value: ColumnOrName, weight: ColumnOrName
) -> Column:
    """Aggregate function: return the weighted sum of squared deviations from the weighted mean.

    Uses Spark's centred covariances, because subtracting raw sums of squares causes
    catastrophic cancellation on large, similar values. Returns exactly 0 for constant input.
    """
    weight = column(weight)
    value = F.when(weight > 0, column(value))
    centred_moment = F.covar_pop(weight * value, value) - weighted_mean(
        value, weight
    ) * F.covar_pop(weight, value)
    return F.when(F.min(value) == F.max(value), 0.0).otherwise(
        F.abs(F.count(value) * centred_moment)
    )


def multiset_checksum(text: ColumnOrName) -> Column:
    """Aggregate function: return an order-independent checksum (16 hex digits) of the strings, including duplicates.

    Hashes are summed rather than XORed so that duplicate rows do not cancel out.
    """
    hashes = F.when(column(text).isNotNull(), F.xxhash64(text).cast("decimal(28,0)"))
    return F.substring(F.md5(F.concat_ws(":", F.count(text), F.sum(hashes))), 1, 16)


def bin_edge(
    index: ColumnOrName, low: ColumnOrName, high: ColumnOrName, n_bins: int
) -> Column:
    """Return the left edge of bin `index` among `n_bins` equal-width bins from `low` to `high`."""
    return column(low) + column(index) * ((column(high) - column(low)) / n_bins)


def equal_width_bin(
    value: ColumnOrName, low: ColumnOrName, high: ColumnOrName, n_bins: int
) -> Column:
    """Return the index of the left-closed bin containing the value. The last bin includes the maximum.

    Floating-point division can assign a value on an edge to either adjacent bin, so it is only
    used to find the nearest edge. Comparing the value with that edge determines the bin.
    """
    value = column(value)
    low = column(low)
    high = column(high)
    nearest_edge = F.floor(ratio_or_zero(value - low, high - low) * n_bins + 0.5)
    index = nearest_edge - (value < bin_edge(nearest_edge, low, high, n_bins)).cast(
        "int"
    )
    return F.when(index >= n_bins, n_bins - 1).otherwise(index).cast("int")


def kolmogorov_tail(statistic: ColumnOrName) -> Column:
    """Return the survival function of the limiting Kolmogorov distribution at the statistic."""
    statistic = column(statistic)
    series = F.aggregate(
        F.sequence(F.lit(40), F.lit(1)),
        F.lit(0.0),
        lambda acc, k: F.exp(-2 * F.pow(k * statistic, 2)) - acc,
    )
    # Below 0.2 the series converges slowly and the tail probability is 1 to twelve digits.
    return F.when(statistic < 0.2, 1.0).otherwise(2 * series)


def chi_square_tail(statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the chi-square survival function at the statistic, accurate to about nine decimal places.

    Sums the power series of the lower incomplete gamma function. Its terms matter only within a few
    standard deviations of the mean, so their number grows with the square root of the degrees of freedom.
    """
    shape = column(dof) / 2.0
    x = column(statistic) / 2.0
    half_width = 12 * F.sqrt(shape) + 40
    series = F.aggregate(
        F.sequence(F.ceil(2 * half_width), F.lit(1)),
        F.lit(1.0),
        lambda acc, k: 1 + acc * x / (shape + k),
    )
    cdf = series * F.exp(shape * F.log(x) - x - _log_gamma(shape + 1))
    return (
        F.when(x <= 0, 1.0)
        .when(x > shape + half_width, 0.0)
        .otherwise(F.greatest(1 - cdf, F.lit(0.0)))
    )


def _log_gamma(value: Column) -> Column:
    """Approximate log-gamma with Stirling's series, shifting the argument so that three terms suffice."""
    shift = 8
    shifted = value + shift
    correction = (
        1 / (12 * shifted)
        - 1 / (360 * F.pow(shifted, 3))
        + 1 / (1260 * F.pow(shifted, 5))
    )
    stirling = (
        (shifted - 0.5) * F.log(shifted)
        - shifted
        + math.log(2 * math.pi) / 2
        + correction
    )
    return stirling - total(F.log(value + step) for step in range(shift))
