import json
import math
from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from lintel.functions import dates, json_values, randomness, statistics, text
from lintel.functions.missing import finite_or_null, nan_to_null
from lintel.sources.tables import create_local_dataframe
from tests.helpers import records, session_settings


def apply(spark, expression, values, data_type="string"):
    df = create_local_dataframe(spark, list(enumerate(values)), f"n int, x {data_type}")
    return [row["y"] for row in records(df.orderBy("n").select(expression.alias("y")))]


def test_non_finite_values_become_null(spark):
    values = [1.5, None, math.nan, math.inf, -math.inf]
    assert apply(spark, finite_or_null("x"), values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_nan_to_null_handles_dotted_column_names(spark):
    df = create_local_dataframe(
        spark, [(math.nan, math.inf, "NaN")], "`a.b` double, c double, d string"
    )
    assert records(nan_to_null(df)) == [{"a.b": None, "c": math.inf, "d": "NaN"}]


def test_strip_and_title_case_match_python(spark):
    names = [
        "",
        " ",
        " m'PELER-sur-oule\t",
        "élo  ÉLO\n",
        "a1b c_d",
        "　x ",
        "straße",
        "ǆa",
        "- a -",
    ]
    assert apply(spark, text.title_case(text.strip("x")), names) == [
        name.strip().title() for name in names
    ]


def test_amounts_round_half_even(spark):
    amounts = [0.5, 1.5, 2.5, 999.5, 1234567.4999, 1e12]
    assert apply(spark, text.format_amount("x"), amounts, "double") == [
        f"{value:,.0f}" for value in amounts
    ]


def test_parse_utc_accepts_only_valid_timestamps_in_exact_format(spark):
    invalid = [
        "2023-02-29 00:00:00",
        "2024-02-29 24:00:00",
        "2024-02-29 23:59:60",
        "2024-2-29 00:00:00",
        "2024-02-29",
    ]
    invalid += [
        "0000-01-01 00:00:00",
        "2024-02-29T00:00:00",
        " 2024-02-29 00:00:00",
        "hier",
        None,
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Lima"}):
        parsed = apply(spark, dates.parse_utc("x"), ["2024-02-29 23:59:59", *invalid])
    assert parsed == [datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC)] + [None] * len(
        invalid
    )


def test_calendar_periods_are_in_utc(spark):
    sunday_night = [datetime(2024, 3, 31, 23, 30, tzinfo=UTC)]
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        periods = [
            apply(spark, period_fn("x"), sunday_night, "timestamp")
            for period_fn in (dates.utc_day, dates.utc_week, dates.utc_month)
        ]
    assert periods == [[date(2024, 3, 31)], [date(2024, 3, 25)], ["2024-03"]]


def test_random_values_are_uniform_and_independent_across_salts(spark):
    samples_df = spark.range(50_000).select(
        *[randomness.uniform(salt, "id").alias(salt) for salt in "ab"]
    )
    assert samples_df.agg(
        F.avg("a"), 12 * F.var_pop("a"), F.corr("a", "b")
    ).first() == pytest.approx((0.5, 1, 0), abs=0.02)


def test_json_accessors_do_not_coerce_types(spark):
    values = ["1.5", "7", '"7"', "true", "NaN", "1e999", "null", "[1]", '"NaN"']
    df = create_local_dataframe(
        spark,
        [(n, f'{{"v": {value}}}') for n, value in enumerate(values)],
        "n int, body string",
    )
    value = json_values.get_path("document", "v")
    accessors = (json_values.as_number, json_values.as_text, json_values.as_flag)
    parsed_df = (
        json_values.with_parsed_json(df, "body", "document")
        .orderBy("n")
        .select(*[accessor(value) for accessor in accessors])
    )
    non_null_values = [
        [field for field in row if field is not None] for row in parsed_df.collect()
    ]
    assert non_null_values == [[1.5], [7.0], ["7"], [True], [], [], [], [], ["NaN"]]


def test_canonicalize_json_sorts_by_decoded_key_and_preserves_literals(spark):
    payloads = [
        {"b": 1.0, "a b": None, "a": 'x", "y": 1'},
        {"é": math.nan, "z": "\\", "A": "é" * 40_000},
        {},
    ]
    json_strings = [json.dumps(payload, indent=1) for payload in payloads]
    assert apply(spark, json_values.canonicalize_json("x"), json_strings) == [
        json.dumps(payload, sort_keys=True) for payload in payloads
    ]
    assert apply(spark, json_values.canonicalize_json("x"), ['{"b":1E2,"a":1.50}']) == [
        '{"a": 1.50, "b": 1E2}'
    ]


def test_canonicalize_json_returns_null_unless_input_is_flat_object(spark):
    # Synthetic nested, malformed and non-object JSON.
    json_strings = [
        '{"a": [1]}',
        '{"a": {}}',
        '{"a": 1,}',
        '{"a": 01}',
        '{"a": 1',
        '{"a": 1} {}',
        '{"a": "\\x"}',
        "[]",
        "",
    ]
    assert apply(spark, json_values.canonicalize_json("x"), json_strings) == [
        None
    ] * len(json_strings)


@pytest.mark.parametrize("freedom", [1, 2, 10, 400, 20_000])
def test_chi_square_tail_matches_closed_forms(spark, freedom):
    def exact_tail(statistic):
        if freedom == 1:
            return math.erfc(math.sqrt(statistic / 2))
        return math.fsum(
            math.exp(k * math.log(statistic / 2) - statistic / 2 - math.lgamma(k + 1))
            for k in range(freedom // 2)
        )

    points = [
        freedom * factor for factor in (1e-6, 0.5, 0.98, 1.0, 1.03, 3.84, 30.0, 1e8)
    ]
    p_values = apply(
        spark, statistics.chi_square_tail("x", F.lit(freedom)), points, "double"
    )
    assert p_values == pytest.approx([exact_tail(point) for point in points], abs=1e-8)


def test_kolmogorov_tail_matches_tabulated_values(spark):
    p_values = apply(
        spark,
        statistics.kolmogorov_tail("x"),
        [0.0, 0.21, 0.5, 1.3581, 1.6276, 40.0],
        "double",
    )
    assert p_values == pytest.approx([1, 1, 0.963945, 0.05, 0.01, 0], abs=1e-5)


def test_equal_width_bin_matches_numpy_at_bin_boundaries(spark):
    edges = np.linspace(-0.3, 0.7, 11)
    values = np.clip(
        np.concatenate([edges, np.nextafter(edges, -9), np.nextafter(edges, 9)]),
        -0.3,
        0.7,
    )
    bins = apply(
        spark,
        statistics.equal_width_bin("x", F.lit(-0.3), F.lit(0.7), 10),
        values.tolist(),
        "double",
    )
    assert bins == np.digitize(values, edges[1:-1]).tolist()


def test_weighted_sum_squared_deviations_is_numerically_stable(spark):
    values = [1e9 + 1, 1e9 + 2, 1e9 + 4, 5.0]
    weights = [3, 1, 6, 0]
    df = create_local_dataframe(
        spark, zip(values, weights, strict=True), "x double, n bigint"
    )
    assert df.agg(statistics.weighted_sum_squared_deviations("x", "n")).first()[
        0
    ] == pytest.approx(np.repeat(values, weights).var() * 10)


def test_checksum_is_order_independent_and_duplicates_do_not_cancel(spark):
    def compute_checksum(values):
        return (
            create_local_dataframe(spark, zip(values), "x string")
            .agg(statistics.multiset_checksum("x"))
            .first()[0]
        )

    assert compute_checksum("abc") == compute_checksum("cab")
    assert (
        len({compute_checksum(values) for values in ("abc", "abcdd", "abcee", "")}) == 4
    )
