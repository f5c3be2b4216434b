"""Test column expressions against Python's exact arithmetic, formatting and CSV parsing."""

import csv
import datetime
import io
import math
import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from statistics import stdev

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from spendloom.functions import csv_fields, dates, moments, money, text
from tests.builders import day, make_df, spark_settings

VALUE = "value"


def evaluate(spark, expression: Column, values: list, data_type: str) -> list:
    df = make_df(spark, [(value,) for value in values], f"{VALUE} {data_type}")
    return [result for (result,) in df.select(expression).collect()]


@pytest.fixture(params=["true", "false"])
def either_sql_mode(spark, request):
    with spark_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_totals_are_exact_regardless_of_partitioning(spark):
    rng = random.Random(1)
    amounts = [rng.randint(-10_000, 9_000_000) for _ in range(5000)]
    costs = make_df(spark, [(amount / 100,) for amount in amounts], "cost double")
    for num_partitions in (1, 7):
        total = (
            costs.repartition(num_partitions)
            .agg(money.cents_to_dollars(money.total_cents()))
            .first()[0]
        )
        assert total == sum(amounts) / 100


def test_quotients_round_exactly(spark, either_sql_mode):
    pairs = [
        (dividend, divisor)
        for dividend in (*range(-21, 22), 2**62 + 1)
        for divisor in range(-6, 7)
    ]
    df = make_df(spark, pairs, "top long, bottom long").select(
        "*",
        money.rounded_quotient("top", "bottom"),
        money.rounded_quotient("top", "bottom", half_even=True),
    )
    for dividend, divisor, half_up, half_even in df.collect():
        if divisor == 0:
            assert half_up is None and half_even is None
        else:
            assert half_up == (Decimal(dividend) / divisor).to_integral_value(
                ROUND_HALF_UP
            )
            assert half_even == round(Fraction(dividend, divisor))


def test_percentages_do_not_overflow_near_int64_limit(spark):
    share = money.rounded_percent(VALUE, lit(8 * 10**18))
    assert evaluate(spark, share, [10**18, -4 * 10**14], "long") == [12.5, -0.01]


def test_round_to_cents_uses_binary_value_and_avoids_negative_zero(spark):
    rounded = evaluate(
        spark,
        money.round_to_cents(VALUE),
        [1.005, 0.125, -0.125, 2.675, -0.001, None],
        "double",
    )
    assert rounded == [1.0, 0.13, -0.13, 2.68, 0.0, None]
    assert math.copysign(1, rounded[4]) == 1


def test_stddev_is_numerically_stable_for_small_variance_and_large_mean(spark):
    amounts = [10**12, 10**12 + 1, 10**12 + 5]
    stddev_expr = moments.sample_stddev(
        F.count(VALUE), F.sum(VALUE), F.sum(moments.square(VALUE))
    )
    assert evaluate(spark, stddev_expr, amounts, "long") == [
        pytest.approx(stdev(amounts), rel=1e-15)
    ]
    assert evaluate(spark, stddev_expr, amounts[:1] * 3, "long") == [0.0]
    assert evaluate(spark, stddev_expr, amounts[:1], "long") == [None]


def test_stddev_handles_decimal_overflow(spark, either_sql_mode):
    count = 10**14
    sum_of_squares = lit(Decimal(9 * 10**26))
    stddev_expr = moments.sample_stddev(VALUE, lit(0), sum_of_squares)
    assert evaluate(spark, stddev_expr, [count], "long") == [pytest.approx(3e6)]


def test_number_formatting_matches_python(spark):
    values = [
        hundredths / 100
        for hundredths in (*range(-1100, 1100), 99_950, 123_456_750, -123_456_850)
    ]
    assert evaluate(spark, text.format_decimal(VALUE, 1), values, "double") == [
        f"{value:.1f}" for value in values
    ]
    assert evaluate(spark, text.format_decimal(VALUE, 0), values, "double") == [
        f"{value:.0f}" for value in values
    ]
    assert evaluate(spark, text.format_dollars(VALUE), values, "double") == [
        f"${value:,.0f}" for value in values
    ]


def test_hour_start_ignores_dst_gap_in_session_time_zone(spark):
    with spark_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        actual = evaluate(
            spark,
            dates.hour_start(VALUE),
            [datetime.datetime(2024, 3, 10, 2, 30)],
            "timestamp_ntz",
        )
    assert actual == [datetime.datetime(2024, 3, 10, 2)]


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(2)
    values = ["".join(rng.choices('a,"\\ é', k=rng.randint(0, 5))) for _ in range(1500)]
    records = [rng.sample(values, rng.randint(1, 5)) for _ in range(500)]
    records.append(['"' * 100_000, "x" * 100_000])
    buffer = io.StringIO()
    for record in records:
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(record)
    fields = csv_fields.split_fields(VALUE)
    assert evaluate(spark, fields, buffer.getvalue().splitlines(), "string") == records


def test_balanced_quotes_in_unquoted_field_are_literal(spark):
    lines = ['vm "blue" 1,x', '"a""b",a""b,""', ',"",c""']
    assert evaluate(spark, csv_fields.split_fields(VALUE), lines, "string") == list(
        csv.reader(lines)
    )


def test_split_fields_returns_null_for_malformed_quoting(spark):
    lines = ['a,"b', '"a""', '"a"b,c', 'a"b', '"']
    assert evaluate(spark, csv_fields.split_fields(VALUE), lines, "string") == [
        None
    ] * len(lines)


@pytest.mark.parametrize(
    ("read", "fitting", "misfitting"),
    [
        (
            csv_fields.as_double,
            {"1": 1.0, "-.5": -0.5, "+2.": 2.0, "1.5E-2": 0.015},
            [" 1", "1d", "0x1", "inf", "."],
        ),
        (
            csv_fields.as_bigint,
            {"+7": 7, "-9223372036854775808": -(2**63)},
            ["9223372036854775808", "1.0", "1 "],
        ),
        (
            csv_fields.as_rounded_int,
            {"64.5": 64, "65.5": 66, "2147483647.4": 2**31 - 1},
            ["2147483647.5", "1e999"],
        ),
        (
            csv_fields.as_boolean,
            {"True": True, "fALSE": False},
            ["yes", "1", "t", "true "],
        ),
        (
            csv_fields.as_date,
            {"2024-02-29": day("2024-02-29")},
            ["2025-02-29", "2025-4-1", "2025", "0000-01-01"],
        ),
    ],
)
def test_values_are_parsed_strictly(spark, either_sql_mode, read, fitting, misfitting):
    actual = evaluate(spark, read(col(VALUE)), [*fitting, *misfitting], "string")
    assert actual == [*fitting.values(), *[None] * len(misfitting)]
