"""Tests for column expressions. The malformed inputs are synthetic."""

import csv
import math
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotelytics.functions import clock, numbers, text
from tests.builders import OPEN_S


def apply(spark, column_fn, inputs, data_type):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def test_to_number_uses_strict_grammar(spark):
    valid_cases = {"1": 1.0, "+1.5": 1.5, "-2E-2": -0.02, "007": 7.0}
    invalid_inputs = [
        "",
        " 1",
        "1\n",
        "1.",
        ".5",
        "1d",
        "0x1p1",
        "NaN",
        "Infinity",
        "1e999",
        "１",
        "--",
    ]
    assert apply(spark, numbers.to_number, valid_cases, "string") == list(
        valid_cases.values()
    )
    assert set(apply(spark, numbers.to_number, invalid_inputs, "string")) == {None}


def test_to_number_normalizes_negative_zero(spark):
    (zero,) = apply(spark, numbers.to_number, ["-0.0"], "string")
    assert math.copysign(1, zero) == 1


def test_to_whole_number_truncates_fractions_and_preserves_integer_precision(spark):
    cases = {
        "1200.0": 1200,
        "-1.9": -1,
        "1e3": 1000,
        str(2**62 + 1): 2**62 + 1,
        "1e30": None,
    }
    assert apply(spark, numbers.to_whole_number, cases, "string") == list(
        cases.values()
    )


def test_round_half_up_matches_floor_formula(spark):
    inputs = [2.675, 0.125, 0.305, 1.005, -0.125, -0.004, 1e300]
    rounded = apply(spark, lambda x: numbers.round_half_up(x, 2), inputs, "double")
    assert rounded == [2.68, 0.13, 0.31, 1.0, -0.12, 0.0, 1e300]


def test_percent_text_uses_minimal_decimal_places(spark):
    formatted = apply(
        spark, numbers.percent_text, [2.0, -0.125, 0.0, 12345678.5, None], "double"
    )
    assert formatted == ["2.0%", "-0.125%", "0.0%", "12345678.5%", None]


def test_dates_and_times_use_exchange_timezone(spark):
    midnight = OPEN_S - 34_200
    timestamps = [midnight - 1, midnight, -28_801]
    assert apply(spark, clock.local_time, timestamps, "bigint") == [
        "23:59:59",
        "00:00:00",
        "23:59:59",
    ]
    assert apply(spark, clock.trade_date, timestamps, "bigint") == [
        date(2024, 1, 11),
        date(2024, 1, 12),
        date(1969, 12, 31),
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text('a ,,""$\\\r\n股', max_size=12), min_size=100, max_size=100))
def test_split_fields_matches_stdlib_csv_reader(spark, lines):
    stripped_lines = (line.replace("\r", "").replace("\n", "") for line in lines)
    expected = [next(csv.reader([line])) or [""] for line in stripped_lines]
    assert apply(spark, text.split_fields, lines, "string") == expected


def test_split_fields_handles_very_long_quoted_field(spark):
    field = 'a,"' * 100_000
    line = '"' + field.replace('"', '""') + '",end'
    assert apply(spark, text.split_fields, [line], "string") == [[field, "end"]]


def test_json_parsing_requires_exactly_one_strictly_valid_value(spark):
    valid = ['{"a": 1}', " [1]\n", "null", '"x"', "5"]
    empty_or_trailing = ["", " ", '{"a": 1}x', "{}{}", "{},{}", "{}]"]
    nonstandard = ["{'a': 1}", "[1,]", "[NaN]", "[01]", '"\t"']
    df = spark.createDataFrame(
        [(value,) for value in valid + empty_or_trailing + nonstandard], "value string"
    )
    parsed_df = text.with_parsed_json(df, "document", F.col("value")).where(
        "document is not null"
    )
    assert [row.value for row in parsed_df.select("value").collect()] == valid
