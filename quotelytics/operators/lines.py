"""Parsing and validation of the 13-field CSV quote lines in the archive and both topics.

Parsing never raises. Every row gets a rejection ``reason``, which is null for a valid line, so a
single expression decides which rows are analysed and which are quarantined.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelytics.functions.evaluation import with_columns_evaluated_once
from quotelytics.functions.numbers import to_number, to_whole_number
from quotelytics.functions.text import non_empty, split_fields
from quotelytics.schema import QUOTE_FIELDS, QUOTE_TYPES

_FIELD_PARSERS = {"string": non_empty, "double": to_number, "bigint": to_whole_number}

_SIMPLE_LINE_PATTERN = r'\A(?:[^,"]*+,){2}\d{1,15}(?:\.\d+)?(?:,[^,"]*+){9},\d{1,10}\z'


def parse_field(field: str, raw_value: Column) -> Column:
    """Parse a quote field to its schema type, returning null if it is empty or malformed."""
    if field == "epoch_s":
        return F.when(raw_value.rlike(r"\A\d{1,10}\z"), raw_value.try_cast("bigint"))
    return _FIELD_PARSERS[QUOTE_TYPES[field]](raw_value)


def is_simple_valid_line(line: Column) -> Column:
    """Return a fast-path check that accepts most well-formed lines and no malformed ones."""
    return line.isNotNull() & line.rlike(_SIMPLE_LINE_PATTERN)


def parse_lines(df: DataFrame, required: tuple[str, ...] = ()) -> DataFrame:
    """Parse ``line`` into typed quote fields and a rejection ``reason`` (null if valid).

    A well-formed line has 13 fields, a price and a timestamp. In addition, the ``required`` fields
    must not be empty, and a required timestamp must not be 0.
    """
    tokenized = with_columns_evaluated_once(df, _fields=split_fields(F.col("line")))
    return tokenized.withColumns(_typed_fields(required)).drop("_fields")


@cache
def _typed_fields(required: tuple[str, ...]) -> dict[str, Column]:
    """Build the field and ``reason`` expressions. Cached, as this takes hundreds of JVM calls."""
    raw_values = {
        field: F.get("_fields", index) for index, field in enumerate(QUOTE_FIELDS)
    }
    values = {
        field: parse_field(field, raw_value) for field, raw_value in raw_values.items()
    }
    reason = (
        F.when(F.col("_fields").isNull(), "no_line")
        .when(F.size("_fields") != len(QUOTE_FIELDS), "field_count")
        .when(values["price"].isNull(), "bad_price")
        .when(values["epoch_s"].isNull(), "bad_time")
    )
    if "epoch_s" in required:
        reason = reason.when(values["epoch_s"] == 0, "zero_time")
    if required == QUOTE_FIELDS:
        reason = reason.when(F.array_contains("_fields", ""), "empty_field")
    elif required:
        reason = reason.when(
            F.lit("").isin(*(raw_values[field] for field in required)), "empty_field"
        )
    return {**values, "reason": reason}


def filter_valid(parsed: DataFrame) -> DataFrame:
    """Return the parsed rows that passed validation, dropping the ``reason`` column."""
    return parsed.where(F.col("reason").isNull()).drop("reason")


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return the parsed rows that have a rejection ``reason``."""
    return parsed.where(F.col("reason").isNotNull())
