"""Two-stage aggregation with order-dependent measures, such as a day's first and last price.

Ordering an aggregate by a struct makes Spark sort all its input. To avoid this, the low bits of the
order columns are packed into one bigint, and the high bits become extra grouping keys. The first
stage is then a hash aggregate, and only the few partial results are compared as structs.

Example::

    aggregate(quotes, ["code"], open_price=first("price"), high=max_of("price"))
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelytics.functions.numbers import round_half_up
from quotelytics.schema import QUOTE_ORDER

_PACKED_POSITION_COLUMN = "_packed"

# Packed bit width per column, keyed by the number of order columns. 17 bits fit a day in seconds.
_BIT_WIDTHS = {0: (), 1: (63,), 2: (17, 46), 3: (17, 20, 26)}


@dataclass(frozen=True)
class Measure:
    """A partial aggregate and the function that merges its results.

    For order-dependent measures, ``at`` is the packed position of the selected row.
    """

    of_part: Column
    merge: Callable[..., Column]
    at: Column | None = None
    split_by: str | None = None


def max_of(value: Column | str) -> Measure:
    """Return a measure for the maximum value."""
    return Measure(F.max(value), F.max)


def min_of(value: Column | str) -> Measure:
    """Return a measure for the minimum value."""
    return Measure(F.min(value), F.min)


def sum_of(value: Column | str) -> Measure:
    """Return a measure for the sum of the values."""
    return Measure(F.sum(value), F.sum)


def row_count() -> Measure:
    """Return a measure for the row count."""
    return Measure(F.count("*"), F.sum)


def exact_mean(price: Column) -> Measure:
    """Return a measure for the mean of prices cast to 4 decimal places, rounded half up to 3.

    The sum and rounding use fixed-point arithmetic, so the result does not depend on partitioning.
    Falls back to a floating-point mean if a price overflows the decimal type.
    """
    decimal_price = price.try_cast("decimal(18,4)")
    partial_aggs = {
        "count": F.count(price),
        "total": F.sum(price),
        "fixed_count": F.count(decimal_price),
        "fixed_total": F.sum(decimal_price),
    }

    def merge_mean(partial_col: str) -> Column:
        count, total, fixed_count, fixed_total = (
            F.sum(F.col(partial_col)[name]) for name in partial_aggs
        )
        thousandths = F.call_function(
            "div", F.abs(fixed_total) * 2000 + count, count * 2
        )
        fixed_mean = F.when(fixed_total < 0, -thousandths).otherwise(thousandths) / 1000
        return F.when(fixed_count == count, fixed_mean).otherwise(
            round_half_up(total / count, 3)
        )

    return Measure(
        F.struct(*(agg.alias(name) for name, agg in partial_aggs.items())), merge_mean
    )


def first(value: Column | str, condition: Column | None = None) -> Measure:
    """Return a measure for the first row's value, optionally filtering rows by ``condition``."""
    position = _packed_position(condition)
    return Measure(F.min_by(value, position), F.min_by, F.min(position))


def last(value: Column | str, condition: Column | None = None) -> Measure:
    """Return a measure for the last row's value, optionally filtering rows by ``condition``."""
    position = _packed_position(condition)
    return Measure(F.max_by(value, position), F.max_by, F.max(position))


def first_text(column: str) -> Measure:
    """Return a measure for the first value of a string column.

    Hash aggregation buffers cannot hold strings, so the column becomes an extra grouping key.
    """
    return Measure(
        F.col(column), F.min_by, F.min(_PACKED_POSITION_COLUMN), split_by=column
    )


def last_text(column: str) -> Measure:
    """Return a measure for the last value of a string column."""
    return Measure(
        F.col(column), F.max_by, F.max(_PACKED_POSITION_COLUMN), split_by=column
    )


def _packed_position(condition: Column | None) -> Column:
    return (
        F.col(_PACKED_POSITION_COLUMN)
        if condition is None
        else F.when(condition, F.col(_PACKED_POSITION_COLUMN))
    )


def aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = QUOTE_ORDER,
    **measures: Measure,
) -> DataFrame:
    """Group by ``keys`` and compute the named measures. ``order`` is up to three integer columns."""
    positions = {
        f"_at_{name}": m.at for name, m in measures.items() if m.at is not None
    }
    packing = _PositionPacking(order if positions else ())
    string_keys = [
        measure.split_by for measure in measures.values() if measure.split_by
    ]

    def merge_partials(name: str, measure: Measure) -> Column:
        if measure.at is None:
            return measure.merge(f"_part_{name}")
        return measure.merge(
            f"_part_{name}", packing.whole_position(F.col(f"_at_{name}"))
        )

    return (
        df.withColumn(_PACKED_POSITION_COLUMN, packing.low_bits())
        .groupBy(*keys, *packing.high_bits(), *string_keys)
        .agg(
            *(
                measure.of_part.alias(f"_part_{name}")
                for name, measure in measures.items()
            ),
            *(position.alias(name) for name, position in positions.items()),
        )
        .groupBy(*keys)
        .agg(
            *(
                merge_partials(name, measure).alias(name)
                for name, measure in measures.items()
            )
        )
    )


class _PositionPacking:
    """Bit layout that splits order columns into packed low bits and high-bit grouping keys."""

    def __init__(self, order: Sequence[str]) -> None:
        self.columns = [F.col(column).cast("bigint") for column in order]
        self.widths = _BIT_WIDTHS[len(order)]
        self.masks = [(1 << width) - 1 for width in self.widths]
        self.shifts = [sum(self.widths[i + 1 :]) for i in range(len(order))]

    def low_bits(self) -> Column:
        fields = zip(self.columns, self.masks, self.shifts)
        return sum(
            (F.shiftleft(c.bitwiseAND(mask), shift) for c, mask, shift in fields),
            F.lit(0),
        )

    def high_bits(self) -> list[Column]:
        fields = enumerate(zip(self.columns, self.widths))
        return [
            F.shiftright(column, width).alias(f"_high_{i}")
            for i, (column, width) in fields
        ]

    def whole_position(self, packed: Column) -> Column:
        """Return a sort key equivalent to the order columns, or null if ``packed`` is null."""
        fields = []
        for i, (mask, shift) in enumerate(zip(self.masks, self.shifts)):
            fields += [F.col(f"_high_{i}"), packed.bitwiseAND(mask << shift)]
        return F.when(packed.isNotNull(), F.struct(*fields))
