"""Check that bit-packed sort keys select the same rows as full struct comparison."""

import itertools

import pytest
from pyspark.sql import functions as F

from quotelytics.operators.measures import (
    aggregate,
    exact_mean,
    first,
    max_of,
    last,
    last_text,
    row_count,
)
from tests.comparison import assert_same_rows

# Values on both sides of zero and of each boundary between packed and unpacked bits.
BOUNDARY_VALUES = [
    -(2**63),
    -(2**46) - 1,
    -1,
    0,
    1,
    2**17 - 1,
    2**17,
    2**46 - 1,
    2**46,
    2**63 - 1,
]


@pytest.fixture(scope="module")
def pairs(spark):
    """Build one group per pair of sort keys to cover every pairwise comparison."""
    sort_keys = list(itertools.product(BOUNDARY_VALUES, repeat=2))
    rows = [
        (group_key, *sort_key, float(n), f"text {n}")
        for group_key, pair in enumerate(itertools.combinations(sort_keys, 2))
        for n, sort_key in enumerate(pair)
    ]
    return spark.createDataFrame(
        rows, "key int, epoch_s long, seq long, price double, name string"
    )


@pytest.mark.parametrize(
    "order", [("seq",), ("epoch_s", "seq"), ("key", "epoch_s", "seq")]
)
def test_first_and_last_respect_full_sort_key(pairs, order):
    df = pairs.dropDuplicates(["key", *order]).checkpoint()
    sort_key = F.struct(*order)
    expected_df = df.groupBy("key").agg(
        F.min_by("price", sort_key),
        F.max_by("price", sort_key),
        F.max_by("name", sort_key),
    )
    actual_df = aggregate(
        df, ["key"], order, a=first("price"), b=last("price"), c=last_text("name")
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_first_and_last_apply_filter_but_respect_nulls(spark):
    df = spark.createDataFrame(
        [(0, 1, None, "a"), (2**20, 2, 5.0, "b"), (2**30, 3, -1.0, None)],
        "epoch_s long, seq long, price double, name string",
    )
    price = F.col("price")
    aggregated_df = aggregate(
        df,
        [],
        opening=first(price),
        first_positive=first(price, price > 0),
        last_positive=last(price, price > 0),
        never=last(price, price > 9),
        label=last_text("name"),
        high=max_of(price),
        size=row_count(),
    )
    assert aggregated_df.collect() == [(None, 5.0, 5.0, None, None, 5.0, 3)]


@pytest.mark.parametrize(
    ("prices", "mean"),
    [
        ([1.0, 1.001], 1.001),
        ([-1.0, -1.001], -1.001),
        ([1.00045], 1.001),
        ([0.0005] * 999 + [0.0004], 0.0),
        ([1e20, 3e20], 2e20),
    ],
)
def test_mean_price_is_exact_at_rounding_ties(spark, prices, mean):
    multi_bucket_rows = [(n % 3 * 2**17, n, price) for n, price in enumerate(prices)]
    df = spark.createDataFrame(
        multi_bucket_rows, "epoch_s long, seq long, price double"
    )
    aggregated_df = aggregate(
        df, [], opening=first("price"), mean=exact_mean(F.col("price"))
    )
    assert aggregated_df.collect() == [(prices[0], mean)]
