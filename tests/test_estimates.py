"""Check that sketch-based estimates match exact results within their error bounds."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quotelytics.operators import estimates
from quotelytics.plans.alerts.queries import approx_window_range_quantiles
from quotelytics.plans.audits.queries import approx_feed_latency
from quotelytics.plans.history.queries import approx_active_stocks
from tests.builders import OPEN_S
from tests.comparison import query_statement


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_is_percentile(estimate, percentile, population):
    sorted_values = sorted(population)
    quantile = percentile / 100
    min_rank = max(math.floor((quantile - 0.002) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + 0.002) * len(sorted_values)) + 1, len(sorted_values)
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_window_range_percentiles(spark, data_dir):
    prices_by_window = defaultdict(list)
    ranges_by_market = defaultdict(list)
    for code, epoch_s, price in query_statement(
        "priced_quotes", "code, epoch_s, price", data_dir
    ):
        for pane in range(6):
            prices_by_window[code, epoch_s // 5 - pane].append(price)
    for (code, _), prices in prices_by_window.items():
        if len(prices) > 1:
            ranges_by_market[code[:2]].append(
                (max(prices) - min(prices)) / min(prices) * 100
            )
    rows = approx_window_range_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * len(ranges_by_market)
    for row in rows:
        assert row.window_count == len(ranges_by_market[row.market])
        assert_is_percentile(
            row.range_pct, row.percentile, ranges_by_market[row.market]
        )


def test_feed_latency_percentiles(spark, data_dir):
    delays_by_hour = defaultdict(list)
    timestamps = query_statement(
        "valid_messages", "epoch_s, epoch_us(record_ts) // 1000", data_dir
    )
    for epoch_s, received_ms in timestamps:
        delays_by_hour[epoch_s - epoch_s % 3600].append(received_ms - 1000 * epoch_s)
    rows = approx_feed_latency(spark, data_dir).collect()
    assert len(rows) == 3 * len(delays_by_hour)
    for row in rows:
        delays = delays_by_hour[row.hour_start]
        assert (row.message_count, row.slow_count) == (
            len(delays),
            sum(ms > 2000 for ms in delays),
        )
        assert_is_percentile(row.delay_ms, row.percentile, delays)


def test_active_stocks_at_every_grain(spark, data_dir):
    codes_by_period = defaultdict(list)
    for code, epoch_s in query_statement("dated_quotes", "code, epoch_s", data_dir):
        if code:
            codes_by_period["minute", epoch_s - epoch_s % 60].append(code)
            codes_by_period["day", epoch_s - (epoch_s + 28_800) % 86_400].append(code)
            codes_by_period["all", 0].append(code)
    rows = approx_active_stocks(spark, data_dir).collect()
    assert len(rows) == len(codes_by_period)
    for row in rows:
        codes = codes_by_period[row.grain, row.period_start]
        assert row.quote_count == len(codes)
        assert row.stock_estimate == pytest.approx(len(set(codes)), rel=0.05, abs=2)


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    quotes_df = spark.range(300_000).select(
        F.concat(F.lit("SH"), F.col("id") % 200_000).alias("code"),
        (OPEN_S + F.floor(F.col("id") / 100_000) * 60).alias("epoch_s"),
    )
    sketches_df = estimates.build_minute_sketches(quotes_df)
    assert sketches_df.agg(F.max(F.length("codes"))).first()[0] < 20_000
    for row in estimates.estimate_active_stocks(sketches_df).collect():
        expected_count = 100_000 if row.grain == "minute" else 200_000
        assert row.stock_estimate == pytest.approx(expected_count, rel=0.05)
