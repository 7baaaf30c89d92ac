"""Check sliced operators on one high-volume stock against sequential reference implementations."""

import math
import random
from itertools import accumulate

import pytest

from quotelytics.operators import bars, series, trend
from tests.builders import make_history_df, quote, values
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def prices():
    """Generate a random walk with short streaks and trading halts that span several slices."""
    rng = random.Random(9)
    cents, random_walk = 5000, [50.0] * 700
    while len(random_walk) < 40_000:
        direction = rng.choice((1, -1))
        for _ in range(rng.randrange(1, 40)):
            cents += direction * rng.choice((0, 1, 2))
            random_walk += [cents / 100] * (2000 if rng.random() < 0.0002 else 1)
    return random_walk


@pytest.fixture(scope="module")
def quotes(spark, prices):
    return make_history_df(
        spark, [quote(price, n // 10) for n, price in enumerate(prices)]
    ).checkpoint()


def test_smoothing_matches_recurrence_and_stays_within_daily_range(quotes, prices):
    smoothed = [
        value for _, value in values(bars.smoothed_prices(quotes), "seq", "smoothed")
    ]
    expected = low = high = prices[0]
    for price, value in zip(prices, smoothed, strict=True):
        expected = (price + expected) / 2
        low = min(low, price)
        high = max(high, price)
        assert math.isclose(value, expected, rel_tol=1e-14)
        assert low <= value <= high


def test_streaks_continue_across_slices_and_halts(quotes, prices):
    streak_no = 1
    direction = 1
    streak_prices = prices[:1]
    expected = []
    for seq, price in enumerate(prices, 1):
        if (price - streak_prices[-1]) * direction < 0:
            streak_no = streak_no + 1
            direction = -direction
            streak_prices = [price]
        elif price != streak_prices[-1]:
            streak_prices = [*streak_prices, price]
        expected.append(
            (seq, streak_no, direction, len(streak_prices) - 1, streak_prices)
        )
    streaks_df = trend.compute_streaks(quotes)
    assert (
        values(streaks_df, "seq", "streak_no", "direction", "move_count", "prices")
        == expected
    )


def test_intraday_risk_is_aggregated_across_slices(quotes, prices):
    low = high = prices[0]
    variance = drawdown = runup = 0.0
    for prev_price, price in zip(prices, prices[1:]):
        low, high = min(low, price), max(high, price)
        variance += math.log(price / prev_price) ** 2
        drawdown = max(drawdown, (high - price) / high * 100)
        runup = max(runup, (price - low) / low * 100)
    risk_df = bars.intraday_risk(quotes).drop("code", "trade_date")
    assert_same_rows(
        risk_df.collect(), [(len(prices), 100 * math.sqrt(variance), drawdown, runup)]
    )


@pytest.mark.parametrize("slices", [2, 64, 2000])
def test_smoothing_matches_recurrence_after_extreme_prices(spark, monkeypatch, slices):
    monkeypatch.setattr(series, "_slice_count", lambda _: slices)
    monkeypatch.setattr(series, "_MIN_SLICE_ROWS", 1)
    normal_prices = [10.0 + n % 7 for n in range(1500)]
    prices = [
        10.0,
        1e100,
        *normal_prices,
        1e300,
        *normal_prices,
        8e307,
        *[1e-300] * 2500,
        *normal_prices,
    ]
    quotes_df = make_history_df(
        spark, [quote(p, n, market_cap=1.0) for n, p in enumerate(prices)]
    )
    expected = accumulate(prices, lambda smoothed, price: (price + smoothed) / 2)
    actual = values(bars.smoothed_prices(quotes_df), "seq", "smoothed")
    assert [value for _, value in actual] == pytest.approx(
        list(expected), rel=1e-13, abs=0
    )
