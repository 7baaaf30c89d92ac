"""Test batch trend, fast-change and turnover alerts against hand-computed results."""

import random

import pytest

from quotelytics.operators import fast_change, trend, turnover
from quotelytics.operators.leaderboard import build_leaderboard_history
from quotelytics.operators.series import with_slices
from quotelytics.rules import AlertScope, FastChangeRule, TrendRule
from tests.builders import DAY_S, OPEN_S, make_history_df, quote, series, values

RISING_PRICES = [10.00, 10.01, 10.02, 10.03, 10.04, 10.05]
FALLING_PRICES = [10.04, 10.03, 10.02, 10.01, 10.00, 9.99]


def test_unchanged_price_repeats_trend_alert_and_reversal_excludes_peak(spark):
    alerts = trend.trend_alerts(
        make_history_df(
            spark, series([*RISING_PRICES, RISING_PRICES[-1], *FALLING_PRICES])
        )
    )
    assert values(alerts, "seq", "direction", "move_count", "prices", "rate") == [
        (6, 1, 5, RISING_PRICES, 0.5),
        (7, 1, 5, RISING_PRICES, 0.5),
        (13, -1, 5, FALLING_PRICES, 0.5),
    ]


def test_trend_requires_minimum_rate_and_nonzero_start_price(spark):
    slow_rise = series([100 + cents / 100 for cents in range(6)])
    quotes = make_history_df(spark, slow_rise + series(map(float, range(8)), "SZ1"))
    assert trend.trend_alerts(quotes).collect() == []
    assert values(trend.trend_alerts(quotes, TrendRule(3, 0.03)), "seq") == [(5,), (6,)]


@pytest.mark.parametrize(
    ("prices", "by_time", "by_market_value"),
    [
        ([10.0, 10.1], ("rise", 1.0), ("rise", 1.0)),
        ([10.1, 10.0], ("fall", 0.99), ("rise", 1.0)),
        ([100.0, 100.25], None, None),
        ([0.0, 10.0], None, None),
    ],
)
def test_single_fast_change_alerts_in_six_sliding_windows(
    spark, prices, by_time, by_market_value
):
    quotes = make_history_df(spark, series(prices))
    for direction_by, alert in (("epoch_s", by_time), ("market_cap", by_market_value)):
        alerts = fast_change.fast_changes(quotes, direction_by=direction_by)
        expected = (
            [(OPEN_S + start, *alert) for start in range(-25, 5, 5)] if alert else []
        )
        assert values(alerts, "window_start", "state", "rate") == expected


@pytest.mark.parametrize(("window_s", "slide_s"), [(30, 5), (10, 10), (21, 7)])
def test_each_window_is_emitted_once_across_span_boundaries(spark, window_s, slide_s):
    seconds = sorted(random.Random(1).sample(range(9000), 1500))
    rising_quotes = [quote(10 + n, second) for n, second in enumerate(seconds)]
    window_counts = {}
    for epoch_s in (fields["epoch_s"] for fields in rising_quotes):
        for start in range(epoch_s - epoch_s % slide_s, epoch_s - window_s, -slide_s):
            window_counts[start] = window_counts.get(start, 0) + 1
    alerts = fast_change.fast_changes(
        make_history_df(spark, rising_quotes), FastChangeRule(window_s, slide_s, 0)
    )
    expected = sorted(
        (start, count) for start, count in window_counts.items() if count > 1
    )
    assert values(alerts, "window_start", "quote_count") == expected


def test_episodes_span_midnight_but_do_not_merge_adjacent_windows(spark):
    midnight = OPEN_S + 52_200
    rates = {-50: 1.0, -25: 3.0, 0: 2.0, 30: 1.0}
    alerts = spark.createDataFrame(
        [("a", "rise", midnight + start, rate) for start, rate in rates.items()],
        "name string, state string, window_start bigint, rate double",
    )
    episodes = fast_change.merge_alert_episodes(alerts)
    assert values(episodes, "start_s", "end_s", "window_count", "peak_rate") == [
        (midnight - 50, midnight + 30, 3, 3.0),
        (midnight + 30, midnight + 60, 1, 1.0),
    ]


def test_alert_scope_sets_grouping_key_and_required_fields(spark):
    same_name_quotes = [
        quote(10.0, 0, "SH1", name="twin"),
        quote(20.0, 1, "SZ1", name="twin"),
    ]
    null_pe_quotes = [
        quote(10.0, 0, "SH2", pe_ttm=None),
        quote(11.0, 1, "SH2", pe_ttm=None),
    ]
    quotes = make_history_df(spark, same_name_quotes + null_pe_quotes)

    def get_alert_codes(scope):
        return set(values(fast_change.fast_changes(quotes, scope=scope), "code"))

    assert get_alert_codes(AlertScope()) == {("SH1",)}
    assert get_alert_codes(AlertScope("code")) == set()
    assert get_alert_codes(AlertScope("code", required=())) == {("SH2",)}


def test_turnover_uses_first_share_estimate_of_day(spark):
    readings = [
        (0, 0.0),
        (100_000, 0.5),
        (120_000, 0.7),
        (120_100, 0.7),
        (110_100, 0.6),
    ]
    quotes = [
        quote(10.0, n, volume=v, turnover_rate=rate)
        for n, (v, rate) in enumerate(readings)
    ]
    next_day = quote(10.0, DAY_S, volume=900_000)
    increments = turnover.compute_increments(
        make_history_df(spark, [*quotes, next_day])
    )
    assert values(increments, "seq", "volume_delta", "shares", "rate") == [
        (3, 20_000, 20_000_000, 0.1),
        (5, -10_000, 20_000_000, -0.05),
    ]


@pytest.mark.parametrize("size", [1, 2, 5])
def test_leaderboard_history_matches_sequential_updates(spark, size):
    rng = random.Random(size)
    entries = [(n // 3, n, "a", float(rng.randrange(10) + n // 20)) for n in range(400)]
    leaderboard, expected = [], []
    for _, seq, _, rate in entries:
        leaderboard = sorted([*leaderboard, (-rate, seq)])[:size]
        if (-rate, seq) in leaderboard:
            expected += [
                (seq, rank, entry[1]) for rank, entry in enumerate(leaderboard, 1)
            ]
    df = spark.createDataFrame(
        entries, "epoch_s bigint, seq bigint, name string, rate double"
    )
    assert (
        values(
            build_leaderboard_history(with_slices(df), size),
            "trigger_seq",
            "place",
            "seq",
        )
        == expected
    )


def test_rejects_invalid_parameters(spark):
    quotes = make_history_df(spark, [quote()])
    with pytest.raises(ValueError, match="multiple"):
        FastChangeRule(window_s=32)
    with pytest.raises(ValueError, match="unknown quote fields"):
        AlertScope(required=("colour",))
    with pytest.raises(ValueError, match="negative"):
        TrendRule(warn_count=-1)
    with pytest.raises(ValueError, match="multiple"):
        fast_change.compute_forward_returns(quotes, horizons_s=[7])
    with pytest.raises(ValueError, match="multiple"):
        fast_change.with_turnover(quotes, lookback_s=7)
