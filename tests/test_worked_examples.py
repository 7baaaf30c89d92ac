"""Tests for audits, reviews and market views on inputs small enough to verify by hand."""

from datetime import date

import pytest

from quotelytics.operators import audits
from quotelytics.plans.catalog import named_queries
from tests.builders import (
    DAY_S,
    OPEN_S,
    make_history_df,
    line,
    make_messages,
    with_sequence_numbers,
    make_page,
    quote,
    series,
    make_snapshot,
    values,
    write_tables,
)
from tests.comparison import assert_same_rows

FRIDAY = date(2024, 1, 12)
SATURDAY = date(2024, 1, 13)
RISING_PRICES = [10.0, 10.1, 10.2, 10.3, 10.4, 10.5]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given quotes or other tables."""

    def run_query(name, quotes=(), **tables):
        data_dir = write_tables(
            tmp_path, quotes=with_sequence_numbers(quotes), **tables
        )
        return named_queries()[name](spark, data_dir)

    return run_query


def at(hour: int, minute: int = 0) -> int:
    """Convert a time of day to seconds since market open."""
    return (hour - 9) * 3600 + (minute - 30) * 60


def build_price_jump_quotes(
    stock: str, end_price: float = 10.1, **fields
) -> list[dict]:
    """Build two quotes one second apart, so the price move falls in six sliding windows."""
    return [quote(10.0, 0, stock, **fields), quote(end_price, 1, stock, **fields)]


def test_outage_spanning_lunch_break_is_clipped_to_trading_hours(run):
    seconds = [at(6, 30), *range(0, at(9, 40) + 1, 30), *range(at(14), at(15, 20), 30)]
    outages_df = run("crawl_outages", [quote(second=second) for second in seconds])
    assert values(outages_df, "start_s", "end_s", "session_name", "silence_s") == [
        (OPEN_S + at(9, 40), OPEN_S + at(11, 30), "morning", 6600),
        (OPEN_S + at(13), OPEN_S + at(14), "afternoon", 3600),
    ]


def test_sessions_and_known_trading_days_without_quotes_are_outages(spark):
    outages_df = audits.crawl_outages(
        make_history_df(spark, [quote(second=at(12))]), trading_days=[SATURDAY]
    )
    expected = [(FRIDAY, 7200)] * 2 + [(SATURDAY, 7200)] * 2
    assert values(outages_df, "trade_date", "silence_s") == expected


def test_spike_detection_uses_rolling_median(run):
    quotes = [
        *series([10.0, 20.0, 10.03], "SH1"),
        *series([10.0, 10.0, 20.0, 10.0, 20.0, 10.0, 10.0], "SH2"),
        *series([10.0, 10.0, 20.0, 20.0, 20.0], "SH3"),
        *series([10.0, 10.0, 0.0, 10.0, 10.15, 10.0], "SH4"),
    ]
    assert values(
        run("price_spike_audit", quotes), "code", "price", "median_price"
    ) == [
        ("SH1", 20.0, 10.03),
        ("SH2", 20.0, 10.0),
        ("SH2", 20.0, 10.0),
        ("SH4", 0.0, 10.0),
    ]


def test_market_wide_move_requires_20_percent_of_stocks_per_day_not_per_round(run):
    jump_quotes = [
        q
        for market in ("SH", "SZ")
        for n in range(3)
        for q in build_price_jump_quotes(f"{market}{n}")
    ]
    stock_counts = {"SH": 100, "SZ": 15}
    later_quotes = [
        quote(10.0, 600, f"{market}{n}")
        for market in stock_counts
        for n in range(stock_counts[market])
    ]
    moves_df = run("market_wide_moves", jump_quotes + later_quotes)
    assert (
        values(moves_df, "market", "alert_count", "stock_count") == [("SZ", 3, 15)] * 6
    )


def test_legacy_market_cap_direction_reports_fall_as_rise(run):
    quotes = (
        build_price_jump_quotes("SH1")
        + build_price_jump_quotes("SH2", 9.9)
        + build_price_jump_quotes("SH3", market_cap=1.0)
    )
    audit_df = run("fast_change_direction_audit", quotes)
    assert values(audit_df, "state", "legacy_state", "window_count") == [
        ("fall", "rise", 6),
        ("rise", "none", 6),
        ("rise", "rise", 6),
    ]


def test_sweep_counts_moves_strictly_above_each_threshold(run):
    sweep_df = run(
        "fast_change_threshold_sweep",
        build_price_jump_quotes("SH1") + build_price_jump_quotes("SH2", 9.97),
    )
    assert values(
        sweep_df, "basis_points", "rise_count", "fall_count", "name_count"
    ) == [
        (10, 6, 6, 2),
        (25, 6, 6, 2),
        (50, 6, 0, 1),
        (100, 0, 0, 0),
        (200, 0, 0, 0),
    ]


def test_null_pe_ratio_suppresses_alerts(run):
    impact_df = run(
        "alerts_hidden_by_missing_fields",
        build_price_jump_quotes("SH1") + build_price_jump_quotes("SH2", pe_ttm=None),
    )
    expected = [("Stock SH1", 6, 6), ("Stock SH2", 0, 6)]
    assert (
        values(impact_df, "name", "fast_changes", "proposed_fast_changes") == expected
    )


def test_flat_stocks_sharing_a_name_alert_only_when_keyed_by_name(run):
    same_name_quotes = [
        quote(10.0, 0, "SH1", name="Twin"),
        quote(20.0, 1, "SZ1", name="Twin"),
    ]
    impact_df = run("alerts_keyed_by_code", same_name_quotes)
    assert values(impact_df, "code", "fast_changes", "proposed_fast_changes") == [
        ("SH1", 6, 0)
    ]


def test_stock_can_rise_from_open_and_stay_below_previous_close(run):
    quotes = [
        quote(9.0, 0, chg=-1.0),
        quote(9.5, 5, chg=-0.5),
        quote(5.0, 0, "SH2", chg=None),
    ]
    counts_df = run("breadth_by_previous_close", quotes)
    expected = [("const", "unknown", 1), ("rise", "fall", 1)]
    assert values(counts_df, "outcome", "outcome_on_close", "stock_count") == expected


def test_topic_backfills_order_by_offset_not_event_time(run):
    messages = make_messages(
        quote(p, -n, volume=100_000 * (1 + n // 5)) for n, p in enumerate(RISING_PRICES)
    )
    alerts_df = run("topic_trend_backfill", quote_messages=messages)
    assert values(alerts_df, "msg_offset", "direction", "prices", "rate") == [
        (5, 1, RISING_PRICES, 5.0)
    ]
    increments_df = run("topic_turnover_backfill", quote_messages=messages)
    assert values(increments_df, "msg_offset", "shares", "rate") == [
        (5, 20_000_000, 0.5)
    ]


def test_forward_return_requires_quote_after_window_and_within_horizon(run):
    returns_df = run(
        "fast_change_forward_returns",
        [*build_price_jump_quotes("SH1", 20.0), quote(25.0, 70)],
    )
    last_window_df = returns_df.where(f"window_end = {OPEN_S + 30}")
    assert values(last_window_df, "horizon_s", "entry_price", "return_pct") == [
        (30, 20.0, None),
        (60, 20.0, 25.0),
        (300, 20.0, 25.0),
    ]


def test_turnover_is_split_at_alert_window_start(run):
    trades = (
        (10.0, -400, 1),
        (10.0, -350, 2),
        (10.0, -100, 4),
        (10.0, 0, 8),
        (10.1, 1, 16),
    )
    quotes = [
        quote(price, second, volume=lots * 100_000) for price, second, lots in trades
    ]
    alerts_df = run("fast_change_with_turnover", quotes)
    totals = values(alerts_df, "increment_count", "volume_during", "volume_before")
    assert totals == [(2, 1_200_000, 200_000)] * 6


def test_intraday_breadth_forward_fills_stocks_without_new_quotes(run):
    quotes = [
        quote(10.0),
        quote(11.0, 60),
        quote(5.0, 0, "SH2"),
        quote(4.0, 120, "SH2"),
    ]
    breadth = values(
        run("intraday_breadth", quotes), "minute_start", "rise", "const", "fall"
    )
    assert breadth == [
        (OPEN_S, 0, 2, 0),
        (OPEN_S + 60, 1, 1, 0),
        (OPEN_S + 120, 1, 0, 1),
    ]


def test_collection_hours_have_exclusive_upper_bounds(run):
    seconds = [
        at(6),
        at(11, 30) - 1,
        at(11, 30),
        at(13) - 1,
        at(13),
        at(15, 31) - 1,
        at(15, 31),
    ]
    session_quotes_df = run(
        "trading_session_quotes", [quote(second=second) for second in seconds]
    )
    assert values(session_quotes_df, "local_time", "session_name") == [
        ("06:00:00", "morning"),
        ("11:29:59", "morning"),
        ("13:00:00", "afternoon"),
        ("15:30:59", "afternoon"),
    ]


def test_ingest_counts_handle_overlapping_duplicate_and_failed_pages(run):
    first_page = make_page([quote(1.0), quote(2.0)], 1, 0)
    pages = [
        first_page,
        first_page,
        make_page([quote(2.0), quote(3.0)], 1, 1, 2),
        {**make_page([], 1, 2, 3), "body": "{}"},
        {**make_page([], 2, 0, 9), "body": None},
    ]
    page_counts_df = run("ingest_page_counts", quote_pages=pages)
    assert values(page_counts_df, "round_no", "page", "outcome", "quote_count") == [
        (1, 0, "listed", 2),
        (1, 1, "listed", 2),
        (1, 2, "no_list", 0),
        (2, 0, "failed", 0),
    ]
    round_counts_df = run("ingest_round_counts", quote_pages=pages).drop("trade_date")
    assert values(round_counts_df, *round_counts_df.columns) == [
        (1, 3, 4, 3, True, 3),
        (2, 1, 0, 0, False, 0),
    ]


def test_snapshot_coverage_counts_missing_stocks_against_daily_total(run):
    stocks_by_round = {1: ["SH1", "SH2", "SH2"], 2: ["SH1"], 10: ["SH2", "SH3"]}
    snapshots = (
        make_snapshot([*(line(quote(stock=s)) for s in stocks_by_round[n]), "cut"], n)
        for n in stocks_by_round
    )
    coverage_df = run(
        "snapshot_coverage", snapshot_lines=[row for rows in snapshots for row in rows]
    )
    assert values(
        coverage_df, "round_no", "line_count", "stock_count", "missing_count"
    ) == [
        (1, 4, 2, 1),
        (2, 2, 1, 2),
        (10, 3, 2, 1),
    ]


def test_screen_backtest_ranks_closes_and_compounds_quintile_returns(run):
    pe_and_closes = {
        "SH1": (5.0, [10, 11, 22]),
        "SH2": (-4.0, [10, None, 5]),
        "SZ1": (0.0, [1]),
    }
    quotes = [
        quote(price, day * DAY_S, code, pe_ttm=pe_ratio)
        for code, (pe_ratio, prices) in pe_and_closes.items()
        for day, price in enumerate(prices)
    ]
    quintiles_df = run("valuation_screen_backtest", quotes).where(
        "screen = 'earnings_yield'"
    )
    expected = [
        (FRIDAY, 1, 1, 0.0, 1.0),
        (FRIDAY, 3, 1, 10.0, 1.1),
        (SATURDAY, 1, 1, 100.0, 2.0),
    ]
    assert_same_rows(quintiles_df.drop("screen").collect(), expected)
