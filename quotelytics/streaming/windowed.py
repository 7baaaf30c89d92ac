"""Event-time windows on the quote stream: fast-change alerts, minute bars and quote sessions.

All three are built-in aggregations. Each task partially aggregates its quotes before the shuffle,
and the state is one small row per open window.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelytics.operators.bars import bar_measures
from quotelytics.operators.envelopes import validate_messages
from quotelytics.operators.fast_change import (
    peak_trough_aggregates,
    is_fast_change,
    with_price_change,
)
from quotelytics.operators.lines import filter_valid
from quotelytics.operators.series import SLICE, Series, cumulative_frame, with_slices
from quotelytics.rules import (
    BY_NAME,
    DISORDER_TOLERANCE_S,
    FAST_CHANGE,
    MAX_CLOCK_LEAD_S,
    AlertScope,
    FastChangeRule,
)
from quotelytics.schema import OFFSET_ORDER
from quotelytics.sources.tables import Table
from quotelytics.streaming.app import StreamApp

ALERT_TYPE = "change_warn"

# Later than any ten-digit epoch second plus any tolerance.
_MAX_EVENT_TIME_S = 200_000_000_000


def quote_time() -> Column:
    """Return a quote's event time: the crawler timestamp."""
    return F.timestamp_seconds("epoch_s")


def legacy_time() -> Column:
    """Return the legacy event time: the broker timestamp, or null if the market cap is missing."""
    return F.when(F.col("market_cap").isNotNull(), F.col("record_ts"))


@dataclass(frozen=True)
class Watermark:
    """Watermark settings that determine when windows close.

    A window closes once a quote ``tolerance_s`` past its end has been seen. If the input is known
    to end at ``final_offset``, that quote permanently closes all remaining windows.

    A quote with an incorrect far-future timestamp would do the same, so quotes more than
    ``max_lead_s`` ahead of the broker timestamp go to a side output instead.
    """

    tolerance_s: int = DISORDER_TOLERANCE_S
    final_offset: int | None = None
    max_lead_s: int | None = MAX_CLOCK_LEAD_S

    @classmethod
    def lossless(
        cls, messages: DataFrame, event_time: Column | None = None
    ) -> "Watermark":
        """Build a watermark that replays a complete recording of ``messages`` without data loss.

        The tolerance covers the recording's maximum lateness, regardless of batch boundaries.
        """
        series = Series((), OFFSET_ORDER)
        event_time_s = F.unix_seconds(
            quote_time() if event_time is None else event_time
        )
        slice_stats = (
            filter_valid(validate_messages(with_slices(messages, series.order)))
            .groupBy(SLICE)
            .agg(
                F.min(event_time_s).alias("oldest"),
                F.max(event_time_s).alias("newest"),
                F.max("msg_offset").alias("final"),
            )
        )
        lateness = F.max("newest").over(cumulative_frame(series.across)) - F.col(
            "oldest"
        )
        max_lateness_s, final_offset = (
            slice_stats.withColumn("disorder", lateness)
            .agg(F.max("disorder"), F.max("final"))
            .first()
        )
        return cls((max_lateness_s or 0) + 1, final_offset, max_lead_s=None)

    def divert_future(self, app: StreamApp, quotes: DataFrame, job: str) -> DataFrame:
        """Quarantine quotes too far in the future to ``<job>_future_quotes``; return the rest."""
        if self.max_lead_s is None:
            return quotes
        is_future = F.col("epoch_s") > F.unix_seconds("record_ts") + self.max_lead_s
        app.append(quotes.where(is_future), f"{job}_future_quotes")
        return quotes.where(~is_future.eqNullSafe(True))

    def apply(self, quotes: DataFrame, event_time: Column | None = None) -> DataFrame:
        """Add the watermarked ``event_time`` column, dropping quotes where it is null."""
        event_times = [quote_time() if event_time is None else event_time]
        if self.final_offset is not None:
            # The sentinel advances the watermark past every real window; its own never closes.
            sentinel_time = F.timestamp_seconds(F.lit(_MAX_EVENT_TIME_S))
            event_times.append(
                F.when(F.col("msg_offset") == self.final_offset, sentinel_time)
            )
        timestamped = quotes.withColumn("event_time", F.explode(F.array(*event_times)))
        return timestamped.where(F.col("event_time").isNotNull()).withWatermark(
            "event_time", f"{self.tolerance_s} seconds"
        )


LIVE_WATERMARK = Watermark()


def start_fast_change_alerts(
    app: StreamApp,
    quotes: DataFrame,
    watermark: Watermark = LIVE_WATERMARK,
    rule: FastChangeRule = FAST_CHANGE,
    scope: AlertScope = BY_NAME,
    label_by: str = "msg_offset",
) -> Table:
    """Publish a JSON alert for each stock and window with a fast change, once the window closes.

    If a name has several codes in a window, or a code has several names, the value from the quote
    with the smallest ``label_by`` is reported.
    """
    watermarked = watermark.apply(watermark.divert_future(app, quotes, "fast_change"))
    alerts = _fast_change_alerts(
        watermarked, peak_trough_aggregates(), rule, scope, label_by
    )
    return app.append(alerts, "fast_change_alerts", file_format="json")


def start_legacy_fast_change_alerts(
    app: StreamApp,
    quotes: DataFrame,
    watermark: Watermark = LIVE_WATERMARK,
    rule: FastChangeRule = FAST_CHANGE,
) -> Table:
    """Publish fast-change alerts with two legacy quirks, for comparison during a migration.

    Windows use the broker timestamp, and the direction is derived from market cap. Because market
    cap moves with the price, nearly every fall is reported as a rise.
    """
    watermarked = watermark.apply(quotes, legacy_time())
    legacy_aggregates = peak_trough_aggregates(
        tie_by="msg_offset", direction_by="market_cap"
    )
    alerts = _fast_change_alerts(
        watermarked, legacy_aggregates, rule, BY_NAME, "msg_offset"
    )
    return app.append(alerts, "legacy_fast_change_alerts", file_format="json")


def _fast_change_alerts(
    watermarked: DataFrame,
    peak_trough_exprs: list[Column],
    rule: FastChangeRule,
    scope: AlertScope,
    label_by: str,
) -> DataFrame:
    window = F.window(
        "event_time", f"{rule.window_s} seconds", f"{rule.slide_s} seconds"
    )
    windows = watermarked.groupBy(scope.key, window).agg(
        *peak_trough_exprs, F.min_by(scope.label, label_by).alias(scope.label)
    )
    alerts = with_price_change(windows).where(is_fast_change(rule))
    return alerts.select(
        F.col("name").alias("stock_name"),
        F.unix_seconds("window.start").alias("window_start"),
        F.lit(ALERT_TYPE).alias("type"),
        F.col("code").alias("stock_code"),
        "state",
        "rate",
    )


def start_minute_bars(
    app: StreamApp, quotes: DataFrame, watermark: Watermark = LIVE_WATERMARK
) -> Table:
    """Write one-minute OHLC bars per code as their windows close."""
    bars = (
        watermark.apply(watermark.divert_future(app, quotes, "minute_bars"))
        .groupBy("code", F.window("event_time", "1 minute"))
        .agg(
            *bar_measures(F.struct("epoch_s", "msg_offset")),
            F.avg("price").alias("avg_price"),
        )
        .select(
            "code",
            F.unix_seconds("window.start").alias("minute_start"),
            "open_price",
            "high",
            "low",
            "close_price",
            "avg_price",
            "quote_count",
        )
    )
    return app.append(bars, "minute_bars")


def start_quote_spells(
    app: StreamApp,
    quotes: DataFrame,
    watermark: Watermark = LIVE_WATERMARK,
    max_gap_s: int = 60,
) -> Table:
    """Write session windows of quotes per code. A gap longer than ``max_gap_s`` ends a session."""
    # Times are whole seconds, so the extra 0.5 keeps a gap of exactly the limit in the session.
    session_window = F.session_window("event_time", f"{max_gap_s}.5 seconds")
    sessions = (
        watermark.apply(watermark.divert_future(app, quotes, "quote_spells"))
        .groupBy("code", session_window)
        .agg(
            F.min("epoch_s").alias("start_s"),
            F.max("epoch_s").alias("end_s"),
            F.count("*").alias("quote_count"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
        )
        .drop("session_window")
    )
    return app.append(sessions, "quote_spells")
