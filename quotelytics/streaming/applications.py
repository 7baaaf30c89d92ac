"""End-to-end streaming applications composed from the jobs in this package."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelytics.rules import (
    BY_NAME,
    DISORDER_TOLERANCE_S,
    FAST_CHANGE,
    LEADERBOARD_SIZE,
    TREND,
    AlertScope,
    FastChangeRule,
    TrendRule,
)
from quotelytics.sources.tables import BatchTable, Table
from quotelytics.sources.topics import FolderTopic, Topic
from quotelytics.streaming import intake, late_quotes, trends, turnover, windowed
from quotelytics.streaming.app import StreamApp
from quotelytics.streaming.windowed import LIVE_WATERMARK, Watermark

ANALYSES = ("fast_change", "trend", "turnover")


@dataclass(frozen=True)
class MonitorSettings:
    """Settings for the three analyses. A non-empty ``stocks`` limits them to those stock names."""

    watermark: Watermark = LIVE_WATERMARK
    fast_change: FastChangeRule = FAST_CHANGE
    trend: TrendRule = TREND
    leaderboard_size: int = LEADERBOARD_SIZE
    scope: AlertScope = BY_NAME
    stocks: tuple[str, ...] = ()


def start_monitor(
    app: StreamApp,
    messages: DataFrame,
    analyses: Collection[str] = ANALYSES,
    settings: MonitorSettings | None = None,
) -> dict[str, Table | BatchTable]:
    """Start the selected analyses on one quote topic and return their output tables.

    Each message is decoded once. Every analysis has its own checkpoint, so it can be disabled and
    resumed independently.
    """
    if unknown := set(analyses) - set(ANALYSES):
        raise ValueError(f"unknown analyses: {sorted(unknown)}")
    settings = settings or MonitorSettings()
    scope = settings.scope
    quotes = intake.decode_once(app, messages, scope)
    if settings.stocks:
        quotes = quotes.where(F.col("name").isin(*settings.stocks))
    outputs = {}
    if "fast_change" in analyses:
        outputs["fast_change"] = windowed.start_fast_change_alerts(
            app, quotes, settings.watermark, settings.fast_change, scope
        )
    if "trend" in analyses:
        outputs["trend"] = trends.start_trend_alerts(app, quotes, settings.trend, scope)
    if "turnover" in analyses:
        outputs["turnover"] = turnover.start_leaderboard(
            app, quotes, settings.leaderboard_size, scope
        )
    return outputs


def start_alerts_from_raw_topic(
    app: StreamApp,
    records: DataFrame,
    watermark: Watermark | None = LIVE_WATERMARK,
    rule: FastChangeRule = FAST_CHANGE,
) -> Table:
    """Relay raw records to a folder topic and emit fast-change alerts from its message envelopes.

    Pass ``watermark=None`` when catching up on a complete recording. The watermark is then derived
    from the data, so no rows are dropped and all windows close. Partitions interleave arbitrarily,
    so an alert is labelled with the smallest code in its window rather than the first to arrive.
    """
    quote_topic = FolderTopic(app.path("quote_topic"))
    intake.start_relay(app, records, quote_topic)
    app.settle()
    watermark = watermark or Watermark.lossless(quote_topic.read(app.spark))
    quotes = intake.decode(app, quote_topic.read_stream(app.spark))
    return windowed.start_fast_change_alerts(
        app, quotes, watermark, rule, label_by="code"
    )


def subscribe_from_latest(app: StreamApp, topic: Topic) -> DataFrame:
    """Stream the messages that arrive on ``topic`` after the application first starts."""
    return topic.read_new(app.spark, app.checkpoint("joined_at"))


def start_live_feed(
    app: StreamApp,
    messages: DataFrame,
    tolerance_s: int = DISORDER_TOLERANCE_S,
    rule: FastChangeRule = FAST_CHANGE,
    *,
    input_complete: bool = False,
) -> tuple[Table, BatchTable]:
    """Route late quotes to a separate table and emit fast-change alerts from the rest.

    Returns the alerts and the late quotes. Quotes that pass the first stage lag by at most
    ``tolerance_s``, so the second stage's watermark drops no rows. With ``input_complete``, a
    catch-up run also closes the final windows.
    """
    quotes = intake.decode(app, messages)
    if not input_complete:
        quotes = LIVE_WATERMARK.divert_future(app, quotes, "routing")
    routed = late_quotes.start_routing(app, quotes, F.col("lag_s") > tolerance_s)
    app.settle()
    final_offset = None
    if input_complete:
        (final_offset,) = routed.timely.read(app.spark).agg(F.max("msg_offset")).first()
    watermark = Watermark(tolerance_s, final_offset, max_lead_s=None)
    on_time_df = routed.timely.read_stream(app.spark)
    return (
        windowed.start_fast_change_alerts(app, on_time_df, watermark, rule),
        routed.late,
    )
