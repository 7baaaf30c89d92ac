"""Data quality checks on the output of the crawler, the archive and the relay."""

import operator
from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelytics.functions.clock import epoch_at
from quotelytics.functions.text import market, non_empty, remove_line_breaks
from quotelytics.operators.daily import STOCK_DAY_KEYS
from quotelytics.operators.envelopes import ORIGIN_COLUMNS, decode_raw_records, unwrap
from quotelytics.operators.lines import filter_valid, parse_lines
from quotelytics.operators.selection import dated_quotes, has
from quotelytics.operators.series import Series, with_slices
from quotelytics.operators.snapshots import snapshot_lines
from quotelytics.rules import FAST_CHANGE, TRADING_SESSIONS
from quotelytics.schema import QUOTE_FIELDS, QUOTE_ORDER
from quotelytics.session import materialize


def reconcile(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Per date and code, count the distinct lines in the archive, on the raw topic, or in both.

    Lines are deduplicated before parsing, so a line present in both sources is parsed once.
    """

    def tag_source(df: DataFrame, archived: bool) -> DataFrame:
        line = remove_line_breaks(F.col("line")).alias("line")
        return df.select(line, F.lit(archived).alias("archived"))

    in_archive = F.col("in_archive")
    on_topic = F.col("on_topic")
    distinct_lines = (
        tag_source(snapshot_lines(lines), True)
        .unionByName(tag_source(decode_raw_records(records), False))
        .groupBy("line")
        .agg(
            F.bool_or("archived").alias("in_archive"),
            F.bool_or(~F.col("archived")).alias("on_topic"),
        )
    )
    return (
        dated_quotes(filter_valid(parse_lines(distinct_lines)), "code")
        .groupBy(*STOCK_DAY_KEYS)
        .agg(
            F.count_if(in_archive & on_topic).alias("in_both"),
            F.count_if(~on_topic).alias("archive_only"),
            F.count_if(~in_archive).alias("topic_only"),
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the ranges of raw-topic offsets that are missing from the relayed envelopes."""
    offset = F.col("source_offset")
    previous_offset = F.col("previous")
    # Deduplicate first: rows with the same offset have the same sort key and cannot be sliced.
    origins = (
        unwrap(messages, with_origin=True).select(*ORIGIN_COLUMNS).dropna().distinct()
    )
    delivered_offsets = materialize(origins, "delivered-offsets")
    series = Series(("source_topic", "source_partition"), ("source_offset",))
    lagged_offsets = series.scan(
        with_slices(delivered_offsets, series.order), previous=series.previous(offset)
    )
    return lagged_offsets.where(offset - previous_offset > 1).select(
        *series.keys,
        (previous_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - previous_offset - 1).alias("missing_count"),
    )


def snapshot_coverage(lines: DataFrame) -> DataFrame:
    """Compare each snapshot's stocks with those of the whole day and of the previous snapshot.

    All counts are derived from the snapshot in which each stock was last seen. Every window
    partition holds at most one row per snapshot of a day.
    """
    snapshot_keys = ["trade_date", "round_no"]
    valid_code = F.when(F.col("reason").isNull(), F.col("code")).alias("code")
    stock_window = Window.partitionBy(*STOCK_DAY_KEYS).orderBy("round_no")
    last_seen = F.when(F.col("code").isNotNull(), F.lag("round_no").over(stock_window))
    snapshots = (
        parse_lines(snapshot_lines(lines))
        .groupBy(*snapshot_keys, valid_code)
        .agg(F.count("*").alias("lines"))
        .withColumn("last_seen", last_seen)
        .groupBy(*snapshot_keys, "last_seen")
        .agg(F.sum("lines").alias("lines"), F.count("code").alias("stocks"))
        .groupBy(*snapshot_keys)
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("stocks").alias("stock_count"),
            F.sum(F.when(F.col("last_seen").isNull(), F.col("stocks"))).alias(
                "new_today"
            ),
            F.max("last_seen").alias("nearest_round"),
            F.max_by("stocks", "last_seen").alias("from_nearest"),
        )
    )
    day_window = Window.partitionBy("trade_date")
    round_window = day_window.orderBy("round_no")
    previous_round = F.lag("round_no").over(round_window)
    retained_count = F.when(
        F.col("nearest_round") == previous_round, F.col("from_nearest")
    ).when(previous_round.isNotNull(), 0)
    return snapshots.select(
        *snapshot_keys,
        "line_count",
        "stock_count",
        (F.sum("new_today").over(day_window) - F.col("stock_count")).alias(
            "missing_count"
        ),
        (F.col("stock_count") - retained_count).alias("added_count"),
        (F.lag("stock_count").over(round_window) - retained_count).alias(
            "dropped_count"
        ),
    )


def completeness_profile(quotes: DataFrame) -> DataFrame:
    """Per market and field, count the quotes missing the field and the stocks that never have it.

    Quotes are pre-aggregated by code and a bitmask of their missing fields.
    """
    bits = (
        F.when(has(field), 0).otherwise(1 << bit)
        for bit, field in enumerate(QUOTE_FIELDS)
    )
    missing_mask = reduce(operator.add, bits).alias("pattern")
    is_missing = F.bit_get("pattern", "bit") == 1
    is_only_missing_field = is_missing & (F.bit_count("pattern") == 1)
    count = F.col("count")
    per_code = (
        quotes.groupBy(non_empty(F.col("code")).alias("code"), missing_mask)
        .count()
        .select("*", F.posexplode(F.lit(list(QUOTE_FIELDS))).alias("bit", "field_name"))
        .groupBy("code", "field_name")
        .agg(
            F.sum(count).alias("quotes"),
            F.sum(F.when(is_missing, count).otherwise(0)).alias("missing"),
            F.sum(F.when(is_only_missing_field, count).otherwise(0)).alias(
                "sole_cause"
            ),
        )
    )
    is_always_missing = F.col("code").isNotNull() & (
        F.col("missing") == F.col("quotes")
    )
    market_or_unknown = F.coalesce(market(F.col("code")), F.lit("unknown")).alias(
        "market"
    )
    return per_code.groupBy(market_or_unknown, "field_name").agg(
        F.sum("quotes").alias("quote_count"),
        F.sum("missing").alias("missing_count"),
        F.sum("sole_cause").alias("sole_cause_count"),
        F.count_if(is_always_missing).alias("hidden_stock_count"),
    )


def find_volume_rollbacks(quotes: DataFrame) -> DataFrame:
    """Return the quotes whose cumulative volume is below the stock's earlier peak that day."""
    series = Series(STOCK_DAY_KEYS)
    # The bitwise complement sorts volumes in descending order and cannot overflow.
    sort_key = F.struct(
        F.bitwise_not("volume").alias("descending_volume"), *QUOTE_ORDER, "volume"
    )
    peaks = series.scan(
        dated_quotes(with_slices(quotes), "code", "volume"),
        peak=series.earlier_min(sort_key),
    )
    return peaks.where(F.col("volume") < F.col("peak.volume")).select(
        "seq",
        *STOCK_DAY_KEYS,
        "volume",
        F.col("peak.volume").alias("peak_volume"),
        F.col("peak.seq").alias("peak_seq"),
        F.try_subtract("peak.volume", "volume").alias("shortfall"),
    )


def crawl_outages(
    quotes: DataFrame,
    max_gap_s: int = FAST_CHANGE.window_s,
    trading_days: Iterable[date] = (),
) -> DataFrame:
    """Return the gaps during trading hours in which no stock was quoted.

    By default, only gaps longer than an alert window are reported, since a price move across one
    raises no fast-change alert. A gap runs from a quote or the session open to the next quote or
    the session close, so a session without quotes is a single gap. A date without quotes may be a
    holiday, and is reported only if it is in ``trading_days``. Each window partition holds at most
    one row per second.
    """
    day = F.col("trade_date")
    session_open = F.col("opens")
    session_close = F.col("closes")
    session_bounds = (
        F.struct(
            F.lit(name).alias("session_name"),
            epoch_at(day, start).alias("opens"),
            epoch_at(day, end).alias("closes"),
        )
        for name, (start, end) in TRADING_SESSIONS.items()
    )
    calendar = F.explode(F.lit(list(trading_days)).cast("array<date>")).alias(
        "trade_date"
    )
    quote_times = dated_quotes(quotes.select("epoch_s").distinct()).unionByName(
        quotes.sparkSession.range(1).select(calendar), allowMissingColumns=True
    )
    clamped = F.least(F.greatest("epoch_s", session_open), session_close)
    session_keys = ["trade_date", "session_name"]
    gap_start = F.lag("end_s").over(Window.partitionBy(*session_keys).orderBy("end_s"))
    return (
        quote_times.select("*", F.inline(F.array(*session_bounds)))
        .select(
            *session_keys,
            F.explode(F.array(session_open, clamped, session_close)).alias("end_s"),
        )
        .distinct()
        .select(*session_keys, gap_start.alias("start_s"), "end_s")
        .withColumn("silence_s", F.col("end_s") - F.col("start_s"))
        .where(F.col("silence_s") > max_gap_s)
    )
