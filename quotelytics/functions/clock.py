"""Conversions between epoch seconds and exchange-local dates and times."""

from datetime import time

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelytics.rules import UTC_OFFSET_S

MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86400


def floor_to(seconds: Column, step_s: int) -> Column:
    """Round down to a multiple of ``step_s``."""
    return seconds - F.pmod(seconds, F.lit(step_s))


def second_of_day(epoch_s: Column) -> Column:
    """Return the seconds since midnight in the exchange's time zone."""
    return F.pmod(epoch_s + UTC_OFFSET_S, F.lit(DAY_S))


def day_start(epoch_s: Column) -> Column:
    """Truncate epoch seconds to midnight in the exchange's time zone."""
    return epoch_s - second_of_day(epoch_s)


def trade_date(epoch_s: Column) -> Column:
    """Return the date in the exchange's time zone."""
    return F.date_from_unix_date(F.floor((epoch_s + UTC_OFFSET_S) / DAY_S).cast("int"))


def local_time(epoch_s: Column) -> Column:
    """Format the exchange-local time as ``HH:MM:SS``."""
    seconds = second_of_day(epoch_s)
    parts = (
        F.floor(seconds / HOUR_S),
        F.floor(seconds % HOUR_S / MINUTE_S),
        seconds % MINUTE_S,
    )
    return F.concat_ws(":", *(F.lpad(part.cast("string"), 2, "0") for part in parts))


def seconds_since_midnight(time_of_day: time) -> int:
    """Convert a time of day to seconds since midnight."""
    return (
        time_of_day.hour * HOUR_S + time_of_day.minute * MINUTE_S + time_of_day.second
    )


def is_before(epoch_s: Column, time_of_day: time) -> Column:
    """Check whether the exchange-local time is earlier than ``time_of_day``."""
    return second_of_day(epoch_s) < seconds_since_midnight(time_of_day)


def epoch_at(day: Column, time_of_day: time) -> Column:
    """Convert an exchange-local date and time of day to epoch seconds."""
    return (
        F.unix_date(day).cast("bigint") * DAY_S
        - UTC_OFFSET_S
        + seconds_since_midnight(time_of_day)
    )
