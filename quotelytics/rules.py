"""Thresholds and market constants shared by the batch and streaming versions of each analysis."""

from dataclasses import dataclass
from datetime import time

from quotelytics.schema import QUOTE_FIELDS

# The exchanges use UTC+8 all year, with no daylight saving time.
UTC_OFFSET_S = 8 * 3600

# Official exchange trading hours.
TRADING_SESSIONS = {
    "morning": (time(9, 30), time(11, 30)),
    "afternoon": (time(13, 0), time(15, 0)),
}

# Quotes are collected until the midday break, and from its end until just after the close.
MORNING_END = time(11, 30)
AFTERNOON_START = time(13, 0)
AFTERNOON_END = time(15, 31)

# Maximum time a live quote may lag behind the latest one without being considered late.
DISORDER_TOLERANCE_S = 2

# Maximum clock skew: how far a live quote's event time may be ahead of the broker's clock.
MAX_CLOCK_LEAD_S = 30

LEADERBOARD_SIZE = 5

# Time after a turnover jump during which trend alerts for the same stock count as confirmed.
CONFIRMATION_WINDOW_S = 30


@dataclass(frozen=True)
class FastChangeRule:
    """Alert when a price moves by more than ``threshold_pct`` inside one sliding window."""

    window_s: int = 30
    slide_s: int = 5
    threshold_pct: float = 0.25

    def __post_init__(self) -> None:
        if not 0 < self.slide_s <= self.window_s or self.window_s % self.slide_s:
            raise ValueError("window_s must be a positive multiple of slide_s")


@dataclass(frozen=True)
class TrendRule:
    """Alert while a streak has more than ``warn_count`` moves and exceeds ``threshold_pct``."""

    warn_count: int = 4
    threshold_pct: float = 0.3

    def __post_init__(self) -> None:
        if self.warn_count < 0 or self.threshold_pct < 0:
            raise ValueError("trend thresholds must not be negative")


@dataclass(frozen=True)
class AlertScope:
    """The grouping key and required quote fields for an alert analysis.

    By default, stocks are keyed by name and every field is required. Codes that share a name are
    therefore grouped together, and a stock without a P/E ratio never triggers an alert.
    """

    key: str = "name"
    required: tuple[str, ...] = QUOTE_FIELDS

    def __post_init__(self) -> None:
        if self.key not in ("name", "code"):
            raise ValueError("a stock is identified by its name or by its code")
        if unknown_fields := set(self.required) - set(QUOTE_FIELDS):
            raise ValueError(f"unknown quote fields: {sorted(unknown_fields)}")

    @property
    def label(self) -> str:
        """The identifier column (``name`` or ``code``) that is not the grouping key."""
        return "code" if self.key == "name" else "name"

    @property
    def needed(self) -> tuple[str, ...]:
        """The required fields plus the key, ``price`` and ``epoch_s``, which every analysis needs."""
        fields = {self.key, "price", "epoch_s", *self.required}
        return tuple(field for field in QUOTE_FIELDS if field in fields)


BY_NAME = AlertScope()
FAST_CHANGE = FastChangeRule()
TREND = TrendRule()
