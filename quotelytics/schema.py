"""Schema definitions for quotes and the tables and topics that contain them."""

# Quote fields, in the order they appear in a serialized quote line.
QUOTE_TYPES = {
    "name": "string",
    "code": "string",
    "price": "double",
    "chg": "double",
    "pct_chg": "double",
    "ytd_pct": "double",
    "volume": "bigint",
    "amount": "double",
    "turnover_rate": "double",
    "pe_ttm": "double",
    "dividend_yield": "double",
    "market_cap": "double",
    "epoch_s": "bigint",
}
QUOTE_FIELDS = tuple(QUOTE_TYPES)

# Fields returned by the quote service; epoch_s is a timestamp that the crawler adds afterwards.
VALUE_FIELDS = QUOTE_FIELDS[:-1]

# All quotes on a page share one timestamp, so the arrival sequence number breaks ties.
QUOTE_ORDER = ("epoch_s", "seq")

# The quote topic has a single partition, so offset order matches arrival order.
OFFSET_ORDER = ("msg_offset",)

QUOTE_SCHEMA = ", ".join(f"{field} {dtype}" for field, dtype in QUOTE_TYPES.items())
QUOTE_HISTORY_SCHEMA = f"seq bigint, {QUOTE_SCHEMA}"
QUOTE_PAGES_SCHEMA = "round_no bigint, page int, epoch_s bigint, body string"
SNAPSHOT_LINES_SCHEMA = "file_path string, line_no bigint, line string"
WATCHLIST_SCHEMA = "name string"

_RECORD_METADATA_SCHEMA = (
    "msg_offset bigint, topic string, partition_id int, record_ts timestamp"
)
RAW_MESSAGES_SCHEMA = f"{_RECORD_METADATA_SCHEMA}, msg_value binary"
QUOTE_MESSAGES_SCHEMA = f"{_RECORD_METADATA_SCHEMA}, msg_key string, msg_value string"
