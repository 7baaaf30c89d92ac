"""Builders for small test inputs. All names, codes and values are synthetic."""

import csv
import io
import json
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quotelytics.schema import QUOTE_FIELDS
from quotelytics.sources.datasets import SCHEMAS

# 2024-01-12 09:30:00 in the exchange's time zone.
OPEN_S = 1705023000
DAY_S = 86400

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def quote(
    price: float | None = 10.0, second: int = 0, stock: str = "SH1", **fields
) -> dict:
    """Build a complete quote for ``stock``, timestamped ``second`` seconds after market open."""
    return {
        "name": f"Stock {stock}",
        "code": stock,
        "price": price,
        "chg": 0.1,
        "pct_chg": 1.0,
        "ytd_pct": 2.5,
        "volume": 100_000,
        "amount": 1e6,
        "turnover_rate": 0.5,
        "pe_ttm": 15.2,
        "dividend_yield": 1.3,
        "market_cap": (price or 0) * 2e7,
        "epoch_s": OPEN_S + second,
        **fields,
    }


def series(prices: Iterable[float], stock: str = "SH1", start: int = 0) -> list[dict]:
    """Build a series of quotes for one stock at four-second intervals."""
    return [quote(price, start + 4 * i, stock) for i, price in enumerate(prices)]


def line(fields: dict) -> str:
    """Serialize a quote as a CSV line."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        fields[field] for field in QUOTE_FIELDS
    )
    return buffer.getvalue()


def record(
    offset: int, value: str | bytes | None, received_s: float = OPEN_S, **fields
) -> dict:
    """Build a topic record with the given offset and value."""
    return {
        "msg_offset": offset,
        "topic": "ticks",
        "partition_id": 0,
        "record_ts": datetime.fromtimestamp(received_s, timezone.utc),
        "msg_key": "key",
        "msg_value": value,
        **fields,
    }


def make_messages(quotes: Iterable[dict], first_offset: int = 0) -> list[dict]:
    """Serialize quotes as quote topic messages with consecutive offsets."""
    return [
        record(offset, json.dumps({"value": line(fields)}), fields["epoch_s"])
        for offset, fields in enumerate(quotes, first_offset)
    ]


def make_page(
    quotes: Iterable[dict], round_no: int = 1, page_no: int = 0, second: int = 0
) -> dict:
    """Build a raw API response page containing the quotes."""
    api_names = {
        "code": "symbol",
        "price": "current",
        "pct_chg": "percent",
        "ytd_pct": "current_year_percent",
        "market_cap": "market_capital",
    }
    items = [
        {api_names.get(field, field): value for field, value in q.items()}
        for q in quotes
    ]
    body = json.dumps({"data": {"list": items}})
    return {
        "round_no": round_no,
        "page": page_no,
        "epoch_s": OPEN_S + second,
        "body": body,
    }


def make_snapshot(
    lines: Iterable[str], round_no: int = 1, day: str = "2024-01-12"
) -> list[dict]:
    """Build the rows of one snapshot file."""
    path = f"{day}/stock_{day}_{round_no}th.txt"
    return [
        {"file_path": path, "line_no": n, "line": text}
        for n, text in enumerate(lines, 1)
    ]


def with_sequence_numbers(quotes: Iterable[dict]) -> list[dict]:
    """Add 1-based sequence numbers to quotes, preserving any existing ``seq``."""
    return [{"seq": seq, **fields} for seq, fields in enumerate(quotes, 1)]


def _make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[name].split(","))
    schema = pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in columns)
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of table ``name``."""
    return spark.createDataFrame(_make_arrow_table(name, rows))


def make_history_df(spark: SparkSession, quotes: Iterable[dict]) -> DataFrame:
    """Create a quote history DataFrame with sequence numbers in arrival order."""
    return make_df(spark, "quotes", with_sequence_numbers(quotes))


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write each table to ``folder`` as Parquet and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(_make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
