"""Parsing and summaries of raw responses from the paginated quote API."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelytics.functions.clock import trade_date
from quotelytics.functions.text import with_parsed_json
from quotelytics.operators.lines import parse_field
from quotelytics.schema import VALUE_FIELDS

# Maps each quote field to its JSON key in the API response.
SERVICE_FIELD_MAP = {
    "name": "name",
    "code": "symbol",
    "price": "current",
    "chg": "chg",
    "pct_chg": "percent",
    "ytd_pct": "current_year_percent",
    "volume": "volume",
    "amount": "amount",
    "turnover_rate": "turnover_rate",
    "pe_ttm": "pe_ttm",
    "dividend_yield": "dividend_yield",
    "market_cap": "market_capital",
}

# Read all fields as strings, because the API sends both quoted and unquoted numbers.
_QUOTE_LIST_SCHEMA = (
    f"array<struct<{', '.join(f'{m}: string' for m in SERVICE_FIELD_MAP.values())}>>"
)

ROUND_KEY = ("trade_date", "round_no")

# The order in which quotes were fetched within a crawl round.
LISTING_ORDER = ("epoch_s", "page", "position")


def _parse_responses(pages: DataFrame) -> DataFrame:
    """Add ``trade_date``, the request's ``outcome`` and the ``listed`` array of quote objects."""
    items = F.try_variant_get("document", "$.data.list", _QUOTE_LIST_SCHEMA)
    outcome = (
        F.when(F.col("body").isNull(), "failed")
        .when(F.col("document").isNull(), "not_json")
        .when(F.col("listed").isNull(), "no_list")
        .otherwise("listed")
    )
    return (
        with_parsed_json(pages, "document", F.col("body"))
        .withColumn("listed", F.array_compact(items))
        .withColumns({"trade_date": trade_date(F.col("epoch_s")), "outcome": outcome})
    )


def _with_quote_fields(items: DataFrame) -> DataFrame:
    """Add typed quote columns parsed from the ``item`` struct."""
    item = F.col("item")
    return items.withColumns(
        {
            field: parse_field(field, item[json_key])
            for field, json_key in SERVICE_FIELD_MAP.items()
        }
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Explode responses into one typed row per quote.

    A response with no quotes yields one row with a null ``position``. Each row has its page's
    timestamp and ``outcome``, plus the raw ``body`` if it is not valid JSON.
    """
    items = _parse_responses(pages).select(
        *ROUND_KEY,
        "epoch_s",
        "page",
        "outcome",
        F.when(F.col("document").isNull(), F.col("body")).alias("body"),
        F.posexplode_outer("listed").alias("position", "item"),
    )
    return _with_quote_fields(items).drop("item")


def get_rejected_pages(parsed: DataFrame) -> DataFrame:
    """Return the parsed pages whose request failed or whose body is not valid JSON."""
    rejected = parsed.where(F.col("outcome").isin("failed", "not_json"))
    return rejected.select(*ROUND_KEY, "page", "epoch_s", "outcome", "body")


def extract_quotes(parsed: DataFrame) -> DataFrame:
    """Select the quote rows of parsed pages, with their round key and listing order columns."""
    return parsed.where(F.col("position").isNotNull()).select(
        *ROUND_KEY, *VALUE_FIELDS, *LISTING_ORDER
    )


def deduplicate_round_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate each crawl round's quotes on their value fields, keeping the first fetched.

    Pages overlap, so many stocks appear twice in a round.
    """
    return (
        quotes.groupBy(*ROUND_KEY, *VALUE_FIELDS)
        .agg(F.min(F.struct(*LISTING_ORDER)).alias("first"))
        .select(*ROUND_KEY, *VALUE_FIELDS, "first.*")
    )


def summarize_pages(pages: DataFrame) -> DataFrame:
    """Return each request's outcome and quote count, without shuffling response bodies."""
    quote_count = (
        F.coalesce(F.array_size("listed"), F.lit(0)).cast("bigint").alias("quote_count")
    )
    counts = _parse_responses(pages).select(
        "round_no", "page", "epoch_s", "trade_date", "outcome", quote_count
    )
    return counts.distinct()


def summarize_rounds(pages: DataFrame) -> DataFrame:
    """Return each crawl round's page count, raw and deduplicated quote counts, status and duration.

    The API signals the end of a round with a JSON response that has no quote list.
    """
    dedup_key = F.when(F.col("position").isNotNull(), F.struct(*VALUE_FIELDS))
    return (
        parse_pages(pages)
        .groupBy(*ROUND_KEY)
        .agg(
            F.count_distinct("page", "epoch_s").alias("page_count"),
            F.count_distinct("page", "epoch_s", "position").alias("quote_count"),
            F.count_distinct(dedup_key).alias("kept_count"),
            F.bool_or(F.col("outcome") == "no_list").alias("finished"),
            (F.max("epoch_s") - F.min("epoch_s")).alias("duration_s"),
        )
    )
