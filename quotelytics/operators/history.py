"""Quote history maintenance: sorting, compaction, name tracking and source deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelytics.operators.components import connected_components
from quotelytics.operators.daily import STOCK_DAY_KEYS
from quotelytics.operators.selection import dated_quotes, has
from quotelytics.operators.series import (
    SLICE,
    Series,
    repartition_by_slice,
    cumulative_frame,
    with_slices,
)
from quotelytics.schema import QUOTE_FIELDS, QUOTE_ORDER, VALUE_FIELDS
from quotelytics.session import materialize

# Quote sources, highest priority first.
SOURCES = ("history", "archive", "raw_topic", "quote_topic")


def sort_by_time(quotes: DataFrame) -> DataFrame:
    """Sort quotes globally and add a 1-based ``sort_no``, in one shuffle."""
    global_series = Series(())
    sliced = with_slices(quotes)
    preceding_count = F.sum("count").over(
        cumulative_frame(global_series.across)
    ) - F.col("count")
    # Safe to broadcast: one row per slice, so at most MAX_SLICES rows.
    offsets = F.broadcast(
        sliced.groupBy(SLICE).count().select(SLICE, preceding_count.alias("offset"))
    )
    return (
        repartition_by_slice(sliced)
        .withColumn(
            "rank", F.count("*").over(cumulative_frame(Series(("part",)).inside))
        )
        .join(offsets, SLICE, "left")
        .sortWithinPartitions("part", SLICE, *QUOTE_ORDER)
        .select(
            (F.col("offset") + F.col("rank")).alias("sort_no"), "seq", *QUOTE_FIELDS
        )
    )


def compact_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate consecutive quotes that differ only in time, per code and day.

    Keeps the first quote of each run and adds ``last_epoch_s`` and ``quote_count``.
    """
    sliced = dated_quotes(with_slices(quotes), "code")
    runs = Series(STOCK_DAY_KEYS).fold_runs(sliced, F.struct(*VALUE_FIELDS))
    return runs.select(
        "seq",
        *QUOTE_FIELDS,
        F.col("run_end").alias("last_epoch_s"),
        F.col("run_size").alias("quote_count"),
        "trade_date",
    )


def build_name_history(quotes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 name history per code. The current name has a null ``valid_to_s``."""
    series = Series(("code",))
    named_quotes = dated_quotes(with_slices(quotes), "code", "name")
    runs = series.fold_runs(
        named_quotes.select(*series.slice_keys, *series.order, "name"), F.col("name")
    )
    versions = series.scan(
        runs, version_no=series.row_number(), valid_to_s=series.following("epoch_s")
    )
    return versions.select(
        "code",
        "version_no",
        "name",
        F.col("epoch_s").alias("valid_from_s"),
        "valid_to_s",
        F.col("run_size").alias("quote_count"),
    )


def find_identity_groups(quotes: DataFrame) -> DataFrame:
    """Group codes into connected components, linking any that have ever used the same name."""
    code_names = materialize(
        quotes.where(has("code", "name")).select("code", "name").distinct(),
        "carried-names",
    )
    # Linking each code to its name's smallest code gives the same components as linking all pairs.
    min_codes = code_names.groupBy("name").agg(F.min("code").alias("neighbour"))
    edges = code_names.join(min_codes, "name").select(
        F.col("code").alias("node"), "neighbour"
    )
    roots = connected_components(edges).withColumnRenamed("node", "code")
    members = code_names.join(roots, "code", "left").withColumn(
        "group_code", F.coalesce("root", "code")
    )
    group_sizes = members.groupBy("group_code").agg(
        F.count_distinct("code").alias("code_count"),
        F.count_distinct("name").alias("name_count"),
    )
    return (
        members.select("code", "group_code")
        .distinct()
        .join(group_sizes, "group_code")
        .select("code", "group_code", "code_count", "name_count")
    )


def tag_source_quotes(quotes: DataFrame, source: str) -> DataFrame:
    """Return valid quotes tagged with their source for :func:`deduplicate_by_source_priority`."""
    rank = SOURCES.index(source)
    return dated_quotes(quotes, "code", "price").select(
        "epoch_s",
        *STOCK_DAY_KEYS,
        "price",
        "volume",
        F.lit(rank).alias("source_rank"),
        F.lit(1 << rank).alias("source_bits"),
    )


def deduplicate_by_source_priority(tagged_quotes: DataFrame) -> DataFrame:
    """Keep one quote per code and second, by highest source priority, then volume, then price.

    ``source_bits`` is a bitmask of all sources that supplied a quote. The merge is idempotent and
    order-independent because it uses only min, max and bitwise OR.
    """
    priority = F.struct((-F.col("source_rank")).alias("precedence"), "volume", "price")
    return tagged_quotes.groupBy("epoch_s", "code", "trade_date").agg(
        F.max(priority)["price"].alias("price"),
        F.max(priority)["volume"].alias("volume"),
        F.min("source_rank").alias("source_rank"),
        F.bit_or("source_bits").alias("source_bits"),
    )
