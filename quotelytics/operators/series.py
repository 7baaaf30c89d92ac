"""Running aggregates over ordered series that may be too large for a single task.

A window partitioned by stock would send a heavily traded stock's entire history to one task.
Instead, the table is split by sort key into ranges of similar size, called slices, and a running
aggregate is computed in three steps:

1. Apply a window within each (key, slice). These groups stay small even when the data is skewed
   towards one stock, one second, or duplicates of one quote.
2. Apply a window over one summary row per (key, slice) to get the value carried into each slice.
3. Join the two results, reusing the partitioning from the first step.

Slice boundaries affect only load balancing, never the results.
"""

import math
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from quotelytics.operators import measures
from quotelytics.schema import QUOTE_ORDER
from quotelytics.session import materialize, partition_count

SLICE = "slice"
MAX_SLICES = 32_768
_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 4

# Each slice adds a summary row per key, so a minimum slice size applies above a small slice count.
_SMALL_SLICE_COUNT = 64
_MIN_SLICE_ROWS = 20_000

# Each task shuffles one candidate per hash bucket. Above this bucket count, downsample rows first.
_CHEAP_PROBES = 2048
_CANDIDATES_PER_SAMPLE = 8


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def earlier(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_slices(df: DataFrame, order_cols: Sequence[str] = QUOTE_ORDER) -> DataFrame:
    """Add ``slice``, an ID below ``MAX_SLICES`` that is non-decreasing in sort order.

    ``order_cols`` names one or two non-null integer columns. Computing the boundaries scans only
    those columns, so slice a table before parsing or filtering it.
    """
    num_slices = _slice_count(df.sparkSession)
    samples, row_count = _sample_positions(
        df, order_cols, num_slices * _SAMPLES_PER_SLICE
    )
    stride = max(
        _SAMPLES_PER_SLICE,
        len(samples) // max(_SMALL_SLICE_COUNT, row_count // _MIN_SLICE_ROWS),
    )
    split_points = samples[stride::stride]
    leading_bounds = [point[0] for point in split_points]
    if len(order_cols) == 1 or len(set(leading_bounds)) == len(leading_bounds):
        return _with_bucket(df, F.col(order_cols[0]), leading_bounds)

    # A skewed leading value spans several slices, so subdivide it by the rank of the tie-breaker.
    tie_bounds = sorted({float(tie) for _, tie in split_points})
    step = 1 / (len(tie_bounds) + 1)
    ranked = _with_bucket(df, F.col(order_cols[1]), tie_bounds)
    bounds = [
        leading + bisect_right(tie_bounds, float(tie)) * step
        for leading, tie in split_points
    ]
    return _with_bucket(ranked, F.col(order_cols[0]) + F.col(SLICE) * step, bounds)


def repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Range-partition rows by slice, and add the partition ID as ``part``.

    The slices are already balanced; ``repartitionByRange`` would rescan all rows to find bounds.
    """
    num_partitions = partition_count(sliced.sparkSession)
    partition_id = F.floor(
        F.col(SLICE) / _slice_count(sliced.sparkSession) * num_partitions
    ).cast("int")
    return sliced.withColumn("part", partition_id).repartitionById(
        num_partitions, "part"
    )


def _slice_count(spark: SparkSession) -> int:
    return min(_SLICES_PER_PARTITION * partition_count(spark), MAX_SLICES)


def _sample_positions(
    df: DataFrame, order_cols: Sequence[str], count: int
) -> tuple[list[tuple], int]:
    """Return a sorted, uniform hash sample of up to ``count`` sort keys, and the row count."""
    row_count = None
    if count > _CHEAP_PROBES:
        num_candidates = count * _CANDIDATES_PER_SAMPLE
        row_count = df.count()
        df = df.select(*order_cols).sample(
            num_candidates / max(row_count, num_candidates), seed=0
        )
    key_hash = F.xxhash64(*order_cols)
    buckets = df.groupBy(F.pmod(key_hash, F.lit(count))).agg(
        *(F.min_by(column, key_hash).alias(column) for column in order_cols),
        F.count("*").alias("_size"),
    )
    samples = buckets.select(*order_cols, "_size").collect()
    return sorted(row[:-1] for row in samples), row_count or sum(
        row[-1] for row in samples
    )


def _with_bucket(df: DataFrame, value: Column, bounds: Sequence[float]) -> DataFrame:
    """Set ``slice`` to the number of distinct ``bounds`` at or below ``value``."""
    splits = [-math.inf, *sorted({float(bound) for bound in bounds} or {0.0}), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="_value", outputCol="_bucket")
    # A non-nullable join key avoids inferred null filters, which allows more shuffle reuse.
    slice_id = F.coalesce(F.col("_bucket").cast("int"), F.lit(0))
    bucketed = bucketizer.transform(df.withColumn("_value", value))
    return bucketed.withColumn(SLICE, slice_id).drop("_value", "_bucket")


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate, decomposed into the three steps of a sliced computation."""

    inside: Column
    summary: measures.Measure
    inherit: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Series:
    """Window operations on sliced rows, grouped by non-null ``keys`` and sorted by ``order``.

    Example::

        series = Series(("name",))
        series.scan(with_slices(quotes), previous_price=series.previous("price"))
    """

    keys: tuple[str, ...]
    order: tuple[str, ...] = QUOTE_ORDER

    @property
    def slice_keys(self) -> list[str]:
        """The columns that identify one slice of one series."""
        return [*self.keys, SLICE]

    @property
    def position(self) -> Column:
        """The row's sort key, as a single comparable struct."""
        return F.struct(*self.order)

    @property
    def inside(self) -> WindowSpec:
        """The window over the rows of one slice."""
        return Window.partitionBy(*self.slice_keys).orderBy(*self.order)

    @property
    def across(self) -> WindowSpec:
        """The window over the slice summaries of one series; ``MAX_SLICES`` bounds its size."""
        return Window.partitionBy(*self.keys).orderBy(SLICE)

    def distribute(self, df: DataFrame) -> DataFrame:
        """Repartition by slice keys without coalescing, as byte size understates window cost."""
        return df.repartition(partition_count(df.sparkSession), *self.slice_keys)

    def distribute_once(self, df: DataFrame) -> DataFrame:
        """Repartition like :meth:`distribute`, with one shuffle reused by all downstream branches.

        Branches that prune different columns would each get their own shuffle. The optimizer does
        not prune through a generator, so all columns are shuffled: select the required ones first.
        """
        payload = F.struct(
            *(name for name in df.columns if name not in self.slice_keys)
        )
        packed = self.distribute(df.select(*self.slice_keys, payload.alias("_others")))
        return packed.select(*self.slice_keys, F.inline(F.array("_others"))).select(
            *df.columns
        )

    def scan(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add a new column for each named running aggregate, shuffling the rows once."""
        summaries = measures.aggregate(
            df,
            self.slice_keys,
            self.order,
            **{name: agg.summary for name, agg in aggregates.items()},
        )
        carry_cols = {
            f"_inherited_{name}": agg.inherit(F.col(name))
            for name, agg in aggregates.items()
        }
        combined_cols = {
            name: agg.combine(F.col(name), F.col(f"_inherited_{name}"))
            for name, agg in aggregates.items()
        }
        return (
            self.distribute(df)
            .withColumns({name: agg.inside for name, agg in aggregates.items()})
            .join(
                summaries.withColumns(carry_cols).drop(*aggregates),
                self.slice_keys,
                "left",
            )
            .withColumns(combined_cols)
            .drop(*carry_cols)
        )

    def previous(self, column: Column | str) -> RunningAggregate:
        """Return the previous row's value (lag), or null on the first row."""
        return self._neighbour(column, F.lag, measures.last)

    def following(self, column: Column | str) -> RunningAggregate:
        """Return the next row's value (lead), or null on the last row."""
        return self._neighbour(column, F.lead, measures.first)

    def _neighbour(
        self, column: Column | str, offset_fn: Callable, boundary_fn: Callable
    ) -> RunningAggregate:
        # The struct distinguishes an adjacent row with a null value from one in another slice.
        return RunningAggregate(
            inside=offset_fn(F.named_struct(F.lit("value"), column)).over(self.inside),
            summary=boundary_fn(column),
            inherit=lambda boundary_value: offset_fn(boundary_value).over(self.across),
            combine=lambda local, carry: F.when(local.isNull(), carry).otherwise(
                local["value"]
            ),
        )

    def first(self, column: Column | str) -> RunningAggregate:
        """Return the value from the first row of the series."""
        return RunningAggregate(
            inside=F.lit(None),
            summary=measures.first(column),
            inherit=lambda first_value: F.first(first_value).over(
                cumulative_frame(self.across)
            ),
            combine=lambda _, carry: carry,
        )

    def earlier_max(self, column: Column | str) -> RunningAggregate:
        """Return the maximum over all preceding rows, or null on the first row."""
        return self._earlier_extreme(column, F.max, F.greatest)

    def earlier_min(self, column: Column | str) -> RunningAggregate:
        """Return the minimum over all preceding rows, or null on the first row."""
        return self._earlier_extreme(column, F.min, F.least)

    def _earlier_extreme(
        self, column: Column | str, agg_fn: Callable, combine_fn: Callable
    ) -> RunningAggregate:
        return RunningAggregate(
            inside=agg_fn(column).over(earlier(self.inside)),
            summary=measures.Measure(agg_fn(column), agg_fn),
            inherit=lambda slice_extreme: agg_fn(slice_extreme).over(
                earlier(self.across)
            ),
            combine=combine_fn,
        )

    def running_sum(self, column: Column | str) -> RunningAggregate:
        """Return the cumulative sum of a non-null integer column, including the current row."""
        return RunningAggregate(
            inside=F.sum(column).over(cumulative_frame(self.inside)),
            summary=measures.sum_of(column),
            inherit=lambda subtotal: F.sum(subtotal).over(cumulative_frame(self.across))
            - subtotal,
            combine=lambda local, carry: local + carry,
        )

    def row_number(self) -> RunningAggregate:
        """Return the 1-based row number within the series, as a bigint."""
        return self.running_sum(F.lit(1))

    def number_runs(self, df: DataFrame, value: Column) -> DataFrame:
        """Number the runs of consecutive rows with the same ``value``, which must not be null.

        Adds a 1-based ``run_no``, and ``previous_value``, which is null on the first row.
        """
        lagged = self.distribute(df).withColumn(
            "previous_value", F.lag(value).over(self.inside)
        )
        has_changed = value != F.col("previous_value")
        summaries = lagged.groupBy(*self.slice_keys).agg(
            F.min_by(value, self.position).alias("_opening"),
            F.max_by(value, self.position).alias("_closing"),
            F.count_if(has_changed).alias("_changes"),
        )
        previous_slice_value = F.lag("_closing").over(self.across)
        new_runs = (~F.col("_opening").eqNullSafe(F.col("_before"))).cast(
            "int"
        ) + F.col("_changes")
        first_run_no = F.sum(new_runs).over(cumulative_frame(self.across)) - F.col(
            "_changes"
        )
        carried_state = summaries.withColumn("_before", previous_slice_value).select(
            *self.slice_keys, "_before", first_run_no.alias("_opening_run")
        )
        return (
            lagged.withColumn(
                "run_no", F.count_if(has_changed).over(cumulative_frame(self.inside))
            )
            .join(carried_state, self.slice_keys, "left")
            .withColumn("run_no", F.col("run_no") + F.col("_opening_run"))
            .withColumn("previous_value", F.coalesce("previous_value", "_before"))
            .drop("_before", "_opening_run")
        )

    def fold_runs(self, df: DataFrame, value: Column) -> DataFrame:
        """Deduplicate consecutive rows by non-null ``value``, keeping the first row of each run.

        Adds ``run_size``, and ``run_end``, the leading order column of the run's last row. Each
        slice is deduplicated independently; only its first and last runs are merged across slices.
        """
        slice_runs = materialize(self._fold_slices(df, value), "runs")
        boundary_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        continues_run = F.col("_opens_slice") & F.lag(value).over(
            boundary_window
        ).eqNullSafe(value)
        merged_runs = (
            slice_runs.where("_at_edge")
            .withColumn("_continues", continues_run)
            .withColumn(
                "_run",
                F.count_if(~F.col("_continues")).over(
                    cumulative_frame(boundary_window)
                ),
            )
            .groupBy(*self.keys, "_run")
            .agg(
                F.min_by(F.struct(*df.columns), self.position).alias("_first"),
                F.sum("run_size").alias("run_size"),
                F.max("run_end").alias("run_end"),
            )
            .select("_first.*", "run_size", "run_end")
        )
        return (
            slice_runs.where(~F.col("_at_edge"))
            .select(*merged_runs.columns)
            .unionByName(merged_runs)
        )

    def _fold_slices(self, df: DataFrame, value: Column) -> DataFrame:
        row_no, time_col = F.col("_row_no"), self.order[0]
        full_frame = self.inside.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        window_cols = {
            "_repeats": F.lag(value).over(self.inside).eqNullSafe(value),
            "_row_no": F.row_number().over(self.inside),
            "_time_before": F.lag(time_col).over(self.inside),
            "_slice_size": F.count("*").over(full_frame),
            "_slice_end": F.max(time_col).over(full_frame),
        }
        run_starts = (
            self.distribute(df).withColumns(window_cols).where(~F.col("_repeats"))
        )
        next_start = F.lead(row_no).over(self.inside)
        return run_starts.select(
            *df.columns,
            (F.coalesce(next_start, F.col("_slice_size") + 1) - row_no).alias(
                "run_size"
            ),
            F.coalesce(F.lead("_time_before").over(self.inside), "_slice_end").alias(
                "run_end"
            ),
            (row_no == 1).alias("_opens_slice"),
            ((row_no == 1) | next_start.isNull()).alias("_at_edge"),
        )
