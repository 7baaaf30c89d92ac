"""Sliced running computations stay balanced under skew and match plain window functions."""

from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotelytics.operators.series import (
    SLICE,
    Series,
    earlier,
    cumulative_frame,
    with_slices,
)
from quotelytics.session import default_settings
from tests.comparison import assert_same_rows

ROW_COUNT = 30_000


@pytest.mark.parametrize(
    "epoch_s",
    [
        "1705023000 + id div 7",
        "if(id % 3 = 0, 1705024000, 1705023000 + id)",
        "0",
        "id % 2",
    ],
    ids=["spread", "crowded second", "one second", "two seconds"],
)
@pytest.mark.parametrize("sampled", [False, True])
def test_slices_are_ordered_and_bounded_in_size(spark, epoch_s, sampled, monkeypatch):
    if sampled:
        monkeypatch.setattr("quotelytics.operators.series._CHEAP_PROBES", 0)
    df = spark.range(ROW_COUNT).selectExpr(
        f"bigint({epoch_s}) as epoch_s", "id * id as seq"
    )
    sort_key = F.struct("epoch_s", "seq")
    bounds = F.min(sort_key).alias("low"), F.max(sort_key).alias("high")
    slice_stats_df = (
        with_slices(df).groupBy(SLICE).agg(F.count("*").alias("size"), *bounds)
    )
    slices = slice_stats_df.orderBy(SLICE).collect()
    assert sum(row.size for row in slices) == ROW_COUNT
    assert max(row.size for row in slices) < ROW_COUNT / 16
    assert all(left.high < right.low for left, right in zip(slices, slices[1:]))


@pytest.fixture(scope="module")
def readings(spark):
    return spark.range(2000).selectExpr(
        "if(id % 3 = 0, 0, pmod(hash(id), 40)) as key",
        "bigint(pmod(hash(id, 1), 30)) as epoch_s",
        "id as seq",
        "nullif(pmod(hash(id, 2), 4), 0) as value",
    )


def test_scan_matches_window_functions_partitioned_by_key(readings):
    series = Series(("key",))
    window = Window.partitionBy("key").orderBy("epoch_s", "seq")
    pairs = {
        "before": (series.previous("value"), F.lag("value").over(window)),
        "after": (series.following("value"), F.lead("value").over(window)),
        "opening": (series.first("value"), F.first("value").over(window)),
        "top": (series.earlier_max("seq"), F.max("seq").over(earlier(window))),
        "bottom": (series.earlier_min("value"), F.min("value").over(earlier(window))),
        "total": (
            series.running_sum("seq"),
            F.sum("seq").over(cumulative_frame(window)),
        ),
        "number": (series.row_number(), F.row_number().over(window)),
    }
    actual_df = series.scan(
        with_slices(readings), **{name: pair[0] for name, pair in pairs.items()}
    )
    expected_df = readings.withColumns({name: pair[1] for name, pair in pairs.items()})
    assert_same_rows(
        actual_df.select(expected_df.columns).collect(), expected_df.collect()
    )


def test_runs_are_numbered_across_slices(readings):
    value = F.struct("value")
    window = Window.partitionBy("key").orderBy("epoch_s", "seq")
    expected_df = readings.withColumn(
        "starts", ~value.eqNullSafe(F.lag(value).over(window))
    ).select("seq", F.count_if("starts").over(cumulative_frame(window)))
    actual_df = Series(("key",)).number_runs(with_slices(readings), value)
    assert_same_rows(actual_df.select("seq", "run_no").collect(), expected_df.collect())


def test_runs_are_aggregated_across_slices(readings):
    sorted_rows = readings.orderBy("key", "epoch_s", "seq").collect()
    runs = (
        list(run) for _, run in groupby(sorted_rows, lambda row: (row.key, row.value))
    )
    expected = [(run[0].seq, len(run), run[-1].epoch_s) for run in runs]
    actual_df = Series(("key",)).fold_runs(with_slices(readings), F.struct("value"))
    assert_same_rows(actual_df.select("seq", "run_size", "run_end").collect(), expected)


def test_small_table_gets_few_slices_despite_many_shuffle_partitions(spark):
    df = spark.range(ROW_COUNT).selectExpr("id as epoch_s", "id as seq")
    settings = {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "200"}
    with default_settings(spark, settings):
        sliced_df = with_slices(df)
    assert 32 <= sliced_df.select(SLICE).distinct().count() <= 70
