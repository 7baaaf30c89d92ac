"""Tests for map-side deduplication before the shuffle."""

from quotelytics.streaming.repeats import deduplicate_arrow_batches
from tests.builders import values


def test_each_task_keeps_only_earliest_record_per_key(spark):
    df = spark.range(9000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, null, id) as origin", "-id as arrival"
    )
    deduplicated_df = deduplicate_arrow_batches(df, ["origin"], "arrival")
    assert values(deduplicated_df.where("origin is null"), "arrival") == [
        (-8997,),
        (-5997,),
        (-2997,),
    ]
    assert deduplicated_df.where("origin is not null").count() == 6000
