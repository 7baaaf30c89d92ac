"""Tests for shared storage and scoped Spark settings."""

from types import SimpleNamespace

import pytest

from quotelytics import session


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(session.CHECKPOINT_DIR)
    materialized_df = session.materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        f"{checkpoint_dir}/numbers-" in file for file in materialized_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=session.CHECKPOINT_DIR):
        session.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_default_settings_respect_session_config_and_revert_on_exit(spark):
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with session.default_settings(
        spark, {unset_key: "7", session.SHUFFLE_PARTITIONS: "99"}
    ):
        assert spark.conf.get(unset_key) == "7"
        assert session.partition_count(spark) == 8
    assert spark.conf.get(unset_key, None) is None


def test_partition_count_uses_aqe_initial_partition_num(spark):
    settings = {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "40"}
    with session.default_settings(spark, settings):
        assert session.partition_count(spark) == 40


def test_shuffle_partitions_can_be_temporarily_reduced_but_not_increased(spark):
    for requested, expected in ((3, 3), (99, 8)):
        with session.narrowed_shuffles(spark, requested):
            assert session.partition_count(spark) == expected
        assert session.partition_count(spark) == 8


def test_core_count_uses_shuffle_partitions_before_executors_register():
    context = SimpleNamespace(master="yarn", defaultParallelism=2)
    fake_spark = SimpleNamespace(
        conf={session.SHUFFLE_PARTITIONS: "4000"}, sparkContext=context
    )
    assert session.core_count(fake_spark) == 4000
