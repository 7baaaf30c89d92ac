"""Tests for filtering stored rows by row address."""

from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelytics.llm.addresses import SECTION_ROWS, AddressedTable
from quotelytics.session import default_settings, materialize, shared_folder
from tests.llm.corpora import executed_plan, sorted_rows


def select_addresses(table: AddressedTable, condition: str = "true") -> DataFrame:
    return table.rows.where(condition).select(table.address.alias("address"))


def test_addresses_are_stable_across_sections_and_file_splits(spark, tmp_path):
    count = 2 * SECTION_ROWS + 5
    path = str(tmp_path / "a table")
    spark.range(count, numPartitions=1).write.option(
        "parquet.block.size", 1 << 16
    ).parquet(path)
    table = AddressedTable(spark.read.parquet(path))
    address_df = select_addresses(table, f"id % 7 = 0 AND id >= {SECTION_ROWS}")
    matched_df = table.only(address_df.union(address_df))
    unmatched_df = table.without(address_df)
    expected = [row_id for row_id in range(SECTION_ROWS, count) if row_id % 7 == 0]
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "200k"}):
        assert sorted(row.id for row in matched_df.collect()) == expected
        assert unmatched_df.agg(F.sum("id")).first()[0] == sum(range(count)) - sum(
            expected
        )
    assert "Exchange" not in executed_plan(matched_df)


def test_preserves_partition_columns_and_colliding_column_names(spark, tmp_path):
    names = ("_metadata", "section", "place", "address")
    df = spark.range(9).selectExpr(
        "id", *(f"id AS {name}" for name in names), "id % 2 AS part"
    )
    df.write.parquet(str(tmp_path / "table"), partitionBy="part")
    stored_df = spark.read.parquet(str(tmp_path / "table"))
    table = AddressedTable(stored_df)
    filtered_df = table.without(select_addresses(table, "id > 3"))
    assert table.rows is stored_df and filtered_df.columns == df.columns
    assert sorted_rows(filtered_df) == sorted_rows(df.where("id <= 3"))


def test_derived_and_duplicated_rows_get_unique_addresses(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(4).write.parquet(path)
    base_df = spark.read.parquet(path)
    exploded_df = base_df.withColumn("copy", F.explode(F.lit([1, 2])))
    for df in (
        spark.read.parquet(path, path),
        base_df.union(base_df),
        exploded_df,
        spark.range(8),
    ):
        assert select_addresses(AddressedTable(df)).distinct().count() == 8


def test_corrupt_bitmap_fails_scan(spark):
    table = AddressedTable(materialize(spark.range(3), "rows"))
    shared_dir = Path(shared_folder(spark))
    existing_bitmaps = set(shared_dir.glob("*/*.bits"))
    filtered_df = table.without(select_addresses(table, "false"))
    (set(shared_dir.glob("*/*.bits")) - existing_bitmaps).pop().write_bytes(b"")
    with pytest.raises(PythonException):
        filtered_df.collect()


def test_empty_table_returns_no_rows(empty):
    table = AddressedTable(empty)
    assert table.without(select_addresses(table)).count() == 0
