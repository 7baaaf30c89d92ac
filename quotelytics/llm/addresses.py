"""Filter a stored corpus by physical row address without shuffling the corpus.

Joining on the selected ids would shuffle all the text unless the ids were few enough to broadcast.
Instead, each Parquet row is addressed by ``section`` (a block of rows in a file) and ``place`` (its
offset in that block). Only addresses are shuffled, producing one small bitmap per section in the
shared work directory, which is read by the task that scans that section. Duplicate rows and rows
with a null id also have their own addresses.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelytics.llm.tasks import map_batches
from quotelytics.session import materialize, new_work_folder
from quotelytics.sources import folders
from quotelytics.sources.files import open_file, published_file

SECTION_ROWS = 1 << 17


class AddressedTable:
    """A Parquet-backed DataFrame (``rows``) and an expression for each row's ``address``.

    A direct Parquet scan is used in place, and its files must not change until the result has been
    written. Any other DataFrame is first materialized in the shared work directory.
    """

    def __init__(self, df: DataFrame) -> None:
        self.rows = df if _is_plain_parquet_scan(df) else materialize(df, "corpus")
        metadata = self.rows.metadataColumn("_metadata")
        self._section = F.xxhash64(
            metadata["file_path"], F.floor(metadata["row_index"] / SECTION_ROWS)
        )
        self._place = (metadata["row_index"] % SECTION_ROWS).cast("int")
        self.address = F.struct(
            self._section.alias("section"), self._place.alias("place")
        )

    def only(self, selected: DataFrame) -> DataFrame:
        """Return the rows whose ``address`` is in ``selected``, once each, like a semi join."""
        return self.rows.where(self._is_among(selected))

    def without(self, selected: DataFrame) -> DataFrame:
        """Return the rows whose ``address`` is not in ``selected``, like an anti join."""
        return self.rows.where(~self._is_among(selected))

    def _is_among(self, selected: DataFrame) -> Column:
        # Write a bitmap for every section, so a missing file fails instead of giving wrong results.
        all_sections = self.rows.where(self._place == 0).select(
            self._section.alias("section")
        )
        addresses = selected.select("address.*").unionByName(
            all_sections, allowMissingColumns=True
        )
        bitmap_dir = _write_bitmaps(addresses)

        def probe_bitmaps(sections: pa.Array, offsets: pa.Array) -> pa.Array:
            sections = sections.to_numpy()
            offsets = offsets.to_numpy()
            is_selected = np.zeros(len(offsets), bool)
            for section in np.unique(sections):
                with open_file(f"{bitmap_dir}/{section}.bits") as file:
                    bitmap = np.unpackbits(np.frombuffer(file.read(), np.uint8))
                is_selected[sections == section] = bitmap[offsets[sections == section]]
            return pa.array(is_selected)

        return F.arrow_udf(probe_bitmaps, "boolean")(self._section, self._place)


def _write_bitmaps(addresses: DataFrame) -> str:
    """Write a bitmap of ``place`` offsets per ``section`` to a new directory; return its path."""
    spark = addresses.sparkSession
    bitmap_dir = folders.qualify_path(spark, new_work_folder(spark, "chosen-rows"))

    def write_batch(batch: pa.RecordBatch) -> Iterable[pa.RecordBatch]:
        for section, offsets in zip(batch["section"].to_pylist(), batch["places"]):
            bitmap = np.zeros(SECTION_ROWS, bool)
            bitmap[offsets.values.to_numpy()] = True
            with published_file(f"{bitmap_dir}/{section}.bits") as file:
                file.write(np.packbits(bitmap).tobytes())
        return ()

    by_section = addresses.groupBy("section").agg(
        F.collect_set("place").alias("places")
    )
    map_batches(by_section, write_batch, "section long").write.save(
        format="noop", mode="append"
    )
    return bitmap_dir


def _is_plain_parquet_scan(df: DataFrame) -> bool:
    """Check whether ``df`` is a direct Parquet scan with no duplicate input files."""
    plan = df._jdf.queryExecution().analyzed()
    return (
        plan.nodeName() == "LogicalRelation"
        and plan.relation().toString() == "parquet"
        and len(plan.relation().inputFiles()) == len(df._jdf.inputFiles())
    )
