"""Process whole files in parallel from a DataFrame with one row per file."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from quotelytics.llm.tasks import map_batches
from quotelytics.session import partition_count

_BATCH_BYTES = 4 << 20


def map_files(
    files_df: DataFrame,
    process_file: Callable[[dict], Iterable[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``process_file`` to each row of ``files_df`` and return the rows it yields.

    The file list is tiny relative to the work per file, so it is first repartitioned across all tasks.
    """

    def process_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, buffered_size = [], 0
        for row in (row for file in batch.to_pylist() for row in process_file(file)):
            rows.append(row)
            buffered_size += sum(
                len(value) for value in row.values() if isinstance(value, (str, bytes))
            )
            if buffered_size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    repartitioned_df = files_df.repartition(partition_count(files_df.sparkSession))
    return map_batches(
        repartitioned_df, process_batch, from_arrow_schema(schema).simpleString()
    )
