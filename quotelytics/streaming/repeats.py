"""Streaming deduplication that tolerates skew from heavily duplicated rows."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quotelytics.operators.envelopes import ORIGIN_COLUMNS
from quotelytics.session import partition_count, ship_task_code

_BLOCK_BITS = 12
_OFFSETS_PER_BLOCK = 1 << _BLOCK_BITS


def deduplicate_arrow_batches(
    df: DataFrame, keys: Sequence[str], arrival: str
) -> DataFrame:
    """Deduplicate each Arrow batch on ``keys``, keeping the first row by ``arrival``.

    Streaming deduplication has no map-side combine, so all duplicates of a row would be shuffled
    to one task. This function supplies that step. Null keys compare equal.
    """

    def keep_first_per_key(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ordered = pa.Table.from_batches([batch]).sort_by(arrival)
            indexed = ordered.append_column("row", pa.array(np.arange(len(ordered))))
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield from ordered.take(first_indices["row_min"]).to_batches()

    ship_task_code()
    return df.mapInArrow(keep_first_per_key, df.schema)


def deduplicate_by_origin(df: DataFrame, arrival: str) -> DataFrame:
    """Keep the first row by ``arrival`` per ``ORIGIN_COLUMNS`` key, however late duplicates arrive.

    Offsets are dense, so the state is a bitmap with one bit per raw record. ``dropDuplicates``
    would store a row each and could not guarantee which duplicate is kept. Keying by offset block
    also spreads a large partition over all tasks. Rows without an origin must have distinct
    ``arrival`` values; they all pass through without creating state.
    """

    def deduplicate_group(
        key: tuple, chunks: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterable:
        return chunks if key[0] is None else _deduplicate_block(chunks, state, arrival)

    has_origin = F.col("source_topic").isNotNull()
    # Fill nulls so that pandas does not convert the integer columns to floats.
    filled_columns = {
        "source_partition": F.zeroifnull("source_partition"),
        "source_offset": F.coalesce("source_offset", arrival),
    }
    block = F.when(has_origin, F.shiftright("source_offset", _BLOCK_BITS)).otherwise(
        F.pmod(F.xxhash64(arrival), F.lit(partition_count(df.sparkSession)))
    )
    keyed = deduplicate_arrow_batches(
        df.withColumns(filled_columns), ORIGIN_COLUMNS, arrival
    ).withColumn("block", block)
    deduplicated = keyed.groupBy(
        "source_topic", "source_partition", "block"
    ).applyInPandasWithState(
        deduplicate_group,
        keyed.schema,
        "seen binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    restored_columns = {
        column: F.when(has_origin, F.col(column)) for column in filled_columns
    }
    return deduplicated.withColumns(restored_columns).drop("block")


def _deduplicate_block(
    chunks: Iterable[pd.DataFrame], state: GroupState, arrival: str
) -> Iterator[pd.DataFrame]:
    bitmap = state.get[0] if state.exists else bytes(_OFFSETS_PER_BLOCK // 8)
    seen = np.unpackbits(np.frombuffer(bitmap, np.uint8)).astype(bool)
    first_rows = None
    for chunk in chunks:
        first_rows = (
            pd.concat([first_rows, chunk])
            .sort_values(arrival)
            .drop_duplicates("source_offset")
        )
    bit_indices = first_rows["source_offset"].to_numpy() % _OFFSETS_PER_BLOCK
    new_rows = first_rows[~seen[bit_indices]]
    seen[bit_indices] = True
    state.update((np.packbits(seen).tobytes(),))
    if not new_rows.empty:
        yield new_rows
