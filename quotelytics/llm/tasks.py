"""Helpers for broadcasting models to executors and applying them to size-limited text batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelytics.llm.arrays import sizes_to_offsets, batch_slices
from quotelytics.session import ship_task_code

SLICE_BYTES = 1 << 19


class _PickleByValue:
    """Wrapper that unpickles as the wrapped value, even where this package is not installed."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a model. Each Python worker reuses its copy, including caches, across tasks."""
    ship_task_code()
    return spark.sparkContext.broadcast(_PickleByValue(value))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, UTF-8 texts) batches of about ``slice_bytes`` bytes.

    Texts are never split, and nulls are treated as empty.
    """
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    for row_slice in batch_slices(pc.binary_length(encoded).to_numpy(), slice_bytes):
        yield row_slice, encoded[row_slice].to_pylist()


def map_texts(
    text_col: Column,
    func: Callable[[list[bytes]], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF that returns one value per text.

    Only ``text_col`` is sent to the Python worker, and nulls are treated as empty.
    """
    ship_task_code()

    def process_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch) for _, batch in iter_text_slices(texts, slice_bytes)]
        )

    return F.arrow_udf(process_slices, return_type)(text_col.cast("string"))


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Flat-map ``func`` over the Arrow record batches of ``df``."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from func(batch)
        # Arrow would otherwise hold its peak memory while this worker idles and others are busy.
        pa.default_memory_pool().release_unused()

    ship_task_code()
    return df.mapInArrow(process_batches, schema)


def to_list_array(values: np.ndarray | pa.Array, sizes) -> pa.ListArray:
    """Build an Arrow list array from flattened ``values`` and per-row ``sizes``."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, sizes) -> pa.Array:
    """Build an Arrow binary array from flattened ``values`` and per-row element counts."""
    offsets = sizes_to_offsets(sizes) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements and the length of each list."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
