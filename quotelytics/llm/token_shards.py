"""Read and write a tokenized corpus as Huffman-coded binary shards, in ascending ``doc_id`` order.

The output folder contains the shards and a Parquet ``manifest``, written last, that records each
shard's ``file``, ``n_documents``, ``n_tokens`` and ``start`` offset in the global token stream.
Documents never span shards, and each shard is self-contained. All numbers are little-endian:

    header        magic bytes, sizes of the sections below, block size and CRC-32 of those sections
    code lengths  one byte per token id, zlib-compressed; identical for all shards of a corpus
    documents     doc_id (int64), null flag (one byte) and token count (int64) per document
    checkpoints   bit offset (int64) of each token block, where decoding can start
    bits          canonical Huffman codes of all tokens, most significant bit first
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelytics.llm.arrays import sizes_to_offsets
from quotelytics.llm.huffman import CanonicalCode, code_lengths
from quotelytics.llm.tasks import to_binary_array, map_batches
from quotelytics.llm.token_ids import TokenEncoder, encode_documents, unpack_ids
from quotelytics.session import (
    materialize,
    new_work_folder,
    partition_count,
    ship_task_code,
)
from quotelytics.sources import folders
from quotelytics.sources.files import open_file, published_file

MAGIC = b"QLTOKHF1"
_HEADER_FORMAT = "<8sQQQII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("nameless", "?"), ("n_tokens", "<i8")])
_BLOCK_BATCH_SIZE = 1024
_MANIFEST_SCHEMA = "file string, n_documents long, n_tokens long, start long"


@dataclass(frozen=True)
class ShardFormat:
    """Shard settings: maximum code length in bits, tokens per block and target tokens per shard."""

    max_code_length: int = 20
    block_tokens: int = 256
    shard_tokens: int = 1 << 22


def write_token_shards(
    documents: DataFrame,
    folder: str,
    encoder: TokenEncoder,
    layout: ShardFormat = ShardFormat(),
) -> None:
    """Tokenize each row's full ``text`` and write shards to a new ``folder`` in ``doc_id`` order.

    The Huffman code is built from exact token frequencies. Null or empty text is encoded as just
    the end id. Rows with a null ``doc_id`` sort last, and rows with duplicate ids are all written,
    in a deterministic order. Empty input produces an empty manifest. Other columns are ignored.
    """
    spark = documents.sparkSession
    if folders.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    folder, id_bytes = folders.qualify_path(spark, folder), encoder.id_bytes
    encoded_df = encode_documents(documents, encoder)
    staging_dir = new_work_folder(spark, "token-ids")
    encoded_df.write.option("parquet.block.size", 8 << 20).parquet(
        staging_dir, compression="zstd"
    )
    staged_df = spark.read.schema(encoded_df.schema).parquet(staging_dir)
    lengths = code_lengths(_count_token_ids(staged_df, encoder), layout.max_code_length)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = CanonicalCode(lengths)
        partition_id = TaskContext.get().partitionId()
        start = 0
        for shard_id, batch in enumerate(
            _rebatch_by_size(batches, layout.shard_tokens * id_bytes)
        ):
            name = f"tokens-{partition_id:06d}-{shard_id:05d}.bin"
            ids, sizes = unpack_ids(batch["ids"], id_bytes)
            with published_file(f"{folder}/{name}") as file:
                file.write(
                    pack_shard(batch["doc_id"], sizes, ids, code, layout.block_tokens)
                )
            entry = {
                "file": name,
                "n_documents": len(sizes),
                "n_tokens": len(ids),
                "start": start,
            }
            yield pa.RecordBatch.from_pylist([{**entry, "part": partition_id}])
            start += len(ids)

    # Identical rows are interchangeable; a unique id spreads them across partitions to avoid skew.
    tiebreakers = {"digest": F.xxhash64("ids"), "copy": F.monotonically_increasing_id()}
    sort_keys = [F.col("doc_id").asc_nulls_last(), *tiebreakers]
    sorted_df = (
        staged_df.withColumns(tiebreakers)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards_df = materialize(
        sorted_df.mapInArrow(write_partition, f"{_MANIFEST_SCHEMA}, part long"),
        "shard-list",
    )
    _with_global_starts(shards_df).write.parquet(f"{folder}/manifest")


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read shards into one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's offset in the global token stream, and ``ids`` holds little-endian
    unsigned 32-bit integers. A corrupt shard fails the read.
    """
    folder = folders.qualify_path(spark, folder)

    def read_shards(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for entry in entries.to_pylist():
            with open_file(f"{folder}/{entry['file']}") as file:
                shard = Shard(file.read())
            sizes = shard.documents["n_tokens"]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        shard.documents["doc_id"], mask=shard.documents["nameless"]
                    ),
                    "start": entry["start"] + shard.offsets[:-1],
                    "n_tokens": sizes,
                    "ids": to_binary_array(shard.ids(), sizes),
                }
            )

    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    repartitioned_df = manifest_df.repartition(partition_count(spark))
    return map_batches(
        repartitioned_df,
        read_shards,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def pack_shard(
    doc_ids: pa.Array,
    sizes: np.ndarray,
    ids: np.ndarray,
    code: CanonicalCode,
    block: int,
) -> bytes:
    """Serialize documents and their flattened token ``ids`` into a shard."""
    documents = np.empty(len(sizes), _DOCUMENT_DTYPE)
    documents["doc_id"], documents["n_tokens"] = doc_ids.fill_null(0).to_numpy(), sizes
    documents["nameless"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
    bits, checkpoints = bytearray(), bytearray()
    for start in range(0, len(ids), block * _BLOCK_BATCH_SIZE):
        packed, offsets = code.encode(
            ids[start : start + block * _BLOCK_BATCH_SIZE], block
        )
        checkpoints += (offsets + 8 * len(bits)).astype("<i8").tobytes()
        bits += packed
    sections = [zlib.compress(code.lengths.tobytes()), documents.tobytes(), checkpoints]
    body = b"".join([*sections, bits])
    return (
        struct.pack(_HEADER_FORMAT, MAGIC, *map(len, sections), block, zlib.crc32(body))
        + body
    )


class Shard:
    """A parsed shard with its ``documents``, their ``offsets`` and random access to token ids."""

    def __init__(self, content: bytes) -> None:
        header = content[:_HEADER_BYTES]
        body = memoryview(content)[_HEADER_BYTES:]
        magic, *sizes, self._block, checksum = struct.unpack(
            _HEADER_FORMAT, header.ljust(_HEADER_BYTES)
        )
        if magic != MAGIC or zlib.crc32(body) != checksum:
            raise ValueError("not a token shard, or a damaged one")
        _, lengths_end, documents_end, checkpoints_end = sizes_to_offsets(sizes)
        self._code = CanonicalCode(
            np.frombuffer(zlib.decompress(body[:lengths_end]), np.uint8)
        )
        table = np.frombuffer(body[lengths_end:documents_end], _DOCUMENT_DTYPE)
        self.documents = {name: table[name].copy() for name in _DOCUMENT_DTYPE.names}
        self.offsets = sizes_to_offsets(self.documents["n_tokens"])
        self._checkpoints = np.frombuffer(body[documents_end:checkpoints_end], "<i8")
        self._bits = body[checkpoints_end:]

    def ids(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, decoding only the blocks that contain them."""
        start, stop, _ = slice(start, stop).indices(int(self.offsets[-1]))
        if start >= stop:
            return np.zeros(0, np.uint32)
        start_block = start // self._block
        stop_block = -(-stop // self._block)
        bounds = np.append(self._checkpoints, 8 * len(self._bits))[
            start_block : stop_block + 1
        ]
        bits = self._bits[bounds[0] // 8 : (bounds[-1] + 7) // 8]
        offset = start_block * self._block
        checkpoints = bounds[:-1] - bounds[0] // 8 * 8
        return self._code.decode(bits, checkpoints, self._block, stop - offset)[
            start - offset :
        ]


def _count_token_ids(encoded_df: DataFrame, encoder: TokenEncoder) -> np.ndarray:
    """Count the occurrences of each token id. Each task emits at most one row per id."""
    vocab_size = encoder.id_count
    id_bytes = encoder.id_bytes

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            ids, _ = unpack_ids(batch["ids"], id_bytes)
            for chunk in np.array_split(ids, len(ids) // (1 << 20) + 1):
                counts += np.bincount(chunk, minlength=vocab_size)
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    ship_task_code()
    partial_counts_df = encoded_df.select("ids").mapInArrow(
        count_partition, "id long, n long"
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch with the document at which ``ids`` reach ``target_bytes``."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        while len(batch):
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["ids"]).to_numpy(), dtype=np.int64
            )
            n_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1, len(batch)
            )
            pending.append(batch[:n_rows])
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
            batch = batch[n_rows:]
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)


def _with_global_starts(shards_df: DataFrame) -> DataFrame:
    """Convert each shard's ``start`` from a partition-local token offset to a global one.

    The unpartitioned window only processes one row per write task.
    """
    totals_df = shards_df.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    offset = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    return shards_df.join(
        totals_df.select("part", offset.alias("earlier")), "part"
    ).select(
        "file",
        "n_documents",
        "n_tokens",
        (F.col("start") + F.col("earlier")).alias("start"),
    )
