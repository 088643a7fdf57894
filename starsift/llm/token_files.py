"""Write and read a corpus as compressed token ids.

A store is a directory containing `shards/`, the binary files, and `index/`, a Parquet table that is written last.
Documents are range-partitioned by id, and each partition's task writes its shards in order, with this layout:

    "SIFTANS2", u32 partition, u32 document count, u64 token offset in partition,   (big-endian)
    u64 token count, i64 min doc_id, i64 max doc_id
    per document: i64 doc_id, u8 null flag for doc_id, u32 token count              (little-endian)
    u32 CRC-32 of all the above
    the documents' token ids as one `rans` stream
    a line feed

The index has one row per shard, with its file, partition, token count and doc_id range. As a result, no task waits
for another's output size, texts are tokenized only once, and a reader opens only the shards that it needs.
Shards are written with Spark's text writer, one record per file, because its commit protocol discards the output
of failed tasks on any storage system. This is why they have a `.txt` extension.
"""

import struct
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import rans
from starsift.llm.batches import from_byte_buffer, iter_slices, text_or_empty
from starsift.llm.tokens import ENCODE_BATCH_BYTES, ID_TYPE, Encoder, broadcast_encoder
from starsift.session import default_settings

# Target tokens per shard. A shard is closed at the end of the document that reaches this count.
TOKENS_PER_SHARD = 1 << 22

_MAGIC = b"SIFTANS2"
_HEADER_FORMAT = ">8sIIQQqq"
_HEADER_SIZE = struct.calcsize(_HEADER_FORMAT)
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("unnamed", "?"), ("n_tokens", "<u4")])
_INDEX_SCHEMA = (
    "file string, part bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint"
)
_FILE_NAME = "_metadata.file_name"


def _build_shards(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, shard_ids: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokenize a partition's documents and yield (document entries, token ids) for each shard."""
    entries = np.empty(0, _ENTRY_DTYPE)
    ids = np.empty(0, ID_TYPE)
    for batch in batches:
        for docs in (
            batch[row_slice]
            for row_slice in iter_slices(batch["text"], ENCODE_BATCH_BYTES)
        ):
            new_ids, lengths = encoder.encode(docs["text"], end_id)
            columns = [docs["doc_id"].fill_null(0), docs["doc_id"].is_null(), lengths]
            entries = np.append(entries, np.rec.fromarrays(columns, _ENTRY_DTYPE))
            ids = np.append(ids, new_ids)
            while len(ids) >= shard_ids:
                end_offsets = np.cumsum(entries["n_tokens"])
                last_index = np.searchsorted(end_offsets, shard_ids)
                yield entries[: last_index + 1], ids[: end_offsets[last_index]]
                entries = entries[last_index + 1 :]
                ids = ids[end_offsets[last_index] :]
    if len(ids):
        yield entries, ids


def _read_shard_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(f"{path}/shards")


def _header_field(offset: int, size: int) -> Column:
    return F.conv(F.hex(F.substring("content", offset + 1, size)), 16, -10).cast(
        "bigint"
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_file: str | None = None,
    shard_ids: int = TOKENS_PER_SHARD,
) -> None:
    """Tokenize each `text` in full and write its token ids, terminated by `end_id`, in ascending `doc_id` order.

    A null or empty text is stored as just `end_id`. All rows are written, including duplicates. Rows with the same
    id are ordered by text hash, and null ids sort last. Documents are never split, so a very long one produces a
    larger shard. Empty input gives an empty store, and other columns are ignored. An existing store is never
    overwritten.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_file)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for entries, ids in _build_shards(batches, encoder.value, end_id, shard_ids):
            non_null_doc_ids = entries["doc_id"][~entries["unnamed"]]
            int64_limits = np.iinfo(np.int64)
            id_range = non_null_doc_ids.min(
                initial=int64_limits.max
            ), non_null_doc_ids.max(initial=int64_limits.min)
            header = (
                struct.pack(
                    _HEADER_FORMAT,
                    _MAGIC,
                    partition_id,
                    len(entries),
                    token_offset,
                    len(ids),
                    *id_range,
                )
                + entries.tobytes()
            )
            yield pa.record_batch(
                {"shard": [rans.append_checksum(header) + rans.compress(ids)]}
            )
            token_offset += len(ids)

    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty())
    shards = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_partition, "shard binary")
    )
    writer = shards.select(F.col("shard").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    with default_settings(spark):
        writer.text(f"{path}/shards", compression="none", lineSep="\n")

    index = _read_shard_files(spark, path).select(
        F.col(_FILE_NAME).alias("file"),
        _header_field(8, 4).alias("part"),
        _header_field(24, 8).alias("n_tokens"),
        _header_field(32, 8).alias("first_doc_id"),
        _header_field(40, 8).alias("last_doc_id"),
    )
    index.write.parquet(f"{path}/index")


def _read_shard(
    shard: memoryview,
    partition_offsets: dict[int, int],
    id_range: tuple[int, int] | None,
) -> pa.RecordBatch:
    if len(shard) < _HEADER_SIZE or shard[: len(_MAGIC)] != _MAGIC:
        raise rans.CorruptDataError("a file among the shards is not a shard")
    _, partition_id, n_docs, token_offset, *_ = struct.unpack_from(
        _HEADER_FORMAT, shard
    )
    header, stream = rans.verify_checksum(
        shard,
        _HEADER_SIZE + n_docs * _ENTRY_DTYPE.itemsize,
        "a shard's list of documents",
    )
    entries = np.frombuffer(header, _ENTRY_DTYPE, offset=_HEADER_SIZE)
    offsets = np.append(0, np.cumsum(entries["n_tokens"], dtype=np.int64))
    if id_range:
        start, stop = np.searchsorted(entries["doc_id"][~entries["unnamed"]], id_range)
        entries = entries[start:stop]
        offsets = offsets[start : max(start, stop) + 1]

    ids = rans.decompress(stream, int(offsets[0]), int(offsets[-1]))
    return pa.record_batch(
        {
            "doc_id": pa.array(
                entries["doc_id"].copy(), mask=entries["unnamed"].copy()
            ),
            "start": partition_offsets[partition_id] + token_offset + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": from_byte_buffer(ids, (offsets - offsets[0]) * ID_TYPE.itemsize),
        }
    )


def read_token_files(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read the stored documents as (doc_id, start, n_tokens, ids), where `start` is the global token offset.

    If `id_range` is given, only documents whose doc_id is in that half-open range are decoded, and other shards
    are not opened. A missing or corrupt shard raises `CorruptDataError`.
    """
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    files = _read_shard_files(spark, path)
    # Collects only one row per task that wrote the store.
    partitions = sorted(
        index.groupBy("part")
        .agg(F.count("*").alias("n_shards"), F.sum("n_tokens").alias("size"))
        .collect()
    )
    partition_offsets = dict(
        zip(
            (row.part for row in partitions),
            accumulate((row.size for row in partitions), initial=0),
        )
    )
    found = files.count()
    expected = sum(row.n_shards for row in partitions)
    if found != expected:
        raise rans.CorruptDataError(
            f"{path} has {found} shards, but its index lists {expected}"
        )
    if id_range:
        matching_shards = index.filter(
            (F.col("last_doc_id") >= id_range[0])
            & (F.col("first_doc_id") < id_range[1])
        )
        files = files.filter(
            F.col(_FILE_NAME).between(
                *matching_shards.agg(F.min("file"), F.max("file")).first()
            )
        )

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["content"]:
                yield _read_shard(
                    memoryview(shard.as_py()), partition_offsets, id_range
                )

    return files.select("content").mapInArrow(
        decode_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
