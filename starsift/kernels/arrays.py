"""Serialize arrays and tables to binary values, which Spark stores and passes to Python without per-element work."""

import io
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_BATCH_ROWS = 1 << 16


def pack_arrays(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialize the arrays in order, each with its dtype and shape."""
    stream = io.BytesIO()
    for array in arrays:
        np.save(stream, array, allow_pickle=False)
    return stream.getvalue()


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    """Deserialize the output of `pack_arrays`."""
    stream, arrays = io.BytesIO(packed), []
    while stream.tell() < len(packed):
        arrays.append(np.load(stream))
    return arrays


def slice_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield one or more consecutive slices, each at most `max_bytes` in size unless it holds a single value."""
    if len(values) < 2 or values.nbytes <= max_bytes:
        yield values
    else:
        yield from slice_by_bytes(values[: len(values) // 2], max_bytes)
        yield from slice_by_bytes(values[len(values) // 2 :], max_bytes)


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table and its schema as a compressed Arrow IPC stream."""
    stream = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(stream, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return stream.getvalue().to_pybytes()


def unpack_table(packed: pa.BinaryScalar) -> pa.Table:
    """Deserialize the output of `serialize_table`."""
    return pa.ipc.open_stream(
        packed.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def rebatch_table(table: pa.Table) -> pa.Table:
    """Split a table into record batches of at most `_BATCH_ROWS` rows, so Spark can consume it incrementally."""
    return pa.Table.from_batches(table.to_batches(_BATCH_ROWS), table.schema)
