"""Helpers for applying vectorized functions to a text column in slices of a few megabytes."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Target bytes of text that a task processes at once. A single text larger than this is not split.
SLICE_BYTES = 2 << 20


class _PickleByValue:
    """Wrapper that serializes a value and its class definition with cloudpickle, and unpickles as that value."""

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(text, F.lit("")).alias("text")


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of `texts` of about `target_bytes` bytes each."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    split_points = (
        np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // target_bytes)) + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str
) -> Column:
    """Apply `func` to slices of the `text` column in an Arrow UDF, treating nulls as empty strings."""

    def over_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[text_slice]) for text_slice in iter_slices(texts)]
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it into a later filter and evaluate it twice.
    return F.arrow_udf(over_slices, result_type).asNondeterministic()(
        text_or_empty(text)
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.record_batch(fields).to_struct_array()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words in `texts` in order, with the index of the text that contains each."""
    token_lists = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(token_lists.flatten(), "")
    return (
        token_lists.flatten().filter(is_word),
        pc.list_parent_indices(token_lists).filter(is_word).to_numpy(),
    )


def codes(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode `values` as zero-based integer codes, assigned in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def lookup_indices(value_set: pa.Array, distinct_values: pa.Array) -> np.ndarray:
    """Return the index of each of a slice's `distinct_values` in the much larger `value_set`, or -1 if missing.

    Building the hash table on the small array and probing with the large one is several times faster than the reverse.
    """
    matches = pc.index_in(value_set, distinct_values)
    indices = np.full(len(distinct_values), -1)
    indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
        matches.is_valid()
    ).to_numpy()
    return indices


def count_distinct(
    values: pa.Array, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Count the distinct values in each group."""
    return np.bincount(
        pc.unique(group_ids << 32 | codes(values)).to_numpy() >> 32, minlength=n_groups
    )


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and their offsets, including the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from `data` and `offsets` without copying the data. Inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
