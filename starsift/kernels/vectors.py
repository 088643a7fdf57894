"""Arithmetic on a batch of sparse vectors, each stored as a map from ascending feature indices to weights."""

import numpy as np
import pyarrow as pa


def row_offsets(rows: np.ndarray, n_rows: int) -> pa.Array:
    """Build Arrow list or map offsets from the ascending row indices of the entries."""
    return pa.array(np.searchsorted(rows, np.arange(n_rows + 1)), pa.int32())


def to_coo(vectors: pa.MapArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert sparse vectors to COO format: (rows, features, weights)."""
    offsets = vectors.offsets.to_numpy()
    entry_slice = slice(offsets[0], offsets[-1])
    rows = np.repeat(np.arange(len(vectors)), np.diff(offsets))
    return (
        rows,
        vectors.keys.to_numpy()[entry_slice],
        vectors.items.to_numpy()[entry_slice],
    )


def _from_coo(
    n_rows: int, rows: np.ndarray, features: np.ndarray, weights: np.ndarray
) -> pa.MapArray:
    """Build sparse vectors from unsorted COO entries, summing duplicates and dropping zeros."""
    flat_indices = rows * (features.max(initial=0) + 1) + features
    order = np.argsort(flat_indices, kind="stable")
    group_starts = np.flatnonzero(np.diff(flat_indices[order], prepend=-1))
    sums = np.add.reduceat(weights[order], group_starts)
    nonzero_indices = order[group_starts][sums != 0]
    return pa.MapArray.from_arrays(
        row_offsets(rows[nonzero_indices], n_rows),
        features[nonzero_indices],
        sums[sums != 0],
    )


def mix(starts: pa.MapArray, ends: pa.MapArray, gaps: pa.Array) -> pa.MapArray:
    """Linearly interpolate each row as `(1 - gap) * start + gap * end`."""
    operands = (to_coo(starts), 1 - gaps.to_numpy()), (to_coo(ends), gaps.to_numpy())
    scaled = [
        (rows, features, weights * factors[rows])
        for (rows, features, weights), factors in operands
    ]
    return _from_coo(len(gaps), *map(np.concatenate, zip(*scaled)))


def project(
    vectors: pa.MapArray, features: np.ndarray, columns: np.ndarray, scales: np.ndarray
) -> pa.MapArray:
    """Project vectors by multiplying the weight of `features[i]` by `scales[i]` and adding it to `columns[i]`.

    `features` must be sorted and include every feature in `vectors`.
    """
    rows, entry_features, weights = to_coo(vectors)
    encoded = pa.array(entry_features).dictionary_encode()
    indices = np.searchsorted(features, encoded.dictionary)[encoded.indices]
    return _from_coo(len(vectors), rows, columns[indices], weights * scales[indices])


def as_ml_vectors(vectors: pa.MapArray, size: int) -> pa.StructArray:
    """Convert vectors to the struct representation of MLlib sparse vectors."""
    fields = {
        "type": np.zeros(len(vectors), np.int8),
        "size": np.full(len(vectors), size, np.int32),
        "indices": pa.ListArray.from_arrays(
            vectors.offsets, vectors.keys.cast(pa.int32())
        ),
        "values": pa.ListArray.from_arrays(vectors.offsets, vectors.items),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
