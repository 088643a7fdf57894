"""Top-k dot product search between two blocks of sparse vectors with L2 norm at most 1.

Dot products are first approximated in single precision, using dense matrix multiplication for frequent features and
an inverted index for the rest. The few pairs that could reach the top k are then recomputed in double precision.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starsift.kernels.ranking import spans
from starsift.kernels.vectors import to_coo

# Chunk dimensions for the approximate pass, small enough to fit in the CPU cache.
_ROWS, _COLUMNS = 256, 2048
# A feature shared by more than this fraction of all pairs is cheaper to process as a dense column.
_DENSITY_THRESHOLD = 1 / 600
_MAX_DENSE_FEATURES = 384
# Width of a column segment. Only each segment's maximum is used to compute lower bounds.
_PEAK_COLUMNS = 128
# Number of candidate pairs buffered for exact scoring, and number of entries looked up per chunk.
_CHUNK_SIZE = 1 << 19


class Entries(NamedTuple):
    """The entries of `n_rows` sparse vectors in COO format, with zero-based feature indices."""

    n_rows: int
    rows: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def only(self, selector: np.ndarray | slice) -> "Entries":
        """Return the selected entries, leaving `n_rows` unchanged."""
        return Entries(
            self.n_rows,
            self.rows[selector],
            self.features[selector],
            self.weights[selector],
        )

    def cells(self) -> np.ndarray:
        """Pack each entry's row and feature into a single int64 key."""
        return self.rows.astype(np.int64) << 32 | self.features

    def ordered(self) -> "Entries":
        """Return the entries sorted by row, then by feature."""
        return self.only(self.cells().argsort(kind="stable"))


def paired_dot_products(
    left: Entries, right: Entries, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each (`left_rows[i]`, `right_rows[i]`) pair. Both sides must be sorted by `ordered`."""
    offsets = np.searchsorted(left.rows, np.arange(left.n_rows + 1))
    right_keys = np.append(right.cells(), np.iinfo(np.int64).max)
    order = np.argsort(right_rows, kind="stable")
    products = np.zeros(len(left_rows))
    row_nnz = np.diff(offsets)[left_rows]
    for chunk in np.split(
        order, np.flatnonzero(np.diff(np.cumsum(row_nnz[order]) // _CHUNK_SIZE)) + 1
    ):
        left_idx = spans(offsets[left_rows[chunk]], row_nnz[chunk])
        pair_idx = np.arange(len(chunk)).repeat(row_nnz[chunk])
        lookup_keys = (right_rows[chunk].astype(np.int64) << 32)[
            pair_idx
        ] | left.features[left_idx]
        right_idx = np.searchsorted(right_keys, lookup_keys)
        matched = right_keys[right_idx] == lookup_keys
        products[chunk] = np.bincount(
            pair_idx[matched],
            left.weights[left_idx[matched]] * right.weights[right_idx[matched]],
            len(chunk),
        )
    return products


def _intersect_features(left: pa.Table, right: pa.Table) -> tuple[Entries, Entries]:
    """Return each block's entries for the features present in both blocks, reindexed from 0."""
    sides = [
        Entries(len(block), *to_coo(block["vector"].combine_chunks()))
        for block in (left, right)
    ]
    encoded = pa.array(
        np.concatenate([side.features for side in sides])
    ).dictionary_encode()
    feature_ranks = encoded.dictionary.to_numpy().argsort().argsort()
    codes_by_side = np.split(
        feature_ranks[encoded.indices.to_numpy()], [len(sides[0].rows)]
    )
    is_shared = np.logical_and(
        *(np.bincount(codes, minlength=len(feature_ranks)) for codes in codes_by_side)
    )
    new_indices = np.cumsum(is_shared) - 1
    return tuple(
        side._replace(features=new_indices[codes]).only(is_shared[codes]).ordered()
        for side, codes in zip(sides, codes_by_side)
    )


def _rounding_error_bound(entries: Entries) -> np.ndarray:
    """Return a per-row upper bound on the rounding error of the single-precision dot products."""
    return (np.bincount(entries.rows, minlength=entries.n_rows) + 4) * float(
        np.finfo(np.float32).eps
    )


def _iter_row_chunks(
    entries: Entries, dense_columns: np.ndarray, step: int
) -> Iterator[tuple[slice, np.ndarray, Entries]]:
    """Yield (row slice, dense matrix, remaining sparse entries) for each chunk of `step` rows.

    `dense_columns` maps each feature to its column in the dense matrix, or to -1 if it stays sparse.
    """
    n_columns = dense_columns.max(initial=-1) + 1
    for start, stop in pairwise([*range(0, entries.n_rows, step), entries.n_rows]):
        _, rows, features, weights = entries.only(
            slice(*np.searchsorted(entries.rows, [start, stop]))
        )
        chunk = Entries(
            stop - start, rows - start, features, weights.astype(np.float32)
        )
        matrix = np.zeros((chunk.n_rows, n_columns), np.float32)
        is_dense = dense_columns[features] >= 0
        matrix[chunk.rows[is_dense], dense_columns[features[is_dense]]] = chunk.weights[
            is_dense
        ]
        yield slice(start, stop), matrix, chunk.only(~is_dense)


def _approximate_dot_products(
    left: Entries, right: Entries
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield (left slice, right slice, single-precision dot products) for every pair of row chunks."""
    n_pairs = np.bincount(left.features) * np.bincount(right.features)
    dense_features = np.argsort(-n_pairs)[:_MAX_DENSE_FEATURES]
    dense_features = dense_features[
        n_pairs[dense_features] > _DENSITY_THRESHOLD * left.n_rows * right.n_rows
    ]
    dense_columns = np.full(len(n_pairs), -1)
    dense_columns[dense_features] = np.arange(len(dense_features))

    left_chunks = list(_iter_row_chunks(left, dense_columns, _ROWS))
    for right_slice, right_dense, postings in _iter_row_chunks(
        right, dense_columns, _COLUMNS
    ):
        postings = postings.only(np.argsort(postings.features))
        posting_counts = np.bincount(postings.features, minlength=len(dense_columns))
        posting_starts = np.cumsum(posting_counts) - posting_counts
        for left_slice, left_dense, left_sparse in left_chunks:
            scores = left_dense @ right_dense.T
            match_counts = posting_counts[left_sparse.features]
            match_indices = spans(posting_starts[left_sparse.features], match_counts)
            flat_indices = (left_sparse.rows * postings.n_rows).repeat(
                match_counts
            ) + postings.rows.take(match_indices)
            np.add.at(
                scores.ravel(),
                flat_indices,
                left_sparse.weights.repeat(match_counts)
                * postings.weights.take(match_indices),
            )
            yield left_slice, right_slice, scores


def kth_product_lower_bounds(block: pa.Table, k: int) -> np.ndarray:
    """Return a lower bound on each vector's k-th largest dot product with the other vectors in its block."""
    entries = _intersect_features(block, block)[0]
    top_scores = np.zeros((len(block), k + 1), np.float32)
    # Track k + 1 scores because one may be the vector's dot product with itself.
    for row_slice, _, scores in _approximate_dot_products(entries, entries):
        segment_maxima = np.maximum.reduceat(
            scores, np.arange(0, scores.shape[1], _PEAK_COLUMNS), axis=1
        )
        top_scores[row_slice] = np.sort(
            np.hstack([top_scores[row_slice], segment_maxima])
        )[:, -k - 1 :]
    return top_scores.min(axis=1) - _rounding_error_bound(entries)


def _candidate_pairs(
    left: Entries, right: Entries, thresholds: list[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield batches of (left rows, right rows) whose dot product is positive and may exceed either row's threshold."""
    left_cutoffs, right_cutoffs = (
        np.float32(np.maximum(threshold - _rounding_error_bound(side), 0))
        for threshold, side in zip(thresholds, (left, right))
    )
    buffer, n_buffered = [], 0
    for left_slice, right_slice, scores in _approximate_dot_products(left, right):
        flat_indices = np.flatnonzero(
            (scores > left_cutoffs[left_slice, None])
            | (scores > right_cutoffs[right_slice])
        )
        buffer.append(
            np.array(np.divmod(flat_indices, scores.shape[1]))
            + [[left_slice.start], [right_slice.start]]
        )
        n_buffered += len(flat_indices)
        if n_buffered >= _CHUNK_SIZE:
            yield np.hstack(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.hstack(buffer)


def top_k_neighbours_between_blocks(
    left: pa.Table, right: pa.Table, k: int, scale: float, bidirectional: bool
) -> Iterator[pa.RecordBatch]:
    """Yield a superset of each left vector's top `k` right neighbours as (id, neighbour_id, similarity) batches.

    Blocks have the columns id, vector and bar, and are sorted by id. Only similarities above a vector's `bar`
    (score threshold) are returned. If `bidirectional`, each right vector's top left neighbours are included too.
    Otherwise `left` and `right` must be the same block.
    """
    sides = _intersect_features(left, right)
    thresholds = [block["bar"].to_numpy() for block in (left, right)]
    ids = [block["id"].combine_chunks() for block in (left, right)]
    for candidates in _candidate_pairs(*sides, thresholds):
        pairs = (
            candidates
            if bidirectional
            else candidates[:, candidates[0] != candidates[1]]
        )
        products = paired_dot_products(*sides, *pairs)
        sort_keys = -np.floor(products * scale + 0.5)
        for src, dst in [(0, 1), (1, 0)] if bidirectional else [(0, 1)]:
            selected = np.flatnonzero(products > thresholds[src][pairs[src]])
            selected = selected[
                np.lexsort(
                    (pairs[dst, selected], sort_keys[selected], pairs[src, selected])
                )
            ]
            selected = selected[
                np.arange(len(selected))
                - np.searchsorted(pairs[src, selected], pairs[src, selected])
                < k
            ]
            columns = [
                ids[src].take(pairs[src, selected]),
                ids[dst].take(pairs[dst, selected]),
                pa.array(products[selected]),
            ]
            yield pa.record_batch(columns, ["id", "neighbour_id", "similarity"])
