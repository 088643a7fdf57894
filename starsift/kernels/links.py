"""Memory-bounded sparse matrix kernels: serialization, multiplication, and top-k selection per row of a product.

A *cell* is a (row, column) pair packed into one int64, so sorting by cell gives row-major order. A matrix is
*canonical* if its cells are sorted and unique, as returned by `Links.summed`.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starsift.kernels.arrays import serialize_table, unpack_table
from starsift.kernels.ranking import top_k_per_row, spans

# Batch sizes: the number of products computed at once, and the number of scores held in memory at once.
_PRODUCTS = 1 << 21
_SCORES = 1 << 18


class Links(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    cells: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> "Links":
        """Build a matrix from entries in the given order, dropping those with a negative row or column index."""
        return cls(rows.astype(np.int64) << 32 | columns, values).only(
            (rows >= 0) & (columns >= 0)
        )

    @classmethod
    def joined(cls, *parts: "Links") -> "Links":
        """Concatenate the entries of all `parts`."""
        return cls(
            *map(np.concatenate, zip((np.empty(0, np.int64), np.empty(0)), *parts))
        )

    @classmethod
    def unpack(cls, *packed: pa.BinaryScalar) -> "Links":
        """Deserialize and concatenate any number of chunks produced by `pack`."""
        tables = map(unpack_table, packed)
        return cls.joined(
            *(
                cls(table["gap"].to_numpy().cumsum(), table["value"].to_numpy())
                for table in tables
            )
        )

    @classmethod
    def total(cls, packed: Iterable[pa.BinaryScalar]) -> "Links":
        """Sum serialized chunks into a canonical matrix, deserializing only a few at a time."""
        parts, n_buffered = [], 0
        for chunk in packed:
            parts.append(cls.unpack(chunk))
            n_buffered += len(parts[-1].cells)
            if n_buffered > _PRODUCTS:
                parts = [cls.joined(*parts).summed()]
                n_buffered = 0
        return cls.joined(*parts).summed()

    def pack(self) -> bytes:
        """Serialize the entries with delta encoding, so sorted cells compress to a byte or two each."""
        return serialize_table(
            pa.table({"gap": np.diff(self.cells, prepend=0), "value": self.values})
        )

    @property
    def rows(self) -> np.ndarray:
        """The row index of each entry."""
        return self.cells >> 32

    @property
    def columns(self) -> np.ndarray:
        """The column index of each entry."""
        return self.cells & 0xFFFFFFFF

    def only(self, selector: np.ndarray | slice) -> "Links":
        """Select entries by boolean mask, index array or slice."""
        return Links(self.cells[selector], self.values[selector])

    def flipped(self) -> "Links":
        """Transpose the matrix without reordering its entries."""
        return Links(self.columns << 32 | self.rows, self.values)

    def summed(self) -> "Links":
        """Return the canonical form: entries sorted by cell, with duplicates summed."""
        cells, values = self.only(self.cells.argsort())
        group_starts = np.flatnonzero(np.diff(cells, prepend=-1))
        return Links(cells[group_starts], np.add.reduceat(values, group_starts))

    def merged(self, other: "Links") -> "Links":
        """Merge two canonical matrices with disjoint cells, preserving sort order."""
        positions = self.cells.searchsorted(other.cells)
        return Links(
            *(
                np.insert(existing, positions, added)
                for existing, added in zip(self, other)
            )
        )

    def starts(self, n_rows: int) -> np.ndarray:
        """Return the CSR row pointers (`indptr`) of a canonical matrix: each row's start, then the last row's end."""
        return self.cells.searchsorted(np.arange(n_rows + 1) << 32)

    def find(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up `cells` in a canonical matrix, returning the matches' indices in `cells` and in the matrix."""
        positions = self.cells.searchsorted(cells)
        in_bounds = np.flatnonzero(positions < len(self.cells))
        matched = in_bounds[self.cells[positions[in_bounds]] == cells[in_bounds]]
        return matched, positions[matched]

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return each entry's 0-based rank within its row by descending `keys`; ties keep their input order."""
        order = np.lexsort((-keys, self.rows))
        rows = self.rows[order]
        ranks = np.empty(len(order), np.int32)
        ranks[order] = np.arange(len(order)) - rows.searchsorted(rows)
        return ranks

    def pieces(self, block_ids: np.ndarray) -> pa.RecordBatch:
        """Partition the entries by `block_ids`, returning one serialized (_block, piece) row per block."""
        order = block_ids.argsort(kind="stable")
        unique_ids, starts = np.unique(block_ids[order], return_index=True)
        packed = [
            self.only(order[start:end]).pack()
            for start, end in pairwise([*starts, len(order)])
        ]
        return pa.record_batch(
            {
                "_block": unique_ids.astype(np.int32),
                "piece": pa.array(packed, pa.binary()),
            }
        )


def _batch_bounds(costs: np.ndarray, step: int) -> Iterator[tuple[int, int]]:
    """Return the (start, end) bounds of consecutive batches whose `costs` sum to about `step`."""
    return pairwise(
        [0, *(np.flatnonzero(np.diff(costs.cumsum() // step)) + 1), len(costs)]
    )


def _sparse_matmul(
    rows: np.ndarray,
    vias: np.ndarray,
    weights: np.ndarray,
    links: Links,
    indptr: np.ndarray,
) -> Links:
    """Multiply the COO matrix (`rows`, `vias`, `weights`) by `links`, where `vias` is the inner index."""
    lengths = indptr[vias + 1] - indptr[vias]
    gathered = links.only(spans(indptr[vias], lengths))
    return Links(
        (rows << 32).repeat(lengths) | gathered.columns,
        weights.repeat(lengths) * gathered.values,
    ).summed()


def column_dot_products(left: Links, right: Links, n_rows: int) -> Iterator[Links]:
    """Yield bounded-size partial sums of `left.T @ right`. `right` must be canonical."""
    left = left.only(left.columns.argsort())
    indptr = right.starts(n_rows)
    for bounds in _batch_bounds(np.diff(indptr)[left.rows], _PRODUCTS):
        batch = left.only(slice(*bounds))
        yield _sparse_matmul(batch.columns, batch.rows, batch.values, right, indptr)


def _iter_product_paths(
    cells: np.ndarray, weights: Links
) -> Iterator[tuple[np.ndarray, Links]]:
    """Join `cells` to the canonical `weights` on row, yielding bounded batches of (index in `cells`, lookup entry).

    For a cell (i, j) and a weight at (i, m), the lookup entry is at (m, j) and has the weight as its value.
    """
    rows = cells >> 32
    indptr = weights.starts(rows.max(initial=0) + 1)
    lengths = np.diff(indptr)[rows]
    for start, end in _batch_bounds(lengths, _SCORES):
        cell_idx = np.arange(start, end).repeat(lengths[start:end])
        row_weights = weights.only(spans(indptr[rows[start:end]], lengths[start:end]))
        yield cell_idx, Links(
            row_weights.columns << 32 | cells[cell_idx] & 0xFFFFFFFF, row_weights.values
        )


def masked_matmul(
    cells: np.ndarray, weights: Links, links: Links
) -> tuple[np.ndarray, np.ndarray]:
    """Evaluate `weights @ links` (both canonical) only at `cells`; return the populated cells' indices and values."""
    sums = np.zeros(len(cells))
    has_value = np.zeros(len(cells), bool)
    for cell_idx, lookups in _iter_product_paths(cells, weights):
        matched, positions = links.find(lookups.cells)
        np.add.at(
            sums, cell_idx[matched], lookups.values[matched] * links.values[positions]
        )
        has_value[cell_idx[matched]] = True
    return np.flatnonzero(has_value), sums[has_value]


def top_contributions(
    cells: np.ndarray,
    weights: Links,
    links: Links,
    indirect_weights: Links,
    scale: float,
) -> Links:
    """Find the largest term of `weights @ (links + indirect_weights @ links)` at each of `cells`.

    Returns (index in `cells`, inner index, term) entries. All three matrices must be canonical. Terms are
    compared after rounding to multiples of `1 / scale`, and ties go to the lowest inner index.
    """
    results = []
    for cell_idx, lookups in _iter_product_paths(cells, weights):
        link_values, (matched, positions) = np.zeros(len(cell_idx)), links.find(
            lookups.cells
        )
        link_values[matched] = links.values[positions]
        np.add.at(link_values, *masked_matmul(lookups.cells, indirect_weights, links))
        terms = Links.of(cell_idx, lookups.rows, lookups.values * link_values)
        results.append(
            terms.only(terms.places(np.floor(terms.values * scale + 0.5)) == 0)
        )
    return Links.joined(*results)


def range_products(
    rows: np.ndarray,
    weights: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    entries: Links,
) -> Iterator[Links]:
    """Yield bounded-size partial sums, grouped by `rows`, of each range `entries[start:end]` times its weight."""
    order = rows.argsort(kind="stable")
    for bounds in _batch_bounds((ends - starts)[order], _PRODUCTS):
        batch_idx = order[slice(*bounds)]
        lengths = ends[batch_idx] - starts[batch_idx]
        gathered = entries.only(spans(starts[batch_idx], lengths))
        terms = weights[batch_idx].repeat(lengths) * gathered.values
        yield Links.of(
            rows[batch_idx].repeat(lengths), gathered.columns, terms
        ).summed()


def column_pair_products(
    pairs: np.ndarray, left: Links, right: Links
) -> tuple[Links, Links]:
    """Return the co-occurrence count and dot product for each of the sorted (left column, right column) `pairs`.

    `right` must be canonical. Each left entry iterates over the smaller of two sets, the right entries in its row
    or the pairs of its column, and probes the other.
    """
    pair_index, (counts, dots) = Links(pairs, np.arange(len(pairs))), np.zeros(
        (2, len(pairs))
    )
    n_pairs = np.diff(pair_index.starts(left.columns.max(initial=0) + 1))[left.columns]
    n_right = np.diff(right.starts(left.rows.max(initial=0) + 1))[left.rows]
    by_row = left.only(n_right <= n_pairs)
    by_pair = left.only((0 < n_pairs) & (n_pairs < n_right))

    def accumulate(pair_idx: np.ndarray, terms: np.ndarray) -> None:
        np.add.at(counts, pair_idx, 1.0)
        np.add.at(dots, pair_idx, terms)

    for cell_idx, lookups in _iter_product_paths(by_row.cells, right):
        matched, positions = pair_index.find(lookups.flipped().cells)
        accumulate(
            positions, by_row.values[cell_idx[matched]] * lookups.values[matched]
        )
    for cell_idx, lookups in _iter_product_paths(by_pair.flipped().cells, pair_index):
        matched, positions = right.find(lookups.flipped().cells)
        accumulate(
            lookups.values[matched],
            by_pair.values[cell_idx[matched]] * right.values[positions],
        )
    return Links(pairs, counts).only(counts > 0), Links(pairs, dots).only(counts > 0)


def kth_score_lower_bounds(
    weights: Links, rated: Links, n_users: int, links: Links, k: int
) -> np.ndarray:
    """Return a lower bound on each user's k-th highest unrated score in `weights @ links`, or 0 if there are fewer.

    All three matrices must be canonical.
    """
    link_indptr = links.starts(weights.columns.max(initial=0) + 1)
    lower_bounds = np.zeros(n_users)
    weight_indptr = weights.starts(n_users)
    rated_indptr = rated.starts(n_users)
    for start, end in _batch_bounds(
        np.bincount(weights.rows, np.diff(link_indptr)[weights.columns], n_users),
        _SCORES,
    ):
        batch = weights.only(slice(weight_indptr[start], weight_indptr[end]))
        scores = _sparse_matmul(
            batch.rows, batch.columns, batch.values, links, link_indptr
        )
        excluded = rated.cells[rated_indptr[start] : rated_indptr[end]]
        positions = scores.cells.searchsorted(excluded)
        scores.values[positions[np.append(scores.cells, -1)[positions] == excluded]] = 0
        # Positive floats sort in the same order as their bit patterns, so one integer sort ranks all users' scores.
        scores = scores.only(scores.values > 0)
        ranked = np.sort(
            scores.rows << 32 | scores.values.astype(np.float32).view(np.int32)
        )
        offsets = ranked.searchsorted(np.arange(start, end + 1) << 32)
        eligible = np.flatnonzero(np.diff(offsets) >= k)
        lower_bounds[start + eligible] = np.nextafter(
            ranked[offsets[eligible + 1] - k].astype(np.int32).view(np.float32), 0
        )
    return lower_bounds


def top_k_scores(
    weights: Links, rated: Links, bars: np.ndarray, links: Links, k: int, scale: float
) -> Links:
    """Return each user's top `k` unrated scores in `weights @ links` that exceed the user's threshold in `bars`.

    All three matrices must be canonical and non-negative. Users are skipped if their score upper bound, computed
    from the row maxima of `links`, does not exceed their threshold.
    """
    if not len(links.cells):
        return links
    indptr = links.starts(
        max(weights.columns.max(initial=0), links.rows.max(initial=0)) + 1
    )
    lengths = np.diff(indptr)
    row_max = np.zeros(len(indptr) - 1)
    row_max[lengths > 0] = np.maximum.reduceat(links.values, indptr[:-1][lengths > 0])
    weights = weights.only(lengths[weights.columns] > 0)
    users = np.flatnonzero(
        np.bincount(weights.rows, weights.values * row_max[weights.columns], len(bars))
        > bars
    )

    has_links = (
        np.bincount(links.columns, minlength=rated.columns.max(initial=0) + 1) > 0
    )
    items = np.flatnonzero(has_links)
    item_index = has_links.cumsum() - 1
    columns = item_index[links.columns]
    rated = rated.only(has_links[rated.columns])
    # The longest rows are faster to add as dense arrays. Together they use no more memory than `links` does.
    dense_rows = {
        link_row: np.bincount(columns[row_slice], links.values[row_slice], len(items))
        for link_row in np.argsort(-lengths)[: len(columns) // len(items)].tolist()
        for row_slice in [slice(indptr[link_row], indptr[link_row + 1])]
    }

    weight_indptr, rated_indptr, indptr = (
        weights.starts(len(bars)).tolist(),
        rated.starts(len(bars)),
        indptr.tolist(),
    )
    weight_cols = weights.columns.tolist()
    weight_values = weights.values.tolist()
    excluded = item_index[rated.columns]
    results = []
    batch_size = max(1, _SCORES // len(items))
    score_buffer = np.empty((batch_size, len(items)))
    for start in range(0, len(users), batch_size):
        batch = users[start : start + batch_size]
        scores = score_buffer[: len(batch)]
        scores.fill(0)
        for user, user_scores in zip(batch.tolist(), scores):
            for i in range(weight_indptr[user], weight_indptr[user + 1]):
                link_row = weight_cols[i]
                if link_row in dense_rows:
                    user_scores += weight_values[i] * dense_rows[link_row]
                else:
                    row_slice = slice(indptr[link_row], indptr[link_row + 1])
                    np.add.at(
                        user_scores,
                        columns[row_slice],
                        weight_values[i] * links.values[row_slice],
                    )
        n_rated = rated_indptr[batch + 1] - rated_indptr[batch]
        scores[
            np.arange(len(batch)).repeat(n_rated),
            excluded[spans(rated_indptr[batch], n_rated)],
        ] = -np.inf
        row, column, _ = top_k_per_row(scores, k, bars[batch, None], scale)
        results.append(Links(batch[row] << 32 | items[column], scores[row, column]))
    return Links.joined(*results).summed()
