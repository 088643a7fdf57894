"""Random forest kernels for one block of sparse rows, reading only the features that the trees split on.

A forest is a table of *nodes*. Node `t` is the root of tree `t`. Every other node receives, at its `level`,
the rows of its `parent` whose `feature` falls in its `bin` or a higher one; the other rows stay in the parent.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.kernels.ranking import spans

# Weights are binned by their square root, which gives finer resolution where most weights lie.
N_BINS = 16
# A node's split, with the label counts of the rows that it sends to the child.
SPLIT_DTYPE = np.dtype(
    [("parent", int), ("feature", int), ("bin", int), ("n0", float), ("n1", float)]
)

TreeNodes = Mapping[str, np.ndarray]

# A feature and its bin are bit-packed into one integer. This width keeps different features over `N_BINS` apart.
_BIN_BITS = 5
_COUNT_BITS = 4
_MIN_GAIN = 1e-9
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]) * 2.0**32
).astype(np.uint32)
# The increment and the multipliers of the SplitMix64 generator.
_SPLITMIX_CONSTANTS = tuple(
    map(np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
)


def bootstrap_counts(keys: np.ndarray, tree_ids: np.ndarray) -> np.ndarray:
    """Return each row's count in a tree's bootstrap sample: a Poisson(1) draw seeded by the row key and tree id."""
    hashes = keys.view(np.uint64) + tree_ids.astype(np.uint64) * _SPLITMIX_CONSTANTS[0]
    hashes = (hashes ^ (hashes >> 30)) * _SPLITMIX_CONSTANTS[1]
    hashes = (hashes ^ (hashes >> 27)) * _SPLITMIX_CONSTANTS[2]
    draws = (hashes >> 32).astype(np.uint32)
    return sum(
        (draws > threshold).view(np.int8) for threshold in _POISSON_CDF_THRESHOLDS
    ).astype(np.int64)


def bin_weights(weights: np.ndarray) -> np.ndarray:
    """Return the 1-based bin of each non-zero weight."""
    return np.ceil(np.sqrt(weights) * N_BINS).clip(1, N_BINS).astype(np.int8)


class Postings(NamedTuple):
    """Inverted index from features to rows. `features` is sorted, and the postings of the n-th start at `starts[n]`.

    Each posting has a row index in `rows`, and its feature index n bit-packed with its bin in `cells`.
    """

    n_rows: int
    features: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Postings":
        """Build the index from a table with the list columns `features` and `weights`."""
        flat_features = pc.list_flatten(table["features"])
        features = flat_features.unique().sort()
        codes = pc.index_in(flat_features, features).to_numpy()
        order = codes.astype(np.min_scalar_type(len(features))).argsort(kind="stable")
        rows = np.arange(len(table), dtype=np.int32).repeat(
            pc.list_value_length(table["features"]).fill_null(0)
        )
        cells = codes << _BIN_BITS | bin_weights(
            pc.list_flatten(table["weights"]).to_numpy()
        )
        starts = np.cumulative_sum(np.bincount(codes), include_initial=True)
        return cls(len(table), features.to_numpy(), starts, rows[order], cells[order])

    def holders(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the posting count of each of `features`, and the indices of those postings in `rows` and `cells`."""
        starts, ends = (
            self.starts[self.features.searchsorted(features, side)]
            for side in ("left", "right")
        )
        return ends - starts, spans(starts, ends - starts)

    def route(self, nodes: TreeNodes) -> np.ndarray:
        """Return the id of the node that each row ends in, as an array of shape (n_trees, n_rows)."""
        level_bounds = np.searchsorted(
            nodes["level"], np.arange(nodes["level"][-1] + 2)
        )
        n_trees = level_bounds[0]
        n_nodes = len(nodes["level"])
        assignments = np.repeat(np.arange(n_trees, dtype=np.int32), self.n_rows)
        # Group nodes by (level, tree, feature), so each group needs only one postings lookup.
        is_group_start = np.diff(
            [nodes[name] for name in ("level", "tree", "feature")], prepend=-2
        ).any(axis=0)
        group_starts = np.flatnonzero(is_group_start)
        features = nodes["feature"][group_starts]
        offsets = nodes["tree"][group_starts] * self.n_rows
        codes, ends = (
            self.features.searchsorted(features, side) for side in ("left", "right")
        )
        thresholds = (
            np.where(codes < ends, codes, -1)[is_group_start.cumsum() - 1] << _BIN_BITS
            | nodes["bin"]
        )
        # Per node: its latest child, and the minimum packed (feature, bin) value that routes a row to that child.
        child_of, threshold_of = np.full((2, n_nodes), -N_BINS, np.int32)
        for (start, end), group_bounds in zip(
            pairwise(level_bounds), pairwise(group_starts.searchsorted(level_bounds))
        ):
            parents = nodes["parent"][start:end]
            child_of[parents], threshold_of[parents] = (
                np.arange(start, end),
                thresholds[start:end],
            )

            counts, posting_idx = self.holders(features[slice(*group_bounds)])
            flat_idx = offsets[slice(*group_bounds)].repeat(counts) + self.rows.take(
                posting_idx
            )
            node_ids = assignments.take(flat_idx)
            matched = np.flatnonzero(
                (self.cells.take(posting_idx) - threshold_of.take(node_ids)).view(
                    np.uint32
                )
                < N_BINS
            )
            assignments[flat_idx.take(matched)] = child_of.take(node_ids.take(matched))
        return assignments.reshape(n_trees, self.n_rows)


class TrainingBlock(NamedTuple):
    """A block of training rows, each with its bootstrap sampling key, label and fold."""

    keys: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    postings: Postings


class SplitSearch(NamedTuple):
    """Split search for one level of a tree group: sorted (tree, feature) candidates and the open nodes' label counts.

    Tree ids are 0-based within the group; add `first_tree` to get the id in the forest.
    """

    tried: np.ndarray
    open_branches: np.ndarray
    open_sizes: np.ndarray
    min_leaf: int
    held_out: int
    first_tree: int


def count_root_labels(
    block: TrainingBlock, n_trees: int, held_out_fold: int
) -> np.ndarray:
    """Return the bootstrap counts of both labels for each tree, excluding the rows in `held_out_fold`."""
    keys_by_label = [
        block.keys[(block.folds != held_out_fold) & (block.labels == label)]
        for label in (0, 1)
    ]
    return np.array(
        [
            [bootstrap_counts(keys, tree).sum() for keys in keys_by_label]
            for tree in np.arange(n_trees)[:, None]
        ]
    )


def _iter_tree_batches(
    nodes: TreeNodes, batch_size: int
) -> Iterator[tuple[np.ndarray, TreeNodes]]:
    """Yield batches of `batch_size` trees as (original node ids, nodes reindexed as a standalone forest)."""
    batch_ids = nodes["tree"] // batch_size
    order = batch_ids.astype(np.min_scalar_type(batch_ids.max())).argsort(kind="stable")
    local_ids = np.empty_like(batch_ids)
    for node_ids in np.split(order, np.bincount(batch_ids).cumsum()[:-1]):
        local_ids[node_ids] = np.arange(len(node_ids))
        batch = {name: column[node_ids] for name, column in nodes.items()}
        yield node_ids, {
            **batch,
            "tree": batch["tree"] - batch["tree"][0],
            "parent": local_ids[batch["parent"]],
        }


def _group_starts(sorted_keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_keys, prepend=-1) != 0)


def build_feature_histograms(
    block: TrainingBlock, nodes: TreeNodes, search: SplitSearch, batch_size: int
) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """Yield (first tree id, histogram of the open nodes) for each batch of `batch_size` trees.

    A histogram holds sorted keys that pack (node, index in `search.tried`, bin, label), and their bootstrap counts.
    """
    is_open = np.zeros(len(nodes["tree"]), bool)
    is_open[search.open_branches] = True
    (trees, features), is_train = search.tried.T.copy(), block.folds != search.held_out
    for node_ids, subforest in _iter_tree_batches(nodes, batch_size):
        candidates = np.arange(
            *trees.searchsorted([node_ids[0], node_ids[0] + batch_size])
        )
        n_postings, posting_idx = block.postings.holders(features[candidates])
        if not len(posting_idx):
            continue
        rows = block.postings.rows.take(posting_idx).astype(np.intp)
        tree = trees[candidates].repeat(n_postings)
        node = node_ids.take(
            block.postings.route(subforest).take(
                (tree - node_ids[0]) * len(block.keys) + rows
            )
        )
        counts = bootstrap_counts(block.keys.take(rows), search.first_tree + tree)
        bins = block.postings.cells.take(posting_idx) & (1 << _BIN_BITS) - 1
        keys = (
            (node * len(trees) + candidates.repeat(n_postings)) << _BIN_BITS + 1
            | bins << 1
            | block.labels.take(rows)
        )
        # Pack the counts into the low bits, because a plain sort is several times faster than argsort.
        packed = (keys << _COUNT_BITS | counts).compress(
            (counts > 0) & is_open.take(node) & is_train.take(rows)
        )
        packed.sort()
        starts = _group_starts(packed >> _COUNT_BITS)
        sums = np.add.reduceat(packed & (1 << _COUNT_BITS) - 1, starts)
        yield int(node_ids[0]), (
            packed[starts] >> _COUNT_BITS,
            sums.astype(np.min_scalar_type(sums.max(initial=0))),
        )


def find_best_splits(
    histograms: Sequence[tuple[np.ndarray, np.ndarray]], search: SplitSearch
) -> np.ndarray:
    """Return each node's best split by Gini gain as `SPLIT_DTYPE` records; ties go to the higher feature and bin."""
    keys, counts = map(np.concatenate, zip(*histograms))
    order = keys.argsort(kind="stable")
    keys, counts = keys[order], counts[order].astype(np.int64)
    bin_starts = _group_starts(keys >> 1)
    feature_starts = _group_starts(keys >> _BIN_BITS + 1)
    feature_keys, bins = np.divmod(keys[bin_starts] >> 1, 1 << _BIN_BITS)
    (node, candidates), is_first_bin = (
        np.divmod(feature_keys, len(search.tried)),
        np.diff(feature_keys, prepend=-1) != 0,
    )
    feature_ends = np.append(feature_starts, len(keys))[is_first_bin.cumsum()]
    prefix_sums = (
        np.cumulative_sum(counts * (keys & 1 == label), include_initial=True)
        for label in (0, 1)
    )
    n0, n1 = (
        (sums[feature_ends] - sums[bin_starts]).astype(float) for sums in prefix_sums
    )

    node_starts = _group_starts(node)
    n_splits = np.diff(node_starts, append=len(node))
    total0, total1 = search.open_sizes[
        search.open_branches.searchsorted(node[node_starts])
    ].T.repeat(n_splits, axis=1)
    n_left = total0 + total1 - n0 - n1
    gains = (
        total0 * total1 / (total0 + total1)
        - n0 * n1 / (n0 + n1)
        - (total0 - n0) * (total1 - n1) / np.maximum(n_left, 1)
    )
    gains *= np.minimum(n0 + n1, n_left) >= search.min_leaf
    best = np.flatnonzero(
        (gains == np.maximum.reduceat(gains, node_starts).repeat(n_splits))
        & (gains > _MIN_GAIN)
    )
    best = best[np.diff(node[best], append=-1) != 0]
    # Place the threshold midway between two adjacent non-empty bins.
    thresholds = (bins[best] + np.where(is_first_bin[best], 0, bins[best - 1]) + 1) // 2
    return np.rec.fromarrays(
        [node[best], search.tried[candidates[best], 1], thresholds, n0[best], n1[best]],
        SPLIT_DTYPE,
    )


def sum_leaf_values(
    postings: Postings, nodes: TreeNodes, values: np.ndarray
) -> np.ndarray:
    """Sum each row's leaf values over all trees, mapping `values` (n_outputs, n_nodes) to (n_rows, n_outputs)."""
    assignments = postings.route(nodes)
    # Most rows stay at the root in most trees, so start from the sum over the roots and correct only the others.
    trees, rows = np.nonzero(assignments >= len(assignments))
    leaves = assignments[trees, rows]
    sums = [
        value[: len(assignments)].sum()
        + np.bincount(rows, value[leaves] - value[trees], postings.n_rows)
        for value in values
    ]
    return np.stack(sums, axis=1)
