"""Random forests on sparse text vectors, grown one level per Spark job.

MLlib's trees densify every row to the vocabulary size, which is too expensive for text. Here rows are stored in bounded
blocks with an inverted index. Each block counts labels only for rows that contain a candidate feature, and a shuffle
groups the packed histograms by batch of trees to select each node's split.

All nodes on one level of a tree share the same random feature subset. Each review still sees an independent
sample at every split on its path, so its prediction has the same distribution as with per-node sampling.

A tree depends only on the seed, its index and the rows, so trees can be grown, stored and applied in groups
sized to fit in memory without changing the forest. A group that gets too large checkpoints half of its trees
with their frontier, and they resume from that level later.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.labels import predicted_label
from starsift.kernels.arrays import pack_arrays
from starsift.kernels.forest import (
    SPLIT_DTYPE,
    TrainingBlock,
    Postings,
    SplitSearch,
    find_best_splits,
    sum_leaf_values,
    build_feature_histograms,
    count_root_labels,
)
from starsift.operators.distribute import Blocks
from starsift.operators.lanes import PACKED, Lanes
from starsift.sources.scratch import materialize
from starsift.sources.workspace import Workspace

# Node limit for a group of trees that are grown or applied together. Nodes are broadcast, at about 50 bytes each.
GROUP_BRANCHES = 2_000_000
# Non-zero weights per block of rows, at 8 bytes each.
BLOCK_ENTRIES = 4_000_000
NO_FOLD = -1

_MIN_TASK_ROWS = 5_000
# Number of (row, tree) pairs routed per batch, small enough to fit in the CPU cache.
_PLACES = 1 << 19
# In a checkpointed group, the current label counts of each splittable node; zero for all other nodes.
_FRONTIER_COLUMNS = ["open0", "open1"]


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. `max_features` defaults to the square root of the number of features."""

    n_trees: int = 300
    max_depth: int = 30
    min_leaf: int = 1
    min_split: int = 2
    max_features: int | None = None


# The two configurations in the model study: deep trees with tiny leaves, and many shallow ones with large leaves.
DEFAULT_FOREST = ForestSettings()
TUNED_FOREST = ForestSettings(
    n_trees=500, max_depth=10, min_leaf=125, min_split=200, max_features=10
)


def get_routing_arrays(nodes: pd.DataFrame) -> dict[str, np.ndarray]:
    """Return the node columns needed to route a row through the trees, as NumPy arrays."""
    return {
        name: nodes[name].to_numpy()
        for name in ("tree", "level", "parent", "feature", "bin")
    }


def leaf_sums(trees_bc: Broadcast) -> Column:
    """Given broadcast routing arrays and per-node value arrays, sum each value array over the leaves `vector` reaches."""

    @F.arrow_udf("array<double>")
    def sum_leaves(features: pa.Array, weights: pa.Array) -> pa.Array:
        sums = sum_leaf_values(
            Postings.of(pa.table({"features": features, "weights": weights})),
            *trees_bc.value,
        )
        return pa.ListArray.from_arrays(
            np.arange(len(sums) + 1, dtype=np.int32) * sums.shape[1], sums.ravel()
        )

    return sum_leaves(F.map_keys("vector"), F.map_values("vector"))


def _compute_node_votes(nodes: pd.DataFrame, settings: ForestSettings) -> np.ndarray:
    """Return each node's contribution to the forest's probability. Pruned nodes inherit their parent's value."""
    initial_counts = nodes[["n0", "n1"]].to_numpy()
    parent = nodes.parent.to_numpy()
    levels = [
        node_ids
        for level, node_ids in sorted(nodes.groupby("level").indices.items())
        if level >= 0
    ]
    counts = initial_counts.copy()
    is_retained = (nodes.level < 0).to_numpy(copy=True)
    for node_ids in levels[: settings.max_depth]:
        child_ids = node_ids[
            is_retained[parent[node_ids]]
            & (counts[parent[node_ids]].sum(axis=1) >= settings.min_split)
        ]
        is_retained[child_ids] = True
        counts[parent[child_ids]] -= initial_counts[child_ids]
    total = counts.sum(axis=1)
    values = np.divide(
        counts[:, 1], total, out=np.full(len(total), 0.5), where=total > 0
    )
    for node_ids in levels:
        values[node_ids] = np.where(
            is_retained[node_ids], values[node_ids], values[parent[node_ids]]
        )
    return (
        values
        * (nodes.first_tree + nodes.tree < settings.n_trees).to_numpy()
        / settings.n_trees
    )


@dataclass(frozen=True, eq=False)
class Forest:
    """A random forest stored as a table of nodes (branch, tree, level, parent, feature, bin) with label counts (n0, n1).

    Nodes (`branch`) and trees are indexed from 0 within each tree group, which is identified by its `first_tree`.
    """

    branches: DataFrame

    @cached_property
    def _groups(self) -> list[tuple[int, int, int]]:
        """(first_tree, number of trees, depth) of each group."""
        return sorted(
            self.branches.groupBy("first_tree")
            .agg(F.max("tree") + 1, F.max("level") + 1)
            .collect()
        )

    @property
    def size(self) -> ForestSettings:
        """The number of trees and their maximum depth."""
        _, n_trees, depths = zip(*self._groups)
        return ForestSettings(sum(n_trees), max(depths))

    def group(self, first_tree: int) -> pd.DataFrame:
        """Collect the nodes of one tree group to the driver."""
        return (
            self.branches.where(F.col("first_tree") == first_tree)
            .toArrow()
            .sort_by("branch")
            .to_pandas()
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the trees' mean `probability` of class 1, and the `prediction`, to rows with a `vector`."""
        scored = self.with_probabilities(df, [self.size]).withColumn(
            "probability", F.col("probabilities")[0]
        )
        return scored.withColumn(
            "prediction", predicted_label(F.col("probability"))
        ).drop("probabilities")

    def with_probabilities(
        self, df: DataFrame, param_grid: Sequence[ForestSettings]
    ) -> DataFrame:
        """Add a `probabilities` array, pruning to each `param_grid` entry's tree count, depth and `min_split`.

        Each value exactly matches a forest grown with those settings, so tuning them needs only one fit.
        Tree groups are broadcast one at a time.
        """
        df = df.withColumn("probabilities", F.array_repeat(F.lit(0.0), len(param_grid)))
        for first_tree, _, _ in self._groups:
            nodes = self.group(first_tree)
            votes = [_compute_node_votes(nodes, settings) for settings in param_grid]
            trees_bc = df.sparkSession.sparkContext.broadcast(
                (get_routing_arrays(nodes), votes)
            )
            df = df.withColumn(
                "probabilities",
                F.zip_with("probabilities", leaf_sums(trees_bc), lambda a, b: a + b),
            )
            if first_tree < self._groups[-1][0]:
                df = materialize(df)
                trees_bc.destroy()
        # Round so that ties at 0.5 do not depend on summation order.
        return df.withColumn(
            "probabilities",
            F.transform("probabilities", lambda total: F.round(total, 12)),
        )

    def save(self, folder: Workspace) -> "Forest":
        """Save the model as the `forest` table, and return the reloaded model."""
        return Forest(folder.save("forest", self.branches))

    @staticmethod
    def load(folder: Workspace) -> "Forest":
        """Load a forest written by `save`."""
        return Forest(folder.load("forest"))


class _TreeGroupState:
    """Training state of a tree group: its nodes, their current label counts, and which can still split."""

    def __init__(
        self, settings: ForestSettings, holdout_fold: int, state: pd.DataFrame
    ):
        self.settings = settings
        self.held_out = holdout_fold
        self.first_tree = int(state.first_tree.iloc[0])
        self.newest = self.branches = state.drop(
            columns=["first_tree", *_FRONTIER_COLUMNS]
        ).reset_index(drop=True)
        self.open_sizes = self._splittable(state[_FRONTIER_COLUMNS].to_numpy())

    @property
    def most_branches_after_split(self) -> int:
        """The node count if every frontier node splits."""
        return len(self.branches) + np.count_nonzero(self.open_sizes[:, 0])

    def state(self) -> pd.DataFrame:
        """Return a snapshot of the nodes and frontier from which training can resume."""
        return self.branches.assign(
            first_tree=self.first_tree,
            **dict(zip(_FRONTIER_COLUMNS, self.open_sizes.T)),
        )

    def _splittable(self, sizes: np.ndarray) -> np.ndarray:
        min_samples = max(self.settings.min_split, 2 * self.settings.min_leaf)
        return (
            sizes
            * ((sizes.min(axis=1) > 0) & (sizes.sum(axis=1) >= min_samples))[:, None]
        )

    def tried(self, level: int, n_features: int, seed: int) -> np.ndarray:
        """Return a level's sorted (tree, feature) candidates. Each sample depends only on the seed, tree and level."""
        trees = (
            np.unique(self.branches.tree[self.open_sizes[:, 0] > 0])
            if level < self.settings.max_depth
            else []
        )
        sample_size = min(
            self.settings.max_features or math.isqrt(n_features), n_features
        )
        rngs = (
            np.random.default_rng([seed, self.first_tree + tree, level])
            for tree in trees
        )
        samples = [
            np.sort(rng.choice(n_features, sample_size, replace=False)) for rng in rngs
        ]
        return np.column_stack(
            [np.repeat(trees, sample_size), np.ravel(samples)]
        ).astype(np.int64)

    def search(self, candidates: np.ndarray) -> SplitSearch:
        """Build the split search parameters that tasks need for one level."""
        frontier = np.flatnonzero(self.open_sizes[:, 0])
        return SplitSearch(
            candidates,
            frontier,
            self.open_sizes[frontier],
            self.settings.min_leaf,
            self.held_out,
            self.first_tree,
        )

    def split(self, level: int, splits: pd.DataFrame) -> None:
        """Add a level's child nodes. Frontier nodes without a split become leaves."""
        children = splits.assign(
            level=level, tree=self.branches.tree.to_numpy()[splits.parent]
        )
        children = children.sort_values(["tree", "feature", "parent"])[
            self.branches.columns
        ]
        child_counts = children[["n0", "n1"]].to_numpy()
        remaining_counts = np.zeros_like(self.open_sizes)
        remaining_counts[children.parent] = (
            self.open_sizes[children.parent] - child_counts
        )
        self.open_sizes = self._splittable(np.vstack([remaining_counts, child_counts]))
        self.newest, self.branches = children, pd.concat(
            [self.branches, children], ignore_index=True
        )


@dataclass(frozen=True)
class _TrainingBlocks:
    """Training rows cached as `blocks` across `lanes`. Tasks process a block in batches of `trees_at_a_time` trees."""

    spark: SparkSession
    blocks: RDD
    lanes: Lanes
    trees_at_a_time: int


def _pack_block(block: pa.Table) -> pa.Table:
    arrays = [
        *(block[name].to_numpy() for name in ("key", "label", "fold")),
        *Postings.of(block)[1:],
    ]
    return pa.table({"_block": block["_block"][:1], "arrays": [pack_arrays(arrays)]})


def _to_block(arrays: list[np.ndarray]) -> TrainingBlock:
    keys, labels, folds, *index = arrays
    return TrainingBlock(keys, labels, folds, Postings(len(keys), *index))


def fit_forests(
    train: DataFrame,
    n_features: int,
    settings: Sequence[ForestSettings],
    holdout_folds: Sequence[int] | None = None,
    seed: int = 0,
) -> list[Forest]:
    """Fit several forests in shared passes over (row_key, label, vector), splitting by Gini impurity.

    Every tree is trained on a bootstrap sample of all rows. With `holdout_folds`, each forest excludes one `fold`.
    The result depends on the seed and the rows, not on how they are partitioned. A single tree, which has
    fewer nodes than there are rows, must fit in memory; `Dataset.limited` ensures this.
    """
    spark, (n_rows, n_entries) = (
        train.sparkSession,
        train.agg(F.count("*"), F.sum(F.size("vector") + 1)).first(),
    )
    layout = Blocks.fewest(spark, n_rows, n_entries or 0, BLOCK_ENTRIES, _MIN_TASK_ROWS)
    lanes = Lanes.for_blocks(spark, layout)
    partitioned = layout.deal(train, "row_key").select(
        "_block",
        F.xxhash64(F.lit(seed), "row_key").alias("key"),
        "label",
        (F.lit(0) if holdout_folds is None else F.col("fold")).alias("fold"),
        F.map_keys("vector").alias("features"),
        F.map_values("vector").alias("weights"),
    )
    with lanes.hold(
        layout.group(partitioned).applyInArrow(_pack_block, PACKED)
    ) as blocks:
        data = _TrainingBlocks(
            spark, blocks, lanes, math.ceil(_PLACES * layout.count / max(n_rows, 1))
        )
        return _grow_forests(
            data, n_features, settings, holdout_folds or [NO_FOLD] * len(settings), seed
        )


def _grow_forests(
    data: _TrainingBlocks,
    n_features: int,
    settings: Sequence[ForestSettings],
    holdout_folds: Sequence[int],
    seed: int,
) -> list[Forest]:
    root_counts = _count_root_labels(
        data, max(config.n_trees for config in settings), sorted(set(holdout_folds))
    )

    def restore_states(group: pd.DataFrame) -> dict[int, _TreeGroupState]:
        return {
            i: _TreeGroupState(settings[i], holdout_folds[i], state)
            for i, state in group.groupby("forest")
        }

    def checkpoint_group(group: pd.DataFrame) -> DataFrame:
        return materialize(
            data.spark.createDataFrame(pa.Table.from_pandas(group.reset_index()))
        )

    group = _concat_tree_states(
        {
            i: _init_root_nodes(root_counts[holdout_folds[i]][: config.n_trees])
            for i, config in enumerate(settings)
        }
    )
    level, pending, finished = 0, [], []
    while True:
        states = restore_states(group)
        level = _grow_tree_group(data, states, level, n_features, seed)
        group = _concat_tree_states(
            {i: group_state.state() for i, group_state in states.items()}
        )
        if level is not None:
            group, deferred_group = _split_tree_group(group)
            pending.append((level, checkpoint_group(deferred_group)))
            continue
        finished.append(checkpoint_group(group.drop(columns=_FRONTIER_COLUMNS)))
        if not pending:
            break
        level, checkpoint = pending.pop()
        group = (
            checkpoint.toArrow()
            .to_pandas()
            .set_index(["forest", "branch"])
            .sort_index()
        )
    nodes = reduce(DataFrame.union, finished)
    return [
        Forest(nodes.where(F.col("forest") == forest_id).drop("forest"))
        for forest_id in range(len(settings))
    ]


def _init_root_nodes(root_counts: np.ndarray) -> pd.DataFrame:
    """Build the initial training state, with one root node per tree, from the roots' label counts."""
    trees = np.arange(len(root_counts))
    counts = dict(zip(("n0", "n1"), root_counts.T))
    nodes = pd.DataFrame(
        {"tree": trees, "level": -1, "parent": trees, "feature": -1, "bin": 0, **counts}
    )
    return nodes.assign(first_tree=0, **dict(zip(_FRONTIER_COLUMNS, root_counts.T)))


def _concat_tree_states(states: dict[int, pd.DataFrame]) -> pd.DataFrame:
    return pd.concat(states, names=["forest", "branch"])


def _split_tree_group(group: pd.DataFrame) -> list[pd.DataFrame]:
    """Split a tree group in half, reindexing the trees and nodes of each half from 0."""

    def reindex(state: pd.DataFrame) -> pd.DataFrame:
        tree_offset = state.tree.iloc[0]
        parents = state.index.get_level_values("branch").get_indexer(state.parent)
        reindexed = state.assign(
            tree=state.tree - tree_offset,
            first_tree=state.first_tree + tree_offset,
            parent=parents,
        )
        return reindexed.reset_index(drop=True)

    tree_indices = group.groupby(["forest", "tree"]).ngroup()
    halves = (half for _, half in group.groupby(tree_indices > tree_indices.max() // 2))
    return [
        _concat_tree_states({i: reindex(state) for i, state in half.groupby("forest")})
        for half in halves
    ]


def _grow_tree_group(
    data: _TrainingBlocks,
    states: dict[int, _TreeGroupState],
    start_level: int,
    n_features: int,
    seed: int,
) -> int | None:
    """Grow a tree group. Return None when complete, or the level at which it could exceed `GROUP_BRANCHES`."""
    n_trees = sum(state.branches.tree.max() + 1 for state in states.values())
    level_broadcasts = []
    try:
        for level in range(
            start_level, max(state.settings.max_depth for state in states.values())
        ):
            samples = {
                forest_id: state.tried(level, n_features, seed)
                for forest_id, state in states.items()
            }
            candidates = {
                forest_id: sample
                for forest_id, sample in samples.items()
                if len(sample)
            }
            if not candidates:
                break
            if (
                n_trees > 1
                and sum(state.most_branches_after_split for state in states.values())
                > GROUP_BRANCHES
            ):
                return level
            # Broadcast each level's nodes once and keep them on the executors until the trees are done.
            level_broadcasts.append(
                data.spark.sparkContext.broadcast(
                    {i: get_routing_arrays(states[i].newest) for i in candidates}
                )
            )
            searches = {
                forest_id: states[forest_id].search(sample)
                for forest_id, sample in candidates.items()
            }
            for forest_id, splits in _find_best_splits(
                data, level_broadcasts, searches
            ).items():
                states[forest_id].split(level, splits)
        return None
    finally:
        for level_bc in level_broadcasts:
            level_bc.destroy()


def fit_random_forest(
    train: DataFrame, n_features: int, settings: ForestSettings = DEFAULT_FOREST
) -> Forest:
    """Fit a single forest; see `fit_forests`."""
    return fit_forests(train, n_features, [settings])[0]


def _count_root_labels(
    data: _TrainingBlocks, n_trees: int, folds: Sequence[int]
) -> dict[int, np.ndarray]:
    def count_block_labels(arrays: list[np.ndarray]) -> np.ndarray:
        return np.array(
            [count_root_labels(_to_block(arrays), n_trees, fold) for fold in folds]
        )

    return dict(
        zip(
            folds,
            data.blocks.values()
            .map(count_block_labels)
            .fold(np.zeros((len(folds), n_trees, 2)), np.add),
        )
    )


def _find_best_splits(
    data: _TrainingBlocks,
    level_broadcasts: Sequence[Broadcast],
    searches: dict[int, SplitSearch],
) -> dict[int, pd.DataFrame]:
    """Return the best splits for each forest's search. Tree batches are assigned to lanes round-robin."""
    searches_bc = data.spark.sparkContext.broadcast(searches)
    batch_size = data.trees_at_a_time

    def build_histograms(arrays: list[np.ndarray]) -> Iterator[tuple]:
        for forest_id, search in searches_bc.value.items():
            nodes_by_level = [
                level_bc.value[forest_id] for level_bc in level_broadcasts
            ]
            nodes = {
                name: np.concatenate(
                    [level_nodes[name] for level_nodes in nodes_by_level]
                )
                for name in nodes_by_level[0]
            }
            for batch_start, counts in build_feature_histograms(
                _to_block(arrays), nodes, search, batch_size
            ):
                yield forest_id + batch_start // batch_size, (
                    forest_id,
                    batch_start,
                    counts,
                )

    def select_splits(partition: Iterator[tuple]) -> Iterator[tuple]:
        histograms = defaultdict(list)
        for _, (forest_id, batch_start, counts) in partition:
            histograms[forest_id, batch_start].append(counts)
        for (forest_id, _), partial_counts in histograms.items():
            yield forest_id, find_best_splits(
                partial_counts, searches_bc.value[forest_id]
            )

    shuffled = data.lanes.send(data.blocks.values().flatMap(build_histograms))
    best_splits = {i: [np.empty(0, SPLIT_DTYPE)] for i in searches}
    try:
        for forest_id, splits in shuffled.mapPartitions(select_splits).collect():
            best_splits[forest_id].append(splits)
        shuffled.cleanShuffleDependencies()
    finally:
        searches_bc.destroy()
    return {
        forest_id: pd.DataFrame(np.concatenate(parts))
        for forest_id, parts in best_splits.items()
    }
