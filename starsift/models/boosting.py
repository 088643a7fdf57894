"""Gradient-boosted trees with log loss, trained on the full vocabulary.

MLlib's trees densify every row to the vocabulary size, which is too expensive for text. Here, rows are stored in
bounded-size blocks along with their margins. At each tree level, every block builds a gradient histogram by
branch, feature and bin; a shuffle sums the histograms by feature shard; and each shard proposes its best split per
branch. Every split therefore considers all features, and only the candidate splits are collected to the driver.

Below the root, histograms are built only for rows that just moved to a new branch. Each shard rereads earlier levels'
shuffle output and derives the rest by histogram subtraction. Blocks are cached once; only margins change between trees.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.labels import predicted_label
from starsift.functions.numeric import sigmoid
from starsift.kernels.arrays import pack_arrays, unpack_arrays
from starsift.kernels.boosting import (
    Block,
    Tree,
    add_tallies,
    add_trees,
    best_cuts,
    grow_tree,
    index_rows,
    stripes_of,
    tally,
    without_children,
)
from starsift.models.forest import leaf_sums, get_routing_arrays
from starsift.operators.distribute import Blocks
from starsift.operators.lanes import PACKED, Lanes
from starsift.sources.scratch import IterationCheckpointer, scratch_scope
from starsift.sources.workspace import Workspace

# Number of non-zero feature values per block of rows.
BLOCK_ENTRIES = 1_000_000
# Checkpoint interval in trees, which bounds recomputation after executor loss. Margins are cached after every tree.
TREES_PER_STORE = 20


@dataclass(frozen=True, eq=False)
class BoostedTrees:
    """A tree ensemble stored as branches (tree, level, parent, feature, bin), each adding `value` to the log-odds.

    Each tree has at most 2^depth branches, regardless of the data size.
    """

    branches: pd.DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `probability` (of class 1) and `prediction` columns to reviews that have a `vector` column."""
        model_broadcast = df.sparkSession.sparkContext.broadcast(
            (get_routing_arrays(self.branches), [self.branches.value.to_numpy()])
        )
        scored = df.withColumn("probability", sigmoid(leaf_sums(model_broadcast)[0]))
        return scored.withColumn("prediction", predicted_label(F.col("probability")))

    def save(self, workspace: Workspace) -> "BoostedTrees":
        """Save the model to the `boosted_trees` table and return the reloaded copy."""
        indexed_branches = pa.Table.from_pandas(
            self.branches.reset_index(names="branch")
        )
        workspace.save(
            "boosted_trees", workspace.spark.createDataFrame(indexed_branches)
        )
        return BoostedTrees.load(workspace)

    @staticmethod
    def load(workspace: Workspace) -> "BoostedTrees":
        """Load a model written by `save`."""
        return BoostedTrees(
            workspace.load("boosted_trees")
            .toArrow()
            .sort_by("branch")
            .drop_columns("branch")
            .to_pandas()
        )


def _flat_map_blocks(
    blocks: DataFrame, func: Callable[[Block], list[bytes]]
) -> DataFrame:
    """Apply `func` to each block and return a (_block, place, arrays) row per output, where `place` is its index."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, packed in zip(batch["_block"], batch["arrays"]):
                outputs = func(Block(*unpack_arrays(packed.as_py())))
                indices = np.arange(len(outputs), dtype=np.int32)
                yield pa.record_batch(
                    {
                        "_block": pa.repeat(block_id, len(outputs)),
                        "place": indices,
                        "arrays": outputs,
                    }
                )

    return blocks.mapInArrow(map_batches, "_block int, place int, arrays binary")


def _attach_latest_margins(records: Iterator[tuple]) -> Iterator[tuple[int, Block]]:
    """Yield each block in a partition, updated with the latest margins that precede it in `records`."""
    latest_margins = {}
    for block_id, arrays in records:
        if len(arrays) == 1:
            latest_margins[block_id] = arrays[0]
        else:
            block = Block(*arrays)
            yield block_id, block._replace(
                margins=latest_margins.pop(block_id, block.margins)
            )


def _grow_next_tree(
    blocks: RDD, lanes: Lanes, grow_fn: Callable, min_leaf_weight: float
) -> Tree:
    """Grow one tree with one pass per level. Each partition handles one feature shard."""
    level_histograms = []

    def propose_splits(branches: np.ndarray) -> np.ndarray:
        def build_histograms(own: Iterator[tuple]) -> Iterator[tuple]:
            block_histograms = [
                tally(block, branches) for _, block in _attach_latest_margins(own)
            ]
            return enumerate(
                stripes_of(add_tallies(block_histograms), lanes.count)
                if block_histograms
                else []
            )

        def find_best_splits(shard: Iterator[tuple]) -> Iterator[np.ndarray]:
            yield best_cuts(
                without_children([histogram for _, histogram in shard], branches),
                min_leaf_weight,
            )

        level_histograms.append(lanes.send(blocks.mapPartitions(build_histograms)))
        return np.concatenate(
            reduce(RDD.union, level_histograms)
            .mapPartitions(find_best_splits)
            .collect()
        )

    tree = grow_fn(propose_splits)
    for histograms in level_histograms:
        histograms.cleanShuffleDependencies()
    return tree


def _update_margins(tree: Tree, own: Iterator[tuple]) -> Iterator[tuple]:
    return (
        (block_id, [add_trees(block, [tree]).margins])
        for block_id, block in _attach_latest_margins(own)
    )


def _boost(
    blocks: DataFrame,
    layout: Blocks,
    grow_fn: Callable,
    n_trees: int,
    min_leaf_weight: float,
) -> list[Tree]:
    """Train the trees on cached blocks, applying each tree to the margins only once."""
    spark = blocks.sparkSession
    checkpointer = IterationCheckpointer()
    cached_margins = []
    lanes = Lanes.for_blocks(spark, layout)
    with lanes.hold(blocks) as cached_blocks:
        training_rdd, trees = cached_blocks, [
            _grow_next_tree(cached_blocks, lanes, grow_fn, min_leaf_weight)
        ]
        try:
            while len(trees) < n_trees:
                updated = training_rdd.mapPartitions(
                    partial(_update_margins, trees[-1])
                )
                if len(trees) % TREES_PER_STORE:
                    margins = lanes.send(updated)
                else:
                    margins = lanes.load(
                        checkpointer.advance(
                            spark.createDataFrame,
                            updated.mapValues(pack_arrays),
                            PACKED,
                        )
                    )
                cached_margins.append(margins.persist(StorageLevel.MEMORY_AND_DISK))
                training_rdd = margins.union(cached_blocks)
                trees.append(
                    _grow_next_tree(training_rdd, lanes, grow_fn, min_leaf_weight)
                )
                if len(cached_margins) > 1:
                    cached_margins.pop(0).unpersist().cleanShuffleDependencies()
        finally:
            for margins in cached_margins:
                margins.unpersist()
    return trees


def _boost_single_block(
    blocks: DataFrame, grow_fn: Callable, n_trees: int, min_leaf_weight: float
) -> list[Tree]:
    """Train the same trees as `_boost` in one task when one block holds all rows, so no histograms need merging."""

    def propose_splits(
        block: Block, level_histograms: list[np.ndarray], branches: np.ndarray
    ) -> np.ndarray:
        level_histograms.append(tally(block, branches))
        return best_cuts(without_children(level_histograms, branches), min_leaf_weight)

    def fit_trees(block: Block) -> list[bytes]:
        trees = []
        for _ in range(n_trees):
            trees.append(grow_fn(partial(propose_splits, block, [])))
            block = add_trees(block, trees[-1:])
        return [pack_arrays(tree) for tree in trees]

    return [
        Tree(*unpack_arrays(tree.arrays))
        for tree in sorted(_flat_map_blocks(blocks, fit_trees).collect())
    ]


def _to_level_order_table(trees: Sequence[Tree]) -> pd.DataFrame:
    """Combine the branches of all trees into one table, indexed in the level order that routing expects."""
    columns = ["level", "parent", "feature", "bin"]
    tables = [
        pd.DataFrame(tree.branches, columns=columns).assign(value=tree.values)
        for tree in trees
    ]
    branches = pd.concat(
        tables, keys=range(len(trees)), names=["tree", "own"]
    ).reset_index()
    branches = branches.sort_values(["level", "tree", "feature"], ignore_index=True)
    branch_index = pd.MultiIndex.from_frame(branches[["tree", "own"]])
    parents = branch_index.get_indexer(
        pd.MultiIndex.from_frame(branches[["tree", "parent"]])
    )
    return branches.assign(parent=parents).drop(columns="own")


def fit_boosted_trees(
    train: DataFrame,
    n_trees: int = 100,
    max_depth: int = 6,
    step: float = 0.3,
    min_leaf_weight: float = 1.0,
) -> BoostedTrees:
    """Fit boosted trees on (row_key, label, vector). The result is independent of partition, task and block counts.

    `min_leaf_weight` is the minimum sum of Hessians, p * (1 - p), per leaf. The default initially equals four rows.
    """
    rows = train.select("row_key", "label", "vector")
    n_rows, n_entries = rows.agg(F.count("*"), F.sum(F.size("vector") + 1)).first()
    layout = Blocks.fewest(train.sparkSession, n_rows, n_entries, BLOCK_ENTRIES)

    def pack_block(block: pa.Table) -> pa.Table:
        return pa.table(
            {"_block": block["_block"][:1], "arrays": [pack_arrays(index_rows(block))]}
        )

    blocks = layout.group(layout.deal(rows, "row_key").drop("row_key")).applyInArrow(
        pack_block, PACKED
    )
    grow_fn = partial(grow_tree, max_depth=max_depth, step=step)
    if layout.count == 1:
        return BoostedTrees(
            _to_level_order_table(
                _boost_single_block(blocks, grow_fn, n_trees, min_leaf_weight)
            )
        )
    with scratch_scope():
        return BoostedTrees(
            _to_level_order_table(
                _boost(blocks, layout, grow_fn, n_trees, min_leaf_weight)
            )
        )
