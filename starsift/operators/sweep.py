"""Exact nearest neighbour search for vectors too wide to replicate once per feature.

Most texts share common words, so bounds prune few pairs, and an inverted index search shuffles data quadratic in each
vector's width. Instead, vectors are materialized once in bounded blocks, and tasks compare two blocks at a time.
A vector's k-th highest similarity within its own block is its pruning threshold (the `bar` column), and only pairs
that pass it are emitted. Memory is bounded and no vector is shuffled per block pair, but compute is quadratic in the
number of vectors.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.numeric import RANK_SCALE, rank_key
from starsift.kernels.arrays import serialize_table, unpack_table
from starsift.kernels.sweep import (
    kth_product_lower_bounds,
    top_k_neighbours_between_blocks,
)
from starsift.operators.distribute import Blocks, cross_join_blocks, top_k
from starsift.operators.neighbours import nearest_neighbours
from starsift.sources.scratch import materialize, scratch_scope

# Maximum total entries allowed when replicating every vector once per feature.
MAX_COPIED_ENTRIES = 1 << 23
# Target number of entries and vectors per block.
BLOCK_ENTRIES = 1 << 21
VECTORS_PER_BLOCK = 1 << 16


def nearest_vectors(
    vectors: DataFrame,
    k: int,
    exact: bool = True,
    min_similarity: float = 0.0,
    scale: float = RANK_SCALE,
    min_recall: float = 0.0,
) -> DataFrame:
    """Return the `nearest_neighbours` for a materialized (id, vector) table.

    Falls back to an exhaustive block search if the inverted index would replicate over `MAX_COPIED_ENTRIES` entries.
    """
    non_empty = vectors.filter(F.size("vector") > 0)
    width = F.size("vector").cast("bigint")
    n_vectors, n_entries, n_copied = non_empty.agg(
        F.count("*"), F.sum(width), F.sum(width * width)
    ).first()
    if not n_vectors or n_copied <= MAX_COPIED_ENTRIES:
        entries = vectors.select("id", F.explode("vector").alias("feature", "weight"))
        return nearest_neighbours(entries, k, exact, min_similarity, scale, min_recall)

    min_blocks = math.isqrt(6 * vectors.sparkSession.sparkContext.defaultParallelism)
    blocks = Blocks(
        max(
            math.ceil(n_entries / BLOCK_ENTRIES),
            math.ceil(n_vectors / VECTORS_PER_BLOCK),
            min_blocks,
        )
    )
    with scratch_scope() as keep:
        duplicates = materialize(_find_redundant_duplicates(non_empty, k))
        neighbours = materialize(
            _search_blocks(
                non_empty.join(duplicates, "id", "left_anti"),
                blocks,
                k,
                min_similarity,
                scale,
            )
        )
        duplicate_neighbours = duplicates.join(
            neighbours.withColumnRenamed("id", "stand_in"), "stand_in"
        ).drop("stand_in")
        return keep(neighbours.unionByName(duplicate_neighbours))


def _find_redundant_duplicates(vectors: DataFrame, k: int) -> DataFrame:
    """Return (id, stand_in) for duplicate vectors beyond the first `k + 1` copies.

    These can never rank in a top `k`, and have the same neighbours as copy `k + 1`, their representative (`stand_in`).
    """
    hashed = vectors.select(
        "id", F.xxhash64(F.map_keys("vector"), F.map_values("vector")).alias("content")
    )
    representatives = (
        top_k(hashed, ["content"], ["id"], k + 1)
        .filter(F.col("rank") > k)
        .selectExpr("content", "id AS stand_in")
    )
    return (
        hashed.join(representatives, "content").filter("id > stand_in").drop("content")
    )


def _search_blocks(
    vectors: DataFrame, blocks: Blocks, k: int, min_similarity: float, scale: float
) -> DataFrame:
    def pack_block(rows: pa.Table) -> pa.Table:
        block = rows.select(["id", "vector"]).sort_by("id")
        thresholds = pa.array(
            np.maximum(kth_product_lower_bounds(block, k), min_similarity) - 2 / scale
        )
        return pa.table(
            {
                "_block": rows["_block"][:1],
                "packed": [serialize_table(block.append_column("bar", thresholds))],
            }
        )

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left_id, left, right_id, right in zip(*batch.columns):
                yield from top_k_neighbours_between_blocks(
                    unpack_table(left),
                    unpack_table(right),
                    k,
                    scale,
                    left_id != right_id,
                )

    packed = materialize(
        blocks.group(blocks.deal(vectors, "id")).applyInArrow(
            pack_block, "_block int, packed binary"
        )
    )
    block_pairs = cross_join_blocks(
        packed, packed.toDF("_other_block", "other")
    ).filter("_block <= _other_block")
    id_type = dict(vectors.dtypes)["id"]
    pairs = block_pairs.mapInArrow(
        compare_blocks, f"id {id_type}, neighbour_id {id_type}, similarity double"
    )
    ranked = top_k(
        pairs, ["id"], [rank_key("similarity", scale).desc(), "neighbour_id"], k
    )
    return ranked.select("id", "rank", "neighbour_id", "similarity")
