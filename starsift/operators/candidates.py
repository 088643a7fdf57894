"""Candidate generation: find each user's top-k unrated items without materializing all user-item scores."""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from starsift.functions.numeric import RANK_SCALE, rank_key
from starsift.kernels.arrays import rebatch_table, serialize_table, unpack_table
from starsift.kernels.links import Links, top_k_scores, kth_score_lower_bounds
from starsift.kernels.ranking import (
    find_top_k_candidates,
    lookup_indices,
    top_k_unrated_items,
)
from starsift.operators.collaborative import (
    Scores,
    PathSteps,
    path_scores,
    sampled_scores,
    score_via_peers,
)
from starsift.operators.distribute import (
    Blocks,
    cross_join_blocks,
    materialize_small,
    repartition_fixed,
    top_k,
)
from starsift.session import run_concurrently, task_count
from starsift.sources.scratch import materialize, scratch_scope

# Number of candidate products per user passed to re-ranking.
NUM_CANDIDATES = 20
# Broadcast limits for the affinity matrix: total cells in dense form (128 MB), and stored entries.
MAX_BROADCAST_CELLS = 1 << 24
MAX_BROADCAST_ENTRIES = 1 << 22
# Users per block when cross joining with the shards of an affinity matrix that is too large to broadcast.
USERS_PER_BLOCK = 1 << 17
# Top links read per `via`, in addition to k, to compute a lower bound on each user's k-th score.
EXTRA_LINKS = 28
# When there are too many `via` keys to shard: the initial links read per item, and the links sent per user block.
FIRST_DEPTH = 256
BLOCK_LINKS = 1 << 23
# Approximate search: the top links kept per item, and the paths sampled per link to find them.
APPROXIMATE_DEPTH = 256
SAMPLES_PER_LINK = 16

_LIST_COLUMNS = ("user_id", "rank", "item_id", "score")


def top_k_items(scores: DataFrame, k: int = NUM_CANDIDATES) -> DataFrame:
    """Return each user's top `k` (user_id, item_id, score) rows, ranked by score at six decimals, then by item id."""
    return top_k(scores, ["user_id"], [rank_key("score").desc(), "item_id"], k).select(
        *_LIST_COLUMNS
    )


def best_unrated(scores: Scores, k: int = NUM_CANDIDATES) -> DataFrame:
    """Return each user's top `k` unrated items as (user_id, rank, item_id, score).

    The result equals `top_k_items(scores.unrated())` and is partitioned by user, as with `repartition_fixed`.
    An affinity matrix within the size limits is broadcast, and each task scores its own users. For a larger matrix,
    only the top links per `via` are broadcast.
    """
    if scores.count_links() > MAX_BROADCAST_ENTRIES:
        return _top_k_from_shards(scores, k)
    links = scores.affinity.toArrow()
    vias = links["via"].unique()
    items = links["item_id"].unique().sort()
    if len(vias) * len(items) > MAX_BROADCAST_CELLS:
        return _top_k_from_shards(scores, k)

    matrix = np.zeros((len(vias), len(items)))
    entry_indices = (
        pc.index_in(links["via"], vias).to_numpy(),
        pc.index_in(links["item_id"], items).to_numpy(),
    )
    matrix[entry_indices] = links["affinity"].to_numpy()
    return multiply_and_rank(
        _group_weights_by_user(repartition_fixed(scores.weights, "user_id")),
        vias,
        items,
        matrix,
        k,
    )


def _group_weights_by_user(weights: DataFrame) -> DataFrame:
    grouped = weights.groupBy("user_id").agg(
        F.collect_list(F.struct("via", "weight", "rated")).alias("steps")
    )
    return grouped.selectExpr(
        "user_id",
        "steps.via AS vias",
        "steps.weight AS weights",
        "steps.rated AS rated",
    )


def _find_heavy_users(scores: Scores, limit: int) -> DataFrame:
    return materialize_small(
        scores.weights.groupBy("user_id")
        .count()
        .filter(F.col("count") > limit)
        .select("user_id")
    )


def multiply_and_rank(
    users: DataFrame,
    vias: pa.Array,
    items: pa.Array,
    matrix: np.ndarray,
    k: int,
    score_threshold: float = 0.0,
    scale: float | None = RANK_SCALE,
) -> DataFrame:
    """Broadcast a vias-by-items matrix of bounded size, and rank items for each (user_id, vias, weights, rated) row."""
    padded = np.vstack([matrix, np.zeros(len(items))])
    broadcast_matrix = users.sparkSession.sparkContext.broadcast((vias, items, padded))

    def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from top_k_unrated_items(
                batch, *broadcast_matrix.value, k, score_threshold, scale
            )

    types = dict(users.selectExpr("user_id", "rated[0] AS item_id").dtypes)
    return users.mapInArrow(
        rank_batches,
        f"user_id {types['user_id']}, rank int, item_id {types['item_id']}, score double",
    )


def _plan_user_blocks(spark: SparkSession, n_users: int) -> Blocks:
    """Choose the smallest sufficient block count that is a divisor or multiple of the task count.

    Fewer blocks are cheaper because each one reads every shard. With Spark's built-in hash, such a count keeps users
    co-located if `repartition_fixed` would put them in the same partition.
    """
    n_tasks = task_count(spark)
    min_blocks = max(
        math.ceil(n_users / USERS_PER_BLOCK), spark.sparkContext.defaultParallelism
    )
    return Blocks(
        next(n for n in count(min_blocks) if n_tasks % n == 0 or n % n_tasks == 0)
    )


def _top_k_from_shards(scores: Scores, k: int) -> DataFrame:
    """Compute `best_unrated` from `AffinityShards`.

    Shards and user blocks are materialized once and cross joined without a shuffle. A user's k-th score over the top
    links alone is their pruning threshold. Only scores above it are shuffled: about `k` per user across all shards.

    If there are too many `via` keys to broadcast `k` links for each, every user block instead receives the top
    links of the items its users rated.
    """
    spark = scores.weights.sparkSession
    shards, n_users = run_concurrently(
        spark,
        lambda: scores.shelved(MAX_BROADCAST_CELLS // (2 * k)),
        lambda: scores.weights.agg(F.approx_count_distinct("user_id")).first()[0],
    )
    if not shards:
        return top_k_items(repartition_fixed(_contenders(scores, k), "user_id"), k)

    names = shards.names
    depth = min(k + EXTRA_LINKS, MAX_BROADCAST_CELLS // (2 * len(names.value[0])))
    blocks = _plan_user_blocks(spark, n_users)
    weights = scores.weights.withColumn(
        "_block", F.pmod(F.hash("user_id"), F.lit(blocks.count))
    )

    def score_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, block_id, user_weights, rated, thresholds in zip(*batch.columns):
                user_data = (
                    Links.unpack(user_weights),
                    Links.unpack(rated),
                    unpack_table(thresholds)["bar"].to_numpy(),
                )
                candidates = top_k_scores(
                    *user_data, Links.unpack(shard), k, RANK_SCALE
                )
                yield pa.record_batch(
                    {"_block": pa.repeat(block_id, 1), "piece": [candidates.pack()]}
                )

    def merge_and_rank(block: pa.Table, partial_results: pa.Table) -> pa.Table:
        candidates = Links.unpack(*partial_results["piece"]).summed()
        ranks = candidates.places(np.floor(candidates.values * RANK_SCALE + 0.5))
        top_scores = candidates.only(ranks < k)
        user_ids = unpack_table(block["user_ids"][0])["user_id"]
        columns = [
            user_ids.take(top_scores.rows),
            ranks[ranks < k] + 1,
            names.value[1].take(top_scores.columns),
            top_scores.values,
        ]
        return rebatch_table(pa.table(columns, list(_LIST_COLUMNS)))

    with scratch_scope() as keep:
        users = keep(_pack_users(blocks.group(weights), names, shards.heads(depth), k))
    shard_block_pairs = cross_join_blocks(
        shards.packed.select("shelf"), users.drop("user_ids")
    )
    shard_results = shard_block_pairs.mapInArrow(
        score_shards, "_block int, piece binary"
    )

    types = dict(scores.weights.dtypes)
    cogrouped = blocks.group(users.select("_block", "user_ids")).cogroup(
        blocks.group(shard_results)
    )
    return cogrouped.applyInArrow(
        merge_and_rank,
        f"user_id {types['user_id']}, rank int, item_id {types['rated']}, score double",
    )


def _pack_users(
    weights: GroupedData, names: Broadcast, top_links: Broadcast, k: int
) -> DataFrame:
    """Serialize each user `_block` into one row of `user_ids`, `weights`, `rated` items and score thresholds (`bars`)."""

    def pack_block(block: pa.Table) -> pa.Table:
        (vias, items, _), user_ids = names.value, block["user_id"].unique()
        user_indices = lookup_indices(block["user_id"], user_ids)
        values = block["weight"].to_numpy()
        user_weights = Links.of(
            user_indices, lookup_indices(block["via"], vias), values
        ).summed()
        rated = Links.of(
            user_indices,
            lookup_indices(block["rated"], items),
            np.ones(len(user_indices)),
        ).summed()
        thresholds = np.maximum(
            kth_score_lower_bounds(
                user_weights, rated, len(user_ids), top_links.value, k
            )
            - 2 / RANK_SCALE,
            0,
        )
        return pa.table(
            {
                "_block": block["_block"][:1],
                "user_ids": [serialize_table(pa.table({"user_id": user_ids}))],
                "weights": [user_weights.pack()],
                "rated": [rated.pack()],
                "bars": [serialize_table(pa.table({"bar": thresholds}))],
            }
        )

    return weights.applyInArrow(
        pack_block,
        "_block int, user_ids binary, weights binary, rated binary, bars binary",
    )


def _get_top_links(affinity: DataFrame, depth: int) -> DataFrame:
    """Return the `items` and `affinities` of the top `depth` links per `via`, with the next affinity as `cutoff`."""
    ranked = top_k(affinity, ["via"], [F.desc("affinity"), "item_id"], depth + 1)
    is_cutoff = F.col("rank") > depth
    grouped = ranked.groupBy("via").agg(
        F.collect_list(F.when(~is_cutoff, F.struct("item_id", "affinity"))).alias(
            "links"
        ),
        F.max(F.when(is_cutoff, F.col("affinity")).otherwise(0.0)).alias("cutoff"),
    )
    return grouped.selectExpr(
        "via", "links.item_id AS items", "links.affinity AS affinities", "cutoff"
    )


def _contenders(scores: Scores, k: int) -> DataFrame:
    """Return a small, scored superset of each user's top `k` unrated items (Cao and Wang, PODC 2004).

    Only the top links per `via` are read. They give a lower bound on each seen item's score, and the cutoffs bound
    the unread contribution. Once a user's k-th lower bound exceeds that, no unseen item can be in the top `k`. The
    remaining users are retried at four times the depth. A user whose links alone would fill a block is scored by joins.
    """
    spark = scores.weights.sparkSession
    tolerance = 2 / RANK_SCALE
    keys = scores.weights.select("user_id", F.col("rated").alias("item_id"))
    schema = keys.withColumns(
        {"score": F.lit(0.0), "settled": F.lit(True)}
    ).schema.toNullable()

    def search_block(users: pa.Table, links: pa.Table) -> pa.Table:
        return find_top_k_candidates(users, links, k, tolerance)

    pending = scores
    depth = max(FIRST_DEPTH, 2 * k)
    heavy_user_scores = []
    iteration_results = []
    while (
        not iteration_results
        or not iteration_results[-1].filter("NOT settled").isEmpty()
    ):
        heavy_users = _find_heavy_users(pending, BLOCK_LINKS // depth)
        if not heavy_users.isEmpty():
            heavy_user_scores.append(scores.for_users(heavy_users).unrated())
        weights = pending.without_users(heavy_users).weights

        blocks = Blocks.for_load(spark, weights.count() * depth, BLOCK_LINKS)
        block_vias = blocks.deal(weights, "user_id").select("_block", "via").distinct()
        affinity = (
            scores.affinity.join(
                block_vias.select("via").distinct(), "via", "left_semi"
            )
            if iteration_results
            else scores.affinity
        )
        links = blocks.group(block_vias.join(_get_top_links(affinity, depth), "via"))
        users = blocks.group(blocks.deal(_group_weights_by_user(weights), "user_id"))
        iteration_results.append(
            materialize(users.cogroup(links).applyInArrow(search_block, schema))
        )
        pending = scores.for_users(iteration_results[-1].filter("NOT settled"))
        depth = 4 * depth

    candidates = (
        reduce(DataFrame.union, iteration_results).filter("settled").drop("settled")
    )
    return reduce(
        DataFrame.unionByName,
        [
            candidates.dropna(),
            scores.at(candidates.filter("score IS NULL")),
            *heavy_user_scores,
        ],
    )


def approx_top_k_unrated(
    steps: PathSteps, k: int = NUM_CANDIDATES, depth: int = APPROXIMATE_DEPTH
) -> DataFrame:
    """Approximate `best_unrated` using roughly the top `depth` links per item, which bounds the work per rating.

    Links are sampled and then verified, so the full affinity matrix is never built. Scores may be slightly
    underestimated. Users left with fewer than `k` items are rescored exactly, so every list is as long as the exact
    one. Rescoring uses all links of their rated items or, for heavy users with too many ratings, their peers.
    """
    approx_top_k = materialize(
        best_unrated(sampled_scores(steps, depth, SAMPLES_PER_LINK * depth), k)
    )
    own_step = materialize(
        steps.own.join(approx_top_k.filter(F.col("rank") == k), "user_id", "left_anti")
    )
    fallback_users = materialize_small(
        own_step.groupBy("user_id").agg((F.count("*") > depth - k).alias("prolific"))
    )
    results = [approx_top_k.join(fallback_users, "user_id", "left_anti")]
    if not fallback_users.filter("prolific").isEmpty():
        heavy_user_steps = steps._replace(
            own=own_step.join(fallback_users.filter("prolific"), "user_id", "left_semi")
        )
        results.append(top_k_items(score_via_peers(heavy_user_steps), k))
    if not fallback_users.filter("NOT prolific").isEmpty():
        own_step = own_step.join(
            fallback_users.filter("prolific"), "user_id", "left_anti"
        )
        peer_step = materialize(
            steps.peer.join(own_step.select("item_id").distinct(), "item_id").select(
                *steps.peer.columns
            )
        )
        results.append(best_unrated(path_scores(own_step, peer_step, steps.vote), k))
    return reduce(DataFrame.unionByName, results)
