"""Collaborative filtering scores, represented as the product of two sparse matrices.

User-based and item-based filtering both sum over paths from a user u, through an item j that u rated and a
peer v who also rated it, to an item i that v rated:

    score(u, i) = sum over j and v of  own(u, j) * peer(v, j) * vote(v, i)

They differ only in which of the three ratings are L2-normalized. Summing over v first gives an item-to-item
*affinity* matrix, which avoids a self-join of all users who rated a popular item. That order is expensive
only for a *hub*, a user with so many ratings that their self-join would be larger than the rating matrix.
For hubs the sum over j is computed first, and the hub itself becomes a row of the affinity matrix.
"""

from dataclasses import dataclass, replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.numeric import rank_key
from starsift.operators.distribute import (
    Blocks,
    collect_bounded,
    filter_skewed_groups,
    group_sizes,
    pair_up,
    materialize_small,
    top_k,
)
from starsift.operators.ratings import (
    CELL,
    exclude_rated,
    keep_rated,
    with_normalized_ratings,
)
from starsift.operators.sampled_pairs import MAX_INDEXED_ITEMS, top_dot_products
from starsift.operators.shelves import AffinityShards, shelve
from starsift.session import run_concurrently
from starsift.sources.scratch import materialize

# Rating pairs per block of users. Above this, pairs are shuffled in packed chunks instead of one row per pair.
BLOCK_PAIRS = 1 << 21
# Maximum number of hub ratings to broadcast when explaining scores.
MAX_BROADCAST_HUB_CELLS = 1 << 21


@dataclass(frozen=True, eq=False)
class Scores:
    """The user-item score matrix, factored as `weights` times `affinity` (via, item_id, affinity).

    `weights` holds (user_id, via, weight, rated). The join key `via` identifies either an item the user has
    `rated` or one of the `hubs` (user_id), whose peer values are in `hub_cells` (hub, item_id, peer_value).
    If `shelves` is set, it holds the stored affinity shards and `affinity` is a view over them.
    """

    weights: DataFrame
    affinity: DataFrame
    hubs: DataFrame
    hub_cells: DataFrame
    shelves: AffinityShards | None = None

    def for_users(self, users: DataFrame) -> "Scores":
        """Restrict the scores to the given users. All users still contribute as peers."""
        return replace(
            self,
            weights=self.weights.join(
                users.select("user_id").distinct(), "user_id", "left_semi"
            ),
        )

    def without_users(self, users: DataFrame) -> "Scores":
        """Exclude the given users' scores."""
        return replace(self, weights=self.weights.join(users, "user_id", "left_anti"))

    def count_links(self) -> int:
        """Count the rows in the affinity table."""
        return (self.shelves or self.affinity).count()

    def shelved(self, max_keys: int) -> AffinityShards | None:
        """Return the sharded affinity matrix, or None if it is empty or exceeds `max_keys` `via` keys or items."""
        if self.shelves:
            return (
                self.shelves if len(self.shelves.names.value[0]) <= max_keys else None
            )
        counts = (
            self.affinity.groupBy("item_id")
            .agg(F.count("*").alias("n_links"))
            .select("*", _via_item("item_id"))
        )
        via_keys, items = run_concurrently(
            self.affinity.sparkSession,
            lambda: collect_bounded(self.affinity.select("via").distinct(), max_keys),
            lambda: collect_bounded(counts, max_keys),
        )
        return (
            shelve(self.affinity, via_keys["via"].combine_chunks(), items)
            if via_keys and items
            else None
        )

    def expand(self) -> DataFrame:
        """Compute all non-zero (user_id, item_id, score) rows. The result is nearly dense, so filter users first."""
        return _sum_path_scores(
            pair_up(self.weights, self.affinity, "via", ("user_id", "item_id"))
        )

    def unrated(self) -> DataFrame:
        """Return the output of `expand`, excluding items each user has already rated."""
        return exclude_rated(
            self.expand(), self.weights.selectExpr("user_id", "rated AS item_id")
        )

    def at(self, cells: DataFrame) -> DataFrame:
        """Return (user_id, item_id, score) for the given distinct `cells`, omitting those with no path."""
        targets = cells.select(*CELL)
        if self.shelves:
            return self.shelves.scores_at(targets, self.weights)
        non_hub = pair_up(
            targets.join(self.hubs, "user_id", "left_anti"),
            self.weights,
            "user_id",
            ("item_id", "via"),
        )
        non_hub_scores = _sum_path_scores(
            non_hub.join(self.affinity, ["via", "item_id"])
        )
        if self.hubs.isEmpty():
            return non_hub_scores
        return non_hub_scores.unionByName(
            keep_rated(self.for_users(self.hubs).expand(), targets)
        )


def _sum_path_scores(paths: DataFrame) -> DataFrame:
    return paths.groupBy(*CELL).agg(F.expr("sum(weight * affinity)").alias("score"))


def _via_item(item: str) -> Column:
    return F.concat(F.lit("i"), item).alias("via")


def _via_hub(user: str) -> Column:
    return F.concat(F.lit("u"), user).alias("via")


def step(cells: DataFrame, value: str) -> DataFrame:
    """Build one of the three path steps by evaluating the SQL expression `value` for each cell."""
    return cells.selectExpr(*CELL, f"double({value}) AS value")


def _user_item_weights(own: DataFrame) -> DataFrame:
    return own.select(
        "user_id",
        _via_item("item_id"),
        F.expr("value AS weight"),
        F.expr("item_id AS rated"),
    )


def _user_hub_weights(own: DataFrame, hub_cells: DataFrame) -> DataFrame:
    co_ratings = pair_up(own, hub_cells, "item_id", ("user_id", "hub")).groupBy(
        "user_id", _via_hub("hub")
    )
    return co_ratings.agg(F.expr("sum(value * peer_value)").alias("weight"))


def _build_sharded_affinity(
    peer: DataFrame, vote: DataFrame, sizes: DataFrame, hub_affinity: DataFrame
) -> AffinityShards | None:
    """Compute the same matrix as `_build_affinity_by_join` without producing a row per rating pair.

    Return None if the pairs fit in one block, or if there are no items or too many items or hubs to index.
    """
    n_pairs = (
        sizes.agg(
            F.expr("sum(double(left_size) * right_size + abs(left_size - right_size))")
        ).first()[0]
        or 0
    )
    if n_pairs <= BLOCK_PAIRS:
        return None
    path_counts = vote.join(sizes, "user_id").select("item_id", "left_size")
    path_counts = path_counts.union(hub_affinity.select("item_id", F.lit(1))).union(
        peer.select("item_id", F.lit(0))
    )
    counts = (
        path_counts.groupBy("item_id")
        .agg(F.sum("left_size").alias("n_paths"))
        .select("*", _via_item("item_id"))
    )
    items = collect_bounded(counts, MAX_INDEXED_ITEMS)
    hubs = collect_bounded(hub_affinity.select("via").distinct(), MAX_INDEXED_ITEMS)
    if not items or hubs is None:
        return None
    via_keys = pa.concat_arrays(
        [table["via"].combine_chunks() for table in (items.sort_by("item_id"), hubs)]
    )
    items = items.append_column(
        "n_links", pa.array(items["n_paths"].to_numpy().clip(max=len(via_keys)))
    )
    return shelve(
        hub_affinity,
        via_keys,
        items,
        (peer, vote, Blocks.for_load(peer.sparkSession, n_pairs, BLOCK_PAIRS)),
    )


def _build_affinity_by_join(
    peer: DataFrame, vote: DataFrame, skewed_groups: DataFrame, hub_affinity: DataFrame
) -> DataFrame:
    """Build (via, item_id, affinity) by summing `peer` times `vote` over users and appending `hub_affinity`."""
    peer_ratings = peer.toDF("user_id", "shared_item", "peer_value")
    pairs = pair_up(
        peer_ratings, vote, "user_id", ("shared_item", "item_id"), skewed_groups
    )
    item_affinity = pairs.groupBy("shared_item", "item_id").agg(
        F.expr("sum(peer_value * value)").alias("affinity")
    )
    return item_affinity.select(_via_item("shared_item"), "item_id", "affinity").union(
        hub_affinity
    )


def path_scores(own: DataFrame, peer: DataFrame, vote: DataFrame) -> Scores:
    """Build the factored score matrix from the three path steps."""
    sizes, n_cells = run_concurrently(
        own.sparkSession,
        lambda: materialize(group_sizes(peer, vote, "user_id")),
        own.count,
    )
    skewed_groups = filter_skewed_groups(sizes)
    hubs = materialize_small(
        skewed_groups.filter(F.expr("double(left_size) * right_size") > n_cells).select(
            "user_id"
        )
    )
    hub_cells = peer.join(hubs, "user_id").toDF("hub", "item_id", "peer_value")
    hub_affinity = vote.join(hubs, "user_id").select(
        _via_hub("user_id"), "item_id", F.expr("value AS affinity")
    )

    peer, vote, sizes = (
        df.join(hubs, "user_id", "left_anti") for df in (peer, vote, sizes)
    )
    shards = _build_sharded_affinity(peer, vote, sizes, hub_affinity)
    weights = _user_item_weights(own)
    affinity = (
        shards.links()
        if shards
        else materialize(
            _build_affinity_by_join(peer, vote, skewed_groups, hub_affinity)
        )
    )
    if not hubs.isEmpty():
        weights = weights.unionByName(
            materialize(_user_hub_weights(own, hub_cells)), allowMissingColumns=True
        )
    return Scores(weights, affinity, hubs, hub_cells, shards)


class PathSteps(NamedTuple):
    """The edge weights for each step of a user -> item -> peer -> item path."""

    own: DataFrame
    peer: DataFrame
    vote: DataFrame


def user_based_steps(cells: DataFrame) -> PathSteps:
    """Build the path steps for `user_based_scores`."""
    normalized = materialize(with_normalized_ratings(cells, "user_id"))
    return PathSteps(
        step(normalized, "unit"), step(normalized, "unit"), step(normalized, "rating")
    )


def item_based_steps(cells: DataFrame) -> PathSteps:
    """Build the path steps for `item_based_scores`."""
    normalized = materialize(with_normalized_ratings(cells, "item_id"))
    return PathSteps(
        step(normalized, "rating"), step(normalized, "unit"), step(normalized, "unit")
    )


def sampled_scores(steps: PathSteps, depth: int, n_samples: int) -> Scores:
    """Score using each item's approximate top `depth` affinities, found by sampling without computing the rest."""
    neighbors = top_dot_products(steps.peer, steps.vote, depth, n_samples)
    affinity = neighbors.select(
        _via_item("item_id"),
        F.expr("other_item_id AS item_id"),
        F.expr("dot AS affinity"),
    )
    empty_df = steps.peer.limit(0)
    hub_cells = empty_df.toDF("hub", "item_id", "peer_value")
    return Scores(
        _user_item_weights(steps.own),
        materialize(affinity),
        empty_df.select("user_id"),
        hub_cells,
    )


def score_via_peers(steps: PathSteps) -> DataFrame:
    """Compute (user_id, item_id, score) for a few users' unrated items, using user-user instead of item-item pairs."""
    peers = steps.peer.toDF("peer", "item_id", "peer_value")
    votes = steps.vote.toDF("peer", "item_id", "affinity")
    co_ratings = pair_up(steps.own, peers, "item_id", ("user_id", "peer")).groupBy(
        "user_id", "peer"
    )
    weights = materialize(
        co_ratings.agg(F.expr("sum(value * peer_value)").alias("weight"))
    )
    return exclude_rated(
        _sum_path_scores(pair_up(weights, votes, "peer", ("user_id", "item_id"))),
        steps.own,
    )


def user_based_scores(cells: DataFrame) -> Scores:
    """Compute the unnormalized score(u, i) = sum over all users v of cosine(u, v) * rating(v, i)."""
    return path_scores(*user_based_steps(cells))


def score_new_users(
    cells: DataFrame, affinity: DataFrame, hub_cells: DataFrame
) -> Scores:
    """Compute `user_based_scores` for new users' `cells`. Only the users that `affinity` was built from are peers."""
    own = materialize(step(with_normalized_ratings(cells, "user_id"), "unit"))
    weights = _user_item_weights(own).unionByName(
        materialize(_user_hub_weights(own, hub_cells)), allowMissingColumns=True
    )
    return Scores(weights, affinity, own.select("user_id").limit(0), hub_cells)


def item_based_scores(cells: DataFrame) -> Scores:
    """Compute the unnormalized score(u, i) = sum over u's items j of rating(u, j) * cosine(j, i)."""
    return path_scores(*item_based_steps(cells))


def add_top_contributors(
    listed: DataFrame, cells: DataFrame, scores: Scores
) -> DataFrame:
    """Add the top contributing rated item and its `share` of the score to short user-based recommendation lists."""
    hub_edges = scores.hub_cells.select(
        _via_item("item_id"), _via_hub("hub"), "peer_value"
    ).toDF("via", "hub", "value")
    collected_edges = (
        collect_bounded(hub_edges, MAX_BROADCAST_HUB_CELLS) if scores.shelves else None
    )
    if collected_edges is None:
        top_contributors = _top_contributors_by_join(listed, cells, scores)
    else:
        top_contributors = scores.shelves.reasons_for(
            listed, scores.weights.filter("rated IS NOT NULL"), collected_edges
        )
    return top_contributors.selectExpr(
        *listed.columns, "because_item_id", "least(contribution / score, 1) AS share"
    )


def _top_contributors_by_join(
    listed: DataFrame, cells: DataFrame, scores: Scores
) -> DataFrame:
    normalized = materialize(with_normalized_ratings(cells, "user_id"))
    rated = normalized.selectExpr("user_id", "item_id AS because_item_id", "unit")
    paths = listed.join(rated, "user_id").withColumn(
        "via", _via_item("because_item_id")
    )

    pair_keys = ["because_item_id", "item_id"]
    hub_affinity = (
        paths.select(*pair_keys)
        .distinct()
        .join(rated.join(scores.hubs, "user_id"), "because_item_id")
        .join(cells.join(scores.hubs, "user_id"), CELL)
        .groupBy(*pair_keys)
        .agg(F.expr("sum(unit * rating)").alias("hub_affinity"))
    )
    contributions = (
        paths.join(scores.affinity, ["via", "item_id"], "left")
        .join(hub_affinity, pair_keys, "left")
        .withColumn(
            "contribution",
            F.expr("unit * (zeroifnull(affinity) + zeroifnull(hub_affinity))"),
        )
    )
    return top_k(
        contributions,
        CELL,
        [rank_key("contribution").desc(), "because_item_id"],
        1,
        "_place",
    )
