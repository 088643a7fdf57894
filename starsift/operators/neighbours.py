"""Cosine k-nearest-neighbour search over sparse vectors, without a full self-join on feature.

Each vector's features are ordered by ascending frequency. Two vectors only need to be compared at their rarest
shared feature, where their similarity is bounded by the product of their suffix norms (`reach`): the L2 norms
of the entries from that feature onward (Anastasiu and Karypis, "L2Knng", CIKM 2015). The search has two passes.

1. Compare each vector with the *leaders* of its features, the highest-weighted vectors in each posting list.
   The cost is linear in the data, and for all but the most frequent features the leaders are the whole list.
2. Use each vector's current k-th similarity as its pruning threshold (`bar`). Compare it with the remaining
   postings of a frequent feature only where the upper bound exceeds that threshold. This makes the result exact.

An approximate search can replace the second pass with NN-Descent (Dong et al., WWW 2011): each iteration compares
every vector with its neighbours' neighbours, until recall on a sample of exact results reaches the target.

Comparisons run in *tiles* of bounded size. A tile holds query vectors (*seekers*) and candidate vectors
(*offers*), and returns `k` rows per query. A frequent feature is spread over a grid of tiles: its queries are
hash-partitioned into *slices* and its candidates into *chunks*.
"""

import logging
import math
from dataclasses import dataclass, replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.numeric import RANK_SCALE, rank_key
from starsift.kernels.ranking import top_k_neighbours_in_tile
from starsift.operators.distribute import (
    pair_up,
    materialize_small,
    repartition_fixed,
    top_k,
    with_group_aggregates,
)
from starsift.session import run_concurrently
from starsift.sources.scratch import IterationCheckpointer, materialize

# Candidate vectors per tile (also the number of leaders per feature), and query vectors per tile.
TILE_OFFERS = 512
TILE_SEEKERS = 4096
# A vector is replicated to one tile per feature. For feature counts between these limits, the exact search uses
# a plain join instead if that shuffles less data. Above the upper limit, every search uses the join.
WIDE_FEATURES = (256, 16_384)
# The approximate search replicates a vector only for its rarest features, up to this many entries or copies.
APPROXIMATE_ENTRIES = 1536
APPROXIMATE_COPIES = 8
# Number of vectors sampled to estimate recall, and the minimum neighbour pool size per vector during NN-Descent.
NUM_PROBES = 200
POOL_SIZE = 12
# Fall back to the exact search if an iteration closes less than this fraction of the gap to the target recall.
MIN_PROGRESS = 0.25

_WEIGHT_SCALE = 1e10
_MAX_BANDS = 8

log = logging.getLogger(__name__)


def nearest_neighbours(
    entries: DataFrame,
    k: int,
    exact: bool = True,
    min_similarity: float = 0.0,
    scale: float = RANK_SCALE,
    min_recall: float = 0.0,
) -> DataFrame:
    """Return each vector's `k` nearest neighbours as (id, rank, neighbour_id, similarity).

    `entries` holds (id, feature, weight) rows of unit vectors with positive weights. Similarities are compared
    in multiples of `1 / scale`, with ties broken by the smaller id. Pairs that share no feature or score below
    `min_similarity` are excluded; a higher minimum makes the search cheaper.

    If `exact` is False, the second pass is skipped and long vectors are compared only at their rarest features.
    Similarities are still exact and, without `min_similarity`, each vector gets the same number of neighbours,
    but a closer one may be missed. NN-Descent then runs until recall on the probe sample reaches `min_recall`,
    falling back to the exact search if it stalls.
    """
    search = _NeighbourSearch(
        materialize(_with_search_stats(entries, exact)), k, min_similarity, scale
    )
    matches, leaders, all_tiled = search.meet_leaders()
    if exact:
        matches = materialize(
            search.best(matches)
            if all_tiled
            else search.best(matches, search.match_wide())
        )
        return search.best(matches, search.meet_the_rest(matches, leaders))
    if min_recall and not (
        all_tiled and leaders.filter(F.col("holders") > TILE_OFFERS).isEmpty()
    ):
        matches = search.descend(matches, min_recall)
        if matches is None:
            return nearest_neighbours(entries, k, True, min_similarity, scale)
    else:
        matches = search.best(matches)
    return (
        matches
        if all_tiled or min_similarity
        else search.complete(materialize(matches))
    )


def _with_search_stats(entries: DataFrame, exact: bool) -> DataFrame:
    """Keep the entries of shared features and add the columns used for tiling and pruning.

    - `holders`: the number of vectors that contain the feature.
    - `wide`: whether the vector has too many features to be tiled.
    - `seated`: whether the vector is eligible for this feature's tiles.
    - `reach`, `rest`: the vector's suffix norm including and excluding this feature.
    - `tail`: a hash of the vector's suffix, starting at this feature.
    """
    shared = with_group_aggregates(
        entries, "feature", holders=F.count("weight")
    ).filter("holders > 1")
    with_sizes = with_group_aggregates(
        shared, "id", width=F.count("weight").cast("double"), pairs=F.sum("holders")
    )
    width, (soft_limit, hard_limit) = F.col("width"), WIDE_FEATURES
    is_wide = (width > hard_limit) | (
        F.lit(exact) & (width > soft_limit) & (width * width > F.col("pairs"))
    )
    # Wide vectors need no suffix norms, so also partition them by feature to avoid sorting each in a single task.
    suffix_window = (
        Window.partitionBy("id", F.when(is_wide, F.col("feature")))
        .orderBy(F.desc("holders"), F.desc("feature"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    weight_sq = F.col("weight") * F.col("weight")
    norm_sq = F.sum(weight_sq).over(suffix_window)
    n_rarer = width - F.count("weight").over(suffix_window)
    within_budget = (n_rarer < APPROXIMATE_COPIES) | (
        n_rarer * width < APPROXIMATE_ENTRIES
    )
    return with_sizes.select(
        *shared.columns,
        is_wide.alias("wide"),
        (~is_wide & (F.lit(exact) | within_budget)).alias("seated"),
        F.sqrt(norm_sq).alias("reach"),
        F.sqrt(F.greatest(norm_sq - weight_sq, F.lit(0.0))).alias("rest"),
        F.bit_xor(F.xxhash64("feature", rank_key("weight", _WEIGHT_SCALE)))
        .over(suffix_window)
        .alias("tail"),
    )


def _partition_id(parts: Column | str) -> Column:
    """Hash the vector id into one of `parts` partitions."""
    return F.pmod(F.xxhash64("id"), parts)


def _explode_partition_ids(parts: str) -> Column:
    """Generate one row for each of the `parts` partition ids."""
    return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))


@dataclass(frozen=True, eq=False)
class _NeighbourSearch:
    """The steps of a nearest-neighbour search over the output of `_with_search_stats`."""

    entries: DataFrame
    k: int
    floor: float
    scale: float

    @property
    def slack(self) -> float:
        """Rounding tolerance: how far below a threshold a similarity can be and still tie with it."""
        return 2 / self.scale

    @property
    def members(self) -> DataFrame:
        """The tile-eligible entries that can be the rarest shared feature of a pair scoring at least `floor`."""
        return self.entries.filter(
            F.col("seated") & (F.col("reach") > self.floor - self.slack)
        )

    def offers(self, entries: DataFrame) -> DataFrame:
        """Keep the first `k + 1` candidates per feature and suffix; no others can be neighbours via that suffix."""
        return top_k(entries, ["feature", "tail"], ["id"], self.k + 1).drop("rank")

    def best(self, *pair_dfs: DataFrame) -> DataFrame:
        """Union and deduplicate scored pairs, then return each vector's top `k` neighbours."""
        pairs = reduce(
            DataFrame.union,
            (df.select("id", "neighbour_id", "similarity") for df in pair_dfs),
        )
        deduped = (
            pairs.repartition("id")
            .groupBy("id", "neighbour_id")
            .agg(F.max("similarity").alias("similarity"))
        )
        return self._first_k(deduped)

    def meet_leaders(self) -> tuple[DataFrame, DataFrame, bool]:
        """Run the first pass. Return the scored pairs, the leaders, and whether all entries are tile-eligible."""
        weight_order = [rank_key("weight", _WEIGHT_SCALE).desc(), "id"]
        top_postings = top_k(
            self.offers(self.members),
            ["feature"],
            weight_order,
            max(TILE_OFFERS, self.k + 1),
        )
        leaders, n_packed, all_tiled = run_concurrently(
            self.entries.sparkSession,
            lambda: materialize(top_postings.select("feature", "id", "holders")),
            self.members.filter(F.col("holders") <= TILE_OFFERS).count,
            self.entries.filter("NOT seated").isEmpty,
        )
        queries = self.members.withColumn("bar", F.lit(self.floor - self.slack))
        return self._meet_at_features(queries, leaders, n_packed), leaders, all_tiled

    def descend(self, matches: DataFrame, min_recall: float) -> DataFrame | None:
        """Run NN-Descent until recall reaches `min_recall`. Return the ranked neighbours, or None if it stalls."""
        spark = matches.sparkSession
        pool_search = replace(self, k=max(POOL_SIZE, self.k))
        checkpointer = IterationCheckpointer()
        pool, probes = run_concurrently(
            spark, lambda: checkpointer.advance(pool_search.best, matches), self.probe
        )
        recall = self.recall(pool, probes)
        while recall < min_recall:
            pool = checkpointer.advance(pool_search.meet_neighbours, pool)
            prev_recall = recall
            recall = self.recall(pool, probes)
            if recall - prev_recall < MIN_PROGRESS * (min_recall - prev_recall):
                return None
        return pool.filter(F.col("rank") <= self.k)

    def probe(self) -> DataFrame:
        """Compute the ground truth (id, n_true, least) for a sample of `NUM_PROBES` vectors.

        `n_true` is the number of exact neighbours and `least` is their lowest similarity. Wide vectors are not
        sampled, which bounds the broadcast size.
        """
        ids = materialize_small(
            self.entries.filter("NOT wide")
            .select("id")
            .distinct()
            .orderBy(F.xxhash64("id"))
            .limit(NUM_PROBES)
        )
        candidates = self.entries.selectExpr(
            "feature", "id AS neighbour_id", "weight AS other_weight"
        )
        pairs = (
            candidates.join(
                F.broadcast(
                    self.entries.join(ids, "id").select("id", "feature", "weight")
                ),
                "feature",
            )
            .filter("id <> neighbour_id")
            .groupBy("id", "neighbour_id")
            .agg(F.sum(F.col("weight") * F.col("other_weight")).alias("similarity"))
        )
        ground_truth = ids.join(
            self._first_k(pairs.filter(F.col("similarity") > self.floor - self.slack)),
            "id",
            "left",
        )
        return materialize_small(
            ground_truth.groupBy("id").agg(
                F.count("rank").alias("n_true"), F.min("similarity").alias("least")
            )
        )

    def recall(self, ranked: DataFrame, probes: DataFrame) -> float:
        """Estimate recall as the fraction of the probes' top-k slots where `ranked` is as good as the exact search."""
        hits = ranked.join(probes, "id").filter(
            F.col("similarity") >= F.col("least") - self.slack
        )
        true_counts = [probe.n_true for probe in probes.collect()]
        recall = 1 - (
            sum(true_counts) - hits.filter(F.col("rank") <= self.k).count()
        ) / max(self.k * len(true_counts), 1)
        log.info("recall of %d probes: %.3f", len(true_counts), recall)
        return recall

    def meet_neighbours(self, ranked: DataFrame) -> DataFrame:
        """Run one NN-Descent iteration on the materialized `ranked` lists, treating each neighbour as a feature.

        Vectors that list a neighbour are compared with its forward and reverse neighbours. Only each vector's `k`
        most similar incoming edges supply candidates, so even a hub vector is replicated to few tiles.
        """
        join_key = F.xxhash64("neighbour_id").alias("feature")
        kth_scores = ranked.filter(F.col("rank") == self.k).select(
            "id", F.col("similarity").alias("last")
        )
        in_degrees = materialize(
            ranked.groupBy(join_key).agg(F.count("*").alias("holders"))
        )
        threshold = (F.greatest("last", F.lit(self.floor)) - self.slack).alias("bar")
        queries = (
            ranked.join(kth_scores, "id", "left")
            .select(join_key, "id", threshold)
            .join(in_degrees, "feature")
        )

        edges = top_k(
            ranked,
            ["neighbour_id"],
            [rank_key("similarity", self.scale).desc(), "id"],
            self.k,
        )
        symmetric_edges = edges.selectExpr(
            "stack(2, id, neighbour_id, neighbour_id, id) AS (id, neighbour_id)"
        )
        candidates = symmetric_edges.select(join_key, "id").join(in_degrees, "feature")
        return self.best(
            ranked, self._meet_at_features(queries, candidates, ranked.count() // 2)
        )

    def meet_the_rest(self, ranked: DataFrame, leaders: DataFrame) -> DataFrame:
        """Run the second pass, scoring non-leader candidates that could still enter a vector's top `k`.

        A feature's remaining postings are bucketed into bands by `weight` and `rest`. A band's maxima give an upper
        bound on its similarity to any query, which searches the band only if that bound exceeds its threshold.
        """
        frequent = self.members.filter(F.col("holders") > TILE_OFFERS)
        n_bins = F.least(
            F.ceil(F.col("holders") / (4 * TILE_OFFERS)), F.lit(_MAX_BANDS)
        )
        band = F.xxhash64(
            *(
                F.least(F.floor(F.col(name) * n_bins), n_bins - 1)
                for name in ("weight", "rest")
            )
        )
        non_leaders = materialize(
            self.offers(frequent)
            .join(leaders, ["feature", "id"], "left_anti")
            .withColumn("band", band)
        )
        band_stats = non_leaders.groupBy("feature", "band").agg(
            F.ceil(F.count("*") / TILE_OFFERS).alias("chunks"),
            *(F.max(name).alias(f"top_{name}") for name in ("reach", "weight", "rest")),
        )

        kth_scores = ranked.filter(F.col("rank") == self.k).select("id", "similarity")
        eligible = materialize(
            frequent.join(kth_scores, "id", "left")
            .withColumn("bar", F.greatest("similarity", F.lit(self.floor)) - self.slack)
            .join(band_stats, "feature")
            .filter(
                "least(reach * top_reach, weight * top_weight + rest * top_rest) > bar"
            )
            .select("feature", "band", "chunks", "id", "bar")
        )
        grids = eligible.groupBy("feature", "band", "chunks").agg(
            F.ceil(F.count("*") / TILE_SEEKERS).alias("slices")
        )
        queries = eligible.join(grids.drop("chunks"), ["feature", "band"])
        candidates = non_leaders.join(grids, ["feature", "band"])
        return self._meet(
            queries.withColumn("slice", _partition_id("slices")).withColumn(
                "chunk", _explode_partition_ids("chunks")
            ),
            candidates.withColumn("chunk", _partition_id("chunks")).withColumn(
                "slice", _explode_partition_ids("slices")
            ),
            F.xxhash64("feature", "band", "chunk", "slice"),
        )

    def match_wide(self) -> DataFrame:
        """Return the top pairs between the few wide vectors and all other vectors, in both directions."""
        # The join already emits both directions when both vectors are wide; other pairs must be mirrored.
        forward = F.array("id", "neighbour_id")
        backward = F.array("neighbour_id", "id")
        directions = F.when(F.col("wide"), F.array(forward)).otherwise(
            F.array(forward, backward)
        )
        pairs = self._match(self.entries.filter("wide")).select(
            F.explode(directions).alias("pair"), "similarity"
        )
        return self._first_k(
            pairs.selectExpr("pair[0] AS id", "pair[1] AS neighbour_id", "similarity")
        )

    def complete(self, ranked: DataFrame) -> DataFrame:
        """Return `ranked`, substituting exact results for vectors that have fewer than `k` neighbours."""
        incomplete = materialize(
            self.entries.join(ranked.filter(F.col("rank") == self.k), "id", "left_anti")
        )
        return ranked.join(incomplete.select("id").distinct(), "id", "left_anti").union(
            self._first_k(self._match(incomplete))
        )

    def _first_k(self, pairs: DataFrame) -> DataFrame:
        ranked = top_k(
            pairs,
            ["id"],
            [rank_key("similarity", self.scale).desc(), "neighbour_id"],
            self.k,
        )
        return ranked.select("id", "rank", "neighbour_id", "similarity")

    def _meet_at_features(
        self, queries: DataFrame, offered: DataFrame, n_packed: int
    ) -> DataFrame:
        """Compare each feature's queries with its small set of candidates in `offered`."""
        # Pack rare features into shared tiles, since one tile per feature would be mostly overhead.
        shared_tile = F.pmod(
            F.xxhash64("feature"), F.lit(1 + math.ceil(2 * n_packed / TILE_OFFERS))
        )
        tile = F.when(F.col("holders") <= TILE_OFFERS, shared_tile).otherwise(
            F.xxhash64("feature", "slice")
        )
        n_slices = F.ceil(F.col("holders") / TILE_SEEKERS)
        replicated = offered.withColumn("slices", n_slices).withColumn(
            "slice", _explode_partition_ids("slices")
        )
        return self._meet(
            queries.withColumn("slice", _partition_id(n_slices)), replicated, tile
        )

    def _meet(self, queries: DataFrame, offered: DataFrame, tile: Column) -> DataFrame:
        """Shuffle the full query and candidate vectors to their tiles, once per tile, and compare them."""
        query_rows = queries.select(
            tile.alias("tile"), "id", "bar", F.lit(False).alias("offered")
        )
        assignments = (
            query_rows.union(offered.select(tile, "id", F.lit(None), F.lit(True)))
            .repartition("id")
            .groupBy("id", "tile")
            .agg(F.min("bar").alias("bar"), F.max("offered").alias("offered"))
        )
        vectors = (
            self.entries.filter("NOT wide")
            .groupBy("id")
            .agg(
                F.sort_array(F.collect_list(F.struct("feature", "weight"))).alias(
                    "vector"
                )
            )
            .selectExpr("id", "vector.feature AS features", "vector.weight AS weights")
        )
        k = self.k
        scale = self.scale
        id_type = dict(self.entries.dtypes)["id"]

        def search_tile(tile_rows: pa.Table) -> pa.Table:
            return top_k_neighbours_in_tile(tile_rows, k, scale)

        tiles = repartition_fixed(assignments.join(vectors, "id"), "tile").groupBy(
            "tile"
        )
        return tiles.applyInArrow(
            search_tile, f"id {id_type}, neighbour_id {id_type}, similarity double"
        )

    def _match(self, entries: DataFrame) -> DataFrame:
        """Score the complete vectors in `entries` against all others, flagging neighbours that are `wide`."""
        candidates = self.entries.selectExpr(
            "feature", "id AS neighbour_id", "weight AS other_weight", "wide"
        )
        return (
            pair_up(
                entries.select("feature", "id", "weight"),
                candidates,
                "feature",
                ("id", "neighbour_id"),
            )
            .filter("id <> neighbour_id")
            .groupBy("id", "neighbour_id", "wide")
            .agg(F.sum(F.col("weight") * F.col("other_weight")).alias("similarity"))
            .filter(F.col("similarity") > self.floor - self.slack)
        )
