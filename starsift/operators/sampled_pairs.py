"""Find item pairs with large dot products without a full self-join of each user's ratings.

The dot product of two items sums one term per common rater. As in DIMSUM (Zadeh and Carlsson, 2013), each term is
sampled with probability proportional to its magnitude and weighted by the inverse of that probability. At sampling
rate r, a pair with dot product d is missed with probability below exp(-r * d), and the sample size is independent of
the number of users. Candidate pairs are then verified, so returned values are exact and only weak pairs may be missing.
Terms may be negative, as with mean-centred ratings: they are sampled by magnitude and summed with their sign.

Sampling happens before pairs are generated. A user's cells are grouped into bands of similar magnitude, and each band
is hashed into as many slots as it has cells. Each cell on the other side selects a range of slots, and a join on the
slot generates only those pairs. Large samples are computed per user block, and the partial sums are shuffled as
packed fragments.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.numeric import RANK_SCALE, rank_key
from starsift.kernels.arrays import rebatch_table
from starsift.kernels.links import Links, column_pair_products, range_products
from starsift.kernels.ranking import lookup_indices
from starsift.operators.distribute import (
    Blocks,
    collect_bounded,
    cross_join_blocks,
    pair_up,
    top_k,
    with_group_aggregates,
)
from starsift.operators.ratings import CELL, with_normalized_ratings
from starsift.operators.similarity import ITEM_PAIR, MIN_LENGTH, best_other_items
from starsift.sources.scratch import materialize

# Expected sample count for a pair at the similarity threshold, and the fraction of it needed to pass pruning.
OVERSAMPLING_FACTOR = 16
PRUNING_THRESHOLD_RATIO = 0.25
# Neighbour search: terms sampled per item, and candidate pairs verified per requested neighbour.
NEIGHBOUR_SAMPLES = 8192
VERIFICATION_FACTOR = 4
# User block sizes: terms per sampling block, and cells per verification block.
TERMS_PER_BLOCK = 1 << 21
CELLS_PER_BLOCK = 1 << 20
# Maximum number of item IDs to broadcast, which lets packed fragments store indices instead of IDs.
MAX_INDEXED_ITEMS = 1 << 21

# Magnitudes below this are floating-point noise around zero and are not sampled.
_EPSILON = 1e-12


def _alias_right_side(right: DataFrame) -> DataFrame:
    return right.selectExpr(
        "user_id", "item_id AS other_item_id", "value AS other_value"
    )


def _hash_mod(salt: str, item_col: str, modulus: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), "user_id", item_col, "ceiling"), modulus)


def _assign_sampling_slots(
    left: DataFrame, right: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the right cells with a `slot`, and the left cells with ranges of `length` slots following slot `before`."""
    banded = _alias_right_side(right).withColumn(
        "ceiling", F.pow(2.0, F.ceil(F.log2(F.abs("other_value")) - 1e-9))
    )
    bands = materialize(
        banded.groupBy("user_id", "ceiling").agg(F.count("*").alias("n_slots"))
    )
    n_slots = F.col("n_slots")
    slotted = banded.join(bands, ["user_id", "ceiling"]).withColumn(
        "slot", _hash_mod("slot", "other_item_id", n_slots)
    )

    # Stochastic rounding of the range length gives every slot exactly this sampling probability.
    probability = F.least(F.col("rate") * F.abs("value") * F.col("ceiling"), F.lit(1.0))
    length = F.floor(
        F.col("chance") * n_slots
        + _hash_mod("rounding", "item_id", F.lit(2**30)) / 2**30
    )
    ranges = (
        left.join(bands, "user_id")
        .withColumn("chance", probability)
        .withColumn("length", length)
        .filter("length > 0")
    )
    return slotted, ranges.withColumn("before", _hash_mod("run", "item_id", n_slots))


def estimate_dot_products(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return unbiased dot product estimates (item_id, other_item_id, n_drawn, estimate) for sampled pairs.

    Both inputs must have unique (user_id, item_id) cells with a non-zero `value`; `left` also needs the sampling
    `rate`. Self-pairs are excluded. Sampling is hash-based, so it is deterministic across reruns and task retries.
    """
    slotted, ranges = _assign_sampling_slots(left, right)
    slot = (F.col("before") + F.col("along")) % F.col("n_slots")
    exploded = ranges.withColumn("along", F.explode(F.sequence(F.lit(1), "length")))
    selected_slots = exploded.select(
        *CELL, "value", "chance", "ceiling", slot.alias("slot")
    )
    sampled = selected_slots.join(slotted, ["user_id", "ceiling", "slot"]).filter(
        "item_id <> other_item_id"
    )
    estimate = F.expr("sum(value * other_value / chance)").alias("estimate")
    return sampled.groupBy(*ITEM_PAIR).agg(F.count("*").alias("n_drawn"), estimate)


def exact_dot_products(
    left: DataFrame, right: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return exact dot products (item_id, other_item_id, n_common, dot) for a materialized table of `pairs`.

    Each left cell is joined first to either its user's other items or its item's pairs, whichever are fewer.
    Its cost is therefore bounded by its item's pair count, regardless of how many ratings the user has.
    """
    pairs = pairs.select(*ITEM_PAIR)
    others = _alias_right_side(right)
    rating_counts = materialize(
        right.groupBy("user_id").agg(F.count("*").alias("n_rated"))
    )
    pair_counts = materialize(
        pairs.groupBy("item_id").agg(F.count("*").alias("n_pairs"))
    )
    with_counts = left.join(pair_counts, "item_id").join(rating_counts, "user_id")
    cells = materialize(
        with_counts.selectExpr(*CELL, "value", "n_rated <= n_pairs AS by_user")
    )

    by_user = (
        cells.filter("by_user")
        .join(others, "user_id")
        .filter("item_id <> other_item_id")
    )
    by_pair = pair_up(
        cells.filter("NOT by_user"), pairs, "item_id", ("user_id", "other_item_id")
    )
    terms = by_user.join(pairs, ITEM_PAIR, "left_semi").unionByName(
        by_pair.join(others, ["user_id", "other_item_id"])
    )
    return terms.groupBy(*ITEM_PAIR).agg(
        F.count("*").alias("n_common"), F.expr("sum(value * other_value) AS dot")
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each (item_id, other_item_id, ...) row twice: unchanged, and with the two items swapped."""
    directions = "stack(2, item_id, other_item_id, other_item_id, item_id) AS (item_id, other_item_id)"
    return pairs.selectExpr(directions, *pairs.drop(*ITEM_PAIR).columns)


def top_dot_products(
    left: DataFrame, right: DataFrame, k: int, n_samples: int
) -> DataFrame:
    """Return `exact_dot_products` for each item's approximate top `k` other items by dot product.

    Each item samples between `n_samples` and twice that many terms, so a pair accounting for a fraction s of its total
    dot product mass is missed with probability below exp(-s * n_samples). Items with at most `n_samples` terms use all.
    """
    nonzero_right = right.filter(F.abs("value") >= _EPSILON)
    user_stats = with_group_aggregates(
        nonzero_right, "user_id", n_rated=F.count("value"), total=F.sum(F.abs("value"))
    )
    co_rated = user_stats.filter("n_rated > 1").selectExpr(
        *CELL, "n_rated - 1 AS n_others", "total - abs(value) AS others"
    )
    totals = {"n_terms": F.sum("n_others"), "mass": F.expr("sum(abs(value) * others)")}
    joined = materialize(left.join(co_rated, CELL))
    rate = F.when(F.col("n_terms") > n_samples, n_samples / F.col("mass")).otherwise(
        float("inf")
    )
    left_with_rate = with_group_aggregates(joined, "item_id", **totals).select(
        *CELL, "value", rate.alias("rate")
    )

    by_item = (
        joined.select("item_id", "n_others")
        .union(right.select("item_id", F.lit(0)))
        .groupBy("item_id")
    )
    items = collect_bounded(
        by_item.agg(F.sum("n_others").alias("n_terms")), MAX_INDEXED_ITEMS
    )
    total_samples = (
        int(items["n_terms"].to_numpy().clip(max=2 * n_samples).sum()) if items else 0
    )
    if total_samples <= TERMS_PER_BLOCK:
        order = [rank_key("estimate").desc(), "other_item_id"]
        candidates = top_k(
            estimate_dot_products(left_with_rate, nonzero_right), ["item_id"], order, k
        )
        return exact_dot_products(
            left, right, materialize(candidates.select(*ITEM_PAIR))
        )

    spark = left.sparkSession
    n_cells = max(left.count(), right.count())
    item_ids = spark.sparkContext.broadcast(items["item_id"].combine_chunks().sort())
    packed = _pack_candidate_pairs(
        left_with_rate,
        nonzero_right,
        k,
        item_ids,
        Blocks.for_load(spark, total_samples + n_cells, TERMS_PER_BLOCK),
    )
    return _verify_packed_pairs(
        left,
        right,
        materialize(packed),
        item_ids,
        Blocks.for_load(spark, n_cells, CELLS_PER_BLOCK),
    )


def _pack_candidate_pairs(
    left: DataFrame, right: DataFrame, k: int, item_ids: Broadcast, blocks: Blocks
) -> DataFrame:
    """Return (_block, pairs): each item's top `k` pairs by estimated dot product, in blocks striped by item index."""

    def sample_products(ranges: pa.Table, slotted: pa.Table) -> pa.Table:
        users = slotted["user_id"].unique()
        left_band_keys, right_band_keys = (
            (lookup_indices(side["user_id"], users).astype(np.int64) << 32)
            + np.frexp(side["ceiling"].to_numpy())[1]
            for side in (ranges, slotted)
        )
        bands, band_indices = np.unique(right_band_keys, return_inverse=True)
        # Duplicate every cell at an offset of `n_slots` to handle ranges that wrap around.
        slots = band_indices << 32 | slotted["slot"].to_numpy()
        slots = np.append(slots, slots + slotted["n_slots"].to_numpy())
        order = slots.argsort(kind="stable")
        other_indices = lookup_indices(slotted["other_item_id"], item_ids.value)
        entries = Links.of(
            band_indices, other_indices, slotted["other_value"].to_numpy()
        ).only(order % max(len(slotted), 1))

        offsets = bands.searchsorted(left_band_keys) << 32 | ranges["before"].to_numpy()
        bounds = slots[order].searchsorted(
            [offsets, offsets + ranges["length"].to_numpy()], "right"
        )
        parts = range_products(
            lookup_indices(ranges["item_id"], item_ids.value),
            ranges["weight"].to_numpy(),
            *bounds,
            entries,
        )
        return pa.Table.from_batches(
            [part.pieces(part.rows % blocks.count) for part in parts]
        )

    def select_candidates(block: pa.Table) -> pa.Table:
        sums = Links.total(block["piece"])
        sums = sums.only(sums.rows != sums.columns)
        top_cells = sums.cells[
            sums.places(np.floor(sums.values * RANK_SCALE + 0.5)) < k
        ]
        return pa.table(
            {
                "_block": block["_block"][:1],
                "pairs": [Links(top_cells, np.zeros(len(top_cells))).pack()],
            }
        )

    slotted, ranges = _assign_sampling_slots(left, right)
    ranges = ranges.selectExpr(
        *CELL, "ceiling", "before", "length", "value / chance AS weight"
    )
    fragments = blocks.cogroup(ranges, slotted, "user_id").applyInArrow(
        sample_products, "_block int, piece binary"
    )
    return blocks.group(fragments).applyInArrow(
        select_candidates, "_block int, pairs binary"
    )


def _verify_packed_pairs(
    left: DataFrame,
    right: DataFrame,
    pairs: DataFrame,
    item_ids: Broadcast,
    blocks: Blocks,
) -> DataFrame:
    """Compute exact dot products for the materialized output of `_pack_candidate_pairs`.

    The packed pairs are cross-joined with user blocks without being shuffled.
    """

    def pack_user_block(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        users = right_rows["user_id"].unique()
        items = item_ids.value
        sides = (
            Links.of(
                lookup_indices(side["user_id"], users),
                lookup_indices(side["item_id"], items),
                side["value"].to_numpy(),
            )
            for side in (left_rows, right_rows)
        )
        return pa.table([[side.summed().pack()] for side in sides], ["lefts", "rights"])

    def compute_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, candidates, *sides in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            counts, dots = column_pair_products(
                Links.unpack(candidates).cells, *map(Links.unpack, sides)
            )
            yield pa.record_batch(
                {
                    "_block": pa.repeat(block_id, 1),
                    "counts": [counts.pack()],
                    "dots": [dots.pack()],
                }
            )

    def sum_fragments(block: pa.Table) -> pa.Table:
        counts = Links.total(block["counts"])
        dots = Links.total(block["dots"])
        columns = [
            *map(item_ids.value.take, (dots.rows, dots.columns)),
            counts.values.astype(np.int64),
            dots.values,
        ]
        return rebatch_table(pa.table(columns, [*ITEM_PAIR, "n_common", "dot"]))

    by_block = blocks.cogroup(
        left.select(*CELL, "value"), right.select(*CELL, "value"), "user_id"
    )
    user_blocks = materialize(
        by_block.applyInArrow(pack_user_block, "lefts binary, rights binary")
    )
    id_type = dict(left.dtypes)["item_id"]
    fragments = cross_join_blocks(pairs, user_blocks).mapInArrow(
        compute_partial_products, "_block int, counts binary, dots binary"
    )
    schema = f"item_id {id_type}, other_item_id {id_type}, n_common bigint, dot double"
    return blocks.group(fragments).applyInArrow(sum_fragments, schema)


def similar_item_pairs(cells: DataFrame, min_similarity: float) -> DataFrame:
    """Return pairs of distinct items whose cosine similarity is at least `min_similarity`.

    Rows are (item_id, other_item_id, n_common, similarity), in both directions. Similarities are exact.
    A pair right at the threshold is missed about once in 2,500 times, and more similar pairs less often.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0, and at most 1")
    normalized = materialize(
        with_normalized_ratings(cells, "item_id").selectExpr(*CELL, "unit AS value")
    )
    estimates = estimate_dot_products(
        normalized.withColumn("rate", F.lit(OVERSAMPLING_FACTOR / min_similarity)),
        normalized,
    )
    candidates = estimates.filter("item_id < other_item_id").filter(
        F.col("estimate") >= PRUNING_THRESHOLD_RATIO * min_similarity
    )
    verified = exact_dot_products(normalized, normalized, materialize(candidates))
    similar = symmetrize_pairs(
        verified.filter(rank_key("dot") >= rank_key(F.lit(min_similarity)))
    )
    return similar.selectExpr(*ITEM_PAIR, "n_common", "least(dot, 1D) AS similarity")


def approx_similar_items(
    cells: DataFrame, k: int, n_samples: int = NEIGHBOUR_SAMPLES
) -> DataFrame:
    """Approximate `similar_items` by sampling about `n_samples` terms per item. Ratings may be negative.

    Similarities are exact, and a pair found for either of its items is a candidate for both.
    """
    with_norms = with_group_aggregates(
        cells, "item_id", length=F.expr("sqrt(sum(rating * rating))")
    )
    normalized = materialize(
        with_norms.filter(F.col("length") >= MIN_LENGTH).selectExpr(
            *CELL, "rating / length AS value"
        )
    )
    by_pair = symmetrize_pairs(
        top_dot_products(normalized, normalized, VERIFICATION_FACTOR * k, n_samples)
    ).groupBy(*ITEM_PAIR)
    return best_other_items(
        by_pair.agg(
            F.max("n_common").alias("n_common"), F.expr("least(max(dot), 1) similarity")
        ),
        k,
    )
