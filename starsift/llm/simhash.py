"""Near-duplicate detection using SimHash (Charikar, STOC 2002) and meet-in-the-middle ball hashing.

Two fingerprints differ in at most r bits only if their Hamming balls of radius r/2 intersect. Each distinct
fingerprint therefore emits all the *variants* in its ball, equal variants are shuffled to the same task, and
the colliding fingerprints are verified and linked.

A ball of radius 2 has 2,081 variants, too many to shuffle as individual rows. Variants are instead partitioned
by bit prefix, and all variants of a fingerprint with the same prefix are shuffled as a single *prefix row*,
which the receiving task expands. A bucket that would expand to too many variants, because the corpus is
large or skewed by near-duplicates, is split on a longer prefix. The number of fingerprints that share a variant
is at most the size of a ball, so splitting always terminates with bounded buckets.
"""

import math
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import map_texts
from starsift.llm.frames import unique_column_name, with_group_columns
from starsift.operators.components import find_connected_components
from starsift.operators.distribute import (
    materialize_small,
    repartition_fixed,
    top_k,
    with_group_aggregates,
)
from starsift.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
# Maximum number of variants per bucket after expansion.
BUCKET_VARIANTS = 2_000_000

# Bucket prefix lengths in bits: the initial length, then the length after each split.
_PREFIX_LENGTHS = range(10, 65, 6)
_SHINGLE_BATCH_SIZE = 1 << 16


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's 64-bit SimHash as a bigint: the bits set in over half of its shingles' XXH64 hashes.

    Only A-Z are lowercased, and every occurrence of a shingle counts. A text shorter than `shingle_words` words
    is treated as one shingle. A null text or one with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(raw, shingle_words)
                for raw in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return map_texts(fingerprint_batch, "bigint", text)


def _hamming_ball_masks(n_bits: int, radius: int) -> list[int]:
    """Return all masks that flip at most `radius` of the lowest `n_bits` bits."""
    return [
        sum(1 << bit for bit in positions)
        for n in range(radius + 1)
        for positions in combinations(range(n_bits), n)
    ]


def _extend_prefixes(
    prefix_rows: DataFrame, depth: int, new_depth: int, radius: int
) -> DataFrame:
    """Extend each prefix to `new_depth` bits, emitting one row per way to flip at most `spare` of the added bits."""
    n_added_bits = new_depth - depth
    masks_by_budget = F.array(
        *(
            F.lit(np.array(_hamming_ball_masks(n_added_bits, budget)))
            for budget in range(radius + 1)
        )
    )
    next_bits = F.shiftrightunsigned("fingerprint", 64 - new_depth).bitwiseAND(
        (1 << n_added_bits) - 1
    )
    return prefix_rows.withColumn(
        "flips", F.explode(masks_by_budget[F.col("spare")])
    ).select(
        F.lit(new_depth).alias("depth"),
        F.shiftleft("prefix", n_added_bits)
        .bitwiseOR(next_bits.bitwiseXOR(F.col("flips")))
        .alias("prefix"),
        "fingerprint",
        (F.col("spare") - F.bit_count("flips")).alias("spare"),
    )


def _build_prefix_buckets(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Build prefix rows that cover each ball exactly once, in (depth, prefix) buckets of at most `BUCKET_VARIANTS`."""
    prefix_rows = fingerprints.select(
        "fingerprint",
        F.lit(0).cast("bigint").alias("prefix"),
        F.lit(radius).alias("spare"),
    )
    finalized = []
    total_variants = fingerprints.count() * len(_hamming_ball_masks(64, radius))
    for prev_depth, depth in zip((0, *_PREFIX_LENGTHS), _PREFIX_LENGTHS):
        prefix_rows = _extend_prefixes(prefix_rows, prev_depth, depth, radius)
        if total_variants >> depth > BUCKET_VARIANTS:
            continue
        n_variants = F.lit(
            np.cumsum([math.comb(64 - depth, n) for n in range(radius + 1)])
        )[F.col("spare")]
        bucket_sizes = prefix_rows.groupBy("prefix").agg(
            F.sum(n_variants).alias("load")
        )
        oversized = materialize_small(
            bucket_sizes.filter(F.col("load") > BUCKET_VARIANTS).select("prefix")
        )
        if depth == 64 or oversized.isEmpty():
            break
        finalized.append(prefix_rows.join(oversized, "prefix", "left_anti"))
        prefix_rows = materialize(prefix_rows.join(oversized, "prefix", "left_semi"))
    return reduce(DataFrame.unionByName, finalized, prefix_rows)


def _find_collisions(
    ball_masks: np.ndarray, bucket: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Expand one bucket and return (variant, fingerprint) arrays for variants shared by multiple fingerprints."""
    suffix_bits = 64 - bucket["depth"][0].as_py()
    suffix_mask = np.uint64((1 << suffix_bits) - 1)
    fingerprints = bucket["fingerprint"].to_numpy().view(np.uint64)
    flip_budgets = bucket["spare"].to_numpy()
    base_variants = (
        bucket["prefix"].to_numpy().view(np.uint64) << np.uint64(suffix_bits)
        | fingerprints & suffix_mask
    )

    variants, sources = [], []
    for n_flips in np.unique(flip_budgets):
        masks = ball_masks[
            (ball_masks <= suffix_mask) & (np.bitwise_count(ball_masks) <= n_flips)
        ]
        variants.append((base_variants[flip_budgets == n_flips, None] ^ masks).ravel())
        sources.append(np.repeat(fingerprints[flip_budgets == n_flips], len(masks)))
    variants = np.concatenate(variants)
    sources = np.concatenate(sources)

    ordered = np.sort(variants)
    is_collision = pc.is_in(
        variants, pa.array(ordered[1:][ordered[1:] == ordered[:-1]])
    ).to_numpy(zero_copy_only=False)
    return variants[is_collision], sources[is_collision]


def _candidate_pairs(ball_masks: np.ndarray, bucket: pa.Table) -> pa.Table:
    """Pair each fingerprint that shares a variant with the one nearest to it, if the variant is their midpoint.

    This preserves connected components. Two close fingerprints both collide with the fingerprint nearest to their
    midpoint. If either pair is skipped, it is closer than the original pair and so is connected by induction.
    """
    variants, fingerprints = _find_collisions(ball_masks, bucket)
    order = np.lexsort(
        (fingerprints, np.bitwise_count(variants ^ fingerprints), variants)
    )
    variants = variants[order]
    fingerprints = fingerprints[order]
    nearest = fingerprints[np.searchsorted(variants, variants)]

    flips = fingerprints ^ variants
    nearest_flips = nearest ^ variants
    is_midpoint = (flips & nearest_flips == 0) & (
        np.bitwise_count(flips) - np.bitwise_count(nearest_flips) <= 1
    )
    pairs = np.column_stack([fingerprints, nearest])[
        is_midpoint & (fingerprints != nearest)
    ].view(np.int64)
    low, high = np.unique(np.sort(pairs, axis=1), axis=0).T
    return pa.table({"high": high, "low": low})


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (high, low) between the distinct `fingerprint` values of a materialized DataFrame.

    Each edge has a Hamming distance of at most `max_distance`, and any two fingerprints within that distance are
    connected by a path. When near-duplicates are common, there are far fewer edges than close pairs.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError(
            "max_distance must be 0 to 6; beyond that a ball has too many variants"
        )
    radius = math.ceil(max_distance / 2)
    ball_masks = np.array(_hamming_ball_masks(64, radius), np.uint64)
    buckets = repartition_fixed(
        _build_prefix_buckets(fingerprints, radius), "depth", "prefix"
    ).groupBy("depth", "prefix")
    candidates = buckets.applyInArrow(
        lambda bucket: _candidate_pairs(ball_masks, bucket), "high bigint, low bigint"
    )
    return candidates.distinct().filter(
        F.bit_count(F.col("high").bitwiseXOR(F.col("low"))) <= max_distance
    )


def _identity() -> Column:
    """Return a key that distinguishes documents even with duplicate or null ids, and sorts by id with nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id"),
        F.xxhash64("text").alias("digest"),
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and each fingerprint's `n_rows` and cluster representative's key (`leader`)."""
    fingerprints = materialize(
        docs.select(
            _identity().alias("identity"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    vertices = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("identity").alias("first"), F.count("*").alias("n_rows")
        )
    )
    roots = find_connected_components(link_fingerprints(vertices, max_distance)).toDF(
        "fingerprint", "root"
    )
    with_roots = vertices.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    with_representatives = with_group_aggregates(
        with_roots, "root", leader=F.min("first")
    )
    return fingerprints, materialize(
        with_representatives.select("fingerprint", "n_rows", "leader")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row of `docs`. Other columns are ignored.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and `component_id` is the
    smallest id in the connected component. Null texts and texts with no words have fingerprint 0 and are linked
    normally. Duplicate rows are preserved. Rows with a null id are also linked, but a component with only null ids
    has a null `component_id`. Texts are never truncated, and empty input gives empty output.
    """
    fingerprints, groups = _cluster_fingerprints(docs, shingle_words, max_distance)
    components = groups.select(
        "fingerprint", "n_rows", F.col("leader.doc_id").alias("component_id")
    )
    return with_group_columns(
        fingerprints.select("identity.doc_id", "fingerprint"), components, "fingerprint"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one row, with all its columns, per group in `near_duplicate_groups`.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the row's content.
    """
    fingerprints, groups = _cluster_fingerprints(docs, shingle_words, max_distance)
    key_col, tiebreak_col, rank_col = (
        unique_column_name(docs, name) for name in ("identity", "tie", "place")
    )
    representatives = fingerprints.join(
        groups.select(F.col("leader").alias("identity")).distinct(),
        "identity",
        "left_semi",
    )
    key_counts = materialize(
        representatives.groupBy(F.col("identity").alias(key_col)).count()
    )
    keyed_docs = docs.withColumn(key_col, _identity())
    deduplicated = keyed_docs.join(
        key_counts.filter("count = 1").drop("count"), key_col, "left_semi"
    )

    # Only representatives with a duplicated id and text need ranking, which starts on the map side.
    duplicate_keys = key_counts.filter("count > 1").drop("count")
    if not duplicate_keys.isEmpty():
        tied_rows = keyed_docs.join(duplicate_keys, key_col, "left_semi")
        tied_rows = materialize(
            tied_rows.withColumn(
                tiebreak_col, F.xxhash64(F.to_json(F.expr("struct(* EXCEPT (text))")))
            )
        )
        deduplicated = deduplicated.union(
            top_k(tied_rows, [key_col], [tiebreak_col], 1, rank_col).drop(
                tiebreak_col, rank_col
            )
        )
    return deduplicated.drop(key_col)
