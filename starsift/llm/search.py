"""Exact top-k inner product search using a Voronoi k-nearest-neighbour join (Lu et al., VLDB 2012).

Data vectors are lifted onto a sphere with an extra coordinate and queries are normalized, which reduces
maximum inner product search to nearest-neighbour search. Queries and data are then partitioned into cells by
nearest pivot. Small per-cell summaries bound the search radius around each pivot, and a data vector is
replicated only to the groups of cells whose radius covers it. Each group is scored in tiles of bounded size,
one matrix product per tile, and the per-tile top-k results are merged.

Pruning is effective on clustered vectors and weak on uniform ones; the result is exact either way.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import broadcast_model
from starsift.operators.distribute import repartition_fixed, top_k
from starsift.sources.scratch import materialize, materialize_all

MAX_PIVOTS = 1024
# Rows sampled per pivot when fitting pivots. Pivot choice affects performance only, not results.
SAMPLES_PER_PIVOT = 8
# Maximum number of queries and data vectors per tile.
TILE_QUERIES = 16_384
TILE_VECTORS = 16_384

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"
_KMEANS_ITERATIONS = 5
_SCORES_PER_CHUNK = 1 << 21
# Margin added to every bound on the unit sphere, well above the floating-point error in distances.
_DISTANCE_TOLERANCE = 1e-5
_SUMMARY_SALT_BUCKETS = 16


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Map each component x to floor(scale * x). Return null if the vector is null or has a null or non-finite value."""
    all_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to `width`."""
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors)
    )
    return matrix


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(squared_distances.clip(0))


@dataclass(frozen=True)
class _VoronoiSpace:
    """Unit-sphere embedding and pivots for vectors with at most `width` components and norm at most `radius`."""

    width: int
    radius: float
    pivots: np.ndarray | None = None

    def lift(self, vectors: pa.Array, are_queries: bool) -> np.ndarray:
        points = _to_padded_matrix(vectors, self.width).astype(float)
        points /= (
            np.linalg.norm(points, axis=1, keepdims=True).clip(1)
            if are_queries
            else self.radius
        )
        extra_coord = (
            np.zeros(len(points))
            if are_queries
            else np.sqrt((1 - (points**2).sum(axis=1)).clip(0))
        )
        return np.column_stack([points, extra_coord])

    def to_pivots(
        self, batches: Iterator[pa.RecordBatch], are_queries: bool
    ) -> Iterator[tuple]:
        """Yield bounded-size chunks of rows, each with its matrix of distances to the pivots."""
        step = _SCORES_PER_CHUNK // len(self.pivots)
        for chunk in (
            batch[start : start + step]
            for batch in batches
            for start in range(0, len(batch), step)
        ):
            yield chunk, _pairwise_distances(
                self.lift(chunk["vector"], are_queries), self.pivots
            )


def _fit_pivots(data: DataFrame, space: _VoronoiSpace, n_pivots: int) -> _VoronoiSpace:
    """Fit pivots with a few k-means iterations, sampling the rows with the smallest id hashes."""
    sample = (
        data.orderBy(F.xxhash64("id"))
        .limit(n_pivots * SAMPLES_PER_PIVOT)
        .select("vector")
        .toArrow()
    )
    points = np.random.default_rng(0).permutation(
        np.unique(space.lift(sample["vector"], False), axis=0)
    )
    pivots = points[:n_pivots]
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _pairwise_distances(points, pivots).argmin(axis=1)
        pivots = np.array(
            [points[nearest == cell].mean(axis=0) for cell in np.unique(nearest)]
        )
    return replace(space, pivots=pivots)


def _assign_cells(df: DataFrame, space: _VoronoiSpace, are_queries: bool) -> DataFrame:
    """Add each row's `cell` and its `distance` to that cell's pivot."""
    broadcast_space = broadcast_model(df.sparkSession, space)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, distances in broadcast_space.value.to_pivots(batches, are_queries):
            nearest = [distances.argmin(axis=1), distances.min(axis=1)]
            yield pa.record_batch(
                [*chunk.columns, *nearest], ["id", "vector", "cell", "distance"]
            )

    return df.mapInArrow(
        assign, "id bigint, vector array<bigint>, cell bigint, distance double"
    )


def _compute_search_radii(
    space: _VoronoiSpace, query_cells: pa.Table, assigned_data: DataFrame, k: int
) -> np.ndarray:
    """Return, for each query cell, a radius around its pivot that contains the top-k results of all its queries.

    Each data cell is summarized by the distances of the k + 1 ids nearest to its pivot; the extra one is needed
    because self-matches are excluded. By the triangle inequality, these bound each query's k-th nearest distance.
    Cells are salted to handle skew, and the additional distances this produces do not affect correctness.
    """
    nearest_per_id = assigned_data.groupBy("id").agg(
        F.min(F.struct("distance", "cell")).alias("own")
    )
    salted = nearest_per_id.select(
        "own.*", F.pmod(F.xxhash64("id"), F.lit(_SUMMARY_SALT_BUCKETS)).alias("salt")
    )
    summaries = (
        top_k(salted, ["cell", "salt"], ["distance"], k + 1)
        .select("cell", "distance")
        .toArrow()
    )
    if len(summaries) <= k:
        return np.full(len(query_cells), np.inf)
    cells = summaries["cell"].to_numpy()
    distances = summaries["distance"].to_numpy()
    pivot_distances = _pairwise_distances(
        space.pivots[query_cells["cell"].to_numpy()], space.pivots
    )
    kth_bounds = np.array(
        [np.partition(row[cells] + distances, k)[k] for row in pivot_distances]
    )
    return kth_bounds + 2 * query_cells["radius"].to_numpy() + _DISTANCE_TOLERANCE


def _assign_cell_groups(
    pivots: np.ndarray, n_queries: np.ndarray, queries_per_group: int
) -> np.ndarray:
    """Assign a group id to each cell. Neighbouring cells are grouped so that they share data replicas."""
    groups = np.full(len(pivots), -1)
    pivot_distances = _pairwise_distances(pivots, pivots)
    while len(unassigned := np.flatnonzero(groups < 0)):
        outermost = unassigned[
            pivot_distances[np.ix_(unassigned, unassigned)].sum(axis=1).argmax()
        ]
        nearest = unassigned[
            pivot_distances[outermost, unassigned].argsort(kind="stable")
        ]
        groups[
            nearest[
                : 1 + np.searchsorted(np.cumsum(n_queries[nearest]), queries_per_group)
            ]
        ] = (groups.max() + 1)
    return groups


def _with_candidate_groups(
    data: DataFrame, query_space: _VoronoiSpace, radii: np.ndarray, groups: np.ndarray
) -> DataFrame:
    """Add the `groups` of all query cells whose search radius covers each vector, dropping vectors with none."""
    order = groups.argsort()
    broadcast_space = broadcast_model(
        data.sparkSession, replace(query_space, pivots=query_space.pivots[order])
    )
    radii, group_starts = radii[order], np.searchsorted(
        groups[order], np.unique(groups)
    )

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, distances in broadcast_space.value.to_pivots(batches, False):
            is_candidate = np.logical_or.reduceat(
                distances <= radii, group_starts, axis=1
            )
            offsets = np.append(0, is_candidate.sum(axis=1).cumsum()).astype(np.int32)
            group_lists = pa.ListArray.from_arrays(
                offsets, is_candidate.nonzero()[1].copy()
            )
            yield chunk.append_column("groups", group_lists).filter(
                is_candidate.any(axis=1)
            )

    return data.mapInArrow(
        route, "id bigint, vector array<bigint>, groups array<bigint>"
    )


def _tiles(
    queries: DataFrame, replicas: DataFrame, n_queries: np.ndarray
) -> tuple[DataFrame, DataFrame]:
    """Hash-partition each group's queries into tile rows and its data into tile columns to limit task size."""
    group_counts = replicas.groupBy("group").count().toArrow()
    n_vectors = np.bincount(
        group_counts["group"].to_numpy(),
        group_counts["count"].to_numpy(),
        len(n_queries),
    )
    n_rows, n_columns = (
        F.lit(np.ceil(sizes / max_size).clip(1).astype(np.int64))[F.col("group")]
        for sizes, max_size in ((n_queries, TILE_QUERIES), (n_vectors, TILE_VECTORS))
    )

    def assign_tiles(
        df: DataFrame,
        bucket_col: str,
        n_buckets: Column,
        replica_col: str,
        n_replicas: Column,
    ) -> DataFrame:
        bucketed = df.withColumn(
            bucket_col, F.pmod(F.xxhash64("id", "vector"), n_buckets)
        )
        return repartition_fixed(
            bucketed.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), n_replicas - 1))
            ),
            "group",
            "row",
            "column",
        )

    return assign_tiles(queries, "row", n_rows, "column", n_columns), assign_tiles(
        replicas, "column", n_columns, "row", n_rows
    )


def _top_k_in_tile(queries: pa.Table, data: pa.Table, width: int, k: int) -> pa.Table:
    """Return each query's top `k` rows within one tile, breaking ties by smallest id."""
    data = data.sort_by("id")
    query_ids = queries["id"].to_numpy()
    ids = data["id"].to_numpy()
    left = _to_padded_matrix(queries["vector"], width)
    right = _to_padded_matrix(data["vector"], width)
    # Matrix multiplication is much faster with doubles than integers, and exact as long as no sum exceeds 2^53.
    if (
        int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * width
        < 2**53
    ):
        left = left.astype(float)
        right = right.astype(float)

    results = [np.empty((3, 0), np.int64)]
    masked_score = np.iinfo(np.int64).min
    k = min(k, len(ids))
    step = max(1, _SCORES_PER_CHUNK // max(1, len(ids)))
    for start in range(0, len(query_ids) if k else 0, step):
        scores = (left[start : start + step] @ right.T).astype(np.int64)
        scores[query_ids[start : start + step, None] == ids] = masked_score
        kth_scores = np.partition(scores, -k, axis=1)[:, -k, None]
        rows, columns = np.nonzero((scores >= kth_scores) & (scores != masked_score))
        order = np.lexsort((-scores[rows, columns], rows))
        best = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        results.append(
            np.stack(
                [
                    query_ids[start + rows[best]],
                    ids[columns[best]],
                    scores[rows[best], columns[best]],
                ]
            )
        )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _vector_stats(df: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum L2 norm."""
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return df.agg(
        F.count("*"), F.max(F.size("vector")), F.sqrt(F.max(squared_norm))
    ).first()


def _partition_by_group(
    queries: DataFrame, data: DataFrame, space: _VoronoiSpace, k: int
) -> tuple[DataFrame, DataFrame, np.ndarray]:
    """Return queries with their `group`, data replicated to each candidate `group`, and query counts per group."""
    assigned_queries, assigned_data = materialize_all(
        _assign_cells(queries, space, True),
        _assign_cells(data, space, False).drop("vector"),
    )
    summary = assigned_queries.groupBy("cell").agg(
        F.count("*").alias("size"), F.max("distance").alias("radius")
    )
    query_cells = summary.toArrow().sort_by("cell")
    cells = query_cells["cell"].to_numpy()
    sizes = query_cells["size"].to_numpy()

    queries_per_core = math.ceil(
        sizes.sum() / queries.sparkSession.sparkContext.defaultParallelism
    )
    groups = _assign_cell_groups(
        space.pivots[cells], sizes, min(TILE_QUERIES, queries_per_core)
    )
    cell_group = F.lit(np.bincount(cells, groups).astype(np.int64))[F.col("cell")]
    radii = _compute_search_radii(space, query_cells, assigned_data, k)
    routed = materialize(
        _with_candidate_groups(
            data, replace(space, pivots=space.pivots[cells]), radii, groups
        )
    )
    return (
        assigned_queries.select("id", "vector", cell_group.alias("group")),
        routed.select("id", "vector", F.explode("groups").alias("group")),
        np.bincount(groups, sizes),
    )


def top_inner_products(queries: DataFrame, data: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` inner products as (query_id, rank, vec_id, score), breaking ties by smallest id.

    Both inputs need `vec_id` and `vector`, an integer array such as `quantize` produces; other columns are
    ignored. Rows with a null id, vector or component are dropped, and shorter vectors are zero-padded. Data rows
    with the query's own id are excluded. Duplicate data rows count as separate results, while queries are
    deduplicated by id, keeping the lexicographically largest vector. If there are fewer than `k` candidates, all
    are returned, and empty input gives an empty result. Raises `OverflowError` if scores could overflow a bigint.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, data = (
        df.select(
            F.col("vec_id").cast("bigint").alias("id"),
            F.col("vector").cast("array<bigint>"),
        ).filter(F.col("id").isNotNull() & F.forall("vector", F.isnotnull))
        for df in (queries, data)
    )
    # Cap exact duplicates at k copies, since no query can return more than that.
    copies = F.explode(F.sequence(F.lit(1), F.least("count", F.lit(k))))
    queries, data = materialize_all(
        queries.groupBy("id").agg(F.max("vector").alias("vector")),
        data.groupBy("id", "vector").count().withColumn("count", copies).drop("count"),
    )
    (n_queries, query_width, max_query_norm), (n_data, width, max_data_norm) = (
        _vector_stats(queries),
        _vector_stats(data),
    )
    if not (n_queries and n_data):
        return data.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    if max_query_norm * max_data_norm >= 2.0**63:
        raise OverflowError(
            "inner products of these vectors may not fit in 64 bits; quantize them more coarsely"
        )

    width = max(width, query_width)
    space = _fit_pivots(
        data,
        _VoronoiSpace(width, max_data_norm or 1.0),
        min(MAX_PIVOTS, math.isqrt(n_data)),
    )
    query_tiles, data_tiles = (
        df.groupBy("group", "row", "column")
        for df in _tiles(*_partition_by_group(queries, data, space, k))
    )
    tile_results = query_tiles.cogroup(data_tiles).applyInArrow(
        lambda query_tile, data_tile: _top_k_in_tile(query_tile, data_tile, width, k),
        "query_id bigint, vec_id bigint, score bigint",
    )
    return top_k(tile_results, ["query_id"], [F.desc("score"), "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )
