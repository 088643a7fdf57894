"""Top-k selection over the rows of a small matrix product."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of products computed per chunk, small enough to fit in the CPU cache.
_CHUNK_SIZE = 1 << 16
_SEGMENTS_PER_RANK = 4
_NO_ITEM = -1


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return each value's index in `value_set`, or -1 if missing, which callers can use to index a trailing sentinel."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


def _list_slices(lists: pa.ListArray) -> list[slice]:
    """Return each list's slice into the flattened values."""
    ends = np.cumsum(lists.value_lengths().to_numpy()).tolist()
    return [slice(start, end) for start, end in zip([0, *ends], ends)]


def top_k_per_row(
    scores: np.ndarray, k: int, threshold: float | np.ndarray, scale: float | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, column, rank) for each row's top `k` scores above `threshold`, breaking ties by lowest column.

    If `scale` is set, scores are rounded to multiples of `1 / scale` for ranking.
    """
    if scores.shape[1] > k:
        # Prefilter on the k-th largest segment maximum, a tight lower bound, since selection is slow with many ties.
        segment_starts = np.arange(
            0,
            scores.shape[1],
            max(1, scores.shape[1] // (_SEGMENTS_PER_RANK * max(k, 1))),
        )
        kth_max = np.sort(np.maximum.reduceat(scores, segment_starts, axis=1))[
            :, -k, None
        ]
        threshold = np.maximum(
            threshold, np.nextafter(kth_max - (1 / scale if scale else 0), -np.inf)
        )
    row, column = np.divmod(np.flatnonzero(scores > threshold), scores.shape[1])
    sort_key = (
        np.floor(scores[row, column] * scale + 0.5) if scale else scores[row, column]
    )
    column = column[np.lexsort((-sort_key, row))]
    rank = np.arange(1, len(row) + 1) - np.searchsorted(row, row)
    return row[rank <= k], column[rank <= k], rank[rank <= k].astype(np.int32)


def top_k_unrated_items(
    users: pa.RecordBatch,
    via_ids: pa.Array,
    item_ids: pa.Array,
    matrix: np.ndarray,
    k: int,
    threshold: float | np.ndarray,
    scale: float | None,
) -> Iterator[pa.RecordBatch]:
    """Yield each user's top `k` unrated items, scored by `weights x matrix`, above a global or per-user `threshold`.

    `users` has a user_id column and the list columns vias, weights and rated. `matrix` has one row per entry of
    `via_ids`, a trailing zero row for unknown vias, and one column per entry of the sorted `item_ids`.
    """
    via_rows = lookup_indices(users["vias"].flatten(), via_ids)
    weights = users["weights"].flatten().to_numpy()
    user_slices = _list_slices(users["vias"])
    rated_cols = lookup_indices(users["rated"].flatten(), item_ids)
    rated_rows = pc.list_parent_indices(users["rated"]).to_numpy()
    rated_cols, rated_rows = rated_cols[rated_cols >= 0], rated_rows[rated_cols >= 0]

    results = []
    chunk_rows = max(1, _CHUNK_SIZE // max(len(item_ids), 1))
    thresholds = np.broadcast_to(threshold, len(users))
    for start in range(0, len(users), chunk_rows):
        scores = np.empty((min(chunk_rows, len(users) - start), len(item_ids)))
        for user_slice, user_scores in zip(
            user_slices[start : start + chunk_rows], scores
        ):
            np.dot(weights[user_slice], matrix[via_rows[user_slice]], out=user_scores)
        rated_slice = slice(*np.searchsorted(rated_rows, [start, start + chunk_rows]))
        scores[rated_rows[rated_slice] - start, rated_cols[rated_slice]] = -np.inf
        row, column, rank = top_k_per_row(
            scores, k, thresholds[start : start + chunk_rows, None], scale
        )
        results.append((row + start, rank, column, scores[row, column]))
    if results:
        user_idx, rank, item_idx, score = map(np.concatenate, zip(*results))
        yield pa.record_batch(
            {
                "user_id": users["user_id"].take(user_idx),
                "rank": rank,
                "item_id": item_ids.take(item_idx),
                "score": score,
            }
        )


def _score_bounds(
    users: pa.Table, links: pa.Table, items: pa.DictionaryArray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, float]]:
    """Yield, per user: the unrated candidate items found in `links`, their partial scores, the maximum each can
    gain from links truncated at the cutoffs, and an upper bound on the score of any non-candidate item.
    """
    vias, weights, rated = (
        users[name].combine_chunks() for name in ("vias", "weights", "rated")
    )
    via_rows = lookup_indices(vias.flatten(), links["via"])
    weights = weights.flatten().to_numpy()
    rated = lookup_indices(rated.flatten(), items.dictionary)
    affinities = links["affinities"].combine_chunks()
    link_slices = [*_list_slices(affinities), slice(0)]
    cutoffs = np.append(links["cutoff"], 0.0)
    item_codes = items.indices.to_numpy()
    affinities = affinities.flatten().to_numpy()

    partial_scores, used_slack = np.zeros((2, len(items.dictionary) + 1))
    for user_slice in _list_slices(vias):
        partial_scores[rated[user_slice]] = -np.inf
        slack, candidates = 0.0, []
        for row, weight in zip(via_rows[user_slice], weights[user_slice]):
            linked_items = item_codes[link_slices[row]]
            candidates.append(linked_items[partial_scores[linked_items] == 0])
            partial_scores[linked_items] += weight * affinities[link_slices[row]]
            used_slack[linked_items] += weight * cutoffs[row]
            slack += weight * cutoffs[row]
        candidates = np.concatenate(candidates)
        yield candidates, partial_scores[candidates], slack - used_slack[
            candidates
        ], slack
        for dirty_indices in (candidates, rated[user_slice]):
            partial_scores[dirty_indices] = used_slack[dirty_indices] = 0


def find_top_k_candidates(
    users: pa.Table, links: pa.Table, k: int, tolerance: float
) -> pa.Table:
    """Return (user_id, item_id, score, settled) for the unrated items that could be in each user's top `k`.

    `users` has the same schema as in `top_k_unrated_items`. For each via, `links` has a truncated list of items,
    their affinities, and a cutoff that is an upper bound on the affinity of any omitted item. A score is null if
    it depends on an omitted link. If a user's top `k` could include an item outside these links, that user gets
    a single row with `settled` set to false.
    """
    items = links["items"].combine_chunks().flatten().dictionary_encode()
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for user_idx, (candidates, lower_bounds, max_gain, slack) in enumerate(
        _score_bounds(users, links, items)
    ):
        threshold = (
            np.partition(lower_bounds, -k)[-k] - tolerance
            if len(lower_bounds) >= k
            else 0.0
        )
        if slack and slack >= threshold:
            results.append(([user_idx], [_NO_ITEM], [np.nan]))
        else:
            mask = lower_bounds + max_gain >= threshold
            results.append(
                (
                    np.full(mask.sum(), user_idx),
                    candidates[mask],
                    np.where(max_gain[mask] > 0, np.nan, lower_bounds[mask]),
                )
            )
    user_idx, item_idx, score = map(np.concatenate, zip(*results))
    return pa.table(
        {
            "user_id": users["user_id"].take(user_idx),
            "item_id": items.dictionary.take(
                pa.array(item_idx, mask=item_idx == _NO_ITEM)
            ),
            "score": pa.array(score, mask=np.isnan(score)),
            "settled": item_idx != _NO_ITEM,
        }
    )


def _dot_products(
    tile: pa.Table, is_query: np.ndarray, is_candidate: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of a tile's query rows, each with its matrix of dot products against all candidate rows."""
    feature_lists = tile["features"].combine_chunks()
    entry_rows = pc.list_parent_indices(feature_lists).to_numpy()
    encoded = feature_lists.flatten().dictionary_encode()
    features = encoded.indices.to_numpy()
    weights = tile["weights"].combine_chunks().flatten().to_numpy()
    query_rows = np.flatnonzero(is_query)
    n_candidates = np.count_nonzero(is_candidate)

    # Build an inverted index of the candidate entries, keyed by feature.
    postings = np.flatnonzero(is_candidate[entry_rows])
    postings = postings[np.argsort(features[postings])]
    posting_columns = (np.cumsum(is_candidate) - 1)[entry_rows[postings]]
    posting_weights = weights[postings]
    posting_counts = np.bincount(features[postings], minlength=len(encoded.dictionary))
    posting_starts = np.cumsum(posting_counts) - posting_counts

    # Split the query entries into row chunks of roughly equal cost.
    probes = np.flatnonzero(is_query[entry_rows])
    probe_rows = (np.cumsum(is_query) - 1)[entry_rows[probes]]
    cumulative_cost = np.cumsum(
        np.bincount(probe_rows, posting_counts[features[probes]], len(query_rows))
        + n_candidates
    )
    chunk_bounds = [
        0,
        *(np.flatnonzero(np.diff(cumulative_cost // _CHUNK_SIZE)) + 1),
        len(query_rows),
    ]

    for start, stop in zip(chunk_bounds, chunk_bounds[1:]):
        chunk = slice(*np.searchsorted(probe_rows, [start, stop]))
        match_counts = posting_counts[features[probes[chunk]]]
        match_indices = spans(posting_starts[features[probes[chunk]]], match_counts)
        flat_indices = (
            np.repeat((probe_rows[chunk] - start) * n_candidates, match_counts)
            + posting_columns[match_indices]
        )
        products = (
            np.repeat(weights[probes[chunk]], match_counts)
            * posting_weights[match_indices]
        )
        scores = np.bincount(
            flat_indices, products, (stop - start) * n_candidates
        ).astype(np.float64, copy=False)
        yield query_rows[start:stop], scores.reshape(stop - start, n_candidates)


def top_k_neighbours_in_tile(tile: pa.Table, k: int, scale: float) -> pa.Table:
    """Return the top `k` candidates by dot product for each query vector in a tile, excluding self-matches.

    `tile` has the columns id, features, weights, offered and bar. Rows with `offered` set are candidates. Rows
    with a `bar` (score threshold) are queries, and only dot products above that threshold are returned.
    """
    tile = tile.sort_by("id")
    thresholds = tile["bar"].to_numpy()
    is_candidate = tile["offered"].to_numpy()
    candidate_rows = np.flatnonzero(is_candidate)
    results = []
    for query_rows, scores in _dot_products(tile, ~np.isnan(thresholds), is_candidate):
        has_self_match = is_candidate[query_rows]
        scores[
            has_self_match, np.searchsorted(candidate_rows, query_rows[has_self_match])
        ] = 0
        row, column, _ = top_k_per_row(
            scores, k, np.maximum(thresholds[query_rows, None], 0), scale
        )
        results.append((query_rows[row], candidate_rows[column], scores[row, column]))
    query_idx, neighbour_idx, similarity = map(np.concatenate, zip(*results))
    ids = tile["id"]
    return pa.table(
        {
            "id": ids.take(query_idx),
            "neighbour_id": ids.take(neighbour_idx),
            "similarity": similarity,
        }
    )
