"""Pack documents into fixed-length training sequences, splitting only those that do not fit in one.

Pieces are hash-partitioned into groups of bounded size, shuffling only their lengths. Each group is bin-packed
with best-fit decreasing and then improved by local search: two underfull sequences swap one piece for one, swap
two for one, or move one piece, whenever that increases the sum of their squared fills. These steps shift tokens
from emptier sequences to fuller ones, until the former are empty or no improving step remains.
"""

import heapq
import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import from_byte_buffer, iter_slices, text_or_empty
from starsift.llm.frames import unique_column_name
from starsift.llm.tokens import ENCODE_BATCH_BYTES, ID_TYPE, broadcast_encoder
from starsift.operators.distribute import Blocks
from starsift.sources.scratch import materialize

SEQUENCE_LENGTH = 1024
# Number of pieces packed together. Larger groups waste slightly less space but take longer.
PIECES_PER_GROUP = 30_000


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Return bins of indices into `lengths`, placing each piece, longest first, in the tightest bin that fits it."""
    bins = []
    bins_by_space = defaultdict(list)
    free_spaces = []
    for piece in sorted(range(len(lengths)), key=lambda piece: -lengths[piece]):
        idx = bisect_left(free_spaces, lengths[piece])
        if idx == len(free_spaces):
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        else:
            free_space = free_spaces[idx]
            best_bin = bins_by_space[free_spaces[idx]].pop()
            if not bins_by_space[free_space]:
                del free_spaces[idx]
        best_bin.append(piece)
        free_space -= lengths[piece]
        if not bins_by_space[free_space]:
            insort(free_spaces, free_space)
        bins_by_space[free_space].append(best_bin)
    return bins


class _SwapSearch:
    """Local search that swaps subsets of one or two pieces between underfull bins.

    Candidate bins are kept in one min-heap per total subset length, ordered by fill.
    """

    def __init__(self, bins: list[list[int]], lengths: Sequence[int], capacity: int):
        self.bins = [list(pieces) for pieces in bins]
        self._lengths = lengths
        self._capacity = capacity
        self._fill = [sum(lengths[piece] for piece in pieces) for pieces in bins]
        self._version = [0] * len(bins)
        self._offers = [[] for _ in range(capacity + 1)]
        for bin_id in range(len(bins)):
            self._offer(bin_id)

    def _bundles(self, bin_id: int) -> dict[int, tuple[int, ...]]:
        """Map each total length to one subset of up to two of the bin's pieces, including the empty subset."""
        by_length = defaultdict(list)
        for piece in self.bins[bin_id]:
            by_length[self._lengths[piece]].append(piece)
        pieces = [
            piece for same_length in by_length.values() for piece in same_length[:2]
        ]
        subsets = (
            subset for size in (2, 1, 0) for subset in combinations(pieces, size)
        )
        return {
            sum(self._lengths[piece] for piece in subset): subset for subset in subsets
        }

    def _offer(self, bin_id: int) -> None:
        if self._fill[bin_id] < self._capacity:
            for total in self._bundles(bin_id).keys() - {0}:
                heapq.heappush(
                    self._offers[total],
                    (self._fill[bin_id], bin_id, self._version[bin_id]),
                )

    def _best_exchange(self, bin_id: int) -> tuple[int, int, int] | None:
        """Return (other bin, outgoing length, incoming length) of the best swap that makes `bin_id` fuller, or None."""
        fill = self._fill[bin_id]
        best_swap = None
        best_gain = 0
        for out_len in self._bundles(bin_id):
            for delta, heap in enumerate(
                self._offers[out_len + 1 : out_len + self._capacity - fill + 1], 1
            ):
                while heap and heap[0][2] != self._version[heap[0][1]]:
                    heapq.heappop(heap)
                if heap and (gain := delta * (fill + delta - heap[0][0])) > best_gain:
                    best_swap = (heap[0][1], out_len, out_len + delta)
                    best_gain = gain
        return best_swap

    def _exchange(self, bin_id: int, other_id: int, out_len: int, in_len: int) -> None:
        moves = [
            (bin_id, other_id, self._bundles(bin_id)[out_len]),
            (other_id, bin_id, self._bundles(other_id)[in_len]),
        ]
        for source, target, subset in moves:
            for piece in subset:
                self.bins[source].remove(piece)
                self.bins[target].append(piece)
                self._fill[source] -= self._lengths[piece]
                self._fill[target] += self._lengths[piece]
        self._version[other_id] += 1
        self._offer(other_id)

    def sweep(self) -> bool:
        """Apply all improving swaps to each underfull bin, fullest first. Return whether anything changed."""
        changed = False
        for bin_id in sorted(range(len(self.bins)), key=lambda i: -self._fill[i]):
            if 0 < self._fill[bin_id] < self._capacity:
                self._version[bin_id] += 1
                while swap := self._best_exchange(bin_id):
                    self._exchange(bin_id, *swap)
                    changed = True
                self._offer(bin_id)
        return changed


def improve_by_swaps(
    bins: list[list[int]], lengths: Sequence[int], capacity: int
) -> list[list[int]]:
    """Swap and move pieces until no step increases the sum of squared fills, then drop empty bins."""
    search = _SwapSearch(bins, lengths, capacity)
    while search.sweep():
        pass
    return [pieces for pieces in search.bins if pieces]


def split_documents(
    docs: DataFrame,
    end_id: int,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split into (doc_id, piece, start, length, ids) rows that fit a sequence.

    Only documents longer than `capacity` are split, and only their first piece may be shorter than `capacity`.
    Null or empty text yields just `end_id`. Every row is a separate document, even if its id is null or duplicated.
    Other columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_slices(batch["text"], ENCODE_BATCH_BYTES)
        ):
            ids, n_tokens = encoder.value.encode(chunk["text"], end_id)
            n_pieces = -(-n_tokens // capacity)
            doc_idx = np.repeat(np.arange(len(chunk)), n_pieces)
            piece_idx = (
                np.arange(len(doc_idx)) - (np.cumsum(n_pieces) - n_pieces)[doc_idx]
            )
            end = n_tokens[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": from_byte_buffer(
                        ids, np.append(0, np.cumsum(length)) * ID_TYPE.itemsize
                    ),
                }
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty())
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence. `length` must be from 1 to `capacity`.

    Pieces within a sequence are contiguous from offset 0. Sequence ids are unique but not consecutive.
    Duplicate rows are packed separately, and ties in length are broken by input order. Other columns are
    preserved, but an existing `sequence_id` or `offset` is replaced. Empty input gives an empty result.
    A full-length piece forms its own sequence and is never shuffled.
    """
    row_col = unique_column_name(pieces, "row")
    # Materialize so that the row ids stay stable across downstream task retries.
    indexed = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            row_col, F.monotonically_increasing_id()
        )
    )
    is_short = F.col("length") < capacity
    is_valid = F.col("length").between(1, capacity)
    n_short, n_invalid = indexed.agg(
        F.count_if(is_short), F.count("*") - F.count_if(is_valid)
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 1 to {capacity}")
    groups = Blocks(max(1, math.ceil(n_short / group_pieces)))
    n_groups = groups.count

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("row")
        lengths = group["length"].to_numpy()
        bins = improve_by_swaps(
            best_fit_decreasing(lengths.tolist(), capacity), lengths.tolist(), capacity
        )
        order = np.concatenate(bins)
        bin_ids = np.repeat(np.arange(len(bins)), list(map(len, bins)))
        starts = np.cumsum(lengths[order], dtype=np.int64) - lengths[order]
        return pa.table(
            {
                "row": group["row"].take(order),
                "sequence_id": 2 * (bin_ids * n_groups + group["_block"][0].as_py()),
                "offset": starts - starts[np.searchsorted(bin_ids, bin_ids)],
            }
        )

    bucketed = groups.deal(
        indexed.filter(is_short).select(F.col(row_col).alias("row"), "length"), "row"
    )
    assignments = groups.group(bucketed).applyInArrow(
        pack_group, "row bigint, sequence_id bigint, offset bigint"
    )
    packed = indexed.filter(is_short).join(
        assignments.withColumnRenamed("row", row_col), row_col
    )
    full = indexed.filter(~is_short).withColumns(
        {"sequence_id": 2 * F.col(row_col) + 1, "offset": F.lit(0).cast("bigint")}
    )
    return packed.unionByName(full).drop(row_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training rows of (sequence_id, doc_ids, offsets, ids).

    `doc_ids` has one entry per piece, including null and duplicate ids. Each row holds a single sequence,
    regardless of document length. Other columns are ignored, and empty input gives an empty result.
    """
    members = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(members)
        .select(
            "sequence_id",
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.offset").alias("offsets"),
            F.aggregate(
                "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )
