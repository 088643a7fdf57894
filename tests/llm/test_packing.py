"""Tests for sequence packing: each token is packed once, the sequence count is near-minimal, and no improving swap remains."""

import math
import zlib
from collections import defaultdict
from itertools import accumulate, combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import jobs, packing
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    write_data_dir,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)


def reference_chunks(text, capacity):
    ids = np.array(reference_token_ids(text, 2), "<u4")
    starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
    return [
        (n, starts[n], len(chunk), chunk.tobytes())
        for n, chunk in enumerate(np.split(ids, starts[1:]))
    ]


def collect_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for sequence_rows in sequences.values():
        *offsets, total_length = accumulate(
            (row.length for row in sequence_rows), initial=0
        )
        assert [
            row.offset for row in sequence_rows
        ] == offsets and total_length <= capacity
    return sequences


def test_swaps_reduce_best_fit_bin_count():
    lengths = [4, 4, 3, 3, 3, 3]
    greedy_bins = packing.best_fit_decreasing(lengths, 10)
    assert (
        len(greedy_bins),
        len(packing.improve_by_swaps(greedy_bins, lengths, 10)),
    ) == (3, 2)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 40) | st.integers(9, 18), max_size=40), st.booleans())
def test_swap_search_converges_to_local_optimum(lengths, from_scratch):
    initial_bins = (
        [[chunk] for chunk in range(len(lengths))]
        if from_scratch
        else packing.best_fit_decreasing(lengths, 40)
    )
    bins = packing.improve_by_swaps(initial_bins, lengths, 40)
    assert sorted(chunk for chunks in bins for chunk in chunks) == list(
        range(len(lengths))
    )
    lengths_by_bin = [[lengths[chunk] for chunk in chunks] for chunks in bins]
    assert len(bins) <= len(initial_bins) and all(
        sum(chunk_lengths) <= 40 for chunk_lengths in lengths_by_bin
    )

    def get_swap_sizes(chunk_lengths):
        return {
            sum(subset)
            for size in range(3)
            for subset in combinations(chunk_lengths, size)
        }

    for a, b in permutations(lengths_by_bin, 2):
        for delta in {
            added - removed
            for removed in get_swap_sizes(a)
            for added in get_swap_sizes(b)
            if added > removed
        }:
            assert sum(a) + delta > 40 or sum(a) + delta <= sum(b)


def test_job_packs_all_chunks_with_near_minimal_sequence_count(
    spark, medium_dir, tmp_path
):
    boundary_docs = [(6000 + n, " a" * n) for n in (1022, 1023, 1024, 2047)]
    docs = [*read_sample_rows(medium_dir), *make_edge_case_rows(), *boundary_docs]
    packed_rows = jobs.packed_sequences(spark, write_data_dir(tmp_path, docs)).collect()
    expected = [
        (doc[0], *chunk[:3], zlib.crc32(chunk[3]))
        for doc in docs
        for chunk in reference_chunks(doc[1], 1024)
    ]
    assert_rows_equal([row[:5] for row in packed_rows], expected)
    assert len(collect_sequences(packed_rows, 1024)) <= 1.005 * math.ceil(
        sum(row.length for row in packed_rows) / 1024
    )


def test_sequences_are_disjoint_across_groups_and_concatenate_chunk_tokens(spark):
    docs_df = add_conflicting_columns(
        documents(spark, [(n % 90, generate_text(n % 90, n % 90)) for n in range(200)]),
        "ids",
        "length",
    )
    chunks_df = add_conflicting_columns(
        packing.split_documents(docs_df, 2, capacity=64),
        "_row",
        "row",
        "offset",
        "_block",
    )
    packed_df = packing.pack_pieces(chunks_df, 64, group_pieces=40)
    sequences = collect_sequences(packed_df.collect(), 64)
    assert sum(map(len, sequences.values())) == chunks_df.count()
    assert_rows_equal(
        packing.assemble_sequences(packed_df),
        [
            (
                sequence_id,
                [row.doc_id for row in sequence_rows],
                [row.offset for row in sequence_rows],
                b"".join(row.ids for row in sequence_rows),
            )
            for sequence_id, sequence_rows in sequences.items()
        ],
    )


def test_empty_input_yields_no_sequences_and_invalid_chunk_lengths_raise(spark):
    packed_df = packing.pack_pieces(packing.split_documents(documents(spark, []), 2))
    assert packed_df.count() == packing.assemble_sequences(packed_df).count() == 0
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(
            spark.createDataFrame([(9,), (None,), (8,)], "length bigint"), 8
        )
