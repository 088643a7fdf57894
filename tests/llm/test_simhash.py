"""Tests for SimHash near-duplicate grouping against reference fingerprints and brute-force connected components."""

import random

import pytest
import xxhash

from starsift.llm import frames, jobs, simhash
from tests.helpers import assert_rows_equal, rows
from tests.llm.corpus import (
    write_data_dir,
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
    split_words,
)


def reference_fingerprint(text, size=4):
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and hamming_distance(a, b) <= max_distance
    ]


def make_clustered_fingerprints(seed):
    """Generate signed 64-bit fingerprints in sparse and dense clusters, plus boundary values."""
    rng, fingerprints = random.Random(seed), {0, 1, 2**63, 2**63 - 1, 2**64 - 1}
    for flippable_bits in (
        range(64),
        range(64),
        range(54, 64),
        range(12),
        range(0, 64, 4),
    ):
        centre = rng.getrandbits(64)
        fingerprints |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(1, 6)))
            for _ in range(60)
        }
    return [value - 2**64 * (value >> 63) for value in fingerprints]


def assert_links_connect_close_pairs(spark, fingerprints, max_distance):
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = rows(simhash.link_fingerprints(fingerprints_df, max_distance))
    assert all(
        high > low and hamming_distance(high, low) <= max_distance
        for high, low in edges
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, max_distance)
    )


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 5])
def test_edges_yield_same_components_as_brute_force(spark, max_distance):
    assert_links_connect_close_pairs(
        spark, make_clustered_fingerprints(max_distance), max_distance
    )


def test_splitting_oversized_buckets_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_VARIANTS", 30_000)
    assert_links_connect_close_pairs(spark, make_clustered_fingerprints(9), 4)


def test_groups_match_brute_force_on_sample_and_edge_case_rows(
    spark, small_dir, tmp_path
):
    words = generate_text(1, 900).split()
    overlapping_docs = [(5000 + n, " ".join(words[3 * n :])) for n in range(40)]
    docs = [*read_sample_rows(small_dir), *make_edge_case_rows(), *overlapping_docs]
    doc_fingerprints = [(doc[0], reference_fingerprint(doc[1])) for doc in docs]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        distinct_fingerprints, find_close_pairs(distinct_fingerprints, 4)
    )
    assert any(
        hamming_distance(a, b) > 4
        for members in components.values()
        for a in members
        for b in members
    )

    def get_min_doc_id(fingerprint):
        return min(
            (
                doc_id
                for doc_id, other in doc_fingerprints
                if other in components[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    ]
    assert_rows_equal(
        jobs.near_duplicates(spark, write_data_dir(tmp_path, docs)), expected
    )


def test_skewed_fingerprint_is_grouped_correctly_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_GROUPS", 0)
    docs_df = documents(spark, [(n, generate_text(max(n, 30))) for n in range(40)])
    groups_df = simhash.near_duplicate_groups(
        add_conflicting_columns(docs_df, "fingerprint", "component_id", "identity")
    )
    assert rows(groups_df, "doc_id", "component_id") == [
        (n, n if n > 30 else 0) for n in range(40)
    ]


def test_deduplication_keeps_one_full_row_per_group(spark):
    a = generate_text(1)
    b = generate_text(2)
    c = generate_text(3)
    docs = [
        (3, a),
        (2, a.upper()),
        (None, a),
        (4, b),
        (4, b),
        (4, b, "de"),
        (None, c),
        (None, c),
        (7, None),
        (8, " "),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, docs), "_identity", "_place", "leader", "fingerprint"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(2, a.upper()), (4, b), (None, c), (7, None)],
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0
