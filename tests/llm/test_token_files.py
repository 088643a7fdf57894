"""Tests for token files: lossless round trips, ordering, compressed size and corruption detection."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from starsift.llm import jobs, rans
from starsift.llm.token_files import read_token_files, write_token_files
from tests.helpers import assert_rows_equal, rows
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)


def make_skewed_ids(n):
    return (np.random.default_rng(n).zipf(1.3, n) % 70_000).astype(np.uint32)


@pytest.mark.parametrize(
    "n",
    [
        1,
        31,
        33,
        rans.IDS_PER_CHECKPOINT,
        rans.IDS_PER_CHECKPOINT + 1,
        rans.IDS_PER_BLOCK,
        200_001,
    ],
)
def test_streams_of_any_length_round_trip(n):
    for ids in (
        make_skewed_ids(n),
        np.full(n, 5, np.uint32),
        np.arange(n, dtype=np.uint32),
    ):
        np.testing.assert_array_equal(rans.decompress(rans.compress(ids)), ids)


def test_decodes_arbitrary_ranges_from_checkpoints():
    ids = make_skewed_ids(300_000)
    stream = rans.compress(ids)
    for start, stop in [
        (0, 0),
        (5, 9),
        (16_383, 16_385),
        (65_536, 65_537),
        (70_000, 250_000),
        (299_999, 400_000),
    ]:
        np.testing.assert_array_equal(
            rans.decompress(stream, start, stop), ids[start:stop]
        )


def test_compressed_size_is_close_to_entropy_bound():
    ids = make_skewed_ids(1_000_000) % 500
    counts = np.bincount(ids)
    assert (
        len(rans.compress(ids))
        < 1.04 * -(counts * np.log2(counts / len(ids))).sum() / 8
    )


def test_corruption_is_detected_and_intact_blocks_remain_readable():
    # These streams are corrupted on purpose.
    ids = make_skewed_ids(3 * rans.IDS_PER_BLOCK)
    stream = rans.compress(ids)
    bit_flipped_streams = [
        stream[:offset] + bytes([stream[offset] ^ 1]) + stream[offset + 1 :]
        for offset in (0, 9, 40, len(stream) - 1)
    ]
    for corrupted in (*bit_flipped_streams, stream[:-4], stream[:3]):
        with pytest.raises(rans.CorruptDataError):
            rans.decompress(corrupted)
    np.testing.assert_array_equal(
        rans.decompress(bit_flipped_streams[-1], 0, rans.IDS_PER_BLOCK),
        ids[: rans.IDS_PER_BLOCK],
    )


def test_job_reports_offsets_and_checksums(spark, small_dir):
    encoded = [
        (doc[0], np.array(reference_token_ids(doc[1], 0), "<u4"))
        for doc in sorted(read_sample_rows(small_dir))
    ]
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, ids), start in zip(encoded, starts)
    ]
    assert rows(jobs.stored_token_ids(spark, small_dir)) == expected


DOCS = [
    *((n * 37 % 101 - 20, generate_text(n, 5 * n)) for n in range(101)),
    *make_edge_case_rows(),
]


@pytest.fixture
def store(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_files(
        add_conflicting_columns(documents(session, DOCS), "shard", "ids"),
        str(tmp_path),
        9,
        shard_ids=5000,
    )
    return tmp_path


def test_edge_case_rows_round_trip_in_order_across_shards(spark, store):
    index_rows = spark.read.parquet(str(store / "index")).collect()
    assert sorted(row.file for row in index_rows) == sorted(
        shard.name for shard in store.glob("shards/part-*")
    )
    assert len(index_rows) > 6 and len({row.part for row in index_rows}) == 3
    stored_rows = read_token_files(spark, str(store)).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == [
        *sorted(doc[0] for doc in DOCS[:-1]),
        None,
    ]
    assert [row.start for row in stored_rows] == [
        *accumulate((row.n_tokens for row in stored_rows[:-1]), initial=0)
    ]
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert_rows_equal(
        actual, [(doc[0], reference_token_ids(doc[1], 9)) for doc in DOCS]
    )
    assert_rows_equal(
        read_token_files(spark, str(store), (-3, 40)),
        [row for row in stored_rows[:-1] if -3 <= row.doc_id < 40],
    )


def test_range_read_prunes_out_of_range_shards(spark, store):
    expected = (
        read_token_files(spark, str(store)).filter("doc_id BETWEEN -3 AND 4").collect()
    )
    out_of_range_shards = (
        spark.read.parquet(str(store / "index"))
        .filter("last_doc_id < -3 OR first_doc_id > 4")
        .collect()
    )
    for row in out_of_range_shards:
        # These shards are corrupted on purpose.
        (store / "shards" / row.file).write_bytes(b"damaged")
    assert len(expected) == 8 and len(out_of_range_shards) > 4
    assert_rows_equal(read_token_files(spark, str(store), (-3, 5)), expected)
    assert read_token_files(spark, str(store), (-99, -50)).collect() == []


def test_overwrite_is_rejected_and_missing_shard_is_detected(spark, store):
    with pytest.raises(AnalysisException):
        write_token_files(documents(spark, DOCS[:1]), str(store), 0)
    next(store.glob("shards/part-*")).unlink()
    with pytest.raises(rans.CorruptDataError, match="index lists"):
        read_token_files(spark, str(store))


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), 0)
    assert read_token_files(spark, str(tmp_path)).collect() == []
