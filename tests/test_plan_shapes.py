"""Physical plan properties that determine how jobs scale on a large cluster."""

import re

import pyarrow.parquet as pq
import pytest

from starsift.operators import candidates
from starsift.operators.reranking import backfill_recommendations
from starsift.plans import text
from starsift.plans.inputs import Inputs
from starsift.plans.ratings import centred_item_neighbours, rating_matrix
from starsift.plans.recommenders import build_user_recommender
from starsift.sources.tables import KeyedTable, load_table, save_table
from tests.helpers import get_physical_plan, rows


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_classification_runs_in_one_pass_without_shuffle(spark, odd_dir, capsys):
    inputs = Inputs(spark, odd_dir)
    plan = get_physical_plan(
        inputs.classify(inputs.labelled).select("prediction"), capsys
    )
    assert "Exchange" not in extract_operators(plan)
    assert extract_operators(plan).count("ArrowEvalPython") == 1
    assert "PushedFilters: [IsNotNull(sentiment)]" in plan
    assert "ReadSchema: struct<title:string,text:string,sentiment:string>" in plan


def test_rating_scan_prunes_text_column_and_pushes_down_filter(spark, odd_dir, capsys):
    plan = get_physical_plan(rating_matrix(spark, odd_dir), capsys)
    assert "text" not in re.search("ReadSchema: .*", plan)[0]
    assert "GreaterThanOrEqual(rating,1)" in plan


def test_top_k_limit_is_applied_before_shuffle(spark, odd_dir, capsys):
    plan = get_physical_plan(centred_item_neighbours(spark, odd_dir), capsys)
    assert "row_number(), 20, Partial" in plan
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        extract_operators(plan)
    )


def test_small_batch_lookup_prunes_partitions_by_key(spark, tmp_path, capsys):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(100).selectExpr("id", "0 AS n"))
    table.upsert(spark.range(5, 9).selectExpr("id", "1 AS n"))
    result_df = table.look_up(spark.range(7, 8))
    assert re.search(
        r"PartitionFilters: \[.*_bucket#\d+ = \d", get_physical_plan(result_df, capsys)
    )
    assert len(list(tmp_path.glob("*/_bucket=*"))) == 3
    assert result_df.collect() == [(7, 1)]


@pytest.mark.parametrize("bound", [candidates.MAX_BROADCAST_ENTRIES, 0])
def test_user_lookup_reads_one_bucket_for_any_catalogue_size(
    spark, odd_dir, tmp_path, monkeypatch, capsys, bound
):
    monkeypatch.setattr(candidates, "MAX_BROADCAST_ENTRIES", bound)
    expected = rows(
        build_user_recommender(spark, odd_dir, str(tmp_path))
        .filter("user_id = 'u3'")
        .drop("item_name")
    )
    files = list(tmp_path.glob("candidates/*/*.parquet"))
    other_files = [
        file for file in files if "u3" not in pq.read_table(file)["user_id"].to_pylist()
    ]
    assert (len(files), len(other_files)) == (3, 2)
    # Corrupt the other buckets so that reading any of them would fail.
    for file in other_files:
        file.write_bytes(b"damaged")

    new_session = spark.newSession()
    assert (
        rows(load_table(new_session, f"{tmp_path}/candidates").filter("user_id = 'u3'"))
        == expected
    )
    new_session.conf.set(
        "spark.sql.sources.bucketing.autoBucketedScan.enabled", "false"
    )
    plan = get_physical_plan(
        load_table(new_session, f"{tmp_path}/candidates").filter("user_id = 'u3'"),
        capsys,
    )
    assert "SelectedBucketsCount: 1 out of 3" in plan


def test_bucketed_table_is_not_shuffled_in_join_and_leaves_no_catalog_entry(
    spark, tmp_path, capsys
):
    bucketed_df = save_table(
        spark.range(100).selectExpr("id", "-id AS `a b`"),
        f"{tmp_path}/it's 100%",
        bucket_by="id",
    )
    joined_df = bucketed_df.join(spark.range(7, 9).hint("shuffle_merge"), "id")
    assert (
        extract_operators(get_physical_plan(joined_df, capsys)).count("Exchange") == 1
    )
    assert rows(joined_df) == [(7, -7), (8, -8)]
    assert spark.sql("SHOW TABLES LIKE 'starsift_*'").isEmpty()


def test_backfill_does_not_shuffle_full_lists(spark, capsys):
    recs_df = spark.range(7).selectExpr(
        "string(id DIV 3) AS user_id",
        "int(id % 3 + 1) AS rank",
        "string(id) AS item_id",
    )
    backfilled_df = backfill_recommendations(
        recs_df, recs_df.select("user_id").distinct(), ["6", "x", "y", "z"], 3
    )
    assert rows(backfilled_df) == [(*row, False) for row in rows(recs_df)] + [
        ("2", 2, "x", True),
        ("2", 3, "y", True),
    ]
    assert (
        len(
            re.findall(
                r"\(\d+\) Range", get_physical_plan(backfilled_df.select("*"), capsys)
            )
        )
        == 1
    )
