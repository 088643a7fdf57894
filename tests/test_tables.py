"""Tests for table storage, scratch space and schema validation."""

import os
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from starsift.errors import ConfigurationError, MissingTableError, SchemaError
from starsift.session import default_settings
from starsift.sources import filesystem, tables
from starsift.sources.schemas import read_input
from starsift.sources.scratch import (
    IterationCheckpointer,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from starsift.sources.tables import (
    KeyedTable,
    Table,
    create_local_df,
    load_table,
    save_table,
)
from starsift.sources.workspace import fingerprint
from tests.helpers import rows


def make_key_value_df(spark, *records):
    return create_local_df(spark, records, "key int, value string")


def test_overwrite_does_not_affect_existing_readers(spark, tmp_path):
    original_df = save_table(make_key_value_df(spark, (1, "a")), str(tmp_path))
    save_table(make_key_value_df(spark, (2, None)), str(tmp_path))
    assert rows(original_df) == [(1, "a")]
    assert rows(load_table(spark, str(tmp_path))) == [(2, None)]


def test_failed_write_preserves_existing_data(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="midway"):
        table.replace(
            spark.range(9).filter(F.assert_true(F.col("id") < 5, "midway").isNull()),
            "next",
        )
    assert table.read().count() == 3
    assert table.replace(spark.range(9), "next").count() == 9


def test_tagged_write_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path), "key int, value string")
    assert rows(table.read()) == []
    for tag in ("first", "first", "second"):
        table.append(make_key_value_df(spark, (1, tag)), tag)
    assert rows(table.read()) == [(1, "first"), (1, "second")]
    assert rows(table.read(as_of="first")) == [(1, "first")]


def test_tag_can_be_reused_after_table_is_replaced(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    generations = []
    for source in "aaba":
        generations.append(table.generation(source))
        table.replace(make_key_value_df(spark, (1, source)), generations[-1])
    assert generations == ["a_1", "a_1", "b_2", "a_3"]

    assert (
        rows(table.replace(make_key_value_df(spark, (2, "again")), "b_2"))
        == rows(table.read())
        == [(2, "again")]
    )


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "UPSERTS_PER_CHECK", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    expected = {}
    for batch in (
        [(1, "a"), (2, "b")],
        [(2, None), (3, "c")],
        [(2, "back"), (3, None)],
        [(1, "z"), (9, None)],
    ):
        table.upsert(
            make_key_value_df(spark, *batch), delete_when=F.col("value").isNull()
        )
        expected.update(batch)
        assert rows(table.read()) == sorted(
            (key, value) for key, value in expected.items() if value
        )
    assert [version.kind for version in table.versions()] == [
        "full",
        "upsert",
        "upsert",
        "full",
        "upsert",
    ]
    assert rows(load_table(spark, str(tmp_path))) == rows(table.read())


def test_read_input_reports_missing_tables_and_schema_mismatches(spark, tmp_path):
    with pytest.raises(MissingTableError, match="word_tags"):
        read_input(spark, str(tmp_path), "word_tags")
    save_table(spark.range(1).toDF("token"), str(tmp_path / "word_tags"))
    with pytest.raises(
        SchemaError, match="token is bigint, not string; tag is missing"
    ):
        read_input(spark, str(tmp_path), "word_tags")


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "a.csv").write_text("one")
    initial_fingerprint = fingerprint(spark, str(tmp_path))
    assert fingerprint(spark, str(tmp_path)) == initial_fingerprint
    (tmp_path / "b.csv").write_text("two")
    assert fingerprint(spark, str(tmp_path)) != initial_fingerprint


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        part_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert part_file.exists() and part_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not part_file.exists()


def test_retained_result_outlives_inner_scope_but_not_outer_scope(spark):
    with scratch_scope():
        with scratch_scope() as retain:
            intermediate_df = materialize(spark.range(3))
            result_df = retain(intermediate_df.filter("id > 0"))
        assert rows(result_df) == [(1,), (2,)]
        assert not filesystem.exists(spark, intermediate_df.inputFiles()[0])
    assert not filesystem.exists(spark, result_df.inputFiles()[0])


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        filesystem.TemporaryFolder(spark, str(tmp_path))


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_default_settings_respect_session_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "99", unset_key: "7"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("3", "7")
    assert spark.conf.get(unset_key, None) is None


def test_default_setting_persists_until_last_overlapping_context_exits(spark):
    config_key = "spark.sql.limit.scaleUpFactor"
    first_stack = ExitStack()
    second_stack = ExitStack()
    for stack in (first_stack, second_stack):
        stack.enter_context(default_settings(spark, {config_key: "7"}))
    first_stack.close()
    assert spark.conf.get(config_key) == "7"
    second_stack.close()
    assert spark.conf.get(config_key, None) is None


def test_checkpointer_keeps_only_latest_state_and_deletes_intermediate_tables(spark):
    def double_ids(state_df):
        return materialize(state_df).selectExpr("2 * id AS id")

    initial_entries = set(os.listdir(get_checkpoint_dir(spark)))
    with scratch_scope():
        checkpointer, state_df = IterationCheckpointer(), spark.range(1, 2)
        for _ in range(3):
            state_df = checkpointer.advance(double_ids, state_df)
        assert rows(state_df) == [(8,)]
        assert len(set(os.listdir(get_checkpoint_dir(spark))) - initial_entries) == 1
    assert set(os.listdir(get_checkpoint_dir(spark))) == initial_entries
