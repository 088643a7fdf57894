"""Tests for the command-line interface."""

import pytest

from starsift import cli
from starsift.sources.tables import load_table
from tests.helpers import rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.JOBS)


def test_job_accepts_options_and_saves_output(spark, odd_dir, tmp_path):
    assert (
        cli.main(
            ["length_histogram", odd_dir, "--bins", "4", "--save-as", str(tmp_path)]
        )
        == 0
    )
    assert load_table(spark, str(tmp_path)).count() == 4


def test_missing_table_prints_single_line_error(tmp_path, capsys):
    assert cli.main(["item_catalog", str(tmp_path)]) == 1
    assert (
        capsys.readouterr().err
        == f"starsift: no finished table at {tmp_path}/reviews\n"
    )
