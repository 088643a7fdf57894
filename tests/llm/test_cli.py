"""Test the command-line interface for corpus jobs."""

import runpy
import sys

import pytest

from starsift import cli
from starsift.llm.token_files import read_token_files
from tests.helpers import rows
from tests.llm.corpus import write_data_dir


def test_cli_passes_options_to_job(spark, tmp_path, monkeypatch):
    data_dir = write_data_dir(tmp_path, [(1, None)])
    output_dir = str(tmp_path / "store")
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.setattr(
        sys,
        "argv",
        ["", "stored_token_ids", data_dir, "--output-dir", output_dir, "--end-id", "7"],
    )
    with pytest.raises(SystemExit, match="0"):
        runpy.run_module("starsift.llm", run_name="__main__")
    assert rows(read_token_files(spark, output_dir)) == [(1, 0, 1, bytes([7, 0, 0, 0]))]
