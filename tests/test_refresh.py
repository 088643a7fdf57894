"""Tests for merging the change feed into stored tables: incremental batches, restarts and idempotency."""

import pytest

from starsift.cli import JOBS
from starsift.plans import refresh
from starsift.sources.workspace import Workspace
from tests import shop
from tests.helpers import rows


def test_merge_quarantines_invalid_changes_and_preserves_other_columns(spark, tmp_path):
    workspace = Workspace(spark, tmp_path / "out")
    refresh.merge_review_changes(
        spark,
        shop.write(tmp_path, reviews=[shop.make_review(1, brand="Acme")]),
        workspace.folder,
    )
    assert rows(workspace.load("invalid_changes"), "change_id", "reason") == [
        (9, "unknown_op"),
        (10, "no_item"),
    ]
    assert rows(
        workspace.load("merged_reviews").filter("review_id = 1"), "item_id", "brand"
    ) == [("p5", "Acme")]
