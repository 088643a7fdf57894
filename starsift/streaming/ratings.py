"""Incremental updates to the rating matrix as reviews are inserted, updated and deleted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.changes import ReviewLedger, accumulate, invalid_changes
from starsift.operators.distribute import drop_existing_keys
from starsift.operators.ratings import CELL, filter_valid_ratings
from starsift.plans.inputs import Inputs
from starsift.plans.refresh import RATING_FIELDS
from starsift.session import run_concurrently
from starsift.sources.schemas import STREAM_SCHEMAS
from starsift.sources.workspace import Workspace
from starsift.streaming.runner import open_stream, run_batches

__all__ = ["stream_rating_cells"]


def stream_rating_cells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    changes_dir: str | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Initialize `rating_cells` from the reviews, then update it incrementally from the change stream.

    A review's latest change wins regardless of arrival order, so a late update does not undo a delete. If the
    `reviews` table has changed since the last run, the cells are rebuilt and all changes are replayed.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    ledger = ReviewLedger(
        workspace.keyed_table("review_ratings", ["review_id"]), RATING_FIELDS
    )
    baseline_tag = ledger.table.generation(inputs.fingerprint("reviews"))
    cells_table = workspace.keyed_table("rating_cells", CELL)
    quarantine = workspace.table(
        "invalid_changes", f"{STREAM_SCHEMAS['review_changes']}, reason string"
    )

    def init_cells() -> None:
        ratings = filter_valid_ratings(
            ledger.start(inputs.reviews, baseline_tag)
        ).groupBy(*CELL)
        cells_table.replace(
            ratings.agg(
                F.sum("rating").alias("stars"), F.count("*").alias("n_reviews")
            ),
            baseline_tag,
        )

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        tag = f"{baseline_tag}_{batch_tag}"

        def apply_rating_deltas(changelog_df: DataFrame) -> None:
            deltas = filter_valid_ratings(changelog_df).selectExpr(
                *CELL, "sign * rating AS stars", "sign AS n_reviews"
            )
            accumulate(cells_table, deltas, tag, delete_when=F.col("n_reviews") == 0)

        run_concurrently(
            spark,
            lambda: quarantine.append(
                drop_existing_keys(
                    invalid_changes(batch_df), quarantine.read(), ["change_id"]
                ),
                tag,
            ),
            lambda: ledger.apply(batch_df, tag, apply_rating_deltas),
        )

    _, stream = run_concurrently(
        spark,
        init_cells,
        lambda: open_stream(inputs, "review_changes", workspace, changes_dir),
    )
    run_batches(
        stream, workspace, f"rating_cells_{baseline_tag}", process_batch, keep_running
    )
    return cells_table.read().selectExpr(
        *CELL, "stars / n_reviews AS rating", "n_reviews"
    )
