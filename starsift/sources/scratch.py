"""Materialization of intermediate results to shared storage, so that they survive executor loss."""

import re
import tempfile
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starsift.errors import ConfigurationError
from starsift.session import default_settings, run_concurrently
from starsift.sources import filesystem

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_scope: ContextVar[list[filesystem.TemporaryFolder]] = ContextVar("scratch_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starsift-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/starsift-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a temporary Parquet table, kept by default until the application ends, and read it back.

    This truncates lineage like a checkpoint. It also enables column pruning in later scans and gives the
    planner the table's actual size for broadcast decisions.
    """
    spark = df.sparkSession
    temp_dir = filesystem.TemporaryFolder(spark, make_unique_path(spark, "scratch"))
    _scope.get([]).append(temp_dir)
    with default_settings(spark):
        df.write.mode("append").parquet(temp_dir.path)
    return spark.read.schema(df.schema).parquet(temp_dir.path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete everything materialized inside this block on exit, so that temporary tables do not accumulate.

    Yields a function that materializes a DataFrame in the enclosing scope, so that it outlives the block.
    """
    temp_dirs: list[filesystem.TemporaryFolder] = []
    parent_context = copy_context()
    token = _scope.set(temp_dirs)
    try:
        yield lambda df: parent_context.copy().run(materialize, df)
    finally:
        _scope.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


class IterationCheckpointer:
    """Checkpoints the state of each iteration, cleaning up old states and temporary tables."""

    def __init__(self, n_kept: int = 1):
        self._n_kept = n_kept
        self._states: deque[list[filesystem.TemporaryFolder]] = deque()

    def advance(self, build_fn: Callable[..., DataFrame], *args: Any) -> DataFrame:
        """Materialize `build_fn(*args)` as the next state. Only the last `n_kept` states remain readable."""
        state_dirs: list[filesystem.TemporaryFolder] = []
        token = _scope.set(state_dirs)
        try:
            with scratch_scope() as materialize_result:
                state_df = materialize_result(build_fn(*args))
        finally:
            _scope.reset(token)
            _scope.get([]).extend(state_dirs)
        self._states.append(state_dirs)
        if len(self._states) > self._n_kept:
            for expired_dir in self._states.popleft():
                expired_dir.remove()
        return state_df
