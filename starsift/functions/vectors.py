"""Sparse vectors held as `map<bigint, double>` with ascending keys, and their hand-over to MLlib.

Spark has no function that builds a sparse vector, and interprets lambdas over maps entry by entry, so these
work on Arrow batches.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, MapType

from starsift.kernels.vectors import as_ml_vectors, mix, project

SPARSE_VECTOR_TYPE = MapType(LongType(), DoubleType())


def _apply_vector_udf(
    kernel: Callable[..., pa.Array], return_type: DataType, *columns: Column
) -> Column:
    @F.arrow_udf(return_type)
    def vector_udf(*batches: pa.Array) -> pa.Array:
        return kernel(*batches)

    return vector_udf(*columns)


def interpolate(start: Column, end: Column, fraction: Column) -> Column:
    """Return the vector `(1 - fraction) * start + fraction * end`, dropping zero entries."""
    return _apply_vector_udf(mix, SPARSE_VECTOR_TYPE, start, end, fraction)


def project_vector(vector: Column, projection: Broadcast) -> Column:
    """Remap and scale a vector; `projection` holds sorted feature ids, with a target column and a scale for each."""
    return _apply_vector_udf(
        lambda vectors: project(vectors, *projection.value), SPARSE_VECTOR_TYPE, vector
    )


def to_ml_vector(vector: Column, size: int) -> Column:
    """Convert to an MLlib sparse vector of the given size."""
    return _apply_vector_udf(partial(as_ml_vectors, size=size), VectorUDT(), vector)
