"""Deterministic pseudo-random values derived from a seed and a row's key columns.

Unlike `rand()`, they are stable under repartitioning, task retries and the addition of other rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def digest(seed: int | str, *key_cols: str) -> Column:
    """Return the hex MD5 of `<seed>:<key>`; sorting by it gives a reproducible random order."""
    return F.md5(
        F.concat_ws(
            ":", F.lit(str(seed)), *(F.col(name).cast("string") for name in key_cols)
        )
    )


def hash_uniform(seed: int | str, *key_cols: str) -> Column:
    """Return a uniform value in [0, 1): the first eight hex digits of `digest` divided by 2^32."""
    return F.conv(F.substring(digest(seed, *key_cols), 1, 8), 16, 10).cast(
        "bigint"
    ) / float(2**32)


def hash_randint(n_choices: int, seed: int | str, *key_cols: str) -> Column:
    """Return a uniform integer in [0, `n_choices`), for any number of choices."""
    return F.pmod(F.xxhash64(F.lit(str(seed)), *key_cols), F.lit(n_choices))
