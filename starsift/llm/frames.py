"""Helpers for adding columns to a DataFrame that handle column name collisions and data skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.session import task_count

# Maximum number of groups for broadcasting a table with one narrow row per group.
MAX_BROADCAST_GROUPS = 10_000


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name based on `name` that does not collide with any column in `df`."""
    existing_cols = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_cols:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a top-level column, replacing any existing column with the same name."""
    tmp_col = unique_column_name(df, "fields")
    df = df.withColumn(tmp_col, struct)
    return df.withColumns(
        {field: F.col(tmp_col)[field] for field in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def with_group_columns(df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Add the columns of `groups` to `df` with a null-safe join on `key`, replacing any with the same name.

    `groups` is a materialized table with one row per `key` and the group size in `n_rows`, which is not added.
    It is broadcast if small. Otherwise, hot keys (those with more than one task's share of the rows) are salted
    by `doc_id` across all tasks. There are fewer hot keys than tasks, so they can be broadcast.
    """
    value_cols = [column for column in groups.columns if column not in (key, "n_rows")]
    join_key = unique_column_name(df, "key")
    salt = unique_column_name(df, "salt")
    # A struct key makes the join null-safe: null fields compare equal, whereas bare nulls do not.
    df, groups = (
        side.withColumn(join_key, F.struct(F.col(key).alias("key")))
        for side in (df.drop(*value_cols), groups)
    )

    n_groups, n_rows = groups.agg(F.count("*"), F.sum("n_rows")).first()
    if n_groups <= MAX_BROADCAST_GROUPS:
        return df.join(
            F.broadcast(groups.select(join_key, *value_cols)), join_key
        ).drop(join_key)

    n_tasks = task_count(df.sparkSession)
    is_hot = F.col("n_rows") > n_rows / n_tasks
    hot_keys = groups.filter(is_hot).select(join_key, F.lit(n_tasks).alias(salt))
    salted = df.join(F.broadcast(hot_keys), join_key, "left").withColumn(
        salt, F.pmod(F.hash("doc_id"), F.coalesce(salt, F.lit(1)))
    )
    salts = F.sequence(F.lit(0), F.when(is_hot, n_tasks - 1).otherwise(0))
    return salted.join(
        groups.select(join_key, F.explode(salts).alias(salt), *value_cols),
        [join_key, salt],
    ).drop(join_key, salt)
