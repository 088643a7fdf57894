"""Summary statistics for profiling a review dataset before model training."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.numeric import safe_divide
from starsift.kernels.terms import find_heavy_hitters
from starsift.operators.distribute import global_top_k, materialize_small, top_k
from starsift.operators.terms import Analyzer
from starsift.sources.tables import create_empty_df


def preview(
    df: DataFrame, order_by: str, n: int = 5, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `n` rows with their `position`, per group if `by` is given."""
    return (
        top_k(df, by, [order_by], n, "position")
        if by
        else global_top_k(df, [order_by], n, "position")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute (column_name, data_type, n_rows, n_non_null) for every column in a single scan."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count(f"column_{index}").alias("n_non_null"),
        )
        for index, (name, data_type) in enumerate(df.dtypes)
    ]
    renamed = df.toDF(*(f"column_{index}" for index in range(len(column_stats))))
    return renamed.agg(F.array(*column_stats).alias("lines")).select(F.inline("lines"))


def matrix_shape(entries: DataFrame, row: str, column: str) -> DataFrame:
    """Return (n_rows, n_columns, n_cells) for a sparse matrix in coordinate (COO) format."""
    return entries.agg(
        F.count_distinct(row).alias("n_rows"),
        F.count_distinct(column).alias("n_columns"),
        F.count("*").alias("n_cells"),
    )


def with_density(shapes: DataFrame) -> DataFrame:
    """Add `density`, the fraction of matrix cells that are populated."""
    return shapes.withColumn(
        "density",
        safe_divide("n_cells", F.col("n_rows").cast("double") * F.col("n_columns")),
    )


def histogram(df: DataFrame, column: str, bins: int = 100) -> DataFrame:
    """Return (bin, lo, hi, n) for equal-width bins of an integer column, including empty bins.

    The last bin includes the maximum. The range of a constant column is padded by 0.5 on each side. Bins are
    assigned with integer arithmetic, so a value on an edge is never rounded into the bin below.
    """
    counts = materialize_small(
        df.groupBy(F.col(column).cast("bigint").alias("value")).count()
    ).dropna()
    min_value, max_value = counts.agg(F.min("value"), F.max("value")).first()
    if min_value is None:
        return create_empty_df(
            df.sparkSession, "bin int, lo double, hi double, n bigint"
        )
    padding = int(min_value == max_value)
    doubled_min = 2 * min_value - padding
    doubled_range = 2 * (max_value - min_value + padding)

    def get_bin_edge(index: Column) -> Column:
        return doubled_min / 2 + index * (doubled_range / 2) / bins

    bin_index = F.call_function(
        "div", (2 * F.col("value") - doubled_min) * bins, F.lit(doubled_range)
    )
    binned = counts.select(F.least(bin_index, F.lit(bins - 1)).alias("bin"), "count")
    totals = (
        binned.union(df.sparkSession.range(bins).withColumn("count", F.lit(0)))
        .groupBy("bin")
        .sum("count")
    )
    return totals.select(
        F.col("bin").cast("int"),
        get_bin_edge(F.col("bin")).alias("lo"),
        get_bin_edge(F.col("bin") + 1).alias("hi"),
        F.col("sum(count)").alias("n"),
    )


def sample_skewness(column: str) -> Column:
    """Return a bias-corrected skewness aggregate: null for fewer than three values, 0 for a constant column."""
    n = F.count(column).cast("double")
    return F.when(
        n >= 3,
        F.zeroifnull(F.skewness(column)) * F.try_divide(F.sqrt(n * (n - 1)), n - 2),
    )


def length_stats(df: DataFrame, column: str, *extra_aggs: Column) -> DataFrame:
    """Compute a column's `mean`, its sample `skewness` and any `extra_aggs` as one row, in a single pass."""
    return df.agg(
        F.avg(column).alias("mean"),
        sample_skewness(column).alias("skewness"),
        *extra_aggs,
    )


def value_shares(df: DataFrame, *columns: str) -> DataFrame:
    """Return (column_name, value, n, percent) per non-null value; the denominator includes rows with nulls."""
    values = [
        F.struct(
            F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value")
        )
        for name in columns
    ]
    counts = (
        df.select(F.inline(F.array(*values)))
        .dropna()
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n"))
    )
    return counts.withColumn("percent", 100 * safe_divide("n", F.lit(df.count())))


def class_counts(df: DataFrame) -> DataFrame:
    """Count the rows for each observed label as (label, n)."""
    return df.groupBy("label").agg(F.count("*").alias("n"))


def top_terms(reviews: DataFrame, by: str = "sentiment", k: int = 100) -> DataFrame:
    """Return each group's `k` most frequent words in `clean_text` as (by, rank, word, n).

    Ties are broken by code point order.
    """
    words = reviews.select(
        by, F.explode(F.split("clean_text", " ")).alias("word")
    ).filter("word <> ''")
    counts = words.groupBy(by, "word").agg(F.count("*").alias("n"))
    return top_k(counts, [by], [F.desc("n"), "word"], k).select(by, "rank", "word", "n")


def frequent_terms(
    docs: DataFrame, analyzer: Analyzer, k: int = 100, error: float = 1e-4
) -> DataFrame:
    """Return the approximate top `k` terms per class as (label, rank, term, approx_count, total).

    Each batch of documents emits only its top `k` terms and those with a relative frequency of at least `error`.
    This avoids shuffling the full vocabulary, and underestimates each count by less than `error * total`.
    """
    extract_terms = analyzer.finder()

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in batch["label"].unique():
                heavy_hitters = find_heavy_hitters(
                    extract_terms(
                        batch["clean_text"].filter(pc.equal(batch["label"], label))
                    ),
                    error,
                    k,
                )
                yield heavy_hitters.append_column(
                    "label", pa.repeat(label, len(heavy_hitters))
                )

    summaries = docs.select("label", "clean_text").mapInArrow(
        summarize_batches, "term string, n bigint, label int"
    )
    counts = summaries.groupBy("label", "term").agg(F.sum("n").alias("approx_count"))
    # Each class's total is stored in a sentinel row with a null term, which ranks first.
    ranked = top_k(
        counts, ["label"], [F.desc("approx_count"), F.asc_nulls_first("term")], k + 1
    )
    total = F.max("approx_count").over(Window.partitionBy("label")).alias("total")
    return ranked.select(
        "label", F.expr("rank - 1 AS rank"), "term", "approx_count", total
    ).dropna()
