"""TF-IDF weights over the full vocabulary, which is kept as a DataFrame and so has no size limit.

MLlib's `CountVectorizer` and `IDF` would cap the vocabulary, collect it to the driver, and assign zero
weight to terms that appear in every document.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from starsift.functions.vectors import SPARSE_VECTOR_TYPE
from starsift.kernels.terms import weight_lists, weight_vectors
from starsift.operators.terms import Analyzer, TermLookup


def with_idf(frequencies: DataFrame, n_docs: int) -> DataFrame:
    """Add the smoothed `idf = ln((1 + n) / (1 + df)) + 1` to document frequencies."""
    return frequencies.withColumn("idf", F.log((1.0 + n_docs) / (1 + F.col("df"))) + 1)


def fit_tfidf(docs: DataFrame, analyzer: Analyzer, min_df: int = 1) -> DataFrame:
    """Build the vocabulary (term, df, idf) from `docs`. Documents without terms still count towards `n`."""
    return with_idf(
        analyzer.document_frequencies(docs).filter(F.col("df") >= min_df), docs.count()
    )


def with_weights(docs: DataFrame, vocabulary: TermLookup) -> DataFrame:
    """Add `weights`, an array of the review's in-vocabulary terms with their vocabulary columns, `tf` and `weight`.

    Weights are `tf * idf`, L2-normalized per review. Out-of-vocabulary terms are ignored and do not contribute
    to the norm.
    """
    entry_type = (
        StructType([*vocabulary.table.drop("idf").schema.toNullable()])
        .add("tf", "integer")
        .add("weight", "double")
    )
    return vocabulary.add_column(docs, "weights", ArrayType(entry_type), weight_lists)


def apply_tfidf(
    docs: DataFrame, vocabulary: DataFrame, analyzer: Analyzer, *passthrough_cols: str
) -> DataFrame:
    """Return (review_id, term, tf, weight) per review and in-vocabulary term. Reviews with none produce no rows."""
    lookup = TermLookup(vocabulary.select("term", "idf"), analyzer)
    weighted = with_weights(
        docs.select("review_id", *passthrough_cols, "clean_text"), lookup
    )
    # With plain `inline`, Spark first filters on the array size, which would compute every text's weights twice.
    return weighted.select(
        "review_id", *passthrough_cols, F.inline_outer("weights")
    ).filter("term IS NOT NULL")


def tfidf_vectors(
    docs: DataFrame, vocabulary: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Add the `apply_tfidf` weights as a sparse `vector` keyed by the vocabulary's `feature` indices.

    Identical texts get bitwise-identical vectors; a review with no in-vocabulary terms gets an empty vector.
    """
    lookup = TermLookup(vocabulary.select("feature", "term", "idf"), analyzer)
    return lookup.add_column(docs, "vector", SPARSE_VECTOR_TYPE, weight_vectors)
