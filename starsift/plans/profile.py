"""Review data profiling: row counts, missing values, text lengths, class imbalance and frequent terms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.labels import MAX_STARS, NEGATIVE, POSITIVE
from starsift.operators import phrases, profiling
from starsift.operators.distribute import top_k
from starsift.operators.metrics import stack
from starsift.operators.prepare import filter_by_sentiment
from starsift.plans.inputs import Inputs
from starsift.sources.scratch import materialize, scratch_scope
from starsift.sources.workspace import Workspace

__all__ = [
    "profile_reviews",
    "column_profile",
    "length_histogram",
    "value_shares",
    "top_words_by_sentiment",
    "word_cloud_terms",
    "sentiment_phrases",
    "matrix_shapes",
    "approx_review_profile",
    "approx_frequent_terms",
]


def _top_words(cleaned: DataFrame) -> DataFrame:
    return profiling.top_terms(filter_by_sentiment(cleaned, POSITIVE, NEGATIVE))


def profile_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the profiling report and return its single-row `summary`.

    The report also includes `column_profile`, `length_histogram`, `value_shares` and `top_words_by_sentiment`.
    The text is cleaned only once. Except for `n_reviews`, the summary covers labelled reviews only.
    """
    inputs = Inputs(spark, data_dir)
    columns = (
        "user_id",
        "item_id",
        "rating",
        "sentiment",
        "label",
        "clean_text",
        "n_words",
    )
    cleaned = materialize(inputs.clean(inputs.labelled).select(*columns))
    counts = {
        "n_reviews": F.lit(inputs.reviews.count()).cast("bigint"),
        "n_labelled": F.count("*"),
        "n_users": F.count_distinct("user_id"),
        "n_items": F.count_distinct("item_id"),
        "n_empty": F.count_if(F.col("clean_text") == ""),
    }
    percentages = {
        "positive_percent": 100 * F.avg("label"),
        "five_star_percent": 100
        * F.avg(F.col("rating").eqNullSafe(MAX_STARS).cast("int")),
    }
    agg_exprs = (expr.alias(name) for name, expr in {**counts, **percentages}.items())
    summary = profiling.length_stats(cleaned, "n_words", *agg_exprs).selectExpr(
        *counts, "mean AS mean_words", "skewness AS skew_words", *percentages
    )
    report = Workspace(spark, output_dir).save_all(
        summary=summary,
        column_profile=profiling.profile_columns(inputs.reviews),
        length_histogram=profiling.histogram(cleaned, "n_words"),
        value_shares=profiling.value_shares(cleaned, "sentiment", "rating"),
        top_words_by_sentiment=_top_words(cleaned),
    )
    return report["summary"]


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null count of each review column."""
    return profiling.profile_columns(Inputs(spark, data_dir).reviews)


def length_histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """Compute an equal-width histogram of cleaned word counts for the labelled reviews."""
    inputs = Inputs(spark, data_dir)
    return profiling.histogram(inputs.clean(inputs.labelled), "n_words", bins)


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class imbalance as the percentage of labelled reviews per sentiment and per rating."""
    return profiling.value_shares(
        Inputs(spark, data_dir).labelled, "sentiment", "rating"
    )


def top_words_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent cleaned words in positive and in negative reviews, e.g. for a word cloud."""
    inputs = Inputs(spark, data_dir)
    return _top_words(inputs.clean(inputs.reviews))


def _counts_by_sentiment(inputs: Inputs) -> DataFrame:
    cleaned = filter_by_sentiment(inputs.clean(inputs.reviews), POSITIVE, NEGATIVE)
    with scratch_scope() as persist_result:
        return persist_result(
            phrases.count_unigrams_and_bigrams(cleaned, inputs.stop_words, "sentiment")
        )


def word_cloud_terms(
    spark: SparkSession,
    data_dir: str,
    k: int = 100,
    min_score: float = phrases.MIN_PHRASE_SCORE,
) -> DataFrame:
    """Return the top `k` positive and negative word cloud terms, with plurals normalized and collocations detected."""
    counts = _counts_by_sentiment(Inputs(spark, data_dir))
    terms = phrases.cloud_terms(
        counts, phrases.find_phrases(counts, "sentiment", min_score), "sentiment"
    )
    return top_k(terms, ["sentiment"], [F.desc("n"), "term"], k).select(
        "sentiment", "rank", "term", "n"
    )


def sentiment_phrases(
    spark: SparkSession, data_dir: str, min_score: float = phrases.MIN_PHRASE_SCORE
) -> DataFrame:
    """Return bigrams more frequent than expected by chance in positive or negative reviews, with counts and scores."""
    collocations = phrases.find_phrases(
        _counts_by_sentiment(Inputs(spark, data_dir)), "sentiment", min_score
    )
    phrase = F.concat_ws(" ", "first", "second").alias("phrase")
    return collocations.filter("n > expected").select(
        "sentiment", phrase, "n", "expected", "score"
    )


def matrix_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape and density of the train and test rating matrices and the document-term matrix."""
    inputs = Inputs(spark, data_dir)
    train, test = inputs.train_and_test_cells()
    doc_freqs = inputs.words_and_pairs.document_frequencies(
        inputs.clean(inputs.labelled)
    )
    shapes = {
        "train_ratings": profiling.matrix_shape(train, "user_id", "item_id"),
        "test_ratings": profiling.matrix_shape(test, "user_id", "item_id"),
        "review_terms": doc_freqs.agg(
            F.lit(inputs.labelled.count()).cast("bigint").alias("n_rows"),
            F.count("*").alias("n_columns"),
            F.zeroifnull(F.sum("df")).alias("n_cells"),
        ),
    }
    # Materialize here so text is sent to Python workers with the library's small batch size, not the caller's.
    return materialize(profiling.with_density(stack(shapes, "matrix")))


def approx_review_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's distinct user count and its median and 95th-percentile review length.

    Both estimates use fixed-size mergeable sketches, so popular items need no more memory than other items.
    User counts are accurate to about 1%, and length percentiles have a rank error of at most 0.1%.
    """
    inputs = Inputs(spark, data_dir)
    # Hash the user ID because the HLL sketch ignores empty strings.
    user_hash = F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id"))
    sketches = (
        inputs.clean(inputs.labelled)
        .groupBy("item_id")
        .agg(
            F.count("*").alias("n_reviews"),
            F.hll_sketch_estimate(F.hll_sketch_agg(user_hash, 14)).alias(
                "approx_users"
            ),
            F.percentile_approx("n_words", [0.5, 0.95], 1000).alias("lengths"),
        )
    )
    return sketches.selectExpr(
        "item_id",
        "n_reviews",
        "approx_users",
        "lengths[0] AS median_words",
        "lengths[1] AS p95_words",
    )


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, k: int = 100
) -> DataFrame:
    """Estimate the most frequent unigrams and bigrams in each class without shuffling the vocabulary."""
    inputs = Inputs(spark, data_dir)
    return profiling.frequent_terms(
        inputs.clean(inputs.labelled), inputs.words_and_pairs, k
    )
