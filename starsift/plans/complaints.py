"""Jobs that summarize customer complaints by product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.labels import NEGATIVE
from starsift.functions.numeric import rank_key
from starsift.models.topics import NUM_TOPICS, fit_topics
from starsift.operators.distribute import top_k
from starsift.operators.prepare import filter_by_sentiment
from starsift.operators.tfidf import apply_tfidf, fit_tfidf
from starsift.plans.inputs import Inputs
from starsift.sources.scratch import materialize
from starsift.sources.tables import create_empty_df
from starsift.sources.workspace import Workspace

__all__ = ["item_complaint_terms", "complaint_topics"]


def item_complaint_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """List the unigrams and bigrams with the highest total TF-IDF weight in each product's negative reviews."""
    inputs = Inputs(spark, data_dir)
    vocabulary = materialize(fit_tfidf(inputs.documents, inputs.words_and_pairs))
    complaints = filter_by_sentiment(inputs.documents, NEGATIVE)
    totals = (
        apply_tfidf(complaints, vocabulary, inputs.words_and_pairs, "item_id")
        .groupBy("item_id", "term")
        .agg(F.sum("weight").alias("total_weight"), F.count("*").alias("n_reviews"))
    )
    top_terms = top_k(totals, ["item_id"], [rank_key("total_weight").desc(), "term"], k)
    return top_terms.select("item_id", "rank", "term", "total_weight", "n_reviews")


def complaint_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = NUM_TOPICS,
) -> DataFrame:
    """Fit a topic model on the negative reviews and return each product's topic distribution.

    Returns one row per product and topic, with the topic's mean `share` across the product's `n_reviews` negative
    reviews and its ten `typical_words`. A product's shares sum to 1. Saves the model, `topic_words` and `item_topics`.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    model = fit_topics(inputs.documents, inputs.single_words, k)
    if model is None:
        return create_empty_df(
            spark,
            "item_id string, topic int, share double, n_reviews bigint, typical_words string",
        )
    model.save(workspace)
    words = workspace.save("topic_words", model.typical_words())
    sorted_words = F.sort_array(F.collect_list(F.struct("rank", "word")))
    labels = words.groupBy("topic").agg(
        F.array_join(sorted_words.word, " ").alias("typical_words")
    )
    item_topics = (
        model.with_shares(filter_by_sentiment(inputs.documents, NEGATIVE))
        .select("item_id", F.posexplode_outer("shares").alias("topic", "share"))
        .groupBy("item_id", "topic")
        .agg(F.avg("share").alias("share"), F.count("*").alias("n_reviews"))
    )
    return workspace.save(
        "item_topics",
        item_topics.join(labels, "topic", "left").select(
            *item_topics.columns, "typical_words"
        ),
    )
