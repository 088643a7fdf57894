"""Jobs for cleaning review text and inspecting each preprocessing step."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.text import (
    combine_title_text,
    remove_stop_words,
    treebank_tokenize,
    word_count,
)
from starsift.models.tagger import Tagger, fit_tagger
from starsift.operators.cleaning import token_text
from starsift.operators.distribute import ensure_parallelism
from starsift.operators.lemmas import lemmatize, tag_tokens
from starsift.operators.profiling import preview
from starsift.operators.tfidf import apply_tfidf, fit_tfidf
from starsift.plans.inputs import Inputs
from starsift.sources.scratch import materialize, scratch_scope
from starsift.sources.workspace import Workspace

__all__ = [
    "clean_reviews",
    "review_tokens",
    "token_lemmas",
    "preview_reviews",
    "tag_reviews_in_context",
    "split_contractions",
]


def _full_text() -> Column:
    return combine_title_text(F.col("title"), F.col("text"))


def clean_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the labelled reviews with their cleaned, lemmatized text as `cleaned_reviews`.

    The saved table keeps every input column so that training and serving do not have to repeat the cleaning.
    """
    inputs = Inputs(spark, data_dir)
    cleaned = Workspace(spark, output_dir).save(
        "cleaned_reviews", inputs.clean(inputs.labelled)
    )
    return cleaned.select(
        "review_id", "item_id", "full_text", "clean_text", "label", "n_words"
    )


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's unlemmatized tokens: lowercased, without surrounding punctuation, numbers or stop words."""
    inputs = Inputs(spark, data_dir)
    tokenized = ensure_parallelism(inputs.reviews, "review_id").withColumn(
        "tokens", token_text(_full_text(), inputs.stop_words)
    )
    n_tokens = F.when(F.col("tokens") == "", 0).otherwise(word_count(F.col("tokens")))
    return tokenized.select("review_id", "tokens", n_tokens.alias("n_tokens"))


def token_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct token with its count, POS tag, word class and lemma, for inspecting the lexicon."""
    inputs = Inputs(spark, data_dir)
    # Aggregate the raw tokens first so that each distinct value is normalised only once.
    raw_counts = (
        inputs.reviews.select(F.explode(F.split(_full_text(), " ")).alias("piece"))
        .groupBy("piece")
        .count()
    )
    token_counts = raw_counts.groupBy(
        token_text(F.col("piece"), inputs.stop_words).alias("token")
    ).agg(F.sum("count").alias("n"))
    tagged = tag_tokens(
        materialize(token_counts).filter("token <> ''"), inputs.lexicon.tags
    )
    return lemmatize(tagged, inputs.lexicon.lemmas, inputs.lexicon.exceptions)


def preview_reviews(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return raw and cleaned text for the first `n` reviews per sentiment value. Only those reviews are cleaned."""
    inputs = Inputs(spark, data_dir)
    preview_ids = materialize(
        preview(
            inputs.labelled.select("sentiment", "review_id"),
            "review_id",
            n,
            by=["sentiment"],
        )
    )
    cleaned = inputs.clean(
        inputs.reviews.join(preview_ids.drop("sentiment"), "review_id")
    )
    return cleaned.select(
        "sentiment",
        "position",
        "review_id",
        "item_id",
        "user_id",
        "rating",
        "full_text",
        "clean_text",
    )


def tag_reviews_in_context(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tagger_dir: str | None = None,
) -> DataFrame:
    """Apply contextual POS tagging and lemmatization to every review and save the result as `cleaned_reviews`.

    The tagger is fitted on all reviews and the lexicon, saved as `tagger`, and reloaded before it is applied.
    If `tagger_dir` is given, the tagger saved there by an earlier run is used instead.
    """
    inputs = Inputs(spark, data_dir)
    out = Workspace(spark, output_dir)
    reviews = inputs.reviews.select(
        "review_id", "item_id", "sentiment", "title", "text"
    )
    with scratch_scope():
        tokenized, candidates = inputs.tokenize(reviews)
        tagger = (
            Tagger.load(Workspace(spark, tagger_dir))
            if tagger_dir
            else fit_tagger(tokenized, candidates).save(out)
        )
        return out.save("cleaned_reviews", tagger.tag(tokenized, candidates)).drop(
            "item_id", "sentiment"
        )


def split_contractions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the cleaned reviews on contractions and internal punctuation, then compute TF-IDF on the tokens.

    Saves the tokens as `review_words`, the unigram and bigram `vocabulary`, and each review's `term_weights`.
    """
    inputs = Inputs(spark, data_dir)
    out = Workspace(spark, output_dir)
    tokens = remove_stop_words(
        treebank_tokenize(F.col("clean_text")), inputs.stop_words
    ).alias("pieces")
    tokenized = inputs.clean(inputs.labelled).select("review_id", tokens)
    concatenated = tokenized.selectExpr(
        "review_id", "array_join(pieces, ' ') AS words", "size(pieces) AS n_words"
    )
    review_words = out.save("review_words", concatenated)
    docs = review_words.select("review_id", F.col("words").alias("clean_text"))
    vocabulary = out.save("vocabulary", fit_tfidf(docs, inputs.words_and_pairs))
    out.save("term_weights", apply_tfidf(docs, vocabulary, inputs.words_and_pairs))
    return review_words
