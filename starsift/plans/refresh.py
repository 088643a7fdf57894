"""Incrementally refresh stored tables from the `review_changes` change feed.

The first run in a directory saves a snapshot of `reviews` as the baseline. Each run then applies the
current feed, processing only changed reviews; reapplying a feed is a no-op. Results compare the current
state with the baseline. Changing `reviews`, the dictionaries or the models starts a new baseline,
as does reverting them to an earlier version.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.changes import ReviewLedger, accumulate, invalid_changes
from starsift.operators.prepare import drop_unlabelled
from starsift.operators.ratings import CELL, rating_matrix, filter_valid_ratings
from starsift.operators.reranking import (
    item_sentiment,
    rerank_by_sentiment,
    with_positive_rate,
)
from starsift.operators.similarity import ITEM_PAIR, item_similarity, updated_pairs
from starsift.operators.tfidf import with_idf
from starsift.plans.inputs import DICTIONARY_TABLES, MODEL_TABLES, Inputs
from starsift.plans.recommenders import candidates
from starsift.session import run_concurrently
from starsift.sources.schemas import REVIEW_FIELDS
from starsift.sources.scratch import materialize
from starsift.sources.tables import KeyedTable
from starsift.sources.workspace import Workspace

__all__ = [
    "merge_review_changes",
    "refresh_item_sentiment",
    "refresh_vocabulary",
    "refresh_item_similarity",
    "refresh_recommendations",
]

RATING_FIELDS = ("user_id", "item_id", "rating", "sentiment")


def _get_version_tags(
    inputs: Inputs, ledger: ReviewLedger, *other_tables: str
) -> tuple[str, str]:
    """Return version tags for the baseline (derived from `reviews` and `other_tables`) and the feed applied to it."""
    source_fingerprint, feed_fingerprint = run_concurrently(
        inputs.spark,
        lambda: inputs.fingerprint("reviews", *other_tables),
        lambda: inputs.fingerprint("review_changes"),
    )
    baseline_tag = ledger.table.generation(source_fingerprint)
    return baseline_tag, f"{baseline_tag}_{feed_fingerprint}"


def merge_review_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into `merged_reviews`, applying the latest valid change for each review.

    Changes that cannot be applied are written to `invalid_changes`.
    """
    inputs = Inputs(spark, data_dir)
    out = Workspace(spark, output_dir)
    ledger = ReviewLedger(
        out.keyed_table("merged_reviews", ["review_id"]),
        inputs.reviews.drop("review_id").columns,
    )
    changes, (baseline_tag, feed_tag) = inputs.table(
        "review_changes"
    ), _get_version_tags(inputs, ledger)
    run_concurrently(
        spark,
        lambda: ledger.start(inputs.reviews, baseline_tag),
        lambda: out.stage(
            "invalid_changes", feed_tag, lambda: invalid_changes(changes)
        ),
    )
    ledger.apply(changes, feed_tag)
    return ledger.reviews().select("review_id", *REVIEW_FIELDS, "last_change_id")


class _SentimentCounts:
    """Persisted per-review predictions and the per-item sentiment counts aggregated from them."""

    def __init__(self, inputs: Inputs, out: Workspace):
        self.inputs = inputs
        self.ledger = ReviewLedger(
            out.keyed_table("review_predictions", ["review_id"]),
            (*RATING_FIELDS, "prediction"),
            inputs.classify,
        )
        self.baseline, self.feed = _get_version_tags(
            inputs, self.ledger, *DICTIONARY_TABLES, *MODEL_TABLES
        )
        self.counts = out.keyed_table("sentiment_counts", ["item_id"])

    def store_baseline(self) -> DataFrame:
        reviews = drop_unlabelled(self.ledger.start(self.inputs.reviews, self.baseline))
        return self.counts.replace(item_sentiment(reviews), self.baseline)

    def apply_feed(self) -> DataFrame:
        def update_counts(deltas: DataFrame) -> None:
            increments = drop_unlabelled(deltas).selectExpr(
                "item_id", "sign AS n_reviews", "sign * prediction AS n_positive"
            )
            accumulate(
                self.counts,
                increments,
                self.feed,
                delete_when=F.col("n_reviews") == 0,
                derive=with_positive_rate,
            )

        self.ledger.apply(self.inputs.table("review_changes"), self.feed, update_counts)
        return self.counts.read()


def refresh_item_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Update the per-item `sentiment_counts` table, classifying only inserted and updated reviews."""
    state = _SentimentCounts(
        Inputs(spark, data_dir, model_dir), Workspace(spark, output_dir)
    )
    old = state.store_baseline().selectExpr(
        "item_id", "n_reviews AS old_n_reviews", "n_positive AS old_n_positive"
    )
    return old.join(state.apply_feed(), "item_id", "full").fillna(0)


def refresh_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the `vocabulary` table, cleaning only inserted and updated reviews.

    Deltas are applied to `document_frequencies` and `document_count`, then the IDF is recomputed for all terms.
    """
    inputs = Inputs(spark, data_dir)
    out = Workspace(spark, output_dir)
    ledger = ReviewLedger(
        out.keyed_table("review_texts", ["review_id"]),
        ("sentiment", "clean_text"),
        inputs.clean,
    )
    baseline_tag, feed_tag = _get_version_tags(inputs, ledger, *DICTIONARY_TABLES)
    doc_freqs = out.keyed_table("document_frequencies", ["term"])
    doc_count = out.table("document_count")

    docs = drop_unlabelled(ledger.start(inputs.reviews, baseline_tag))
    old_doc_freqs, _ = run_concurrently(
        spark,
        lambda: doc_freqs.replace(
            inputs.words_and_pairs.document_frequencies(docs), baseline_tag
        ),
        lambda: doc_count.replace(docs.agg(F.count("*").alias("n")), baseline_tag),
    )

    def update_doc_freqs(deltas: DataFrame) -> None:
        added, removed = (
            inputs.words_and_pairs.partial_counts(
                drop_unlabelled(deltas).filter(predicate), once_per_text=True
            )
            for predicate in ("sign > 0", "sign < 0")
        )
        increments = added.toDF("term", "df").union(removed.selectExpr("term", "-n"))
        accumulate(doc_freqs, increments, feed_tag, delete_when=F.col("df") == 0)

    def update_doc_count(deltas: DataFrame) -> None:
        doc_count.append(
            drop_unlabelled(deltas).agg(F.sum("sign").alias("n")), feed_tag
        )

    ledger.apply(
        inputs.table("review_changes"), feed_tag, update_doc_freqs, update_doc_count
    )
    n_docs = doc_count.read().agg(F.sum("n")).first()[0]
    vocabulary = out.stage(
        "vocabulary", feed_tag, lambda: with_idf(doc_freqs.read(), n_docs)
    )
    comparison = vocabulary.join(
        old_doc_freqs.toDF("term", "old_df"), "term", "left"
    ).fillna({"old_df": 0})
    return comparison.select("term", "old_df", "df", "idf")


def _get_old_and_new_cells(stored_reviews: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return (user_id, item_id, old, new) for all rating matrix entries of users whose valid ratings changed."""
    deltas = filter_valid_ratings(deltas).select(
        *CELL, "rating", "sign", F.lit(False).alias("stored")
    )
    affected = filter_valid_ratings(stored_reviews).join(
        deltas.select("user_id").distinct(), "user_id", "left_semi"
    )
    return (
        deltas.union(affected.select(*CELL, "rating", F.lit(1), F.lit(True)))
        .groupBy(*CELL)
        .agg(
            F.expr("avg(if(stored, rating, NULL)) AS old"),
            F.expr("try_divide(sum(sign * rating), sum(sign)) AS new"),
        )
    )


def refresh_item_similarity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the `item_pairs` table from changed ratings, without recomputing pairs for unaffected users."""
    inputs = Inputs(spark, data_dir)
    out = Workspace(spark, output_dir)
    ledger = ReviewLedger(
        out.keyed_table("train_ratings", ["review_id"]), RATING_FIELDS
    )
    baseline_tag, feed_tag = _get_version_tags(inputs, ledger)
    pairs = out.keyed_table("item_pairs", ITEM_PAIR)

    reviews = ledger.start(inputs.rating_split.apply(inputs.reviews)[0], baseline_tag)
    if not pairs.has(baseline_tag):
        pairs.replace(
            item_similarity(materialize(rating_matrix(reviews))), baseline_tag
        )

    def update_pairs(deltas: DataFrame) -> None:
        if not pairs.has(feed_tag):
            cells = materialize(_get_old_and_new_cells(ledger.reviews(), deltas))
            pairs.upsert(
                updated_pairs(pairs.read(), cells),
                feed_tag,
                delete_when=F.col("n_common") == 0,
            )

    ledger.apply(
        inputs.rating_split.apply(inputs.table("review_changes"))[0],
        feed_tag,
        update_pairs,
    )
    old_pairs = pairs.read(as_of=baseline_tag).select(
        *ITEM_PAIR, F.col("similarity").alias("old_similarity")
    )
    return (
        pairs.read()
        .drop("dot")
        .join(old_pairs, ITEM_PAIR, "full")
        .fillna({"n_common": 0})
    )


def _rank_changes(old_ranks: DataFrame, new_ranks: DataFrame) -> DataFrame:
    joined = old_ranks.toDF(*CELL, "old_rank").join(
        new_ranks.toDF(*CELL, "new_rank"), CELL, "full"
    )
    change_type = F.expr(
        "CASE WHEN old_rank IS NULL THEN 'added' WHEN new_rank IS NULL THEN 'removed' ELSE 'moved' END"
    )
    return joined.filter("NOT old_rank <=> new_rank").withColumn("change", change_type)


def _upsert_list_changes(
    rank_table: KeyedTable, new_ranks: DataFrame, tag: str
) -> None:
    changes = _rank_changes(rank_table.read(), new_ranks).select(
        *CELL, F.col("new_rank").alias("rank")
    )
    rank_table.upsert(changes, tag, delete_when=F.col("rank").isNull())


def refresh_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Update the `recommendation_ranks` table in a single upsert and return only the rows whose rank changed.

    Sentiment is updated incrementally from the changed reviews. Candidates are fully recomputed, because
    changing one rating of a popular item affects almost every user's scores.
    """
    inputs = Inputs(spark, data_dir, model_dir)
    out = Workspace(spark, output_dir)
    state = _SentimentCounts(inputs, out)
    rank_table = out.keyed_table("recommendation_ranks", CELL)
    if not rank_table.has(state.baseline):
        candidate_items, sentiment = run_concurrently(
            spark, lambda: candidates(inputs), state.store_baseline
        )
        rank_table.replace(
            rerank_by_sentiment(candidate_items, sentiment).select(*CELL, "rank"),
            state.baseline,
        )
    if not rank_table.has(state.feed):
        sentiment = state.apply_feed()
        candidate_items = candidates(inputs.over(state.ledger.reviews()))
        _upsert_list_changes(
            rank_table,
            rerank_by_sentiment(candidate_items, sentiment).select(*CELL, "rank"),
            state.feed,
        )
    return _rank_changes(rank_table.read(as_of=state.baseline), rank_table.read())
