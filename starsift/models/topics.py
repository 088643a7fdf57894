"""Topic modelling of negative reviews with a multinomial mixture fitted by EM (Nigam et al., 2000).

The model is a DataFrame with one row per term, so it scales to any vocabulary size, whereas MLlib's topic models
use a single dense matrix. Each term is weighted by its lift: its frequency in negative reviews relative to all
reviews. With equal weights, topics would describe the products rather than their problems.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from starsift.functions.labels import NEGATIVE
from starsift.functions.numeric import rank_key
from starsift.functions.sampling import hash_randint
from starsift.kernels.terms import column_sums
from starsift.operators.distribute import top_k
from starsift.operators.prepare import filter_by_sentiment
from starsift.operators.terms import Analyzer, TermLookup
from starsift.sources.scratch import materialize, scratch_scope
from starsift.sources.tables import create_local_df
from starsift.sources.workspace import Workspace

NUM_TOPICS = 8

_NUM_ITERATIONS = 10
# Pseudocount of non-negative reviews added to each document frequency, to down-weight rare terms such as typos.
_WEIGHT_SMOOTHING = 5
# Strength of smoothing towards the distribution of all negative reviews. Uniform smoothing would penalize small topics.
_BACKGROUND_WEIGHT = 0.5


@dataclass(frozen=True, eq=False)
class TopicModel:
    """Fitted model with review counts per topic in `sizes`, and per term and topic in `words` (term, weight, counts)."""

    analyzer: Analyzer
    sizes: Sequence[float]
    words: DataFrame

    def typical_words(self, k: int = 10) -> DataFrame:
        """Return each topic's top `k` words by frequency, lift and exclusivity, as (topic, rank, word, weight)."""
        total_count = F.aggregate(
            "counts", F.lit(0.0), lambda total, count: total + count
        ).alias("overall")
        counts = self.words.select(
            "term", "weight", total_count, F.posexplode("counts").alias("topic", "n")
        )
        scored = counts.selectExpr(
            "topic", "term AS word", "weight * n * n / overall AS weight"
        )
        ranked = top_k(scored, ["topic"], [rank_key("weight").desc(), "word"], k)
        return ranked.select("topic", "rank", "word", "weight")

    def with_shares(self, reviews: DataFrame) -> DataFrame:
        """Add `shares`, the posterior probability of each topic. Reviews without known terms get the topic priors."""
        topics = range(len(self.sizes))
        background_freq = sum(F.col("counts")[topic] for topic in topics) / sum(
            self.sizes
        )
        smoothed = [
            F.col("counts")[topic]
            + _BACKGROUND_WEIGHT * (self.sizes[topic] + 1) * background_freq
            for topic in topics
        ]
        totals = self.words.agg(
            *(F.sum(F.col("weight") * count) for count in smoothed)
        ).first()
        log_likelihoods = [
            (F.col("weight") * F.log(smoothed[n] / (totals[n] or 1))).alias(
                f"theme_{n}"
            )
            for n in topics
        ]
        lookup = TermLookup(self.words.select("term", *log_likelihoods), self.analyzer)

        log_priors = F.lit([math.log(size + 1) for size in self.sizes])
        scored = lookup.add_column(
            reviews, "shares", ArrayType(DoubleType()), column_sums
        )
        return (
            scored.withColumn(
                "shares",
                F.zip_with(
                    "shares", log_priors, lambda score, log_prior: score + log_prior
                ),
            )
            .withColumn(
                "shares",
                F.expr("transform(shares, own -> exp(own - array_max(shares)))"),
            )
            .withColumn(
                "shares",
                F.expr(
                    "transform(shares, own -> own / aggregate(shares, 0d, (a, b) -> a + b))"
                ),
            )
        )

    def save(self, workspace: Workspace) -> None:
        """Save the model as the `topic_model` and `topic_sizes` tables."""
        sizes = create_local_df(
            workspace.spark, list(enumerate(self.sizes)), "topic int, n_reviews double"
        )
        workspace.save_all(topic_model=self.words, topic_sizes=sizes)


def _compute_term_weights(
    docs: DataFrame,
    negative_docs: DataFrame,
    analyzer: Analyzer,
    negative_fraction: float,
) -> DataFrame:
    negative_doc_freqs = analyzer.document_frequencies(negative_docs).toDF(
        "term", "negative"
    )
    counts = negative_doc_freqs.join(analyzer.document_frequencies(docs), "term")
    weight = F.col("negative") / (F.col("df") + _WEIGHT_SMOOTHING) / negative_fraction
    return materialize(counts.select("term", weight.alias("weight")))


def _estimate_topic_model(
    assignments: DataFrame, weights: DataFrame, analyzer: Analyzer, k: int
) -> TopicModel:
    topic_counts = F.array(
        *(F.round(F.sum(F.col("shares")[topic]), 6) for topic in range(k))
    ).alias("counts")
    with scratch_scope() as keep:
        assignments = materialize(assignments)
        doc_terms = assignments.select(
            F.explode(F.array_distinct(analyzer.terms())).alias("term"), "shares"
        )
        words = keep(weights.join(doc_terms.groupBy("term").agg(topic_counts), "term"))
        return TopicModel(analyzer, assignments.agg(topic_counts).first().counts, words)


def fit_topics(
    docs: DataFrame, analyzer: Analyzer, k: int = NUM_TOPICS, seed: int = 0
) -> TopicModel | None:
    """Fit `k` topics on the full vocabulary of all negative reviews in `docs`. Return None if there are none."""
    negative_docs = materialize(
        filter_by_sentiment(docs, NEGATIVE).select("review_id", "clean_text")
    )
    n_negative = negative_docs.count()
    if not n_negative:
        return None
    weights = _compute_term_weights(
        docs, negative_docs, analyzer, n_negative / docs.count()
    )
    random_assignment = F.array(
        *(
            (hash_randint(k, seed, "review_id") == topic).cast("double")
            for topic in range(k)
        )
    )
    model = _estimate_topic_model(
        negative_docs.withColumn("shares", random_assignment), weights, analyzer, k
    )
    for _ in range(_NUM_ITERATIONS):
        model = _estimate_topic_model(
            model.with_shares(negative_docs), weights, analyzer, k
        )
    return model
