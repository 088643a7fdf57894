"""Word cloud term extraction: unigrams with normalized plurals, and bigram collocations.

The text is scanned once to count unigrams and bigrams. Later steps only join those counts, so a frequent word
is one row rather than one per occurrence. A bigram is a *phrase* if the log-likelihood ratio of its
contingency table is high (Dunning, 1993).
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.distribute import with_group_aggregates
from starsift.sources.scratch import materialize

# A bigram's log-likelihood ratio must exceed this threshold to count as a phrase.
MIN_PHRASE_SCORE = 30.0

_WORD_PATTERN = r"[\p{L}\p{N}_][\p{L}\p{N}_']*+"


def count_unigrams_and_bigrams(
    docs: DataFrame, stop_words: Collection[str], by: str
) -> DataFrame:
    """Count the n-grams in each group's `clean_text` as (by, first, second, n); `second` is null for unigrams.

    Tokens are runs of letters, numbers, underscores and inner apostrophes, with a trailing `'s` stripped. Stop
    words are not counted, and bigrams never span them. A single trailing s is removed if the singular form also
    occurs in the group.
    """

    def strip_possessive(word: Column) -> Column:
        return F.when(word.endswith("'s"), F.left(word, F.length(word) - 2)).otherwise(
            word
        )

    words = F.transform(
        F.regexp_extract_all("clean_text", F.lit(_WORD_PATTERN), 0), strip_possessive
    )
    tokens = docs.select(
        by,
        F.transform(words, lambda word: F.when(~word.isin(*stop_words), word)).alias(
            "first"
        ),
    )
    bigrams = F.inline_outer(
        F.arrays_zip("first", F.slice("first", 2, F.size("first")).alias("second"))
    )
    # Each word occurrence is `first` in exactly one row, so these rows also give the unigram counts.
    counts = materialize(
        tokens.select(by, bigrams)
        .filter("first IS NOT NULL")
        .groupBy(by, "first", "second")
        .count()
    )

    vocabulary = materialize(counts.select(by, F.col("first").alias("word")).distinct())
    ending_in_s = vocabulary.filter("word LIKE '%s' AND word NOT LIKE '%ss'")
    plural_candidates = ending_in_s.selectExpr(
        by, "word AS plural", "left(word, length(word) - 1) AS word"
    )
    plural_lookup = materialize(
        plural_candidates.join(vocabulary, [by, "word"]).select(by, "plural", "word")
    )
    for word_col in ("first", "second"):
        with_singular = counts.join(
            plural_lookup.toDF(by, word_col, "singular"), [by, word_col], "left"
        )
        counts = with_singular.withColumn(
            word_col, F.coalesce("singular", word_col)
        ).drop("singular")
    ngrams = counts.filter("second IS NOT NULL").unionByName(
        counts.drop("second"), allowMissingColumns=True
    )
    return ngrams.groupBy(by, "first", "second").agg(F.sum("count").alias("n"))


def log_likelihood_ratio(
    n_both: Column, n_first: Column, n_second: Column, total: Column
) -> Column:
    """Compute the G statistic for independence in a 2x2 contingency table, or null if a cell is negative."""
    cells = (
        (n_both, n_first, n_second),
        (n_first - n_both, n_first, total - n_second),
        (n_second - n_both, total - n_first, n_second),
        (total - n_first - n_second + n_both, total - n_first, total - n_second),
    )
    terms = (
        F.when(n > 0, n * F.log(n / row_sum * total / col_sum)).when(n == 0, 0.0)
        for n, row_sum, col_sum in cells
    )
    return 2 * sum(terms)


def find_phrases(
    counts: DataFrame, by: str, min_score: float = MIN_PHRASE_SCORE
) -> DataFrame:
    """Return (by, first, second, n, expected, score) for bigrams that score above `min_score`.

    `counts` should be the materialized output of `count_unigrams_and_bigrams`.
    """
    unigrams = counts.filter("second IS NULL").select(by, "first", "n")
    contingency = (
        counts.filter("second IS NOT NULL")
        .join(
            with_group_aggregates(unigrams, by, total=F.sum("n")).withColumnRenamed(
                "n", "n_first"
            ),
            [by, "first"],
        )
        .join(unigrams.toDF(by, "second", "n_second"), [by, "second"])
    )
    score = log_likelihood_ratio(
        *map(F.col, ("n", "n_first", "n_second", "total"))
    ).alias("score")
    scored = contingency.select(
        by,
        "first",
        "second",
        "n",
        F.expr("n_first / total * n_second AS expected"),
        score,
    )
    return scored.filter(F.col("score") > min_score)


def cloud_terms(counts: DataFrame, phrases: DataFrame, by: str) -> DataFrame:
    """Return phrase and word counts as (by, term, n).

    Occurrences within phrases are subtracted from the word counts, and only positive counts are kept.
    """
    deltas = phrases.selectExpr(
        by, "stack(3, first || ' ' || second, n, first, -n, second, -n) AS (term, n)"
    )
    unigrams = counts.filter("second IS NULL").select(
        by, F.col("first").alias("term"), "n"
    )
    return (
        unigrams.union(deltas)
        .groupBy(by, "term")
        .agg(F.sum("n").alias("n"))
        .filter("n > 0")
    )
