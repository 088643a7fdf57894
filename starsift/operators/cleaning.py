"""Text preprocessing: convert a review's title and body into the cleaned text used by every model."""

from collections.abc import Callable, Collection, Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.text import (
    MIN_WORD_LENGTH,
    combine_title_text,
    drop_short_tokens,
)
from starsift.kernels.text import clean_piece, content_token, map_tokens
from starsift.operators.lemmas import Lexicon, lemmatize, tag_tokens
from starsift.sources.scratch import materialize

_TOKEN_CACHE_SIZE = 1 << 18


def clean_text(
    reviews: DataFrame, stop_words: Collection[str], lexicon: Lexicon | None = None
) -> DataFrame:
    """Add the `full_text` and `clean_text` columns. `clean_text` is empty rather than null if no tokens remain.

    Lowercases the text, splits it on spaces, strips leading and trailing punctuation, and drops stop words and tokens
    containing digits. The remaining tokens are lemmatized if a lexicon is given, then one-letter words are dropped.

    A lexicon within the size limit is broadcast and applied to each Arrow batch to avoid shuffling the text.
    A larger lexicon is joined with the distinct tokens, which gives the same result.
    """
    texts = reviews.withColumn(
        "full_text", combine_title_text(F.col("title"), F.col("text"))
    )
    if lexicon is None:
        return texts.withColumn("clean_text", _join_words(_tokenize(stop_words)))
    if lexicon.broadcast is None:
        return _clean_by_joins(texts, stop_words, lexicon)
    stop_word_set = frozenset(stop_words)
    broadcast_lexicon = lexicon.broadcast
    cleaned = _rewrite_tokens(
        F.col("full_text"),
        lambda: partial(clean_piece, stop_word_set, *broadcast_lexicon.value),
    )
    return texts.withColumn("clean_text", cleaned)


def token_text(text: Column, stop_words: Collection[str]) -> Column:
    """Return a text's `content_tokens` as a space-separated string, about three times as fast as building the array."""
    stop_word_set = frozenset(stop_words)
    return _rewrite_tokens(text, lambda: partial(content_token, stop_word_set))


def with_tokens(reviews: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Replace the `title` and `text` columns with a `tokens` column holding their combined `token_text`."""
    tokens = token_text(combine_title_text(F.col("title"), F.col("text")), stop_words)
    return reviews.withColumn("tokens", tokens).drop("title", "text")


def _tokenize(stop_words: Collection[str]) -> Column:
    """Tokenize `full_text`. All cleaning paths tokenize in Python because the JVM recognizes fewer Unicode digits."""
    return F.split(token_text(F.col("full_text"), stop_words), " ")


def _join_words(words: Column) -> Column:
    return F.array_join(drop_short_tokens(words, MIN_WORD_LENGTH), " ")


def _rewrite_tokens(
    text: Column, mapper_factory: Callable[[], Callable[[str], str | None]]
) -> Column:
    """Replace or drop each token using a memoized mapper, which runs about once per distinct token in each task."""

    @F.arrow_udf("string")
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_mapper = lru_cache(_TOKEN_CACHE_SIZE)(mapper_factory())
        for texts in batches:
            yield map_tokens(texts, cached_mapper)

    return clean(text)


def _clean_by_joins(
    texts: DataFrame, stop_words: Collection[str], lexicon: Lexicon
) -> DataFrame:
    exploded_tokens = F.posexplode(_tokenize(stop_words)).alias("place", "token")
    tokens = texts.select("review_id", exploded_tokens)
    tagged = tag_tokens(tokens.select("token").distinct(), lexicon.tags)
    inflected = lemmatize(tagged, lexicon.lemmas, lexicon.exceptions).filter(
        "lemma <> token"
    )
    ordered_words = F.sort_array(
        F.collect_list(F.struct("place", F.coalesce("lemma", "token").alias("word")))
    )
    cleaned_texts = (
        tokens.join(materialize(inflected.select("token", "lemma")), "token", "left")
        .groupBy("review_id")
        .agg(_join_words(ordered_words.word).alias("_sentence"))
    )
    joined = texts.join(cleaned_texts, "review_id", "left").select(
        *texts.columns, "_sentence"
    )
    return joined.withColumn("clean_text", F.coalesce("_sentence", F.lit(""))).drop(
        "_sentence"
    )
