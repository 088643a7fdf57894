"""Part-of-speech (POS) tagging and lemmatization, using joins to support dictionaries of any size."""

from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property

from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.text import (
    DEFAULT_TAG,
    COARSE_POS_TAGS,
    coarse_pos,
    lemma_candidates,
)
from starsift.operators.distribute import collect_bounded

# Maximum combined row count for broadcasting the three dictionaries; WordNet has about 160,000.
MAX_BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True, eq=False)
class Lexicon:
    """Most common POS tags (token, tag), known lemmas (lemma, pos) and irregular forms (token, pos, lemma)."""

    tags: DataFrame
    lemmas: DataFrame
    exceptions: DataFrame

    @cached_property
    def broadcast(self) -> Broadcast | None:
        """The three dictionaries as broadcast lookup tables, or None if they are too large."""
        entries = collect_bounded(
            self.tags.select("token", "tag")
            .unionByName(self.lemmas.select("pos", "lemma"), allowMissingColumns=True)
            .unionByName(
                self.exceptions.select("token", "pos", "lemma"),
                allowMissingColumns=True,
            ),
            MAX_BROADCAST_ROWS,
        )
        if entries is None:
            return None
        tags = {}
        lemmas = set()
        exceptions = defaultdict(list)
        for token, tag, pos, lemma in zip(*entries.to_pydict().values()):
            if tag is not None:
                tags[token] = tag
            elif token is None:
                lemmas.add((lemma, pos))
            else:
                exceptions[token, pos].append(lemma)
        return self.tags.sparkSession.sparkContext.broadcast(
            (tags, lemmas, dict(exceptions))
        )


def tag_tokens(
    tokens: DataFrame, tags: DataFrame, default: str = DEFAULT_TAG
) -> DataFrame:
    """Add each `token`'s most common `tag` and its coarse `pos`. For context-aware tagging, see `models.tagger`."""
    tagged = tokens.join(tags.select("token", "tag"), "token", "left").fillna(
        {"tag": default}
    )
    return tagged.withColumn("pos", coarse_pos(F.col("tag")))


def lemmatize(tagged: DataFrame, lemmas: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Add a `lemma` column to distinct rows from `tag_tokens`.

    Candidates are the token plus its entries in `exceptions` or, if it has none, the results of the suffix rules.
    The shortest candidate that is a known lemma for the POS is selected, with ties broken by code point order.
    Falls back to the token itself if no candidate is known.
    """
    return _with_known_lemma(tagged, lemmas, exceptions).withColumn(
        "lemma", F.coalesce("lemma", "token")
    )


def _with_known_lemma(
    tagged: DataFrame, lemmas: DataFrame, exceptions: DataFrame
) -> DataFrame:
    irregular_lemmas = exceptions.groupBy("token", "pos").agg(
        F.collect_set("lemma").alias("irregular")
    )
    candidates = F.coalesce("irregular", lemma_candidates(F.col("token"), F.col("pos")))
    known_lemmas = lemmas.select(
        F.col("lemma").alias("form"),
        "pos",
        F.struct(F.length("lemma"), "lemma").alias("known"),
    )
    return (
        tagged.join(irregular_lemmas, ["token", "pos"], "left")
        .withColumn("form", F.explode(F.array_append(candidates, F.col("token"))))
        .join(known_lemmas, ["form", "pos"], "left")
        .groupBy(*tagged.columns)
        .agg(F.min("known").lemma.alias("lemma"))
    )


def get_candidate_pos(tokens: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return (token, pos, lemma) for every candidate POS of each distinct `token`.

    Candidates are the POS of the token's lexicon tag and any POS with a known lemma for it. If there are none,
    every POS is a candidate.
    """
    tagged = tokens.join(
        lexicon.tags.select("token", coarse_pos(F.col("tag")).alias("usual")),
        "token",
        "left",
    )
    candidates = tagged.withColumn("pos", F.explode(F.lit(list(COARSE_POS_TAGS))))
    in_lexicon = F.expr("lemma IS NOT NULL OR pos <=> usual")
    return (
        _with_known_lemma(candidates, lexicon.lemmas, lexicon.exceptions)
        .withColumn(
            "possible",
            in_lexicon == F.max(in_lexicon).over(Window.partitionBy("token")),
        )
        .filter("possible")
        .select("token", "pos", F.coalesce("lemma", "token").alias("lemma"))
    )
