"""Contextual part-of-speech (POS) tagging with a hidden Markov model (HMM) trained on unlabelled reviews.

The lexicon defines each token's candidate tags, and expectation-maximisation (EM) estimates the tag transitions
from all reviews (Merialdo, 1994). In each iteration, every block of reviews receives the probabilities of its
own tokens and returns their expected counts. The vocabulary stays in a DataFrame throughout.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.functions.text import (
    MIN_WORD_LENGTH,
    COARSE_POS_TAGS,
    remove_stop_words,
    treebank_tokenize,
)
from starsift.kernels.sequences import (
    viterbi_decode,
    expected_counts,
    time_major_order,
    split_tokens,
)
from starsift.kernels.terms import TermOccurrences
from starsift.kernels.vectors import row_offsets
from starsift.operators.distribute import Blocks
from starsift.operators.lemmas import Lexicon, get_candidate_pos
from starsift.operators.parameters import resident_blocks
from starsift.operators.terms import Analyzer, TermLookup
from starsift.sources.scratch import IterationCheckpointer, materialize, scratch_scope
from starsift.sources.tables import create_local_df
from starsift.sources.workspace import Workspace

NUM_ITERATIONS = 10
# Target bytes of text per block of reviews.
BLOCK_BYTES = 4 << 20
# Emission probability of an out-of-vocabulary token under each of its candidate tags.
UNSEEN_TOKEN_PROB = 1e-9

# Row keys for transitions from the start state and from each tag. Tokens contain no spaces, so keys cannot collide.
_TRANSITION_SOURCES = [" start", *(f" {tag}" for tag in COARSE_POS_TAGS)]
_COUNT_COLUMNS = [f"count_{tag}" for tag in COARSE_POS_TAGS]
_LEMMA_COLUMNS = [f"lemma_{tag}" for tag in COARSE_POS_TAGS]


class _WhitespaceAnalyzer(Analyzer):
    """Analyzer that treats every space-separated token as a term."""

    def finder(self) -> Callable[[pa.Array], TermOccurrences]:
        return split_tokens


def get_candidate_lemmas(tokenized: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return (token, lemma_a, ...) with the lemma of each distinct token in `tokens` under each candidate tag."""
    with scratch_scope() as keep:
        term_counts = _WhitespaceAnalyzer(()).partial_counts(
            tokenized.select(F.col("tokens").alias("clean_text")), once_per_text=False
        )
        candidate_pos = get_candidate_pos(
            materialize(term_counts.select(F.col("term").alias("token")).distinct()),
            lexicon,
        )
        lemmas_by_tag = (
            candidate_pos.groupBy("token")
            .pivot("pos", list(COARSE_POS_TAGS))
            .agg(F.min("lemma"))
        )
        return keep(lemmas_by_tag.toDF("token", *_LEMMA_COLUMNS))


@dataclass(frozen=True, eq=False)
class Tagger:
    """Fitted HMM with `transitions` (from the start state and each tag) and `emissions` (token, a, n, r, v)."""

    transitions: np.ndarray
    emissions: DataFrame

    def tag(self, tokenized: DataFrame, candidate_lemmas: DataFrame) -> DataFrame:
        """Replace the `tokens` column with the most probable `tags`, using the output of `get_candidate_lemmas`.

        Also adds `clean_text`, the lemmas under those tags, and the joint `log_probability` of tags and tokens.
        Reviews without tokens get empty strings and a log probability of 0.
        """
        emission_cols = (
            F.coalesce(
                tag,
                F.when(F.col(lemma_col).isNotNull(), UNSEEN_TOKEN_PROB).otherwise(0.0),
            ).alias(tag)
            for tag, lemma_col in zip(COARSE_POS_TAGS, _LEMMA_COLUMNS)
        )
        lookup_df = candidate_lemmas.join(self.emissions, "token", "left").select(
            F.col("token").alias("term"), *emission_cols, *_LEMMA_COLUMNS
        )
        transitions = self.transitions

        def decode(tokens: TermOccurrences, vocab: pa.Table) -> pa.StructArray:
            def concat_by_row(words: pa.Array, rows: np.ndarray) -> pa.Array:
                return pc.binary_join(
                    pa.ListArray.from_arrays(row_offsets(rows, tokens.n_texts), words),
                    " ",
                )

            vocab = vocab.take(pc.index_in(tokens.distinct, vocab["term"]))
            likelihoods = np.column_stack(vocab.select(COARSE_POS_TAGS).columns)[
                tokens.codes
            ]
            tag_ids, log_probs = viterbi_decode(tokens.rows, likelihoods, transitions)
            lemmas_by_tag = pa.concat_arrays(
                [vocab[name].combine_chunks() for name in _LEMMA_COLUMNS]
            )
            lemmas = lemmas_by_tag.take(tag_ids * len(vocab) + tokens.codes)
            length_mask = pc.utf8_length(lemmas).to_numpy() >= MIN_WORD_LENGTH
            fields = {
                "tags": concat_by_row(
                    pa.array(COARSE_POS_TAGS).take(tag_ids), tokens.rows
                ),
                "clean_text": concat_by_row(
                    lemmas.filter(length_mask), tokens.rows[length_mask]
                ),
                "log_probability": np.bincount(
                    tokens.rows, log_probs, tokens.n_texts
                ).astype(float),
            }
            return pa.record_batch(fields).to_struct_array()

        output_schema = StructType.fromDDL(
            "tags string, clean_text string, log_probability double"
        )
        texts = tokenized.withColumn("clean_text", F.col("tokens")).drop(
            "tokens", "tags", "log_probability"
        )
        tagged = TermLookup(materialize(lookup_df), _WhitespaceAnalyzer(())).add_column(
            texts, "_tagged", output_schema, decode
        )
        return tagged.drop("clean_text").select("*", "_tagged.*").drop("_tagged")

    def clean(
        self,
        tokenized: DataFrame,
        candidate_lemmas: DataFrame,
        stop_words: Collection[str],
    ) -> DataFrame:
        """Replace the `tokens` column with the `clean_text` input for a contextual classifier.

        Splits the lemmas from `tag` at contractions and internal punctuation, then removes stop words.
        """
        words = remove_stop_words(treebank_tokenize(F.col("clean_text")), stop_words)
        tagged = self.tag(tokenized, candidate_lemmas).drop("tags", "log_probability")
        return tagged.withColumn("clean_text", F.array_join(words, " "))

    def save(self, workspace: Workspace) -> "Tagger":
        """Save the model as a single `tagger` table and return the reloaded copy."""
        transition_rows = [
            (source, *row)
            for source, row in zip(_TRANSITION_SOURCES, self.transitions.tolist())
        ]
        workspace.save(
            "tagger",
            self.emissions.union(
                create_local_df(
                    workspace.spark, transition_rows, self.emissions.schema.toDDL()
                )
            ),
        )
        return Tagger.load(workspace)

    @staticmethod
    def load(workspace: Workspace) -> "Tagger":
        """Load a tagger written by `save`."""
        return _to_tagger(workspace.load("tagger"))


def _to_tagger(probabilities: DataFrame) -> Tagger:
    is_transition = F.col("token").startswith(" ")
    rows = {
        source: row for source, *row in probabilities.filter(is_transition).collect()
    }
    uniform_prob = 1 / len(COARSE_POS_TAGS)
    transitions = np.array(
        [
            rows.get(source, [uniform_prob] * len(COARSE_POS_TAGS))
            for source in _TRANSITION_SOURCES
        ]
    )
    return Tagger(transitions, probabilities.filter(~is_transition))


def _normalize_counts(counts: DataFrame) -> DataFrame:
    """Normalize transition counts per row and emission counts per tag. Keep the old probabilities if a total is 0."""
    is_transition = F.col("key").startswith(" ")
    tag_totals = counts.filter(~is_transition).agg(*map(F.sum, _COUNT_COLUMNS)).first()
    row_total = F.expr(" + ".join(_COUNT_COLUMNS))
    probability_cols = (
        F.coalesce(
            F.try_divide(count_col, F.when(is_transition, row_total).otherwise(total)),
            tag,
        ).alias(tag)
        for tag, count_col, total in zip(COARSE_POS_TAGS, _COUNT_COLUMNS, tag_totals)
    )
    return counts.select("key", "blocks", *probability_cols)


def fit_tagger(
    tokenized: DataFrame, candidate_lemmas: DataFrame, passes: int = NUM_ITERATIONS
) -> Tagger:
    """Fit the HMM with each review's `tokens` as one sequence, using the output of `get_candidate_lemmas`.

    All distributions start uniform, and a tag emits only the tokens it is a candidate for. No smoothing is applied.
    """
    texts = tokenized.filter("tokens <> ''").select("review_id", "tokens")
    n_texts, n_bytes = texts.agg(F.count("*"), F.sum(F.octet_length("tokens"))).first()
    blocks = Blocks.for_iteration(
        texts.sparkSession, n_texts, n_bytes or 0, BLOCK_BYTES
    )

    def pack_block(block: pa.Table) -> tuple[pa.Array, list[np.ndarray]]:
        tokens = split_tokens(block["tokens"].chunk(0))
        order, bounds = time_major_order(tokens.rows)
        return pa.concat_arrays([pa.array(_TRANSITION_SOURCES), tokens.distinct]), [
            tokens.codes[order] + len(_TRANSITION_SOURCES),
            bounds,
        ]

    def run_e_step(arrays: list[np.ndarray], probabilities: np.ndarray) -> np.ndarray:
        return expected_counts(*arrays, probabilities)

    initial_counts = (
        F.expr(f"double(token IS NULL OR {lemma_col} IS NOT NULL)")
        for lemma_col in _LEMMA_COLUMNS
    )
    initial_cols = [
        *(count.alias(name) for count, name in zip(initial_counts, _COUNT_COLUMNS)),
        *map(F.lit(0.0).alias, COARSE_POS_TAGS),
    ]
    with scratch_scope() as keep, resident_blocks(
        blocks.deal(texts, "review_id"), blocks, pack_block, "string"
    ) as cached_blocks:
        checkpointer = IterationCheckpointer()
        keys = cached_blocks.keys().join(
            candidate_lemmas, F.col("key") == F.col("token"), "left"
        )
        model = _normalize_counts(
            checkpointer.advance(keys.select, "key", "blocks", *initial_cols)
        )
        for _ in range(passes if n_texts else 0):
            model = _normalize_counts(
                checkpointer.advance(
                    cached_blocks.exchange,
                    model,
                    COARSE_POS_TAGS,
                    run_e_step,
                    _COUNT_COLUMNS,
                )
            )
        return _to_tagger(
            keep(model.select(F.col("key").alias("token"), *COARSE_POS_TAGS))
        )
