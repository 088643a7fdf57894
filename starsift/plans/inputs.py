"""Job inputs: the tables in a data directory and the derived views shared across jobs."""

import warnings
from copy import copy
from dataclasses import replace
from functools import cached_property, partial

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.errors import MissingTableError, SchemaError
from starsift.functions.text import WORDS, word_count
from starsift.models.linear import LinearModel, load_linear_model
from starsift.models.store import SentimentModel, is_tree_model, load_model
from starsift.models.tagger import Tagger, get_candidate_lemmas
from starsift.operators.cleaning import clean_text, with_tokens
from starsift.operators.distribute import collect_bounded, ensure_parallelism
from starsift.operators.lemmas import Lexicon
from starsift.operators.prepare import drop_unlabelled, with_label
from starsift.operators.ratings import rating_matrix
from starsift.operators.splits import RATING_SPLIT, Split
from starsift.operators.terms import Analyzer
from starsift.session import run_concurrently
from starsift.sources.schemas import (
    INPUT_TABLES,
    REVIEW_TIMESTAMP_FIELDS,
    read_input,
    require_columns,
)
from starsift.sources.scratch import materialize
from starsift.sources.tables import create_local_df, resolve_table_path
from starsift.sources.workspace import Workspace, fingerprint

LEXICON_TABLES = ("word_tags", "word_lemmas", "word_exceptions")
DICTIONARY_TABLES = ("stop_words", *LEXICON_TABLES)
MODEL_TABLES = ("saved_models", "model_terms", "model_card")
RAW_TEXT_COLUMNS = ("title", "text", "full_text")
# Stop words are embedded in query plans. A list this long indicates invalid input.
MAX_STOP_WORDS = 100_000


class Inputs:
    """Access to the tables in `data_dir` and the classifiers in `model_dir` (defaults to `data_dir`).

    Each table is loaded lazily, and its schema is validated when a job first requests it.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, model_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = str(data_dir)
        self.model_dir = str(model_dir or data_dir)
        self.rating_split = RATING_SPLIT

    def over(self, reviews: DataFrame, rating_split: Split = RATING_SPLIT) -> "Inputs":
        """Return a copy with the same dictionaries and model but different reviews, such as a past snapshot."""
        new_inputs = copy(self)
        for cached_attr in ("documents", "train_cells", "test_cells"):
            vars(new_inputs).pop(cached_attr, None)
        new_inputs.reviews, new_inputs.rating_split = reviews, rating_split
        return new_inputs

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return read_input(self.spark, self.data_dir, name)

    def dictionary(self, name: str) -> DataFrame:
        """Read an optional dictionary. `stop_words` defaults to Spark's English list; the others default to empty."""
        try:
            return self.table(name)
        except MissingTableError:
            warnings.warn(
                f"{self.data_dir} has no table {name}; using the default", stacklevel=2
            )
        words = (
            StopWordsRemover.loadDefaultStopWords("english")
            if name == "stop_words"
            else []
        )
        schema = ", ".join(f"{column} string" for column in INPUT_TABLES[name])
        return create_local_df(self.spark, [(word,) for word in words], schema)

    def fingerprint(self, *tables: str) -> str:
        """Return a fingerprint that changes whenever any of the given tables changes."""
        paths = (
            f"{self.model_dir if name in MODEL_TABLES else self.data_dir}/{name}"
            for name in tables
        )
        return fingerprint(
            self.spark, *(resolve_table_path(self.spark, path) for path in paths)
        )

    @cached_property
    def reviews(self) -> DataFrame:
        """All reviews."""
        return self.table("reviews")

    @property
    def dated_reviews(self) -> DataFrame:
        """All reviews, validated to include the creation and ingestion timestamp columns."""
        return require_columns(self.reviews, REVIEW_TIMESTAMP_FIELDS, "reviews")

    @property
    def labelled(self) -> DataFrame:
        """The reviews that have a sentiment, with a `label` column added."""
        return with_label(drop_unlabelled(self.reviews))

    @property
    def requesters(self) -> DataFrame:
        """The distinct non-null user IDs in `rec_requests`."""
        return self.table("rec_requests").select("user_id").dropna().distinct()

    def requests(self, user: str | None = None) -> DataFrame:
        """Return distinct (request_id, user_id) rows from `rec_requests`, or one request with ID 0 for `user`."""
        if user is not None:
            return create_local_df(
                self.spark, [(0, user)], "request_id bigint, user_id string"
            )
        return materialize(
            self.table("rec_requests").select("request_id", "user_id").distinct()
        )

    @cached_property
    def stop_words(self) -> frozenset[str]:
        """The stop words, collected to the driver."""
        words = collect_bounded(
            self.dictionary("stop_words").select("word"), MAX_STOP_WORDS
        )
        if words is None:
            raise SchemaError(f"table stop_words: more than {MAX_STOP_WORDS} rows")
        return frozenset(words["word"].drop_null().to_pylist())

    @cached_property
    def lexicon(self) -> Lexicon:
        """The part-of-speech tag and lemma dictionaries."""
        return Lexicon(
            *run_concurrently(
                self.spark, *(partial(self.dictionary, name) for name in LEXICON_TABLES)
            )
        )

    @cached_property
    def model(self) -> LinearModel:
        """The production linear classifier, for jobs that inspect its terms."""
        saved_model, stop_words = run_concurrently(
            self.spark,
            lambda: load_linear_model(self.spark, self.model_dir, ()),
            lambda: self.stop_words,
        )
        return replace(saved_model, stop_words=stop_words)

    @cached_property
    def classifier(self) -> LinearModel | SentimentModel:
        """The production classifier, either linear or tree-based."""
        workspace = Workspace(self.spark, self.model_dir)
        return load_model(workspace) if is_tree_model(workspace) else self.model

    @property
    def words_and_pairs(self) -> Analyzer:
        """The unigram and bigram analyzer used by the production classifier."""
        return Analyzer(self.stop_words)

    @property
    def single_words(self) -> Analyzer:
        """The unigram analyzer used to compare classifiers."""
        return Analyzer(self.stop_words, WORDS)

    def clean(self, reviews: DataFrame) -> DataFrame:
        """Add `full_text`, `clean_text` and the cleaned word count `n_words` to the given reviews."""
        stop_words, _ = run_concurrently(
            self.spark, lambda: self.stop_words, lambda: self.lexicon.broadcast
        )
        cleaned = clean_text(
            ensure_parallelism(reviews, "review_id"), stop_words, self.lexicon
        )
        return cleaned.withColumn("n_words", word_count(F.col("clean_text")))

    def tokenize(self, reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the tagger inputs: materialized reviews with `tokens` replacing raw text, and candidate lemmas."""
        tokenized = materialize(
            with_tokens(ensure_parallelism(reviews, "review_id"), self.stop_words)
        )
        return tokenized, get_candidate_lemmas(tokenized, self.lexicon)

    def model_input(self, reviews: DataFrame, tagger: Tagger | None) -> DataFrame:
        """Replace the raw review text with `clean_text`, using the model's `tagger` if it has one."""
        if tagger is None:
            return self.clean(reviews).drop(*RAW_TEXT_COLUMNS)
        return tagger.clean(*self.tokenize(reviews), self.stop_words)

    def classify(self, reviews: DataFrame) -> DataFrame:
        """Replace raw text with `clean_text` and add the production model's `probability` and `prediction`."""
        run_concurrently(
            self.spark,
            lambda: self.classifier.prepare(),
            lambda: self.lexicon.broadcast,
        )
        return self.classifier.predict(
            self.model_input(reviews, self.classifier.tagger)
        )

    @cached_property
    def documents(self) -> DataFrame:
        """The cleaned labelled reviews (review_id, item_id, sentiment, label, clean_text), materialized once."""
        return materialize(
            self.clean(self.labelled).select(
                "review_id", "item_id", "sentiment", "label", "clean_text"
            )
        )

    @cached_property
    def train_cells(self) -> DataFrame:
        """The rating matrix used to train recommenders, materialized once."""
        return materialize(rating_matrix(self.rating_split.apply(self.reviews)[0]))

    @cached_property
    def test_cells(self) -> DataFrame:
        """The rating matrix of the held-out reviews, materialized once."""
        return materialize(rating_matrix(self.rating_split.apply(self.reviews)[1]))

    def train_and_test_cells(self) -> list[DataFrame]:
        """Compute the train and test rating matrices concurrently."""
        return run_concurrently(
            self.spark, lambda: self.train_cells, lambda: self.test_cells
        )
