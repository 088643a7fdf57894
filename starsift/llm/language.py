"""Nearest-centroid language identification with multiple centroids per language.

Each text is an L2-normalized TF-IDF vector of hashed character n-grams. Each language's vectors are clustered
with spherical k-means, so that different scripts and registers get their own centroids. A text is assigned the
language of the centroid with the highest cosine similarity, and is rejected if that similarity is too low.

The rejection threshold depends on length, since short texts carry less signal. The squared tangent of the
angle to the centroid is roughly inversely proportional to the n-gram count. Their product, the language's
*scatter*, is estimated from the labelled texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.batches import map_texts, broadcast_model, iter_slices, struct_array
from starsift.llm.frames import (
    unique_column_name,
    with_struct_fields,
    with_group_columns,
)
from starsift.operators.distribute import number_rows, top_k
from starsift.sources.scratch import IterationCheckpointer, materialize
from starsift.sources.tables import load_table, save_table

UNDETERMINED = "und"
MIN_SIMILARITY = 0.5
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 15
N_FEATURES = 1 << FEATURE_BITS
# Number of centroids per broadcast; a full block takes 32 MB.
CENTROIDS_PER_BLOCK = 256

_MIN_TEXTS_PER_CENTROID = 25
_KMEANS_ITERATIONS = 10
_SCATTER_QUANTILE = 0.75
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Lookup table indexed by code point, up to the last Unicode plane that contains letters.
_IS_LETTER = np.strings.isalpha(np.arange(0x40000, dtype=np.uint32).view("U1"))


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's hashed n-gram features and their counts. Runs of non-letters collapse to a single space."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = _IS_LETTER.take(code_points, mode="clip")
    code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))[
        np.append(is_letter.any(), is_letter[1:] | is_letter[:-1])
    ]
    hashes = [code_points * _HASH_MULTIPLIER]
    for n in range(1, MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] ^ code_points[n:]) * _HASH_MULTIPLIER)
    counts = np.bincount(np.concatenate(hashes) >> (32 - FEATURE_BITS))
    features = np.flatnonzero(counts > 0)
    return features, counts[features]


def _normalized_tfidf(
    idf: np.ndarray, features: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return weights / (np.linalg.norm(weights) or 1)


@dataclass(frozen=True)
class LanguageProfiles:
    """A fitted classifier: `idf` weights and a materialized `languages` table (lang, centroids, scatter) of any size."""

    idf: np.ndarray
    languages: DataFrame

    def blocks(self) -> Iterator["CentroidBlock"]:
        """Yield all centroids in blocks of about `CENTROIDS_PER_BLOCK`. Always yields at least one block."""
        n_languages, max_centroids = self.languages.agg(
            F.count("*"), F.max(F.length("centroids") / self.idf.nbytes)
        ).first()
        languages_per_block = max(1, int(CENTROIDS_PER_BLOCK / (max_centroids or 1)))
        block_dfs = [self.languages]
        if n_languages > languages_per_block:
            numbered_df = materialize(number_rows(self.languages, "lang", "place"))
            block_dfs = [
                numbered_df.filter(f"place DIV {languages_per_block} = {n}")
                for n in range(math.ceil(n_languages / languages_per_block))
            ]
        for block_df in block_dfs:
            rows = sorted(block_df.select("lang", "centroids", "scatter").collect())
            centroids = np.frombuffer(
                b"".join(row.centroids for row in rows), np.float32
            ).reshape(-1, N_FEATURES)
            rows_by_centroid = [
                row
                for row in rows
                for _ in range(len(row.centroids) // self.idf.nbytes)
            ]
            scatter = np.array([row.scatter for row in rows_by_centroid])
            yield CentroidBlock(
                self.idf,
                centroids.T.copy(),
                [row.lang for row in rows_by_centroid],
                scatter,
            )


@dataclass(frozen=True)
class CentroidBlock:
    """An in-memory subset of the profiles. Column i of `centroids` corresponds to `languages[i]` and `scatter[i]`."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    scatter: np.ndarray

    def classify(self, texts: pa.Array, min_similarity: float) -> pa.StructArray:
        """Classify a batch of texts, returning the fields that `identify_language` adds."""
        best_index = np.full(len(texts), len(self.languages))
        best_cosine = np.zeros(len(texts))
        n_grams = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts.to_pylist()):
            features, counts = _count_ngrams(text)
            if len(features) and self.languages:
                cosines = _normalized_tfidf(
                    self.idf, features, counts
                ) @ self.centroids.take(features, axis=0)
                best_index[i], best_cosine[i], n_grams[i] = (
                    cosines.argmax(),
                    cosines.max(),
                    counts.sum(),
                )
        expected_cosine = 1 / np.sqrt(
            1 + np.append(self.scatter, 0.0)[best_index] / np.maximum(n_grams, 1)
        )
        return struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(best_index),
            score=best_cosine.clip(0, 1),
            rejected=(n_grams == 0) | (best_cosine < min_similarity * expected_cosine),
            n_grams=n_grams,
        )


def _compute_idf(labelled_docs: DataFrame) -> np.ndarray:
    """Compute smoothed IDF over all labelled texts. The extra index `N_FEATURES` holds the total document count."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(N_FEATURES + 1, np.int64)
        for batch in batches:
            doc_freqs[N_FEATURES] += len(batch)
            for row_slice in iter_slices(batch["text"]):
                for text in batch["text"][row_slice].to_pylist():
                    doc_freqs[_count_ngrams(text)[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "n_texts": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = labelled_docs.select("text").mapInArrow(
        count_doc_freqs, "feature bigint, n_texts bigint"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("n_texts").alias("n_texts"))
        .toArrow()
    )
    doc_freqs = np.bincount(
        totals["feature"].to_numpy(), totals["n_texts"].to_numpy(), N_FEATURES + 1
    )
    return (np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1])) + 1).astype(np.float32)


def _sample_per_language(labelled_docs: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to `sample_size` distinct texts per language, taking those with the smallest hashes.

    Hashes are uniform, so the cutoff can be estimated from each language's distinct text count. Only texts below
    that cutoff, plus a safety margin, are shuffled and ranked, which avoids a full sort of each language.
    """
    hashed_docs = labelled_docs.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    language_sizes = (
        hashed_docs.groupBy("lang")
        .agg(F.count_distinct("draw").alias("size"))
        .withColumn("n_rows", F.col("size"))
    )
    docs_with_size = with_group_columns(
        hashed_docs.withColumn("doc_id", F.col("draw")),
        materialize(language_sizes),
        "lang",
    )
    candidates = docs_with_size.filter(
        F.col("draw") * F.col("size") <= sample_size + 10 * math.sqrt(sample_size)
    )
    return top_k(candidates.distinct(), ["lang"], ["draw"], sample_size).select(
        "lang", "draw", "text"
    )


def _spherical_kmeans(vectors: pa.Table, max_centroids: int) -> pa.Table:
    """Run spherical k-means on one language's sampled vectors, initialized with the first k in hash order."""
    vectors = vectors.sort_by("draw")
    sparse_vectors = [
        (f.values.to_numpy(), w.values.to_numpy())
        for f, w in zip(vectors["features"], vectors["weights"])
    ]
    k = min(max_centroids, max(1, len(sparse_vectors) // _MIN_TEXTS_PER_CENTROID))
    assignments = range(k)
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((k, N_FEATURES), np.float32)
        for cluster, (features, weights) in zip(assignments, sparse_vectors):
            sums[cluster, features] += weights
        sums = sums[sums.any(axis=1)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        assignments = [
            (centroids[:, features] @ weights).argmax()
            for features, weights in sparse_vectors
        ]
    return pa.table({"lang": vectors["lang"][:1], "centroids": [centroids.tobytes()]})


def _fit_centroids(
    sampled_docs: DataFrame, idf: np.ndarray, max_centroids: int
) -> LanguageProfiles:
    def vectorize(texts: pa.Array) -> pa.StructArray:
        ngram_counts = [_count_ngrams(text) for text in texts.to_pylist()]
        return struct_array(
            features=pa.array(
                [features.astype(np.int16) for features, _ in ngram_counts],
                pa.list_(pa.int16()),
            ),
            weights=pa.array(
                [_normalized_tfidf(idf, *ngrams) for ngrams in ngram_counts],
                pa.list_(pa.float32()),
            ),
        )

    vectors = with_struct_fields(
        sampled_docs,
        map_texts(vectorize, "features array<smallint>, weights array<float>", "text"),
    )
    by_language = vectors.drop("text").groupBy("lang")
    centroids_df = by_language.applyInArrow(
        lambda table: _spherical_kmeans(table, max_centroids),
        "lang string, centroids binary",
    )
    return LanguageProfiles(
        idf, materialize(centroids_df).withColumn("scatter", F.lit(0.0))
    )


def _with_scatter(
    labelled_docs: DataFrame, profiles: LanguageProfiles
) -> LanguageProfiles:
    """Set each language's scatter to the upper quartile over all its correctly classified texts."""
    correct_predictions = identify_language(labelled_docs, profiles).filter(
        "lang_pred = lang AND score > 0"
    )
    # Rounding on a log scale leaves few distinct values, keeping the exact percentile's map-side aggregation small.
    log_scatter = F.round(F.log1p(F.col("n_grams") * (F.pow("score", -2) - 1)), 2)
    scatter_df = correct_predictions.groupBy("lang").agg(
        F.expm1(F.percentile(log_scatter, _SCATTER_QUANTILE)).alias("scatter")
    )
    languages_df = (
        profiles.languages.drop("scatter")
        .join(scatter_df, "lang", "left")
        .fillna(0.0, "scatter")
    )
    return replace(profiles, languages=materialize(languages_df))


def fit_language_profiles(
    docs: DataFrame, centroids_per_language: int = 4, max_clustered_texts: int = 1000
) -> LanguageProfiles:
    """Fit language profiles on the `text` and `lang` columns, ignoring rows with a null `lang` or no letters.

    Centroids are fitted on at most `max_clustered_texts` distinct texts per language, sampled by hash, so
    duplicates and row order do not affect the sample. IDF and scatter are computed on all labelled rows.
    If there are none, the profiles contain no languages.
    """
    labelled_docs = docs.select("lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sampled_docs = _sample_per_language(labelled_docs, max_clustered_texts)
    return _with_scatter(
        labelled_docs,
        _fit_centroids(
            sampled_docs, _compute_idf(labelled_docs), centroids_per_language
        ),
    )


def save_language_profiles(
    spark: SparkSession, profiles: LanguageProfiles, path: str
) -> None:
    """Save profiles for later inference on unlabelled texts. The IDF is stored in the only row with a null `lang`."""
    idf_df = spark.createDataFrame(pa.table({"centroids": [profiles.idf.tobytes()]}))
    save_table(profiles.languages.unionByName(idf_df, allowMissingColumns=True), path)


def load_language_profiles(spark: SparkSession, path: str) -> LanguageProfiles:
    """Load the profiles most recently saved to `path`."""
    profiles_df = load_table(spark, path)
    idf = np.frombuffer(
        profiles_df.filter("lang IS NULL").first().centroids, np.float32
    )
    return LanguageProfiles(idf, profiles_df.filter("lang IS NOT NULL"))


def _with_prediction(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_similarity: float,
    prediction_col: str,
) -> DataFrame:
    """Add the best prediction over all centroid blocks as the struct `prediction_col`, checkpointing between blocks."""
    schema = "lang_pred string, score double, rejected boolean, n_grams bigint"
    checkpointer = IterationCheckpointer()
    candidate_col = unique_column_name(docs, "rival")
    best = F.col(prediction_col)
    candidate = F.col(candidate_col)

    def predict_with_block(
        df: DataFrame, block: CentroidBlock, output_col: str
    ) -> DataFrame:
        broadcast_block = broadcast_model(docs.sparkSession, block)
        prediction = map_texts(
            lambda texts: broadcast_block.value.classify(texts, min_similarity),
            schema,
            "text",
        )
        return df.withColumn(output_col, prediction)

    blocks = profiles.blocks()
    predictions_df = predict_with_block(docs, next(blocks), prediction_col)
    for block in blocks:
        is_better = (candidate.score > best.score) | (candidate.score == best.score) & (
            candidate.lang_pred < best.lang_pred
        )
        candidates_df = predict_with_block(
            checkpointer.advance(predictions_df.select, "*"), block, candidate_col
        )
        predictions_df = candidates_df.withColumn(
            prediction_col, F.when(is_better, candidate).otherwise(best)
        ).drop(candidate_col)
    return predictions_df


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Add `lang_pred`, `score`, `rejected` and `n_grams`, computed only from the full `text`.

    `score` is the cosine similarity to the nearest centroid, with ties broken by ascending language name. A text
    is `rejected` if its score is below `min_similarity` times the expected similarity for its language and length,
    but it keeps its `lang_pred`. Texts that are null, empty or have no letters get `und` with score 0 and are
    rejected, as are all texts if the profiles contain no languages. All rows are preserved, including duplicates,
    and empty input yields empty output. Existing columns are kept unless they share a name with a new one.
    """
    prediction_col = unique_column_name(docs, "verdict")
    return with_struct_fields(
        _with_prediction(docs, profiles, min_similarity, prediction_col),
        F.col(prediction_col),
    ).drop(prediction_col)


def drop_unidentified(
    docs: DataFrame, profiles: LanguageProfiles, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Filter out the rows that `identify_language` rejects, leaving the rest unchanged."""
    prediction_col = unique_column_name(docs, "verdict")
    return (
        _with_prediction(docs, profiles, min_similarity, prediction_col)
        .filter(~F.col(prediction_col).rejected)
        .drop(prediction_col)
    )
