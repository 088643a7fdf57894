"""Score texts with a log-bilinear language model trained on the corpus itself.

Tokens are ASCII-lowercased words, plus one end token per text. The network in `log_bilinear` predicts *symbols*.
Each frequent token has its own symbol. Any other token is hashed to a class by its first two and last two bytes,
and the class probability is split among its members in proportion to their counts. As context, each token has
three embeddings: prefix, suffix and word, with rare words sharing the word embedding of their hash bucket. This
keeps the network at a fixed size while the model covers the full vocabulary, whose counts stay in a DataFrame.

Training runs for one epoch. A hash of each row determines its shard and its position within that shard, and the
number of shards depends only on the token count. The shards are split across a few sequential rounds. All shards
in a round start from the same weights, and each vector is then averaged across shards, weighted by the increase in
its AdaGrad accumulator. The model therefore depends on the rows, not on file layout, partitioning or cluster size.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import log_bilinear
from starsift.llm.batches import (
    SLICE_BYTES,
    map_texts,
    lookup_indices,
    to_byte_buffer,
    broadcast_model,
    iter_slices,
    struct_array,
    text_or_empty,
)
from starsift.llm.log_bilinear import Prior, ModelShape, Weights
from starsift.operators.distribute import Blocks, repartition_fixed
from starsift.session import BATCH_BYTES, default_settings
from starsift.sources.scratch import materialize

# Words are never empty, so this cannot collide with one.
END_TOKEN = ""
# Additive smoothing for every count; each class also reserves this much for unseen tokens.
PSEUDO_COUNT = 0.5
# A class is a (suffix hash, prefix hash) pair. The suffix hash is also the group of the token's symbol.
N_ENDINGS, N_BEGINNINGS = 127, 31
N_CLASSES = N_ENDINGS * N_BEGINNINGS
# Default network size: dedicated word embeddings, hashed subword embeddings, and the embedding dimension.
N_WORDS, N_SUBWORDS, DIMENSIONS = 8000, 16_384, 16
# Target tokens per shard. Once MAX_SHARDS is reached, shards grow instead.
SHARD_TOKENS, MAX_SHARDS = 2_000_000, 1 << 16
N_ROUNDS = 3
# Counts are broadcast for this many of the most frequent tokens within the byte limit. All other counts
# are looked up with a join, which gives the same result.
BROADCAST_TOKENS = 400_000
BROADCAST_TOKEN_BYTES = 32

_STRIPE_ROWS = 512
# 2^64 divided by the golden ratio (Fibonacci hashing).
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into tokens. The appended space yields the empty `END_TOKEN`, as does a text with no words."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts)).cast(pa.string())
    terminator = pc.if_else(pc.equal(trimmed, ""), "", " ")
    return pc.ascii_split_whitespace(
        pc.binary_join_element_wise(trimmed, terminator, "")
    )


def _pack_affixes(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each token's first four and last four bytes into two integers, outermost byte least significant."""
    data, offsets = to_byte_buffer(tokens)
    padded, byte_idx = np.pad(data, 4), np.arange(4)
    in_bounds = byte_idx < np.diff(offsets)[:, None]
    first = padded[offsets[:-1, None] + 4 + byte_idx]
    last = padded[offsets[1:, None] + 3 - byte_idx]
    return tuple(
        (affix * in_bounds).view("<u4").ravel().astype(np.uint64)
        for affix in (first, last)
    )


def _hash_to_bucket(values: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((values * _HASH_MULTIPLIER >> 32) * np.uint64(n_buckets) >> 32).astype(
        np.int64
    )


def _token_classes(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return _hash_to_bucket(last & 0xFFFF, N_ENDINGS) * N_BEGINNINGS + _hash_to_bucket(
        first & 0xFFFF, N_BEGINNINGS
    )


@dataclass(frozen=True)
class Lexicon:
    """The most frequent `tokens` (`END_TOKEN` first), their `counts`, and the `prior` over classes and words."""

    tokens: pa.Array
    counts: np.ndarray
    prior: Prior
    shape: ModelShape

    def describe(
        self, unique_tokens: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's index in `tokens` (-1 if absent), its symbol, and its three context feature ids."""
        indices, (first, last) = lookup_indices(
            self.tokens, unique_tokens
        ), _pack_affixes(unique_tokens)
        n_words = len(self.prior.masses) - N_CLASSES
        is_word = (indices >= 0) & (indices < n_words)
        subword_keys = np.array(
            [first << 32 | last, first & 0xFFFFFF, last & 0xFFFFFF | 1 << 24]
        )
        features = n_words + _hash_to_bucket(
            subword_keys, self.shape.n_contexts - n_words
        )
        features[0, is_word] = indices[is_word]
        return (
            indices,
            np.where(is_word, N_CLASSES + indices, _token_classes(first, last)),
            features.astype(np.int32),
        )

    def read(self, tokens: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's lexicon index, its symbol, and the features of the previous two tokens, nearest first."""
        encoded = pc.dictionary_encode(tokens.flatten())
        codes, (indices, symbols, features) = encoded.indices.to_numpy(), self.describe(
            encoded.dictionary
        )
        # The previous text's end token doubles as this text's start token.
        prev1, end_code = np.roll(codes, 1), codes[-1]
        prev2 = np.where(prev1 == end_code, end_code, np.roll(codes, 2))
        return (
            indices[codes],
            symbols[codes],
            features.take(np.column_stack([prev1, prev2]), axis=1),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. `counts` holds (token, class, count) for all `n_types` distinct training tokens."""

    counts: DataFrame
    n_tokens: int
    n_types: int
    lexicon: Lexicon
    weights: Weights


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], BATCH_BYTES):
                tokens, counts = pc.value_counts(
                    _tokenize(batch["text"][row_slice]).flatten()
                ).flatten()
                yield pa.record_batch(
                    {
                        "token": tokens,
                        "class": _token_classes(*_pack_affixes(tokens)),
                        "count": counts,
                    }
                )

    partial_counts = texts.mapInArrow(
        count_partition, "token string, class bigint, count bigint"
    )
    return materialize(
        partial_counts.groupBy("token", "class").agg(F.sum("count").alias("count"))
    )


def _build_lexicon(
    counts: DataFrame, class_stats: pa.Table, n_words: int, n_subwords: int, size: int
) -> Lexicon:
    eligible = counts.filter(F.octet_length("token") <= BROADCAST_TOKEN_BYTES).select(
        "token", "count"
    )
    # Derive a minimum count from a small histogram, so that no task sorts or transfers the long tail.
    histogram = (
        eligible.groupBy(F.floor(4 * F.log2("count")).alias("level"))
        .agg(F.count("*"), F.min("count"))
        .collect()
    )
    min_count = 1
    n_candidates = 0
    top_k = max(BROADCAST_TOKENS, n_words)
    for _, n_types, min_count in sorted(histogram, reverse=True):
        n_candidates += n_types
        if n_candidates >= top_k:
            break
    is_end = F.col("token") == END_TOKEN
    vocab = (
        eligible.filter(is_end | (F.col("count") >= min_count))
        .orderBy(~is_end, F.desc("count"), "token")
        .limit(top_k)
    )
    vocab = (
        vocab.toArrow() if histogram else pa.table({"token": [END_TOKEN], "count": [0]})
    )
    tokens = vocab["token"].combine_chunks()
    frequencies = vocab["count"].to_numpy()

    word_masses = frequencies[:n_words] + PSEUDO_COUNT
    smoothed = (
        class_stats["n_tokens"].to_numpy()
        + PSEUDO_COUNT * class_stats["n_types"].to_numpy()
    )
    class_masses = np.bincount(class_stats["class"].to_numpy(), smoothed, N_CLASSES)
    classes = _token_classes(*_pack_affixes(tokens[:n_words]))
    word_mass_by_class = np.bincount(
        classes, word_masses * (frequencies[:n_words] > 0), N_CLASSES
    )
    masses = np.append(class_masses - word_mass_by_class + PSEUDO_COUNT, word_masses)
    prior = Prior(masses, np.append(np.arange(N_CLASSES), classes) // N_BEGINNINGS)
    return Lexicon(
        tokens,
        frequencies,
        prior,
        ModelShape(len(masses) + N_ENDINGS, len(word_masses) + n_subwords, size),
    )


def _rebatch_texts(rows: Iterator[tuple[int, bytes]]) -> Iterator[pa.Array]:
    """Yield a shard's texts in batches of about `SLICE_BYTES`, independent of the input batch boundaries."""
    buffer, n_bytes = [], 0
    for _, text in rows:
        if n_bytes >= SLICE_BYTES:
            yield pa.array(buffer).view(pa.string())
            buffer, n_bytes = [], 0
        buffer.append(text)
        n_bytes += len(text) + 1
    yield pa.array(buffer).view(pa.string())


def _sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate the per-task partial sums for each stripe of the weight matrix in one streaming pass."""
    sums = {}
    for batch in batches:
        for stripe, values in zip(batch["stripe"].to_pylist(), batch["values"]):
            sums[stripe] = sums.get(stripe, 0) + np.frombuffer(values.as_py())
    for stripe, total in sums.items():
        yield pa.record_batch({"stripe": [stripe], "values": [total.tobytes()]})


def _train_round(
    shards: DataFrame, lexicon: Lexicon, weights: Weights, seed: tuple[int, int]
) -> Weights:
    """Return the weights after one training round over (_block, text) rows, which must be contiguous by shard."""
    broadcast = broadcast_model(shards.sparkSession, (lexicon, weights.matrix))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_lexicon, matrix = broadcast.value
        # Each row holds a vector's weighted sum across shards, with the total averaging weight in the last column.
        sums = np.zeros(np.add(matrix.shape, (0, 1)))
        columns = (
            (batch["_block"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist())
            for batch in batches
        )
        for shard, rows in groupby(
            (row for pair in columns for row in zip(*pair)), itemgetter(0)
        ):
            replica = Weights(local_lexicon.shape, matrix.copy())
            rng = np.random.default_rng([*seed, shard])
            for texts in _rebatch_texts(rows):
                _, symbols, contexts = local_lexicon.read(_tokenize(texts))
                log_bilinear.train(replica, local_lexicon.prior, contexts, symbols, rng)
            sums += (replica.matrix[:, -1:] - matrix[:, -1:]) * np.column_stack(
                [replica.matrix, np.ones(len(matrix))]
            )
        starts = range(0, len(sums), _STRIPE_ROWS)
        yield pa.record_batch(
            {
                "stripe": starts,
                "values": [sums[i : i + _STRIPE_ROWS].tobytes() for i in starts],
            }
        )

    schema = "stripe bigint, values binary"
    with default_settings(shards.sparkSession):
        stripes = (
            repartition_fixed(shards.mapInArrow(train_partition, schema), "stripe")
            .mapInArrow(_sum_stripes, schema)
            .collect()
        )
    broadcast.unpersist()
    if not stripes:
        return weights
    sums = np.frombuffer(b"".join(values for _, values in sorted(stripes))).reshape(
        len(weights.matrix), -1
    )
    means = np.divide(
        sums[:, :-1],
        sums[:, -1:],
        out=weights.matrix.astype(float),
        where=sums[:, -1:] > 0,
    )
    return Weights(weights.shape, means.astype(np.float32))


def fit_language_model(
    docs: DataFrame,
    n_words: int = N_WORDS,
    n_subwords: int = N_SUBWORDS,
    dimensions: int = DIMENSIONS,
    shifts: int = N_ROUNDS,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on the full `text` of every row in up to `shifts` rounds, treating null text as empty.

    The `n_words` most frequent tokens get dedicated embeddings, with ties broken by token sort order. Duplicate
    rows are each counted, and other columns are ignored. Up to rounding, the model is independent of row order and
    partitioning. With empty input, all tokens are out of vocabulary and about equally likely.
    """
    counts = _count_tokens(docs.select(text_or_empty()))
    class_stats = (
        counts.groupBy("class")
        .agg(F.sum("count").alias("n_tokens"), F.count("*").alias("n_types"))
        .toArrow()
    )
    n_tokens, n_types = (
        sum(class_stats[name].to_pylist()) for name in ("n_tokens", "n_types")
    )
    lexicon = _build_lexicon(counts, class_stats, n_words, n_subwords, dimensions)
    train_lexicon = replace(
        lexicon, tokens=pa.concat_arrays([lexicon.tokens[:n_words]]), counts=np.empty(0)
    )

    n_shards = min(math.ceil(n_tokens / SHARD_TOKENS), MAX_SHARDS)
    texts = docs.select(text_or_empty(), F.xxhash64("doc_id", "text").alias("place"))
    weights = Weights.initial(lexicon.shape, seed)
    shifts = min(shifts, n_shards)
    for round_idx in range(shifts):
        shards = Blocks(n_shards // shifts)
        sharded = shards.place(
            shards.deal(
                texts.filter(F.pmod("place", F.lit(shifts)) == round_idx), "place"
            )
        )
        weights = _train_round(
            sharded.sortWithinPartitions("_block", "place"),
            train_lexicon,
            weights,
            (seed, round_idx),
        )
    return LanguageModel(counts, n_tokens, n_types, lexicon, weights)


def save_language_model(model: LanguageModel, path: str) -> None:
    """Write a model as two Parquet tables, `counts` and then `network`. An existing model is never overwritten."""
    lexicon = model.lexicon
    fields = {
        "n_tokens": model.n_tokens,
        "n_types": model.n_types,
        "tokens": lexicon.tokens.to_pylist(),
        "counts": lexicon.counts,
        "masses": lexicon.prior.masses,
        "groups": lexicon.prior.groups,
        "shape": astuple(lexicon.shape),
        "weights": model.weights.matrix.tobytes(),
    }
    network = model.counts.sparkSession.createDataFrame(pa.Table.from_pylist([fields]))
    model.counts.write.parquet(f"{path}/counts")
    network.write.parquet(f"{path}/network")


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a saved model, e.g. one trained on trusted texts for scoring a crawl."""
    row = spark.read.parquet(f"{path}/network").first()
    prior = Prior(np.array(row.masses), np.array(row.groups))
    lexicon = Lexicon(
        pa.array(row.tokens), np.array(row.counts), prior, ModelShape(*row.shape)
    )
    weights = Weights(
        lexicon.shape,
        np.frombuffer(row.weights, np.float32).reshape(
            -1, lexicon.shape.dimensions + 2
        ),
    )
    return LanguageModel(
        spark.read.parquet(f"{path}/counts"),
        row.n_tokens,
        row.n_types,
        lexicon,
        weights,
    )


def _score_batch(
    texts: pa.Array, lexicon: Lexicon, matrix: np.ndarray
) -> pa.StructArray:
    """Return partial sums over each text's tokens, with the tokens missing from the lexicon in `unlisted`."""
    tokens = _tokenize(texts)
    indices, symbols, contexts = lexicon.read(tokens)
    in_lexicon = indices >= 0
    counts = lexicon.counts[indices]
    starts = tokens.offsets.to_numpy()[:-1]
    symbol_log_probs = log_bilinear.log_probabilities(
        Weights(lexicon.shape, matrix), lexicon.prior, contexts, symbols
    )
    # P(token) = P(symbol) * token count / symbol mass. The count factor is applied later.
    log_per_count = (
        symbol_log_probs - np.log(lexicon.prior.masses)[symbols]
    ) / math.log(10)
    unlisted_offsets = np.append(
        0, np.add.reduceat(~in_lexicon, starts).cumsum()
    ).astype(np.int32)
    return struct_array(
        n_tokens=pc.list_value_length(tokens).cast(pa.int64()),
        n_known=np.add.reduceat(in_lexicon & (counts > 0), starts),
        log_counts=np.add.reduceat(
            np.log10(counts / PSEUDO_COUNT + 1) * in_lexicon, starts
        ),
        log_per_count=np.add.reduceat(log_per_count, starts),
        unlisted=pa.ListArray.from_arrays(
            unlisted_offsets, tokens.flatten().filter(~in_lexicon)
        ),
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row's full `text`, returning doc_id, n_tokens, n_known, base_score, score and perplexity.

    `score` is the model's log10 probability of the text. `base_score` is the same for a unigram baseline,
    in which a token with count c has probability (c + 0.5) / (N + 0.5 * (V + 1)). `n_known` counts the
    tokens seen in training.

    Null or empty text is scored as just the end token. Duplicate rows and null ids are preserved, empty input
    gives an empty result, and other columns are ignored. Only tokens that are rare in training or very long
    are shuffled, and skewed join partitions are split when such a token is common in `docs`.
    """
    broadcast = broadcast_model(
        docs.sparkSession, (model.lexicon, model.weights.matrix)
    )
    schema = "n_tokens bigint, n_known bigint, log_counts double, log_per_count double, unlisted array<string>"
    sums = map_texts(
        lambda texts: _score_batch(texts, *broadcast.value), schema, "text"
    ).alias("sums")
    # Materialize so that the row ids stay stable across downstream task retries.
    partial_scores = materialize(
        docs.select("doc_id", sums).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "sums.*"
        )
    )
    rare_tokens = partial_scores.select(
        "row", F.explode("unlisted").alias("token")
    ).join(model.counts, "token")
    rare_sums = rare_tokens.groupBy("row").agg(
        F.count("*").alias("n_rare"),
        F.sum(F.log10(F.col("count") / PSEUDO_COUNT + 1)).alias("log_rare"),
    )

    n_tokens = F.col("n_tokens")
    log_counts = (
        F.col("log_counts")
        + F.coalesce("log_rare", F.lit(0.0))
        + n_tokens * math.log10(PSEUDO_COUNT)
    )
    score = log_counts + F.col("log_per_count")
    return partial_scores.join(rare_sums, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (
            log_counts
            - n_tokens * math.log10(model.n_tokens + PSEUDO_COUNT * (model.n_types + 1))
        ).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )
