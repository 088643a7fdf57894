"""Corpus jobs: each applies one operator to a full table in a data directory and returns per-row results."""

from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import (
    byte_bpe,
    importance,
    language,
    language_model,
    mixing,
    packing,
    quality,
    search,
    simhash,
    token_files,
)
from starsift.llm.filter_audit import audit_filters
from starsift.llm.personal_data import find_personal_data
from starsift.llm.pre_tokens import SPLIT_PATTERN
from starsift.llm.secret_scan import GENERAL_KINDS, MAX_DECOMPRESSED_BYTES, find_secrets
from starsift.operators.distribute import ensure_parallelism
from starsift.sources.filesystem import TemporaryFolder
from starsift.sources.schemas import STRING_TYPES, INTEGER_TYPES, require_columns
from starsift.sources.scratch import materialize, make_unique_path
from starsift.sources.tables import load_table

__all__ = [
    "near_duplicates",
    "document_languages",
    "secret_findings",
    "language_model_scores",
    "stored_token_ids",
    "quality_verdicts",
    "source_mix",
    "packed_sequences",
    "personal_data_findings",
    "nearest_embeddings",
    "importance_sample",
    "byte_pair_round_trip",
    "filter_interactions",
]

# Weights assigned round-robin to sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)
# End-of-document token ids for token files and packed sequences.
FILE_END_ID = 0
SEQUENCE_END_ID = 2

NEAREST_EMBEDDINGS_SQL = (
    files(__package__) / "sql" / "nearest_embeddings.sql"
).read_text(encoding="utf-8")
FILTER_INTERACTIONS_SQL = (
    files(__package__) / "sql" / "filter_interactions.sql"
).read_text(encoding="utf-8")


def read_documents(spark: SparkSession, data_dir: str, *text_columns: str) -> DataFrame:
    """Read the `documents` table and validate that its schema has `doc_id`, `text` and any extra `text_columns`."""
    required_columns = {
        "doc_id": INTEGER_TYPES,
        **dict.fromkeys(("text", *text_columns), STRING_TYPES),
    }
    return ensure_parallelism(
        require_columns(
            load_table(spark, f"{data_dir}/documents"), required_columns, "documents"
        ),
        "doc_id",
    )


def _is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the fold held out from training (one of `n_folds`); false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def _span_summary_columns(
    base_spans: Column, all_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    """Build columns with per-kind counts and a digest of `base_spans`, and `all_spans` as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_spans, kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
    ]


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words, max_distance
    )
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def document_languages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    saved_model: str | None = None,
) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training to measure accuracy.

    The classifier is saved to `output_dir`. Pass that directory as `saved_model` to run without labels.
    """
    label_columns = () if saved_model else ("lang",)
    docs = read_documents(spark, data_dir, *label_columns).select(
        "doc_id", "text", *label_columns, _is_held_out(3).alias("held_out")
    )
    if saved_model:
        profiles = language.load_language_profiles(spark, saved_model)
    else:
        profiles = language.fit_language_profiles(docs.filter("NOT held_out"))
    if output_dir:
        language.save_language_profiles(spark, profiles, output_dir)
    return language.identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def secret_findings(
    spark: SparkSession, data_dir: str, max_inflated: int = MAX_DECOMPRESSED_BYTES
) -> DataFrame:
    """Locate credentials in each document. Counts and digest cover unencoded `GENERAL_KINDS`; `spans` lists all.

    `max_inflated` limits decompressed bytes per document to guard against decompression bombs; 0 disables it.
    """
    findings = find_secrets(read_documents(spark, data_dir), max_inflated)
    base_spans = F.filter(
        "secrets",
        lambda span: span["kind"].isin(*GENERAL_KINDS)
        & (F.size(span["encodings"]) == 0),
    )
    return findings.select(
        "doc_id", *_span_summary_columns(base_spans, F.col("secrets"), GENERAL_KINDS)
    )


def language_model_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    saved_model: str | None = None,
    n_words: int = language_model.N_WORDS,
    n_subwords: int = language_model.N_SUBWORDS,
    dimensions: int = language_model.DIMENSIONS,
    shifts: int = language_model.N_ROUNDS,
) -> DataFrame:
    """Compute each document's log10 probability. A fifth of the documents are held out from training.

    The model is saved to `output_dir`. Pass that directory as `saved_model` to score without training.
    """
    docs = read_documents(spark, data_dir)
    if saved_model:
        model = language_model.load_language_model(spark, saved_model)
    else:
        model = language_model.fit_language_model(
            docs.filter(~_is_held_out(5)), n_words, n_subwords, dimensions, shifts
        )
    if output_dir:
        language_model.save_language_model(model, output_dir)
    return language_model.score_texts(docs, model).select(
        "doc_id",
        _is_held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = FILE_END_ID,
) -> DataFrame:
    """Write all documents to compressed token files, then read back each document's offset, length and checksum."""
    token_dir = (
        output_dir or TemporaryFolder(spark, make_unique_path(spark, "tokens")).path
    )
    token_files.write_token_files(
        read_documents(spark, data_dir), token_dir, end_id, tokenizer_file
    )
    stored_tokens = token_files.read_token_files(spark, token_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    max_failure_rate: float = quality.MAX_HOST_FAILURE_RATE,
) -> DataFrame:
    """Decide whether to keep each document, based on the quality rules and its source's failure rate."""
    assessed_docs = quality.assess_quality(
        read_documents(spark, data_dir, "source"), "source", max_failure_rate
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return assessed_docs.select(
        "doc_id", *metric_columns, "base_failed", "kept", "host_rate", "host_rejected"
    )


def plan_source_mix(
    keyed_docs: DataFrame, share: float = 1.0, max_epochs: int = mixing.MAX_EPOCHS
) -> DataFrame:
    """Build a mix plan from the output of `mixing.compute_sampling_keys`, weighting sources by `SOURCE_WEIGHTS`."""
    weighted_sources = mixing.assign_cyclic_weights(
        mixing.compute_source_sizes(keyed_docs), SOURCE_WEIGHTS
    )
    return mixing.plan_mix(
        keyed_docs, mixing.with_target_sizes(weighted_sources, share, max_epochs)
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    share: float = 1.0,
    max_epochs: int = mixing.MAX_EPOCHS,
    seed: int = mixing.SEED,
) -> DataFrame:
    """Report how many words each document contributes to a mix with round-robin source weights of 1, 2 and 3."""
    keyed_docs = mixing.compute_sampling_keys(
        read_documents(spark, data_dir, "source"), seed
    )
    report = mixing.mix_report(
        keyed_docs, plan_source_mix(keyed_docs, share, max_epochs)
    )
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    end_id: int = SEQUENCE_END_ID,
    sequence_length: int = packing.SEQUENCE_LENGTH,
) -> DataFrame:
    """Split documents into chunks, pack them into training sequences, and return each chunk's position."""
    chunks = packing.split_documents(
        read_documents(spark, data_dir), end_id, tokenizer_file, sequence_length
    )
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), sequence_length
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate PII in each document. Counts and digest cover email, IP, card and phone matches; `spans` lists all."""
    findings = find_personal_data(read_documents(spark, data_dir))
    kinds = ("email", "ip", "card", "phone")
    base_spans = F.filter("personal_data", lambda span: span["kind"].isin(*kinds))
    return findings.select(
        "doc_id", *_span_summary_columns(base_spans, F.col("personal_data"), kinds)
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top `k` other embeddings by inner product for each one whose id is a multiple of `query_every`."""
    required_columns = {
        "vec_id": INTEGER_TYPES,
        "embedding": ("array<float>", "array<double>"),
    }
    embeddings = require_columns(
        load_table(spark, f"{data_dir}/embeddings"), required_columns, "embeddings"
    )
    vectors = embeddings.select("vec_id", search.quantize("embedding").alias("vector"))
    return search.top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def importance_sample(
    spark: SparkSession,
    data_dir: str,
    target_table: str = "benchmark",
    max_words: int = 1,
    n_buckets: int = importance.N_BUCKETS,
    percent: int = importance.SAMPLE_PERCENT,
    min_words: int = importance.MIN_WORDS,
    seed: int = importance.SEED,
    output_dir: str | None = None,
    saved_model: str | None = None,
) -> DataFrame:
    """Score each document's similarity to the texts in a target table, and rank the sampled documents.

    The model is saved to `output_dir`. Pass that directory as `saved_model` to run without a target table.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    if saved_model:
        model = importance.load_importance_model(spark, saved_model)
    else:
        target_docs = require_columns(
            load_table(spark, f"{data_dir}/{target_table}"),
            {"text": STRING_TYPES},
            target_table,
        )
        model = importance.fit_importance(docs, target_docs, n_buckets, max_words)
    if output_dir:
        importance.save_importance_model(spark, model, output_dir)
    ranked_docs = importance.rank_sampled(
        importance.score_documents(docs, model, seed).drop("text"), percent, min_words
    )
    return ranked_docs.select(
        F.col("doc_id").cast("bigint"), "n_features", "weight", "score", "rank"
    )


def byte_pair_round_trip(
    spark: SparkSession,
    data_dir: str,
    rank_file: str | None = None,
    split_pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning the token count and digests of both forms."""
    vocabulary = byte_bpe.read_vocabulary(rank_file, split_pattern)
    encoded_docs = byte_bpe.encode_texts(read_documents(spark, data_dir), vocabulary)
    digests = (F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    # Texts, token ids and decoded bytes are in memory together, so this must run with the library's small batch size.
    return materialize(
        byte_bpe.decode_ids(encoded_docs, vocabulary).select(
            "doc_id", "n_tokens", *digests
        )
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what five filters keep and remove per source, at each step of every possible filter order.

    A document fails A if it is short, B if it repeats words, C if it has many uppercase letters, D if it contains
    markup symbols, and E if it duplicates a document with a smaller id.
    """
    required_columns = dict.fromkeys(("doc_id", "quality", "toxic"), INTEGER_TYPES)
    labels = require_columns(
        load_table(spark, f"{data_dir}/labels"), required_columns, "labels"
    )
    return audit_filters(read_documents(spark, data_dir, "source"), labels)
