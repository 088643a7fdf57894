"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the output of the previous one. Its result is checkpointed as Parquet in the shared
directory and read back, so losing an executor never recomputes an earlier stage. Each checkpoint is deleted
as soon as the next one is written.

All stages process the full text regardless of length, and return an empty DataFrame for empty input. All but
the last preserve the input columns, whatever their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import jobs, language, mixing, packing, secret_scan, simhash
from starsift.llm.frames import unique_column_name
from starsift.sources.scratch import IterationCheckpointer


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles on the labelled documents, and drop documents that match none of them.

    Texts that are null, empty or contain no letters are dropped. Id, source and label may be null, but if no
    document has a label, all are dropped. Duplicate rows are kept or dropped together.
    """
    return language.drop_unidentified(docs, language.fit_language_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact or near duplicates.

    Null ids sort last, a row hash breaks ties, and all texts that are null or have no words form one group.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_secrets(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    max_inflated: int = secret_scan.MAX_DECOMPRESSED_BYTES,
) -> DataFrame:
    """Replace plaintext or encoded credentials with a placeholder, and update `n_chars` where the text changed.

    No rows are dropped, and null and empty texts are left unchanged.
    """
    if "n_chars" not in docs.columns:
        return secret_scan.redact_secrets(docs, max_inflated=max_inflated)
    original_col = unique_column_name(docs, "original")
    redacted_df = secret_scan.redact_secrets(
        docs.withColumn(original_col, F.col("text")), max_inflated=max_inflated
    )
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = F.when(F.col("text") != F.col(original_col), length).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).drop(original_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target proportions, emitting each document zero to three times with the same id.

    Null sources count as one source, a null text has zero words, and duplicate rows are sampled together.
    """
    return mixing.apply_mix(
        docs, jobs.plan_source_mix(mixing.compute_sampling_keys(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token ids and position in a sequence.

    Duplicates and documents with a null id are packed too. A null or empty text yields only the end token.
    """
    chunks_df = packing.split_documents(docs, jobs.SEQUENCE_END_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    packed_df = packing.pack_pieces(chunks_df)
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the `documents` table in `sf_dir`. An empty table gives an empty result."""
    docs = jobs.read_documents(spark, sf_dir, "lang", "source")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.advance(stage, spark, docs, sf_dir)
    return docs
