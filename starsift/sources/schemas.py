"""Input table schemas and schema validation on read."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starsift.errors import SchemaError
from starsift.sources.tables import load_table

Columns = Mapping[str, tuple[str, ...]]

STRING_TYPES = ("string",)
INTEGER_TYPES = ("bigint", "int", "smallint", "tinyint")
FLOAT_TYPES = ("double", "float")
TIMESTAMP_TYPES = ("timestamp",)

# A review's content columns, excluding its key. A change event sets all of them.
REVIEW_FIELDS: Columns = {
    "item_id": STRING_TYPES,
    "item_name": STRING_TYPES,
    "user_id": STRING_TYPES,
    "rating": INTEGER_TYPES + FLOAT_TYPES,
    "title": STRING_TYPES,
    "text": STRING_TYPES,
    "sentiment": STRING_TYPES,
}
REVIEW_TIMESTAMP_FIELDS: Columns = {
    "reviewed_at": TIMESTAMP_TYPES,
    "loaded_at": TIMESTAMP_TYPES,
}

# Required columns and their allowed types for each table. Extra columns are passed through.
INPUT_TABLES: Mapping[str, Columns] = {
    "reviews": {"review_id": INTEGER_TYPES + STRING_TYPES, **REVIEW_FIELDS},
    "review_files": {
        "file_id": INTEGER_TYPES,
        "file_name": STRING_TYPES,
        "content": STRING_TYPES,
    },
    "review_changes": {
        "change_id": INTEGER_TYPES,
        "review_id": INTEGER_TYPES + STRING_TYPES,
        "op": STRING_TYPES,
        "changed_at": TIMESTAMP_TYPES,
        **REVIEW_FIELDS,
    },
    "rec_requests": {
        "request_id": INTEGER_TYPES,
        "user_id": STRING_TYPES,
        "requested_at": TIMESTAMP_TYPES,
    },
    "stop_words": {"word": STRING_TYPES},
    "word_tags": {"token": STRING_TYPES, "tag": STRING_TYPES},
    "word_lemmas": {"lemma": STRING_TYPES, "pos": STRING_TYPES},
    "word_exceptions": {
        "token": STRING_TYPES,
        "pos": STRING_TYPES,
        "lemma": STRING_TYPES,
    },
    "saved_models": {
        "model_id": INTEGER_TYPES,
        "model_name": STRING_TYPES,
        "intercept": FLOAT_TYPES,
    },
    "model_terms": {
        "model_id": INTEGER_TYPES,
        "term": STRING_TYPES,
        "idf": FLOAT_TYPES,
        "coef": FLOAT_TYPES,
    },
}

# Explicit schemas for incoming Parquet files, since streaming reads cannot infer them.
_REVIEW_FIELDS_DDL = "item_id string, item_name string, user_id string, rating int, title string, text string, sentiment string"
STREAM_SCHEMAS = {
    "reviews": f"review_id bigint, {_REVIEW_FIELDS_DDL}, reviewed_at timestamp, loaded_at timestamp",
    "review_changes": f"change_id bigint, review_id bigint, op string, changed_at timestamp, {_REVIEW_FIELDS_DDL}",
    "rec_requests": "request_id bigint, user_id string, requested_at timestamp",
}


def require_columns(
    df: DataFrame, required_columns: Columns, table_name: str
) -> DataFrame:
    """Validate and return `df`, raising a single `SchemaError` that lists every missing or mistyped column."""
    dtypes = dict(df.dtypes)
    errors = [
        (
            f"{name} is {dtypes[name]}, not {' or '.join(allowed_types)}"
            if name in dtypes
            else f"{name} is missing"
        )
        for name, allowed_types in required_columns.items()
        if dtypes.get(name) not in allowed_types
    ]
    if errors:
        raise SchemaError(f"table {table_name}: {'; '.join(errors)}")
    return df


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of `INPUT_TABLES` from `data_dir` and validate its schema before any processing."""
    return require_columns(
        load_table(spark, f"{data_dir}/{table_name}"),
        INPUT_TABLES[table_name],
        table_name,
    )
