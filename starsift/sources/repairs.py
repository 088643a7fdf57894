"""Lenient re-parsing of the CSV records rejected during ingestion.

A record is repaired only if its interpretation is unambiguous, and every repair is recorded. No values are imputed:
anything unparseable becomes null. The whole process runs as a single map stage of built-in functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.sources.review_csv import (
    HEADER_COLUMNS,
    PLAIN_STARS,
    UP_TO_STRAY,
    cut_fields,
    cut_records,
    unless_missing,
)

# Spelled-out ratings found in source files, and the sentiment values used to check field alignment.
STAR_WORDS = ("one", "two", "three", "four", "five")
SENTIMENTS = ("positive", "neutral", "negative")

_RATING_PATTERN = rf"\A *([1-5]|{'|'.join(STAR_WORDS)})(?:[.,]0+)?(?: */ *5| out of (?:5|five))?(?: *stars?)? *\z"


def parse_rating(rating: Column) -> Column:
    """Parse a rating such as `4`, `4,0`, `Four`, `4 stars` or `4/5` to an integer, or null if unrecognized."""
    stars = F.regexp_extract(F.lower(rating), _RATING_PATTERN, 1)
    return F.coalesce(
        stars.try_cast("int"),
        F.nullifzero(F.array_position(F.lit(list(STAR_WORDS)), stars)).cast("int"),
    )


def _split_merged_records(rejected_df: DataFrame) -> DataFrame:
    """Remove a stray quote and explode the records it merged into rows with a zero-based `piece` index."""
    split_records = cut_records(F.regexp_replace("record", UP_TO_STRAY, "$1"))
    return rejected_df.select(
        *rejected_df.drop("record").columns,
        F.col("record").rlike(UP_TO_STRAY).alias("had_stray"),
        F.posexplode_outer(split_records).alias("piece", "record"),
    ).fillna({"piece": 0, "record": ""})


def _map_fields_by_header(fields: Column) -> Column:
    """Map fields to a struct of strings by header name. Fields missing from the header or the record are null."""
    indices = {
        column: F.array_position("header", name).cast("int") - 1
        for name, column in HEADER_COLUMNS.items()
    }
    return F.struct(
        *(
            unless_missing(F.get(fields, index)).alias(column)
            for column, index in indices.items()
        )
    )


def _merge_split_text_fields(fields: Column, n_extra: Column) -> Column:
    """Return the fields with text split by unquoted commas rejoined; null without extra fields or a text column."""
    text_pos = F.array_position("header", "reviews_text").cast("int")
    before = F.slice(fields, 1, text_pos - 1)
    after = F.slice(fields, text_pos + n_extra + 1, F.size(fields))
    merged_text = F.array_join(F.slice(fields, text_pos, n_extra + 1), ",")
    return F.when(
        (n_extra > 0) & (text_pos > 0), F.concat(before, F.array(merged_text), after)
    )


def _is_aligned(review: Column) -> Column:
    """Check field alignment: the rating must parse, and the sentiment must be a known value or null."""
    sentiment = F.lower(review["sentiment"])
    return parse_rating(review["rating"]).isNotNull() & (
        sentiment.isNull() | sentiment.isin(*SENTIMENTS)
    )


def repair_records(rejected_df: DataFrame) -> DataFrame:
    """Repair rejected records, replacing `record` and `header` with `piece`, `fault`, `repairs` and review columns.

    `repairs` is a comma-separated list of the repairs applied:

    - `stray_quote`: a quote that merged subsequent lines is removed, and each recovered record gets its own `piece`;
    - `absent_column`: a column missing from the header is set to null;
    - `padded`, `trimmed`: missing trailing fields are set to null, or extra trailing fields are dropped;
    - `rejoined`: text that was split on unquoted commas is merged back into one field;
    - `rating_read`, `rating_blanked`: see `parse_rating`; half stars and other scales are not converted.

    An unrepairable record has a `fault`, and its `repairs` and review columns are null. The fault is `bad_encoding`,
    `open_quote` (a second stray quote), `field_count` (no unique parse aligns rating and sentiment) or `no_item`.
    """
    fields = F.col("fields")
    n_extra = F.size("fields") - F.size("header")
    review = F.col("review")
    raw_aligned = _is_aligned(F.col("as_cut"))
    rejoined_aligned = _is_aligned(F.col("rejoined"))
    parsed_rating = parse_rating(review["rating"])
    fault_conditions = {
        "bad_encoding": F.col("record").contains("\N{REPLACEMENT CHARACTER}"),
        "open_quote": F.col("record").rlike(UP_TO_STRAY),
        "field_count": (n_extra != 0) & (raw_aligned == rejoined_aligned),
        "no_item": review["item_id"].isNull(),
    }
    repair_conditions = {
        "stray_quote": F.col("had_stray"),
        "absent_column": F.size(F.array_except(F.lit(list(HEADER_COLUMNS)), "header"))
        > 0,
        "padded": n_extra < 0,
        "trimmed": (n_extra > 0) & ~rejoined_aligned,
        "rejoined": rejoined_aligned,
        "rating_read": parsed_rating.isNotNull() & ~review["rating"].rlike(PLAIN_STARS),
        "rating_blanked": parsed_rating.isNull() & review["rating"].isNotNull(),
    }
    output_columns = {
        "repairs": F.concat_ws(
            ",",
            *(F.when(condition, name) for name, condition in repair_conditions.items()),
        ),
        **{column: review[column] for column in HEADER_COLUMNS.values()},
        "rating": parsed_rating,
    }
    return (
        _split_merged_records(rejected_df)
        .withColumn("fields", cut_fields(F.col("record")))
        .withColumn("rejoined", _merge_split_text_fields(fields, n_extra))
        .withColumns(
            {
                "as_cut": _map_fields_by_header(fields),
                "rejoined": _map_fields_by_header(F.col("rejoined")),
            }
        )
        .withColumn(
            "review",
            F.when(rejoined_aligned, F.col("rejoined")).otherwise(F.col("as_cut")),
        )
        .withColumn(
            "fault",
            F.coalesce(
                *(
                    F.when(condition, name)
                    for name, condition in fault_conditions.items()
                )
            ),
        )
        .select(
            *rejected_df.drop("record", "header").columns,
            "piece",
            "fault",
            *(
                F.when(F.col("fault").isNull(), value).alias(name)
                for name, value in output_columns.items()
            ),
        )
    )
