"""Forward as-of join from each recommendation request to the user's next review."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    MICROS_PER_WEEK,
    floor_periods,
)
from starsift.sources.scratch import materialize_all
from starsift.sources.tables import KeyedTable

_USER_WEEK_KEY = ["user_id", "week"]


def _with_next_review(events: DataFrame, bucket_widths: tuple[int, ...]) -> DataFrame:
    """For each distinct (user_id, at, review) event, find the user's `next` review strictly after it.

    A running minimum searches within each time bucket of width `bucket_widths[0]`. Later buckets are searched
    recursively with one row per bucket, so no window partition holds more than one bucket's distinct timestamps.
    """
    bucketed = events.withColumn(
        "period",
        floor_periods(F.col("at"), bucket_widths[0]) if bucket_widths else F.lit(0),
    )
    window = (
        Window.partitionBy("user_id", "period")
        .orderBy(F.desc("at"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result = bucketed.withColumn("next", F.min("review").over(window))
    if bucket_widths:
        buckets = bucketed.groupBy("user_id", F.col("period").alias("at")).agg(
            F.min("review").alias("review")
        )
        later_reviews = _with_next_review(buckets, bucket_widths[1:]).toDF(
            "user_id", "period", "beyond"
        )
        result = result.join(later_reviews, ["user_id", "period"]).withColumn(
            "next", F.coalesce("next", "beyond")
        )
    return result.select("user_id", "at", "next")


def first_review_after(
    requests: DataFrame, reviews: DataFrame, tolerance: int = MICROS_PER_WEEK
) -> DataFrame:
    """Match each request to the user's earliest review strictly after it and within `tolerance` microseconds.

    To avoid a many-to-many join, requests and reviews are merged into one timeline of distinct timestamps per
    user. The timeline is searched in one-second and one-hour buckets, so even a burst of requests from a single
    user is spread across tasks. Ties are broken by the lowest review ID.
    """
    request_events = requests.select(
        "user_id", F.unix_micros("requested_at").alias("at"), "request_id"
    )
    review_events = reviews.withColumn("at", F.unix_micros("reviewed_at")).select(
        "user_id",
        "at",
        F.struct("at", "review_id", "item_id", "rating").alias("review"),
    )
    timeline = request_events.unionByName(
        review_events, allowMissingColumns=True
    ).dropna(subset=["user_id", "at"])
    events = timeline.groupBy("user_id", "at").agg(F.min("review").alias("review"))
    matched = request_events.join(
        _with_next_review(
            events, (MICROS_PER_SECOND, MICROS_PER_HOUR // MICROS_PER_SECOND)
        ),
        ["user_id", "at"],
    )
    delay_micros = F.col("next.at") - F.col("at")
    return matched.filter(delay_micros <= tolerance).select(
        "request_id",
        "user_id",
        "next.review_id",
        "next.item_id",
        "next.rating",
        floor_periods(delay_micros, MICROS_PER_SECOND).alias("seconds_after"),
    )


def with_week(df: DataFrame, timestamp: Column) -> DataFrame:
    """Add a `week` column with the number of whole weeks from the Unix epoch to `timestamp`."""
    return df.withColumn(
        "week", floor_periods(F.unix_micros(timestamp), MICROS_PER_WEEK)
    )


def recompute_affected_followups(
    requests: KeyedTable, reviews: KeyedTable, changed_keys: DataFrame
) -> DataFrame:
    """Recompute `first_review_after` for only the requests that newly stored rows may affect.

    `changed_keys` holds the (user_id, week) of the new rows. A request may be affected if its user has a new row
    in the same week or the next. Both tables are clustered by `week`, so a late-arriving row only requires
    reading its own and adjacent weeks.
    """

    def read_affected_rows(table: KeyedTable, *week_offsets: int) -> DataFrame:
        weeks = F.explode(
            F.array(*(F.col("week") + offset for offset in week_offsets))
        ).alias("week")
        affected_keys = changed_keys.select("user_id", weeks).distinct()
        return table.look_up(changed_keys.select(weeks).distinct()).join(
            affected_keys, _USER_WEEK_KEY, "left_semi"
        )

    return first_review_after(
        *materialize_all(
            read_affected_rows(requests, -1, 0), read_affected_rows(reviews, -1, 0, 1)
        )
    )
