"""Validation and normalisation of the video resources in a chart response."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    posexplode,
    substring,
    zeroifnull,
)

HTTP_OK = 200
HTTP_QUOTA_EXCEEDED = 403
ITEMS_REQUESTED = 50
POLL_INTERVAL_SECONDS = 60

# Defaults for message fields missing from the chart response.
DEFAULT_TITLE = "Video cabronsisimo"
DEFAULT_PLATFORM = "youtube"
DEFAULT_LOCALITY = "Desconocida"
DEFAULT_DURATION = "PT0S"

# Maps each count column to its field name in the chart response.
STATISTICS = {
    "view_count": "viewCount",
    "like_count": "likeCount",
    "comment_count": "commentCount",
}


def filter_successful_polls(polls: DataFrame) -> DataFrame:
    return polls.where(col("http_status") == HTTP_OK)


def has_chart_items() -> Column:
    """Check whether a poll returned HTTP 200 with at least one item. Never evaluates to null."""
    return ((col("http_status") == HTTP_OK) & (array_size("items.id") > 0)).eqNullSafe(
        True
    )


def explode_chart_items(polls: DataFrame) -> DataFrame:
    """Explode successful polls into one row per `item`, with a 1-based `chart_position`."""
    exploded = filter_successful_polls(polls).select(
        "*", posexplode("items").alias("index", "item")
    )
    return exploded.withColumn("chart_position", col("index") + 1).drop(
        "items", "index"
    )


def is_bad_item(item: Column) -> Column:
    """Check whether an item is null or has a non-null count that is not 1 to 18 digits."""
    counts = [
        coalesce(item["statistics"][name], lit("0")) for name in STATISTICS.values()
    ]
    return reduce(
        or_, [~count.rlike(r"\A\d{1,18}\z") for count in counts], item.isNull()
    )


def parse_item_counts(item: Column) -> dict[str, Column]:
    """Cast a valid item's counts to bigint. Counts hidden by the uploader default to 0."""
    return {
        column_name: zeroifnull(item["statistics"][api_field].try_cast("bigint"))
        for column_name, api_field in STATISTICS.items()
    }


def normalised_fields(
    item: Column,
    region: Column,
    extraction_date: Column,
    platform: str = DEFAULT_PLATFORM,
    locality: str = DEFAULT_LOCALITY,
) -> dict[str, Column]:
    """Build the twelve message fields for a valid item from a region's chart.

    `extraction_date` is the poll timestamp as an ISO-8601 string. It is also the fallback for a
    missing upload time.
    """
    published_at = coalesce(item["snippet"]["publishedAt"], extraction_date)
    return {
        **parse_item_counts(item),
        "dislike_count": lit(0).cast("bigint"),
        "id": coalesce(item["id"], lit("")),
        "title": coalesce(item["snippet"]["title"], lit(DEFAULT_TITLE)),
        "platform": lit(platform),
        "country": region,
        "locality": lit(locality),
        "upload_date": substring(published_at, 1, len("yyyy-MM-dd")),
        "duration": coalesce(item["contentDetails"]["duration"], lit(DEFAULT_DURATION)),
        "extraction_date": extraction_date,
    }
