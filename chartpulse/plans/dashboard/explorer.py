"""History explorer queries: filter options, filtered rows and batched filter summaries."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    struct,
    transform,
    unix_date,
    when,
    zeroifnull,
)

from chartpulse.functions.dates import lenient_date
from chartpulse.functions.once import evaluate_once
from chartpulse.operators.intervals import blocks_covering, blocks_containing
from chartpulse.operators.ranking import with_global_row_number
from chartpulse.plans.dashboard.cards import most_viewed
from chartpulse.sources.tables import read_history, read_table
from chartpulse.sources.workspace import materialize

# History columns shown alongside the date, mapped to their display names.
COLUMN_ALIASES = {
    "title": "titulo",
    "platform": "plataforma",
    "view_count": "vistas",
    "like_count": "likes",
    "comment_count": "comentarios",
}

# Day ordinals start at 0001-01-01, with 0 for a missing date; 22 bits extend past year 9999.
_DAY_BITS = 22
_UNDATED = 0


def get_filter_options(history_df: DataFrame) -> DataFrame:
    """Return each platform's row count, with the global minimum and maximum upload dates."""
    upload_date = lenient_date(col("upload_date"))
    platforms_df = materialize(
        history_df.groupBy("platform", "upload_date")
        .count()
        .groupBy("platform")
        .agg(
            F.sum("count").alias("row_count"),
            F.min(upload_date).alias("min_date"),
            F.max(upload_date).alias("max_date"),
        )
    )
    return platforms_df.select(
        "platform",
        "row_count",
        platforms_df.agg(F.min("min_date")).scalar().alias("min_date"),
        platforms_df.agg(F.max("max_date")).scalar().alias("max_date"),
    )


def filter_history(
    history_df: DataFrame,
    date_from: date | None = None,
    date_to: date | None = None,
    platforms: Collection[str | None] = (),
) -> DataFrame:
    """Return the matching rows, numbered by descending view count.

    The date filter applies only if both bounds are given, and the platform filter only if
    `platforms` is non-empty. Include `None` to match rows with a null platform.
    """
    df = history_df.withColumn("fecha", evaluate_once(lenient_date(col("upload_date"))))
    if platforms:
        platform = col("platform")
        matches_name = platform.isin([name for name in platforms if name is not None])
        df = df.where(
            matches_name | platform.isNull() if None in platforms else matches_name
        )
    if date_from and date_to:
        df = df.where(col("fecha").between(date_from, date_to))
    # Row numbering reads its input twice, so materialize to scan and parse the history only once.
    filtered_df = materialize(df.select("snapshot_id", "fecha", *COLUMN_ALIASES))
    numbered_df = with_global_row_number(
        filtered_df, [desc("view_count"), "snapshot_id"]
    )
    return numbered_df.drop("snapshot_id").withColumnsRenamed(COLUMN_ALIASES)


def _day_number(date_col: Column) -> Column:
    return unix_date(date_col) + date(1970, 1, 1).toordinal()


def _platform_join_key(platform: Column | None) -> Column:
    """Build a join key for a nullable platform column, or for all platforms if given `None`."""
    name = lit(None).cast("string") if platform is None else platform
    return struct(lit(platform is None).alias("is_all"), name.alias("platform"))


def _aggregate_blocks(history_df: DataFrame) -> DataFrame:
    """Pre-aggregate the row count and most viewed row per platform key and date block."""
    block_aggs = [F.sum("row_count").alias("row_count"), F.max("top").alias("top")]
    day_ordinal = coalesce(_day_number(lenient_date(col("upload_date"))), lit(_UNDATED))
    return (
        history_df.groupBy("platform", "upload_date")
        .agg(count("*").alias("row_count"), most_viewed().alias("top"))
        .withColumn("day", day_ordinal)
        .withColumn(
            "choice",
            explode(
                array(_platform_join_key(None), _platform_join_key(col("platform")))
            ),
        )
        .withColumn("block", explode(blocks_containing(col("day"), _DAY_BITS)))
        .groupBy("choice", "block")
        .agg(*block_aggs)
    )


def _explode_request_blocks(requests_df: DataFrame) -> DataFrame:
    """Explode requests by date block and platform key; an empty range yields a null block."""
    start = greatest(_day_number(col("date_from")), lit(_UNDATED + 1))
    stop = least(_day_number(col("date_to")) + 1, lit(2**_DAY_BITS))
    has_range = col("date_from").isNotNull() & col("date_to").isNotNull()
    full_range = blocks_covering(lit(_UNDATED), lit(2**_DAY_BITS), _DAY_BITS)
    blocks = when(has_range, blocks_covering(start, stop, _DAY_BITS)).otherwise(
        full_range
    )
    selected_keys = transform(array_distinct("platforms"), _platform_join_key)
    platform_keys = when(array_size("platforms") > 0, selected_keys).otherwise(
        array(_platform_join_key(None))
    )
    return requests_df.withColumn("block", explode_outer(blocks)).select(
        "request_id", "block", explode(platform_keys).alias("choice")
    )


def summarise_requests(requests_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return each request's matching row count and most viewed row, without a range join.

    The history is pre-aggregated once per date block, so each request looks up at most a few dozen
    aggregates per platform, regardless of the width of its range.
    """
    return (
        _explode_request_blocks(requests_df)
        .join(materialize(_aggregate_blocks(history_df)), ["choice", "block"], "left")
        .groupBy("request_id")
        .agg(
            zeroifnull(F.sum("row_count")).alias("row_count"),
            F.max("top")["view_count"].alias("top_views"),
            F.max("top")["snapshot_id"].alias("top_snapshot_id"),
        )
    )


def explorer_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the platforms and upload date range for the explorer's filter controls.

    Returns one row per platform, including null, with its history row count. `min_date` and
    `max_date` cover the whole history and are the same in every row.
    """
    return get_filter_options(read_history(spark, data_dir))


def explorer_filtered_rows(
    spark: SparkSession,
    data_dir: str,
    date_from: date | None = date(2025, 3, 10),
    date_to: date | None = date(2025, 3, 20),
    platforms: Collection[str | None] = ("youtube", "klipvane", None),
) -> DataFrame:
    """Filter the history by upload date range and platform, ranked by descending view count.

    Both bounds are inclusive, and upload dates may be in any supported format. `None` in
    `platforms` matches rows with a null platform. Returns every matching row, with the explorer's
    display column names and a consecutive row number in `place`.
    """
    return filter_history(read_history(spark, data_dir), date_from, date_to, platforms)


def explorer_request_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved explorer filter in one pass over the history.

    Returns one row per request, with the matching row count and the view count and snapshot id of
    the top-ranked row. The date filter is skipped if either bound is missing, and the platform
    filter if the list is empty.
    """
    requests_df = read_table(spark, data_dir, "explorer_requests")
    return summarise_requests(requests_df, read_history(spark, data_dir))
