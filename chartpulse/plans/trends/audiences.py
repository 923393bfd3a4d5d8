"""Comparisons across platforms, video durations and countries."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    datediff,
    min_by,
    struct,
    when,
)

from chartpulse.functions.dates import strict_date
from chartpulse.functions.scoring import engagement_score
from chartpulse.functions.utc import SECOND, micros_between, utc_date
from chartpulse.operators.picks import last_per_key
from chartpulse.operators.timelines import Timeline, total
from chartpulse.plans.trends.growth import filter_snapshots_with_views
from chartpulse.schemas import COUNT_FIELDS, HISTORY_ORDER
from chartpulse.sources.tables import read_history
from chartpulse.sources.workspace import materialize

# Inclusive upper bounds of the short and medium duration bands, in seconds.
SHORT_SECONDS = 60
MEDIUM_SECONDS = 1200


def chart_delay_and_tenure(history: DataFrame) -> DataFrame:
    """Compute exact percentiles of days from upload to chart, and mean tenure, per platform."""
    day = utc_date("event_time")
    delay_days = datediff(day, strict_date(col("upload_date")))
    videos = (
        history.select(
            "id", "platform", *HISTORY_ORDER, day.alias("day"), delay_days.alias("wait")
        )
        .dropna(subset=["id", "platform", "wait"])
        .groupBy("id", "platform")
        .agg(
            min_by("wait", struct(*HISTORY_ORDER)).alias("wait"),
            count_distinct("day").alias("stay"),
        )
    )
    # Pre-aggregate so the windows process one row per distinct delay rather than one per video.
    delay_histogram = videos.groupBy("platform", "wait").agg(
        F.count("*").alias("videos"), F.sum("stay").alias("stays")
    )
    platform_window = Window.partitionBy("platform")
    cumulative = delay_histogram.withColumns(
        {
            "so_far": F.sum("videos").over(platform_window.orderBy("wait")),
            "in_all": F.sum("videos").over(platform_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("in_all") * percent, col("wait")))

    return cumulative.groupBy("platform").agg(
        F.sum("videos").alias("videos"),
        percentile(50).alias("median_wait"),
        percentile(90).alias("p90_wait"),
        (F.sum("stays") / F.sum("videos")).alias("mean_stay"),
    )


def engagement_rates_by_duration(history: DataFrame) -> DataFrame:
    """Compute like and comment rates per platform and duration band from the latest snapshots."""
    snapshots = filter_snapshots_with_views(history).select(
        "id", "platform", *HISTORY_ORDER, *COUNT_FIELDS, "duration"
    )
    duration_seconds = col("duration")
    length_band = (
        when(duration_seconds > MEDIUM_SECONDS, "long")
        .when(duration_seconds > SHORT_SECONDS, "medium")
        .when(duration_seconds > 0, "short")
        .otherwise("unknown")
    )
    return (
        last_per_key(snapshots, ["id", "platform"], HISTORY_ORDER)
        .groupBy("platform", length_band.alias("length_band"))
        .agg(
            F.count("*").alias("videos"),
            (avg("like_count") / avg("view_count")).alias("like_rate"),
            (avg("comment_count") / avg("view_count")).alias("comment_rate"),
            avg(engagement_score()).alias("mean_score"),
        )
    )


def country_pairs(history: DataFrame) -> DataFrame:
    """Compute the overlap and median lead time for each pair of countries that share videos.

    Each video is reduced to its first appearance per country before the self-join, so it
    contributes at most one row per country pair regardless of its number of snapshots.
    """
    first_appearances = materialize(
        history.dropna(subset=["id", "country"])
        .groupBy("id", "country")
        .agg(F.min("event_time").alias("debut"))
    )
    pair_keys = ["country_a", "country_b"]
    lead = col("lead")
    count = col("count")
    num_shared = col("shared_videos")
    lead_histogram = Timeline.of(
        first_appearances.toDF("id", "country_a", "debut_a")
        .join(first_appearances.toDF("id", "country_b", "debut_b"), "id")
        .where(col("country_a") < col("country_b"))
        .groupBy(*pair_keys, micros_between("debut_a", "debut_b").alias("lead"))
        .count(),
        pair_keys,
        ["lead"],
    )
    totals = lead_histogram.rows.groupBy(*pair_keys).agg(
        F.sum(count).alias("shared_videos"),
        F.sum(when(lead > 0, count).otherwise(0)).alias("a_first"),
        F.sum(when(lead < 0, count).otherwise(0)).alias("b_first"),
    )
    # Match the one or two median lead times, which have at most half of the videos on either side.
    is_median = (col("below") * 2 <= num_shared) & (
        (col("below") + count) * 2 >= num_shared
    )
    country_counts = first_appearances.groupBy("country").count()
    return (
        lead_histogram.look_back(below=total(count))
        .rows.join(materialize(totals), pair_keys)
        .where(is_median)
        .groupBy(*totals.columns)
        .agg((avg(lead) / SECOND).alias("median_lead_seconds"))
        .join(country_counts.toDF("country_a", "size_a"), "country_a")
        .join(country_counts.toDF("country_b", "size_b"), "country_b")
        .withColumn(
            "jaccard", num_shared / (col("size_a") + col("size_b") - num_shared)
        )
        .select(
            *pair_keys,
            "shared_videos",
            "jaccard",
            "a_first",
            "b_first",
            "median_lead_seconds"
        )
    )


def time_to_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure days from upload to first chart appearance, and days on the charts, per platform.

    Returns one row per platform, with the exact median and 90th percentile of the delay.
    `mean_stay` is the average number of days on which a video was seen. Only rows with a valid
    yyyy-MM-dd upload date are included.
    """
    return chart_delay_and_tenure(read_history(spark, data_dir))


def engagement_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute likes and comments per view by platform and video duration.

    Each video counts once per platform, using its latest snapshot with views. `length_band` is
    'short' (up to 1 minute), 'medium' (up to 20 minutes), 'long' or 'unknown'. The rates are ratios
    of totals, so they are weighted by view count.
    """
    return engagement_rates_by_duration(read_history(spark, data_dir))


def country_overlap_and_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the chart overlap between countries, and where shared videos trend first.

    Returns one row per pair of countries with a video in common: the number of shared videos, the
    Jaccard similarity, and how many appeared first in each country. `median_lead_seconds` is exact,
    and positive if `country_a` usually leads.
    """
    return country_pairs(read_history(spark, data_dir))
