"""Approximate aggregates from mergeable sketches: one pass over the history, minimal shuffle."""

from datetime import date
from math import ceil, isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from chartpulse.functions.scoring import engagement_score
from chartpulse.functions.utc import utc_date
from chartpulse.session import shuffle_partitions
from chartpulse.sources.catalog import Catalog
from chartpulse.sources.tables import read_history

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
DISTINCT_SKETCH_BITS = 14
# This size keeps the quantile rank error within about 0.1%.
QUANTILE_SKETCH_SIZE = 4096
PERCENTILES = (50, 90, 99)


def daily_video_sketches(history: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of video ids per country and day."""
    # The sketch ignores empty strings, so hash the ids to count '' like any other id.
    sketch = hll_sketch_agg(xxhash64("id"), DISTINCT_SKETCH_BITS)
    dated = history.where(col("id").isNotNull()).withColumn(
        "event_date", utc_date("event_time")
    )
    return dated.groupBy("country", "event_date").agg(sketch.alias("sketch"))


def estimate_distinct_videos(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate the number of distinct videos per country in an inclusive date range."""
    in_range = sketches.where(col("event_date").between(start_date, end_date))
    return in_range.groupBy("country").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("videos")
    )


def estimate_daily_and_weekly_videos(sketches: DataFrame) -> DataFrame:
    """Estimate distinct videos per country for each day and the seven days ending on it."""
    daily_estimate = when(col("days_later") == 0, hll_sketch_estimate("sketch"))
    return (
        sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy("country", date_add("event_date", "days_later").alias("event_date"))
        .agg(
            F.max(daily_estimate).alias("day_videos"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("week_videos"),
        )
        .where(col("day_videos").isNotNull())
    )


def score_quantiles(history: DataFrame) -> DataFrame:
    """Estimate score percentiles per platform and day with a KLL sketch, without interpolation."""
    sketch = kll_sketch_agg_bigint(engagement_score(), QUANTILE_SKETCH_SIZE)
    daily_sketches = history.groupBy(
        "platform", utc_date("event_time").alias("event_date")
    ).agg(count("*").alias("row_count"), sketch.alias("sketch"))
    non_empty_sketch = when(kll_sketch_get_n_bigint("sketch") > 0, col("sketch"))
    quantiles = {
        f"p{percent}": kll_sketch_get_quantile_bigint(
            non_empty_sketch, lit(percent / 100)
        )
        for percent in PERCENTILES
    }
    return daily_sketches.withColumns(quantiles).drop("sketch")


def frequent_videos(
    history: DataFrame, share: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Return the videos that account for at least `share` of all snapshots.

    Counts are accurate to within `error` times the total. There are no false negatives, but videos
    up to twice `error` below `share` may also be returned.
    """
    # The error of a frequent-items sketch is at most 3.5 * row count / capacity.
    capacity = ceil(3.5 / error)
    threshold = share - error
    max_candidates = ceil(1 / (threshold - error))
    # Merge sketches in two stages so that no task receives a sketch from every other task.
    num_buckets = isqrt(shuffle_partitions(history.sparkSession))
    merged = (
        history.where(col("id").isNotNull())
        .select("id", (spark_partition_id() % num_buckets).alias("lane"))
        .groupBy("lane")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(id, {capacity})").alias("sketch"),
        )
        # Without a grouping key, Spark would also run the merge on empty input and fail.
        .groupBy(lit("all"))
        .agg(
            F.sum("rows").alias("rows"),
            expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
        )
    )
    estimates = expr(f"approx_top_k_estimate(sketch, {max_candidates})")
    return (
        merged.select("rows", inline(estimates).alias("id", "sightings"))
        .where(col("sightings") >= col("rows") * threshold)
        .drop("rows")
    )


def approx_distinct_videos(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each country's distinct video count per day and over the trailing seven days.

    Returns one row per country and UTC day, with a standard error below 1%. The daily sketches are
    stored, so `estimate_distinct_videos` can query any date range without rescanning the history.
    """
    sketches = daily_video_sketches(read_history(spark, data_dir))
    return estimate_daily_and_weekly_videos(
        Catalog(spark, output).replace("video_sketches", sketches)
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail scores per platform and day, which a mean would hide.

    Returns one row per platform and UTC day, with the exact row count and the 50th, 90th and 99th
    percentiles. Each percentile is an observed score, with a rank error of about 0.1%.
    """
    return score_quantiles(read_history(spark, data_dir))


def approx_frequent_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which videos account for at least 0.1% of the history.

    Returns one row per frequent video, with a `sightings` count accurate to within 0.01% of all
    rows. Duplicate rows are counted. These ids are also the hot keys that cause skew in other jobs.
    """
    return frequent_videos(read_history(spark, data_dir))
