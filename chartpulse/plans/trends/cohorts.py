"""Chart retention for cohorts of videos that first appeared on the same day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff

from chartpulse.functions.utc import utc_date
from chartpulse.sources.tables import read_history


def cohort_retention(history: DataFrame) -> DataFrame:
    """Count retained videos by cohort date and days since first appearance.

    Both windows have at most one row per calendar day in each partition.
    """
    video_count = col("videos")
    # Every video in a cohort is seen on its first day, so the maximum count is the cohort size.
    cohort_size = F.max(video_count).over(Window.partitionBy("debut_date"))
    return (
        history.where(col("id") != "")
        .select("id", utc_date("event_time").alias("day"))
        .distinct()
        .withColumn("debut_date", F.min("day").over(Window.partitionBy("id")))
        .groupBy("debut_date", datediff("day", "debut_date").alias("days_later"))
        .agg(count("*").alias("videos"))
        .withColumn("retained_share", video_count / cohort_size)
    )


def debut_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each daily cohort of new videos that is on a chart N days later.

    `debut_date` is the UTC date of a video's first snapshot, so the first cohort also includes
    videos that were trending before the history began. Rows with a null or empty id are excluded.
    Returns one row per `debut_date` and `days_later` on which any video in the cohort was seen.
    """
    return cohort_retention(read_history(spark, data_dir))
