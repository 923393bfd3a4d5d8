"""Chart history summaries per video and region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from chartpulse.plans.extractor.items import explode_chart_items
from chartpulse.sources.tables import read_polls


def summarise_chart_history(polls_df: DataFrame) -> DataFrame:
    """Aggregate poll counts, positions, and first and last listing times per region and video.

    Duplicate listings of a video within a poll count once, at the best position.
    """
    position = col("chart_position")
    positions_df = (
        explode_chart_items(polls_df)
        .where(col("item.id").isNotNull())
        .groupBy("region_code", col("item.id").alias("id"), "poll_id", "fetched_at")
        .agg(F.min(position).alias("chart_position"))
    )
    return positions_df.groupBy("region_code", "id").agg(
        count("*").alias("polls"),
        count_if(position == 1).alias("polls_at_top"),
        F.min(position).alias("best_position"),
        avg(position).alias("mean_position"),
        F.min("fetched_at").alias("first_listed"),
        F.max("fetched_at").alias("last_listed"),
    )


def chart_video_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each video's regional chart history, including the positions that messages omit.

    Returns one row per region and video: the number of polls that listed it, the number that ranked
    it first, its best and mean position, and when it was first and last listed.
    """
    return summarise_chart_history(read_polls(spark, data_dir, ["id"]))
