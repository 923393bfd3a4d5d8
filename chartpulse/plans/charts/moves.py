"""Video rank changes between consecutive chart responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, when

from chartpulse.operators.timelines import Timeline, latest
from chartpulse.plans.extractor.items import has_chart_items
from chartpulse.schemas import POLL_ORDER
from chartpulse.sources.tables import read_polls


def compute_rank_changes(polls_df: DataFrame) -> DataFrame:
    """Find videos that entered, left or changed rank since the same extractor's previous chart."""
    charts_df = polls_df.where(has_chart_items()).select(
        "extractor_id", *POLL_ORDER, col("items.id").alias("ids")
    )
    changed_df = (
        Timeline.of(charts_df, ["extractor_id"], POLL_ORDER)
        .look_back(previous_ids=latest(col("ids")))
        .rows.where(col("ids") != col("previous_ids"))
    )
    current_and_previous = array("ids", "previous_ids")
    versions_df = changed_df.select(
        "poll_id", posexplode(current_and_previous).alias("age", "ids")
    )
    listings_df = versions_df.select(
        "poll_id", "age", posexplode("ids").alias("index", "id")
    )

    def get_position(lag: int) -> Column:
        return F.min(when(col("age") == lag, col("index") + 1))

    current = col("chart_position")
    previous = col("previous_position")
    movement = (
        when(previous.isNull(), "entered")
        .when(current.isNull(), "left")
        .when(current < previous, "up")
        .otherwise("down")
    )
    return (
        listings_df.where(col("id").isNotNull())
        .groupBy("poll_id", "id")
        .agg(
            get_position(0).alias("chart_position"),
            get_position(1).alias("previous_position"),
        )
        .where(~current.eqNullSafe(previous))
        .withColumn("movement", movement)
    )


def chart_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare video positions in each chart with the same extractor's previous chart.

    Returns one row per poll and video whose position changed, where `movement` is 'entered',
    'left', 'up' or 'down'. A video listed more than once uses its best position. Failed and empty
    polls are skipped.
    """
    return compute_rank_changes(read_polls(spark, data_dir))
