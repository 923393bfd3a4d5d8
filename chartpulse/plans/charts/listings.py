"""Deduplicated charts, exploded by video id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    count,
    posexplode,
    sort_array,
)

from chartpulse.plans.extractor.items import filter_successful_polls


def build_chart_listings(polls_df: DataFrame, keep_order: bool) -> DataFrame:
    """Return one row per distinct `chart` and video, with the number of videos ranked `above` it.

    Charts change slowly, so identical ones are deduplicated and `weight` holds their poll count.
    Unless `keep_order` is set, charts with the same videos in any order are treated as identical.
    Only a video's first occurrence in a chart is kept.
    """
    ids = array_distinct(array_compact("items.id"))
    charts_df = (
        filter_successful_polls(polls_df)
        .groupBy((ids if keep_order else sort_array(ids)).alias("ids"))
        .agg(F.min("poll_id").alias("chart"), count("*").alias("weight"))
        .withColumn("length", array_size("ids"))
    )
    return charts_df.select(
        "chart", "weight", "length", posexplode("ids").alias("above", "id")
    )
