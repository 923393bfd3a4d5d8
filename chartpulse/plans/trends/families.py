"""Video families: connected components of videos linked by shared titles, such as re-uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif

from chartpulse.functions.scoring import engagement_score
from chartpulse.operators.components import connected_components
from chartpulse.operators.groups import with_group_aggregates
from chartpulse.sources.tables import read_history
from chartpulse.sources.workspace import materialize


def cluster_videos_by_title(history: DataFrame) -> DataFrame:
    """Return each video with its family's minimum id, size and sum of peak scores."""
    titles = materialize(
        history.where(col("id") != "")
        .groupBy("id", nullif("title", lit("")).alias("title"))
        .agg(F.max(engagement_score()).alias("peak"))
    )
    # Link each video to the minimum id sharing its title, connecting the group with one edge each.
    edges = with_group_aggregates(
        titles, ["title"], "id", {"first_bearer": (F.min, "id")}
    )
    components = connected_components(edges.select("id", "first_bearer").toDF("a", "b"))
    videos = materialize(
        titles.groupBy("id")
        .agg(F.max("peak").alias("peak"))
        .join(components.toDF("id", "component"), "id", "left")
        .withColumn("component", coalesce("component", "id"))
    )
    aggregates = {
        "family_id": (F.min, "id"),
        "family_size": (F.sum, lit(1)),
        "family_score": (F.sum, "peak"),
    }
    return with_group_aggregates(videos, ["component"], "id", aggregates).select(
        "id", *aggregates
    )


def video_title_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group re-uploads into families of videos connected by shared titles.

    Two videos are in the same family if they ever had the same non-empty title, or are linked
    transitively. Returns one row per video, with its family's minimum id, size and sum of peak
    scores.
    """
    return cluster_videos_by_title(read_history(spark, data_dir))
