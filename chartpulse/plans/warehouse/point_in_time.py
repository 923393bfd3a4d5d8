"""Point-in-time reporting of facts by the video title in effect at their event time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, max_by, struct, try_sum, zeroifnull

from chartpulse.functions.scoring import engagement_score
from chartpulse.operators.joins import salted_join
from chartpulse.operators.timelines import Timeline, latest
from chartpulse.plans.warehouse.load import aggregate_events
from chartpulse.plans.warehouse.star import NATURAL_KEYS
from chartpulse.plans.warehouse.updates import build_title_versions
from chartpulse.schemas import HISTORY_ORDER
from chartpulse.sources.tables import read_history
from chartpulse.sources.workspace import materialize


def engagement_by_title_version(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Aggregate facts (id, event_time, score) by the title version in effect at their event time.

    The as-of join unions both inputs and forward-fills the latest version. This avoids pairing
    each fact with every version, and lets a video with many of both span multiple tasks.
    """
    version = struct("version_no", "title", "valid_from")
    title_changes = versions.select(
        "id",
        col("valid_from").alias("event_time"),
        "version_no",
        version.alias("version"),
    )
    events = facts.withColumn("is_fact", lit(True)).unionByName(
        title_changes.withColumn("is_fact", lit(False)), allowMissingColumns=True
    )
    timeline = Timeline.of(
        materialize(events), ["id"], ["event_time", "is_fact", "version_no"]
    )
    totals = (
        timeline.look_back(held=latest(col("version")))
        .rows.where("is_fact")
        .groupBy("id", "held")
        .agg(count("*").alias("facts"), try_sum("score").alias("total_engagement"))
    )
    current_titles = versions.groupBy("id").agg(
        max_by("title", "version_no").alias("current_title")
    )
    return salted_join(
        materialize(totals), current_titles, ["id"], spread_by="held"
    ).select(
        "id",
        zeroifnull("held.version_no").alias("version_no"),
        *[
            "held.title",
            "held.valid_from",
            "current_title",
            "facts",
            "total_engagement",
        ],
    )


def warehouse_point_in_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each video's facts by the title in effect at each fact's earliest snapshot.

    Returns one row per video and title version that has facts, along with the current title.
    Facts that predate a video's first title are assigned to version 0.
    """
    history = read_history(spark, data_dir)
    earliest = aggregate_events(history, HISTORY_ORDER).dropna(
        subset=list(NATURAL_KEYS)
    )
    snapshots = earliest.select(col("youtube_id").alias("id"), "counters.*")
    facts = snapshots.select("id", "event_time", engagement_score().alias("score"))
    return engagement_by_title_version(facts, build_title_versions(history))
