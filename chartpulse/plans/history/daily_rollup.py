"""Incrementally maintained rollup table with one row per video and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    size,
    struct,
)

from chartpulse.functions.scoring import engagement_score
from chartpulse.functions.utc import utc_date
from chartpulse.plans.history.increments import increments
from chartpulse.schemas import HISTORY_ORDER
from chartpulse.sources.catalog import Catalog, Draft
from chartpulse.sources.tables import read_history
from chartpulse.sources.workspace import cached

ROLLUP_TABLE = "daily_rollup"
LAST_SNAPSHOT_ID_KEY = "daily_rollup.last_snapshot_id"


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial aggregates by video and day. Country lists stay small (one entry per chart)."""
    return summaries.groupBy("id", "event_date").agg(
        F.sum("snapshots").alias("snapshots"),
        array_distinct(flatten(collect_list("countries"))).alias("countries"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("peak_score").alias("peak_score"),
    )


def _aggregate_daily(history: DataFrame) -> DataFrame:
    snapshot = struct(*HISTORY_ORDER, "view_count")
    return (
        history.where(col("id").isNotNull())
        .select(
            "id",
            "country",
            *HISTORY_ORDER,
            "view_count",
            engagement_score().alias("score")
        )
        .distinct()
        .groupBy("id", utc_date("event_time").alias("event_date"))
        .agg(
            count("*").alias("snapshots"),
            collect_set("country").alias("countries"),
            F.min(snapshot).alias("first"),
            F.max(snapshot).alias("last"),
            F.max("score").alias("peak_score"),
        )
    )


def _apply_increment(draft: Draft, increment: DataFrame) -> None:
    with cached(_aggregate_daily(increment)) as updates:
        (dates,) = updates.agg(collect_set(col("event_date").cast("string"))).first()
        merged = _merge_summaries(
            draft.read(ROLLUP_TABLE, divisions=set(dates)).unionByName(updates)
        )
        draft.replace_divisions(ROLLUP_TABLE, merged.hint("rebalance", "event_date"))


def update_rollup(catalog: Catalog, history: DataFrame, steps: int = 1) -> None:
    """Merge rows added since the last update, overwriting only the affected date partitions.

    Each step is committed with its snapshot_id high-water mark, so no row is counted twice.
    """
    with catalog.publish() as draft:
        draft.create(
            ROLLUP_TABLE,
            _merge_summaries(_aggregate_daily(history)).schema,
            divided_by="event_date",
        )
        if LAST_SNAPSHOT_ID_KEY in draft.notes:
            history = history.where(
                col("snapshot_id") > draft.notes[LAST_SNAPSHOT_ID_KEY]
            )
    for last_snapshot_id, increment in increments(history, steps):
        with catalog.publish() as draft:
            _apply_increment(draft, increment)
            draft.notes[LAST_SNAPSHOT_ID_KEY] = last_snapshot_id


def read_rollup(catalog: Catalog) -> DataFrame:
    return catalog.read(ROLLUP_TABLE).select(
        "id",
        "event_date",
        "snapshots",
        size("countries").cast("bigint").alias("countries"),
        col("first.view_count").alias("first_views"),
        col("last.view_count").alias("last_views"),
        "peak_score",
    )


def history_daily_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a rollup per video and UTC day, so dashboards don't need to scan the history.

    Each row has the day's snapshot count, distinct country count, first and last view counts, and
    peak score. Rows added since the last run are applied in two increments, each of which
    overwrites only the affected date partitions.
    """
    catalog = Catalog(spark, output)
    update_rollup(catalog, read_history(spark, data_dir), steps=2)
    return read_rollup(catalog)
