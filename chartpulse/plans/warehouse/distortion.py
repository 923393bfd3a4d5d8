"""Discrepancies between warehouse totals and the history, caused by the load rules.

A fact keeps the counts from its first snapshot, so it understates a video that keeps growing. The
upload date is also part of the fact's key, so a video reported with several dates is counted once
per date.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, try_divide

from chartpulse.functions.dates import strict_date
from chartpulse.functions.scoring import engagement_score
from chartpulse.plans.warehouse.star import NATURAL_KEYS
from chartpulse.schemas import HISTORY_ORDER
from chartpulse.sources.tables import read_history


def _facts_with_first_and_latest(history: DataFrame) -> DataFrame:
    """Return one row per fact that a load would create, with its `first` and `latest` snapshots."""
    snapshot = struct(*HISTORY_ORDER, engagement_score().alias("score"))
    return (
        history.select("id", strict_date(col("upload_date")), "platform", snapshot)
        .toDF(*NATURAL_KEYS, "sighting")
        .dropna(subset=list(NATURAL_KEYS))
        .groupBy(*NATURAL_KEYS)
        .agg(F.min("sighting").alias("first"), F.max("sighting").alias("latest"))
    )


def fact_staleness(history: DataFrame) -> DataFrame:
    """Compare the facts' loaded and latest total scores per upload date and platform."""
    loaded_score = col("first.score")
    latest_score = col("latest.score")
    return (
        _facts_with_first_and_latest(history)
        .groupBy("fecha", "nombre")
        .agg(
            count("*").alias("facts"),
            count_if(loaded_score != latest_score).alias("outdated_facts"),
            F.sum(loaded_score).alias("loaded_total"),
            F.sum(latest_score).alias("latest_total"),
            try_divide(F.sum(loaded_score), F.sum(latest_score)).alias(
                "captured_share"
            ),
        )
    )


def find_multi_fact_videos(history: DataFrame) -> DataFrame:
    """Return videos with multiple facts on one platform, and the score added by the later facts."""
    first_fact = F.min(struct("first", "fecha"))
    return (
        _facts_with_first_and_latest(history)
        .groupBy("youtube_id", "nombre")
        .agg(
            count("*").alias("facts"),
            first_fact["fecha"].alias("first_fecha"),
            (F.sum("first.score") - first_fact["first"]["score"]).alias(
                "surplus_score"
            ),
        )
        .where(col("facts") > 1)
    )


def warehouse_fact_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much engagement the reports miss because facts are never updated.

    Returns one row per upload date and platform. `loaded_total` sums the scores of the first
    snapshots, which the load stores, and `latest_total` sums those of the latest snapshots.
    `captured_share` is their ratio; run `fact_latest_snapshot_merge` if it is low.
    """
    return fact_staleness(read_history(spark, data_dir))


def warehouse_split_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the videos that the reports count multiple times because their upload date changes.

    A missing upload date defaults to the snapshot date, which creates a new fact every day. Returns
    one row per video and platform with more than one fact. `first_fecha` is the upload date in its
    first snapshot, and `surplus_score` is the score its other facts add to the totals.
    """
    return find_multi_fact_videos(read_history(spark, data_dir))
