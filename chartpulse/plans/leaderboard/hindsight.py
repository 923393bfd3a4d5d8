"""Point-in-time reconstruction and analysis of the leaderboard from the history table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lead,
    max_by,
    struct,
    zeroifnull,
)

from chartpulse.functions.scoring import engagement_score
from chartpulse.functions.utc import (
    HOUR,
    to_epoch_hour,
    micros_between,
    from_epoch_hour,
)
from chartpulse.operators.intervals import blocks_covering, blocks_containing
from chartpulse.operators.joins import bloom_semi_join
from chartpulse.operators.ranking import top_n_per_group
from chartpulse.operators.timelines import collapse_runs
from chartpulse.plans.leaderboard.board import TOP_SIZE, leaderboard_sort_order
from chartpulse.plans.leaderboard.peaks import latest_peak, minute_peaks
from chartpulse.schemas import HISTORY_ORDER
from chartpulse.sources.tables import read_history
from chartpulse.sources.workspace import materialize


def hourly_boards(history: DataFrame, top_n: int = TOP_SIZE) -> DataFrame:
    """Return the top N leaderboard entries as of the end of each hour that has snapshots.

    An entry is valid until its title next appears, often indefinitely, so exploding by hour would
    produce titles x hours rows. Instead, each entry is ranked within the few blocks of hours that
    cover its validity interval, and each hour's top N comes from the top N of its enclosing blocks.
    """
    entries = materialize(
        history.where(col("title").isNotNull())
        .groupBy("title", to_epoch_hour("event_time").alias("hour"))
        .agg(latest_peak("event_time", engagement_score())["score"].alias("score"))
    )
    min_hour, max_hour = entries.agg(
        zeroifnull(F.min("hour")), zeroifnull(F.max("hour"))
    ).first()
    num_bits = (max_hour - min_hour).bit_length()
    hour_offset = col("hour") - min_hour
    title_window = Window.partitionBy("title").orderBy("hour")
    valid_until = lead(hour_offset, default=2**num_bits).over(title_window)
    candidates = entries.withColumn("replaced", valid_until).select(
        explode(blocks_covering(hour_offset, col("replaced"), num_bits)).alias("block"),
        "title",
        "score",
    )
    top_per_block = top_n_per_group(
        candidates, ["block"], leaderboard_sort_order(), top_n
    ).drop("place")
    hours = entries.select("hour").distinct()
    hour_blocks = hours.select(
        explode(blocks_containing(hour_offset, num_bits)).alias("block"),
        from_epoch_hour(col("hour") + 1).alias("as_of"),
    )
    boards = top_n_per_group(
        hour_blocks.join(top_per_block, "block"),
        ["as_of"],
        leaderboard_sort_order(),
        top_n,
    )
    return boards.select("as_of", "place", "title", "score")


def top_tenures(history: DataFrame, top_n: int = TOP_SIZE) -> DataFrame:
    """Return the hours ranked and best rank for each title that appears in an hourly top N.

    `stale_hours` counts the hours that began after the title's last snapshot, when it was ranked
    only because entries never expire.
    """
    last_seen = history.groupBy("title").agg(F.max("event_time").alias("last_seen"))
    return (
        hourly_boards(history, top_n)
        .join(last_seen, "title")
        .groupBy("title")
        .agg(
            count("*").alias("hours"),
            count_if(micros_between("last_seen", "as_of") > HOUR).alias("stale_hours"),
            F.min("place").alias("best_place"),
            F.min("as_of").alias("first_as_of"),
            F.max("as_of").alias("last_as_of"),
        )
    )


def find_shared_titles(history: DataFrame) -> DataFrame:
    """Find titles shared by multiple videos and count how often each entry's video id changed."""
    snapshots = history.select("title", "id", *HISTORY_ORDER).dropna(
        subset=["title", "id"]
    )
    # Few titles are shared, so filtering to them first avoids sorting most of the history.
    video_counts = snapshots.groupBy("title").agg(count_distinct("id").alias("videos"))
    shared_titles = materialize(video_counts.where(col("videos") > 1))
    runs = collapse_runs(
        bloom_semi_join(snapshots, shared_titles, "title"), "title", HISTORY_ORDER, "id"
    )
    summary = runs.rows.groupBy("title").agg(
        F.sum("rows").alias("snapshots"),
        (F.sum("is_new") - 1).alias("takeovers"),
        max_by("id", struct(*runs.order)).alias("last_id"),
    )
    return shared_titles.join(summary, "title")


def history_minute_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute one-minute peaks from the history, including late events that streaming drops.

    Returns one row per `event_time` minute, id and title, with the columns of `stream_windowed_peak`.
    """
    scored_events = read_history(spark, data_dir).withColumn(
        "engagement_score", engagement_score()
    )
    return minute_peaks(scored_events, "event_time").drop("deliveries")


def leaderboard_hourly_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the live top ten at each hour boundary in the history.

    Returns one row per `as_of` (the end of an hour with snapshots) and rank. Each title is ranked
    by the peak score in its latest one-minute window as of that time, regardless of age.
    """
    return hourly_boards(read_history(spark, data_dir))


def leaderboard_tenures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each title stayed in the top ten, and for how long its entry was stale.

    Returns one row per title that appears in `leaderboard_hourly_replay`. High `stale_hours`
    values suggest using a leaderboard with expiring entries, such as
    `stream_leaderboard_expiry`.
    """
    return top_tenures(read_history(spark, data_dir))


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List titles shared by multiple videos, which collide in the leaderboard and reports.

    Returns one row per title, with its video and snapshot counts. `takeovers` counts snapshots
    whose video id differs from the previous snapshot's, overwriting that video's entry. `last_id`
    is the video id of the latest snapshot.
    """
    return find_shared_titles(read_history(spark, data_dir))
