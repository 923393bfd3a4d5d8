"""Streaming leaderboards. Each job merges micro-batches into its own table, its only state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, struct, unix_micros

from chartpulse.functions.utc import HOUR, MINUTE, format_hour, truncate_timestamp
from chartpulse.operators.ranking import top_n_per_group
from chartpulse.plans.leaderboard.board import TOP_SIZE, Leaderboard
from chartpulse.plans.leaderboard.peaks import latest_peak
from chartpulse.schemas import (
    ARRIVAL_ORDER,
    TIMESTAMP,
    INT,
    LONG,
    TEXT,
    nullable_struct,
)
from chartpulse.sources.messages import score_messages
from chartpulse.sources.tables import table_path
from chartpulse.sources.workspace import cached
from chartpulse.streaming.replay import consume_and_read_output
from chartpulse.streaming.runner import TableSinkJob


class LeaderboardUpsert(TableSinkJob):
    """The consumer's leaderboard job: upserts each title's peak in its latest arrival minute."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        saved_entries: str | None = None,
        all_time: bool = False,
    ):
        super().__init__(spark, folder)
        self.board = Leaderboard(self.catalog, all_time)
        self.saved_entries = saved_entries

    def plan(self, source_df: DataFrame) -> DataFrame:
        return score_messages(source_df, ["title"]).select(
            "title", "arrived_at", "engagement_score"
        )

    def create_tables(self, output_df: DataFrame) -> None:
        self.board.create(self.saved_entries)

    def store(self, batch_df: DataFrame) -> None:
        self.board.update(batch_df, clock="arrived_at")

    def read(self) -> DataFrame:
        return self.board.read()


class HourlyTopVideos(TableSinkJob):
    """Maintains the top N videos for each arrival hour.

    Peak scores never decrease, so a video can only re-enter the top N through a new message.
    Merging the stored top N with the current batch therefore gives an exact result.
    """

    table = "hourly_top_videos"
    schema = nullable_struct(
        hour_start=TIMESTAMP, place=INT, id=TEXT, peak_score=LONG, utc_hour=TEXT
    )

    def plan(self, source_df: DataFrame) -> DataFrame:
        return (
            score_messages(source_df, ["id"])
            .where(col("id").isNotNull())
            .select(
                truncate_timestamp("arrived_at", HOUR).alias("hour_start"),
                "id",
                col("engagement_score").alias("peak_score"),
            )
        )

    def create_tables(self, output_df: DataFrame) -> None:
        with self.catalog.publish() as txn:
            txn.create(self.table, self.schema, divided_by="utc_hour")

    def store(self, batch_df: DataFrame) -> None:
        with cached(
            self._rank(batch_df)
        ) as candidates_df, self.catalog.publish() as txn:
            (hours,) = candidates_df.agg(collect_set("utc_hour")).first()
            existing_df = txn.read(self.table, divisions=set(hours))
            txn.replace_divisions(
                self.table, self._rank(candidates_df.unionByName(existing_df))
            )

    def read(self) -> DataFrame:
        return self.catalog.read(self.table).drop("utc_hour")

    @staticmethod
    def _rank(scores_df: DataFrame) -> DataFrame:
        peaks_df = scores_df.groupBy("hour_start", "id").agg(
            F.max("peak_score").alias("peak_score")
        )
        ranked_df = top_n_per_group(
            peaks_df, ["hour_start"], [desc("peak_score"), "id"], TOP_SIZE
        )
        return ranked_df.withColumn("utc_hour", format_hour("hour_start"))


class ExpiringBoard(TableSinkJob):
    """A leaderboard keyed by video id that evicts videos not seen for `ttl_minutes`.

    Expiry is relative to the latest message, not the wall clock. The table only holds videos seen
    within the TTL, so each batch overwrites it in full.
    """

    table = "expiring_board"

    def __init__(
        self, spark: SparkSession, folder: str | None = None, ttl_minutes: int = 60
    ):
        super().__init__(spark, folder)
        self.lifetime = ttl_minutes * MINUTE

    def plan(self, source_df: DataFrame) -> DataFrame:
        return score_messages(source_df, ["id", "title"]).drop("event_time")

    def create_tables(self, output_df: DataFrame) -> None:
        with self.catalog.publish() as txn:
            txn.create(self.table, output_df.schema)

    def store(self, batch_df: DataFrame) -> None:
        with self.catalog.publish() as txn:
            # Messages with a null id also advance the expiry cutoff, so only `read` filters them.
            merged_df = (
                batch_df.unionByName(txn.read(self.table))
                .groupBy("id")
                .agg(
                    F.max(struct(*ARRIVAL_ORDER, "title")).alias("latest"),
                    latest_peak("arrived_at", col("engagement_score")).alias("peak"),
                )
                .select("id", "latest.*", col("peak.score").alias("engagement_score"))
            )
            arrival = unix_micros("arrived_at")
            with cached(merged_df):
                latest_arrival = merged_df.agg(F.max(arrival)).scalar()
                txn.replace(
                    self.table,
                    merged_df.where(arrival >= latest_arrival - self.lifetime),
                )

    def read(self) -> DataFrame:
        entries_df = self.catalog.read(self.table).where(col("id").isNotNull())
        return entries_df.select("id", "title", "engagement_score", "arrived_at").toDF(
            "id", "title", "score", "last_seen"
        )


def stream_leaderboard_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    all_time: bool = False,
) -> DataFrame:
    """Upsert scores from the topic into the saved leaderboard.

    Returns one row per title. A title in the topic gets its peak score from its latest arrival
    minute, `window_start`, even if that lowers its score. Other titles keep their saved score and
    have a null `window_start`. Messages without a title are skipped.

    With `all_time`, a score is only replaced by an equal or higher one.
    """
    job = LeaderboardUpsert(
        spark, output, table_path(data_dir, "board_entries"), all_time
    )
    return consume_and_read_output(job, data_dir)


def stream_hourly_top_ten(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a history of the top ten videos for each arrival hour.

    Returns one row per hour and rank. Videos are ranked by their peak score in that hour, with ties
    broken by ascending id. Each batch overwrites only the hourly partitions it has messages for.
    """
    return consume_and_read_output(HourlyTopVideos(spark, output), data_dir)


def stream_leaderboard_expiry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a leaderboard of videos seen in the last hour, evicting stale entries.

    Returns one row per video id, with the title and arrival time of its latest message and its peak
    score in that minute. The one-hour TTL is relative to the latest message on the topic.
    """
    return consume_and_read_output(ExpiringBoard(spark, output), data_dir)
