"""Streaming jobs that emit each alert exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from chartpulse.operators.keys import null_safe_anti_join
from chartpulse.operators.picks import first_per_key
from chartpulse.plans.trends.growth import filter_snapshots_with_views
from chartpulse.schemas import ARRIVAL_ORDER
from chartpulse.sources.keyed_tables import InsertOnceTable
from chartpulse.sources.messages import decode_messages
from chartpulse.sources.tables import read_table
from chartpulse.sources.workspace import cached
from chartpulse.streaming.replay import consume_and_read_output
from chartpulse.streaming.runner import TableSinkJob

VIEW_MILESTONES = (100_000, 1_000_000, 10_000_000, 100_000_000, 1_000_000_000)


class NewVideoAlerts(TableSinkJob):
    """Emits an alert for the first message of each video that is not in the warehouse.

    `known_videos` returns the video dimension. It is called for every micro-batch, so the job picks
    up warehouse loads that happen while it runs.
    """

    needs_arrival_order = True

    def __init__(
        self,
        spark: SparkSession,
        known_videos: Callable[[], DataFrame],
        folder: str | None = None,
    ):
        super().__init__(spark, folder)
        self.known_videos = known_videos
        self.table = InsertOnceTable(self.catalog, "new_video_alerts", ["id"])

    def plan(self, source_df: DataFrame) -> DataFrame:
        messages_df = decode_messages(
            source_df, ["id", "title", "country", "view_count"]
        )
        return messages_df.where(col("id") != "")

    def create_tables(self, output_df: DataFrame) -> None:
        self.table.create(output_df.schema)

    def store(self, batch_df: DataFrame) -> None:
        known_ids_df = self.known_videos().select(col("youtube_id").alias("id"))
        with cached(first_per_key(batch_df, ["id"], ARRIVAL_ORDER)) as first_seen_df:
            self.table.insert(
                null_safe_anti_join(first_seen_df, known_ids_df, ["id"], probe=True)
            )

    def read(self) -> DataFrame:
        first_seen = col("arrived_at").alias("first_seen")
        return self.table.read().select(
            "id", first_seen, "title", "country", "view_count"
        )


class ViewMilestones(TableSinkJob):
    """Emits an alert when a video reaches a milestone above its first observed view count.

    Per-video state is a plain aggregate: the first snapshot, and the first at or above each
    milestone. Unlike a custom state function, this pre-aggregates hot keys before the shuffle.
    The state never expires, so it is stored in RocksDB rather than on the heap.
    """

    output_mode = "update"
    needs_arrival_order = True
    settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        milestones: Sequence[int] = VIEW_MILESTONES,
    ):
        super().__init__(spark, folder)
        self.milestones = milestones
        self.table = InsertOnceTable(
            self.catalog, "milestone_alerts", ["id", "milestone"]
        )

    def plan(self, source_df: DataFrame) -> DataFrame:
        snapshot = struct(*ARRIVAL_ORDER, "view_count")
        milestone_aggs = [
            struct(
                lit(milestone).cast("bigint").alias("milestone"),
                F.min(when(col("view_count") >= milestone, snapshot)).alias("reached"),
            )
            for milestone in self.milestones
        ]
        return (
            filter_snapshots_with_views(
                decode_messages(source_df, ["id", "view_count"])
            )
            .groupBy("id")
            .agg(F.min(snapshot).alias("first"), array(*milestone_aggs).alias("passes"))
            .select("id", "first", inline("passes"))
            .where(
                col("reached").isNotNull()
                & (col("first.view_count") < col("milestone"))
            )
            .select("id", "milestone", "reached.arrived_at", "reached.view_count")
            .withColumnRenamed("arrived_at", "reached_at")
        )

    def create_tables(self, output_df: DataFrame) -> None:
        self.table.create(output_df.schema)

    def store(self, batch_df: DataFrame) -> None:
        self.table.insert(batch_df)

    def read(self) -> DataFrame:
        return self.table.read()


def stream_new_video_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one alert for each trending video that is not yet in the warehouse.

    Returns one row per id missing from `dim_video`, with the arrival time, title, country and views
    of its first message. Alerts are deduplicated against the output table, even across restarts.
    """
    job = NewVideoAlerts(
        spark, lambda: read_table(spark, data_dir, "dim_video"), output
    )
    return consume_and_read_output(job, data_dir)


def stream_view_milestones(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert when a video's view count reaches a power of ten, from 100,000 to a billion.

    Returns one row per video and milestone, with the arrival time and view count of the message
    that crossed it. No alert is emitted for a milestone already reached when the video was first
    seen, or for crossing one again after the count drops.
    """
    return consume_and_read_output(ViewMilestones(spark, output), data_dir)
