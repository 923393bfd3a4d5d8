"""Windowed aggregations. Spark retains each window's state until the watermark passes it."""

import logging
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    octet_length,
    struct,
    window,
    zeroifnull,
)
from pyspark.sql.streaming.listener import StreamingQueryProgress

from chartpulse.functions.utc import MINUTE, micros_between
from chartpulse.plans.leaderboard.peaks import (
    WATERMARK_DELAY_MINUTES,
    minute_peaks,
    with_watermark,
)
from chartpulse.plans.trends.growth import filter_snapshots_with_views
from chartpulse.schemas import ARRIVAL_ORDER
from chartpulse.sources.keyed_tables import MergeOnReadTable
from chartpulse.sources.messages import decode_messages, parse_message, score_messages
from chartpulse.sources.tables import read_topic
from chartpulse.streaming.deliveries import deduplicate_messages
from chartpulse.streaming.replay import consume_and_read_output, consume_stored_topic
from chartpulse.streaming.runner import TableSinkJob

log = logging.getLogger(__name__)


class AggregateJob(TableSinkJob):
    """An aggregation in update mode: each batch upserts only the groups that it changed."""

    output_mode = "update"
    needs_arrival_order = True
    table_name: str
    keys: Sequence[str]

    @cached_property
    def table(self) -> MergeOnReadTable:
        return MergeOnReadTable(self.catalog, self.table_name, self.keys)

    def create_tables(self, output_df: DataFrame) -> None:
        self.table.create(output_df.schema)

    def store(self, batch_df: DataFrame) -> None:
        self.table.upsert(batch_df)

    def read(self) -> DataFrame:
        return self.table.read()


class MinutePeaks(AggregateJob):
    """Computes each video's peak score per minute of arrival time, so no message is ever late."""

    table_name = "minute_peaks"
    keys = ("window_start", "id", "title")
    clock = "arrived_at"

    def plan(self, source_df: DataFrame) -> DataFrame:
        return minute_peaks(score_messages(source_df, ["id", "title"]), self.clock)


class EventTimePeaks(MinutePeaks):
    """Computes peaks per event-time minute, dropping rows whose window is behind the watermark."""

    clock = "event_time"

    def rows_dropped(self, input_count: int) -> int:
        """Count the rows dropped as late. Spark's metric counts them after partial aggregation."""
        return input_count - self.read().agg(zeroifnull(F.sum("deliveries"))).first()[0]


class SlidingMomentum(AggregateJob):
    """Computes the views gained per video over five-minute windows that slide every minute."""

    table_name = "momentum"
    keys = ("window_start", "id")

    def plan(self, source_df: DataFrame) -> DataFrame:
        snapshots_df = filter_snapshots_with_views(
            decode_messages(source_df, ["id", "view_count"])
        )
        snapshot = struct(*ARRIVAL_ORDER, "view_count")
        first_views = col("first.view_count")
        last_views = col("last.view_count")
        return (
            with_watermark(snapshots_df, "arrived_at")
            .groupBy(window("arrived_at", "5 minutes", "1 minute"), "id")
            .agg(F.min(snapshot).alias("first"), F.max(snapshot).alias("last"))
            .select(
                col("window.start").alias("window_start"),
                "id",
                first_views.alias("first_views"),
                last_views.alias("last_views"),
                (last_views - first_views).alias("views_gained"),
            )
        )


class IngestHealth(AggregateJob):
    """Tracks volume, redeliveries, malformed messages and latency per arrival minute."""

    table_name = "ingest_health"
    keys = ("window_start",)

    def plan(self, source_df: DataFrame) -> DataFrame:
        deliveries_df = source_df.select("arrived_at").observe(
            "input", count("*").alias("rows")
        )
        metrics_df = source_df.withColumn("message", parse_message([])).select(
            *ARRIVAL_ORDER,
            col("message").isNull().alias("unreadable"),
            octet_length("value").alias("bytes"),
            micros_between("event_time", "arrived_at").alias("delay"),
        )
        # Rows with a null delay come from the side of the union that counts every delivery.
        delay = col("delay")
        return (
            deduplicate_messages(metrics_df)
            .unionByName(
                with_watermark(deliveries_df, "arrived_at"), allowMissingColumns=True
            )
            .groupBy(window("arrived_at", "1 minute"))
            .agg(
                count_if(delay.isNull()).alias("deliveries"),
                count(delay).alias("messages"),
                count_if("unreadable").alias("unreadable"),
                count_if(delay > WATERMARK_DELAY_MINUTES * MINUTE).alias("delayed"),
                zeroifnull(F.sum("bytes")).alias("value_bytes"),
                F.max(delay).alias("max_delay_micros"),
            )
            .select(col("window.start").alias("window_start"), "*")
            .drop("window")
        )

    def rows_read(self, progress: StreamingQueryProgress) -> int:
        """Return the observed row count, since `numInputRows` sums both scans of the source."""
        return progress.observedMetrics["input"]["rows"] if progress.numInputRows else 0


def stream_windowed_peak(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each video's peak score per arrival minute.

    Returns one row per minute, id and title; nulls are grouped like any other value. Each batch
    upserts only the groups it changed, and Spark evicts a window's state two minutes after it ends.
    Windows use arrival time, so no message is dropped as late.
    """
    return consume_and_read_output(MinutePeaks(spark, output), data_dir).drop(
        "deliveries"
    )


def stream_event_time_late_drop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain per-minute peak scores by event time, dropping late messages.

    Returns one row per `event_time` minute, id and title. Messages within two minutes of the latest
    event time are always included; older ones may be dropped, depending on batch boundaries. The
    number of dropped rows is logged. Use `history_minute_peaks` for complete results.
    """
    job = EventTimePeaks(spark, output)
    # Spark's late-data watermark lags by two batches, so it takes a third batch to drop a row.
    consume_stored_topic([job], data_dir, min_batches=3)
    input_count = read_topic(spark, data_dir).count()
    log.info(
        "%d of %d rows were dropped as late", job.rows_dropped(input_count), input_count
    )
    return job.read().drop("window_end", "deliveries")


def stream_sliding_momentum(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the views gained per video over five-minute windows that slide every minute.

    Returns one row per window and video, with the first and last view counts by arrival order and
    their difference, which can be negative. Messages without an id or a positive view count are
    skipped.
    """
    return consume_and_read_output(SlidingMomentum(spark, output), data_dir)


def stream_ingest_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the topic's ingestion health metrics per arrival minute.

    `deliveries` counts all rows and `messages` counts deduplicated rows. Among the messages,
    `unreadable` counts those that aren't a JSON object and `delayed` counts those that took over
    two minutes to arrive. Their total bytes and maximum delay are also reported. Each batch's row
    count is logged.
    """
    return consume_and_read_output(IngestHealth(spark, output), data_dir)
