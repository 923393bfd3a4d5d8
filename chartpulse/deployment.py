"""The end-to-end pipeline from chart responses to dashboard tables, under one home directory.

    publish   landed chart responses            ->  topic
    ingest    landed video resources            ->  topic
    consume   topic                             ->  history and leaderboard
    load      history                           ->  warehouse
    refresh   history, leaderboard, warehouse   ->  dashboard

Each stage checkpoints its progress next to its output and can be rerun at any time in its own
process. Each run picks up the data that the upstream stage has added since the previous run.
"""

from collections.abc import Callable, Iterable
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, try_sum

from chartpulse.plans.dashboard.cards import build_kpi_cards
from chartpulse.plans.dashboard.explorer import get_filter_options
from chartpulse.plans.dashboard.refresh import build_panels
from chartpulse.plans.dashboard.reports import aggregate_engagement_by_date
from chartpulse.plans.leaderboard.board import get_top_entries
from chartpulse.plans.warehouse.load import load_star
from chartpulse.plans.warehouse.star import (
    DATE,
    FACT_TABLE,
    STAR_TABLES,
    VIDEO,
    Star,
    init_star,
    read_published_star,
)
from chartpulse.schemas import HISTORY, HISTORY_ORDER, POLLS, EVENT_TIME_ORDER
from chartpulse.sources.catalog import Catalog, MissingTable
from chartpulse.sources.database import Database
from chartpulse.sources.folders import Folder
from chartpulse.sources.tables import stream_table, table_path
from chartpulse.sources.topic import (
    TOPIC_SCHEMA,
    FolderTopic,
    Topic,
    stamp_with_wall_clock,
)
from chartpulse.sources.workspace import new_workspace
from chartpulse.streaming.alerts import NewVideoAlerts, ViewMilestones
from chartpulse.streaming.boards import ExpiringBoard, HourlyTopVideos
from chartpulse.streaming.consumer import Consumer
from chartpulse.streaming.extractors import ExtractorStatus
from chartpulse.streaming.history import MessageDedup
from chartpulse.streaming.ingest import (
    ChartPublisher,
    ItemQuarantine,
    PayloadIngest,
    PayloadPublisher,
)
from chartpulse.streaming.replay import consume_stored_topic
from chartpulse.streaming.runner import FileSinkJob, TableSinkJob, run_jobs
from chartpulse.streaming.star_load import StarLoad
from chartpulse.streaming.stays import ChartSessions
from chartpulse.streaming.windows import (
    EventTimePeaks,
    IngestHealth,
    MinutePeaks,
    SlidingMomentum,
)

LEADERBOARD_TABLE = "board_entries"
LAST_LOADED_ID_KEY = "last_loaded_snapshot_id"

# Streaming jobs that can run on the topic alongside the consumer.
AUXILIARY_JOBS: dict[str, Callable[..., TableSinkJob | FileSinkJob]] = {
    "minute_peaks": MinutePeaks,
    "event_time_peaks": EventTimePeaks,
    "momentum": SlidingMomentum,
    "ingest_health": IngestHealth,
    "hourly_top_videos": HourlyTopVideos,
    "expiring_board": ExpiringBoard,
    "chart_stays": ChartSessions,
    "distinct_messages": MessageDedup,
    "milestone_alerts": ViewMilestones,
    "new_video_alerts": NewVideoAlerts,
    "continuous_star": StarLoad,
}


class Deployment:
    """The pipeline's stages and tables. `topic` defaults to a file-based topic under `home`."""

    def __init__(
        self,
        spark: SparkSession,
        home: str | None = None,
        topic: Topic | None = None,
        database: Database | None = None,
    ):
        self.spark = spark
        self.home = home or new_workspace(spark, "deployment")
        self.topic = topic or FolderTopic(f"{self.home}/topic")
        self.database = database
        self.bad_items = ItemQuarantine(spark, f"{self.home}/bad_items")
        self.extractors = ExtractorStatus(spark, f"{self.home}/extractors")
        self.payloads = PayloadIngest(spark, f"{self.home}/payloads")
        self.consumer = Consumer(spark, f"{self.home}/consumer", database=database)
        self.warehouse = Catalog(spark, f"{self.home}/warehouse")
        self.dashboard = Catalog(spark, f"{self.home}/dashboard")

    def take_over(self, stored_dir: str) -> None:
        """Bootstrap from the history, star schema and optional leaderboard in `stored_dir`.

        The source files are neither copied nor modified, so they must remain in place. Tables that
        already exist in `home` are left unchanged, so call this before the first `consume`.
        """
        source_folder = Folder(self.spark, stored_dir)
        for name in (HISTORY, *STAR_TABLES):
            source_folder.require(f"{name}.parquet")
        self.consumer = Consumer(
            self.spark,
            f"{self.home}/consumer",
            (
                table_path(stored_dir, LEADERBOARD_TABLE)
                if source_folder.exists(f"{LEADERBOARD_TABLE}.parquet")
                else None
            ),
            self.database,
            table_path(stored_dir, HISTORY),
        )
        for job in (self.consumer.history, self.consumer.board):
            job.create_tables(job.plan(self.spark.createDataFrame([], TOPIC_SCHEMA)))
        init_star(self.warehouse, stored_dir)

    def publish(self, polls: DataFrame, trigger_seconds: int | None = None) -> None:
        """Publish a stream of polls to the topic and quarantine invalid items."""
        publisher = ChartPublisher(self.spark, self.topic, f"{self.home}/publisher")
        run_jobs([(publisher, polls), (self.bad_items, polls)], trigger_seconds)

    def monitor(self, polls: DataFrame, trigger_seconds: int | None = None) -> None:
        """Update the `extractors` status table from a stream of polls."""
        run_jobs([(self.extractors, polls)], trigger_seconds)

    def ingest(self, lines: DataFrame, trigger_seconds: int | None = None) -> None:
        """Publish a stream of raw video resources; store valid and invalid ones in `payloads`."""
        publisher = PayloadPublisher(
            self.spark, self.topic, f"{self.home}/payload_publisher"
        )
        run_jobs([(publisher, lines), (self.payloads, lines)], trigger_seconds)

    def consume(self, trigger_seconds: int | None = None) -> None:
        """Consume the topic to update the history and the leaderboard."""
        self.consumer.run(self.topic.subscribe(self.spark), trigger_seconds)

    def watch(
        self, job_names: Iterable[str], trigger_seconds: int | None = None
    ) -> None:
        """Run the named `AUXILIARY_JOBS` on the topic.

        Arrival time is set to processing time, so a message is never late by arrival time, no
        matter how long after its poll it landed.
        """
        messages = stamp_with_wall_clock(self.topic.subscribe(self.spark))
        run_jobs(
            [(self.side_job(name), messages) for name in job_names], trigger_seconds
        )

    def load(self, strict: bool = False) -> DataFrame:
        """Incrementally load new history rows into the star schema and return the inserted facts.

        Raises `MissingTable` and writes nothing if the consumer has not created the history yet.
        """
        # Capture the high-water mark before reading the history, so concurrent writes get higher IDs.
        high_water_mark = self.consumer.history.table.serial_mark()
        pending_df = self.history()
        last_loaded_id = self.warehouse.current().notes.get(LAST_LOADED_ID_KEY)
        if last_loaded_id is not None:
            pending_df = pending_df.where(col("snapshot_id") > last_loaded_id)
        order = (
            HISTORY_ORDER if self.consumer.history.stored_history else EVENT_TIME_ORDER
        )
        new_facts = load_star(init_star(self.warehouse), pending_df, order, strict)
        # The load is idempotent: if this update is lost, the next run only rereads some rows.
        with self.warehouse.publish() as draft:
            draft.notes[LAST_LOADED_ID_KEY] = high_water_mark
        return new_facts

    def refresh(self) -> dict[str, DataFrame]:
        """Atomically replace all dashboard tables and return them."""
        history = self.history()
        views = {
            **build_panels(self.consumer.board.read(), history, self.star()),
            "cards": build_kpi_cards(history),
            "explorer_options": get_filter_options(history),
        }
        return self.dashboard.replace_all(views)

    def history(self) -> DataFrame:
        return self.consumer.history.read()

    def star(self) -> Star:
        return read_published_star(self.warehouse)

    def tables(self) -> dict[str, DataFrame]:
        """Return the history, leaderboard and star schema tables by name, skipping missing ones."""
        existing_tables = {}
        with suppress(MissingTable):
            existing_tables[HISTORY] = self.history()
        with suppress(MissingTable):
            existing_tables[LEADERBOARD_TABLE] = self.consumer.board.read()
        with suppress(MissingTable):
            existing_tables |= self.star()
        return existing_tables

    def side_job(self, name: str) -> TableSinkJob | FileSinkJob:
        """Create the named job from `AUXILIARY_JOBS`. Call its `read` method to get its output."""
        job_class = AUXILIARY_JOBS[name]
        output_dir = f"{self.home}/{name}"
        if job_class is NewVideoAlerts:
            return NewVideoAlerts(
                self.spark, lambda: self.warehouse.read(VIDEO.table), output_dir
            )
        return job_class(self.spark, output_dir)


def polls_to_live_top_ten(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the live top ten from chart responses, via the topic and the leaderboard.

    One stream publishes valid items as messages, and a second upserts their per-minute peaks into
    an initially empty leaderboard. Returns `place`, `title` and `score` for the top entries, with
    ties broken by title in descending order.
    """
    deployment = Deployment(spark, output)
    deployment.publish(stream_table(spark, data_dir, POLLS))
    leaderboard = deployment.consumer.board
    run_jobs([(leaderboard, deployment.topic.subscribe(spark))])
    return get_top_entries(leaderboard.read())


def topic_to_warehouse_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a warehouse report from the topic, via the history and the star schema.

    The consumer populates an empty history, which is then loaded into a star schema, using the
    earliest-sent message for each fact. Returns one row per upload date, with its fact count and
    total score.
    """
    deployment = Deployment(spark, output)
    consume_stored_topic([deployment.consumer.history], data_dir)
    deployment.load()
    star = deployment.star()
    return aggregate_engagement_by_date(star[FACT_TABLE], star[DATE.table])


def polls_and_payloads_to_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Ingest chart responses and landed video resources into one history via a shared topic.

    Returns one row per valid chart item or payload line, including duplicates, with its fetch or
    landing time. Invalid records are quarantined separately for each source. Rerunning with the
    same `output` appends only newly landed data.
    """
    deployment = Deployment(spark, output, topic)
    deployment.publish(stream_table(spark, data_dir, POLLS))
    deployment.ingest(stream_table(spark, data_dir, "payload_lines"))
    run_jobs([(deployment.consumer.history, deployment.topic.subscribe(spark))])
    return deployment.history().select(
        *[
            "event_time",
            "id",
            "title",
            "platform",
            "view_count",
            "like_count",
            "comment_count",
        ],
        *["country", "upload_date", "duration", "engagement_score"],
    )


def stored_state_takeover(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Bootstrap from an existing history, leaderboard and star schema, then update from the topic.

    Messages already in the stored history are not appended again, but still count toward the
    leaderboard. Returns one row per table, with its row count and total score. Rerunning with the
    same `output` processes only new messages.
    """
    deployment = Deployment(spark, output)
    deployment.take_over(data_dir)
    consume_stored_topic(deployment.consumer.jobs, data_dir)
    deployment.load()

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        score_cols = [
            column for column in ("score", "engagement_score") if column in df.columns
        ]
        total = try_sum(*score_cols) if score_cols else lit(None).cast("bigint")
        metrics = count("*").alias("row_count"), total.alias("total_score")
        return df.agg(lit(name).alias("table_name"), *metrics)

    return reduce(
        DataFrame.union,
        [summarize_table(*table) for table in deployment.tables().items()],
    )
