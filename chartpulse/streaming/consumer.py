"""End-to-end consumer that writes the history and the leaderboard from a single topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from chartpulse.sources.database import Database
from chartpulse.sources.topic import FolderTopic, Topic, stamp_with_wall_clock
from chartpulse.sources.workspace import new_workspace
from chartpulse.streaming.boards import LeaderboardUpsert
from chartpulse.streaming.history import HistoryAppend
from chartpulse.streaming.replay import consume_stored_topic
from chartpulse.streaming.runner import StreamJob, run_jobs


class Consumer:
    """Runs the history and leaderboard queries on one topic, each with its own checkpoint.

    `initial_board_path` and `initial_history_path` point to tables that seed the outputs. New
    history rows are also written to `database`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        initial_board_path: str | None = None,
        database: Database | None = None,
        initial_history_path: str | None = None,
    ):
        folder = folder or new_workspace(spark, "consumer")
        self.history = HistoryAppend(
            spark, f"{folder}/history", database, initial_history_path
        )
        self.board = LeaderboardUpsert(
            spark, f"{folder}/leaderboard", initial_board_path
        )
        self.jobs: Sequence[StreamJob] = (self.history, self.board)

    def run(self, topic: DataFrame, every_seconds: int | None = None) -> None:
        """Run both queries on the topic stream, stopping as soon as either fails."""
        run_jobs([(job, topic) for job in self.jobs], every_seconds)

    def title_summary(self) -> DataFrame:
        """Return each title's history row count, total score and leaderboard score."""
        totals_df = (
            self.history.read()
            .groupBy("title")
            .agg(
                count("*").alias("history_rows"),
                F.sum("engagement_score").alias("total_score"),
            )
        )
        board_df = self.board.read().select("title", col("score").alias("board_score"))
        return totals_df.join(board_df, "title", "left")


def stream_consumer_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run both consumer queries on half of the topic, then restart them to process the rest.

    Each query resumes from its own checkpoint and produces the same result as an uninterrupted run.
    Returns one row per title in the history, with its row count, total score and leaderboard score.
    A null title has no leaderboard score.
    """
    consumer = Consumer(spark, output)
    consume_stored_topic(consumer.jobs, data_dir, min_batches=2)
    return consumer.title_summary()


def stream_live_broker_consumer(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: Topic | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Run the consumer in processing time on a broker topic or, by default, the stored topic.

    A `BrokerTopic` starts from the latest offsets and may lose data. Set `every_seconds` to consume
    it continuously. Messages get their batch's timestamp, so `board_score` depends on when the job
    runs. The output schema matches `stream_consumer_restart`.
    """
    consumer = Consumer(spark, output)
    topic = topic or FolderTopic.stored_in(spark, data_dir)
    consumer.run(stamp_with_wall_clock(topic.subscribe(spark)), every_seconds)
    return consumer.title_summary()
