"""Sessionisation of each video's appearances on a country's chart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, session_window
from pyspark.sql.types import StructType

from chartpulse.operators.keys import null_safe_anti_join
from chartpulse.schemas import TIMESTAMP, LONG, TEXT, nullable_struct
from chartpulse.sources.folders import Folder
from chartpulse.sources.messages import score_messages
from chartpulse.streaming.deliveries import deduplicate_messages
from chartpulse.streaming.replay import consume_and_read_output
from chartpulse.streaming.runner import FileSinkJob

SESSION_GAP = "5 minutes"

# State store layout of an open session: the grouping columns, then the aggregates in plan order.
_SESSION_STATE_SCHEMA = nullable_struct(
    id=TEXT,
    country=TEXT,
    session_window=nullable_struct(start=TIMESTAMP, end=TIMESTAMP),
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    messages=LONG,
    peak_score=LONG,
)


class ChartSessions(FileSinkJob):
    """Aggregates session windows, holding each in the state store and writing it once it closes."""

    needs_arrival_order = True
    settings = {
        # Pre-aggregate a hot key's messages into sessions within each task, before the shuffle.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        # Emit the sessions closed by a batch without waiting for more messages.
        "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    }

    def plan(self, source_df: DataFrame) -> DataFrame:
        scored_df = score_messages(source_df, ["id", "country"]).where(
            col("id").isNotNull()
        )
        return (
            deduplicate_messages(scored_df)
            .groupBy("id", "country", session_window("arrived_at", SESSION_GAP))
            .agg(
                F.min("arrived_at").alias("first_seen"),
                F.max("arrived_at").alias("last_seen"),
                count("*").alias("messages"),
                F.max("engagement_score").alias("peak_score"),
            )
            .drop("session_window")
        )

    def read(self) -> DataFrame:
        """Return closed sessions from the sink and open sessions from the state store."""
        batch_ids = Folder(self.spark, self.progress_path).names_in("commits")
        closed_df = super().read()
        if not batch_ids:
            return closed_df
        state_df = self.spark.read.format("statestore").load(
            self.progress_path, batchId=max(map(int, batch_ids))
        )
        _validate_state_schema(state_df.schema["value"].dataType)
        sessions_df = state_df.select(col("value").cast(_SESSION_STATE_SCHEMA)).select(
            "value.*"
        )
        # A running job may have emitted some of these sessions since the state was checkpointed.
        open_df = null_safe_anti_join(
            sessions_df, closed_df, ["id", "country", "first_seen"], probe=True
        )
        return closed_df.unionByName(open_df.drop("session_window"))


def _validate_state_schema(schema: StructType) -> None:
    """Check the field order. Spark names aggregates by function, so they are read by position."""
    expected = [*_SESSION_STATE_SCHEMA.names[:3], "min", "max", "count", "max"]
    if schema.names != expected:
        raise RuntimeError(
            f"the state of open stays has the fields {schema.names}, not {expected}"
        )


def stream_chart_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionise messages by video and country. A gap of over five minutes closes a session.

    Returns one row per session, with its first and last arrival times, message count and peak
    score. Open sessions are included with their current values. Redeliveries are deduplicated.
    """
    return consume_and_read_output(ChartSessions(spark, output), data_dir)
