"""Publish chart responses as topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, exists, from_json, inline, when

from chartpulse.functions.utc import format_timestamp
from chartpulse.plans.extractor.items import (
    explode_chart_items,
    is_bad_item,
    normalised_fields,
)
from chartpulse.schemas import MESSAGE_TYPES, POLLS, TEXT, nullable_struct
from chartpulse.session import run_concurrently
from chartpulse.sources.messages import encode_message
from chartpulse.sources.tables import read_table
from chartpulse.sources.topic import FolderTopic
from chartpulse.sources.workspace import new_workspace


def build_chart_messages(polls: DataFrame) -> DataFrame:
    """Build one topic row per valid item from batch or streaming polls, without a shuffle.

    The poll id is used as the topic partition and the chart position as the offset, so a message
    keeps the same identity when its poll is republished.
    """
    item = col("item")
    return (
        explode_chart_items(polls.withColumn("seen_at", format_timestamp("fetched_at")))
        .where(~is_bad_item(item))
        .withColumns(normalised_fields(item, col("region_code"), col("seen_at")))
        .select(
            col("chart_position").cast("bigint").alias("msg_offset"),
            col("poll_id").alias("topic_partition"),
            col("fetched_at").alias("event_time"),
            col("fetched_at").alias("arrived_at"),
            encode_message().alias("value"),
        )
    )


def get_rejected_items(polls: DataFrame) -> DataFrame:
    """Return invalid items unchanged, with a rejection reason. Other items are unaffected."""
    item = col("item")
    reason = when(item.isNull(), "null_item").otherwise("bad_count")
    affected_polls = polls.where(exists("items", is_bad_item))
    return (
        explode_chart_items(affected_polls)
        .where(is_bad_item(item))
        .withColumn("reason", reason)
    )


def publish_charts(polls: DataFrame, topic: FolderTopic, quarantine_path: str) -> None:
    """Publish valid items to the topic and append invalid items to `quarantine_path`."""
    run_concurrently(
        polls.sparkSession,
        [
            lambda: topic.publish(build_chart_messages(polls)),
            lambda: get_rejected_items(polls)
            .write.mode("append")
            .parquet(quarantine_path),
        ],
    )


def extract_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each valid chart item to a topic as a JSON message, then read the messages back.

    Only polls with HTTP status 200 are used. Null items and items with a malformed count are
    quarantined without blocking the rest of their chart. Missing fields in valid items are filled
    with the defaults in `items`. Returns one row per message, with its poll id, chart position and
    the twelve fields as a consumer receives them.
    """
    workspace = new_workspace(spark, "extractor")
    topic = FolderTopic(f"{workspace}/topic")
    publish_charts(
        read_table(spark, data_dir, POLLS, spread=True),
        topic,
        f"{workspace}/quarantine",
    )
    message_schema = nullable_struct(**{**MESSAGE_TYPES, "duration": TEXT})
    return topic.read(spark).select(
        col("topic_partition").alias("poll_id"),
        col("msg_offset").cast("int").alias("chart_position"),
        inline(array(from_json(col("value").cast("string"), message_schema))),
    )
