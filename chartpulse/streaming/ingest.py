"""Extractor-side streaming ingestion of chart responses and payload files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, when, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from chartpulse.functions.json_text import parse_json_object
from chartpulse.functions.utc import format_timestamp
from chartpulse.plans.extractor.items import STATISTICS, is_bad_item, normalised_fields
from chartpulse.plans.extractor.publish import build_chart_messages, get_rejected_items
from chartpulse.schemas import (
    MESSAGE_FIELDS,
    TEXT,
    VIDEO_RESOURCE_SCHEMA,
    nullable_struct,
)
from chartpulse.sources.messages import encode_message
from chartpulse.sources.tables import file_stream_reader, stream_table
from chartpulse.sources.topic import Topic
from chartpulse.streaming.runner import FileSinkJob, StreamJob, run_jobs

# Payload lines go to a reserved topic partition that no poll uses, with `line_id` as the offset.
PAYLOAD_PARTITION = -(2**63)
# Spark parses the number -0 as the string "0", which would pass the digits-only validation.
_NEGATIVE_ZERO_COUNT = rf'("(?:{"|".join(STATISTICS.values())})"\s*:\s*)-0(?=[\s,}}])'


class ChartPublisher(StreamJob):
    """Publishes each valid item in a stream of polls as a message."""

    producer = "charts"

    def __init__(self, spark: SparkSession, topic: Topic, folder: str | None = None):
        super().__init__(spark, folder)
        self.topic = topic

    def plan(self, source_df: DataFrame) -> DataFrame:
        return build_chart_messages(source_df)

    def sink(self, output_df: DataFrame) -> DataStreamWriter:
        return self.topic.writer(output_df, self.producer)


class PayloadPublisher(ChartPublisher):
    """Publishes each valid payload line in a stream as a message."""

    producer = "payloads"

    def plan(self, source_df: DataFrame) -> DataFrame:
        return (
            validate_lines(source_df)
            .where(col("status") == "ok")
            .select(
                col("line_id").alias("msg_offset"),
                lit(PAYLOAD_PARTITION).alias("topic_partition"),
                col("landed_at").alias("event_time"),
                col("landed_at").alias("arrived_at"),
                encode_message().alias("value"),
            )
        )


class ItemQuarantine(FileSinkJob):
    """Quarantines the rejected items from a stream of polls."""

    def plan(self, source_df: DataFrame) -> DataFrame:
        return get_rejected_items(source_df)


def stream_payload_lines(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream JSON Lines files from `<path>/region_code=<region>/`.

    `line_id` hashes the file path and the line, so duplicates within a file are one observation.
    """
    lines_df = file_stream_reader(
        spark, nullable_struct(value=TEXT, region_code=TEXT), max_files
    ).text(path)
    return lines_df.select(
        xxhash64("_metadata.file_path", "value").alias("line_id"),
        col("_metadata.file_path").alias("file_path"),
        "region_code",
        col("_metadata.file_modification_time").alias("landed_at"),
        col("value").alias("payload"),
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add a validation `status` to each line and populate the message fields for 'ok' lines."""
    item = col("item")
    is_ok = col("status") == "ok"
    status = when(item.isNull(), "malformed").when(is_bad_item(item), "bad_count")
    fields = normalised_fields(item, col("region_code"), format_timestamp("landed_at"))
    preprocessed_payload = regexp_replace("payload", _NEGATIVE_ZERO_COUNT, '$1"-0"')
    return (
        lines_df.withColumn(
            "item", parse_json_object(preprocessed_payload, VIDEO_RESOURCE_SCHEMA)
        )
        .withColumn("status", status.otherwise("ok"))
        .withColumns({name: when(is_ok, fields[name]) for name in MESSAGE_FIELDS})
        .drop("item")
    )


class PayloadIngest(FileSinkJob):
    """Normalises raw video resources, one per line, and quarantines invalid lines.

    Valid records go to the `kind=records` partition and invalid lines go unchanged to
    `kind=quarantine`. One sink commits both, so each line is parsed once and written to exactly one
    partition.
    """

    divided_by = ("kind",)

    def plan(self, source_df: DataFrame) -> DataFrame:
        is_ok = col("status") == "ok"
        return (
            validate_lines(source_df)
            .withColumn("payload", when(~is_ok, col("payload")))
            .withColumn("kind", when(is_ok, "records").otherwise("quarantine"))
        )

    def records(self) -> DataFrame:
        return (
            self.read()
            .where(col("kind") == "records")
            .drop("kind", "status", "payload")
        )

    def quarantine(self) -> DataFrame:
        return (
            self.read().where(col("kind") == "quarantine").drop("kind", *MESSAGE_FIELDS)
        )


def payload_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every_seconds: int | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Normalise raw video resources as their files land, and quarantine invalid lines.

    Returns one row per line. `status` is 'malformed' if the line isn't a single JSON object,
    'bad_count' if a count isn't digits only, and 'ok' otherwise. The video columns are populated
    only for 'ok' lines.

    Runs once by default, or continuously with a trigger interval of `every_seconds`. Each batch
    reads at most `max_files` files. A rerun with the same `output` processes only new files.
    """
    job = PayloadIngest(spark, output)
    run_jobs(
        [(job, stream_table(spark, data_dir, "payload_lines", max_files))],
        every_seconds,
    )
    count_cols = ["view_count", "like_count", "comment_count"]
    return job.read().select(
        "line_id",
        "status",
        "id",
        "title",
        *count_cols,
        "country",
        "upload_date",
        "duration",
    )
