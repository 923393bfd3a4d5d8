"""Schemas for all records and tables, from raw chart responses to the star schema."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()
VARIANT = VariantType()


def nullable_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


VIDEO_RESOURCE_SCHEMA = nullable_struct(
    id=TEXT,
    snippet=nullable_struct(title=TEXT, publishedAt=TEXT),
    statistics=nullable_struct(viewCount=TEXT, likeCount=TEXT, commentCount=TEXT),
    contentDetails=nullable_struct(duration=TEXT),
)

MESSAGE_SCHEMA = nullable_struct(
    id=TEXT,
    title=TEXT,
    platform=TEXT,
    view_count=LONG,
    like_count=LONG,
    dislike_count=LONG,
    comment_count=LONG,
    country=TEXT,
    locality=TEXT,
    upload_date=TEXT,
    duration=LONG,
    extraction_date=TEXT,
)
MESSAGE_FIELDS = tuple(MESSAGE_SCHEMA.names)
MESSAGE_TYPES = {field.name: field.dataType for field in MESSAGE_SCHEMA}
COUNT_FIELDS = ("view_count", "like_count", "dislike_count", "comment_count")

# The unique message key, and the sort orders that define "first" and "latest".
MESSAGE_KEY = ("topic_partition", "msg_offset")
ARRIVAL_ORDER = ("arrived_at", *MESSAGE_KEY)
EVENT_TIME_ORDER = ("event_time", *MESSAGE_KEY)
HISTORY_ORDER = ("event_time", "snapshot_id")
POLL_ORDER = ("fetched_at", "poll_id")

POLLS = "chart_polls"
TOPIC = "topic_messages"
HISTORY = "historical_events"

TABLE_SCHEMAS = {
    POLLS: nullable_struct(
        poll_id=LONG,
        extractor_id=LONG,
        region_code=TEXT,
        fetched_at=TIMESTAMP,
        http_status=INT,
        items=ArrayType(VIDEO_RESOURCE_SCHEMA),
    ),
    "payload_lines": nullable_struct(
        line_id=LONG, region_code=TEXT, landed_at=TIMESTAMP, payload=TEXT
    ),
    TOPIC: nullable_struct(
        msg_offset=LONG,
        topic_partition=LONG,
        event_time=TIMESTAMP,
        arrived_at=TIMESTAMP,
        value=BinaryType(),
    ),
    HISTORY: nullable_struct(snapshot_id=LONG, **MESSAGE_TYPES, event_time=TIMESTAMP),
    "dim_video": nullable_struct(
        id_video=LONG, youtube_id=TEXT, title=TEXT, country=TEXT, duration=LONG
    ),
    "dim_fecha": nullable_struct(id_fecha=LONG, fecha=DATE, dia=INT, mes=INT, anio=INT),
    "dim_plataforma": nullable_struct(id_plataforma=LONG, nombre=TEXT),
    "fact_engagement": nullable_struct(
        id_fact=LONG,
        id_video=LONG,
        id_fecha=LONG,
        id_plataforma=LONG,
        view_count=LONG,
        like_count=LONG,
        comment_count=LONG,
        engagement_score=LONG,
    ),
    "board_entries": nullable_struct(title=TEXT, score=LONG),
    "explorer_requests": nullable_struct(
        request_id=LONG, date_from=DATE, date_to=DATE, platforms=ArrayType(TEXT)
    ),
}
