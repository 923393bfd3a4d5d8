"""The topic's wire format: each message value is a UTF-8 JSON object with twelve fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct, to_json

from chartpulse.functions.durations import duration_seconds
from chartpulse.functions.json_text import (
    parse_json_integer,
    parse_json_object,
    decode_utf8,
)
from chartpulse.functions.scoring import engagement_score
from chartpulse.schemas import (
    VARIANT,
    COUNT_FIELDS,
    MESSAGE_FIELDS,
    MESSAGE_TYPES,
    nullable_struct,
)


def encode_message() -> Column:
    """Serialize the twelve message columns into a binary JSON value."""
    return to_json(struct(*MESSAGE_FIELDS), {"ignoreNullFields": "false"}).cast(
        "binary"
    )


def parse_message(
    fields: Sequence[str] = MESSAGE_FIELDS, untyped: Sequence[str] = ()
) -> Column:
    """Parse `value` into a struct of `fields`, or null if it is malformed.

    A count of the wrong type becomes null. Fields listed in `untyped` are parsed as variants.
    """
    field_types = {
        name: VARIANT if name in untyped else MESSAGE_TYPES[name] for name in fields
    }
    return parse_json_object(decode_utf8(col("value")), nullable_struct(**field_types))


def with_duration_seconds(messages: DataFrame) -> DataFrame:
    """Convert the variant `duration` column, an ISO-8601 string or a number, to seconds."""
    raw_duration = col("duration")
    seconds = coalesce(duration_seconds(col("_text")), parse_json_integer(raw_duration))
    with_text_df = messages.withColumn("_text", raw_duration.try_cast("string"))
    return with_text_df.withColumn("duration", seconds).drop("_text")


def decode_messages(
    topic_df: DataFrame, fields: Sequence[str] = MESSAGE_FIELDS
) -> DataFrame:
    """Replace `value` with the given fields. Non-integer counts become 0; duration is in seconds.

    Malformed messages are kept, with all their fields treated as missing.
    """
    passthrough_cols = [name for name in topic_df.columns if name != "value"]
    decoded_df = (
        topic_df.withColumn("message", parse_message(fields, untyped=["duration"]))
        .selectExpr(*passthrough_cols, *[f"message.{name}" for name in fields])
        .fillna(0, [name for name in fields if name in COUNT_FIELDS])
    )
    return with_duration_seconds(decoded_df) if "duration" in fields else decoded_df


def score_messages(
    topic_df: DataFrame, fields: Sequence[str] = MESSAGE_FIELDS
) -> DataFrame:
    """Replace `value` with the given fields and the message's `engagement_score`."""
    score_only_fields = [name for name in COUNT_FIELDS if name not in fields]
    decoded_df = decode_messages(topic_df, [*fields, *score_only_fields])
    return decoded_df.withColumn("engagement_score", engagement_score()).drop(
        *score_only_fields
    )
