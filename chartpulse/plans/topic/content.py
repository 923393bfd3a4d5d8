"""Validation of the topic's messages against the declared schema."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_distinct,
    get,
    json_object_keys,
    octet_length,
    posexplode,
    reverse,
    size,
    when,
    zeroifnull,
)

from chartpulse.functions.dates import is_invalid_date
from chartpulse.functions.json_text import (
    is_json_value,
    parse_json_integer,
    json_value_types,
)
from chartpulse.functions.once import evaluate_once
from chartpulse.schemas import (
    COUNT_FIELDS,
    MESSAGE_FIELDS,
    MESSAGE_KEY,
    MESSAGE_TYPES,
    TEXT,
)
from chartpulse.session import session_settings
from chartpulse.sources.catalog import Catalog
from chartpulse.sources.messages import parse_message, with_duration_seconds
from chartpulse.sources.tables import read_topic


def _rejection_reason(message: Column) -> Column:
    def is_invalid_count(raw_count: Column) -> Column:
        return is_json_value(raw_count) & ~(
            parse_json_integer(raw_count) >= 0
        ).eqNullSafe(True)

    return (
        when(zeroifnull(octet_length("value")) == 0, "empty")
        .when(message.isNull(), "unreadable")
        .when(message["id"].isNull() | (message["id"] == ""), "missing_id")
        .when(
            reduce(or_, [is_invalid_count(message[name]) for name in COUNT_FIELDS]),
            "bad_count",
        )
        .when(is_invalid_date(message["upload_date"]), "bad_date")
    )


def split_messages(topic: DataFrame, catalog: Catalog) -> tuple[DataFrame, DataFrame]:
    """Deduplicate and validate messages, then write and return the accepted and rejected rows.

    Accepted messages are parsed; rejected messages keep their raw bytes and a rejection reason.
    The outputs are the `verdict=accepted` and `verdict=rejected` partitions of a single write, so
    the topic is parsed once and both are published together.
    """
    message = col("message")
    is_accepted = col("reason").isNull()
    fields = {name: message[name] for name in MESSAGE_FIELDS}
    fields |= {
        name: zeroifnull(fields[name].try_cast("bigint")) for name in COUNT_FIELDS
    }
    validated = (
        topic.distinct()
        .withColumn("message", parse_message(untyped=[*COUNT_FIELDS, "duration"]))
        .withColumn("reason", evaluate_once(_rejection_reason(message)))
        .withColumns({name: when(is_accepted, field) for name, field in fields.items()})
        .transform(with_duration_seconds)
        .withColumn("value", when(~is_accepted, col("value")))
        .withColumn("verdict", when(is_accepted, "accepted").otherwise("rejected"))
        .drop("message")
    )
    # Without this setting, a count sent as an object with duplicate keys is read as missing
    # rather than invalid.
    with session_settings(
        topic.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        written = catalog.replace("checked_messages", validated, divided_by="verdict")
    return (
        written.where(col("verdict") == "accepted").drop("verdict", "reason", "value"),
        written.where(col("verdict") == "rejected").drop("verdict", *MESSAGE_FIELDS),
    )


def schema_drift(topic: DataFrame) -> DataFrame:
    """Return each observed (top-level key, JSON type) pair and whether it matches the schema."""
    payload = col("value").cast("string")
    parsed = topic.withColumn("message", parse_message([])).where(
        col("message").isNotNull()
    )
    # There are few distinct message schemas, so aggregate by schema before exploding into fields.
    observed_schemas = parsed.groupBy(
        json_object_keys(payload).alias("names"),
        json_value_types(payload).alias("types"),
    ).agg(
        count_distinct(*MESSAGE_KEY).alias("messages"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    field_name = col("field_name")
    json_type = col("json_type")
    last_occurrence = size("names") - array_position(reverse("names"), field_name)
    text_fields = [field for field in MESSAGE_FIELDS if MESSAGE_TYPES[field] == TEXT]
    expected_type = when(field_name.isin(text_fields), "string").otherwise("integer")
    verdict = (
        when(~field_name.isin(*MESSAGE_FIELDS), "unknown_field")
        .when((json_type == expected_type) | (json_type == "null"), "ok")
        .otherwise("type_clash")
    )
    return (
        observed_schemas.select("*", posexplode("names").alias("index", "field_name"))
        .where(col("index") == last_occurrence)
        .groupBy("field_name", get("types", "index").alias("json_type"))
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("verdict", verdict)
    )


def message_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the topic into accepted and rejected messages to keep invalid data out of the history.

    Without this step, an unparseable message is stored as a snapshot with the lowest score. Writes
    both outputs and returns one row per rejected message. `reason` is the first failed check:
    'empty', 'unreadable', 'missing_id', 'bad_count' (negative or not an integer) or 'bad_date'.
    """
    _, rejected = split_messages(read_topic(spark, data_dir), Catalog(spark, output))
    value_bytes = octet_length("value").cast("bigint")
    return rejected.select(*MESSAGE_KEY, "reason", value_bytes.alias("value_bytes"))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types that producers send, and flag schema drift.

    The consumer silently reads a field of the wrong type as null. Returns one row per top-level
    key and type, with the message count and the first and last event times. `verdict` is 'ok',
    'type_clash' or 'unknown_field'. Unparseable messages and redeliveries are not counted.
    """
    return schema_drift(read_topic(spark, data_dir, spread=True))
