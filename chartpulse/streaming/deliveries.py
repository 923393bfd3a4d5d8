"""Streaming deduplication of redelivered messages, with bounded state."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from chartpulse.plans.leaderboard.peaks import with_watermark
from chartpulse.schemas import ARRIVAL_ORDER

MAX_SALT_BUCKETS = 1024


def deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Drop redeliveries from a stream. They are exact duplicates, including `arrived_at`.

    Streaming deduplication only happens after the shuffle, so the first stage salts the key to
    limit skew. At most one copy of a message per salt bucket reaches the second stage.
    """
    return (
        with_watermark(messages_df, "arrived_at")
        .withColumn("_lane", spark_partition_id() % MAX_SALT_BUCKETS)
        .dropDuplicates([*ARRIVAL_ORDER, "_lane"])
        .drop("_lane")
        .dropDuplicates(list(ARRIVAL_ORDER))
    )
