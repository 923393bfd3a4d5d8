"""Extractor monitoring: poll outcomes, outages, redundant polls and clock skew."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    sha2,
    size,
    struct,
    to_json,
    transform,
    when,
)

from chartpulse.functions.utc import (
    MINUTE,
    SECOND,
    floor_div,
    micros_between,
    parse_timestamp,
)
from chartpulse.operators.timelines import Timeline, latest, total
from chartpulse.plans.extractor.items import (
    HTTP_OK,
    HTTP_QUOTA_EXCEEDED,
    ITEMS_REQUESTED,
    POLL_INTERVAL_SECONDS,
    has_chart_items,
    is_bad_item,
)
from chartpulse.schemas import POLL_ORDER
from chartpulse.sources.tables import read_history, read_polls
from chartpulse.sources.workspace import materialize

OUTAGE_SECONDS = 2 * POLL_INTERVAL_SECONDS


def build_cycle_log(
    polls: DataFrame, items_requested: int = ITEMS_REQUESTED
) -> DataFrame:
    """Return each poll's outcome, item counts and number of items before the first invalid one."""
    status = col("http_status")
    is_bad = col("is_bad")
    bad_item_flags = when(status == HTTP_OK, transform("items", is_bad_item))
    flagged_polls = polls.withColumn("is_bad", coalesce(bad_item_flags, array()))
    item_count = size(is_bad)
    first_bad_pos = array_position(is_bad, True).cast("int")
    outcome = (
        when(status.isNull(), "no_response")
        .when(status == HTTP_QUOTA_EXCEEDED, "quota")
        .when(status != HTTP_OK, "error")
        .when(item_count == 0, "empty")
        .when(first_bad_pos > 0, "partial")
        .otherwise("ok")
    )
    return flagged_polls.select(
        "poll_id",
        outcome.alias("outcome"),
        item_count.alias("item_count"),
        size(array_remove(is_bad, False)).alias("bad_items"),
        when(first_bad_pos > 0, first_bad_pos - 1)
        .otherwise(item_count)
        .alias("before_first_bad"),
        greatest(items_requested - item_count, lit(0)).alias("short_by"),
    )


def find_outages(polls: DataFrame, min_seconds: int = OUTAGE_SECONDS) -> DataFrame:
    """Find gaps of at least `min_seconds` between an extractor's successful polls."""
    status = col("http_status")
    succeeded = col("succeeded")
    attempts = polls.select(
        "extractor_id",
        *POLL_ORDER,
        has_chart_items().alias("succeeded"),
        status.eqNullSafe(HTTP_QUOTA_EXCEEDED).alias("refused"),
    )
    successes = (
        Timeline.of(attempts, ["extractor_id"], POLL_ORDER)
        .look_back(
            failures=total((~succeeded).cast("int")),
            refusals=total(col("refused").cast("int")),
        )
        .where(succeeded)
        .look_back(before=latest(struct("fetched_at", "failures", "refusals")))
    )
    is_outage = (
        micros_between("before.fetched_at", "fetched_at") >= min_seconds * SECOND
    )
    return successes.rows.where(is_outage).select(
        "poll_id",
        "extractor_id",
        col("before.fetched_at").alias("last_success_at"),
        col("fetched_at").alias("recovered_at"),
        (col("failures") - col("before.failures")).alias("failed_polls"),
        (col("refusals") - col("before.refusals")).alias("quota_polls"),
    )


def poll_freshness(polls: DataFrame) -> DataFrame:
    """Count successful polls per region by type of change since the extractor's previous one.

    A poll is `reordered` if its videos or their order changed, `updated` if only a count or another
    field changed, and `unchanged` otherwise. Charts are hashed first so that only digests are sorted.
    """
    digests = struct(
        sha2(to_json("items.id"), 256).alias("order"),
        sha2(to_json("items"), 256).alias("content"),
    )
    charts = polls.where(has_chart_items()).select(
        "region_code", "extractor_id", *POLL_ORDER, digests.alias("now")
    )
    timeline = Timeline.of(materialize(charts), ["extractor_id"], POLL_ORDER)
    same_order = col("now.order") == col("before.order")
    same_content = col("now.content") == col("before.content")
    return (
        timeline.look_back(before=latest(col("now")))
        .rows.where(col("before").isNotNull())
        .groupBy("region_code")
        .agg(
            count("*").alias("polls"),
            count_if(~same_order).alias("reordered"),
            count_if(same_order & ~same_content).alias("updated"),
            count_if(same_content).alias("unchanged"),
        )
    )


def clock_skew_distribution(history: DataFrame, bucket_minutes: int = 15) -> DataFrame:
    """Count snapshots by country and offset between the extractor clock and event time."""
    bucket_micros = bucket_minutes * MINUTE
    offset_micros = micros_between(
        "event_time", parse_timestamp(col("extraction_date"))
    )
    skew_minutes = (
        floor_div(offset_micros + bucket_micros // 2, bucket_micros) * bucket_minutes
    )
    share = col("snapshots") / F.sum("snapshots").over(Window.partitionBy("country"))
    return (
        history.groupBy("country", skew_minutes.alias("skew_minutes"))
        .agg(count_distinct("snapshot_id").alias("snapshots"))
        .withColumn("country_share", share)
    )


def extract_cycle_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome and item counts of every poll.

    Returns one row per poll. `outcome` is 'no_response', 'quota', 'error', 'empty', 'partial' (at
    least one invalid item) or 'ok'. `before_first_bad` is the number of items a fail-fast extractor
    would have kept, and `short_by` is the shortfall against the 50 items requested.
    """
    return build_cycle_log(read_polls(spark, data_dir, ["statistics"]))


def extractor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List periods of two minutes or longer in which an extractor had no successful poll.

    Returns one row per outage, keyed by the poll that ended it. `failed_polls` counts the attempts
    during the outage (0 means the extractor itself stalled), and `quota_polls` counts those
    rejected for exceeding the quota. Ongoing outages are reported by `stream_extractor_status`
    instead.
    """
    return find_outages(read_polls(spark, data_dir))


def extractor_poll_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many polls return new data, to show how efficiently the API quota is used.

    Returns one row per region, counting charts as `reordered`, `updated` or `unchanged` relative to
    the same extractor's previous chart. Each extractor's first chart is excluded.
    """
    return poll_freshness(read_polls(spark, data_dir))


def extractor_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the time zone offset of `extraction_date`, which extractors mislabel as UTC.

    Compares each snapshot's `extraction_date` with its `event_time`, rounding the offset to the
    nearest 15 minutes. Returns one row per country and offset, with the snapshot count and its
    share of the country total. The offset is null if `extraction_date` is missing or unparseable.
    """
    return clock_skew_distribution(read_history(spark, data_dir))
