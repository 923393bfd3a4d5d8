"""History maintenance jobs: backfill, deduplication and upload date repair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from chartpulse.functions.dates import date_form, lenient_date
from chartpulse.functions.scoring import engagement_score
from chartpulse.functions.utc import utc_date
from chartpulse.operators.keys import max_id, null_safe_anti_join, with_surrogate_keys
from chartpulse.operators.picks import first_per_key
from chartpulse.plans.topic.delivery import RECORD_KEY
from chartpulse.schemas import ARRIVAL_ORDER, HISTORY, TABLE_SCHEMAS
from chartpulse.sources.catalog import Catalog
from chartpulse.sources.messages import decode_messages
from chartpulse.sources.tables import read_history, read_topic, table_path


def init_history(catalog: Catalog, data_dir: str) -> Catalog:
    """Create a working copy of the stored history in the catalog if it doesn't exist."""
    with catalog.publish() as draft:
        draft.create(
            HISTORY, TABLE_SCHEMAS[HISTORY], base=table_path(data_dir, HISTORY)
        )
    return catalog


def backfill(catalog: Catalog, topic: DataFrame) -> DataFrame:
    """Append topic records that are missing from the catalog's history, and return them."""
    messages_with_id = decode_messages(topic).where(col("id").isNotNull())
    records = first_per_key(messages_with_id, RECORD_KEY, ARRIVAL_ORDER)
    with catalog.publish() as draft:
        history = draft.read(HISTORY)
        (max_snapshot_id,) = history.agg(max_id("snapshot_id")).first()
        # Topic retention is only days, so exclude the years of older history from the anti join.
        recent = history.where(
            col("event_time") >= topic.agg(F.min("event_time")).scalar()
        )
        missing = null_safe_anti_join(records, recent, RECORD_KEY)
        return draft.append(
            HISTORY, with_surrogate_keys(missing, "snapshot_id", above=max_snapshot_id)
        )


def compact(history: DataFrame, catalog: Catalog) -> DataFrame:
    """Deduplicate rows that differ only in snapshot_id and write them partitioned by date."""
    dedup_keys = [name for name in history.columns if name != "snapshot_id"]
    deduped = (
        history.groupBy(*dedup_keys)
        .agg(F.min("snapshot_id").alias("snapshot_id"), count("*").alias("copies"))
        .select(*history.columns, "copies", utc_date("event_time").alias("event_date"))
    )
    # Rebalance so small date partitions get one file and large ones are split across tasks.
    return catalog.replace(
        "compact_history", deduped.hint("rebalance", "event_date"), "event_date"
    )


def repair_upload_dates(history: DataFrame, catalog: Catalog) -> DataFrame:
    """Write a copy of the history with the parsed upload date (`fecha`) and its source format."""
    raw_date = col("upload_date")
    parsed = history.withColumn("fecha", lenient_date(raw_date))
    repaired = parsed.withColumn("date_form", date_form(raw_date, col("fecha")))
    return catalog.replace("dated_history", repaired)


def history_backfill_from_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the history from the topic's retained messages after a consumer outage.

    Records are keyed by id, country, extraction date and event time. For each key missing from the
    history, the first message to arrive is appended with a new snapshot id and returned with its
    score. Existing rows are not modified, and the job is idempotent.
    """
    catalog = init_history(Catalog(spark, output), data_dir)
    appended = backfill(catalog, read_topic(spark, data_dir, spread=True))
    output_columns = [
        *RECORD_KEY,
        "title",
        "platform",
        "view_count",
        "like_count",
        "comment_count",
    ]
    return appended.select(
        *output_columns, engagement_score().alias("engagement_score")
    )


def history_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a deduplicated history table, partitioned by date.

    Retried batches and redelivered messages produce rows that differ at most in `snapshot_id`; the
    row with the lowest id is kept. Returns one row per retained snapshot, where `copies` is the
    number of source rows it replaces.
    """
    deduped = compact(read_history(spark, data_dir), Catalog(spark, output))
    return deduped.select("snapshot_id", "id", "event_date", "copies")


def upload_date_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse each history row's upload date from any of the supported formats.

    The warehouse only accepts yyyy-MM-dd. Writes a copy of the history with the parsed date `fecha`
    alongside the raw string, and returns one row per snapshot. `date_form` is one of
    `DATE_FORMATS`, or 'missing' or 'invalid' if no date could be parsed.
    """
    repaired = repair_upload_dates(
        read_history(spark, data_dir), Catalog(spark, output)
    )
    return repaired.select("snapshot_id", "fecha", "date_form").distinct()
