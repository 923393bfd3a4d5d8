"""Limit the history table's size by archiving old snapshots with no downstream dependencies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitwise_not,
    coalesce,
    col,
    explode,
    lit,
    struct,
    timestamp_micros,
    unix_date,
    when,
    zeroifnull,
)

from chartpulse.functions.utc import DAY, utc_date
from chartpulse.operators.ranking import top_n_per_group
from chartpulse.plans.history.upkeep import init_history
from chartpulse.schemas import HISTORY, HISTORY_ORDER
from chartpulse.sources.catalog import Catalog
from chartpulse.sources.workspace import materialize, scratch

ARCHIVE_TABLE = "archived_events"
RETENTION_DAYS = 7

_GROUP_KEYS = ("event_date", "id", "platform", "country", "upload_date")


def _select_representative_snapshots(expired: DataFrame) -> DataFrame:
    """Return (snapshot_id, role) for the first, last and most viewed row of each group."""
    peak_order = struct("view_count", bitwise_not("snapshot_id"), "snapshot_id")
    role_aggs = {
        "first": F.min(struct(*HISTORY_ORDER)),
        "last": F.max(struct(*HISTORY_ORDER)),
        "peak": F.max(peak_order),
    }
    groups = expired.groupBy(*_GROUP_KEYS).agg(
        *[agg["snapshot_id"].alias(name) for name, agg in role_aggs.items()]
    )
    selected = groups.withColumn(
        "snapshot_id", explode(array_distinct(array(*role_aggs)))
    )
    role = coalesce(
        *[when(col("snapshot_id") == col(name), name) for name in role_aggs]
    )
    return selected.select("snapshot_id", role.alias("role"))


def _retention_cutoff(history: DataFrame, days: int) -> Column:
    """Return the UTC midnight starting the last `days` days, as a literal for predicate pushdown."""
    day = unix_date("event_date")
    first_day, last_day = history.agg(
        zeroifnull(F.min(day)), zeroifnull(F.max(day))
    ).first()
    return timestamp_micros(lit(max(first_day, last_day - days + 1) * DAY))


def apply_retention(catalog: Catalog, days: int = RETENTION_DAYS) -> DataFrame:
    """Archive old rows from the catalog's history and return all rows with their `outcome`.

    The archive and the remaining history are committed atomically, so no row is missing from both.
    """
    if days < 1:
        raise ValueError("the retention period must have at least one day")

    def with_event_date(df: DataFrame) -> DataFrame:
        return df.withColumn("event_date", utc_date("event_time"))

    def with_outcome(
        df: DataFrame, is_recent: Column, representatives: DataFrame
    ) -> DataFrame:
        outcome = when(is_recent, "recent").otherwise(coalesce("role", lit("archived")))
        joined = df.join(representatives, "snapshot_id", "left")
        return joined.withColumn("outcome", outcome).drop("role")

    with catalog.publish() as draft, scratch(catalog.spark) as store:
        history = with_event_date(draft.read(HISTORY))
        is_recent = col("event_time") >= _retention_cutoff(history, days)
        representatives = materialize(
            _select_representative_snapshots(history.where(~is_recent))
        )
        # Deduplicate by keeping an arbitrary row. `dropDuplicates` would aggregate every column.
        snapshots = top_n_per_group(history, ["snapshot_id"], ["snapshot_id"], 1).drop(
            "place"
        )
        classified = with_outcome(snapshots, is_recent, representatives)
        classified = store(
            classified.withColumn("leaves", col("outcome") == "archived"),
            split_by="leaves",
        )
        should_archive = col("leaves")
        draft.create(ARCHIVE_TABLE, history.schema, divided_by="event_date")
        draft.append(
            ARCHIVE_TABLE,
            classified.where(should_archive).hint("rebalance", "event_date"),
        )
        retained = draft.replace(
            HISTORY, classified.where(~should_archive).drop("event_date", "leaves")
        )
        # Restore the table schema. `outcome` stays in the data files, where the result reads it.
        draft.drop_column(HISTORY, "outcome")
    archived = catalog.read(ARCHIVE_TABLE).withColumn("outcome", lit("archived"))
    return with_event_date(retained).select(*archived.columns).unionByName(archived)


def history_retention(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Archive old snapshots, except those that the warehouse load and the cards depend on.

    Returns one row per snapshot. Snapshots from the history's last `days` UTC days are retained as
    'recent'. For earlier days, the 'first', 'last' and most viewed ('peak') are retained per day,
    video, platform, country and upload date. All others are 'archived'. The job is idempotent.
    """
    outcomes = apply_retention(init_history(Catalog(spark, output), data_dir), days)
    return outcomes.select("snapshot_id", "event_date", "outcome")
