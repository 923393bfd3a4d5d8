"""Migrate the history table and star schema from a relational database."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chartpulse.operators.ranking import with_global_row_number
from chartpulse.plans.warehouse.star import STAR_TABLES
from chartpulse.schemas import HISTORY, TABLE_SCHEMAS
from chartpulse.session import run_concurrently
from chartpulse.sources.database import Database, DatabaseTable
from chartpulse.sources.tables import table_path
from chartpulse.sources.workspace import materialize


def _assign_snapshot_ids(
    spark: SparkSession, database: Database, time_column: str
) -> DataFrame:
    # Row numbering reads its input twice, so materialize it to query the database only once.
    source_df = materialize(
        DatabaseTable(spark, database, HISTORY, key=time_column).read()
    )
    history_df = source_df.withColumnRenamed(time_column, "event_time")
    if "snapshot_id" in history_df.columns:
        return history_df
    return with_global_row_number(history_df, ["event_time"]).withColumnRenamed(
        "place", "snapshot_id"
    )


def import_database(
    spark: SparkSession,
    database: Database,
    data_dir: str,
    time_column: str = "timestamp",
) -> None:
    """Copy the history table and the four star schema tables to `data_dir` as input tables.

    The history's `time_column` is renamed to `event_time`. If `snapshot_id` is missing, it is
    assigned in `event_time` order. Executors read each table in key ranges. The reads don't share a
    consistent snapshot, so stop all writers first. Fails if a target table already exists.
    """

    def copy_table(name: str) -> None:
        schema = TABLE_SCHEMAS[name]
        if name == HISTORY:
            df = _assign_snapshot_ids(spark, database, time_column)
        else:
            df = DatabaseTable(spark, database, name, key=schema.names[0]).read()
        typed_columns = [col(field.name).cast(field.dataType) for field in schema]
        df.select(*typed_columns).write.parquet(table_path(data_dir, name))

    run_concurrently(
        spark, [partial(copy_table, name) for name in (HISTORY, *STAR_TABLES)]
    )
