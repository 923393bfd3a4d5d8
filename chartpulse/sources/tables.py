"""Readers for the input tables, each a Parquet file or directory named `<table>.parquet`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, StructType

from chartpulse.operators.keys import index_in_partition
from chartpulse.schemas import (
    HISTORY,
    POLLS,
    TABLE_SCHEMAS,
    TOPIC,
    VIDEO_RESOURCE_SCHEMA,
    nullable_struct,
)
from chartpulse.sources.folders import Folder

BATCH_BYTES_SETTING = "spark.chartpulse.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 64 * 2**30
UNLIMITED_FILES = 2**31 - 1
# By default, a file stream ignores a file that is a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "365000d"

REPARTITION_SETTING = "spark.chartpulse.spreadSmallTables"
ROW_GROUP_BYTES = 128 * 2**20
MIN_BYTES_PER_TASK = 256 * 2**10
# A shuffle is only worthwhile if it increases parallelism by at least this factor.
MIN_REPARTITION_FACTOR = 3


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def table_bytes(spark: SparkSession, data_dir: str, table: str) -> int:
    """Return the total size of a table's files in bytes."""
    return Folder(spark, data_dir).size_of(f"{table}.parquet")


def _repartition_small_table(df: DataFrame, data_dir: str, table: str) -> DataFrame:
    """Repartition a table if its scan would leave most cores idle and the session opts in.

    Parquet can't be split within a row group, and a small table may have only one. A table with
    enough row groups is returned unchanged, without a shuffle.
    """
    spark = df.sparkSession
    if spark.conf.get(REPARTITION_SETTING, "false") != "true":
        return df
    cores = spark.sparkContext.defaultParallelism
    size_bytes = table_bytes(spark, data_dir, table)
    num_tasks = min(cores, size_bytes // MIN_BYTES_PER_TASK)
    if num_tasks < MIN_REPARTITION_FACTOR or size_bytes >= cores * ROW_GROUP_BYTES:
        return df
    nonempty_tasks = (
        read_table(spark, data_dir, table).where(index_in_partition() == 0).count()
    )
    return (
        df.repartition(num_tasks)
        if num_tasks >= MIN_REPARTITION_FACTOR * nonempty_tasks
        else df
    )


def read_table(
    spark: SparkSession, data_dir: str, table: str, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema, skipping schema inference.

    Set `spread` to repartition a small table ahead of expensive map-side work such as JSON parsing.
    """
    df = spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))
    df = df.selectExpr(*TABLE_SCHEMAS[table].names)
    return _repartition_small_table(df, data_dir, table) if spread else df


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HISTORY)


def read_topic(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    return read_table(spark, data_dir, TOPIC, spread)


def read_polls(
    spark: SparkSession,
    data_dir: str,
    item_fields: Sequence[str] = tuple(VIDEO_RESOURCE_SCHEMA.names),
) -> DataFrame:
    """Read the polls table, pruning each item to `item_fields`.

    Spark doesn't prune nested columns automatically once a function is applied to the whole array.
    """
    item_schema = StructType([VIDEO_RESOURCE_SCHEMA[name] for name in item_fields])
    column_types = {field.name: field.dataType for field in TABLE_SCHEMAS[POLLS]} | {
        "items": ArrayType(item_schema)
    }
    polls_df = spark.read.schema(nullable_struct(**column_types)).parquet(
        table_path(data_dir, POLLS)
    )
    return polls_df.selectExpr(*column_types)


def read_stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the input tables present in `data_dir`, keyed by table name."""
    entries = Folder(spark, data_dir).names_in(".")
    names = [name for name in TABLE_SCHEMAS if f"{name}.parquet" in entries]
    return {name: read_table(spark, data_dir, name) for name in names}


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input size of a streaming micro-batch in bytes."""
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)))


def file_stream_reader(
    spark: SparkSession, schema: StructType, max_files: int | None = None
) -> DataStreamReader:
    """Return a stream reader that limits micro-batches to `max_files` if set, otherwise by size."""
    reader = spark.readStream.schema(schema).option("maxFileAge", UNLIMITED_FILE_AGE)
    if max_files:
        return reader.option("maxFilesPerTrigger", max_files)
    return reader.option("maxBytesPerTrigger", max_batch_bytes(spark))


def stream_source_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return a table's file stream source path. The table must exist but may be empty."""
    Folder(spark, data_dir).require(f"{table}.parquet")
    # A file stream rejects the path of a single file, but accepts a glob matching only that file.
    return table_path(data_dir, f"{{{table}}}")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    max_files: int | None = None,
    spread: bool = True,
) -> DataFrame:
    """Stream a table's files as they arrive, oldest first and with no file age limit."""
    path = stream_source_path(spark, data_dir, table)
    df = file_stream_reader(spark, TABLE_SCHEMAS[table], max_files).parquet(path)
    return _repartition_small_table(df, data_dir, table) if spread else df
