"""Split rows into range partitions of roughly equal size, regardless of key skew."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id

RANGE_COLUMN = "_range"


def _with_stable_row_id(rows: DataFrame, id_column: str) -> DataFrame:
    """Add a tiebreaker column for equal rows that is stable across task retries.

    Uses the Parquet row index if it is still available, and the partition id otherwise.
    """
    try:
        return rows.withColumn(id_column, rows.metadataColumn("_metadata")["row_index"])
    except AnalysisException:
        return rows.withColumn(id_column, spark_partition_id())


def partition_by_range(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition `rows` on `order_by` and add the partition id as `RANGE_COLUMN`.

    Spark samples to choose the boundaries, so the result is non-deterministic: materialize it
    before reuse. A row's source position breaks ties, so equal rows can span several partitions.
    """
    return (
        _with_stable_row_id(rows, RANGE_COLUMN)
        .repartitionByRange(*order_by, RANGE_COLUMN)
        .withColumn(RANGE_COLUMN, spark_partition_id())
    )


def one_range_per_task(rows: DataFrame, ranges: int) -> DataFrame:
    """Repartition with `RANGE_COLUMN` as the partition id, ahead of a window partitioned by it.

    Otherwise the window would hash-partition the ranges, and several ranges of a hot key would
    land in the same task.
    """
    return rows.repartitionById(ranges, RANGE_COLUMN)
