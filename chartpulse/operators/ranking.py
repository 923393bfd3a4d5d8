"""Top-N and row numbering operators. Each adds a 1-based `place` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from chartpulse.operators.keys import index_in_partition
from chartpulse.operators.ranges import RANGE_COLUMN, partition_by_range
from chartpulse.sources.workspace import materialize


def top_n_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top `n` rows. Each task keeps a local top `n`; only the final `n` are numbered."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias("place"), "*")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group.

    Spark pushes this filter down as a per-group limit before the shuffle, so each task shuffles at
    most `n` rows of a hot group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= n)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add gapless row numbers at any scale, using sorted range partitions and cumulative counts."""
    sorted_df = partition_by_range(df, order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(sorted_df.withColumn("_index", index_in_partition()))
    offset = F.sum("count").over(Window.orderBy(RANGE_COLUMN)) - col("count")
    range_offsets = (
        indexed_df.groupBy(RANGE_COLUMN)
        .count()
        .select(RANGE_COLUMN, offset.alias("_before"))
    )
    row_number = col("_before") + col("_index") + 1
    joined_df = indexed_df.join(broadcast(range_offsets), RANGE_COLUMN)
    return joined_df.select(row_number.alias("place"), *df.columns)
