"""Add group aggregates to each row, for groups too large for a window function."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import pmod, xxhash64

from chartpulse.session import shuffle_partitions

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    aggregates: Mapping[str, AggregateSpec],
    having: Column | None = None,
) -> DataFrame:
    """Add a column per entry of `aggregates`, such as `{"copies": (F.sum, F.lit(1))}`.

    Each aggregate function must be able to merge its own partial results, like sum, min and max.
    Groups are salted by the hash of `spread_by`, a column that varies within a group, so the final
    merge sees one partial result per salt. Rows with a null key, or whose group fails `having`, get
    nulls.
    """
    n_salts = 4 * shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("_salt", pmod(xxhash64(spread_by), n_salts))
    partial_df = salted_df.groupBy(*keys, "_salt").agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()]
    )
    group_window = Window.partitionBy(*keys)
    merged_df = partial_df.withColumns(
        {
            name: agg_fn(name).over(group_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    if having is not None:
        merged_df = merged_df.where(having)
    return salted_df.join(merged_df, [*keys, "_salt"], "left").select(
        *df.columns, *aggregates
    )
