"""Deduplicate to one row per key. Uses aggregates, so hot keys are reduced before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    selected_df = df.groupBy(*keys).agg(
        agg_fn(struct(*order_by, *other_columns)).alias("_picked")
    )
    return selected_df.select(
        *[name if name in keys else f"_picked.{name}" for name in df.columns]
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order_by`. Null keys are grouped like any other value."""
    return _select_row_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by`. Null keys are grouped like any other value."""
    return _select_row_per_key(df, keys, order_by, F.max)
