"""Helpers for inserts without a database: find new keys and assign surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    some,
    spark_partition_id,
    struct,
)

from chartpulse.operators.joins import bloom_semi_join, bloom_anti_join
from chartpulse.session import shuffle_partitions
from chartpulse.sources.workspace import Store, materialize


def null_safe_anti_join(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str], probe: bool = False
) -> DataFrame:
    """Return the rows of `df` whose key is not in `existing_df`, treating nulls as equal.

    With `probe`, `existing_df` is pre-filtered by a Bloom filter on the keys of `df`. This reads
    `df` twice, but a much larger `existing_df` is then only scanned rather than shuffled.
    """
    if probe:
        existing_df = bloom_semi_join(existing_df, df, *keys)
    keyed_df = df.withColumn("_key", struct(*keys))
    existing_keys = existing_df.select(struct(*keys).alias("_key")).distinct()
    return keyed_df.join(existing_keys, "_key", "left_anti").drop("_key")


def get_distinct_new_rows(
    df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    store: Store = materialize,
) -> DataFrame:
    """Return the deduplicated result of `null_safe_anti_join`, optimised for wide rows.

    A count over the key columns finds the keys that are duplicated or already exist. Only rows that
    may have such a key are shuffled. Those keys are used three times, so they are materialized with
    `store`, and `existing_df` is scanned only once. `df` is read several times, so cache it.
    """
    existing_keys = bloom_semi_join(existing_df.select(*keys), df, *keys)
    duplicate_keys = store(
        df.select(*keys, lit(False).alias("_is_stored"))
        .union(existing_keys.withColumn("_is_stored", lit(True)))
        .groupBy(*keys)
        .agg(count("*").alias("_copies"), some("_is_stored").alias("_is_stored"))
        .where("_copies > 1")
    )
    candidates = bloom_semi_join(df, duplicate_keys, *keys).distinct()
    new_df = null_safe_anti_join(candidates, duplicate_keys.where("_is_stored"), keys)
    return bloom_anti_join(df, duplicate_keys, *keys).unionByName(new_df)


def index_in_partition() -> Column:
    """Return a row's 0-based index in its partition (low 33 bits of `monotonically_increasing_id`)."""
    return monotonically_increasing_id().bitwiseAND(2**33 - 1)


def max_id(id_column: str) -> Column:
    """Aggregate to the maximum id, floored at 0, so that any higher id is unused and positive."""
    return greatest(F.max(id_column), lit(0))


def with_surrogate_keys(df: DataFrame, id_column: str, above: int) -> DataFrame:
    """Add unique ids greater than `above`.

    Partitions generate interleaved sequences, so ids stay compact without a sort or coordination.
    The ids have gaps and are non-deterministic: write the result and read it back before using it.
    """
    n_partitions = shuffle_partitions(df.sparkSession)
    id_offset = index_in_partition() * n_partitions + spark_partition_id() + 1
    return df.coalesce(n_partitions).withColumn(id_column, id_offset + above)
