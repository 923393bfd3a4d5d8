"""Many-to-one joins that handle key skew on the many side.

Adaptive query execution splits skewed joins only at map output boundaries, and only for some plan
shapes. These joins don't rely on it, and their broadcasts are bounded in size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from chartpulse.session import shuffle_partitions

SALT_COLUMN = "_salt"
MIN_ROWS_PER_SALT = 200
# The Bloom filter used by `bloom_semi_join` has at most 2**20 64-bit words.
FILTER_WORD_BITS = 20


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most frequent keys and the number of salts each needs.

    The number of keys is capped at the shuffle partition count, as no other key can exceed the
    average partition size.
    """
    n_partitions = shuffle_partitions(rows.sparkSession)
    n_salts = least(ceil(col("count") / MIN_ROWS_PER_SALT), lit(4 * n_partitions))
    return (
        rows.groupBy(*keys)
        .count()
        .where(n_salts > 1)
        .orderBy(desc("count"), *keys)
        .limit(n_partitions)
        .select(struct(*keys).alias("_key"), n_salts.alias("_salts"))
    )


def with_salt(
    rows: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    spread_by: str | None = None,
) -> DataFrame:
    """Add `SALT_COLUMN` from the hash of `spread_by`. If omitted, replicate each row per salt."""
    n_salts = coalesce("_salts", lit(1))
    all_salts = explode(sequence(lit(0), n_salts - 1))
    salt = pmod(xxhash64(spread_by), n_salts) if spread_by else all_salts
    joined_df = rows.join(broadcast(hot_keys), struct(*keys) == col("_key"), "left")
    return joined_df.select(*rows.columns, salt.alias(SALT_COLUMN))


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join `rows` to `lookup_df`, salting hot keys. Supports inner, left, semi and anti joins.

    The hot keys of `rows` (see `find_hot_keys`) are salted by `spread_by`, a column that varies
    within a key.
    """
    hot_keys = find_hot_keys(rows, keys)
    salted_df = with_salt(rows, hot_keys, keys, spread_by)
    replicated_df = with_salt(lookup_df, hot_keys, keys)
    return salted_df.join(replicated_df, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def bloom_semi_join(rows: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key is in `lookup_df`, plus false positives, without shuffling `rows`.

    The keys are hashed into a bitmap, a Bloom filter with one hash function. The false positive
    rate grows with the number of keys, so use this as a pre-filter for an exact join.
    """
    return _join_bitmap(rows, lookup_df, keys, "left_semi")


def bloom_anti_join(rows: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Return exactly the rows that `bloom_semi_join` excludes. They can bypass the exact join."""
    return _join_bitmap(rows, lookup_df, keys, "left_anti")


def _join_bitmap(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = xxhash64(*keys)
    word_index = shiftrightunsigned(key_hash, 64 - FILTER_WORD_BITS)
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0)
    return rows.join(broadcast(bitmap), is_set, how)
