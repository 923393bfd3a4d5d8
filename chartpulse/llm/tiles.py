"""Tiled pairwise comparison within hash buckets, without materialising a row per pair.

Buckets of any size are split into tiles of bounded size, which are distributed across tasks. Each
task compares a tile as two small matrices and emits only the matches.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from chartpulse.llm.text_arrays import flat_values
from chartpulse.operators.joins import salted_join

TILE_SIZE = 256


def build_tiles(
    members: DataFrame, payloads: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Tile each bucket so that every (member, marked member) pair falls in exactly one tile.

    `members` has columns (bucket, member, marked), and `payloads` has (member, payload). Payloads
    are binary and must have equal length within a bucket. Each tile is a (bucket, rows, columns)
    row with the payloads of about `tile_size` members and as many marked members. Buckets with
    identical members and marks are deduplicated, keeping the smallest bucket id.
    """
    content_hash = bit_xor(xxhash64("member", "marked")).alias("content")
    grid_shapes = (
        members.groupBy("bucket")
        .agg(
            count("*").alias("height"), count_if("marked").alias("width"), content_hash
        )
        .where("height > 1 AND width > 0")
        .groupBy("height", "width", "content")
        .agg(F.min("bucket").alias("bucket"))
        .select(
            "bucket",
            *[ceil(col(dim) / tile_size).alias(dim) for dim in ("height", "width")]
        )
    )

    def hash_to_index(dim: str) -> Column:
        return pmod(xxhash64("member"), col(dim))

    def list_indices(dim: str) -> Column:
        return sequence(lit(0).cast("bigint"), col(dim) - 1)

    def assign_tile(row: Column, column: Column, in_columns: bool) -> Column:
        return struct(
            row.alias("i"), column.alias("j"), lit(in_columns).alias("in_columns")
        )

    row_tiles = transform(
        list_indices("width"), lambda j: assign_tile(hash_to_index("height"), j, False)
    )
    column_tiles = transform(
        list_indices("height"), lambda i: assign_tile(i, hash_to_index("width"), True)
    )
    assignments = when(col("marked"), concat(row_tiles, column_tiles)).otherwise(
        row_tiles
    )
    return (
        salted_join(members, grid_shapes, ["bucket"], spread_by="member", how="inner")
        .join(payloads, "member")
        .select("bucket", "payload", inline(assignments))
        .groupBy("bucket", "i", "j")
        .agg(
            collect_list(when(~col("in_columns"), col("payload"))).alias("rows"),
            collect_list(when(col("in_columns"), col("payload"))).alias("columns"),
        )
        .drop("i", "j")
    )


def iter_tile_matrices(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's `rows` and `columns` as byte matrices with one payload per matrix row."""

    def iter_matrices(payload_lists: pa.ListArray) -> Iterator[np.ndarray]:
        data, byte_offsets = flat_values(payload_lists.values)
        list_offsets = payload_lists.offsets.to_numpy().tolist()
        for start, stop in zip(list_offsets, list_offsets[1:]):
            yield data[byte_offsets[start] : byte_offsets[stop]].reshape(
                stop - start, -1
            )

    return zip(iter_matrices(batch["rows"]), iter_matrices(batch["columns"]))
