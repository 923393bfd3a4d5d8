"""Match points to their containing intervals with an equi-join instead of a range join.

Integers from 0 to 2**bits - 1 are grouped into aligned (dyadic) blocks of size 1, 2, 4, ... A point
lies in one block of each size, and an interval decomposes into at most two blocks of each size. A
point shares exactly one block with an interval that contains it, and none otherwise. Either side
can therefore be pre-aggregated per block before the join, regardless of interval length.

Blocks are numbered like the nodes of a binary heap: block 1 covers the full range.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    flatten,
    lit,
    sequence,
    transform,
    when,
)


def _shift_right(value: Column, n_bits: Column) -> Column:
    return call_function("shiftright", value, n_bits)


def blocks_containing(point: Column, bits: int) -> Column:
    """Return an array of the `bits + 1` blocks that contain `point`."""
    leaf = point.cast("bigint") + 2**bits
    return transform(
        sequence(lit(0), lit(bits)), lambda level: _shift_right(leaf, level)
    )


def blocks_covering(start: Column, stop: Column, bits: int) -> Column:
    """Return an array of the blocks that exactly cover `[start, stop)`, empty unless `start < stop`."""
    start_leaf = start.cast("bigint") + 2**bits
    stop_leaf = stop.cast("bigint") + 2**bits

    def get_boundary_blocks(level: Column) -> Column:
        low = _shift_right(start_leaf - 1, level) + 1
        high = _shift_right(stop_leaf, level)
        return array(
            when((low < high) & (low % 2 == 1), low),
            when((low < high) & (high % 2 == 1), high - 1),
        )

    return array_compact(
        flatten(transform(sequence(lit(0), lit(bits)), get_boundary_blocks))
    )
