"""Column expressions for finding and replacing text spans. Offsets are in code points."""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

_NUMBERS_PER_BLOCK = 64
_UTF32 = "UTF-32"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it in a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def _accumulate(numbers: Column, initial: Column) -> Column:
    """Return the cumulative sums of `numbers`, starting with `initial` as the first element."""
    return aggregate(
        numbers,
        array(initial).cast("array<int>"),
        lambda acc, x: array_append(acc, element_at(acc, -1) + x),
    )


def running_totals(numbers: Column) -> Column:
    """Compute an integer array's cumulative sums in blocks, since each append copies the array."""
    block_size = _NUMBERS_PER_BLOCK

    def split_into_blocks(values: Column) -> Column:
        starts = sequence(lit(1), size(values) + 1, lit(block_size))
        return transform(starts, lambda start: F.slice(values, start, block_size))

    def compute_prefix_sums(blocks: Column) -> Column:
        def accumulate_blocks(offsets: Column) -> Column:
            return transform(
                blocks,
                lambda block, index: F.slice(
                    _accumulate(block, offsets[index]), 2, block_size
                ),
            )

        block_sums = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda acc, x: acc + x)
        )
        return flatten(bind(_accumulate(block_sums, lit(0)), accumulate_blocks))

    return bind(bind(numbers, split_into_blocks), compute_prefix_sums)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as (start, end, value). Matches must be non-empty."""

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        end_deltas = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )
        return zip_with(
            matches,
            running_totals(end_deltas),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return bind(regexp_extract_all(text, lit(pattern), 0), to_spans)


def replace_spans(text: Column, spans: Column) -> Column:
    """Apply sorted (start, end, replacement) spans to the text.

    Overlapping spans are merged and use the first span's replacement.
    """

    def apply_replacements(encoded: Column, ends: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            # Decoding strips a leading byte-order mark, so prepend one to preserve any in the text.
            slice_bytes = encoded.substr(4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), slice_bytes), _UTF32)

        def render_span(span: Column, index: Column) -> Column:
            """Return the preceding gap and the replacement, or null if an earlier span overlaps.

            There is no overlap if and only if `index` spans have ended by this span's start.
            """
            gap_start = ends[index]
            segment = concat(
                decode_slice(gap_start, span["start"]), span["replacement"]
            )
            return when(gap_start <= span["start"], segment)

        suffix = decode_slice(element_at(ends, -1), length(text))
        return concat(array_join(transform(spans, render_span), ""), suffix)

    # UTF-32 is fixed-width, so taking a slice doesn't scan the preceding text.
    sorted_ends = array_prepend(sort_array(spans["end"]), 0)
    return bind(
        encode(text, _UTF32),
        lambda encoded: bind(
            sorted_ends, lambda ends: apply_replacements(encoded, ends)
        ),
    )
