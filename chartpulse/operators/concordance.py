"""Count inversions (descending pairs) in each row's array without enumerating the pairs.

Spark has no built-in for this, and comparing all pairs is quadratic in the array length. Counting
runs on the executors, vectorised over all arrays in an Arrow batch.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Up to this length, comparing a run with its own shifted copies is faster than sorting it.
_SHORT_RUN = 64

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_inversions(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Count the inversions in each list, given the flattened `values` and the list `lengths`.

    As in a bottom-up merge sort, short runs are handled first. Each later pass doubles the run
    length and counts, for every value in a run's second half, the greater values in its first half.
    """
    ends = np.cumsum(lengths)
    max_length = int(lengths.max(initial=0))
    index = np.arange(len(values))
    position = index - np.repeat(ends - lengths, lengths)

    run_offset = (position % _SHORT_RUN).astype(np.int8)
    run_inversions = np.zeros(len(values), dtype=np.int8)
    for shift in range(1, min(max_length, _SHORT_RUN)):
        run_inversions[shift:] += (values[:-shift] > values[shift:]) & (
            run_offset[shift:] >= shift
        )
    inversions = run_inversions.astype(np.int64)

    half_length = _SHORT_RUN
    rank = (
        np.unique(values, return_inverse=True)[1] if max_length > half_length else None
    )
    while half_length < max_length:
        run_offset = position % (2 * half_length)
        is_right = run_offset >= half_length
        run_base = (index - run_offset) * len(values)
        left_keys = np.sort((run_base + rank)[~is_right])
        inversions[is_right] += np.searchsorted(
            left_keys, run_base[is_right] + len(values)
        )
        inversions[is_right] -= np.searchsorted(
            left_keys, (run_base + rank)[is_right], side="right"
        )
        half_length *= 2

    prefix_sums = np.concatenate([[0], np.cumsum(inversions)])
    return prefix_sums[ends] - prefix_sums[ends - lengths]


def count_descending_pairs(
    measures: Sequence[Column | str], weight_vectors: Sequence[Sequence[int]]
) -> Column:
    """For each weight vector, count the item pairs in which the earlier item scores higher.

    `measures` are arrays of non-negative integers with one element per item, and an item's score
    is the weighted sum of its measures. Scores are exact, even beyond 64 bits.
    """

    @arrow_udf("array<bigint>")
    def count(*measure_arrays: pa.Array) -> pa.Array:
        lengths = measure_arrays[0].value_lengths().to_numpy()
        items = np.stack(
            [measure.flatten().to_numpy() for measure in measure_arrays], axis=1
        )
        max_value = int(items.max(initial=0))
        counts = []
        for weights in weight_vectors:
            score_dtype = (
                np.int64 if max_value * sum(map(abs, weights)) < 2**63 else object
            )
            scores = items.astype(score_dtype, copy=False) @ np.array(
                weights, dtype=score_dtype
            )
            counts.append(count_inversions(scores, lengths))
        offsets = np.arange(len(lengths) + 1, dtype=np.int32) * len(weight_vectors)
        return pa.ListArray.from_arrays(offsets, np.stack(counts, axis=1).ravel())

    return count(*measures)
