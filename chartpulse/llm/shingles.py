"""Convert texts to sets of word shingles, each represented by a 64-bit hash."""

import numpy as np
import pyarrow as pa

from chartpulse.llm import text_arrays as arrays

SHINGLE_WORDS = 5


def build_shingle_sets(
    texts: pa.Array, shingle_size: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    `shingle_size` words produces one shingle, and a text without words produces none.
    """
    data, text_offsets = arrays.flatten_with_newlines(texts)
    data |= arrays.in_range(data, "A", "Z") * np.uint8(0x20)
    starts, ends = arrays.runs(~arrays.is_space(data))
    word_offsets = np.searchsorted(starts, text_offsets)
    n_words = np.diff(word_offsets)

    # Zero-pad each text so that short texts still fill one shingle.
    padded_starts = word_offsets[:-1] + np.arange(len(n_words)) * shingle_size
    word_hashes = np.zeros(len(starts) + len(n_words) * shingle_size, np.uint64)
    word_hashes[arrays.ranges(padded_starts, n_words)] = arrays.hash_spans(
        data, starts, ends
    )
    rolling_hashes = np.zeros(max(0, len(word_hashes) - shingle_size + 1), np.uint64)
    for shift in range(shingle_size):
        rolling_hashes *= arrays.GOLDEN_RATIO_64
        rolling_hashes += word_hashes[shift : shift + len(rolling_hashes)]
    counts = np.where(n_words > 0, np.maximum(n_words - shingle_size + 1, 1), 0)
    shingles = arrays.mix64(rolling_hashes[arrays.ranges(padded_starts, counts)])
    offsets = arrays.lengths_to_offsets(counts)

    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = arrays.is_group_start(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], offsets - np.searchsorted(
        np.flatnonzero(~is_first), offsets
    )


def reduce_sets(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Reduce each set's values with `ufunc`, returning 0 for empty sets."""
    non_empty = np.diff(offsets) > 0
    reduced = np.zeros(len(offsets) - 1, values.dtype)
    reduced[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty])
    return reduced


def lowest_shingles(texts: pa.Array) -> np.ndarray:
    """Return one MinHash per text. Its collision probability equals the Jaccard similarity."""
    return reduce_sets(np.minimum, *build_shingle_sets(texts)).view(np.int64)
