"""Parity sketches of sets, and the size bands within which they can be compared.

A parity sketch XORs each element into a slot selected by its hash. Elements common to two sets
cancel out and every other element changes one slot, so the Hamming distance between two sketches is
at most the size of the symmetric difference. There are two granularities. The word sketch has
64-bit slots, so collisions are rare and slot values can serve as join keys. The bit sketch has
1-bit slots, so it can have many more, making the bound tight enough to prune candidates.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from chartpulse.llm import text_arrays as arrays
from chartpulse.llm.shingles import reduce_sets

# Use more words than the pigeonhole principle requires, so a set can skip its most frequent ones.
WORDS_PER_DIFFERENCE = 1.5
BITS_PER_ELEMENT = 4
MAX_SKETCH_BITS = 2**15


def max_symmetric_difference(
    size_a: np.ndarray, size_b: np.ndarray, percent: int
) -> np.ndarray:
    """Return the largest symmetric difference the Jaccard threshold allows for these set sizes."""
    return (size_a + size_b) * (100 - percent) // (100 + percent)


@dataclass(frozen=True)
class BandedSets:
    """A batch of sets, each with one *view* per size band in which it can have a match.

    Each band covers set sizes up to a power-of-two limit. Two sets are compared in the band of the
    smaller one, so a set just above a limit has a second view in the band below.
    """

    elements: np.ndarray
    bounds: np.ndarray
    percent: int

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def views(self) -> tuple[np.ndarray, np.ndarray]:
        """The set index and band limit of each view, ordered by set index."""
        primary_limits = 2 ** np.frexp(np.maximum(self.sizes, 1) - 1)[1].astype(
            np.int64
        )
        band_limits = np.column_stack([primary_limits, primary_limits // 2])
        sizes = self.sizes[:, None]
        set_indices, band_indices = np.nonzero(
            (sizes > 0) & (self.percent * sizes <= 100 * band_limits)
        )
        return set_indices, band_limits[set_indices, band_indices]

    def view_ids(self) -> np.ndarray:
        """Return a hash per view. Identical sets in the same band get the same hash."""
        set_indices, band_limits = self.views
        sums = reduce_sets(np.add, self.elements, self.bounds)
        return arrays.mix64(sums[set_indices] + band_limits.astype(np.uint64)).view(
            np.int64
        )

    def slacks(self) -> np.ndarray:
        """Return each view's maximum symmetric difference from a matching set in its band."""
        set_indices, band_limits = self.views
        return self._slack(np.minimum(self.sizes[set_indices], band_limits))

    def word_sketches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sketch words (hashed with band and slot), a non-empty mask and view offsets."""
        _, band_limits = self.views
        widths = (WORDS_PER_DIFFERENCE * self._slack(band_limits)).astype(np.int64) + 1
        elements, slots, offsets = self._scatter(widths)
        words = np.zeros(offsets[-1], np.uint64)
        np.bitwise_xor.at(words, slots, elements)
        slot_hashes = arrays.mix64(
            arrays.ranges(band_limits << 32, widths).astype(np.uint64)
        )
        return (words ^ slot_hashes).view(np.int64), words != 0, offsets

    def bit_sketches(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit sketches packed into an int64 array, and each view's offsets into it."""
        widths = np.clip(BITS_PER_ELEMENT * self.views[1], 64, MAX_SKETCH_BITS)
        _, slots, offsets = self._scatter(widths)
        parities = (np.bincount(slots, minlength=offsets[-1]) & 1).astype(np.uint8)
        return np.packbits(parities).view(np.int64), offsets // 64

    def _slack(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * (100 - self.percent) // self.percent

    def _scatter(self, widths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each view's elements, their slots for the given widths, and the sketch offsets."""
        set_indices, _ = self.views
        sizes = self.sizes[set_indices]
        offsets = arrays.lengths_to_offsets(widths)
        elements = self.elements.take(arrays.ranges(self.bounds[set_indices], sizes))
        high_bits = (elements >> np.uint64(33)).view(np.int64)
        slots = (high_bits * np.repeat(widths, sizes) >> 31) + np.repeat(
            offsets[:-1], sizes
        )
        return elements, slots, offsets
