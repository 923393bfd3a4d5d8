"""Re-Pair compression (Larsson and Moffat, 2000) of one shard of token ids.

Frequent pairs of adjacent symbols are iteratively replaced by new symbols. Each round replaces a
batch of the most frequent pairs, so compression takes only a few vectorised passes.
"""

from dataclasses import dataclass

import numpy as np

from chartpulse.llm.text_arrays import lengths_to_offsets

# A rule takes as much storage as four symbols, so a pair must occur more than four times.
MIN_PAIR_COUNT = 5
RULES_PER_ROUND = 4096
SYMBOLS_PER_INDEX_ENTRY = 1024

_SLOT_BITS = 17
# Stop once a round shortens the sequence by no more than this fraction.
_MIN_GAIN = 0.01


def get_symbol_dtype(num_terminals: int) -> np.dtype:
    """Return uint16 if it fits the terminals plus one round of rules, otherwise uint32."""
    return np.dtype("<u2" if num_terminals + RULES_PER_ROUND <= 2**16 else "<u4")


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed sequence of token ids.

    Symbols below `terminals` are token ids. Symbol `terminals + r` represents the pair `rules[r]`,
    which expands to `lengths[r]` ids. `marks` is a sparse index: `marks[m]` is the number of ids
    before symbol m * SYMBOLS_PER_INDEX_ENTRY of `sequence`.
    """

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray
    marks: np.ndarray

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in [start, stop), expanding only the blocks that overlap the range."""
        start_block = max(0, int(np.searchsorted(self.marks, start, "right")) - 1)
        stop_block = int(np.searchsorted(self.marks, stop))
        symbols = self.sequence[
            start_block * SYMBOLS_PER_INDEX_ENTRY : stop_block * SYMBOLS_PER_INDEX_ENTRY
        ]
        base_offset = int(self.marks[start_block])
        return self._expand(symbols)[start - base_offset : stop - base_offset]

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        lengths = np.concatenate([np.ones(self.terminals, np.uint32), self.lengths])
        offsets = lengths_to_offsets(lengths.take(symbols))
        ids = np.zeros(offsets[-1], "<u4")
        ids[offsets[:-1]] = symbols
        pending = offsets[np.flatnonzero(symbols >= self.terminals)]
        while len(pending):
            left, right = self.rules.take(ids.take(pending) - self.terminals, axis=0).T
            right_offsets = pending + lengths.take(left)
            ids[pending], ids[right_offsets] = left, right
            pending = np.concatenate(
                [
                    pending[left >= self.terminals],
                    right_offsets[right >= self.terminals],
                ]
            )
        return ids


def compress(ids: np.ndarray, max_rules: int = 2**14) -> Grammar:
    """Compress ids into a grammar, limiting the rule count by `max_rules` and the symbol dtype."""
    num_terminals = int(ids.max(initial=0)) + 1
    symbol_dtype = get_symbol_dtype(num_terminals)
    max_symbols = min(num_terminals + max_rules, np.iinfo(symbol_dtype).max + 1)
    sequence = ids.astype(symbol_dtype)
    rules = np.zeros((0, 2), symbol_dtype)
    lengths = np.ones(num_terminals, np.uint32)
    while len(lengths) < max_symbols:
        prev_length = len(sequence)
        rule_budget = max_symbols - len(lengths)
        sequence, pairs = _replace_pairs(
            sequence, len(lengths), min(RULES_PER_ROUND, rule_budget)
        )
        rules = np.concatenate([rules, pairs])
        lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1, dtype=np.uint32)])
        if (
            rule_budget <= RULES_PER_ROUND
            or prev_length - len(sequence) <= _MIN_GAIN * prev_length
        ):
            break
    sparse_index = lengths_to_offsets(lengths.take(sequence))[
        ::SYMBOLS_PER_INDEX_ENTRY
    ].copy()
    return Grammar(
        num_terminals, rules, lengths[num_terminals:], sequence, sparse_index
    )


def _replace_pairs(
    sequence: np.ndarray, first_symbol: int, max_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement round and return the shortened sequence and its new rules."""
    # View each pair of adjacent symbols as one integer of twice the width.
    pair_dtype = np.dtype(f"<u{2 * sequence.itemsize}")
    num_pairs = max(0, len(sequence) - 1)
    pairs = np.ndarray(num_pairs, pair_dtype, sequence, strides=sequence.strides).copy()
    top_pairs = _find_most_frequent_pairs(pairs, max_pairs)
    ranks = _lookup_pair_ranks(pairs, top_pairs, salt=first_symbol)
    positions = _select_non_overlapping(ranks, absent=len(top_pairs))

    # A pair needs no rule if more frequent pairs displace all of its occurrences.
    ranks = ranks.take(positions)
    is_used = np.bincount(ranks, minlength=len(top_pairs)) > 0
    sequence[positions] = (
        (first_symbol + np.cumsum(is_used) - 1).astype(sequence.dtype).take(ranks)
    )
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[positions + 1] = False
    return sequence.compress(keep_mask), top_pairs[is_used].view(
        sequence.dtype
    ).reshape(-1, 2)


def _find_most_frequent_pairs(pairs: np.ndarray, limit: int) -> np.ndarray:
    values, counts = np.unique(pairs, return_counts=True)
    is_frequent = counts >= MIN_PAIR_COUNT
    return values[is_frequent][np.argsort(-counts[is_frequent], kind="stable")[:limit]]


def _lookup_pair_ranks(
    pairs: np.ndarray, top_pairs: np.ndarray, salt: int
) -> np.ndarray:
    """Return each pair's index in `top_pairs`, or `len(top_pairs)` if it is not found.

    Uses a hash table without probing. On a collision, the less frequent pair is treated as not
    found and deferred to the next round, which uses a different `salt`.
    """
    bit_width = 8 * pairs.itemsize
    multiplier = pairs.dtype.type((0x9E3779B97F4A7C15 * (2 * salt + 1)) % 2**bit_width)

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return ((values * multiplier) >> (bit_width - _SLOT_BITS)).astype(np.intp)

    rank_by_slot = np.full(2**_SLOT_BITS, len(top_pairs), np.uint16)
    np.minimum.at(
        rank_by_slot,
        hash_to_slots(top_pairs),
        np.arange(len(top_pairs), dtype=np.uint16),
    )
    ranks = rank_by_slot.take(hash_to_slots(pairs))
    is_mismatch = np.append(top_pairs, pairs.dtype.type(0)).take(ranks) != pairs
    return np.maximum(ranks, is_mismatch * np.uint16(len(top_pairs)))


def _select_non_overlapping(ranks: np.ndarray, absent: int) -> np.ndarray:
    """Return positions of non-overlapping pairs, preferring the most frequent, then leftmost."""
    available = ranks != absent
    is_local_min = available.copy()
    is_local_min[1:] &= ranks[1:] <= ranks[:-1]
    is_local_min[:-1] &= ranks[:-1] <= ranks[1:]
    selected = _clear_alternate_in_runs(is_local_min)
    available &= ~selected
    available[1:] &= ~selected[:-1]
    available[:-1] &= ~selected[1:]
    return np.flatnonzero(selected | _clear_alternate_in_runs(available))


def _clear_alternate_in_runs(mask: np.ndarray) -> np.ndarray:
    """Clear every second element in each run of true values, in place."""
    tail_indices = np.flatnonzero(mask[1:] & mask[:-1]) + 1
    is_tail_start = np.diff(tail_indices, prepend=-1) != 1
    tail_starts = np.maximum.accumulate(tail_indices * is_tail_start)
    mask[tail_indices[(tail_indices - tail_starts) % 2 == 0]] = False
    return mask
