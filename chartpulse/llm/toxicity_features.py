"""Dense features for the toxicity classifier, computed per batch of texts."""

import string
from functools import cache, cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from chartpulse.llm import text_arrays as arrays

# Common abusive English words. Other words and languages are learned from the labels.
SEED_LEXICONS = {
    "insults": (
        "clown coward creep cretin disgusting dumb fool freak idiot idiots imbecile jerk loser "
        "losers moron morons pathetic scum stupid trash ugly useless vermin worthless"
    ),
    "profanity": "arsehole asshole bastard bitch bullshit crap damn fuck fucking piss shit",
    "threats": "choke die hate hurt kill murder punch shoot stab strangle",
}
# Forms of "you" in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself u ur du dich dir dein euch tu toi vous votre tú usted"
)
PROXIMITY_WINDOW_WORDS = 5

STEM_BYTES = (3, 4, 5, 6, 7, 8, 10)
# Thresholds for the learned lexicon. Each selects the words with at least that weight.
WEIGHT_LEVELS = (0.2, 0.35, 0.5, 0.65, 0.8, 0.9)
TOP_K_WORDS = 3

# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$!", b"oieastasi"), np.uint8)
# UTF-8 lead bytes of the punctuation, symbol and emoji blocks, with their sequence lengths.
_SYMBOL_BLOCKS = {0xC2: 2, 0xE2: 3, 0xF0: 4}
_STYLE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
    "masking_symbols": b"*#%&@$",
}
_STYLE_TABLE = arrays.build_byte_class_table(*_STYLE_CLASSES.values())

_LEXICONS = (*SEED_LEXICONS, *[f"learned_{level}" for level in WEIGHT_LEVELS])
FEATURES = (
    *[
        f"{lexicon}_{measure}"
        for lexicon in _LEXICONS
        for measure in ("density", "variety")
    ],
    *[f"strongest_{rank}" for rank in range(TOP_K_WORDS)],
    "second_person_density",
    "aimed_density",
    "second_person_proximity",
    "disguised_rate",
    "stretched_rate",
    "log_words",
    *[f"{style}_rate" for style in _STYLE_CLASSES],
)


@cache
def _hash_words(words: str) -> np.ndarray:
    data = np.frombuffer(words.encode(), np.uint8)
    return arrays.hash_spans(data, *arrays.runs(~arrays.is_space(data)))


def _letters(data: np.ndarray) -> np.ndarray:
    is_letter = arrays.is_ascii_letter(data) | (data >= 0x80)
    for lead_byte, length in _SYMBOL_BLOCKS.items():
        symbol_positions = np.flatnonzero(data == lead_byte)[:, None] + np.arange(
            length
        )
        is_letter[np.minimum(symbol_positions, len(data) - 1)] = False
    return is_letter


class TokenizedTexts:
    """A batch of texts tokenized into lower-case words, with leetspeak (`1d10t`) normalised.

    Words are dictionary-encoded per batch. For each word occurrence, `codes` holds its dictionary
    code and `owners` holds its text id (the index of the text within the batch).
    """

    def __init__(self, texts: pa.Array):
        self._texts = texts
        self._data, self._bounds = arrays.flatten_with_newlines(pc.utf8_lower(texts))
        is_letter = _letters(self._data)
        # Only normalise leetspeak followed by a letter, to skip numbers and a trailing "!".
        starts, ends = arrays.runs(_LEETSPEAK_TABLE.take(self._data) != self._data)
        within_word = is_letter[ends]
        self._disguised = arrays.ranges(
            starts[within_word], (ends - starts)[within_word]
        )
        self._data[self._disguised] = _LEETSPEAK_TABLE[self._data[self._disguised]]
        is_letter[self._disguised] = True

        self._letters, (self._starts, self._ends) = is_letter, arrays.runs(is_letter)
        hashes = arrays.hash_spans(self._data, self._starts, self._ends)
        self.codes, self._hashes = pd.factorize(hashes)
        self.owners = arrays.offsets_to_segment_ids(
            np.searchsorted(self._starts, self._bounds)
        )

    @cached_property
    def terms(self) -> np.ndarray:
        """Hashes of each distinct word and its stems; 0 where the word is too short for a stem."""
        occurrences = np.zeros(len(self._hashes), np.intp)
        occurrences[self.codes] = np.arange(len(self.codes))
        starts = self._starts[occurrences]
        lengths = (self._ends - self._starts)[occurrences]
        terms = np.zeros((len(occurrences), 1 + len(STEM_BYTES)), np.uint64)
        terms[:, 0] = self._hashes
        for column, size in enumerate(STEM_BYTES, 1):
            eligible = np.flatnonzero(lengths >= size)
            terms[eligible, column] = ~arrays.hash_spans(
                self._data, starts[eligible], starts[eligible] + size
            )
        return terms.view(np.int64)

    def different_words(
        self, subset: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, ...]:
        """Return the distinct (text id, word code) pairs in `subset` as two arrays."""
        n_codes = max(1, len(self._hashes))
        return np.divmod(
            pd.unique(self.owners[subset] * n_codes + self.codes[subset]), n_codes
        )

    def have_any(self, words: str) -> np.ndarray:
        """Return a mask of the texts that contain any of the space-separated `words`."""
        in_lexicon = np.isin(self._hashes, _hash_words(words))
        return self._count(self.owners[in_lexicon[self.codes]]) > 0

    def features(self, lexicon: pd.Series) -> np.ndarray:
        """Compute `FEATURES` for each text, using the learned term weights in `lexicon`."""
        term_indices = lexicon.index.get_indexer(self.terms.ravel()).reshape(
            self.terms.shape
        )
        weights = np.append(lexicon.to_numpy(), 0.0)[term_indices].max(axis=1)
        seed_masks = [
            np.isin(self._hashes, _hash_words(words))
            for words in SEED_LEXICONS.values()
        ]
        learned_masks = [weights >= level for level in WEIGHT_LEVELS]
        n_words = np.maximum(self._count(self.owners), 1)

        columns = []
        for in_lexicon in seed_masks + learned_masks:
            hits = np.flatnonzero(in_lexicon[self.codes])
            n_distinct = self._count(self.different_words(hits)[0])
            columns += [self._count(self.owners[hits]) / n_words, n_distinct]
        is_toxic = weights > 0.5
        n_pronouns, n_targeted, proximity = self._second_person(
            np.any([*seed_masks, is_toxic], axis=0)
        )
        data, offsets = arrays.flatten_with_newlines(self._texts)
        style_rates = (
            arrays.count_byte_classes(data, offsets, _STYLE_TABLE)
            / np.diff(offsets)[:, None]
        )
        return np.column_stack(
            [
                *columns,
                self._strongest(weights),
                n_pronouns / n_words,
                n_targeted / n_words,
                proximity,
                *[counts / n_words for counts in self._obfuscations()],
                np.log(n_words),
                style_rates,
            ]
        )

    def _count(self, text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, minlength=len(self._texts))

    def _strongest(self, weights: np.ndarray) -> np.ndarray:
        """Return the `TOP_K_WORDS` highest weights among each text's distinct words."""
        text_ids, codes = self.different_words(
            np.flatnonzero((weights > 0)[self.codes])
        )
        order = np.lexsort((-weights[codes], text_ids))
        text_ids, codes = text_ids[order], codes[order]
        ranks = np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids)
        top_weights = np.zeros((len(self._texts), TOP_K_WORDS))
        in_top_k = ranks < TOP_K_WORDS
        top_weights[text_ids[in_top_k], ranks[in_top_k]] = weights[codes[in_top_k]]
        return top_weights

    def _second_person(
        self, is_abusive: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the second-person features of each text.

        Returns the number of second-person pronouns, the number of abusive words near one, and the
        inverse of the minimum distance between an abusive word and a pronoun.
        """
        pronouns = np.flatnonzero(
            np.isin(self._hashes, _hash_words(SECOND_PERSON))[self.codes]
        )
        hits = np.flatnonzero(is_abusive[self.codes])
        proximity = np.zeros(len(self._texts))
        distances = np.full(len(hits), np.inf)
        if len(pronouns):
            nearest = pronouns.take(
                np.searchsorted(pronouns, hits) + [[-1], [0]], mode="clip"
            )
            same_text = self.owners[nearest] == self.owners[hits]
            distances = np.where(
                same_text, np.maximum(abs(nearest - hits), 1), np.inf
            ).min(axis=0)
        np.maximum.at(proximity, self.owners[hits], 1 / distances)
        targeted_text_ids = self.owners[hits[distances <= PROXIMITY_WINDOW_WORDS]]
        return (
            self._count(self.owners[pronouns]),
            self._count(targeted_text_ids),
            proximity,
        )

    def _obfuscations(self) -> list[np.ndarray]:
        """Count each text's leetspeak characters and letters repeated three times in a row."""
        data = self._data
        is_triple = (
            self._letters[2:] & (data[2:] == data[1:-1]) & (data[2:] == data[:-2])
        )
        positions_by_type = self._disguised, np.flatnonzero(is_triple)
        return [
            np.diff(np.searchsorted(positions, self._bounds))
            for positions in positions_by_type
        ]
