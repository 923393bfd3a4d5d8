"""Encode texts as token ids within a task, caching the encoding of each distinct word.

In DataFrames, ids are stored as bytes (little-endian unsigned 32-bit integers). Read them with
`np.frombuffer(ids, "<u4")`.
"""

import re
import secrets
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from chartpulse.llm import text_arrays as arrays

ID_TYPE = np.dtype("<u4")
MAX_CACHE_BYTES = 12 * 2**20

_PIECES_PER_CALL = 256
_PROBE_TEXT = "It's  a test,\r\n\n  naïve ΟΔΟΣ\u00a0 x1 2.4 _i_ \t'll 漢字 <|endoftext|> e\u0301 end \n"
# Latin and Cyrillic letters, whose normalisation never depends on adjacent letters.
_PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x180), *range(0x400, 0x460)]))
)
# Lookup table of UTF-8 lead bytes that never start a whitespace character.
_IS_NON_WHITESPACE = np.ones(256, bool)
_IS_NON_WHITESPACE[[*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False

EncodedBatch = tuple[np.ndarray, np.ndarray]
EncodeFn = Callable[[pa.Array], EncodedBatch]


def find_piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets that a word-by-word tokenizer never merges across.

    Texts are split between an ASCII letter and a following ASCII non-letter, and at the space
    before a word.
    """
    is_letter = arrays.is_ascii_letter(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    other_spaces = np.flatnonzero((data[:-1] == ord(" ")) & ~is_boundary[:-2])
    is_boundary[other_spaces] = _IS_NON_WHITESPACE[data[other_spaces + 1]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class CachingEncoder:
    """Wraps a function from texts to (ids, offsets) and calls it only for uncached pieces.

    The cache size is bounded. The oldest pieces are retained, as they include the frequent ones.
    """

    def __init__(self, encode: EncodeFn, max_remembered_bytes: int = MAX_CACHE_BYTES):
        self._encode = encode
        self._max_bytes = max_remembered_bytes
        self._pieces = pa.array([], pa.binary())
        self._ids = np.zeros(0, ID_TYPE)
        self._bounds = np.zeros(1, np.int64)
        # Sorted hashes of the cached pieces, and the cache index for each hash.
        self._hashes = np.zeros(0, np.uint64)
        self._numbers = np.zeros(0, np.int32)

    def __call__(self, texts: pa.Array) -> EncodedBatch:
        data, text_offsets = arrays.flat_values(texts)
        piece_offsets = find_piece_offsets(data, text_offsets)
        pieces = arrays.to_binary_array(data, piece_offsets).dictionary_encode()
        cache_indices = self._look_up(pieces.dictionary).take(pieces.indices.to_numpy())
        starts = self._bounds.take(cache_indices)
        counts = self._bounds[1:].take(cache_indices) - starts
        ids = self._ids.take(arrays.ranges(starts, counts))
        self._forget_surplus()
        return (
            ids,
            arrays.lengths_to_offsets(counts)[
                np.searchsorted(piece_offsets, text_offsets)
            ],
        )

    def _look_up(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct `pieces`, encoding and caching any new ones."""
        data, offsets = arrays.flat_values(pieces)
        hashes = arrays.hash_spans(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        cache_indices = np.zeros(len(pieces), np.intp)
        is_new = np.ones(len(pieces), bool)
        if len(self._pieces):
            cache_indices[order] = self._numbers.take(positions, mode="clip")
            is_new = np.asarray(pc.not_equal(self._pieces.take(cache_indices), pieces))[
                order
            ]
        if is_new.any():
            misses = order[is_new]
            positions = positions[is_new]
            cache_indices[np.sort(misses)] = len(self._pieces) + np.arange(len(misses))
            self._remember(pieces.take(np.sort(misses)))
            self._hashes = np.insert(self._hashes, positions, hashes[misses])
            self._numbers = np.insert(self._numbers, positions, cache_indices[misses])
        return cache_indices

    def _remember(self, pieces: pa.Array) -> None:
        ids, offsets = self._encode(pieces)
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._ids = np.concatenate([self._ids, ids])
        self._bounds = np.concatenate([self._bounds, self._bounds[-1] + offsets[1:]])

    def _forget_surplus(self) -> None:
        _, byte_offsets = arrays.flat_values(self._pieces)
        if byte_offsets[-1] > self._max_bytes:
            n_retained = (
                int(np.searchsorted(byte_offsets, 0.8 * self._max_bytes, "right")) - 1
            )
            self._pieces, self._bounds = (
                self._pieces[:n_retained],
                self._bounds[: n_retained + 1],
            )
            self._ids, is_retained = (
                self._ids[: self._bounds[-1]],
                self._numbers < n_retained,
            )
            self._hashes, self._numbers = (
                self._hashes[is_retained],
                self._numbers[is_retained],
            )


def as_strings(texts: pa.Array) -> list[str]:
    """Decode a string or binary array to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pandas()
    ]


class HuggingFaceEncoder:
    """Encoder backed by a `tokenizers` file. Special tokens are neither added nor recognised."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Per-call overhead is high, so pieces are batched, joined by an unguessable separator.
        self._mark = "".join(chr(0xF0000 + secrets.randbelow(0xFFFE)) for _ in range(4))
        self._tokenizer.add_tokens([AddedToken(self._mark, normalized=False)])
        self._spellings = self._learn_spellings()
        letters = "".join(map(chr, self._spellings)).replace(" ", "")
        self._is_plain_word = re.compile(f" ?[{letters}]+" if letters else "").fullmatch

    def encode_texts(self, texts: pa.Array) -> EncodedBatch:
        encoded = [np.array(self._ids_of(text), ID_TYPE) for text in as_strings(texts)]
        return np.concatenate(encoded), arrays.lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    def encode_pieces(self, pieces: pa.Array) -> EncodedBatch:
        """Encode many short texts, passing plain words directly to the tokenizer's model."""
        strings = np.array(as_strings(pieces), object)
        is_plain = np.fromiter(map(self._is_plain_word, strings), bool)
        chunks = chain(
            self._marked_words(strings[is_plain]),
            self._marked_others(strings[~is_plain]),
        )
        ids = np.fromiter(chain.from_iterable(chunks), ID_TYPE)
        ends = np.flatnonzero(ids == self._tokenizer.token_to_id(self._mark))
        input_order = np.argsort(np.argsort(~is_plain, kind="stable"))
        counts = (np.diff(ends, prepend=-1) - 1)[input_order]
        return ids[
            arrays.ranges(ends[input_order] - counts, counts)
        ], arrays.lengths_to_offsets(counts)

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _marked_words(self, words: np.ndarray) -> Iterator[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        sep = [self._tokenizer.token_to_id(self._mark)]
        for word in words:
            yield [
                token.id for token in tokenize(word.translate(self._spellings))
            ] + sep

    def _marked_others(self, pieces: np.ndarray) -> Iterator[list[int]]:
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            yield self._ids_of(
                self._mark.join([*pieces[start : start + _PIECES_PER_CALL], ""])
            )

    def _learn_spellings(self) -> dict[int, str]:
        """Map each plain letter, and a leading space, to its normalised, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer

        def pre_tokenize(text: str) -> list[str]:
            text = normalizer.normalize_str(text) if normalizer else text
            return (
                [word for word, _ in splitter.pre_tokenize_str(text)]
                if splitter
                else [text]
            )

        if pre_tokenize("a") != ["a"] or len(pre_tokenize(" a")) != 1:
            return {}
        translation_table = {ord(" "): pre_tokenize(" a")[0].removesuffix("a")}
        for letter in _PLAIN_LETTERS:
            replacement = "".join(pre_tokenize(letter))
            if replacement and pre_tokenize(f"a{letter}a") == [f"a{replacement}a"]:
                translation_table[ord(letter)] = replacement
        return translation_table


@lru_cache(maxsize=1)
def load_encoder(path: str) -> EncodeFn:
    """Load the encoder for a `tokenizers` file. Each worker caches it across tasks."""
    base_encoder = HuggingFaceEncoder(path)
    probe = pa.array([_PROBE_TEXT])
    caching_encoder = CachingEncoder(base_encoder.encode_pieces)
    # A tokenizer that adds a space to every text, or merges across words, needs whole texts.
    is_splittable = np.array_equal(
        caching_encoder(probe)[0], base_encoder.encode_texts(probe)[0]
    )
    return caching_encoder if is_splittable else base_encoder.encode_texts


def encode_with_eos(path: str, texts: pa.Array, eos_id: int) -> EncodedBatch:
    """Encode `texts` with the tokenizer at `path`, appending `eos_id` to each text."""
    ids, offsets = load_encoder(path)(texts)
    return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))
