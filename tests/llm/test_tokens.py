"""Tests for token encoding, packing and storage, using reference tokenizers and round trips."""

from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, pre_tokenizers

from chartpulse.llm import byte_bpe, text_arrays, tokens
from chartpulse.llm.corpus import resolve_tokenizer_path
from chartpulse.llm.grammar import compress
from chartpulse.llm.packing import pack_documents
from chartpulse.llm.queries import (
    MULTILINGUAL_RANKS,
    PACKING_VOCABULARY,
    STORAGE_VOCABULARY,
)
from chartpulse.llm.token_files import TokenFolder
from tests.llm.corpora import (
    make_documents_df,
    edge_case_documents,
    generate_prose,
    count_by_columns,
)

ROWS = [*edge_case_documents(), *[(n, generate_prose(n, 37 * n)) for n in range(30)]]
_TRICKY = st.sampled_from(
    [*"aZs't .,\n\r\t1é\u0301\u00a0\x1c\x85\u2003\u3000Σ漢😀", "'ll", "  "]
)
TEXTS = st.lists(st.lists(_TRICKY, max_size=30).map("".join), min_size=1, max_size=8)


@cache
def library_encoder(name):
    if name.endswith(".tiktoken"):
        ranks = byte_bpe.read_ranks(resolve_tokenizer_path(name))
        encoding_kwargs = {"pat_str": byte_bpe.SPLIT_PATTERN, "special_tokens": {}}
        return tiktoken.Encoding(
            name, mergeable_ranks=ranks, **encoding_kwargs
        ).encode_ordinary
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def codec():
    return byte_bpe.DuckDBBpeCodec(
        byte_bpe.read_ranks(resolve_tokenizer_path(MULTILINGUAL_RANKS))
    )


def as_lists(ids, offsets):
    return [chunk.tolist() for chunk in np.split(ids, offsets[1:-1])]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [PACKING_VOCABULARY, STORAGE_VOCABULARY])
@settings(deadline=None, max_examples=200)
@given(texts=TEXTS)
def test_piecewise_encoding_matches_full_text_encoding(name, texts):
    encoded = tokens.load_encoder(resolve_tokenizer_path(name))(pa.array(texts))
    assert as_lists(*encoded) == [library_encoder(name)(text) for text in texts]


@pytest.mark.parametrize("name", [PACKING_VOCABULARY, STORAGE_VOCABULARY])
def test_unicode_word_encoding_matches_library(name):
    rng = np.random.default_rng(0)
    alphabet = [chr(codepoint) for codepoint in range(0x41, 0x500)]
    text = " ".join("".join(rng.choice(alphabet, 1 + n % 3)) for n in range(20_000))
    ids, _ = tokens.load_encoder(resolve_tokenizer_path(name))(pa.array([text]))
    assert ids.tolist() == library_encoder(name)(text)


def test_caching_encoder_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        text_arrays, "hash_spans", lambda data, starts, ends: 0 * ends.view("u8")
    )
    encode = tokens.CachingEncoder(text_arrays.flat_values)
    for text in ("one two", "two three one"):
        assert bytes(encode(pa.array([text]))[0].tolist()) == text.encode()


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_VOCABULARY))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "spaced.json"))
    ids, _ = tokens.load_encoder(path)(pa.array(["one,two"]))
    assert ids.tolist() == tokenizer.encode("one,two").ids


def test_cache_eviction_does_not_change_token_ids():
    encode = tokens.CachingEncoder(codec().encode, max_remembered_bytes=300)
    for seed in range(5):
        ids, _ = encode(pa.array([generate_prose(seed, 80)]))
        assert ids.tolist() == library_encoder(MULTILINGUAL_RANKS)(
            generate_prose(seed, 80)
        )


@settings(deadline=None)
@given(TEXTS)
def test_duckdb_codec_matches_tiktoken(texts):
    ids, offsets = codec().encode(pa.array(texts))
    assert as_lists(ids, offsets) == [
        library_encoder(MULTILINGUAL_RANKS)(text) for text in texts
    ]
    assert codec().decode(ids, offsets) == [text.encode() for text in texts]


def test_bpe_merges_leftmost_pair_on_ties():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"aa": 256,
        b"ab": 257,
        b"aaab": 258,
    }
    ids, _ = byte_bpe.DuckDBBpeCodec(ranks).encode(pa.array(["aaaaab", "aaa"]))
    assert ids.tolist() == [256, 258, 256, ord("a")]
    assert byte_bpe.merge_long_word(b"aaaaab", ranks) == [256, 258]


def test_decode_raises_on_unknown_token_id():
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codec().decode(np.array([5, 10**6], "<u4"), np.array([0, 2]))


def test_document_encode_decode_round_trip(spark):
    path = resolve_tokenizer_path(MULTILINGUAL_RANKS)
    encode = library_encoder(MULTILINGUAL_RANKS)
    encoded_df = byte_bpe.encode_documents(
        make_documents_df(spark, ROWS, partitions=1), path
    )
    expected = Counter((doc_id, as_bytes(encode(text or ""))) for doc_id, text in ROWS)
    assert count_by_columns(encoded_df, "doc_id", "ids") == expected
    decoded = count_by_columns(
        byte_bpe.decode_documents(encoded_df, path), "doc_id", "decoded"
    )
    assert decoded == Counter((doc_id, (text or "").encode()) for doc_id, text in ROWS)


def test_packing_assigns_each_token_to_one_power_of_two_sequence(spark):
    expected = Counter()
    for doc_id, text in ROWS:
        ids = [*library_encoder(PACKING_VOCABULARY)(text or ""), 9]
        start = 0
        while start < len(ids):
            length = min(256, 1 << (len(ids) - start).bit_length() - 1)
            expected[
                doc_id, start, length, len(ids), as_bytes(ids[start : start + length])
            ] += 1
            start += length
    path = resolve_tokenizer_path(PACKING_VOCABULARY)
    packed_df = pack_documents(
        make_documents_df(spark, ROWS), path, 9, max_length=256, batch_tokens=512
    )
    assert (
        count_by_columns(packed_df, "doc_id", "start", "length", "doc_tokens", "ids")
        == expected
    )

    sequence_ids, lengths, batches = zip(
        *sorted(count_by_columns(packed_df, "sequence_id", "length", "batch"))
    )
    assert list(sequence_ids) == list(range(expected.total()))
    assert list(lengths) == sorted(lengths, reverse=True)
    bucket_positions = [
        sequence_id - lengths.index(length)
        for sequence_id, length in enumerate(lengths)
    ]
    assert list(batches) == [
        position * length // 512 for position, length in zip(bucket_positions, lengths)
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=5), st.integers(0, 400)),
        max_size=12,
    ),
    st.sampled_from([0, 61_000, 70_000, 2**20]),
    st.data(),
)
def test_grammar_compression_round_trips_any_range(repeats, min_id, data):
    noise = np.random.default_rng(0).integers(
        0, 400, data.draw(st.sampled_from([0, 5_000]))
    )
    ids = (
        np.array(
            [*[n for pattern, count in repeats for n in pattern * count], *noise], "<u4"
        )
        + min_id
    )
    grammar = compress(ids)
    assert grammar.read(0, len(ids)).tolist() == ids.tolist()
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.read(start, stop).tolist() == ids[start:stop].tolist()


def test_repetitive_input_compresses_to_few_nested_rules():
    grammar = compress(np.tile(np.arange(50, dtype="<u4"), 2_000))
    assert len(grammar.sequence) + len(grammar.rules) < 100
    assert grammar.lengths.max() > 10_000


def test_token_folder_stores_all_ids_in_document_order(cluster_like, tmp_path):
    documents_df = make_documents_df(cluster_like, ROWS)
    path = resolve_tokenizer_path(STORAGE_VOCABULARY)
    TokenFolder(cluster_like, str(tmp_path)).write(
        documents_df, path, end_id=2, shard_bytes=9_000
    )
    folder = TokenFolder(cluster_like, str(tmp_path))
    encode = library_encoder(STORAGE_VOCABULARY)
    stored_rows = sorted(
        count_by_columns(folder.read_documents(), "start", "n_tokens", "doc_id", "ids")
    )
    starts, token_counts, doc_ids, ids = zip(*stored_rows)
    expected = Counter(
        (doc_id, as_bytes([*encode(text or ""), 2])) for doc_id, text in ROWS
    )
    assert Counter(zip(doc_ids, ids)) == expected
    assert list(doc_ids) == [None, None, *sorted(n for n, _ in ROWS if n is not None)]
    assert list(starts) == [0, *np.cumsum(token_counts[:-1])]
    assert [4 * count for count in token_counts] == [len(id_bytes) for id_bytes in ids]

    chunks = sorted(count_by_columns(folder.read_range(15_000, 30_000), "start", "ids"))
    assert len(chunks) > 1
    assert (
        b"".join(chunk for _, chunk in chunks) == b"".join(ids)[4 * 15_000 : 4 * 30_000]
    )
    with pytest.raises(AnalysisException, match="already exists"):
        folder.write(documents_df, path, end_id=2)
