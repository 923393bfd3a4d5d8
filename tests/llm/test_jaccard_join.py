"""Test the parity-sketch Jaccard join against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartpulse.llm.jaccard_join import (
    SimilarityConfig,
    find_near_duplicates,
    find_similar_pairs,
)
from chartpulse.llm.parity_sketches import BandedSets
from chartpulse.llm.queries import near_copies
from chartpulse.llm.shingles import build_shingle_sets
from chartpulse.llm.statements import NEAR_COPIES_SQL
from chartpulse.llm.text_arrays import lengths_to_offsets, mix64
from tests.llm.corpora import (
    run_duckdb_query,
    make_documents_df,
    connected_components,
    edge_case_documents,
    generate_prose,
    count_by_columns,
)
from tests.support import assert_same_table


def get_shingles(text, width=5):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_jaccard_join(rows, threshold_pct):
    sets = [get_shingles(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and 100 * overlap >= threshold_pct * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    member_ids = [
        {rows[n][0] for n in component} - {None}
        for component in connected_components(len(rows), edges)
    ]
    return Counter(
        (row[0], len(shingles), min(ids, default=None))
        for row, shingles, ids in zip(rows, sets, member_ids)
    )


def generate_near_duplicates():
    """Generate clusters and chains of edited texts of varied size, above and below the threshold."""
    rng, texts = random.Random(5), []
    for num_words, num_copies in [
        (9, 8),
        (14, 10),
        (20, 10),
        (36, 20),
        (68, 25),
        (132, 90),
        (520, 20),
    ]:
        variants = [generate_prose(num_words, num_words).split()]
        for _ in range(num_copies):
            words = list(rng.choice([variants[0], rng.choice(variants)]))
            for _ in range(rng.randint(1, 1 + num_words // 30)):
                position = rng.choice([0, len(words), rng.randrange(len(words))])
                inserted = generate_prose(rng.random(), rng.randint(0, 3)).split()
                words[position : position + rng.randint(0, 2)] = inserted
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [
        generate_prose("boilerplate", 60) + " " + generate_prose(n, n)
        for n in range(1, 40)
    ]
    return [*enumerate(rng.sample(texts, len(texts)))]


def numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


@pytest.mark.parametrize("percent", [80, 60])
def test_near_duplicates_match_brute_force(cluster_like, percent):
    # Sharing 64 of 80 shingles across a band boundary gives exactly 0.8; 64 of 81 is just below.
    boundary_texts = [
        numbered_words(0, 68),
        numbered_words(0, 84),
        numbered_words(100, 168),
        numbered_words(100, 185),
        "two words",
    ]
    rows = [
        *generate_near_duplicates(),
        *edge_case_documents(),
        *enumerate(boundary_texts, 1000),
    ]
    rows += [(2000 + n, "the same hot text over and over") for n in range(100)]
    rows += [(3000, generate_prose("long", 24_000))]
    result_df = find_near_duplicates(
        make_documents_df(cluster_like, rows), SimilarityConfig(percent), tile_side=8
    )
    assert count_by_columns(
        result_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_jaccard_join(rows, percent)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = [*generate_near_duplicates(), (1000, None), (1001, "")]
    first_id_by_set = {}
    for doc_id, text in rows:
        first_id_by_set.setdefault(frozenset(get_shingles(text)), doc_id)
    expected = Counter(
        (first_id_by_set[a], first_id_by_set[b], len(a & b) / len(a | b))
        for a, b in combinations(first_id_by_set, 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    )
    pairs_df = find_similar_pairs(make_documents_df(spark, rows), tile_side=16)
    assert count_by_columns(pairs_df, "doc_a", "doc_b", "jaccard") == expected


def test_report_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(sample_dir, NEAR_COPIES_SQL)
    assert_same_table(near_copies(spark, sample_dir).toArrow(), expected)


@settings(deadline=None)
@given(st.lists(st.text("aAbÉé\x00 \n\x0b\u00a0", max_size=60), min_size=2, max_size=4))
def test_shingle_hashing_preserves_set_sizes_and_overlap(texts):
    hashes, offsets = build_shingle_sets(pa.array(texts))
    hashed_sets = [set(hashes[start:end]) for start, end in zip(offsets, offsets[1:])]
    reference_sets = [get_shingles(text) for text in texts]
    assert np.diff(offsets).tolist() == [len(shingles) for shingles in reference_sets]
    assert len(hashed_sets[0] & hashed_sets[1]) == len(
        reference_sets[0] & reference_sets[1]
    )


@settings(deadline=None)
@given(st.integers(1, 600), st.integers(0, 60), st.integers(0, 60))
def test_similar_sets_share_a_band_with_bounded_sketch_distance(shared, only_a, only_b):
    elements = mix64(np.arange(1, 1 + only_a + shared + only_b, dtype=np.uint64))
    a = elements[: only_a + shared]
    b = elements[only_a:]
    sets = BandedSets(
        np.concatenate([a, b]), lengths_to_offsets([len(a), len(b)]), percent=80
    )
    _, band_limits = sets.views
    same_band_pairs = [
        pair
        for pair in combinations(range(len(band_limits)), 2)
        if len(set(band_limits[[*pair]])) == 1
    ]
    (words, _, word_offsets), (bits, bit_offsets) = (
        sets.word_sketches(),
        sets.bit_sketches(),
    )
    words = np.split(words, word_offsets[1:])
    bits = np.split(bits.view(np.uint64), bit_offsets[1:])
    for left, right in same_band_pairs:
        assert (words[left] != words[right]).sum() <= only_a + only_b
        assert np.bitwise_count(bits[left] ^ bits[right]).sum() <= only_a + only_b
    if 100 * shared >= 80 * len(elements):
        assert any(
            sets.slacks()[[*pair]].min() >= only_a + only_b for pair in same_band_pairs
        )
    assert (np.diff(word_offsets) > sets.slacks()).all()
