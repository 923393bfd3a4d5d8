"""Test cross-polytope LSH deduplication against brute-force cosine similarity."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from chartpulse.llm.cross_polytope import (
    CrossPolytopeLSH,
    hadamard_transform,
    normalise_vectors,
)
from chartpulse.llm.embedding_duplicates import find_near_duplicate_vectors
from tests.llm.corpora import connected_components, count_by_columns


def make_embeddings_df(spark, rows):
    ids, vectors, labels = zip(*rows)
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
        "label": pa.array(labels, pa.int32()),
        **dict.fromkeys(
            ["node", "fingerprint", "n_links", "kept"], ["clash"] * len(rows)
        ),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def brute_force_cosine_dedup(rows):
    def to_unit_vector(vector, label):
        values = np.array(vector or [0], np.float32).astype(float)
        is_valid = label is not None and np.isfinite(values).all() and values.any()
        return values / np.linalg.norm(values) if is_valid else None

    unit_vectors = [to_unit_vector(vector, label) for _, vector, label in rows]
    blocking_keys = [
        None if unit is None else (row[2], len(unit))
        for row, unit in zip(rows, unit_vectors)
    ]
    edges = [
        (a, b)
        for a in range(len(rows))
        for b in range(a)
        if blocking_keys[a]
        and blocking_keys[a] == blocking_keys[b]
        and unit_vectors[a] @ unit_vectors[b] >= 0.98
    ]
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = [
        min({rows[n][0] for n in component} - {None}, default=None)
        for component in connected_components(len(rows), edges)
    ]
    ids = [row[0] for row in rows]
    return Counter(
        (vec_id, degrees[n], component_ids[n], vec_id == component_ids[n])
        for n, vec_id in enumerate(ids)
    )


def test_degrees_and_components_match_brute_force(cluster_like):
    rng, vectors = np.random.default_rng(1), []
    for size, noise in [(150, 0.14), (30, 0.03), (20, 0.16), (2, 0.1), (80, 5)]:
        vectors += (rng.normal(size=48) + noise * rng.normal(size=(size, 48))).tolist()
    arc_vectors = [[np.cos(angle), np.sin(angle)] for angle in np.arange(12) * 0.19]
    rows = [(n, vector, int(n % 7 == 0)) for n, vector in enumerate(vectors)]
    rows += [
        (500 + n, vector, 0) for n, vector in enumerate(arc_vectors + [vectors[1]] * 40)
    ]
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, np.nan], [1.0, np.inf]]
    rows += [(600 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (700, vectors[1], None),
        (701, vectors[1], None),
        (None, vectors[2], 0),
        rows[3],
    ]
    rows += [
        (702, [3e38, 3e38, 0.0], 0),
        (703, [1e-40, 1e-40, 0.0], 0),
        (None, None, None),
    ]
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(cluster_like, rows), tile_side=32
    )
    assert count_by_columns(
        result_df, "vec_id", "n_links", "component_id", "kept"
    ) == brute_force_cosine_dedup(rows)


@pytest.mark.parametrize("dimensions", [8, 64, 100])
def test_lsh_has_high_recall_at_threshold_and_few_false_positives(dimensions):
    rng = np.random.default_rng(dimensions)
    lsh = CrossPolytopeLSH()
    vectors, orthogonal = (
        normalise_vectors(rng.normal(size=(1000, dimensions))) for _ in range(2)
    )
    orthogonal = normalise_vectors(
        orthogonal - vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    )

    def collision_rate(other_vectors):
        a = lsh.codes(vectors)
        b = lsh.codes(other_vectors)
        return ((a == b[..., :1]) | (b == a[..., :1])).any(axis=(1, 2)).mean()

    assert collision_rate(0.98 * vectors + np.sqrt(1 - 0.98**2) * orthogonal) >= 0.999
    assert collision_rate(orthogonal) <= 0.002


def test_hadamard_transform_is_orthogonal_with_equal_magnitude_entries():
    matrix = hadamard_transform(np.eye(16))
    assert np.allclose(matrix @ matrix.T, np.eye(16)) and np.allclose(
        np.abs(matrix), 0.25
    )
