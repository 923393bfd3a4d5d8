"""Near-duplicate embedding detection using multiprobe cross-polytope LSH and exact verification.

Identical vectors are deduplicated first. Each vector is then indexed in one bucket per hash table
and probes a few more. Query and indexed vectors are compared in bounded-size tiles, using cosine
similarity in double precision. A pair that collides in several tables is counted only in the first,
which each tile determines from the two vectors' codes. Tiles can therefore emit link counts and a
spanning forest instead of pairs, so a dense cluster costs matrix multiplications distributed across
all tasks rather than a quadratic shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import FloatType

from chartpulse.llm.cross_polytope import (
    MIN_DIMENSIONS,
    CrossPolytopeLSH,
    normalise_vectors,
)
from chartpulse.llm.tasks import Batches, prepare_executors
from chartpulse.llm.text_arrays import to_binary_array
from chartpulse.llm.tiles import TILE_SIZE, iter_tile_matrices, build_tiles
from chartpulse.operators.components import connected_components, find_component_roots
from chartpulse.operators.joins import salted_join
from chartpulse.sources.workspace import materialize, scratch, short_lived_shuffles

_COORDINATES_PER_CHUNK = 2**20


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    lsh: CrossPolytopeLSH = CrossPolytopeLSH(),
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Link (vec_id, embedding, label) rows with equal labels and similarity >= `min_cosine`.

    Returns one row per input row: `vec_id`, `n_links` (number of other directly linked rows),
    `component_id` (the smallest id in the connected component) and `kept` (whether that equals
    `vec_id`). There are no false positives. At a cosine similarity of 0.98, the default LSH misses
    fewer than 1 in 10,000 links with 64 dimensions, and fewer than 1 in 1,000 with 768.

    A row has no links if its label is null, or its vector is null, empty, zero, or has a null or
    non-finite element. Vectors of different dimensions are never linked. Duplicate rows link to
    each other, `component_id` is null only if every id in the component is null, other columns are
    ignored, and empty input returns an empty result.
    """
    spark = embeddings.sparkSession
    prepare_executors(spark)
    is_float32 = embeddings.schema["embedding"].dataType.elementType == FloatType()
    search = _Search(lsh, min_cosine, np.dtype("<f4" if is_float32 else "<f8"))
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    df = embeddings.select("vec_id", "label", vector.alias("embedding"))
    df = df.withColumn("fingerprint", _fingerprint())

    with short_lived_shuffles(spark), scratch(spark) as store:
        nodes = store(_build_hashed_nodes(df, search))
        payloads = nodes.select(col("node").alias("member"), "payload")
        tiles = build_tiles(_assign_buckets(nodes, lsh), payloads, tile_side)
        tile_results = store(
            tiles.mapInArrow(search.verify, "node long, root long, links long")
        )
        link_results = materialize(_aggregate_link_results(nodes, tile_results))
    salt_source = struct("vec_id", spark_partition_id()).alias("origin")
    df = df.select("vec_id", "fingerprint", salt_source)
    joined = salted_join(df, link_results, ["fingerprint"], spread_by="origin")
    component_id = coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _fingerprint() -> Column:
    """Return a 128-bit hash of the label and embedding."""
    return struct(
        *[xxhash64(lit(salt), "label", "embedding").alias(salt) for salt in "ab"]
    )


def _build_hashed_nodes(embeddings: DataFrame, search: "_Search") -> DataFrame:
    """Return one node per distinct valid (label, vector), with LSH `codes` and a tile `payload`."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    nodes = (
        embeddings.where(col("label").isNotNull() & is_finite & is_nonzero)
        .groupBy("fingerprint", "label", "embedding")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    new_columns = {
        "codes": lit(None).cast("array<int>"),
        "payload": lit(None).cast("binary"),
    }
    return nodes.mapInArrow(
        search.encode, nodes.drop("embedding").withColumns(new_columns).schema
    )


def _assign_buckets(nodes: DataFrame, lsh: CrossPolytopeLSH) -> DataFrame:
    """Explode each vector into one row per probe, with `marked` set for its primary buckets."""
    length = F.length("payload").alias("length")
    probes = nodes.select(
        "node", "label", length, posexplode("codes").alias("probe", "code")
    )
    table = floor(col("probe") / lsh.probes).alias("table")
    return probes.select(
        struct(table, "code", "label", "length").alias("bucket"),
        col("node").alias("member"),
        (col("probe") % lsh.probes == 0).alias("marked"),
    )


def _aggregate_link_results(nodes: DataFrame, tile_results: DataFrame) -> DataFrame:
    """Compute `n_links` and `component_id` for each fingerprint."""
    components = connected_components(
        tile_results.select("node", "root").toDF("a", "b")
    )
    min_ids = (
        nodes.join(components, "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("id"))
    )
    component_ids = salted_join(components, min_ids, ["component"], spread_by="node")
    link_counts = tile_results.groupBy("node").agg(F.sum("links").alias("links"))
    return (
        nodes.join(component_ids, "node", "left")
        .join(link_counts, "node", "left")
        .select(
            "fingerprint",
            (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
            coalesce("id", "first_id").alias("component_id"),
        )
    )


@dataclass(frozen=True)
class _Search:
    """The hashing and verification steps, which run in Python workers via `mapInArrow`."""

    hashing: CrossPolytopeLSH
    min_cosine: float
    number: np.dtype

    def _payload(self, dimensions: int) -> np.dtype:
        codes_field = "codes", "<i4", (self.hashing.tables, self.hashing.probes)
        vector_field = "vector", self.number, (dimensions,)
        return np.dtype([("node", "<i8"), ("copies", "<i8"), codes_field, vector_field])

    def encode(self, batches: Batches) -> Batches:
        rotations = self.hashing.tables * self.hashing.hashes
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                same_length_batch = batch.filter(lengths == length)
                chunk_size = max(
                    1,
                    _COORDINATES_PER_CHUNK // (rotations * max(length, MIN_DIMENSIONS)),
                )
                for start in range(0, len(same_length_batch), chunk_size):
                    yield self._encode_alike(
                        same_length_batch.slice(start, chunk_size), length
                    )

    def _encode_alike(self, nodes: pa.RecordBatch, dimensions: int) -> pa.RecordBatch:
        packed = np.zeros(len(nodes), self._payload(dimensions))
        offsets = np.arange(len(nodes) + 1)
        packed["node"], packed["copies"] = nodes["node"], nodes["copies"]
        packed["vector"] = (
            nodes["embedding"].flatten().to_numpy().reshape(len(nodes), -1)
        )
        packed["codes"] = self.hashing.codes(packed["vector"])
        code_offsets = (offsets * packed["codes"][0].size).astype(np.int32)
        return (
            nodes.drop_columns("embedding")
            .append_column(
                "codes", pa.ListArray.from_arrays(code_offsets, packed["codes"].ravel())
            )
            .append_column(
                "payload",
                to_binary_array(packed.view(np.uint8), offsets * packed.itemsize),
            )
        )

    def verify(self, batches: Batches) -> Batches:
        header_bytes = self._payload(0).itemsize
        for batch in batches:
            results = [np.zeros((3, 0), np.int64)]
            tables = batch["bucket"].field("table").to_pylist()
            for table, tile in zip(tables, iter_tile_matrices(batch)):
                dtype = self._payload(
                    (tile[0].shape[1] - header_bytes) // self.number.itemsize
                )
                queries, indexed = (side.view(dtype)[:, 0] for side in tile)
                i, j = self._links_first_met_in(table, queries, indexed)
                if len(i):
                    results.append(_summarise_links(queries, indexed, i, j))
            yield pa.record_batch(
                list(np.concatenate(results, axis=1)), ["node", "root", "links"]
            )

    def _links_first_met_in(
        self, table: int, queries: np.ndarray, indexed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of similar pairs, excluding those counted by another tile."""
        cosines = (
            normalise_vectors(queries["vector"])
            @ normalise_vectors(indexed["vector"]).T
        )
        i, j = np.nonzero(cosines >= self.min_cosine)
        query_codes = queries["codes"]
        indexed_codes = indexed["codes"]
        # If each vector probes the other's bucket, the pair appears twice in this table; keep one.
        is_mutual = (indexed_codes[j, table] == query_codes[i, table, :1]).any(axis=1)
        is_first = ~is_mutual | (queries["node"][i] < indexed["node"][j])
        for earlier_table in range(table):
            i, j = i[is_first], j[is_first]
            if not len(i):
                return i, j
            a = query_codes[i, earlier_table]
            b = indexed_codes[j, earlier_table]
            is_first = ~((a == b[:, :1]) | (b == a[:, :1])).any(axis=1)
        return i[is_first], j[is_first]


def _summarise_links(
    queries: np.ndarray, indexed: np.ndarray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Return the node id, component root and linked row count for each node in the pairs."""
    nodes, node_indices = np.unique(
        np.append(queries["node"], indexed["node"]), return_inverse=True
    )
    a = node_indices[i]
    b = node_indices[len(queries) + j]
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, a, indexed["copies"][j])
    np.add.at(link_counts, b, queries["copies"][i])
    return np.stack(
        [nodes, nodes[find_component_roots(len(nodes), a, b)], link_counts]
    )[:, link_counts > 0]
