"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration repartitions the edges evenly, and every task reduces its partition to star graphs
centred on the nodes with the lowest hash. Each node is then mapped to its lowest-hash centre across
all tasks, and the edges are relabelled. A constant fraction of the nodes is eliminated regardless
of graph shape, so the number of iterations is logarithmic even for one long chain. The number of
edges per task is bounded and the joins are salted, so nodes may have any degree.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from chartpulse.operators.joins import salted_join
from chartpulse.sources.workspace import materialize, scratch
from chartpulse.workers import ship_package

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given edges (a, b), return (node, component) for every node connected to another node.

    `component` is a representative node of the component. The result is materialized.
    """
    ship_package(edges.sparkSession)
    with scratch(edges.sparkSession) as store:
        mappings, edges = [], store(_tidy(edges))
        while (n_partitions := ceil(edges.count() / edges_per_task)) > 1:
            stars = store(
                _build_stars(edges.repartition(n_partitions, "a", "b"), len(mappings))
            )
            min_target = min_by("target", _node_priority("target", len(mappings)))
            mapping = store(stars.groupBy("node").agg(min_target.alias("target")))
            mappings.append(mapping)
            partly_relabelled = store(
                _relabel_nodes(stars.toDF("a", "b"), "b", "a", mapping)
            )
            edges = store(_tidy(_relabel_nodes(partly_relabelled, "a", "b", mapping)))
        # Compose in reverse to join the small late mappings first and the large early ones once.
        components = _build_stars(edges.coalesce(1), len(mappings))
        for mapping in reversed(mappings):
            components = _relabel_nodes(mapping, "target", "node", store(components))
        return materialize(components.toDF("node", "component"))


def find_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the lowest node id reachable from each node, for in-memory edges with 0-based ids."""
    parents = np.arange(n_nodes)
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[a] != parents[b]
        a = parents[a[roots_differ]]
        b = parents[b[roots_differ]]
    return parents


def _tidy(edges: DataFrame) -> DataFrame:
    ordered_df = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered_df.where(col("a") != col("b")).distinct()


def _node_priority(node_column: str, iteration: int) -> Column:
    return xxhash64(lit(iteration), node_column)


def _build_stars(edges: DataFrame, iteration: int) -> DataFrame:
    """Return (node, target), where `target` is the lowest-hash node reachable in the partition."""
    hashed_df = edges.select(
        "a", "b", *[_node_priority(end, iteration).alias(f"{end}_draw") for end in "ab"]
    )
    return hashed_df.mapInArrow(_build_local_stars, edges.toDF("node", "target").schema)


def _build_local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partition = list(batches)
    if not partition:
        return
    endpoints = pa.concat_arrays(
        [batch[end] for end in "ab" for batch in partition]
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priorities = np.empty(len(endpoints.dictionary), np.int64)
    priorities[codes] = np.concatenate(
        [batch[f"{end}_draw"] for end in "ab" for batch in partition]
    )
    priority_order = np.argsort(priorities)
    nodes = endpoints.dictionary.take(priority_order)
    targets = find_component_roots(
        len(nodes), *np.argsort(priority_order)[codes].reshape(2, -1)
    )
    yield pa.record_batch({"node": nodes, "target": nodes.take(targets)})


def _relabel_nodes(
    df: DataFrame, column: str, spread_by: str, mapping: DataFrame
) -> DataFrame:
    """Relabel the nodes in `column` using `mapping`, salting high-degree nodes by `spread_by`."""
    joined_df = salted_join(
        df, mapping.toDF(column, "_moved_to"), [column], spread_by=spread_by
    )
    return joined_df.withColumn(column, coalesce("_moved_to", column)).select(
        *df.columns
    )
