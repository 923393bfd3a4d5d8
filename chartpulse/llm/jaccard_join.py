"""Exact Jaccard similarity self-join on word shingles, using parity sketches and prefix filtering.

Two similar sets differ in at most `slack` elements, so their word sketches differ in at most that
many words. The join applies this pigeonhole bound in four steps, with no false negatives:

1. Prune sets with more than `slack` sketch words that occur in no other set, as they cannot match.
   One aggregation eliminates most of a corpus. Identical sets are deduplicated from here on.
2. Bucket each remaining set by its `slack + 1` rarest words (its prefix). The rarest word shared by
   two similar sets is in both prefixes, so they share a bucket; common boilerplate is excluded.
3. Verify each bucket's pivot, its most representative member, against the other members. This
   connects most of a near-duplicate cluster of any size with about one comparison per member.
4. Compare bucket members that are still in different components by the Hamming distance of their
   bit sketches, in tiles of bounded size, and verify the few candidate pairs that pass.

Shingles are compared by 64-bit hashes.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    lpad,
    row_number,
    size,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from chartpulse.llm import text_arrays as arrays
from chartpulse.llm.corpus import document_key, filter_kept_documents, select_texts
from chartpulse.llm.parity_sketches import BandedSets, max_symmetric_difference
from chartpulse.llm.shingles import SHINGLE_WORDS, reduce_sets, build_shingle_sets
from chartpulse.llm.tasks import Batches, prepare_executors, small_batches
from chartpulse.llm.tiles import TILE_SIZE, iter_tile_matrices, build_tiles
from chartpulse.operators.components import connected_components
from chartpulse.operators.joins import bloom_semi_join, salted_join
from chartpulse.sources.workspace import (
    Store,
    materialize,
    scratch,
    short_lived_shuffles,
)

_SET_METADATA_SCHEMA = (
    "key struct<doc_id: bigint, text_hash: bigint>, n_shingles bigint, set_digest binary, "
    "views array<struct<view: bigint, slack: bigint>>"
)
_SKETCH_SCHEMA = (
    "node bigint, shingles binary, "
    "views array<struct<band: bigint, slack: bigint, words: array<bigint>, payload: binary>>"
)
_PAIR_SCHEMA = "a bigint, b bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their shingle sets have a Jaccard similarity of at least `percent`%."""

    percent: int = 80
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self):
        if not 50 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 51 to 100, and a shingle needs a word"
            )

    def sets_of(self, batch: pa.RecordBatch) -> BandedSets:
        return BandedSets(
            *build_shingle_sets(batch["text"], self.shingle_words), self.percent
        )


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components of the similarity graph.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in the
    component), `kept` (whether this is that document) and the document's `key`. A null, empty or
    blank text has no shingles and matches nothing. Duplicate rows get identical results. Null ids
    sort last, so `component_id` is null only if every id in the component is null. Empty input
    returns an empty result.
    """
    spark = documents.sparkSession
    prepare_executors(spark)
    corpus = select_texts(documents).select(document_key(), "text")
    with short_lived_shuffles(spark), scratch(spark) as store:
        set_metadata = materialize(
            corpus.mapInArrow(partial(_describe, similarity), _SET_METADATA_SCHEMA)
        )
        sets = store(_deduplicate_sets(set_metadata))
        candidate_nodes = store(_find_candidate_nodes(corpus, sets, similarity))
        sketches = store(_sketch_texts(corpus, candidate_nodes, similarity))
        components = _find_components(sketches, similarity.percent, tile_side, store)
        representatives = materialize(_get_representatives(sets, components))
    rows = set_metadata.select("key", "n_shingles", "set_digest", "_metadata.row_index")
    clustered = salted_join(
        rows, representatives, ["set_digest"], spread_by="row_index"
    )
    representative = coalesce("leader", "key")
    return clustered.select(
        "key.doc_id",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        (representative == col("key")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per cluster from `find_near_duplicates`, preserving all its columns."""
    return filter_kept_documents(documents, find_near_duplicates(documents, similarity))


def find_similar_pairs(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return every similar pair of distinct shingle sets as (doc_a, doc_b, jaccard).

    Each set is identified by its smallest document id, and `doc_a` is the smaller of the two. The
    pair count is quadratic in the size of a dense cluster; `find_near_duplicates` finds the
    clusters without enumerating all pairs.
    """
    spark = documents.sparkSession
    prepare_executors(spark)
    corpus = select_texts(documents).select(document_key(), "text")
    with short_lived_shuffles(spark), scratch(spark) as store:
        sets = store(
            _deduplicate_sets(
                corpus.mapInArrow(partial(_describe, similarity), _SET_METADATA_SCHEMA)
            )
        )
        candidate_nodes = store(_find_candidate_nodes(corpus, sets, similarity))
        sketches = store(_sketch_texts(corpus, candidate_nodes, similarity))
        members = store(_select_prefix_words(sketches)).withColumn("marked", lit(True))
        singletons = sketches.select("node", col("node").alias("component"))
        edges = store(
            _find_links_in_tiles(
                members, sketches, singletons, similarity.percent, tile_side, store
            )
        )
        for side, other_side in ("ab", "ba"):
            first_docs = sets.select(
                col("node").alias(side), col("first").alias(f"first_{side}")
            )
            edges = salted_join(edges, first_docs, [side], spread_by=other_side)
        doc_ids = [
            func("first_a", "first_b")["key"]["doc_id"] for func in (least, greatest)
        ]
        return materialize(
            edges.select(*doc_ids, "jaccard").toDF("doc_a", "doc_b", "jaccard")
        )


def _deduplicate_sets(set_metadata: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set, with its smallest text hash as the `node` id."""
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    return (
        set_metadata.where("n_shingles > 0")
        .groupBy("set_digest", "views")
        .agg(F.min("key.text_hash").alias("node"), F.min(sort_key).alias("first"))
    )


def _find_candidate_nodes(
    corpus: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes that may have a match: those with at most `slack` words unique to a view."""
    words = corpus.select("text").mapInArrow(
        partial(_extract_sketch_words, similarity), "word long, view long"
    )
    unique_word_counts = (
        words.groupBy("word")
        .agg(F.min("view").alias("view"), F.max("view").alias("last_view"))
        .where("view = last_view")
        .groupBy("view")
        .count()
    )
    views = sets.select("node", inline("views")).join(
        unique_word_counts, "view", "left"
    )
    return views.where(zeroifnull("count") <= col("slack")).select("node")


def _sketch_texts(
    corpus: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    prefiltered = bloom_semi_join(
        corpus.select(xxhash64("text").alias("node"), "text"), nodes, "node"
    )
    node_texts = prefiltered.dropDuplicates(["node"]).join(nodes, "node", "left_semi")
    return node_texts.mapInArrow(partial(_sketch_batches, similarity), _SKETCH_SCHEMA)


def _find_components(
    sketches: DataFrame, percent: int, tile_side: int, store: Store
) -> DataFrame:
    """Return (node, component) for every node with at least one edge."""
    prefix_words = store(_select_prefix_words(sketches))
    # Pivot on the set where the shared word ranks earliest, as it has the least unique content.
    pivot = F.min(struct("place", "node"))["node"].alias("pivot")
    pivots = (
        prefix_words.groupBy("word")
        .agg(pivot, count("*").alias("size"))
        .where("size > 1")
    )
    members = salted_join(prefix_words, pivots, ["word"], spread_by="node", how="inner")
    members = store(
        members.where("node != pivot").select("word", "band", "node", "pivot", "size")
    )
    pivot_pairs = store(members.select("node", "pivot").distinct().toDF("a", "b"))
    components = connected_components(_verify_pairs(pivot_pairs, sketches, percent))

    unresolved_members = store(
        _find_multi_component_buckets(members.where("size > 2"), components, store)
    )
    extra_edges = _find_links_in_tiles(
        unresolved_members, sketches, components, percent, tile_side, store
    )
    return connected_components(extra_edges.select("a", "b").union(components))


def _find_links_in_tiles(
    members: DataFrame,
    sketches: DataFrame,
    components: DataFrame,
    percent: int,
    tile_side: int,
    store: Store,
) -> DataFrame:
    """Find edges between each bucket's marked members and its members in other components."""
    member = struct("node", "band").alias("member")
    component_bytes = unhex(lpad(F.hex(coalesce("component", "node")), 16, "0"))
    payloads = (
        sketches.select("node", inline("views"))
        .join(components, "node", "left")
        .select(member, concat("payload", component_bytes).alias("payload"))
    )
    bucket_members = members.select(
        struct("word", "band").alias("bucket"), member, "marked"
    )
    candidates = build_tiles(bucket_members, payloads, tile_side).mapInArrow(
        partial(_generate_candidate_pairs, percent), _PAIR_SCHEMA
    )
    return _verify_pairs(store(candidates.distinct()), sketches, percent)


def _select_prefix_words(sketches: DataFrame) -> DataFrame:
    """Return the shared words among each view's `slack + 1` rarest, with their rank as `place`."""
    words = sketches.select("node", inline("views")).select(
        "node",
        "band",
        "slack",
        size("words").alias("width"),
        explode("words").alias("word"),
    )
    shared_words = words.groupBy("word").count().where("count > 1")
    frequency_window = Window.partitionBy("node", "band").orderBy(
        desc("count"), desc("word")
    )
    return (
        salted_join(words, shared_words, ["word"], spread_by="node", how="inner")
        .withColumn("place", col("width") - row_number().over(frequency_window))
        .where("place <= slack")
        .select("word", "band", "node", "place")
    )


def _find_multi_component_buckets(
    members: DataFrame, components: DataFrame, store: Store
) -> DataFrame:
    """Return the members of multi-component buckets, marking those outside the largest component."""
    member_components = store(
        members.join(components, "node", "left").select(
            "word", "band", "node", coalesce("component", "node").alias("component")
        )
    )
    largest_components = (
        member_components.groupBy("word", "component")
        .count()
        .groupBy("word")
        .agg(
            F.max(struct("count", "component")).alias("largest"),
            count("*").alias("parties"),
        )
        .where("parties > 1")
    )
    unresolved_members = salted_join(
        member_components, largest_components, ["word"], spread_by="node", how="inner"
    )
    is_outside_largest = col("component") != col("largest.component")
    return unresolved_members.select(
        "word", "band", "node", is_outside_largest.alias("marked")
    )


def _verify_pairs(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Keep the candidate pairs whose exact Jaccard similarity meets the threshold."""
    for side, other_side in ("ab", "ba"):
        shingles = sketches.select(
            col("node").alias(side), col("shingles").alias(f"of_{side}")
        )
        pairs = salted_join(pairs, shingles, [side], spread_by=other_side, how="inner")
    return pairs.mapInArrow(
        partial(_filter_similar_pairs, percent), f"{_PAIR_SCHEMA}, jaccard double"
    )


def _get_representatives(sets: DataFrame, components: DataFrame) -> DataFrame:
    """Map each set to the key of the first document in its component."""
    set_components = sets.select("set_digest", "node", "first").join(
        components, "node", "left"
    )
    set_components = set_components.withColumn(
        "component", coalesce("component", "node")
    )
    representatives = set_components.groupBy("component").agg(
        F.min("first")["key"].alias("leader")
    )
    joined = salted_join(
        set_components, representatives, ["component"], spread_by="node", how="inner"
    )
    return joined.select("set_digest", "leader")


def _group_views_by_set(sets: BandedSets, **fields: np.ndarray | pa.Array) -> pa.Array:
    """Group per-view values into one list of structs per set."""
    offsets = np.searchsorted(sets.views[0], np.arange(len(sets.bounds))).astype(
        np.int32
    )
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, structs)


def _describe(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for batch in small_batches(batches):
        sets = similarity.sets_of(batch)
        hash_arrays = sets.elements, arrays.mix64(sets.elements)
        digests = np.column_stack(
            [reduce_sets(np.add, hashes, sets.bounds) for hashes in hash_arrays]
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": sets.sizes,
                "set_digest": arrays.to_binary_array(
                    digests.ravel(), 2 * np.arange(len(batch) + 1)
                ),
                "views": _group_views_by_set(
                    sets, view=sets.view_ids(), slack=sets.slacks()
                ),
            }
        )


def _extract_sketch_words(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for batch in small_batches(batches):
        sets = similarity.sets_of(batch)
        words, non_empty, offsets = sets.word_sketches()
        view_ids = np.repeat(sets.view_ids(), np.diff(offsets))
        yield pa.record_batch({"word": words[non_empty], "view": view_ids[non_empty]})


def _sketch_batches(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Compute each text's sketches. A view's payload is its node id, set size and bit sketch."""
    for batch in small_batches(batches):
        sets = similarity.sets_of(batch)
        (set_indices, bands), (words, _, word_offsets) = (
            sets.views,
            sets.word_sketches(),
        )
        bits, offsets = sets.bit_sketches()
        headers = np.column_stack([batch["node"].to_numpy(), sets.sizes])[set_indices]
        payloads = np.insert(bits, np.repeat(offsets[:-1], 2), headers.ravel())
        views = _group_views_by_set(
            sets,
            band=bands,
            slack=sets.slacks(),
            words=pa.ListArray.from_arrays(word_offsets.astype(np.int32), words),
            payload=arrays.to_binary_array(
                payloads, offsets + 2 * np.arange(len(offsets))
            ),
        )
        shingles = arrays.to_binary_array(sets.elements, sets.bounds)
        yield pa.record_batch(
            {"node": batch["node"], "shingles": shingles, "views": views}
        )


def _generate_candidate_pairs(percent: int, batches: Batches) -> Batches:
    """Yield cross-component pairs whose bit sketches are within the Hamming distance bound.

    Each tile member is laid out as 64-bit integers: node id, set size, sketch, component id.
    """
    for batch in batches:
        pairs = [np.zeros((2, 0), np.int64)]
        for tile in iter_tile_matrices(batch):
            rows, columns = (side.view(np.int64).T for side in tile)
            rows = rows[:, :, None]
            columns = columns[:, None, :]
            distances = np.zeros((rows.shape[1], columns.shape[2]), np.int32)
            for row_bits, column_bits in zip(rows[2:-1], columns[2:-1]):
                distances += np.bitwise_count((row_bits ^ column_bits).view(np.uint64))
            within_bound = distances <= max_symmetric_difference(
                rows[1], columns[1], percent
            )
            i, j = np.nonzero(within_bound & (rows[-1] != columns[-1]))
            pairs.append(np.sort([rows[0, i, 0], columns[0, 0, j]], axis=0))
        yield pa.record_batch(list(np.concatenate(pairs, axis=1)), ["a", "b"])


def _filter_similar_pairs(percent: int, batches: Batches) -> Batches:
    for batch in batches:
        sides = [
            arrays.flat_values(batch[side], np.uint64) for side in ("of_a", "of_b")
        ]
        pairs = zip(*[np.split(elements, offsets[1:-1]) for elements, offsets in sides])
        intersection = np.array(
            [len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs]
        )
        union = sum(np.diff(offsets) for _, offsets in sides) - intersection
        scored = batch.select(["a", "b"]).append_column(
            "jaccard", pa.array(intersection / union)
        )
        yield scored.filter(100 * intersection >= percent * union)
