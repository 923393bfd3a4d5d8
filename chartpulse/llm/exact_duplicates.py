"""Exact deduplication by tree-merging sorted digest runs, using only DataFrame operations.

Each input partition is reduced to a run: one entry per distinct text, sorted by digest. Runs are
merged along a binomial tree of radix `fan_in`: in round r, partition p sends its run to partition
p - p mod fan_in^r, which retains only the top-ranked document for each text. Each merge is split
across tasks by digest prefix, so the root is as parallel as the leaves. A merge combines at most
`fan_in` entries per text, regardless of how many duplicates it has. The selected documents are then
propagated back down the same tree.

Entries are merged only if both the digest and an independent secondary hash (`witness`) match.
Finally, every dropped text is compared with the retained one to detect hash collisions. Only the
texts in that comparison are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    substring,
    unhex,
    xxhash64,
)

from chartpulse.llm.corpus import document_key, filter_kept_documents, select_texts
from chartpulse.operators.joins import bloom_semi_join
from chartpulse.sources.workspace import (
    Store,
    materialize,
    scratch,
    short_lived_shuffles,
)

WHITESPACE = r"[\x20\x09-\x0D]+"
DEFAULT_FAN_IN = 16

_DEDUP_KEYS = ["digest", "witness"]


class DigestCollisionError(RuntimeError):
    """Raised when distinct texts share a digest and secondary hash, which would cause data loss."""


def find_exact_duplicates(
    documents: DataFrame, ignore_pattern: str = WHITESPACE, fan_in: int = DEFAULT_FAN_IN
) -> DataFrame:
    """Group documents whose texts are identical after removing all matches of `ignore_pattern`.

    Returns one row per input row: `doc_id`, `keep_id`, `group_size`, `kept`, `digest` (SHA-256 of
    the normalised text, as bytes) and the document's `key`. The row with the most code points in
    its original text is retained, with ties broken by smallest id, nulls last. Null, empty and
    blank texts form one group. Duplicate rows all count towards `group_size`, and exactly one row
    per group is `kept`. Empty input returns an empty result.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    normalised = select_texts(documents).select(
        document_key(),
        length("text").alias("code_points"),
        regexp_replace("text", ignore_pattern, "").alias("text"),
    )
    with short_lived_shuffles(documents.sparkSession):
        entries = materialize(_build_entries(normalised))
        with scratch(documents.sparkSession) as store:
            groups = materialize(
                _propagate_to_leaves(_build_merge_tree(entries, fan_in, store), fan_in)
            )
        _check_digest_collisions(
            normalised, entries.join(groups, ["holder", *_DEDUP_KEYS], "left_semi")
        )
    canonical_doc = coalesce("winner", "best")
    return entries.join(groups, ["holder", *_DEDUP_KEYS], "left").select(
        "key.doc_id",
        canonical_doc["doc_id"].alias("keep_id"),
        coalesce("group_size", "copies").alias("group_size"),
        (canonical_doc["row"] == col("best.row")).alias("kept"),
        "digest",
        "key",
    )


def drop_exact_duplicates(
    documents: DataFrame, ignore_pattern: str = WHITESPACE
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` flags as `kept`, with all their columns."""
    return filter_kept_documents(
        documents, find_exact_duplicates(documents, ignore_pattern)
    )


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _witness(text: Column) -> Column:
    return xxhash64(octet_length(text), text)


def _build_entries(normalised: DataFrame) -> DataFrame:
    """Build one entry per document, with ascending sort key `best` and leaf partition `holder`."""
    sort_key = struct(
        (-col("code_points")).alias("shortness"),
        col("key.doc_id").isNull().alias("unnamed"),
        col("key.doc_id"),
        monotonically_increasing_id().alias("row"),
    )
    return normalised.select(
        spark_partition_id().cast("bigint").alias("holder"),
        _digest(col("text")).alias("digest"),
        _witness(col("text")).alias("witness"),
        sort_key.alias("best"),
        lit(1).cast("bigint").alias("copies"),
        "key",
    )


def _target_partition(span: int) -> Column:
    """Return the partition that holds the merged run of `span` adjacent partitions."""
    return col("holder") - col("holder") % span


def _deduplicate_entries(entries: DataFrame, *run_keys: str) -> DataFrame:
    """Keep one entry per text and run. Spark uses a sort-based aggregate, so runs are sorted."""
    grouped = entries.groupBy(*run_keys, *_DEDUP_KEYS)
    return grouped.agg(F.min("best").alias("best"), F.sum("copies").alias("copies"))


def _build_merge_tree(entries: DataFrame, fan_in: int, store: Store) -> list[DataFrame]:
    """Materialize and return the runs at each tree level, from the leaves to the root."""
    num_leaves = (entries.agg(F.max("holder")).first()[0] or 0) + 1
    levels = [store(_deduplicate_entries(entries, "holder"))]
    span = 1
    while span < num_leaves:
        span *= fan_in
        # Use at least 256 slices per leaf in the subtree, so slice size doesn't grow with run size.
        digest_prefix = substring("digest", 1, 2 + span.bit_length() // 8)
        repartitioned = (
            levels[-1]
            .withColumns({"holder": _target_partition(span), "slice": digest_prefix})
            .repartition("holder", "slice")
        )
        levels.append(
            store(_deduplicate_entries(repartitioned, "holder", "slice").drop("slice"))
        )
    return levels


def _propagate_to_leaves(levels: list[DataFrame], fan_in: int) -> DataFrame:
    """Propagate each duplicate group's `winner` and `group_size` to the leaves containing it."""
    result_columns = [col("best").alias("winner"), col("copies").alias("group_size")]
    groups = (
        levels[-1].where("copies > 1").select("holder", *_DEDUP_KEYS, *result_columns)
    )
    for level in reversed(range(len(levels) - 1)):
        parent = _target_partition(fan_in ** (level + 1)).alias("parent")
        child_entries = levels[level].select("holder", parent, *_DEDUP_KEYS)
        parent_groups = groups.withColumnRenamed("holder", "parent")
        groups = child_entries.join(parent_groups, ["parent", *_DEDUP_KEYS]).drop(
            "parent"
        )
    return groups


def _check_digest_collisions(normalised: DataFrame, duplicates: DataFrame) -> None:
    """Raise `DigestCollisionError` if entries grouped as duplicates have different texts."""
    distinct_texts = (
        bloom_semi_join(normalised, duplicates, "key").select("text").distinct()
    )
    text = col("text")
    collision = (
        distinct_texts.groupBy(_digest(text), _witness(text))
        .count()
        .where("count > 1")
        .first()
    )
    if collision:
        raise DigestCollisionError(
            f"different texts share the digest {bytes(collision[0]).hex()}"
        )
