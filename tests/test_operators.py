"""Test that the generic operators match plain Python results and spread hot keys across tasks."""

import random
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id, when

from chartpulse.operators import joins
from chartpulse.operators.components import connected_components
from chartpulse.operators.groups import with_group_aggregates
from chartpulse.operators.intervals import blocks_covering, blocks_containing
from chartpulse.operators.keys import (
    null_safe_anti_join,
    get_distinct_new_rows,
    with_surrogate_keys,
)
from chartpulse.operators.picks import first_per_key, last_per_key
from chartpulse.operators.ranges import RANGE_COLUMN, partition_by_range
from chartpulse.operators.ranking import with_global_row_number, top_n_per_group
from chartpulse.operators.timelines import (
    Timeline,
    previous_max,
    latest,
    collapse_runs,
    total,
)
from chartpulse.sources.workspace import cached, materialize
from tests.support import collect_sorted_rows


@pytest.fixture
def readings():
    """Return (key, step, value) rows ordered by step, about half of them with the key 'hot'."""
    rng = random.Random(3)
    keys = ["hot"] * 5 + [None, "", "a", "b", "c"]
    return [
        (rng.choice(keys), step, rng.choice([None, -1, 1, 1, 1, step]))
        for step in range(400)
    ]


@pytest.fixture
def table(cluster_like, readings):
    shuffled = random.Random(4).sample(readings, len(readings))
    return cluster_like.createDataFrame(shuffled, "key string, step int, value int")


def group_by_key(readings):
    groups = defaultdict(list)
    for row in readings:
        groups[row[0]].append(row)
    return groups


def test_look_back_aggregates_across_range_boundaries(table, readings):
    value = col("value")
    timeline = Timeline.of(table, ["key"], ["step"])
    result_df = timeline.look_back(
        peak=previous_max(value), sum=total(value), last=latest(value)
    ).rows
    values_by_key, expected = defaultdict(list), []
    for key, step, value in readings:
        preceding = values_by_key[key]
        expected.append(
            (
                step,
                max(preceding, default=None),
                sum(preceding),
                (preceding or [None])[-1],
            )
        )
        preceding += [] if value is None else [value]
    assert collect_sorted_rows(result_df, "step", "peak", "sum", "last") == expected
    assert (
        len(
            collect_sorted_rows(
                timeline.rows.where("key = 'hot'").select(RANGE_COLUMN).distinct()
            )
        )
        > 1
    )


def test_runs_are_merged_across_range_boundaries(table, readings):
    segments_df = collapse_runs(table.dropna(), "key", ["step"], "value").rows
    non_null_rows = [row for row in readings if None not in row]
    run_starts = [
        (key, next(run)[1], value)
        for key, rows in group_by_key(non_null_rows).items()
        for value, run in groupby(rows, lambda row: row[2])
    ]
    assert collect_sorted_rows(
        segments_df.where("is_new = 1"), "key", "step", "value"
    ) == sorted(run_starts)
    assert collect_sorted_rows(segments_df.agg(F.sum("rows"))) == [
        (len(non_null_rows),)
    ]


def test_run_spanning_multiple_ranges_has_one_start(cluster_like):
    constant_df = cluster_like.range(500).select(
        lit("k").alias("key"), "id", lit(7).alias("value")
    )
    segments = collect_sorted_rows(
        collapse_runs(constant_df, "key", ["id"], "value").rows, "id", "is_new"
    )
    assert len(segments) > 1
    assert [is_new for _, is_new in segments] == [1] + [0] * (len(segments) - 1)


def test_runs_count_duplicates_once_across_range_boundaries(cluster_like):
    step = when(col("id") < 40, col("id")).otherwise(25)
    df = cluster_like.range(0, 4_000, numPartitions=20).select(
        lit("k").alias("key"), step.alias("step"), (step >= 20).alias("value")
    )
    segments_df = collapse_runs(df, "key", ["step"], "value").rows
    totals_df = segments_df.groupBy("value").agg(F.sum("rows"), F.sum("is_new"))
    assert collect_sorted_rows(totals_df) == [(False, 20, 1), (True, 20, 1)]


def test_hot_key_ranges_stay_in_separate_partitions(cluster_like):
    hot_key_df = cluster_like.range(10_000).withColumn("key", lit("hot"))
    result_df = (
        Timeline.of(hot_key_df, ["key"], ["id"])
        .look_back(peak=previous_max(col("id")))
        .rows
    )
    partition_sizes_df = result_df.groupBy(spark_partition_id()).agg(
        count("peak").alias("rows")
    )
    assert max(collect_sorted_rows(partition_sizes_df, "rows")) <= (3_000,)


def test_duplicate_values_span_multiple_ranges(cluster_like):
    duplicates_df = cluster_like.range(0, 10_000, numPartitions=20).select(
        lit(1).alias("value")
    )
    sizes = collect_sorted_rows(
        partition_by_range(duplicates_df, ["value"]).groupBy(RANGE_COLUMN).count(),
        "count",
    )
    assert max(sizes) <= (3_000,)


def test_duplicate_values_in_one_file_span_multiple_ranges(cluster_like):
    duplicates_df = materialize(
        cluster_like.range(0, 10_000, numPartitions=1).selectExpr("1 AS value")
    )
    sizes = collect_sorted_rows(
        partition_by_range(duplicates_df, ["value"]).groupBy(RANGE_COLUMN).count(),
        "count",
    )
    assert max(sizes) <= (3_000,)


def test_rows_are_numbered_in_order_without_gaps(table, readings):
    numbered_df = with_global_row_number(table.union(table), [desc("step")])
    steps = sorted([step for _, step, _ in readings] * 2, reverse=True)
    assert collect_sorted_rows(numbered_df, "place", "step") == list(
        enumerate(steps, start=1)
    )


def test_first_and_last_per_key_preserve_nulls(table, readings):
    groups = group_by_key(readings).values()
    assert set(collect_sorted_rows(first_per_key(table, ["key"], ["step"]))) == {
        rows[0] for rows in groups
    }
    assert set(collect_sorted_rows(last_per_key(table, ["key"], ["step"]))) == {
        rows[-1] for rows in groups
    }


def test_top_rows_per_group(table, readings):
    top_df = top_n_per_group(table, ["key"], ["step"], 3)
    expected = [
        (row[1], rank)
        for rows in group_by_key(readings).values()
        for rank, row in enumerate(rows[:3], start=1)
    ]
    assert collect_sorted_rows(top_df, "step", "place") == sorted(expected)


def test_group_aggregates(table, readings):
    aggregates = {"size": (F.sum, lit(1)), "first": (F.min, "step")}
    groups = group_by_key(readings)
    expected = [
        (
            (step, None, None)
            if key is None
            else (step, len(groups[key]), groups[key][0][1])
        )
        for key, step, _ in readings
    ]
    assert (
        collect_sorted_rows(
            with_group_aggregates(table, ["key"], "step", aggregates),
            "step",
            *aggregates,
        )
        == expected
    )


@pytest.mark.parametrize("probe", [False, True])
def test_null_safe_anti_join_treats_nulls_as_equal(spark, probe):
    schema = "x string, y int"
    incoming_df = spark.createDataFrame(
        [("a", None), ("a", 1), (None, None), ("A", None)], schema
    )
    existing_df = spark.createDataFrame(
        [("a", None), ("a", None), (None, None)], schema
    )
    assert collect_sorted_rows(
        null_safe_anti_join(incoming_df, existing_df, ["x", "y"], probe)
    ) == [("A", None), ("a", 1)]


@pytest.mark.parametrize("word_bits, most_moved", [(20, 5), (1, 1_000)])
def test_new_rows_are_deduplicated_with_minimal_shuffle(
    cluster_like, monkeypatch, word_bits, most_moved
):
    monkeypatch.setattr(joins, "FILTER_WORD_BITS", word_bits)
    key_expr = "nullif(least(id, 999), 0) AS key"
    incoming_df = cluster_like.range(0, 1_500, numPartitions=1).selectExpr(
        key_expr, "hex(key) AS payload"
    )
    existing_df = cluster_like.range(0, 2_000, 10).selectExpr("nullif(id, 0) AS key")
    new_rows = collect_sorted_rows(
        get_distinct_new_rows(incoming_df, existing_df, ["key"]),
        "key",
        "payload",
        spark_partition_id(),
    )
    assert [row[:2] for row in new_rows] == [
        (n, f"{n:X}") for n in range(1_000) if n % 10
    ]
    assert sum(partition_id > 0 for _, _, partition_id in new_rows) <= most_moved


@pytest.mark.parametrize("stored_keys", [[], [1, 1, 2, 9, 9], [None, 3]])
def test_get_distinct_new_rows_scans_existing_keys_once(cluster_like, stored_keys):
    rows_read = cluster_like.sparkContext.accumulator(0)

    def count_read(key):
        rows_read.add(1)
        return (key,)

    existing_df = (
        cluster_like.sparkContext.parallelize(stored_keys, 2)
        .map(count_read)
        .toDF("key long")
    )
    keys = [None, None, 1, 2, 2, 3, 4, 4, 5]
    with cached(
        cluster_like.createDataFrame([(key,) for key in keys], "key long")
    ) as incoming_df:
        new_rows = collect_sorted_rows(
            get_distinct_new_rows(incoming_df, existing_df, ["key"])
        )
    assert new_rows == [(key,) for key in dict.fromkeys(keys) if key not in stored_keys]
    assert rows_read.value == len(stored_keys)


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_surrogate_keys_are_unique_and_above_existing_max(spark, partitions):
    keyed_df = with_surrogate_keys(
        spark.range(0, 1000, numPartitions=partitions), "new", above=2**40
    )
    ids = set(collect_sorted_rows(keyed_df, "new"))
    assert len(ids) == 1000
    assert (2**40,) < min(ids) and max(ids) <= (2**40 + 8 * 1000,)


def test_point_shares_exactly_one_block_with_containing_interval(spark):
    bits, endpoints = 4, range(17)
    intervals_df = spark.createDataFrame(
        [(start, stop) for start in endpoints for stop in endpoints], ["a", "b"]
    )
    interval_blocks_df = intervals_df.select(
        "a", "b", blocks_covering(col("a"), col("b"), bits)
    )
    point_blocks = collect_sorted_rows(
        spark.range(2**bits).select("id", blocks_containing(col("id"), bits))
    )
    for start, stop, covering_blocks in collect_sorted_rows(interval_blocks_df):
        assert len(covering_blocks) <= 2 * bits
        for point, blocks in point_blocks:
            assert len(set(covering_blocks) & set(blocks)) == (start <= point < stop)


def test_connected_components_of_chain_star_and_isolated_pairs(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1300)]
    edges = [*chain, *star, (2000, 2001), (2001, 2000), (3000, 3000)]
    members = defaultdict(set)
    for node, component in collect_sorted_rows(
        connected_components(spark.createDataFrame(edges, ["a", "b"]))
    ):
        members[component].add(node)
    expected = [set(range(301)), set(range(1000, 1300)), {2000, 2001}]
    assert sorted(members.values(), key=min) == expected
    assert all(component in nodes for component, nodes in members.items())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_avoids_partition_skew(cluster_like, how):
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 3 = 1 THEN id % 500 END AS key"
    skewed_df = cluster_like.range(0, 30_000, numPartitions=1).selectExpr(
        "id", key_expr
    )
    lookup_df = cluster_like.range(1, 600, 2).selectExpr("id AS key", "hex(id) AS name")
    joined_df = joins.salted_join(skewed_df, lookup_df, ["key"], "id", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    assert max(
        collect_sorted_rows(joined_df.groupBy(spark_partition_id()).count(), "count")
    ) < (10_000,)


@pytest.mark.parametrize("word_bits, most_others", [(20, 5), (1, 1_000)])
def test_bloom_filter_has_no_false_negatives(
    spark, monkeypatch, word_bits, most_others
):
    monkeypatch.setattr(joins, "FILTER_WORD_BITS", word_bits)
    df = spark.range(1_000)
    keys_df = spark.range(0, 1_000, 10)
    candidates = collect_sorted_rows(joins.bloom_semi_join(df, keys_df, "id"))
    assert sorted(
        candidates + collect_sorted_rows(joins.bloom_anti_join(df, keys_df, "id"))
    ) == collect_sorted_rows(df)
    assert set(candidates) >= {(n,) for n in range(0, 1_000, 10)}
    assert len(set(candidates)) == len(candidates) <= 100 + most_others
