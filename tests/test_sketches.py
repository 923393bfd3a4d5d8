"""Test that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, floor, lit, sqrt, timestamp_seconds, when

from chartpulse.plans.trends import sketches
from chartpulse.sources.tables import read_history
from tests.support import run_duckdb, make_df, collect_sorted_rows, make_snapshot


def query_history(data_dir):
    score_expr = "view_count + 5 * like_count + 10 * comment_count + 100"
    sql = (
        f"SELECT id, country, platform, event_time::DATE AS day, {score_expr} AS score"
    )
    return run_duckdb(data_dir, f"{sql} FROM historical_events").to_pylist()


def ids_per_country_and_day(data_dir):
    ids_by_group = defaultdict(set)
    for row in query_history(data_dir):
        if row["id"] is not None:
            ids_by_group[row["country"], row["day"]].add(row["id"])
    return ids_by_group


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_videos_per_day_and_week(spark, any_dir):
    ids_by_group = ids_per_country_and_day(any_dir)
    estimates = collect_sorted_rows(sketches.approx_distinct_videos(spark, any_dir))
    assert Counter(row[:2] for row in estimates) == Counter(ids_by_group.keys())
    for country, day, day_videos, week_videos in estimates:
        daily_ids = [
            ids_by_group.get((country, day - timedelta(days_ago)), set())
            for days_ago in range(7)
        ]
        assert day_videos == approx_count(len(daily_ids[0]))
        assert week_videos == approx_count(len(set().union(*daily_ids)))


def test_daily_sketches_merge_over_arbitrary_date_range(spark, sample_dir):
    start_date = date(2025, 3, 3)
    end_date = date(2025, 3, 22)
    ids_by_country = defaultdict(set)
    for (country, day), ids in ids_per_country_and_day(sample_dir).items():
        if start_date <= day <= end_date:
            ids_by_country[country] |= ids
    sketches_df = sketches.daily_video_sketches(read_history(spark, sample_dir))
    estimates = dict(
        collect_sorted_rows(
            sketches.estimate_distinct_videos(sketches_df, start_date, end_date)
        )
    )
    assert estimates == {
        country: approx_count(len(ids)) for country, ids in ids_by_country.items()
    }


def test_empty_id_counts_as_a_video(spark):
    sketches_df = sketches.daily_video_sketches(
        make_df(spark, "historical_events", [make_snapshot(1, id="")])
    )
    assert collect_sorted_rows(
        sketches.estimate_daily_and_weekly_videos(sketches_df), "day_videos"
    ) == [(1,)]


def assert_valid_quantiles(sorted_scores, quantiles):
    assert list(quantiles) == sorted(quantiles)
    for probability, value in zip((0.5, 0.9, 0.99), quantiles):
        lower_rank = bisect_left(sorted_scores, value)
        upper_rank = bisect_right(sorted_scores, value)
        assert lower_rank < upper_rank
        assert lower_rank <= (probability + 0.005) * len(sorted_scores)
        assert upper_rank >= (probability - 0.005) * len(sorted_scores)


def test_score_quantiles(spark, any_dir):
    groups = defaultdict(list)
    for row in query_history(any_dir):
        groups[row["platform"], row["day"]].append(row["score"])
    estimates = collect_sorted_rows(sketches.approx_score_quantiles(spark, any_dir))
    assert len(estimates) == len(groups)
    for platform, day, row_count, *quantiles in estimates:
        assert row_count == len(groups[platform, day])
        assert_valid_quantiles(sorted(groups[platform, day]), quantiles)


def test_quantiles_beyond_sketch_capacity_and_double_precision(spark):
    min_views, num_rows = 2**60 + 1, 300_000
    history_df = spark.range(min_views, min_views + 2 * num_rows, 2).select(
        col("id").alias("view_count"),
        *[lit(0).alias(name) for name in ("like_count", "comment_count", "platform")],
        timestamp_seconds(lit(0)).alias("event_time"),
    )
    [quantiles] = collect_sorted_rows(
        sketches.score_quantiles(history_df), "p50", "p90", "p99"
    )
    assert_valid_quantiles(
        range(min_views + 100, min_views + 100 + 2 * num_rows, 2), quantiles
    )


def assert_valid_frequencies(estimates, exact_counts):
    num_rows = exact_counts.total()
    estimated_counts = dict(estimates)
    assert len(estimated_counts) == len(estimates)
    assert {
        video_id
        for video_id, count in exact_counts.items()
        if count >= 0.001 * num_rows
    } <= estimated_counts.keys()
    for video_id, estimate in estimates:
        assert exact_counts[video_id] >= 0.0008 * num_rows
        assert abs(estimate - exact_counts[video_id]) <= 0.0002 * num_rows


def test_frequent_videos(spark, any_dir):
    exact_counts = Counter(
        row["id"] for row in query_history(any_dir) if row["id"] is not None
    )
    assert_valid_frequencies(
        collect_sorted_rows(sketches.approx_frequent_videos(spark, any_dir)),
        exact_counts,
    )


def test_frequent_videos_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    bursty_id = -floor(sqrt(row_id)) - 1
    video_id = (
        when(row_id % 3 == 0, -1).when(row_id % 3 == 1, bursty_id).otherwise(row_id)
    )
    history_df = spark.range(0, 450_000, numPartitions=2).select(
        video_id.cast("string").alias("id")
    )
    estimates = collect_sorted_rows(sketches.frequent_videos(history_df))
    assert len(estimates) > 1
    assert_valid_frequencies(estimates, Counter(history_df.toArrow()["id"].to_pylist()))
