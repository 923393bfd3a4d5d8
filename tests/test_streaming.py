"""Tests for streaming jobs under failures, restarts, late data and arbitrary batch boundaries."""

import logging
from collections import defaultdict
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import isnull
from chartpulse.specs import spec_sql
from chartpulse.streaming import consumer, windows
from tests.support import (
    assert_same_table,
    timestamp_at,
    run_duckdb,
    expected_by_spec,
    collect_sorted_rows,
)


def inject_failure_once(target, method_name, fail_after_call):
    """Make the next call to a method raise, either before or after the original method runs."""
    original = getattr(target, method_name)

    def fail_once(*args):
        setattr(target, method_name, original)
        if fail_after_call:
            original(*args)
        raise OSError("the machine went down")

    setattr(target, method_name, fail_once)


def assert_output_matches_spec(output, data_dir, name):
    expected = expected_by_spec(data_dir, name)
    assert_same_table(output.select(*expected.schema.names).toArrow(), expected)


def test_event_time_peaks_drop_only_late_messages(spark, any_dir):
    messages_sql = f"""
        SELECT date_trunc('minute', event_time) AS minute, id, title, score,
            event_time >= max(event_time) OVER (ORDER BY arrived_at) - INTERVAL 2 MINUTE AS punctual
        FROM ({spec_sql("scored_messages")})
    """
    all_scores = defaultdict(set)
    on_time_scores = defaultdict(set)
    for row in run_duckdb(any_dir, messages_sql).to_pylist():
        key = row["minute"], row["id"], row["title"]
        all_scores[key].add(row["score"])
        if row["punctual"]:
            on_time_scores[key].add(row["score"])
    rows = collect_sorted_rows(windows.stream_event_time_late_drop(spark, any_dir))
    peaks = {row[:3]: row[3] for row in rows}
    assert len(peaks) == len(rows)
    assert all(peak in all_scores[key] for key, peak in peaks.items())
    assert all(peaks[key] >= max(scores) for key, scores in on_time_scores.items())


def test_processing_time_consumer_keeps_all_messages(spark, any_dir):
    summary = consumer.stream_live_broker_consumer(spark, any_dir)
    expected = expected_by_spec(any_dir, "stream_consumer_restart").drop_columns(
        "board_score"
    )
    assert_same_table(summary.drop("board_score").toArrow(), expected)
    assert (
        collect_sorted_rows(summary.where(isnull("title") != isnull("board_score")))
        == []
    )
