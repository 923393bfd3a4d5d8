"""Tests that stored topic streams process all new files, regardless of size, order or age."""

import logging
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chartpulse.jobs import JOBS
from chartpulse.schemas import TOPIC
from chartpulse.session import session_settings
from chartpulse.sources.tables import BATCH_BYTES_SETTING, table_bytes, table_path
from chartpulse.streaming import ingest, windows
from chartpulse.streaming.replay import consume_stored_topic
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_table,
    timestamp_at,
    expected_by_spec,
    make_message,
    collect_sorted_rows,
    write_tables,
)

RESUMABLE_JOBS = (
    "stream_history_append stream_windowed_peak stream_leaderboard_upsert stream_consumer_restart "
    "stream_sliding_momentum stream_ingest_health stream_message_dedup stream_chart_sessions "
    "stream_hourly_top_ten stream_leaderboard_expiry stream_new_video_alerts "
    "stream_view_milestones stream_warehouse_load topic_to_warehouse_report stored_state_takeover"
).split()


@pytest.fixture
def data_dir(tmp_path):
    Path(table_path(tmp_path / "data", TOPIC)).mkdir(parents=True)
    return str(tmp_path / "data")


def write_topic_file(data_dir, mtime_minutes, minutes):
    """Write a topic file with one message per entry in `minutes` and set its modification time."""
    topic_dir = Path(table_path(data_dir, TOPIC))
    path = topic_dir / f"{len(list(topic_dir.iterdir()))}.parquet"
    pq.write_table(
        make_arrow_table(
            TOPIC, [make_message(n, timestamp_at(minutes=n)) for n in minutes]
        ),
        path,
    )
    os.utime(path, (timestamp_at(minutes=mtime_minutes).timestamp(),) * 2)


def two_files_per_batch(spark, data_dir):
    sizes = [
        path.stat().st_size for path in Path(table_path(data_dir, TOPIC)).iterdir()
    ]
    return session_settings(spark, {BATCH_BYTES_SETTING: str(2 * max(sizes))})


@pytest.mark.parametrize("over_the_limit", [False, True])
def test_rerun_with_overlapping_files_matches_single_run(
    spark, tmp_path, over_the_limit
):
    tables = generate_edge_case_tables(seed=1)
    settings = {"spark.sql.shuffle.partitions": "2"}
    messages = sorted(tables.pop(TOPIC), key=lambda row: row["arrived_at"])
    cutoff = messages[len(messages) // 2]["arrived_at"]
    earlier = [row for row in messages if row["arrived_at"] < cutoff]
    later = messages[len(earlier) :]
    input_dir = write_tables(tmp_path / "data", **tables, topic_messages=earlier)
    if over_the_limit:
        settings[BATCH_BYTES_SETTING] = str(
            table_bytes(spark, input_dir, TOPIC) * 3 // 4
        )

    def run_job(name):
        with session_settings(session := spark.newSession(), settings):
            return JOBS[name](session, input_dir, str(tmp_path / name)).toArrow()

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(run_job, RESUMABLE_JOBS))
        for part in range(3):
            path = f"{table_path(input_dir, TOPIC)}/later-{part}.parquet"
            pq.write_table(make_arrow_table(TOPIC, later[part::3]), path)
        for name, result in zip(RESUMABLE_JOBS, pool.map(run_job, RESUMABLE_JOBS)):
            expected = expected_by_spec(input_dir, name)
            if name == "stored_state_takeover":
                # Facts from the first run are not updated, even if an earlier event arrives late.
                result, expected = (
                    table.drop_columns("total_score") for table in (result, expected)
                )
            assert_same_table(result, expected)


@pytest.mark.parametrize("step", [10, -10])
def test_no_messages_dropped_as_late_regardless_of_file_order(
    spark, data_dir, tmp_path, caplog, step
):
    for mtime_minutes in range(6):
        write_topic_file(data_dir, mtime_minutes, [mtime_minutes * step])
    with two_files_per_batch(spark, data_dir), caplog.at_level(
        logging.INFO, logger="chartpulse"
    ):
        peaks = windows.stream_windowed_peak(spark, data_dir, str(tmp_path / "job"))
    assert collect_sorted_rows(peaks, "window_start") == sorted(
        (timestamp_at(minutes=n * step),) for n in range(6)
    )
    assert caplog.text.count("2 rows read, 0 dropped") == 3
    assert list((tmp_path / "job" / "replay").rglob("*.parquet")) == []


def test_restart_ingests_file_much_older_than_processed_files(spark, tmp_path):
    payload_dir = Path(table_path(tmp_path, "payload_lines"))
    payload_dir.mkdir()
    for line_id, days_old in enumerate([0, 400]):
        line = {
            "line_id": line_id,
            "region_code": "US",
            "landed_at": timestamp_at(),
            "payload": "{}",
        }
        pq.write_table(
            make_arrow_table("payload_lines", [line]),
            payload_dir / f"{line_id}.parquet",
        )
        os.utime(
            payload_dir / f"{line_id}.parquet",
            (timestamp_at(days=-days_old).timestamp(),) * 2,
        )
        ingested = ingest.payload_file_ingest(
            spark, str(tmp_path), str(tmp_path / "job")
        )
    assert collect_sorted_rows(ingested, "line_id") == [(0,), (1,)]


def test_rerun_reads_only_new_files(spark, data_dir, tmp_path):
    totals = []
    for mtime_minutes, minutes in enumerate([[0, 0], [], [0, 1]]):
        write_topic_file(data_dir, mtime_minutes, minutes)
        health = windows.stream_ingest_health(spark, data_dir, str(tmp_path / "job"))
        totals.append(collect_sorted_rows(health, "deliveries", "messages"))
    assert totals == [[(2, 1)], [(2, 1)], [(1, 1), (3, 1)]]


def test_interrupted_replay_resumes_from_checkpoint(spark, data_dir):
    class FailOnSecondBatch(windows.IngestHealth):
        def store(self, batch):
            if not self.read().isEmpty():
                raise OSError("the machine went down")
            super().store(batch)

    write_topic_file(data_dir, 0, [20, 0, 10, 20])
    failing_stream = FailOnSecondBatch(spark)
    with pytest.raises(StreamingQueryException, match="the machine went down"):
        consume_stored_topic([failing_stream], data_dir, min_batches=3)
    resumed_stream = windows.IngestHealth(spark, failing_stream.folder)
    for _ in range(2):
        consume_stored_topic([resumed_stream], data_dir)
        assert collect_sorted_rows(resumed_stream.read(), "deliveries", "messages") == [
            (1, 1),
            (1, 1),
            (2, 1),
        ]
