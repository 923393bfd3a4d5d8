"""Tests for the output and rerun behavior of the topic, history and dashboard batch jobs."""

import json
import re
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from chartpulse.plans.dashboard.explorer import filter_history
from chartpulse.plans.dashboard.refresh import dashboard_refresh
from chartpulse.plans.history import daily_rollup, retention, upkeep
from chartpulse.plans.leaderboard.board import rebuild_board
from chartpulse.plans.topic.content import split_messages
from chartpulse.plans.warehouse.load import aggregate_events
from chartpulse.schemas import HISTORY, HISTORY_ORDER, MESSAGE_KEY
from chartpulse.session import session_settings
from chartpulse.sources import workspace
from chartpulse.sources.catalog import Draft
from chartpulse.sources.messages import decode_messages
from chartpulse.sources.tables import read_history, read_topic
from chartpulse.sources.workspace import materialize
from tests.support import (
    timestamp_at,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    make_snapshot,
    write_tables,
)


def test_messages_are_accepted_or_rejected_with_raw_payload(
    spark, catalog, awkward_dir
):
    topic = read_topic(spark, awkward_dir).distinct()
    accepted, rejected = split_messages(read_topic(spark, awkward_dir), catalog)
    invalid = topic.join(rejected, list(MESSAGE_KEY), "semi")
    valid = decode_messages(topic.join(rejected, list(MESSAGE_KEY), "anti"))
    assert (
        collect_sorted_rows(rejected, *topic.columns)
        == collect_sorted_rows(invalid, *topic.columns)
        != []
    )
    assert (
        collect_sorted_rows(accepted, *valid.columns)
        == collect_sorted_rows(valid)
        != []
    )


def test_backfill_appends_full_rows_with_new_ids_and_is_idempotent(
    spark, catalog, awkward_dir
):
    history = read_history(spark, awkward_dir)
    topic = read_topic(spark, awkward_dir)
    added = upkeep.backfill(upkeep.init_history(catalog, awkward_dir), topic)
    ids = collect_sorted_rows(added, "snapshot_id")
    assert len(set(ids)) == len(ids) and min(ids) > max(
        collect_sorted_rows(history, "snapshot_id")
    )
    assert collect_sorted_rows(upkeep.backfill(catalog, topic)) == []
    assert collect_sorted_rows(catalog.read(HISTORY)) == collect_sorted_rows(
        history.union(added)
    )


def test_compaction_preserves_columns_partitions_by_date_and_overwrites(
    spark, catalog, awkward_dir
):
    history = read_history(spark, awkward_dir)
    for _ in range(2):
        upkeep.compact(history, catalog)
    compacted = catalog.read("compact_history")
    data_columns = history.columns[1:]
    assert collect_sorted_rows(compacted, *data_columns) == collect_sorted_rows(
        history.select(*data_columns).distinct()
    )
    assert collect_sorted_rows(compacted.agg(F.sum("copies"))) == [(history.count(),)]
    assert all("/event_date=" in path for path in compacted.inputFiles())


def test_date_repair_adds_columns_and_preserves_original_rows(
    spark, catalog, awkward_dir
):
    history = read_history(spark, awkward_dir)
    repaired = upkeep.repair_upload_dates(history, catalog)
    assert repaired.columns == [*history.columns, "fecha", "date_form"]
    assert collect_sorted_rows(repaired, *history.columns) == collect_sorted_rows(
        history
    )


def test_incremental_rollup_matches_full_recompute(spark, catalog, awkward_dir):
    history = read_history(spark, awkward_dir)
    daily_rollup.update_rollup(catalog, history.where("snapshot_id < 900"), steps=3)
    for _ in range(2):
        daily_rollup.update_rollup(catalog, history)
    expected = collect_sorted_rows(
        daily_rollup.history_daily_rollup(spark, awkward_dir)
    )
    assert collect_sorted_rows(daily_rollup.read_rollup(catalog)) == expected


def test_late_row_rewrites_only_its_date_partition(spark, catalog):
    rows = [
        make_snapshot(n, view_count=n, event_time=timestamp_at(days=n % 3))
        for n in range(4)
    ]
    files = []
    for history_rows in (rows[:3], rows):
        daily_rollup.update_rollup(catalog, make_df(spark, HISTORY, history_rows))
        files.append(set(catalog.read(daily_rollup.ROLLUP_TABLE).inputFiles()))
    assert {path.split("/")[-2] for path in files[0] ^ files[1]} == {
        "event_date=2025-03-28"
    }
    columns = ["snapshots", "first_views", "last_views"]
    assert collect_sorted_rows(daily_rollup.read_rollup(catalog), *columns) == [
        (1, 1, 1),
        (1, 2, 2),
        (2, 0, 3),
    ]


def test_leaderboard_rebuild_preserves_entries_missing_from_history(spark, catalog):
    rows = [
        make_snapshot(1, title="seen", view_count=900),
        make_snapshot(61, title="seen", view_count=5),
    ]
    existing_entries = [{"title": "seen", "score": 1}, {"title": "old", "score": 2}]
    rebuild_board(
        make_df(spark, HISTORY, rows),
        make_df(spark, "board_entries", existing_entries),
        catalog,
    )
    assert collect_sorted_rows(catalog.read("board_entries")) == [
        ("old", 2),
        ("seen", 105),
    ]


def test_dashboard_refresh_overwrites_all_panels(
    spark, catalog, awkward_dir, empty_dir
):
    for data_dir in (awkward_dir, empty_dir):
        dashboard_refresh(spark, data_dir, catalog.folder.path)
    panels = {
        name: collect_sorted_rows(catalog.read(name))
        for name in catalog.current().tables
    }
    assert panels == {
        "live": [],
        "top_videos": [],
        "average": [(None, None)],
        "processed": [(None, 0.0)],
        "daily": [],
    }


def test_explorer_ignores_unset_filters(spark):
    rows = [
        make_snapshot(1, view_count=1, upload_date="Mar 2, 2025"),
        make_snapshot(2, view_count=2, upload_date="junk"),
        make_snapshot(3, view_count=3, platform=None),
    ]
    history = make_df(spark, HISTORY, rows)
    day = date(2025, 3, 2)

    def get_view_counts(*filters):
        return [
            count
            for _, count in collect_sorted_rows(
                filter_history(history, *filters), "place", "vistas"
            )
        ]

    assert get_view_counts() == get_view_counts(day, None, []) == [3, 2, 1]
    assert get_view_counts(day, day) == [1]
    assert get_view_counts(None, None, ["youtube"]) == [2, 1]
    assert get_view_counts(None, None, [None]) == [3]


def test_retention_is_atomic_idempotent_and_preserves_load_aggregates(
    spark, sample_dir, catalog, monkeypatch
):
    history = read_history(spark, sample_dir)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Draft, "replace", lambda *args: 1 / 0)
        retention.apply_retention(upkeep.init_history(catalog, sample_dir), days=1)
    assert catalog.read(HISTORY).count() == history.count()

    first_run, second_run = (
        collect_sorted_rows(
            retention.apply_retention(catalog, days=1), "snapshot_id", "outcome"
        )
        for _ in range(2)
    )
    assert first_run == second_run and "archived" in dict(first_run).values()
    retained = catalog.read(HISTORY)
    archived = catalog.read(retention.ARCHIVE_TABLE)
    assert collect_sorted_rows(
        retained.union(archived.drop("event_date"))
    ) == collect_sorted_rows(history.distinct())
    assert (
        aggregate_events(history, HISTORY_ORDER)
        .exceptAll(aggregate_events(retained, HISTORY_ORDER))
        .isEmpty()
    )


def test_retention_uses_predicate_pushdown_and_partition_pruning(
    spark, sample_dir, catalog, monkeypatch
):
    plans, original_append = {}, Draft.append

    def capture_plan(name, df):
        plans[name] = get_physical_plan(df)
        return df

    monkeypatch.setattr(
        retention, "materialize", lambda df: materialize(capture_plan("old", df))
    )
    monkeypatch.setattr(
        Draft,
        "append",
        lambda draft, name, df: original_append(draft, name, capture_plan(name, df)),
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        outcomes = retention.apply_retention(upkeep.init_history(catalog, sample_dir))
    assert "LessThan(event_time," in plans["old"]
    assert "PartitionFilters: []" not in plans[HISTORY] + plans[retention.ARCHIVE_TABLE]
    assert get_physical_plan(outcomes).count(
        "FileScan"
    ) == 2 and "Join" not in get_physical_plan(outcomes)


@pytest.mark.parametrize("days", [1, 10**12])
def test_retention_handles_null_keys_duplicates_and_midnight_boundary(
    cluster_like, catalog, tmp_path, days
):
    null_keys = dict.fromkeys(["id", "platform", "upload_date"])
    rows = [
        make_snapshot(n, view_count=views, **null_keys)
        for n, views in enumerate([1, 9, 9, 2])
    ]
    rows += [
        make_snapshot(
            4, event_time=timestamp_at(hours=12, microseconds=-1), **null_keys
        ),
        make_snapshot(5, event_time=timestamp_at(hours=12), **null_keys),
        make_snapshot(6, event_time=None),
    ]
    data_dir = write_tables(tmp_path / "stored", historical_events=rows * 4)
    history = read_history(cluster_like, data_dir)
    one_day_outcomes = [
        "first",
        "peak",
        "archived",
        "archived",
        "last",
        "recent",
        "archived",
    ]
    expected = list(
        enumerate(one_day_outcomes if days == 1 else ["recent"] * 6 + ["archived"])
    )
    for _ in range(2):
        outcomes = retention.apply_retention(
            upkeep.init_history(catalog, data_dir), days
        )
        assert collect_sorted_rows(outcomes, "snapshot_id", "outcome") == expected
    assert outcomes.columns == [*history.columns, "event_date", "outcome"]
    assert collect_sorted_rows(outcomes, *history.columns) == collect_sorted_rows(
        history.distinct()
    )
    assert catalog.read(HISTORY).schema == history.schema


def test_retention_deduplicates_ids_before_shuffle_without_aggregation(
    cluster_like, catalog, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        workspace, "_write_split", write_spy := Mock(wraps=workspace._write_split)
    )
    rows = [make_snapshot(1, title=title) for title in (None, "A", "B", "B")] + [
        make_snapshot(2)
    ] * 50
    data_dir = write_tables(tmp_path / "stored", historical_events=rows)
    outcomes = retention.apply_retention(upkeep.init_history(catalog, data_dir))
    assert collect_sorted_rows(outcomes, "snapshot_id", "outcome") == [
        (1, "recent"),
        (2, "recent"),
    ]
    plan = get_physical_plan(write_spy.call_args.args[0])
    assert (
        re.search(r"WindowGroupLimit .*, 1, Partial", plan) and "Aggregate" not in plan
    )
