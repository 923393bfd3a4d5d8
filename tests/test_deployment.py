"""End-to-end tests that run the pipeline stage by stage from the CLI."""

import json

import pyarrow.parquet as pq
import pytest

from chartpulse import deployment
from chartpulse.deployment import AUXILIARY_JOBS, Deployment
from chartpulse.plans.trends.growth import compute_velocity
from chartpulse.schemas import TOPIC
from tests.support import (
    make_arrow_table,
    timestamp_at,
    chartpulse,
    make_df,
    item,
    make_message,
    make_poll,
    collect_sorted_rows,
    make_snapshot,
    write_tables,
)


def write_poll_file(data_dir, *polls):
    table_dir = data_dir / "chart_polls.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table("chart_polls", polls),
        table_dir / f"{polls[0]['poll_id']}.parquet",
    )


def test_pipeline_from_polls_to_dashboard_over_two_cycles(spark, tmp_path, capsys):
    home = tmp_path / "home"
    data_dir = tmp_path / "data"
    polls = [
        make_poll(1, [item("a", 1000, 10, 1, title="A"), item("bad", "1.2M")]),
        make_poll(2, [item("a", 5, title="A"), item("b", 50, title="B")]),
    ]
    for poll in polls:
        write_poll_file(data_dir, poll)
        chartpulse("publish", home, data_dir)
        for stage in ("consume", "load", "refresh"):
            chartpulse(stage, home)
        assert "1 facts added" in capsys.readouterr().out
    chartpulse("load", home, "--strict")
    assert "0 facts added" in capsys.readouterr().out

    pipeline = Deployment(spark, str(home))
    dashboard = pipeline.dashboard.current()
    assert collect_sorted_rows(dashboard.read("live")) == [("A", 105), ("B", 150)]
    assert collect_sorted_rows(dashboard.read("top_videos")) == [
        ("A", 1160),
        ("B", 150),
    ]
    assert collect_sorted_rows(dashboard.read("processed"), "amount") == [(3,)]
    assert collect_sorted_rows(dashboard.read("daily")) == [("2025-03-28", 1310)]
    cards = collect_sorted_rows(dashboard.read("cards"), "title_label", "views_label")
    assert cards == [("A...", "1,000 vistas")] * 3
    assert collect_sorted_rows(
        dashboard.read("explorer_options"), "platform", "row_count"
    ) == [("youtube", 3)]
    assert collect_sorted_rows(pipeline.bad_items.read(), "item.id") == [("bad",)]
    assert collect_sorted_rows(
        compute_velocity(pipeline.history()), "id", "peak_score"
    ) == [("a", 1160), ("b", 150)]

    chartpulse(
        "explore", home, "--platform", "youtube", "--save", tmp_path / "explored"
    )
    explorer_df = spark.read.parquet(str(tmp_path / "explored"))
    assert collect_sorted_rows(explorer_df, "place", "vistas") == [
        (1, 1000),
        (2, 50),
        (3, 5),
    ]

    query = """
        SELECT title, score, engagement_score, (SELECT count(*) FROM historical_events) AS stored
        FROM fact_engagement JOIN dim_video USING (id_video) JOIN board_entries USING (title)
    """
    chartpulse("sql", home, query, "--save", tmp_path / "asked")
    query_df = spark.read.parquet(str(tmp_path / "asked"))
    assert collect_sorted_rows(query_df) == [("A", 105, 1160, 3), ("B", 150, 150, 3)]

    chartpulse("watch", home, *AUXILIARY_JOBS)
    jobs_without_output = {
        name for name in AUXILIARY_JOBS if pipeline.side_job(name).read().isEmpty()
    }
    assert jobs_without_output == {"milestone_alerts", "new_video_alerts"}


def test_load_fails_fast_without_history_table(spark, tmp_path):
    with pytest.raises(SystemExit, match="no table historical_events yet"):
        chartpulse("load", tmp_path)
    assert list(tmp_path.iterdir()) == []


def test_ingest_processes_lines_once_and_respects_max_files(spark, tmp_path, caplog):
    home = tmp_path / "home"
    landing_dir = tmp_path / "landing" / "region_code=MX"
    landing_dir.mkdir(parents=True)
    # The malformed lines are synthetic.
    files = [
        [json.dumps(item("a", 7)), '{"id": "cut'],
        [json.dumps(item("b", "7 "))],
        ["{}"],
    ]
    for file_indices in ([0, 1], [], [2]):
        for file_index in file_indices:
            (landing_dir / f"{file_index}.json").write_text(
                "\n".join(files[file_index])
            )
        chartpulse("ingest", home, landing_dir.parent, "--max-files", 1)
    assert caplog.text.count("PayloadIngest batch") == 3

    payloads = Deployment(spark, str(home)).payloads
    records = collect_sorted_rows(payloads.records(), "id", "view_count", "country")
    assert records == [("", 0, "MX"), ("a", 7, "MX")]
    rejected = collect_sorted_rows(payloads.quarantine(), "status", "payload")
    assert rejected == [("bad_count", files[1][0]), ("malformed", files[0][1])]

    write_poll_file(tmp_path / "data", make_poll(1, [item("charted")]))
    chartpulse("publish", home, tmp_path / "data")
    chartpulse("consume", home)
    assert collect_sorted_rows(Deployment(spark, str(home)).history(), "id") == [
        ("",),
        ("a",),
        ("charted",),
    ]


def test_minute_peaks_include_late_arriving_polls(spark, tmp_path):
    home = tmp_path / "home"
    data_dir = tmp_path / "data"
    for poll_id, minute in enumerate([30, 31, 10]):
        write_poll_file(
            data_dir,
            make_poll(
                poll_id, [item(f"v{minute}")], fetched_at=timestamp_at(minutes=minute)
            ),
        )
        chartpulse("publish", home, data_dir)
        chartpulse("watch", home, "minute_peaks")
    peaks_df = Deployment(spark, str(home)).side_job("minute_peaks").read()
    assert collect_sorted_rows(peaks_df, "id") == [("v10",), ("v30",), ("v31",)]


def test_new_deployment_bootstraps_from_existing_tables(spark, tmp_path):
    home = tmp_path / "home"
    source_dir = write_tables(
        tmp_path / "stored",
        historical_events=[make_snapshot(0, id="old", title="Old", view_count=1)],
        board_entries=[{"title": "Old", "score": 5}],
        dim_video=[{"id_video": 40, "youtube_id": "old", "title": "Older"}],
    )
    chartpulse("take-over", home, source_dir)
    write_poll_file(tmp_path / "data", make_poll(1, [item("new", 2, title="New")]))
    chartpulse("publish", home, tmp_path / "data")
    for stage in ("consume", "load"):
        chartpulse(stage, home)
    tables = Deployment(spark, str(home)).tables()
    assert collect_sorted_rows(tables["historical_events"], "engagement_score") == [
        (101,),
        (102,),
    ]
    assert collect_sorted_rows(tables["board_entries"], "title", "score") == [
        ("New", 102),
        ("Old", 5),
    ]
    assert collect_sorted_rows(tables["dim_video"], "id_video", "title") == [
        (40, "Older"),
        (41, "New"),
    ]
    assert collect_sorted_rows(tables["fact_engagement"], "id_video", "view_count") == [
        (40, 1),
        (41, 2),
    ]


def test_incremental_load_selects_new_rows_without_high_water_mark_scan(
    spark, tmp_path, monkeypatch
):
    pipeline = Deployment(spark, str(tmp_path / "home"))
    captured_dfs = []
    existing_snapshot = make_snapshot(0, id="old") | {"snapshot_id": 10**15}
    pipeline.take_over(
        write_tables(tmp_path / "stored", historical_events=[existing_snapshot])
    )
    monkeypatch.setattr(
        deployment, "load_star", lambda _, df, *args: captured_dfs.append(df)
    )
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    for offsets in ([0], [], [0, 1, 2]):
        batch_df = make_df(spark, TOPIC, [make_message(n, id=f"v{n}") for n in offsets])
        pipeline.consumer.history.store(batch_df)
        listener_bus.waitUntilEmpty()
        last_job_id = max(get_job_ids())
        pipeline.load()
        listener_bus.waitUntilEmpty()
        assert max(get_job_ids()) == last_job_id
    pipeline.load()
    loaded_ids = [collect_sorted_rows(df, "id") for df in captured_dfs]
    assert loaded_ids == [[("old",), ("v0",)], [], [("v1",), ("v2",)], []]


@pytest.mark.parametrize(
    "job", [deployment.polls_to_live_top_ten, deployment.topic_to_warehouse_report]
)
def test_end_to_end_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    first_run_rows = collect_sorted_rows(job(spark, awkward_dir, str(tmp_path)))
    assert (
        collect_sorted_rows(job(spark, awkward_dir, str(tmp_path)))
        == first_run_rows
        != []
    )


def test_monitor_reports_ongoing_outages(spark, tmp_path):
    home = tmp_path / "home"
    data_dir = tmp_path / "data"
    chart = [item("a")]
    initial_polls = [
        make_poll(n, chart, extractor_id=n, fetched_at=timestamp_at()) for n in range(4)
    ]
    later_responses = [(0, 200, chart), (1, 403, None), (2, 200, [])]
    later_polls = [
        make_poll(
            10 + n,
            items,
            extractor_id=n,
            http_status=status,
            fetched_at=timestamp_at(minutes=2),
        )
        for n, status, items in later_responses
    ]
    outages = []
    for cycle, polls in enumerate([initial_polls, later_polls]):
        write_poll_file(data_dir, *polls)
        chartpulse("monitor", home, data_dir, "--save", tmp_path / str(cycle))
        outages += collect_sorted_rows(
            spark.read.parquet(str(tmp_path / str(cycle))), "extractor_id", "state"
        )
    assert outages == [(1, "out_of_quota"), (2, "failing"), (3, "silent")]
