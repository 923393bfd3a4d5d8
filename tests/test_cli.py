"""Tests for running individual jobs, queries and imports from the CLI."""

import re
from pathlib import Path

import pytest

from chartpulse.jobs import JOBS
from chartpulse.plans.warehouse.star import FACT_TABLE, STAR_TABLES
from chartpulse.schemas import HISTORY
from chartpulse.session import session_settings
from chartpulse.sources.database import SETTINGS_PREFIX, default_database
from chartpulse.sources.folders import Folder
from chartpulse.sources.tables import read_stored_tables
from chartpulse.sources.workspace import shared_folder
from tests.support import chartpulse, collect_sorted_rows, make_snapshot, write_tables


@pytest.fixture
def result_of(spark, tmp_path_factory):
    """Return a function that runs a CLI command and reads its saved output as a DataFrame."""

    def run_command(*args):
        path = tmp_path_factory.mktemp("saved") / "result"
        chartpulse(*args, "--save", path)
        return spark.read.parquet(str(path))

    return run_command


def test_run_job_by_name(spark, awkward_dir, catalog, tmp_path):
    options = ["--output", catalog.folder.path, "--save", tmp_path / "result"]
    chartpulse("run", "warehouse_initial_load", awkward_dir, *options)
    assert (
        spark.read.parquet(str(tmp_path / "result")).count()
        == catalog.read(FACT_TABLE).count()
        > 0
    )
    with pytest.raises(SystemExit, match="keeps no tables"):
        chartpulse("run", "leaderboard_top_ten", awkward_dir, *options)


def test_list_shows_every_job_with_summary(capsys):
    chartpulse("list")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_every_job_is_documented(capsys):
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert set(JOBS) <= set(re.findall(r"(?m)^\| `(\w+)` \|", readme))
    for job_name in JOBS:
        chartpulse("describe", job_name)
        _summary, details, *_ = capsys.readouterr().out.split("\n\n")
        assert not details.startswith("Parameters")


def test_parameter_types_are_inferred_from_defaults(result_of, tmp_path):
    rows = [
        make_snapshot(1, like_count=2),
        make_snapshot(2, id="b", platform=None, upload_date="2025-03-02"),
    ]
    data_dir = write_tables(tmp_path, historical_events=rows)

    def get_platforms(*overrides):
        options = [f"--set={override}" for override in overrides]
        return collect_sorted_rows(
            result_of("run", "explorer_filtered_rows", data_dir, *options), "plataforma"
        )

    assert get_platforms("date_from=2025-03-02") == [(None,)]
    assert get_platforms("date_to=null", "platforms=youtube") == [("youtube",)]
    assert get_platforms("date_to=null", "platforms=[null]") == [(None,)]
    rescored_df = result_of(
        "run", "history_rescore_ranks", data_dir, "--set", 'new={"likes": 7}'
    )
    assert collect_sorted_rows(rescored_df, "old_score", "new_score") == [
        (100, 100),
        (110, 114),
    ]
    for invalid_override, expected_error in [
        ("date_from=soon", "no value for"),
        ("colour=red", "no parameter"),
    ]:
        with pytest.raises(SystemExit, match=expected_error):
            get_platforms(invalid_override)


def test_command_cleans_up_only_its_own_intermediate_tables(
    spark, awkward_dir, result_of
):
    active_df = JOBS["explorer_filter_options"](spark, awkward_dir)
    shared_dir = Folder(spark, shared_folder(spark))
    initial_state = shared_dir.names_in("."), shared_dir.size_of(".")
    assert collect_sorted_rows(
        result_of("run", "explorer_filter_options", awkward_dir)
    ) == collect_sorted_rows(active_df)
    assert (shared_dir.names_in("."), shared_dir.size_of(".")) == initial_state


def test_sql_command_queries_input_tables(spark, awkward_dir, result_of):
    query = """
        SELECT fecha, sum(engagement_score) AS total
        FROM fact_engagement JOIN dim_fecha USING (id_fecha) GROUP BY fecha
    """
    report_df = JOBS["report_daily_engagement"](spark, awkward_dir)
    assert collect_sorted_rows(
        result_of("sql", awkward_dir, query)
    ) == collect_sorted_rows(report_df, "fecha", "total")


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_jdbc_import_round_trip(spark, request, tmp_path, tables):
    source_tables = read_stored_tables(spark, request.getfixturevalue(tables))
    database = default_database(spark)
    history_df = source_tables[HISTORY].drop("snapshot_id")
    history_df.withColumnRenamed("event_time", "timestamp").write.jdbc(
        database.url, HISTORY
    )
    for name in STAR_TABLES:
        source_tables[name].write.jdbc(database.url, name)

    with session_settings(spark, {f"{SETTINGS_PREFIX}url": database.url}):
        chartpulse("import", tmp_path)
        with pytest.raises(SystemExit, match="already exists"):
            chartpulse("import", tmp_path)

    imported_tables = read_stored_tables(spark, str(tmp_path))
    assert all(
        collect_sorted_rows(imported_tables[name])
        == collect_sorted_rows(source_tables[name])
        for name in STAR_TABLES
    )
    assert collect_sorted_rows(
        imported_tables[HISTORY].drop("snapshot_id")
    ) == collect_sorted_rows(history_df)
    event_times = [
        event_time for (event_time,) in collect_sorted_rows(history_df, "event_time")
    ]
    assert collect_sorted_rows(
        imported_tables[HISTORY], "snapshot_id", "event_time"
    ) == list(enumerate(event_times, 1))
