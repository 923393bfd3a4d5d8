"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from chartpulse.jobs import JOBS
from chartpulse.operators.keys import null_safe_anti_join
from chartpulse.plans.dashboard.cards import build_kpi_cards
from chartpulse.plans.extractor.publish import build_chart_messages
from chartpulse.plans.warehouse.load import (
    aggregate_events,
    get_max_ids,
    load_star,
    find_new_facts,
)
from chartpulse.plans.warehouse.star import FACT_TABLE, init_star
from chartpulse.schemas import HISTORY_ORDER, TOPIC
from chartpulse.session import session_settings
from chartpulse.sources.messages import score_messages
from chartpulse.sources.tables import (
    MIN_REPARTITION_FACTOR,
    read_history,
    read_polls,
    read_topic,
    table_path,
)
from chartpulse.sources.workspace import materialize
from tests.support import make_df, get_physical_plan, collect_sorted_rows, make_snapshot


@pytest.fixture
def plan(cluster_like, sample_dir):
    with session_settings(cluster_like, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda name: get_physical_plan(JOBS[name](cluster_like, sample_dir))


def test_publishing_and_decoding_need_no_shuffle(spark, sample_dir):
    assert "Exchange" not in get_physical_plan(
        build_chart_messages(read_polls(spark, sample_dir))
    )
    assert "Exchange" not in get_physical_plan(
        score_messages(read_topic(spark, sample_dir))
    )


def test_filter_on_decoded_field_does_not_reparse_json(spark, sample_dir):
    scored_df = score_messages(read_topic(spark, sample_dir))
    filtered_df = scored_df.where("id IS NOT NULL AND engagement_score > 100")
    assert get_physical_plan(filtered_df).count("from_json") == get_physical_plan(
        scored_df
    ).count("from_json")


def test_warehouse_load_and_kpi_cards_scan_history_once(spark, sample_dir):
    history_df = read_history(spark, sample_dir)
    for df in (
        aggregate_events(history_df, HISTORY_ORDER),
        build_kpi_cards(history_df),
    ):
        assert get_physical_plan(df).count("FileScan") == 1


@pytest.mark.parametrize(
    "name, columns",
    [
        ("report_average_engagement", "engagement_score:bigint"),
        ("virality_spikes", "id:string,view_count:bigint,event_time:timestamp"),
        ("approx_frequent_videos", "id:string"),
    ],
)
def test_scans_prune_unused_columns(plan, name, columns):
    assert re.findall(r"ReadSchema: struct<(.*)>", plan(name)) == [columns]


@pytest.mark.parametrize(
    "name", ["extract_cycle_log", "score_chart_agreement", "chart_video_careers"]
)
def test_chart_jobs_prune_nested_title_field(plan, name):
    [columns] = re.findall(r"ReadSchema: struct<(.*)>", plan(name))
    assert "items" in columns and "title" not in columns


def test_repartitions_only_tables_with_too_few_row_groups(
    spark, large_sample_dir, tmp_path
):
    messages_df = read_topic(spark, large_sample_dir)
    for num_files in (1, 64):
        data_dir = str(tmp_path / str(num_files))
        messages_df.repartition(num_files).write.parquet(table_path(data_dir, TOPIC))
        should_repartition = (
            num_files == 1
            and spark.sparkContext.defaultParallelism >= MIN_REPARTITION_FACTOR
        )
        assert (
            "Exchange" in get_physical_plan(read_topic(spark, data_dir, spread=True))
        ) == should_repartition


def test_filters_are_pushed_down_to_scan(plan):
    assert "EqualTo(http_status,200)" in plan("score_chart_agreement")
    assert "GreaterThan(view_count,0)" in plan("engagement_velocity")


def test_top_n_limits_are_applied_before_shuffle(plan):
    assert "TakeOrderedAndProject(limit=10" in plan("leaderboard_top_ten")
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial", plan("top_videos_per_country_day")
    )


def test_facts_are_aggregated_before_dimension_join(plan):
    _, plan_below_join = plan("report_top_videos").split("SortMergeJoin")
    assert "HashAggregate(keys=[id_video" in plan_below_join


def is_filtered_before_shuffle(df, table_name):
    """Return whether every scan of the table goes through a Bloom filter before an exchange."""
    plans_above_scans = re.split(
        rf"FileScan .*/{table_name}\.parquet", get_physical_plan(df)
    )[:-1]
    pre_shuffle_plans = [text.rpartition("Exchange")[2] for text in plans_above_scans]
    return pre_shuffle_plans != [] and all(
        "LeftSemi" in text for text in pre_shuffle_plans
    )


def test_small_load_filters_existing_rows_before_shuffle(
    plan, spark, catalog, sample_dir, monkeypatch
):
    batch_df = make_df(spark, "historical_events", [make_snapshot(1, id="never seen")])
    inserted_df = load_star(init_star(catalog, sample_dir), batch_df)
    release = catalog.current()
    aggregated_df = materialize(aggregate_events(batch_df, HISTORY_ORDER))
    for table_name in ("dim_video", FACT_TABLE):
        assert is_filtered_before_shuffle(
            find_new_facts(release, aggregated_df), table_name
        )
    unmatched_df = null_safe_anti_join(
        aggregated_df, release.read("dim_video"), ["youtube_id"], probe=True
    )
    assert is_filtered_before_shuffle(unmatched_df, "dim_video")

    monkeypatch.delattr(type(release), "read")
    assert collect_sorted_rows(inserted_df, "id_fact") == [
        (get_max_ids(release)["id_fact"],)
    ]
