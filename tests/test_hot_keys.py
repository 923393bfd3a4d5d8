"""Test that join tasks stay balanced when a hot key accounts for at least a third of the rows."""

import pytest
from pyspark.sql.functions import spark_partition_id

from chartpulse.functions.scoring import DEFAULT_WEIGHTS
from chartpulse.operators import components
from chartpulse.plans.charts import partners, strength
from chartpulse.plans.trends.rankings import rescored_ranks
from chartpulse.session import session_settings
from chartpulse.sources import workspace
from chartpulse.sources.folders import Folder
from tests.support import (
    make_df,
    item,
    get_physical_plan,
    make_poll,
    collect_sorted_rows,
    make_snapshot,
)

MAX_SHARE = 0.25


@pytest.fixture
def many_tasks(cluster_like):
    with session_settings(cluster_like, {"spark.sql.shuffle.partitions": "16"}):
        yield cluster_like


def largest_share(df):
    sizes = [
        size
        for (size,) in collect_sorted_rows(
            df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def stored(monkeypatch):
    """Capture every DataFrame written as an intermediate table during the test."""
    written_dfs = []
    original_write = workspace._write_and_read

    def record_write(df, path):
        # Force physical planning now, before the job unpersists its cached DataFrames.
        get_physical_plan(df)
        written_dfs.append(df)
        return original_write(df, path)

    monkeypatch.setattr(workspace, "_write_and_read", record_write)
    monkeypatch.setattr(Folder, "remove", lambda folder, name: None)
    return written_dfs


def make_skewed_polls(spark):
    charts = [
        [item("hit"), item(f"a{n // 2}"), item(f"b{n % 700}")] for n in range(3_000)
    ]
    return make_df(
        spark, "chart_polls", [make_poll(n, chart) for n, chart in enumerate(charts)]
    )


def test_ranking_tied_scores_avoids_partition_skew(many_tasks):
    history = [make_snapshot(n, id=str(n), view_count=n % 2 * n) for n in range(8_000)]
    weights = DEFAULT_WEIGHTS
    ranked_df = rescored_ranks(
        make_df(many_tasks, "historical_events", history), weights, weights
    )
    assert largest_share(ranked_df) < MAX_SHARE
    assert collect_sorted_rows(
        ranked_df.where("old_score = 100").select("new_rank").distinct()
    ) == [(4_001,)]


def test_co_trending_listings_join_avoids_partition_skew(many_tasks, stored):
    partners.find_co_trending_videos(make_skewed_polls(many_tasks))
    [listings_df] = [df for df in stored if "slice" in df.columns]
    assert largest_share(listings_df) < MAX_SHARE


def test_pagerank_iteration_shuffles_listings_once(many_tasks, stored):
    strength.compute_chart_pagerank(make_skewed_polls(many_tasks), iterations=1)
    plan_above_scan = get_physical_plan(stored[-2]).partition("InMemoryTableScan")[0]
    join_plan = plan_above_scan.partition("SortMergeJoin")[2]
    assert "_salt" in join_plan and "Exchange" not in join_plan
    assert plan_above_scan.count("Exchange") == 2


def test_connected_components_avoids_partition_skew_on_hub_node(many_tasks, stored):
    hub_df = many_tasks.range(1, 6_000).selectExpr("0L AS a", "id AS b")
    chain_df = many_tasks.range(10_000, 14_000).selectExpr("id AS a", "id + 1 AS b")
    components_df = components.connected_components(
        hub_df.union(chain_df), edges_per_task=1_500
    )
    assert collect_sorted_rows(components_df.groupBy("component").count(), "count") == [
        (4_001,),
        (6_000,),
    ]
    first_join_df = next(df for df in stored if "Join" in get_physical_plan(df))
    assert (
        largest_share(first_join_df) < MAX_SHARE
        and largest_share(stored[-1]) < MAX_SHARE
    )
