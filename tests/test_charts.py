"""Test the chart jobs that avoid enumerating video pairs against brute-force implementations."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartpulse.operators.concordance import count_inversions
from chartpulse.plans.charts import agreement, partners, strength
from chartpulse.specs import spec_sql
from tests.support import (
    assert_same_table,
    run_duckdb,
    expected_by_spec,
    make_df,
    item,
    make_poll,
    collect_sorted_rows,
    write_tables,
)


def brute_force_strengths(data_dir):
    poll_items = run_duckdb(
        data_dir, "SELECT items FROM chart_polls WHERE http_status = 200"
    )["items"]
    charts = [
        list(
            dict.fromkeys(
                entry["id"]
                for entry in items or []
                if entry and entry["id"] is not None
            )
        )
        for items in poll_items.to_pylist()
    ]
    poll_counts = Counter(video for chart in charts for video in chart)
    edge_weights = Counter(pair for chart in charts for pair in combinations(chart, 2))
    out_weights = Counter()
    for (_, source), weight in edge_weights.items():
        out_weights[source] += weight
    strengths = {video: 1 / len(poll_counts) for video in poll_counts}
    for _ in range(20):
        dangling_mass = sum(
            value for video, value in strengths.items() if not out_weights[video]
        )
        next_strengths = {
            video: (0.15 + 0.85 * dangling_mass) / len(poll_counts)
            for video in poll_counts
        }
        for (target, source), weight in edge_weights.items():
            next_strengths[target] += (
                0.85 * strengths[source] * weight / out_weights[source]
            )
        strengths = next_strengths
    return [
        (video, poll_counts[video], pytest.approx(strengths[video], rel=1e-10))
        for video in sorted(poll_counts)
    ]


def test_chart_strengths_match_brute_force_pagerank(spark, any_dir):
    result_df = strength.chart_strength_rank(spark, any_dir)
    assert collect_sorted_rows(result_df) == brute_force_strengths(any_dir)


def test_fitted_weights_have_exact_counts_and_match_or_beat_baselines(spark, any_dir):
    def count_pairs(like_weight, comment_weight):
        score_expr = f"view_count + {like_weight}::HUGEINT * like_count + {comment_weight}::HUGEINT * comment_count"
        sql = f"""
            WITH items AS (SELECT *, {score_expr} AS score FROM ({spec_sql("extract_and_publish")}))
            SELECT count(*) AS pairs, count(*) FILTER (a.score > b.score) AS concordant
            FROM items a JOIN items b USING (poll_id)
            WHERE a.chart_position < b.chart_position
        """
        return tuple(run_duckdb(any_dir, sql).to_pylist()[0].values())

    [(pairs, base_concordant, like_weight, comment_weight, fitted_concordant)] = (
        collect_sorted_rows(agreement.score_weights_fit(spark, any_dir))
    )
    assert (pairs, base_concordant) == count_pairs(5, 10)
    assert (pairs, fitted_concordant) == count_pairs(
        int(like_weight), int(comment_weight)
    )
    for baseline_weights in [(5, 10), (0, 0), (20, 100), (100, 100), (100, 1000)]:
        assert (pairs, fitted_concordant) >= count_pairs(*baseline_weights)


def test_agreement_compares_scores_beyond_64_bits_exactly(spark):
    large_count = 10**18 - 1
    items = [
        item("a", 2, large_count, large_count),
        item("b", 1, large_count, large_count),
        item("c", 2, large_count, large_count),
    ]
    result_df = agreement.compute_chart_agreement(
        make_df(spark, "chart_polls", [make_poll(1, items)])
    )
    assert collect_sorted_rows(result_df, "concordant", "discordant", "tied") == [
        (1, 1, 1)
    ]


@settings(deadline=None, database=None)
@given(
    lengths=st.lists(
        st.sampled_from([0, 1, 2, 50, 63, 64, 65, 128, 129, 300]), max_size=5
    ),
    seed=st.integers(0),
)
def test_count_inversions_matches_brute_force_for_any_length(lengths, seed):
    rng = random.Random(seed)
    lists = [[rng.randrange(-9, 9) for _ in range(length)] for length in lengths]
    inversion_counts = count_inversions(
        np.array(sum(lists, []), dtype=int), np.array(lengths, dtype=int)
    )
    assert list(inversion_counts) == [
        sum(a > b for a, b in combinations(values, 2)) for values in lists
    ]


def test_co_trending_matches_spec_on_oversized_and_identical_charts(spark, tmp_path):
    rng = random.Random(5)
    recurring_ids = [f"r{n}" for n in range(700)]
    co_occurring_ids = [f"t{n}" for n in range(600)]
    charts = [
        co_occurring_ids,
        co_occurring_ids[::-1],
        recurring_ids,
        rng.sample(recurring_ids, 400) + co_occurring_ids[:3],
    ]
    charts += [
        rng.sample(recurring_ids[: rng.choice([20, 100, 700])], 12) for _ in range(150)
    ]
    polls = [
        make_poll(poll_id, [item(video) for video in chart])
        for poll_id, chart in enumerate(charts)
    ]
    data_dir = write_tables(tmp_path, chart_polls=polls)
    actual = partners.co_trending_videos(spark, data_dir).toArrow()
    assert_same_table(actual, expected_by_spec(data_dir, "co_trending_videos"))
