"""Test the models for row coverage, held-out accuracy against baselines, and data leakage."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from chartpulse.plans.models import hidden_likes, next_day, profiles
from chartpulse.sources.tables import read_history
from tests.support import (
    assert_same_table,
    timestamp_at,
    run_duckdb,
    make_df,
    collect_sorted_rows,
    make_snapshot,
)

LAST_DAY = "(SELECT max(event_time)::DATE FROM historical_events)"

DAILY_VIEWS = """
    WITH days AS (
        SELECT id, event_time::DATE AS event_date, max(view_count) AS views
        FROM historical_events WHERE id IS NOT NULL AND {condition} GROUP BY ALL
    )
    SELECT d.*, n.views AS next_views
    FROM days d LEFT JOIN days n ON n.id = d.id AND n.event_date = d.event_date + 1
"""
VIEWED_DAYS = DAILY_VIEWS.format(condition="view_count > 0")
ALL_DAYS = DAILY_VIEWS.format(condition="true")


@pytest.fixture(params=["sample_dir", "large_sample_dir"])
def learnable_dir(request):
    return request.getfixturevalue(request.param)


def assert_positive_and_finite(column):
    values = column.to_numpy()
    assert np.all(np.isfinite(values) & (values > 0))


def test_forecast_covers_every_held_out_day(spark, any_dir):
    result = next_day.next_day_views_forecast(spark, any_dir).toArrow()
    expected = run_duckdb(
        any_dir, f"FROM ({VIEWED_DAYS}) WHERE event_date >= {LAST_DAY} - 7"
    )
    assert_same_table(result.drop_columns("forecast"), expected)
    assert_positive_and_finite(result["forecast"])


def test_forecast_beats_no_growth_and_median_growth_baselines(spark, learnable_dir):
    labeled = next_day.next_day_views_forecast(spark, learnable_dir).toPandas().dropna()
    before_cutoff_sql = f"FROM ({VIEWED_DAYS}) WHERE event_date < {LAST_DAY} - 7"
    median_sql = f"SELECT median(next_views / views) {before_cutoff_sql}"
    median_growth = run_duckdb(learnable_dir, median_sql)[0][0].as_py()

    def log_mae(forecast):
        return np.abs(np.log(forecast / labeled.next_views)).mean()

    assert log_mae(labeled.forecast) < min(
        log_mae(labeled.views), log_mae(labeled.views * median_growth)
    )


def test_survival_covers_every_held_out_day(spark, any_dir):
    result = next_day.chart_survival_model(spark, any_dir).toArrow()
    expected_sql = f"""
        SELECT id, event_date,
            if(event_date < {LAST_DAY}, next_views IS NOT NULL, NULL) AS seen_next_day
        FROM ({ALL_DAYS}) WHERE event_date >= {LAST_DAY} - 7
    """
    assert_same_table(
        result.drop_columns("probability"), run_duckdb(any_dir, expected_sql)
    )
    assert all(
        0 <= probability <= 1 for probability in result["probability"].to_pylist()
    )


def test_survival_model_meets_auc_threshold(spark, learnable_dir):
    labeled = next_day.chart_survival_model(spark, learnable_dir).toPandas().dropna()
    survived = labeled.seen_next_day.astype(bool)
    positives = survived.sum()
    negatives = (~survived).sum()
    u_statistic = (
        labeled.probability.rank()[survived].sum() - positives * (positives + 1) / 2
    )
    assert u_statistic / (positives * negatives) >= (
        0.65 if min(positives, negatives) >= 500 else 0.55
    )


@pytest.mark.parametrize(
    "model, prediction",
    [(next_day.forecast_views, "forecast"), (next_day.predict_survival, "probability")],
)
def test_predictions_ignore_future_data(spark, sample_dir, model, prediction):
    history_df = read_history(spark, sample_dir)
    is_after_cutoff = col("event_time") >= "2025-03-22"
    altered_df = history_df.where(
        ~is_after_cutoff | (col("country") == "US")
    ).withColumn("view_count", when(is_after_cutoff, 7).otherwise(col("view_count")))

    def predict_at_cutoff(df):
        predictions_df = model(df).where(col("event_date") == "2025-03-21")
        return predictions_df.select("id", col(prediction).cast("float")).toArrow()

    original = predict_at_cutoff(history_df)
    assert original.num_rows > 0
    assert_same_table(predict_at_cutoff(altered_df), original)


def test_likes_are_estimated_for_every_video(spark, any_dir):
    result = hidden_likes.hidden_likes_estimate(spark, any_dir).toArrow()
    expected_sql = f"""
        SELECT id, view_count, like_count, CASE WHEN like_count <= 0 THEN 'hidden'
            WHEN event_time::DATE > {LAST_DAY} - 7 THEN 'test' ELSE 'train' END AS subset
        FROM historical_events WHERE id IS NOT NULL AND view_count > 0
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_time DESC, snapshot_id DESC) = 1
    """
    assert_same_table(
        result.drop_columns("estimated_likes"), run_duckdb(any_dir, expected_sql)
    )
    assert_positive_and_finite(result["estimated_likes"])


def test_estimated_likes_beat_median_like_rate_baseline(spark, learnable_dir):
    videos = hidden_likes.hidden_likes_estimate(spark, learnable_dir).toPandas()
    train = videos[videos.subset == "train"]
    test = videos[videos.subset == "test"]

    def log_mae(estimate):
        return np.abs(np.log(estimate / test.like_count)).mean()

    baseline = test.view_count * (train.like_count / train.view_count).median()
    assert log_mae(test.estimated_likes) <= 0.8 * log_mae(baseline)


def test_estimated_likes_ignore_held_out_labels(spark, sample_dir):
    history_df = read_history(spark, sample_dir)
    altered_likes = when(col("event_time") >= "2025-03-22", 1).otherwise(
        col("like_count")
    )
    original, altered = [
        hidden_likes.estimate_likes(df).select("id", "estimated_likes").toArrow()
        for df in (history_df, history_df.withColumn("like_count", altered_likes))
    ]
    assert_same_table(altered, original)


def test_profiles_contain_expected_features_per_video(spark, any_dir):
    result = profiles.video_profile_clusters(spark, any_dir).toArrow()
    expected_sql = """
        SELECT id, ln(max(view_count)) AS log_views,
            ln(max(view_count) / min(view_count)) AS log_growth,
            max(like_count) / max(view_count) AS like_rate,
            ln(count(DISTINCT event_time::DATE)) AS log_days
        FROM historical_events WHERE id IS NOT NULL AND view_count > 0 GROUP BY id
    """
    assert_same_table(
        result.drop_columns("cluster_no"), run_duckdb(any_dir, expected_sql)
    )
    assert set(result["cluster_no"].to_pylist()) <= {0, 1, 2, 3}


def test_clusters_converge_with_lower_inertia_than_view_quartiles(spark, learnable_dir):
    videos = profiles.video_profile_clusters(spark, learnable_dir).toPandas()
    videos = videos.sort_values(["log_views", "id"])
    features = videos[list(profiles.FEATURES)].to_numpy()
    points = features / features.std(axis=0)
    clusters = videos.cluster_no.to_numpy()

    def squared_distances(labels):
        centroids = np.array(
            [points[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def inertia(labels):
        return squared_distances(labels)[np.arange(len(points)), labels].sum()

    assert set(clusters) == {0, 1, 2, 3}
    assert (squared_distances(clusters).argmin(axis=1) == clusters).mean() >= 0.98
    assert inertia(clusters) < inertia(np.arange(len(points)) * 4 // len(points))


@pytest.mark.parametrize("days", [[0], [0, 20], [0, 1, 20], list(range(12))])
def test_models_handle_minimal_training_data(spark, days):
    rows = [
        make_snapshot(
            day, view_count=10, like_count=1, event_time=timestamp_at(days=day)
        )
        for day in days
    ]
    history_df = make_df(
        spark, "historical_events", [*rows, make_snapshot(99, id="b", view_count=5)]
    )
    assert_positive_and_finite(
        next_day.forecast_views(history_df).toArrow()["forecast"]
    )
    assert_positive_and_finite(
        hidden_likes.estimate_likes(history_df).toArrow()["estimated_likes"]
    )
    assert all(
        0 <= p <= 1
        for (p,) in collect_sorted_rows(
            next_day.predict_survival(history_df), "probability"
        )
    )
    assert (
        len(
            collect_sorted_rows(
                profiles.cluster_profiles(profiles.video_profiles(history_df))
            )
        )
        == 2
    )


NEXT_COUNTRIES_SQL = f"""
    WITH seen AS (
        SELECT id, country, event_time::DATE AS event_date, (event_time, snapshot_id) AS moment
        FROM historical_events WHERE id IS NOT NULL AND country IS NOT NULL
    ), debuts AS (
        SELECT id, country, min(event_date) AS debut, min(moment) AS moment FROM seen GROUP BY ALL
    ), popular AS (
        SELECT country, count(*) AS videos FROM debuts WHERE debut <= {LAST_DAY} - 7 GROUP BY ALL
    )
    SELECT id, event_date,
        first(country ORDER BY moment) FILTER (debut > event_date) AS next_country,
        list(country) FILTER (debut <= event_date) AS reached,
        (SELECT list(country ORDER BY videos DESC, country) FROM popular) AS by_popularity
    FROM (SELECT DISTINCT id, event_date FROM seen) JOIN debuts USING (id)
    WHERE event_date >= {LAST_DAY} - 7
    GROUP BY id, event_date
"""
