"""Impute like counts for videos that hide them."""

from math import log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, exp, when, zeroifnull

from chartpulse.functions.utc import utc_date
from chartpulse.operators.picks import last_per_key
from chartpulse.plans.models.fitting import fit_least_squares
from chartpulse.plans.models.next_day import HELD_OUT_DAYS
from chartpulse.plans.trends.growth import filter_snapshots_with_views
from chartpulse.schemas import HISTORY_ORDER
from chartpulse.sources.tables import read_history
from chartpulse.sources.workspace import materialize

# Fallback like rate, used only when there are no videos with visible likes to train on.
TYPICAL_LIKES_PER_VIEW = 0.03


def estimate_likes(history: DataFrame) -> DataFrame:
    """Return each video's latest counts and a like count estimated from its views and comments.

    Like rate correlates with comment rate. The model is fitted on videos with visible likes
    ('train'), holding out those seen in the last week for evaluation ('test').
    """
    views = col("view_count")
    likes = col("like_count")
    comments = col("comment_count")
    snapshots = filter_snapshots_with_views(history).select(
        "id", *HISTORY_ORDER, views, likes, comments
    )
    last_day = history.agg(utc_date(F.max("event_time"))).scalar()
    is_recent = datediff(last_day, utc_date("event_time")) < HELD_OUT_DAYS
    subset = when(likes <= 0, "hidden").when(is_recent, "test").otherwise("train")
    latest_snapshots = last_per_key(snapshots, ["id"], HISTORY_ORDER)
    videos = materialize(latest_snapshots.withColumn("subset", subset))
    log_like_rate = fit_least_squares(
        videos.where(col("subset") == "train"),
        features=[comments > 0, zeroifnull(F.log(comments / views))],
        label=F.log(likes / views),
        untrained=log(TYPICAL_LIKES_PER_VIEW),
    )
    estimated_likes = views * exp(log_like_rate)
    return videos.select(
        "id", views, likes, "subset", estimated_likes.alias("estimated_likes")
    )


def hidden_likes_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute hidden like counts, which otherwise lower a video's engagement score.

    Returns one row per video, from its latest snapshot with views. `subset` is 'hidden' for videos
    that need imputation, 'train' for the training set, and 'test' for the holdout set of videos
    seen in the last week.
    """
    return estimate_likes(read_history(spark, data_dir))
