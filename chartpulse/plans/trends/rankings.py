"""Video rankings keyed by id, so shared or edited titles do not affect them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, desc, struct

from chartpulse.functions.scoring import DEFAULT_WEIGHTS, ScoreWeights, engagement_score
from chartpulse.functions.utc import utc_date
from chartpulse.operators.joins import salted_join
from chartpulse.operators.picks import last_per_key
from chartpulse.operators.ranking import top_n_per_group
from chartpulse.operators.timelines import Timeline, total
from chartpulse.plans.leaderboard.board import TOP_SIZE
from chartpulse.schemas import COUNT_FIELDS, HISTORY_ORDER
from chartpulse.sources.tables import read_history
from chartpulse.sources.workspace import materialize

TRIAL_WEIGHTS = ScoreWeights(likes=20, comments=50, dislikes=-20)


def top_videos_by_country_day(history: DataFrame, top_n: int = TOP_SIZE) -> DataFrame:
    """Return the top videos by peak score per country and day, with the title at that peak."""
    tie_breaker = bitwise_not("snapshot_id").alias("stored_first")
    peak = F.max(struct(engagement_score().alias("peak_score"), tie_breaker, "title"))
    peaks = (
        history.where(col("id").isNotNull())
        .groupBy("country", utc_date("event_time").alias("event_date"), "id")
        .agg(peak["title"].alias("title"), peak["peak_score"].alias("peak_score"))
    )
    ranked = top_n_per_group(
        peaks, ["country", "event_date"], [desc("peak_score"), "id"], top_n
    )
    return ranked.select("country", "event_date", "place", "id", "title", "peak_score")


def rescored_ranks(
    history: DataFrame, old: ScoreWeights, new: ScoreWeights
) -> DataFrame:
    """Compute each video's latest score and rank under two sets of weights. Ties share a rank."""
    counts = history.where(col("id").isNotNull()).select(
        "id", *HISTORY_ORDER, *COUNT_FIELDS
    )
    videos = materialize(
        last_per_key(counts, ["id"], HISTORY_ORDER).select(
            "id",
            engagement_score(old).alias("old_score"),
            engagement_score(new).alias("new_score"),
        )
    )
    # Rank distinct scores so that a large group of tied videos takes only one row.
    histogram = (
        videos.unpivot([], ["old_score", "new_score"], "scoring", "score")
        .groupBy("scoring", "score")
        .count()
        .withColumn("best_first", bitwise_not("score"))
    )
    ranks = Timeline.of(histogram, ["scoring"], ["best_first"]).look_back(
        above=total(col("count"))
    )
    for score, rank in (("old_score", "old_rank"), ("new_score", "new_rank")):
        score_ranks = ranks.rows.where(col("scoring") == score)
        lookup = score_ranks.select(
            col("score").alias(score), (col("above") + 1).alias(rank)
        )
        videos = salted_join(videos, lookup, [score], spread_by="id")
    rank_gain = col("old_rank") - col("new_rank")
    return videos.select(
        "id",
        "old_score",
        "new_score",
        "old_rank",
        "new_rank",
        rank_gain.alias("places_gained"),
    )


def top_videos_per_country_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten video ids for each country and UTC day.

    Each video is ranked by its peak score of the day and listed with its title at that peak. Ties
    are broken by ascending id, and rows with a null country are ranked as a separate group.
    """
    return top_videos_by_country_day(read_history(spark, data_dir))


def history_rescore_ranks(
    spark: SparkSession,
    data_dir: str,
    old: ScoreWeights = DEFAULT_WEIGHTS,
    new: ScoreWeights = TRIAL_WEIGHTS,
) -> DataFrame:
    """Compare video ranks under two sets of score weights.

    Returns one row per video, scored from its latest snapshot under the `old` and `new` weights.
    Videos with equal scores share a rank, and `places_gained` is positive if the new weights
    improve the video's rank.
    """
    return rescored_ranks(read_history(spark, data_dir), old, new)
