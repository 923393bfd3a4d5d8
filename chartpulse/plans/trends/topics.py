"""Detection of emerging topics from the terms in trending video titles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_append,
    col,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    lead,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    struct,
    unix_date,
)

from chartpulse.functions.utc import utc_date
from chartpulse.operators.ranking import top_n_per_group
from chartpulse.plans.leaderboard.board import TOP_SIZE
from chartpulse.sources.tables import read_history
from chartpulse.sources.workspace import materialize

TERM_PATTERN = r"[\p{L}\p{M}]+"
# Sentinel term added to every title, so its counts are the totals across all videos.
_ANY_TERM = ""


def _term_counts(history: DataFrame, lookback_days: int) -> DataFrame:
    """Count distinct videos per country, day and term, both on that day and in the lookback window.

    Each occurrence is carried forward no further than the video's next occurrence of the term. A
    video therefore counts once per day, and plain sums give the distinct counts.
    """
    terms = regexp_extract_all(lower("title"), lit(TERM_PATTERN), 0)
    occurrences = (
        history.dropna(subset=["id", "title"])
        .select(
            "country", "id", "title", unix_date(utc_date("event_time")).alias("seen")
        )
        .distinct()
        .select(
            "country",
            "id",
            "seen",
            explode(array_append(terms, _ANY_TERM)).alias("term"),
        )
        .distinct()
    )
    next_seen = lead("seen").over(
        Window.partitionBy("country", "id", "term").orderBy("seen")
    )
    return (
        occurrences.withColumn("until", least(next_seen, col("seen") + lookback_days))
        .withColumn("day", explode(sequence("seen", "until")))
        .groupBy(struct("country", "day").alias("chart"), "term")
        .agg(
            count_if(col("day") == col("seen")).alias("videos"),
            count_if(col("day") > col("seen")).alias("earlier_videos"),
        )
    )


def rising_terms(
    history: DataFrame,
    top_n: int = TOP_SIZE,
    lookback_days: int = 7,
    min_videos: int = 2,
) -> DataFrame:
    """Return the terms with the highest lift in share of videos, per country and day."""
    counts = materialize(
        _term_counts(history, lookback_days).where(col("videos") >= min_videos)
    )
    is_total = col("term") == _ANY_TERM
    baseline = col("earlier_videos") + 1
    totals = (
        counts.where(is_total)
        .select("chart", "videos", baseline)
        .toDF("chart", "now", "before")
    )
    # All terms in a chart share the same totals, so the top N can be selected before the join.
    sort_order = [(col("videos") / baseline).desc(), desc("videos"), "term"]
    return (
        top_n_per_group(counts.where(~is_total), ["chart"], sort_order, top_n)
        .join(totals, "chart")
        .withColumn("lift", col("videos") * col("before") / (col("now") * baseline))
        .where("lift > 1")
        .withColumn("event_date", date_from_unix_date("chart.day"))
        .select(
            "chart.country",
            "event_date",
            "place",
            "term",
            "videos",
            "earlier_videos",
            "lift",
        )
    )


def rising_title_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten title terms by lift over the previous week, per country and UTC day.

    A term is a lowercased sequence of letters and must appear in at least two videos that day.
    `lift` is its share of the day's videos divided by its share in the previous seven days, with
    add-one smoothing on both earlier counts. Only lifts above 1 are returned. Ties are broken by
    descending video count, then by ascending term.
    """
    return rising_terms(read_history(spark, data_dir))
