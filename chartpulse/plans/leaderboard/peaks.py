"""Peak engagement scores per one-minute window, used to build the leaderboard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, window

from chartpulse.functions.utc import MINUTE, truncate_timestamp

WINDOW_MINUTES = 1
WATERMARK_DELAY_MINUTES = 2


def with_watermark(events: DataFrame, time_col: str) -> DataFrame:
    """Set a watermark on `time_col` so streaming queries can evict old state."""
    return events.withWatermark(time_col, f"{WATERMARK_DELAY_MINUTES} minutes")


def minute_peaks(scored_events: DataFrame, time_col: str) -> DataFrame:
    """Compute the max score and row count per minute, id and title, for batch or streaming input."""
    return (
        with_watermark(scored_events, time_col)
        .groupBy(window(time_col, f"{WINDOW_MINUTES} minutes"), "id", "title")
        .agg(
            F.max("engagement_score").alias("score_actual"),
            count("*").alias("deliveries"),
        )
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "id",
            "title",
            "score_actual",
            "deliveries",
        )
    )


def window_start(time_col: str) -> Column:
    return truncate_timestamp(time_col, WINDOW_MINUTES * MINUTE)


def latest_peak(time_col: str, score: Column) -> Column:
    """Aggregate to the latest `window_start` with a non-null score and that window's max score."""
    entry = struct(window_start(time_col).alias("window_start"), score.alias("score"))
    return F.max(when(score.isNotNull(), entry))
