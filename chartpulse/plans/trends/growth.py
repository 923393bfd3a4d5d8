"""Changes in video counters over time.

Most of these analyses first aggregate to one row per video and hour. This bounds each window
partition by the number of hours in the history, regardless of how many snapshots a video has.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lag,
    log,
    log1p,
    regr_intercept,
    regr_r2,
    regr_slope,
    size,
    sort_array,
    when,
)

from chartpulse.functions.scoring import engagement_score
from chartpulse.functions.utc import floor_div, to_epoch_hour, from_epoch_hour
from chartpulse.operators.timelines import Timeline, previous_max
from chartpulse.schemas import HISTORY_ORDER
from chartpulse.sources.tables import read_history


def filter_snapshots_with_views(history: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a positive view count; missing counts are stored as 0."""
    return history.where(col("id").isNotNull() & (col("view_count") > 0))


def _hourly_peaks(history: DataFrame, measure: Column) -> DataFrame:
    hourly = filter_snapshots_with_views(history).groupBy(
        "id", to_epoch_hour("event_time").alias("hour")
    )
    return hourly.agg(F.max(measure).alias("peak"))


def _hourly_video_window() -> WindowSpec:
    return Window.partitionBy("id").orderBy("hour")


def _delta_from_previous(column: str) -> Column:
    return col(column) - lag(column).over(_hourly_video_window())


def compute_velocity(history: DataFrame) -> DataFrame:
    """Compute each video's hourly peak score and its gain since the previous observed hour."""
    return _hourly_peaks(history, engagement_score()).select(
        "id",
        from_epoch_hour(col("hour")).alias("hour_start"),
        col("peak").alias("peak_score"),
        _delta_from_previous("hour").alias("hours_since"),
        _delta_from_previous("peak").alias("gain"),
        (_delta_from_previous("peak") / _delta_from_previous("hour")).alias(
            "gain_per_hour"
        ),
    )


def detect_view_spikes(
    history: DataFrame,
    factor: float = 3,
    min_rate: float = 1000,
    baseline_size: int = 5,
    min_baseline_size: int = 3,
) -> DataFrame:
    """Return the hours whose view rate exceeds `factor` times the median of the preceding rates."""
    rate = col("rate")
    baseline = col("baseline")
    count = size("recent")
    baseline_window = _hourly_video_window().rowsBetween(-baseline_size, -1)
    middle_sum = get("recent", floor_div(count - 1, 2).cast("int")) + get(
        "recent", floor_div(count, 2).cast("int")
    )
    return (
        _hourly_peaks(history, col("view_count"))
        .withColumn("rate", _delta_from_previous("peak") / _delta_from_previous("hour"))
        .withColumn("recent", sort_array(collect_list(rate).over(baseline_window)))
        .withColumn("baseline", when(count >= min_baseline_size, middle_sum / 2))
        .where((baseline > 0) & (rate > factor * baseline) & (rate >= min_rate))
        .select(
            "id", from_epoch_hour(col("hour")).alias("hour_start"), "rate", "baseline"
        )
    )


def fit_growth_curves(history: DataFrame, min_points: int = 3) -> DataFrame:
    """Fit ln(views) against ln(1 + hours since first seen) by least squares for each video."""
    age_hours = col("hour") - F.min("hour").over(Window.partitionBy("id"))
    return (
        _hourly_peaks(history, col("view_count"))
        .select("id", log1p(age_hours).alias("x"), log("peak").alias("y"))
        .groupBy("id")
        .agg(
            F.count("*").alias("points"),
            regr_intercept("y", "x").alias("intercept"),
            regr_slope("y", "x").alias("slope"),
            regr_r2("y", "x").alias("r_squared"),
            (F.min("y") < F.max("y")).alias("moves"),
        )
        .where((col("points") >= min_points) & col("moves"))
        .drop("moves")
    )


def detect_view_count_drops(history: DataFrame) -> DataFrame:
    """Return the snapshots whose view count is below the video's previous peak.

    A drop is 'minor' if it is at most 1% of that peak.
    """
    views = col("view_count")
    peak = col("earlier_peak")
    counts = history.where(col("id").isNotNull()).select("id", *HISTORY_ORDER, views)
    timeline = Timeline.of(counts, ["id"], HISTORY_ORDER).look_back(
        earlier_peak=previous_max(views)
    )
    drop_kind = (
        when(views == 0, "zeroed")
        .when(peak - views <= floor_div(peak, 100), "minor")
        .otherwise("major")
    )
    # Duplicates don't affect the running maximum, so deduplicate only the few filtered rows.
    drops = (
        timeline.rows.where(views < peak)
        .select("snapshot_id", "id", views, peak)
        .distinct()
    )
    return drops.withColumns({"shortfall": peak - views, "kind": drop_kind})


def engagement_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's score gain per hour, so fast-growing videos can outrank older ones.

    Returns one row per video and UTC hour in which it had views, with its peak score for that hour.
    `gain` is the change since the previous such hour, `hours_since` hours earlier, and is null for
    the video's first row.
    """
    return compute_velocity(read_history(spark, data_dir))


def virality_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the hours in which a video's view rate spikes above its recent baseline.

    `rate` is the views gained per hour since the video was last seen, and `baseline` is the median
    of its previous three to five rates. Returns one row per video and hour where the rate is at
    least 1,000 and more than three times a positive baseline.
    """
    return detect_view_spikes(read_history(spark, data_dir))


def view_growth_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each video's views as a power law of its age; the exponent shows if it is still growing.

    Fits ln(views) = intercept + slope * ln(1 + hours since first seen) to the video's hourly peaks.
    Returns one row per video with at least three such `points` and a non-constant view count.
    """
    return fit_growth_curves(read_history(spark, data_dir))


def counter_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drops in cumulative view counts, which should never decrease.

    Returns one row per snapshot below the video's `earlier_peak`, with the `shortfall`. `kind`
    suggests the cause: 'zeroed' for a missing count, 'minor' (up to 1%) for a stale cache, and
    'major' for purged views.
    """
    return detect_view_count_drops(read_history(spark, data_dir))
