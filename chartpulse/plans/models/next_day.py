"""Next-day predictions for each video: its view count and whether it will still be trending.

Both models train on the history up to a cutoff one week before its end, and predict each day from
the cutoff onward. Features use no data after the day of the prediction, so the actual outcomes can
be used to evaluate the models without leakage.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    date_sub,
    datediff,
    exp,
    first,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    log1p,
    row_number,
    sqrt,
    struct,
    when,
)

from chartpulse.functions.dates import strict_date
from chartpulse.functions.utc import DAY, HOUR, floor_div, time_of_day, utc_date
from chartpulse.plans.models.fitting import fit_least_squares, fit_probability
from chartpulse.plans.trends.growth import filter_snapshots_with_views
from chartpulse.sources.tables import read_history
from chartpulse.sources.workspace import materialize

HELD_OUT_DAYS = 7

# A daily change in ln(views) below 0 or above this limit is treated as a counter error.
MAX_PLAUSIBLE_GROWTH = 2.0


def _build_daily_features(snapshots: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per video and day, with end-of-day features and the next day's views.

    Times are fractions of a day. Duplicate rows do not affect any of the aggregates.
    """
    day_offset = time_of_day("event_time")
    hour_bit = call_function(
        "shiftleft", lit(1), floor_div(day_offset, HOUR).cast("int")
    )
    daily_stats = snapshots.groupBy(
        "id", utc_date("event_time").alias("event_date")
    ).agg(
        F.max("view_count").alias("views"),
        F.min("view_count").alias("lowest_views"),
        (F.min(day_offset) / DAY).alias("first_seen"),
        (F.max(day_offset) / DAY).alias("last_seen"),
        bit_count(bit_or(hour_bit)).alias("hours_seen"),
        F.min(strict_date(col("upload_date"))).alias("uploaded"),
    )
    video_window = Window.partitionBy("id").orderBy("event_date")
    days_known = datediff("event_date", first("event_date").over(video_window))
    seen_next_day = datediff(lead("event_date").over(video_window), "event_date") == 1
    cutoff = history.agg(
        date_sub(utc_date(F.max("event_time")), HELD_OUT_DAYS)
    ).scalar()
    return materialize(
        daily_stats.withColumns(
            {
                "days_seen": row_number().over(video_window),
                "days_known": days_known,
                "tenure": days_known + 1 - first("first_seen").over(video_window),
                "before": lag(struct("event_date", "views", "last_seen")).over(
                    video_window
                ),
                "next_views": when(seen_next_day, lead("views").over(video_window)),
            }
        ).withColumn("past_cutoff", datediff("event_date", cutoff))
    )


def _clip_growth(growth: Column) -> Column:
    return least(greatest(growth, lit(0.0)), lit(MAX_PLAUSIBLE_GROWTH))


def forecast_views(history: DataFrame) -> DataFrame:
    """Return forecast and actual next-day views for each video and day in the holdout period."""
    daily_stats = _build_daily_features(filter_snapshots_with_views(history), history)
    views = col("views")
    last_seen = col("last_seen")
    one_hour = HOUR / DAY
    observed_span = last_seen - col("first_seen") + one_hour
    days_apart = datediff("event_date", "before.event_date")
    time_since_previous = days_apart + last_seen - col("before.last_seen")
    age = greatest(datediff("event_date", "uploaded"), "days_known")
    inverse_age = 1 / (1 + age + last_seen)
    inverse_tenure = 1 / (col("tenure") + last_seen)
    day_remaining = 1 - last_seen
    features = [
        _clip_growth(log(views / col("lowest_views")) / observed_span),
        _clip_growth(
            log(views / col("before.views")) / (time_since_previous + one_hour)
        ),
        inverse_age,
        inverse_tenure,
        day_remaining,
        inverse_age * day_remaining,
        inverse_tenure * day_remaining,
    ]
    # Growth is right-skewed. Its square root is roughly symmetric, so least squares on the
    # transformed label fits the typical video instead of being biased by viral outliers.
    label = sqrt(_clip_growth(log(col("next_views") / views)))
    training = daily_stats.where(
        (col("past_cutoff") < 0) & col("next_views").isNotNull()
    )
    sqrt_growth = greatest(
        fit_least_squares(training, features, label, untrained=0.0), lit(0.0)
    )
    forecast = views * exp(_clip_growth(sqrt_growth**2))
    return daily_stats.where(col("past_cutoff") >= 0).select(
        "id", "event_date", "views", "next_views", forecast.alias("forecast")
    )


def predict_survival(history: DataFrame) -> DataFrame:
    """Return the next-day survival probability and outcome for each holdout video and day."""
    daily_stats = _build_daily_features(history.where(col("id").isNotNull()), history)
    features = [
        col("last_seen"),
        log("hours_seen"),
        log(col("tenure") + HOUR / DAY),
        log("days_seen"),
        col("days_seen") == 1,
        log1p(col("days_known") + 1 - col("days_seen")),
        log1p(greatest("views", lit(0))),
    ]
    past_cutoff = col("past_cutoff")
    seen_next_day = col("next_views").isNotNull()
    probability = fit_probability(
        daily_stats.where(past_cutoff < 0), features, seen_next_day
    )
    return daily_stats.where(past_cutoff >= 0).select(
        "id",
        "event_date",
        when(past_cutoff < HELD_OUT_DAYS, seen_next_day).alias("seen_next_day"),
        probability.alias("probability"),
    )


def next_day_views_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each video's next-day views from its age and recent growth.

    Trains a regression on all but the last week of the history. Returns one row per video and day
    in the holdout period, with that day's views, the `forecast`, and the actual `next_views` if the
    video was seen the next day.
    """
    return forecast_views(read_history(spark, data_dir))


def chart_survival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each video will still be on a chart the next day.

    Trains a logistic regression on all but the last week of the history. Returns one row per video
    and day in the holdout period, with the `probability` and the actual outcome, which is null on
    the last day.
    """
    return predict_survival(read_history(spark, data_dir))
