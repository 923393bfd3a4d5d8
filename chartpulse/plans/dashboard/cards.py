"""KPI cards: the most viewed snapshot among uploads from the latest day, week and month."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    create_map,
    date_sub,
    desc_nulls_last,
    explode,
    lit,
    struct,
)

from chartpulse.functions.dates import lenient_date
from chartpulse.functions.labels import title_label, views_label
from chartpulse.sources.tables import read_history

# Lookback in days for each card, relative to the latest upload date.
PERIODS = {"day": 0, "week": 7, "month": 30}


def most_viewed(*columns: str) -> Column:
    """Aggregate to the row with the highest view_count, breaking ties by lowest snapshot_id."""
    tiebreaker = bitwise_not("snapshot_id").alias("stored_first")
    return F.max(struct("view_count", tiebreaker, "snapshot_id", *columns))


def build_kpi_cards(
    history_df: DataFrame, periods: Mapping[str, int] = PERIODS
) -> DataFrame:
    """Build one row per period in a single scan, parsing each distinct date string only once."""
    daily_top_df = (
        history_df.groupBy("upload_date")
        .agg(most_viewed("title").alias("best"))
        .groupBy(lenient_date(col("upload_date")).alias("fecha"))
        .agg(F.max("best").alias("best"))
    )
    # With one row per date, the longest period bounds the number of rows needed.
    recent_days_df = daily_top_df.orderBy(desc_nulls_last("fecha")).limit(
        max(periods.values()) + 1
    )
    lookback_map = create_map(
        *[lit(item) for period in periods.items() for item in period]
    )
    return (
        recent_days_df.withColumn("latest", F.max("fecha").over(Window.partitionBy()))
        .select("*", explode(lookback_map).alias("period_name", "days"))
        .withColumn("from_date", date_sub("latest", "days"))
        .where(col("fecha") >= col("from_date"))
        .groupBy("period_name", "from_date")
        .agg(F.max("best").alias("best"))
        .select(
            "period_name",
            "from_date",
            "best.snapshot_id",
            "best.view_count",
            title_label("best.title").alias("title_label"),
            views_label("best.view_count").alias("views_label"),
        )
    )


def top_of_day_week_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most viewed snapshot among recent uploads for each of the three KPI cards.

    The periods look back 0, 7 and 30 days from the latest upload date in the history, parsed from
    any supported format. Returns one row per period with the top snapshot and the card's two
    labels. Ties go to the snapshot stored first.
    """
    return build_kpi_cards(read_history(spark, data_dir))
