"""Warehouse reports. Facts are pre-aggregated by foreign key before joining to dimensions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    bit_or,
    call_function,
    col,
    count_distinct,
    date_sub,
    desc,
    desc_nulls_last,
    grouping_id,
    lit,
    shiftright,
    try_divide,
    unix_date,
    weekday,
    zeroifnull,
)

from chartpulse.functions.labels import format_mean_label
from chartpulse.operators.ranking import top_n_rows
from chartpulse.plans.leaderboard.board import TOP_SIZE
from chartpulse.plans.warehouse.star import (
    DATE,
    FACT_TABLE,
    FOREIGN_KEYS,
    VIDEO,
    Star,
    read_stored_star,
    join_dimensions,
)
from chartpulse.sources.tables import read_history, read_table

DRILL_DOWN_COLUMNS = ("anio", "mes", "nombre", "country")


def top_videos(
    facts_df: DataFrame, videos_df: DataFrame, limit: int = TOP_SIZE
) -> DataFrame:
    """Return the titles with the highest total score, combining videos that share a title."""
    totals_df = (
        facts_df.where(col("engagement_score").isNotNull())
        .groupBy("id_video")
        .agg(F.sum("engagement_score").alias("total"))
        .join(videos_df, "id_video")
        .groupBy("title")
        .agg(F.sum("total").alias("total_engagement"))
    )
    return top_n_rows(
        totals_df, [desc("total_engagement"), desc_nulls_last("title")], limit
    )


def compute_average_engagement(facts_df: DataFrame) -> DataFrame:
    """Compute the mean score and its label, summing as a decimal to avoid overflow."""
    score = col("engagement_score")
    total = col("total")
    count = col("scores")
    return facts_df.agg(
        F.sum(score.cast("decimal(28,0)")).alias("total"),
        F.count(score).alias("scores"),
    ).select(
        try_divide(total.cast("double"), count).alias("promedio"),
        format_mean_label(total, count).alias("label"),
    )


def count_processed_videos(history_df: DataFrame) -> DataFrame:
    """Count the rows, distinct snapshots and distinct videos in the history."""
    snapshot_id = col("snapshot_id")
    # Snapshot ids are dense, so pack 64 into each bitmask to reduce shuffle size.
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), snapshot_id.bitwiseAND(63).cast("int")
    )
    bucket_counts_df = history_df.groupBy(shiftright(snapshot_id, 6)).agg(
        F.count("*").alias("rows"), bit_count(bit_or(bit)).alias("snapshots")
    )
    totals_df = bucket_counts_df.agg(
        zeroifnull(F.sum("rows")).alias("videos_procesados"),
        zeroifnull(F.sum("snapshots")).alias("distinct_snapshots"),
    )
    return totals_df.withColumn(
        "distinct_videos", history_df.agg(count_distinct("id")).scalar()
    )


def aggregate_engagement_by_date(facts_df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Aggregate the fact count and total score per upload date."""
    return (
        facts_df.groupBy("id_fecha")
        .agg(F.count("*").alias("facts"), F.sum("engagement_score").alias("total"))
        .join(dates_df, "id_fecha")
        .groupBy("fecha")
        .agg(F.sum("facts").alias("facts"), F.sum("total").alias("total"))
    )


def compute_daily_engagement(facts_df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Return daily totals numbered by upload date. The global window has only one row per day."""
    row_number = F.row_number().over(Window.orderBy(asc_nulls_last("fecha")))
    return aggregate_engagement_by_date(facts_df, dates_df).select(
        "fecha", "total", row_number.alias("place")
    )


def compute_week_over_week(facts_df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Compare weekly totals with the previous week. The global window has only one row per week."""
    weekly_df = (
        aggregate_engagement_by_date(facts_df, dates_df.where(col("fecha").isNotNull()))
        .groupBy(date_sub("fecha", weekday("fecha")).alias("week_start"))
        .agg(F.sum("facts").alias("facts"), zeroifnull(F.sum("total")).alias("total"))
    )
    previous_week_window = Window.orderBy(unix_date("week_start")).rangeBetween(-7, -7)
    previous = col("previous_total")
    comparison_df = weekly_df.withColumn(
        "previous_total", F.sum("total").over(previous_week_window)
    )
    return comparison_df.withColumn(
        "change_ratio", try_divide(col("total") - previous, previous)
    )


def build_drill_down(star: Star) -> DataFrame:
    """Roll up by year, month, platform and country; `depth` counts a row's grouping columns."""
    depth = len(DRILL_DOWN_COLUMNS) - bit_count(grouping_id())
    preaggregated_df = (
        star[FACT_TABLE]
        .groupBy(*FOREIGN_KEYS)
        .agg(
            F.count("*").alias("facts"),
            F.count("engagement_score").alias("scores"),
            F.sum("engagement_score").alias("total"),
        )
    )
    return (
        join_dimensions(preaggregated_df, star)
        .rollup(*DRILL_DOWN_COLUMNS)
        .agg(
            depth.alias("depth"),
            F.sum("facts").alias("facts"),
            count_distinct("id_video").alias("videos"),
            F.sum("total").alias("total"),
            try_divide(F.sum("total"), F.sum("scores")).alias("mean_score"),
        )
        .select("depth", *DRILL_DOWN_COLUMNS, "facts", "videos", "total", "mean_score")
    )


def _read_facts_and_dimension(
    spark: SparkSession, data_dir: str, dim_table: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, FACT_TABLE), read_table(
        spark, data_dir, dim_table
    )


def report_top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten titles by total engagement.

    Videos are grouped by title, with all null titles in one group. Facts with a null score or no
    matching video are excluded. Ties are broken by title, descending.
    """
    return top_videos(*_read_facts_and_dimension(spark, data_dir, VIDEO.table))


def report_average_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the non-null engagement scores in the fact table.

    Returns one row: the mean (`promedio`) and a `label` that formats it as an integer with
    thousands separators. Both are null if there are no scores.
    """
    return compute_average_engagement(read_table(spark, data_dir, FACT_TABLE))


def report_videos_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, distinct snapshots and distinct videos in the history.

    Returns one row. The dashboard shows `videos_procesados`, which despite its name counts every
    stored row; the two exact distinct counts are included for context.
    """
    return count_processed_videos(read_history(spark, data_dir))


def report_daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum engagement scores by upload date for the dashboard's line chart.

    Returns one row per date that has facts, numbered chronologically in `place` with a null date
    last. Facts with no match in the date dimension are excluded.
    """
    return compute_daily_engagement(
        *_read_facts_and_dimension(spark, data_dir, DATE.table)
    )


def report_weekly_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the week-over-week change in engagement.

    Returns one row per upload week (starting Monday) that has facts. `change_ratio` is the relative
    change, and is null if the previous week has no facts or a total of 0.
    """
    return compute_week_over_week(
        *_read_facts_and_dimension(spark, data_dir, DATE.table)
    )


def engagement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the star schema at every drill-down level: year, month, platform and country.

    `depth` is the number of grouping columns, from 0 for the grand total to 4, and distinguishes a
    subtotal from a null dimension value. Each row has the fact count, distinct video count, and
    total and mean score. Orphaned facts are excluded.
    """
    return build_drill_down(read_stored_star(spark, data_dir))
