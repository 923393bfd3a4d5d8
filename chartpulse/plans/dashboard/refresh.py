"""Publish dashboard panels as small precomputed tables, so page views never scan source data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from chartpulse.plans.dashboard.reports import (
    compute_average_engagement,
    aggregate_engagement_by_date,
    top_videos,
)
from chartpulse.plans.leaderboard.board import get_top_entries
from chartpulse.plans.warehouse.star import DATE, FACT_TABLE, VIDEO, Star
from chartpulse.sources.catalog import Catalog
from chartpulse.sources.tables import read_history, read_table


def build_panels(
    leaderboard_df: DataFrame, history_df: DataFrame, star: Star
) -> dict[str, DataFrame]:
    """Build a (label, amount) DataFrame for each panel."""
    facts_df = star[FACT_TABLE].where(col("engagement_score").isNotNull())
    null_label = lit(None)
    panels = {
        "live": get_top_entries(leaderboard_df).select("title", "score"),
        "top_videos": top_videos(facts_df, star[VIDEO.table]).select(
            "title", "total_engagement"
        ),
        "average": compute_average_engagement(facts_df).select(null_label, "promedio"),
        "processed": history_df.agg(null_label, count("*")),
        "daily": aggregate_engagement_by_date(facts_df, star[DATE.table]).select(
            "fecha", "total"
        ),
    }
    output_cols = [col("label").cast("string"), col("amount").cast("double")]
    return {
        name: df.toDF("label", "amount").select(*output_cols)
        for name, df in panels.items()
    }


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all dashboard panels together as small tables, replacing the previous versions.

    Returns one row per `panel` and `label`, with its `amount`. 'live' is the top of the
    leaderboard, 'top_videos' the top titles in the warehouse, and 'daily' the total per upload
    date. 'average' and 'processed' are scalars with a null label. Facts with a null score are
    excluded.
    """
    star = {
        name: read_table(spark, data_dir, name)
        for name in (FACT_TABLE, VIDEO.table, DATE.table)
    }
    leaderboard_df = read_table(spark, data_dir, "board_entries")
    history_df = read_history(spark, data_dir)
    published = Catalog(spark, output).replace_all(
        build_panels(leaderboard_df, history_df, star)
    )
    panel_dfs = [
        df.select(lit(name).alias("panel"), "*") for name, df in published.items()
    ]
    return reduce(DataFrame.union, panel_dfs)
