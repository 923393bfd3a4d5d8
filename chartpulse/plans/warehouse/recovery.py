"""Use fault injection to verify that warehouse loads are atomic on the configured storage."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from chartpulse.plans.warehouse.load import load_star
from chartpulse.plans.warehouse.star import STAR_TABLES, init_star, read_published_star
from chartpulse.sources.catalog import Catalog
from chartpulse.sources.tables import read_history


class LoadInterrupted(RuntimeError):
    """Raised to simulate a failure during a load."""


def _inject_load_failure() -> None:
    raise LoadInterrupted("stopped between the dimensions and the facts")


def simulate_load_recovery(catalog: Catalog, history: DataFrame) -> DataFrame:
    """Fail, retry and rerun a load, returning each table's published row count at every step."""
    states = {"rows_before": read_published_star(catalog)}
    try:
        load_star(catalog, history, after_dimensions=_inject_load_failure)
    except LoadInterrupted:
        states["rows_after_failure"] = read_published_star(catalog)
    for step in ("rows_after_load", "rows_after_rerun"):
        load_star(catalog, history)
        states[step] = read_published_star(catalog)

    def count_rows(name: str) -> DataFrame:
        labeled = [
            tables[name].select(lit(step).alias("at"))
            for step, tables in states.items()
        ]
        counts = [count_if(col("at") == step).alias(step) for step in states]
        return reduce(DataFrame.union, labeled).agg(
            lit(name).alias("table_name"), *counts
        )

    return reduce(DataFrame.union, map(count_rows, STAR_TABLES))


def warehouse_load_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash during a load to verify that readers never see partial writes.

    On a working copy of the star schema, a load is interrupted after the dimensions, retried, then
    rerun. Returns one row per table, with the row count visible to readers at each step. Neither
    the failure nor the rerun should change that count.
    """
    return simulate_load_recovery(
        init_star(Catalog(spark), data_dir), read_history(spark, data_dir)
    )
