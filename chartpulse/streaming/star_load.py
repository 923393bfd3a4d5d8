"""Streaming star schema load from the topic, instead of periodic batch loads from the history."""

from pyspark.sql import DataFrame, SparkSession

from chartpulse.plans.warehouse.load import load_star
from chartpulse.plans.warehouse.star import (
    FACT_TABLE,
    NATURAL_KEYS,
    init_star,
    read_published_star,
    join_dimensions,
)
from chartpulse.schemas import ARRIVAL_ORDER
from chartpulse.sources.messages import decode_messages
from chartpulse.sources.tables import read_table
from chartpulse.sources.workspace import cached
from chartpulse.streaming.replay import consume_and_read_output
from chartpulse.streaming.runner import TableSinkJob


class StarLoad(TableSinkJob):
    """Runs one warehouse load per micro-batch. `stored_dir` holds the initial star schema."""

    needs_arrival_order = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        stored_dir: str | None = None,
    ):
        super().__init__(spark, folder)
        self.stored_dir = stored_dir

    def plan(self, source_df: DataFrame) -> DataFrame:
        return decode_messages(source_df)

    def create_tables(self, output_df: DataFrame) -> None:
        init_star(self.catalog, self.stored_dir)

    def store(self, batch_df: DataFrame) -> None:
        with cached(batch_df):
            load_star(self.catalog, batch_df, order=ARRIVAL_ORDER)

    def read(self) -> DataFrame:
        """Return the facts joined to their dimensions, excluding unmatched facts."""
        star_tables = read_published_star(self.catalog)
        return join_dimensions(star_tables[FACT_TABLE], star_tables)


def stream_warehouse_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the stored star schema directly from the topic, with one atomic load per batch.

    Follows the rules of `warehouse_incremental_load`, except that each fact comes from the first
    message to arrive. Returns one row per newly inserted fact, identified by its natural keys.
    """
    facts_df = consume_and_read_output(
        StarLoad(spark, output, stored_dir=data_dir), data_dir
    )
    new_facts_df = facts_df.join(
        read_table(spark, data_dir, FACT_TABLE), "id_fact", "left_anti"
    )
    return new_facts_df.select(*NATURAL_KEYS, "view_count", "engagement_score")
