"""Extractor health monitoring, to detect outages while they are still in progress."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from chartpulse.functions.utc import SECOND, micros_between
from chartpulse.plans.extractor.health import OUTAGE_SECONDS
from chartpulse.plans.extractor.items import HTTP_QUOTA_EXCEEDED, has_chart_items
from chartpulse.schemas import POLL_ORDER, POLLS
from chartpulse.sources.tables import stream_table
from chartpulse.streaming.runner import CATCH_UP_SETTINGS, run_jobs
from chartpulse.streaming.windows import AggregateJob


class ExtractorStatus(AggregateJob):
    """Tracks each extractor's latest poll and latest chart. Polls may arrive out of order."""

    table_name = "extractor_status"
    keys = ("extractor_id",)

    def plan(self, source_df: DataFrame) -> DataFrame:
        latest_poll = F.max(struct(*POLL_ORDER, "region_code", "http_status"))
        return source_df.groupBy("extractor_id").agg(
            latest_poll["region_code"].alias("region_code"),
            latest_poll["fetched_at"].alias("last_poll_at"),
            latest_poll["http_status"].alias("last_http_status"),
            F.max(when(has_chart_items(), col("fetched_at"))).alias("last_chart_at"),
        )

    def read(self) -> DataFrame:
        """Return each extractor's state as of the latest poll across all extractors."""
        extractors_df = self.table.read()
        as_of = extractors_df.agg(F.max("last_poll_at")).scalar()
        outage_threshold = OUTAGE_SECONDS * SECOND
        state = (
            when(micros_between("last_chart_at", as_of) < outage_threshold, "healthy")
            .when(micros_between("last_poll_at", as_of) >= outage_threshold, "silent")
            .when(col("last_http_status") == HTTP_QUOTA_EXCEEDED, "out_of_quota")
            .otherwise("failing")
        )
        return extractors_df.withColumn("state", state)


def stream_extractor_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report which extractors are not currently delivering charts, and why.

    Returns one row per extractor, as of the latest poll across all extractors. An extractor is
    'healthy' if its last chart is less than two minutes old. Otherwise it is 'silent' if it hasn't
    polled in that time, 'out_of_quota' if its last poll exceeded the quota, or else 'failing'.
    """
    job = ExtractorStatus(spark, output)
    polls_df = stream_table(spark, data_dir, POLLS, spread=False)
    run_jobs([(job, polls_df)], settings=CATCH_UP_SETTINGS)
    return job.read()
