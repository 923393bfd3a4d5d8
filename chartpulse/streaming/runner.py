"""Base classes for streaming jobs and a runner that executes them concurrently."""

import json
import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from chartpulse.session import is_local, session_settings, shuffle_partitions
from chartpulse.sources.catalog import Catalog
from chartpulse.sources.folders import Folder
from chartpulse.sources.workspace import new_workspace

log = logging.getLogger(__name__)

STATE_PARTITIONS_SETTING = "spark.chartpulse.statePartitions"
# For jobs that process stored files and then stop: state eviction can wait for the next batch with
# data instead of triggering an empty micro-batch.
CATCH_UP_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# On a local disk, Spark's default checkpoint file manager spawns several processes per file.
_LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output in one folder.

    A job created with an earlier job's folder resumes from that job's checkpoint.
    """

    output_mode = "append"
    settings: Mapping[str, str] = {}
    # Whether messages must be in arrival order across batches.
    needs_arrival_order = False

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_workspace(spark, "stream")
        self.progress_path = f"{self.folder}/progress"

    def plan(self, source_df: DataFrame) -> DataFrame:
        """Transform the source stream into the output stream."""
        return source_df

    @abstractmethod
    def sink(self, output_df: DataFrame) -> DataStreamWriter:
        """Return the writer for the output stream."""

    def rows_read(self, progress: StreamingQueryProgress) -> int:
        return progress.numInputRows

    def start(
        self, source_df: DataFrame, every_seconds: int | None = None
    ) -> StreamingQuery:
        """Start the query with an `every_seconds` trigger, or `availableNow` by default."""
        writer = self.sink(self.plan(source_df)).outputMode(self.output_mode)
        if every_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{every_seconds} seconds")
        local_settings = _LOCAL_SETTINGS if is_local(self.spark) else {}
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(state_partitions(self.spark))
        }
        with session_settings(
            self.spark, {**local_settings, **shuffle_settings, **self.settings}
        ):
            return writer.start(checkpointLocation=self.progress_path)


class FileSinkJob(StreamJob):
    """An append-only job that uses Spark's Parquet sink for exactly-once writes."""

    divided_by: Sequence[str] = ()

    def sink(self, output_df: DataFrame) -> DataStreamWriter:
        folder = Folder(self.spark, self.folder)
        # The sink writes nothing until there is data, but readers need the schema from the start.
        if not folder.exists("schema.json"):
            folder.write_new_text("schema.json", output_df.schema.json())
        writer = output_df.writeStream.format("parquet").option(
            "path", folder.path_of("output")
        )
        return writer.partitionBy(*self.divided_by)

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        folder = Folder(self.spark, self.folder)
        schema = StructType.fromJson(json.loads(folder.read_text("schema.json")))
        return self.spark.read.schema(schema).parquet(folder.path_of("output"))


class TableSinkJob(StreamJob):
    """A job that writes each micro-batch to catalog tables.

    Spark reprocesses the last batch after a crash, so `store` must be idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.catalog = Catalog(spark, f"{self.folder}/tables")

    def create_tables(self, output_df: DataFrame) -> None:
        """Create any missing tables whose schemas derive from the output stream."""

    @abstractmethod
    def store(self, batch_df: DataFrame) -> None:
        """Write one micro-batch of the output stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the latest published output."""

    def sink(self, output_df: DataFrame) -> DataStreamWriter:
        self.create_tables(output_df)
        return output_df.writeStream.foreachBatch(
            lambda batch_df, _: self.store(batch_df)
        )


def state_partitions(spark: SparkSession) -> int:
    """Return the number of state partitions, which cannot change after a job's first start.

    Defaults to the shuffle partition count. Each partition writes files in every batch, so in local
    mode the default is capped at the number of cores.
    """
    default_partitions = shuffle_partitions(spark)
    if is_local(spark):
        default_partitions = min(
            default_partitions, spark.sparkContext.defaultParallelism
        )
    return int(spark.conf.get(STATE_PARTITIONS_SETTING, str(default_partitions)))


def _log_batches(job: StreamJob, query: StreamingQuery, last_batch_id: int) -> int:
    """Log the batches completed after `last_batch_id` and return the last logged batch id."""
    for progress in query.recentProgress:
        if progress.batchId > last_batch_id and "addBatch" in progress.durationMs:
            last_batch_id = progress.batchId
            late_count = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            log.log(
                logging.WARNING if late_count else logging.INFO,
                "%s batch %d: %d rows read, %d dropped as late",
                type(job).__name__,
                progress.batchId,
                job.rows_read(progress),
                late_count,
            )
    return last_batch_id


def run_jobs(
    feeds: Sequence[tuple[StreamJob, DataFrame]],
    every_seconds: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Run each job on its source until all terminate. If one fails, stop the others and raise.

    Queries start with the Spark config in `settings`. A job's own settings take precedence.
    """
    active_queries: dict[StreamJob, StreamingQuery] = {}
    last_batch_ids = {job: -1 for job, _ in feeds}
    try:
        for job, source_df in feeds:
            with session_settings(job.spark, settings or {}):
                active_queries[job] = job.start(source_df, every_seconds)
        while active_queries:
            for job, query in list(active_queries.items()):
                if query.awaitTermination(1):
                    del active_queries[job]
                last_batch_ids[job] = _log_batches(job, query, last_batch_ids[job])
    finally:
        for query in active_queries.values():
            query.stop()
