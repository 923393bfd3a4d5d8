"""Incremental replay of a stored topic into streaming jobs. Each run reads only unprocessed files.

A file stream reads files by modification time, but files from different topic writers overlap in
time. Most jobs tolerate out-of-order data and stream the files in place. For jobs that use a
watermark or keep the first message, each run's backlog is first sorted into batches. The choice
depends only on the job, never on data volume.
"""

from collections.abc import Callable, Sequence
from functools import partial
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from chartpulse.functions.utc import floor_div
from chartpulse.schemas import ARRIVAL_ORDER, TABLE_SCHEMAS, TOPIC
from chartpulse.sources.folders import Folder
from chartpulse.sources.tables import (
    UNLIMITED_FILES,
    max_batch_bytes,
    file_stream_reader,
    stream_table,
)
from chartpulse.streaming.runner import (
    CATCH_UP_SETTINGS,
    FileSinkJob,
    StreamJob,
    TableSinkJob,
    run_jobs,
)

MIN_ROWS_PER_FILE = 5_000
MAX_BYTES_PER_FILE = 128 * 2**20

Prepare = Callable[[DataFrame], DataFrame]
# Assigns each message in a backlog a batch index, in the `stretch` column.
BatchSplitter = Callable[[DataFrame], DataFrame]


def cut_by_arrival(backlog: DataFrame, min_batches: int = 1) -> DataFrame:
    """Range-partition the backlog by arrival order, deriving the batch count from its byte size."""
    spark = backlog.sparkSession
    file_bytes = when(col("row_index") == 0, col("file_size"))
    num_rows, total_bytes = backlog.agg(
        count("*"), zeroifnull(F.sum(file_bytes))
    ).first()
    num_batches = max(min_batches, ceil(total_bytes / max_batch_bytes(spark)))
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        num_rows // num_batches // MIN_ROWS_PER_FILE,
    )
    files_per_batch = max(
        1, parallelism, ceil(total_bytes / num_batches / MAX_BYTES_PER_FILE)
    )
    partitioned_df = backlog.repartitionByRange(
        num_batches * files_per_batch, *ARRIVAL_ORDER, "row_index"
    )
    return partitioned_df.withColumn(
        "stretch", floor_div(spark_partition_id(), files_per_batch)
    )


class _BacklogStager(StreamJob):
    """Stages each backlog in `waiting/<backlog>/stretch=<n>`. The checkpoint tracks files read."""

    def __init__(self, folder: Folder, job: StreamJob, splitter: BatchSplitter):
        super().__init__(job.spark, folder.path)
        self._files, self._cut = folder, splitter
        self.written: set[str] = set()

    def plan(self, source_df: DataFrame) -> DataFrame:
        return source_df.select("*", "_metadata.file_size", "_metadata.row_index")

    def sink(self, output_df: DataFrame) -> DataStreamWriter:
        return output_df.writeStream.foreachBatch(self._store)

    def _store(self, backlog: DataFrame, batch_id: int) -> None:
        backlog_id = f"{batch_id:010d}"
        temp_dir = f"waiting/_cutting-{uuid4().hex}"
        if not self._files.exists(f"waiting/{backlog_id}"):
            batched_df = self._cut(backlog).select(
                *TABLE_SCHEMAS[TOPIC].names, "stretch"
            )
            batched_df.write.partitionBy("stretch").parquet(
                self._files.path_of(temp_dir)
            )
            self._files.move(temp_dir, f"waiting/{backlog_id}")
            self.written.add(backlog_id)


def replay(
    topic_df: DataFrame,
    jobs: Sequence[StreamJob],
    splitter: BatchSplitter,
    prepare: Prepare = lambda df: df,
) -> None:
    """Run the jobs over a file stream's backlog, stopping and restarting them after each batch.

    `topic_df` must deliver all new files in a single micro-batch. Batches are staged in the first
    job's folder and moved to a topic folder one at a time, so an interrupted replay resumes with
    the pending batches. `prepare` transforms the stream before it is passed to the jobs.
    """
    spark = jobs[0].spark
    folder = Folder(spark, f"{jobs[0].folder}/replay")
    stager = _BacklogStager(folder, jobs[0], splitter)
    run_jobs([(stager, topic_df)])

    folder.make("topic")
    reader = file_stream_reader(spark, TABLE_SCHEMAS[TOPIC], UNLIMITED_FILES)
    source_df = prepare(
        reader.parquet(folder.path_of("topic"), recursiveFileLookup=True)
    )
    catch_up = partial(
        run_jobs, [(job, source_df) for job in jobs], settings=CATCH_UP_SETTINGS
    )
    pending_batches = sorted(
        (backlog_id, int(partition_dir.partition("=")[2]))
        for backlog_id in folder.names_in("waiting")
        for partition_dir in folder.names_in(f"waiting/{backlog_id}")
    )
    if folder.names_in("topic") or not pending_batches:
        catch_up()
    for backlog_id, batch_index in pending_batches:
        batch_dir = f"topic/{backlog_id}-{batch_index}"
        folder.move(f"waiting/{backlog_id}/stretch={batch_index}", batch_dir)
        catch_up()
        if backlog_id in stager.written:
            folder.remove(batch_dir)
    for backlog_id in stager.written:
        folder.remove(f"waiting/{backlog_id}")


def consume_stored_topic(
    jobs: Sequence[StreamJob],
    data_dir: str,
    min_batches: int = 1,
    prepare: Prepare = lambda df: df,
) -> None:
    """Run the jobs over the unprocessed messages in the stored topic.

    If `min_batches` is above 1, every job gets them in arrival order in at least that many batches.
    """
    spark = jobs[0].spark
    has_replay_state = Folder(spark, jobs[0].folder).exists("replay")
    if (
        has_replay_state
        or min_batches > 1
        or any(job.needs_arrival_order for job in jobs)
    ):
        backlog = stream_table(spark, data_dir, TOPIC, UNLIMITED_FILES, spread=False)
        replay(backlog, jobs, partial(cut_by_arrival, min_batches=min_batches), prepare)
    else:
        source_df = prepare(stream_table(spark, data_dir, TOPIC))
        run_jobs([(job, source_df) for job in jobs], settings=CATCH_UP_SETTINGS)


def consume_and_read_output(
    job: TableSinkJob | FileSinkJob, data_dir: str
) -> DataFrame:
    """Run a job to the end of the stored topic and return its output."""
    consume_stored_topic([job], data_dir)
    return job.read()
