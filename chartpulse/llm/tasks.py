"""Helpers for processing text in Spark's Python workers with low off-heap memory usage."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from chartpulse.llm.corpus import text_or_empty
from chartpulse.llm.text_arrays import slices_by_size
from chartpulse.workers import ship_package

MAX_TEXT_BATCH_BYTES = 2**20
ARROW_BATCH_BYTES = 4 * 2**20

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def prepare_executors(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size unless already configured.

    Several copies of each batch are held across the JVM and Python, all of them off-heap.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def small_batches(
    batches: Batches, target_bytes: int = MAX_TEXT_BATCH_BYTES
) -> Batches:
    """Split batches into slices with about `target_bytes` of `text` and at least one row each."""
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch["text"]).to_numpy() + 1, target_bytes
        ):
            yield batch[row_slice]
    # The worker outlives the task and would otherwise retain freed memory through later stages.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], np.ndarray | pa.Array],
    return_type: str,
) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, one batch of whole texts at a time."""
    prepare_executors(spark)

    def apply_to_batches(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in small_batches(
            pa.record_batch({"text": texts}) for texts in text_batches
        ):
            yield pa.array(func(batch["text"]))

    return arrow_udf(apply_to_batches, return_type)(text_or_empty())
