"""Packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split into full-length sequences, and the remainder by its binary representation,
so 2,600 tokens become 1024 + 1024 + 512 + 32 + 8. Chunks are bucketed by length, and each training
batch comes from one bucket. Sequences never cross document boundaries and need no padding.

The token ids are written once, partitioned by bucket, and never shuffled.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count_if,
    create_map,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from chartpulse.llm import text_arrays as arrays
from chartpulse.llm import tokens
from chartpulse.llm.corpus import select_texts
from chartpulse.llm.tasks import Batches, prepare_executors, small_batches
from chartpulse.sources.workspace import new_workspace

_CHUNK_SCHEMA = "doc_id bigint, start bigint, doc_tokens bigint, ids binary, in_task bigint, length bigint"


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int = 1024,
    batch_tokens: int = 2**19,
    path: str | None = None,
) -> DataFrame:
    """Tokenize each text, append the EOS token `end_id`, and split into power-of-two sequences.

    Returns one row per sequence: `sequence_id` (consecutive from 0, longest bucket first),
    `length`, `batch` (index within the bucket; all but the last hold exactly `batch_tokens`),
    `doc_id`, `start` (token offset in the document), `doc_tokens` and `ids`. Buckets are written as
    `length=<n>` partitions under the new directory `path`, which defaults to a workspace directory.

    A null or empty text produces one sequence containing only `end_id`. Duplicate rows are packed
    separately, null ids are preserved, and empty input returns an empty result.
    """
    if max_length < 1 or max_length.bit_count() != 1 or batch_tokens % max_length:
        raise ValueError("max_length must be a power of two that divides batch_tokens")
    spark = documents.sparkSession
    prepare_executors(spark)
    lengths = [max_length >> shift for shift in range(max_length.bit_length())]
    chunk_fn = partial(_chunk_documents, tokenizer_path, end_id, np.array(lengths))
    chunks = (
        select_texts(documents)
        .mapInArrow(chunk_fn, _CHUNK_SCHEMA)
        .withColumn("task", spark_partition_id())
    )
    path = path or new_workspace(spark, "buckets")
    chunks.write.partitionBy("length").parquet(path)
    return _assign_global_ids(
        spark.read.schema(chunks.schema).parquet(path), lengths, batch_tokens
    )


def decompose_into_buckets(
    token_counts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and bucket index of every chunk, in token order."""
    counts = token_counts[:, None] // lengths
    counts[:, 1:] %= 2
    return np.divmod(np.repeat(np.arange(counts.size), counts.ravel()), len(lengths))


def _chunk_documents(
    tokenizer_path: str, end_id: int, lengths: np.ndarray, batches: Batches
) -> Batches:
    bucket_counts = np.zeros(len(lengths), np.int64)
    for batch in small_batches(batches):
        token_ids, doc_offsets = tokens.encode_with_eos(
            tokenizer_path, batch["text"], end_id
        )
        token_counts = np.diff(doc_offsets)
        doc_indices, bucket_indices = decompose_into_buckets(token_counts, lengths)
        chunk_offsets = arrays.lengths_to_offsets(lengths[bucket_indices])
        running_counts = bucket_counts + np.cumsum(
            bucket_indices[:, None] == np.arange(len(lengths)), axis=0
        )
        bucket_counts = running_counts[-1]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": chunk_offsets[:-1] - doc_offsets[doc_indices],
                "doc_tokens": token_counts[doc_indices],
                "ids": arrays.to_binary_array(token_ids, chunk_offsets),
                "in_task": running_counts[
                    np.arange(len(bucket_indices)), bucket_indices
                ]
                - 1,
                "length": lengths[bucket_indices],
            }
        )


def _assign_global_ids(
    chunks: DataFrame, lengths: list[int], batch_tokens: int
) -> DataFrame:
    """Convert task-local indices to global sequence ids using a table of per-task offsets."""
    count_exprs = [
        count_if(col("length") == length).alias(f"n{length}") for length in lengths
    ]
    preceding_tasks = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = []
    bucket_offset = lit(0).cast("bigint")
    for length in lengths:
        task_offset = zeroifnull(F.sum(f"n{length}").over(preceding_tasks))
        offsets += [
            lit(length),
            struct(task_offset.alias("earlier"), bucket_offset.alias("longer")),
        ]
        bucket_offset = bucket_offset + F.sum(f"n{length}").over(Window.partitionBy())
    offsets_by_task = (
        chunks.groupBy("task")
        .agg(*count_exprs)
        .select("task", create_map(offsets).alias("at"))
    )

    base_offsets = col("at")[col("length").cast("int")]
    index_in_bucket = base_offsets["earlier"] + col("in_task")
    return chunks.join(broadcast(offsets_by_task), "task").select(
        (base_offsets["longer"] + index_in_bucket).alias("sequence_id"),
        "length",
        call_function("div", index_in_bucket * col("length"), lit(batch_tokens)).alias(
            "batch"
        ),
        *["doc_id", "start", "doc_tokens", "ids"],
    )
