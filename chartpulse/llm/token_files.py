"""Random-access storage for token ids, compressed with one Re-Pair grammar per shard.

A token folder consists of two Parquet tables, so Spark can commit it safely on any file system:

* `shards` has one row per shard, ordered by `part` and `start_in_part`. `doc_ids` and `doc_ends`
  list the shard's documents. `rules`, `lengths`, `sequence` and `marks` hold its `Grammar` arrays
  as little-endian bytes.
* `parts` has one row per write task, with that partition's global token offset. It is written
  last, so its presence marks the folder as complete.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, xxhash64

from chartpulse.llm import text_arrays as arrays
from chartpulse.llm import tokens
from chartpulse.llm.corpus import text_or_empty
from chartpulse.llm.grammar import Grammar, compress, get_symbol_dtype
from chartpulse.llm.tasks import Batches, prepare_executors, small_batches
from chartpulse.operators.ranges import partition_by_range
from chartpulse.sources.workspace import short_lived_shuffles

SHARD_BYTES = 5 * 2**20

_SHARD_SCHEMA = (
    "start_in_part bigint, n_tokens bigint, doc_ids array<bigint>, doc_ends array<bigint>, "
    "terminals bigint, rules binary, lengths binary, sequence binary, marks binary"
)
_PART_SCHEMA = "part int, part_start bigint"
# Rows are megabytes in size. Small row groups let readers skip to a shard and bound memory usage.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 8 * 2**20,
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


class TokenFolder:
    """A corpus stored as one sequence of token ids, with documents in ascending `doc_id` order."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        prepare_executors(spark)

    def write(
        self,
        documents: DataFrame,
        tokenizer_path: str,
        end_id: int,
        shard_bytes: int = SHARD_BYTES,
    ) -> "TokenFolder":
        """Tokenize each text, append `end_id` and write the ids. Fail if the folder has data.

        Each shard holds whole documents from one Arrow batch, up to about `shard_bytes` of text.
        Null or empty texts encode to just `end_id`. Rows with a null `doc_id` sort first, and rows
        with the same `doc_id` are all stored, ordered by text hash. Empty input produces a folder
        with no shards.
        """
        doc_id = col("doc_id").cast("bigint")
        sorted_docs = (
            partition_by_range(
                documents.select("doc_id", "text"), [doc_id, xxhash64(text_or_empty())]
            )
            .select(doc_id, text_or_empty().alias("text"))
            .sortWithinPartitions("doc_id", xxhash64("text"))
        )
        shards = sorted_docs.mapInArrow(
            partial(_encode_shards, tokenizer_path, end_id, shard_bytes), _SHARD_SCHEMA
        )
        with short_lived_shuffles(self.spark):
            writer = shards.withColumn("part", spark_partition_id()).write
            writer.options(**_PARQUET_OPTIONS).parquet(f"{self.path}/shards")

        part_sizes = (
            self._stored_shards().groupBy("part").agg(F.sum("n_tokens").alias("size"))
        )
        part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
        part_sizes.select("part", part_start.alias("part_start")).write.parquet(
            f"{self.path}/parts"
        )
        return self

    def shards(self) -> DataFrame:
        """Return the stored shards, each with its global token offset as `start`."""
        parts = self.spark.read.schema(_PART_SCHEMA).parquet(f"{self.path}/parts")
        joined = self._stored_shards().join(broadcast(parts), "part")
        return joined.withColumn("start", col("part_start") + col("start_in_part"))

    def read_documents(self) -> DataFrame:
        """Read one row per document: `doc_id`, `start` (global offset), `n_tokens` and `ids`."""
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return self.shards().mapInArrow(_decompress_documents, schema)

    def read_range(self, start: int, stop: int) -> DataFrame:
        """Read the token range [start, stop) as one (start, ids) row per overlapping shard."""
        overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
        range_reader = partial(_read_token_range, start, stop)
        return (
            self.shards()
            .where(overlaps)
            .mapInArrow(range_reader, "start bigint, ids binary")
        )

    def _stored_shards(self) -> DataFrame:
        return self.spark.read.schema(f"{_SHARD_SCHEMA}, part int").parquet(
            f"{self.path}/shards"
        )


def _encode_shards(
    tokenizer_path: str, end_id: int, shard_bytes: int, batches: Batches
) -> Batches:
    start_in_part = 0
    for batch in small_batches(batches, shard_bytes):
        ids, offsets = tokens.encode_with_eos(tokenizer_path, batch["text"], end_id)
        grammar = compress(ids)
        yield pa.record_batch(
            {
                "start_in_part": [start_in_part],
                "n_tokens": [len(ids)],
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "doc_ends": pa.ListArray.from_arrays([0, len(batch)], offsets[1:]),
                "terminals": [grammar.terminals],
                "rules": [grammar.rules.tobytes()],
                "lengths": [grammar.lengths.astype("<u4").tobytes()],
                "sequence": [grammar.sequence.tobytes()],
                "marks": [grammar.marks.astype("<i8").tobytes()],
            }
        )
        start_in_part += len(ids)


def _iter_shards(batches: Batches) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_index in range(len(batch)):
            (shard,) = batch.slice(row_index, 1).to_pylist()
            symbol_dtype = get_symbol_dtype(shard["terminals"])
            grammar = Grammar(
                shard["terminals"],
                np.frombuffer(shard["rules"], symbol_dtype).reshape(-1, 2),
                np.frombuffer(shard["lengths"], "<u4"),
                np.frombuffer(shard["sequence"], symbol_dtype),
                np.frombuffer(shard["marks"], "<i8"),
            )
            yield shard, grammar


def _decompress_documents(batches: Batches) -> Batches:
    for shard, grammar in _iter_shards(batches):
        offsets = np.array([0, *shard["doc_ends"]])
        yield pa.record_batch(
            {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": shard["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": arrays.to_binary_array(
                    grammar.read(0, shard["n_tokens"]), offsets
                ),
            }
        )


def _read_token_range(start: int, stop: int, batches: Batches) -> Batches:
    for shard, grammar in _iter_shards(batches):
        read_start = max(start, shard["start"])
        ids = grammar.read(read_start - shard["start"], stop - shard["start"])
        yield pa.record_batch({"start": [read_start], "ids": [ids.tobytes()]})
