"""Corpus table readers and conventions shared by all document operators.

A document is a row with `doc_id` (bigint) and `text` columns. Null text is treated as empty. Ids
may be duplicated or null: operators return one row per input row, and null ids always rank last.
Other columns are ignored, so there are no restrictions on their names.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    struct,
    xxhash64,
)

from chartpulse.operators.joins import bloom_semi_join, bloom_anti_join
from chartpulse.sources.tables import table_path
from chartpulse.sources.workspace import materialize


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table: doc_id, quality and toxic (0 or 1). Not all documents are labelled."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: vec_id, embedding and label."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return a vocabulary path in `directory` (default `$TOKENIZER_DIR`). Executors need access."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return documents.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def document_key() -> Column:
    """Build a compact join key whose text hash separates documents with duplicate or null ids."""
    doc_id = col("doc_id").cast("bigint")
    text_hash = xxhash64(text_or_empty())
    return struct(doc_id.alias("doc_id"), text_hash.alias("text_hash")).alias("key")


def filter_kept_documents(documents: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents flagged as `kept`, deduplicated by key and with all their columns.

    `keep_flags` holds the `document_key` and `kept` flag for each row of `documents`. Bloom filters
    limit the shuffle to documents that may be dropped or duplicated.
    """
    dropped_or_duplicate_keys = materialize(
        keep_flags.groupBy("key")
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
        .where("rows > 1 OR NOT kept")
    )
    keyed_docs = documents.select(document_key(), struct("*").alias("row"))
    candidates = bloom_semi_join(
        keyed_docs, dropped_or_duplicate_keys, "key"
    ).dropDuplicates(["key"])
    retained = candidates.join(
        dropped_or_duplicate_keys.where("NOT kept"), "key", "left_anti"
    )
    return (
        bloom_anti_join(keyed_docs, dropped_or_duplicate_keys, "key")
        .unionByName(retained)
        .select("row.*")
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Return (doc_id, text, label) for a hash-based sample of up to `max_documents` labelled ids.

    Labels other than 0 and 1 are ignored, as are ids with conflicting labels.
    """
    typed_labels = labels.select(
        col("doc_id").cast("bigint"), col(label_col).cast("int").alias("label")
    )
    sample = (
        typed_labels.where(col("label").isin(0, 1) & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where("label = highest")
        .join(
            select_texts(documents).select("doc_id").distinct(), "doc_id", "left_semi"
        )
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    return select_texts(documents).join(
        broadcast(sample.select("doc_id", "label")), "doc_id"
    )
