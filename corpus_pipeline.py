"""Five-stage pipeline that turns raw documents into training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the input columns. See each operator's documentation for how it handles nulls,
empty texts, duplicate rows, empty tables and extra columns.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chartpulse.llm.corpus import read_documents, read_labels
from chartpulse.llm.exact_duplicates import drop_exact_duplicates
from chartpulse.llm.jaccard_join import drop_near_duplicates
from chartpulse.llm.queries import TOXICITY_THRESHOLD, training_sequences
from chartpulse.llm.sanitisation import sanitise
from chartpulse.llm.toxicity import drop_toxic, fit_toxicity_model
from chartpulse.session import build_session
from chartpulse.sources.workspace import (
    materialize,
    scratch,
    short_lived_shuffles,
    temporary_workspaces,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fitted on the labelled ones. No-op without labels."""
    model = fit_toxicity_model(docs, read_labels(spark, sf_dir))
    return drop_toxic(docs, model, TOXICITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace. Null text is treated as blank."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Texts without words never match."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and the words that reveal it, updating `n_chars` if present. Keeps all rows."""
    return sanitise(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split token IDs into power-of-two-length sequences. Empty text yields only the EOS token."""
    return training_sequences(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, last_stage) = STAGES
    with short_lived_shuffles(spark), scratch(spark) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder of documents and labels")
    parser.add_argument("result", help="a new path for the sequences, as Parquet")
    args = parser.parse_args(argv)
    spark = build_session()
    with temporary_workspaces(spark):
        run(spark, args.data_dir).write.parquet(args.result)


if __name__ == "__main__":
    main()
