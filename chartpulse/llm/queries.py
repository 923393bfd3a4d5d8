"""Compact reports that run each operator on its full table with production settings.

The operators return texts, spans, ids and files. These reports reduce large outputs to counts and
checksums so that results can be compared across runs or systems.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    transform,
)

from chartpulse.llm.byte_bpe import round_trip
from chartpulse.llm.corpus import (
    read_documents,
    read_embeddings,
    read_labels,
    resolve_tokenizer_path,
)
from chartpulse.llm.embedding_duplicates import find_near_duplicate_vectors
from chartpulse.llm.exact_duplicates import find_exact_duplicates
from chartpulse.llm.identifiers import IDENTIFIER_TYPES
from chartpulse.llm.jaccard_join import find_near_duplicates
from chartpulse.llm.license_templates import DECLARATIONS
from chartpulse.llm.licenses import scan_licenses
from chartpulse.llm.packing import pack_documents
from chartpulse.llm.quality import fit_quality_model, score_quality
from chartpulse.llm.sanitisation import find_disclosures
from chartpulse.llm.token_files import TokenFolder
from chartpulse.llm.toxicity import fit_toxicity_model, score_toxicity
from chartpulse.sources.workspace import new_workspace

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
PACKING_VOCABULARY = "byte_bpe_50k.json"
PACKING_END_ID = 0
SEQUENCE_LENGTH = 1024
STORAGE_VOCABULARY = "word_bpe_49k.json"
STORAGE_END_ID = 2
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal identifiers in each document and the terms that could reveal them.

    `n_email`, `n_ip`, `n_card` and `n_phone` count the identifiers. `spans` lists all spans as
    kind:start:end, and `base_sha256` is the digest of that list restricted to identifier spans.
    """

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def filter_spans(*kind_names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kind_names))

    kinds = [kind.name for kind in IDENTIFIER_TYPES]
    return find_disclosures(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "document.doc_id",
        *[size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document names or quotes.

    `n_base`, `first_word`, `last_word` and `base_labels` cover only the short declarations: their
    count, the start positions of the first and last, and their license labels. `labels` covers
    all templates, and `score` is the maximum template coverage, or 0 if nothing matches.
    """

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    declaration_spans = F.filter(
        "spans", lambda span: span["template"] < len(DECLARATIONS)
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(declaration_spans).cast("bigint").alias("n_base"),
        array_min(declaration_spans["start"]).alias("first_word"),
        array_max(declaration_spans["start"]).alias("last_word"),
        format_labels(declaration_spans).alias("base_labels"),
        format_labels(col("spans")).alias("labels"),
        coalesce(array_max("spans.coverage"), lit(0.0)).alias("score"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which exact duplicate of each document is retained, ignoring whitespace."""
    return find_exact_duplicates(read_documents(spark, data_dir)).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return find_near_duplicates(read_documents(spark, data_dir)).drop("key")


def near_copy_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's near-duplicate cluster (same label, cosine similarity >= 0.98)."""
    return find_near_duplicate_vectors(read_embeddings(spark, data_dir))


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _build_predictions(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality; `predicted` is 1 for high-quality documents.

    One fifth of the documents are `held_out`: their labels are excluded from training so they can
    be used to evaluate the model.
    """
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(5, 0)
    model = fit_quality_model(documents, read_labels(spark, data_dir).where(~held_out))
    return _build_predictions(
        score_quality(documents, model), held_out, QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity; `predicted` is 1 for toxic documents.

    One third of the documents are `held_out`: their labels are excluded from training.
    """
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(3, 1)
    model = fit_toxicity_model(documents, read_labels(spark, data_dir).where(~held_out))
    return _build_predictions(
        score_toxicity(documents, model), held_out, TOXICITY_THRESHOLD
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and report digests of its token ids and decoded bytes."""
    return round_trip(
        read_documents(spark, data_dir), resolve_tokenizer_path(MULTILINGUAL_RANKS)
    ).select(
        "doc_id",
        (length("ids") / 4).cast("bigint").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def training_sequences(documents: DataFrame) -> DataFrame:
    """Run `pack_documents` with production settings and checksum each sequence's token ids.

    Each document chunk forms its own sequence, so its `offset` in the sequence is always 0.
    """
    tokenizer_path = resolve_tokenizer_path(PACKING_VOCABULARY)
    return pack_documents(
        documents, tokenizer_path, PACKING_END_ID, SEQUENCE_LENGTH
    ).select(
        *["doc_id", "start", "length"],
        crc32("ids").alias("ids_crc32"),
        *["doc_tokens", "sequence_id"],
        lit(0).cast("bigint").alias("offset"),
        *["batch", "ids"],
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source document, token range and batch of each training sequence."""
    return training_sequences(read_documents(spark, data_dir)).drop("ids")


def stored_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all token ids to a new token folder at `output`, then read back and summarise them."""
    folder = TokenFolder(spark, output or new_workspace(spark, "tokens"))
    tokenizer_path = resolve_tokenizer_path(STORAGE_VOCABULARY)
    written_folder = folder.write(
        read_documents(spark, data_dir), tokenizer_path, STORAGE_END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return written_folder.read_documents().select(
        "doc_id", "start", "n_tokens", checksum
    )


REPORTS = {
    report.__name__: report
    for report in (
        personal_data,
        quality_scores,
        near_copy_vectors,
        license_mentions,
        exact_copies,
        bpe_round_trip,
        near_copies,
        toxicity_scores,
        packed_sequences,
        stored_tokens,
    )
}
