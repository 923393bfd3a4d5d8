"""Toxicity scoring with gradient-boosted trees over dense features, with isotonic calibration.

The features are lexicon densities, the proximity of abusive words to a second-person pronoun, and
rates of capitals, punctuation and obfuscation. In addition to small seed lexicons, Spark learns one
from the labelled documents that contain no known insult: the words and stems that mostly occur in
toxic ones. Training features use out-of-fold lexicons to avoid target leakage, which would make the
trees rely too heavily on the learned lexicon when scoring new texts.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, pmod, when, xxhash64

from chartpulse.llm import text_arrays as arrays
from chartpulse.llm.boosting import CalibratedTrees, fit_calibrated_trees
from chartpulse.llm.corpus import sample_labelled_documents
from chartpulse.llm.shingles import lowest_shingles
from chartpulse.llm.tasks import Batches, map_texts, small_batches
from chartpulse.llm.toxicity_features import (
    FEATURES,
    SEED_LEXICONS,
    WEIGHT_LEVELS,
    TokenizedTexts,
)
from chartpulse.sources.workspace import scratch

MAX_TRAINING_DOCUMENTS = 15_000
MAX_LEXICON_TERMS = 30_000
LEXICON_FOLDS = 5
# A document gives a term one vote per distinct matching word, capped at MAX_VOTES. A term's weight
# is its fraction of toxic votes, smoothed with a pseudocount of CLEAN_PRIOR clean votes.
MAX_VOTES = 3
CLEAN_PRIOR = 5


@dataclass(frozen=True)
class ToxicityModel:
    """The learned `lexicon` (weights indexed by term hash) and the trees that use it."""

    lexicon: pd.Series
    trees: CalibratedTrees

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.trees.probabilities(TokenizedTexts(texts).features(self.lexicon))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_terms: int = MAX_LEXICON_TERMS,
) -> ToxicityModel:
    """Fit a model on `labels` (doc_id, toxic), ignoring nulls. With no labels, all scores are 0.

    Up to `max_documents` labelled documents are sampled by id hash, then near duplicates are
    removed. Only their features and the top `max_terms` terms are collected to the driver.
    """
    spark = documents.sparkSession
    sample = (
        sample_labelled_documents(documents, labels, "toxic", max_documents)
        .withColumn("family", map_texts(spark, lowest_shingles, "bigint"))
        .groupBy("family", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("fold", pmod(xxhash64("family"), LEXICON_FOLDS))
        .repartition(spark.sparkContext.defaultParallelism)
        .sortWithinPartitions("fold")
    )
    with scratch(spark) as store:
        sample = store(sample)
        lexicons = _fit_lexicons(sample, max_terms)
        features_df = sample.mapInArrow(
            partial(_extract_out_of_fold_features, lexicons),
            "family bigint, label int, features binary",
        )
        table = features_df.orderBy("family", "label").limit(max_documents).toArrow()
    features, _ = arrays.flat_values(table["features"].combine_chunks(), "<f8")
    trees = fit_calibrated_trees(
        features.reshape(-1, len(FEATURES)), table["label"].to_numpy()
    )
    return ToxicityModel(lexicons["all"][lexicons["all"] > 0], trees)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each input row's toxicity probability as (doc_id, score), without a shuffle.

    The score depends only on the full text, so duplicate rows get the same score and the id may be
    null. A null text is scored as an empty string, for which every feature is 0. An empty input
    gives an empty result.
    """
    return documents.select("doc_id", _score(documents, model).alias("score"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows that score below `threshold`, keeping all columns."""
    return documents.where(_score(documents, model) < threshold)


def _score(documents: DataFrame, model: ToxicityModel) -> Column:
    return map_texts(documents.sparkSession, model.scores, "double")


def _vote_column_name(label: int, fold: int) -> str:
    return f"label{label}_fold{fold}"


_VOTE_COLUMNS = [
    _vote_column_name(label, fold) for label in (0, 1) for fold in range(LEXICON_FOLDS)
]


def _fit_lexicons(sample: DataFrame, max_terms: int) -> pd.DataFrame:
    """Compute term weights on the full sample (`all`) and with fold n held out (`without_<n>`)."""

    def term_weight(held_out_fold: int | None) -> Column:
        folds = [fold for fold in range(LEXICON_FOLDS) if fold != held_out_fold]
        clean, toxic = (
            sum(F.sum(_vote_column_name(label, fold)) for fold in folds)
            for label in (0, 1)
        )
        toxic_ratio = toxic / (toxic + clean + CLEAN_PRIOR)
        return when(toxic_ratio >= WEIGHT_LEVELS[0], toxic_ratio).otherwise(0.0)

    weights = {"all": term_weight(None)} | {
        f"without_{n}": term_weight(n) for n in range(LEXICON_FOLDS)
    }
    schema = ", ".join(f"{name} bigint" for name in ["term", *_VOTE_COLUMNS])
    return (
        sample.mapInArrow(_count_term_votes, schema)
        .groupBy("term")
        .agg(*[value.alias(name) for name, value in weights.items()])
        .where(greatest(*weights) > 0)
        .orderBy(greatest(*weights).desc(), "term")
        .limit(max_terms)
        .toArrow()
        .to_pandas()
        .set_index("term")
    )


def _count_term_votes(batches: Batches) -> Batches:
    """Yield each term's vote counts by label and fold for every batch of documents."""
    for batch in small_batches(batches):
        tokenized = TokenizedTexts(batch["text"])
        term_codes, terms = pd.factorize(tokenized.terms.ravel())
        has_no_seed_insult = ~tokenized.have_any(SEED_LEXICONS["insults"])
        text_ids, word_codes = tokenized.different_words(
            has_no_seed_insult[tokenized.owners]
        )
        pair_keys = (
            term_codes.reshape(tokenized.terms.shape)[word_codes] * len(batch)
            + text_ids[:, None]
        )
        pair_keys, votes = np.unique(pair_keys, return_counts=True)
        codes, text_ids = np.divmod(pair_keys, len(batch))
        column_indices = (
            batch["label"].to_numpy() * LEXICON_FOLDS + batch["fold"].to_numpy()
        )
        vote_counts = np.zeros((len(_VOTE_COLUMNS), len(terms)), np.int64)
        flat_indices = column_indices[text_ids] * len(terms) + codes
        np.add.at(vote_counts.ravel(), flat_indices, np.minimum(votes, MAX_VOTES))
        yield pa.record_batch([terms, *vote_counts], ["term", *_VOTE_COLUMNS]).filter(
            terms != 0
        )


def _extract_out_of_fold_features(lexicons: pd.DataFrame, batches: Batches) -> Batches:
    for batch in small_batches(batches):
        folds = batch["fold"].to_numpy()
        for fold in np.unique(folds):
            rows = batch.filter(folds == fold)
            features = TokenizedTexts(rows["text"]).features(
                lexicons[f"without_{fold}"]
            )
            packed = arrays.to_binary_array(
                features.ravel(), np.arange(len(rows) + 1) * len(FEATURES)
            )
            yield rows.select(["family", "label"]).append_column("features", packed)
