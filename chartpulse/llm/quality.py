"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad from its own features and those of the adjacent lines. A
document's score is the expected fraction of its bytes in good lines: the length-weighted mean of
the forward-backward marginals.

Labels are per document, so each training line inherits its document's label. Training documents are
concatenated so that the model sees transitions between good and bad lines.
"""

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, posexplode, xxhash64

from chartpulse.llm import text_arrays as arrays
from chartpulse.llm.corpus import sample_labelled_documents
from chartpulse.llm.crf import LinearChainCRF, fit_crf
from chartpulse.llm.tasks import map_texts

MAX_TRAINING_DOCUMENTS = 4_000
MAX_TRAINING_LINES = 50_000
LINES_PER_TRAINING_CHAIN = 32

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "separators": b"|\t/\\-_=",
    "symbols": b"#$%&*+@^~`",
    "brackets": b"<>[]{}",
}
_CLASS_TABLE = arrays.build_byte_class_table(*_BYTE_CLASSES.values())
LINE_FEATURES = (
    *_BYTE_CLASSES,
    "log_bytes",
    "log_word_length",
    "short_words",
    "stuttered_words",
    "repeated_words",
    "repeated_line",
    "starts_in_lower_case",
    "ends_a_sentence",
    "blank",
)
_MAX_Z_SCORE = 6.0


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-line `LINE_FEATURES` and non-whitespace byte counts, and per-text line offsets."""
    data, text_offsets = arrays.flatten_with_newlines(texts)
    line_offsets = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
    line_lengths = np.diff(line_offsets)
    offsets = np.searchsorted(line_offsets, text_offsets)
    starts, ends = arrays.runs(~arrays.is_space(data))
    word_offsets = np.searchsorted(starts, line_offsets)
    line_ids = arrays.offsets_to_segment_ids(word_offsets)
    n_words = np.diff(word_offsets)
    has_words = n_words > 0
    word_hashes = arrays.hash_spans(data, starts, ends)

    def sum_per_line(values: np.ndarray) -> np.ndarray:
        return np.bincount(line_ids, values, len(line_lengths))

    def flag_duplicates(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        return pd.Index(
            hashes + group_ids.astype(np.uint64) * arrays.GOLDEN_RATIO_64
        ).duplicated()

    line_hashes, first_bytes, last_bytes = np.zeros((3, len(line_lengths)), np.uint64)
    np.add.at(line_hashes, line_ids, word_hashes)
    first_bytes[has_words] = data[starts[word_offsets[:-1][has_words]]]
    last_bytes[has_words] = data[ends[word_offsets[1:][has_words] - 1] - 1]
    word_bytes = sum_per_line(ends - starts)
    divisor = np.maximum(n_words, 1)
    features = np.column_stack(
        [
            np.sqrt(
                arrays.count_byte_classes(data, line_offsets, _CLASS_TABLE)
                / line_lengths[:, None]
            ),
            np.log(line_lengths),
            np.log1p(word_bytes / divisor),
            sum_per_line(ends - starts <= 3) / divisor,
            sum_per_line(~arrays.is_group_start(word_hashes, line_ids)) / divisor,
            sum_per_line(flag_duplicates(word_hashes, line_ids)) / divisor,
            has_words
            & flag_duplicates(line_hashes, arrays.offsets_to_segment_ids(offsets)),
            arrays.in_range(first_bytes.astype(np.uint8), "a", "z"),
            np.isin(last_bytes, list(b'.!?"')),
            ~has_words,
        ]
    )
    return features, word_bytes, offsets


def _add_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the features of the previous and next line in the same chain, plus a bias term."""
    prev_features = np.roll(features, 1, axis=0)
    next_features = np.roll(features, -1, axis=0)
    prev_features[offsets[:-1]], next_features[offsets[1:] - 1] = 0, 0
    return np.column_stack(
        [features, prev_features, next_features, np.ones(len(features))]
    )


@dataclass(frozen=True)
class QualityModel:
    """A linear-chain CRF over lines, with the `means` and `scales` that standardise its features."""

    means: np.ndarray
    scales: np.ndarray
    chain: LinearChainCRF

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "QualityModel":
        """Fit on the lines of concatenated documents. With no data, every line scores 0.5."""
        if not len(labels):
            n_features = len(LINE_FEATURES)
            untrained_crf = LinearChainCRF(
                np.zeros(3 * n_features + 1), np.zeros((2, 2))
            )
            return cls(np.zeros(n_features), np.ones(n_features), untrained_crf)
        means = features.mean(axis=0)
        scales = np.maximum(features.std(axis=0), 0.05)
        offsets = np.append(
            np.arange(0, len(labels), LINES_PER_TRAINING_CHAIN), len(labels)
        )
        inputs = _add_neighbour_features(_standardise(features, means, scales), offsets)
        return cls(means, scales, fit_crf(inputs, labels, offsets))

    def line_scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each line is good, as one list per text."""
        p_good, _, offsets = self._marginals(texts)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), p_good)

    def scores(self, texts: pa.Array) -> np.ndarray:
        p_good, weights, offsets = self._marginals(texts)
        total_weight = np.add.reduceat(weights, offsets[:-1])
        return np.clip(
            np.add.reduceat(p_good * weights, offsets[:-1])
            / np.maximum(total_weight, 1),
            0,
            1,
        )

    def _marginals(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        features, weights, offsets = extract_line_features(texts)
        inputs = _add_neighbour_features(
            _standardise(features, self.means, self.scales), offsets
        )
        return self.chain.marginals(inputs, offsets), weights, offsets


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
) -> QualityModel:
    """Train a model on `labels` (doc_id, quality), where 1 is good. Null labels are ignored.

    Executors compute features for at most `max_documents` labelled documents, sampled by a hash of
    their ids. The model is fitted on at most `max_lines` lines, taken round-robin in blocks from
    the distinct texts so that long documents do not dominate the sample.
    """
    line_features = map_texts(
        documents.sparkSession, _line_features_to_arrow, "array<array<double>>"
    )
    sample = (
        sample_labelled_documents(documents, labels, "quality", max_documents)
        .select("label", "text")
        .distinct()
        .select(xxhash64("text").alias("draw"), "label", posexplode(line_features))
        .orderBy(floor(col("pos") / LINES_PER_TRAINING_CHAIN), "draw", "label", "pos")
        .limit(max_lines)
        .toArrow()
    )
    features = (
        sample["col"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(LINE_FEATURES))
    )
    return QualityModel.fit(features, sample["label"].to_numpy())


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return (doc_id, score) per input row, from 0 (worst) to 1 (best), without a shuffle.

    The score depends only on the text, so duplicate rows get the same score and the id may be null.
    A null, empty or blank text scores 0, and empty input returns an empty result.
    """
    score = map_texts(documents.sparkSession, model.scores, "double")
    return documents.select("doc_id", score.alias("score"))


def score_lines(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return (doc_id, line, p_good) per line, indexed from 0. An empty text has one empty line."""
    line_scores = map_texts(documents.sparkSession, model.line_scores, "array<double>")
    return documents.select("doc_id", posexplode(line_scores).alias("line", "p_good"))


def _standardise(
    features: np.ndarray, means: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    return np.clip((features - means) / scales, -_MAX_Z_SCORE, _MAX_Z_SCORE)


def _line_features_to_arrow(texts: pa.Array) -> pa.Array:
    features, _, offsets = extract_line_features(texts)
    row_offsets = np.arange(len(features) + 1, dtype=np.int32) * len(LINE_FEATURES)
    rows = pa.ListArray.from_arrays(row_offsets, features.ravel())
    return pa.ListArray.from_arrays(offsets.astype(np.int32), rows)
