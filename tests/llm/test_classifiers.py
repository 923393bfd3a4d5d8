"""Test the quality and toxicity models on unseen text. Low-quality and toxic text is synthetic."""

import random
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from chartpulse.llm import queries
from chartpulse.llm.boosting import fit_calibrated_trees, fit_isotonic
from chartpulse.llm.corpus import read_labels
from chartpulse.llm.crf import LinearChainCRF
from chartpulse.llm.quality import fit_quality_model, score_lines, score_quality
from chartpulse.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from chartpulse.llm.toxicity_features import FEATURES, TokenizedTexts
from tests.llm.corpora import (
    make_documents_df,
    edge_case_documents,
    generate_prose,
    count_by_columns,
)


def make_labels_df(spark, label_col, values):
    edge_case_labels = [
        (None, 1),
        (-4, None),
        (-3, 0),
        (-3, 1),
        (10**6, 1),
        (-7, 0),
        (-6, 0),
    ]
    labels = pd.DataFrame(
        [*enumerate(values), *edge_case_labels],
        columns=["doc_id", label_col],
        dtype="Int64",
    )
    return spark.createDataFrame(pa.Table.from_pandas(labels))


def generate_low_quality_text(seed, num_words=48):
    return generate_prose(seed, num_words).upper().replace(" ", "!! ")


def generate_toxic_text(seed):
    """Generate prose with toxic words whose shared stem is not in any seed lexicon."""
    rng = random.Random(seed)
    words = generate_prose(seed, 80).split()
    for _ in range(3):
        words.insert(rng.randrange(80), "grozz" + "".join(rng.choices("xyzqj", k=4)))
    return " ".join(words)


def check_edge_case_scores(spark, scorer, model):
    actual = count_by_columns(
        scorer(make_documents_df(spark, edge_case_documents()), model),
        "doc_id",
        "score",
    )
    assert actual.total() == len(edge_case_documents()) and all(
        0 <= score <= 1 for _, score in actual
    )
    scores_by_id = dict(actual.keys())
    assert scores_by_id[-7] == scores_by_id[-6] and actual[-4, scores_by_id[-4]] == 2
    return scores_by_id


def test_crf_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 6, 8, 17])
    model = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    features, expected = rng.normal(size=(17, 3)), []
    for start, end in zip(offsets, offsets[1:]):
        labellings = np.array(list(product([0, 1], repeat=end - start)))
        emission_scores = labellings @ (features[start:end] @ model.weights)
        transition_scores = model.transitions[labellings[:, :-1], labellings[:, 1:]]
        weights = np.exp(emission_scores + transition_scores.sum(axis=1))
        expected += list(weights @ labellings / weights.sum())
    assert np.allclose(model.marginals(features, offsets), expected)


def test_quality_score_is_fraction_of_text_in_good_lines(spark):
    labels = [n % 3 > 0 for n in range(90)]
    rows = [
        (n, generate_prose(n, 48) if good else generate_low_quality_text(n))
        for n, good in enumerate(labels)
    ]
    train_df = make_documents_df(spark, rows + edge_case_documents())
    model = fit_quality_model(
        train_df, make_labels_df(spark, "quality", map(int, labels))
    )

    mixed_text = (
        generate_prose("new", 144) + "\n" + generate_low_quality_text("new", 36)
    )
    good, bad, mostly_good = model.scores(
        pa.array(
            [generate_prose("new", 60), generate_low_quality_text("new"), mixed_text]
        )
    )
    assert good > 0.95 and bad < 0.05 and mostly_good == pytest.approx(0.75, abs=0.06)
    line_scores = sorted(
        count_by_columns(
            score_lines(make_documents_df(spark, [(1, mixed_text)]), model),
            "line",
            "p_good",
        )
    )
    assert [round(p_good) for _, p_good in line_scores] == [1] * 12 + [0] * 3
    scores_by_id = check_edge_case_scores(spark, score_quality, model)
    assert scores_by_id[-6] == scores_by_id[-5] == 0 and scores_by_id[2**40] > 0.95


def test_toxicity_model_detects_learned_stem_in_unseen_words(spark):
    labels = [n % 4 == 0 for n in range(240)]
    rows = [
        (n, generate_toxic_text(n) if toxic else generate_prose(n, 80))
        for n, toxic in enumerate(labels)
    ]
    train_df = make_documents_df(spark, rows + edge_case_documents())
    model = fit_toxicity_model(
        train_df, make_labels_df(spark, "toxic", map(int, labels))
    )

    unseen_rows = [
        (n, generate_toxic_text(n) if n % 2 else generate_prose(n, 80))
        for n in range(1000, 1040)
    ]
    filtered_df = drop_toxic(
        make_documents_df(spark, unseen_rows), model, threshold=0.7
    )
    assert filtered_df.dtypes == train_df.dtypes
    assert sorted(count_by_columns(filtered_df, "doc_id")) == [
        (n,) for n in range(1000, 1040, 2)
    ]
    scores_by_id = check_edge_case_scores(spark, score_toxicity, model)
    assert scores_by_id[-6] < 0.1


def test_toxicity_features_capture_obfuscation_and_pronoun_proximity():
    texts = ["You are an 1d10t!", "you", "“idiot” 2024", "sooo GOOD"]
    features = TokenizedTexts(pa.array(texts)).features(
        pd.Series([], pd.Index([], "int64"), float)
    )
    actual = pd.DataFrame(features, columns=FEATURES).to_dict("list")
    assert actual["insults_density"] == [1 / 4, 0, 1, 0]
    assert actual["second_person_proximity"] == [1 / 3, 0, 0, 0]
    assert actual["aimed_density"] == [1 / 4, 0, 0, 0]
    assert actual["disguised_rate"] == [3 / 4, 0, 0, 0]
    assert actual["stretched_rate"] == [0, 0, 0, 1 / 2]
    assert actual["capitals_rate"][3] == 4 / 10


def test_isotonic_regression_pools_adjacent_violators():
    knots, rates = fit_isotonic(
        np.array([1.0, 2, 3, 4, 4, 5]), np.array([0, 1, 0, 0, 1, 1])
    )
    assert (knots.tolist(), rates.tolist()) == ([1, 3.25, 5], [0, 0.5, 1])


def test_trees_learn_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.random((6_000, 3))
    true_probs = np.where((features[:, 0] > 0.3) != (features[:, 1] > 0.6), 0.8, 0.1)
    model = fit_calibrated_trees(
        features[:4_000], (rng.random(6_000) < true_probs)[:4_000].astype(int)
    )
    assert (
        np.abs(model.probabilities(features[4_000:]) - true_probs[4_000:]).mean() < 0.05
    )


@pytest.mark.parametrize(
    "report, label, least_f1",
    [
        (queries.quality_scores, "quality", 0.99),
        (queries.toxicity_scores, "toxic", 0.9),
    ],
)
def test_held_out_f1_meets_minimum_on_sample_data(
    spark, large_sample_dir, report, label, least_f1
):
    scored_df = report(spark, large_sample_dir).join(
        read_labels(spark, large_sample_dir), "doc_id"
    )
    confusion = count_by_columns(scored_df.where("held_out"), label, "predicted")
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= least_f1
    )
