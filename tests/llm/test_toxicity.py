import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from gaugelake.llm import queries
from gaugelake.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    fit_toxicity,
    score_toxicity,
    train,
)
from tests.building import make_df
from tests.llm.samples import EDGE_CASE_ROWS, prose

# Synthetic insults that share a stem, as real ones often do.
INSULTS = [f"grobnax{suffix}" for suffix in ("", "er", "ish", "ling")]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_labelled_texts(count):
    rng, texts = random.Random(0), []
    for index in range(count):
        words = prose(rng.randint(5, 120), seed=index).split()
        for _ in range(3 * (index % 4 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        texts.append(" ".join(words))
    return pa.array(texts), np.arange(count) % 4 == 0


@pytest.fixture(scope="module")
def model():
    return train(*make_labelled_texts(200))


def test_gradients_agree_with_finite_differences():
    texts, is_toxic = make_labelled_texts(40)
    initial_model = train(
        texts, is_toxic, TrainingConfig(steps=2, hidden_size=3, embedding_size=2)
    )
    model = ToxicityModel(
        initial_model.vocabulary,
        {
            name: value.astype(np.float64)
            for name, value in initial_model.weights.items()
        },
    )
    _, gradients = model.loss_and_gradients(texts, is_toxic)
    for name, weight in model.weights.items():
        perturbation = 1e-7 * np.random.default_rng(0).normal(size=weight.shape)
        losses = []
        for factor in (1, -2, 1):
            weight += factor * perturbation
            losses.append(model.loss_and_gradients(texts, is_toxic)[0])
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradients[name] * perturbation).sum(), rel=1e-3, abs=1e-14
        ), name


def test_detects_toxic_passage_with_unseen_spellings_anywhere_in_long_text(model):
    long_text = prose(30_000, seed=-1)
    passage = "GROBNAXEST! ka grobnaxed, lo grobnaxy"
    texts = [
        long_text,
        f"{passage} {long_text}",
        f"{long_text} {passage}",
        f"{long_text} {passage} {long_text}",
    ]
    assert list(model.scores(pa.array(texts)) >= 0.5) == [False, True, True, True]


def test_learns_stem_from_two_texts_with_varied_suffixes():
    texts, is_toxic = make_labelled_texts(200)
    # A second synthetic stem whose variants each appear only once.
    rare_stem_texts = [
        " ".join(f"zwurvit{suffix} {prose(6, seed=ord(suffix))}" for suffix in suffixes)
        for suffixes in ("abcdef", "ghijkl")
    ]
    fitted_model = train(
        pa.concat_arrays([texts, pa.array(rare_stem_texts)]),
        np.append(is_toxic, [True, True]),
    )
    benign_text = prose(60, seed=-2)
    assert list(
        fitted_model.scores(
            pa.array([benign_text, f"zwurvity {benign_text} zwurvito zwurvitz"])
        )
        >= 0.5
    ) == [False, True]


def test_toxic_near_duplicates_do_not_cause_false_positives_on_benign_words():
    texts, is_toxic = make_labelled_texts(200)
    benign_text = "quillwort and marjoram by the estuary"
    near_duplicates = [
        f"{prose(80, seed=-3)} {' '.join(INSULTS)} {benign_text} {index}"
        for index in range(60)
    ]
    fitted_model = train(
        pa.concat_arrays([texts, pa.array(near_duplicates)]),
        np.append(is_toxic, [True] * len(near_duplicates)),
    )
    assert list(
        fitted_model.scores(
            pa.array([f"{prose(60, seed=-2)} {benign_text}", near_duplicates[0]])
        )
        >= 0.5
    ) == [False, True]


def test_batch_scores_match_individual_scores_for_edge_case_rows(odd_docs, model):
    batch_scores = sorted(
        (str(row.doc_id), row.score, row.predicted)
        for row in score_toxicity(odd_docs, model).collect()
    )
    individual_scores = sorted(
        (str(doc_id), model.scores(pa.array([text or ""]))[0])
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert batch_scores == [
        (doc_id, pytest.approx(score, rel=1e-3), 0)
        for doc_id, score in individual_scores
    ]


@pytest.mark.parametrize(
    "labels",
    [[], [(3, 0), (4, None)], [(0, 1), (6, 0), (8, 1), (8, 0), (None, 1), (99, 1)]],
)
def test_edge_case_labels_produce_valid_scores(spark, odd_docs, labels):
    fitted_model = fit_toxicity(
        odd_docs,
        make_df(spark, labels, StructType.fromDDL(LABELS_SCHEMA)),
        TrainingConfig(steps=3),
    )
    assert all(
        0 <= row.score <= 1 for row in score_toxicity(odd_docs, fitted_model).collect()
    )


def test_empty_input(spark, no_docs):
    labels_df = make_df(spark, [(1, 1)], StructType.fromDDL(LABELS_SCHEMA))
    assert score_toxicity(no_docs, fit_toxicity(no_docs, labels_df)).collect() == []


def test_query_meets_held_out_auc_and_accuracy_thresholds(spark, medium_dir):
    scored_df = queries.toxicity_scores(spark, medium_dir).filter("held_out")
    rows = scored_df.join(queries.labels(spark, medium_dir), "doc_id").collect()
    toxic_scores, benign_scores = (
        np.array([row.score for row in rows if row.toxic == label]) for label in (1, 0)
    )
    assert (toxic_scores[:, None] > benign_scores).mean() > 0.85
    assert np.mean([row.predicted == row.toxic for row in rows]) > 0.93
