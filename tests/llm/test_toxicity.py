"""Tests for toxicity classifier chains. Harmless made-up words stand in for offensive terms."""

import random

import numpy as np
import pytest

from tailrace.frames import create_literal_df
from tailrace.llm import toxicity
from tailrace.llm.logistic import Feature, fit_lasso, sigmoid
from tests.llm.support import documents, generate_text, records, add_conflicting_columns
from tests.support import rows_of

CATEGORIES = ["insult", "threat", "toxic"]
INSULTS = ["grumpkin", "Blörf", "snarg"]
THREATS = ["bonk", "zap"]


def example(seed):
    rng = random.Random(seed)
    is_insult = rng.random() < 0.2
    is_threat = rng.random() < 0.1
    toxic_words = [rng.choice(INSULTS)] * is_insult + [rng.choice(THREATS)] * is_threat
    return " ".join([generate_text(rng.randrange(5, 80), seed), *toxic_words]), (
        is_insult,
        is_threat,
        is_insult or is_threat,
    )


def labels(spark, rows):
    return create_literal_df(
        spark, rows, "doc_id long, insult boolean, threat boolean, toxic boolean"
    )


@pytest.fixture(scope="module")
def chain(spark):
    docs = documents(
        spark, [(n, example(n)[0]) for n in [*range(700), 0, 1]] + [(700, None)]
    )
    # The last category has so few labels that its classifier must rely on the earlier predictions.
    rows = [
        (n, *example(n)[1][:2], example(n)[1][2] if n < 60 else None)
        for n in range(700)
    ]
    rows += [
        rows[0],
        (None, True, True, True),
        (9999, True, True, True),
        (700, False, False, None),
    ]
    return toxicity.train_chain(
        add_conflicting_columns(docs, "fold", "key"), labels(spark, rows), CATEGORIES
    )


def test_lasso_fit_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    design_matrix = rng.random((3000, 6)) < 0.2
    targets = rng.random(3000) < sigmoid(design_matrix @ [3, -2, 1, 0, 0, 0] - 1)
    train_mask = np.arange(3000) % 3 > 0
    weights, margins = fit_lasso(
        [Feature(np.flatnonzero(c)) for c in design_matrix.T], targets, train_mask, 15
    )
    assert margins == pytest.approx(weights[0] + design_matrix @ weights[1:])
    gradient = (targets - sigmoid(margins))[train_mask] @ design_matrix[train_mask]
    assert gradient[:3] == pytest.approx([15, -15, 15], abs=0.5)
    assert not weights[4:].any()


def test_held_out_documents_are_classified_in_every_category(spark, chain):
    docs = documents(spark, [(n, example(n)[0].upper()) for n in range(1000, 1400)])
    predictions = rows_of(toxicity.score_toxicity(docs, chain), "doc_id", *CATEGORIES)
    assert sum(tuple(flags) != example(n)[1] for n, *flags in predictions) <= 4
    assert (chain.earlier_weights[2, :2] > 2).all()


def test_downstream_classifiers_train_on_out_of_fold_probabilities(spark, monkeypatch):
    # Each pair of texts shares a word and a random label, which can only be predicted by memorising.
    targets = [random.Random(n // 2).random() < 0.5 for n in range(120)]
    docs = documents(spark, [(n, f"pair{n // 2} own{n}") for n in range(120)])
    labels_df = labels(
        spark, [(n, label, None, label) for n, label in enumerate(targets)]
    )
    fit_calls = []
    monkeypatch.setattr(
        toxicity, "fit_lasso", lambda *args: fit_calls.append(args) or fit_lasso(*args)
    )
    settings = toxicity.ChainSettings(min_chi_square=0, max_labelled=110)
    chain = toxicity.train_chain(docs, labels_df, ["insult", "toxic"], settings)

    (upstream_feature, *_), train_targets, *_ = fit_calls[-1]
    assert len(train_targets) == 110 and np.count_nonzero(chain.word_weights[0]) > 15
    assert abs(np.corrcoef(upstream_feature.values, train_targets)[0, 1]) < 0.4


def test_handles_null_empty_and_long_inputs(spark, chain):
    rows = [(None, None), (None, None), (1, ""), (2, "calm " * 500_000 + "snarg!")]
    docs = add_conflicting_columns(documents(spark, rows), "toxic", "insult_score")
    predictions = rows_of(toxicity.score_toxicity(docs, chain), "doc_id", "toxic")
    assert predictions == [(None, False), (None, False), (1, False), (2, True)]
    assert records(toxicity.score_toxicity(documents(spark, []), chain)) == []


def test_chain_trained_without_labels_flags_nothing(spark):
    docs = documents(spark, [(1, "snarg")])
    empty_chain = toxicity.train_chain(docs, labels(spark, []), CATEGORIES)
    assert rows_of(toxicity.score_toxicity(docs, empty_chain), *CATEGORIES) == [
        (False,) * 3
    ]
