"""Tests for the network gradients and the toxicity classifier, using two nonsense words as synthetic insults."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from foliomill.llm import toxicity
from foliomill.llm.recurrent import ForwardPass, init_weights
from foliomill.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import make_df

LABELS_SCHEMA = "doc_id long, toxic int"


def random_text_with_insults(
    rng: random.Random, n_words: int, n_insults: int = 0
) -> str:
    words = [
        "".join(rng.choices(["la", "mi", "so", "ren", "tu"], k=3))
        for _ in range(n_words)
    ]
    for _ in range(n_insults):
        words.insert(
            rng.randint(0, len(words)), rng.choice(["grumbleface", "snarkwit"])
        )
    return " ".join(words)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float) for name, values in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    logit_grads = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 5, 3, 1]
    weight_grads, input_grads = ForwardPass(
        weights, inputs, mask, taped=True
    ).gradients(logit_grads)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        baseline_logits = ForwardPass(weights, inputs, mask).logits
        perturbation = rng.normal(size=values.shape) * 1e-7
        values += perturbation
        finite_diff = (
            ForwardPass(weights, inputs, mask).logits - baseline_logits
        ) @ logit_grads
        assert finite_diff == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_detects_insults_at_any_position_in_unseen_texts(spark):
    rng = random.Random(0)
    docs = [
        (i, random_text_with_insults(rng, rng.randint(3, 200), 2 * (i % 4 == 0)))
        for i in range(300)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (300, 1),
        (999, 1),
    ]
    model = train_toxicity_model(
        make_df(spark, [*docs, docs[0], (300, None)]),
        make_df(spark, labels, LABELS_SCHEMA),
    )

    long_text = random_text_with_insults(rng, 50_000)
    clean_texts = [
        None,
        "",
        "123 !!",
        long_text,
        *(random_text_with_insults(rng, rng.randint(1, 300)) for _ in range(50)),
    ]
    toxic_texts = [
        f"{long_text} Snarkwit! GRUMBLEFACE",
        f"snarkwit, grumbleface {long_text}",
    ]
    toxic_texts += [random_text_with_insults(rng, n_words, 2) for n_words in range(50)]
    scored_rows = score_toxicity(
        make_df(spark, [(None, text) for text in clean_texts + toxic_texts]), model
    ).collect()
    assert [row.predicted for row in scored_rows] == [0] * len(clean_texts) + [1] * len(
        toxic_texts
    )
    assert [row.score for row in scored_rows[:3]] == [0, 0, 0] and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert score_toxicity(make_df(spark, []), model).count() == 0


@pytest.fixture
def drawn_sample(spark, monkeypatch):
    """Return a function that reports the per-class example counts and toxic fraction passed to ``fit``."""
    monkeypatch.setattr(
        toxicity,
        "fit",
        lambda _texts, is_toxic, toxic_fraction, *_: (
            Counter(is_toxic.tolist()),
            toxic_fraction,
        ),
    )
    return lambda docs, labels, **limits: train_toxicity_model(
        make_df(spark, docs), make_df(spark, labels, LABELS_SCHEMA), **limits
    )


def test_sampling_ignores_labels_without_matching_documents(drawn_sample):
    labels = [(i, i % 2) for i in range(20)] + [(i, 1) for i in range(100, 2000)]
    assert drawn_sample(
        [(i, "lamiso") for i in range(20)], labels, max_docs_per_class=8
    ) == ({True: 8, False: 8}, 0.5)


def test_sample_stays_balanced_with_oversized_texts_and_duplicate_ids(drawn_sample):
    docs = [(i, "la " * (400_000 if i % 4 < 2 else 5)) for i in range(16)] + [
        (2, f"mi {i}") for i in range(500)
    ]
    assert drawn_sample(
        docs, [(i, i % 2) for i in range(16)], max_bytes_per_class=1000
    ) == ({True: 4, False: 4}, 0.5)


@pytest.mark.parametrize(("labels", "predicted"), [([], 0), ([(1, 1)], 1)])
def test_prediction_is_constant_when_a_class_is_missing(spark, labels, predicted):
    docs_df = make_df(spark, [(1, "lamiso turen")])
    assert (
        score_toxicity(
            docs_df,
            train_toxicity_model(docs_df, make_df(spark, labels, LABELS_SCHEMA)),
        )
        .first()
        .predicted
        == predicted
    )
