"""Tests for mixed-language identification, using three synthetic languages."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from foliomill.llm import language
from foliomill.llm.language import (
    LanguageModel,
    identify_languages,
    infer_mixtures,
    train_language_model,
)
from tests.llm.corpora import make_df

SYLLABLES = {
    "ka": ["ka", "ri", "to", "mun"],
    "ße": ["ße", "ach", "ung", "ri"],
    "да": ["да", "нет", "ов", "ий"],
}
SCHEMA = "doc_id long, text string, lang string"


def random_sentence(rng: random.Random, lang: str, num_words: int) -> str:
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
            for _ in range(num_words)
        )
        + ". "
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (i, random_sentence(rng, lang, 100), lang)
        for i, lang in enumerate([*SYLLABLES] * 20)
    ]
    rows += [(None, "zzz", None), (1, None, "mute"), (2, "12", "mute")]
    return train_language_model(make_df(spark, rows, SCHEMA))


def test_estimates_language_proportions_and_ignores_isolated_foreign_words(
    spark, model
):
    rng = random.Random(1)
    texts = [
        random_sentence(rng, "ka", 300) + random_sentence(rng, "да", 100),
        random_sentence(rng, "ße", 500) + "kato",
        random_sentence(rng, "да", 3).upper(),
        random_sentence(rng, "ka", 20_000)
        + random_sentence(rng, "да", 30_000)
        + random_sentence(rng, "ße", 50_000),
        "kari" * 50_000,
    ]
    predictions = (
        identify_languages(make_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert model.languages == tuple(sorted(SYLLABLES))
    assert [row.lang_pred for row in predictions] == ["ka", "ße", "да", "ße", "ka"]
    expected_proportions = [
        {"ka": 0.75, "да": 0.25},
        {"ße": 1},
        {"да": 1},
        {"ka": 0.2, "да": 0.3, "ße": 0.5},
        {"ka": 1},
    ]
    assert [dict(row.languages) for row in predictions] == [
        pytest.approx(expected, abs=0.04) for expected in expected_proportions
    ]
    assert predictions[0].score == pytest.approx(0.75, abs=0.04) and predictions[
        1
    ].score == pytest.approx(1)


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [(1, None), (1, None), (None, ""), (2, "12 ½ !? ́ 😀"), (3, "漢"), (4, "1a")]
    predictions = identify_languages(make_df(spark, rows), model).collect()
    assert [(row.lang_pred, row.score, row.languages) for row in predictions[:4]] == [
        ("und", 0, [])
    ] * 4
    assert all(
        row.lang_pred in SYLLABLES and 0 < row.score <= 1 for row in predictions[4:]
    )


def test_results_are_independent_of_lookup_batch_size(model, monkeypatch):
    rng = random.Random(2)
    texts = pa.array(
        [
            random_sentence(rng, "ka", num_words)
            + random_sentence(rng, "ße", 300 - num_words)
            for num_words in range(0, 300, 20)
        ]
        + [""]
    )
    expected = infer_mixtures(texts, model, 2.0)
    monkeypatch.setattr(language, "_CELLS", 100)
    assert infer_mixtures(texts, model, 2.0) == expected


def test_peak_memory_is_bounded_with_many_languages(model):
    low_log_probs = np.full((len(model.log_probabilities), 197), -20, np.float32)
    large_model = LanguageModel(
        (*model.languages, *map(str, range(197))),
        np.hstack([model.log_probabilities, low_log_probs]),
    )
    texts = pa.array([random_sentence(random.Random(3), "ka", 300)] * 250)
    tracemalloc.start()
    predictions = infer_mixtures(texts, large_model, 2.0)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        set(predictions.field("lang_pred").to_pylist()) == {"ka"}
        and peak_bytes < 100 << 20
    )


def test_rejects_too_many_languages_before_counting_ngrams(spark, monkeypatch):
    monkeypatch.delattr(language, "_count_grams")
    with pytest.raises(ValueError, match="more than 3 values"):
        train_language_model(
            make_df(spark, [(i, "kari", str(i)) for i in range(4)], SCHEMA),
            max_languages=3,
        )


def test_handles_empty_inference_and_training_input(spark, model):
    assert identify_languages(make_df(spark, []), model).count() == 0
    empty_model = train_language_model(make_df(spark, [], SCHEMA))
    assert (
        identify_languages(make_df(spark, [(1, "kari")]), empty_model).first().lang_pred
        == "und"
    )
