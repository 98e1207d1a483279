"""A toxicity classifier that reads whole documents in overlapping windows.

A word enters as its own embedding beside the maximum over the embeddings of its character n-grams, so that
unseen spellings still count. The network of :mod:`foliomill.llm.recurrent` gives each window its odds of being toxic,
and a document's odds are their sum: one toxic passage is enough, wherever it stands. Training needs only labels of
whole documents.
"""

from __future__ import annotations

import math
import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    octet_length,
    xxhash64,
)

from foliomill.llm import arrays
from foliomill.llm.minhash import MinHashConfig
from foliomill.llm.recurrent import Adam, ForwardPass, Weights, init_weights, sigmoid
from foliomill.llm.runtime import prepare_workers
from foliomill.llm.texts import TextBuffer, has_letter, iter_slices, sanitize_utf8
from foliomill.workspace import checkpoint_with_metrics

WINDOW_WORDS, WINDOW_STRIDE = 24, 20
NGRAM_SIZES = (5, 8)
_MIN_DOC_FREQUENCY = 3
_EMBEDDING, _HIDDEN = 8, 8
_SLICE_BYTES = 1 << 21
_WINDOWS_PER_PASS = 1024
_BATCH_DOCS, _EPOCHS, _FEWEST_STEPS = 16, 4, 100
_NETWORK_RATE, _EMBEDDING_RATE = 0.03, 0.3


@dataclass(frozen=True)
class Embeddings:
    """A row of ``vectors`` for each known feature's hash, and a last one for all others."""

    known: pd.Index
    vectors: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """The embeddings, the network, and the log odds that undo the balancing of the training batches."""

    words: Embeddings
    grams: Embeddings
    network: Weights
    prior: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs_per_class: int = 2500,
    max_bytes_per_class: int = 12 << 20,
    max_example_bytes: int = 1 << 20,
    steps: int = 400,
    seed: int = 0,
) -> ToxicityModel:
    """Learn from whole texts of ``docs`` whose ``doc_id`` has a non-null ``toxic`` in ``labels``.

    The sample is drawn by hash and bounded by ``max_docs_per_class`` and ``max_bytes_per_class``. One task fits it, in
    fewer than ``steps`` batches if it is small, and only the model is collected. A text over ``max_example_bytes`` is
    no example, since it would crowd out its class, and an id with several texts gives one. A document labelled both
    ways is toxic, and labels without a document do not count. Without words in both classes there is nothing to tell
    apart: every text then scores near 0, or near 1 if all examples are toxic.
    """
    prepare_workers(docs.sparkSession)
    known = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    present = known.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    present, [toxic_share] = checkpoint_with_metrics(
        present, avg(col("toxic").cast("int"))
    )
    by_draw = present.withColumn("draw", xxhash64("doc_id", lit(seed)))
    clean, toxic = (
        by_draw.where(own).orderBy("draw").limit(max_docs_per_class)
        for own in ("NOT toxic", "toxic")
    )

    texts = docs.select("doc_id", sanitize_utf8("text").alias("text")).where(
        octet_length("text") <= max_example_bytes
    )
    drawn = texts.join(broadcast(clean.union(toxic)), "doc_id")
    examples = drawn.groupBy("toxic", "draw").agg(F.max("text").alias("text"))
    so_far = F.sum(octet_length("text")).over(
        Window.partitionBy("toxic").orderBy("draw")
    )
    bounded = examples.withColumn("so_far", so_far).where(
        col("so_far") <= max_bytes_per_class
    )

    def fit_sample(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("toxic", "ascending"), ("draw", "ascending")])
        model = fit(
            sample["text"].combine_chunks(),
            sample["toxic"].to_numpy(),
            toxic_share,
            steps,
            seed,
        )
        return pa.table({"model": [pickle.dumps(model)]})

    if fitted := bounded.groupBy().applyInArrow(fit_sample, "model binary").collect():
        return pickle.loads(fitted[0].model)
    return fit(pa.array([], pa.string()), np.zeros(0, bool), 0, steps, seed)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """The probability that each whole text is toxic. A text that is null or has no letter scores 0."""
    prepare_workers()
    shared = SparkSession.active().sparkContext.broadcast(model)

    def score(column: pa.Array) -> pa.Array:
        return pa.array(score_texts(column, shared.value))

    return arrow_udf(score, "double")(sanitize_utf8(text))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from 0.5 on) for every row, even one with a null or repeated id."""
    scored = docs.select("doc_id", toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """:func:`toxicity_score` for the texts of one batch."""
    scores = np.zeros(len(texts))
    for part in iter_slices(texts, _SLICE_BYTES):
        windows = _Windows(texts[part], model)
        logits = np.zeros(windows.words.shape[1])
        for first in range(0, len(logits), _WINDOWS_PER_PASS):
            some = slice(first, first + _WINDOWS_PER_PASS)
            logits[some] = windows.run(model.network, some).logits
        scores[part][windows.filled] = sigmoid(
            windows.document_logits(logits) + model.prior
        )
    return scores


def fit(
    texts: pa.Array, toxic: np.ndarray, toxic_share: float, steps: int, seed: int
) -> ToxicityModel:
    """Train by the cross-entropy of whole documents, on batches that are half toxic, for a corpus of this share."""
    random = np.random.default_rng(seed)
    examples = _deduplicate_examples(texts, toxic)
    classes = [
        texts.take(examples[toxic[examples] == label]) for label in (False, True)
    ]
    words, grams = (
        _init_embeddings(*holders, random)
        for holders in zip(*map(_count_document_frequencies, classes), strict=True)
    )
    network = init_weights(2 * _EMBEDDING, _HIDDEN, random)
    if not all(map(len, classes)):
        return ToxicityModel(words, grams, network, 30.0 if len(classes[1]) else -30.0)

    model = ToxicityModel(
        words, grams, network, math.log(toxic_share / (1 - toxic_share))
    )
    optimiser = Adam(network)
    targets = np.repeat([0, 1], _BATCH_DOCS // 2)
    steps = min(steps, max(_FEWEST_STEPS, _EPOCHS * len(examples) // _BATCH_DOCS))
    for step in range(steps):
        batch = pa.concat_arrays(
            [
                own.take(random.integers(len(own), size=_BATCH_DOCS // 2))
                for own in classes
            ]
        )
        _train_step(
            model,
            optimiser,
            _Windows(batch, model),
            targets,
            pace=min(1.0, 2 * (1 - step / steps)),
        )
    return model


class _Features:
    """The words of some texts as ``numbers`` in the list of the distinct ones, whose features are hashes."""

    def __init__(self, texts: pa.Array) -> None:
        words = TextBuffer.letters_of(texts).words()
        self.offsets, (self.numbers, self.words) = words.offsets, pd.factorize(
            words.hashes()
        )
        examples = np.empty(len(self.words), np.int64)
        examples[self.numbers] = np.arange(len(self.numbers))

        # The n-grams of a word are taken between two spaces, and stop at its end.
        spelled = words.spelled(examples)
        data = np.append(spelled.data[-1:], spelled.data)
        lengths = spelled.sizes + 2
        counts = np.maximum(lengths - min(NGRAM_SIZES) + 1, 1)
        starts = arrays.concat_ranges(spelled.offsets[:-1], counts)
        room = np.repeat(spelled.offsets[:-1] + lengths, counts) - starts
        blocks = arrays.sliding_uint64(data)[starts]
        grams = [
            arrays.mix64(blocks & arrays.LOW_BYTE_MASKS[np.minimum(room, width)])
            for width in NGRAM_SIZES
        ]
        self.grams = np.stack(grams, axis=1).ravel()
        self.gram_counts = counts * len(NGRAM_SIZES)


class _Windows:
    """The overlapping windows of some texts.

    ``vectors`` has a column of inputs for each distinct word and a last one of zeros. ``words`` has a column of word
    numbers for each window, with -1 where a short text is padded. The ``filled`` texts are those with words, and each
    has ``counts`` windows, the last of them flush with its end.
    """

    def __init__(self, texts: pa.Array, model: ToxicityModel) -> None:
        features = _Features(texts)
        self.word_rows = model.words.known.get_indexer(features.words)
        self.gram_rows = model.grams.known.get_indexer(features.grams)
        self.gram_counts = features.gram_counts
        self.vectors = np.zeros((2 * _EMBEDDING, len(self.word_rows) + 1), np.float32)
        self.vectors[:_EMBEDDING, :-1] = model.words.vectors.take(
            self.word_rows, axis=0
        ).T
        self.vectors[_EMBEDDING:, :-1] = arrays.segment_maxima(
            model.grams.vectors, self.gram_rows, self.gram_counts
        ).T

        self.filled = np.flatnonzero(np.diff(features.offsets))
        starts = features.offsets[self.filled]
        ends = features.offsets[self.filled + 1]
        spare = np.maximum(ends - starts - WINDOW_WORDS, 0)
        self.counts = -(-spare // WINDOW_STRIDE) + 1
        owners = arrays.segment_ids(self.counts)
        shifts = np.minimum(
            arrays.concat_ranges(np.zeros_like(spare), self.counts) * WINDOW_STRIDE,
            spare[owners],
        )
        places = starts[owners] + shifts + np.arange(WINDOW_WORDS)[:, None]
        self.words = np.where(
            places < ends[owners], features.numbers.take(places, mode="clip"), -1
        )

    def run(
        self, network: Weights, some: slice = slice(None), taped: bool = False
    ) -> ForwardPass:
        words = self.words[:, some]
        return ForwardPass(
            network,
            self.vectors.take(words, axis=1).transpose(1, 0, 2),
            words >= 0,
            taped,
        )

    def document_logits(self, logits: np.ndarray) -> np.ndarray:
        return np.logaddexp.reduceat(logits, arrays.segment_offsets(self.counts)[:-1])


def _deduplicate_examples(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """The texts with letters, and only one of those that share their label and their smallest shingle hash.

    Every word of a much copied text would otherwise look like evidence for its label.
    """
    lettered = np.flatnonzero(has_letter(texts))
    smallest = (
        MinHashConfig(permutations=1)
        .of_texts(texts.take(lettered))[:, 0]
        .astype(np.int64)
    )
    return lettered[np.unique(smallest * 2 + toxic[lettered], return_index=True)[1]]


def _count_document_frequencies(texts: pa.Array) -> tuple[pd.Series, pd.Series]:
    """For every word and for every n-gram, how many of the texts hold it."""
    totals = [pd.Series(0, pd.Index([], np.uint64))] * 2
    for part in iter_slices(texts, _SLICE_BYTES // 2):
        features, words, grams = _Features(texts[part]), [], []
        gram_starts = arrays.segment_offsets(features.gram_counts)
        for own in map(pd.unique, np.split(features.numbers, features.offsets[1:-1])):
            words.append(features.words[own])
            grams.append(
                pd.unique(
                    features.grams[
                        arrays.concat_ranges(
                            gram_starts[own], features.gram_counts[own]
                        )
                    ]
                )
            )
        counted = (
            pd.Series(np.concatenate(hashes)).value_counts(sort=False)
            for hashes in (words, grams)
        )
        totals = [
            pd.concat(both).groupby(level=0, sort=False).sum()
            for both in zip(totals, counted, strict=True)
        ]
    return totals[0], totals[1]


def _init_embeddings(
    clean: pd.Series, toxic: pd.Series, random: np.random.Generator
) -> Embeddings:
    """Small random vectors for the features that several texts hold.

    A label says nothing of which words earned it. From random vectors alone, finding them takes many passes, and a
    small sample is learnt by heart first. So the first component starts as the log of how much likelier toxic texts
    are to hold the feature, where that is beyond chance.
    """
    table = pd.concat([clean, toxic], axis=1).fillna(0)
    table = table[table.sum(axis=1) >= _MIN_DOC_FREQUENCY]
    holders = table.to_numpy(float).T
    volumes = np.array([[clean.sum() + 1], [toxic.sum() + 1]])
    shares = volumes / volumes.sum()
    surprise = (
        holders * np.log(np.maximum(holders, 1) / (holders.sum(axis=0) * shares))
    ).sum(axis=0)
    lift = np.diff(np.log(holders / shares + 2), axis=0)[0]
    vectors = random.normal(0, 0.01, (len(table) + 1, _EMBEDDING)).astype(np.float32)
    vectors[:-1, 0] = np.where(
        surprise > math.log(len(vectors)), np.clip(lift, 0, 3), 0
    )
    return Embeddings(table.index, vectors)


def _train_step(
    model: ToxicityModel,
    optimiser: Adam,
    windows: _Windows,
    targets: np.ndarray,
    pace: float,
) -> None:
    """One step on one batch: Adam for the network, plain descent for the embeddings that occur."""
    run = windows.run(model.network, taped=True)
    logits = windows.document_logits(run.logits)
    errors = ((sigmoid(logits) - targets) / len(targets)).astype(np.float32)
    blame = np.exp(run.logits - np.repeat(logits, windows.counts))
    by_weights, by_inputs = run.gradients(np.repeat(errors, windows.counts) * blame)
    optimiser.step(by_weights, _NETWORK_RATE * pace)

    columns = windows.vectors.shape[1]
    slots = (windows.words % columns).ravel()
    sums = [
        np.bincount(slots, feature.ravel(), columns)[:-1]
        for feature in by_inputs.transpose(1, 0, 2)
    ]
    word_moves, gram_moves = np.split(
        np.stack(sums, axis=1, dtype=np.float32) * (_EMBEDDING_RATE * pace), 2, axis=1
    )
    np.subtract.at(model.words.vectors, windows.word_rows, word_moves)
    # Only the n-gram that gave a component its maximum has a gradient.
    owners = arrays.segment_ids(windows.gram_counts)
    maxima = windows.vectors[_EMBEDDING:].T.take(owners, axis=0)
    grams, components = np.nonzero(
        model.grams.vectors.take(windows.gram_rows, axis=0) == maxima
    )
    cells = windows.gram_rows[grams] * _EMBEDDING + components
    np.subtract.at(
        model.grams.vectors.reshape(-1), cells, gram_moves[owners[grams], components]
    )
