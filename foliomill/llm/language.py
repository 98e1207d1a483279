"""Language identification for documents that may mix languages.

A document is modelled as a bag of words, each drawn from one of its languages. A word's likelihood in a language is
computed from its byte n-grams. Expectation-maximisation (EM) estimates the document's language proportions, and a
language is selected only if it improves the log likelihood by more than a penalty. See Lui, Lau and Baldwin,
"Automatic Detection and Language Identification of Multilingual Documents" (TACL 2014).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from foliomill.llm import arrays
from foliomill.llm.runtime import prepare_workers
from foliomill.llm.texts import (
    SLICE_BYTES,
    SPACE,
    TextBuffer,
    has_letter,
    iter_slices,
    sanitize_utf8,
)

UNDETERMINED = "und"
GRAM_WIDTHS = (2, 4)
BUCKET_BITS = 17
_BUCKETS = 1 << BUCKET_BITS
_LEFT_PADDING = max(GRAM_WIDTHS) - 1
_POOLED_SHARE = 0.01
# Size budget for one lookup, in text bytes times languages.
_CELLS = 1 << 22
_EM_STEPS = 50
_EM_TOLERANCE = 1e-3
_MIXTURE_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities for each n-gram hash bucket (rows) and language (columns)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @property
    def slice_bytes(self) -> int:
        """Bytes of text to process per lookup, which decreases as the number of languages grows."""
        return min(SLICE_BYTES, _CELLS // max(len(self.languages), 1))


def train_language_model(docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Train a model on the n-gram counts of ``text`` per ``lang``. Rows with no language or no letters are ignored.

    Each task emits its partial counts once, and the model size depends only on the number of languages. To bound
    task memory and the data collected to the driver, ``ValueError`` is raised before counting n-grams if there are
    more than ``max_languages`` languages.
    """
    prepare_workers(docs.sparkSession)
    labelled = docs.select(
        col("lang").cast("string"), sanitize_utf8("text").alias("text")
    ).dropna(subset="lang")
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(
            f"the lang column has more than {max_languages} values; raise max_languages"
        )

    partial_counts = labelled.mapInArrow(
        _count_grams, "lang string, bucket int, grams long"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("grams").alias("grams"))
        .toArrow()
    )
    languages = sorted(pc.unique(totals["lang"]).to_pylist())
    counts = np.zeros((_BUCKETS, len(languages)))
    lang_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[totals["bucket"].to_numpy(), lang_indices] = totals["grams"].to_numpy()
    # Smooth towards the pooled distribution so that unseen n-grams are equally likely in every language.
    pooled = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + _BUCKETS)
    probabilities = (1 - _POOLED_SHARE) * counts / counts.sum(
        axis=0
    ) + _POOLED_SHARE * pooled
    return LanguageModel(tuple(languages), np.log(probabilities).astype(np.float32))


def language_mixture(
    text: Column | str, model: LanguageModel, penalty: float = 2.0
) -> Column:
    """Return a struct of ``lang_pred``, ``score`` and ``languages``, inferred from each row's full text.

    ``languages`` lists the selected languages and their shares of the words. Each additional language must improve
    the log likelihood by more than ``penalty * log(1 + words)``. ``lang_pred`` is the language with the largest
    share, with ties broken by name. ``score`` is that share times the probability that the best single language is
    among those selected. The result is ``und`` with score 0 if the text is null or has no letters, or if the model
    has no languages.
    """
    prepare_workers()
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)

    def infer(column: pa.Array) -> pa.Array:
        return infer_mixtures(column, broadcast_model.value, penalty)

    return arrow_udf(infer, _MIXTURE_SCHEMA)(sanitize_utf8(text))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Return ``doc_id`` and the :func:`language_mixture` fields per row, preserving rows with null or duplicate ids."""
    predictions = docs.select(
        "doc_id", language_mixture("text", model, penalty).alias("mixture")
    )
    return predictions.select("doc_id", "mixture.*")


def infer_mixtures(texts: pa.Array, model: LanguageModel, penalty: float) -> pa.Array:
    """Compute :func:`language_mixture` for one Arrow batch of texts."""
    return pa.concat_arrays(
        [
            _infer(texts[chunk], model, penalty)
            for chunk in iter_slices(texts, model.slice_bytes)
        ]
    )


def _normalize_spacing(column: pa.Array) -> TextBuffer:
    """Extract words with one space after each, and left-pad each text so that n-grams do not cross text boundaries."""
    texts = TextBuffer.letters_of(column)
    is_letter = texts.data != SPACE
    keep_mask = is_letter | np.roll(is_letter, 1)
    pad_indices = np.repeat(texts.offsets[:-1], _LEFT_PADDING)
    sizes = (
        np.add.reduceat(keep_mask, texts.offsets[:-1], dtype=np.int32) + _LEFT_PADDING
    )
    return TextBuffer(
        np.insert(texts.data, pad_indices, SPACE)[
            np.insert(keep_mask, pad_indices, True)
        ],
        arrays.segment_offsets(sizes),
    )


def _gram_buckets(normalized: TextBuffer, start: int, end: int) -> list[np.ndarray]:
    """Return hash buckets, per width, for the n-grams ending in a byte range at a letter or just after a word."""
    data = normalized.data[start - _LEFT_PADDING : end]
    is_ngram_end = (data[_LEFT_PADDING:] != SPACE) | (
        data[_LEFT_PADDING - 1 : -1] != SPACE
    )
    hashes = [
        arrays.byte_gram_hashes(data[_LEFT_PADDING + 1 - width :], width)[is_ngram_end]
        for width in GRAM_WIDTHS
    ]
    return [
        (ngram_hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
        for ngram_hashes in hashes
    ]


def _iter_gram_buckets(column: pa.Array) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all n-grams in chunks of bounded size, regardless of text length."""
    for normalized in (
        _normalize_spacing(column[chunk]) for chunk in iter_slices(column)
    ):
        for start in range(_LEFT_PADDING, len(normalized.data), SLICE_BYTES):
            yield from _gram_buckets(normalized, start, start + SLICE_BYTES)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(_BUCKETS, np.int64)
    )
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for buckets in _iter_gram_buckets(texts):
                counts_by_lang[lang.as_py()] += np.bincount(buckets, minlength=_BUCKETS)
    for lang, counts in counts_by_lang.items():
        nonzero = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(nonzero)),
                "bucket": nonzero,
                "grams": counts[nonzero],
            }
        )


def _word_log_likelihoods(
    normalized: TextBuffer, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return a (languages, words) matrix of log likelihoods and the word count of each text.

    Each word's log likelihoods are relative to its most likely language.
    """
    words = normalized.words()
    word_scores = np.empty((len(model.languages), len(words.starts)), np.float32)
    for first, count in zip(
        *arrays.find_equal_runs(words.starts // model.slice_bytes), strict=True
    ):
        starts = words.starts[first : first + count]
        sizes = words.sizes[first : first + count] + 1
        buckets_by_width = _gram_buckets(normalized, starts[0], starts[-1] + sizes[-1])
        position_scores = sum(
            model.log_probabilities.take(buckets, axis=0)
            for buckets in buckets_by_width
        )
        word_scores[:, first : first + count] = np.add.reduceat(
            position_scores, arrays.segment_offsets(sizes)[:-1]
        ).T
    # Correct for overcounting: each byte appears in sum(GRAM_WIDTHS) n-grams.
    word_scores /= sum(GRAM_WIDTHS)
    # Clamp to a lower bound to prevent underflow on very long words.
    return np.maximum(word_scores - word_scores.max(axis=0), -50), words.counts


def _fit_shares(
    likelihoods: np.ndarray, word_counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each text's ``allowed`` languages and return its language shares and log likelihood."""
    shares = (allowed / allowed.sum(axis=0)).astype(np.float32)
    log_lik = np.zeros(len(word_counts))
    active = np.arange(len(word_counts))
    for steps_left in reversed(range(_EM_STEPS)):
        sizes = word_counts[active]
        starts = arrays.segment_offsets(sizes)[:-1]
        joint = likelihoods * np.repeat(shares[:, active], sizes, axis=1)
        evidence = joint.sum(axis=0)
        log_lik[active] = np.add.reduceat(np.log(evidence), starts, dtype=np.float64)
        new_shares = np.add.reduceat(joint / evidence, starts, axis=1) / sizes
        unconverged = np.abs(new_shares - shares[:, active]).max(axis=0) > _EM_TOLERANCE
        shares[:, active] = new_shares
        if not (steps_left and unconverged.any()):
            break
        active = active[unconverged]
        likelihoods = likelihoods.compress(np.repeat(unconverged, sizes), axis=1)
    return shares, log_lik


def _fit_shares_subset(
    likelihoods: np.ndarray,
    starts: np.ndarray,
    word_counts: np.ndarray,
    allowed: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run :func:`_fit_shares` on the texts whose words begin at ``starts``.

    The cost scales with the number of allowed languages rather than the total number of languages.
    """
    lang_indices = np.argsort(~allowed, axis=0, kind="stable")[
        : allowed.sum(axis=0).max()
    ]
    subset = likelihoods[
        np.repeat(lang_indices, word_counts, axis=1),
        arrays.concat_ranges(starts, word_counts),
    ]
    shares = np.zeros(allowed.shape)
    text_indices = np.arange(len(word_counts))
    shares[lang_indices, text_indices], log_lik = _fit_shares(
        subset, word_counts, allowed[lang_indices, text_indices]
    )
    return shares, log_lik


def select_languages(
    log_likelihoods: np.ndarray, word_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a (languages, texts) matrix of shares and the probability of each text's selected language set.

    Greedy forward selection starts from the best single language and tries the others in descending order of their
    share in the full mixture. It continues while the full mixture's log likelihood exceeds the current one by more
    than the penalty. Every text must contain at least one word.
    """
    likelihoods = np.exp(log_likelihoods)
    text_indices = np.arange(len(word_counts))
    starts = arrays.segment_offsets(word_counts)[:-1]
    monolingual_log_lik = np.add.reduceat(
        log_likelihoods, starts, axis=1, dtype=np.float64
    )
    shares = np.zeros(monolingual_log_lik.shape)
    log_lik = monolingual_log_lik.max(axis=0)
    shares[monolingual_log_lik.argmax(axis=0), text_indices] = 1
    odds = np.exp(monolingual_log_lik - log_lik)

    full_shares, full_log_lik = _fit_shares(
        likelihoods, word_counts, np.ones(monolingual_log_lik.shape, bool)
    )
    min_gain = penalty * np.log1p(word_counts)
    for candidate in np.argsort(-full_shares, axis=0, kind="stable"):
        active = np.flatnonzero(
            (full_log_lik - log_lik > min_gain) & (shares[candidate, text_indices] == 0)
        )
        if len(active):
            allowed = shares[:, active] > 0
            allowed[candidate[active], np.arange(len(active))] = True
            new_shares, new_log_lik = _fit_shares_subset(
                likelihoods, starts[active], word_counts[active], allowed
            )
            improved = new_log_lik - log_lik[active] > min_gain[active]
            shares[:, active[improved]], log_lik[active[improved]] = (
                new_shares[:, improved],
                new_log_lik[improved],
            )
    return shares, (odds * (shares > 0)).sum(axis=0) / odds.sum(axis=0)


def _infer(column: pa.Array, model: LanguageModel, penalty: float) -> pa.Array:
    labels = pa.array([UNDETERMINED, *model.languages])
    shares = np.zeros((len(column), len(labels)))
    scores = np.zeros(len(column))
    valid_rows = np.flatnonzero(has_letter(column))
    if len(valid_rows) and model.languages:
        word_stats = _word_log_likelihoods(
            _normalize_spacing(column.take(valid_rows)), model
        )
        lang_shares, confidence = select_languages(*word_stats, penalty)
        shares[valid_rows, 1:], scores[valid_rows] = lang_shares.T, np.clip(
            lang_shares.max(axis=0) * confidence, 0, 1
        )
    rows, lang_indices = np.nonzero(shares)
    entries = pa.StructArray.from_arrays(
        [labels.take(lang_indices), shares[rows, lang_indices]], ["lang", "share"]
    )
    language_lists = pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(column) + 1)), entries
    )
    fields = [labels.take(shares.argmax(axis=1)), scores, language_lists]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "languages"])
