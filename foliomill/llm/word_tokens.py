"""Encode text with the ``tokenizers`` library, caching the token ids of each distinct word."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from foliomill.llm import arrays
from foliomill.llm.texts import TextBuffer

_MAX_CACHE_BYTES = 40 << 20
_IS_WORD_TERMINATOR = np.isin(np.arange(256), list(b".,;:!?"))
_PLAIN_WORD = re.compile("[a-z]+")
_PROBE_TEXT = "The  cat's\tHAT, e.g. 1,250.5 naïve Été!?\r\nSo... what; <b>x</b> unheardofword 漢字。 "


class WordEncoder:
    """Encodes texts to the same ids as the wrapped tokenizer, without adding special tokens.

    If the tokenizer ignores case and whitespace, texts are encoded word by word through a size-limited cache.
    Otherwise whole texts are passed to the tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        # The tokenizer matches added tokens and composes combining accents before lowercasing.
        patterns = (
            f"(?i:{re.escape(token.content)})"
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._case_matters = "|".join([r"[A-Z]\pM", *patterns])
        self._words = self._ids = pa.array([], pa.binary())
        self._by_words = self._encode_words(pa.array([_PROBE_TEXT]))[
            0
        ].tolist() == self._ask(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._by_words:
            return self._encode_words(texts)
        return arrays.flatten_binary_column(
            _pack_token_ids([self._ask(text or "") for text in texts.to_pylist()]),
            "<u4",
        )

    def _ask(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        is_case_sensitive = pc.match_substring_regex(column, self._case_matters)
        texts = TextBuffer.of(
            pc.if_else(is_case_sensitive, column, pc.ascii_lower(column))
        )
        visible = texts.visible()
        starts = np.ones(len(texts.data), bool)
        # Split off punctuation after a letter: it starts a new token anyway and would inflate the distinct word count.
        starts[1:] = ~visible[:-1] | (
            _IS_WORD_TERMINATOR[texts.data[1:]]
            & (texts.data[:-1] - np.uint8(ord("a")) < 26)
        )
        data = texts.data[visible]
        word_offsets = np.append(np.flatnonzero(starts[visible]), len(data))
        words = arrays.binary_column(data, word_offsets).dictionary_encode()
        ids, id_offsets = arrays.flatten_binary_column(
            self._look_up(words.dictionary).take(words.indices), "<u4"
        )
        return (
            ids,
            id_offsets[
                np.searchsorted(np.flatnonzero(starts & visible), texts.offsets)
            ],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of the given distinct words, tokenizing and caching any cache misses."""
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen early.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        input_indices = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[input_indices] = np.arange(len(input_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(input_indices) + np.arange(len(misses))

        # Normalisation and pre-tokenization dominate the runtime and leave plain a-z words unchanged, so skip them.
        tokenize = self._tokenizer.model.tokenize
        new_ids = [
            (
                [token.id for token in tokenize(word)]
                if _PLAIN_WORD.fullmatch(word)
                else self._ask(word)
            )
            for word in words.take(misses)
            .cast(pa.string())
            .to_numpy(zero_copy_only=False)
        ]
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays([self._ids, _pack_token_ids(new_ids)])
        # Release the memory of the replaced arrays, which the worker would otherwise retain.
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_indices[:-1])


@lru_cache(maxsize=1)
def load_word_encoder(tokenizer_file: bytes) -> WordEncoder:
    """Load an encoder from the content of a tokenizer JSON file. Each worker caches it across tasks."""
    return WordEncoder(Tokenizer.from_buffer(tokenizer_file))


def _pack_token_ids(id_lists: list[list[int]]) -> pa.Array:
    ids = pa.array(id_lists, pa.list_(pa.uint32()))
    return arrays.binary_column(ids.values.to_numpy(), ids.offsets.to_numpy())
