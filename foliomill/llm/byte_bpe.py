"""Byte-level BPE encoding, decoding and editing of documents, using the merge ranks of a published vocabulary.

Token ids are packed into binary values as little-endian unsigned 32-bit integers. Tokenization is implemented in
:mod:`foliomill.llm.prefix_tokens`.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from foliomill.llm import arrays
from foliomill.llm.prefix_tokens import PrefixTokenizer
from foliomill.llm.texts import SPACE, iter_slices, sanitize_utf8
from foliomill.llm.vocabulary import broadcast_vocabulary

# Pre-tokenization pattern for the published rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and digits added after Unicode 16.0. They are excluded from both character classes to match tiktoken.
_NEWER_UNICODE_CHARS = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)
_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)
# Slower than _SPLIT_REGEX, and equivalent for text that contains none of _NEWER_UNICODE_CHARS.
_UNICODE_COMPAT_SPLIT_REGEX = regex.compile(
    regex.sub(r"\\p\{[LN]\}", rf"[\g<0>--{_NEWER_UNICODE_CHARS}]", SPLIT_PATTERN),
    regex.VERSION1,
)
# The pattern always splits between a non-whitespace character and a space, regardless of context.
_NEXT_CUT = regex.compile(r"\S ")
_LAST_CUT = regex.compile(r"\S ", regex.REVERSE)
# Each distinct word in a slice is encoded once, so larger slices save work.
_SLICE_BYTES = 6 << 20
_TEXT_END = 1 << 62


class Codec:
    """Encodes and decodes text columns. Each match of the split pattern is encoded independently."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.tokens = PrefixTokenizer(ranks)
        self._spellings = pa.array([*self.tokens.spellings, b""], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids, without special tokens. Nulls are treated as empty strings."""
        data, offsets = arrays.flatten_binary_column(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == SPACE) & (data[:-1].view(np.int8) > SPACE)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.binary_column(data, boundaries).dictionary_encode()

        distinct_words = words.dictionary.cast(pa.string())
        pattern = (
            _UNICODE_COMPAT_SPLIT_REGEX
            if pc.match_substring_regex(distinct_words, _NEWER_UNICODE_CHARS).true_count
            else _SPLIT_REGEX
        )
        matches = map(pattern.findall, distinct_words.to_numpy(zero_copy_only=False))
        pieces = pa.array(matches, pa.list_(pa.string()), size=len(words.dictionary))
        tokens, piece_offsets = self.tokens.encode(pieces.values)
        ids_by_word = arrays.binary_column(
            tokens, piece_offsets[pieces.offsets.to_numpy()]
        )
        ids, word_offsets = arrays.flatten_binary_column(
            ids_by_word.take(words.indices)
        )
        return arrays.binary_column(
            ids, word_offsets[np.searchsorted(boundaries, offsets)]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode a column of token ids to bytes. Nulls and unknown ids decode to empty bytes."""
        tokens, offsets = arrays.flatten_binary_column(ids, "<u4")
        data, byte_offsets = self._spell(tokens)
        return arrays.binary_column(data, byte_offsets[offsets])

    def splice(
        self,
        ids: list[bytes],
        starts: list[int],
        ends: list[int],
        replacements: list[str],
    ) -> list[bytes]:
        """Replace characters ``start:end`` of each encoded text, re-encoding only the affected words."""
        edits = list(map(self._around_edit, ids, starts, ends, replacements))
        edited_ids = self.encode(
            pa.array([words for _, words, _ in edits], pa.string())
        ).to_pylist()
        return [
            before + middle + after
            for (before, _, after), middle in zip(edits, edited_ids, strict=True)
        ]

    def _around_edit(
        self, ids: bytes, start: int, end: int, replacement: str
    ) -> tuple[bytes, str, bytes]:
        """Return the ids before the affected words, the edited text of those words, and the ids after them."""
        data, byte_offsets = self._spell(np.frombuffer(ids, "<u4"))
        text = data.tobytes().decode()
        start = min(max(start, 0), len(text))
        end = min(max(end, start), len(text))
        prev_split = _LAST_CUT.search(text, 0, start)
        next_split = _NEXT_CUT.search(text, end)
        left = prev_split.start() + 1 if prev_split else 0
        right = next_split.start() + 1 if next_split else len(text)
        token_start, token_end = np.searchsorted(
            byte_offsets, [len(text[:pos].encode()) for pos in (left, right)]
        )
        return (
            ids[: 4 * token_start],
            text[left:start] + replacement + text[end:right],
            ids[4 * token_end :],
        )

    def _spell(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return arrays.flatten_binary_column(
            self._spellings.take(np.minimum(tokens, len(self._spellings) - 1))
        )


@lru_cache(maxsize=1)
def load_codec(rank_file: bytes) -> Codec:
    """Build a codec from the contents of a rank file, which has one base64-encoded token and its rank per line."""
    entries = (line.split() for line in rank_file.splitlines() if line.strip())
    return Codec({base64.b64decode(token): int(rank) for token, rank in entries})


def encode_documents(
    docs: DataFrame, rank_path: str, round_trip: bool = False
) -> DataFrame:
    """Encode the full ``text`` of each row and return ``doc_id`` and the token ``ids``, without a shuffle.

    Rows with null or duplicate document ids are preserved. Null text is treated as empty and produces no tokens.
    With ``round_trip``, the same Python worker also returns the ``decoded`` bytes for validation, whereas
    :func:`decode_ids` would start a second worker.
    """
    rank_file = broadcast_vocabulary(rank_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codec = load_codec(rank_file.value)
            for chunk in iter_slices(batch["text"], _SLICE_BYTES):
                encoded = pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "ids": codec.encode(batch["text"][chunk]),
                    }
                )
                yield (
                    encoded.append_column("decoded", codec.decode(encoded["ids"]))
                    if round_trip
                    else encoded
                )

    texts = docs.select(col("doc_id").cast("long"), sanitize_utf8("text").alias("text"))
    return texts.mapInArrow(
        encode, "doc_id long, ids binary" + (", decoded binary" if round_trip else "")
    )


def decode_ids(ids: Column | str, rank_path: str) -> Column:
    """Decode a column of token ids to bytes; see :meth:`Codec.decode`."""
    rank_file = broadcast_vocabulary(rank_path)

    def decode(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                load_codec(rank_file.value).decode(column[chunk])
                for chunk in iter_slices(column)
            ]
        )

    return arrow_udf(decode, "binary")(ids)


def splice_ids(
    ids: Column | str, start: Column, end: Column, replacement: Column, rank_path: str
) -> Column:
    """Apply a text edit to a column of token ids; see :meth:`Codec.splice`.

    A null position means the end of the text, so the replacement is appended when both positions are null.
    """
    rank_file = broadcast_vocabulary(rank_path)

    def splice(
        old_ids: pa.Array, starts: pa.Array, ends: pa.Array, replacements: pa.Array
    ) -> pa.Array:
        columns = (
            old_ids.fill_null(b""),
            starts.fill_null(_TEXT_END),
            ends.fill_null(_TEXT_END),
            replacements,
        )
        return pa.array(
            load_codec(rank_file.value).splice(
                *(column.to_pylist() for column in columns)
            ),
            pa.binary(),
        )

    return arrow_udf(splice, "binary")(
        ids, start.cast("long"), end.cast("long"), sanitize_utf8(replacement)
    )
