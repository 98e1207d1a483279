"""Flat byte buffers for batches of text, with word tokenization and shingling."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from foliomill.llm import arrays

SLICE_BYTES = 1 << 19
SPACE = 0x20
_ASCII_LETTERS = np.array(
    [code if code > 127 or chr(code).isalpha() else SPACE for code in range(256)],
    np.uint8,
)


def sanitize_utf8(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with the replacement character."""
    return make_valid_utf8(coalesce(text, lit("")))


def has_letter(column: pa.Array) -> np.ndarray:
    """Return a boolean mask of the texts that contain a Unicode letter."""
    return (
        pc.match_substring_regex(column, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def iter_slices(
    column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a column into row slices of about ``max_bytes`` each. An empty column yields one empty slice."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy()
    starts, _ = arrays.find_equal_runs(
        arrays.segment_offsets(sizes + 1)[:-1] // max_bytes
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *starts[1:].tolist(), len(column)])
    )


@dataclass(frozen=True)
class TextBuffer:
    """Concatenated UTF-8 texts, each followed by one space. Text ``i`` starts at ``offsets[i]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBuffer:
        """Build a buffer from an Arrow column, treating nulls as empty strings."""
        data, offsets = arrays.flatten_binary_column(column)
        return cls(
            np.insert(data, offsets[1:], SPACE), offsets + np.arange(len(offsets))
        )

    @classmethod
    def letters_of(cls, column: pa.Array | pa.ChunkedArray) -> TextBuffer:
        """Build a lowercased buffer, replacing everything except letters and combining marks with spaces."""
        texts = cls.of(
            pc.replace_substring_regex(
                pc.utf8_lower(column), r"[^\pL\pM\x00-\x7f]+", " "
            )
        )
        return cls(_ASCII_LETTERS.take(texts.data), texts.offsets)

    @property
    def sizes(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets) - 1

    def lowered(self) -> TextBuffer:
        """Return a copy with ASCII letters lowercased."""
        return TextBuffer(
            self.data + (self.data - np.uint8(ord("A")) < 26) * np.uint8(0x20),
            self.offsets,
        )

    def visible(self) -> np.ndarray:
        """Return a boolean mask of the bytes that are not ASCII whitespace."""
        return (self.data != SPACE) & (self.data - np.uint8(9) > 4)

    def words(self) -> WordSpans:
        """Split the texts into words on ASCII whitespace."""
        starts, ends = arrays.find_true_runs(self.visible())
        return WordSpans(
            self.data, starts, ends - starts, np.searchsorted(starts, self.offsets)
        )


@dataclass(frozen=True)
class WordSpans:
    """The words of a batch of texts as spans of ``data``. ``offsets[i]`` is the index of the first word of text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return arrays.span_hashes(self.data, self.starts, self.sizes)

    def spelled(self, indices: np.ndarray) -> TextBuffer:
        """Copy the words at ``indices`` into a new buffer, with one text per word."""
        sizes = self.sizes[indices] + 1
        data = self.data[arrays.concat_ranges(self.starts[indices], sizes)]
        offsets = arrays.segment_offsets(sizes)
        data[offsets[1:] - 1] = SPACE
        return TextBuffer(data, offsets)

    def joined(self, indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the words at ``indices`` with spaces into a binary column. Row ``i`` takes the next ``counts[i]`` words."""
        selected = self.spelled(indices)
        return pc.binary_slice(
            arrays.binary_column(
                selected.data, selected.offsets[arrays.segment_offsets(counts)]
            ),
            0,
            -1,
        )


def compute_shingle_sets(
    column: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct ``width``-word shingle hashes, concatenated, and the count per text.

    ASCII letters are lowercased first. A text with fewer than ``width`` words yields a single shingle of all its
    words, and a text with no words yields none.
    """
    words = TextBuffer.of(column).lowered().words()
    word_counts = words.counts
    # Zero-pad short texts to one full window.
    padded_offsets = arrays.segment_offsets(np.maximum(word_counts, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[arrays.concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    hashes = arrays.mix64(
        arrays.window_hashes(padded, width)[
            arrays.concat_ranges(padded_offsets[:-1], shingle_counts)
        ]
    )
    for start, end in pairwise(arrays.segment_offsets(shingle_counts).tolist()):
        hashes[start:end].sort()
    text_idx = arrays.segment_ids(shingle_counts)
    distinct_mask = arrays.change_mask(text_idx, hashes)
    return hashes[distinct_mask], np.bincount(
        text_idx[distinct_mask], minlength=len(word_counts)
    )
