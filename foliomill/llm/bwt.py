"""Build multi-string Burrows-Wheeler transforms (BWTs) and merge them without re-sorting their suffixes.

Each symbol is a byte value plus one, with zero as the string terminator. Terminators sort in string order, so row
``i`` of a BWT corresponds to the terminator of string ``i``, and matches never cross a terminator.

The merge follows Holt and McMillan, "Merging of Multi-String BWTs with Applications" (2014), and derives longest common
prefixes (LCPs) as in Egidi and Manzini, "Lightweight BWT and LCP Merging via the Gap Algorithm" (2017). Both refine
the interleave by one symbol per pass. This module uses prefix doubling, so a depth of 200 symbols takes eight passes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from foliomill.llm import arrays


def transform(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the BWT of the strings delimited by consecutive ``offsets`` in ``data``."""
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)
    ranks, depth = _initial_ranks(symbols), 1
    while True:
        # Pack as many ranks from the previous pass as will fit into a single int64 sort key.
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        keys = ranks.astype(np.int64)
        for lookahead in range(depth, depth * (63 // rank_bits), depth):
            keys <<= rank_bits
            keys[:-lookahead] |= ranks[lookahead:]
        suffix_array = np.argsort(keys)
        ranks = _dense_ranks(keys, suffix_array)
        depth = depth * (63 // rank_bits)
        if ranks[suffix_array[-1]] == len(ranks) - 1:
            return symbols[suffix_array - 1]


class MergedBWT:
    """A merge of several BWTs, ordered by at least the first ``depth`` symbols of each suffix.

    Row indices refer to the concatenation of the input BWTs. ``interleave`` lists the rows in merged order.
    """

    def __init__(self, transforms: Sequence[np.ndarray], depth: int) -> None:
        row_offsets = arrays.segment_offsets(
            np.array([len(symbols) for symbols in transforms])
        )
        # A stable sort of a BWT gives each row's first symbol and the row of its next suffix (inverse LF mapping).
        successors = [
            np.argsort(symbols, kind="stable") + row_offsets[i]
            for i, symbols in enumerate(transforms)
        ]
        jump_table = np.concatenate(successors).astype(np.int32)
        first_symbols = np.concatenate(transforms)[jump_table]
        self._is_end = first_symbols == 0
        jump_table[self._is_end] = np.flatnonzero(self._is_end)

        # At level h, rows in a block share a prefix of 2**h symbols, and the jump table advances by 2**h symbols.
        self._blocks = [_initial_ranks(first_symbols)]
        self._jumps = [jump_table]
        self.interleave = np.argsort(first_symbols, kind="stable")
        while 1 << len(self._blocks) - 1 < depth:
            self._refine()

    def _refine(self) -> None:
        blocks = self._blocks[-1]
        jump_table = self._jumps[-1]
        keys = blocks.astype(np.int64) << 32 | blocks.take(jump_table)
        # Keys are already sorted within each BWT, so the stable sort only has to merge those runs.
        self.interleave = np.argsort(keys, kind="stable")
        self._blocks.append(_dense_ranks(keys, self.interleave))
        self._jumps.append(jump_table.take(jump_table))

    def common_prefixes(self) -> np.ndarray:
        """Return the LCP length of each pair of adjacent suffixes in merged order. Exact up to the merge depth."""
        left_rows = self.interleave[:-1].copy()
        right_rows = self.interleave[1:].copy()
        lengths = np.zeros(len(left_rows), np.int32)
        for level in reversed(range(len(self._blocks))):
            blocks = self._blocks[level]
            jump_table = self._jumps[level]
            matches = np.flatnonzero(blocks[left_rows] == blocks[right_rows])
            lengths[matches] += 1 << level
            left_rows[matches], right_rows[matches] = (
                jump_table[left_rows[matches]],
                jump_table[right_rows[matches]],
            )
        return lengths

    def locate(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the string index (across all BWTs) and the length of each row's non-empty suffix."""
        rows, lengths = rows.copy(), np.ones(len(rows), np.int64)
        for level in reversed(range(len(self._jumps))):
            active_indices = np.arange(len(rows))
            while len(active_indices):
                next_rows = self._jumps[level][rows[active_indices]]
                in_bounds = np.flatnonzero(~self._is_end.take(next_rows))
                active_indices = active_indices[in_bounds]
                rows[active_indices] = next_rows[in_bounds]
                lengths[active_indices] += 1 << level
        return self._blocks[0][self._jumps[0][rows]], lengths


def find_repeated_suffixes(
    transforms: Sequence[np.ndarray], prefix_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the string index and length of each suffix that shares its first ``prefix_length`` symbols with another."""
    merged = MergedBWT(transforms, prefix_length)
    matches_next = merged.common_prefixes() >= prefix_length
    return merged.locate(
        merged.interleave[
            np.append(matches_next, False) | np.append(False, matches_next)
        ]
    )


def _initial_ranks(symbols: np.ndarray) -> np.ndarray:
    """Rank suffixes by their first symbol. Terminators sort first and each gets a unique rank."""
    terminator_indices = np.flatnonzero(symbols == 0)
    ranks = symbols.astype(np.int32) + (len(terminator_indices) - 1)
    ranks[terminator_indices] = np.arange(len(terminator_indices))
    return ranks


def _dense_ranks(keys: np.ndarray, order: np.ndarray) -> np.ndarray:
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(arrays.change_mask(keys[order]), dtype=np.int32) - 1
    return ranks
