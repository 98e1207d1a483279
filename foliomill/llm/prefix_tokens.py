"""BPE by dynamic programming over byte prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning that it
re-encodes to the same two tokens. Each byte prefix therefore has exactly one valid last token: the one that ends there
and is compatible with the last token of the preceding prefix. Appending bytes only extends this last-token table, and
after an edit it stays valid up to the first changed byte. See van Antwerpen and Neubeck, "So many tokens, so little
time" (2024).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

from foliomill.llm import arrays

_NEVER = 1 << 31
# Below this many pieces, a vectorised NumPy step is slower than a Python loop over the pieces.
_SMALL_BATCH_PIECES = 48
_PAIR_CACHE_SIZE = 1 << 16


class PrefixTokenizer:
    """Byte-level BPE tokeniser for vocabularies in which each multi-byte token is a merge of two earlier tokens."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.spellings = [b""] * (max(ranks.values(), default=0) + 1)
        self._merges: dict[int, int] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        self._ranks = {token: rank for token, rank in ranks.items() if len(token) == 1}
        if len(self._ranks) < 256:
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        for token in sorted(ranks, key=ranks.get):
            self.spellings[ranks[token]] = token
            if len(token) > 1:
                self._learn_merge(token, ranks[token])

        # Map each token suffix, shortest first, to the longest token it ends with.
        suffix_tokens: dict[bytes, int] = {}
        suffixes = {
            token[start:] for token in self._ranks for start in range(len(token))
        }
        for suffix in sorted(suffixes, key=lambda suffix: (len(suffix), suffix)):
            suffix_tokens[suffix] = (
                self._ranks[suffix]
                if suffix in self._ranks
                else suffix_tokens[suffix[1:]]
            )
        self._shorter = np.array(
            [suffix_tokens.get(token[1:], -1) for token in self.spellings], np.int32
        )
        self._sizes = np.array([len(token) for token in self.spellings], np.int32)

        # Index the same tables for vectorised lookups. A suffix is keyed by its first byte and the id of its tail.
        suffix_ids = {
            suffix: suffix_id for suffix_id, suffix in enumerate(suffix_tokens)
        }
        self._suffix_index = pd.Index(
            [suffix_ids.get(suffix[1:], -1) << 8 | suffix[0] for suffix in suffix_ids]
        )
        self._suffix_tokens = np.array(list(suffix_tokens.values()), np.int32)
        self._merge_index = pd.Index(list(self._merges), dtype=np.int64)
        self._merge_ranks = np.array([*self._merges.values(), _NEVER])
        self._half_table = np.array(
            [self._halves.get(rank, (-1, -1)) for rank in range(len(self.spellings))]
        ).T.copy()

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all ``pieces`` and the offsets that delimit each piece's tokens."""
        data, offsets = arrays.flatten_binary_column(pieces)
        table = self._tables(data, offsets)
        is_token_end = np.zeros(len(data), bool)
        starts, ends = offsets[:-1], offsets[1:]
        while np.count_nonzero(active := ends > starts) > _SMALL_BATCH_PIECES:
            starts, ends = starts[active], ends[active]
            is_token_end[ends - 1] = True
            ends = ends - self._sizes[table[ends - 1]]
        for start, end in zip(
            starts[active].tolist(), ends[active].tolist(), strict=True
        ):
            while end > start:
                is_token_end[end - 1] = True
                end -= len(self.spellings[table.item(end - 1)])
        return (
            table[is_token_end].astype("<u4"),
            arrays.segment_offsets(is_token_end)[offsets],
        )

    def extend(self, table: Sequence[int], data: bytes) -> list[int]:
        """Return the valid last token of every non-empty prefix of ``data``, resuming from a partial ``table``."""
        overlap = min(len(table), int(self._sizes.max()))
        tail = np.frombuffer(data, np.uint8)[len(table) - overlap :]
        return self._continued(
            list(table),
            self._longest_tokens(tail, np.array([0, len(tail)]))[overlap:].tolist(),
        )

    def _continued(self, table: list[int], longest_tokens: list[int]) -> list[int]:
        """Extend ``table`` in place, given the longest token that ends at each additional byte."""
        is_compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        for end, token in enumerate(longest_tokens, len(table) + 1):
            while (start := end - len(self.spellings[token])) and not is_compatible(
                table[start - 1], token
            ):
                token = self._shorter.item(token)
            table.append(token)
        return table

    def _learn_merge(self, token: bytes, rank: int) -> None:
        for split in range(1, len(token)):
            left = self._ranks.get(token[:split])
            right = self._ranks.get(token[split:])
            if left is not None and right is not None and self._stay_apart(left, right):
                (
                    self._ranks[token],
                    self._halves[rank],
                    self._merges[left << 32 | right],
                ) = (rank, (left, right), rank)
                return
        raise ValueError(f"token {rank} is not a merge of two earlier tokens")

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible, i.e. no merge crosses their boundary during encoding.

        Merges next to the boundary are undone in reverse order. Each pair that spans the boundary must rank after
        the merge that consumed one of its tokens. Ties go to the leftmost merge.
        """
        min_rank = _NEVER
        while self._merges.get(left << 32 | right, _NEVER) >= min_rank:
            if right in self._halves and (left not in self._halves or right >= left):
                min_rank = right + 1
                right = self._halves[right][0]
            elif left in self._halves:
                min_rank, left = left, self._halves[left][1]
            else:
                return True
        return False

    def _all_stay_apart(
        self, left_tokens: np.ndarray, right_tokens: np.ndarray
    ) -> np.ndarray:
        """Vectorised :meth:`_stay_apart` that checks each distinct pair only once."""
        codes, pairs = pd.factorize(left_tokens.astype(np.int64) << 32 | right_tokens)
        compatible = np.zeros(len(pairs), bool)
        pending = np.arange(len(pairs))
        left = pairs >> 32
        right = pairs & 0xFFFFFFFF
        min_rank = np.full(len(pairs), _NEVER)
        while len(pending):
            boundary_intact = (
                self._merge_ranks[self._merge_index.get_indexer(left << 32 | right)]
                >= min_rank
            )
            inner_left = self._half_table[1][left]
            inner_right = self._half_table[0][right]
            fully_split = (inner_left < 0) & (inner_right < 0)
            compatible[pending[boundary_intact & fully_split]] = True
            right_is_later = (inner_right >= 0) & ((inner_left < 0) | (right >= left))
            before_merge = np.where(
                right_is_later,
                [left, inner_right, right + 1],
                [inner_left, right, left],
            )
            active = np.flatnonzero(boundary_intact & ~fully_split)
            pending, (left, right, min_rank) = pending[active], before_merge.take(
                active, axis=1
            )
        return compatible[codes]

    def _longest_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest token that ends at each byte without crossing a piece boundary."""
        is_interior = np.ones(len(data) + 1, bool)
        is_interior[offsets] = False
        suffix_ids = data.astype(np.int64)
        ends, lookback = np.flatnonzero(is_interior), 1
        while len(ends):
            extended_ids = self._suffix_index.get_indexer(
                suffix_ids[ends] << 8 | data[ends - lookback]
            )
            matched = np.flatnonzero(extended_ids >= 0)
            ends = ends[matched]
            suffix_ids[ends] = extended_ids[matched]
            ends = ends.compress(is_interior[ends - lookback])
            lookback = lookback + 1
        return self._suffix_tokens[suffix_ids]

    def _tables(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the last token of every prefix of every piece, vectorising across pieces while enough remain."""
        table = self._longest_tokens(data, offsets)
        starts = offsets[:-1]
        ends = offsets[1:]
        prefix_len = 0
        while len(starts) > _SMALL_BATCH_PIECES:
            active = np.flatnonzero(ends - starts > prefix_len)
            starts = starts[active]
            ends = ends[active]
            prefix_len = prefix_len + 1
            pending = starts + (prefix_len - 1)
            pending = pending.compress(self._sizes[table[pending]] < prefix_len)
            while len(pending):
                tokens = table[pending]
                pending = pending.compress(
                    ~self._all_stay_apart(table[pending - self._sizes[tokens]], tokens)
                )
                table[pending] = self._shorter[table[pending]]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
            piece_table = table[start:end].tolist()
            table[start:end] = self._continued(
                piece_table[:prefix_len], piece_table[prefix_len:]
            )
        return table
