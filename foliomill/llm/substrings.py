"""Remove passages that also appear in an earlier document, using word-level seed-and-extend matching.

Winnowing assigns each window of ``min_words`` words an anchor: the shorter n-gram in it with the smallest hash.
Identical windows therefore have identical anchors. See Schleimer, Wilkerson and Aiken, "Winnowing" (SIGMOD 2003).

1. Join each occurrence of an anchor to its source, the earliest occurrence in the corpus. An anchor shared by a
   million documents produces a million seeds rather than one for every pair.
2. Extend each seed in both directions, comparing word by word with its source. Matches of at least ``min_words``
   words are duplicates.
3. A window that differs from its anchor's source can only equal other mismatched windows. Compare these few
   windows with each other to make the result exact.

Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from foliomill.llm import arrays
from foliomill.llm.runtime import stored
from foliomill.llm.shards import SHARD_BYTES, RepeatedHashes, Shards, get_shard_id
from foliomill.llm.spans import SPANS_SCHEMA, SpanRemoval
from foliomill.llm.texts import TextBuffer
from foliomill.operators.groups import join_lookup

_WORDS_PER_BYTE = 1 / 5
# Sources are fetched in blocks of this many words.
_BLOCK_SIZE = 32
_MAX_ID = np.iinfo(np.int64).max
_SEEDS_SCHEMA = "block long, aligned long, words binary, shard long, start long, doc_id long, is_later boolean"
_MATCHES_SCHEMA = "shard long, start long, end long, doc_id long, window long"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that also appears in a document with a smaller id.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (merged duplicate spans, as
    word offsets) and ``text`` (the remaining words joined by single spaces). Text is split on ASCII whitespace, and
    null text has no words. Duplicates within a document, or between rows with the same id, are kept. Null ids sort last.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    shards = Shards(docs, shard_bytes)
    finder = _DuplicatePassageFinder(min_words, max(1, 2 * min_words // 3))
    counted_shards = shards.count(
        finder.occurrences, 2 * _WORDS_PER_BYTE / (finder.slack + 2)
    )
    seeds = counted_shards.apply(finder.seeds, _SEEDS_SCHEMA, details=2)
    sources = counted_shards.apply(
        finder.sources, "block long, source binary", details=2
    )
    matches = stored(
        join_lookup(seeds, sources, ["block"]).mapInArrow(
            finder.extend, _MATCHES_SCHEMA
        ),
        "matches",
    )

    mismatched = matches.filter(col("window").isNotNull())
    id_ranges = mismatched.groupBy("window").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    residual_repeats = join_lookup(
        mismatched, id_ranges.filter("first_id < last_id"), ["window"]
    ).filter("first_id < doc_id")
    repeats = matches.filter(col("window").isNull()).select("shard", "start", "end")
    schema = (
        f"doc_id long, n_words long, n_removed long, spans {SPANS_SCHEMA}, text binary"
    )
    deduplicated = shards.apply_with(
        repeats.union(residual_repeats.select(repeats.columns)),
        _remove_repeated_spans,
        schema,
    )
    return deduplicated.withColumn("text", col("text").cast("string"))


@dataclass(frozen=True)
class _AnchoredShard:
    """Winnowing output for a shard. ``symbols`` holds its word hashes, with a zero separator after each document.

    ``windows`` holds the window start offsets. Anchor ``i`` is shared by the next ``reach[i]`` windows; it starts at
    ``anchors[i]``, has hash ``hashes[i]`` and belongs to document ``doc_ids[i]``.
    """

    symbols: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    reach: np.ndarray
    hashes: np.ndarray
    doc_ids: np.ndarray


@dataclass(frozen=True)
class _DuplicatePassageFinder:
    """Executor-side seed-and-extend steps. A location packs a shard id and an offset in that shard into one integer."""

    min_words: int
    anchor_words: int

    @property
    def slack(self) -> int:
        return self.min_words - self.anchor_words

    def _winnow(self, shard: pa.Table) -> _AnchoredShard:
        words = TextBuffer.of(shard["text"]).words()
        symbols = np.insert(words.hashes(), words.offsets[1:], 0)
        window_counts = np.maximum(words.counts - self.min_words + 1, 0)
        windows = arrays.concat_ranges(
            words.offsets[:-1] + np.arange(len(shard)), window_counts
        )
        ngram_hashes = arrays.window_hashes(symbols, self.anchor_words)
        anchors = arrays.winnow(ngram_hashes, self.slack + 1)[windows]
        run_starts, run_lengths = arrays.find_equal_runs(anchors)
        doc_ids = np.repeat(
            shard["doc_id"].fill_null(_MAX_ID).to_numpy(), window_counts
        )[run_starts]
        return _AnchoredShard(
            symbols,
            windows,
            anchors[run_starts],
            run_lengths,
            ngram_hashes[anchors[run_starts]],
            doc_ids,
        )

    def occurrences(self, shard: pa.Table) -> list[np.ndarray]:
        anchored = self._winnow(shard)
        return [
            anchored.hashes,
            anchored.doc_ids,
            get_shard_id(shard) << 32 | anchored.anchors,
        ]

    def sources(self, shard: pa.Table, repeats: RepeatedHashes) -> pa.Table:
        """Return the blocks where a source anchor starts, with enough context on each side to cover its windows."""
        anchored = self._winnow(shard)
        global_counts, _, source_locations = repeats.look_up(anchored.hashes)
        is_source = (global_counts > 1) & (
            source_locations == get_shard_id(shard) << 32 | anchored.anchors
        )
        starts = np.unique(anchored.anchors[is_source] // _BLOCK_SIZE) * _BLOCK_SIZE
        sizes = np.full(len(starts), self.slack + _BLOCK_SIZE + self.min_words)
        padded = np.pad(anchored.symbols, (self.slack, _BLOCK_SIZE + self.min_words))
        source = arrays.binary_column(
            padded[arrays.concat_ranges(starts, sizes)], arrays.segment_offsets(sizes)
        )
        return pa.table(
            {
                "block": (get_shard_id(shard) << 32 | starts) // _BLOCK_SIZE,
                "source": source,
            }
        )

    def seeds(self, shard: pa.Table, repeats: RepeatedHashes) -> pa.Table:
        """Return the word hashes of windows whose anchor has a source elsewhere.

        Consecutive windows with the same source block and alignment are merged into one row.
        """
        anchored = self._winnow(shard)
        global_counts, source_ids, source_locations = repeats.look_up(anchored.hashes)
        is_seed = (global_counts > 1) & (
            source_locations != get_shard_id(shard) << 32 | anchored.anchors
        )
        windows = anchored.windows[np.repeat(is_seed, anchored.reach)]
        seed_idx = np.repeat(np.flatnonzero(is_seed), anchored.reach[is_seed])
        blocks = source_locations[seed_idx] // _BLOCK_SIZE
        shifts = source_locations[seed_idx] - anchored.anchors[seed_idx]
        run_starts, run_lengths = arrays.find_equal_runs(
            blocks, shifts, windows - np.arange(len(windows))
        )
        starts = windows[run_starts]
        sizes = run_lengths + self.min_words - 1
        seed_idx = seed_idx[run_starts]
        return pa.table(
            {
                "block": blocks[run_starts],
                "aligned": starts
                + shifts[run_starts]
                - (blocks[run_starts] * _BLOCK_SIZE - self.slack),
                "words": arrays.binary_column(
                    anchored.symbols[arrays.concat_ranges(starts, sizes)],
                    arrays.segment_offsets(sizes),
                ),
                "shard": pa.repeat(get_shard_id(shard), len(starts)),
                "start": starts,
                "doc_id": anchored.doc_ids[seed_idx],
                "is_later": anchored.doc_ids[seed_idx] > source_ids[seed_idx],
            }
        )

    def extend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield duplicate spans (``window`` is null) and windows that differ from their source (``window`` is their hash)."""
        for seeds in batches:
            words, offsets = arrays.flatten_binary_column(seeds["words"], "u8")
            source, source_offsets = arrays.flatten_binary_column(seeds["source"], "u8")
            sizes = np.diff(offsets)
            row_idx = arrays.segment_ids(sizes)
            is_match = (
                words
                == source[
                    arrays.concat_ranges(
                        source_offsets[:-1] + seeds["aligned"].to_numpy(), sizes
                    )
                ]
            )

            # Extend each match in both directions up to the first mismatched word.
            starts, lengths = arrays.find_equal_runs(row_idx, is_match)
            is_later = seeds["is_later"].to_numpy(zero_copy_only=False)
            is_repeat = (
                is_match[starts]
                & (lengths >= self.min_words)
                & is_later[row_idx[starts]]
            )
            windows = arrays.concat_ranges(offsets[:-1], sizes - self.min_words + 1)
            mismatched = windows[
                ~arrays.window_minima(is_match, self.min_words)[windows]
            ]
            hashes = arrays.window_hashes(words, self.min_words)[mismatched].view(
                np.int64
            )

            shifts = seeds["start"].to_numpy() - offsets[:-1]
            for pos, length, window_hash in (
                (
                    starts[is_repeat],
                    lengths[is_repeat],
                    pa.nulls(is_repeat.sum(), pa.int64()),
                ),
                (mismatched, self.min_words, hashes),
            ):
                start = pos + shifts[row_idx[pos]]
                seed_rows = seeds.select(["shard", "doc_id"]).take(row_idx[pos])
                columns = [
                    seed_rows["shard"],
                    start,
                    start + length,
                    seed_rows["doc_id"],
                    window_hash,
                ]
                yield pa.record_batch(
                    columns, ["shard", "start", "end", "doc_id", "window"]
                )


def _remove_repeated_spans(shard: pa.Table, repeats: pa.Table) -> pa.Table:
    words = TextBuffer.of(shard["text"]).words()
    removal = SpanRemoval(
        words.counts, repeats["start"].to_numpy(), repeats["end"].to_numpy()
    )
    return pa.table(
        {
            "doc_id": shard["doc_id"],
            "n_words": words.counts,
            "n_removed": removal.removed,
            "spans": removal.spans,
            "text": words.joined(
                np.flatnonzero(removal.kept), words.counts - removal.removed
            ),
        }
    )
