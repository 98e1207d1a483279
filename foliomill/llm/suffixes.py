"""Remove repeated byte strings from a corpus by merging Burrows-Wheeler transforms (BWTs).

A BWT of the whole corpus would not fit in one task. It is also unnecessary, as only identical windows need to be
co-located:

1. Filter out windows that contain a globally unique anchor, since they cannot be duplicates.
2. Route each remaining window by its minimizer, a content-based hash. Consecutive windows with the same routing key
   are merged into one fragment, and identical fragments are deduplicated and counted.
3. Hash-partition the fragments in each group of routing keys, and compute each partition's BWT in its own task.
4. Merge each group's BWTs with :mod:`foliomill.llm.bwt` and derive the repeated intervals from the common prefixes.

Hashes are used only for routing; equality is determined by comparing the bytes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    replace,
    sha2,
    size,
    try_validate_utf8,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType

from foliomill.llm import arrays, bwt
from foliomill.llm.runtime import stored
from foliomill.llm.shards import SHARD_BYTES, RepeatedHashes, Shards, get_shard_id
from foliomill.llm.spans import SPANS_SCHEMA, SpanRemoval
from foliomill.llm.texts import TextBuffer, iter_slices

_SLICE_BYTES = 1 << 17
# (threshold, slack) pairs for hot keys. A minimizer with a count above the threshold would skew its group, so its
# windows are rerouted by an n-gram only slack bytes shorter than the window. Only near-identical fragments then share a key.
_HOT_ROUTES = ((1 << 12, 31), (1 << 14, 3), (1 << 18, 0))
_FRAGMENTS_SCHEMA = "shard long, route long, fragment binary, places array<long>"
_TRANSFORMS_SCHEMA = "group long, symbols binary, digests array<binary>, sizes array<long>, copies array<long>"


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    carry: Sequence[str] = (),
    shard_bytes: int = SHARD_BYTES,
    group_bytes: int = 1 << 20,
    transforms_per_group: int = 3,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document. Matches never cross
    document boundaries. Returns one row per input row with ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (merged
    removed spans), ``kept`` (the remaining bytes) and a ``carried`` struct of any columns listed in ``carry``. Null text
    is treated as empty. Ids do not affect matching, so they may be null, and identical rows count as duplicates.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    shards = Shards(docs, shard_bytes, carry)
    router = _FragmentRouter(min_bytes)
    routed = shards.count(router.occurrences, 2 / (router.choice + 1)).apply(
        router.fragments, _FRAGMENTS_SCHEMA
    )
    metadata_cols = {
        "digest": unhex(sha2("fragment", 224)),
        "size": octet_length("fragment"),
    }
    fragments = stored(routed.withColumns(metadata_cols), "fragments")

    num_groups = max(
        1, math.ceil((fragments.agg(F.sum("size")).first()[0] or 0) / group_bytes)
    )
    distinct_fragments = fragments.groupBy("route", "digest", "fragment").agg(
        F.sum(size("places")).alias("copies")
    )
    partitioned = distinct_fragments.withColumns(
        {
            "group": pmod(xxhash64("route"), lit(num_groups)),
            "part": pmod(xxhash64("digest"), lit(transforms_per_group)),
        }
    )
    transforms = partitioned.groupBy("group", "part").applyInArrow(
        _compute_group_bwt, _TRANSFORMS_SCHEMA
    )
    intervals = transforms.groupBy("group").applyInArrow(
        lambda group: _find_repeated_intervals(group, min_bytes),
        "digest binary, start long, end long",
    )
    repeats = stored(
        fragments.join(intervals, "digest").select("shard", "places", "start", "end"),
        "repeats",
    )

    schema = StructType.fromDDL(
        f"doc_id long, n_bytes long, n_removed long, spans {SPANS_SCHEMA}, kept binary"
    )
    return shards.apply_with(
        repeats,
        _remove_repeated_spans,
        schema.add(shards.rows.schema["carried"]) if carry else schema,
    )


def decode_valid_utf8(kept: Column) -> Column:
    """Decode the remaining bytes as UTF-8. In invalid values, drop partial characters and all replacement characters."""
    text = kept.cast("string")
    return coalesce(
        try_validate_utf8(text), replace(make_valid_utf8(text), lit("\ufffd"))
    )


class _FragmentRouter:
    """Finds a shard's anchors and groups candidate duplicate windows into fragments by routing key."""

    def __init__(self, width: int) -> None:
        self.width = width
        self.anchor_bytes = min(32, math.ceil(width / 2))
        # Winnowing window size: the anchor has the smallest hash among this many consecutive n-grams.
        self.choice = min(64, width - self.anchor_bytes + 1)
        self.hot_routes = _HOT_ROUTES

    def _anchors(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all anchor-length n-gram hashes, the anchor offsets and the number of winnowing windows per anchor."""
        ngram_hashes = arrays.byte_gram_hashes(texts.data, self.anchor_bytes)
        anchors = arrays.winnow(ngram_hashes, self.choice)
        run_starts, run_lengths = arrays.find_equal_runs(anchors)
        return ngram_hashes, anchors[run_starts], run_lengths

    def occurrences(self, shard: pa.Table) -> list[np.ndarray]:
        batch_anchors = (
            self._anchors(TextBuffer.of(shard["text"][batch]))
            for batch in iter_slices(shard["text"], _SLICE_BYTES)
        )
        return [
            np.concatenate(
                [ngram_hashes[anchors] for ngram_hashes, anchors, _ in batch_anchors]
            )
        ]

    def _routed_windows(
        self, texts: TextBuffer, repeats: RepeatedHashes
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and routing keys of windows whose anchors all occur more than once."""
        ngram_hashes, anchors, windows_per_anchor = self._anchors(texts)
        [global_counts] = repeats.look_up(ngram_hashes[anchors])
        num_subwindows = self.width - self.anchor_bytes - self.choice + 2
        windows = np.flatnonzero(
            arrays.window_minima(
                np.repeat(global_counts > 1, windows_per_anchor), num_subwindows
            )
        )
        text_ends = np.repeat(
            texts.offsets[1:], np.diff(np.searchsorted(windows, texts.offsets))
        )
        windows = windows[windows + self.width < text_ends]

        routes = ngram_hashes[
            arrays.winnow(ngram_hashes, self.width - self.anchor_bytes + 1)[windows]
        ]
        run_starts, run_lengths = arrays.find_equal_runs(routes)
        route_counts = np.repeat(repeats.look_up(routes[run_starts])[0], run_lengths)
        for threshold, slack in self.hot_routes:
            if (is_hot_key := route_counts > threshold).any():
                slack = min(slack, self.width - self.anchor_bytes)
                long_ngram_hashes = arrays.byte_gram_hashes(
                    texts.data, self.width - slack
                )
                routes[is_hot_key] = arrays.window_minima(long_ngram_hashes, slack + 1)[
                    windows[is_hot_key]
                ]
        return windows, routes

    def fragments(self, shard: pa.Table, repeats: RepeatedHashes) -> pa.Table:
        """Return the shard's distinct fragments, each with the start offsets of its occurrences."""
        fragment_offsets: dict[tuple[int, bytes], list[int]] = defaultdict(list)
        batch_offset = 0
        for batch in iter_slices(shard["text"], _SLICE_BYTES):
            texts = TextBuffer.of(shard["text"][batch])
            windows, routes = self._routed_windows(texts, repeats)
            run_starts, run_lengths = arrays.find_equal_runs(
                routes, windows - np.arange(len(windows))
            )
            runs = np.stack(
                [
                    routes[run_starts].view(np.int64),
                    windows[run_starts],
                    windows[run_starts] + run_lengths,
                ],
                axis=1,
            )
            data = texts.data.tobytes()
            for route, first, stop in runs.tolist():
                # Periodic text has the same routing key throughout, so split long runs to bound the fragment size.
                for start in range(first, stop, self.width):
                    fragment_offsets[
                        route,
                        data[start : min(start + self.width, stop) + self.width - 1],
                    ].append(batch_offset + start)
            batch_offset += len(data)
        return pa.table(
            {
                "shard": pa.repeat(get_shard_id(shard), len(fragment_offsets)),
                "route": pa.array([route for route, _ in fragment_offsets], pa.int64()),
                "fragment": pa.array(
                    [fragment for _, fragment in fragment_offsets], pa.binary()
                ),
                "places": pa.array(fragment_offsets.values(), pa.list_(pa.int64())),
            }
        )


def _compute_group_bwt(fragments: pa.Table) -> pa.Table:
    data, offsets = arrays.flatten_binary_column(fragments["fragment"])
    return pa.table(
        {
            "group": fragments["group"][:1],
            "symbols": [zstandard.compress(bwt.transform(data, offsets).tobytes(), 1)],
            "digests": [fragments["digest"].to_pylist()],
            "sizes": [np.diff(offsets)],
            "copies": [fragments["copies"].to_numpy()],
        }
    )


def _find_repeated_intervals(group: pa.Table, width: int) -> pa.Table:
    """Return the merged repeated intervals in a group's fragments. A duplicated fragment is covered in full."""
    digests, sizes, copies = (
        pc.list_flatten(group[name]) for name in ("digests", "sizes", "copies")
    )
    transforms = [
        np.frombuffer(zstandard.decompress(packed), np.uint16)
        for packed in group["symbols"].to_pylist()
    ]
    string_ids, suffix_lengths = bwt.find_repeated_suffixes(transforms, width)

    offsets = arrays.segment_offsets(sizes.to_numpy() + 1)
    duplicate_idx = np.flatnonzero(copies.to_numpy() > 1)
    windows = np.sort(offsets[string_ids + 1] - 1 - suffix_lengths)
    starts = np.append(windows, offsets[duplicate_idx])
    ends = np.append(windows + width, offsets[duplicate_idx + 1] - 1)
    starts, ends = arrays.merge_spans(starts, ends)
    fragment_idx = np.searchsorted(offsets, starts, "right") - 1
    return pa.table(
        {
            "digest": digests.take(fragment_idx),
            "start": starts - offsets[fragment_idx],
            "end": ends - offsets[fragment_idx],
        }
    )


def _remove_repeated_spans(shard: pa.Table, repeats: pa.Table) -> pa.Table:
    data, offsets = arrays.flatten_binary_column(shard["text"])
    fragment_offsets = pc.list_flatten(repeats["places"]).to_numpy()
    copies = pc.list_value_length(repeats["places"]).to_numpy()
    starts, ends = (
        fragment_offsets + np.repeat(repeats[bound].to_numpy(), copies)
        for bound in ("start", "end")
    )
    sizes = np.diff(offsets)
    removal = SpanRemoval(sizes, starts, ends)
    remaining_bytes = arrays.binary_column(
        data[removal.kept], arrays.segment_offsets(sizes - removal.removed)
    )
    columns = {
        "doc_id": shard["doc_id"],
        "n_bytes": sizes,
        "n_removed": removal.removed,
        "spans": removal.spans,
    }
    passthrough_cols = (
        {"carried": shard["carried"]} if "carried" in shard.column_names else {}
    )
    return pa.table({**columns, "kept": remaining_bytes, **passthrough_cols})
