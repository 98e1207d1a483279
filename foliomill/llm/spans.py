"""Remove spans from the documents in a shard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from foliomill.llm import arrays

SPANS_SCHEMA = "array<struct<start: long, end: long>>"


class SpanRemoval:
    """The result of removing half-open, possibly overlapping spans from documents of the given sizes.

    Input spans index into the concatenated documents, with one separator position after each document. ``spans``
    holds each document's merged spans as document-relative offsets, ``removed`` is their total length per document,
    and ``kept`` is a boolean mask over the elements of all documents that is true for those retained.
    """

    def __init__(self, sizes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        starts, ends = arrays.merge_spans(starts, ends)
        doc_offsets = arrays.segment_offsets(sizes + 1)
        span_offsets = np.searchsorted(starts, doc_offsets)
        doc_idx = arrays.segment_ids(np.diff(span_offsets))
        doc_spans = pa.StructArray.from_arrays(
            [starts - doc_offsets[doc_idx], ends - doc_offsets[doc_idx]],
            ["start", "end"],
        )
        self.spans = pa.ListArray.from_arrays(span_offsets, doc_spans)
        self.removed = np.diff(arrays.segment_offsets(ends - starts)[span_offsets])
        boundaries = np.stack([starts - doc_idx, ends - doc_idx], axis=1).ravel()
        run_lengths = np.diff(boundaries, prepend=0, append=sizes.sum())
        self.kept = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
