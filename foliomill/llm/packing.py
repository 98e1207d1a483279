"""Pack tokenised documents into as few training sequences as possible, splitting only those too long for one.

Only the histogram of piece lengths is collected to the driver. :mod:`foliomill.llm.packing_plan` turns it into a
packing plan, and each piece is assigned a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from foliomill.functions.columns import named
from foliomill.llm import arrays
from foliomill.llm.packing_plan import Plan, plan_sequences
from foliomill.llm.runtime import prepare_workers, stored
from foliomill.llm.texts import iter_slices, sanitize_utf8
from foliomill.llm.vocabulary import broadcast_vocabulary
from foliomill.llm.word_tokens import load_word_encoder
from foliomill.operators.ordered import with_running_sums

_SLICE_BYTES = 2 << 20
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenise each text, append ``eos_id`` and split the result if it exceeds ``capacity``, without a shuffle.

    Returns ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). A null or empty text yields one piece containing only ``eos_id``. Rows with a null or
    duplicate ``doc_id`` are kept.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer = broadcast_vocabulary(tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch[chunk]
            for batch in batches
            for chunk in iter_slices(batch["text"], _SLICE_BYTES)
        ):
            ids, offsets = load_word_encoder(tokenizer.value).encode(texts["text"])
            doc_lengths = np.diff(offsets) + 1
            num_pieces = -(-doc_lengths // capacity)
            doc_idx = arrays.segment_ids(num_pieces)
            piece_idx = arrays.concat_ranges(np.zeros_like(num_pieces), num_pieces)
            lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
            token_ids = arrays.binary_column(
                np.insert(ids, offsets[1:], eos_id), arrays.segment_offsets(lengths)
            )
            columns = [
                texts["doc_id"].take(doc_idx),
                piece_idx.astype(np.int32),
                piece_idx * capacity,
                lengths,
                token_ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    return docs.select(
        col("doc_id").cast("long"), sanitize_utf8("text").alias("text")
    ).mapInArrow(tokenize_and_split, _PIECES_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, replacing those columns if present.

    Rows in a sequence are contiguous from offset 0, and their total ``length`` is at most ``capacity``. Duplicate rows
    each get their own slot. Rows whose length is null or outside 1 to ``capacity`` get null in both columns.
    """
    spark = pieces.sparkSession
    prepare_workers(spark)
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    length = (
        when(col("length").between(1, capacity), col("length"))
        .otherwise(0)
        .cast("long")
        .alias("length")
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in pieces.groupBy(length).count().filter("length > 0").collect():
        histogram[size] = count
    slots = spark.sparkContext.broadcast(_Slots(plan_sequences(histogram), histogram))

    # Sort by row hash to spread skewed lengths across tasks. File name and row index break ties between duplicates.
    columns = list(map(named, pieces.columns))
    metadata = pieces.metadataColumn("_metadata")
    tiebreaker = xxhash64(metadata["file_name"], metadata["row_index"]).alias("copy")
    keyed = pieces.select(
        struct(*columns).alias("row"),
        length,
        xxhash64(*columns).alias("draw"),
        tiebreaker,
    )
    ranked = with_running_sums(
        keyed, ["length"], [col("draw"), col("copy")], {"rank": lit(1)}
    )

    def assign_slots(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        return slots.value.find(lengths.to_numpy(), ranks.to_numpy() - 1)

    slot = arrow_udf(assign_slots, "sequence_id long, offset long")("length", "rank")
    return ranked.select("row", slot.alias("slot")).select("row.*", "slot.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences = packed.dropna(subset="sequence_id").groupBy("sequence_id").agg(pieces)
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece)
    ).alias("ids")
    return sequences.select(
        "sequence_id",
        ids,
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


class _Slots:
    """Lookup table for the slots of a packing plan, sorted by length, with one record per length and configuration."""

    def __init__(self, plan: Plan, histogram: np.ndarray) -> None:
        records, first_sequence_id = [(0, 0, 0, 1, 0)], 0
        for lengths, num_sequences in sorted(plan.items()):
            offset = 0
            for length, per_sequence in Counter(lengths).items():
                records.append(
                    (length, first_sequence_id, offset, per_sequence, num_sequences)
                )
                offset += length * per_sequence
            first_sequence_id += num_sequences
        _, self._sequences, self._offsets, self._each, counts = np.array(
            sorted(records)
        ).T
        self._firsts = arrays.segment_offsets(self._each * counts)[:-1]
        self._shorter = arrays.segment_offsets(histogram)

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> pa.StructArray:
        slot_idx = self._shorter[lengths] + ranks
        record_idx = np.searchsorted(self._firsts, slot_idx, "right") - 1
        sequence_idx, positions = np.divmod(
            slot_idx - self._firsts[record_idx], self._each[record_idx]
        )
        fields = [
            self._sequences[record_idx] + sequence_idx,
            self._offsets[record_idx] + positions * lengths,
        ]
        mask_invalid = partial(pa.array, mask=lengths == 0)
        return pa.StructArray.from_arrays(
            list(map(mask_invalid, fields)), ["sequence_id", "offset"]
        )
