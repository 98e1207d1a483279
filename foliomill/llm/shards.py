"""Partition a corpus into bounded-size shards and compute global counts of the hashes they produce.

A corpus has about as many shingles or anchors as words, and most occur once. Shuffling one row per hash would move
several times more data than the text itself. Instead, each shard pre-aggregates its counts and emits one compressed
value per bucket, and only hashes with a global count above one are sent back. Even a hash that appears in every
document costs only one record per shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from foliomill.functions.columns import named
from foliomill.llm import arrays
from foliomill.llm.runtime import apply_cogrouped, prepare_workers

SHARD_BYTES = 4 << 20
_ROW_BYTES = 32
_BUCKET_KEYS = 3 << 19
_FAN_OUT_BITS = 10
_TALLIES = "bucket long, records binary, sender long"
_ANSWERS = "sender long, records binary"

Occurrences = Callable[[pa.Table], Sequence[np.ndarray]]


@dataclass(frozen=True)
class RepeatedHashes:
    """Lookup table of a shard's hashes that occur more than once in the corpus.

    Hashes are truncated before the shuffle, so collisions inflate about one count in a thousand. Counts are never
    underestimated and are consistent across shards.
    """

    mask: np.uint64
    keys: pd.Index
    facts: np.ndarray

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return a row of global counts, then one row per first-occurrence detail. Unique hashes get 1 in every row."""
        return self.facts.take(
            self.keys.get_indexer((hashes & self.mask).view(np.int64)), axis=1
        )


class Shards:
    """A sharded corpus with columns ``doc_id``, ``text`` (binary; null becomes empty), ``text_hash`` and ``shard``.

    Applied functions receive one shard at a time, deterministically sorted by id with nulls last, so positions within
    a shard are stable across passes and task retries. Columns listed in ``carry`` are passed through in the
    ``carried`` struct. Heavily duplicated rows are spread across shards to avoid skew.
    """

    def __init__(
        self, docs: DataFrame, shard_bytes: int = SHARD_BYTES, carry: Sequence[str] = ()
    ) -> None:
        prepare_workers(docs.sparkSession)
        text = coalesce("text", lit("")).cast("binary")
        passthrough_cols = (
            [struct(*map(named, carry)).alias("carried")] if carry else []
        )
        rows = docs.select(
            col("doc_id").cast("long"),
            text.alias("text"),
            text_hash(),
            *passthrough_cols,
        )
        self.total_bytes, max_duplicate_bytes = _measure_bytes(rows)
        num_shards = max(1, math.ceil(self.total_bytes / shard_bytes))
        if max_duplicate_bytes > shard_bytes:
            self.rows = _assign_shards_round_robin(rows, num_shards)
        else:
            self.rows = rows.withColumn(
                "shard", pmod(xxhash64("doc_id", "text_hash"), lit(num_shards))
            )

    def apply_with(
        self,
        other: DataFrame,
        function: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup with ``other`` on the ``shard`` column and apply ``function`` to each shard and its matching rows."""
        return apply_cogrouped(
            self.rows,
            other,
            ["shard"],
            lambda shard, rows: function(_sort_shard(shard), rows),
            schema,
        )

    def count(
        self, extract_occurrences: Occurrences, hashes_per_byte: float
    ) -> CountedShards:
        """Compute global counts of the hashes that ``extract_occurrences`` returns for each shard.

        The function may also return integer arrays of per-occurrence details, the first of which must be ascending.
        Each count is then reported with the details of the occurrence whose first detail is smallest.
        """
        bucket_bits = (
            max(1, math.ceil(self.total_bytes * hashes_per_byte / _BUCKET_KEYS)) - 1
        ).bit_length()
        mask = np.uint64((1 << 32 + bucket_bits) - 1)
        deferred_bits = max(bucket_bits - _FAN_OUT_BITS, 0)
        partial_counts = self.rows.groupBy("shard").applyInArrow(
            lambda shard: _pack_for_buckets(
                _count_shard_keys(_sort_shard(shard), extract_occurrences, mask),
                get_shard_id(shard),
                deferred_bits,
            ),
            _TALLIES,
        )
        return CountedShards(
            self,
            mask,
            _aggregate_global_counts(partial_counts, deferred_bits).withColumnRenamed(
                "sender", "shard"
            ),
        )


@dataclass(frozen=True)
class CountedShards:
    """Shards paired with the global counts of their repeated hashes."""

    shards: Shards
    mask: np.uint64
    totals: DataFrame

    def apply(
        self,
        function: Callable[[pa.Table, RepeatedHashes], pa.Table],
        schema: str,
        details: int = 0,
    ) -> DataFrame:
        """Apply ``function`` to each shard and its repeated hashes. ``details`` is the number of detail arrays counted."""
        mask = self.mask

        def apply_to_shard(shard: pa.Table, global_counts: pa.Table) -> pa.Table:
            default_record = np.ones((2 + details, 1), np.int64)
            records = np.concatenate(
                [*map(_unpack, global_counts["records"].to_pylist()), default_record],
                axis=1,
            )
            return function(
                shard, RepeatedHashes(mask, pd.Index(records[0, :-1]), records[1:])
            )

        return self.shards.apply_with(self.totals, apply_to_shard, schema)


def text_hash() -> Column:
    """Build the ``text_hash`` column, which together with ``doc_id`` distinguishes rows."""
    return xxhash64(coalesce("text", lit("")).cast("binary")).alias("text_hash")


def get_shard_id(shard: pa.Table) -> int:
    """Return the shard id from the first row. Shards are never empty."""
    return shard["shard"][0].as_py()


def _measure_bytes(rows: DataFrame) -> tuple[int, int]:
    """Return the total size in bytes and the maximum size per ``doc_id``, the latter excluding each id's largest row."""
    row_bytes = octet_length("text") + _ROW_BYTES
    bytes_by_id = rows.groupBy("doc_id").agg(
        F.sum(row_bytes).alias("total"), F.max(row_bytes).alias("largest")
    )
    total_bytes, max_duplicate_bytes = bytes_by_id.agg(
        F.sum("total"), F.max(col("total") - col("largest"))
    ).first()
    return total_bytes or 0, max_duplicate_bytes or 0


def _assign_shards_round_robin(rows: DataFrame, num_shards: int) -> DataFrame:
    """Add a ``shard`` column that distributes duplicate rows round-robin across shards.

    Duplicates have the same hash, and a random salt would change on task retry. Instead, count the duplicates, send
    the row once to each target shard, and explode it there into that shard's share of the copies.
    """
    copies, salt = col("copies"), col("turn")
    row_counts = rows.groupBy(rows.columns).agg(F.count("*").alias("copies"))
    salted = row_counts.withColumn(
        "turn", explode(sequence(lit(1), least(copies, lit(num_shards))))
    )
    base_shard = (
        xxhash64(*[col(name).cast("string") for name in rows.columns if name != "text"])
        % num_shards
    )
    sharded = salted.withColumn(
        "shard", pmod(base_shard + salt, lit(num_shards))
    ).repartition("shard")
    return sharded.withColumn(
        "copy", explode(sequence(salt, copies, lit(num_shards)))
    ).select(*rows.columns, "shard")


def _sort_shard(shard: pa.Table) -> pa.Table:
    return shard.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])


def _pack(records: np.ndarray) -> bytes:
    """Delta-encode the sorted first row and compress the matrix. Byte shuffling helps because most bytes are zero."""
    encoded = records.copy()
    encoded[0, 1:] -= records[0, :-1]
    byte_planes = encoded.view(np.uint8).reshape(len(encoded), -1, 8).transpose(0, 2, 1)
    return bytes([len(encoded)]) + zstandard.compress(byte_planes.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], 8, -1
    )
    records = np.stack(list(byte_planes.transpose(1, 0, 2)), axis=2).view(np.int64)[
        :, :, 0
    ]
    np.cumsum(records[0], out=records[0])
    return records


def _pack_by_destination(
    name: str, destinations: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Pack each run of consecutive records with the same destination into one row."""
    starts, sizes = arrays.find_equal_runs(destinations)
    packed = [
        _pack(records[:, start : start + size])
        for start, size in zip(starts, sizes, strict=True)
    ]
    return pa.table(
        {name: destinations[starts], "records": pa.array(packed, pa.binary())}
    )


def _pack_for_buckets(records: np.ndarray, sender: int, deferred_bits: int) -> pa.Table:
    """Pack sorted records by bucket, leaving the low ``deferred_bits`` of the bucket id for later stages."""
    rows = _pack_by_destination("bucket", records[0] >> 32 + deferred_bits, records)
    return rows.append_column("sender", pa.repeat(sender, len(rows)))


def _unpack_with_senders(tallies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Unpack and concatenate all records, and return them with each record's sender id."""
    chunks = list(map(_unpack, tallies["records"].to_pylist()))
    return np.concatenate(chunks, axis=1), np.repeat(
        tallies["sender"].to_numpy(), [chunk.shape[1] for chunk in chunks]
    )


def _aggregate_global_counts(tallies: DataFrame, deferred_bits: int) -> DataFrame:
    """Return the globally aggregated records for each sender's repeated keys.

    Uses tree aggregation when there are too many buckets for a sender to fill a packed value for each. Each
    intermediate node (``relay``) sums the partial counts of a subset of senders over a range of buckets, forwards the
    sums under its own id, and distributes the results back to those senders.
    """
    if not deferred_bits:
        return tallies.groupBy("bucket").applyInArrow(_reduce_bucket, _ANSWERS)
    num_relays = 1 << deferred_bits
    remaining_bits = max(deferred_bits - _FAN_OUT_BITS, 0)
    relay_inputs = tallies.withColumn(
        "relay", col("bucket") * num_relays + col("sender") % num_relays
    )
    relay_counts = relay_inputs.groupBy("relay").applyInArrow(
        lambda group: _pack_for_buckets(
            _sum_by_key(_unpack_with_senders(group)[0]),
            group["relay"][0].as_py(),
            remaining_bits,
        ),
        _TALLIES,
    )
    global_counts = _aggregate_global_counts(relay_counts, remaining_bits).withColumn(
        "relay", col("sender")
    )
    return apply_cogrouped(
        relay_inputs, global_counts, ["relay"], _relay_totals, _ANSWERS
    )


def _count_shard_keys(
    shard: pa.Table, extract_occurrences: Occurrences, mask: np.uint64
) -> np.ndarray:
    """Return one record per distinct key in the shard: the key, its count and its first-occurrence details."""
    hashes, *details = extract_occurrences(shard)
    keys = (hashes & mask).view(np.int64)
    sorted_keys = np.sort(keys)
    starts, counts = arrays.find_equal_runs(sorted_keys)
    if details:
        first_indices = np.minimum.reduceat(np.argsort(keys), starts)
        details = [detail[first_indices] for detail in details]
    return np.stack([sorted_keys[starts], counts, *details])


def _sum_by_key(records: np.ndarray) -> np.ndarray:
    """Sum counts by key, keeping the lexicographically smallest details. The result is sorted by key."""
    order = np.lexsort([*records[:1:-1], records[0]])
    starts, _ = arrays.find_equal_runs(records[0, order])
    aggregated = records.take(order[starts], axis=1)
    aggregated[1] = np.add.reduceat(records[1, order], starts)
    return aggregated


def _reduce_bucket(bucket: pa.Table) -> pa.Table:
    records, senders = _unpack_with_senders(bucket)
    # Most keys occur only once, and sorting just the keys is the cheapest way to filter them out.
    sorted_keys = np.sort(records[0])
    repeated_keys = np.concatenate(
        [sorted_keys[~arrays.change_mask(sorted_keys)], records[0, records[1] > 1]]
    )
    repeated_idx = np.flatnonzero(
        pd.Index(repeated_keys).unique().get_indexer(records[0]) >= 0
    )
    return _build_responses(
        records[0, repeated_idx],
        senders[repeated_idx],
        _sum_by_key(records.take(repeated_idx, axis=1)),
    )


def _relay_totals(tallies: pa.Table, answers: pa.Table) -> pa.Table:
    records, senders = _unpack_with_senders(tallies)
    return _build_responses(
        records[0],
        senders,
        _unpack_with_senders(answers)[0] if len(answers) else records[:, :0],
    )


def _build_responses(
    keys: np.ndarray, senders: np.ndarray, totals: np.ndarray
) -> pa.Table:
    indices = pd.Index(totals[0]).get_indexer(keys)
    return _pack_by_destination(
        "sender", senders[indices >= 0], totals.take(indices[indices >= 0], axis=1)
    )
