"""An exact Jaccard self-join on word shingles.

Shingles are sorted by corpus frequency, rarest first. Two sets that meet the threshold must share a shingle in their
prefixes, so only the prefixes are joined. Length, positional and suffix filters prune the candidates, and each
remaining pair is verified once. See Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate
Detection" (WWW 2008). Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, min_by, struct, xxhash64

from foliomill.functions.columns import named
from foliomill.llm import arrays, linking
from foliomill.llm.runtime import materialize_with_cleanup, stored
from foliomill.llm.shards import SHARD_BYTES, RepeatedHashes, Shards, text_hash
from foliomill.llm.texts import compute_shingle_sets, iter_slices
from foliomill.operators.groups import join_lookup, broadcast_if_small

_WORDS_PER_BYTE = 1 / 5
_ORDERED_SETS_SCHEMA = "doc_id long, text_hash long, size long, node binary, shingles binary, prefix_totals binary"


def find_jaccard_components(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two rows are connected if the Jaccard similarity of their shingle sets (see
    :func:`~foliomill.llm.texts.compute_shingle_sets`) is at least ``threshold``. Text that is null or has no words
    has no shingles and matches nothing. Rows with duplicate or null ids are compared like any others;
    ``component_id`` is null only if every id in the component is null.
    """
    members = _assign_components(docs, threshold, shingle_words, shard_bytes)
    return members.select("doc_id", col("size").alias("n_shingles"), "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Keep the full row with the smallest id in each component found by :func:`find_jaccard_components`.

    Ties are broken by a hash of all columns, so the result does not depend on input order.
    """
    members = _assign_components(docs, threshold, shingle_words, shard_bytes).filter(
        col("node").isNotNull()
    )
    has_min_id = col("doc_id").eqNullSafe(col("component_id")).alias("may_stay")
    component_lookup = broadcast_if_small(
        members.select("doc_id", "text_hash", "node_root", has_min_id).distinct()
    )
    rows = docs.select(
        "doc_id", text_hash(), struct(*map(named, docs.columns)).alias("row")
    )
    joined = join_lookup(rows, component_lookup, ["doc_id", "text_hash"], "left")
    canonical_row = min_by("row", xxhash64(col("row").cast("string")))
    deduplicated = (
        joined.filter("may_stay").groupBy("node_root").agg(canonical_row.alias("row"))
    )
    return (
        joined.filter(col("node_root").isNull())
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def find_jaccard_edges(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    shard_bytes: int = SHARD_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similarity edges between distinct shingle sets, and the mapping from documents to sets.

    Sets are identified by digest. The edges have ``set_id``, ``other_set_id`` and ``similarity``, with one row per
    pair. The mapping has ``doc_id`` and ``set_id``, which may be null for a document with no matches. The edge count
    grows quadratically within a group of near duplicates; :func:`find_jaccard_components` avoids enumerating them.
    """
    min_similarity = linking.as_fraction(threshold)
    members, sets, postings = _build_prefix_index(
        docs, min_similarity, shingle_words, shard_bytes
    )
    edges = linking.find_all_edges(postings, sets, min_similarity).toDF(
        "set_id", "other_set_id", "similarity"
    )
    return edges, members.select("doc_id", col("node").alias("set_id"))


def _assign_components(
    docs: DataFrame, threshold: float, shingle_words: int, shard_bytes: int
) -> DataFrame:
    min_similarity = linking.as_fraction(threshold)

    def build_components() -> DataFrame:
        members, sets, postings = _build_prefix_index(
            docs, min_similarity, shingle_words, shard_bytes
        )
        return linking.with_component(
            members, linking.find_component_roots(postings, sets, min_similarity)
        )

    return materialize_with_cleanup(docs.sparkSession, build_components, "components")


def _build_prefix_index(
    docs: DataFrame, threshold: Fraction, shingle_words: int, shard_bytes: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the row-to-node mapping, the distinct candidate sets, and the postings of their shared prefix shingles."""

    def hash_shingles(shard: pa.Table) -> list[np.ndarray]:
        return [
            np.concatenate(
                [
                    compute_shingle_sets(shard["text"][chunk], shingle_words)[0]
                    for chunk in iter_slices(shard["text"])
                ]
            )
        ]

    def order_shard(shard: pa.Table, repeats: RepeatedHashes) -> pa.Table:
        return pa.concat_tables(
            _order_shingles(shard[chunk], repeats, shingle_words, threshold)
            for chunk in iter_slices(shard["text"])
        )

    counted_shards = Shards(docs, shard_bytes).count(hash_shingles, _WORDS_PER_BYTE)
    ordered_sets = stored(
        counted_shards.apply(order_shard, _ORDERED_SETS_SCHEMA), "ordered_sets"
    )
    # Deduplicate rows with identical shingle sets into a single node.
    grouped_sets = ordered_sets.filter(col("node").isNotNull()).groupBy(
        "node", "size", "shingles", "prefix_totals"
    )
    sets = stored(grouped_sets.agg(count("*").alias("copies")), "distinct_sets")
    postings = sets.mapInArrow(
        _generate_prefix_postings,
        f"key long, node binary, profile {linking.PROFILE_SCHEMA}",
    )
    return (
        ordered_sets.select("doc_id", "text_hash", "size", "node"),
        sets,
        linking.materialize_shared_postings(postings, threshold),
    )


def _order_shingles(
    docs: pa.Table, repeats: RepeatedHashes, shingle_words: int, threshold: Fraction
) -> pa.Table:
    """Sort each document's shared shingles, rarest first. ``node`` is null if it has too few to meet the threshold."""
    hashes, sizes = compute_shingle_sets(docs["text"], shingle_words)
    [frequencies], doc_indices = repeats.look_up(hashes), arrays.segment_ids(sizes)
    shared_counts = np.bincount(doc_indices[frequencies > 1], minlength=len(sizes))
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    can_match = (sizes > 0) & (shared_counts >= min_overlap)

    shared_indices = np.flatnonzero(can_match[doc_indices] & (frequencies > 1))
    shared_indices = shared_indices[
        np.lexsort([frequencies[shared_indices], doc_indices[shared_indices]])
    ]
    offsets = arrays.segment_offsets(shared_counts * can_match)
    prefix_sizes = (shared_counts - min_overlap + 1) * can_match
    prefix_indices = shared_indices[arrays.concat_ranges(offsets[:-1], prefix_sizes)]
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "text_hash": docs["text_hash"],
            "size": sizes,
            "node": linking.compute_set_digests(
                hashes[can_match[doc_indices]],
                arrays.segment_offsets(sizes * can_match),
            ),
            "shingles": arrays.binary_column(hashes[shared_indices], offsets),
            "prefix_totals": arrays.binary_column(
                frequencies[prefix_indices], arrays.segment_offsets(prefix_sizes)
            ),
        }
    )


def _generate_prefix_postings(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit a posting for each prefix shingle that also occurs in a different set."""
    for sets in (
        batch[chunk] for batch in batches for chunk in iter_slices(batch["shingles"])
    ):
        hashes, offsets = arrays.flatten_binary_column(sets["shingles"], "u8")
        frequencies, prefix_offsets = arrays.flatten_binary_column(
            sets["prefix_totals"], "i8"
        )
        prefix_sizes = np.diff(prefix_offsets)
        set_indices = arrays.segment_ids(prefix_sizes)
        is_shared = frequencies > sets["copies"].to_numpy()[set_indices]
        set_indices = set_indices[is_shared]
        positions = arrays.concat_ranges(offsets[:-1], prefix_sizes)[is_shared]
        profile = linking.build_suffix_profiles(
            hashes,
            positions,
            offsets[set_indices + 1],
            sets["size"].to_numpy()[set_indices],
        )
        keys = hashes[positions].view(np.int64)
        yield pa.record_batch(
            {"key": keys, "node": sets["node"].take(set_indices), "profile": profile}
        )
