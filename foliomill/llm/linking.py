"""Connected components of similar sets, found through blocking keys without comparing all pairs within a key.

Each set is a ``node`` identified by its digest, with one posting per key. Two sets can match only if they share a
key. The first pass compares each posting only with its key's representative (``head``), which connects a group of
near duplicates in a linear number of comparisons. The second pass compares only the postings still outside their
head's component with the other postings for that key. This finds every edge that would merge two components, and no
pair is verified twice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from foliomill.llm.runtime import stored
from foliomill.operators.components import find_connected_components
from foliomill.operators.groups import join_lookup, broadcast_if_small

_PARITY_FIELDS = [f"parity_{word}" for word in range(8)]
PROFILE_SCHEMA = f"struct<size: long, rest: long, {', '.join(f'{name}: long' for name in _PARITY_FIELDS)}>"
_POSTINGS_PER_BLOCK = 1000
_TASK_LINKS = 500_000


def as_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to the fraction its decimal form represents, so that comparisons are exact."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10_000)


def compute_set_digests(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute a 128-bit digest of each sorted set. Empty sets get a null digest and never match."""
    bounds = pairwise(offsets.tolist())
    return pa.array(
        [xxhash.xxh3_128_digest(hashes[a:b]) if a < b else None for a, b in bounds],
        pa.binary(),
    )


def build_suffix_profiles(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, set_sizes: np.ndarray
) -> pa.StructArray:
    """Build a filter profile (set size, suffix length and parity bitmap) for each suffix ``hashes[start:end]``.

    The hash space is split into 512 fixed buckets. A bucket's bit is set if it holds an odd number of suffix hashes.
    """
    bit_masks = np.uint64(1) << (hashes & np.uint64(63))
    word_indices = (hashes >> np.uint64(6)).astype(np.uint8) & 7
    cumulative_xor = np.zeros(len(hashes) + 1, np.uint64)
    parities = []
    for word in range(len(_PARITY_FIELDS)):
        np.bitwise_xor.accumulate(
            bit_masks * (word_indices == word), out=cumulative_xor[1:]
        )
        parities.append((cumulative_xor[starts] ^ cumulative_xor[ends]).view(np.int64))
    return pa.StructArray.from_arrays(
        [set_sizes, ends - starts, *parities], ["size", "rest", *_PARITY_FIELDS]
    )


def passes_similarity_filters(
    one: Column, other: Column, threshold: Fraction
) -> Column:
    """Check whether two profiles pass the length, positional and suffix filters.

    The filters assume that the sets share no elements before these suffixes. This holds at their first shared key,
    so a similar pair always passes for at least that key.
    """
    sizes = one["size"] + other["size"]
    length_bound = least(one["size"], other["size"])
    position_bound = least(one["rest"], other["rest"])
    # Each differing parity bit means the suffixes differ by at least one element in that bucket.
    hamming_distance = sum(
        bit_count(one[name].bitwiseXOR(other[name])) for name in _PARITY_FIELDS
    )
    suffix_bound = shiftright(one["rest"] + other["rest"] - hamming_distance, 1)
    return (
        _meets_threshold(length_bound, sizes, threshold)
        & _meets_threshold(position_bound, sizes, threshold)
        & _meets_threshold(suffix_bound, sizes, threshold)
    )


def materialize_shared_postings(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Materialize the postings (``key``, ``node``, ``profile``) that share a key, adding each key's ``head``.

    The head is the set with the fewest elements before the key: among near duplicates, the one with the fewest edits.
    """
    sort_key = struct(
        (F.col("profile.size") - F.col("profile.rest")).alias("lead"), "node", "profile"
    )
    heads = postings.groupBy("key").agg(
        F.min(sort_key).alias("head"), count("*").alias("holders")
    )
    shared_postings = join_lookup(
        postings, heads.filter(F.col("holders") > 1), ["key"]
    ).select(
        "key",
        "node",
        "profile",
        F.col("head.node").alias("head"),
        passes_similarity_filters(
            F.col("profile"), F.col("head.profile"), threshold
        ).alias("like_head"),
        ceil(F.col("holders") / _POSTINGS_PER_BLOCK).alias("blocks"),
    )
    return stored(shared_postings, "postings")


def find_component_roots(
    postings: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own.

    ``postings`` comes from :func:`materialize_shared_postings`. ``sets`` has one row of ``node``, ``size`` and
    ``shingles`` per node in ``postings``; ``shingles`` only needs to include those shared with other sets.
    """
    head_pairs = _verified(
        _distinct_pairs(postings.filter("like_head"), "node", "head"), sets
    )
    roots = _compute_roots(_filter_edges(head_pairs, threshold).select("low", "high"))

    labelled = _with_root(_with_root(postings, roots, "node"), roots, "head")
    # Two nodes outside the head's component would be paired twice, so keep only one ordering.
    condition = (F.col("node_root") == F.col("head_root")) | (
        F.col("guest.node_root") < F.col("node_root")
    )
    candidates = _find_candidate_pairs(
        labelled.filter(F.col("node_root") != F.col("head_root")),
        labelled,
        condition,
        threshold,
    )
    unverified_pairs = stored(
        candidates.join(head_pairs, ["low", "high"], "anti"), "pairs"
    )
    if unverified_pairs.isEmpty():
        return roots
    return _compute_roots(
        _filter_edges(_verified(unverified_pairs, sets), threshold)
        .select("low", "high")
        .union(roots)
    )


def find_all_edges(
    postings: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``low``, ``high`` and ``similarity`` for every edge. See :func:`find_component_roots` for the inputs."""
    pairs = _find_candidate_pairs(
        postings, postings, F.col("guest.node") < F.col("node"), threshold
    )
    return _filter_edges(_verified(pairs, sets), threshold)


def with_component(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``node_root`` and ``component_id`` (the smallest ``doc_id`` with that root) based on each row's ``node``.

    A row with a null node forms a singleton component.
    """
    with_roots = _with_root(members.filter(F.col("node").isNotNull()), roots, "node")
    component_ids = with_roots.groupBy("node_root").agg(
        F.min("doc_id").alias("component_id")
    )
    singletons = members.filter(F.col("node").isNull()).withColumn(
        "component_id", F.col("doc_id")
    )
    return join_lookup(with_roots, component_ids, ["node_root"]).unionByName(
        singletons, allowMissingColumns=True
    )


def _meets_threshold(overlap: Column, sizes: Column, threshold: Fraction) -> Column:
    """Check whether two sets meet the Jaccard threshold, given their ``overlap`` and the sum of their ``sizes``."""
    return overlap * threshold.denominator >= (sizes - overlap) * threshold.numerator


def _find_candidate_pairs(
    probes: DataFrame, postings: DataFrame, condition: Column, threshold: Fraction
) -> DataFrame:
    """Return the distinct pairs that share a key and pass the filters. Hot keys are salted to reduce join skew."""
    salt = explode(sequence(lit(0), F.col("blocks") - 1)).alias("block")
    replicated = probes.select("key", salt, struct(*probes.columns).alias("guest"))
    joined = replicated.join(
        postings.withColumn("block", pmod(xxhash64("node"), F.col("blocks"))),
        ["key", "block"],
    )
    candidates = joined.filter(
        condition
        & passes_similarity_filters(F.col("guest.profile"), F.col("profile"), threshold)
    )
    return _distinct_pairs(candidates, "guest.node", "node")


def _distinct_pairs(rows: DataFrame, one: str, other: str) -> DataFrame:
    pairs = rows.select(
        least(one, other).alias("low"), greatest(one, other).alias("high")
    )
    return pairs.filter(F.col("low") != F.col("high")).distinct()


def _with_root(rows: DataFrame, roots: DataFrame, node: str) -> DataFrame:
    root_col = f"{node}_root"
    joined = join_lookup(
        rows,
        roots.select(F.col("node").alias(node), F.col("root").alias(root_col)),
        [node],
        "left",
    )
    return joined.withColumn(root_col, coalesce(root_col, node))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Materialize each pair with the intersection size (``overlap``) and combined size (``sizes``) of its sets."""
    for side in ("low", "high"):
        pairs = join_lookup(
            pairs,
            sets.select("node", "size", "shingles").toDF(
                side, f"{side}_size", f"{side}_set"
            ),
            [side],
        )
    overlap = arrow_udf(_count_overlaps, "long")("low_set", "high_set")
    sizes = F.col("low_size") + F.col("high_size")
    return stored(
        pairs.select("low", "high", overlap.alias("overlap"), sizes.alias("sizes")),
        "overlaps",
    )


def _filter_edges(overlaps: DataFrame, threshold: Fraction) -> DataFrame:
    similarity = (F.col("overlap") / (F.col("sizes") - F.col("overlap"))).alias(
        "similarity"
    )
    return overlaps.filter(
        _meets_threshold(F.col("overlap"), F.col("sizes"), threshold)
    ).select("low", "high", similarity)


def _count_overlaps(ones: pa.Array, others: pa.Array) -> pa.Array:
    def count_overlap(one: pa.Scalar, other: pa.Scalar) -> int:
        merged = np.sort(np.frombuffer(one.as_py() + other.as_py(), np.uint64))
        return np.count_nonzero(merged[1:] == merged[:-1])

    return pa.array(map(count_overlap, ones, others), pa.int64())


def _compute_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root node to the root of its connected component.

    Each task first contracts a bounded partition of the edges into star graphs, avoiding most passes over the graph.
    """
    num_partitions = max(1, math.ceil(edges.count() / _TASK_LINKS))
    star_edges = edges.repartition(num_partitions).mapInArrow(
        _contract_edges, "node binary, root binary"
    )
    return (
        broadcast_if_small(star_edges)
        if num_partitions == 1
        else find_connected_components(star_edges)
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    nodes = pc.unique(
        pa.chunked_array(edges["low"].chunks + edges["high"].chunks)
    ).sort()
    endpoints = np.stack([pc.index_in(col, nodes).to_numpy() for col in edges.columns])
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    yield pa.record_batch(
        {"node": nodes.take(non_roots), "root": nodes.take(roots[non_roots])}
    )
