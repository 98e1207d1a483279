"""An exact Jaccard similarity self-join that avoids comparing all pairs.

Candidates come from prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
WWW 2008): with items sorted by ascending frequency, similar sets must share an item in their prefixes, which
avoids generating pairs from very common items. A bitmap bound (Sandes et al., "Bitmap Filter", 2017) prunes
most candidates inside the join, and exact overlaps are computed for the rest. No set is ever collected into one row.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    call_function,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from foliomill.operators.groups import (
    join_lookup,
    broadcast_if_small,
    salted_block_join,
)
from foliomill.operators.ordered import with_running_sums
from foliomill.workspace import checkpoint_dataframe


def find_similar_sets(memberships_df: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs of sets whose Jaccard similarity is at least ``threshold``.

    ``memberships_df`` must have two columns, set name and item, with no duplicate rows or nulls. The result has
    ``set_a`` (the smaller name), ``set_b``, ``size_a``, ``size_b``, ``shared`` and ``similarity``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    threshold_ratio = Fraction(threshold).limit_denominator(1_000_000)
    memberships_df = checkpoint_dataframe(memberships_df.toDF("name", "item"))
    sets_df = broadcast_if_small(_find_duplicate_sets(memberships_df))
    canonical_df = sets_df.filter(col("name") == col("original")).drop("original")
    items_df = join_lookup(memberships_df, canonical_df, ["name"])

    candidates_df = broadcast_if_small(
        _generate_candidate_pairs(items_df, threshold_ratio)
    )
    matches_df = _count_shared_items(candidates_df, memberships_df).filter(
        _meets_threshold(col("shared"), threshold_ratio)
    )
    self_matches_df = canonical_df.selectExpr(
        "name AS name_x",
        "name AS name_y",
        "size AS size_x",
        "size AS size_y",
        "size AS shared",
    )
    return _expand_duplicate_matches(matches_df.unionByName(self_matches_df), sets_df)


def _find_duplicate_sets(memberships_df: DataFrame) -> DataFrame:
    """Return each set's size, bitmap and ``original``, the canonical set that represents its duplicates.

    Duplicates are identified by size and an order-independent 128-bit fingerprint.
    """
    hashes = [xxhash64(lit(seed), "item") for seed in (1, 2)]
    item_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(F.hash("item"), lit(64))
    )
    sets_df = memberships_df.groupBy("name").agg(
        count("*").alias("size"),
        bit_xor(item_bit).alias("bitmap"),
        bit_xor(hashes[0]).alias("high"),
        bit_xor(hashes[1]).alias("low"),
    )
    dedup_keys = ["size", "high", "low"]
    canonical_df = sets_df.groupBy(*dedup_keys).agg(F.min("name").alias("original"))
    return join_lookup(sets_df, canonical_df, dedup_keys).select(
        "name", "original", "size", "bitmap"
    )


def _meets_threshold(overlap: Column, threshold: Fraction) -> Column:
    """Check whether sets x and y meet the Jaccard threshold, given ``overlap`` items in common."""
    return (
        overlap * threshold.denominator
        >= (col("size_x") + col("size_y") - overlap) * threshold.numerator
    )


def _get_prefix_items(
    ranked_df: DataFrame, min_overlap: Fraction, side: str
) -> DataFrame:
    """Return each set's prefix, which must intersect any set sharing at least the fraction ``min_overlap`` of it."""
    remaining = col("size") - col("rank") + 1
    return ranked_df.filter(
        remaining * min_overlap.denominator >= col("size") * min_overlap.numerator
    ).select(
        "item",
        remaining.alias(f"remaining_{side}"),
        *[col(name).alias(f"{name}_{side}") for name in ("name", "size", "bitmap")],
    )


def _generate_candidate_pairs(items_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs that pass the prefix, positional and bitmap filters.

    Set x is the smaller of the two, so it can use a shorter prefix.
    """
    item_counts_df = items_df.groupBy("item").agg(count("*").alias("popularity"))
    frequency_order = [col("popularity"), col("item")]
    ranked_df = with_running_sums(
        join_lookup(items_df, item_counts_df, ["item"]),
        ["name"],
        frequency_order,
        {"rank": lit(1)},
    )
    ranked_df = checkpoint_dataframe(ranked_df.drop("popularity"))
    pairs_df = salted_block_join(
        _get_prefix_items(ranked_df, 2 * threshold / (1 + threshold), "x"),
        _get_prefix_items(ranked_df, threshold, "y"),
        "item",
    )

    hamming_distance = bit_count(col("bitmap_x").bitwiseXOR(col("bitmap_y")))
    bitmap_bound = shiftright(col("size_x") + col("size_y") - hamming_distance, 1)
    is_candidate = _meets_threshold(
        least("remaining_x", "remaining_y", bitmap_bound), threshold
    )
    is_ordered = struct(
        col("size_x").alias("size"), col("name_x").alias("name")
    ) < struct(col("size_y").alias("size"), col("name_y").alias("name"))
    return (
        pairs_df.filter(is_candidate & is_ordered)
        .select("name_x", "name_y", "size_x", "size_y")
        .distinct()
    )


def _count_shared_items(
    candidates_df: DataFrame, memberships_df: DataFrame
) -> DataFrame:
    probe_df = candidates_df.join(memberships_df.toDF("name_x", "item"), "name_x")
    shared_items_df = join_lookup(
        probe_df, memberships_df.toDF("name_y", "item"), ["name_y", "item"], "left_semi"
    )
    return shared_items_df.groupBy(*candidates_df.columns).agg(
        count("*").alias("shared")
    )


def _expand_duplicate_matches(matches_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    """Expand matches between canonical sets, including self-matches, to all of their duplicates."""
    name_mapping_df = sets_df.select("original", "name")
    expanded_x_df = matches_df.join(name_mapping_df.toDF("name_x", "copy_x"), "name_x")
    pairs_df = salted_block_join(
        name_mapping_df.toDF("name_y", "copy_y"), expanded_x_df, "name_y"
    )
    is_x_first = col("copy_x") < col("copy_y")
    size_x, size_y = col("size_x"), col("size_y")
    return pairs_df.filter((col("name_x") != col("name_y")) | is_x_first).select(
        least("copy_x", "copy_y").alias("set_a"),
        greatest("copy_x", "copy_y").alias("set_b"),
        when(is_x_first, size_x).otherwise(size_y).alias("size_a"),
        when(is_x_first, size_y).otherwise(size_x).alias("size_b"),
        "shared",
        (col("shared") / (size_x + size_y - col("shared"))).alias("similarity"),
    )
