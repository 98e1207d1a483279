"""Daily portfolio composition: sector breakdown, concentration and capped weights."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    try_divide,
    when,
)

from foliomill.analytics.portfolios import PORTFOLIO_KEYS, members, apply_per_index
from foliomill.functions.columns import is_blank
from foliomill.operators.groups import LookupTable, get_mode_per_key
from foliomill.operators.skew import GroupOperations
from foliomill.operators.summary import NO_SEGMENT
from foliomill.sources.raw_zone import PARTITION_DATE_COLUMN


def compute_sector_breakdown(raw: DataFrame) -> DataFrame:
    """Compute each portfolio's member count and total weight by sector.

    A code's sector is its most frequent non-blank segment across all files for that day. This fills in sectors
    for indices that do not publish them.
    """
    sectors = get_mode_per_key(
        raw.filter(~is_blank(col("segment"))),
        ["cod", PARTITION_DATE_COLUMN],
        ["segment"],
    )

    def aggregate_by_sector(df: DataFrame, groups: GroupOperations) -> DataFrame:
        with_sector = groups.with_lookup(
            members(df, groups).drop("segment"),
            LookupTable(sectors, ["cod", PARTITION_DATE_COLUMN]),
            "left",
        )
        return with_sector.groupBy(
            *PORTFOLIO_KEYS, coalesce("segment", lit(NO_SEGMENT)).alias("sector")
        ).agg(count("*").alias("member_count"), F.sum("weight").alias("sector_weight"))

    return apply_per_index(raw, aggregate_by_sector)


def compute_concentration(raw: DataFrame) -> DataFrame:
    """Compute each portfolio's largest member, top-five weight share and Herfindahl index."""
    weight, total = col("weight"), col("total")
    aggregates = {
        "member_count": count("*"),
        "total": F.sum(weight),
        "squares": F.sum(weight * weight),
        "top5": F.sum(when(isnotnull("rank"), weight)),
    }

    def get_top_members(df: DataFrame, groups: GroupOperations) -> DataFrame:
        return groups.with_aggregates(
            _rank_members(df, groups, 5), PORTFOLIO_KEYS, aggregates
        ).filter(col("rank") == 1)

    herfindahl = col("squares") / total / total
    # Clamp the inverse to [1, member_count], since rounding error can push it slightly out of range.
    effective_members = greatest(
        least(try_divide(lit(1), herfindahl), col("member_count")), lit(1)
    )
    return apply_per_index(raw, get_top_members).select(
        *PORTFOLIO_KEYS,
        "member_count",
        col("cod").alias("top_cod"),
        (weight / total).alias("top_share"),
        (col("top5") / total).alias("top5_share"),
        herfindahl.alias("herfindahl"),
        effective_members.alias("effective_members"),
    )


def cap_weights(raw: DataFrame, cap: float = 20.0) -> DataFrame:
    """Normalize each portfolio's weights to 100 and redistribute the excess above ``cap`` pro rata.

    Iterative redistribution converges to ``min(cap, scale * weight)`` with one scale factor per portfolio. With
    the top k members capped, the rest share ``100 - k * cap``, and the correct scale factor is the maximum over
    all k. Fewer than ``100 / cap`` members can be capped, so only those are ranked and no iteration is needed.
    Portfolios with too few members to satisfy the cap fall back to equal weights.
    """
    if not 1 <= cap < 100:
        raise ValueError("cap must be at least 1 and below 100")
    weight = col("weight")
    capped_counts = range(math.ceil(100 / cap))
    uncapped_sums = {
        f"beyond_{k}": F.sum(when(col("rank") <= k, 0.0).otherwise(weight))
        for k in capped_counts
    }

    def add_portfolio_totals(df: DataFrame, groups: GroupOperations) -> DataFrame:
        ranked = _rank_members(df, groups, max(capped_counts))
        return groups.with_aggregates(
            ranked, PORTFOLIO_KEYS, {"member_count": count("*"), **uncapped_sums}
        )

    scale_factors = [
        try_divide(lit(100 - k * cap), name) for k, name in enumerate(uncapped_sums)
    ]
    equal_weight = 100 / col("member_count")
    capped_weight = when(equal_weight >= cap, equal_weight).otherwise(
        least(weight * greatest(*scale_factors), lit(cap))
    )
    return apply_per_index(raw, add_portfolio_totals).select(
        *PORTFOLIO_KEYS,
        "cod",
        (weight * scale_factors[0]).alias("base_weight"),
        capped_weight.alias("capped_weight"),
    )


def _rank_members(raw: DataFrame, groups: GroupOperations, top_n: int) -> DataFrame:
    """Return members with a positive weight, setting ``rank`` only for each portfolio's ``top_n`` by weight."""
    weighted_members = (
        members(raw, groups)
        .filter(col("weight") > 0)
        .select(*PORTFOLIO_KEYS, "cod", "weight")
    )
    return groups.with_rank(weighted_members, PORTFOLIO_KEYS, "cod", "weight", top_n)
