"""Join portfolios to prices to compute market values, index levels and return attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    last,
    lit,
    nvl,
    product,
    try_divide,
    when,
)

from foliomill.analytics.portfolios import (
    PORTFOLIO_KEYS,
    get_latest_listings,
    members,
    apply_per_index,
)
from foliomill.analytics.prices import (
    get_daily_closes,
    compute_next_day_growth,
    security_window,
)
from foliomill.functions.numbers import parse_units
from foliomill.functions.times import month_start
from foliomill.operators.groups import LookupTable, join_lookup
from foliomill.operators.skew import GroupOperations, split_hot_keys
from foliomill.operators.summary import NO_SEGMENT
from foliomill.sources.raw_zone import PARTITION_DATE_COLUMN, FETCHED_AT_COLUMN

BASE_LEVEL = 1000.0


def get_closes_as_of(lookup_keys: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the latest close and its date as of each security and day in ``lookup_keys``, including same-day closes.

    Keys are deduplicated, so each is looked up once regardless of how many indices hold the security.
    """
    distinct_keys = (
        lookup_keys.select("cod", PARTITION_DATE_COLUMN)
        .filter(isnotnull("cod"))
        .distinct()
    )
    timeline = distinct_keys.withColumn("is_wanted", lit(True)).join(
        get_daily_closes(quotes), ["cod", PARTITION_DATE_COLUMN], "full"
    )
    window = security_window()
    forward_filled = timeline.withColumns(
        {
            "close_price": last("close_price", ignorenulls=True).over(window),
            "close_date": F.max(
                when(isnotnull("close_price"), col(PARTITION_DATE_COLUMN))
            ).over(window),
        }
    )
    return forward_filled.filter("is_wanted").drop("is_wanted")


def compute_market_values(raw: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute each member's market value at its last known close and its percentage of the portfolio total."""
    prices = LookupTable.computed(
        get_closes_as_of(raw, quotes), ["cod", PARTITION_DATE_COLUMN]
    )

    def compute_holding_values(df: DataFrame, groups: GroupOperations) -> DataFrame:
        holdings = members(df, groups).select(*PORTFOLIO_KEYS, "cod", "quantity")
        with_price = groups.with_lookup(holdings, prices, "left")
        with_market_value = with_price.withColumn(
            "market_value", col("quantity") * col("close_price")
        )
        return groups.with_aggregates(
            with_market_value, PORTFOLIO_KEYS, {"total": F.sum("market_value")}
        )

    implied_weight = when(
        col("total") > 0, try_divide(100 * col("market_value"), col("total"))
    )
    return (
        apply_per_index(raw, compute_holding_values)
        .withColumn("implied_weight", implied_weight)
        .drop("total")
    )


def compute_quote_coverage(raw: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute each portfolio's member count and weight by quote status: fresh (same day), stale or unpriced."""
    holdings = join_lookup(
        apply_per_index(raw, members),
        get_closes_as_of(raw, quotes),
        ["cod", PARTITION_DATE_COLUMN],
        "left",
    )
    age_days = datediff(PARTITION_DATE_COLUMN, "close_date")
    status_conditions = {
        "fresh": age_days == 0,
        "stale": age_days > 0,
        "unpriced": age_days.isNull(),
    }
    weights = {
        status: F.sum(when(condition, col("weight")))
        for status, condition in status_conditions.items()
    }
    return holdings.groupBy(*PORTFOLIO_KEYS).agg(
        *[
            count_if(condition).alias(f"{status}_members")
            for status, condition in status_conditions.items()
        ],
        *[
            nvl(weight, lit(0.0)).alias(f"{status}_weight")
            for status, weight in weights.items()
        ],
        F.max(age_days).alias("oldest_close_days"),
    )


def compute_fund_values(positions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Value the latest fetch per fund and day at the last known closes, taking the maximum units for duplicate codes.

    Positions with a null fund are dropped because they cannot be attributed or checked against later fetches.
    """
    valid_positions = positions.dropna(subset=["fundo"]).withColumnRenamed(
        "papel", "cod"
    )

    def get_latest_positions(df: DataFrame, groups: GroupOperations) -> DataFrame:
        units = F.max(parse_units(col("qtd_part"))).alias("units")
        holdings = df.groupBy(
            "fundo", PARTITION_DATE_COLUMN, FETCHED_AT_COLUMN, "cod"
        ).agg(units)
        with_last_fetch = groups.with_aggregates(
            holdings,
            ["fundo", PARTITION_DATE_COLUMN],
            {"last_fetch": F.max(FETCHED_AT_COLUMN)},
        )
        return with_last_fetch.filter(col(FETCHED_AT_COLUMN) == col("last_fetch"))

    latest_positions = split_hot_keys(
        valid_positions, "fundo", ["cod", FETCHED_AT_COLUMN], get_latest_positions
    )
    market_value = col("units") * col("close_price")
    return (
        join_lookup(
            latest_positions,
            get_closes_as_of(valid_positions, quotes),
            ["cod", PARTITION_DATE_COLUMN],
            "left",
        )
        .groupBy("fundo", PARTITION_DATE_COLUMN)
        .agg(
            count("cod").alias("position_count"),
            count(market_value).alias("valued_positions"),
            F.sum(market_value).alias("market_value"),
        )
    )


def compute_chained_levels(raw: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute each portfolio's growth factor to the next trading day and the resulting chain-linked index level.

    A member is *priced* if it has a positive weight and a close on both days. Growth is 1 if no members are priced.
    """
    growth_lookup = LookupTable(
        compute_next_day_growth(quotes), ["cod", PARTITION_DATE_COLUMN]
    )
    priced_weight = when((col("weight") > 0) & isnotnull("price_growth"), col("weight"))
    cumulative_window = Window.partitionBy("index_code").orderBy(PARTITION_DATE_COLUMN)

    def compute_levels(df: DataFrame, groups: GroupOperations) -> DataFrame:
        with_growth = groups.with_lookup(
            get_latest_listings(df, groups), growth_lookup, "left"
        )
        portfolio_growth = with_growth.groupBy(*PORTFOLIO_KEYS).agg(
            count(priced_weight).alias("priced_members"),
            nvl(
                F.sum(priced_weight * col("price_growth")) / F.sum(priced_weight),
                lit(1.0),
            ).alias("growth"),
        )
        return portfolio_growth.withColumn(
            "index_level", BASE_LEVEL * product("growth").over(cumulative_window)
        )

    return apply_per_index(raw, compute_levels)


def compute_sector_contributions(raw: DataFrame, quotes: DataFrame) -> DataFrame:
    """Sum priced members' daily return contributions by index, month and sector, without compounding."""
    growth_lookup = LookupTable.computed(
        compute_next_day_growth(quotes), ["cod", PARTITION_DATE_COLUMN]
    )

    def get_priced_members(df: DataFrame, groups: GroupOperations) -> DataFrame:
        with_growth = groups.with_lookup(
            members(df, groups).filter(col("weight") > 0), growth_lookup
        )
        return groups.with_aggregates(
            with_growth, PORTFOLIO_KEYS, {"priced_weight": F.sum("weight")}
        )

    sector = coalesce("segment", lit(NO_SEGMENT)).alias("sector")
    contribution = col("weight") / col("priced_weight") * (col("price_growth") - 1)
    return (
        apply_per_index(raw, get_priced_members)
        .groupBy("index_code", month_start(PARTITION_DATE_COLUMN), sector)
        .agg(count("*").alias("member_days"), F.sum(contribution).alias("contribution"))
    )
