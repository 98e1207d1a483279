"""Return, risk and liquidity metrics computed from ingested price bars.

Bars are first deduplicated to one per security and day, so each security's window partition is bounded by the number
of days. Broadcast tables are similarly bounded, with one row per day or per month.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    covar_pop,
    desc,
    isnotnull,
    lag,
    lead,
    lit,
    log,
    max_by,
    min_by,
    row_number,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    try_sum,
    var_pop,
    when,
)

from foliomill.functions.numbers import is_finite_positive
from foliomill.functions.times import month_start
from foliomill.operators.groups import get_max_row_per_key
from foliomill.operators.ordered import build_calendar, with_running_sums
from foliomill.sources.raw_zone import PARTITION_DATE_COLUMN

TRADING_DAYS_PER_YEAR = 252
ROUNDING_TOLERANCE = 1e-12


def security_window() -> WindowSpec:
    """Return a window partitioned by security and ordered by date."""
    return Window.partitionBy("cod").orderBy(PARTITION_DATE_COLUMN)


def get_daily_bars(
    quotes: DataFrame, positive_cols: Sequence[str], tiebreak_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the latest fetched bar per security and day among those with finite, positive ``positive_cols``.

    Ties on fetch time are broken by the largest values of ``positive_cols``, then of ``tiebreak_cols``.
    """
    valid_quotes = quotes.filter(isnotnull("cod"))
    for name in positive_cols:
        valid_quotes = valid_quotes.filter(is_finite_positive(col(name)))
    return get_max_row_per_key(
        valid_quotes,
        ["cod", PARTITION_DATE_COLUMN],
        ["data_processamento", *positive_cols, *tiebreak_cols],
    ).drop("data_processamento")


def get_daily_closes(quotes: DataFrame) -> DataFrame:
    """Return one ``close_price`` per security and day."""
    return get_daily_bars(quotes, ["prcfchmt"]).withColumnRenamed(
        "prcfchmt", "close_price"
    )


def compute_next_day_growth(quotes: DataFrame) -> DataFrame:
    """Compute the ratio of the next trading day's close to the current close, where the security has both.

    A trading day is any date with at least one ingested bar.
    """
    window = security_window()
    with_next_close = get_daily_closes(quotes).withColumns(
        {
            "next_day": lead(PARTITION_DATE_COLUMN).over(window),
            "next_close": lead("close_price").over(window),
        }
    )
    consecutive_closes = with_next_close.join(
        build_calendar(quotes, PARTITION_DATE_COLUMN), PARTITION_DATE_COLUMN
    ).filter(col("next_day") == col("next"))
    return consecutive_closes.select(
        "cod",
        PARTITION_DATE_COLUMN,
        (col("next_close") / col("close_price")).alias("price_growth"),
    )


def returns(quotes: DataFrame) -> DataFrame:
    """Compute the simple return since each security's previous available close, regardless of date gaps."""
    window = security_window()
    return get_daily_closes(quotes).withColumns(
        {
            "previous_date": lag(PARTITION_DATE_COLUMN).over(window),
            "daily_return": col("close_price") / lag("close_price").over(window) - 1,
        }
    )


def compute_monthly_bars(quotes: DataFrame) -> DataFrame:
    """Compute each security's monthly open, high, low, close, volume and volume-weighted close."""
    volume = when(is_finite_positive(col("voltot")), col("voltot")).otherwise(0.0)
    bars = get_daily_bars(
        quotes.withColumn("volume", volume),
        ["prcfchmt", "prcabert", "prcmax", "prcmin"],
        ["volume"],
    )
    return bars.groupBy("cod", month_start(PARTITION_DATE_COLUMN)).agg(
        min_by("prcabert", PARTITION_DATE_COLUMN).alias("open_price"),
        F.max("prcmax").alias("high_price"),
        F.min("prcmin").alias("low_price"),
        max_by("prcfchmt", PARTITION_DATE_COLUMN).alias("close_price"),
        count("*").alias("trading_days"),
        F.sum("volume").alias("total_volume"),
        try_divide(F.sum(col("prcfchmt") * col("volume")), F.sum("volume")).alias(
            "weighted_price"
        ),
    )


def compute_trailing_volatility(quotes: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute rolling annualised volatility and mean close over ``window_size`` rows, requiring that many returns."""
    window = security_window()
    trailing_window = window.rowsBetween(1 - window_size, 0)
    log_return = log(col("close_price") / lag("close_price").over(window))
    rolling_stats = (
        get_daily_closes(quotes)
        .withColumn("log_return", log_return)
        .select(
            "cod",
            PARTITION_DATE_COLUMN,
            (
                stddev_samp("log_return").over(trailing_window)
                * math.sqrt(TRADING_DAYS_PER_YEAR)
            ).alias("volatility"),
            avg("close_price").over(trailing_window).alias("mean_close"),
            row_number().over(window).alias("closes_so_far"),
        )
    )
    return rolling_stats.filter(col("closes_so_far") > window_size).drop(
        "closes_so_far"
    )


def compute_max_drawdowns(quotes: DataFrame) -> DataFrame:
    """Compute each security's maximum drawdown, with its peak, trough and recovery dates."""
    unbounded_window = Window.partitionBy("cod")
    day = col(PARTITION_DATE_COLUMN)
    close = col("close_price")
    peak = col("peak")
    drawdown = col("drawdown")
    max_drawdown = col("worst")
    trough = col("trough")
    is_trough = (max_drawdown > 0) & (max_drawdown - drawdown <= ROUNDING_TOLERANCE)
    daily_drawdowns = (
        get_daily_closes(quotes)
        .withColumn("peak", F.max(close).over(security_window()))
        .withColumn("drawdown", 1 - close / peak)
        .withColumn("worst", F.max(drawdown).over(unbounded_window))
        .withColumn(
            "trough",
            F.min(when(is_trough, struct(day.alias("day"), peak))).over(
                unbounded_window
            ),
        )
    )
    return daily_drawdowns.groupBy("cod").agg(
        F.max(drawdown).alias("max_drawdown"),
        F.min(when(close == trough["peak"], day)).alias("peak_date"),
        F.min(trough["day"]).alias("trough_date"),
        F.min(when((day > trough["day"]) & (close >= trough["peak"]), day)).alias(
            "recovery_date"
        ),
    )


def compute_monthly_liquidity(quotes: DataFrame) -> DataFrame:
    """Rank securities by monthly traded value and compute the cumulative share of the month's total.

    Each month contains every security, so ranks and running totals are computed across range partitions.
    """
    traded_value = col("prcfchmt") * col("voltot")
    # Use decimal arithmetic so that totals ending in exactly .5 round correctly.
    decimal_value = col("prcfchmt").try_cast("decimal(19,11)") * col("voltot").try_cast(
        "decimal(18,5)"
    )
    exact_total = when(
        count(decimal_value) == count("*"), F.round(try_sum(decimal_value))
    ).cast("double")
    security_totals = (
        get_daily_bars(quotes, ["prcfchmt", "voltot"])
        .groupBy(month_start(PARTITION_DATE_COLUMN), "cod")
        .agg(
            count("*").alias("trading_days"),
            coalesce(exact_total, F.round(F.sum(traded_value))).alias("traded_value"),
        )
    )
    running_sum_inputs = {
        "liquidity_rank": lit(1),
        "traded_so_far": col("traded_value"),
    }
    ranked = with_running_sums(
        security_totals,
        ["month_start"],
        [desc("traded_value"), asc("cod")],
        running_sum_inputs,
    )
    month_totals = broadcast(
        ranked.groupBy("month_start").agg(F.max("traded_so_far").alias("month_total"))
    )
    cumulative_share = try_divide("traded_so_far", "month_total").alias(
        "cumulative_share"
    )
    return ranked.join(month_totals, "month_start").select(
        *security_totals.columns, "liquidity_rank", cumulative_share
    )


def compute_market_betas(quotes: DataFrame, min_returns: int = 20) -> DataFrame:
    """Compute each security's beta and correlation against the market's equal-weighted mean daily log return."""
    security_return = col("own")
    market_return = col("market")
    log_returns = compute_next_day_growth(quotes).select(
        "cod", PARTITION_DATE_COLUMN, log("price_growth").alias("own")
    )
    daily_market_returns = broadcast(
        log_returns.groupBy(PARTITION_DATE_COLUMN).agg(
            avg(security_return).alias("market")
        )
    )

    def variance_or_null(series: Column) -> Column:
        """Return the population variance, or null if the series is constant within rounding tolerance."""
        return when(F.max(series) - F.min(series) > ROUNDING_TOLERANCE, var_pop(series))

    covariance = covar_pop(security_return, market_return)
    betas = (
        log_returns.join(daily_market_returns, PARTITION_DATE_COLUMN)
        .groupBy("cod")
        .agg(
            count("*").alias("return_count"),
            (covariance / variance_or_null(market_return)).alias("beta"),
            (
                covariance
                / sqrt(
                    variance_or_null(security_return) * variance_or_null(market_return)
                )
            ).alias("correlation"),
        )
    )
    return betas.filter(col("return_count") >= min_returns)
