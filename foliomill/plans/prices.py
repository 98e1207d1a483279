"""Queries for price bar analytics and portfolio valuation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foliomill.analytics import prices, valuation
from foliomill.sources.tables import read_table


def _read_raw_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_quotes")


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns from valid closing prices, deduplicated by security and day."""
    return prices.returns(_read_raw_quotes(spark, data_dir))


def monthly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily price bars into monthly OHLCV bars."""
    return prices.compute_monthly_bars(_read_raw_quotes(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's annualised volatility and mean close over a rolling 20-observation window."""
    return prices.compute_trailing_volatility(_read_raw_quotes(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's maximum drawdown and its recovery date, if any."""
    return prices.compute_max_drawdowns(_read_raw_quotes(spark, data_dir))


def liquidity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all securities by monthly traded value and compute their cumulative share."""
    return prices.compute_monthly_liquidity(_read_raw_quotes(spark, data_dir))


def security_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's beta relative to the overall market."""
    return prices.compute_market_betas(_read_raw_quotes(spark, data_dir))


def holdings_market_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each index member's market value and implied weight at its last known close."""
    return valuation.compute_market_values(
        read_table(spark, data_dir, "raw_portfolio"), _read_raw_quotes(spark, data_dir)
    )


def index_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each index's daily growth factor and chain-linked level."""
    return valuation.compute_chained_levels(
        read_table(spark, data_dir, "raw_portfolio"), _read_raw_quotes(spark, data_dir)
    )


def segment_return_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sector contributions to each index's monthly return."""
    return valuation.compute_sector_contributions(
        read_table(spark, data_dir, "raw_portfolio"), _read_raw_quotes(spark, data_dir)
    )


def price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each portfolio by same-day, stale and missing closing prices to assess valuation reliability."""
    return valuation.compute_quote_coverage(
        read_table(spark, data_dir, "raw_portfolio"), _read_raw_quotes(spark, data_dir)
    )


def fund_market_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily market value of each fund's positions."""
    return valuation.compute_fund_values(
        read_table(spark, data_dir, "raw_positions"), _read_raw_quotes(spark, data_dir)
    )
