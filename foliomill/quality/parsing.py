"""Data quality metrics for parsing raw strings into weights and quantities."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    when,
)

from foliomill.functions.numbers import quantity_from_text, weight_from_text
from foliomill.operators.roles import discover_roles
from foliomill.operators.summary import QUANTITY, WEIGHT
from foliomill.sources.raw_zone import PARTITION_DATE_COLUMN


def _sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0.0))


def with_parsed_numbers(raw_df: DataFrame) -> DataFrame:
    """Add ``weight`` and ``quantity`` columns to raw portfolio rows, parsed as in the refine step."""
    return raw_df.withColumns(
        {
            "weight": weight_from_text(col("part")),
            "quantity": quantity_from_text(col("theoricalqty")),
        }
    )


def compute_daily_parse_quality(raw_df: DataFrame) -> DataFrame:
    """Return daily counts of defaulted and unparseable values, and total weight with and without defaults."""
    return (
        with_parsed_numbers(raw_df)
        .groupBy(PARTITION_DATE_COLUMN)
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("part")).alias("weights_defaulted"),
            count_if(isnull("weight")).alias("weights_unreadable"),
            count_if(isnull("theoricalqty")).alias("quantities_defaulted"),
            count_if(isnull("quantity")).alias("quantities_unreadable"),
            _sum_or_zero("weight").alias("weight_total"),
            _sum_or_zero(when(isnotnull("part"), col("weight"))).alias(
                "weight_without_defaults"
            ),
        )
    )


def compute_text_parsing_impact(typed_df: DataFrame) -> DataFrame:
    """Compare daily totals of numeric columns when read directly and when parsed as strings."""
    roles = discover_roles(typed_df.columns)
    measure_columns = {
        "direct_weight": WEIGHT.read(typed_df, roles.weight),
        "text_weight": WEIGHT.read(typed_df, roles.weight, numbers_as_text=True),
        "direct_quantity": QUANTITY.read(typed_df, roles.quantity),
        "text_quantity": QUANTITY.read(typed_df, roles.quantity, numbers_as_text=True),
    }
    return (
        typed_df.withColumns(measure_columns)
        .groupBy(PARTITION_DATE_COLUMN)
        .agg(
            count("*").alias("row_count"),
            count_if(~equal_null("direct_weight", "text_weight")).alias(
                "weights_changed"
            ),
            count_if(~equal_null("direct_quantity", "text_quantity")).alias(
                "quantities_changed"
            ),
            *[_sum_or_zero(name).alias(name) for name in measure_columns],
        )
    )


def build_role_report(
    tables: Mapping[str, DataFrame],
    *,
    weight: str | None = None,
    quantity: str | None = None,
) -> DataFrame:
    """Report the columns the refine step would use for each table, along with their totals."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        roles = discover_roles(df.columns, weight=weight, quantity=quantity)
        metadata = {
            "table_name": name,
            "weight_column": roles.weight,
            "quantity_column": roles.quantity,
            "group_columns": ",".join(roles.keys),
            "partition_column": roles.partition,
        }
        return df.agg(
            *[
                lit(value).cast("string").alias(column)
                for column, value in metadata.items()
            ],
            count("*").alias("row_count"),
            F.sum(WEIGHT.read(df, roles.weight)).alias("weight_total"),
            F.sum(QUANTITY.read(df, roles.quantity)).alias("quantity_total"),
        )

    return reduce(
        DataFrame.union, [summarize_table(name, df) for name, df in tables.items()]
    )
