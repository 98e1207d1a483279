"""Dictionary encoding for low-cardinality string columns.

Spark uses sort-based aggregation for functions such as ``min`` over strings, but hash aggregation over integers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    get,
    is_valid_utf8,
    lit,
    octet_length,
    posexplode,
    when,
)

from foliomill.functions.columns import named


@dataclass(frozen=True)
class SortedDictionary:
    """An order-preserving dictionary whose codes are indices into the ascending ``values``. Nulls are preserved."""

    values: Column

    @classmethod
    def of(
        cls, df: DataFrame, column: str, max_values: int = 500, max_bytes: int = 1024
    ) -> SortedDictionary | None:
        """Build a column's dictionary. Return None if there are too many values or any is too long or invalid UTF-8."""
        text = col("text")
        distinct_df = (
            df.select(named(column).cast("string").alias("text")).dropna().distinct()
        )
        valid_text = when((octet_length(text) <= max_bytes) & is_valid_utf8(text), text)
        values = [
            value for (value,) in distinct_df.select(valid_text).take(max_values + 1)
        ]
        if len(values) > max_values or None in values:
            return None
        return cls(lit(sorted(values)).cast("array<string>"))

    def encode(self, df: DataFrame, column: str) -> DataFrame:
        """Replace the strings in a column with their codes. Every string must be in the dictionary."""
        entries = df.sparkSession.range(1, numPartitions=1).select(
            posexplode(self.values).alias("_at", "_text")
        )
        joined = df.join(broadcast(entries), named(column) == col("_text"), "left")
        return joined.withColumn(column, col("_at")).drop("_at", "_text")

    def decode(self, df: DataFrame, column: str) -> DataFrame:
        """Replace the codes in a column with their original strings."""
        return df.withColumn(column, get(self.values, named(column)))
