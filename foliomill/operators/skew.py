"""Handle data skew by processing hot keys separately from regular keys.

Window functions are cheapest for regular keys: rows are shuffled by key once, and later steps reuse that
partitioning. A hot key would overload a single task, so its rows go through aggregations and salted joins
instead, which need more shuffles but distribute each group across the cluster. Write a computation once
against :class:`GroupOperations`, and :func:`split_hot_keys` runs it with both strategies.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    dense_rank,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    unix_date,
    when,
    xxhash64,
)

from foliomill.operators.groups import (
    LookupTable,
    join_lookup,
    join_lookup_in_partitions,
    get_top_n_per_key,
)
from foliomill.workspace import checkpoint_with_metrics

# A task buffers its rows once per aggregation and sort, using nearly 1 kB per row. Spark would size tasks by
# compressed shuffle bytes (about 20 per row) and would never exceed the session's shuffle partition count.
ROWS_PER_TASK = 250_000
# A key with fewer rows is never considered hot, regardless of its share of the table.
MIN_HOT_ROWS = 20_000
# Salt buckets are hash-partitioned, so they must be small enough for several to fit in one partition.
_SALTS_PER_HALF_PARTITION = 8


class GroupOperations(Protocol):
    """Operations that enrich each row with group-level values."""

    def with_aggregates(
        self, rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
    ) -> DataFrame:
        """Add a column for each aggregate, computed over the row's group."""

    def with_rank(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        id_col: str,
        order_col: str,
        top_n: int,
    ) -> DataFrame:
        """Add ``rank``: 1 to ``top_n`` within each group by descending ``order_col``, and null for the other rows.

        ``id_col`` must be unique within a group; it breaks ties in ascending order.
        """

    def with_calendar(
        self, rows: DataFrame, keys: Sequence[str], date_col: str
    ) -> DataFrame:
        """Add ``position`` (the date's dense rank), ``previous_date`` and ``next_date`` within each group."""

    def with_lookup(
        self, rows: DataFrame, lookup: LookupTable, how: str = "inner"
    ) -> DataFrame:
        """Join the rows to a lookup table whose join keys span multiple groups."""


@dataclass(frozen=True)
class SmallGroups(GroupOperations):
    """Window-based operations for groups that fit in a single task.

    A large table stays partitioned by ``key`` into the given number of ``partitions``.
    """

    key: str | None = None
    partitions: int | None = None

    def with_aggregates(
        self, rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
    ) -> DataFrame:
        window = Window.partitionBy(*keys)
        return rows.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )

    def with_rank(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        id_col: str,
        order_col: str,
        top_n: int,
    ) -> DataFrame:
        ranked_df = rows.withColumn(
            "rank",
            row_number().over(
                Window.partitionBy(*keys).orderBy(desc(order_col), id_col)
            ),
        )
        return ranked_df.withColumn("rank", when(col("rank") <= top_n, col("rank")))

    def with_calendar(
        self, rows: DataFrame, keys: Sequence[str], date_col: str
    ) -> DataFrame:
        # Spark recomputes an unbounded-following frame for every row, so use a descending window for the next date.
        asc_window, desc_window = (
            Window.partitionBy(*keys).orderBy(order("_day")) for order in (asc, desc)
        )
        calendar_cols = {
            "position": dense_rank().over(asc_window),
            "previous_date": F.max(date_col).over(
                asc_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
            "next_date": F.min(date_col).over(
                desc_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
        }
        return (
            rows.withColumn("_day", unix_date(date_col))
            .withColumns(calendar_cols)
            .drop("_day")
        )

    def with_lookup(
        self, rows: DataFrame, lookup: LookupTable, how: str = "inner"
    ) -> DataFrame:
        if lookup.is_broadcast or not self.partitions:
            return join_lookup(rows, lookup.rows, lookup.keys, how)
        joined_df = join_lookup_in_partitions(
            rows, lookup.rows, lookup.keys, self.partitions, how
        )
        return joined_df.repartition(self.partitions, self.key)


@dataclass(frozen=True)
class HugeGroups(GroupOperations):
    """Operations for groups of any size, using map-side aggregation and salted joins.

    ``salts`` is a small broadcast table with the number of salt buckets for each hot key. A row's salt is
    hashed from whichever ``spread_by`` columns are present.
    """

    salts: DataFrame
    spread_by: Sequence[str]

    def with_aggregates(
        self, rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
    ) -> DataFrame:
        group_values_df = rows.groupBy(*keys).agg(
            *[aggregate.alias(name) for name, aggregate in aggregates.items()]
        )
        return self._attach_salted(rows, group_values_df, keys)

    def with_rank(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        id_col: str,
        order_col: str,
        top_n: int,
    ) -> DataFrame:
        top_n_df = get_top_n_per_key(rows, keys, [desc(order_col), asc(id_col)], top_n)
        return join_lookup(
            rows, top_n_df.select(*keys, id_col, "rank"), [*keys, id_col], "left"
        )

    def with_calendar(
        self, rows: DataFrame, keys: Sequence[str], date_col: str
    ) -> DataFrame:
        calendar_df = SmallGroups().with_calendar(
            rows.select(*keys, date_col).distinct(), keys, date_col
        )
        return self._attach_salted(rows, calendar_df, [*keys, date_col])

    def with_lookup(
        self, rows: DataFrame, lookup: LookupTable, how: str = "inner"
    ) -> DataFrame:
        return join_lookup(rows, lookup.rows, lookup.keys, how)

    def _attach_salted(
        self, rows: DataFrame, group_values_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        key = self.salts.columns[0]
        salt_counts_df = broadcast(self.salts.toDF(key, "_pieces"))
        salt_count = col("_pieces")
        salt = pmod(
            xxhash64(*[name for name in self.spread_by if name in rows.columns]),
            salt_count,
        )
        salted_df = join_lookup(rows, salt_counts_df, [key]).withColumn("_piece", salt)
        replicated_df = join_lookup(group_values_df, salt_counts_df, [key]).withColumn(
            "_piece", explode(sequence(lit(0), salt_count - 1))
        )
        return join_lookup(
            salted_df, replicated_df.drop("_pieces"), [*keys, "_piece"]
        ).drop("_piece", "_pieces")


def split_hot_keys(
    rows: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    transform: Callable[[DataFrame, GroupOperations], DataFrame],
) -> DataFrame:
    """Apply ``transform`` separately to the regular and hot keys of ``rows``, and union the results.

    ``transform`` must process each key independently. ``salt_cols`` are columns that distinguish rows within a group.
    """
    sizes, [total] = checkpoint_with_metrics(rows.groupBy(key).count(), F.sum("count"))
    num_partitions = estimate_partition_count(rows.sparkSession, total or 0)
    salt_counts = _get_hot_key_salt_counts(sizes, total, num_partitions)

    def process_regular_keys(df: DataFrame) -> DataFrame:
        partitioned_df = (
            df.repartition(num_partitions, key)
            if num_partitions
            else df.repartition(key)
        )
        return transform(partitioned_df, SmallGroups(key, num_partitions))

    hot_keys = salt_counts.column(key).to_pylist()
    if not hot_keys:
        return process_regular_keys(rows)
    is_hot = col(key).isin(hot_keys) | (isnull(key) & (None in hot_keys))
    hot_key_ops = HugeGroups(rows.sparkSession.createDataFrame(salt_counts), salt_cols)
    return process_regular_keys(rows.filter(~is_hot.eqNullSafe(True))).unionByName(
        transform(rows.filter(is_hot), hot_key_ops)
    )


def estimate_partition_count(spark: SparkSession, row_count: int) -> int | None:
    """Return a partition count rounded up to a multiple of the core count, or None if the rows fit in one task."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores * math.ceil(row_count / ROWS_PER_TASK / cores)
        if row_count > ROWS_PER_TASK
        else None
    )


def _get_hot_key_salt_counts(
    sizes: DataFrame, total: int | None, num_partitions: int | None
) -> pa.Table:
    """Return the keys that would each fill over half of an average shuffle partition, with their salt bucket counts.

    The result is bounded, since there can be at most two such keys per partition.
    """
    key = sizes.columns[0]
    num_half_partitions = 2 * max(
        int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        num_partitions or 0,
    )
    top_keys = (
        sizes.filter(col("count") >= MIN_HOT_ROWS)
        .orderBy(desc("count"))
        .limit(num_half_partitions)
        .toArrow()
    )
    load_factors = [
        size * num_half_partitions / total
        for size in top_keys.column("count").to_pylist()
    ]
    salt_counts = [
        math.ceil(load * _SALTS_PER_HALF_PARTITION) for load in load_factors if load > 1
    ]
    return pa.table(
        {key: top_keys.column(key)[: len(salt_counts)], "pieces": salt_counts}
    )
