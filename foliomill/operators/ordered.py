"""Running aggregates over ordered data that is too large for a single task.

Rows are range-partitioned into consecutive slices. A window computes the running aggregate within each slice,
which is then combined with the aggregate carried over from all preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    least,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from foliomill.operators.groups import join_lookup
from foliomill.workspace import checkpoint_dataframe

_SLICE_COLUMN = "_slice"


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a per-key running sum of each value, including the current row. ``order_by`` must have no ties."""
    return _with_running_aggregate(
        df,
        keys,
        order_by,
        values,
        F.sum,
        lambda x, carry: coalesce(x + carry, x, carry),
    )


def with_running_minima(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a per-key running minimum of each value, including the current row. ``order_by`` must have no ties."""
    return _with_running_aggregate(df, keys, order_by, values, F.min, least)


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    values: Mapping[str, Column],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint the slices to ensure that both passes see the same ones.
    range_partitioned = df.withColumns(dict(values)).repartitionByRange(
        *keys, *order_by
    )
    sliced = checkpoint_dataframe(
        range_partitioned.withColumn(_SLICE_COLUMN, spark_partition_id())
    )
    slice_keys = [*keys, _SLICE_COLUMN]
    carry_cols = {name: f"_carry_{name}" for name in values}

    preceding = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = sliced.groupBy(*slice_keys).agg(
        *[aggregate(name).alias(name) for name in values]
    )
    carries = totals.select(
        *slice_keys,
        *[aggregate(name).over(preceding).alias(carry_cols[name]) for name in values],
    )
    # Only a slice's first key can appear in earlier slices, so this broadcasts at most one row per shuffle partition.
    carries = broadcast(carries.dropna(how="all", subset=list(carry_cols.values())))

    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    results = {
        name: combine(aggregate(name).over(running_window), col(carry_cols[name]))
        for name in values
    }
    # Partition by slice id directly: the window's hash partitioning would give some tasks several slices, others none.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_slice = sliced.repartitionById(num_partitions, col(_SLICE_COLUMN))
    return (
        join_lookup(by_slice, carries, slice_keys, "left")
        .withColumns(results)
        .drop(_SLICE_COLUMN, *carry_cols.values())
    )


def build_calendar(df: DataFrame, day_column: str) -> DataFrame:
    """Apply :func:`with_neighbours` to the days in ``df``. With one row per day, the result is safe to broadcast."""
    return broadcast(with_neighbours(df, day_column))


def with_neighbours(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of ``column`` with their sorted ``position`` and ``previous`` and ``next`` values.

    All values are collected into a single row, so their cardinality must be bounded, as with calendar days.
    """
    sorted_values = (
        df.select(column)
        .distinct()
        .agg(sort_array(collect_list(column)).alias("points"))
    )

    def build_neighbour_struct(value: Column, position: Column) -> Column:
        return struct(
            value.alias(column),
            position.alias("position"),
            get("points", position - 1).alias("previous"),
            get("points", position + 1).alias("next"),
        )

    return sorted_values.select(inline(transform("points", build_neighbour_struct)))
