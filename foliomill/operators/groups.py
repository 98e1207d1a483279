"""Skew-tolerant joins and per-key aggregations that avoid sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    count,
    explode,
    lit,
    nvl,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from foliomill.functions.columns import named
from foliomill.workspace import checkpoint_with_metrics

MAX_BROADCAST_BYTES = 32 * 2**20


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, using null-safe equality.

    An aggregation followed by this join replaces a window over a potentially huge group. Adaptive query execution
    splits a hot key across tasks, but only if both sides come directly from a shuffle and nothing downstream
    depends on the join's partitioning. A null-safe join hashes its keys differently from any aggregation,
    so both conditions always hold.
    """
    aliases = {key: f"_key_{position}" for position, key in enumerate(keys)}
    condition = [named(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_lookup_in_partitions(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    num_partitions: int,
    how: str = "inner",
) -> DataFrame:
    """Join like :func:`join_lookup`, but with a fixed number of partitions. Intended for data without key skew."""

    def repartition_by_key(df: DataFrame) -> DataFrame:
        # Struct equality treats null fields as equal, and a plain equi-join can reuse this partitioning.
        return (
            df.withColumn("_key", struct(*map(named, keys)))
            .drop(*keys)
            .repartition(num_partitions, "_key")
        )

    joined = repartition_by_key(rows).join(repartition_by_key(lookup), "_key", how)
    columns = dict.fromkeys([*rows.columns, *joined.columns[1:]])
    return joined.select(
        [
            F.col("_key")[name].alias(name) if name in keys else named(name)
            for name in columns
        ]
    )


@dataclass(frozen=True)
class LookupTable:
    """A table with one row per distinct combination of ``keys``."""

    rows: DataFrame
    keys: Sequence[str]
    is_broadcast: bool = False

    @classmethod
    def computed(cls, rows: DataFrame, keys: Sequence[str]) -> LookupTable:
        """Materialise ``rows`` as a lookup table, with a broadcast hint as in :func:`broadcast_if_small`."""
        materialised, is_small = _materialise_for_join(rows)
        return cls(materialised, keys, is_small)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame with a flat schema, and add a broadcast hint if its measured size is small enough.

    Adaptive query execution makes the same choice, but only after shuffling the other side of the join.
    """
    return _materialise_for_join(rows)[0]


def _materialise_for_join(rows: DataFrame) -> tuple[DataFrame, bool]:
    varlen_cols = [
        named(name) for name, dtype in rows.dtypes if dtype in ("string", "binary")
    ]
    row_bytes = sum(
        (nvl(octet_length(col), lit(0)) for col in varlen_cols),
        lit(8 * (len(rows.columns) + 2)),
    )
    materialised, [total_bytes] = checkpoint_with_metrics(rows, F.sum(row_bytes))
    is_small = (total_bytes or 0) <= MAX_BROADCAST_BYTES
    return broadcast(materialised) if is_small else materialised, is_small


def get_max_row_per_key(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the last row per key when ordered by ``columns``, with nulls first."""
    return (
        rows.groupBy(*keys)
        .agg(F.max(struct(*columns)).alias("_best"))
        .select(*keys, "_best.*")
    )


def get_mode_per_key(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the most frequent combination of ``columns`` per key, breaking ties by the smallest value."""
    negated_counts = rows.groupBy(*keys, *columns).agg((-count("*")).alias("_rarity"))
    modes = negated_counts.groupBy(*keys).agg(
        F.min(struct("_rarity", *columns)).alias("_best")
    )
    return modes.select(*keys, "_best.*").drop("_rarity")


def get_top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows per key according to ``order_by``, ranked from 1.

    Spark pushes the ``row_number`` limit below the shuffle, so each task shuffles at most ``n`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank, row_number).filter(F.col(rank) <= n)


def salted_block_join(
    left: DataFrame, right: DataFrame, key: str, block_rows: int = 1000
) -> DataFrame:
    """Run a salted many-to-many join that balances its output, as well as its input, across tasks.

    The left rows of each key are salted into blocks of about ``block_rows``, and the right rows are replicated for
    each block. Rare keys have a single block and incur no replication.
    """
    block_counts = left.groupBy(key).agg(ceil(count("*") / block_rows).alias("_blocks"))
    salt = pmod(xxhash64(*left.columns), F.col("_blocks"))
    all_salts = explode(sequence(lit(0), F.col("_blocks") - 1))
    salted = (
        join_lookup(left, block_counts, [key])
        .withColumn("_block", salt)
        .drop("_blocks")
    )
    replicated = (
        join_lookup(right, block_counts, [key])
        .withColumn("_block", all_salts)
        .drop("_blocks")
    )
    return salted.join(replicated, [key, "_block"]).drop("_block")
