"""Point-in-time restore of the raw zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, max_by, nvl

from foliomill.functions.columns import named
from foliomill.functions.times import timestamp_ntz_literal
from foliomill.operators.groups import join_lookup, broadcast_if_small
from foliomill.sinks.partitioned import make_day_partitioned_folder
from foliomill.sources.raw_zone import FETCHED_AT_COLUMN


def get_zone_as_of(versioned_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows from each file's latest write at or before ``as_of``.

    ``is_stale`` flags files in which an older fetch arrived out of order and overwrote a newer one.
    """
    history_df = versioned_df.filter(col("arrived_at") <= timestamp_ntz_literal(as_of))
    arrived_at = col("arrived_at")
    fetched_at = col(FETCHED_AT_COLUMN)
    writes_df = history_df.groupBy("source_key", arrived_at).agg(
        F.min(fetched_at).alias("oldest"), F.max(fetched_at).alias("newest")
    )
    file_stats_df = writes_df.groupBy("source_key").agg(
        ((count("*") > 1) | (F.min("oldest") < F.max("newest"))).alias(
            "was_overwritten"
        ),
        F.max(arrived_at).alias("last_arrival"),
        max_by("newest", arrived_at).alias("last_fetch"),
        (F.max("newest") > max_by("newest", arrived_at)).alias("is_stale"),
    )
    # Most files were written only once and can be excluded from the lookup table.
    overwritten_df = broadcast_if_small(file_stats_df.filter("was_overwritten"))
    is_last_write = (arrived_at == col("last_arrival")) & (
        fetched_at == col("last_fetch")
    )
    snapshot_df = join_lookup(
        history_df, overwritten_df, ["source_key"], "left"
    ).filter(isnull("was_overwritten") | is_last_write)
    return snapshot_df.select(
        *map(named, versioned_df.columns), nvl("is_stale", lit(False)).alias("is_stale")
    )


def restore_zone(
    versioned_df: DataFrame, as_of: datetime, target_dir: str
) -> DataFrame:
    """Write the :func:`get_zone_as_of` snapshot to ``target_dir``, partitioned by date, and read it back.

    The target must not already contain date partitions.
    """
    target = make_day_partitioned_folder(versioned_df, target_dir)
    if target.partitions():
        raise FileExistsError(f"{target_dir} already holds day folders")
    snapshot_df = get_zone_as_of(versioned_df, as_of)
    target.append(snapshot_df)
    return target.read(snapshot_df.schema)
