"""Changes in index membership and weights between consecutive portfolios."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)

from foliomill.analytics.portfolios import PORTFOLIO_KEYS, members, apply_per_index
from foliomill.functions.classes import WEIGHT_CLASSES
from foliomill.functions.times import month_start
from foliomill.operators.skew import GroupOperations
from foliomill.sources.raw_zone import PARTITION_DATE_COLUMN


def _member_window() -> WindowSpec:
    return Window.partitionBy("index_code", "cod").orderBy(PARTITION_DATE_COLUMN)


def _sequence_members(raw: DataFrame, groups: GroupOperations) -> DataFrame:
    """Return members with their portfolio's sequence number among the index's non-empty portfolios.

    ``was_member`` and ``remains`` flag membership in the previous and next portfolio. Both use a window over the
    member's own history, which avoids a self-join.
    """
    window = _member_window()
    position = col("position")
    return groups.with_calendar(
        members(raw, groups), ["index_code"], PARTITION_DATE_COLUMN
    ).withColumns(
        {
            "was_member": lag(position).over(window).eqNullSafe(position - 1),
            "remains": lead(position).over(window).eqNullSafe(position + 1),
            "last_weight": lag("weight").over(window),
        }
    )


def _compute_membership_changes(raw: DataFrame, groups: GroupOperations) -> DataFrame:
    """Label codes as ``entered``, ``stayed`` or ``exited`` between consecutive portfolios, using the later date."""
    sequenced_members = _sequence_members(raw, groups)
    entry_or_stay_event = struct(
        PARTITION_DATE_COLUMN,
        "previous_date",
        when(col("was_member"), "stayed").otherwise("entered").alias("change_kind"),
        when(col("was_member"), col("last_weight")).alias("weight_before"),
        col("weight").alias("weight_after"),
    )
    exit_event = struct(
        col("next_date").alias(PARTITION_DATE_COLUMN),
        col(PARTITION_DATE_COLUMN).alias("previous_date"),
        lit("exited").alias("change_kind"),
        col("weight").alias("weight_before"),
        lit(None).cast("double").alias("weight_after"),
    )
    events = array(
        when(isnotnull("previous_date"), entry_or_stay_event),
        when(isnotnull("next_date") & ~col("remains"), exit_event),
    )
    exploded = sequenced_members.select(
        "index_code", "cod", explode(events).alias("move")
    ).filter(isnotnull("move"))
    return exploded.select("index_code", "cod", "move.*")


def find_entries_and_exits(raw: DataFrame) -> DataFrame:
    """Find codes that entered or exited an index, with their weight on entry or just before exit."""
    weight = coalesce("weight_after", "weight_before").alias("weight")
    changes = apply_per_index(raw, _compute_membership_changes).filter(
        col("change_kind") != "stayed"
    )
    return changes.select(
        *PORTFOLIO_KEYS, "cod", "change_kind", "previous_date", weight
    )


def compute_monthly_class_transitions(raw: DataFrame) -> DataFrame:
    """Count monthly weight-class transitions of retained members, with each count's share of its source class."""
    counts = (
        apply_per_index(raw, _sequence_members)
        .filter("was_member")
        .groupBy(
            month_start(PARTITION_DATE_COLUMN),
            WEIGHT_CLASSES.label(col("last_weight")).alias("from_class"),
            WEIGHT_CLASSES.label(col("weight")).alias("to_class"),
        )
        .agg(count("*").alias("moves"))
    )
    source_class_total = F.sum("moves").over(
        Window.partitionBy("month_start", "from_class")
    )
    return counts.withColumn("move_share", col("moves") / source_class_total)


def compute_monthly_turnover(raw: DataFrame) -> DataFrame:
    """Compute one-way turnover per index and month: half the sum of absolute weight changes."""
    changes = apply_per_index(raw, _compute_membership_changes).fillna(
        0.0, ["weight_before", "weight_after"]
    )
    abs_change = F.abs(col("weight_after") - col("weight_before"))
    daily_turnover = changes.groupBy(*PORTFOLIO_KEYS).agg(
        (F.sum(abs_change) / 2).alias("turnover")
    )
    return daily_turnover.groupBy("index_code", month_start(PARTITION_DATE_COLUMN)).agg(
        count("*").alias("pair_count"),
        F.sum("turnover").alias("turnover_total"),
        F.max("turnover").alias("turnover_max"),
    )


def compute_membership_periods(raw: DataFrame) -> DataFrame:
    """Compute each code's continuous membership periods per index. Days without a portfolio do not end a period."""
    return apply_per_index(raw, _compute_membership_periods)


def _compute_membership_periods(raw: DataFrame, groups: GroupOperations) -> DataFrame:
    # Gaps and islands: the count of missed portfolios is constant within a period and increases between periods.
    missed_count = col("position") - row_number().over(_member_window())
    return (
        _sequence_members(raw, groups)
        .withColumn("missed", missed_count)
        .groupBy("index_code", "cod", "missed")
        .agg(
            F.min(PARTITION_DATE_COLUMN).alias("first_day"),
            F.max(PARTITION_DATE_COLUMN).alias("last_day"),
            count("*").alias("portfolio_count"),
            avg("weight").alias("mean_weight"),
            bool_or(isnull("next_date")).alias("is_open"),
        )
        .drop("missed")
    )


def compute_weight_history(raw: DataFrame) -> DataFrame:
    """Return each member's weight, its change since the previous observation and its 30-calendar-day rolling mean."""
    return apply_per_index(raw, _compute_weight_history)


def _compute_weight_history(raw: DataFrame, groups: GroupOperations) -> DataFrame:
    window = Window.partitionBy("index_code", "cod").orderBy("day_number")
    with_day_number = members(raw, groups).withColumn(
        "day_number", unix_date(PARTITION_DATE_COLUMN)
    )
    return with_day_number.select(
        *PORTFOLIO_KEYS,
        "cod",
        "weight",
        (col("day_number") - lag("day_number").over(window)).alias(
            "days_since_previous"
        ),
        (col("weight") - lag("weight").over(window)).alias("weight_change"),
        avg("weight").over(window.rangeBetween(-29, 0)).alias("mean_30d"),
    )
