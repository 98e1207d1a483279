"""Forward as-of joins on a single timeline, such as matching files to the next run that processes them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    sequence,
    struct,
)

from foliomill.functions.times import HOUR, time_bucket_index
from foliomill.operators.groups import join_lookup, broadcast_if_small
from foliomill.operators.ordered import with_running_minima, with_neighbours
from foliomill.workspace import checkpoint_dataframe

MAX_BROADCAST_ROWS = 200_000
MAX_PROBES_PER_ROW = 64


def join_next_event(
    df: DataFrame,
    row_time: str,
    events: DataFrame,
    event_time: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join each row to the earliest event at or after its timestamp. Event columns are null if there is none.

    Both timestamps are wall-clock times, and event timestamps must be unique. The strategy is chosen from statistics
    on the events: a short, sparse timeline is broadcast to avoid shuffling ``df``. Otherwise the events are merged
    with the distinct timestamps of ``df`` in a range-partitioned scan.
    """
    events = checkpoint_dataframe(events)
    hourly_counts = events.groupBy(
        time_bucket_index(col(event_time), HOUR).alias("hour")
    ).count()
    first_hour, lookup_rows, max_events_per_hour = hourly_counts.agg(
        F.min("hour"), F.sum("count") + F.max("hour") - F.min("hour"), F.max("count")
    ).first()
    if (
        first_hour is not None
        and lookup_rows <= max_broadcast_rows
        and max_events_per_hour <= MAX_PROBES_PER_ROW
    ):
        return _look_up(df, row_time, events, event_time, first_hour)
    return _join_next_event_by_scan(df, row_time, events, event_time)


def _look_up(
    df: DataFrame, row_time: str, events: DataFrame, event_time: str, first_hour: int
) -> DataFrame:
    """Explode each event into every hourly bucket since the previous event, then broadcast join on the bucket."""
    row_ts = col(row_time)
    event_ts = col(event_time)
    prev_event_ts = col("_after")
    intervals = with_neighbours(events, event_time).select(
        event_ts, col("previous").alias("_after")
    )
    hours = sequence(
        time_bucket_index(coalesce(prev_event_ts, event_ts), HOUR),
        time_bucket_index(event_ts, HOUR),
    )
    lookup = events.join(intervals, event_time).withColumn("_hour", explode(hours))

    same_hour = greatest(time_bucket_index(row_ts, HOUR), lit(first_hour)) == col(
        "_hour"
    )
    in_interval = (row_ts <= event_ts) & (
        prev_event_ts.isNull() | (row_ts > prev_event_ts)
    )
    return df.join(broadcast(lookup), same_hour & in_interval, "left").drop(
        "_after", "_hour"
    )


def _join_next_event_by_scan(
    df: DataFrame, row_time: str, events: DataFrame, event_time: str
) -> DataFrame:
    """Find each row's next event with a running minimum over event and row timestamps in descending order."""
    event = struct(event_time, *[name for name in events.columns if name != event_time])
    timeline = events.select(
        col(event_time).alias(row_time), event.alias("_event")
    ).unionByName(df.select(row_time).dropna().distinct(), allowMissingColumns=True)
    is_row = col("_event").isNull()
    scanned = with_running_minima(
        timeline, [], [desc(row_time), is_row.asc()], {"_next": col("_event")}
    )
    return join_lookup(
        df,
        broadcast_if_small(scanned.filter(is_row).select(row_time, "_next.*")),
        [row_time],
        "left",
    )
