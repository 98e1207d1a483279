"""Tests for skew, running sum, as-of join, graph and set similarity operators against brute-force results."""

from __future__ import annotations

from datetime import timedelta
from itertools import accumulate, combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from foliomill.operators import groups, skew
from foliomill.operators.as_of import join_next_event
from foliomill.operators.components import find_connected_components
from foliomill.operators.ordered import with_running_sums
from foliomill.operators.set_similarity import find_similar_sets
from foliomill.session import using_settings
from tests.building import at, make_date, make_df
from tests.comparing import assert_rows_equal, plan_of

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so that small inputs still exercise cross-partition logic."""
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.parametrize("salted", [False, True])
def test_salted_and_unsalted_strategies_return_same_results(spark, salted):
    salts_df = make_df(spark, "key string, pieces int", [("g", 5), (None, 2)])
    strategy = skew.HugeGroups(salts_df, ["name"]) if salted else skew.SmallGroups()
    rows = [
        ("g", "a", 1, make_date(1)),
        ("g", "b", 5, make_date(1)),
        ("g", "c", 5, make_date(4)),
        (None, "a", 2, make_date(2)),
    ]
    df = make_df(spark, "key string, name string, value int, day date", rows)
    df = strategy.with_aggregates(df, ["key"], {"total": F.sum("value")})
    df = strategy.with_calendar(
        strategy.with_rank(df, ["key"], "name", "value", 2), ["key"], "day"
    )
    expected_values = [
        (11, None, 1, None, make_date(4)),
        (11, 1, 1, None, make_date(4)),
        (11, 2, 2, make_date(1), None),
        (2, 1, 1, None, None),
    ]
    assert_rows_equal(df, [row + values for row, values in zip(rows, expected_values)])


@pytest.mark.parametrize("hot", ["hot", None])
def test_salts_only_hot_keys_and_preserves_all_rows(spark, monkeypatch, hot):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    regular_keys = [key for key in ("hot", None, *map(str, range(40))) if key != hot]
    skewed_df = make_df(
        spark, "key string", [(hot,)] * 300 + [(key,) for key in regular_keys] * 15
    )
    tagged_df = skew.split_hot_keys(
        skewed_df,
        "key",
        [],
        lambda df, strategy: df.withColumn("way", lit(type(strategy).__name__)),
    )
    expected = [
        (hot, "HugeGroups", 300),
        *[(key, "SmallGroups", 15) for key in regular_keys],
    ]
    assert_rows_equal(tagged_df.groupBy("key", "way").count(), expected)


def make_null_skewed_df(spark):
    return spark.range(0, 90_000, 1, 10).withColumn(
        "key", when(col("id") % 3 > 0, col("id") % 500)
    )


def assert_balanced_partitions(df):
    partition_sizes = (
        df.withColumn("task", spark_partition_id())
        .toArrow()
        .to_pandas()
        .groupby("task")
        .size()
    )
    assert partition_sizes.sum() == 90_000 and partition_sizes.max() < 9_000


def test_hot_key_is_salted_without_aqe(spark):
    def with_total(df, strategy):
        return strategy.with_aggregates(df, ["key"], {"total": F.sum("id")})

    with using_settings(
        spark, {**SHUFFLE_JOIN_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        assert_balanced_partitions(
            skew.split_hot_keys(make_null_skewed_df(spark), "key", ["id"], with_total)
        )


def test_aqe_splits_skewed_join_with_aggregate(spark):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = make_null_skewed_df(spark)
    with using_settings(spark, {**SHUFFLE_JOIN_CONF, **skew_join_conf}):
        assert_balanced_partitions(
            groups.join_lookup(df, df.groupBy("key").count(), ["key"])
        )


def test_broadcasts_only_when_measured_size_is_within_limit(spark, monkeypatch):
    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", 1000)
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for text, is_small in (("short", True), ("long" * 300, False)):
            lookup_df = groups.broadcast_if_small(
                make_df(spark, "id bigint, text string", [(1, text), (2, None)])
            )
            assert (
                "Broadcast" in plan_of(spark.range(5).join(lookup_df, "id"))
            ) == is_small


def test_salted_block_join_returns_each_pair_once(spark):
    left_rows = [("hot" if i % 3 else str(i), i) for i in range(60)]
    right_rows = [("hot", 0), ("hot", 1), ("3", 2), ("absent", 3)]
    dfs = make_df(spark, "key string, a int", left_rows), make_df(
        spark, "key string, b int", right_rows
    )
    expected = [
        (left_key, a, b)
        for left_key, a in left_rows
        for right_key, b in right_rows
        if left_key == right_key
    ]
    assert_rows_equal(groups.salted_block_join(*dfs, "key", block_rows=7), expected)


def test_mode_breaks_ties_by_smallest_value(spark):
    rows = [(1, "b"), (1, "b"), (1, "a"), (2, "\U0001f600"), (2, "Ａ"), (None, "x")]
    mode_df = groups.get_mode_per_key(
        make_df(spark, "key int, value string", rows), ["key"], ["value"]
    )
    assert_rows_equal(mode_df, [(1, "b"), (2, "Ａ"), (None, "x")])


def test_running_sums_accumulate_across_partitions(spark):
    rng = Random(3)
    series = {
        key: [rng.randrange(-5, 9) for _ in range(size)]
        for key, size in (("a", 3), (None, 90), ("z", 200))
    }
    rows = [
        (key, step, value)
        for key, values in series.items()
        for step, value in enumerate(values)
    ]
    df = make_df(spark, "key string, step int, value int", rng.sample(rows, len(rows)))
    sums_df = with_running_sums(
        df, ["key"], [col("step")], {"so_far": col("value")}
    ).drop("value")
    assert_rows_equal(
        sums_df,
        [
            (key, *pair)
            for key, values in series.items()
            for pair in enumerate(accumulate(values))
        ],
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 10_000])
@pytest.mark.parametrize("event_count", [0, 1, 40])
def test_as_of_join_matches_first_event_at_or_after_timestamp(
    spark, max_broadcast_rows, event_count
):
    rng = Random(4)
    timestamps = [
        at(1) + timedelta(minutes=20 * step, microseconds=offset)
        for step in range(150)
        for offset in (-1, 0)
    ]
    event_times = sorted(rng.sample(timestamps[30:-30], event_count))
    arrivals_df = make_df(
        spark,
        "arrived timestamp_ntz",
        [(ts,) for ts in [None, *timestamps, *timestamps[:5]]],
    )
    events_df = make_df(
        spark,
        "started timestamp_ntz, run int",
        [(ts, i) for i, ts in enumerate(event_times)],
    )
    joined_df = join_next_event(
        arrivals_df, "arrived", events_df, "started", max_broadcast_rows
    ).select("arrived", "run")
    expected = [
        (ts, next((i for i, start in enumerate(event_times) if start >= ts), None))
        for ts in timestamps
    ]
    assert_rows_equal(joined_df, [(None, None), *expected, *expected[:5]])


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    nodes = Random(5).sample(range(1000), 330)
    chain = nodes[:200]
    star = nodes[200:300]
    cycle = nodes[300:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star],
        *zip(cycle, cycle[1:] + cycle[:1]),
    ] * 2
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert_rows_equal(
        find_connected_components(make_df(spark, "a int, b int", edges)), expected
    )


@pytest.mark.parametrize("threshold", [0.25, 0.5, 1.0])
def test_finds_all_similar_sets_despite_high_frequency_item(spark, threshold):
    rng = Random(6)
    sets = {
        f"s{i:02}": {0, *rng.sample(range(1, 25), rng.randrange(12))} for i in range(70)
    }
    sets |= {f"copy{i}": sets["s05"] for i in range(4)} | {
        "wide": set(range(200)),
        "wider": set(range(90, 210)),
    }
    memberships_df = make_df(
        spark,
        "name string, item int",
        [(name, item) for name in sets for item in sets[name]],
    )
    pairs = [
        (a, b, len(x), len(y), len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in _pairs(sets)
    ]
    assert_rows_equal(
        find_similar_sets(memberships_df, threshold),
        [pair for pair in pairs if pair[-1] >= threshold],
    )


def _pairs(sets):
    return combinations(sorted(sets.items()), 2)
