"""Anomaly detection for landed files, using a baseline profile per index.

The baseline uses the median and interquartile range (IQR), so it is robust to bad files in the history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    isnull,
    least,
    lit,
    nvl,
    percentile_approx,
    when,
    zip_with,
)

from foliomill.analytics.portfolios import PORTFOLIO_KEYS, VERSION_KEYS, apply_per_index
from foliomill.functions.numbers import finite_or_null, weight_from_text
from foliomill.learning.outcome import TrainingResult, report_training_result
from foliomill.operators.groups import join_lookup
from foliomill.operators.skew import GroupOperations
from foliomill.sources.raw_zone import PARTITION_DATE_COLUMN, FETCHED_AT_COLUMN
from foliomill.workspace import checkpoint_dataframe

ANOMALY_THRESHOLD = 5.0

_LOOKBACK_LAGS = (1, 2)
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class Signal:
    """A file-level metric used for anomaly scoring.

    Most indices have zero variance, so the spread is floored at ``min_spread`` and at ``min_share`` of the
    median. ``comparable`` signals have the same meaning across indices, so the global baseline is blended
    into each index's profile with the weight of one file. This matters for indices with little history.
    """

    name: str
    min_spread: float
    min_share: float
    comparable: bool


SIGNALS = (
    Signal("row_count", min_spread=0.3, min_share=0.04, comparable=False),
    Signal("weight_total", min_spread=1.0, min_share=0.0, comparable=True),
    Signal("top_weight", min_spread=0.5, min_share=0.1, comparable=False),
    Signal("turnover", min_spread=5.0, min_share=0.0, comparable=True),
)


def train_anomaly_model(
    raw: DataFrame, model_dir: str, threshold: float = ANOMALY_THRESHOLD
) -> TrainingResult:
    """Build a baseline profile per index, save the profiles as a table in ``model_dir``, and score every file."""
    file_signals = checkpoint_dataframe(compute_file_signals(raw))
    _build_profiles(file_signals).write.parquet(model_dir)
    scored_df = _score(
        file_signals, raw.sparkSession.read.parquet(model_dir), threshold
    )
    anomaly_rate = scored_df.agg(avg(col("is_abnormal").cast("int"))).first()[0]
    return report_training_result(
        "file profiles", scored_df, {"abnormal_share": anomaly_rate}
    )


def score_files(
    raw: DataFrame, model_dir: str, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score files against saved profiles. Include the two preceding days in ``raw`` so turnover can be computed."""
    return _score(
        compute_file_signals(raw), raw.sparkSession.read.parquet(model_dir), threshold
    )


def compute_file_signals(raw: DataFrame) -> DataFrame:
    """Compute the row count, total weight, largest security weight and turnover of each file version.

    Turnover is the weight change relative to the more similar of the index's two previous portfolios. Comparing
    against two avoids a false positive on a valid file that follows a corrupt one.
    """
    return apply_per_index(raw, _compute_file_signals)


def _compute_file_signals(raw: DataFrame, groups: GroupOperations) -> DataFrame:
    def get_lagged_value(column_name: str, lag: int, *partition_keys: str) -> Column:
        """Return the column's value in the latest fetch of the portfolio ``lag`` positions earlier."""
        lag_window = (
            Window.partitionBy(*partition_keys)
            .orderBy("position")
            .rangeBetween(-lag, -lag)
        )
        return F.max(when(col("is_latest"), col(column_name))).over(lag_window)

    weight = greatest(finite_or_null(weight_from_text(col("part"))), lit(0.0))
    holdings = raw.groupBy(*VERSION_KEYS, "cod").agg(
        count("*").alias("rows"), F.sum(weight).alias("weight")
    )
    holdings = groups.with_aggregates(
        holdings, PORTFOLIO_KEYS, {"last_fetch": F.max(FETCHED_AT_COLUMN)}
    )
    holdings = groups.with_calendar(holdings, ["index_code"], PARTITION_DATE_COLUMN)
    holdings = holdings.withColumn(
        "is_latest", col(FETCHED_AT_COLUMN) == col("last_fetch")
    )

    retained_weights = {
        f"kept_{lag}": least(
            "weight",
            nvl(get_lagged_value("weight", lag, "index_code", "cod"), lit(0.0)),
        )
        for lag in _LOOKBACK_LAGS
    }
    file_stats = (
        holdings.withColumns(retained_weights)
        .groupBy(*VERSION_KEYS, "position", "is_latest")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("weight").alias("weight_total"),
            F.max("weight").alias("top_weight"),
            *[F.sum(name).alias(name) for name in retained_weights],
        )
    )
    turnovers = [
        (col("weight_total") + get_lagged_value("weight_total", lag, "index_code")) / 2
        - col(f"kept_{lag}")
        for lag in _LOOKBACK_LAGS
    ]
    turnover = F.round(least(*turnovers), 9).alias("turnover")
    return file_stats.select(
        *VERSION_KEYS, "row_count", "weight_total", "top_weight", turnover
    )


def _build_profiles(file_signals: DataFrame) -> DataFrame:
    """Compute each signal's quartiles per index, plus a global profile with a null ``index_code``."""
    quartiles = [
        percentile_approx(s.name, [0.25, 0.5, 0.75], 1000).alias(f"{s.name}_quartiles")
        for s in SIGNALS
    ]
    aggregations = [count("*").alias("files_seen"), *quartiles]
    # Quantile sketches grow with every merge, so coalesce to send the final task only one sketch per core.
    global_profile = (
        file_signals.coalesce(file_signals.sparkSession.sparkContext.defaultParallelism)
        .agg(*aggregations)
        .filter("files_seen > 0")
    )
    return (
        file_signals.groupBy("index_code")
        .agg(*aggregations)
        .unionByName(global_profile, allowMissingColumns=True)
    )


def _robust_z_score(signal: Signal, quartiles: Column) -> Column:
    q1 = quartiles[0]
    median = quartiles[1]
    q3 = quartiles[2]
    spread = greatest(
        (q3 - q1) / _NORMAL_IQR, median * signal.min_share, lit(signal.min_spread)
    )
    return (col(signal.name) - median) / spread


def _score(file_signals: DataFrame, profiles: DataFrame, threshold: float) -> DataFrame:
    """Add ``anomaly_score``, the largest absolute robust z-score, and list the signals exceeding ``threshold``.

    ``files_seen`` is the number of historical files in the index's profile.
    """
    global_profile = profiles.filter(isnull("index_code")).first()
    files_seen = nvl("files_seen", lit(0))
    z_scores = {}
    for signal in SIGNALS:
        column_name = f"{signal.name}_quartiles"
        quartiles = col(column_name)
        if signal.comparable and global_profile and global_profile[column_name]:
            global_quartiles = lit(global_profile[column_name])
            blended_quartiles = zip_with(
                quartiles,
                global_quartiles,
                lambda index_q, global_q: (index_q * files_seen + global_q)
                / (files_seen + 1),
            )
            quartiles = coalesce(blended_quartiles, global_quartiles)
        z_scores[signal.name] = _robust_z_score(signal, quartiles)
    reasons = [
        when(z_score > threshold, f"high_{name}").when(
            z_score < -threshold, f"low_{name}"
        )
        for name, z_score in z_scores.items()
    ]
    score = greatest(*map(F.abs, z_scores.values()), lit(0.0))
    return join_lookup(file_signals, profiles, ["index_code"], "left").select(
        *file_signals.columns,
        files_seen.alias("files_seen"),
        score.alias("anomaly_score"),
        (score > threshold).alias("is_abnormal"),
        concat_ws(",", *reasons).alias("reasons"),
    )
