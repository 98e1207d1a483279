"""The refine transformation: aggregate raw rows into one row per run and asset, with date and class columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    date_add,
    datediff,
    dayofweek,
    lit,
    month,
    nullif,
    raise_error,
    unix_seconds,
    year,
)

from foliomill.functions import times
from foliomill.functions.columns import named
from foliomill.operators.dictionary import SortedDictionary
from foliomill.operators.drift import (
    align_to_schema,
    merge_schemas,
    union_with_schema_drift,
)
from foliomill.operators.roles import (
    LANDING_METADATA_COLUMNS,
    ColumnRoles,
    discover_roles,
)
from foliomill.operators.summary import (
    CLASS_COLUMNS,
    MEASURES,
    NO_SEGMENT,
    QUANTITY,
    SEGMENT,
    WEIGHT,
    merge_summaries,
    build_row_summaries,
)

RUN_TIME = "data_processamento"
PARTITION_DATE = "partition_date"
PARTITION_ASSET = "partition_acao"
GENERATIONS = "generations"
MERGE_STATE_COLUMNS = (
    WEIGHT.exact,
    WEIGHT.values,
    QUANTITY.exact,
    QUANTITY.values,
    GENERATIONS,
)

# Start date for dias_desde_inicio_ano, and the offset in days for data_vencimento_estimada.
DAY_COUNT_ORIGIN = date(2025, 1, 1)
DAYS_TO_EXPIRY = 30

# Naming rules for the company and share type columns in the refined table. Each rule maps raw keys to refined
# names in order of precedence, followed by the fallback column and default value used when no key matches.
DESCRIPTIVE_COLUMN_RULES = (
    (
        {"asset": "nome_empresa", "acao": "nome_empresa"},
        "nome_empresa",
        "EMPRESA_PADRAO",
    ),
    ({"type": "tipo_acao", "tipo": "tipo_acao_original"}, "tipo_acao", "TIPO_PADRAO"),
)

# Fallback grouping key and value for a table with no key columns.
DEFAULT_KEY_NAME = "default_group"
DEFAULT_KEY_VALUE = "DEFAULT"


def refine(
    raw: DataFrame | Sequence[DataFrame],
    run_time: datetime | Column | None = None,
    *,
    weight: str | None = None,
    quantity: str | None = None,
    numbers_as_text: bool = False,
    carry: Sequence[str] = (),
    foldable: bool = False,
    segments: SortedDictionary | None = None,
) -> DataFrame:
    """Aggregate raw rows of any schema per asset, and add date and classification columns.

    :param raw: one DataFrame, or several whose columns and types may differ.
    :param run_time: a datetime (UTC if naive; defaults to now), or a ``timestamp`` column of the raw rows,
        in which case each distinct timestamp is refined as a separate run.
    :param weight: overrides the weight column inferred from the column names. Likewise ``quantity``.
    :param numbers_as_text: apply the text parsing rules to numeric columns too. This distorts them (1234.5 as a
        quantity becomes 12345), so use it only to reproduce tables that were built that way.
    :param carry: raw columns whose maximum value is kept with each refined row.
    :param foldable: add the merge state columns required by :func:`merge_refined_days`.
    :param segments: the result of :func:`build_segment_dictionary` for the raw rows. It does not affect the
        output, but avoids a sort when refining many runs.
    """
    raw_dfs = [raw] if isinstance(raw, DataFrame) else list(raw)
    schema = merge_schemas([df.schema for df in raw_dfs])
    if len(raw_dfs) > 1:
        raw_dfs = [align_to_schema(df, schema) for df in raw_dfs]
    roles = discover_roles(schema.names, weight=weight, quantity=quantity)
    if not roles.keys:
        raw_dfs = [
            df.withColumn(DEFAULT_KEY_NAME, lit(DEFAULT_KEY_VALUE)) for df in raw_dfs
        ]
        roles = replace(roles, keys=(DEFAULT_KEY_NAME,))

    # Put the most selective key first so that most sort comparisons short-circuit.
    keys = [roles.partition, RUN_TIME, *roles.keys[1:]]
    passthrough_cols = [
        _as_instant(run_time).alias(RUN_TIME),
        *map(named, roles.keys),
        *map(named, carry),
    ]
    if SEGMENT not in keys:
        segment = (
            col("segment").cast("string")
            if "segment" in schema.names
            else lit(NO_SEGMENT)
        )
        passthrough_cols.append(segment.alias(SEGMENT))
    rows_df = union_with_schema_drift(
        [
            build_row_summaries(df, roles, passthrough_cols, numbers_as_text)
            for df in raw_dfs
        ]
    )

    # Aggregating the segment string forces a sort aggregate. Grouping by it instead allows a hash aggregate.
    keys_with_segment = list(dict.fromkeys([*keys, SEGMENT]))
    max_aggs = _max_aggregates(carry)
    if "segment" not in schema.names or {"segment", SEGMENT} & set(keys):
        summary_df = merge_summaries(rows_df, keys_with_segment, max_aggs)
    elif segments is not None:
        summary_df = segments.decode(
            merge_summaries(segments.encode(rows_df, SEGMENT), keys, max_aggs), SEGMENT
        )
    elif isinstance(run_time, Column):
        # Many runs produce so many groups that a second shuffle would cost more than the sort.
        summary_df = merge_summaries(rows_df, keys, max_aggs)
    else:
        summary_df = merge_summaries(
            merge_summaries(rows_df, keys_with_segment, max_aggs), keys, max_aggs
        )
    return _select_refined_columns(
        summary_df, roles, [*carry, *(MERGE_STATE_COLUMNS if foldable else ())]
    )


def refine_input(raw: DataFrame) -> DataFrame:
    """Select only the columns :func:`refine` depends on, for readers that do not support column pruning."""
    names = [name for name in raw.columns if name not in LANDING_METADATA_COLUMNS]
    roles = discover_roles(names)
    # Keep the first two columns in place, since roles can be assigned by position.
    required_cols = {*names[:2], *roles.keys, roles.weight, roles.quantity, "segment"}
    return raw.select([named(name) for name in names if name in required_cols])


def build_segment_dictionary(raw: DataFrame) -> SortedDictionary | None:
    """Scan the raw rows to build a segment dictionary. Return None if the column is missing or has too many values."""
    return SortedDictionary.of(raw, "segment") if "segment" in raw.columns else None


def refine_days(
    raw: DataFrame, *, carry: Sequence[str] = (), foldable: bool = False
) -> DataFrame:
    """Refine each daily partition as one run, timestamped at the end of that day."""
    run_time = times.end_of_day(col("data_particao"))
    return refine(
        raw,
        run_time,
        carry=carry,
        foldable=foldable,
        segments=build_segment_dictionary(raw),
    )


def merge_refined_days(refined_df: DataFrame) -> DataFrame:
    """Merge rows refined with ``foldable=True`` into one row per day and asset, with the latest run time.

    Any additional column is aggregated to its maximum.
    """
    missing_cols = [
        name for name in MERGE_STATE_COLUMNS if name not in refined_df.columns
    ]
    if missing_cols:
        raise ValueError(
            f"refined rows cannot be folded without {', '.join(missing_cols)}"
        )
    derived_cols = _derived_columns()
    descriptive_cols = [
        name for _, name, _ in DESCRIPTIVE_COLUMN_RULES if name in refined_df.columns
    ]
    keys = list(
        dict.fromkeys(
            [
                PARTITION_ASSET,
                PARTITION_DATE,
                *asset_keys(refined_df),
                *descriptive_cols,
            ]
        )
    )
    known_cols = {*keys, *MEASURES, SEGMENT, *MERGE_STATE_COLUMNS, *derived_cols}
    max_aggs = _max_aggregates(
        [name for name in refined_df.columns if name not in known_cols]
    )
    generations = coalesce(
        GENERATIONS,
        raise_error("the table holds rows that were not refined as foldable"),
    )
    merged_df = merge_summaries(
        refined_df, keys, [F.sum(generations).alias(GENERATIONS), *max_aggs]
    )
    return merged_df.withColumns(derived_cols).select(*map(named, refined_df.columns))


def asset_keys(refined_df: DataFrame) -> list[str]:
    """Return the asset key columns of a refined DataFrame: all columns before the first measure."""
    return refined_df.columns[: refined_df.columns.index(MEASURES[0])]


def drop_bookkeeping_columns(refined_df: DataFrame, *leading_cols: str) -> DataFrame:
    """Select any carried ``leading_cols``, followed by the standard refined columns in their usual order."""
    data_cols = refined_df.columns[: refined_df.columns.index(CLASS_COLUMNS[-1]) + 1]
    return refined_df.select(
        *leading_cols, *map(named, data_cols), PARTITION_DATE, PARTITION_ASSET
    )


def _as_instant(run_time: datetime | Column | None) -> Column:
    if run_time is None:
        return current_timestamp()
    return (
        times.to_instant(times.timestamp_ntz_literal(run_time))
        if isinstance(run_time, datetime)
        else run_time
    )


def _max_aggregates(names: Sequence[str]) -> list[Column]:
    return [F.max(named(name)).alias(name) for name in names]


@cache
def _date_columns() -> dict[str, Column]:
    run_time = col(RUN_TIME)
    run_date = times.utc_date(run_time)
    return {
        "data_extracao": run_date,
        "ano_processamento": year(run_date),
        "mes_processamento": month(run_date),
        "dia_semana_processamento": dayofweek(run_date),
        "timestamp_unix": unix_seconds(run_time),
        "data_vencimento_estimada": date_add(run_date, DAYS_TO_EXPIRY),
        "dias_desde_inicio_ano": datediff(run_date, lit(DAY_COUNT_ORIGIN)),
        "diferenca_dias_processamento": lit(0),
    }


def _derived_columns() -> dict[str, Column]:
    return {**WEIGHT.results, **QUANTITY.results, **_date_columns()}


def _resolve_descriptive_columns(
    keys: Sequence[str],
) -> tuple[dict[str, str], dict[str, str]]:
    """Return the renames for descriptive keys, and default values for descriptive columns with no source key."""
    renames, defaults = {}, {}
    for sources, name, default in DESCRIPTIVE_COLUMN_RULES:
        source = next((key for key in sources if key in keys), None)
        if source is not None:
            renames[source] = sources[source]
        elif name not in keys:
            defaults[name] = default
    return renames, defaults


def _select_refined_columns(
    summary_df: DataFrame, roles: ColumnRoles, trailing_cols: Sequence[str]
) -> DataFrame:
    renames, defaults = _resolve_descriptive_columns(roles.keys)
    enriched_df = summary_df.withColumns(
        {**_derived_columns(), GENERATIONS: lit(1).cast("bigint")}
    )
    return enriched_df.select(
        *[named(key).alias(renames.get(key, key)) for key in roles.keys],
        *MEASURES,
        *([] if SEGMENT in roles.keys else [SEGMENT]),
        *[lit(default).alias(name) for name, default in defaults.items()],
        RUN_TIME,
        *_date_columns(),
        *CLASS_COLUMNS,
        col("data_extracao").alias(PARTITION_DATE),
        nullif(named(roles.partition).cast("string"), lit("")).alias(PARTITION_ASSET),
        *map(named, trailing_cols),
    )
