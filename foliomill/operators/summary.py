"""Measures of the refined table, represented as mergeable partial aggregates.

Each raw row becomes a single-row summary, and :func:`merge_summaries` merges summaries of any size. Refining,
merging late-arriving rows and compacting runs all use the same aggregation, so their results match exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide
from pyspark.sql.types import DoubleType, NumericType

from foliomill.functions import numbers
from foliomill.functions.classes import QUANTITY_CLASSES, WEIGHT_CLASSES, ThresholdBins
from foliomill.functions.columns import named
from foliomill.functions.exact import as_double, as_exact, sum_exact
from foliomill.operators.roles import ColumnRoles

ROW_COUNT = "quantidade_registros"
MAX_WEIGHT = "participacao_maxima"
MIN_WEIGHT = "participacao_minima"
SEGMENT = "segmento"
NO_SEGMENT = "N/A"


@dataclass(frozen=True)
class Measure:
    """An additive measure, with its parsing rules and output column names.

    ``exact`` (the unrounded sum) and ``values`` (the count of parsed values) hold the state needed to merge summaries.
    """

    from_text: Callable[[Column], Column]
    default: float
    scale: ThresholdBins
    total: str
    mean: str
    label: str
    exact: str
    values: str

    def read(
        self, raw_df: DataFrame, column: str | None, numbers_as_text: bool = False
    ) -> Column:
        """Return each row's value. Text is parsed; numeric columns are cast unless ``numbers_as_text`` is set."""
        if column is None:
            return lit(self.default)
        value = named(column)
        data_type = raw_df.schema[column].dataType
        if isinstance(data_type, NumericType) and not numbers_as_text:
            return coalesce(value.cast("double"), lit(self.default))
        if isinstance(data_type, DoubleType):
            return self.from_text(numbers.format_shortest_double(value))
        return self.from_text(value.cast("string"))

    @cached_property
    def of_one_row(self) -> dict[str, Column]:
        """The initial aggregation state for a single row, whose value is in the total column."""
        value = col(self.total)
        return {self.exact: as_exact(value), self.values: value.isNotNull().cast("int")}

    @cached_property
    def aggregates(self) -> list[Column]:
        """The aggregate expressions that merge summaries of this measure."""
        return [
            sum_exact(col(self.exact)).alias(self.exact),
            F.sum(self.values).alias(self.values),
        ]

    @cached_property
    def results(self) -> dict[str, Column]:
        """The total, mean and class label of a merged summary."""
        exact_sum = col(self.exact)
        total = as_double(exact_sum)
        return {
            self.total: total,
            self.mean: try_divide(total, col(self.values)),
            self.label: self.scale.label_exact(exact_sum),
        }


WEIGHT = Measure(
    from_text=numbers.weight_from_text,
    default=numbers.DEFAULT_WEIGHT,
    scale=WEIGHT_CLASSES,
    total="peso_total_carteira",
    mean="peso_medio_carteira",
    label="classificacao_peso",
    exact="weight_exact",
    values="weight_values",
)
QUANTITY = Measure(
    from_text=numbers.quantity_from_text,
    default=numbers.DEFAULT_QUANTITY,
    scale=QUANTITY_CLASSES,
    total="quantidade_teorica_total",
    mean="quantidade_teorica_media",
    label="categoria_quantidade",
    exact="quantity_exact",
    values="quantity_values",
)
MEASURES = (
    WEIGHT.total,
    WEIGHT.mean,
    ROW_COUNT,
    MAX_WEIGHT,
    MIN_WEIGHT,
    QUANTITY.total,
    QUANTITY.mean,
)
CLASS_COLUMNS = (WEIGHT.label, QUANTITY.label)


def build_row_summaries(
    raw_df: DataFrame,
    roles: ColumnRoles,
    passthrough_cols: Sequence[Column],
    numbers_as_text: bool = False,
) -> DataFrame:
    """Convert each raw row to a single-row summary, keeping ``passthrough_cols``."""
    measures_df = raw_df.select(
        *passthrough_cols,
        WEIGHT.read(raw_df, roles.weight, numbers_as_text).alias(WEIGHT.total),
        QUANTITY.read(raw_df, roles.quantity, numbers_as_text).alias(QUANTITY.total),
    )
    weight = col(WEIGHT.total)
    min_max_cols = {MAX_WEIGHT: weight, MIN_WEIGHT: weight}
    return measures_df.withColumns(
        {ROW_COUNT: lit(1), **min_max_cols, **WEIGHT.of_one_row, **QUANTITY.of_one_row}
    )


def merge_summaries(
    summaries_df: DataFrame, keys: Sequence[str], extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Merge summaries by ``keys``, keeping the minimum segment of each group."""
    segment_aggs = [] if SEGMENT in keys else [F.min(SEGMENT).alias(SEGMENT)]
    return summaries_df.groupBy([named(key) for key in keys]).agg(
        F.sum(ROW_COUNT).alias(ROW_COUNT),
        F.max(MAX_WEIGHT).alias(MAX_WEIGHT),
        F.min(MIN_WEIGHT).alias(MIN_WEIGHT),
        *WEIGHT.aggregates,
        *QUANTITY.aggregates,
        *segment_aggs,
        *extra_aggs,
    )


def build_fallback_summary(raw_df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return each row's keys with default measures, as a fallback for input with unreliable numeric values."""
    weight = numbers.DEFAULT_WEIGHT
    quantity = numbers.DEFAULT_QUANTITY
    defaults = {
        "participacao_total": weight,
        "participacao_media": weight,
        ROW_COUNT: 1,
        MAX_WEIGHT: weight,
        MIN_WEIGHT: weight,
        QUANTITY.total: quantity,
        QUANTITY.mean: quantity,
        SEGMENT: NO_SEGMENT,
    }
    default_cols = [
        lit(value).alias(name)
        for name, value in defaults.items()
        if name not in roles.keys
    ]
    return raw_df.select(*map(named, roles.keys), *default_cols)
