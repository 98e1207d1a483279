"""Tests for numeric parsing, exact summation and threshold classification."""

from __future__ import annotations

from decimal import Decimal
from math import inf, nan
from random import Random

from pyspark.sql.functions import col, concat, lit

from foliomill.functions import numbers
from foliomill.functions.classes import QUANTITY_CLASSES, WEIGHT_CLASSES
from foliomill.functions.exact import (
    as_double,
    as_exact,
    exceeds,
    falls_below,
    stable_sum,
    sum_exact,
)
from tests.building import make_df
from tests.comparing import assert_rows_equal

# (input text, expected weight, expected quantity, expected landed price)
PARSING_CASES = [
    (None, 1.0, 1000.0, None),
    ("", None, None, None),
    ("abc", None, None, None),
    ("-", None, None, None),
    (",", None, None, None),
    ("0,512", 0.512, 0.512, None),
    (",5", 0.5, 0.5, None),
    ("12,5%", 12.5, None, None),
    ("12,5 %", 12.5, None, None),
    ("12.5", 12.5, 125.0, 12.5),
    ("1.234,56", None, 1234.56, None),
    ("1.234.567.890", None, 1234567890.0, None),
    ("1,234,567", None, None, None),
    ("1 000", 1000.0, None, None),
    ("1_000", 1000.0, None, None),
    ("-3,1", -3.1, -3.1, None),
    ("+5", 5.0, 5.0, 5.0),
    ("1e3", 13.0, 1000.0, 1000.0),
    ("2,5E6", 2.56, 2500000.0, None),
    ("1.0E-5", None, 1e-4, 1e-5),
    ("R$ 7", 7.0, None, None),
    ("  5 ", 5.0, 5.0, 5.0),
    ("5\n", 5.0, 5.0, 5.0),
    ("5d", 5.0, 5.0, None),
    ("0x10", 10.0, None, None),
    ("NaN", None, nan, None),
    ("-inf", None, -inf, -inf),
    ("Infinity", None, inf, inf),
]


def test_parses_text_according_to_column_role(spark):
    text_col = col("text")
    df = make_df(spark, "text string", [case[:1] for case in PARSING_CASES])
    parsed_cols = {
        "weight": numbers.weight_from_text(text_col),
        "quantity": numbers.quantity_from_text(text_col),
        "price": numbers.parse_plain_number(text_col),
    }
    assert_rows_equal(df.withColumns(parsed_cols), PARSING_CASES)


def test_formatted_quantities_and_units_round_trip(spark):
    rng = Random(1)
    values = [
        rng.randrange(-(10**14), 10**14) // 10 ** rng.randrange(13) / 100
        for _ in range(500)
    ]
    formatted_rows = [
        (f"{value:,.2f}".translate(str.maketrans(",.", ".,")), value)
        for value in values
    ]
    text_col = col("text")
    parsed_df = make_df(spark, "text string, value double", formatted_rows).select(
        "value",
        numbers.quantity_from_text(text_col),
        numbers.parse_units(concat(text_col, lit(" un"))),
    )
    assert all(
        value == quantity == units for value, quantity, units in parsed_df.collect()
    )


def test_formats_doubles_with_shortest_representation(spark):
    cases = [
        (1234.0, "1234.0"),
        (0.001, "0.001"),
        (4e-4, "4.0E-4"),
        (12345678.0, "1.2345678E7"),
        (2e23, "2.0E23"),
    ]
    df = make_df(spark, "number double", [case[:1] for case in cases])
    assert_rows_equal(
        df.withColumn("text", numbers.format_shortest_double(col("number"))), cases
    )


def test_class_lower_bounds_are_exclusive(spark):
    cases = [
        (None, "Baixo", "Milhares"),
        (1.0, "Baixo", "Milhares"),
        (1.001, "Médio", "Milhares"),
        (2.0, "Médio", "Milhares"),
        (1e6, "Alto", "Milhares"),
        (1e6 + 0.5, "Alto", "Milhões"),
        (1e9, "Alto", "Milhões"),
        (1e9 + 1, "Alto", "Bilhões"),
        (nan, "Alto", "Bilhões"),
    ]
    df = make_df(spark, "number double", [case[:1] for case in cases])
    number_col = col("number")
    scales = {"weight": WEIGHT_CLASSES, "quantity": QUANTITY_CLASSES}
    assert_rows_equal(
        df.withColumns(
            {name: scale.label(number_col) for name, scale in scales.items()}
        ),
        cases,
    )
    exact_col = as_exact(number_col)
    assert_rows_equal(
        df.withColumns(
            {name: scale.label_exact(exact_col) for name, scale in scales.items()}
        ),
        cases,
    )


def test_exact_sum_threshold_comparisons_match_decimal_arithmetic(spark):
    rng, groups = Random(2), []
    for scale in (1, 3, 6, 7, 9, 12):
        step = Decimal(1).scaleb(-scale)
        for delta in (-step, 0, step) * 30:
            terms = [
                rng.randrange(-3 * 10**scale, 3 * 10**scale) * step for _ in range(20)
            ]
            groups.append([*terms, 2 + delta - sum(terms)])
    groups += [
        [Decimal("0.30000000000000004"), Decimal("1.7")],
        [Decimal("1e12"), Decimal(2), Decimal("-1e12")],
    ]
    rows = [
        (group, float(term)) for group, terms in enumerate(groups) for term in terms
    ]
    total = sum_exact(as_exact(col("number")))
    comparison_df = (
        make_df(spark, "group int, number double", rows)
        .repartition(5)
        .groupBy("group")
        .agg(
            exceeds(total, 2).alias("above"),
            falls_below(total, 2).alias("below"),
            as_double(total).alias("total"),
        )
    )
    expected_sums = map(sum, groups)
    assert_rows_equal(
        comparison_df,
        [
            (group, exact > 2, exact < 2, float(exact))
            for group, exact in enumerate(expected_sums)
        ],
    )


def test_stable_sum_preserves_extreme_values_without_rounding_error(spark):
    groups = [
        [0.1] * 20,
        [1e-300] * 2,
        [1e300] * 2,
        [inf, 0.5],
        [inf, -inf],
        [None],
        [123456789012345.0, 1.0],
    ]
    rows = [(group, term) for group, terms in enumerate(groups) for term in terms]
    sums_df = (
        make_df(spark, "group int, number double", rows)
        .groupBy("group")
        .agg(stable_sum(col("number")))
    )
    actual = [repr(total) for _, total in sorted(sums_df.collect())]
    assert actual == [
        "2.0",
        "2e-300",
        "2e+300",
        "inf",
        "nan",
        "None",
        "123456789012346.0",
    ]
