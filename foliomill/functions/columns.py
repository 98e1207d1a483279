"""Helpers for referencing columns and reusing expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, transform, trim


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column with the literal name ``name``."""
    return col(quoted(name))


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once no matter how often ``func`` references it."""
    return transform(array(expr), func)[0]


def unpack_struct(struct_col: Column) -> Column:
    """Expand a struct's fields into columns, evaluating the struct once per row.

    Predicate pushdown through a plain projection re-evaluates the expression, which doubles the cost of
    parsing a document. Filters on a generator's output are not pushed down.
    """
    return inline(array(struct_col))
