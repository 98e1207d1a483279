"""Named queries: functions that take ``(spark, data_dir)`` and run a job or report on a directory of tables.

Queries that write output use a new directory under ``spark.checkpoint.dir`` and return the data they wrote.
The ``*_sql`` modules define the exact expected results in DuckDB SQL for the tests.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from foliomill.plans import (
    landing,
    learning,
    notifications,
    portfolios,
    prices,
    quality,
    refining,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_queries_by_name() -> dict[str, Query]:
    """Return all queries in this package, keyed by function name."""
    return {
        name: function
        for module in (
            landing,
            refining,
            notifications,
            streams,
            quality,
            portfolios,
            prices,
            learning,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
