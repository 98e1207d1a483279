"""Lossless CSV export of SQL query results."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 quoting. Null is written as an empty field and an empty string as "", matching most databases.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def export_results(
    spark: SparkSession,
    sql: str,
    results_dir: str,
    *,
    name: str | None = None,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run ``sql``, write the results to ``<results_dir>/<name>.answer`` and read them back as a DataFrame.

    ``name`` defaults to a hash of the query and its parameters, so a rerun overwrites only its own output.
    """
    parameters = dict(parameters or {})
    name = (
        name
        or hashlib.sha256(repr((sql, sorted(parameters.items()))).encode()).hexdigest()[
            :16
        ]
    )
    if not re.fullmatch(r"[^\W_][\w-]*", name):
        raise ValueError(
            f"an answer's name takes letters, digits, '-' and '_' only, not {name!r}"
        )
    output_path = f"{results_dir.rstrip('/')}/{name}.answer"
    result_df = spark.sql(sql, args=parameters)
    result_df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(output_path)
    return read_results(spark, output_path, result_df.schema)


def read_results(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read previously exported query results."""
    # Spark fills empty fields with nullValue, then converts every matching value to null. With the default
    # nullValue that would include "", so use a random sentinel that will not match any data.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.csv(path)
