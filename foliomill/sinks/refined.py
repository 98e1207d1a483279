"""The refined table: a partitioned dataset and its catalog entry."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

from foliomill.functions.columns import named
from foliomill.operators.groups import join_lookup
from foliomill.operators.refine import (
    PARTITION_ASSET,
    PARTITION_DATE,
    RUN_TIME,
    asset_keys,
)
from foliomill.session import batched_listing
from foliomill.sinks.catalog import (
    add_partitions,
    drop_partitions,
    is_published,
    publish_table,
    list_registered_partitions,
    quote_table_name,
)
from foliomill.sinks.partitioned import PartitionedFolder, WriteMetrics
from foliomill.sinks.small_files import coalesce_small_files, read_small_files
from foliomill.storage import StoragePath
from foliomill.workspace import checkpoint_dataframe, checkpoint_with_metrics

logger = logging.getLogger(__name__)

DEFAULT_TABLE_NAME = "refined_portfolio"
TABLE_DESCRIPTION = "Index portfolios summarised per asset and refine run"
COLUMN_COMMENTS = {
    "cod": "Security code",
    "nome_empresa": "Company name",
    "tipo_acao": "Share type",
    "tipo_acao_original": "Share type as the source gives it",
    "peso_total_carteira": "Sum of the readable weights, in percent",
    "peso_medio_carteira": "Mean of the readable weights",
    "quantidade_registros": "Raw rows summarised, readable or not",
    "participacao_maxima": "Largest weight",
    "participacao_minima": "Smallest weight",
    "quantidade_teorica_total": "Sum of the readable theoretical quantities",
    "quantidade_teorica_media": "Mean of the readable theoretical quantities",
    "segmento": "Sector",
    "data_processamento": "Time of the run",
    "data_extracao": "Date of the run, in UTC",
    "ano_processamento": "Year of the run",
    "mes_processamento": "Month of the run",
    "dia_semana_processamento": "Weekday of the run, Sunday being 1",
    "timestamp_unix": "Time of the run in seconds since 1970",
    "data_vencimento_estimada": "Date of the run plus 30 days",
    "dias_desde_inicio_ano": "Days from 2025-01-01 to the run",
    "diferenca_dias_processamento": "Always 0",
    "classificacao_peso": "Class of the weight sum: Alto above 2, Médio above 1, else Baixo",
    "categoria_quantidade": "Class of the quantity sum: Bilhões above 1e9, Milhões above 1e6, else Milhares",
    "partition_date": "Day folder: the date of the run",
    "partition_acao": "The first group key, null if empty",
    "run_id": "Logged run that refined the rows",
    "notification_id": "Notification that started the run",
    "load_id": "Write that lists the raw file versions of the day",
    "weight_exact": "Unrounded weight sum, for merging",
    "weight_values": "Number of readable weights, for merging",
    "quantity_exact": "Unrounded quantity sum, for merging",
    "quantity_values": "Number of readable quantities, for merging",
    "generations": "Number of refined rows merged into this one",
}


class RefinedTable:
    """Refined data partitioned by date and, with ``by_asset``, subpartitioned by asset.

    Asset partitioning suits tables with a few thousand assets. Without it, each day's files are sorted by asset so
    that lookups still benefit from data skipping.
    A table with existing data keeps its layout, and new tables are not partitioned by asset by default. Every write
    ends by publishing the table to the catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str = DEFAULT_TABLE_NAME,
        by_asset: bool | None = None,
    ) -> None:
        self.spark = spark
        self.name = name
        stored_by_asset = _is_partitioned_by_asset(StoragePath(spark, path))
        if None not in (by_asset, stored_by_asset) and by_asset != stored_by_asset:
            raise ValueError(
                f"{path} was written {'with' if stored_by_asset else 'without'} asset folders"
            )
        self.by_asset = bool(by_asset or stored_by_asset)
        if self.by_asset:
            self.folder = PartitionedFolder(
                spark, path, [PARTITION_DATE, PARTITION_ASSET]
            )
        else:
            self.folder = PartitionedFolder(
                spark, path, [PARTITION_DATE], sort_by=[PARTITION_ASSET]
            )
        self._folded = PartitionedFolder(
            spark, f"{self.folder.location.path}/_log/folded", [PARTITION_DATE]
        )

    def read(self) -> DataFrame:
        """Read the full table through the catalog. To read a few days without listing the rest, use SQL directly."""
        df = self.spark.table(quote_table_name(self.name))
        # The catalog lists a table's files on first access and caches the listing.
        with batched_listing(self.spark):
            if self.by_asset:
                return coalesce_small_files(df)
            df.select().take(1)
        return df

    def read_all(self) -> DataFrame:
        """Like :meth:`read`, but for full scans: faster with many asset partitions, with no partition pruning."""
        path, df = self.folder.location.local_path(), None
        if self.by_asset and path:
            scan_df = self.spark.table(quote_table_name(self.name))
            partitions_df = list_registered_partitions(self.spark, self.name)
            df = read_small_files(
                scan_df, path, partitions_df, self.folder.partition_by
            )
        return self.read() if df is None else df

    def days(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> list[date]:
        """Return the existing partition dates, optionally limited to an inclusive range."""
        self.folder.finish_rewrites()
        partition_dates = map(date.fromisoformat, self.folder.partitions())
        return [
            day
            for day in partition_dates
            if (start_date or date.min) <= day <= (end_date or date.max)
        ]

    def stored(
        self, days: Collection[date], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given date partitions directly from storage for a read-modify-write job."""
        self.folder.finish_rewrites()
        df = self.folder.read(schema, days)
        return coalesce_small_files(df) if self.by_asset else df

    def append(self, refined_df: DataFrame) -> WriteMetrics:
        """Append a run's rows to the table."""
        return self._published(self.folder.append(refined_df), refined_df.schema)

    def append_once(self, refined_df: DataFrame) -> WriteMetrics:
        """Append only rows that are not already in the table, making reruns idempotent.

        Rows are matched on run time and asset, so a rerun also completes a partial write. The check includes the
        recorded keys of rows merged by compaction.
        """
        if self.days():
            refined_df, [days] = checkpoint_with_metrics(
                refined_df, collect_set(PARTITION_DATE)
            )
            refined_df = self._not_yet_held(refined_df, days)
        return self.append(refined_df)

    def append_batch(self, refined_df: DataFrame, day: date) -> WriteMetrics:
        """Like :meth:`append_once`, but for a single-day run, at a cost independent of the table's history.

        Registers only the batch's partitions, and creates the table only if it is not already published.
        """
        by_asset = self.by_asset
        refined_df = checkpoint_dataframe(refined_df) if by_asset else refined_df
        metrics = self.folder.append(self._not_yet_held(refined_df, [day]))
        if not is_published(
            self.spark, self.name, self.folder.location.absolute(), refined_df.schema
        ):
            return self._published(metrics, refined_df.schema)
        partitions_df = refined_df.select(self.folder.partition_by).distinct()
        add_partitions(
            self.spark,
            self.name,
            (
                partitions_df.toLocalIterator()
                if by_asset
                else iter([Row(partition_date=day)])
            ),
        )
        return metrics

    def replace_days(
        self, refined_df: DataFrame, days: Collection[date] = ()
    ) -> WriteMetrics:
        """Overwrite the date partitions in ``refined_df``, and truncate any in ``days`` that receive no rows."""
        metrics = self.folder.replace(refined_df, days)
        self._folded.clear({*days, *metrics.partitions})
        self._published(metrics, refined_df.schema)
        drop_partitions(
            self.spark, self.name, PARTITION_DATE, set(days) - metrics.partitions
        )
        return metrics

    def rewrite_days(self, refined_df: DataFrame) -> WriteMetrics:
        """Like :meth:`replace_days`, but for rows derived from the output of :meth:`stored`."""
        return self._published(self.folder.rewrite(refined_df), refined_df.schema)

    def remember(self, existing_df: DataFrame) -> None:
        """Record the primary keys of rows about to be compacted, so that reruns stay idempotent."""
        self._folded.append(
            existing_df.select(*map(named, _primary_key_columns(existing_df)))
        )

    def _not_yet_held(self, refined_df: DataFrame, days: Collection[date]) -> DataFrame:
        key_schema = refined_df.select(
            *map(named, _primary_key_columns(refined_df))
        ).schema
        existing_keys_df = self.stored(days, key_schema).unionByName(
            self._folded.read(key_schema, days)
        )
        return join_lookup(refined_df, existing_keys_df, key_schema.names, "left_anti")

    def publish(self, schema: StructType | None = None) -> None:
        """Recreate the catalog table and register all partitions. The schema is inferred from files by default."""
        if schema is None:
            if not self.days():
                raise FileNotFoundError(
                    f"no refined rows under {self.folder.location.path}"
                )
            schema = self.folder.read().schema
        comments = {
            name: COLUMN_COMMENTS.get(name, f"Raw column {name}")
            for name in schema.names
        }
        path = self.folder.location.absolute()
        publish_table(
            self.spark,
            self.name,
            path,
            schema,
            self.folder.partition_by,
            TABLE_DESCRIPTION,
            comments,
        )

    def _published(self, metrics: WriteMetrics, schema: StructType) -> WriteMetrics:
        self.publish(schema)
        logger.info(
            "%s: wrote %d rows to %d days",
            self.name,
            metrics.rows,
            len(metrics.partitions),
        )
        return metrics


def _primary_key_columns(refined_df: DataFrame) -> list[str]:
    return [*asset_keys(refined_df), RUN_TIME, PARTITION_DATE]


def _is_partitioned_by_asset(table_path: StoragePath) -> bool | None:
    """Return whether the first date partition has asset subpartitions, or None if there are no partitions."""
    first_partition = next(
        (
            name
            for name in table_path.child_names()
            if name.startswith(f"{PARTITION_DATE}=")
        ),
        None,
    )
    if first_partition is None:
        return None
    return any(
        name.startswith(f"{PARTITION_ASSET}=")
        for name in (table_path / first_partition).child_names()
    )
