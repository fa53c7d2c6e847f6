"""The raw, staging and mart layers under one root directory, and their registration in the Spark catalog."""

from __future__ import annotations

import datetime as dt
import uuid
import zlib
from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from closecall.functions.times import epoch_to_date, time_literal, utc_now
from closecall.schemas import INPUT_TABLES, PERIOD_END, RAW_TABLE_NAMES
from closecall.session import new_scratch_path
from closecall.sources.folders import Folder
from closecall.sources.tables import (
    DEFAULT_BUCKETS,
    DEFAULT_PERIOD,
    ParquetSource,
    KeyedTable,
    Table,
)

RAW, STAGING, MART = "raw", "staging", "mart"
LAYERS = (RAW, STAGING, MART)

# Directory for tables maintained incrementally by merges and streaming jobs.
CURRENT = "current"

# View template that publishes a keyed table unchanged.
SELECT_ALL_TEMPLATE = "SELECT * FROM {rows}"

# Source date column for each table that is partitioned by month.
_PARTITION_DATE_COLUMNS = {
    "raw_prices": "ts",
    "ml_model_metrics": "trained_at",
    **dict.fromkeys(("raw_earnings", "int_earnings_clean"), "report_date"),
    **dict.fromkeys(
        (
            "int_prices_enriched",
            "int_news_daily",
            "features_daily",
            "ml_predictions_daily",
        ),
        "date",
    ),
    **dict.fromkeys(("fct_prices_adjusted", "fct_sentiment_daily"), "date"),
    **dict.fromkeys(("raw_news", "fct_news", "fct_news_sentiment"), "published_at"),
    **dict.fromkeys(
        ("article_feed", "burst_articles", "feature_articles"), "published_at"
    ),
}

# These tables retain duplicate responses or records, so they are far larger in memory than in a shuffle.
_HIGHLY_COMPRESSIBLE_TABLES = (*RAW_TABLE_NAMES, "fct_news")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """Tables stored under ``root/<layer>/<name>`` and published as ``<database>.<name>``.

    ``raw``, ``staging`` and ``mart`` set the catalog database for each layer. Names are trimmed
    and otherwise used verbatim; a missing or blank one defaults to the layer name. The files are
    the source of truth: the catalog only references them and can be rebuilt from them. ``merge_period``
    and ``merge_buckets`` set the partition granularity of new keyed tables, and therefore the smallest
    unit a merge can rewrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        raw: str | None = None,
        staging: str | None = None,
        mart: str | None = None,
        merge_period: str = DEFAULT_PERIOD,
        merge_buckets: int = DEFAULT_BUCKETS,
    ):
        self.spark = spark
        self._division = (merge_period, merge_buckets)
        self.root = Folder(spark, root)
        self.databases = {
            layer: (name or "").strip() or layer
            for layer, name in zip(LAYERS, (raw, staging, mart))
        }
        for layer, database in self.databases.items():
            location = _quote_literal(self.root.path_of(layer))
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {location}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse with unique database names in the session's shared scratch directory."""
        suffix = uuid.uuid4().hex[:12]
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            *[f"{layer}_{suffix}" for layer in LAYERS],
        )

    def qualified(self, layer: str, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"{_quote_identifier(self.databases[layer])}.{_quote_identifier(name)}"

    def table(self, layer: str, name: str, schema: StructType | None = None) -> Table:
        """Return a table that updates its catalog entry on every write. Known tables default to their declared schema."""
        date_column = (
            epoch_to_date("ts")
            if _PARTITION_DATE_COLUMNS.get(name) == "ts"
            else _PARTITION_DATE_COLUMNS.get(name)
        )
        path = self.root.path_of(layer, name)
        publish = partial(self._publish_table, layer, name)
        return Table(
            self.spark,
            path,
            schema or INPUT_TABLES.get(name),
            date_column,
            publish,
            name in _HIGHLY_COMPRESSIBLE_TABLES,
        )

    def quarantine(self, name: str) -> Table:
        """Return the raw-layer quarantine table for records rejected while loading into or from ``name``."""
        return self.table(RAW, f"quarantined_{name}")

    def keyed(
        self,
        name: str,
        schema: StructType | str | None = None,
        date_column: Column | str | None = None,
        view: str | None = None,
    ) -> KeyedTable:
        """Return a keyed table under ``root/current``. If it has a ``view``, it is published as a mart."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        path = self.root.path_of(CURRENT, name)
        publish = partial(self._publish_keyed, name)
        return KeyedTable(
            self.spark, path, schema, date_column, *self._division, view, publish
        )

    def stored_tables(self) -> list[tuple[str, str, Table | KeyedTable]]:
        """Return ``(folder, name, table)`` for every committed table."""
        tables = [
            (layer, name, self.table(layer, name))
            for layer in LAYERS
            for name in self.root.names(layer)
        ]
        keyed_tables = [
            (CURRENT, name, self.keyed(name)) for name in self.root.names(CURRENT)
        ]
        return [
            (folder, name, table)
            for folder, name, table in (*tables, *keyed_tables)
            if table.exists()
        ]

    def superseded(self) -> list[str]:
        """Return stale directories for a retention job to remove. In-flight readers may still be using them."""
        return [
            path for _, _, table in self.stored_tables() for path in table.superseded()
        ]

    def _is_defined_as(
        self, layer: str, name: str, table_type: str, comment: str | None = None
    ) -> bool:
        """Return whether a matching catalog entry exists, dropping a mismatched view or external table."""
        if not self.holds(layer, name):
            return False
        entry = self.spark.catalog.getTable(self.qualified(layer, name))
        if (entry.tableType, entry.description) == (table_type, comment):
            return True
        if entry.tableType in ("EXTERNAL", "VIEW"):
            self.spark.sql(
                f"DROP {'VIEW' if entry.tableType == 'VIEW' else 'TABLE'} {self.qualified(layer, name)}"
            )
        return False

    def attach(self, layer: str, name: str, source: ParquetSource) -> None:
        """Register Parquet files as an external table, without copying them."""
        relation = self.qualified(layer, name)
        location = _quote_literal(Folder(self.spark, source.location).path)
        options = ", ".join(
            f"{key} {_quote_literal(value)}" for key, value in source.options.items()
        )
        definition = f"({source.schema.toNullable().toDDL()}) USING parquet {options and f'OPTIONS ({options})'}"
        comment = f"layout {zlib.crc32(definition.encode()):08x}"
        if self._is_defined_as(layer, name, "EXTERNAL", comment):
            self.spark.sql(f"ALTER TABLE {relation} SET LOCATION {location}")
            self.spark.catalog.refreshTable(relation)
        else:
            self.spark.sql(
                f"CREATE TABLE {relation} {definition} COMMENT '{comment}' LOCATION {location}"
            )

    def _publish_table(self, layer: str, name: str, table: Table) -> None:
        self.attach(layer, name, table.files)

    def _publish_keyed(self, name: str, table: KeyedTable) -> None:
        if table.view:
            self.attach(STAGING, f"versions_of_{name}", table.files)
            snapshot_sql = table.current_rows(
                self.qualified(STAGING, f"versions_of_{name}")
            )
            self.publish_view(MART, name, table.view.format(rows=snapshot_sql))

    def publish_stored_tables(self) -> None:
        """Publish every table under the root, for example to populate a new session's empty catalog.

        If a mart exists as both a full-refresh and an incremental table, the most recently written one is used.
        """
        for folder, name, table in sorted(
            self.stored_tables(), key=lambda entry: entry[2].replaced_at()
        ):
            if folder == CURRENT:
                self._publish_keyed(name, table)
            else:
                self._publish_table(folder, name, table)

    def publish_view(self, layer: str, name: str, sql: str) -> None:
        """Publish a view, replacing any existing view or external table with that name."""
        self._is_defined_as(layer, name, "VIEW")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(layer, name)} AS {sql}")

    def holds(self, layer: str, name: str) -> bool:
        """Return whether the table or view exists in the catalog."""
        return self.spark.catalog.tableExists(self.qualified(layer, name))

    def scan(self, layer: str, name: str, with_periods: bool = False) -> DataFrame:
        """Read a table or view from the catalog. See ``Table.read`` for ``with_periods``."""
        df = self.spark.table(self.qualified(layer, name))
        return df if with_periods else df.drop(PERIOD_END)

    def query(self, sql: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Run SQL, resolving unqualified names in the mart database and binding ``parameters`` to ``:name`` markers.

        Spark binds the values as literals after parsing, which prevents SQL injection. The
        session's current database is switched during name resolution, so threads that query
        different warehouses concurrently should each use their own session.
        """
        catalog = self.spark.catalog
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(_quote_identifier(self.databases[MART]))
        try:
            return self.spark.sql(sql, args=dict(parameters or {}))
        finally:
            catalog.setCurrentDatabase(previous_database)


def append_with_audit_timestamp(
    table: Table,
    df: DataFrame,
    audit_column: str,
    now: dt.datetime | None = None,
    batch_name: str | None = None,
) -> Table:
    """Append ``df`` with the write timestamp in ``audit_column``. Rows are not deduplicated."""
    return table.append(
        df.withColumn(audit_column, time_literal(now or utc_now())), batch_name
    )
