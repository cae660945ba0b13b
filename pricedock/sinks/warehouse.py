"""The schema that holds the four target tables and the jobs' internal tables."""

import logging
import re
import uuid
from collections.abc import Iterable, Mapping
from functools import cached_property
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedock.layout import LOOKUP_COLUMNS, PRICE_TABLE_COLUMNS, REPORTING_NAMES
from pricedock.operators.cleaning import union_all
from pricedock.session import new_scratch_path
from pricedock.sinks.tables import ExistingTable, Table, TableSpec, string_columns

log = logging.getLogger(__name__)

TARGETS = {
    "prices": TableSpec(
        "prices", string_columns(*PRICE_TABLE_COLUMNS), partition_by="price_type"
    ),
    **{
        name: TableSpec(name, string_columns(*columns))
        for name, columns in LOOKUP_COLUMNS.items()
    },
}


class Warehouse:
    """A schema in the session's catalog, created if it does not exist.

    Tables found at its location are registered on first use, so the warehouse can be restored from
    its files even when the catalog is not persistent. ``existing`` maps target names to catalog
    tables that are loaded instead of the warehouse's default tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: str,
        location: str | None = None,
        file_format: str = "parquet",
        existing: Mapping[str, str] | None = None,
    ):
        if not re.fullmatch(r"\w+", schema):
            raise ValueError(f"not a schema name: {schema!r}")
        self.spark = spark
        self.schema = schema
        self._file_format = file_format
        self._existing = dict(existing or {})
        self._attaching = Lock()
        if unknown := self._existing.keys() - TARGETS.keys():
            raise ValueError(
                f"the targets are {', '.join(TARGETS)}, not {', '.join(unknown)}"
            )
        create_sql = f"CREATE SCHEMA IF NOT EXISTS `{schema}`"
        if location:
            spark.sql(f"{create_sql} LOCATION :location", {"location": location})
        else:
            spark.sql(create_sql)
        self.location = unquote(spark.catalog.getDatabase(f"`{schema}`").locationUri)

    @classmethod
    def scratch(
        cls, spark: SparkSession, existing: Mapping[str, str] | None = None
    ) -> "Warehouse":
        """Create a scratch warehouse in the shared directory, for trial loads."""
        schema = f"scratch_{uuid.uuid4().hex}"
        return cls(
            spark, schema, new_scratch_path(spark, "warehouse"), existing=existing
        )

    def table(self, spec: TableSpec) -> Table:
        with self._attaching:
            return Table(
                self.spark, self.schema, self.location, spec, self._file_format
            ).attached()

    def target(self, name: str) -> Table:
        """Return the target table ``prices``, ``pricing_days``, ``exclusions`` or ``traders``."""
        default_table = self.table(TARGETS[name])
        if name not in self._existing:
            return default_table
        _, column_names = REPORTING_NAMES[name]
        return ExistingTable(default_table, self._existing[name], column_names)

    @cached_property
    def prices(self) -> Table:
        return self.target("prices")

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return f"{self.location}/_progress/{stream_name}"

    def table_names(self) -> set[str]:
        """Return the schema's table names in lower case, excluding temporary views."""
        tables_df = self.spark.sql(f"SHOW TABLES IN `{self.schema}`").where(
            "NOT isTemporary"
        )
        return {row.tableName.lower() for row in tables_df.collect()}

    def lookup_rows(self) -> DataFrame:
        """Union the three lookup tables, tagging each row with its ``lookup_table``."""
        return union_all(
            self.target(name).read().selectExpr(f"'{name}' AS lookup_table", "*")
            for name in LOOKUP_COLUMNS
        )

    def totals(self, names: Iterable[str] = TARGETS) -> dict[str, int]:
        """Log and return the target tables' row counts, as the final summary of a load."""
        counts_df = table_totals({name: self.target(name).read() for name in names})
        totals = {row.table_name: row.total for row in counts_df.collect()}
        log.info("rows in %s: %s", self.schema, totals)
        return totals

    def status(self) -> DataFrame:
        """Report whether each target table exists, its row count, and its next write mode."""
        counts_df = table_totals({name: self.target(name).read() for name in TARGETS})
        table_exists = F.col("table_name").isin(
            sorted(self.table_names() | self._existing.keys())
        )
        return counts_df.withColumn("table_exists", table_exists).selectExpr(
            "table_name",
            "table_exists",
            "if(table_exists, total, NULL) AS total",
            """CASE WHEN NOT table_exists THEN 'create' WHEN is_empty THEN 'insert' ELSE 'replace'
               END AS next_write""",
        )


def table_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its ``total`` and ``is_empty``, without reading any column."""
    return union_all(
        df.selectExpr(
            f"'{name}' AS table_name", "count(*) AS total", "count(*) = 0 AS is_empty"
        )
        for name, df in tables.items()
    )
