"""A file-based catalog table and the write operations that the jobs use.

Every write goes through Spark's commit protocol: files are staged, and become visible only when
all tasks have succeeded. A failed task or lost executor therefore never leaves a partial write.
The application itself may still crash while the files are being moved. Writes that rewrite existing
rows cannot be safely retried after that, so they go through a redo log: see :meth:`Table.merge`.
"""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedock.operators.joins import JoinSide, is_in
from pricedock.session import checkpoint, path_exists

_OVERWRITE_SETTING = "spark.sql.sources.partitionOverwriteMode"
_OVERWRITE_SETTING_LOCK = Lock()
# The directory name under which Spark stores an empty partition value.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# The characters that Spark percent-encodes in a directory name, and the name's size limit in bytes.
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F"#%\x27*/:=?\[\\\]^{\x7F]"""
_MAX_NAME_BYTES = 255
# A partition value that is not a valid directory name is replaced by its hash, with this prefix.
# ``_EXACT_VALUE_COLUMN`` holds the original value. An empty string there marks a tombstone row.
_HASH_MARKER = "~sha256~"
_EXACT_VALUE_COLUMN = "exact_partition_value"
_DROPS_PER_STATEMENT = 200


@dataclass(frozen=True)
class TableSpec:
    """A table's name, column names and types, and optional string partition column."""

    name: str
    columns: Mapping[str, str]
    partition_by: str | None = None


def string_columns(*columns: str) -> dict[str, str]:
    """Map each column name to the string type, for use in a :class:`TableSpec`."""
    return dict.fromkeys(columns, "string")


def is_valid_partition_value(column: str) -> Column:
    """Check whether the column's value can round-trip through a partition directory name."""
    max_bytes = _MAX_NAME_BYTES - len(f"{column}=")
    return F.expr(f"""
        (octet_length({column}) <= {max_bytes // 3}
         OR octet_length({column}) + 2 * regexp_count({column}, r'{_ESCAPED_CHARS_PATTERN}') <= {max_bytes})
        AND NOT (contains({column}, char(0)) OR startswith({column}, '{_HASH_MARKER}')
                 OR {column} = '{_EMPTY_PARTITION}')""")


class Table:
    """A table in the schema stored at ``schema_location``.

    The table is created on first write and reads as empty until then. Its partition column may hold
    any string.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: str,
        schema_location: str,
        spec: TableSpec,
        file_format: str,
    ):
        self.spark = spark
        self.spec = spec
        self.name = f"`{schema}`.`{spec.name}`"
        self._schema = schema
        self._home = schema_location
        self._file_format = file_format
        self._key = spec.partition_by

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read all rows in declared column order; the catalog moves the partition column last."""
        return self._read(F.lit(True))

    def as_sql(self) -> str:
        """Return a SQL query equivalent to :meth:`read`, for use in view definitions."""
        return " UNION ALL ".join(
            f"SELECT {', '.join(columns)} FROM {self.name} WHERE {condition}"
            for columns, condition in self._readings()
        )

    def read_partitions(self, values: Sequence[str]) -> DataFrame:
        """Read the given :meth:`partitions`. The others are pruned without listing their files."""
        is_selected = is_in(self._key, values)
        return self._read(
            (is_selected | F.isnull(self._key)) if "" in values else is_selected
        )

    def partitions(self, among: DataFrame | None = None) -> list[str]:
        """List the stored partition names, optionally only those whose value occurs in ``among``.

        The collected result is bounded by the number of partitions in the catalog.
        """
        if not self.exists():
            return []
        # Directory names are percent-encoded, but a plus sign is literal.
        value = "url_decode(replace(substring_index(partition, '=', -1), '+', '%2B'))"
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self.name}").selectExpr(
            f"coalesce(nullif({value}, '{_EMPTY_PARTITION}'), '') AS {self._key}"
        )
        if among is not None:
            requested_df = self._as_stored(among.select(self._key).distinct())
            partitions_df = partitions_df.join(requested_df, self._key, "left_semi")
        return [value for (value,) in partitions_df.collect()]

    def create(self, location: str | None = None) -> None:
        """Create an empty table if it does not already exist."""
        dtypes = {
            **self.spec.columns,
            **(string_columns(_EXACT_VALUE_COLUMN) if self._key else {}),
        }
        columns = ", ".join(f"{name} {dtype}" for name, dtype in dtypes.items())
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING {self._file_format}",
            "OPTIONS (partitionOverwriteMode 'dynamic')",
        ]
        if self._key:
            clauses.append(f"PARTITIONED BY ({self._key})")
        if location:
            clauses.append("LOCATION :location")
        self.spark.sql(" ".join(clauses), {"location": location} if location else None)

    def create_as(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not already exist."""
        self._as_stored(
            self._clustered(df.select(*self.spec.columns))
        ).write.saveAsTable(
            self.name,
            format=self._file_format,
            mode="ignore",
            partitionBy=self._key,
            partitionOverwriteMode="dynamic",
        )

    def attached(self) -> "Table":
        """Register any files from an earlier session in the catalog, and return this table."""
        table_path = f"{self._home}/{self.spec.name}"
        if not self.exists() and path_exists(self.spark, table_path):
            self.create(location=table_path)
            if self._key:
                self.spark.catalog.recoverPartitions(self.name)
        return self

    def append(self, df: DataFrame) -> None:
        """Append ``df``, matching columns by name."""
        self.recover()
        self._insert(self._as_stored(self._clustered(df)), overwrite=False)

    def refresh(self, df: DataFrame) -> None:
        """Overwrite all rows of an unpartitioned table.

        Spark truncates such a table before it runs the query. The input is therefore checkpointed
        first, so that a failed query leaves the existing rows in place.
        """
        if self._key:
            raise ValueError(
                f"{self.name} is partitioned, and is replaced partition by partition"
            )
        self._insert(checkpoint(df) if self.exists() else df, overwrite=True)

    def replace_partitions(
        self, df: DataFrame, clear: DataFrame | None = None, is_clustered: bool = False
    ) -> None:
        """Overwrite the partitions present in ``df``, and drop the others listed in ``clear``.

        With ``is_clustered``, the rows are written without a rebalance shuffle.
        """
        self.recover()
        self._replace(df if is_clustered else self._clustered(df), clear)

    def write_partition(self, value: str, df: DataFrame) -> None:
        """Overwrite one partition without a shuffle, unless ``df`` is empty."""
        self.replace_partitions(
            df.withColumn(self._key, F.lit(value)), is_clustered=True
        )

    def merge(
        self,
        df: DataFrame,
        keys: JoinSide,
        on: Sequence[str],
        delete_only_partitions: DataFrame | None = None,
        label: str | None = None,
    ) -> None:
        """Delete the rows that match ``keys`` on the join columns ``on``, and insert ``df``.

        Only the partitions in ``keys`` are read and rewritten. ``delete_only_partitions`` lists
        those that receive no rows from ``df``, and may therefore end up empty.

        The retained rows have no other copy, so the new partition contents are first staged in one
        table, and the commit intent recorded in another. The next write, or :meth:`recover`,
        completes an interrupted commit. ``label`` identifies the merge to :meth:`resume`.
        """
        self.recover()
        affected_df = self.read_partitions(self.partitions(among=keys.rows))
        retained_df = affected_df.join(keys.hinted, list(on), "left_anti")
        merged_df = df.select(*self.spec.columns).unionByName(retained_df)
        self._commit(self._clustered(merged_df), delete_only_partitions, label)

    def recover(self) -> bool:
        """Complete any interrupted merge commit, and return whether there was one."""
        return self._finish() is not None

    def resume(self, label: str) -> bool:
        """Like :meth:`recover`, but return whether the merge had ``label`` and needs no rerun."""
        return (self._finish() or {}).get("label") == label

    def delete_partitions(self, keys_df: DataFrame) -> None:
        """Delete the partitions whose value occurs in ``keys_df``, without reading their rows."""
        self.recover()
        self._drop(self.partitions(among=keys_df))

    def delete_all(self) -> None:
        """Delete every row and keep the table."""
        self.recover()
        if self._key:
            self._drop(self.partitions())
        elif self.exists():
            self._insert(
                self.spark.sql(_empty_select_sql(self.spec.columns)), overwrite=True
            )

    def _commit(
        self,
        df: DataFrame,
        delete_only_partitions: DataFrame | None = None,
        label: str | None = None,
    ) -> None:
        pending_table, intent_table = self._redo_log()
        pending_table._insert(df, overwrite=True)
        emptied_df = self.spark.sql("SELECT string(NULL) AS emptied")
        if delete_only_partitions is not None:
            emptied_df = emptied_df.union(
                delete_only_partitions.subtract(
                    pending_table.read().select(self._key).distinct()
                )
            )
        # Write the intent as a single file so that it appears atomically.
        intent_table.append(emptied_df.withColumn("label", F.lit(label)).repartition(1))
        self.recover()

    def _finish(self) -> dict | None:
        """Replay the redo log and return one intent row, or None if no commit is pending."""
        if not path_exists(self.spark, f"{self._home}/{self.spec.name}_intent"):
            return None
        pending_table, intent_table = self._redo_log()
        # Use the stored schema, since an older intent table may not have the label column.
        intent_df = intent_table._stored()
        if (intent_row := intent_df.first()) is None:
            return None
        emptied_df = intent_df.select("emptied").toDF(self.spec.partition_by).dropna()
        self._publish(pending_table.read(), emptied_df)
        intent_table.delete_all()
        pending_table.delete_all()
        return intent_row.asDict()

    def _redo_log(self) -> list["Table"]:
        specs = [
            TableSpec(f"{self.spec.name}_pending", self.spec.columns),
            TableSpec(f"{self.spec.name}_intent", string_columns("emptied", "label")),
        ]
        table_args = self.spark, self._schema, self._home
        return [
            Table(*table_args, spec, self._file_format).attached() for spec in specs
        ]

    def _publish(self, df: DataFrame, emptied_df: DataFrame) -> None:
        self._replace(df, emptied_df)

    def _replace(self, df: DataFrame, clear: DataFrame | None) -> None:
        partitions_to_drop = [] if clear is None else self.partitions(among=clear)
        self._insert(self._as_stored(df), overwrite=True)
        self._drop(partitions_to_drop)

    def _read(self, condition: Column) -> DataFrame:
        if not self.exists():
            return self.spark.sql(_empty_select_sql(self.spec.columns))
        stored_df = self._stored().where(condition)
        dfs = (
            stored_df.where(predicate).selectExpr(*columns)
            for columns, predicate in self._readings()
        )
        return reduce(DataFrame.union, dfs)

    def _readings(self) -> Iterator[tuple[list[str], str]]:
        """Yield the projection and filter used to read each kind of partition.

        Hashed partitions are read separately, so a filter on the value still prunes all the others.
        """
        # An empty partition value is stored as if it were null.
        conditions_by_expr = {f"coalesce({self._key}, '')": "true"}
        if _EXACT_VALUE_COLUMN in self._stored().columns:
            is_unhashed = f"NOT startswith({self._key}, '{_HASH_MARKER}')"
            conditions_by_expr = {
                self._key: f"{is_unhashed} AND {_EXACT_VALUE_COLUMN} IS NULL",
                f"coalesce({_EXACT_VALUE_COLUMN}, '')": f"({is_unhashed}) IS NOT TRUE AND NOT {_EXACT_VALUE_COLUMN} <=> ''",
            }
        for expr, condition in conditions_by_expr.items():
            yield [
                f"{expr} AS {c}" if c == self._key else c for c in self.spec.columns
            ], condition

    def _stored(self) -> DataFrame:
        return self.spark.table(self.name)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        if not self._key:
            return df
        value = F.col(self._key)
        is_hashed = ~is_valid_partition_value(self._key)
        hashed_value = F.when(
            is_hashed, F.expr(f"'{_HASH_MARKER}' || sha2({self._key}, 256)")
        )
        return df.withColumns(
            {
                self._key: hashed_value.otherwise(value),
                _EXACT_VALUE_COLUMN: F.when(is_hashed, value),
            }
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition column to avoid small files and split large partitions."""
        return df.hint("rebalance", self._key) if self._key else df

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        if not self.exists():
            self.create()
            overwrite = False
        writer = df.selectExpr(*self._stored().columns).write
        if overwrite and self._key and not self._overwrites_by_partition():
            with _dynamic_partition_overwrite(self.spark):
                writer.insertInto(self.name, overwrite=True)
        else:
            writer.insertInto(self.name, overwrite=overwrite)

    def _overwrites_by_partition(self) -> bool:
        """Check for the dynamic overwrite option, which a table created elsewhere may lack."""
        description = self._description()
        if self._partition_columns(description) != [self._key]:
            raise ValueError(f"{self.name} must be partitioned by {self._key}")
        options = description.get("storage_properties", {})
        mode = {name.lower(): value for name, value in options.items()}.get(
            "partitionoverwritemode"
        )
        if mode and mode.lower() != "dynamic":
            raise ValueError(
                f"{self.name} is set up to lose all its partitions in an overwrite"
            )
        return bool(mode)

    def _partition_columns(self, description: dict) -> list[str]:
        return [name.lower() for name in description.get("partition_columns", [])]

    def _description(self) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        )

    def _drop(self, values: Sequence[str]) -> None:
        if not values:
            return
        description = self._description()
        [column] = description["partition_columns"]
        values = [value or _EMPTY_PARTITION for value in values]
        if description["type"] != "MANAGED":
            self._erase(column, values)
        for batch in batched(values, _DROPS_PER_STATEMENT):
            arguments = {f"value{index}": value for index, value in enumerate(batch)}
            partitions = ", ".join(
                f"PARTITION (`{column}` = :{name})" for name in arguments
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {partitions}", arguments
            )

    def _erase(self, column: str, values: Sequence[str]) -> None:
        """Clear external partitions, whose rows would survive a drop and could be re-registered.

        A single job can only overwrite partitions it writes rows to, so each gets a tombstone row.
        """
        data_columns = {
            name: dtype
            for name, dtype in self.spec.columns.items()
            if name != self._key
        }
        if _EXACT_VALUE_COLUMN in self._stored().columns:
            partition_values = F.explode(
                F.from_json(F.lit(json.dumps(values)), "array<string>")
            )
            tombstone_df = self.spark.sql(
                f"SELECT {_null_columns_sql(data_columns)}, '' AS {_EXACT_VALUE_COLUMN}"
            )
            self._insert(
                tombstone_df.withColumn(self._key, partition_values), overwrite=True
            )
        else:
            overwrite = f"INSERT OVERWRITE {self.name} PARTITION (`{column}` = :value)"
            for value in values:
                self.spark.sql(
                    f"{overwrite} {_empty_select_sql(data_columns)}", {"value": value}
                )


class ExistingTable(Table):
    """A table created elsewhere, written in place under its own table and column names.

    ``column_names`` are its names for the columns of ``template``, in the same order. If it is not
    partitioned like ``template``, replacing any rows rewrites the whole table through the redo log.
    If it is, partition values must be valid directory names, and a write with any other value fails
    before it changes anything.
    """

    def __init__(self, template: Table, name: str, column_names: Sequence[str]):
        # The redo log is named after this table and stored in the warehouse.
        spec = replace(
            template.spec, name=re.sub(r"[^a-z0-9]+", "_", f"adopted {name.lower()}")
        )
        super().__init__(
            template.spark,
            template._schema,
            template._home,
            spec,
            template._file_format,
        )
        self.name = name
        table_type = (
            self.spark.catalog.getTable(name).tableType if self.exists() else None
        )
        if table_type not in ("MANAGED", "EXTERNAL"):
            raise ValueError(f"the catalog has no table {name}")
        self._own_names = {
            alias.lower(): column
            for alias, column in zip(column_names, template.spec.columns)
        }
        self._own_names |= {column: column for column in template.spec.columns}
        if sorted(self._stored().columns) != sorted(template.spec.columns):
            raise ValueError(
                f"{name} must have exactly the columns {', '.join(column_names)}"
            )
        partitioned_by = self._partition_columns(self._description())
        if partitioned_by not in ([], [self._key]):
            raise ValueError(
                f"{name} cannot be loaded while it is partitioned by {partitioned_by}"
            )
        self._key = self._key if partitioned_by else None

    def replace_partitions(
        self, df: DataFrame, clear: DataFrame | None = None, is_clustered: bool = False
    ) -> None:
        if self._key:
            super().replace_partitions(df, clear, is_clustered)
            return
        self.recover()
        key = self.spec.partition_by
        df = checkpoint(df.select(*self.spec.columns))
        replaced_keys_df = (
            df.select(key) if clear is None else df.select(key).union(clear.select(key))
        )
        retained_df = self.read().join(
            JoinSide.of(replaced_keys_df.distinct()).hinted, key, "left_anti"
        )
        self._commit(df.unionByName(retained_df))

    def delete_partitions(self, keys_df: DataFrame) -> None:
        self.replace_partitions(
            self.spark.sql(_empty_select_sql(self.spec.columns)), clear=keys_df
        )

    def _publish(self, df: DataFrame, emptied_df: DataFrame) -> None:
        self._replace(df, emptied_df if self._key else None)

    def _stored(self) -> DataFrame:
        stored_df = self.spark.table(self.name)
        return stored_df.toDF(
            *(self._own_names.get(name.lower(), name) for name in stored_df.columns)
        )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df

    def _partition_columns(self, description: dict) -> list[str]:
        return [
            self._own_names[name] for name in super()._partition_columns(description)
        ]


@contextmanager
def _dynamic_partition_overwrite(spark: SparkSession) -> Iterator[None]:
    with _OVERWRITE_SETTING_LOCK:
        previous_mode = spark.conf.get(_OVERWRITE_SETTING)
        spark.conf.set(_OVERWRITE_SETTING, "dynamic")
        try:
            yield
        finally:
            spark.conf.set(_OVERWRITE_SETTING, previous_mode)


def _null_columns_sql(columns: Mapping[str, str]) -> str:
    return ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()
    )


def _empty_select_sql(columns: Mapping[str, str]) -> str:
    return f"SELECT {_null_columns_sql(columns)} WHERE false"
