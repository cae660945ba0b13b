"""The landing area: raw manifests and file contents, with one Parquet table per dataset."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricedock.layout import TARGET_COLUMNS, build_string_schema
from pricedock.operators.joins import make_splittable
from pricedock.operators.multiline import merge_continuation_lines
from pricedock.session import path_exists

SCHEMAS = {
    "load_runs": "run_id bigint, triggered_at timestamp, manifest string",
    "sheet_lists": "item_id string, landed_at timestamp, payload string",
    "sheet_ranges": "item_id string, sheet_name string, landed_at timestamp, payload string",
    "csv_lines": "item_id string, line_no bigint, line_text string, landed_at timestamp",
    "csv_descriptors": "item_id string, landed_at timestamp, payload string",
    "file_descriptors": "item_id string, fetched_at timestamp, payload string",
    "csv_downloads": "download_url string, landed_at timestamp, file_bytes binary",
}
# The tables that hold the contents of each run's files.
CONTENT_TABLES = ("sheet_lists", "sheet_ranges", "csv_lines")


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name``, which may be a Parquet file or a directory of them."""
    return f"{folder}/{name}.parquet"


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a landing table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_landed_or_empty(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Like :func:`read_landed`, but return an empty DataFrame if the table does not exist."""
    if path_exists(spark, table_path(folder, name)):
        return read_landed(spark, folder, name)
    return spark.createDataFrame([], SCHEMAS[name]).limit(0)


def filter_not_landed(
    df: DataFrame, folder: str, name: str, key_columns: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is not yet in the landing table."""
    landed_keys_df = (
        read_landed_or_empty(df.sparkSession, folder, name)
        .select(*key_columns)
        .distinct()
    )
    return df.join(make_splittable(landed_keys_df), list(key_columns), "left_anti")


def append_landed(df: DataFrame, folder: str, name: str) -> None:
    """Append rows to a landing table, setting ``landed_at`` to the current timestamp.

    Sorting by item keeps few items in each row group, so scans for other items can skip it.
    """
    columns = StructType.fromDDL(SCHEMAS[name]).names
    output_df = df.withColumn("landed_at", F.current_timestamp()).select(columns)
    output_df.sortWithinPartitions("item_id").write.parquet(
        table_path(folder, name), mode="append"
    )


def stream_landed(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a landing table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(table_path(folder, name))


def create_run_df(
    spark: SparkSession,
    manifest: str,
    run_id: int,
    triggered_at: datetime | None = None,
) -> DataFrame:
    """Create a single ``load_runs`` row from a manifest supplied by a scheduler."""
    query = "SELECT bigint(?) AS run_id, ? AS triggered_at, string(?) AS manifest"
    return spark.sql(query, [run_id, triggered_at or datetime.now(UTC), manifest])


def read_stored(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Read the ``stored_<target>`` snapshot of one of the four target tables."""
    schema = build_string_schema(*TARGET_COLUMNS[target])
    return spark.read.schema(schema).parquet(table_path(folder, f"stored_{target}"))


class Landing:
    """The landing tables. Each is opened lazily, so a job needs only those it reads.

    Item content is immutable, but any row may have been delivered more than once. With
    ``join_lines``, a quoted CSV field may span multiple lines without making its file malformed.
    """

    def __init__(
        self, read_table: Callable[[str], DataFrame], join_lines: bool = False
    ):
        self._read = cache(read_table)
        self._join_lines = join_lines

    @classmethod
    def at(
        cls, spark: SparkSession, folder: str, join_lines: bool = False
    ) -> "Landing":
        """Open the landing area stored in ``folder``."""
        return cls(partial(read_landed, spark, folder), join_lines)

    def through(self, transform: Callable[[DataFrame], DataFrame]) -> "Landing":
        """Return a view of this landing area that applies ``transform`` to every table it reads."""
        return Landing(lambda name: transform(self._read(name)), self._join_lines)

    def refresh(self) -> None:
        """Clear the table cache so that subsequent reads see newly landed data."""
        self._read.cache_clear()

    @property
    def load_runs(self) -> DataFrame:
        return self._read("load_runs")

    @property
    def sheet_lists(self) -> DataFrame:
        return self._read("sheet_lists")

    @property
    def sheet_ranges(self) -> DataFrame:
        return self._read("sheet_ranges")

    @property
    def csv_lines(self) -> DataFrame:
        lines_df = self._read("csv_lines")
        return merge_continuation_lines(lines_df) if self._join_lines else lines_df

    @property
    def file_descriptors(self) -> DataFrame:
        return self._read("file_descriptors")

    @property
    def csv_downloads(self) -> DataFrame:
        return self._read("csv_downloads")
