"""Keep what the loader's replacements and refreshes erase, and merge files as corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedock.functions.cells import displayed_date
from pricedock.layout import PRICE_TABLE_COLUMNS
from pricedock.operators.joins import JoinSide
from pricedock.operators.lookups import extract_lookup_rows_by_item
from pricedock.operators.manifests import manifest_files
from pricedock.operators.sequences import with_streak_number
from pricedock.plans.originals import read_original_rows
from pricedock.plans.stages import (
    validate_manifest_files,
    get_latest_row_candidates,
    get_loadable_price_files,
    filter_to_latest_stage,
    get_valid_lookup_files,
    stage_order,
    get_rows_with_file_metadata,
    get_keys_without_rows,
)
from pricedock.session import checkpoint
from pricedock.sinks.tables import Table, TableSpec, string_columns
from pricedock.sinks.warehouse import Warehouse
from pricedock.sources.landing import Landing

PRICE_ARCHIVE = TableSpec(
    "price_archive",
    {
        "run_id": "bigint",
        **string_columns("file_name", *PRICE_TABLE_COLUMNS, "delivery"),
    },
    partition_by="delivery",
)
# The runs of each delivery that the archive holds in full. The first has none.
ARCHIVED_RUNS = TableSpec("archived_runs", {"run_id": "bigint", "delivery": "bigint"})
# Partitioned by month, so a new load leaves earlier months untouched.
MONTH_END_HISTORY = TableSpec(
    "month_end_history",
    string_columns(*PRICE_TABLE_COLUMNS, "month"),
    partition_by="month",
)
TRADER_HISTORY = TableSpec(
    "trader_history",
    {
        "sycode": "string",
        "version": "int",
        "traders": "array<string>",
        "n_runs": "bigint",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
    },
)

_MONTH_END_KEY = ["price_type", "date_as_of"]
_SECURITY_KEY = ["geneva_sycode", "price_type"]


def update_histories(landing: Landing, warehouse: Warehouse) -> None:
    """Archive the new runs, and work out the month-end and trader histories from all runs."""
    initialize_histories(warehouse, read_original_rows(warehouse, "prices"))
    PriceArchive(warehouse).add_runs(landing, landing.load_runs)
    backfill_month_ends(warehouse.table(MONTH_END_HISTORY), landing)
    warehouse.table(TRADER_HISTORY).refresh(build_trader_history(landing))


def initialize_histories(warehouse: Warehouse, prices: DataFrame) -> None:
    """Begin both price histories, unless they are begun, with the prices from before any run."""
    PriceArchive(warehouse).start(prices)
    initialize_month_end_history(warehouse.table(MONTH_END_HISTORY), prices)


class PriceArchive:
    """Every price row that was ever stored or loaded, exactly once.

    Each delivery is a partition of its own, and is listed once it is whole. One that was cut short
    is not listed, so the next delivery takes its number and its place.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(PRICE_ARCHIVE)
        self._listed = warehouse.table(ARCHIVED_RUNS)

    def read(self) -> DataFrame:
        """The rows of all whole deliveries."""
        return (
            self.table.read()
            .where(f"delivery != '{self._next_delivery()}'")
            .drop("delivery")
        )

    def start(self, prices: DataFrame) -> None:
        """Make prices whose run and file are not known the first delivery, unless there is one."""
        if self._next_delivery() == 0:
            rows = prices.selectExpr(
                "bigint(NULL) AS run_id", "string(NULL) AS file_name", "*"
            )
            self._deliver(
                rows, prices.sparkSession.sql("SELECT bigint(NULL) AS run_id")
            )

    def add_runs(self, landing: Landing, runs: DataFrame) -> None:
        """Append all that ``runs`` load, skipping the runs that the archive already holds."""
        new_runs = runs.join(self._listed.read(), "run_id", "left_anti")
        files = JoinSide.of(_get_loaded_files(landing, new_runs).where("has_rows"))
        self._deliver(
            get_rows_with_file_metadata(landing, files),
            files.rows.select("run_id").distinct(),
        )

    def _deliver(self, rows: DataFrame, runs: DataFrame) -> None:
        number = self._next_delivery()
        self.table.delete_partitions(
            rows.sparkSession.sql(f"SELECT '{number}' AS delivery")
        )
        self.table.write_partition(str(number), rows)
        # As a single file, the list of a delivery's runs appears whole or not at all.
        self._listed.append(runs.withColumn("delivery", F.lit(number)).repartition(1))

    def _next_delivery(self) -> int:
        return (
            self._listed.read().selectExpr("coalesce(max(delivery) + 1, 0)").first()[0]
        )


def initialize_month_end_history(history: Table, prices: DataFrame) -> None:
    """Create the month-end history, unless it exists, from the current prices."""
    history.create_as(_with_month(prices))


def backfill_month_ends(
    history: Table, landing: Landing, runs: DataFrame | None = None
) -> None:
    """Give each type and month end of ``history`` the rows of the last stage that loaded it.

    ``runs`` default to all landed ones. Pass only those since the last backfill to keep it current.
    """
    files = _get_latest_files_per_month_end(landing, runs)
    label = _compute_merge_fingerprint(files, _MONTH_END_KEY)
    if history.resume(label):
        return
    rowless = get_keys_without_rows(files.rows, "month")
    history.merge(
        get_rows_with_file_metadata(landing, files),
        files,
        _MONTH_END_KEY,
        rowless,
        label,
    )


def get_month_end_marks(history: DataFrame, landing: Landing) -> DataFrame:
    """The marks that :func:`backfill_month_ends` would leave, give or take repeated rows."""
    files = _get_latest_files_per_month_end(landing)
    kept = history.join(files.hinted, _MONTH_END_KEY, "left_anti")
    columns = ["geneva_sycode", "ag_mark"]
    loaded = get_rows_with_file_metadata(landing, files, columns=columns).select(
        *columns, *_MONTH_END_KEY
    )
    return loaded.union(kept.select(loaded.columns))


def upsert_by_code(
    prices: Table, landing: Landing, runs: DataFrame | None = None
) -> None:
    """Replace only the securities that files bring, and keep the rest of their types.

    Each security of a type gets all its rows from the last stage of ``runs`` that has any. A window
    would hold all rows of a catch-all code in one task, so that stage is found by an aggregate.
    """
    files = JoinSide.of(_get_loaded_files(landing, runs))
    label = _compute_merge_fingerprint(files, _SECURITY_KEY)
    if prices.resume(label):
        return
    stamped = checkpoint(get_latest_row_candidates(landing, files))
    latest = JoinSide.of(
        stamped.groupBy(*_SECURITY_KEY).agg(F.expr("max(stage) AS stage"))
    )
    rows = stamped.join(latest.hinted, [*_SECURITY_KEY, "stage"], "left_semi")
    prices.merge(rows, latest, _SECURITY_KEY, label=label)


def build_trader_history(landing: Landing) -> DataFrame:
    """Who answered for each security from when to when: a row per code and version.

    A version is a stretch of successive runs that list the same traders for the code. Lookup
    workbooks mostly cover one book, so a run that does not list a code ends nothing.
    """
    workbooks = get_valid_lookup_files(landing)
    listed = (
        extract_lookup_rows_by_item(landing.sheet_ranges, workbooks, ["traders"])
        .where("sycode != ''")
        .groupBy("sycode", "item_id")
        .agg(F.expr("sort_array(collect_list(nullif(trader, ''))) AS traders"))
        .join(workbooks.hinted, "item_id")
        .select("sycode", "triggered_at", "run_id", "traders")
    )
    versions = checkpoint(
        with_streak_number(
            listed, ["sycode"], ["triggered_at", "run_id"], "traders", "version"
        )
        .groupBy("sycode", F.expr("int(version) AS version"), "traders")
        .agg(F.expr("count(*) AS n_runs"), F.expr("min(triggered_at) AS valid_from"))
    )
    ends = versions.selectExpr(
        "sycode", "version - 1 AS version", "valid_from AS valid_to"
    )
    return versions.join(ends.where("version > 0"), ["sycode", "version"], "left")


def _get_loaded_files(landing: Landing, runs: DataFrame | None) -> DataFrame:
    named = None if runs is None else JoinSide.of(manifest_files(runs))
    return get_loadable_price_files(validate_manifest_files(landing, named), "max_rows")


def _compute_merge_fingerprint(files: JoinSide, key: list[str]) -> str:
    """The same for merges of the same files. Items never change, but their lines may land late."""
    digest = files.rows.selectExpr(
        "count(*)", "sum(CAST(xxhash64(*) AS decimal(38)))"
    ).first()
    return " ".join(map(str, [*key, *digest]))


def _get_latest_files_per_month_end(
    landing: Landing, runs: DataFrame | None = None
) -> JoinSide:
    return JoinSide.of(
        _with_month(
            filter_to_latest_stage(_get_loaded_files(landing, runs), *_MONTH_END_KEY)
        )
    )


def _with_month(rows: DataFrame) -> DataFrame:
    """Add the ``month`` of ``date_as_of`` as YYYY-MM, or empty if that is no date."""
    month = F.date_format(displayed_date("date_as_of"), "yyyy-MM")
    return rows.withColumn("month", F.coalesce(month, F.lit("")))
