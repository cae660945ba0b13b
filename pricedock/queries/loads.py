"""Dry-run loads: each query runs a job against a scratch warehouse and reads back the result."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedock.layout import CSV, LOOKUP, LOOKUP_COLUMNS, STAGES, WORKBOOK
from pricedock.operators.manifests import manifest_files
from pricedock.plans import history
from pricedock.plans.changes import CHANGE_FEED, compute_price_changes
from pricedock.plans.loader import Loader
from pricedock.plans.originals import snapshot_originals
from pricedock.plans.uploads import UPLOAD_QUARANTINE, load_uploads
from pricedock.queries.audits import preamble_date_check
from pricedock.queries.scratch import create_scratch_warehouse
from pricedock.sinks.warehouse import Warehouse, table_totals
from pricedock.sources.landing import Landing, read_stored

# The archive is loaded in two batches: first the runs before this cutoff, then all runs.
_FIRST_DELIVERY_CUTOFF = datetime(2025, 7, 1, tzinfo=UTC)


def load_all_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Load all three stages of every run and return the price table."""
    return _load(create_scratch_warehouse(spark, folder), folder, *STAGES).prices.read()


def load_lookup_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the lookup stage of every run and return the rows of the three lookup tables."""
    return _load(
        create_scratch_warehouse(spark, folder, LOOKUP_COLUMNS), folder, LOOKUP
    ).lookup_rows()


def load_workbook_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Load every run's workbooks, ignoring CSV files, and return the price table."""
    return _load(
        create_scratch_warehouse(spark, folder, ["prices"]), folder, WORKBOOK
    ).prices.read()


def load_csv_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Load every run's CSV files, ignoring price workbooks, and return the price table."""
    return _load(
        create_scratch_warehouse(spark, folder, ["prices"]), folder, CSV
    ).prices.read()


def load_into_empty_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Run an initial load that creates all tables and return row counts, with prices by type."""
    warehouse = _load(Warehouse.scratch(spark), folder, *STAGES)
    price_counts = warehouse.prices.read().groupBy("price_type").count()
    lookup_counts = table_totals(
        {name: warehouse.target(name).read() for name in LOOKUP_COLUMNS}
    )
    return price_counts.selectExpr(
        "'prices' AS table_name", "price_type", "count AS total"
    ).union(lookup_counts.selectExpr("table_name", "'' AS price_type", "total"))


def withdraw_bad_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price table after rolling back runs that loaded a CSV from the wrong month."""
    warehouse = create_scratch_warehouse(spark, folder)
    snapshot_originals(warehouse)
    loader = Loader(Landing.at(spark, folder), warehouse)
    loaded_csv_files = loader.apply(loader.landing.load_runs).files.where(
        f"route = '{CSV}'"
    )
    date_mismatches = preamble_date_check(spark, folder).where("status = 'mismatch'")
    loader.withdraw(loaded_csv_files.join(date_mismatches, "run_id", "left_semi"))
    return warehouse.prices.read()


def price_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows inserted or deleted by each load of a price type, with occurrence counts."""
    feed = Warehouse.scratch(spark).table(CHANGE_FEED)
    feed.refresh(
        compute_price_changes(
            Landing.at(spark, folder), read_stored(spark, folder, "prices")
        )
    )
    return feed.read()


def load_fault_log(spark: SparkSession, folder: str) -> DataFrame:
    """Validate all runs and return the log of manifest faults, file faults and missing dates."""
    landing = Landing.at(spark, folder)
    loader = Loader(landing, Warehouse.scratch(spark))
    loader.validate(landing.load_runs)
    return loader.fault_log.read()


def load_csv_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Load the manually uploaded CSV files and return the price table."""
    warehouse = create_scratch_warehouse(spark, folder, ["prices"])
    load_uploads(Landing.at(spark, folder), warehouse)
    return warehouse.prices.read()


def upload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the manually uploaded files that a load rejects, each with its rejection reason."""
    warehouse = Warehouse.scratch(spark)
    load_uploads(Landing.at(spark, folder), warehouse)
    return warehouse.table(UPLOAD_QUARANTINE).read()


def delete_price_types(spark: SparkSession, folder: str) -> DataFrame:
    """Delete every price type derived from a file name in any manifest and return the table."""
    prices = create_scratch_warehouse(spark, folder, ["prices"]).prices
    prices.delete_partitions(manifest_files(Landing.at(spark, folder).load_runs))
    return prices.read()


def upsert_prices_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every run's files as corrections by security code and return the price table."""
    prices = create_scratch_warehouse(spark, folder, ["prices"]).prices
    history.upsert_by_code(prices, Landing.at(spark, folder))
    return prices.read()


def append_price_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Build an archive of the stored prices and all loaded rows from two overlapping batches."""
    landing = Landing.at(spark, folder)
    archive = history.PriceArchive(Warehouse.scratch(spark))
    archive.start(read_stored(spark, folder, "prices"))
    earlier_runs = landing.load_runs.where(
        F.col("triggered_at") < _FIRST_DELIVERY_CUTOFF
    )
    for batch in (earlier_runs, landing.load_runs):
        archive.add_runs(landing, batch)
    return archive.read()


def month_end_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build a price history with the latest load of each price type for every month end."""
    table = Warehouse.scratch(spark).table(history.MONTH_END_HISTORY)
    history.initialize_month_end_history(table, read_stored(spark, folder, "prices"))
    history.backfill_month_ends(table, Landing.at(spark, folder))
    return table.read().drop("month")


def trader_assignment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each security's trader assignments with their validity periods."""
    table = Warehouse.scratch(spark).table(history.TRADER_HISTORY)
    table.refresh(history.build_trader_history(Landing.at(spark, folder)))
    return table.read()


def _load(warehouse: Warehouse, folder: str, *stages: str) -> Warehouse:
    landing = Landing.at(warehouse.spark, folder)
    Loader(landing, warehouse, stages).load(landing.load_runs)
    return warehouse
