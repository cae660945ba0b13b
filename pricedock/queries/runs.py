"""Queries on each run's manifest files and expected load results."""

from pyspark.sql import DataFrame, SparkSession

from pricedock.layout import LOOKUP, PRICE_TABLE_COLUMNS
from pricedock.operators import lookups, manifests, validation
from pricedock.operators.joins import JoinSide
from pricedock.plans import fetching, stages
from pricedock.sources.landing import Landing


def manifest_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files in each valid manifest, routed to a stage by file name."""
    files = manifests.manifest_files(Landing.at(spark, folder).load_runs)
    return files.select("run_id", "file_name", "pos", "item_id", "route")


def manifest_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation errors of rejected manifests, per entry."""
    return manifests.manifest_faults(Landing.at(spark, folder).load_runs)


def file_price_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price type that each workbook and CSV file replaces, derived from its name."""
    files = manifests.manifest_files(Landing.at(spark, folder).load_runs)
    price_files = files.where(f"route != '{LOOKUP}'")
    return price_files.select("run_id", "file_name", "item_id", "route", "price_type")


def fetch_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the document store paths that each run needs."""
    landing = Landing.at(spark, folder)
    return fetching.build_fetch_paths(
        manifests.manifest_files(landing.load_runs), landing.sheet_lists
    )


def lookup_sheet_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Map each lookup table to its source sheet in each run's lookup workbook."""
    landing = Landing.at(spark, folder)
    return lookups.select_lookup_sheets_by_run(
        manifests.manifest_files(landing.load_runs), landing.sheet_lists
    )


def run_as_of_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the month-end date that each run assigns to its prices, or null if it has none."""
    landing = Landing.at(spark, folder)
    run_dates = landing.load_runs.select("run_id").join(
        stages.get_run_dates(landing), "run_id", "left"
    )
    return run_dates.select("run_id", "date_as_of")


def file_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Return every file that would fail its run, with its first validation error."""
    invalid_files = stages.validate_manifest_files(Landing.at(spark, folder)).where(
        "fault IS NOT NULL"
    )
    return invalid_files.select("run_id", "file_name", "item_id", "route", "fault")


def run_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each stage of each run loads, is skipped, fails or is never reached."""
    landing = Landing.at(spark, folder)
    return validation.summarize_run_stages(
        landing.load_runs, stages.validate_manifest_files(landing)
    )


def lookup_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that each run would write to the three lookup tables."""
    landing = Landing.at(spark, folder)
    workbooks = stages.get_valid_lookup_files(landing)
    rows = lookups.extract_lookup_rows_by_item(landing.sheet_ranges, workbooks)
    return (
        rows.join(workbooks.hinted, "item_id")
        .select("run_id", *rows.columns)
        .drop("item_id")
    )


def stamped_price_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned rows of each loadable price file, with price type and month-end date."""
    landing = Landing.at(spark, folder)
    files = JoinSide.of(
        stages.get_loadable_price_files(stages.validate_manifest_files(landing))
    )
    rows = stages.get_rows_with_file_metadata(landing, files)
    return rows.select("run_id", "file_name", "route", *PRICE_TABLE_COLUMNS)
