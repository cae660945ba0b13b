"""Audit queries for the landed files and how the runs load them."""

from pyspark.sql import DataFrame, SparkSession

from pricedock.operators.manifests import manifest_files
from pricedock.plans.stages import get_run_dates
from pricedock.reports import intake, loads
from pricedock.sources.landing import Landing, read_stored


def landing_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report which files landed on time, landed late, are missing or are not in any manifest."""
    landing = Landing.at(spark, folder)
    landing_tables = landing.sheet_lists, landing.sheet_ranges, landing.csv_lines
    return intake.landing_reconciliation(
        manifest_files(landing.load_runs), *landing_tables
    )


def type_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find price types supplied by multiple files in the same run."""
    return intake.type_collisions(manifest_files(Landing.at(spark, folder).load_runs))


def header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find header cells in price files that differ from the expected header."""
    landing = Landing.at(spark, folder)
    return intake.header_drift(landing.sheet_ranges, landing.csv_lines)


def cleaning_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the blank, duplicate and retained rows in each price file."""
    landing = Landing.at(spark, folder)
    return intake.cleaning_counts(landing.sheet_ranges, landing.csv_lines)


def sheet_display_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Find workbook cells whose loaded value differs from their displayed text."""
    return intake.sheet_display_differences(Landing.at(spark, folder).sheet_ranges)


def preamble_date_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each CSV file's preamble date falls in its run's as-of month."""
    landing = Landing.at(spark, folder)
    files = manifest_files(landing.load_runs)
    return intake.preamble_date_check(files, get_run_dates(landing), landing.csv_lines)


def approx_distinct_securities(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct securities in the landed CSV files, per day and overall."""
    return intake.approx_distinct_securities(Landing.at(spark, folder).csv_lines)


def type_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the run and files that last replaced each price type."""
    return loads.type_lineage(Landing.at(spark, folder))


def replace_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that the runs would keep, remove and add for each price type."""
    return loads.replace_preview(
        Landing.at(spark, folder), read_stored(spark, folder, "prices")
    )


def workbook_csv_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the marks that are removed, added or changed when a CSV file overwrites a workbook."""
    return loads.workbook_csv_differences(Landing.at(spark, folder))


def unchanged_reloads(spark: SparkSession, folder: str) -> DataFrame:
    """Find loads whose prices are identical to the previous load of the same price type."""
    return loads.unchanged_reloads(Landing.at(spark, folder))


def load_timeliness(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each month's day-1 and day-2 prices were loaded by their due date."""
    return loads.load_timeliness(Landing.at(spark, folder))
