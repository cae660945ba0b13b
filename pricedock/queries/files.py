"""Queries on the contents of landed workbooks, CSV files and uploads, in a manifest or not."""

from pyspark.sql import DataFrame, SparkSession

from pricedock.operators import csv_files, downloads, multiline, sheets
from pricedock.queries.scratch import write_rejects
from pricedock.session import checkpoint
from pricedock.sources.landing import Landing


def sheet_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List each workbook's sheets in order. An unreadable sheet list is reported as position -1."""
    return sheets.build_sheet_catalog(Landing.at(spark, folder).sheet_lists)


def sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sheet row as typed values and displayed text, quarantining unreadable sheets."""
    grids = checkpoint(sheets.parse_sheet_grids(Landing.at(spark, folder).sheet_ranges))
    write_rejects(sheets.find_unreadable_grids(grids), "unreadable-sheets")
    return sheets.explode_sheet_grids(grids)


def unreadable_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Find sheets that must be refetched because their values or text cannot be parsed."""
    return sheets.find_unreadable_grids(
        sheets.parse_sheet_grids(Landing.at(spark, folder).sheet_ranges)
    )


def sheet_cells_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """Return each non-empty cell with its column name from the sheet's first row."""
    return sheets.extract_cells_by_header(Landing.at(spark, folder).sheet_ranges)


def workbook_price_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned price rows of every valid price workbook."""
    return sheets.workbook_price_rows(Landing.at(spark, folder).sheet_ranges)


def csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Split each CSV line into fields and classify it as preamble, header or data."""
    return csv_files.csv_records(Landing.at(spark, folder).csv_lines)


def csv_price_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned price rows of every valid CSV file."""
    return csv_files.csv_price_rows(Landing.at(spark, folder).csv_lines)


def csv_multiline_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the records of every CSV file, allowing quoted fields to span multiple lines."""
    return multiline.parse_multiline_records(Landing.at(spark, folder).csv_lines)


def recovered_price_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned price rows of CSV files that are valid only with multiline parsing."""
    _, merged_lines = multiline.recover_multiline_files(
        Landing.at(spark, folder).csv_lines
    )
    return csv_files.csv_price_rows(merged_lines)


def download_status(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each upload's latest descriptor resolves to a valid UTF-8 download."""
    landing = Landing.at(spark, folder)
    return downloads.download_status(landing.file_descriptors, landing.csv_downloads)


def download_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the numbered lines of each download, quarantining downloads that are not UTF-8."""
    csv_downloads = Landing.at(spark, folder).csv_downloads
    write_rejects(
        downloads.find_undecodable_downloads(csv_downloads), "undecodable-downloads"
    )
    return downloads.download_lines(csv_downloads)
