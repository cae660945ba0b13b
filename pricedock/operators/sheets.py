"""Parse workbooks from the document store: a JSON sheet list and one JSON payload per sheet.

Each payload contains both the typed ``values`` and the displayed ``text``; row 0 is the header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricedock.functions.cells import normalize_column_name
from pricedock.functions.json_values import (
    parse_scalar_grid,
    get_string_field_from_array,
)
from pricedock.layout import CALENDAR_SHEET, PRICE_COLUMNS, PRICE_SHEET
from pricedock.operators.cleaning import (
    IS_NON_BLANK,
    expand_cells,
    deduplicate_large_rows,
)

SHEET_KEY = ["item_id", "sheet_name"]
DATA_ROWS_SQL = "slice(grid, 2, size(grid))"


def sheet_names() -> Column:
    """Return the names in a sheet list payload, in order, or null if it is unreadable."""
    return get_string_field_from_array("payload", "value", "name")


def build_sheet_catalog(sheet_lists: DataFrame) -> DataFrame:
    """List each workbook's sheets by position. An unreadable list yields a null name at -1."""
    sheets = sheet_lists.withColumn("names", sheet_names()).selectExpr(
        "item_id",
        "names IS NULL AS unreadable",
        "posexplode_outer(names) AS (pos, sheet_name)",
    )
    return (
        sheets.where("unreadable OR sheet_name IS NOT NULL")
        .selectExpr("item_id", "coalesce(pos, -1) AS sheet_pos", "sheet_name")
        .distinct()
    )


def parse_sheet_grids(sheet_ranges: DataFrame) -> DataFrame:
    """Parse each sheet into one string ``grid`` per ``cell_form``, or null if unreadable."""
    cell_forms = ["values", "text"]
    grids = F.map_from_arrays(
        F.lit(cell_forms),
        F.array([parse_scalar_grid("payload", form) for form in cell_forms]),
    )
    deduplicated = deduplicate_large_rows(sheet_ranges, SHEET_KEY)
    return deduplicated.select(*SHEET_KEY, F.explode(grids).alias("cell_form", "grid"))


def explode_sheet_grids(grids: DataFrame) -> DataFrame:
    """Explode the readable grids from :func:`parse_sheet_grids` into one string array per row."""
    return grids.selectExpr(
        *SHEET_KEY, "cell_form", "posexplode(grid) AS (row_no, cells)"
    )


def find_unreadable_grids(grids: DataFrame) -> DataFrame:
    """Return the rows from :func:`parse_sheet_grids` whose grid could not be parsed."""
    return grids.where("grid IS NULL").drop("grid")


def extract_cells_by_header(sheet_ranges: DataFrame) -> DataFrame:
    """Return each non-empty cell with the normalized column name from its sheet's header."""
    grids = deduplicate_large_rows(sheet_ranges, SHEET_KEY).withColumn(
        "grid", parse_scalar_grid("payload", "values")
    )
    rows = grids.selectExpr(*SHEET_KEY, "grid[0] AS header", "grid").selectExpr(
        *SHEET_KEY, "header", f"posexplode({DATA_ROWS_SQL}) AS (row_pos, cells)"
    )
    cells = rows.selectExpr(
        *SHEET_KEY, "header", "row_pos", "posexplode(cells) AS (col_pos, cell)"
    )
    return cells.where("cell != ''").select(
        *SHEET_KEY,
        F.expr("row_pos + 1 AS row_no"),
        F.expr("col_pos + 1 AS col_no"),
        normalize_column_name("get(header, col_pos)").alias("column_name"),
        "cell",
    )


def with_grid(sheet_ranges: DataFrame) -> DataFrame:
    """Replace ``payload`` with the parsed ``grid`` to load, or null if it is unreadable.

    The calendar uses the displayed text because its typed dates are serial numbers. All other
    sheets use the typed values.
    """
    is_calendar = F.expr(f"sheet_name = '{CALENDAR_SHEET}'")
    text_grid = parse_scalar_grid("payload", "text")
    values_grid = parse_scalar_grid("payload", "values")
    grid = F.when(is_calendar, text_grid).otherwise(values_grid)
    return sheet_ranges.withColumn("grid", grid).drop("payload")


def extract_non_blank_rows(sheet_ranges: DataFrame) -> DataFrame:
    """Return the ``cells`` of each non-blank row below the header."""
    rows = with_grid(sheet_ranges).withColumn(
        "cells", F.expr(f"explode({DATA_ROWS_SQL})")
    )
    return rows.where(IS_NON_BLANK).drop("grid")


def profile_sheets(sheet_ranges: DataFrame) -> DataFrame:
    """Compute per-sheet statistics for validation. ``width`` is null for unreadable sheets.

    Sheets are profiled map-side to avoid shuffling payloads.
    """
    profiles = with_grid(sheet_ranges).selectExpr(
        *SHEET_KEY,
        "array_max(transform(grid, cells -> size(cells))) AS width",
        f"exists({DATA_ROWS_SQL}, cells -> {IS_NON_BLANK}) AS has_rows",
        "bigint(array_size(grid)) AS max_rows",
        "get(grid, 1) AS first_row",
    )
    return profiles.dropDuplicates(SHEET_KEY)


def select_price_sheets(sheet_ranges: DataFrame) -> DataFrame:
    """Select the price sheet of each workbook."""
    return sheet_ranges.where(f"sheet_name = '{PRICE_SHEET}'")


def validate_price_workbooks(sheet_ranges: DataFrame) -> DataFrame:
    """Return ``fault`` (``malformed``, ``width`` or null) and ``has_rows`` per price workbook."""
    return profile_sheets(select_price_sheets(sheet_ranges)).selectExpr(
        "item_id",
        f"""CASE WHEN width IS NULL THEN 'malformed'
                 WHEN width != {len(PRICE_COLUMNS)} THEN 'width'
            END AS fault""",
        "has_rows",
    )


def get_valid_price_grids(sheet_ranges: DataFrame) -> DataFrame:
    """Return ``item_id`` and ``grid`` for each valid price sheet, including duplicates."""
    has_valid_width = (
        f"array_max(transform(found, cells -> size(cells))) = {len(PRICE_COLUMNS)}"
    )
    # A plain filter would be pushed down below the projection and parse the payload twice.
    return with_grid(select_price_sheets(sheet_ranges)).selectExpr(
        "item_id", f"explode(filter(array(grid), found -> {has_valid_width})) AS grid"
    )


def extract_sheet_price_rows(sheet_ranges: DataFrame) -> DataFrame:
    """Return the non-blank rows of every valid price sheet, including duplicates."""
    rows = get_valid_price_grids(sheet_ranges).selectExpr(
        "item_id", f"explode({DATA_ROWS_SQL}) AS cells"
    )
    return expand_cells(rows.where(IS_NON_BLANK), ["item_id"], PRICE_COLUMNS)


def workbook_price_rows(sheet_ranges: DataFrame) -> DataFrame:
    """Return the distinct price rows of every valid price workbook, by ``item_id``."""
    return extract_sheet_price_rows(sheet_ranges).distinct()
