"""Extract the pricing calendar, excluded securities and trader mapping from lookup workbooks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedock.layout import CALENDAR_SHEET, EXCLUSION_SHEET, LOOKUP_COLUMNS
from pricedock.operators.cleaning import expand_cells
from pricedock.operators.joins import JoinSide, make_splittable
from pricedock.operators.manifests import select_lookup_files
from pricedock.operators.sheets import SHEET_KEY, extract_non_blank_rows, sheet_names

_FIXED_SHEETS = {"pricing_days": CALENDAR_SHEET, "exclusions": EXCLUSION_SHEET}

# Maps a workbook's sheet ``names`` to one row per lookup table with its source sheet, or null.
_SELECT_SHEETS_SQL = f"""explode(map(
    'pricing_days', if(array_contains(names, '{CALENDAR_SHEET}'), '{CALENDAR_SHEET}', NULL),
    'exclusions', if(array_contains(names, '{EXCLUSION_SHEET}'), '{EXCLUSION_SHEET}', NULL),
    'traders', try_element_at(
        filter(names, name -> name NOT IN ('{CALENDAR_SHEET}', '{EXCLUSION_SHEET}')), -1)
)) AS (lookup_table, sheet_name)"""


def select_lookup_sheets_by_run(files: DataFrame, sheet_lists: DataFrame) -> DataFrame:
    """Select the source sheet for each of the three lookup tables in each run's lookup workbook.

    The trader mapping is the last sheet that is neither the calendar nor the exclusion list.
    """
    workbooks_df = select_lookup_files(files).join(
        make_splittable(_get_sheet_names(sheet_lists)), "item_id", "left"
    )
    return workbooks_df.selectExpr(
        "run_id", "file_name", "item_id", _SELECT_SHEETS_SQL
    ).select("run_id", "lookup_table", "file_name", "item_id", "sheet_name")


def select_lookup_sheets_by_item(sheet_lists: DataFrame) -> DataFrame:
    """Select each lookup table's source sheet by ``item_id``, for workbooks with a calendar."""
    workbooks_df = _get_sheet_names(sheet_lists).where(
        f"array_contains(names, '{CALENDAR_SHEET}')"
    )
    return workbooks_df.selectExpr("item_id", _SELECT_SHEETS_SQL)


def extract_lookup_rows(sheets: DataFrame, table: str, trader_sheet: str) -> DataFrame:
    """Extract the cleaned rows for a lookup ``table`` from the ``sheets`` of one valid workbook."""
    sheet_df = sheets.where(
        F.col("sheet_name") == _FIXED_SHEETS.get(table, trader_sheet)
    )
    return expand_cells(
        extract_non_blank_rows(sheet_df), [], LOOKUP_COLUMNS[table]
    ).distinct()


def extract_lookup_rows_by_item(
    sheet_ranges: DataFrame,
    workbooks: JoinSide,
    tables: Sequence[str] = tuple(LOOKUP_COLUMNS),
) -> DataFrame:
    """Extract the cleaned rows for ``tables`` from multiple valid ``workbooks``, by ``item_id``.

    Each row populates the columns of its ``lookup_table``; other tables' columns are null.
    """
    fixed_sheets_sql = ", ".join(
        f"'{table}', '{sheet}'" for table, sheet in _FIXED_SHEETS.items()
    )
    sheets_df = workbooks.rows.selectExpr(
        "item_id",
        f"explode(map({fixed_sheets_sql}, 'traders', trader_sheet)) AS (lookup_table, sheet_name)",
    )
    selected_sheets = JoinSide.of(
        sheets_df.where(F.col("lookup_table").isin(*tables)).distinct()
    )
    keys = ["item_id", "lookup_table"]
    cell_columns = [
        f"cell_{index}" for index in range(max(map(len, LOOKUP_COLUMNS.values())))
    ]
    cells_df = expand_cells(
        extract_non_blank_rows(sheet_ranges.join(selected_sheets.hinted, SHEET_KEY)),
        keys,
        cell_columns,
    )
    column_exprs = (
        f"if(lookup_table = '{table}', {cell}, NULL) AS {column}"
        for table in tables
        for cell, column in zip(cell_columns, LOOKUP_COLUMNS[table])
    )
    return cells_df.distinct().selectExpr(*keys, *column_exprs)


def _get_sheet_names(sheet_lists: DataFrame) -> DataFrame:
    return sheet_lists.select("item_id", sheet_names().alias("names")).dropDuplicates(
        ["item_id"]
    )
