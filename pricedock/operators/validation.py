"""Validate files and determine which stages of a run can load, before anything is written.

Each landed item is validated once, regardless of how many runs reference it. All windows here are
partitioned by run, so their size is bounded by the run's manifest.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedock.functions.file_names import get_stage_index
from pricedock.layout import (
    CALENDAR_SHEET,
    CSV,
    LOOKUP,
    LOOKUP_COLUMNS,
    PRICE_COLUMNS,
    PRICE_SHEET,
    STAGES,
    WORKBOOK,
)
from pricedock.operators.cleaning import union_all
from pricedock.operators.csv_files import validate_csv_files
from pricedock.operators.joins import make_splittable
from pricedock.operators.lookups import select_lookup_sheets_by_item
from pricedock.operators.manifests import manifest_faults, parse_manifests
from pricedock.operators.sheets import SHEET_KEY, profile_sheets

_SHEET_COLUMNS = {"prices": PRICE_COLUMNS, **LOOKUP_COLUMNS}
_RUN_WINDOW_SQL = "OVER (PARTITION BY run_id)"
_MONTH_END_SQL = "nullif(get(calendar_row, 0), '')"
_IS_DATE_MISSING = f"route != '{LOOKUP}' AND date_as_of IS NULL"


def validate_items(
    sheet_lists: DataFrame, sheet_ranges: DataFrame, csv_lines: DataFrame | None = None
) -> DataFrame:
    """Return ``fault`` and ``has_rows`` for each landed item and applicable route.

    Lookup workbooks also get ``trader_sheet`` and ``calendar_row``. The latter is the calendar's
    first data row, which holds the current month end and its two due days.
    """
    width_cases = " ".join(
        f"WHEN '{table}' THEN {len(columns)}"
        for table, columns in _SHEET_COLUMNS.items()
    )
    workbooks = (
        _get_sheet_shapes_by_target(sheet_lists, sheet_ranges)
        .groupBy("route", "item_id")
        .agg(
            F.expr(f"""
                CASE WHEN route = '{LOOKUP}' AND count(*) < {len(LOOKUP_COLUMNS)} THEN 'missing'
                     WHEN bool_or(width IS NULL) THEN 'malformed'
                     WHEN bool_or(width != CASE target {width_cases} END) THEN 'width'
                END AS fault"""),
            F.expr("bool_or(has_rows) IS TRUE AS has_rows"),
            F.expr("max(max_rows) AS max_rows"),
            F.expr("max(sheet_name) FILTER (WHERE target = 'traders') AS trader_sheet"),
            F.expr(
                "max(first_row) FILTER (WHERE target = 'pricing_days') AS calendar_row"
            ),
        )
    )
    if csv_lines is None:
        return workbooks
    return union_all(
        [workbooks, validate_csv_files(csv_lines).withColumn("route", F.lit(CSV))]
    )


def check_files(files: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Add validation results, run dates and the stage ``status`` to manifest ``files``.

    A stage is ``failed`` if one of its files has a fault, or if it loads prices and its run has no
    month end. Earlier stages of the run are ``loaded`` and later ones ``not_reached``.
    """
    landed = make_splittable(validation_results).selectExpr("*", "true AS has_landed")
    validated_files = files.join(landed, ["route", "item_id"], "left").selectExpr(
        "* EXCEPT (fault, calendar_row, has_landed)",
        f"""CASE WHEN NOT is_read THEN NULL
                 WHEN route != '{LOOKUP}' AND price_type IS NULL THEN 'name'
                 WHEN has_landed IS NULL THEN 'missing'
                 ELSE fault
            END AS file_fault""",
        f"max(if(is_read, calendar_row, NULL)) {_RUN_WINDOW_SQL} AS calendar_row",
    )
    dated_files = validated_files.withColumnRenamed("file_fault", "fault").withColumns(
        {"date_as_of": F.expr(_MONTH_END_SQL), "stage_no": get_stage_index("route")}
    )
    first_failure_sql = f"min(if(fault IS NOT NULL OR {_IS_DATE_MISSING}, stage_no, NULL)) {_RUN_WINDOW_SQL}"
    return dated_files.selectExpr(
        "* EXCEPT (stage_no)",
        f"""CASE sign(stage_no - {first_failure_sql})
                WHEN 0 THEN 'failed' WHEN 1 THEN 'not_reached' ELSE 'loaded'
            END AS status""",
    )


def summarize_run_stages(runs: DataFrame, validated_files: DataFrame) -> DataFrame:
    """Return the file count and status for each of a run's three stages.

    A stage without files is ``skipped``, unless an invalid manifest or an earlier failure stopped
    the run first.
    """
    counts_sql = ", ".join(f"count_if(route = '{stage}')" for stage in STAGES)
    summary = validated_files.groupBy("run_id").agg(
        F.expr(f"array({counts_sql}) AS counts"),
        F.min(F.when(F.expr("status = 'failed'"), get_stage_index("route"))).alias(
            "failed_at"
        ),
    )
    stages = (
        parse_manifests(runs)
        .select("run_id", "is_valid")
        .join(summary, "run_id", "left")
        .select("*", F.posexplode(F.lit(list(STAGES))).alias("stage_no", "stage"))
        .withColumn("n_files", F.expr("coalesce(counts[stage_no], 0)"))
    )
    return stages.selectExpr(
        "run_id",
        "stage",
        "n_files",
        """CASE WHEN NOT is_valid OR stage_no > failed_at THEN 'not_reached'
                WHEN n_files = 0 THEN 'skipped'
                WHEN stage_no = failed_at THEN 'failed'
                ELSE 'loaded'
           END AS status""",
    )


def get_validation_errors(runs: DataFrame, validated_files: DataFrame) -> DataFrame:
    """Return the errors that stop a run: invalid manifests or files, and missing month ends."""
    manifest_errors = manifest_faults(runs).selectExpr(
        "run_id", "'manifest' AS stage", "entry AS file_name", "fault"
    )
    file_errors = validated_files.selectExpr(
        "run_id",
        "route AS stage",
        "file_name",
        "item_id",
        f"coalesce(fault, if(status = 'failed' AND {_IS_DATE_MISSING}, 'no_date', NULL)) AS fault",
    )
    return union_all([file_errors.where("fault IS NOT NULL"), manifest_errors])


def get_month_end_dates(sheet_lists: DataFrame, sheet_ranges: DataFrame) -> DataFrame:
    """Return ``date_as_of`` for each lookup workbook that has one, parsing only the calendars."""
    calendars = validate_items(
        sheet_lists, sheet_ranges.where(f"sheet_name = '{CALENDAR_SHEET}'")
    )
    return calendars.selectExpr("item_id", f"{_MONTH_END_SQL} AS date_as_of").dropna()


def _get_sheet_shapes_by_target(
    sheet_lists: DataFrame, sheet_ranges: DataFrame
) -> DataFrame:
    """Return the shape of each landed sheet, once per candidate ``target`` table.

    A sheet can have two targets because a trader mapping may use the price sheet's name.
    """
    targets_sql = (
        f"array(lookup_table, if(sheet_name = '{PRICE_SHEET}', 'prices', NULL))"
    )
    return (
        profile_sheets(sheet_ranges)
        .join(select_lookup_sheets_by_item(sheet_lists), SHEET_KEY, "left")
        .selectExpr("*", f"explode(array_compact({targets_sql})) AS target")
        .selectExpr("*", f"if(target = 'prices', '{WORKBOOK}', '{LOOKUP}') AS route")
    )
