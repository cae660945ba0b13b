"""Reports on manifests and landed files that detect data issues before loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedock.functions.cells import (
    normalize_column_name,
    displayed_date,
    parse_iso_date,
    number,
)
from pricedock.functions.csv_text import first_field, split_fields
from pricedock.functions.json_values import parse_scalar_grid
from pricedock.functions.times import utc_date
from pricedock.layout import (
    AS_OF_LINE,
    CSV,
    HEADER_LINE,
    NUMBER_COLUMNS,
    PRICE_COLUMNS,
    PRICE_HEADERS,
    WORKBOOK,
)
from pricedock.operators.cleaning import IS_NON_BLANK, union_all
from pricedock.operators.csv_files import (
    parse_distinct_price_rows,
    count_valid_file_lines,
)
from pricedock.operators.joins import make_splittable
from pricedock.operators.line_masks import build_line_masks
from pricedock.operators.sheets import (
    DATA_ROWS_SQL,
    select_price_sheets,
    get_valid_price_grids,
    workbook_price_rows,
)
from pricedock.session import checkpoint

# 2^14 registers give a relative standard error of 0.8% in at most 8 KB per sketch.
_SKETCH_LOG_SIZE = 14


def type_collisions(files: DataFrame) -> DataFrame:
    """Report price types with multiple files in a run, and whether they combine or overwrite."""
    file_counts_df = (
        files.where("price_type IS NOT NULL")
        .groupBy("run_id", "price_type")
        .agg(
            F.expr(f"count_if(route = '{WORKBOOK}') AS n_workbooks"),
            F.expr(f"count_if(route = '{CSV}') AS n_csv"),
            F.expr("sort_array(collect_list(file_name)) AS file_names"),
        )
    )
    return file_counts_df.where("n_workbooks + n_csv > 1").selectExpr(
        "*", "if(n_workbooks > 0 AND n_csv > 0, 'csv_overwrites', 'combined') AS effect"
    )


def landing_reconciliation(files: DataFrame, *landed_dfs: DataFrame) -> DataFrame:
    """Classify manifest and landed items as ``on_time``, ``late``, ``missing`` or ``unlisted``."""
    manifest_items_df = files.select("item_id", "run_id", "triggered_at").distinct()
    events_df = union_all(
        [manifest_items_df, *(df.select("item_id", "landed_at") for df in landed_dfs)]
    )
    item_summary_df = events_df.groupBy("item_id").agg(
        F.expr("count(run_id) AS n_runs"),
        F.expr("min(triggered_at) AS first_named_at"),
        F.expr("max(landed_at) AS complete_at"),
    )
    return item_summary_df.selectExpr(
        "*",
        """CASE WHEN n_runs = 0 THEN 'unlisted'
                WHEN complete_at IS NULL THEN 'missing'
                WHEN complete_at > first_named_at THEN 'late'
                ELSE 'on_time'
           END AS status""",
    )


def header_drift(sheet_ranges: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Return price file headers that differ from the expected headers, ignoring spaces.

    Cells are loaded by position, so a renamed or swapped header means prices in the wrong column.
    """
    sheet_header = parse_scalar_grid("payload", "values")[0]
    workbook_headers_df = select_price_sheets(sheet_ranges).select(
        F.lit(WORKBOOK).alias("route"), "item_id", sheet_header.alias("found")
    )
    csv_headers_df = csv_lines.where(f"line_no = {HEADER_LINE}").select(
        F.lit(CSV).alias("route"), "item_id", split_fields("line_text").alias("found")
    )
    header_pairs_df = (
        workbook_headers_df.unionByName(csv_headers_df)
        .withColumn("expected", F.lit(list(PRICE_HEADERS.values())))
        .selectExpr(
            "route", "item_id", "posexplode(arrays_zip(expected, found)) AS (pos, pair)"
        )
    )
    comparison_df = header_pairs_df.select(
        "route",
        "item_id",
        F.expr("pos + 1 AS col_no"),
        F.expr("pair.expected AS expected_name"),
        normalize_column_name("pair.found").alias("found_name"),
    )
    return comparison_df.where("(expected_name = found_name) IS NOT TRUE").distinct()


def cleaning_counts(sheet_ranges: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Count the blank, duplicate and retained data rows in each valid price file."""
    dfs_by_route = {
        WORKBOOK: (
            _count_workbook_rows(sheet_ranges),
            workbook_price_rows(sheet_ranges),
        ),
        CSV: (count_valid_file_lines(csv_lines), parse_distinct_price_rows(csv_lines)),
    }
    return union_all(
        raw_counts_df.join(cleaned_df.groupBy("item_id").count(), "item_id", "left")
        .fillna(0)
        .selectExpr(
            f"'{route}' AS route",
            "item_id",
            "n_read",
            "n_read - n_filled AS n_blank",
            "n_filled - count AS n_repeats",
            "count AS n_kept",
        )
        for route, (raw_counts_df, cleaned_df) in dfs_by_route.items()
    )


def sheet_display_differences(sheet_ranges: DataFrame) -> DataFrame:
    """Return identifier and price cells whose loaded value differs from the displayed text.

    Typical causes are leading zeros dropped from numeric cells and decimals hidden by formatting.
    Numerically equal prices are not reported.
    """
    first_numeric_col_no = PRICE_COLUMNS.index(NUMBER_COLUMNS[0]) + 1
    last_numeric_col_no = PRICE_COLUMNS.index(NUMBER_COLUMNS[-1]) + 1
    grids_df = select_price_sheets(sheet_ranges).withColumns(
        {
            "loaded": parse_scalar_grid("payload", "values"),
            "shown": parse_scalar_grid("payload", "text"),
        }
    )
    cells_df = (
        grids_df.selectExpr(
            "item_id", "posexplode(arrays_zip(loaded, shown)) AS (row_no, pair)"
        )
        .where("row_no > 0 AND pair.loaded IS NOT NULL AND pair.shown IS NOT NULL")
        .selectExpr("*", f"explode(sequence(1, {last_numeric_col_no})) AS col_no")
        .selectExpr(
            "item_id",
            "row_no",
            "col_no",
            "coalesce(get(pair.loaded, col_no - 1), '') AS loaded_text",
            "coalesce(get(pair.shown, col_no - 1), '') AS shown_text",
        )
    )
    is_numerically_equal = F.coalesce(
        number("loaded_text") == number("shown_text"), F.lit(False)
    )
    is_mismatch = F.when(
        F.expr("loaded_text != shown_text"),
        F.expr(f"col_no < {first_numeric_col_no}") | ~is_numerically_equal,
    )
    return cells_df.where(is_mismatch).distinct()


def preamble_date_check(
    files: DataFrame, run_dates: DataFrame, csv_lines: DataFrame
) -> DataFrame:
    """Check each CSV file's preamble date against the month-end date its run would assign."""
    file_dates_df = (
        csv_lines.where(f"line_no = {AS_OF_LINE}")
        .withColumn("stated", F.get(split_fields("line_text"), 1))
        .groupBy("item_id")
        .agg(F.max(parse_iso_date("stated")).alias("file_date"))
    )
    joined_df = (
        files.where(f"route = '{CSV}'")
        .join(make_splittable(file_dates_df), "item_id", "left")
        .join(
            run_dates.withColumn("run_date", displayed_date("date_as_of")),
            "run_id",
            "left",
        )
    )
    return joined_df.selectExpr(
        "run_id",
        "file_name",
        "file_date",
        "run_date",
        """CASE file_date = run_date WHEN true THEN 'match' WHEN false THEN 'mismatch'
                ELSE 'unknown'
           END AS status""",
    )


def approx_distinct_securities(csv_lines: DataFrame) -> DataFrame:
    """Estimate the distinct securities in landed CSV lines, per UTC day and for ``all`` days.

    Builds one HyperLogLog sketch per day and merges them for the overall estimate.
    """
    data_lines_df = csv_lines.where(f"line_no > {HEADER_LINE}").withColumns(
        {"day": utc_date("landed_at"), "code": first_field("line_text")}
    )
    has_code = F.expr("code != ''")
    line_counts_df = (
        build_line_masks(data_lines_df, ["day", "item_id"], with_code=has_code)
        .groupBy("day")
        .agg(F.expr("sum(bit_count(with_code)) AS n_lines"))
    )
    sketches_df = data_lines_df.groupBy("day").agg(
        F.hll_sketch_agg(F.when(has_code, F.col("code")), _SKETCH_LOG_SIZE).alias(
            "sketch"
        )
    )
    daily_stats_df = checkpoint(
        line_counts_df.where("n_lines > 0").join(sketches_df, "day")
    )
    daily_estimates_df = daily_stats_df.selectExpr(
        "string(day) AS period",
        "n_lines",
        "hll_sketch_estimate(sketch) AS approx_codes",
    )
    overall_estimate_df = daily_stats_df.selectExpr(
        "'all' AS period",
        "coalesce(sum(n_lines), 0) AS n_lines",
        "hll_sketch_estimate(hll_union_agg(sketch)) AS approx_codes",
    )
    return daily_estimates_df.unionByName(overall_estimate_df)


def _count_workbook_rows(sheet_ranges: DataFrame) -> DataFrame:
    row_counts_df = get_valid_price_grids(sheet_ranges).selectExpr(
        "item_id",
        "size(grid) - 1L AS n_read",
        f"bigint(size(filter({DATA_ROWS_SQL}, cells -> {IS_NON_BLANK}))) AS n_filled",
    )
    return row_counts_df.dropDuplicates(["item_id"])
