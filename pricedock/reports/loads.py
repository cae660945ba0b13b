"""Read-only reports on how landed runs affect the price table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedock.functions.cells import displayed_date, number
from pricedock.functions.file_names import get_stage_index
from pricedock.functions.times import utc_date
from pricedock.layout import CSV, PRICE_COLUMNS, WORKBOOK
from pricedock.operators.joins import JoinSide, make_splittable
from pricedock.operators.sequences import with_previous_row
from pricedock.plans.stages import (
    ITEM_KEY,
    validate_manifest_files,
    item_rows,
    get_loadable_price_files,
    filter_to_latest_stage,
    get_rows_with_file_metadata,
)
from pricedock.session import checkpoint
from pricedock.sources.landing import Landing

_LOAD_KEY = ["price_type", "run_id", "route"]


def type_lineage(landing: Landing) -> DataFrame:
    """Return each loaded price type's load count and the run and files that last overwrote it."""
    files_df = checkpoint(get_loadable_price_files(validate_manifest_files(landing)))
    load_counts_df = files_df.groupBy("price_type").agg(
        F.expr("count(DISTINCT run_id, route) AS n_loads")
    )
    latest_files_df = _with_row_count_and_checksum(
        landing, JoinSide.of(filter_to_latest_stage(files_df, "price_type"))
    )
    latest_load_df = latest_files_df.groupBy("price_type").agg(
        F.expr("max(run_id) AS run_id"),
        F.expr("max(route) AS route"),
        F.expr("sort_array(collect_list(file_name)) AS file_names"),
        F.expr("max(date_as_of) AS date_as_of"),
        F.expr("sum(n_rows) AS n_rows"),
    )
    return load_counts_df.join(latest_load_df, "price_type")


def replace_preview(landing: Landing, prices: DataFrame) -> DataFrame:
    """Count the rows the runs would keep, remove and add in ``prices``, per price type (dry run).

    Rows are compared as a multiset on the nine price columns, and only for types that are replaced.
    """
    files = JoinSide.of(
        filter_to_latest_stage(
            get_loadable_price_files(validate_manifest_files(landing)), "price_type"
        )
    )
    row_key = ["price_type", *PRICE_COLUMNS]
    existing_df = prices.join(files.hinted, "price_type", "left_semi").fillna("")
    incoming_df = get_rows_with_file_metadata(landing, files)
    replaced_counts_df = (
        existing_df.selectExpr(*row_key, "true AS is_before")
        .unionByName(incoming_df.selectExpr(*row_key, "false AS is_before"))
        .groupBy(*row_key)
        .agg(
            F.expr("count_if(is_before) AS n_old"),
            F.expr("count_if(NOT is_before) AS n_new"),
        )
        .groupBy("price_type")
        .agg(
            F.expr("sum(n_old) AS n_before"),
            F.expr("sum(n_new) AS n_after"),
            F.expr("sum(least(n_old, n_new)) AS n_kept"),
        )
    )
    unaffected_counts_df = (
        prices.groupBy("price_type")
        .count()
        .join(files.hinted, "price_type", "left_anti")
        .selectExpr(
            "price_type", "count AS n_before", "count AS n_after", "count AS n_kept"
        )
    )
    return replaced_counts_df.unionByName(unaffected_counts_df).selectExpr(
        "*", "n_before - n_kept AS n_removed", "n_after - n_kept AS n_added"
    )


def workbook_csv_differences(landing: Landing) -> DataFrame:
    """Return securities whose marks differ where a run's CSV files overwrite its workbooks."""
    run_type_window = "OVER (PARTITION BY run_id, price_type)"
    conflicting_files_df = (
        get_loadable_price_files(validate_manifest_files(landing))
        .where("has_rows")
        .selectExpr(
            "*",
            f"min(route) {run_type_window} != max(route) {run_type_window} AS has_both_routes",
        )
        .where("has_both_routes")
        .select(*_LOAD_KEY, "item_id")
    )
    mark_aggs = (F.expr(f"""if(bool_or(route = '{route}'),
                      sort_array(collect_set(mark) FILTER (WHERE route = '{route}')),
                      NULL) AS {route}_marks""") for route in (WORKBOOK, CSV))
    return (
        get_rows_with_file_metadata(
            landing,
            JoinSide.of(conflicting_files_df),
            columns=["geneva_sycode", "ag_mark"],
        )
        .where("geneva_sycode != ''")
        .withColumn("mark", number("ag_mark"))
        .groupBy("geneva_sycode", "run_id", "price_type")
        .agg(*mark_aggs)
        .where("NOT workbook_marks <=> csv_marks")
        .selectExpr(
            "run_id",
            "price_type",
            "geneva_sycode",
            "workbook_marks",
            "csv_marks",
            """CASE WHEN csv_marks IS NULL THEN 'workbook_only'
                    WHEN workbook_marks IS NULL THEN 'csv_only'
                    ELSE 'marks_differ'
               END AS finding""",
        )
    )


def unchanged_reloads(landing: Landing) -> DataFrame:
    """Return loads whose rows are identical to the previous load of the same price type.

    Row counts and checksums rule out nearly all pairs of consecutive loads. The rest are compared
    row by row, so a checksum collision cannot cause a false positive.
    """
    files = JoinSide.of(get_loadable_price_files(validate_manifest_files(landing)))
    loads_df = (
        _with_row_count_and_checksum(landing, files)
        .groupBy(*_LOAD_KEY, "triggered_at", "date_as_of")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(checksum) AS checksum"),
            F.expr("collect_list(struct(route, item_id)) AS items"),
        )
        .withColumn("stage_no", get_stage_index("route"))
    )
    load_pairs_df = with_previous_row(
        loads_df, ["price_type"], ["triggered_at", "run_id", "stage_no"]
    )
    candidates_df = checkpoint(
        load_pairs_df.where("n_rows = previous.n_rows AND checksum = previous.checksum")
    )
    return candidates_df.join(
        _find_changed_loads(landing, candidates_df), _LOAD_KEY, "left_anti"
    ).selectExpr(
        *_LOAD_KEY,
        "previous.run_id AS previous_run_id",
        "n_rows",
        "date_as_of != previous.date_as_of AS date_changed",
    )


def load_timeliness(landing: Landing) -> DataFrame:
    """Compute the days from due date to first load for each month's day-1 and day-2 prices."""
    due_files_df = validate_manifest_files(landing).where(
        r"status = 'loaded' AND price_type RLIKE r'(?i)day[12]\z'"
    )
    first_load_df = (
        due_files_df.withColumn(
            "due_cell", F.expr("get(calendar_row, int(right(price_type, 1)))")
        )
        .groupBy("price_type", "date_as_of")
        .agg(F.expr("min(struct(triggered_at, run_id, due_cell)) AS earliest"))
    )
    return first_load_df.select(
        "price_type",
        "date_as_of",
        "earliest.run_id",
        utc_date("earliest.triggered_at").alias("loaded_on"),
        displayed_date("earliest.due_cell").alias("due_on"),
    ).withColumn("days_late", F.datediff("loaded_on", "due_on"))


def _with_row_count_and_checksum(landing: Landing, files: JoinSide) -> DataFrame:
    """Add each file's ``n_rows`` and an order-independent ``checksum``, additive across files."""
    item_stats_df = (
        item_rows(landing, files)
        .distinct()
        .groupBy(ITEM_KEY)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.sum(F.hash(*PRICE_COLUMNS)).alias("checksum"),
        )
    )
    joined_df = files.rows.join(make_splittable(item_stats_df), ITEM_KEY, "left")
    return joined_df.fillna(0, ["n_rows", "checksum"])


def _find_changed_loads(landing: Landing, loads: DataFrame) -> DataFrame:
    """Return the keys of loads whose rows differ from their ``previous`` load.

    Current rows have weight 1 and previous rows -1, so identical contents sum to zero. Items shared
    by both loads cancel out first and are never read.
    """
    item_weights_df = (
        loads.selectExpr(
            f"struct({', '.join(_LOAD_KEY)}) AS load",
            "stack(2, 1, items, -1, previous.items) AS (weight, items)",
        )
        .selectExpr("load", "weight", "inline(items)")
        .groupBy("load", "route", "item_id")
        .agg(F.expr("sum(weight) AS weight"))
    )
    weighted_rows_df = get_rows_with_file_metadata(
        landing, JoinSide.of(item_weights_df.where("weight != 0"))
    )
    net_weights_df = weighted_rows_df.groupBy("load", *PRICE_COLUMNS).agg(
        F.expr("sum(weight) AS balance")
    )
    return net_weights_df.where("balance != 0").select("load.*").distinct()
