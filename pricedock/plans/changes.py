"""Change data feed of each load's net inserts and deletes, for replicas of the price table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedock.functions.file_names import get_stage_index
from pricedock.layout import PRICE_TABLE_COLUMNS
from pricedock.operators.joins import JoinSide
from pricedock.operators.sequences import with_previous_row
from pricedock.plans.stages import (
    validate_manifest_files,
    get_loadable_price_files,
    get_rows_with_file_metadata,
)
from pricedock.session import checkpoint
from pricedock.sinks.tables import TableSpec, string_columns
from pricedock.sources.landing import Landing

CHANGE_FEED = TableSpec(
    "price_changes",
    {
        "run_id": "bigint",
        **string_columns("route", "change_type"),
        "n_rows": "bigint",
        **string_columns(*PRICE_TABLE_COLUMNS),
    },
)


def compute_price_changes(landing: Landing, initial_prices: DataFrame) -> DataFrame:
    """Compute the net change in each distinct row's count for every load of a price type.

    ``initial_prices`` holds the rows from before the first run. A load's rows have weight 1 and the
    rows they replace have weight -1. An item with the same date in two consecutive loads cancels
    out without being read.
    """
    loads = (
        get_loadable_price_files(validate_manifest_files(landing))
        .groupBy("price_type", "triggered_at", "run_id", "route")
        .agg(F.expr("collect_list(struct(route, item_id, date_as_of)) AS files"))
        .withColumns(
            {"stage_no": get_stage_index("route"), "load": F.struct("run_id", "route")}
        )
    )
    order_by = ["triggered_at", "run_id", "stage_no"]
    loads = checkpoint(with_previous_row(checkpoint(loads), ["price_type"], order_by))
    signed_files_sql = "stack(2, 1, files, -1, previous.files) AS (sign, files)"
    weighted_files = (
        loads.selectExpr("load", "price_type", signed_files_sql)
        .selectExpr("load", "price_type", "sign", "inline(files)")
        .groupBy("load", "price_type", "route", "item_id", "date_as_of")
        .agg(F.expr("sum(sign) AS weight"))
    )
    first_loads = loads.where("previous IS NULL").selectExpr(
        "load", "price_type", "-1L AS weight"
    )
    columns = ["load", *PRICE_TABLE_COLUMNS]
    loaded_rows = get_rows_with_file_metadata(
        landing, JoinSide.of(weighted_files.where("weight != 0"))
    )
    replaced_rows = initial_prices.join(JoinSide.of(first_loads).hinted, "price_type")
    return (
        loaded_rows.select(*columns, "weight")
        .union(replaced_rows.select(*columns, "weight"))
        .groupBy(columns)
        .agg(F.expr("sum(weight) AS balance"))
        .where("balance != 0")
        .selectExpr(
            "load.*",
            "if(balance > 0, 'insert', 'delete') AS change_type",
            "abs(balance) AS n_rows",
            *PRICE_TABLE_COLUMNS,
        )
    )
