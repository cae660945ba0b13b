"""Clean price rows and write them to staging tables as their files land, ahead of any run."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricedock.functions.csv_text import split_fields
from pricedock.layout import HEADER_LINE, PRICE_COLUMNS
from pricedock.operators.cleaning import expand_cells
from pricedock.operators.sheets import (
    select_price_sheets,
    workbook_price_rows,
    validate_price_workbooks,
)
from pricedock.session import side_by_side
from pricedock.sinks.tables import string_columns
from pricedock.sinks.warehouse import Warehouse
from pricedock.streaming.batches import batch_table_spec, for_each_batch

CSV_STAGING = batch_table_spec("csv_staging", string_columns("item_id", *PRICE_COLUMNS))
LINE_QUARANTINE = batch_table_spec(
    "line_quarantine",
    {"item_id": "string", "line_no": "bigint", **string_columns("reason", "line_text")},
)
WORKBOOK_STAGING = batch_table_spec(
    "workbook_staging", string_columns("item_id", *PRICE_COLUMNS)
)
SHEET_QUARANTINE = batch_table_spec(
    "sheet_quarantine", string_columns("item_id", "reason")
)


def stage_csv_lines(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Deduplicate and stage each file's rows without waiting for the whole file.

    Lines are validated independently: ``unclosed`` or ``too_wide`` lines are quarantined, and the
    rest of the file is staged. The state holds one digest per distinct row or invalid line.
    """
    staging_table = warehouse.table(CSV_STAGING)
    quarantine_table = warehouse.table(LINE_QUARANTINE)

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.where(
            F.isnull("line_fault") & (F.concat(*PRICE_COLUMNS) != "")
        )
        invalid_df = batch_df.where("line_fault IS NOT NULL").withColumn(
            "reason", F.col("line_fault")
        )
        side_by_side(
            warehouse.spark,
            partial(staging_table.write_partition, str(batch_id), valid_df),
            partial(quarantine_table.write_partition, str(batch_id), invalid_df),
        )

    parsed_df = lines.where(f"line_no > {HEADER_LINE}").withColumn(
        "cells", split_fields("line_text")
    )
    validated_df = parsed_df.selectExpr(
        "item_id",
        "cells",
        f"""CASE WHEN cells IS NULL THEN 'unclosed'
                 WHEN size(cells) > {len(PRICE_COLUMNS)} THEN 'too_wide'
            END AS line_fault""",
        "nvl2(line_fault, line_no, NULL) AS line_no",
        "nvl2(line_fault, line_text, NULL) AS line_text",
    )
    deduplicated_df = (
        expand_cells(
            validated_df,
            ["item_id", "line_fault", "line_no", "line_text"],
            PRICE_COLUMNS,
        )
        .withColumn("digest", F.expr("unhex(sha2(to_json(struct(*)), 256))"))
        .dropDuplicates(["digest"])
    )
    return for_each_batch(
        CSV_STAGING.name, deduplicated_df, warehouse, stage_batch, every
    )


def stage_workbooks(
    sheet_ranges: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Stage the rows of each valid price sheet exactly once, and quarantine invalid sheets."""
    staging_table = warehouse.table(WORKBOOK_STAGING)
    quarantine_table = warehouse.table(SHEET_QUARANTINE)

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        invalid_df = (
            validate_price_workbooks(batch_df)
            .selectExpr("item_id", "fault AS reason")
            .dropna()
        )
        side_by_side(
            warehouse.spark,
            partial(
                staging_table.write_partition,
                str(batch_id),
                workbook_price_rows(batch_df),
            ),
            partial(quarantine_table.write_partition, str(batch_id), invalid_df),
        )

    deduplicated_df = select_price_sheets(sheet_ranges).dropDuplicates(["item_id"])
    return for_each_batch(
        WORKBOOK_STAGING.name, deduplicated_df, warehouse, stage_batch, every
    )
