"""Parse CSV price files from numbered lines: three preamble lines, a header, then price rows.

Each line includes its line number, so no file needs to be sorted or moved to a single partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricedock.functions.csv_text import count_fields, has_content, split_fields
from pricedock.layout import HEADER_LINE, PRICE_COLUMNS
from pricedock.operators.cleaning import expand_cells
from pricedock.operators.joins import JoinSide
from pricedock.operators.line_masks import build_line_masks


def csv_records(lines: DataFrame) -> DataFrame:
    """Return each distinct line's role and ``fields``, which is null if a quote is unclosed."""
    distinct_df = lines.select("item_id", "line_no", "line_text").distinct()
    return distinct_df.withColumn("fields", split_fields("line_text")).selectExpr(
        "item_id",
        "line_no",
        f"""CASE WHEN line_no < {HEADER_LINE} THEN 'preamble'
                 WHEN line_no = {HEADER_LINE} THEN 'header'
                 ELSE 'data'
            END AS line_role""",
        "fields",
        "fields IS NULL AS unclosed",
    )


def validate_csv_files(lines: DataFrame, key: str = "item_id") -> DataFrame:
    """Return each file's ``fault``, ``has_rows`` flag and row count upper bound, ``max_rows``.

    The fault is ``malformed`` if the header is missing or a quote is unclosed, and ``width`` if the
    widest line, including the preamble, does not have exactly the nine price columns.
    """
    line_stats_df = lines.withColumns(
        {"width": count_fields("line_text"), "is_row": _is_price_row()}
    )
    return line_stats_df.groupBy(key).agg(
        F.expr(f"""
            CASE WHEN NOT bool_or(line_no = {HEADER_LINE}) THEN 'malformed'
                 WHEN bool_or(width IS NULL) THEN 'malformed'
                 WHEN max(width) != {len(PRICE_COLUMNS)} THEN 'width'
            END AS fault"""),
        F.expr("bool_or(is_row) AS has_rows"),
        F.expr("count(*) AS max_rows"),
    )


def count_valid_file_lines(lines: DataFrame) -> DataFrame:
    """Count distinct data lines per valid file: total (``n_read``) and non-blank (``n_filled``)."""
    is_data = F.expr(f"line_no > {HEADER_LINE}")
    n_columns = len(PRICE_COLUMNS)
    masks_df = build_line_masks(
        lines.withColumn("width", count_fields("line_text")),
        ["item_id"],
        header=F.expr(f"line_no = {HEADER_LINE}"),
        full=F.expr(f"width = {n_columns}"),
        bad=F.expr(f"(width <= {n_columns}) IS NOT TRUE"),
        seen=is_data,
        filled=_is_price_row(),
    )
    counts_df = masks_df.groupBy("item_id").agg(
        F.expr(
            "bool_or(header != 0) AND bool_or(full != 0) AND every(bad = 0) AS is_sound"
        ),
        F.expr("sum(bit_count(seen)) AS n_read"),
        F.expr("sum(bit_count(filled)) AS n_filled"),
    )
    return counts_df.where("is_sound").drop("is_sound")


def parse_price_lines(lines: DataFrame, key: str = "item_id") -> DataFrame:
    """Parse each non-blank data line into a price row, keeping duplicates."""
    cells_df = lines.where(_is_price_row()).withColumn(
        "cells", split_fields("line_text")
    )
    return expand_cells(cells_df, [key], PRICE_COLUMNS)


def parse_distinct_price_rows(lines: DataFrame, key: str = "item_id") -> DataFrame:
    """Return the distinct price rows of each file, assuming the files are valid.

    Shuffling on the whole row avoids skew even when one file holds most of the data.
    """
    return parse_price_lines(lines, key).distinct()


def find_rejected_files(lines: DataFrame) -> JoinSide:
    """Return ``item_id`` and ``fault`` for files that :func:`csv_price_rows` excludes."""
    return JoinSide.of(validate_csv_files(lines).select("item_id", "fault").dropna())


def csv_price_rows(lines: DataFrame, rejected: JoinSide | None = None) -> DataFrame:
    """Return the cleaned price rows of all valid files. Pass ``rejected`` if already computed."""
    rejected = rejected or find_rejected_files(lines)
    return parse_distinct_price_rows(lines).join(
        rejected.hinted, "item_id", "left_anti"
    )


def _is_price_row() -> Column:
    return F.expr(f"line_no > {HEADER_LINE}") & has_content("line_text")
