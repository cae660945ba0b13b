"""Read folders of raw files into the layout of the landing tables.

A CSV file is named ``<item id>.csv`` and a sheet payload ``<item id>@<sheet name>.json``, both
percent-encoded. Spark skips names that start with a dot or an underscore, so a name may begin with
``item=``, which is not part of the id.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedock.functions.csv_text import split_lines
from pricedock.layout import PRICE_COLUMNS, WORKBOOK
from pricedock.operators.cleaning import union_all
from pricedock.operators.csv_files import csv_price_rows, find_rejected_files
from pricedock.operators.joins import JoinSide, make_splittable
from pricedock.operators.multiline import merge_continuation_lines
from pricedock.operators.sheets import (
    SHEET_KEY,
    workbook_price_rows,
    validate_price_workbooks,
)
from pricedock.session import checkpoint
from pricedock.sources.landing import append_landed, filter_not_landed

_ITEM_PREFIX = "item="


@dataclass(frozen=True)
class CsvFolder:
    """The ``lines`` of a folder's CSV files, and the files that are ``unreadable``.

    Lines have ``source_file``, ``item_id``, ``line_no`` and ``line_text``. Unreadable files have
    ``item_id`` and a ``fault``: ``not_utf8``, or ``malformed`` if they contain no lines.
    """

    lines: DataFrame
    unreadable: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, any_break: bool = False
    ) -> "CsvFolder":
        """Read lines delimited by LF, CRLF or CR, or with ``any_break`` by any Unicode line break.

        Spark's CSV source is not used because blank lines must be counted. Large files are read in
        parallel, in splits that begin after an LF. Lines are numbered within each split, then
        offset by the line counts of the preceding splits. The checkpoint keeps that numbering
        stable, since a second scan might be split differently.
        """
        text_df = spark.read.schema("value string").text(
            folder, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
        )
        lines_df = checkpoint(
            text_df.select(
                F.col("_metadata.file_path").alias("source_file"),
                "_metadata.file_size",
                F.col("_metadata.file_block_start").alias("split_start"),
                F.expr("octet_length(value) + 1 AS n_bytes"),
                F.expr(r"endswith(value, '\r') AS ends_in_cr"),
                F.posexplode_outer(_decode_lines(any_break)).alias(
                    "place", "line_text"
                ),
            ).withColumn("serial", F.monotonically_increasing_id())
        )
        splits = JoinSide.of(_compute_split_offsets(lines_df))
        numbered_df = (
            lines_df.join(
                splits.where("is_utf8").hinted, ["source_file", "split_start"]
            )
            .withColumn("line_no", F.expr("serial + shift"))
            .where("line_no <= last_line")
            .withColumn("mark", F.expr(r"if(had_mark AND line_no = 1, '\uFEFF', '')"))
            .selectExpr(
                "source_file", "item_id", "line_no", "mark || line_text AS line_text"
            )
        )
        unreadable_df = (
            _list_input_files(text_df)
            .select(_extract_csv_item_id())
            .join(splits.rows, "item_id", "left")
            .where("is_utf8 IS NOT TRUE")
            .selectExpr("item_id", "nvl2(is_utf8, 'not_utf8', 'malformed') AS fault")
        )
        return cls(numbered_df, unreadable_df.distinct())


def ingest_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned price rows, or the ``fault``, of every raw CSV file in the folder.

    Any line break ends a line, and quoted fields may span lines. Invalid UTF-8 is rejected.
    """
    csv_folder = CsvFolder.read(spark, folder, any_break=True)
    records_df = merge_continuation_lines(csv_folder.lines)
    rejected = find_rejected_files(records_df)
    return union_all(
        [csv_folder.unreadable, rejected.rows, csv_price_rows(records_df, rejected)]
    )


def read_sheet_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON files as ``source_file``, ``item_id``, ``sheet_name`` and ``payload``.

    The payload is null if the file is empty or not valid UTF-8.
    """

    def add_sheet_key(df: DataFrame) -> DataFrame:
        item_id = _extract_from_file_name(r"([^/@]*)@[^/@]*\.json")
        sheet_name = _extract_from_file_name(r"[^/@]*@([^/@]*)\.json")
        return df.withColumns({"item_id": item_id, "sheet_name": sheet_name})

    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.json", recursiveFileLookup=True
    )
    payload_expr = "try_validate_utf8(string(content)) AS payload"
    non_empty_df = add_sheet_key(
        files_df.selectExpr("_metadata.file_path AS source_file", payload_expr)
    )
    empty_files_df = add_sheet_key(_list_input_files(files_df)).join(
        non_empty_df, SHEET_KEY, "left_anti"
    )
    return union_all([non_empty_df, empty_files_df]).select(
        "source_file", *SHEET_KEY, "payload"
    )


def land_folder(spark: SparkSession, folder: str, landing_folder: str) -> DataFrame:
    """Append the folder's CSV files and sheet payloads to a landing area, skipping existing ones.

    Returns the ``item_id``, ``sheet_name`` and ``fault`` of the files that are empty or not UTF-8.
    They are not landed, so they can be resubmitted under the same name.
    """
    csv_folder = CsvFolder.read(spark, folder)
    sheets_df = read_sheet_payloads(spark, folder)
    for name, key_columns, df in [
        ("csv_lines", ["item_id"], csv_folder.lines),
        ("sheet_ranges", SHEET_KEY, sheets_df.where("payload IS NOT NULL")),
    ]:
        append_landed(
            filter_not_landed(df, landing_folder, name, key_columns),
            landing_folder,
            name,
        )
    rejected_df = sheets_df.where("payload IS NULL").selectExpr(
        *SHEET_KEY, "'malformed' AS fault"
    )
    return union_all([rejected_df, csv_folder.unreadable])


def get_manifest_workbook_rows(
    files_df: DataFrame, payloads_df: DataFrame
) -> DataFrame:
    """Return the cleaned price rows of each workbook in a manifest, by run and file name."""
    workbooks = JoinSide.of(_select_workbooks(files_df))
    prices_df = workbook_price_rows(payloads_df).join(workbooks.hinted, "item_id")
    return prices_df.select("run_id", "file_name", *PRICE_COLUMNS)


def find_invalid_workbooks(files_df: DataFrame, payloads_df: DataFrame) -> DataFrame:
    """Return listed workbooks with a price sheet fault: ``missing``, ``malformed`` or ``width``."""
    validation_df = validate_price_workbooks(payloads_df).selectExpr(
        "item_id", "fault", "true AS is_found"
    )
    joined_df = _select_workbooks(files_df).join(
        make_splittable(validation_df), "item_id", "left"
    )
    return joined_df.selectExpr(
        "run_id", "file_name", "item_id", "if(is_found, fault, 'missing') AS fault"
    ).where("fault IS NOT NULL")


def _decode_lines(any_break: bool) -> Column:
    """Split an LF-delimited record into lines, or return null if it is not valid UTF-8."""
    text = F.expr(r"if(endswith(value, '\r'), left(value, length(value) - 1), value)")
    split_on_cr = F.when(text.contains("\r"), F.split(text, "\r")).otherwise(
        F.array(text)
    )
    lines = split_lines(F.concat("value", F.lit("\n"))) if any_break else split_on_cr
    return F.when(F.is_valid_utf8("value"), lines)


def _compute_split_offsets(lines_df: DataFrame) -> DataFrame:
    """Return each split's offset (``shift``) from ``serial`` to line number, plus file metadata."""
    file_window = "OVER (PARTITION BY source_file)"
    splits_df = lines_df.groupBy("source_file", "file_size", "split_start").agg(
        F.expr("min(serial) AS first_serial"),
        F.expr("count(*) AS n_lines"),
        F.expr("sum(n_bytes) FILTER (WHERE place = 0) AS n_bytes"),
        F.expr("every(line_text IS NOT NULL) AS is_utf8"),
        F.expr("max_by(line_text = '' AND NOT ends_in_cr, serial) AS needs_lf"),
    )
    # The text source strips the byte order mark (BOM) and does not report a trailing LF. Infer both
    # from the file size minus the counted bytes: a BOM adds three, and a missing LF subtracts one.
    size_diff = f"(file_size - sum(n_bytes) {file_window})"
    drop_last_line = (
        f"{size_diff} IN (-1, 2) AND max_by(needs_lf, split_start) {file_window}"
    )
    return splits_df.selectExpr(
        "source_file",
        "split_start",
        """sum(n_lines) OVER (PARTITION BY source_file ORDER BY split_start)
           - n_lines + 1 - first_serial AS shift""",
        f"sum(n_lines) {file_window} - int({drop_last_line}) AS last_line",
        f"{size_diff} > 0 AS had_mark",
        f"every(is_utf8) {file_window} AS is_utf8",
    ).select("*", _extract_csv_item_id())


def _list_input_files(df: DataFrame) -> DataFrame:
    """List all input files of ``df``, including zero-byte files, which produce no rows."""
    paths = pa.array(df.inputFiles(), pa.string())
    return df.sparkSession.createDataFrame(pa.table({"source_file": paths}))


def _select_workbooks(files_df: DataFrame) -> DataFrame:
    return files_df.where(f"route = '{WORKBOOK}'").select(
        "run_id", "file_name", "item_id"
    )


def _extract_csv_item_id() -> Column:
    return _extract_from_file_name(r"([^/]*)\.csv").alias("item_id")


def _extract_from_file_name(pattern: str) -> Column:
    """Extract a capture group from the file name, decoding twice because Spark re-encodes it."""
    part = F.regexp_extract(
        _percent_decode(F.col("source_file")), rf"/(?:{_ITEM_PREFIX})?{pattern}\z", 1
    )
    return _percent_decode(part)


def _percent_decode(text: Column) -> Column:
    """Decode percent-encoding, preserving plus signs. Invalid input is returned unchanged."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
