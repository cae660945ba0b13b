"""Parse manifests: JSON arrays of ``file name->item id`` entries listing the files a run loads.

Each manifest is a single value, so it is parsed, validated and deduplicated without a shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedock.functions.file_names import extract_price_type, get_route
from pricedock.functions.json_values import string_elements
from pricedock.layout import ENTRY_SEPARATOR, LOOKUP, LOOKUP_PREFIX, PRICE_STAGES

_SEPARATOR_COUNT_SQL = f"array_size(split(entry, '{ENTRY_SEPARATOR}')) - 1"
_SORT_BY_NAME_SQL = f"""sort_array(transform(entries, (entry, pos) -> struct(
    substring_index(entry, '{ENTRY_SEPARATOR}', 1) AS file_name,
    pos AS pos,
    substring_index(entry, '{ENTRY_SEPARATOR}', -1) AS item_id)))"""
# Sorting makes duplicate names adjacent. Pair the first and last entry for each name.
_DEDUPLICATE_BY_NAME_SQL = """zip_with(
    filter(named, (file, i) -> NOT file.file_name <=> get(named, i - 1).file_name),
    filter(named, (file, i) -> NOT file.file_name <=> get(named, i + 1).file_name),
    (earliest, latest) -> struct(
        earliest.file_name AS file_name, earliest.pos AS pos, latest.item_id AS item_id))"""


def parse_manifests(runs: DataFrame) -> DataFrame:
    """Parse each run's ``entries``; set ``is_valid`` if all are strings with exactly one ``->``."""
    parsed_df = runs.withColumn("entries", string_elements("manifest")).drop("manifest")
    return parsed_df.selectExpr(
        "*", f"forall(entries, entry -> {_SEPARATOR_COUNT_SQL} = 1) IS TRUE AS is_valid"
    )


def manifest_files(runs: DataFrame) -> DataFrame:
    """Return one row per valid run and file name, with its ``route`` and ``price_type``.

    A duplicate name keeps the position of its first entry and the item ID of its last. Only the
    first lookup workbook of a run is read; the rest have ``is_read`` set to false.
    """
    is_lookup_sql = f"transform(entries, entry -> startswith(entry, '{LOOKUP_PREFIX}'))"
    files_df = (
        parse_manifests(runs)
        .selectExpr(
            "run_id",
            "triggered_at",
            f"if(is_valid, {_SORT_BY_NAME_SQL}, NULL) AS named",
            f"array_position({is_lookup_sql}, true) - 1 AS first_lookup",
        )
        .selectExpr("* EXCEPT (named)", f"inline({_DEDUPLICATE_BY_NAME_SQL})")
        .withColumn("route", get_route("file_name"))
    )
    price_type_exprs = (
        F.when(F.expr(f"route = '{route}'"), extract_price_type("file_name", route))
        for route in PRICE_STAGES
    )
    is_read = F.expr(f"route != '{LOOKUP}' OR pos = first_lookup")
    enriched_df = files_df.withColumns(
        {"price_type": F.coalesce(*price_type_exprs), "is_read": is_read}
    )
    return enriched_df.drop("first_lookup")


def manifest_faults(runs: DataFrame) -> DataFrame:
    """Return one error row per invalid entry, or one at position -1 for an invalid document."""
    entries_df = parse_manifests(runs).selectExpr(
        "run_id",
        "entries IS NULL AS no_array",
        "posexplode_outer(entries) AS (pos, entry)",
    )
    return entries_df.selectExpr(
        "run_id",
        "coalesce(pos, -1) AS pos",
        "entry",
        f"""CASE WHEN no_array THEN 'not_an_array'
                 WHEN pos IS NOT NULL AND entry IS NULL THEN 'not_a_string'
                 WHEN {_SEPARATOR_COUNT_SQL} = 0 THEN 'no_arrow'
                 WHEN {_SEPARATOR_COUNT_SQL} > 1 THEN 'many_arrows'
            END AS fault""",
    ).where("fault IS NOT NULL")


def select_lookup_files(files: DataFrame) -> DataFrame:
    """Select the single lookup workbook that each run reads."""
    return files.where(f"route = '{LOOKUP}' AND is_read")
