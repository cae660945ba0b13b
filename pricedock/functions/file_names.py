"""Derive a file's load stage and the price type it replaces from its name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricedock.layout import (
    CSV,
    LOOKUP,
    LOOKUP_PREFIX,
    STAGES,
    TYPE_DELIMITERS,
    WORKBOOK,
    WORKBOOK_PREFIX,
)


def get_route(file_name: str) -> Column:
    """Return a file's load stage based on its case-sensitive prefix. The extension is ignored."""
    return F.expr(f"""
        CASE WHEN startswith({file_name}, '{LOOKUP_PREFIX}') THEN '{LOOKUP}'
             WHEN startswith({file_name}, '{WORKBOOK_PREFIX}') THEN '{WORKBOOK}'
             ELSE '{CSV}'
        END""")


def get_stage_index(route: str) -> Column:
    """Return the zero-based index of a route's stage within a run."""
    when_clauses = " ".join(
        f"WHEN '{stage}' THEN {index}" for index, stage in enumerate(STAGES)
    )
    return F.expr(f"CASE {route} {when_clauses} END")


def extract_price_type(file_name: str, route: str) -> Column:
    """Return the capitalized text between the delimiters for ``route``, or null if there is none.

    The workbook ``RMBS x - OAK DAY1.xlsx`` and the CSV file ``Priceoak Day1.csv`` both yield
    ``Oak day1``.
    """
    separator, extension = TYPE_DELIMITERS[route]
    stem = f"substring_index({file_name}, '{extension}', 1)"
    return F.nullif(capitalize(f"split_part({stem}, '{separator}', 2)"), F.lit(""))


def capitalize(text: str) -> Column:
    """Convert the first character to title case and the rest to lowercase.

    The collation makes the case mapping independent of the executor's locale. The whole string is
    lowercased at once because the lowercase form of sigma depends on the preceding letter.
    """
    collated = f"({text}) COLLATE UNICODE"
    first_char = f"substr({collated}, 1, 1)"
    rest = f"substr(lower({collated}), length(lower({first_char})) + 1)"
    return F.expr(f"concat(initcap({first_char}), {rest}) COLLATE UTF8_BINARY")
