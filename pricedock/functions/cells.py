"""Parse numbers, dates and column names from string cells. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_DECIMAL = "decimal(18,6)"

_NUMBER_PATTERN = r"\A *+-?[0-9]{1,12}(?:\.[0-9]{1,6})? *+\z"
_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_DISPLAY_DATE_PATTERN = rf"\A *+([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR_PATTERN}) *+\z"
_ISO_DATE_PATTERN = rf"\A *+{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}} *+\z"


def number(cell: str) -> Column:
    """Parse a plain decimal, allowing space padding. Reject ``1,002.50``, ``99-16`` and ``1e2``."""
    return F.expr(
        f"if({cell} RLIKE r'{_NUMBER_PATTERN}', try_cast({cell} AS {PRICE_DECIMAL}), NULL)"
    )


def displayed_date(cell: str) -> Column:
    """Parse a valid M/D/YYYY date, allowing space padding."""
    ymd_sql = f"regexp_replace({cell}, r'{_DISPLAY_DATE_PATTERN}', '$3-$1-$2')"
    return F.expr(
        f"if({cell} RLIKE r'{_DISPLAY_DATE_PATTERN}', try_cast({ymd_sql} AS date), NULL)"
    )


def parse_iso_date(cell: str) -> Column:
    """Parse a valid YYYY-MM-DD date, allowing space padding."""
    return F.expr(
        f"if({cell} RLIKE r'{_ISO_DATE_PATTERN}', try_cast({cell} AS date), NULL)"
    )


def normalize_column_name(header_cell: str) -> Column:
    """Convert a header cell to a column name by removing spaces."""
    return F.expr(f"replace({header_cell}, ' ')")
