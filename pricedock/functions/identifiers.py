"""Format and check-digit validation for CUSIPs and ISINs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CUSIP_PATTERN = r"\A[0-9A-Z]{8}[0-9]\z"
_ISIN_PATTERN = r"\A[A-Z]{2}[0-9A-Z]{9}[0-9]\z"


def cusip_fault(cusip: str) -> Column:
    """Return the CUSIP's validation error (``shape`` or ``check_digit``), or null if valid."""
    return _get_validation_error(
        cusip, _CUSIP_PATTERN, _char_values_sql(cusip, length=9)
    )


def isin_fault(isin: str) -> Column:
    """Return the ISIN's validation error (``shape`` or ``check_digit``), or null if valid.

    Each letter is expanded into two digits before the checksum is computed.
    """
    to_digits = (
        "worth -> if(worth < 10, array(worth), array(mod(worth, 10), worth div 10))"
    )
    return _get_validation_error(
        isin,
        _ISIN_PATTERN,
        f"flatten(transform({_char_values_sql(isin, length=12)}, {to_digits}))",
    )


def _char_values_sql(identifier: str, length: int) -> str:
    """Build SQL for the character values, right to left: 0-9 for digits and 10-35 for letters."""
    ascii_codes = f"transform(sequence({length}, 1), place -> ascii(substr({identifier}, place, 1)))"
    return f"transform({ascii_codes}, code -> code - if(code < ascii('A'), ascii('0'), ascii('A') - 10))"


def _get_validation_error(identifier: str, pattern: str, terms: str) -> Column:
    """Validate the identifier's format, then its Luhn checksum.

    After every second element of ``terms`` is doubled, the digit sum must be a multiple of 10.
    """
    weighted = f"transform({terms}, (term, place) -> term * (1 + mod(place, 2)))"
    checksum = f"aggregate({weighted}, 0L, (total, term) -> total + term div 10 + mod(term, 10))"
    return F.expr(f"""
        CASE WHEN NOT {identifier} RLIKE r'{pattern}' THEN 'shape'
             WHEN mod({checksum}, 10) != 0 THEN 'check_digit'
        END""")
