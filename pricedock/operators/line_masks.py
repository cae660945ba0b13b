"""Represent sets of a file's lines as bitmasks, with one 64-bit word per 64 line numbers.

Duplicate lines set the same bit, so distinct lines can be counted and ordered by shuffling the
masks instead of the lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A line's word index, and its bit index within that word.
WORD_INDEX_SQL = "shiftright(line_no, 6)"
BIT_INDEX_SQL = "int(line_no & 63)"


def build_line_masks(
    lines: DataFrame, keys: Sequence[str], **conditions: Column
) -> DataFrame:
    """Build a bitmask of the lines matching each condition, grouped by ``keys`` and ``word``."""
    line_bit = F.expr(f"shiftleft(1L, {BIT_INDEX_SQL})")
    mask_exprs = (
        F.bit_or(F.when(condition, line_bit).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    )
    return lines.groupBy(*keys, F.expr(f"{WORD_INDEX_SQL} AS word")).agg(*mask_exprs)
