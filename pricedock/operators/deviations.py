"""Compute the deviation of each price row's mark from its vendor and broker quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedock.functions.cells import number
from pricedock.layout import NUMBER_COLUMNS, QUOTE_COLUMNS

MICROS = 1_000_000


def with_deviation(prices: DataFrame) -> DataFrame:
    """Add ``deviation``: the mark's absolute difference from the mean quote, relative to that mean.

    Only positive marks and quotes are valid; the deviation is null without a mark and a quote. Also
    adds the four numeric columns in millionths (``idc_micros`` etc., 0 if invalid), ``n_quotes``,
    and the integers ``gap`` and ``quote_sum``. The deviation is ``gap / quote_sum``, so thresholds
    can be checked exactly and equal deviations produce identical doubles.
    """
    numeric_df = prices.withColumns(
        {f"{name}_micros": number(name) for name in NUMBER_COLUMNS}
    )
    micros_df = numeric_df.withColumns(
        {
            f"{name}_micros": F.expr(f"greatest(bigint({name}_micros * {MICROS}), 0)")
            for name in NUMBER_COLUMNS
        }
    )
    quote_stats_df = micros_df.selectExpr(
        "*",
        " + ".join(f"int({name}_micros > 0)" for name in QUOTE_COLUMNS)
        + " AS n_quotes",
        " + ".join(f"{name}_micros" for name in QUOTE_COLUMNS) + " AS quote_sum",
    )
    gap = F.expr("abs(nullif(ag_mark_micros * n_quotes, 0) - quote_sum)")
    return quote_stats_df.withColumn("gap", gap).selectExpr(
        "*", "try_divide(gap, quote_sum) AS deviation"
    )
