"""Estimate marks from quotes, using a model fitted on rows that have both.

Each source has a systematic bias, and some are noisier than others. The model corrects each quote
by its source's median mark-to-quote ratio and weights sources by the inverse squared spread of that
ratio. Quantiles keep both statistics robust to outliers such as disputed marks.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricedock.functions.cells import PRICE_DECIMAL
from pricedock.layout import QUOTE_COLUMNS
from pricedock.models.holdout import Scored, with_holdout
from pricedock.operators.deviations import MICROS, with_deviation
from pricedock.session import checkpoint

log = logging.getLogger(__name__)

# Keeps the weight finite for a source with zero spread.
_MIN_SPREAD = 1e-9


@dataclass(frozen=True)
class SourceFit:
    """Median and relative IQR of the mark-to-quote ratio. Defaults represent an unseen source."""

    ratio: float = 1.0
    spread: float = 1.0

    @property
    def weight(self) -> float:
        return max(self.spread, _MIN_SPREAD) ** -2


def estimate_missing_marks(prices: DataFrame) -> Scored:
    """Return each quoted row with its ``mark`` (null if missing) and an ``estimated_mark``."""
    numeric_df = with_holdout(with_deviation(prices)).selectExpr(
        "geneva_sycode",
        "price_type",
        f"CAST(nullif(ag_mark_micros, 0) / {MICROS}BD AS {PRICE_DECIMAL}) AS mark",
        "is_test",
        *(f"nullif({name}_micros, 0) / {MICROS} AS {name}" for name in QUOTE_COLUMNS),
        f"try_divide(quote_sum, n_quotes) / {MICROS} AS mean_quote",
    )
    quoted_df = checkpoint(numeric_df).where("mean_quote IS NOT NULL")
    fits = fit_sources(quoted_df.where("NOT is_test"))
    estimates_df = quoted_df.withColumn("estimated_mark", _blend_quotes(fits))

    metrics_df = estimates_df.where("is_test AND mark IS NOT NULL").selectExpr(
        "count(*) AS n_rows",
        "percentile_approx(abs(estimated_mark - mark), 0.5) AS median_error",
        "percentile_approx(abs(mean_quote - mark), 0.5) AS median_error_of_mean_quote",
    )
    result = Scored(
        estimates_df.drop(*QUOTE_COLUMNS, "mean_quote"), metrics_df.first().asDict()
    )
    log.info("mark estimates on the test rows: %s, from %s", result.test_metrics, fits)
    return result


def fit_sources(train_df: DataFrame) -> dict[str, SourceFit]:
    """Fit the mark-to-quote ratio and spread for each quote column in a single pass."""
    source_quartiles = train_df.selectExpr(
        *(
            f"percentile_approx(mark / {name}, array(0.25, 0.5, 0.75))"
            for name in QUOTE_COLUMNS
        )
    ).first()
    return {
        name: (
            SourceFit(quartiles[1], (quartiles[2] - quartiles[0]) / quartiles[1])
            if quartiles
            else SourceFit()
        )
        for name, quartiles in zip(QUOTE_COLUMNS, source_quartiles)
    }


def _blend_quotes(fits: dict[str, SourceFit]) -> Column:
    """Return the weighted mean of a row's non-null, bias-corrected quotes."""
    weighted_sum = sum(
        F.zeroifnull(name) * (fit.ratio * fit.weight) for name, fit in fits.items()
    )
    total_weight = sum(
        F.nvl2(name, F.lit(fit.weight), F.lit(0.0)) for name, fit in fits.items()
    )
    return weighted_sum / total_weight
