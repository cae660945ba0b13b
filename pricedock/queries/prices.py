"""Reports and models on the stored price and lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from pricedock.models import actions, marks
from pricedock.plans.history import get_month_end_marks
from pricedock.reports import quality, review
from pricedock.sinks import warehouse
from pricedock.sources.landing import Landing, read_stored


def table_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count of each of the four target tables."""
    tables = {name: read_stored(spark, folder, name) for name in warehouse.TARGETS}
    return warehouse.table_totals(tables)


def typed_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price table with numeric and date types, and a count of unparseable values."""
    return quality.typed_prices(read_stored(spark, folder, "prices"))


def price_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count null, empty and distinct values per price type and column."""
    return quality.price_column_profile(read_stored(spark, folder, "prices"))


def identifier_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Find CUSIPs and ISINs with an invalid format or check digit."""
    return quality.identifier_checks(read_stored(spark, folder, "prices"))


def security_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group internal codes for the same security, linked transitively by shared identifiers."""
    return quality.security_identity_groups(read_stored(spark, folder, "prices"))


def lookup_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find mismatches between the prices and the manually maintained trader and exclusion lists."""
    return quality.lookup_gaps(
        *_stored(spark, folder, "prices", "exclusions", "traders")
    )


def trader_code_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trader's codes as a single sorted list."""
    return quality.trader_code_lists(read_stored(spark, folder, "traders"))


def trader_code_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Paginate each trader's sorted codes, for trading books too large for a single list."""
    return quality.trader_code_pages(read_stored(spark, folder, "traders"))


def prices_for_review(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-excluded prices with their traders and pricing days."""
    return review.prices_for_review(*_stored(spark, folder, *warehouse.TARGETS))


def mark_deviations_by_trader(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the deviation of marks from quotes per trader and price type."""
    tables = _stored(spark, folder, "prices", "exclusions", "traders")
    return review.mark_deviations_by_trader(*tables)


def top_mark_deviations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten securities per price type whose marks deviate most from their quotes."""
    return review.top_mark_deviations(*_stored(spark, folder, "prices", "exclusions"))


def approx_deviation_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of mark deviations from quotes per price type."""
    return review.approx_deviation_quantiles(read_stored(spark, folder, "prices"))


def marks_by_round(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each security's preliminary, day-1, day-2 and final marks into columns."""
    return review.marks_by_round(read_stored(spark, folder, "prices"))


def stale_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Find securities whose mark was unchanged for three or more consecutive month ends."""
    history = get_month_end_marks(
        read_stored(spark, folder, "prices"), Landing.at(spark, folder)
    )
    return review.stale_marks(history)


def predict_review_action(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a review action for every price row and log the holdout accuracy."""
    return actions.predict_review_action(read_stored(spark, folder, "prices")).rows


def estimate_missing_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate a mark for every price row that has a quote and log the holdout error."""
    return marks.estimate_missing_marks(read_stored(spark, folder, "prices")).rows


def _stored(spark: SparkSession, folder: str, *targets: str) -> list[DataFrame]:
    return [read_stored(spark, folder, name) for name in targets]
