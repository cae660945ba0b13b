"""Month-end price review: compare internal marks with quotes, across rounds and over time."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedock.functions.cells import displayed_date, number
from pricedock.layout import PRICE_TABLE_COLUMNS
from pricedock.operators.cleaning import union_all
from pricedock.operators.deviations import with_deviation
from pricedock.operators.joins import JoinSide

DEVIATION_LIMIT = Decimal("0.03")
# Price type suffixes, in the order the month-end pricing rounds occur.
PRICING_ROUNDS = ("prelim", "day1", "day2", "final")
# The quantile rank error is at most a price type's row count divided by this value.
_QUANTILE_ACCURACY = 2000


def prices_for_review(
    prices: DataFrame,
    pricing_days: DataFrame,
    exclusions: DataFrame,
    traders: DataFrame,
) -> DataFrame:
    """Return non-excluded prices enriched with their ``traders`` and their month's due dates.

    Lookups are pre-aggregated to one row per join key (code or month end) to avoid join fan-out.
    """
    calendar_df = (
        pricing_days.fillna("")
        .where("me_date != ''")
        .groupBy(F.expr("me_date AS date_as_of"))
        .agg(F.expr("min(struct(day1, day2)) AS due"))
    )
    code_lookup_df = (
        union_all(
            [
                _get_trader_assignments(traders),
                _get_excluded_codes(exclusions).selectExpr("*", "true AS is_out"),
            ]
        )
        .groupBy("geneva_sycode")
        .agg(
            F.expr("sort_array(collect_set(trader)) AS traders"),
            F.expr("max(is_out) AS is_out"),
        )
    )
    return (
        prices.join(JoinSide.of(code_lookup_df).hinted, "geneva_sycode", "left")
        .where("is_out IS NULL")
        .join(JoinSide.of(calendar_df).hinted, "date_as_of", "left")
        .selectExpr(
            *PRICE_TABLE_COLUMNS, "coalesce(traders, array()) AS traders", "due.*"
        )
    )


def mark_deviations_by_trader(
    prices: DataFrame,
    exclusions: DataFrame,
    traders: DataFrame,
    limit: Decimal = DEVIATION_LIMIT,
) -> DataFrame:
    """Summarize mark-to-quote deviations and ``limit`` breaches per trader and price type.

    A row counts toward each of its traders, or the empty string if it has none. Rows are
    pre-aggregated by security, so a catch-all code joins to its traders once per type, not per row.
    """
    security_stats_df = (
        with_deviation(prices)
        .groupBy("geneva_sycode", "price_type")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(deviation) AS n_compared"),
            F.count_if(F.col("gap") > F.col("quote_sum") * limit).alias("n_breaches"),
            F.expr("sum(deviation) AS total"),
            F.expr("max(deviation) AS greatest"),
        )
    )
    return (
        security_stats_df.join(
            _get_excluded_codes(exclusions).distinct(), "geneva_sycode", "left_anti"
        )
        .join(_get_trader_assignments(traders).distinct(), "geneva_sycode", "left")
        .groupBy(F.expr("coalesce(trader, '') AS trader"), "price_type")
        .agg(
            *(
                F.sum(count_col).alias(count_col)
                for count_col in ("n_rows", "n_compared", "n_breaches")
            ),
            F.expr("try_divide(sum(total), sum(n_compared)) AS mean_deviation"),
            F.expr("max(greatest) AS max_deviation"),
        )
    )


def top_mark_deviations(
    prices: DataFrame, exclusions: DataFrame, places: int = 10
) -> DataFrame:
    """Return the securities with the largest mark-to-quote deviations for each price type.

    Each task keeps only its local top ``places`` rows per type before the ranking shuffle.
    """
    rank_sql = "row_number() OVER (PARTITION BY price_type ORDER BY deviation DESC, geneva_sycode)"
    return (
        with_deviation(prices.where("geneva_sycode != ''"))
        .groupBy("price_type", "geneva_sycode")
        .agg(F.expr("max(deviation) AS deviation"))
        .where("deviation IS NOT NULL")
        .join(_get_excluded_codes(exclusions).distinct(), "geneva_sycode", "left_anti")
        .selectExpr("price_type", f"{rank_sql} AS place", "geneva_sycode", "deviation")
        .where(F.col("place") <= places)
    )


def approx_deviation_quantiles(prices: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 deviation per price type using mergeable sketches."""
    quantiles_sql = (
        f"percentile_approx(deviation, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    quantiles_df = (
        with_deviation(prices)
        .groupBy("price_type")
        .agg(F.expr("count(deviation) AS n_compared"), F.expr(f"{quantiles_sql} AS q"))
    )
    return quantiles_df.where("n_compared > 0").selectExpr(
        "price_type", "n_compared", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )


def marks_by_round(prices: DataFrame) -> DataFrame:
    """Pivot marks by round for each book, month end and security, with the prelim-to-final change.

    A price type is a book and a pricing round, as in ``Oak 12 day1``, or a pricing round alone.
    """
    marks_df = (
        prices.selectExpr("*", "lower(price_type) AS lowered")
        .selectExpr("*", "substring_index(lowered, ' ', -1) AS pricing_round")
        .where(
            F.expr("geneva_sycode != ''") & F.col("pricing_round").isin(*PRICING_ROUNDS)
        )
        .withColumn("mark", number("ag_mark"))
    )
    pivot_conditions = {
        f"{name}_mark": f"pricing_round = '{name}'" for name in PRICING_ROUNDS
    }
    pivoted_df = marks_df.groupBy(
        F.expr("left(lowered, length(lowered) - length(pricing_round) - 1) AS book"),
        F.expr("coalesce(date_as_of, '') AS date_as_of"),
        "geneva_sycode",
    ).agg(
        *(
            F.expr(f"max(if({condition}, mark, NULL)) AS {name}")
            for name, condition in pivot_conditions.items()
        )
    )
    return pivoted_df.dropna(how="all", subset=list(pivot_conditions)).selectExpr(
        "*", "final_mark - prelim_mark AS mark_move"
    )


def stale_marks(history: DataFrame, min_dates: int = 3) -> DataFrame:
    """Find periods in which a security's mark is unchanged for at least ``min_dates`` month ends.

    Marks are aggregated per type, code and day, so the number of dates bounds each window's size.
    """
    daily_marks_df = (
        history.where("geneva_sycode != ''")
        .groupBy(
            "geneva_sycode", "price_type", displayed_date("date_as_of").alias("day")
        )
        .agg(F.max(number("ag_mark")).alias("mark"))
        .dropna()
    )
    history_window = "OVER (PARTITION BY geneva_sycode, price_type ORDER BY day)"
    return (
        daily_marks_df.selectExpr(
            "*", f"mark != lag(mark) {history_window} AS has_moved"
        )
        .selectExpr("*", f"count_if(has_moved) {history_window} AS stretch")
        .groupBy("price_type", "geneva_sycode", "stretch")
        .agg(
            F.expr("min(day) AS first_date"),
            F.expr("max(day) AS last_date"),
            F.expr("count(*) AS n_dates"),
            F.expr("max(mark) AS mark"),
        )
        .where(F.col("n_dates") >= min_dates)
        .drop("stretch")
    )


def _get_trader_assignments(traders: DataFrame) -> DataFrame:
    non_empty_df = traders.where("sycode != '' AND trader != ''")
    return non_empty_df.selectExpr("sycode AS geneva_sycode", "trader")


def _get_excluded_codes(exclusions: DataFrame) -> DataFrame:
    return exclusions.where("geneva_sycode != ''").select("geneva_sycode")
