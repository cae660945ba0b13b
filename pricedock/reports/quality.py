"""Data quality reports on the loaded tables, which store all values as strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedock.functions.cells import displayed_date, number
from pricedock.functions.identifiers import cusip_fault, isin_fault
from pricedock.layout import NUMBER_COLUMNS, PRICE_COLUMNS
from pricedock.operators.cleaning import union_all
from pricedock.operators.components import connected_components
from pricedock.operators.joins import make_splittable
from pricedock.operators.sequences import with_row_number
from pricedock.session import checkpoint

CODES_PER_PAGE = 1000


def typed_prices(prices: DataFrame) -> DataFrame:
    """Parse numeric and date columns; ``n_unreadable`` counts unparseable non-blank values."""
    parsers = {**dict.fromkeys(NUMBER_COLUMNS, number), "date_as_of": displayed_date}
    non_blank_count_sql = " + ".join(
        f"int((trim({name}) != '') IS TRUE)" for name in parsers
    )
    parsed_count_sql = " + ".join(f"int({name} IS NOT NULL)" for name in parsers)
    return (
        prices.selectExpr("*", f"{non_blank_count_sql} AS n_filled")
        .withColumns({name: parse(name) for name, parse in parsers.items()})
        .selectExpr(
            "* EXCEPT (n_filled)", f"n_filled - ({parsed_count_sql}) AS n_unreadable"
        )
    )


def price_column_profile(prices: DataFrame) -> DataFrame:
    """Compute null, empty and distinct counts and the maximum length per price type and column."""
    unpivoted_df = prices.unpivot(
        "price_type", list(PRICE_COLUMNS), "column_name", "cell"
    )
    value_counts_df = unpivoted_df.groupBy("price_type", "column_name", "cell").agg(
        F.expr("count(*) AS n")
    )
    return value_counts_df.groupBy("price_type", "column_name").agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("sum(if(cell IS NULL, n, 0)) AS n_null"),
        F.expr("sum(if(cell = '', n, 0)) AS n_empty"),
        F.expr("count_if(cell != '') AS n_distinct"),
        F.expr("coalesce(max(length(cell)), 0) AS max_length"),
    )


def identifier_checks(prices: DataFrame) -> DataFrame:
    """Return each CUSIP and ISIN with an invalid format or check digit, and its row count."""
    identifiers_df = prices.unpivot([], ["cusip", "isin"], "id_kind", "identifier")
    counts_df = (
        identifiers_df.where("identifier != ''")
        .groupBy("id_kind", "identifier")
        .count()
    )
    is_cusip = F.expr("id_kind = 'cusip'")
    validation_error = F.when(is_cusip, cusip_fault("identifier")).otherwise(
        isin_fault("identifier")
    )
    # A plain filter would be pushed below the aggregation and run per row, not per identifier.
    return counts_df.select(
        "id_kind",
        "identifier",
        F.explode(F.array_compact(F.array(validation_error))).alias("fault"),
        F.expr("count AS n_rows"),
    )


def lookup_gaps(
    prices: DataFrame, exclusions: DataFrame, traders: DataFrame
) -> DataFrame:
    """Return codes that are inconsistent across the prices, exclusion list and trader mapping."""
    combined_df = union_all(
        [
            prices.groupBy("geneva_sycode").agg(F.expr("count(*) AS n_priced")),
            exclusions.selectExpr("geneva_sycode", "true AS is_excluded"),
            traders.selectExpr(
                "sycode AS geneva_sycode", "true AS is_mapped", "trader"
            ),
        ]
    )
    code_summary_df = (
        combined_df.where("geneva_sycode != ''")
        .groupBy("geneva_sycode")
        .agg(
            F.expr("coalesce(sum(n_priced), 0) AS n_price_rows"),
            F.expr("count(n_priced) > 0 AS priced"),
            F.expr("count(is_excluded) > 0 AS excluded"),
            F.expr("count(is_mapped) > 0 AS mapped"),
            F.expr("min(nullif(trader, '')) AS first_trader"),
            F.expr("max(nullif(trader, '')) AS last_trader"),
        )
    )
    findings_df = code_summary_df.selectExpr(
        "geneva_sycode",
        """stack(5,
            'no_trader', priced AND NOT excluded AND first_trader IS NULL,
            'many_traders', first_trader != last_trader,
            'mapped_not_priced', mapped AND NOT priced,
            'excluded_not_priced', excluded AND NOT priced,
            'excluded_but_priced', excluded AND priced
        ) AS (finding, applies)""",
        "n_price_rows",
    )
    return findings_df.where("applies").drop("applies")


def trader_code_lists(traders: DataFrame) -> DataFrame:
    """Collect each trader's distinct codes into a sorted array.

    Each array must fit in a single row. For larger books, use :func:`trader_code_pages`,
    which returns the same codes in rows of bounded size.
    """
    code_lists_df = (
        _distinct_assignments(traders)
        .groupBy("trader")
        .agg(F.expr("sort_array(collect_list(nullif(sycode, ''))) AS sycodes"))
    )
    return code_lists_df.selectExpr("*", "bigint(size(sycodes)) AS n_codes")


def trader_code_pages(traders: DataFrame, page_size: int = CODES_PER_PAGE) -> DataFrame:
    """Split each trader's sorted, distinct codes into numbered pages of up to ``page_size``."""
    codes_df = _distinct_assignments(traders).where("sycode != ''")
    return (
        with_row_number(codes_df, ["trader"], ["sycode"], "code_no")
        .groupBy("trader", F.expr(f"(code_no - 1) div {page_size} + 1 AS page_no"))
        .agg(F.expr("sort_array(collect_list(sycode)) AS sycodes"))
    )


def security_identity_groups(prices: DataFrame) -> DataFrame:
    """Group internal security codes linked directly or transitively by a shared CUSIP or ISIN.

    Each code is linked to the minimum code for each of its identifiers, so a widely shared
    identifier produces one edge per code rather than one per pair.
    """
    nodes_df = prices.where("geneva_sycode != ''").withColumnRenamed(
        "geneva_sycode", "node"
    )
    node_identifiers_df = checkpoint(
        nodes_df.selectExpr(
            "node", "stack(2, cusip, 9, isin, 12) AS (identifier, n_chars)"
        )
        .where(r"length(identifier) = n_chars AND identifier RLIKE r'\A[0-9A-Z]++\z'")
        .select("node", "identifier")
        .distinct()
    )
    min_nodes_df = node_identifiers_df.groupBy("identifier").agg(
        F.expr("min(node) AS b"), F.expr("count(*) AS n")
    )
    edges_df = node_identifiers_df.join(
        make_splittable(min_nodes_df.where("n > 1")), "identifier"
    ).selectExpr("node AS a", "b")

    return (
        nodes_df.select("node")
        .distinct()
        .join(connected_components(edges_df), "node", "left")
        .selectExpr(
            "node AS geneva_sycode",
            "coalesce(component, node) AS group_code",
            "coalesce(size, 1) AS group_size",
        )
    )


def _distinct_assignments(traders: DataFrame) -> DataFrame:
    return traders.select("trader", "sycode").fillna("").distinct()
