"""Compare every exact query with its brute-force reference implementation and its SQL version."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from pricedock.operators.joins import BROADCAST_CONFIG_KEY
from pricedock.queries import discover_queries, sql
from tests.brute_force import ExpectedResults
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.odd_tables import EdgeCaseTableGenerator, write_tables

APPROXIMATE_QUERIES = {
    "approx_deviation_quantiles",
    "approx_distinct_securities",
    "estimate_missing_marks",
    "predict_review_action",
}
EXACT_QUERIES = sorted(set(discover_queries()) - APPROXIMATE_QUERIES)
# Disable broadcast joins and partition coalescing so small tables get the same plans as large ones.
LARGE_DATA_SETTINGS = {
    BROADCAST_CONFIG_KEY: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(scope="module", params=["odd", "sample", "empty", "as_if_large"])
def case(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def tables(case, request, tmp_path_factory) -> str:
    if case == "sample":
        return str(request.getfixturevalue("data_dir") / "sf0.01")
    rows_by_table = (
        {}
        if case == "empty"
        else EdgeCaseTableGenerator(seed=0 if case == "odd" else 1).tables
    )
    return write_tables(tmp_path_factory.mktemp(case), **rows_by_table)


@pytest.fixture(scope="module")
def session(spark, case) -> SparkSession:
    if case != "as_if_large":
        return spark
    isolated_session = spark.newSession()
    for name, value in LARGE_DATA_SETTINGS.items():
        isolated_session.conf.set(name, value)
    return isolated_session


@pytest.fixture(scope="module")
def brute_force(tables) -> ExpectedResults:
    return ExpectedResults(tables)


@pytest.fixture(scope="module")
def results(session, tables, request) -> Iterator[dict[str, Future]]:
    """Yield a future of (columns, rows) for each selected query, keyed by name.

    Queries run concurrently because a single query would leave most cores idle.
    """

    def run_query(name: str) -> tuple[list[str], list[tuple]]:
        result_df = discover_queries()[name](session, tables)
        return result_df.columns, collect_rows(result_df)

    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_brute_force(results, brute_force, name):
    _, rows = results[name].result()
    assert_same_rows(rows, getattr(brute_force, name)())


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_sql(results, tables, name):
    columns, rows = results[name].result()
    sql_columns, sql_rows = run_sql(sql.build_statement(name), tables)
    assert columns == sql_columns
    assert_same_rows(rows, sql_rows)
