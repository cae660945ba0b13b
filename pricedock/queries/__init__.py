"""Entry points for all jobs and reports, each taking a SparkSession and a folder of Parquet tables.

The folder holds the landing tables and snapshots of the four targets (such as ``stored_prices``).
It is read-only: queries that write operate on copies in their own scratch warehouse.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricedock.queries import audits, files, loads, prices, runs

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (runs, files, loads, audits, prices)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
