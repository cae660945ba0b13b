"""Run a corpus query over a directory of Parquet tables and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pricedock.llm.queries import QUERIES
from pricedock.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m pricedock.llm", description=__doc__
    )
    parser.add_argument(
        "query", choices=queries_by_name, metavar="query", help="one of %(choices)s"
    )
    parser.add_argument("--tables", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    options = parser.parse_args(argv)
    queries_by_name[options.query](
        spark or build_session(), options.tables
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
