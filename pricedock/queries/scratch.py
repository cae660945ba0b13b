"""Scratch warehouses for queries that write data."""

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pricedock.session import new_scratch_path, side_by_side
from pricedock.sinks.warehouse import TARGETS, Warehouse
from pricedock.sources.landing import read_stored

log = logging.getLogger(__name__)


def create_scratch_warehouse(
    spark: SparkSession, folder: str, targets: Iterable[str] = TARGETS
) -> Warehouse:
    """Create a scratch warehouse and seed its ``targets`` from the snapshots in ``folder``."""
    warehouse = Warehouse.scratch(spark)

    def seed_table(name: str) -> None:
        warehouse.target(name).append(read_stored(spark, folder, name))

    side_by_side(spark, *(partial(seed_table, name) for name in targets))
    return warehouse


def write_rejects(rejects: DataFrame, label: str) -> None:
    """Write a query's list of unreadable inputs to the shared folder and log the output path."""
    path = new_scratch_path(rejects.sparkSession, label)
    rejects.write.parquet(path)
    log.info("%s are listed in %s", label, path)
