"""Snapshots of the target tables' original rows, from before any run, used to roll back runs."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from pricedock.layout import LOOKUP
from pricedock.operators.joins import JoinSide
from pricedock.plans.journal import STAGE_FILES
from pricedock.session import side_by_side
from pricedock.sinks.tables import Table, TableSpec
from pricedock.sinks.warehouse import TARGETS, Warehouse

# Completion marker: a row is appended once all four snapshots are fully written.
ORIGINALS_SNAPSHOT_LOG = TableSpec("originals_kept", {"kept_at": "timestamp"})


def seed_target_tables(warehouse: Warehouse, sources: Mapping[str, DataFrame]) -> None:
    """Create target tables from ``sources``, keyed by target name. Existing tables are skipped."""

    def seed_table(name: str) -> None:
        warehouse.target(name).create_as(sources[name])

    side_by_side(warehouse.spark, *(partial(seed_table, name) for name in sources))


def snapshot_originals(warehouse: Warehouse) -> None:
    """Take a one-time snapshot of the target table rows that no run has replaced."""
    if _snapshot_exists(warehouse):
        return

    def write_snapshot(name: str) -> None:
        snapshot_table = _get_snapshot_table(warehouse, name)
        snapshot_table.delete_all()
        snapshot_table.append(_get_unreplaced_rows(warehouse, name))

    side_by_side(warehouse.spark, *(partial(write_snapshot, name) for name in TARGETS))
    warehouse.table(ORIGINALS_SNAPSHOT_LOG).append(
        warehouse.spark.sql("SELECT now() AS kept_at")
    )


def read_original_rows(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a target table's snapshot, falling back to the rows that no run has replaced yet."""
    if _snapshot_exists(warehouse):
        return _get_snapshot_table(warehouse, name).read()
    return _get_unreplaced_rows(warehouse, name)


def _snapshot_exists(warehouse: Warehouse) -> bool:
    return not warehouse.table(ORIGINALS_SNAPSHOT_LOG).read().isEmpty()


def _get_snapshot_table(warehouse: Warehouse, name: str) -> Table:
    return warehouse.table(replace(TARGETS[name], name=f"original_{name}"))


def _get_unreplaced_rows(warehouse: Warehouse, name: str) -> DataFrame:
    rows = warehouse.target(name).read()
    loaded_files = warehouse.table(STAGE_FILES).read()
    if name != "prices":
        return (
            rows
            if loaded_files.where(f"route = '{LOOKUP}'").isEmpty()
            else rows.limit(0)
        )
    replaced_types = JoinSide.of(loaded_files.select("price_type").distinct())
    return rows.join(replaced_types.hinted, "price_type", "left_anti").select(
        rows.columns
    )
