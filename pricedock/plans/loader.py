"""The loader: refresh the lookup tables, then replace prices by type from workbooks and CSV files.

A journal records each stage once its rows are written. That one record serves four ends: a run
offered again changes nothing, a load that was cut short redoes only its unfinished stages, a run
that arrives late cannot overwrite what a later run has loaded, and a run can be undone. Stages that
failed are not recorded, so they are tried again whenever their run is offered; a missing file may
have landed.

One loader at a time may write to a warehouse.
"""

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pricedock.layout import LOOKUP, LOOKUP_COLUMNS, PRICE_STAGES, STAGES
from pricedock.operators.cleaning import union_all
from pricedock.operators.joins import JoinSide
from pricedock.operators.lookups import extract_lookup_rows
from pricedock.operators.manifests import manifest_files
from pricedock.operators.validation import get_validation_errors
from pricedock.plans.fetching import Fetcher
from pricedock.plans.journal import Journal
from pricedock.plans.originals import snapshot_originals, read_original_rows
from pricedock.plans.stages import (
    validate_manifest_files,
    filter_to_latest_stage,
    repartition_rows_by_type,
    get_keys_without_rows,
)
from pricedock.session import checkpoint, side_by_side
from pricedock.sinks.warehouse import Warehouse
from pricedock.sources.landing import Landing, create_run_df

log = logging.getLogger(__name__)

_IS_LOOKUP = f"route = '{LOOKUP}'"


class RunFailed(Exception):
    """Raised when a manifest or file fails a run. The run's earlier stages remain committed."""

    def __init__(self, faults: Sequence[Row]):
        descriptions = (
            f"{row.file_name or row.stage!r} ({row.fault})" for row in faults
        )
        super().__init__(f"the run was stopped by {', '.join(sorted(descriptions))}")
        self.faults = faults


@dataclass(frozen=True)
class ValidationResult:
    """The ``files`` of the loadable stages, and the ``faults`` that block the other stages."""

    files: DataFrame
    faults: DataFrame


class Loader:
    """Loads runs from a landing area into a warehouse.

    Files whose route is not in ``stages`` are ignored, except for a run's lookup workbook, which is
    always validated because it supplies the month-end date. If a ``fetcher`` is given, files
    missing from the landing area are fetched first.
    """

    def __init__(
        self,
        landing: Landing,
        warehouse: Warehouse,
        stages: Sequence[str] = STAGES,
        fetcher: Fetcher | None = None,
    ):
        if not stages or not set(stages) <= set(STAGES):
            raise ValueError(f"stages must be some of {STAGES}, not {stages!r}")
        self.landing = landing
        self.warehouse = warehouse
        self.stages = tuple(stage for stage in STAGES if stage in stages)
        self.journal = Journal(warehouse)
        self.fault_log = self.journal.fault_log
        self._fetcher = fetcher

    def load_manifest(
        self, manifest: str, run_id: int, triggered_at: datetime | None = None
    ) -> dict[str, int]:
        """Load a single run from its manifest. ``run_id`` must be new unless this is a retry.

        A retry keeps the run's original trigger time. Returns the table row counts, or raises
        :class:`RunFailed` so that a scheduler can detect the failure.
        """
        run_df = create_run_df(self.warehouse.spark, manifest, run_id, triggered_at)
        faults = self.apply(run_df).faults.collect()
        row_counts = self.totals()
        if faults:
            raise RunFailed(faults)
        return row_counts

    def load(self, runs: DataFrame) -> dict[str, int]:
        """Load a batch of runs and return table row counts. A failed run does not block others."""
        self.apply(runs)
        return self.totals()

    def apply(self, runs: DataFrame) -> ValidationResult:
        """Update the tables as if ``runs`` and all previous runs had been applied in order."""
        validation, log_faults = self._check(runs)
        side_by_side(
            self.warehouse.spark, log_faults, partial(self.write, validation.files)
        )
        self.record(validation.files)
        return validation

    def reconsider(self, runs: DataFrame) -> None:
        """Reprocess ``runs``, including completed stages, after more of their data has landed.

        Stages that are still valid are rewritten, and those that now fail are rolled back. If
        interrupted, call it again: planned writes are journaled before any data is written.
        """
        snapshot_originals(self.warehouse)
        files = self.validate(runs, from_scratch=True).files
        journal_entries = self.journal.read().where(self.journal.scope(runs))
        stale_entries = checkpoint(journal_entries.join(runs, "run_id", "left_semi"))
        other_entries = self.journal.read().join(runs, "run_id", "left_anti")
        self.record(files)
        self._settle(files, stale_entries, other_entries)
        self.journal.retractions.append(
            stale_entries.select("run_id", "entry").dropna().distinct()
        )

    def withdraw(self, runs: DataFrame) -> dict[str, int]:
        """Permanently roll back ``runs`` by ``run_id`` and return the table row counts.

        Data last overwritten by these runs is restored from the latest remaining stage, falling
        back to the original rows. The fallback requires ``snapshot_originals`` to have run before
        those rows were overwritten. Idempotent: a retry only completes an interrupted rollback.
        """
        snapshot_originals(self.warehouse)
        run_ids = checkpoint(runs.select("run_id").distinct())
        new_run_ids = run_ids.subtract(self.journal.withdrawn_runs())
        self.journal.retractions.append(
            new_run_ids.selectExpr("run_id", "string(NULL) AS entry")
        )
        withdrawn_files = self.journal.stage_files.read().join(
            run_ids, "run_id", "left_semi"
        )
        self._settle(withdrawn_files.limit(0), withdrawn_files, self.journal.read())
        return self.totals()

    def validate(self, runs: DataFrame, from_scratch: bool = False) -> ValidationResult:
        """Validate the runs' pending stages (all stages if ``from_scratch``) and log any faults."""
        validation, log_faults = self._check(runs, from_scratch)
        log_faults()
        return validation

    def write(self, files: DataFrame) -> None:
        """Write the files that are not superseded by a later stage in ``files`` or the journal."""
        stages = union_all(
            [files.selectExpr("*", "true is_new"), self.journal.not_before(files)]
        )
        self._write_files(filter_to_latest_stage(stages, "price_type").where("is_new"))

    def record(self, files: DataFrame) -> None:
        """Record the stages of ``files`` as completed. Each run's journal rows go to one file."""
        entry = files.withColumn("entry", F.lit(uuid.uuid4().hex))
        self.journal.stage_files.append(entry.repartition("run_id"))

    def totals(self) -> dict[str, int]:
        """Return the row count of each table that this loader's stages write to."""
        targets = ["prices"] if set(self.stages) & set(PRICE_STAGES) else []
        if LOOKUP in self.stages:
            targets += LOOKUP_COLUMNS
        return self.warehouse.totals(targets)

    def _check(
        self, runs: DataFrame, from_scratch: bool = False
    ) -> tuple[ValidationResult, Callable[[], None]]:
        """Return the validation result and a callback that logs its faults.

        Logging is deferred so that it does not block writes.
        """
        scope = self.journal.scope(runs)
        submitted_runs = self.journal.as_first_offered(runs, scope)
        completed_files = self.journal.read().where(scope & F.lit(not from_scratch))
        pending_files, _ = side_by_side(
            self.warehouse.spark,
            partial(JoinSide.of, self._due_files(submitted_runs, completed_files)),
            partial(self.journal.keep_times, runs, scope),
        )
        if self._fetcher:
            self._fetcher.fetch_files(pending_files.rows)
            self.landing.refresh()
        validated = checkpoint(
            validate_manifest_files(self.landing, pending_files, self.stages)
        )
        faults = get_validation_errors(runs, validated)

        def log_faults() -> None:
            self.fault_log.append(faults.subtract(self.fault_log.read().where(scope)))
            log.info("faults are logged in %s", self.fault_log.name)

        loadable_files = validated.where("is_due AND is_read AND status = 'loaded'")
        return ValidationResult(loadable_files, faults), log_faults

    def _due_files(self, runs: DataFrame, completed_files: DataFrame) -> DataFrame:
        """Return the files of pending stages, plus the lookup workbooks of their runs."""
        done_routes = completed_files.groupBy("run_id").agg(
            F.expr("collect_set(route) AS done")
        )
        is_pending = F.expr("array_contains(done, route) IS NOT TRUE")
        return (
            manifest_files(runs)
            .join(done_routes, "run_id", "left")
            .withColumn("is_due", is_pending & F.col("route").isin(*self.stages))
            .selectExpr("*", "bool_or(is_due) OVER (PARTITION BY run_id) AS run_is_due")
            .where(f"is_due OR (run_is_due AND {_IS_LOOKUP})")
            .drop("done", "run_is_due")
        )

    def _settle(
        self, added: DataFrame, removed: DataFrame, unchanged: DataFrame
    ) -> None:
        """Rebuild each price type whose latest stage was added or removed, from remaining stages.

        All lookup stages have a null price type, so the lookup tables act as one additional type.
        """
        all_files = union_all(
            [union_all([added, removed]).withColumn("changes", F.lit(True)), unchanged]
        )
        latest_changes = filter_to_latest_stage(all_files, "price_type").where(
            "changes"
        )
        affected_types = checkpoint(
            latest_changes.selectExpr("price_type AS concerned").distinct()
        )
        is_affected = F.expr("price_type <=> concerned")
        remaining_files = filter_to_latest_stage(
            union_all([added, unchanged]), "price_type"
        )
        files_to_write = checkpoint(
            remaining_files.join(affected_types, is_affected, "left_semi")
        )
        self._write_files(files_to_write)
        self._restore(
            affected_types.join(files_to_write, is_affected, "left_anti").toDF(
                "price_type"
            )
        )

    def _restore(self, price_types: DataFrame) -> None:
        price_types = JoinSide.of(price_types)
        if not price_types.n_rows:
            return
        if not price_types.rows.where("price_type IS NULL").isEmpty():
            for name in LOOKUP_COLUMNS:
                self.warehouse.target(name).refresh(
                    read_original_rows(self.warehouse, name)
                )
        original_prices = read_original_rows(self.warehouse, "prices").transform(
            price_types.prefilter("price_type")
        )
        rows = original_prices.join(price_types.hinted, "price_type", "left_semi")
        empty_types = price_types.rows.subtract(rows.select("price_type").distinct())
        self.warehouse.prices.replace_partitions(rows, clear=empty_types)

    def _write_files(self, files: DataFrame) -> None:
        columns = (
            "route",
            "file_name",
            "item_id",
            "price_type",
            "date_as_of",
            "trader_sheet",
        )
        files_to_write = JoinSide.of(files.select(*columns, "has_rows", "max_rows"))
        side_by_side(
            self.warehouse.spark,
            partial(self._refresh_lookups, files_to_write.rows.where(_IS_LOOKUP)),
            partial(self._replace_prices, files_to_write.where(f"NOT {_IS_LOOKUP}")),
        )

    def _refresh_lookups(self, files: DataFrame) -> None:
        """Refresh the lookup tables. ``files`` holds at most one workbook, the latest stage's."""
        workbook = files.first()
        if workbook is None:
            return
        sheets = self.landing.sheet_ranges.where(F.col("item_id") == workbook.item_id)

        def refresh_table(table_name: str) -> None:
            rows = extract_lookup_rows(sheets, table_name, workbook.trader_sheet)
            self.warehouse.target(table_name).refresh(rows)

        side_by_side(
            self.warehouse.spark,
            *(partial(refresh_table, name) for name in LOOKUP_COLUMNS),
        )

    def _replace_prices(self, files: JoinSide) -> None:
        routes = {route for (route,) in files.rows.select("route").distinct().collect()}
        if routes:
            rows = repartition_rows_by_type(self.landing, files, routes)
            empty_types = get_keys_without_rows(files.rows)
            self.warehouse.prices.replace_partitions(
                rows, clear=empty_types, is_clustered=True
            )
