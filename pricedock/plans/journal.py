"""Append-only journal tables that record a warehouse's runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricedock.operators.joins import MAX_LITERAL_KEYS, is_in
from pricedock.plans.stages import filter_to_latest_stage
from pricedock.sinks.tables import TableSpec, string_columns
from pricedock.sinks.warehouse import Warehouse

RUN_TIMES = TableSpec(
    "load_run_times", {"run_id": "bigint", "triggered_at": "timestamp"}
)
# One row per file of a completed stage, with the metadata needed to reload it. An entry groups
# the rows that were recorded together.
STAGE_FILES = TableSpec(
    "load_journal",
    {
        **RUN_TIMES.columns,
        **string_columns(
            "route", "file_name", "item_id", "price_type", "date_as_of", "trader_sheet"
        ),
        "has_rows": "boolean",
        "max_rows": "bigint",
        "entry": "string",
    },
)
# Retracted entries per run. A null entry permanently withdraws the whole run.
RETRACTIONS = TableSpec("load_retractions", {"run_id": "bigint", "entry": "string"})
FAULT_LOG = TableSpec(
    "load_faults",
    {"run_id": "bigint", **string_columns("stage", "file_name", "item_id", "fault")},
)


class Journal:
    """Tracks each run's original trigger time, active stages and stage failures."""

    def __init__(self, warehouse: Warehouse):
        self.run_times = warehouse.table(RUN_TIMES)
        self.stage_files = warehouse.table(STAGE_FILES)
        self.retractions = warehouse.table(RETRACTIONS)
        self.fault_log = warehouse.table(FAULT_LOG)

    def scope(self, runs: DataFrame) -> Column:
        """Return a predicate matching at least ``runs``. It prunes scans when there are few."""
        if not self.run_times.exists():
            return F.lit(True)
        run_ids = [
            run_id for (run_id,) in runs.select("run_id").take(MAX_LITERAL_KEYS + 1)
        ]
        return (
            is_in("run_id", run_ids)
            if len(run_ids) <= MAX_LITERAL_KEYS
            else F.lit(True)
        )

    def read(self) -> DataFrame:
        """Return the files of active stages, excluding withdrawn runs and retracted entries."""
        files = self.stage_files.read().join(
            self.withdrawn_runs(), "run_id", "left_anti"
        )
        return files.join(self.retractions.read(), ["run_id", "entry"], "left_anti")

    def not_before(self, files: DataFrame) -> DataFrame:
        """Return the stages that could supersede any of ``files``. The scan skips earlier ones."""
        if not self.stage_files.exists():
            return self.read()
        (earliest_micros,) = files.selectExpr("min(unix_micros(triggered_at))").first()
        return self.read().where(
            F.col("triggered_at") >= F.timestamp_micros(F.lit(earliest_micros or 0))
        )

    def last_runs(self) -> DataFrame:
        """Return the ``run_id`` of the latest run that replaced each ``price_type``."""
        latest = filter_to_latest_stage(
            self.read().where("price_type IS NOT NULL"), "price_type"
        )
        return latest.select("price_type", "run_id").distinct()

    def withdrawn_runs(self) -> DataFrame:
        return self.retractions.read().where("entry IS NULL").select("run_id")

    def keep_times(self, runs: DataFrame, run_filter: Column) -> None:
        """Record the trigger time of each run submitted for the first time."""
        new_runs = runs.join(
            self.run_times.read().where(run_filter), "run_id", "left_anti"
        )
        self.run_times.append(new_runs)

    def as_first_offered(self, runs: DataFrame, run_filter: Column) -> DataFrame:
        """Deduplicate non-withdrawn runs, using original trigger times so retries stay in order."""
        original_times = (
            self.run_times.read()
            .where(run_filter)
            .withColumnRenamed("triggered_at", "first_time")
        )
        return (
            runs.join(self.withdrawn_runs(), "run_id", "left_anti")
            .join(original_times, "run_id", "left")
            .groupBy("run_id")
            .agg(
                F.expr("coalesce(min(first_time), min(triggered_at)) AS triggered_at"),
                F.expr("max(manifest) AS manifest"),
            )
        )
