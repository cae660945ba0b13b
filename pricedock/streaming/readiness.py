"""Join the manifest and file streams to track which files each run is still waiting for."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pricedock.layout import CSV
from pricedock.operators.manifests import manifest_files
from pricedock.session import ship_library
from pricedock.sinks.warehouse import Warehouse
from pricedock.streaming.batches import batch_table_spec, for_each_batch
from pricedock.streaming.sightings import build_file_events

# A snapshot of each run's state after every batch that had events for it.
RUN_READINESS = batch_table_spec(
    "run_readiness",
    {
        "run_id": "bigint",
        "n_files": "bigint",
        "waiting_for": "array<string>",
        "ready_at": "timestamp",
    },
)


def track_readiness(
    runs: DataFrame,
    sheet_ranges: DataFrame,
    csv_lines: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that keeps the readiness table up to date.

    A file may land any time before or after its manifest. Each batch looks up and writes only
    the affected runs.
    """
    readiness_table = warehouse.table(RUN_READINESS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        ready_at = F.expr(
            "if(size(waiting_for) = 0, timestamp_micros(last_seen), NULL)"
        )
        readiness_table.write_partition(
            str(batch_id), batch_df.withColumn("ready_at", ready_at)
        )

    ship_library(warehouse.spark)
    files_df = manifest_files(runs).selectExpr(
        f"route = '{CSV}' AS is_csv", "item_id", "run_id", "triggered_at", "file_name"
    )
    content_df = sheet_ranges.selectExpr(
        "false AS is_csv", "item_id", "landed_at"
    ).union(csv_lines.selectExpr("true AS is_csv", "item_id", "landed_at"))
    run_states_df = (
        build_file_events(files_df, content_df, ["is_csv", "item_id"])
        .selectExpr(
            "run_id",
            "file_name",
            "landed_at IS NOT NULL AS has_landed",
            "unix_micros(greatest(triggered_at, landed_at)) AS seen",
        )
        .groupBy("run_id")
        .applyInPandasWithState(
            _update_run_state,
            "run_id bigint, n_files bigint, waiting_for array<string>, last_seen bigint",
            "named array<string>, landed array<string>, last_seen bigint",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return for_each_batch(
        RUN_READINESS.name, run_states_df, warehouse, write_batch, every
    )


def get_current_readiness(warehouse: Warehouse) -> DataFrame:
    """Return the latest ``n_files``, ``waiting_for`` and ``ready_at`` for each run.

    ``waiting_for`` lists the pending files, and ``ready_at`` is null until none remain.
    """
    latest_state = F.expr(
        "max_by(struct(n_files, waiting_for, ready_at), bigint(batch_id)) AS state"
    )
    by_run = warehouse.table(RUN_READINESS).read().groupBy("run_id")
    return by_run.agg(latest_state).select("run_id", "state.*")


def _update_run_state(
    key: tuple[int], news: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    expected_files, landed_files, last_seen = (
        state.get if state.exists else ([], [], -(1 << 63))
    )
    expected_files = set(expected_files)
    landed_files = set(landed_files)
    for events_pdf in news:
        expected_files.update(events_pdf.file_name)
        landed_files.update(events_pdf.file_name[events_pdf.has_landed])
        last_seen = max(last_seen, int(events_pdf.seen.max()))
    state.update((sorted(expected_files), sorted(landed_files), last_seen))
    row = *key, len(expected_files), sorted(expected_files - landed_files), last_seen
    yield pd.DataFrame([row], columns=["run_id", "n_files", "waiting_for", "last_seen"])
