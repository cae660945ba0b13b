"""Tests for the streaming jobs on edge-case data: out-of-order input, restarts and batch replay."""

import random
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.streaming import StreamingQuery

from pricedock.plans.loader import Loader
from pricedock.sinks.tables import Table
from pricedock.sinks.warehouse import TARGETS, Warehouse
from pricedock.sources.landing import (
    CONTENT_TABLES,
    Landing,
    read_stored,
    stream_landed,
)
from pricedock.streaming import readiness, staging, volume
from pricedock.streaming.runs import start_landing_stream, start_runs_stream
from tests.comparing import assert_same_rows, collect_rows
from tests.odd_tables import START, add_rows
from tests.small_landing import codes_by_type, at_hour


@pytest.fixture
def replay(spark, warehouse, odd_expected, tmp_path) -> Callable[..., Warehouse]:
    """Provide a function that streams tables in three batches and returns the restarted warehouse.

    The stream restarts after two batches, simulating a crash before the second was committed.
    """

    def run_with_restart(
        start_query: Callable[..., StreamingQuery], *names: str
    ) -> Warehouse:
        tables = {name: odd_expected.table(name) for name in names}
        for rows in tables.values():
            random.Random(2).shuffle(rows)

        def process_batches(target: Warehouse, *batch_ids: int) -> None:
            for name, rows in tables.items():
                for batch_id in batch_ids:
                    add_rows(tmp_path, name, rows[batch_id::3])
            streams = (stream_landed(spark, str(tmp_path), name, 1) for name in names)
            start_query(*streams, target).awaitTermination()

        process_batches(warehouse, 0, 1)
        checkpoint_dir = Path(warehouse.progress_folder("").removeprefix("file:"))
        [commit_file] = checkpoint_dir.glob("*/commits/1")
        commit_file.unlink()
        commit_file.with_name(".1.crc").unlink(missing_ok=True)
        restarted = Warehouse(spark, f"{warehouse.schema}_again", warehouse.location)
        process_batches(restarted, 2)
        return restarted

    return run_with_restart


def test_out_of_order_runs_match_batch_load(
    spark, warehouse, replay, odd_folder, odd_expected
):
    for name in TARGETS:
        warehouse.target(name).append(read_stored(spark, odd_folder, name))
    make_loader = partial(Loader, Landing.at(spark, odd_folder))

    result = replay(
        lambda runs, target: start_runs_stream(runs, make_loader(target)), "load_runs"
    )

    assert_same_rows(result.prices.read(), odd_expected.load_all_runs())
    assert_same_rows(result.lookup_rows(), odd_expected.load_lookup_tables())
    assert_same_rows(
        make_loader(result).fault_log.read(), odd_expected.load_fault_log()
    )


def test_loads_file_chunks_arriving_before_or_after_their_runs(
    spark, warehouse, replay, odd_folder, odd_expected, tmp_path
):
    for name in TARGETS:
        warehouse.target(name).append(read_stored(spark, odd_folder, name))

    def start_query(runs, *args) -> StreamingQuery:
        *contents, target = args
        return start_landing_stream(
            runs, contents, Loader(Landing.at(spark, str(tmp_path)), target)
        )

    result = replay(start_query, "load_runs", *CONTENT_TABLES)

    assert_same_rows(result.prices.read(), odd_expected.load_all_runs())
    assert_same_rows(result.lookup_rows(), odd_expected.load_lookup_tables())


def test_late_malformed_line_rolls_back_stage(spark, landed, warehouse):
    def run_stream() -> dict[str, list[str]]:
        runs, *contents = (
            stream_landed(spark, landed.folder, n)
            for n in ("load_runs", *CONTENT_TABLES)
        )
        loader = Loader(landed.landing, warehouse, ["csv"])
        start_landing_stream(runs, contents, loader).awaitTermination()
        return codes_by_type(warehouse.prices)

    landed.lookup("L")
    landed.csv("old", "old")
    landed.csv("new", "new")
    landed.run(1, "lookup->L", "PriceDay1.csv->old")
    landed.run(2, "lookup->L", "PriceDay1.csv->new", "PriceDay2.csv->new")
    landed.run(3, "lookup->L", "PriceLate.csv->late")
    assert run_stream() == {"Day1": ["new"], "Day2": ["new"]}

    landed.add("csv_lines", ("new", 6, '"never closed', START))
    landed.csv("late", "late")
    assert run_stream() == {"Day1": ["old"], "Late": ["late"]}


@pytest.mark.parametrize(
    "start", [staging.stage_csv_lines, volume.count_landings, readiness.track_readiness]
)
def test_work_per_batch_does_not_grow_with_history(
    spark, configure, monkeypatch, landed, warehouse, start
):
    configure({"spark.sql.shuffle.partitions": 1})
    landed.run(1, "PriceDay1.csv->C")
    for offset in range(64, 21 * 64, 64):
        landed.add(
            "csv_lines",
            *(("C", n, f"code {n}", START) for n in range(offset, offset + 64)),
        )
    names = ["load_runs", "sheet_ranges"] * (start is readiness.track_readiness) + [
        "csv_lines"
    ]
    monkeypatch.setattr(
        Table, "_read", lambda *_: pytest.fail("earlier batches were read")
    )

    query = start(
        *(stream_landed(spark, landed.folder, name, 1) for name in names), warehouse
    )
    query.awaitTermination()

    batches = query.recentProgress[-19:]
    row_counts = {
        (b.numInputRows, *(op.numRowsUpdated for op in b.stateOperators))
        for b in batches
    }
    assert len(batches) == 19 and len(row_counts) == 1 and max(*row_counts) == 64


def test_csv_lines_are_staged_or_quarantined_exactly_once(replay, odd_expected):
    result = replay(staging.stage_csv_lines, "csv_lines")

    staged_df = result.table(staging.CSV_STAGING).read().drop("batch_id")
    quarantined_df = (
        result.table(staging.LINE_QUARANTINE)
        .read()
        .select("item_id", "line_no", "reason")
    )
    assert_same_rows(staged_df, odd_expected.staged_csv_rows())
    assert_same_rows(quarantined_df, odd_expected.quarantined_lines())


def test_workbooks_are_staged_or_quarantined_exactly_once(replay, odd_expected):
    result = replay(staging.stage_workbooks, "sheet_ranges")

    staged_df = result.table(staging.WORKBOOK_STAGING).read().drop("batch_id")
    quarantined_df = result.table(staging.SHEET_QUARANTINE).read().drop("batch_id")
    assert_same_rows(staged_df, odd_expected.workbook_price_rows())
    assert_same_rows(quarantined_df, odd_expected.rejected_items("workbook"))


def test_readiness_matches_manifests_to_files_in_any_order(replay, odd_expected):
    result = replay(readiness.track_readiness, "load_runs", "sheet_ranges", "csv_lines")

    readiness_df = readiness.get_current_readiness(result)
    assert_same_rows(readiness_df, odd_expected.run_readiness())


def test_hourly_volume_counts_late_data_by_event_time(replay, odd_expected):
    result = replay(volume.count_landings, "csv_lines")

    assert_same_rows(volume.get_hourly_volume(result), odd_expected.landing_volume())


def test_pending_run_becomes_ready_when_its_file_arrives(spark, landed, warehouse):
    def run_stream() -> list[tuple]:
        names = "load_runs", "sheet_ranges", "csv_lines"
        streams = (stream_landed(spark, landed.folder, name) for name in names)
        readiness.track_readiness(*streams, warehouse).awaitTermination()
        return collect_rows(readiness.get_current_readiness(warehouse))

    landed.lookup("L")
    landed.run(1, "lookup->L", "PriceDay1.csv->C")
    assert run_stream() == [(1, 2, ["PriceDay1.csv"], None)]

    landed.add("csv_lines", ("C", 7, None, at_hour(5000)), ("C", 1, "", START))
    assert run_stream() == [(1, 2, [], at_hour(5000))]


def test_running_stream_picks_up_new_files(spark, landed, warehouse):
    landed.lookup("L")
    runs = stream_landed(spark, landed.folder, "load_runs")
    query = start_runs_stream(
        runs, Loader(landed.landing, warehouse, ["csv"]), every="1 second"
    )
    try:
        for run_id in (1, 2):
            landed.csv(f"C{run_id}", f"code {run_id}")
            landed.run(run_id, "lookup->L", f"PriceDay1.csv->C{run_id}")
            query.processAllAvailable()
            assert codes_by_type(warehouse.prices) == {"Day1": [f"code {run_id}"]}
    finally:
        query.stop()
