"""Tests for loading individual runs: overwrites, errors, retries, late runs and restarts."""

import json

import pytest

from pricedock.plans.loader import Loader, RunFailed
from pricedock.plans.originals import snapshot_originals
from pricedock.sinks.tables import Table
from pricedock.sinks.warehouse import Warehouse
from pricedock.sources.landing import Landing
from tests.brute_force import PRICE_NAMES
from tests.comparing import assert_same_rows, collect_rows
from tests.odd_tables import START
from tests.small_landing import codes_by_type, at_hour


@pytest.fixture
def load(landed, warehouse):
    """Return a function that loads one run from manifest entries plus the lookup workbook ``L``."""
    landed.lookup("L", SY1="Ann")

    def load_run(run_id: int, *entries: str) -> dict[str, int]:
        manifest = json.dumps(["lookup.xlsx->L", *entries])
        return Loader(landed.landing, warehouse).load_manifest(
            manifest, run_id, at_hour(run_id)
        )

    return load_run


def test_first_run_creates_and_populates_all_tables(landed, warehouse, load):
    landed.workbook(
        "W", ["SY9", "C9", "I9", 101, 99.5, "", None, "Keep", True], [""] * 9
    )
    landed.csv("old", "SY0")
    duplicate_line = "SY1,C1,I1,101,100.50,,99.75,Keep,"
    landed.csv(
        "C",
        duplicate_line,
        ",,,,,,,,",
        duplicate_line,
        'SY2,"C,2",I2,,,98,,Drop,"stale ""mark"""',
    )

    workbooks = "RMBS - day1.xlsx->W", "RMBS - post.xlsx->W"
    row_counts = load(1, *workbooks, "PriceDay1.csv->old", "PriceDay1.csv->C")

    assert row_counts == {"prices": 3, "pricing_days": 1, "exclusions": 0, "traders": 1}
    assert_same_rows(
        warehouse.prices.read(),
        [
            (
                "SY1",
                "C1",
                "I1",
                "101",
                "100.50",
                "",
                "99.75",
                "Keep",
                "",
                "Day1",
                "1/31/2024",
            ),
            (
                "SY2",
                "C,2",
                "I2",
                "",
                "",
                "98",
                "",
                "Drop",
                'stale "mark"',
                "Day1",
                "1/31/2024",
            ),
            (
                "SY9",
                "C9",
                "I9",
                "101",
                "99.5",
                "",
                "",
                "Keep",
                "true",
                "Post",
                "1/31/2024",
            ),
        ],
    )
    pricing_days_df = warehouse.target("pricing_days").read()
    assert collect_rows(pricing_days_df) == [("1/31/2024", "2/1/2024", "2/2/2024")]
    assert {row.table_name: row.next_write for row in warehouse.status().collect()} == {
        name: "replace" if count else "insert" for name, count in row_counts.items()
    }


def test_only_manifest_price_types_are_overwritten_and_blank_file_clears_its_type(
    landed, warehouse, load
):
    landed.csv("first", "A")
    landed.csv("second", "B")
    landed.csv("blank", ",,,")

    load(1, "PriceDay1.csv->first", "PriceDay2.csv->first", "PricePost.csv->first")
    load(
        2, "PriceDay1.csv->second", "Desk PriceDAY1.csv->second", "PricePost.csv->blank"
    )

    assert codes_by_type(warehouse.prices) == {"Day1": ["B", "B"], "Day2": ["A"]}


def test_late_run_does_not_overwrite_newer_data_or_repopulate_cleared_types(
    landed, warehouse, load
):
    landed.lookup("older", SY1="Bo")
    landed.csv("new", "new")
    landed.csv("old", "old")
    landed.csv("blank")

    load(9, "PriceDay1.csv->new", "PricePost.csv->blank")
    load(
        1,
        "lookup.xlsx->older",
        "PriceDay1.csv->old",
        "PricePost.csv->old",
        "PricePre.csv->old",
    )

    assert codes_by_type(warehouse.prices) == {"Day1": ["new"], "Pre": ["old"]}
    assert collect_rows(warehouse.target("traders").read()) == [("SY1", "Ann")]


def test_only_first_lookup_workbook_is_loaded(landed, warehouse, load):
    landed.lookup("other", "2/29/2024", SY2="Bo")

    row_counts = load(1, "lookup copy.xlsx->other", "lookup lost.xlsx->nowhere")

    assert row_counts["pricing_days"] == 1
    assert collect_rows(warehouse.target("traders").read()) == [("SY1", "Ann")]


def test_duplicate_run_is_loaded_once(landed, warehouse):
    landed.lookup("L")
    landed.csv("C", "A")
    run_df = landed.run(1, "lookup->L", "PriceDay1.csv->C")
    loader = Loader(landed.landing, warehouse)

    loader.load(run_df.union(run_df))
    written_files = warehouse.prices.read().inputFiles()
    loader.load(run_df)

    assert codes_by_type(warehouse.prices) == {"Day1": ["A"]}
    assert warehouse.prices.read().inputFiles() == written_files


def test_failed_run_reports_invalid_files_and_preserves_earlier_stages(
    landed, warehouse, load
):
    # These files are deliberately invalid.
    landed.csv("sound", "A")
    landed.csv("wide", ",".join("0123456789"))
    landed.csv("open", 'A,"never closed')
    landed.add("sheet_ranges", ("cut", "sheetname", START, '{"values":[["Gen'))
    errors_by_entry = {
        "RMBS day1.xlsx->cut": "name",
        "RMBS - day1.xlsx->cut": "malformed",
        "Day1.csv->sound": "name",
        "PriceWide.csv->wide": "width",
        "PriceOpen.csv->open": "malformed",
        "PriceLost.csv->nowhere": "missing",
    }

    with pytest.raises(RunFailed) as exc_info:
        load(1, *errors_by_entry, "PriceSound.csv->sound")

    expected = [
        (1, entry.partition("->")[0], error) for entry, error in errors_by_entry.items()
    ]
    assert all(
        f"{name!r} ({error})" in str(exc_info.value) for _, name, error in expected
    )
    error_log_df = Loader(landed.landing, warehouse).fault_log.read()
    assert_same_rows(error_log_df.select("run_id", "file_name", "fault"), expected)
    assert warehouse.target("traders").exists() and not warehouse.prices.exists()


@pytest.mark.parametrize(
    "manifest, message",
    [
        ('["lookup->L", "PriceDay1.csv"]', "'PriceDay1.csv' .no_arrow"),
        ('["lookup->L"', "'manifest' .not_an_array"),
        ('["PriceDay1.csv->C"]', "'PriceDay1.csv' .no_date"),
    ],
)
def test_invalid_manifest_writes_no_target_tables(landed, warehouse, manifest, message):
    landed.lookup("L")
    landed.csv("C", "A")

    with pytest.raises(RunFailed, match=message):
        Loader(landed.landing, warehouse).load_manifest(manifest, 1)

    assert warehouse.table_names() == {"load_faults", "load_journal", "load_run_times"}


def test_price_type_accepts_arbitrary_strings(landed, warehouse):
    landed.lookup("L")
    landed.csv("C", "A")
    longest_partition_value = "%" * 40 + "é" * 62
    price_types = [
        longest_partition_value,
        f"{longest_partition_value}x",
        "A\0b",
        "Day1",
    ]
    run_df = landed.run(
        1, "lookup->L", *(f"Price{price_type}.csv->C" for price_type in price_types)
    )
    loader = Loader(landed.landing, warehouse, ["csv"])

    loader.apply(run_df)

    assert codes_by_type(warehouse.prices) == dict.fromkeys(price_types, ["A"])
    assert loader.fault_log.read().isEmpty()


def test_join_lines_supports_multiline_fields(spark, landed, warehouse):
    landed.lookup("L")
    landed.csv("plain", "A")
    landed.csv("spanning", '"B,', "", 'C",1', '"B,C",1', "D")
    landing = Landing.at(spark, landed.folder, join_lines=True)

    run_df = landed.run(
        1, "lookup->L", "PriceDay1.csv->plain", "PriceDay2.csv->spanning"
    )
    Loader(landing, warehouse, ["csv"]).apply(run_df)

    assert codes_by_type(warehouse.prices) == {"Day1": ["A"], "Day2": ["B,C", "D"]}


def test_retry_loads_previously_missing_file(landed, warehouse, load):
    with pytest.raises(RunFailed, match="missing"):
        load(1, "PriceDay1.csv->slow")
    landed.csv("slow", "A")

    assert load(1, "PriceDay1.csv->slow")["prices"] == 1


@pytest.mark.parametrize(
    "dies_at", ["load_faults", "traders", "prices", "load_journal"]
)
def test_load_recovers_from_crash_at_any_write(landed, warehouse, monkeypatch, dies_at):
    landed.lookup("L", SY1="Ann")
    landed.workbook("W", ["from workbook"])
    landed.csv("C", "from csv")
    run_df = landed.run(
        1, "lookup->L", "RMBS - day1->W", "RMBS - post->W", "PriceDay1.csv->C"
    )
    original_insert = Table._insert

    def insert_then_fail(table, *args, **kwargs):
        original_insert(table, *args, **kwargs)
        if table.spec.name == dies_at:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_insert", insert_then_fail)
        Loader(landed.landing, warehouse).load(run_df)
    restarted = Warehouse(
        warehouse.spark, f"{warehouse.schema}_again", warehouse.location
    )
    Loader(landed.landing, restarted).apply(run_df)

    assert codes_by_type(restarted.prices) == {
        "Day1": ["from csv"],
        "Post": ["from workbook"],
    }
    assert collect_rows(restarted.target("traders").read()) == [("SY1", "Ann")]


def test_withdraw_restores_overwritten_data(spark, landed, warehouse):
    null_columns = ", ".join(f"string(NULL) AS {column}" for column in PRICE_NAMES[1:])
    seed_query = f"SELECT 'stored' geneva_sycode, {null_columns}, 'All' price_type, 'then' date_as_of"
    warehouse.prices.append(spark.sql(f"{seed_query} FROM range(2)"))
    warehouse.target("traders").append(
        spark.sql("SELECT 'SY1' AS sycode, 'Zed' AS trader")
    )
    snapshot_originals(warehouse)
    for run_id, trader in enumerate(["Ann", "Bo"]):
        landed.lookup(trader, SY1=trader)
        landed.csv(trader, trader)
        landed.run(
            run_id,
            f"lookup->{trader}",
            f"PriceAll->{trader}",
            f"Price{trader}->{trader}",
        )
    loader = Loader(landed.landing, warehouse)
    runs_df = landed.landing.load_runs
    loader.apply(runs_df)

    loader.withdraw(runs_df.where("run_id = 1"))
    loader.apply(runs_df)
    assert codes_by_type(warehouse.prices) == {"All": ["Ann"], "Ann": ["Ann"]}
    assert collect_rows(warehouse.target("traders").read()) == [("SY1", "Ann")]

    loader.withdraw(runs_df)
    assert codes_by_type(warehouse.prices) == {"All": ["stored", "stored"]}
    assert collect_rows(warehouse.target("traders").read()) == [("SY1", "Zed")]


def test_unknown_stages_are_rejected(landed, warehouse):
    with pytest.raises(ValueError, match="stages"):
        Loader(landed.landing, warehouse, ["xlsx"])
