"""End-to-end CLI tests, from the initial load through reporting."""

import inspect
import json

import pytest

from pricedock import cli
from pricedock.layout import REPORTING_NAMES
from pricedock.plans import history
from pricedock.plans.changes import CHANGE_FEED
from pricedock.plans.uploads import UPLOAD_QUARANTINE
from pricedock.sinks.warehouse import TARGETS, Warehouse
from pricedock.streaming.staging import WORKBOOK_STAGING
from tests.comparing import assert_same_rows, collect_rows
from tests.odd_tables import START
from tests.small_landing import PREAMBLE, codes_by_type


@pytest.fixture
def command(spark, landed, warehouse, capsys):
    """Provide a CLI runner that uses the test landing area and warehouse and returns stdout."""
    landed.lookup("L", A="Ann")
    landed.csv("C", "A,,,100,,,104", "B,,,100,,,101")

    def run_command(name: str, *arguments: str, exit_code: int = 0) -> str:
        if name not in ("status", "publish", "report", "seed", "recover"):
            arguments += "--landing", landed.folder
        if name not in ("query", "land"):
            arguments += "--schema", warehouse.schema
        assert cli.main([name, *arguments], spark) == exit_code
        return capsys.readouterr().out

    return run_command


def test_load_publish_and_report(spark, command, tmp_path):
    manifest = json.dumps(["lookup->L", "PriceDay1.csv->C"])

    counts = command("load", "--manifest", manifest, "--run-id", "1")

    assert json.loads(counts) == {
        "prices": 2,
        "pricing_days": 1,
        "exclusions": 0,
        "traders": 1,
    }
    assert "replace" in command("status")
    prices, *_, traders = command("publish").split()
    query = f"SELECT Trader, AGMark, Type FROM {prices} JOIN {traders} ON GenevaSycode = Sycode"
    assert collect_rows(spark.sql(query)) == [("Ann", "104", "Day1")]

    command("report", "top_mark_deviations", "--output", str(tmp_path / "top"))
    report_df = spark.read.parquet(str(tmp_path / "top"))
    assert_same_rows(report_df, [("Day1", 1, "A", 0.04), ("Day1", 2, "B", 0.01)])
    assert "estimated_mark" in command("report", "estimate_missing_marks")


@pytest.mark.parametrize("arguments", ["load --run-id 1", "correct"])
def test_failed_run_sets_exit_code_and_logs_file_name(command, caplog, arguments):
    command(*arguments.split(), "--manifest", '["PriceDay1.csv->lost"]', exit_code=1)
    assert "'PriceDay1.csv' (missing)" in caplog.text


def test_land_adds_only_new_files(landed, command, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    for name in ("C.csv", "new.csv", "L@Map.json", "L@new.json"):
        (folder / name).write_text("from the folder")

    command("land", str(folder))

    lines_df = landed.landing.csv_lines.where("line_text = 'from the folder'")
    sheets_df = landed.landing.sheet_ranges.where("payload = 'from the folder'")
    assert collect_rows(lines_df.select("item_id", "line_no")) == [("new", 1)]
    assert collect_rows(sheets_df.select("item_id", "sheet_name")) == [("L", "new")]


def test_land_accepts_any_line_ending_and_reports_rejected_files(
    landed, command, tmp_path
):
    # Synthetic files; all but the first are intentionally invalid.
    files = {
        "mac.csv": b"a\rb\r",
        "latin.csv": b"a\ncaf\xe9\n",
        "empty.csv": b"",
        "W@x.json": b"",
    }
    (tmp_path / "files").mkdir()
    for name, content in files.items():
        (tmp_path / "files" / name).write_bytes(content)

    rejected = map(json.loads, command("land", str(tmp_path / "files")).splitlines())

    expected_faults = {"latin": "not_utf8", "empty": "malformed", "W": "malformed"}
    assert {file["item_id"]: file["fault"] for file in rejected} == expected_faults
    lines_df = landed.landing.csv_lines.where("item_id != 'C'").drop("landed_at")
    assert_same_rows(lines_df, [("mac", 1, "a"), ("mac", 2, "b")])


def test_retried_run_does_not_overwrite_later_run(landed, warehouse, command):
    landed.lookup("February", "2/29/2024")
    january_manifest = json.dumps(
        ["lookup->L", "PriceDay1.csv->slow", "PriceOwn.csv->slow"]
    )
    command("load", "--run-id", "17", "--manifest", january_manifest, exit_code=1)
    command(
        "load",
        "--run-id",
        "18",
        "--manifest",
        '["lookup->February", "PriceDay1.csv->C"]',
    )
    landed.csv("slow", "old")

    command("load", "--run-id", "17", "--manifest", january_manifest)

    assert codes_by_type(warehouse.prices) == {"Day1": ["A", "B"], "Own": ["old"]}
    assert warehouse.target("pricing_days").read().first().me_date == "2/29/2024"


def test_seeded_prices_appear_in_history_and_are_restored_on_withdrawal(
    spark, landed, warehouse, command
):
    source_schema = Warehouse.scratch(spark).schema
    for name, columns in REPORTING_NAMES.values():
        select_list = ", ".join(
            f"'{'Day1' if c == 'Type' else 'stored'}' AS {c}" for c in columns
        )
        spark.sql(f"SELECT {select_list}").write.saveAsTable(f"{source_schema}.{name}")
    landed.run(1, "lookup->L", "PriceDay1.csv->C")

    command("seed", "--copy-from", source_schema)
    for name in ("load", "history", "changes"):
        command(name)
    command("withdraw", "1")

    for spec in (history.PRICE_ARCHIVE, history.MONTH_END_HISTORY, CHANGE_FEED):
        assert codes_by_type(warehouse.table(spec)) == {"Day1": ["A", "B", "stored"]}
    assert codes_by_type(warehouse.prices) == {"Day1": ["stored"]}
    assert command("recover") == "" and "create" not in command(
        "status", "--tables-in", source_schema
    )


def test_upload_is_quarantined_until_month_end_is_known_and_can_be_corrected(
    landed, warehouse, command
):
    descriptor = json.dumps({"name": "PriceDay1.csv", "@drive.downloadUrl": "link"})
    landed.add("file_descriptors", ("U", START, descriptor))
    landed.add(
        "csv_downloads",
        ("link", START, "\n".join([*PREAMBLE, "B", "B,1", "Z"]).encode()),
    )
    quarantine = warehouse.table(UPLOAD_QUARANTINE)

    command("uploads")
    assert collect_rows(quarantine.read()) == [
        ("U", "PriceDay1.csv", "link", "no_date")
    ]
    assert codes_by_type(warehouse.prices) == {}

    landed.run(1, "lookup->L")
    command("uploads")
    assert quarantine.read().isEmpty()
    assert codes_by_type(warehouse.prices) == {"Day1": ["B", "B", "Z"]}

    command("correct", "--manifest", json.dumps(["lookup->L", "PriceDay1.csv->C"]))
    command("uploads")
    assert codes_by_type(warehouse.prices) == {"Day1": ["A", "B", "Z"]}


def test_history_tables_are_updated_with_new_runs(landed, warehouse, command):
    landed.run(1, "lookup->L", "PriceDay1.csv->C")
    command("history")
    landed.lookup("February", "2/29/2024", A="Bo")
    landed.csv("blank")
    landed.run(2, "lookup->February", "PriceDay1.csv->C")
    landed.run(3, "lookup->L", "PriceDay1.csv->blank")
    command("history")

    archive_df = (
        warehouse.table(history.PRICE_ARCHIVE).read().select("run_id", "geneva_sycode")
    )
    assert_same_rows(archive_df, [(1, "A"), (1, "B"), (2, "A"), (2, "B")])
    month_end_df = (
        warehouse.table(history.MONTH_END_HISTORY)
        .read()
        .select("month", "geneva_sycode")
    )
    assert_same_rows(month_end_df, [("2024-02", "A"), ("2024-02", "B")])
    traders_df = (
        warehouse.table(history.TRADER_HISTORY).read().select("version", "traders")
    )
    assert_same_rows(traders_df, [(1, ["Ann"]), (2, ["Bo"]), (3, ["Ann"])])


def test_follow_processes_available_stream_data(landed, warehouse, command):
    landed.workbook("W", ["A"])
    command("follow", "workbooks")
    assert warehouse.table(WORKBOOK_STAGING).read().count() == 1


def test_required_report_parameters_are_warehouse_targets():
    for name, report in cli.REPORTS.items():
        parameters = inspect.signature(report).parameters.values()
        assert {
            p.name for p in parameters if p.default is p.empty
        } <= TARGETS.keys(), name


def test_query_shows_a_preview(command):
    assert "preamble" in command("query", "csv_records")


@pytest.mark.parametrize(
    "arguments, message",
    [
        ("load --landing x --manifest []", "needs --run-id"),
        (
            "fetch --landing x --store-url a --token-url b --client-id c",
            cli.CLIENT_SECRET_ENV_VAR,
        ),
        ("query unknown --landing x", "invalid choice"),
    ],
)
def test_invalid_usage_exits_with_error_message(
    capsys, monkeypatch, arguments, message
):
    monkeypatch.delenv(cli.CLIENT_SECRET_ENV_VAR, raising=False)
    with pytest.raises(SystemExit):
        cli.main(arguments.split())
    assert message in capsys.readouterr().err
