"""Tests for reading folders of files on disk. The data is synthetic, some deliberately malformed."""

import json
from urllib.parse import quote

import pytest

from pricedock.operators.csv_files import csv_price_rows, find_rejected_files
from pricedock.operators.manifests import manifest_files
from pricedock.sources import folders
from tests.comparing import assert_same_rows
from tests.odd_tables import HEADER
from tests.small_landing import PREAMBLE


def percent_encode(name: str) -> str:
    return quote(name, safe="")


@pytest.mark.parametrize("split_bytes", [23, 400, 128 << 20])
def test_line_numbers_are_independent_of_split_size(
    spark, tmp_path, configure, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    files = {
        "large": ([*PREAMBLE, *(f"żółć {n}" * (n % 4) for n in range(100))], "\r\n"),
        "_a b+%41/é": (["﻿marked", "", "", "x" * 100, "﻿mid", "a b"], "\n"),
        "": (["", ""], "\r\n"),
        "old mac": (["\ufeffa", "", "b", ""], "\r"),
    }
    for item_id, (lines, line_ending) in files.items():
        content = "".join(line + line_ending for line in lines).encode()
        (tmp_path / f"item={percent_encode(item_id)}.csv").write_bytes(content)
    (tmp_path / "no end 5%.csv").write_bytes("﻿a\nb".encode())
    (tmp_path / "notes.txt").write_text("not a price file")

    actual_df = folders.CsvFolder.read(spark, str(tmp_path)).lines.drop("source_file")

    expected = [
        (i, *line) for i, (lines, _) in files.items() for line in enumerate(lines, 1)
    ]
    assert_same_rows(
        actual_df, [*expected, ("no end 5%", 1, "﻿a"), ("no end 5%", 2, "b")]
    )


def test_invalid_csv_files_are_reported_and_yield_no_rows(spark, tmp_path):
    files = {
        "sound": [*PREAMBLE, "A,1", "", '"A",1,', "B"],
        "short": PREAMBLE[1:],
        "open": [*PREAMBLE, "A", '"B'],
        "wide": ["," * 9, *PREAMBLE[1:], "A"],
    }
    for name, lines in files.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))

    lines = folders.CsvFolder.read(spark, str(tmp_path)).lines

    rejected = find_rejected_files(lines)
    prices_df = csv_price_rows(lines, rejected).select(
        "item_id", "geneva_sycode", "cusip"
    )
    assert_same_rows(prices_df, [("sound", "A", "1"), ("sound", "B", "")])
    expected_errors = {"short": "malformed", "open": "malformed", "wide": "width"}
    assert_same_rows(rejected.rows, expected_errors.items())


@pytest.mark.parametrize("split_bytes", [7, 128 << 20])
def test_any_break_splits_on_all_line_separators(
    spark, tmp_path, configure, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    endings = ["", "\n", "\r", "\r\r", "\x85", "\u2028\n", "\x0b\r", "\n\x1c\x1d"]
    texts = [
        bom + "a\x0cb\r\nc" + ending for bom in ("", "\ufeff") for ending in endings
    ]
    for index, text in enumerate(texts):
        (tmp_path / f"{index}.csv").write_bytes(text.encode())

    actual_df = folders.CsvFolder.read(spark, str(tmp_path), any_break=True).lines.drop(
        "source_file"
    )

    expected = [
        (str(n), *line)
        for n, t in enumerate(texts)
        for line in enumerate(t.splitlines(), 1)
    ]
    assert_same_rows(actual_df, expected)


def test_ingest_csv_folder_returns_rows_or_error_per_file(
    spark, tmp_path, odd_expected
):
    for link, _, content in odd_expected.table("csv_downloads"):
        if content is not None:
            (tmp_path / f"{percent_encode(link)}.csv").write_bytes(content)

    actual_df = folders.ingest_csv_folder(spark, str(tmp_path))

    assert_same_rows(actual_df, odd_expected.raw_file_rows())


def test_workbooks_are_matched_to_manifest_entries(spark, tmp_path, landed):
    sheets = {
        ("a@b", "sheetname"): json.dumps(
            {"values": [HEADER, ["A", 1], ["A", 1]]}, indent=1
        ),
        ("a@b", "Notes"): json.dumps({"values": [HEADER, ["other sheet"]]}),
        ("unnamed", "sheetname"): json.dumps({"values": [HEADER, ["named by no run"]]}),
        ("narrow", "sheetname"): json.dumps({"values": [HEADER[:8], ["A"]]}),
        ("cut", "sheetname"): '{"values": [["Gen',
        ("empty", "sheetname"): "",
    }
    folder = tmp_path / "sheets"
    folder.mkdir()
    for (item_id, sheet), payload in sheets.items():
        (folder / f"{percent_encode(item_id)}@{percent_encode(sheet)}.json").write_text(
            payload
        )
    item_ids = ["a@b", "a@b", "narrow", "cut", "empty", "lost"]
    files_df = manifest_files(
        landed.run(1, *(f"RMBS{n}->{item}" for n, item in enumerate(item_ids)))
    )

    payloads_df = folders.read_sheet_payloads(spark, str(folder))

    prices_df = folders.get_manifest_workbook_rows(files_df, payloads_df).select(
        "file_name", "cusip"
    )
    assert_same_rows(prices_df, [("RMBS0", "1"), ("RMBS1", "1")])
    invalid_df = folders.find_invalid_workbooks(files_df, payloads_df).select(
        "item_id", "fault"
    )
    expected_errors = {
        "narrow": "width",
        "cut": "malformed",
        "empty": "malformed",
        "lost": "missing",
    }
    assert_same_rows(invalid_df, expected_errors.items())
