"""Tests for file name, cell, identifier and time functions. Names and identifiers are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal

from pricedock.functions import cells, file_names, identifiers, times
from tests.brute_force import identifier_fault
from tests.comparing import evaluate, create_df, collect_rows


def assert_evaluates_to(spark, expression, expected: dict) -> None:
    assert evaluate(spark, expression, expected) == expected


def test_files_are_routed_by_prefix_not_extension(spark):
    expected = {
        "lookup_src.xlsx": "lookup",
        "lookup.csv": "lookup",
        "RMBS - day1.csv": "workbook",
        "Lookup.xlsx": "csv",
        " RMBS - day1.xlsx": "csv",
        "": "csv",
    }
    assert_evaluates_to(spark, file_names.get_route("value"), expected)


def test_extracts_price_type_from_workbook_name(spark):
    expected = {
        "RMBS x - OAK DAY1.xlsx": "Oak day1",
        "RMBS - oak - Copy.xlsx": "Oak ",
        "RMBS - axlsxb.xlsx": "Axlsxb",
        "RMBS - post.XLSX": "Post.xlsx",
        "RMBS-day1.xlsx": None,
        "RMBS - .xlsx": None,
        "RMBS.xlsx - late": None,
    }
    assert_evaluates_to(
        spark, file_names.extract_price_type("value", "workbook"), expected
    )


def test_extracts_price_type_from_csv_file_name(spark):
    expected = {
        "Desk Priceoak Day1.csv": "Oak day1",
        "PriceaPriceb.csv": "A",
        "priceDay1.csv": None,
    }
    assert_evaluates_to(spark, file_names.extract_price_type("value", "csv"), expected)


def test_capitalize_matches_python_for_unicode(spark):
    letters = map(
        chr, [*range(0x20, 0x180), *range(0x1C4, 0x1CD), *range(0x386, 0x460)]
    )
    texts = [
        "day two",
        "ΟΣ",
        "Σ",
        "ﬁnal",
        *(f"{letter}X{letter} {letter}" for letter in letters),
    ]
    expected = {text: text.capitalize() for text in texts}
    assert_evaluates_to(spark, file_names.capitalize("value"), expected)


def test_only_plain_decimals_parse_as_numbers(spark):
    valid = [" 99.50 ", "-0.000001", "999999999999.999999", "007"]
    invalid = [
        "1,002.50",
        "99-16",
        "1e2",
        "NaN",
        "+1",
        ".5",
        "1.",
        "1.0000001",
        "1\n",
        "１",
        "",
    ]
    expected = {text: Decimal(text) for text in valid} | dict.fromkeys(
        [*invalid, "1" * 13, None]
    )
    assert_evaluates_to(spark, cells.number("value"), expected)


def test_only_valid_dates_are_parsed(spark):
    leap_day = date(2024, 2, 29)
    display_cases = {
        " 2/29/2024 ": leap_day,
        "02/29/2024": leap_day,
        "2/29/2025": None,
        "2/9/24": None,
    }
    assert_evaluates_to(spark, cells.displayed_date("value"), display_cases)
    iso_cases = {
        " 2024-02-29": leap_day,
        "2024-2-29": None,
        "2025-02-29": None,
        "2024-02-29T": None,
    }
    assert_evaluates_to(spark, cells.parse_iso_date("value"), iso_cases)


def test_exactly_one_check_digit_is_valid(spark):
    for id_type, validator, prefixes in [
        ("cusip", identifiers.cusip_fault, ["00000000", "12399AB1", "ZZ999ZZZ"]),
        ("isin", identifiers.isin_fault, ["ZZ000000000", "ZZ00499L6Z9", "QXA1B2C3D4E"]),
    ]:
        candidates = [
            f"{prefix}{suffix}"
            for prefix in prefixes
            for suffix in [*"0123456789", "A", "", "00"]
        ]
        actual = evaluate(spark, validator("value"), candidates)
        assert actual == {text: identifier_fault(id_type, text) for text in candidates}
        assert list(actual.values()).count(None) == len(prefixes)


def test_periods_use_utc_before_and_after_epoch(spark):
    timestamps = [datetime(year, 12, 31, 23, 59, 59, 500, UTC) for year in (1969, 2025)]
    periods_df = create_df(spark, zip(timestamps), "at timestamp").select(
        times.utc_hour("at"), times.utc_date("at"), times.utc_month("at")
    )
    assert collect_rows(periods_df) == [
        (datetime(year, 12, 31, 23, tzinfo=UTC), date(year, 12, 31), f"{year}-12")
        for year in (1969, 2025)
    ]
