"""Compare CSV parsing with the standard library on all short lines. All text is synthetic."""

import csv
from itertools import product

import pytest

from pricedock.functions import csv_text
from tests.brute_force import at, fields_of, read_records
from tests.comparing import evaluate, create_df, collect_rows


def all_texts(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in product(alphabet, repeat=n)
    ]


LINES = [None, *all_texts('a,"', 8), *all_texts('\\ #,"﻿', 3)]


def test_split_fields_matches_stdlib_csv_reader(spark):
    valid_lines = [
        line for line in LINES if line is not None and fields_of(line) is not None
    ]
    actual = evaluate(spark, csv_text.split_fields("value"), valid_lines)
    assert actual == dict(zip(valid_lines, csv.reader(valid_lines)))


@pytest.mark.parametrize(
    "function, expected",
    [
        (csv_text.split_fields, fields_of),
        (csv_text.is_unclosed, lambda line: fields_of(line) is None),
        (csv_text.closes_quote, lambda line: fields_of(f'"{line or ""}') is not None),
        (
            csv_text.has_content,
            lambda line: fields_of(line) is None or any(fields_of(line)),
        ),
        (csv_text.first_field, lambda line: line and at(fields_of(line), 0)),
    ],
    ids=lambda function: function.__name__.strip("<>"),
)
def test_line_functions_match_reference_parser(spark, function, expected):
    assert evaluate(spark, function("value"), LINES) == {
        line: expected(line) for line in LINES
    }


def test_count_fields_matches_reference_parser(spark):
    parsed = {line: fields_of(line) for line in LINES}
    expected = {
        line: None if fields is None else len(fields) for line, fields in parsed.items()
    }
    assert evaluate(spark, csv_text.count_fields("value"), LINES) == expected


def test_split_fields_does_not_truncate_long_lines(spark):
    lines = ['"' + 'a""' * 300_000 + '",z', '"a",' * 200_000, '"' + "a," * 300_000]
    actual = evaluate(spark, csv_text.split_fields("value"), lines)
    assert [actual[line] for line in lines] == [
        ['a"' * 300_000, "z"],
        ["a"] * 200_000 + [""],
        None,
    ]


def test_split_lines_matches_str_splitlines(spark):
    texts = all_texts("a\r\n\x85", 5) + [
        f"a{chr(code_point)}b" for code_point in range(1, 0x2030)
    ]
    actual = evaluate(spark, csv_text.split_lines("value"), texts)
    assert actual == {text: text.splitlines() for text in texts}


def test_split_records_handles_multiline_quoted_fields(spark):
    actual = evaluate(spark, csv_text.split_records("value"), all_texts('a,"\n', 7))
    for text, records in actual.items():
        reference_records = read_records(enumerate(text.splitlines()))
        expected = [
            None if unclosed else fields for _, _, fields, unclosed in reference_records
        ]
        assert list(map(fields_of, records)) == expected, text


def test_decode_utf8_returns_null_for_invalid_bytes(spark):
    # Intentionally invalid: Latin-1, surrogate, overlong, truncated and out-of-range sequences.
    invalid = [
        b"caf\xe9",
        b"\xed\xa0\x80",
        b"\xc0\x80",
        b"\xe2\x82",
        b"\xf4\x90\x80\x80",
        None,
    ]
    valid = ["", "﻿a", "żółć 😀", "�"]
    content_df = create_df(
        spark, zip([*invalid, *map(str.encode, valid)]), "content binary"
    )
    decoded = collect_rows(content_df.select(csv_text.decode_utf8("content")))
    assert [text for (text,) in decoded] == [None] * len(invalid) + valid
