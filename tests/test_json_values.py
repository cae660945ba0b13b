"""Compare the strict JSON parsers with the standard library on deliberately malformed documents."""

import json
import random

import pytest

from pricedock.functions import json_values
from tests.brute_force import parse_grid, get_typed_member, parse_strict_json
from tests.comparing import evaluate


def generate_mutations(document: str) -> set[str]:
    """Return the document plus its truncations, one-character edits and injection variants."""
    # These suffixes try to close any wrapper the parser may add around the document.
    injection_suffixes = '],"x":[1', '],"complete":true}', ']},"sealed":{"a":['
    mutations = {document, *(document + suffix for suffix in injection_suffixes)}
    for position in range(len(document) + 1):
        before, after = document[:position], document[position:]
        mutations |= {
            before,
            before + after[1:],
            *(before + char + after for char in '"[]{},:\\0\t'),
        }
    return mutations


def names_of(document: str) -> list[str | None] | None:
    sheets = get_typed_member(parse_strict_json(document), "value", list)
    return sheets and [get_typed_member(sheet, "name", str) for sheet in sheets]


def strings_of(document: str) -> list[str | None] | None:
    parsed = parse_strict_json(document)
    return (
        [e if isinstance(e, str) else None for e in parsed]
        if isinstance(parsed, list)
        else None
    )


@pytest.mark.parametrize(
    "reader, expected, document",
    [
        (
            json_values.string_elements,
            strings_of,
            r'["a\"b", 17, ["c"], null, "s", {"d": "e"}]',
        ),
        (
            lambda column: json_values.get_string_field(column, "a.b"),
            lambda text: get_typed_member(parse_strict_json(text), "a.b", str),
            r'{"a.b": 1, "a": {"b": "c", "a.b": "d"}, "a.b": "1\\"}',
        ),
        (
            lambda column: json_values.get_string_field_from_array(
                column, "value", "name"
            ),
            names_of,
            '{"value": [{"name": "a"}, 1, {"name": 2}, {"x": {"name": "b"}}], "y": []}',
        ),
        (
            lambda column: json_values.parse_scalar_grid(column, "values"),
            lambda text: parse_grid(text, "values"),
            '{"text": [["a"]], "values": [["[a]", 1, 2.50], [], [null, true, "{}"]]}',
        ),
    ],
    ids=["elements", "member", "member_of_each", "grid"],
)
def test_parsers_match_strict_json_on_malformed_documents(
    spark, reader, expected, document
):
    mutations = generate_mutations(document)
    assert evaluate(spark, reader("value"), mutations) == {
        text: expected(text) for text in mutations
    }


def test_numbers_use_shortest_string_representation(spark):
    rng = random.Random(0)
    numbers = [
        round(10 ** rng.uniform(-2, 6.9), rng.randrange(2, 18)) for _ in range(50_000)
    ]
    document = json.dumps({"values": [numbers]})
    [cells] = evaluate(
        spark, json_values.parse_scalar_grid("value", "values"), [document]
    )[document]
    assert cells == list(map(repr, numbers))
