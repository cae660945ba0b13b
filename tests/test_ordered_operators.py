"""Tests for order-dependent and graph operators, using far more partitions than the data needs."""

import random
from itertools import groupby

import pytest

from pricedock.operators.components import connected_components
from pricedock.operators.multiline import parse_multiline_records
from pricedock.operators.sequences import (
    with_row_number,
    with_streak_number,
    with_previous_row,
)
from tests.brute_force import group_by_key, read_records
from tests.comparing import assert_same_rows, create_df


@pytest.fixture(autouse=True)
def many_slices(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def series() -> dict[str, list[tuple]]:
    """Return ordered (key, position, value) rows grouped by key, skewed toward the key ``hot``."""
    rng = random.Random(1)
    keys = ["hot"] * 400 + [*"abcdefg"] * 9 + ["single"]
    rows = [
        (key, position, rng.choice([0, 0, 0, 0, 1]))
        for position, key in enumerate(keys)
    ]
    rows += [("steady", position, 7) for position in range(200)]
    return group_by_key((row[0], row) for row in rows)


@pytest.fixture
def shuffled(spark, series):
    rows = [row for key_rows in series.values() for row in key_rows]
    return create_df(spark, rows, "key string, at bigint, value bigint").repartition(5)


@pytest.mark.parametrize("block_words", [1, 3, 1 << 14])
def test_multiline_records_are_independent_of_block_size(spark, block_words):
    # Synthetic lines that open, close, toggle or preserve the quote state, with duplicates and gaps.
    rng = random.Random(block_words)
    sample_lines = ["a,b", "", None, '"', 'x,"y', 'y",z', '","', '""', 'a"b']
    file_specs = {
        "busy": (900, 900, 1),
        "calm": (900, 999, 300),
        "sparse": (99, 9999, 3),
    }
    files = {}
    for item_id, (n_lines, span, unquoted_weight) in file_specs.items():
        line_numbers = sorted(rng.sample(range(-70, span - 70), n_lines))
        texts = rng.choices(sample_lines, [unquoted_weight, *[1] * 8], k=n_lines)
        files[item_id] = list(zip(line_numbers, texts))
    files["never closed"] = [(1, '"'), *((number, "a") for number in range(2, 400))]
    rows = [
        (item_id, *line) for item_id, file_lines in files.items() for line in file_lines
    ]
    lines_df = create_df(
        spark, rows + rows[::7], "item_id string, line_no bigint, line_text string"
    )

    expected = [
        (item_id, number, *record)
        for item_id, file_lines in files.items()
        for number, record in enumerate(read_records(file_lines), 1)
    ]
    assert_same_rows(
        parse_multiline_records(lines_df.repartition(3), block_words), expected
    )


def test_previous_row_is_found_across_partitions(shuffled, series):
    actual_df = with_previous_row(shuffled, ["key"], ["at"]).selectExpr(
        "key", "at", "previous.at AS last"
    )
    expected = [
        (key, row[1], previous_position)
        for key, rows in series.items()
        for row, previous_position in zip(rows, [None, *(row[1] for row in rows)])
    ]
    assert_same_rows(actual_df, expected)


def test_streaks_continue_across_partitions(shuffled, series):
    expected = [
        (*row, number)
        for rows in series.values()
        for number, (_, streak) in enumerate(groupby(rows, lambda row: row[2]), 1)
        for row in streak
    ]
    assert_same_rows(
        with_streak_number(shuffled, ["key"], ["at"], "value", "stretch"), expected
    )


def test_rows_are_numbered_without_gaps(shuffled, series):
    expected = [
        (*row, number) for rows in series.values() for number, row in enumerate(rows, 1)
    ]
    assert_same_rows(with_row_number(shuffled, ["key"], ["at"], "number"), expected)


def test_connected_components_of_chain_star_and_pairs(spark):
    chain = [f"chain {number * 37 % 200}" for number in range(200)]
    star = [f"star {number}" for number in range(150)]
    pairs = [(f"left {number}", f"right {number}") for number in range(10)]
    edges = [
        *zip(chain, chain[1:]),
        *((node, star[0]) for node in star),
        *pairs,
        *pairs,
    ]

    actual_df = connected_components(create_df(spark, edges, "a string, b string"))

    components = [chain, star, *pairs]
    assert_same_rows(
        actual_df,
        [(node, min(nodes), len(nodes)) for nodes in components for node in nodes],
    )


def test_graph_with_only_self_loops_has_no_components(spark):
    assert connected_components(
        create_df(spark, [(1, 1), (2, 2)], "a long, b long")
    ).isEmpty()
