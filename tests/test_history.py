"""Tests that merges and archive exports minimize data movement. All prices are synthetic."""

import re
from itertools import product

import pytest

from pricedock.operators.cleaning import pack_columns, unpack_columns
from pricedock.operators.joins import BROADCAST_CONFIG_KEY, JoinSide
from pricedock.plans import history, stages
from pricedock.session import checkpoint
from pricedock.sinks.tables import Table, TableSpec, string_columns
from pricedock.sinks.warehouse import TARGETS
from tests.comparing import assert_same_rows, create_df, get_physical_plan
from tests.odd_tables import START
from tests.small_landing import codes_by_type

MERGES = [
    (history.upsert_by_code, TARGETS["prices"]),
    (history.backfill_month_ends, history.MONTH_END_HISTORY),
]


def interrupt(*_) -> None:
    raise InterruptedError


@pytest.mark.parametrize("late_codes", [[], ["B"]])
@pytest.mark.parametrize(("merge", "spec"), MERGES)
def test_interrupted_merge_is_recomputed_only_if_new_data_has_landed(
    landed, warehouse, monkeypatch, merge, spec, late_codes
):
    landed.lookup("L")
    landed.csv("C", "A")
    landed.run(1, "lookup->L", "PriceAll->C")
    table = warehouse.table(spec)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_publish", interrupt)
        merge(table, landed.landing)
    for code in late_codes:
        landed.add("csv_lines", ("C", 6, code, START))
    commits, original_commit = [], Table._commit
    monkeypatch.setattr(
        Table, "_commit", lambda *args: commits.append(original_commit(*args))
    )

    merge(table, landed.landing)

    assert codes_by_type(table) == {"All": ["A", *late_codes]}
    assert len(commits) == len(late_codes)


def test_upsert_supports_redo_log_without_labels(landed, warehouse):
    warehouse.table(TableSpec("prices_intent", string_columns("emptied"))).create()
    landed.lookup("L")
    landed.csv("C", "A")
    landed.run(1, "lookup->L", "PriceAll->C")

    history.upsert_by_code(warehouse.prices, landed.landing)

    assert codes_by_type(warehouse.prices) == {"All": ["A"]}


def test_upsert_does_not_checkpoint_rows_from_superseded_files(
    landed, warehouse, monkeypatch
):
    landed.lookup("L")
    for run_id in range(5):
        landed.csv(f"C{run_id}", f"A,{run_id}", f"B,{run_id}")
        landed.run(run_id, "lookup->L", f"PriceAll->C{run_id}")
    checkpointed_dfs = []
    monkeypatch.setattr(
        history, "checkpoint", lambda df: checkpointed_dfs.append(df) or checkpoint(df)
    )

    history.upsert_by_code(warehouse.prices, landed.landing)

    [df] = checkpointed_dfs
    assert_same_rows(df.select("geneva_sycode", "cusip"), [("A", "4"), ("B", "4")])


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_sharded_files_yield_each_row_once(
    landed, warehouse, monkeypatch, configure, broadcast_bytes
):
    configure(
        {
            BROADCAST_CONFIG_KEY: broadcast_bytes,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    monkeypatch.setattr(stages, "_SHARE_ROWS", 8)
    landed.lookup("L")
    landed.csv("old", *(f"{code},{n % 20}" for code in "AB" for n in range(40)))
    landed.csv("new", "A,x", "A,x", "A,y")
    landed.run(1, "lookup->L", "PriceAll->old", "PriceOld->old")
    landed.run(2, "lookup->L", "PriceAll->new")
    landing = landed.landing
    files = JoinSide.of(
        stages.get_loadable_price_files(
            stages.validate_manifest_files(landing), "max_rows"
        )
    )

    history.upsert_by_code(warehouse.prices, landing)
    enriched_df = stages.get_rows_with_file_metadata(landing, files)

    expected_codes = {"All": ["A"] * 2 + ["B"] * 20, "Old": ["A"] * 20 + ["B"] * 20}
    assert codes_by_type(warehouse.prices) == expected_codes
    assert_same_rows(enriched_df.groupBy("item_id").count(), [("old", 80), ("new", 2)])
    shuffled_column_pattern = r"\) Exchange\nInput .*(packed|cusip|line_text|payload)"
    assert re.findall(shuffled_column_pattern, get_physical_plan(enriched_df)) == [
        "packed"
    ]


def test_pack_and_unpack_columns_round_trip(spark):
    cells = [
        "",
        "0",
        "1",
        "é字",
        "\x1f",
        "\x1b",
        "\x1b0",
        "\x1b1",
        "\x1b\x1f1",
        "a\x00,\n'\\",
    ]
    rows = list(product(cells, repeat=3))
    packed_df = pack_columns(
        create_df(spark, rows, "a string, b string, c string"), ["a", "b", "c"]
    )

    assert_same_rows(unpack_columns(packed_df.distinct(), ["a", "b", "c"]), rows)
