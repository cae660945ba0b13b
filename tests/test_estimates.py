"""Compare approximate aggregates with exact results and evaluate models on held-out rows."""

import math
import random
import statistics
import zlib
from collections import Counter

import pytest

from pricedock.layout import PRICE_TABLE_COLUMNS, build_string_schema
from pricedock.models.actions import ACTIONS, predict_review_action
from pricedock.models.marks import estimate_missing_marks
from pricedock.queries import audits, prices
from pricedock.reports.intake import approx_distinct_securities
from pricedock.reports.review import approx_deviation_quantiles
from pricedock.sources.landing import read_stored
from tests.brute_force import positive
from tests.comparing import assert_same_rows, create_df, collect_rows
from tests.odd_tables import write_tables


def is_in_test_split(code: str | None) -> bool:
    return zlib.crc32((code or "").encode()) % 5 == 0


def create_prices_df(spark, rows):
    """Create a synthetic prices DataFrame from (code, vendor quote, mark, action) rows."""
    records = [
        (code, "", "", quote, "", "", *rest, "", "Day1", "")
        for code, quote, *rest in rows
    ]
    return create_df(spark, records, build_string_schema(*PRICE_TABLE_COLUMNS))


def assert_quantiles_within_bounds(
    estimates: list[float], sorted_values: list[float]
) -> None:
    n = len(sorted_values)
    for probability, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
        ranks = (
            math.floor((probability - 0.005) * n),
            math.ceil((probability + 0.005) * n) + 1,
        )
        low, high = (sorted_values[min(max(rank, 1), n) - 1] for rank in ranks)
        assert low * (1 - 1e-12) <= estimate <= high * (1 + 1e-12)


def test_deviation_quantile_rank_error_is_within_half_a_percent(
    spark, folder, expected
):
    by_type = expected.deviations_by_type()
    exact = {
        key: sorted(deviation for deviation, _ in group)
        for key, group in by_type.items()
    }

    rows = collect_rows(prices.approx_deviation_quantiles(spark, folder))

    assert_same_rows(
        [row[:2] for row in rows], [(key, len(d)) for key, d in exact.items()]
    )
    for price_type, _, *quantiles in rows:
        assert_quantiles_within_bounds(quantiles, exact[price_type])


def test_quantiles_stay_within_bounds_when_merged_across_partitions(spark):
    marks = random.Random(3).sample(range(10_000, 200_000), 60_000)
    prices_df = create_prices_df(
        spark, [("A", "10000", str(mark), "") for mark in marks]
    ).repartition(16)

    [(_, _, *quantiles)] = collect_rows(approx_deviation_quantiles(prices_df))

    assert_quantiles_within_bounds(
        quantiles, sorted(mark / 10_000 - 1 for mark in marks)
    )


def test_approx_distinct_securities_is_within_five_percent(spark, folder, expected):
    codes = expected.codes_by_period()

    rows = collect_rows(audits.approx_distinct_securities(spark, folder))

    assert_same_rows(
        [row[:2] for row in rows], [(key, len(group)) for key, group in codes.items()]
    )
    for period, _, estimate in rows:
        assert estimate == pytest.approx(len(set(codes[period])), rel=0.05, abs=2)


def test_overall_distinct_count_deduplicates_codes_across_days(spark):
    lines_df = spark.range(400_000).selectExpr(
        "'large' AS item_id",
        "id + 5 AS line_no",
        "concat('code ', id % 300000, ',1') AS line_text",
        "timestamp_seconds(id div 200000 * 86400) AS landed_at",
    )
    assert sorted(collect_rows(approx_distinct_securities(lines_df))) == [
        ("1970-01-01", 200_000, pytest.approx(200_000, rel=0.05)),
        ("1970-01-02", 200_000, pytest.approx(200_000, rel=0.05)),
        ("all", 400_000, pytest.approx(300_000, rel=0.05)),
    ]


def test_estimates_handle_empty_tables(spark, tmp_path):
    empty_tables_dir = write_tables(tmp_path)
    assert collect_rows(audits.approx_distinct_securities(spark, empty_tables_dir)) == [
        ("all", 0, 0)
    ]
    assert prices.approx_deviation_quantiles(spark, empty_tables_dir).isEmpty()
    assert prices.predict_review_action(spark, empty_tables_dir).isEmpty()
    assert prices.estimate_missing_marks(spark, empty_tables_dir).isEmpty()


def test_predicts_action_for_every_row(spark, odd_folder, odd_expected):
    rows = collect_rows(prices.predict_review_action(spark, odd_folder))

    labels = [(row, (row[7] or "").strip(" ").lower()) for row in odd_expected.prices]
    expected = [
        (r[0], r[9], a if a in ACTIONS else None, is_in_test_split(r[0]))
        for r, a in labels
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert {row[4] for row in rows} <= set(ACTIONS)


def test_estimates_mark_for_every_row_with_a_quote(spark, odd_folder, odd_expected):
    rows = collect_rows(prices.estimate_missing_marks(spark, odd_folder))

    quoted = [row for row in odd_expected.prices if any(map(positive, row[3:6]))]
    expected = [
        (row[0], row[9], positive(row[6]), is_in_test_split(row[0])) for row in quoted
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(math.isfinite(row[4]) for row in rows)


def test_predicted_actions_beat_majority_class_baseline(spark, data_dir):
    scored = predict_review_action(
        read_stored(spark, str(data_dir / "sf0.01"), "prices")
    )

    test_rows = [
        (row[2], row[4]) for row in collect_rows(scored.rows) if row[2] and row[3]
    ]
    accuracy = statistics.mean(label == predicted for label, predicted in test_rows)
    baseline_accuracy = max(Counter(label for label, _ in test_rows).values()) / len(
        test_rows
    )
    assert accuracy >= baseline_accuracy + 0.15
    assert scored.test_metrics == {
        "n_rows": len(test_rows),
        "accuracy": pytest.approx(accuracy),
    }


def test_estimated_marks_beat_mean_quote_baseline(spark, data_dir):
    scored = estimate_missing_marks(
        read_stored(spark, str(data_dir / "sf0.01"), "prices")
    )

    metrics = scored.test_metrics
    assert metrics["n_rows"] >= 500
    assert metrics["median_error"] < metrics["median_error_of_mean_quote"]


def test_held_out_rows_do_not_leak_into_training(spark):
    # Test rows outnumber and contradict the training rows, so leakage would change the metrics.
    codes = [f"code {index}" for index in range(200)]
    train_rows = [
        (code, "100", "101", "Accept") for code in codes if not is_in_test_split(code)
    ]
    test_rows = [
        (code, "100", "150", "Challenge") for code in codes if is_in_test_split(code)
    ]
    prices_df = create_prices_df(spark, train_rows + test_rows * 20)

    actions = predict_review_action(prices_df)
    marks = estimate_missing_marks(prices_df)

    assert actions.test_metrics["accuracy"] == 0
    assert marks.test_metrics["median_error"] == pytest.approx(49)
