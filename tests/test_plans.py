"""Tests for the physical plan properties needed to scale to large and skewed data."""

import re

import pytest

from pricedock.operators.joins import BROADCAST_CONFIG_KEY, JoinSide, make_splittable
from pricedock.plans.history import upsert_by_code
from pricedock.plans.stages import repartition_rows_by_type, get_rows_with_file_metadata
from pricedock.queries import discover_queries
from pricedock.sinks.tables import TableSpec, string_columns
from pricedock.sinks.views import publish_views
from pricedock.sources.landing import Landing
from tests.comparing import create_df, get_physical_plan, collect_rows

NO_BROADCAST = {BROADCAST_CONFIG_KEY: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
# AQE thresholds scaled down for test-sized data.
AGGRESSIVE_SKEW_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half the rows have the key ``hot``."""
    return spark.range(0, 200_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 'hot', string(id % 1000)) AS key", "string(id) AS value"
    )


def test_join_side_is_broadcast_only_within_threshold(spark, skewed, configure):
    join_side = JoinSide.of(create_df(spark, [("hot",), ("1",)], "key string"))

    configure({BROADCAST_CONFIG_KEY: join_side.max_bytes})
    assert "BroadcastHashJoin" in get_physical_plan(
        skewed.join(join_side.hinted, "key")
    )
    configure({BROADCAST_CONFIG_KEY: join_side.max_bytes - 1})
    assert "Broadcast" not in get_physical_plan(skewed.join(join_side.hinted, "key"))


@pytest.mark.parametrize(
    "n_keys, settings", [(3, {}), (3000, {}), (3000, NO_BROADCAST)]
)
def test_prefilter_keeps_all_matching_keys_with_few_false_positives(
    spark, configure, n_keys, settings
):
    configure(settings)
    join_side = JoinSide.of(
        spark.range(2 * n_keys).selectExpr(f"id % {n_keys} * 2 AS id")
    )

    filtered_keys = [
        key
        for (key,) in collect_rows(
            spark.range(100_000).transform(join_side.prefilter("id"))
        )
    ]

    assert set(filtered_keys) >= set(range(0, 2 * n_keys, 2))
    assert len(filtered_keys) == len(set(filtered_keys)) <= n_keys * 1.01


def test_prefilter_is_exact_when_too_large_to_broadcast(spark, configure):
    configure(NO_BROADCAST)
    join_side = JoinSide.of(spark.range(0, 100_000, 2))

    filtered_df = spark.range(100_000).transform(join_side.prefilter("id"))

    assert filtered_df.selectExpr("count(*)", "sum(id % 2)").first() == (50_000, 0)
    assert "Broadcast" not in get_physical_plan(filtered_df)


def test_prefilter_splits_skewed_key(skewed, configure):
    configure(NO_BROADCAST | AGGRESSIVE_SKEW_SETTINGS)
    filtered_df = skewed.transform(
        JoinSide.of(skewed.select("key").distinct()).prefilter("key")
    )

    assert filtered_df.toArrow().num_rows == 200_000
    assert "skew=true" in get_physical_plan(filtered_df)


def test_join_with_aggregate_splits_skewed_key(skewed, configure):
    configure(NO_BROADCAST | AGGRESSIVE_SKEW_SETTINGS)
    joined_df = skewed.join(
        make_splittable(skewed.groupBy("key").count()), "key", "left"
    )

    assert joined_df.toArrow().num_rows == 200_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("join_lines", [False, True])
def test_file_metadata_join_splits_skewed_file(skewed, configure, join_lines):
    configure(NO_BROADCAST | AGGRESSIVE_SKEW_SETTINGS)
    lines_df = skewed.selectExpr(
        "key AS item_id", "int(value) + 5L AS line_no", "value AS line_text"
    )
    multiline_rows = [("spanning", *line) for line in enumerate(['"', '"', "", ""], 1)]
    lines_df = lines_df.union(
        create_df(lines_df.sparkSession, multiline_rows, "a string, b bigint, c string")
    )
    files = JoinSide.of(lines_df.selectExpr("'csv' AS route", "item_id").distinct())

    enriched_df = get_rows_with_file_metadata(
        Landing(lambda _: lines_df, join_lines), files, ["csv"]
    )

    assert enriched_df.toArrow().num_rows == 200_000
    final_plan = get_physical_plan(enriched_df).partition("Initial Plan")[0]
    skewed_file_joins = re.findall(r"(SortMergeJoin\S*) (?:Inner|LeftAnti)", final_plan)
    assert skewed_file_joins == ["SortMergeJoin(skew=true)"] * (1 + join_lines)


def test_skewed_partition_is_written_by_multiple_tasks(warehouse, skewed, configure):
    configure(AGGRESSIVE_SKEW_SETTINGS)
    table = warehouse.table(
        TableSpec("skewed", string_columns("key", "value"), partition_by="key")
    )

    table.append(skewed.where("key = 'hot'"))

    assert len(table.read().inputFiles()) >= 4


def test_file_filter_is_pushed_down_for_single_run(spark, odd_folder):
    files_df = create_df(
        spark, [("csv", "c1"), ("csv", "c2")], "route string, item_id string"
    )

    plan = get_physical_plan(
        get_rows_with_file_metadata(
            Landing.at(spark, odd_folder), JoinSide.of(files_df)
        )
    )

    assert len(re.findall(r"PushedFilters: .*In\(item_id, \[c1,c2\]\)", plan)) == 2
    assert "landed_at" not in plan


def test_file_filter_is_pushed_down_for_large_batch(spark, odd_folder):
    files_df = spark.range(500).selectExpr(
        "if(id < 400, 'csv', 'workbook') route", "uuid() item_id"
    )

    plan = get_physical_plan(
        get_rows_with_file_metadata(
            Landing.at(spark, odd_folder), JoinSide.of(files_df)
        )
    )

    assert len(re.findall(r"PushedFilters: .*In\(item_id", plan)) == 2


def test_single_shuffle_deduplicates_and_splits_skewed_price_type(spark, skewed):
    lines_df = skewed.selectExpr(
        "key AS item_id", "int(value) + 5L AS line_no", "value AS line_text"
    )
    file_columns = "'csv' route, 'hot' item_id, 'a' file_name, 'Day1' price_type, 'today' date_as_of"
    files = JoinSide.of(spark.sql(f"SELECT {file_columns}, 200000 AS max_rows"))

    result_df = repartition_rows_by_type(
        Landing(lambda _: lines_df.union(lines_df)), files, ["csv"], share_rows=50_000
    )

    assert (
        len(re.findall(r"\) Exchange\nInput .*ag_mark", get_physical_plan(result_df)))
        == 1
    )
    shard_sizes = [n for _, n in collect_rows(result_df.groupBy("share").count())]
    assert (
        sum(shard_sizes) == 100_000
        and len(shard_sizes) == 4
        and max(shard_sizes) < 30_000
    )


def test_upsert_scans_csv_lines_twice(spark, odd_folder, warehouse):
    landing = Landing.at(spark, odd_folder)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_instrumented_table(name: str):
        df = getattr(landing, name)
        return df.mapInArrow(count_rows, df.schema) if name == "csv_lines" else df

    upsert_by_code(warehouse.prices, Landing(read_instrumented_table))

    assert rows_read.value == 2 * landing.csv_lines.count()


@pytest.mark.parametrize(
    "name, pushed, n_shuffles",
    [
        ("manifest_files", "", 0),
        ("typed_prices", "", 0),
        ("csv_records", "", 1),
        ("csv_price_rows", "GreaterThan(line_no,4)", 1),
        ("workbook_price_rows", "EqualTo(sheet_name,sheetname)", 1),
        ("header_drift", "EqualTo(line_no,4)", 1),
        ("stamped_price_rows", "EqualTo(sheet_name,sheetname)", 1),
        ("prices_for_review", "", 0),
    ],
)
def test_queries_stay_in_jvm_and_shuffle_at_most_once(
    spark, odd_folder, name, pushed, n_shuffles
):
    plan = get_physical_plan(discover_queries()[name](spark, odd_folder))

    assert pushed in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == n_shuffles
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_filter_on_reporting_view_prunes_partitions(spark, warehouse):
    [prices_view, *_] = publish_views(warehouse)

    plan = get_physical_plan(
        spark.sql(f"SELECT AGMark FROM {prices_view} WHERE Type = 'Day1'")
    )

    assert re.search(r"PartitionFilters: .*price_type#\d+ = Day1", plan)
    assert (
        len(
            re.findall(
                r"PartitionFilters: .*StartsWith\(price_type#\d+, ~sha256~", plan
            )
        )
        == 2
    )
    assert (
        plan.count("ReadSchema: struct<ag_mark:string,exact_partition_value:string>")
        == 2
    )
