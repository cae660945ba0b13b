"""Tests for create, replace, merge and delete operations on catalog tables."""

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pricedock.operators.joins import JoinSide
from pricedock.sinks.tables import ExistingTable, Table, TableSpec, string_columns
from pricedock.sinks.warehouse import Warehouse
from tests.comparing import assert_same_rows, create_df

PARTITIONED_SPEC = TableSpec(
    "by_kind", string_columns("code", "kind", "day"), partition_by="kind"
)
UNPARTITIONED_SPEC = TableSpec("plain", string_columns("code", "kind", "day"))
STATIC_OVERWRITE = "OPTIONS (partitionOverwriteMode 'static') PARTITIONED BY (kind)"
EDGE_CASE_KINDS = [
    "",
    "a",
    "A",
    "a ",
    "007",
    "o'k\\",
    '" OR 1=1 --',
    "50% a+b=c/d",
    "%41",
    "été",
]
EDGE_CASE_KINDS += [
    "x" * 300,
    "'" * 90,
    "a\0",
    "__HIVE_DEFAULT_PARTITION__",
    "~sha256~",
    "${a}",
    "..",
]


@pytest.fixture
def rows(spark):
    return lambda *rows: create_df(spark, rows, "code string, kind string, day string")


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Open the same warehouse location under a new schema with no registered tables."""
    return Warehouse(warehouse.spark, f"{warehouse.schema}_again", warehouse.location)


def test_missing_table_reads_as_empty_and_is_not_created(warehouse, rows):
    table = warehouse.table(PARTITIONED_SPEC)
    table.delete_all()
    table.delete_partitions(rows(("1", "a", "x")))
    assert table.read().columns == ["code", "kind", "day"]
    assert table.read().isEmpty() and not table.exists()


@pytest.mark.parametrize(
    "spec", [PARTITIONED_SPEC, UNPARTITIONED_SPEC], ids=lambda spec: spec.name
)
def test_create_append_and_delete_all(warehouse, rows, spec):
    table = warehouse.table(spec)
    table.create_as(rows(("1", "a", "x")))
    table.create_as(rows(("ignored", "b", "x")))
    table.append(rows(("2", "a", "y")).select("day", "code", "kind"))
    assert_same_rows(table.read(), [("1", "a", "x"), ("2", "a", "y")])

    table.delete_all()
    assert table.exists() and table.read().isEmpty()


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_replace_partitions_does_not_rewrite_other_partitions(
    spark, tmp_path, rows, file_format
):
    table = Warehouse(spark, file_format, str(tmp_path / "a b%20"), file_format).table(
        PARTITIONED_SPEC
    )
    table.append(
        rows(("1", "kept", "x"), ("2", "replaced", "x"), ("3", "cleared", "x"))
    )
    unchanged_files = {path for path in table.read().inputFiles() if "kept" in path}

    table.replace_partitions(
        rows(("4", "replaced", "y")), clear=rows(("", "cleared", ""))
    )

    assert_same_rows(table.read(), [("1", "kept", "x"), ("4", "replaced", "y")])
    assert unchanged_files and unchanged_files < set(table.read().inputFiles())


def test_partition_values_are_treated_as_literal_strings(warehouse, rows):
    table = warehouse.table(PARTITIONED_SPEC)
    records = [("1", kind, "x") for kind in EDGE_CASE_KINDS]
    table.append(rows(*records))
    assert set(table.partitions()) >= set(EDGE_CASE_KINDS[:10]) and len(
        table.partitions()
    ) == len(records)
    assert_same_rows(
        table.read_partitions(table.partitions(among=rows(*records[::2]))), records[::2]
    )

    table.delete_partitions(
        rows(*records[::2], ("1", None, "x"), ("1", "unknown", "x"))
    )
    assert_same_rows(table.read(), records[1::2])
    table.delete_partitions(rows(*records))
    assert table.read().isEmpty()


def test_merge_upserts_by_key_and_drops_empty_partitions(warehouse, rows):
    table = warehouse.table(PARTITIONED_SPEC)
    unmatched_rows = [
        ("2", "a", "old"),
        (None, "a", "old"),
        ("2", "c", "old"),
        ("1", "d", "old"),
    ]
    table.append(
        rows(("1", "a", "old"), ("1", "b", "old"), ("1", "c", "old"), *unmatched_rows)
    )
    merge_keys = JoinSide.of(
        rows(("1", "a", ""), ("1", "b", ""), ("1", "c", ""), ("1", "e", ""))
    )
    new_rows = [("1", "a", "new"), ("1", "a", "new"), ("1", "e", "new")]

    delete_only_partitions_df = merge_keys.rows.where("kind IN ('b', 'c')").select(
        "kind"
    )
    table.merge(
        rows(*new_rows), merge_keys, ["code", "kind"], delete_only_partitions_df
    )

    assert_same_rows(table.read(), new_rows + unmatched_rows)


@pytest.mark.parametrize("dies_at", ["by_kind_pending", "by_kind_intent", "by_kind"])
def test_merge_interrupted_during_commit_loses_no_rows(
    warehouse, rows, monkeypatch, dies_at
):
    unmatched_rows = [
        ("2", "a", "old"),
        (None, "a", "old"),
        ("2", "x" * 300, "old"),
        ("1", "d", "old"),
    ]
    initial_rows = [("1", "a", "old"), ("1", "b", "old"), *unmatched_rows]
    new_rows = [("1", "a", "new"), ("1", "x" * 300, "new")]
    warehouse.table(PARTITIONED_SPEC).append(rows(*initial_rows))
    merge_keys = JoinSide.of(rows(*new_rows, ("1", "b", "")))
    original_insert = Table._insert

    def run_merge(table: Table) -> None:
        table.merge(
            rows(*new_rows),
            merge_keys,
            ["code", "kind"],
            rows(("", "b", "")).select("kind"),
        )

    def insert_with_failure(table, df, overwrite):
        is_partial_write = table.spec.name == dies_at and "day" in df.columns
        original_insert(
            table, df.where("day = 'new'") if is_partial_write else df, overwrite
        )
        if table.spec.name == dies_at:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_insert", insert_with_failure)
        run_merge(warehouse.table(PARTITIONED_SPEC))

    reopened_table = reopen_warehouse(warehouse).table(PARTITIONED_SPEC)
    recovered = reopened_table.recover()
    assert recovered == (dies_at != "by_kind_pending") and not reopened_table.recover()
    assert_same_rows(
        reopened_table.read(), new_rows + unmatched_rows if recovered else initial_rows
    )
    run_merge(reopened_table)
    assert_same_rows(reopened_table.read(), new_rows + unmatched_rows)


def test_deleting_many_partitions_after_reopen_runs_few_jobs(spark, warehouse, rows):
    initial_df = rows(*(("1", f"kind {i}", "x") for i in range(40)))
    warehouse.table(PARTITIONED_SPEC).append(initial_df)
    reopened = reopen_warehouse(warehouse)
    table = reopened.table(PARTITIONED_SPEC)

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", warehouse.schema)
    table.delete_partitions(initial_df)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup(warehouse.schema)) < 10
    )
    assert reopen_warehouse(reopened).table(PARTITIONED_SPEC).read().isEmpty()


@pytest.mark.parametrize("partition_by", ["Sort", None])
def test_existing_table_is_written_in_place(spark, warehouse, rows, partition_by):
    name = f"{warehouse.schema}.theirs"
    columns = ["Id", "Sort", "When"]
    initial_df = rows(
        ("1", "kept", "x"), (None, "", None), ("2", "replaced", "x"), ("3", "gone", "x")
    )
    initial_df.toDF(*columns).write.saveAsTable(name, partitionBy=partition_by)
    table = ExistingTable(warehouse.table(PARTITIONED_SPEC), name, columns)

    table.replace_partitions(rows(("4", "replaced", "y")), clear=rows(("", "gone", "")))

    expected = [("1", "kept", "x"), (None, "", None), ("4", "replaced", "y")]
    assert_same_rows(
        spark.table(name).select("Id", F.nvl("Sort", F.lit("")), "When"), expected
    )
    assert (
        sorted(spark.table(name).columns) == columns
        and not warehouse.table(PARTITIONED_SPEC).exists()
    )
    for table_name, column_names in [
        ("absent", columns),
        (name, ["Id", "Sort", "Other"]),
    ]:
        with pytest.raises(ValueError, match=table_name):
            ExistingTable(warehouse.table(PARTITIONED_SPEC), table_name, column_names)


def test_reopened_warehouse_resumes_from_existing_files(spark, tmp_path, rows):
    original = Warehouse(spark, "carried_on", str(tmp_path / "a b%20"))
    records = [("1", kind, "x") for kind in EDGE_CASE_KINDS]
    original.table(PARTITIONED_SPEC).append(rows(*records))
    reopened = reopen_warehouse(original)
    reopened.table(PARTITIONED_SPEC).replace_partitions(
        rows(("2", "..", "y")), clear=rows(*records[:-1:2])
    )

    assert_same_rows(
        reopen_warehouse(reopened).table(PARTITIONED_SPEC).read(),
        [*records[1::2], ("2", "..", "y")],
    )


@pytest.mark.parametrize("layout", [STATIC_OVERWRITE, ""])
def test_replace_partitions_rejects_full_table_overwrite(
    spark, warehouse, rows, configure, layout
):
    table = warehouse.table(PARTITIONED_SPEC)
    columns = "code string, day string, kind string"
    spark.sql(f"CREATE TABLE {table.name} ({columns}) USING parquet {layout}")
    table.append(rows(("1", "a", "x")))
    if not layout:
        configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})

    with pytest.raises(ValueError, match="by_kind"):
        table.replace_partitions(rows(("2", "b", "x")))
    assert_same_rows(table.read(), [("1", "a", "x")])


@pytest.mark.parametrize(
    "spec", [PARTITIONED_SPEC, UNPARTITIONED_SPEC], ids=lambda spec: spec.name
)
def test_failed_overwrite_preserves_existing_rows(warehouse, rows, spec):
    table = warehouse.table(spec)
    table.append(rows(("1", "a", "x")))
    failing_df = warehouse.spark.range(3).selectExpr(
        "if(id = 2, raise_error('made-up failure'), '2') AS code",
        "'a' AS kind",
        "'y' AS day",
    )
    overwrite = table.replace_partitions if spec.partition_by else table.refresh

    with pytest.raises(PySparkException, match="made-up failure"):
        overwrite(failing_df)
    assert_same_rows(table.read(), [("1", "a", "x")])


def test_retried_write_task_does_not_duplicate_rows(warehouse):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")

    codes_df = warehouse.spark.range(0, 50_000, numPartitions=2).selectExpr(
        "string(id) AS code"
    )
    table = warehouse.table(PARTITIONED_SPEC)
    table.write_partition(
        "a",
        codes_df.mapInArrow(fail_first_attempt, codes_df.schema).selectExpr(
            "*", "'' day"
        ),
    )

    assert (
        tuple(table.read().agg(F.count("*"), F.count_distinct("code")).first())
        == (50_000,) * 2
    )


def test_rejects_sql_injection_in_schema_name(spark):
    with pytest.raises(ValueError, match="not a schema name"):
        Warehouse(spark, "a`; DROP SCHEMA b")
