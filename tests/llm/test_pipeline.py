import random

import pytest

import corpus_pipeline
from tests.comparing import create_df
from tests.llm.corpus import generate_prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING_COLUMNS = [
    "spans",
    "document",
    "component_id",
    "item_id",
    "count",
    "row",
    "a.b",
]


@pytest.fixture(scope="module")
def texts() -> dict[str, str | None]:
    """Return synthetic documents, keyed by the pipeline scenario each one covers."""
    rng = random.Random(0)
    lines = [generate_prose(rng, 80, "aeiklmnt") for _ in range(12)]
    return {
        "original": "\n".join(lines[:4]),
        "copy": "\n".join(lines[:4]),
        "shortened": "\n".join([lines[4], *lines[1:4]]),
        "one line": f"{lines[5]} {lines[6]}",
        "near copy": f"{lines[5]} and {lines[6]}",
        "quoting": f"{lines[7]} {lines[8]}",
        "item": lines[8],
        "long": generate_prose(rng, 30_000, "aeiklmnt"),
        "numbers": "1 2 3",
        "empty": "",
        "null": None,
    }


def write_tables(spark, folder, rows, item: str) -> str:
    extra_columns = (f"1 AS `{name}`" for name in CLASHING_COLUMNS)
    documents_df = create_df(spark, rows, COLUMNS).selectExpr("*", *extra_columns)
    documents_df.coalesce(2).write.parquet(f"{folder}/documents.parquet")
    benchmark_df = create_df(spark, [(1, item)], "item_id long, text string")
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def collect_sources(df) -> set[str | None]:
    return {row.source for row in df.collect()}


def test_each_stage_produces_expected_output(spark, texts, tmp_path):
    rows = [
        (n, text, "aa", name, len(text or ""))
        for n, (name, text) in enumerate(texts.items())
    ]
    rows += [rows[0], (None, texts["long"][:99], None, None, None)]
    folder = write_tables(spark, tmp_path, rows, texts["item"])
    df, dropped_by_stage = spark.read.parquet(f"{folder}/documents.parquet"), []

    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, df, folder).write.parquet(f"{folder}/{name}")
        previous_df, df = df, spark.read.parquet(f"{folder}/{name}")
        assert df.dtypes == previous_df.dtypes
        dropped_by_stage.append(collect_sources(previous_df) - collect_sources(df))
    pieces = corpus_pipeline.STAGES[-1][1](spark, df, folder).collect()

    assert dropped_by_stage[:2] == [{"numbers", "empty", "null"}, {"copy", None}]
    assert dropped_by_stage[2:] == [{"near copy"}, {"quoting", "item"}]
    expected = {name: texts[name] for name in ("original", "one line", "long")}
    expected["shortened"] = texts["shortened"].split("\n")[0]
    actual = df.select("source", "text", "n_chars").collect()
    assert sorted(map(tuple, actual)) == sorted(
        (n, t, len(t)) for n, t in expected.items()
    )
    assert {piece.doc_id for piece in pieces} == {row.doc_id for row in df.collect()}


def test_pipeline_handles_empty_input(spark, texts, tmp_path):
    pieces_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [], texts["item"])
    )
    assert pieces_df.collect() == [] and "sequence_id" in pieces_df.columns
