"""Tests for the operators with production parameters, on sample and empty tables."""

import html
import re
from concurrent.futures import ThreadPoolExecutor
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from pricedock.llm import queries, statements
from pricedock.llm.__main__ import main
from pricedock.llm.queries import QUERIES
from tests.comparing import assert_same_rows, run_sql

TABLES = ["documents", "labels", "benchmark", "pages", "embeddings"]


def run_all(spark, tables_dir: str) -> dict:
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(
                QUERIES,
                pool.map(lambda query: query(spark, tables_dir).toArrow(), QUERIES),
            )
        )


@pytest.fixture(scope="module")
def results(spark, sample) -> dict:
    return run_all(spark, sample)


@pytest.fixture(scope="module")
def beside(results, sample):
    """Return a function that joins a query result to a sample table on the table's first column."""

    def join_with_sample(query, table_name: str) -> pd.DataFrame:
        sample_pdf = pd.read_parquet(f"{sample}/{table_name}.parquet")
        return (
            results[query]
            .to_pandas()
            .merge(sample_pdf, on=sample_pdf.columns[0], suffixes=("", "_given"))
        )

    return join_with_sample


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.top_inner_products, statements.TOP_INNER_PRODUCTS_SQL),
        (queries.shingle_components, statements.SHINGLE_COMPONENTS_SQL),
    ],
    ids=["products", "components"],
)
def test_query_matches_reference_sql(results, sample, query, sql):
    columns, rows = run_sql(sql, sample)
    assert results[query].column_names == columns
    assert_same_rows(zip(*results[query].to_pydict().values()), rows)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.deduplicated_lines, statements.LINE_DEDUP_SQL),
        (queries.license_findings, statements.LICENSE_NAMES_SQL),
    ],
    ids=["lines", "licences"],
)
def test_leading_columns_match_reference_sql(results, sample, query, sql):
    columns, rows = run_sql(sql, sample)
    assert results[query].column_names[: len(columns)] == columns
    assert any(count for _, _, count, *_ in rows)
    assert_same_rows(zip(*results[query].select(columns).to_pydict().values()), rows)


def test_language_id_accuracy_on_held_out_set(beside):
    held_out_pdf = beside(queries.document_languages, "documents").query("held_out")
    assert (
        len(held_out_pdf) > 200
        and (held_out_pdf.lang_pred == held_out_pdf.lang).mean() > 0.97
    )


def test_toxicity_error_rates_on_held_out_set(spark, data_dir):
    # The smaller sample has too few toxic texts to cover the toxic terms of most of its languages.
    scores = (
        queries.toxicity_scores(spark, f"{data_dir}/sf0.1").where("held_out").toArrow()
    )
    labelled_pdf = scores.to_pandas().merge(
        pd.read_parquet(f"{data_dir}/sf0.1/labels.parquet")
    )
    positive_rates = labelled_pdf.groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.9


def test_contamination_flags_all_exact_matches_with_few_false_positives(beside, sample):
    result_pdf = beside(queries.benchmark_contamination, "documents")
    items = pd.read_parquet(f"{sample}/benchmark.parquet").text
    has_exact_match = result_pdf.text.map(
        lambda text: any(item in text for item in items)
    )
    assert has_exact_match.any() and result_pdf.contaminated[has_exact_match].all()
    assert result_pdf.contaminated[~has_exact_match].mean() < 0.005


def test_page_texts_match_article_content(beside):
    for page in beside(queries.page_texts, "pages").itertuples():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        parts = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert (page.text, page.n_chars) == (
            "\n\n".join(filter(None, parts)),
            len(page.text),
        )


def test_token_files_and_packed_pieces_match_tokenizer_ids(results, beside, encoder):
    stream_pdf = beside(queries.token_stream_digests, "documents").sort_values("doc_id")
    pieces_pdf = results[queries.packed_pieces].to_pandas()
    encodings = Tokenizer.from_str(encoder.definition).encode_batch_fast(
        list(stream_pdf.text)
    )
    ids = {
        doc_id: np.array([*enc.ids, 2], "<u4")
        for doc_id, enc in zip(stream_pdf.doc_id, encodings)
    }

    assert list(stream_pdf.n_tokens) == list(map(len, ids.values()))
    assert list(stream_pdf.ids_crc32) == list(map(crc32, ids.values()))
    assert (
        stream_pdf.start == stream_pdf.n_tokens.cumsum() - stream_pdf.n_tokens
    ).all()
    for piece in pieces_pdf.itertuples():
        assert piece.ids_crc32 == crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    n_sequences = pieces_pdf.sequence_id.nunique()
    assert (
        stream_pdf.n_tokens.sum() == pieces_pdf.length.sum() > 0.99 * 4096 * n_sequences
    )
    assert len(pieces_pdf) < len(stream_pdf) + n_sequences


def test_empty_tables_return_no_rows_with_same_column_types(
    spark, results, sample, tmp_path
):
    for name in TABLES:
        empty_table = pq.read_schema(f"{sample}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    for query, actual in run_all(spark, str(tmp_path)).items():
        assert len(actual) == 0 and actual.schema.types == results[query].schema.types


def test_cli_writes_query_result(spark, results, sample, tmp_path):
    main(["license_findings", "--tables", sample, "--output", f"{tmp_path}/out"], spark)
    assert len(pq.read_table(tmp_path / "out")) == len(
        results[queries.license_findings]
    )
