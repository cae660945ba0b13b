"""Queries that run each operator with its production parameters on a folder of Parquet tables.

The tables are ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``. Models are
trained on 75% of the documents; the rest are flagged as ``held_out`` for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedock.llm.decontamination import find_contamination
from pricedock.llm.html_extraction import MainTextExtractor
from pricedock.llm.jaccard_join import cluster_near_duplicates
from pricedock.llm.language_id import LanguageModel
from pricedock.llm.license_scan import LicenseIndex
from pricedock.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES
from pricedock.llm.line_dedup import dedup_lines
from pricedock.llm.packing import pack_documents
from pricedock.llm.token_files import read_token_files, write_token_files
from pricedock.llm.tokenizing import TextEncoder
from pricedock.llm.top_k import top_k
from pricedock.llm.toxicity import ToxicityModel
from pricedock.session import new_scratch_path, ship_library


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Ship the library so executors can run the operators, then read a table from ``folder``."""
    ship_library(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_text_encoder() -> TextEncoder:
    """The tokenizer that training data is written with, from the folder ``TOKENIZER_DIR``."""
    return TextEncoder("word_bpe_49k.json", end_id=2)


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for every 100th vector.

    Embeddings are quantized in steps of 1/1024.
    """
    vectors = (
        table(spark, folder, "embeddings")
        .where("forall(embedding, x -> abs(x) < double('inf'))")
        .selectExpr(
            "vec_id", "transform(embedding, x -> floor(1024 * double(x))) AS vector"
        )
    )
    return top_k(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, with ``predicted`` set to 1 at 0.3 or above."""
    documents = table(spark, folder, "documents")
    model = ToxicityModel.fit(
        documents, table(spark, folder, "labels").where(~_is_held_out())
    )
    scored = documents.select(
        "doc_id", _is_held_out(), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count and closest match."""
    documents = table(spark, folder, "documents")
    matches = find_contamination(documents, table(spark, folder, "benchmark"))
    match_stats = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.min(F.struct("edits", "item_id")).alias("closest"),
    )
    return (
        documents.select("doc_id")
        .join(match_stats, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "closest.item_id AS closest_item",
            "closest.edits",
        )
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without the three-line windows seen earlier in the corpus."""
    return dedup_lines(
        table(spark, folder, "documents").select("doc_id", "text")
    ).selectExpr(
        "document.*",
        "reduce(removed_spans, 0L, (n, span) -> n + span.last - span.first + 1) AS lines_removed",
        "removed_spans",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = table(spark, folder, "pages")
    text = MainTextExtractor.fit(pages).main_text("html").alias("text")
    return pages.select("page_id", "url", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def token_stream_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write token files to shared storage, then read back each document's offset and checksum."""
    output_path = new_scratch_path(spark, "tokens")
    write_token_files(
        table(spark, folder, "documents"), output_path, load_text_encoder()
    )
    return read_token_files(spark, output_path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.9 on three-word shingles."""
    return cluster_near_duplicates(
        table(spark, folder, "documents"), shingle_words=3, threshold=0.9
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main language, its share as ``score``, and all detected languages."""
    documents = table(spark, folder, "documents")
    prediction = (
        LanguageModel.fit(documents.where(~_is_held_out()))
        .identify("text")
        .alias("found")
    )
    return documents.select("doc_id", _is_held_out(), prediction).selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "array_join(found.mixture.lang, ',') AS languages",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each chunk's position and checksum."""
    chunks = pack_documents(
        table(spark, folder, "documents"), load_text_encoder(), 4096
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses in each document.

    The ``base`` columns and word positions cover only license name matches, not notices.
    """

    def build_labels_sql(matches_col: str) -> str:
        return f"array_join(array_sort(array_distinct({matches_col}.label)), ',')"

    documents = table(spark, folder, "documents")
    findings = (
        LicenseIndex(documents, NAME_TEMPLATES + NOTICE_TEMPLATES)
        .scan("text")
        .alias("found")
    )
    return (
        documents.select("doc_id", findings)
        .selectExpr("doc_id", "found.*")
        .withColumn(
            "names",
            F.filter("matches", lambda match: match["template"] < len(NAME_TEMPLATES)),
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(names)) AS n_base",
            "array_min(names.start) AS first_word",
            "array_max(names.start) AS last_word",
            f"{build_labels_sql('names')} AS base_labels",
            f"{build_labels_sql('matches')} AS labels",
            "coalesce(array_max(matches.score), 0D) AS score",
        )
    )


QUERIES = (
    top_inner_products,
    toxicity_scores,
    benchmark_contamination,
    deduplicated_lines,
    page_texts,
    token_stream_digests,
    shingle_components,
    document_languages,
    packed_pieces,
    license_findings,
)


def _is_held_out() -> Column:
    return F.expr("crc32(string(doc_id)) % 4 = 2").alias("held_out")
