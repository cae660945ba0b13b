"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last preserve their input columns. Empty input produces empty output. From the
second stage on, rows with a null ``doc_id`` are dropped and the rest are deduplicated by
``doc_id``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedock.llm.decontamination import decontaminate
from pricedock.llm.jaccard_join import drop_near_duplicates
from pricedock.llm.language_id import LanguageModel, filter_by_language_confidence
from pricedock.llm.line_dedup import dedup_lines
from pricedock.llm.packing import pack_documents
from pricedock.llm.queries import table, load_text_encoder
from pricedock.session import new_scratch_path, ship_library


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on ``lang`` and keep documents mostly in one known language.

    Unlabeled documents can pass the filter. Documents with null text or no letters are dropped.
    """
    ship_library(spark)
    return filter_by_language_confidence(docs, LanguageModel.fit(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line windows, keeping the first. Drop documents that lose every line."""
    deduped_df = (
        dedup_lines(docs)
        .where(r"size(removed_spans) = 0 OR document.text RLIKE r'\S'")
        .select("document.*")
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (five-word shingles, Jaccard >= 0.8)."""
    ship_library(spark)
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or near match of a passage in the ``benchmark`` table."""
    return decontaminate(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into 4096-token sequences: one row per chunk, with its IDs and position."""
    ship_library(spark)
    return pack_documents(docs, load_text_encoder(), 4096).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_quotes),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared scratch storage as Parquet."""
    docs = table(spark, sf_dir, "documents")
    output_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output_dir}/{name}")
    return docs
