"""Read and write a corpus as one Simple-8b encoded stream of token ids in ``doc_id`` order.

The directory holds two Parquet tables, so that Spark can write and split them on any file system:

``frames``
    One row per roughly 1 MB of consecutive documents: their ``doc_ids`` and ``lengths``, and the
    ``words``, ``block_offsets`` and ``escape`` of their token ids (see ``simple8b``). Files and
    rows are in stream order; ``start_in_part`` is a frame's token offset within its ``part``.
``parts``
    Each partition's offset in the stream, ``part_start``. Written last as a completion marker.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedock.llm.arrays import to_list_array, lengths_to_offsets
from pricedock.llm.frames import deduplicate_by_key, iter_batch_slices, sanitize_text
from pricedock.llm.simple8b import Coded
from pricedock.llm.tokenizing import TextEncoder, ids_to_binary_array
from pricedock.operators.joins import JoinSide

_FRAME_SCHEMA = (
    "part int, start_in_part long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "escape long, block_offsets array<int>, words binary"
)
_PART_SCHEMA = "part int, part_start long"
# Rows are large and Spark reads thousands at a time, so keep row groups small to bound memory use.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    documents: DataFrame, output_dir: str, encoder: TextEncoder
) -> None:
    """Tokenize each document's full ``text`` and write it to a new directory, with one shuffle.

    Null or empty text encodes to just the end id, and empty input produces an empty stream. Rows
    are deduplicated by ``doc_id``, null ids are dropped, and other columns are ignored.
    """

    def encode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in batches:
            for rows in (
                batch[batch_slice] for batch_slice in iter_batch_slices(batch["text"])
            ):
                ids, lengths = encoder.encode(rows["text"])
                compressed = Coded.of(ids)
                yield pa.record_batch(
                    {
                        "part": rows["part"][:1],
                        "start_in_part": [token_offset],
                        "n_tokens": [len(ids)],
                        "doc_ids": to_list_array(rows["doc_id"], [len(rows)]),
                        "lengths": [lengths],
                        "escape": [compressed.escape],
                        "block_offsets": [compressed.offsets.astype(np.int32)],
                        "words": [compressed.words.tobytes()],
                    }
                )
                token_offset += len(ids)

    (
        deduplicate_by_key(documents.select(F.col("doc_id").cast("long"), "text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .select(
            "doc_id",
            sanitize_text("text").alias("text"),
            F.spark_partition_id().alias("part"),
        )
        .mapInArrow(encode_frames, _FRAME_SCHEMA)
        .write.options(**_SMALL_ROW_GROUP_OPTIONS)
        .parquet(f"{output_dir}/frames")
    )
    # The unpartitioned window for the running total only processes one row per partition.
    frames_by_part = _read_frames(documents.sparkSession, output_dir).groupBy("part")
    frames_by_part.agg(F.sum("n_tokens").alias("size")).selectExpr(
        "part", "sum(size) OVER (ORDER BY part) - size AS part_start"
    ).write.parquet(f"{output_dir}/parts")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 token ids.
    """

    def decode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in (frame for batch in batches for frame in batch.to_struct_array()):
            words = np.frombuffer(frame["words"].as_py(), "<u8")
            compressed = Coded(
                words, frame["block_offsets"].values.to_numpy(), frame["escape"].as_py()
            )
            lengths = frame["lengths"].values.to_numpy()
            yield pa.record_batch(
                {
                    "doc_id": frame["doc_ids"].values,
                    "start": frame["start"].as_py() + lengths_to_offsets(lengths)[:-1],
                    "n_tokens": lengths,
                    "ids": ids_to_binary_array(compressed.decode(), lengths),
                }
            )

    parts = JoinSide.of(spark.read.schema(_PART_SCHEMA).parquet(f"{input_dir}/parts"))
    return (
        _read_frames(spark, input_dir)
        .join(parts.hinted, "part")
        .withColumn("start", F.col("part_start") + F.col("start_in_part"))
        .mapInArrow(decode_frames, "doc_id long, start long, n_tokens long, ids binary")
    )


def _read_frames(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.schema(_FRAME_SCHEMA).parquet(f"{input_dir}/frames")
