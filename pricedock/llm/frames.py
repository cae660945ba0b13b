"""Shared DataFrame helpers for input cleaning, deduplication, sharding and text batching."""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from pricedock.llm.arrays import iter_bounded_slices
from pricedock.operators.joins import JoinSide

# Bytes of text a Python worker processes at a time, regardless of Spark's Arrow batch size.
BATCH_BYTES = 1 << 20
# Cap the groups (such as shards) per task to limit recomputation when an executor is lost.
_GROUPS_PER_TASK = 32


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with replacement characters."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about ``BATCH_BYTES``. An oversized text is not split but batched alone."""
    yield from iter_bounded_slices(pc.binary_length(texts).to_numpy() + 64, BATCH_BYTES)
    # Workers are reused across tasks, and Arrow's pool would otherwise retain the freed memory.
    pa.default_memory_pool().release_unused()


def map_text_batches(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to batches of sanitized text and return a column of ``return_type``."""

    @F.arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[batch_slice]) for batch_slice in iter_batch_slices(texts)]
        )

    return apply_in_batches(sanitize_text(text))


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``content_col`` for each ``key``, dropping null keys.

    Only keys are shuffled to find duplicates. Full rows are shuffled only for duplicate keys.
    """
    df = df.where(F.col(key).isNotNull())
    duplicate_keys = JoinSide.of(df.groupBy(key).count().where("count > 1").select(key))
    if duplicate_keys.max_bytes == 0:
        return df
    deduplicated_df = (
        df.join(duplicate_keys.hinted, key, "left_semi")
        .groupBy(key)
        .agg(
            F.max_by(
                F.struct("*"), F.struct(content_col, F.to_json(F.struct("*")))
            ).alias("row")
        )
    )
    return exclude_keys(df, duplicate_keys, key).unionByName(
        deduplicated_df.select("row.*")
    )


def exclude_keys(
    df: DataFrame, excluded_keys: JoinSide, key: str = "doc_id"
) -> DataFrame:
    """Anti-join ``df`` with ``excluded_keys`` on ``key``, preserving column order."""
    return df.join(excluded_keys.hinted, key, "left_anti").select(
        *get_quoted_columns(df)
    )


def get_quoted_columns(df: DataFrame) -> list[str]:
    """Return backtick-quoted column names so that dots are not parsed as struct field access."""
    return ["`" + name.replace("`", "``") + "`" for name in df.columns]


def compute_shard_count(documents: DataFrame, max_bytes: int, max_rows: int) -> int:
    """Return the number of equal-sized shards needed to stay within the byte and row limits."""
    n_bytes, n_rows = documents.selectExpr(
        "sum(octet_length(text))", "count(*)"
    ).first()
    return max(1, math.ceil((n_bytes or 0) / max_bytes), math.ceil(n_rows / max_rows))


def group_round_robin(df: DataFrame, group_col: str, n_groups: int) -> GroupedData:
    """Group by a zero-based integer id, partitioning the groups round-robin to avoid hash skew."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(
        min(n_groups, shuffle_partitions), math.ceil(n_groups / _GROUPS_PER_TASK)
    )
    return df.repartitionById(n_tasks, group_col).groupBy(group_col)
