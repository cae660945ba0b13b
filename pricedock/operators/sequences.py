"""Ordered window operations for skewed keys that may have too many rows for one task.

A window partitioned by key alone would sort all of a key's rows in one task. Instead, rows are
range-partitioned into equally sized slices, windows run per key and slice, and one summary row per
slice carries the result to the next. Keys must not be null, and ``order_by`` must be unique within
a key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricedock.session import checkpoint


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``previous``, the key's preceding row as a struct, or null for its first row."""
    row_struct = F.struct(*df.columns)
    sliced = _partition_by_range(df, keys, order_by)
    last_rows = sliced.groupBy(*keys, "slice").agg(
        F.max_by(row_struct, F.struct(*order_by)).alias("tail")
    )
    boundary_rows = last_rows.withColumn(
        "tail", F.lag("tail").over(_across_slices_window(keys))
    )
    return (
        sliced.withColumn(
            "previous", F.lag(row_struct).over(_within_slice_window(keys, order_by))
        )
        .join(boundary_rows.where("tail IS NOT NULL"), [*keys, "slice"], "left")
        .select(*df.columns, F.expr("coalesce(previous, tail) AS previous"))
    )


def with_streak_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, numbering each key's streaks of consecutive equal values from 1.

    ``value_col`` must not contain nulls.
    """
    within_slice = _within_slice_window(keys, order_by)
    across_slices = _across_slices_window(keys)
    local_streaks = (
        _partition_by_range(df, keys, order_by)
        .withColumn("before", F.lag(value_col).over(within_slice))
        .withColumn(
            "local_no",
            F.expr(f"count_if(NOT before <=> {value_col})").over(within_slice),
        )
    )
    slice_summaries = local_streaks.groupBy(*keys, "slice").agg(
        F.expr("max(local_no) AS n_stretches"),
        F.expr(f"min_by({value_col}, local_no) AS head"),
        F.expr(f"max_by({value_col}, local_no) AS tail"),
    )
    offsets = (
        slice_summaries.withColumn("before", F.lag("tail").over(across_slices))
        .withColumn(
            "n_so_far",
            F.expr("sum(n_stretches - int(before <=> head))").over(across_slices),
        )
        .selectExpr(*keys, "slice", "n_so_far - n_stretches AS n_before")
    )
    return local_streaks.join(
        offsets.where("n_before > 0"), [*keys, "slice"], "left"
    ).selectExpr(*df.columns, f"coalesce(n_before, 0) + local_no AS {output_col}")


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within each key."""
    with_sort_key = df.withColumn("place", F.struct(*order_by))
    return with_streak_number(with_sort_key, keys, order_by, "place", output_col).drop(
        "place"
    )


def _partition_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Assign range slices and checkpoint them, since sampled bounds can vary between reads."""
    partitioned = df.repartitionByRange(*keys, *order_by)
    return checkpoint(partitioned.withColumn("slice", F.spark_partition_id()))


def _within_slice_window(keys: Sequence[str], order_by: Sequence[str]):
    return Window.partitionBy(*keys, "slice").orderBy(*order_by)


def _across_slices_window(keys: Sequence[str]):
    return Window.partitionBy(*keys).orderBy("slice")
