"""Cleaning shared by all file types: map cells by position, fill nulls and drop blank rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from pricedock.operators.joins import JoinSide

# Matches rows with at least one non-empty cell. Whitespace counts as non-empty.
IS_NON_BLANK = "concat_ws('', cells) != ''"
_BETWEEN_CELLS, _ESCAPE = "\x1f", "\x1b"


def expand_cells(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Select ``keys`` and expand ``cells`` into ``columns``; null or missing cells become ''."""
    cell_exprs = (
        f"coalesce(get(cells, {index}), '') AS {name}"
        for index, name in enumerate(columns)
    )
    return df.selectExpr(*keys, *cell_exprs)


def pack_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace non-null string ``columns`` with one ``packed`` column to reduce shuffle size."""
    escaped_sql = ", ".join(
        f"replace(replace({name}, '{_ESCAPE}', '{_ESCAPE}0'), '{_BETWEEN_CELLS}', '{_ESCAPE}1')"
        for name in columns
    )
    return df.selectExpr(
        "*", f"concat_ws('{_BETWEEN_CELLS}', {escaped_sql}) AS packed"
    ).drop(*columns)


def unpack_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Restore the columns packed by :func:`pack_columns`."""
    cell_exprs = (
        f"""replace(replace(cells[{index}], '{_ESCAPE}1', '{_BETWEEN_CELLS}'),
                    '{_ESCAPE}0', '{_ESCAPE}') AS {name}"""
        for index, name in enumerate(columns)
    )
    split_df = df.selectExpr(
        "* EXCEPT (packed)", f"split(packed, '{_BETWEEN_CELLS}') AS cells"
    )
    return split_df.selectExpr("* EXCEPT (cells)", *cell_exprs)


def deduplicate_large_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate on ``keys``, shuffling only duplicated rows if their keys can be broadcast."""
    duplicate_keys = JoinSide.of(
        df.groupBy(keys).count().where("count > 1").select(keys)
    )
    if not duplicate_keys.is_small:
        return df.dropDuplicates(keys)
    duplicates_df = df.join(duplicate_keys.hinted, keys, "left_semi")
    return df.join(duplicate_keys.hinted, keys, "left_anti").union(
        duplicates_df.dropDuplicates(keys)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
