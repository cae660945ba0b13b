"""Deduplicate passages across the corpus using sliding windows of consecutive lines."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricedock.llm.frames import deduplicate_by_key
from pricedock.operators.joins import JoinSide, make_splittable

_WHITESPACE_CHARS = " \t\r\x0b\x0c"


def find_duplicate_spans(documents: DataFrame, window_lines: int = 3) -> DataFrame:
    """Return the ``doc_id`` and ``spans`` to remove for each document with a duplicate window.

    A window is ``window_lines`` consecutive non-blank lines, trimmed and compared by a 128-bit
    hash. The first occurrence, ordered by ``doc_id`` and then line number, is kept. Later ones,
    including those in the same document, are merged into ``(first, last)`` spans of zero-based line
    numbers. Texts with fewer lines, including null and empty texts, produce no windows.
    ``doc_id`` must be unique.

    Only hashes and positions are shuffled. Partial aggregation emits each window once per task,
    however frequent it is, and adaptive query execution can split the join back if it is skewed.
    """
    windows = documents.select(
        "doc_id", F.inline(_hash_line_windows(F.col("text"), window_lines))
    )
    position = F.struct("doc_id", "first")
    duplicates = (
        windows.groupBy("hash", "check")
        .agg(F.min(position).alias("earliest"), F.count("*").alias("n"))
        .where("n > 1")
    )
    return (
        windows.join(make_splittable(duplicates), ["hash", "check"])
        .where(position > F.col("earliest"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("windows"))
        .select(
            "doc_id", _evaluate_once(F.col("windows"), _merge_windows).alias("spans")
        )
    )


def dedup_lines(documents: DataFrame, window_lines: int = 3) -> DataFrame:
    """Return each ``document`` with duplicate spans removed, along with its ``removed_spans``.

    ``document`` is a struct of all input columns, regardless of name, with ``text`` updated.
    Retained lines are unchanged, null text stays null, and fully duplicated text becomes empty.
    Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``.
    """
    documents = deduplicate_by_key(documents)
    spans = JoinSide.of(find_duplicate_spans(documents, window_lines))
    text = F.col("document.text")
    deduped = F.when(F.col("spans").isNull(), text).otherwise(
        _remove_spans(text, F.col("spans"))
    )
    return (
        documents.select("doc_id", F.struct("*").alias("document"))
        .join(spans.hinted, "doc_id", "left")
        .select(
            F.col("document").withField("text", deduped).alias("document"),
            F.coalesce("spans", F.array()).alias("removed_spans"),
        )
    )


def _hash_line_windows(text: Column, size: int) -> Column:
    def hash_line(line: Column, line_number: Column) -> Column:
        trimmed = F.btrim(line, F.lit(_WHITESPACE_CHARS))
        hashes = F.xxhash64(trimmed).alias("hash"), F.xxhash64(F.lit(1), trimmed).alias(
            "check"
        )
        return F.when(trimmed != "", F.struct(line_number.alias("number"), *hashes))

    def hash_window(lines: Column) -> Column:
        return F.struct(
            F.xxhash64(lines["hash"]).alias("hash"),
            F.xxhash64(lines["check"]).alias("check"),
            lines[0]["number"].alias("first"),
            lines[size - 1]["number"].alias("last"),
        )

    def build_windows(lines: Column) -> Column:
        start_lines = F.slice(lines, 1, F.greatest(F.size(lines) - size + 1, F.lit(0)))
        return F.transform(
            start_lines, lambda _, i: hash_window(F.slice(lines, i + 1, size))
        )

    return _evaluate_once(
        F.array_compact(F.transform(F.split(text, "\n"), hash_line)), build_windows
    )


def _merge_windows(windows: Column) -> Column:
    """Merge overlapping or adjacent windows into spans. The input must be sorted."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(right["first"] > left["last"] + 1, F.lit(True))

    span_starts = F.filter(
        windows, lambda window, i: has_gap(F.get(windows, i - 1), window)
    )
    span_ends = F.filter(
        windows, lambda window, i: has_gap(window, F.get(windows, i + 1))
    )
    return F.zip_with(
        span_starts, span_ends, lambda a, b: a.withField("last", b["last"])
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    to_remove = F.flatten(
        F.transform(spans, lambda span: F.sequence(span["first"], span["last"]))
    )

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), to_remove
        )
        return F.array_join(F.transform(line_numbers, lambda i: lines[i]), "\n")

    return _evaluate_once(F.split(text, "\n"), join_remaining_lines)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without re-evaluating ``value`` for each element of an inner loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]
