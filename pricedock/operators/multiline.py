"""Parse CSV records whose quoted fields span multiple lines.

Whether a line starts a record depends on every preceding line, but a file may be too large for one
task. The parser has only two states, 0 (outside quotes) and 1 (inside quotes), so any range of
lines can be summarized, for each entry state, by its exit state and the number of records it
starts. These summaries are computed for 64-line bitmask words and again for blocks of words. A
prefix scan over each file's blocks then resolves the actual states without sorting any text.

Arrays in this module are indexed by entry state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedock.functions.csv_text import closes_quote, is_unclosed, split_fields
from pricedock.layout import HEADER_LINE
from pricedock.operators.cleaning import union_all
from pricedock.operators.joins import JoinSide
from pricedock.operators.line_masks import (
    BIT_INDEX_SQL,
    WORD_INDEX_SQL,
    build_line_masks,
)
from pricedock.session import checkpoint

BLOCK_WORDS = 1 << 14


def parse_multiline_records(
    lines: DataFrame, words_per_block: int = BLOCK_WORDS
) -> DataFrame:
    """Return one row per record with its number within the file, line range and fields.

    The lines of a multiline field are concatenated without a separator. If a file ends inside
    quotes, its last record keeps the text read so far and is flagged as ``unclosed``.
    """
    records = _assemble_records(
        lines, _resolve_record_boundaries(lines, words_per_block)
    )
    terminated = records.withColumn(
        "text", F.expr("""if(unclosed, text || '"', text)""")
    )
    return terminated.withColumn("fields", split_fields("text")).select(
        "item_id", "record_no", "first_line", "last_line", "fields", "unclosed"
    )


def find_multiline_files(lines: DataFrame) -> JoinSide:
    """Find files with a line that ends inside quotes and no missing lines through the header."""
    is_leading_line = F.expr(f"line_no BETWEEN 1 AND {HEADER_LINE}")
    masks = build_line_masks(
        lines, ["item_id"], top=is_leading_line, opening=is_unclosed("line_text")
    )
    files = masks.groupBy("item_id").agg(
        F.expr(
            f"bool_or(opening != 0) AND sum(bit_count(top)) = {HEADER_LINE} AS is_spanning"
        )
    )
    return JoinSide.of(files.where("is_spanning").select("item_id"))


def recover_multiline_files(lines: DataFrame) -> tuple[JoinSide, DataFrame]:
    """Return the multiline files that end outside quotes, and their records as one line each.

    The bitmasks give each file's final state, so no text is concatenated for files with an
    unterminated quote. The checkpoint stops downstream steps from inheriting the join's
    partitioning by file, which would put all of a skewed file in one task.
    """
    multiline_files = find_multiline_files(lines)
    lines = lines.transform(multiline_files.prefilter("item_id"))
    boundaries = checkpoint(_resolve_record_boundaries(lines, BLOCK_WORDS))
    final_states = boundaries.groupBy("item_id").agg(
        F.expr("max_by(bit_get(ends_quoted, 63), word) AS state")
    )
    recoverable = JoinSide.of(
        multiline_files.rows.join(
            final_states.where("state = 0"), "item_id", "left_semi"
        )
    )
    records = _assemble_records(lines, boundaries.join(recoverable.hinted, "item_id"))
    record_lines = records.selectExpr(
        "item_id", "record_no AS line_no", "text AS line_text"
    )
    return recoverable, checkpoint(record_lines)


def merge_continuation_lines(lines: DataFrame) -> DataFrame:
    """Normalize files to one record per line so those with multiline fields can be loaded too."""
    files, records = recover_multiline_files(lines)
    return union_all([lines.join(files.hinted, "item_id", "left_anti"), records])


def _assemble_records(lines: DataFrame, boundaries: DataFrame) -> DataFrame:
    words = JoinSide.of(boundaries)
    numbered_lines = (
        lines.withColumn("word", F.expr(WORD_INDEX_SQL))
        .join(words.hinted, ["item_id", "word"])
        .selectExpr(
            "item_id",
            f"records_before + bit_count(shiftleft(starts, 63 - {BIT_INDEX_SQL})) AS record_no",
            "line_no",
            "coalesce(line_text, '') AS text",
            f"bit_get(starts & ~ends_quoted, {BIT_INDEX_SQL}) = 1 AS is_whole",
        )
    )
    single_line_records = (
        numbered_lines.where("is_whole")
        .distinct()
        .selectExpr(
            "item_id",
            "record_no",
            "line_no AS first_line",
            "line_no AS last_line",
            "text",
        )
        .withColumn("unclosed", F.lit(False))
    )
    multiline_records = (
        numbered_lines.where("NOT is_whole")
        .groupBy("item_id", "record_no")
        .agg(
            F.expr("min(line_no) AS first_line"),
            F.expr("max(line_no) AS last_line"),
            F.expr(
                "concat_ws('', sort_array(collect_set(struct(line_no, text))).text) AS text"
            ),
        )
        .withColumn("unclosed", is_unclosed("text"))
    )
    return single_line_records.unionByName(multiline_records)


def _resolve_record_boundaries(lines: DataFrame, words_per_block: int) -> DataFrame:
    """Return each word's record offset and masks of lines that start a record or end in quotes."""
    with_blocks = _words(lines).selectExpr("*", f"word div {words_per_block} AS block")
    words = checkpoint(
        _propagate_quote_state(with_blocks, "PARTITION BY item_id, block ORDER BY word")
    )
    block_summaries = words.groupBy("item_id", "block").agg(
        F.expr(f"{_per_state_array_sql('max_by(exit[entry[{state}]], word)')} AS exit"),
        F.expr(f"{_per_state_array_sql('sum(n_starts[entry[{state}]])')} AS n_starts"),
    )
    blocks = _propagate_quote_state(
        block_summaries, "PARTITION BY item_id ORDER BY block"
    ).selectExpr(
        "item_id", "block", "entry[0] AS block_entry", "n_before[0] AS n_before_block"
    )
    return words.join(blocks, ["item_id", "block"]).selectExpr(
        "item_id",
        "word",
        "n_before_block + n_before[block_entry] AS records_before",
        "starts[entry[block_entry]] AS starts",
        "ends_quoted[entry[block_entry]] AS ends_quoted",
    )


def _words(lines: DataFrame) -> DataFrame:
    """Compute each word's state transitions. Missing line numbers leave the state unchanged."""
    masks = build_line_masks(
        lines,
        ["item_id"],
        used=F.lit(True),
        opening=is_unclosed("line_text"),
        closing=closes_quote("line_text"),
    )
    line_scan_sql = """aggregate(sequence(0, 63), 0L, (mask, place) -> mask | (shiftleft(1L, place)
        & if(bit_get(shiftleft(mask, 1) | {state}, place) = 1, ~closing, opening)))"""
    no_transition_sql = "if({state} = 0, opening, closing) = 0"
    ends_quoted_sql = f"if({no_transition_sql}, -{{state}}L, {line_scan_sql})"
    starts_sql = "used & ~(shiftleft(ends_quoted[{state}], 1) | {state})"
    return (
        masks.selectExpr(
            "item_id",
            "word",
            "used",
            f"{_per_state_array_sql(ends_quoted_sql)} AS ends_quoted",
        )
        .selectExpr(
            "item_id",
            "word",
            "ends_quoted",
            f"{_per_state_array_sql(starts_sql)} AS starts",
        )
        .selectExpr(
            "*",
            f"{_per_state_array_sql('bit_get(ends_quoted[{state}], 63)')} AS exit",
            f"{_per_state_array_sql('bit_count(starts[{state}])')} AS n_starts",
        )
    )


def _propagate_quote_state(transitions: DataFrame, window_spec: str) -> DataFrame:
    """Add each word's or block's ``entry`` state and ``n_before``, the records started before it.

    A transition resets the state if its ``exit`` is the same for both entry states; otherwise it
    preserves or flips it. The entry state is therefore the state after the last reset, toggled once
    for each flip since.
    """
    preceding_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    reset_sql = (
        f"last(if(exit[0] = exit[1], exit[0] - flips, NULL), true) {preceding_window}"
    )
    entry_sql = "int((coalesce(reset, {state}) + flips) & 1)"
    offset_sql = f"coalesce(sum(n_starts[entry[{{state}}]]) {preceding_window}, 0)"
    return (
        transitions.selectExpr(
            "*", f"count_if(exit[0] > exit[1]) {preceding_window} AS flips"
        )
        .selectExpr("*", f"{reset_sql} AS reset")
        .selectExpr(
            "* EXCEPT (flips, reset)", f"{_per_state_array_sql(entry_sql)} AS entry"
        )
        .selectExpr("*", f"{_per_state_array_sql(offset_sql)} AS n_before")
    )


def _per_state_array_sql(template: str) -> str:
    return f"array({template.format(state=0)}, {template.format(state=1)})"
