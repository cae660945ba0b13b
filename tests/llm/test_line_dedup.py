import random

import pytest

from pricedock.llm.line_dedup import dedup_lines
from pricedock.operators.joins import BROADCAST_CONFIG_KEY
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_ROWS_DEDUPLICATED,
    EDGE_CASE_TEXTS,
    create_documents_df,
)


def brute_force(texts: dict[int, str | None]) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        lines, removed_indices = (text or "").split("\n"), set()
        non_blank = [
            (i, content)
            for i, line in enumerate(lines)
            if (content := line.strip(" \t\r"))
        ]
        for window in zip(non_blank, non_blank[1:], non_blank[2:]):
            indices, contents = zip(*window)
            if contents in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(contents)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        rows.append((doc_id, None if text is None else deduped_text))
    return rows


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_matches_brute_force(spark, configure, broadcast_bytes):
    configure({BROADCAST_CONFIG_KEY: broadcast_bytes})
    rng = random.Random(1)
    lines = ["a", " a\r", "b", "c", "ab", "é", "E", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(200)]
    long_text = "\n".join(str(i % 20_000) for i in range(50_000))
    texts = dict(enumerate([*texts, *EDGE_CASE_TEXTS, long_text, *["x\ny\nz"] * 100]))
    documents_df = create_documents_df(
        spark, [*texts.items(), *EDGE_CASE_ROWS], "spans", "document", "a.b"
    )

    deduped_df = dedup_lines(documents_df).select("document.*")

    assert deduped_df.columns == documents_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        brute_force(texts | EDGE_CASE_ROWS_DEDUPLICATED),
    )


def test_overlapping_windows_merge_into_spans(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "new\na\nb\n\nc\nd\nown\nb\nc\nd")]
    deduped_df = dedup_lines(create_documents_df(spark, rows))
    actual = {
        row.document.text: list(map(tuple, row.removed_spans))
        for row in deduped_df.collect()
    }
    assert actual == {"a\nb\nc\nd": [], "new\nown": [(1, 5), (7, 9)]}
    assert "Python" not in get_physical_plan(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(create_documents_df(spark, [])).collect() == []
