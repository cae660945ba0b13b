import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from pricedock.llm.packing import (
    balance_windows,
    pack_documents,
    build_padded_sequences,
)
from tests.brute_force import group_by_key
from tests.comparing import assert_same_rows, create_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_ROWS_DEDUPLICATED,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
)


def check_packing_and_get_lengths(
    pieces: list, texts: dict, encoder, capacity: int
) -> list[int]:
    """Assert that pieces exactly cover their documents and sequences; return sequence lengths."""
    pieces_by_doc = group_by_key((piece.doc_id, piece) for piece in pieces)
    assert pieces_by_doc.keys() == texts.keys()
    stream, counts = encoder.encode(pa.array([text or "" for text in texts.values()]))
    for doc_id, ids in zip(texts, np.split(stream, counts.cumsum())):
        group = sorted(pieces_by_doc[doc_id], key=lambda piece: piece.start)
        assert b"".join(piece.ids for piece in group) == ids.tobytes()
        assert all(p.ids == ids[p.start : p.start + p.length].tobytes() for p in group)
        assert {piece.doc_tokens for piece in group} == {len(ids)}
    sequence_lengths = []
    for group in group_by_key(
        (p.sequence_id, (p.offset, p.length)) for p in pieces
    ).values():
        offsets, lengths = zip(*sorted(group))
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0)) and min(lengths) > 0
        )
        sequence_lengths.append(sum(lengths))
    assert max(sequence_lengths) <= capacity
    return sequence_lengths


def test_largest_differencing_method_on_textbook_example():
    lengths = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(balance_windows(lengths, 2), lengths)) == [14, 16]
    assert sorted(np.bincount(balance_windows(lengths, 3), lengths)) == [8, 11, 11]


@given(st.lists(st.integers(1, 100), min_size=1, max_size=60), st.integers(1, 12))
def test_window_loads_differ_by_at_most_longest_item(lengths, n_windows):
    loads = np.bincount(balance_windows(lengths, n_windows), lengths, n_windows)
    assert len(loads) == n_windows and np.ptp(loads) <= max(lengths)


def test_packs_every_token_once_with_little_padding(spark, encoder):
    rng = random.Random(0)
    texts = [generate_prose(rng, int(rng.lognormvariate(3.5, 1))) for _ in range(1500)]
    texts = dict(
        enumerate(
            [*texts, *EDGE_CASE_TEXTS, "a " * 511, "a " * 512, *["same text"] * 700]
        )
    )
    documents_df = create_documents_df(
        spark, [*texts.items(), *EDGE_CASE_ROWS], "shard", "length", "offset"
    )

    pieces = pack_documents(documents_df, encoder, 512, shard_rows=800).collect()

    lengths = check_packing_and_get_lengths(
        pieces, texts | EDGE_CASE_ROWS_DEDUPLICATED, encoder, 512
    )
    assert sum(lengths) > 0.99 * 512 * len(lengths)
    repacked_df = pack_documents(
        documents_df.repartition(5), encoder, 512, shard_rows=800
    )
    assert sorted(repacked_df.collect()) == sorted(pieces)


def test_max_padding_controls_document_splitting(spark, encoder):
    texts = dict(enumerate(["a " * 59] * 50))
    documents_df = create_documents_df(spark, texts.items())

    unsplit_pieces = pack_documents(
        documents_df, encoder, 100, max_padding=0.5
    ).collect()
    split_pieces = pack_documents(documents_df, encoder, 100, max_padding=0.1).collect()

    assert (
        check_packing_and_get_lengths(unsplit_pieces, texts, encoder, 100) == [60] * 50
    )
    assert len(check_packing_and_get_lengths(split_pieces, texts, encoder, 100)) <= 33


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    def to_bytes(*ids: int) -> bytes:
        return np.array(ids, "<u4").tobytes()

    rows = [
        (0, 2, 1, to_bytes(7)),
        (0, 0, 2, to_bytes(5, 6)),
        (1, 0, 4, to_bytes(1, 2, 3, 4)),
    ]
    pieces_df = create_df(
        spark, rows, "sequence_id long, offset long, length long, ids binary"
    )
    expected = [(0, 3, [2, 1], [5, 6, 7, 9, 9, 9]), (1, 4, [4], [1, 2, 3, 4])]
    assert_same_rows(build_padded_sequences(pieces_df, pad_id=9, capacity=6), expected)
