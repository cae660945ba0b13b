"""Tests for tokenization, Simple-8b encoding and token files."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricedock.llm import tokenizing
from pricedock.llm.simple8b import BLOCK_IDS, Coded
from pricedock.llm.token_files import read_token_files, write_token_files
from pricedock.llm.tokenizing import TextEncoder
from pricedock.llm.word_cache import WordCache
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    EDGE_CASE_ROWS_DEDUPLICATED,
    EDGE_CASE_TEXTS,
    create_documents_df,
)

RUNS = st.lists(st.tuples(st.integers(0, 32), st.integers(0, 600)), max_size=6)


@pytest.fixture(scope="module")
def tokenizer(encoder) -> Tokenizer:
    return Tokenizer.from_str(encoder.definition)


@settings(max_examples=200)
@given(
    st.lists(
        st.text() | st.text(" \t\n\x0b\x1c\x85'sltLJÿÉ,!Σ́e1.<|>"),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    ids, lengths = encoder.encode(pa.array(texts))
    assert ids.tolist() == sum(expected, []) and lengths.tolist() == list(
        map(len, expected)
    )


def test_preserves_case_when_it_affects_token_ids(encoder, tokenizer):
    assert tokenizing._load_tokenizer(encoder.definition).is_wordwise
    for text in ["J\u030c j\u030c", "<|ENDOFTEXT|> <|endoftext|>", "a.'s A'S"]:
        assert (
            encoder.encode(pa.array([text]))[0][:-1].tolist()
            == tokenizer.encode(text).ids
        )


@pytest.mark.parametrize(("max_words", "n_computed"), [(100, 4), (3, 5)])
def test_word_is_recomputed_only_when_cache_is_full(max_words, n_computed):
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or pc.utf8_upper(words), max_words
    )
    for words in (["one", "twö", ""], ["twö", "six"], ["six", "one"], []):
        assert cache(pa.array(words, pa.string())).to_pylist() == [
            w.upper() for w in words
        ]
    assert len(cache_misses) == n_computed


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    encoder = TextEncoder("byte_bpe_50k.json", end_id=50256)
    text = "two  spaces\n\nand lines"
    expected = Tokenizer.from_str(encoder.definition).encode(text).ids
    assert encoder.encode(pa.array([text, ""]))[0].tolist() == [*expected, 50256, 50256]


@settings(max_examples=150)
@given(RUNS, st.sampled_from([None, 0, 1, 1023, 2**32 - 1]))
def test_simple8b_round_trips_in_full_and_by_block(runs, escape):
    rng = np.random.default_rng(0)
    ids = np.concatenate([rng.integers(0, 1 << bits, n) for bits, n in [(0, 0), *runs]])
    encoded = Coded.of(ids, escape)
    assert encoded.decode().tolist() == ids.tolist()
    for block, start in enumerate(range(0, len(ids), BLOCK_IDS)):
        assert (
            encoded.decode(block, block + 1).tolist()
            == ids[start : start + BLOCK_IDS].tolist()
        )


def test_simple8b_words_match_published_bit_layout():
    encoded = Coded.of(
        np.array([0] * 240 + [1, 2, 32767, 4] + [2**32 - 1]), escape=2**40
    )
    second_word = 12 << 60 | 4 << 45 | 32767 << 30 | 2 << 15 | 1
    assert encoded.words.tolist() == [0, second_word, 15 << 60 | 2**32 - 1]
    assert encoded.offsets.tolist() == [0, 3, 3]


def test_escaping_rare_large_ids_reduces_encoded_size():
    ids = np.where(np.arange(5000) % 9, 1000, 3_000_000)
    encoded = Coded.of(ids)
    assert encoded.escape == 1023 and len(encoded.words) < 0.9 * len(
        Coded.of(ids, 2**40).words
    )


def test_files_round_trip_in_document_order(
    spark, configure, encoder, tokenizer, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    short_texts = [f"document number {i}" for i in range(100)]
    texts = {
        1000 - 7 * n: text
        for n, text in enumerate([*EDGE_CASE_TEXTS, *[LONG_TEXT] * 5, *short_texts])
    }
    documents_df = create_documents_df(
        spark, [*texts.items(), *EDGE_CASE_ROWS], "part", "start"
    )

    write_token_files(documents_df, str(tmp_path), encoder)

    doc_ids, ordered_texts = zip(*sorted((texts | EDGE_CASE_ROWS_DEDUPLICATED).items()))
    ids_by_text = {
        text: [*tokenizer.encode(text or "").ids, 2] for text in set(ordered_texts)
    }
    ids = [np.array(ids_by_text[text], "<u4") for text in ordered_texts]
    expected = zip(
        doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), map(bytes, ids)
    )
    assert_same_rows(read_token_files(spark, str(tmp_path)), expected)
    files = sorted(tmp_path.glob("frames/*.parquet"))
    frames = [
        frame for file in files for frame in pq.read_table(file)["doc_ids"].to_pylist()
    ]
    assert len(frames) > len(files) > 1 and sum(frames, []) == list(doc_ids)


def test_empty_input_writes_empty_token_stream(spark, encoder, tmp_path):
    write_token_files(create_documents_df(spark, []), str(tmp_path), encoder)
    assert read_token_files(spark, str(tmp_path)).collect() == []
