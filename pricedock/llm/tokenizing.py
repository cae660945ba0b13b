"""Encode text as token ids using a ``tokenizers`` definition file."""

import os
import re
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pricedock.llm.arrays import flatten_list_array, to_list_array, lengths_to_offsets
from pricedock.llm.word_cache import WordCache

_ID_LIST_TYPE = pa.list_(pa.uint32())
_WORDS_PER_CALL = 2_000
_LETTER_PUNCTUATION_PATTERN = "([A-Za-z])([!#$%&)*,.:;?])"
# A letter and a combining mark may compose into one character in lowercase but not in uppercase.
_UPPERCASE_ACCENT_PATTERN = r"[A-Z]\pM"
# Detects whether a tokenizer ignores case and ASCII whitespace, and splits off punctuation.
_PROBE_TEXT = " It's 12  o'clock,\tÉmile -\n- \u0301x\r\n(3 4)\x0b'll\x0c. . New YORK, of the etc.?! "


class TextEncoder:
    """Encodes full texts without special tokens, and appends ``end_id`` to each.

    The tokenizer file is read on the driver and serialized with the tasks. A relative ``path`` is
    resolved against ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, path: str, end_id: int, folder: str | None = None):
        folder = os.environ.get("TOKENIZER_DIR", "") if folder is None else folder
        self.definition = Path(folder, path).read_text("utf-8")
        self.end_id = end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids (little-endian uint32) and the token count per text."""
        ids, lengths = _load_tokenizer(self.definition).encode(texts)
        return (
            np.insert(ids, lengths_to_offsets(lengths)[1:], self.end_id).astype("<u4"),
            lengths + 1,
        )


def ids_to_binary_array(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Wrap token ids in a zero-copy Arrow binary array with one value per sequence."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * ids.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(ids)]
    )


class _CachingTokenizer:
    """Caches token ids per word when the tokenizer encodes each word independently.

    ``Word``, ``word,`` and ``word.`` then share one cache entry.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.remembered = WordCache(self._ids_of_words)
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        added_token_patterns = (f"(?i:{re.escape(token)})" for token in added_tokens)
        self.case_matters = "|".join([_UPPERCASE_ACCENT_PATTERN, *added_token_patterns])
        probe = " ".join([_PROBE_TEXT, *added_tokens])
        self.is_wordwise = self._by_words(pa.array([probe]))[
            0
        ].tolist() == self._ids_of(probe)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.is_wordwise:
            return self._by_words(texts.cast(pa.string()))
        ids, lengths = flatten_list_array(
            pa.array(map(self._ids_of, texts.to_pylist()), _ID_LIST_TYPE)
        )
        return ids, lengths.astype(np.int64)

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        is_case_sensitive = pc.match_substring_regex(texts, self.case_matters)
        texts = pc.if_else(is_case_sensitive, texts, pc.ascii_lower(texts))
        texts = pc.replace_substring_regex(texts, _LETTER_PUNCTUATION_PATTERN, r"\1 \2")
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids, token_counts = flatten_list_array(
            self.remembered(words.dictionary).take(words.indices)
        )
        return ids, np.diff(
            lengths_to_offsets(token_counts)[word_lists.offsets.to_numpy()]
        )

    def _ids_of(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], _ID_LIST_TYPE)]
        for batch in batched(words.to_pylist(), _WORDS_PER_CALL):
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            chunks.append(to_list_array(np.array(encoding.ids, np.uint32), lengths))
        return pa.concat_arrays(chunks)


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> _CachingTokenizer:
    return _CachingTokenizer(definition)
