"""Tokenize texts with a pretrained tokenizer from the ``tokenizers`` library."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    Words,
    to_binary_array,
    to_string_array,
    pack,
    iter_slices,
    unpack,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
_MAX_CACHED_WORDS = 1_500_000
_BYTES_PER_CALL = 1 << 16


class Encoder:
    """Text encoder that reads a tokenizer file on the driver and broadcasts it to the executors.

    ``path`` defaults to the word-level vocabulary in ``TOKENIZER_DIR``. Set ``by_word`` if the tokenizer
    drops whitespace and never merges across it, like the default one. Each worker then caches the token
    ids of each distinct word, which gives the same result many times faster.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, by_word: bool | None = None
    ):
        self._by_word = path is None if by_word is None else by_word
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"name a tokenizer file, or set TOKENIZER_DIR to the folder of {WORD_TOKENIZER_FILE}"
            )
        tokenizer_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER_FILE)
        )
        self._shared = spark.sparkContext.broadcast(
            {"definition": tokenizer_path.read_text(encoding="utf-8")}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. No special tokens are added."""
        # Workers reuse broadcast values across tasks, so the word cache stored here persists too.
        state = self._shared.value
        if "tokenizer" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["tokenizer"] = Tokenizer.from_str(state["definition"])
            state["words"] = _WordTokenCache(state["tokenizer"])
        if self._by_word:
            words = Words(texts)
            word_indices, unique_words = words.encoded()
            data, word_offsets = unpack(
                state["words"].ids_of(unique_words).take(word_indices)
            )
            offsets = word_offsets[words.offsets]
        else:
            data, offsets = unpack(_encode_each(state["tokenizer"], texts))
        return data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize


class _WordTokenCache:
    """Bounded cache of packed token ids per word. Eviction keeps the oldest words, which tend to be frequent."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = self._ids = pa.array([], pa.large_binary())

    def ids_of(self, unique_words: pa.Array) -> pa.Array:
        if len(self._words) > _MAX_CACHED_WORDS:
            self._words, self._ids = (
                self._words[: _MAX_CACHED_WORDS // 2],
                self._ids[: _MAX_CACHED_WORDS // 2],
            )
        query_indices = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[query_indices[query_indices >= 0]] = np.flatnonzero(
            query_indices >= 0
        )
        uncached_words = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays(
            [self._ids, _encode_each(self._tokenizer, uncached_words)]
        )
        return self._ids.take(cache_indices)


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    chunks = [pa.array([], pa.large_binary())]
    for text_slice in iter_slices(texts, _BYTES_PER_CALL):
        encodings = tokenizer.encode_batch_fast(
            to_string_array(to_binary_array(texts[text_slice])).to_pylist(),
            add_special_tokens=False,
        )
        token_ids = pa.array(
            [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
        )
        chunks.append(
            pack(
                token_ids.values.to_numpy().astype(TOKEN_ID_DTYPE),
                token_ids.offsets.to_numpy(),
            )
        )
    return pa.concat_arrays(chunks)
