"""Quality filters for repetition within a document, based on Rae et al. (2021)."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    ROLLING_BASE,
    Words,
    spans_to_mask,
    is_first_occurrence,
    lengths_to_offsets,
    pack,
    mix64,
    make_struct_array,
    segment_sum,
    unpack,
)
from tillhouse.llm.corpus import map_texts

SYMBOLS = b"#*$%&|<>"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Published thresholds, as a fraction of a text's characters, keyed by n-gram length.
_TOP_NGRAM_LIMITS = {2: 0.20, 3: 0.18, 4: 0.16}
_DUPLICATE_NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for rejecting a text.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them in
    repeated windows of ``window_words`` words. The other thresholds are fractions of word characters.
    They count only occurrences after the first: of the highest-coverage n-gram for ``top_ngram``, of all
    n-grams for ``duplicate_ngram``, and of lines for ``duplicate_lines``.
    """

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    duplicate_lines: float = 0.20
    top_ngram: Mapping[int, float] = field(default_factory=_TOP_NGRAM_LIMITS.copy)
    duplicate_ngram: Mapping[int, float] = field(
        default_factory=_DUPLICATE_NGRAM_LIMITS.copy
    )

    def limits(self) -> dict[str, float]:
        """Return the threshold for each character fraction, keyed by output field name."""
        return {
            "dup_line_share": self.duplicate_lines,
            **{f"top_{n}gram_share": limit for n, limit in self.top_ngram.items()},
            **{
                f"dup_{n}gram_share": limit for n, limit in self.duplicate_ngram.items()
            },
        }


class _RepeatedNgrams(NamedTuple):
    """Occurrences of n-grams that appear at least twice in the same text."""

    n: int
    starts: np.ndarray
    is_later: np.ndarray
    copies: np.ndarray


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules | None = None, output: str = "repetition"
) -> DataFrame:
    """Add each text's repetition metrics and whether it passes ``rules``, without a shuffle.

    ``output`` contains ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words in repeated windows, including
    the first occurrence), ``base_failed``, ``kept``, and one character fraction per threshold in the rules.

    Null or empty text has all-zero metrics and fails the length check. A fraction equal to its threshold passes.
    Rows are evaluated independently, so IDs, duplicate rows and other columns do not affect the result.
    """
    rules = rules or RepetitionRules()
    fields = [f"{name} bigint" for name in COUNT_COLUMNS] + [
        "base_failed boolean",
        "kept boolean",
    ]
    fields += [f"{name} double" for name in rules.limits()]
    return docs.withColumn(
        output, map_texts(partial(_compute_metrics, rules=rules), ", ".join(fields))
    )


def _compute_metrics(texts: pa.Array, rules: RepetitionRules) -> pa.StructArray:
    words = Words(texts)
    word_ids, vocabulary = words.encoded()
    vocab_bytes, vocab_offsets = unpack(vocabulary)
    char_counts = segment_sum((vocab_bytes & 0xC0) != 0x80, vocab_offsets)[word_ids]
    symbol_counts = segment_sum(np.isin(vocab_bytes, list(SYMBOLS)), vocab_offsets)[
        word_ids
    ]

    def count_span_chars(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return segment_sum(
            char_counts * spans_to_mask(starts, ends, len(words)), words.offsets
        )

    line_starts, line_ends = _find_duplicate_lines(words)
    repeated_chars = {"dup_line_share": count_span_chars(line_starts, line_ends)}
    for repeats in _iter_repeated_ngrams(
        words,
        word_ids,
        max([rules.window_words, *rules.top_ngram, *rules.duplicate_ngram]),
    ):
        n = repeats.n
        duplicate_starts = repeats.starts[repeats.is_later]
        if n == rules.window_words:
            repeat_words = segment_sum(
                spans_to_mask(repeats.starts, repeats.starts + n, len(words)),
                words.offsets,
            )
        if n in rules.top_ngram:
            repeated_chars[f"top_{n}gram_share"] = _count_top_ngram_chars(
                repeats, words, char_counts
            )
        if n in rules.duplicate_ngram:
            repeated_chars[f"dup_{n}gram_share"] = count_span_chars(
                duplicate_starts, duplicate_starts + n
            )

    word_chars = segment_sum(char_counts, words.offsets)
    fractions = {
        name: np.minimum(repeated_chars[name] / np.maximum(word_chars, 1), 1)
        for name in rules.limits()
    }
    base_failed = (words.counts < rules.min_words) | (
        100 * repeat_words > rules.max_repeat_percent * words.counts
    )
    too_repetitive = np.any(
        [fractions[name] > limit for name, limit in rules.limits().items()], axis=0
    )
    return make_struct_array(
        n_words=words.counts,
        word_chars=word_chars,
        n_symbols=segment_sum(symbol_counts, words.offsets),
        n_dup_lines=np.bincount(words.owners[line_starts], minlength=len(texts)),
        n_repeat_words=repeat_words,
        base_failed=base_failed,
        kept=~base_failed & ~too_repetitive,
        **fractions,
    )


def _iter_repeated_ngrams(
    words: Words, word_ids: np.ndarray, max_n: int
) -> Iterator[_RepeatedNgrams]:
    """Yield the repeated n-grams for each length from 1 to ``max_n``.

    Each rolling hash is seeded with its text's index and extended by one word per iteration. An n-gram can
    only repeat if its first n - 1 words do, so each iteration narrows the candidate positions.
    """
    word_hashes = mix64(word_ids)
    starts = np.arange(len(words))
    hashes = mix64(~words.owners)
    text_ends = words.offsets[1:][words.owners]
    for n in range(1, max_n + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * ROLLING_BASE + word_hashes[starts + n - 1]
        codes = pc.dictionary_encode(pa.array(hashes)).indices.to_numpy()
        duplicate_counts = np.bincount(codes)[codes] - 1
        is_repeated = duplicate_counts > 0
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield _RepeatedNgrams(
            n,
            starts,
            ~is_first_occurrence(codes)[is_repeated],
            duplicate_counts[is_repeated],
        )


def _count_top_ngram_chars(
    repeats: _RepeatedNgrams, words: Words, char_counts: np.ndarray
) -> np.ndarray:
    char_offsets = lengths_to_offsets(char_counts)
    ngram_chars = (
        char_offsets[repeats.starts + repeats.n] - char_offsets[repeats.starts]
    )
    max_chars = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_chars, words.owners[repeats.starts], repeats.copies * ngram_chars)
    return max_chars


def _find_duplicate_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the word spans of lines that duplicate an earlier line in the same text."""
    offsets = words.line_offsets()
    codes = pc.dictionary_encode(pack(words.data, offsets)).indices.to_numpy()
    first_words = np.searchsorted(words.starts, offsets)
    nonblank_lines = np.flatnonzero(np.diff(first_words))
    _, first_occurrences = np.unique(
        words.owners[first_words[nonblank_lines]] * len(codes) + codes[nonblank_lines],
        return_index=True,
    )
    duplicate_lines = np.delete(nonblank_lines, first_occurrences)
    return first_words[duplicate_lines], first_words[duplicate_lines + 1]
