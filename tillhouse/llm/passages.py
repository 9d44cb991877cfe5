"""Remove all occurrences of repeated word passages using seed-and-extend matching."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm import arrays
from tillhouse.llm.anchors import (
    Segments,
    is_duplicated,
    find_repeated_spans,
    find_runs,
    sliding_minimum,
)
from tillhouse.llm.arrays import ROLLING_BASE, Words
from tillhouse.llm.blocks import Block, Blocks

_RESULT_SCHEMA = "n_words bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, text string"
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, seed_words: int = 8, output: str = "passages"
) -> DataFrame:
    """Add a column with each text stripped of repeated passages of at least ``min_words`` words.

    Documents are joined on winnowed seeds of ``seed_words`` words; every such passage contains one.
    Each match is extended in both directions by comparing the actual words, and maximal repeats that are
    long enough are removed. This covers every occurrence in the original input, even within one document.

    The ``output`` struct contains ``n_words``, ``n_removed``, the removed ``spans`` of word positions
    (zero-based, end-exclusive) and ``text``, the remaining words joined by single spaces. Null or empty
    text has no words. Document IDs are ignored, so duplicate rows also count as repeats.
    """
    if min_words < 1 or seed_words < 1:
        raise ValueError("min_words and seed_words must be positive")
    blocks = Blocks.of(docs)
    spans = find_repeated_spans(
        blocks, SeedAndExtendMatcher(min_words, min(seed_words, min_words))
    )
    return blocks.apply_spans(spans, _remove_spans, _RESULT_SCHEMA, output)


@dataclass(frozen=True)
class SeedAndExtendMatcher:
    """Word-level ``Matcher``. A segment's ``detail`` is the word offset of its seed."""

    window: int
    seed_words: int

    def segments(self, block: Block) -> Segments:
        words = Words(block.texts)
        word_ids, vocabulary = words.encoded()
        word_hashes = arrays.hash_each(vocabulary)[word_ids]
        seed_hashes = word_hashes
        for offset in range(1, self.seed_words):
            seed_hashes = seed_hashes[:-1] * ROLLING_BASE + word_hashes[offset:]
        # Pack the position into the low 32 bits so that ties for a window's minimum go to the leftmost seed.
        keys = seed_hashes & ~_LOW_32_BITS_MASK | np.arange(
            len(seed_hashes), dtype=np.uint64
        )
        seed_positions = (
            sliding_minimum(keys, self.window - self.seed_words + 1) & _LOW_32_BITS_MASK
        ).view(np.int64)
        first_idx, last_idx = find_runs(
            seed_positions,
            words.owners[: len(seed_positions)] == words.owners[self.window - 1 :],
        )
        return Segments(
            first_idx,
            last_idx + self.window,
            seed_hashes[seed_positions[first_idx]],
            seed_positions[first_idx] - first_idx,
        )

    def cut(self, texts: pa.Array, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        data, offsets = Words(texts).spaced()
        return arrays.cut(data, offsets[starts], offsets[ends])

    def detail_after(self, details: np.ndarray, skipped: np.ndarray) -> np.ndarray:
        return details - skipped

    def copies(
        self, segments: pa.Table, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.bincount(codes)[codes] > 1, arrays.is_first_occurrence(codes)

    def match(self, segments: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Extend all seed occurrences at once, avoiding pairwise comparisons.

        Occurrences that are identical up to a given distance to the left or right share a group ID for
        that distance. Two match if they share left and right groups whose distances sum to the threshold.
        """
        words = Words(segments["text"])
        word_ids, _ = words.encoded()
        seed_offsets = segments["detail"].to_numpy()
        seed_positions = words.offsets[:-1] + seed_offsets
        max_extension = self.window - self.seed_words
        forward_groups = _extend_matches(
            np.zeros(len(seed_offsets), np.int32),
            word_ids,
            seed_positions,
            words.counts - seed_offsets,
            1,
            self.window,
        )
        right_groups = forward_groups[self.seed_words :]
        left_groups = _extend_matches(
            right_groups[0],
            word_ids,
            seed_positions - 1,
            seed_offsets,
            -1,
            max_extension,
        )
        starts = seed_offsets.copy()
        ends = np.zeros_like(seed_offsets)
        for left_extension, (left_ids, right_ids) in enumerate(
            zip(left_groups, reversed(right_groups), strict=True)
        ):
            rows = np.flatnonzero((left_ids >= 0) & (right_ids >= 0))
            rows = rows[
                is_duplicated(left_ids[rows].astype(np.int64) << 32 | right_ids[rows])
            ]
            starts[rows] = seed_offsets[rows] - left_extension
            ends[rows] = np.maximum(ends[rows], starts[rows] + self.window)
        rows = np.flatnonzero(ends)
        return rows, starts[rows], ends[rows]


def _extend_matches(
    group_ids: np.ndarray,
    word_ids: np.ndarray,
    origins: np.ndarray,
    available_words: np.ndarray,
    direction: int,
    steps: int,
) -> list[np.ndarray]:
    """Return group IDs after extending 0 to ``steps`` words from ``origins``; -1 means unmatched or out of bounds."""
    groups_by_step = [group_ids]
    for step in range(steps):
        rows = np.flatnonzero((group_ids >= 0) & (available_words > step))
        keys = (
            group_ids[rows].astype(np.int64) << 32
            | word_ids[origins[rows] + direction * step]
        )
        _, refined_ids, group_sizes = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        group_ids = np.full(len(group_ids), -1, np.int32)
        group_ids[rows] = np.where(group_sizes[refined_ids] > 1, refined_ids, -1)
        groups_by_step.append(group_ids)
    return groups_by_step


def _remove_spans(
    texts: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> pa.StructArray:
    words = Words(texts)
    data, word_offsets = words.spaced()
    removal = arrays.SpanRemoval(starts, ends, words.offsets)
    remaining_bytes = arrays.SpanRemoval(
        word_offsets[starts], word_offsets[ends], word_offsets[words.offsets]
    ).rest(data)
    return arrays.make_struct_array(
        n_words=words.counts,
        n_removed=removal.sizes(),
        spans=removal.spans(),
        text=pc.ascii_rtrim(arrays.to_string_array(remaining_bytes), " "),
    )
