"""Exact substring deduplication using suffix arrays and longest previous factors.

Among suffixes that start earlier in the corpus, a suffix shares its longest prefix with one of its nearest
neighbours in suffix order: the previous or next smaller position (Crochemore and Ilie, 2008).
The suffix array is built in buckets. Each holds all suffixes that could share a prefix of the minimum
length and is sorted only to that depth. Longer repeats are found as chains of such factors.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm import arrays
from tillhouse.llm.anchors import (
    Segments,
    find_repeated_spans,
    find_runs,
    sliding_minimum,
    enumerate_windows,
)
from tillhouse.llm.arrays import ROLLING_BASE
from tillhouse.llm.blocks import Block, Blocks

_RESULT_SCHEMA = "n_bytes bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
_MAX_RANK = np.iinfo(np.int64).max
_WINDOWS_PER_STEP = 1 << 15


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 50, output: str = "copies"
) -> DataFrame:
    """Add a column with each text stripped of ``min_bytes``-byte substrings found in a document with a smaller ID.

    The first document keeps its copy. Matches are found in the original input and never cross document boundaries.
    ``output`` contains ``n_bytes``, ``n_removed``, the maximal removed ``spans`` (zero-based, end-exclusive) and
    the remaining bytes as ``kept``. Removing a span may split a multi-byte character.

    Null text is treated as empty. Rows with the same ID, including duplicate rows, are not deduplicated
    against each other. A null ID is treated as the largest possible ID.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    blocks = Blocks.of(docs)
    return blocks.apply_spans(
        find_repeated_spans(blocks, PreviousFactorMatcher(min_bytes)),
        _remove_spans,
        _RESULT_SCHEMA,
        output,
    )


def build_suffix_array(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return the indices that sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Each pass sorts the groups that are still tied by their next bytes.
    """
    byte_keys = _build_uint64_sort_keys(data)
    order = np.arange(len(starts))
    tied = np.arange(len(starts))
    groups = np.zeros(len(starts), np.uint64)
    sorted_depth = 0
    while sorted_depth < depth and len(tied):
        width = min(depth - sorted_depth, (63 - int(groups[-1]).bit_length()) // 8)
        keys = (
            groups << 8 * width
            | byte_keys[starts[order[tied]] + sorted_depth] >> 64 - 8 * width
        )
        key_order = np.argsort(keys, kind="stable" if sorted_depth > 16 else None)
        order[tied] = order[tied[key_order]]
        is_group_start = arrays.changes(keys[key_order])
        still_tied = ~(is_group_start & np.roll(is_group_start, -1))
        tied = tied[still_tied]
        groups = np.cumsum(is_group_start[still_tied], dtype=np.uint64)
        sorted_depth = sorted_depth + width
    return order


def find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest preceding smaller value for each position, or -1 if there is none.

    Each search ascends a min segment tree until a left sibling holds a smaller value, then descends into it.
    """
    levels = [values]
    while len(levels[-1]) > 1:
        levels.append(np.minimum(levels[-1][:-1:2], levels[-1][1::2]))
    nearest = np.full(len(values), -1)
    unresolved = np.arange(len(values))
    for height, minima in enumerate(levels):
        nodes = (unresolved >> height) - 1
        query_values = values[unresolved]
        found = (nodes & 1 == 0) & (minima[nodes] < query_values)
        nodes = nodes[found]
        query_values = query_values[found]
        for child_minima in reversed(levels[:height]):
            nodes = 2 * nodes + (child_minima[2 * nodes + 1] < query_values)
        nearest[unresolved[found]], unresolved = nodes, unresolved[~found]
    return nearest


def compute_longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, ranks: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length with any suffix of smaller rank, capped at ``depth``."""
    byte_keys = _build_uint64_sort_keys(data)
    order = build_suffix_array(data, starts, depth)
    factor_lengths = np.zeros(len(starts), np.int64)
    for scan_order in (order, order[::-1]):
        positions = starts[scan_order]
        nearest = find_previous_smaller(ranks[scan_order])
        rows = np.flatnonzero(nearest >= 0)
        prefix_lengths = _compute_common_prefix_lengths(
            byte_keys, positions[rows], positions[nearest[rows]], depth
        )
        factor_lengths[scan_order[rows]] = np.maximum(
            factor_lengths[scan_order[rows]], prefix_lengths
        )
    return factor_lengths


@dataclass(frozen=True)
class PreviousFactorMatcher:
    """Byte-level ``Matcher``. A segment's ``detail`` is its document ID, which determines its rank in the corpus."""

    window: int

    def segments(self, block: Block) -> Segments:
        data, offsets = arrays.unpack(block.texts)
        crosses_boundary = arrays.spans_to_mask(
            np.maximum(offsets[1:] - self.window + 1, offsets[:-1]),
            offsets[1:],
            len(data),
        )
        seed_bytes = self.window // 16 * 8 or (self.window + 1) // 2
        chunks = []
        for chunk_start in range(0, len(data) + 1, _WINDOWS_PER_STEP):
            seed_hashes = _compute_seed_hashes(
                data[chunk_start : chunk_start + _WINDOWS_PER_STEP + self.window - 1],
                seed_bytes,
            )
            minimizers = sliding_minimum(seed_hashes, self.window - seed_bytes + 1)
            first_idx, last_idx = find_runs(
                minimizers,
                ~crosses_boundary[chunk_start : chunk_start + len(minimizers)],
            )
            chunks.append(
                (
                    chunk_start + first_idx,
                    chunk_start + last_idx + self.window,
                    minimizers[first_idx],
                )
            )
        starts, ends, anchors = map(np.concatenate, zip(*chunks, strict=True))
        ranks = block.rows["doc_id"].cast(pa.int64()).fill_null(_MAX_RANK).to_numpy()
        return Segments(
            starts,
            ends,
            anchors,
            np.repeat(ranks, np.diff(np.searchsorted(starts, offsets))),
        )

    def cut(self, texts: pa.Array, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return arrays.cut(arrays.unpack(texts)[0], starts, ends)

    def detail_after(self, details: np.ndarray, skipped: np.ndarray) -> np.ndarray:
        return details

    def copies(
        self, segments: pa.Table, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        ranks = segments["detail"].to_numpy()
        min_ranks = np.full(len(codes), _MAX_RANK)
        np.minimum.at(min_ranks, codes, ranks)
        return ranks > min_ranks[codes], ranks == min_ranks[codes]

    def match(self, segments: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = arrays.unpack(segments["text"])
        rows, _, window_starts = enumerate_windows(segments, self.window)
        factor_lengths = compute_longest_previous_factors(
            data, window_starts, segments["detail"].to_numpy()[rows], self.window
        )
        duplicate_starts = window_starts[factor_lengths >= self.window]
        starts, ends = arrays.merge_spans(
            duplicate_starts, duplicate_starts + self.window
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        return rows, starts - offsets[rows], ends - offsets[rows]


def _build_uint64_sort_keys(data: np.ndarray) -> np.ndarray:
    """Pack the eight bytes starting at each position into a uint64 that preserves their lexicographic order."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def _compute_seed_hashes(data: np.ndarray, seed_bytes: int) -> np.ndarray:
    n_seeds = max(0, len(data) - seed_bytes + 1)
    byte_keys = _build_uint64_sort_keys(data)
    hashes = np.zeros(n_seeds, np.uint64)
    for offset in range(0, seed_bytes, 8):
        hashes ^= hashes >> 29
        hashes += byte_keys[offset : offset + n_seeds] >> 8 * max(
            0, offset + 8 - seed_bytes
        )
        hashes *= ROLLING_BASE
    return hashes


def _compute_common_prefix_lengths(
    byte_keys: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray, depth: int
) -> np.ndarray:
    lengths = np.full(len(left_starts), depth)
    rows = np.arange(len(left_starts))
    byte_bounds = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)
    for offset in range(0, depth, 8):
        diff_bits = byte_keys[offset:][left_starts] ^ byte_keys[offset:][right_starts]
        differs = diff_bits != 0
        lengths[rows[differs]] = (
            offset + 8 - np.searchsorted(byte_bounds, diff_bits[differs], "right")
        )
        rows = rows[~differs]
        left_starts = left_starts[~differs]
        right_starts = right_starts[~differs]
    return np.minimum(lengths, depth)


def _remove_spans(
    texts: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> pa.StructArray:
    data, offsets = arrays.unpack(texts)
    removal = arrays.SpanRemoval(starts, ends, offsets)
    return arrays.make_struct_array(
        n_bytes=np.diff(offsets),
        n_removed=removal.sizes(),
        spans=removal.spans(),
        kept=removal.rest(data).cast(pa.binary()),
    )
