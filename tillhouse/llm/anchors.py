"""Co-locate identical text windows without shuffling every window.

Winnowing (Schleimer et al., 2003) assigns each window an anchor: the minimum hash of its short
k-grams. Identical windows have the same anchor, and adjacent windows usually share one, so a text splits
into a small number of overlapping *segments*, each a run of windows with the same anchor.

1. Blocks exchange a four-byte fingerprint per anchor to find the anchors that also occur elsewhere.
2. Only segments with those anchors are extracted and bucketed by anchor.
3. A ``Matcher`` compares the actual text in each bucket, so hash collisions never affect the result.

Identical segments are deduplicated at each stage, starting before the shuffle, which reduces heavily
duplicated text to one copy per block. Buckets that remain skewed are exploded into windows and rebucketed.
Overlapping segments can be larger than the corpus in total, so buckets are matched in enough passes to
keep each shuffle under half the corpus size.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.frames import extend, aggregate_by, union
from tillhouse.llm.arrays import (
    changes,
    lengths_to_offsets,
    pack,
    concat_ranges,
    mix64,
    sliced,
    segment_sum,
    unpack,
)
from tillhouse.llm.blocks import Block, Blocks
from tillhouse.llm.corpus import compute_bucket_count, lookup, store, total

BUCKET_BYTES_SETTING = "spark.tillhouse.segmentBucketBytes"
_DEFAULT_BUCKET_BYTES = 1 << 21
_SKEW_FACTOR = 4
_MIN_BUCKETS_PER_PASS = 64
_TEXT_BYTES_PER_ANCHOR_BUCKET = 1 << 25
_SPLIT_BYTES = 1 << 18

# A segment covers the text units from start to end within a block. "detail" is matcher-specific.
# A row with null text is a resolved span, already marked for removal.
_SEGMENT_SCHEMA = (
    "block bigint, start bigint, end bigint, anchor bigint, detail bigint, text binary"
)
_SPAN_COLUMNS = ("block", "start", "end")


class Segments(NamedTuple):
    """Runs of consecutive windows that share an anchor, stored as parallel arrays."""

    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    details: np.ndarray


class Matcher(Protocol):
    """A duplicate detection strategy. ``window`` is the minimum match length in the matcher's text units."""

    window: int

    def segments(self, block: Block) -> Segments:
        """Split a block into segments that together contain each window exactly once."""

    def cut(self, texts: pa.Array, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the text of each span, given unit offsets into the concatenated ``texts``."""

    def detail_after(
        self, details: np.ndarray, skipped_units: np.ndarray
    ) -> np.ndarray:
        """Return each segment's detail value after dropping its first ``skipped_units`` units."""

    def copies(
        self, segments: pa.Table, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select the segments to remove entirely and those still to match. Equal ``codes`` mean identical text."""

    def match(self, segments: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the spans to remove as row indices into ``segments`` and segment-relative starts and ends."""


def find_repeated_spans(blocks: Blocks, matcher: Matcher) -> DataFrame:
    """Return the ``(block, start, end)`` spans that ``matcher`` marks for removal. Spans may overlap."""
    spark = blocks.stored.sparkSession
    bucket_bytes = int(spark.conf.get(BUCKET_BYTES_SETTING, str(_DEFAULT_BUCKET_BYTES)))

    def split_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, _SPLIT_BYTES):
            yield from pa.concat_tables(
                _deduplicate_segments(
                    matcher, _explode_windows(matcher, pa.table(batch))
                )
            ).to_batches()

    def match_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.Table] = []
        for batch in batches:
            buffered.append(pa.table(batch))
            if (
                sum(table.nbytes for table in buffered[1:])
                > _SKEW_FACTOR * bucket_bytes
            ):
                resolved, *buffered = _deduplicate_segments(
                    matcher, pa.concat_tables(buffered)
                )
                yield from resolved.to_batches()
        resolved, distinct = _deduplicate_segments(matcher, pa.concat_tables(buffered))
        row_indices, starts, ends = matcher.match(distinct)
        block_ids, offsets = (
            distinct[name].to_numpy()[row_indices] for name in ("block", "start")
        )
        yield from pa.concat_tables(
            [resolved, _spans(block_ids, offsets + starts, offsets + ends)]
        ).to_batches()

    text_bytes = blocks.text_bytes()
    segments_df = store(
        _find_shared_segments(
            blocks,
            matcher,
            compute_bucket_count(spark, text_bytes, _TEXT_BYTES_PER_ANCHOR_BUCKET),
        )
    )
    segment_bytes = total(segments_df, "length(text)")
    bucket_expr = (
        f"pmod(anchor, {compute_bucket_count(spark, segment_bytes, bucket_bytes)})"
    )
    pending_df = extend(segments_df.filter("text IS NOT NULL"), bucket=bucket_expr)
    bucket_sizes_df = aggregate_by(pending_df, "bucket", size="sum(length(text))")
    skewed_buckets_df = store(
        bucket_sizes_df.filter(f"size > {_SKEW_FACTOR * bucket_bytes}").select("bucket")
    )
    if not skewed_buckets_df.isEmpty():
        skewed_df, unskewed_df = (
            lookup(pending_df, skewed_buckets_df, ["bucket"], "block, start", how)
            for how in ("semi", "anti")
        )
        windows_df = store(
            extend(
                skewed_df.select(segments_df.columns).mapInArrow(
                    split_segments, _SEGMENT_SCHEMA
                ),
                anchor="xxhash64(text)",
            )
        )
        segments_df, pending_df = union(segments_df, windows_df), union(
            extend(windows_df.filter("text IS NOT NULL"), bucket=bucket_expr),
            unskewed_df,
        )
    span_dfs = [segments_df.filter("text IS NULL").select(*_SPAN_COLUMNS)]
    num_passes = math.ceil(
        segment_bytes / max(text_bytes / 2, _MIN_BUCKETS_PER_PASS * bucket_bytes)
    )
    for pass_index in range(num_passes):
        buckets = (
            pending_df.filter(f"bucket % {num_passes} = {pass_index}")
            .drop("anchor")
            .groupBy("bucket")
        )
        span_dfs.append(
            store(
                buckets.applyInArrow(match_bucket, _SEGMENT_SCHEMA).select(
                    *_SPAN_COLUMNS
                )
            )
        )
    return union(*span_dfs)


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def find_runs(
    values: np.ndarray, is_valid: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index (inclusive) of each run of equal values where ``is_valid`` is true."""
    first_indices = np.flatnonzero(changes(values) | changes(is_valid))
    last_indices = np.append(first_indices, len(values))[1:] - 1
    return first_indices[is_valid[first_indices]], last_indices[is_valid[first_indices]]


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask marking every occurrence of values that appear more than once."""
    order = np.argsort(values)
    is_run_start = changes(values[order])
    duplicate_mask = np.empty(len(values), bool)
    duplicate_mask[order] = ~(is_run_start & np.roll(is_run_start, -1))
    return duplicate_mask


def enumerate_windows(
    segments: pa.Table, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's segment row index, offset in that segment, and offset in the concatenated segments."""
    lengths = segments["end"].to_numpy() - segments["start"].to_numpy()
    counts = lengths - window_size + 1
    row_indices = np.repeat(np.arange(len(counts)), counts)
    local_offsets = concat_ranges(0, counts)
    return (
        row_indices,
        local_offsets,
        lengths_to_offsets(lengths)[row_indices] + local_offsets,
    )


def _find_shared_segments(
    blocks: Blocks, matcher: Matcher, num_buckets: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once in the corpus, along with their text."""
    fingerprint_schema = "bucket bigint, block bigint, marks binary"

    def compute_fingerprints(anchors: np.ndarray) -> np.ndarray:
        """Hash each anchor to a bucket ID (upper 32 bits) and 32 additional hash bits (lower 32 bits)."""
        return (mix64(anchors) % np.uint64(num_buckets << 32)).view(np.int64)

    def emit_fingerprints(block: Block) -> pa.Table:
        fingerprints = np.sort(compute_fingerprints(matcher.segments(block).anchors))
        fingerprints = fingerprints[changes(fingerprints)]
        bucket_starts = np.flatnonzero(changes(fingerprints >> 32))
        packed = pack(
            fingerprints.astype(np.uint32), np.append(bucket_starts, len(fingerprints))
        ).cast(pa.binary())
        return pa.table(
            {
                "bucket": fingerprints[bucket_starts] >> 32,
                "block": np.full(len(bucket_starts), block.number),
                "marks": packed,
            }
        )

    def find_shared_fingerprints(bucket_table: pa.Table) -> pa.Table:
        fingerprints, offsets = _unpack_marks(bucket_table)
        is_shared = is_duplicated(fingerprints)
        counts = segment_sum(is_shared, offsets)
        return _replace_columns(
            bucket_table,
            marks=pack(fingerprints[is_shared], lengths_to_offsets(counts)),
        ).filter(counts > 0)

    def extract_segments(block: Block, shared_table: pa.Table) -> pa.Table:
        low_bits, offsets = _unpack_marks(shared_table)
        shared_fingerprints = (
            np.repeat(shared_table["bucket"].to_numpy() << 32, np.diff(offsets))
            | low_bits
        )
        segments = matcher.segments(block)
        is_candidate = is_duplicated(
            np.concatenate(
                [compute_fingerprints(segments.anchors), shared_fingerprints]
            )
        )[: len(segments.anchors)]
        starts, ends, anchors, details = (column[is_candidate] for column in segments)
        candidates = _replace_columns(
            _spans(np.full(len(starts), block.number), starts, ends),
            anchor=mix64(anchors).view(np.int64),
            detail=details,
            text=matcher.cut(block.texts, starts, ends),
        )
        return pa.concat_tables(_deduplicate_segments(matcher, candidates))

    shared_df = store(
        blocks.scan(emit_fingerprints, fingerprint_schema)
        .groupBy("bucket")
        .applyInArrow(find_shared_fingerprints, fingerprint_schema)
    )
    return blocks.revisit(shared_df, extract_segments, _SEGMENT_SCHEMA)


def _unpack_marks(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = unpack(table["marks"])
    return data.view(np.uint32), offsets // 4


def _explode_windows(matcher: Matcher, segments: pa.Table) -> pa.Table:
    row_indices, local_offsets, global_offsets = enumerate_windows(
        segments, matcher.window
    )
    block_ids, starts, details = (
        segments[name].to_numpy()[row_indices] for name in ("block", "start", "detail")
    )
    return _replace_columns(
        _spans(
            block_ids, starts + local_offsets, starts + local_offsets + matcher.window
        ),
        detail=matcher.detail_after(details, local_offsets),
        text=matcher.cut(
            segments["text"], global_offsets, global_offsets + matcher.window
        ),
    )


def _deduplicate_segments(
    matcher: Matcher, segments: pa.Table
) -> tuple[pa.Table, pa.Table]:
    """Deduplicate identical segments, returning the spans to remove and the segments that still need matching."""
    codes = segments["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    removed, remaining = matcher.copies(segments, codes)
    resolved = _spans(
        *(segments[name].to_numpy()[removed] for name in ("block", "start", "end"))
    )
    return resolved, segments.filter(remaining)


def _spans(block_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
    null_ints = pa.nulls(len(starts), pa.int64())
    null_texts = pa.nulls(len(starts), pa.binary())
    return pa.table(
        {
            "block": block_ids,
            "start": starts,
            "end": ends,
            "anchor": null_ints,
            "detail": null_ints,
            "text": null_texts,
        }
    )


def _replace_columns(table: pa.Table, **columns: np.ndarray | pa.Array) -> pa.Table:
    return pa.table(
        {name: columns.get(name, table[name]) for name in table.column_names}
    ).cast(table.schema)
