"""NumPy and Arrow helpers for processing batches of text within a Spark task.

Variable-length lists are stored flattened: list i spans ``offsets[i]`` to ``offsets[i + 1]``.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 21
ROLLING_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE, _TAB, _NEWLINE, _CARRIAGE_RETURN = b" \t\n\r"


def to_binary_array(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Convert texts to a single array of UTF-8 byte strings, replacing nulls with empty strings."""
    combined = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    return combined.cast(pa.large_binary()).fill_null(b"")


def to_string_array(values: pa.Array) -> pa.Array:
    """Convert a binary array to a string array. The input must be valid UTF-8."""
    return values.view(pa.large_string()).cast(pa.string())


def lower_ascii(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # Arrow's ascii_lower misreads arrays whose offsets do not start at zero, such as a slice that has been cast.
    data, offsets = unpack(texts)
    return pack(np.frombuffer(data.tobytes().lower(), np.uint8), offsets)


def unpack(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets of each text."""
    values = to_binary_array(texts)
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each list in ``values`` into one element of a binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a feature matrix as a byte string of float16 values."""
    return pack(
        matrix.astype("<f2").ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).cast(pa.binary())


def unpack_rows(rows: pa.Array | pa.ChunkedArray, num_features: int) -> np.ndarray:
    """Deserialize the output of ``pack_rows`` into a float64 matrix."""
    return (
        unpack(rows)[0].view("<f2").reshape(len(rows), num_features).astype(np.float64)
    )


def cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract the bytes of each span of ``data``. Spans may overlap."""
    raw = data.tobytes()
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    return pa.array([raw[start:end] for start, end in spans], pa.large_binary())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + lengths[i])`` for every i."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans."""
    return np.diff(lengths_to_offsets(values)[offsets])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Mark each dictionary code's first occurrence. Arrow assigns codes in order, so new ones raise the running max."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort spans and merge those that overlap. Spans that are only adjacent are not merged."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] >= max_ends[:-1]
    return starts[is_run_start], max_ends[np.roll(is_run_start, -1)]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any span."""
    starts, ends = merge_spans(starts[starts < ends], ends[starts < ends])
    deltas = np.zeros(size + 1, np.int8)
    deltas[starts] += 1
    deltas[ends] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int8).view(bool)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that distributes integers uniformly over 64 bits."""
    mixed = values.astype(np.uint64) + ROLLING_BASE
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def hash_each(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each byte string."""
    data, offsets = unpack(values)
    return hash_spans(data, offsets[:-1], offsets[1:])


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute the XXH64 hash of each byte span."""
    raw = data.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    return np.array([hash_fn(raw[start:end], seed) for start, end in spans], np.uint64)


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices containing about ``target_bytes`` of text each, to bound task memory usage."""
    _, offsets = unpack(texts)
    cumulative_sizes = offsets + np.arange(len(offsets))
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_sizes, cumulative_sizes[start] + target_bytes, "right"
                )
            )
            - 1,
        )
        yield slice(start, end)
        start = end


def sliced(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying ``iter_slices`` to its ``text`` column."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in iter_slices(batch["text"], target_bytes)
        )
        release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. Spark keeps idle Python workers, which would otherwise retain it across jobs."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def fold(
    tables: Iterable[pa.Table],
    combine_fn: Callable[[pa.Table], pa.Table],
    flush_threshold: int,
) -> Iterator[pa.Table]:
    """Aggregate tables incrementally, yielding the partial result whenever it exceeds ``flush_threshold`` rows."""
    buffered: list[pa.Table] = []
    for table in tables:
        buffered.append(table)
        if sum(map(len, buffered)) > 2 * flush_threshold:
            buffered = [combine_fn(pa.concat_tables(buffered))]
            if len(buffered[0]) > flush_threshold:
                yield buffered.pop()
    if buffered:
        yield combine_fn(pa.concat_tables(buffered))


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.record_batch(fields).to_struct_array()


class SpanRemoval:
    """Spans to remove from the lists defined by ``offsets``, merged into maximal runs. Spans must not cross lists."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray):
        starts, ends = merge_spans(starts, ends)
        parent_indices = np.searchsorted(offsets, starts, "right") - 1
        is_run_start = changes(parent_indices) | (starts > np.roll(ends, 1))
        self._starts = starts[is_run_start]
        self._ends = ends[np.roll(is_run_start, -1)]
        self._owners = parent_indices[is_run_start]
        self._offsets, self._run_offsets = offsets, np.searchsorted(
            self._starts, offsets
        )

    def sizes(self) -> np.ndarray:
        """Return the number of elements removed from each list."""
        return segment_sum(self._ends - self._starts, self._run_offsets)

    def spans(self) -> pa.ListArray:
        """Return each list's removed runs, with ``start`` and ``end`` relative to that list."""
        base_offsets = self._offsets[self._owners]
        runs = make_struct_array(
            start=self._starts - base_offsets, end=self._ends - base_offsets
        )
        return pa.ListArray.from_arrays(self._run_offsets, runs)

    def rest(self, data: np.ndarray) -> pa.Array:
        """Return the bytes of each list with the spans removed."""
        remaining = data[~spans_to_mask(self._starts, self._ends, len(data))]
        return pack(
            remaining, lengths_to_offsets(np.diff(self._offsets) - self.sizes())
        )


class Words:
    """A batch of texts tokenized into words on ASCII whitespace (space and U+0009 to U+000D).

    ``data`` holds the concatenated texts, each followed by a newline. ``starts`` and ``ends`` are the byte
    offsets of each word in ``data``, and ``offsets`` delimits the words of each text.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
        self.data, text_offsets = unpack(
            pc.binary_join_element_wise(to_binary_array(texts), empty, newline)
        )
        self._inside = (self.data != _SPACE) & (
            (self.data < _TAB) | (self.data > _CARRIAGE_RETURN)
        )
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_parent_indices(self.offsets)

    def line_offsets(self) -> np.ndarray:
        """Return the line offsets in ``data``. Each line includes its trailing newline."""
        return np.concatenate([[0], np.flatnonzero(self.data == _NEWLINE) + 1])

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the dictionary of distinct words."""
        dictionary_array = pc.dictionary_encode(
            pack(self.data[self._inside], lengths_to_offsets(self.ends - self.starts))
        )
        return dictionary_array.indices.to_numpy(), dictionary_array.dictionary

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes and offsets of all words, with whitespace normalized to one space after each."""
        data = self.data.copy()
        keep_mask = self._inside.copy()
        data[self.ends], keep_mask[self.ends] = _SPACE, True
        return data[keep_mask], lengths_to_offsets(self.ends - self.starts + 1)
