"""Detect candidate duplicates among 64-bit hashes with a pair of Bloom filters.

Each hash sets four bits in one 64-bit cell of the once-seen filter. Bits that were already set are also
set in the twice-seen filter, which therefore matches every duplicate hash, with few false positives.
Filter pairs merge by the same rule, so each task builds its own and Spark merges them by cell range.
A pair is stored as a sparse table of non-empty cells; no process ever holds the full once-seen filter.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.frames import extend, aggregate_by
from tillhouse.llm.arrays import changes, fold
from tillhouse.llm.corpus import store
from tillhouse.operators.keyed import join_salted

_HASHES_PER_CELL = 4
_CELLS_PER_SHARD = 1 << 16
_CELLS_PER_TASK = 1 << 20
_LANES = range(4)
_FILTER_PAIR_SCHEMA = "cell bigint, once bigint, twice bigint"


@dataclass(frozen=True)
class TwiceSeen:
    """A checkpointed twice-seen filter of size ``cells``. ``filled`` holds ``(cell, twice)`` for cells that can match."""

    filled: DataFrame
    cells: int

    @classmethod
    def of(cls, hashes_df: DataFrame, expected_count: int) -> "TwiceSeen":
        """Build a filter from the ``hash`` column, sized for ``expected_count`` values at 16 or more bits each."""
        num_cells = _compute_cell_count(expected_count)

        def build_partial_filters(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            batch_pairs = (
                _build_filter_pair(batch["hash"].to_numpy(), num_cells)
                for batch in batches
            )
            for pair in fold(batch_pairs, _merge_filter_pairs, _CELLS_PER_TASK):
                yield from pair.to_batches()

        def merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for pair in fold(
                map(pa.table, batches), _merge_filter_pairs, _CELLS_PER_SHARD
            ):
                yield from pair.to_batches()

        pairs_df = hashes_df.select("hash").mapInArrow(
            build_partial_filters, _FILTER_PAIR_SCHEMA
        )
        merged_df = pairs_df.groupBy(
            pairs_df.cell.bitwiseAND(-_CELLS_PER_SHARD).alias("shard")
        ).applyInArrow(merge_shard, _FILTER_PAIR_SCHEMA)
        can_match = " AND ".join(
            f"shiftrightunsigned(twice, {16 * lane}) & 65535 != 0" for lane in _LANES
        )
        return cls(
            store(merged_df.filter(can_match).select("cell", "twice")), num_cells
        )

    def folded(self, max_bytes: int) -> np.ndarray | None:
        """Fold the filter as far as its occupancy allows into an array for ``may_repeat``; None if over ``max_bytes``."""
        num_cells = min(self.cells, _compute_cell_count(4 * self.filled.count()))
        if 8 * num_cells > max_bytes:
            return None
        folded_cells = aggregate_by(
            self.filled, f"cell & {num_cells - 1} AS cell", twice="bit_or(twice)"
        ).toArrow()
        bits = np.zeros(num_cells, np.int64)
        bits[folded_cells["cell"].to_numpy()] = folded_cells["twice"].to_numpy()
        return bits

    def suspects(self, df: DataFrame, salt_expr: str) -> DataFrame:
        """Return rows whose ``hash`` may be duplicated, using a salted join for filters too large to broadcast."""
        keyed_df = extend(df, cell=f"shiftright(hash, 16) & {self.cells - 1}")
        bit_conditions = (
            f"getbit(twice, {16 * lane} + CAST(shiftright(hash, {4 * lane}) & 15 AS int)) = 1"
            for lane in _LANES
        )
        return (
            join_salted(keyed_df, self.filled, ["cell"], salt_expr)
            .filter(" AND ".join(bit_conditions))
            .select(*df.columns)
        )


def may_repeat(hashes: np.ndarray, folded_filter: np.ndarray) -> np.ndarray:
    """Return a mask marking the hashes whose bits are all set in a folded twice-seen filter."""
    bit_masks = _get_bit_masks(hashes)
    return (
        folded_filter[_get_cell_indices(hashes, len(folded_filter))] & bit_masks
        == bit_masks
    )


def _compute_cell_count(num_hashes: int) -> int:
    return 1 << math.ceil(math.log2(max(1, num_hashes / _HASHES_PER_CELL)))


def _get_cell_indices(hashes: np.ndarray, num_cells: int) -> np.ndarray:
    return (hashes >> 16) & (num_cells - 1)


def _get_bit_masks(hashes: np.ndarray) -> np.ndarray:
    """Return a bitmask per hash, with one bit set in each 16-bit lane of a cell."""
    return np.bitwise_or.reduce(
        [np.int64(1) << (16 * lane + (hashes >> 4 * lane & 15)) for lane in _LANES]
    )


def _build_filter_pair(hashes: np.ndarray, num_cells: int) -> pa.Table:
    return pa.table(
        {
            "cell": _get_cell_indices(hashes, num_cells),
            "once": _get_bit_masks(hashes),
            "twice": np.zeros_like(hashes),
        }
    )


def _merge_filter_pairs(pairs: pa.Table) -> pa.Table:
    """Reduce to one row per cell by merging adjacent rows pairwise, halving each cell's row count per iteration."""
    order = np.argsort(pairs["cell"].to_numpy())
    cell, once, twice = (
        pairs[name].to_numpy()[order] for name in ("cell", "once", "twice")
    )
    while not (is_run_start := changes(cell)).all():
        row_indices = np.arange(len(cell))
        keep_mask = (
            row_indices - np.maximum.accumulate(row_indices * is_run_start)
        ) % 2 == 0
        merge_indices = row_indices[~keep_mask]
        twice[merge_indices - 1] |= (
            twice[merge_indices] | once[merge_indices - 1] & once[merge_indices]
        )
        once[merge_indices - 1] |= once[merge_indices]
        cell = cell[keep_mask]
        once = once[keep_mask]
        twice = twice[keep_mask]
    return pa.table({"cell": cell, "once": once, "twice": twice})
