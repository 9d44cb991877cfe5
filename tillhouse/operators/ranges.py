"""Point-in-range lookups implemented as an equi-join.

A join on ``number BETWEEN start AND end`` compares every row with every range. Bucketing the ranges
by the fixed-size blocks they overlap leaves only a few candidate ranges per row.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tillhouse.frames import extend, project, aggregate_by
from tillhouse.operators.keyed import left_join_skewed
from tillhouse.sinks.scratch import materialize

_BLOCK_BITS = 12
_LARGEST = 2**32 - 1


@dataclass(frozen=True)
class RangeIndex:
    """An index of inclusive ranges of unsigned 32-bit integers, in at most 2^20 blocks. Ranges may overlap."""

    blocks: DataFrame

    @classmethod
    def of(cls, ranges: DataFrame, start: str, end: str, value: str) -> "RangeIndex":
        """Build an index over ``ranges``. Lookups return the ``value`` expression of the matching range."""
        valid_ranges = ranges.filter(
            f"{start} <= {end} AND {end} >= 0 AND {start} <= {_LARGEST}"
        )
        first_block = _block(f"greatest({start}, 0)")
        last_block = _block(f"least({end}, {_LARGEST})")
        entries = extend(
            valid_ranges,
            _range=f"struct({start} AS low, {end} AS high, {value} AS value)",
        )
        bucketed = project(
            entries, "_range", _block=f"explode(sequence({first_block}, {last_block}))"
        )
        blocks = aggregate_by(
            bucketed, "_block", _ranges="sort_array(collect_list(_range), false)"
        )
        # If a range covers a whole block, ranges that start earlier can never be selected, so prune them.
        low = f"shiftleft(_block, {_BLOCK_BITS})"
        high = f"shiftleft(_block + 1, {_BLOCK_BITS}) - 1"
        covering_pos = f"array_position(transform(_ranges, range -> range.low <= {low} AND range.high >= {high}), true)"
        return cls(
            extend(
                blocks,
                _ranges=f"slice(_ranges, 1, int(coalesce(nullif({covering_pos}, 0), size(_ranges))))",
            )
        )

    def stored(self) -> "RangeIndex":
        """Return a materialized copy of the index for reuse across lookups."""
        return replace(self, blocks=materialize(self.blocks))

    def attach(
        self, df: DataFrame, lookup_key: str, alias: str, default: str = "NULL"
    ) -> DataFrame:
        """Add ``alias``: the value of the range with the highest start that contains ``lookup_key``, or ``default``."""
        joined = left_join_skewed(
            project(df, "*", _number=lookup_key),
            self.blocks,
            _block("_number"),
            "_block",
        )
        matched_value = "get(filter(_ranges, range -> _number >= range.low AND _number <= range.high), 0).value"
        return project(
            joined,
            "* EXCEPT (_number, _block, _ranges)",
            **{alias: f"coalesce({matched_value}, {default})"},
        )


def _block(number: str) -> str:
    return f"shiftright({number}, {_BLOCK_BITS})"
