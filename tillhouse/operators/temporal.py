"""Validity periods from change records, and point-in-time joins by log position."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import extend, project, shape, aggregate_by
from tillhouse.sinks.scratch import materialize

# A fact is compared with every version of its key up to this count. Keys with more versions are hot keys.
HOT_KEY_VERSION_THRESHOLD = 64
_VERSIONS_PER_SLICE = 8
_MAX_SLICES = 1_000_000
_MAX_POSITION = 2**63 - 1


def build_versions(
    changes: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    bucket_expr: str | None,
) -> DataFrame:
    """Build SCD Type 2 validity periods for each key's ``value_cols`` from rows with ``seq`` and ``deleted``.

    A period runs from ``seq`` (inclusive) to ``valid_to`` (exclusive, null for the current period).
    Duplicates and no-op changes do not start a period. Deletions are kept as periods with ``deleted``
    set; ``initial`` marks a key's first period.
    """
    state = _state_expr(value_cols)
    deduplicated = changes.select(*keys, "seq", "deleted", *value_cols).distinct()
    periods = extend(deduplicated, valid_to="CAST(NULL AS bigint)", initial="true")
    if bucket_expr is None:
        return _merge_periods(periods, keys, state).drop("_place")
    # A bucket's first period may continue an earlier one, which then ends where the second starts.
    # So the first two and the last are merged across the key's buckets, and the rest stay in their own bucket.
    bucket_periods = _merge_periods(
        extend(periods, _stretch=bucket_expr), [*keys, "_stretch"], state
    )
    regrouped = extend(
        bucket_periods,
        _stretch="IF(_place > 2 AND valid_to IS NOT NULL, _stretch, NULL)",
    )
    return _merge_periods(regrouped, [*keys, "_stretch"], state).drop(
        "_place", "_stretch"
    )


def _state_expr(value_cols: Sequence[str]) -> str:
    """Return SQL for the row's state after a change, as a struct that is never null."""
    return f"struct(IF(deleted, NULL, struct({', '.join(value_cols)})) AS state)"


def _merge_periods(
    periods: DataFrame, partition_cols: Sequence[str], state: str
) -> DataFrame:
    """Within each partition, merge consecutive periods with equal state and close open ones at the next ``seq``."""
    window = f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY seq)"
    state_changes = extend(periods, _before=f"lag({state}) {window}").filter(
        f"NOT (initial AND _before <=> {state})"
    )
    return extend(
        state_changes,
        valid_to=f"coalesce(valid_to, lead(seq) {window})",
        initial="initial AND _before IS NULL",
        _place=f"row_number() {window}",
    ).drop("_before")


def find_hot_keys(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with many versions, each with a grid that divides its position range into slices."""
    key_stats = aggregate_by(
        periods, *keys, _versions="count(*)", _low="min(valid_to)", _high="max(seq)"
    )
    num_slices = f"least(_versions div {_VERSIONS_PER_SLICE}, {_MAX_SLICES})"
    grid = f"struct(_low AS low, _high AS high, (_high - _low) div {num_slices} + 1 AS width)"
    return project(
        key_stats.filter(f"_versions > {HOT_KEY_VERSION_THRESHOLD}"), *keys, _grid=grid
    )


@dataclass(frozen=True)
class TemporalTable:
    """A versioned table that supports point-in-time and interval joins by log position.

    The join is an equi-join on the key with a range condition on the positions. That alone would
    compare every fact of a key with every version of it, so hot keys are also joined on a slice
    of the log.

    Attributes:
        periods: The result of ``build_versions``.
        key: The join key column of ``periods``.
        row: The expression over ``periods`` that is added to each matching fact.
        busy: The result of ``find_hot_keys``; may be omitted if there are no hot keys.
    """

    periods: DataFrame
    key: str
    row: str
    busy: DataFrame | None = None

    def at(
        self, facts: DataFrame, join_key: str, position: str, alias: str
    ) -> DataFrame:
        """Add ``alias``: the row matching ``join_key`` as of ``position``, or null if there was none."""
        output_cols = [*facts.columns, alias]
        facts = extend(facts, _reference=join_key)
        condition = (
            f"_reference = _key AND {position} >= _first AND {position} <= _last"
        )
        if self.busy is not None:
            facts = self._with_grid(facts, "_reference")
            condition = f"{condition} AND _slice = {_slice_index(position)}"
        return project(self._join(facts, condition, alias), *output_cols)

    def during(self, facts: DataFrame, join_key: str, alias: str) -> DataFrame:
        """Like ``at``, but for facts valid from ``seq`` to ``valid_to``, which are split where the row changes."""
        output_cols = [*facts.columns, alias]
        last_position = f"coalesce(valid_to - 1, {_MAX_POSITION})"
        facts = extend(facts, _reference=join_key)
        condition = f"_reference = _key AND _first <= {last_position} AND seq <= _last"
        start = "greatest(seq, _first)"
        end = f"least(valid_to, nullif(_last, {_MAX_POSITION}) + 1)"
        if self.busy is not None:
            covered_slices = f"explode(sequence({_slice_index('seq')}, {_slice_index(last_position)}))"
            facts = extend(
                self._with_grid(facts, "_reference"), _covered=covered_slices
            )
            joined = self._join(facts, f"{condition} AND _slice = _covered", alias)
            # A pair may match in several slices. Deduplicate by keeping the slice where the overlap starts.
            joined = joined.filter(f"_covered = {_slice_index(start)}")
        else:
            joined = self._join(facts, condition, alias)
        return shape(joined, output_cols, seq=start, valid_to=end)

    def _join(self, facts: DataFrame, condition: str, alias: str) -> DataFrame:
        return facts.join(
            self._spans.withColumnRenamed("_row", alias), F.expr(condition), "left"
        )

    def _with_grid(self, df: DataFrame, join_key: str) -> DataFrame:
        grids = project(self.busy, "_grid", _busy_key=self.key)
        return df.join(grids, F.expr(f"{join_key} = _busy_key"), "left").drop(
            "_busy_key"
        )

    @cached_property
    def _spans(self) -> DataFrame:
        """Inclusive ranges covering every position from 0 onward, with a null row where the key does not exist."""
        padded = extend(
            self.periods,
            _before="explode(IF(initial AND seq > 0, array(true, false), array(false)))",
        )
        spans = project(
            padded,
            _key=self.key,
            _first="IF(_before, 0, seq)",
            _last=f"IF(_before, seq - 1, coalesce(valid_to - 1, {_MAX_POSITION}))",
            _row=f"IF(_before OR deleted, NULL, {self.row})",
        )
        if self.busy is None:
            return spans
        slices = f"explode(sequence({_slice_index('_first')}, {_slice_index('_last')}))"
        return materialize(
            project(self._with_grid(spans, "_key"), *spans.columns, _slice=slices)
        )


def _slice_index(position: str) -> str:
    return f"coalesce((least(greatest({position}, _grid.low), _grid.high) - _grid.low) div _grid.width, 0)"
