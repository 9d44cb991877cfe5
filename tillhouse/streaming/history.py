"""Per-job dimension history (SCD Type 2), built from the CDC log."""

from abc import abstractmethod
from collections.abc import Sequence
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.frames import extend, project, aggregate_by, union
from tillhouse.functions.text import format_literals
from tillhouse.operators.keyed import join_skewed, latest_per_key
from tillhouse.operators.ordered import position_bucket
from tillhouse.operators.temporal import build_versions
from tillhouse.plans.dimensions import dimension_changes
from tillhouse.plans.lookups import DimensionHistory
from tillhouse.schemas import (
    DIMENSION_KEY,
    DIMENSION_ROW,
    DIMENSION_VALUES,
    Dimension,
    SourceTable,
    columns,
)
from tillhouse.sinks.commits import BatchId
from tillhouse.sinks.keyed_table import KeyedTable
from tillhouse.sinks.scratch import materialize, materialize_measured
from tillhouse.sources.changes import record_predicate
from tillhouse.streaming.job import DetailJob, StreamingJob, cached
from tillhouse.streaming.warehouse import Warehouse

_KEY = list(DIMENSION_KEY)
_VERSION_SCHEMA = DIMENSION_ROW | columns(
    "seq bigint, valid_to bigint, removed boolean, initial boolean"
)
# A change log entry comes from CDC or from snapshot number `load`, which was taken at log position `taken`.
_CHANGE_LOG_SCHEMA = DIMENSION_ROW | columns(
    "seq bigint, load bigint, taken bigint, removed boolean"
)
_LATE_CHANGE_SCHEMA = DIMENSION_KEY | columns("seq bigint, published bigint")
_CDC_LOAD_ID = -1
_MIN_SEQ = -1


class Span(NamedTuple):
    """An inclusive range of log positions. An empty range has ``first > last``."""

    first: int
    last: int

    @classmethod
    def each(cls, records: DataFrame, *conditions: str) -> list["Span"]:
        """Return the position range of the matching records for each condition."""
        bounds_sql = "struct(coalesce(min(IF({0}, seq, NULL)), {1}), coalesce(max(IF({0}, seq, NULL)), {2}))"
        bounds = records.selectExpr(
            *(
                bounds_sql.format(condition, 2**63 - 1, _MIN_SEQ)
                for condition in conditions
            )
        )
        return [cls(*span) for span in bounds.first()]


class DimensionHistoryStore:
    """Stores the dimension versions seen by one job, bootstrapped from snapshots.

    Reading the shared dimension tables would make a fact's attributes depend on the relative progress
    of the jobs. A private history lets a job join every fact to the dimensions as of the fact's log
    position, regardless of batch boundaries and even if the fact is redelivered days later.

    Attributes:
        periods: One row per version. Changes that affect no tracked attribute, such as stock updates, go only
            to the change log, which is used to rebuild a key's versions when a change arrives out of order.
        late: Changes that arrived after facts with a higher position. ``published`` is the highest fact
            position published at that time.
    """

    def __init__(self, warehouse: Warehouse, job: str, dimensions: Sequence[Dimension]):
        self._warehouse = warehouse
        self._dimensions = dimensions
        self.periods = warehouse.table(
            f"state/{job}/periods", _VERSION_SCHEMA, [*_KEY, "seq"], section="dim_name"
        )
        self.late = warehouse.table(f"late_changes/{job}", _LATE_CHANGE_SCHEMA, ["seq"])
        self._journal = warehouse.table(
            f"state/{job}/changes", _CHANGE_LOG_SCHEMA, ["seq", *_KEY, "load"]
        )

    def record(
        self,
        records: DataFrame,
        span: Span,
        batch_id: BatchId,
        max_fact_seq: int = _MIN_SEQ,
    ) -> None:
        """Apply the dimension changes in ``records``, whose positions are within ``span``, and any new snapshot."""
        if self._journal.holds(batch_id):
            return
        changes = extend(
            dimension_changes(records, self._dimensions),
            load=f"{_CDC_LOAD_ID}L",
            taken="seq",
        )
        dim_table = self._warehouse.dimensions.pinned()
        load_id = dim_table.head.notes.get("load", 0)
        published_seq = self._journal.head.notes.get("published", _MIN_SEQ)
        if not self._journal.head.version:
            changes = union(
                extend(self._snapshots(dim_table), load=f"{load_id}L", taken="seq"),
                changes,
            )
            snapshot_seq = dim_table.head.notes.get(
                "position", self._warehouse.settings.snapshot_position
            )
            self.periods.replace(
                _build_stored_versions(changes, position_bucket(records)),
                position=max(snapshot_seq, span.last),
            )
        else:
            if load_id > self._journal.head.notes["load"]:
                self._reload(dim_table, published_seq)
            if span.first <= span.last:
                self._add(
                    changes, span, published_seq, position_bucket(records), batch_id
                )
        self._journal.merge(
            _to_stored_rows(changes),
            batch_id,
            load=load_id,
            published=max(published_seq, max_fact_seq),
        )

    def needed(
        self, dimension: Dimension, facts: DataFrame, *foreign_keys: str
    ) -> DataFrame:
        """Return the stored versions of a dimension needed to resolve ``foreign_keys`` in ``facts``."""
        return self._warehouse.needed_rows(
            self.periods, dimension, facts, *foreign_keys
        )

    def within(self, span: Span, **overrides: DataFrame) -> DimensionHistory:
        """Return the versions that overlap ``span``. Dimensions not given in ``overrides`` are read from the store."""
        overlap = (
            f"seq <= {span.last} AND (valid_to IS NULL OR valid_to > {span.first})"
        )
        stored = {
            dim.name: self.periods.read(dim.name)
            for dim in self._dimensions
            if dim.name not in overrides
        }
        versions_by_dim = {
            name: _to_change_rows(df.filter(overlap))
            for name, df in (overrides | stored).items()
        }
        return DimensionHistory.of_periods(
            union(*versions_by_dim.values()), versions_by_dim, self._dimensions
        )

    def _add(
        self,
        changes: DataFrame,
        span: Span,
        published_seq: int,
        bucket: str | None,
        batch_id: BatchId,
    ) -> None:
        applied_seq = self.periods.head.notes["position"]
        updates = []
        if span.first <= max(applied_seq, published_seq):
            candidate_keys = changes.filter(
                f"seq <= {max(applied_seq, published_seq)}"
            ).select(*self._journal.keys)
            out_of_order, counts = materialize_measured(
                candidate_keys.join(
                    self._journal.lookup(candidate_keys), self._journal.keys, "anti"
                ),
                all="count(*)",
                late=f"count_if(seq < {published_seq})",
            )
            if counts["late"]:
                self.late.merge(
                    extend(
                        out_of_order.filter(f"seq < {published_seq}"),
                        published=f"{published_seq}L",
                    ),
                    batch_id,
                )
            if counts["all"]:
                keys_to_rebuild = out_of_order.select(*_KEY).distinct()
                updates.append(
                    self._rebuilt(join_skewed(changes, keys_to_rebuild, _KEY, "semi"))
                )
                changes = join_skewed(changes, keys_to_rebuild, _KEY, "anti")
        updates.append(self._extended(changes.filter(f"seq > {applied_seq}"), bucket))
        self.periods.merge(
            union(*updates), batch_id, position=max(applied_seq, span.last)
        )

    def _extended(self, changes: DataFrame, bucket: str | None) -> DataFrame:
        """Return the versions closed or opened by ``changes``, which must be newer than all stored changes."""
        current = self.periods.lookup(changes.select("dim_key", "dim_name")).filter(
            "valid_to IS NULL"
        )
        existing = project(current, *_KEY, "seq", was_initial="initial")
        versions = _build_stored_versions(
            union(_to_change_rows(current), changes), bucket
        ).join(existing, [*_KEY, "seq"], "left")
        new_or_closed = versions.filter("was_initial IS NULL OR valid_to IS NOT NULL")
        return extend(
            new_or_closed, initial="coalesce(was_initial, initial)", deleted="false"
        )

    def _rebuilt(self, new_entries: DataFrame) -> DataFrame:
        """Return rebuilt versions for the keys in ``new_entries``, plus tombstones for their existing versions."""
        keys = new_entries.select("dim_key", "dim_name")
        entries = materialize(
            union(_to_change_rows(self._journal.lookup(keys)), new_entries)
        )
        # As in the shared tables, a CDC change newer than a snapshot takes precedence over the snapshot row.
        cdc_positions = project(
            entries.filter(f"load = {_CDC_LOAD_ID}"), *_KEY, logged="seq"
        )
        joined = join_skewed(
            cdc_positions, entries.filter(f"load != {_CDC_LOAD_ID}"), _KEY
        )
        stale = joined.filter("logged = seq OR logged > taken AND logged < seq").select(
            *self._journal.keys
        )
        deduplicated = latest_per_key(
            entries.join(stale.distinct(), self._journal.keys, "anti"),
            [*_KEY, "seq"],
            "load",
        )
        versions = _build_stored_versions(deduplicated, position_bucket(entries))
        return union(
            extend(self.periods.lookup(keys), deleted="true"),
            extend(versions, deleted="false"),
        )

    def _reload(self, dim_table: KeyedTable, published_seq: int) -> None:
        """Apply a new snapshot, including its deletes, effective for facts that have not been published yet."""
        load_id = dim_table.head.notes["load"]
        snapshot_seq = dim_table.head.notes["position"]
        valid_from = max(snapshot_seq, published_seq + 1)
        snapshot = self._snapshots(dim_table)
        batch_id = BatchId("load", load_id)
        deletes = aggregate_by(self.periods.read(), *_KEY, deleted="true").join(
            snapshot, _KEY, "anti"
        )
        entries = materialize(
            extend(
                union(snapshot, deletes),
                seq=f"{valid_from}L",
                load=f"{load_id}L",
                taken=f"{snapshot_seq}L",
            )
        )
        self.periods.merge(
            self._rebuilt(entries),
            batch_id,
            position=max(self.periods.head.notes["position"], valid_from),
        )
        self._journal.merge(_to_stored_rows(entries), batch_id, load=load_id)

    def _snapshots(self, dim_table: KeyedTable) -> DataFrame:
        """Read the snapshots, preferring the warehouse's copy because the source may have changed since the load."""
        if not dim_table.head.version:
            return self._warehouse.source_snapshots(self._dimensions)
        names = format_literals(dimension.name for dimension in self._dimensions)
        return extend(
            dim_table.read_loaded().filter(f"dim_name IN ({names})").drop("msg_id"),
            deleted="false",
        )


class AsOfJoinJob(DetailJob):
    """Base class for jobs that enrich ``facts`` records with ``dimensions`` as of each record's log position.

    A rate-limited source splits a backlog into batches in storage order rather than log order. In that case the
    job prefetches the backlog's dimension changes so that its results do not depend on batch boundaries.
    """

    facts: ClassVar[SourceTable]
    dimensions: ClassVar[Sequence[Dimension]]

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.history = DimensionHistoryStore(warehouse, self.name, self.dimensions)

    def stream(self) -> DataFrame:
        return self.warehouse.change_records(self.facts, *self.dimensions)

    def start(self, follow: bool = False) -> StreamingQuery:
        if any(source.limits_batches for source in self.settings.change_inputs()):
            _DimensionPrefetchJob(self).catch_up()
        return super().start(follow)

    def process(self, rows: DataFrame, batch_id: BatchId) -> None:
        with cached(rows):
            dim_span, fact_span = Span.each(
                rows, record_predicate(self.dimensions), record_predicate([self.facts])
            )
            self.history.record(rows, dim_span, batch_id, fact_span.last)
            self.widen(rows.filter(record_predicate([self.facts])), fact_span, batch_id)

    @abstractmethod
    def widen(self, records: DataFrame, span: Span, batch_id: BatchId) -> None:
        """Enrich and write a batch's fact records, whose positions are within ``span``."""


class _DimensionPrefetchJob(StreamingJob):
    def __init__(self, job: AsOfJoinJob):
        self.name, self._job = f"{job.name}_ahead", job
        super().__init__(job.warehouse)

    def stream(self) -> DataFrame:
        return self.warehouse.change_records(*self._job.dimensions)

    def process(self, rows: DataFrame, batch_id: BatchId) -> None:
        with cached(rows):
            self._job.history.record(rows, *Span.each(rows, "true"), batch_id)


def _build_stored_versions(changes: DataFrame, bucket: str | None) -> DataFrame:
    return _to_stored_rows(
        build_versions(changes, _KEY, list(DIMENSION_VALUES), bucket)
    )


def _to_stored_rows(changes: DataFrame) -> DataFrame:
    """Rename ``deleted`` to ``removed`` so that the table stores dimension deletes instead of dropping the rows."""
    return changes.withColumnRenamed("deleted", "removed")


def _to_change_rows(stored: DataFrame) -> DataFrame:
    return stored.withColumnRenamed("removed", "deleted")
