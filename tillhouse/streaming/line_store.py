"""The keyed table of enriched order lines, its change feed, and repairs for late-arriving dimension changes."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.frames import empty, extend, project, shape, aggregate_by, union
from tillhouse.operators.keyed import earliest_per_key, join_skewed, latest_per_key
from tillhouse.plans.order_lines import GOODS_REFERENCE
from tillhouse.plans.screening import select_accepted, rejected, to_validated_records
from tillhouse.schemas import CHANGE_RECORD, GOODS, WIDE_LINE, columns
from tillhouse.sinks.commits import BatchId
from tillhouse.sinks.keyed_table import KeyedTable
from tillhouse.sinks.scratch import materialize
from tillhouse.streaming.warehouse import Warehouse

# Columns that a validated line must retain so that its record can be re-enriched.
SCREENED_FIELDS = (*WIDE_LINE, "src_table", "cols", "commit_time")
LINE_CHANGE_SCHEMA = columns("seq bigint, action string") | WIDE_LINE
_VALUE_COLUMNS = [name for name in WIDE_LINE if name != "ogId"]


class OrderLineStore:
    """Applies screened line records to the table ``order_detail_current``.

    Every sound record also goes to a journal. If a dimension change comes after lines that it precedes,
    the records of those lines are widened again, and the lines that turn out differently are replaced.

    Attributes:
        feed: With the setting ``line_feed``, each accepted record once, and each repaired line. Of a line's
            rows the one with the highest ``repair``, and then the highest ``seq``, is the current one.
    """

    def __init__(self, warehouse: Warehouse, job: str):
        self._warehouse, self._job = warehouse, job
        self.feed = warehouse.output(
            "order_detail_change_feed", LINE_CHANGE_SCHEMA | {"repair": "bigint"}
        )
        journal_schema = {"ogId": "bigint", **CHANGE_RECORD, "reason": "string"}
        self._journal = warehouse.table(
            f"state/{job}/records", journal_schema, ["ogId", "seq"]
        )
        repair_schema = WIDE_LINE | columns(
            "seq bigint, event_type string, repair bigint"
        )
        self._repairs = warehouse.table(
            f"ledgers/{job}_repairs", repair_schema, ["ogId"]
        )

    def apply(
        self,
        validated: DataFrame,
        late_changes: KeyedTable,
        enrich: Callable[[DataFrame], DataFrame],
        batch_id: BatchId,
    ) -> None:
        """Write a batch and repair the lines affected by new ``late_changes``, reprocessing them with ``enrich``."""
        reprocessed = []
        repaired_version = self._journal.head.notes.get("repaired", 0)
        if late_changes.head.version > repaired_version:
            reprocessed.append(
                materialize(
                    enrich(
                        self._records_after(
                            late_changes.read_changes(since=repaired_version)
                        )
                    )
                )
            )
            repairs = extend(
                self._differing(*reprocessed), repair=f"{late_changes.head.version}L"
            )
            self._repairs.merge(repairs, batch_id, repaired=late_changes.head.version)
        repaired = empty(self._warehouse.spark, self._repairs.layout)
        if self._repairs.holds(batch_id):
            repaired = self._repairs.read_changes(since=self._repairs.head.version - 1)

        valid = select_accepted(validated).select(*WIDE_LINE, "seq", "event_type")
        valid = join_skewed(
            valid,
            self._repairs.lookup(valid.select("ogId")).select("ogId", "repair"),
            ["ogId"],
            "left",
        )
        if self._warehouse.settings.line_feed:
            keys = self._journal.keys
            new_records = earliest_per_key(valid, keys, "event_type").join(
                self._journal.lookup(valid.select(*keys)), keys, "anti"
            )
            self._warehouse.publish(
                _to_change_feed(union(repaired, new_records)),
                {"true": self.feed},
                batch_id,
            )
        self._warehouse.lines.merge(
            extend(
                union(repaired, valid), deleted="event_type = 'delete'", revision="0"
            ),
            batch_id,
        )
        well_formed = union(validated.filter("NOT (reason <=> 'number')"), *reprocessed)
        self._journal.merge(
            well_formed, batch_id, repaired=self._repairs.head.notes.get("repaired", 0)
        )

    def rejects(self) -> DataFrame:
        """Return the rejected records after repairs, excluding those now valid and including those now invalid."""
        malformed = (
            self._warehouse.quarantine(self._job).read().filter("reason = 'number'")
        )
        candidates = self._journal.lookup(
            self._journal.keys_where("reason IS NOT NULL")
        )
        return union(malformed, rejected(to_validated_records(candidates, [])))

    def _records_after(self, late_changes: DataFrame) -> DataFrame:
        """Return all records of the lines that have a record positioned after a relevant late change.

        A goods change is relevant only to records that reference it. Other dimension changes are relevant to all.
        """
        min_seqs = aggregate_by(
            late_changes,
            f"IF(dim_name = '{GOODS.name}', dim_key, NULL) AS goods",
            since="min(seq)",
        )
        min_seq, min_non_goods_seq = min_seqs.selectExpr(
            "min(since)", "min(IF(goods IS NULL, since, NULL))"
        ).first()
        candidates = project(
            self._journal.keys_where(f"seq > {min_seq}", "cols"),
            "ogId",
            "seq",
            goods=GOODS_REFERENCE,
        )
        joined = join_skewed(candidates, min_seqs, ["goods"], "left")
        affected = joined.filter(
            "seq > since"
            if min_non_goods_seq is None
            else f"seq > least(since, {min_non_goods_seq})"
        )
        return materialize(
            self._journal.lookup(affected.select("ogId")).select(*CHANGE_RECORD)
        )

    def _differing(self, validated: DataFrame) -> DataFrame:
        """Return each line's latest valid record, or a delete if it has none, where that differs from the table."""
        line_ids = validated.select("ogId").distinct()
        fallback_deletes = extend(line_ids, seq="-1L", event_type="'delete'")
        latest = latest_per_key(
            union(select_accepted(validated), fallback_deletes), ["ogId"], "seq"
        )
        row_expr = f"struct(seq, {', '.join(_VALUE_COLUMNS)})"
        joined = latest.join(
            project(self._warehouse.lines.lookup(line_ids), "ogId", stored=row_expr),
            "ogId",
            "left",
        )
        return joined.filter(
            f"NOT (stored <=> IF(event_type = 'delete', NULL, {row_expr}))"
        )


def diff_order_lines(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two table snapshots, returning each changed line's ``effect`` and new row (only the ID if removed)."""
    row_expr = f"struct({', '.join(_VALUE_COLUMNS)})"
    joined = project(before, "ogId", old=row_expr).join(
        project(after, "ogId", new=row_expr), "ogId", "full"
    )
    effect_expr = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS effect"
    return project(joined.filter("NOT (old <=> new)"), effect_expr, "ogId", "new.*")


def _to_change_feed(lines: DataFrame) -> DataFrame:
    values = {
        name: f"IF(event_type = 'delete', NULL, {name})" for name in _VALUE_COLUMNS
    }
    return shape(
        lines,
        [*LINE_CHANGE_SCHEMA, "repair"],
        action="IF(event_type = 'delete', 'delete', 'upsert')",
        **values,
    )
