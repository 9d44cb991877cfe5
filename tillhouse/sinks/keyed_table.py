"""Upserts and deletes on plain Parquet, which has no ``MERGE``."""

from collections.abc import Sequence
from copy import copy
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import empty, extend, project, aggregate_by, union
from tillhouse.functions.money import MONEY_TYPE, money_sum
from tillhouse.operators.keyed import earliest_per_key, join_skewed
from tillhouse.schemas import Columns, ddl
from tillhouse.sinks.commits import BatchId, Commit, CommitLog, Part
from tillhouse.sinks.folder import Folder
from tillhouse.sinks.scratch import materialize

_PARTS_PER_LEVEL = 8
# Per-type expressions that bucket lookup values into ranges for Parquet data skipping, and the range limit per scan.
_CLUSTER_EXPRESSIONS = {"bigint": "shiftright({}, 16)", "date": "unix_date({})"}
_MAX_RANGES = 64


class KeyedTable:
    """A merge-on-read table with one active row per key.

    Merges write only the incoming rows, and reads deduplicate by key. Once a level has eight parts,
    they are compacted into one part at the next level, so both read and write amplification grow
    logarithmically with the number of batches. Deleted keys are retained as tombstones, so an
    older change cannot restore them.

    Reads have snapshot isolation: a DataFrame read from the table is unaffected by later commits.

    Args:
        order: The ``ORDER BY`` clause for deduplication, which keeps the first row per key.
            Defaults to last-write-wins.
        section: A key column to partition by. Each partition can be read independently.
        small_bytes: The size up to which a full scan is cheaper than computing pruning predicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Columns,
        keys: Sequence[str],
        order: str = "version DESC",
        section: str | None = None,
        small_bytes: int = 0,
    ):
        self.layout, self.keys = schema, list(keys)
        self._spark = spark
        self._order = order
        self._section = section
        self._small_bytes = small_bytes
        self._stored_layout = {**schema, "deleted": "boolean", "version": "bigint"}
        self._folder = Folder(spark, path)
        self._log = CommitLog(self._folder)
        self._pinned: Commit | None = None

    @property
    def head(self) -> Commit:
        """The commit visible to reads: the pinned commit if set, otherwise the latest."""
        return self._pinned or self._log.head()

    def pinned(self) -> Self:
        """Return a snapshot of the current version for consistent reads during concurrent writes."""
        snapshot = copy(self)
        snapshot._pinned = self.head
        return snapshot

    def is_small(self, section: str | None = None) -> bool:
        """Return whether the table, or the given partition, is no larger than ``small_bytes``."""
        return sum(self._sizes(self.head.parts, section).values()) <= self._small_bytes

    def read(self, section: str | None = None) -> DataFrame:
        """Read the current row for each key, excluding deleted keys."""
        return self._live(self._winners(self.head.parts, section))

    def read_loaded(self) -> DataFrame:
        """Read the rows written by the last ``replace``, ignoring subsequent merges."""
        return self._live(self._scan(self.head.loaded))

    def read_changes(self, since: int) -> DataFrame:
        """Read the current rows and tombstones (flagged ``deleted``) written after version ``since``."""
        return (
            self._winners(self.head.parts).filter(f"version > {since}").drop("version")
        )

    def lookup(self, lookup_df: DataFrame, section: str | None = None) -> DataFrame:
        """Return the active rows that match a row of ``lookup_df`` on all of its columns.

        If ``lookup_df`` is small enough to broadcast, unmatched rows are never shuffled. Its first column
        is used for predicate pushdown, so put the column most correlated with time first.
        """
        if not self.head.parts:
            return empty(self._spark, self.layout)
        if set(lookup_df.columns) <= set(self.keys):
            return self._live(self._reduce(self._matching(lookup_df, section)))
        keys_df = self._matching(lookup_df, section).select(*self.keys)
        return self._among(self.lookup(keys_df, section), lookup_df)

    def keys_where(self, condition: str, *extra_columns: str) -> DataFrame:
        """Return keys and ``extra_columns`` for rows matching a pushed-down filter, even if superseded or deleted."""
        return (
            self._scan(self.head.parts)
            .filter(condition)
            .select(*self.keys, *extra_columns)
        )

    def holds(self, batch: BatchId) -> bool:
        """Return whether the batch has already been merged."""
        return batch.number <= self.head.batches.get(batch.stream, -1)

    def merge(self, df: DataFrame, batch: BatchId | None = None, **notes: int) -> None:
        """Upsert the rows of ``df``, deleting those where ``deleted`` is true. Idempotent for a given ``batch``."""
        head = self.head
        if batch and self.holds(batch):
            return
        parts = [*head.parts, self._write(self._reduce(self._stamped(df)))]
        while (
            len(parts) >= _PARTS_PER_LEVEL
            and parts[-_PARTS_PER_LEVEL].level == parts[-1].level
        ):
            compacted_df = self._winners(parts[-_PARTS_PER_LEVEL:])
            parts[-_PARTS_PER_LEVEL:] = [
                self._write(compacted_df, level=parts[-1].level + 1)
            ]
        batches = head.batches | ({batch.stream: batch.number} if batch else {})
        self._log.append(head, parts=parts, batches=batches, notes=head.notes | notes)

    def revise(
        self,
        old_df: DataFrame,
        new_df: DataFrame,
        batch: BatchId | None = None,
        **notes: int,
    ) -> None:
        """Upsert ``new_df`` and delete the keys that appear only in ``old_df``."""
        self.merge(
            union(extend(old_df, deleted="true"), extend(new_df, deleted="false")),
            batch,
            **notes,
        )

    def replace(self, df: DataFrame, **notes: int) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        head = self.head
        parts = [self._write(self._stamped(df))]
        self._log.append(
            head,
            parts=parts,
            loaded=parts,
            loaded_version=head.version + 1,
            notes=notes,
        )

    def net_effect(self, df: DataFrame) -> DataFrame:
        """Preview a merge of ``df`` as before images (``weight`` -1) and after images (``weight`` 1) of active rows."""
        before_df = self._reduce(self._matching(df.select(*self.keys)))
        after_df = self._reduce(union(before_df, self._stamped(df)))
        return union(
            extend(self._live(before_df), weight="-1"),
            extend(self._live(after_df), weight="1"),
        )

    def plus(self, deltas_df: DataFrame, count_column: str) -> DataFrame:
        """Return the stored sums plus ``deltas_df`` for merging, flagged ``deleted`` where ``count_column`` is 0."""
        measures = {
            name: sql_type
            for name, sql_type in self.layout.items()
            if name not in self.keys
        }
        sums = {
            name: money_sum(name) if sql_type == MONEY_TYPE else f"sum({name})"
            for name, sql_type in measures.items()
        }
        totals_df = aggregate_by(
            union(self.lookup(deltas_df.select(*self.keys)), deltas_df),
            *self.keys,
            **sums,
        )
        return extend(totals_df, deleted=f"{count_column} = 0")

    def _typed(self, columns: Sequence[str]) -> dict[str, str]:
        return {name: f"CAST(`{name}` AS {self.layout[name]})" for name in columns}

    def _stamped(self, df: DataFrame) -> DataFrame:
        deleted_expr = "deleted" if "deleted" in df.columns else "false"
        return project(
            df,
            **self._typed(list(self.layout)),
            deleted=deleted_expr,
            version=f"{self.head.version + 1}L",
        )

    def _reduce(self, df: DataFrame) -> DataFrame:
        return earliest_per_key(df, self.keys, self._order, "deleted")

    def _live(self, df: DataFrame) -> DataFrame:
        return df.filter("NOT deleted").drop("deleted", "version")

    def _winners(self, parts: list[Part], section: str | None = None) -> DataFrame:
        df = self._scan(parts, section)
        return (
            self._reduce(df)
            if sum(bool(self._sizes([part], section)) for part in parts) > 1
            else df
        )

    def _matching(self, lookup_df: DataFrame, section: str | None = None) -> DataFrame:
        df = self._scan(self.head.parts, section)
        pruning_column = lookup_df.columns[0]
        if self.is_small(section):
            return self._among(df, lookup_df)
        # Materialize the keys to give Spark size statistics, and the matches to avoid rescanning on reuse.
        lookup_df = materialize(lookup_df.distinct())
        if self.layout[pruning_column] in _CLUSTER_EXPRESSIONS:
            df = df.filter(
                _pruning_predicate(
                    lookup_df, pruning_column, self.layout[pruning_column]
                )
            )
        return materialize(self._among(df, lookup_df))

    def _among(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        join_keys_df = project(lookup_df, **self._typed(lookup_df.columns)).distinct()
        return join_skewed(df, join_keys_df, lookup_df.columns, "semi").select(
            *df.columns
        )

    def _sizes(self, parts: list[Part], section: str | None) -> dict[str, int]:
        """Return the size in bytes of each data path in ``parts``, optionally limited to one partition."""
        return {
            self._folder / f"{part.folder}/{name}": size
            for part in parts
            for name, size in part.sizes.items()
            if section is None or name == f"section={section}"
        }

    def _scan(self, parts: list[Part], section: str | None = None) -> DataFrame:
        paths = self._sizes(parts, section)
        if not paths:
            return empty(self._spark, self._stored_layout)
        return self._spark.read.schema(ddl(self._stored_layout)).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write(self, df: DataFrame, level: int = 0) -> Part:
        folder_name = self._log.new_folder()
        if self._section is None:
            df.sortWithinPartitions(*self.keys).write.parquet(
                self._folder / folder_name
            )
            return Part(folder_name, {"": self._folder.size(folder_name)}, level)
        sorted_df = extend(df, section=self._section).sortWithinPartitions(
            "section", *self.keys
        )
        sorted_df.write.partitionBy("section").parquet(self._folder / folder_name)
        return Part(folder_name, self._folder.partition_sizes(folder_name), level)


def covering_ranges(
    df: DataFrame, cluster_expr: str, lower_expr: str, upper_expr: str
) -> list[tuple[str, str]]:
    """Return (min, max) bounds as strings for each cluster, or one overall range if there are too many clusters."""
    bound_exprs = {
        "first": f"string(min({lower_expr}))",
        "last": f"string(max({upper_expr}))",
    }
    ranges = aggregate_by(df, cluster_expr, **bound_exprs).take(_MAX_RANGES + 1)
    if len(ranges) > _MAX_RANGES:
        ranges = [aggregate_by(df, **bound_exprs).first()]
    return [(row["first"], row["last"]) for row in ranges if row["first"] is not None]


def _pruning_predicate(lookup_df: DataFrame, column: str, sql_type: str) -> str:
    """Build a predicate for Parquet data skipping that covers all lookup values of ``column``.

    Uses one range per cluster of values, so a single late-arriving key does not force a scan of all newer data.
    """
    ranges = covering_ranges(
        lookup_df, _CLUSTER_EXPRESSIONS[sql_type].format(column), column, column
    )
    return (
        " OR ".join(
            f"{column} >= '{low}' AND {column} <= '{high}'" for low, high in ranges
        )
        or "false"
    )
