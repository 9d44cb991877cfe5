"""A date-partitioned table that supports overwriting individual days."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import empty, project, shape
from tillhouse.schemas import Columns, ddl
from tillhouse.sinks.commits import CommitLog, Part
from tillhouse.sinks.folder import Folder

_NULL_DAY_PARTITION = "unknown"


class DailyTable:
    """A Parquet table with exactly one active partition directory per value of the date column ``day``."""

    def __init__(self, spark: SparkSession, path: str, schema: Columns, day: str):
        self._spark = spark
        self._layout = schema
        self._day = day
        self._folder = Folder(spark, path)
        self._log = CommitLog(self._folder)

    @property
    def progress(self) -> dict[str, int]:
        """The writer's input progress as of the current table version."""
        return self._log.head().batches

    def folders(self) -> dict[str | None, str]:
        """Return the partition path for each stored day. The null-date partition is keyed by None."""
        return {
            _parse_partition_day(partition): self._folder / f"{part.folder}/{partition}"
            for part in self._log.head().parts
            for partition in part.sizes
        }

    def read(self, days: Collection[str | None] | None = None) -> DataFrame:
        """Read the partitions for ``days``, or the whole table by default."""
        paths = [
            path for day, path in self.folders().items() if days is None or day in days
        ]
        if not paths:
            return empty(self._spark, self._layout)
        return self._spark.read.schema(ddl(self._layout)).parquet(*paths)

    def rebuild(
        self,
        df: DataFrame,
        days: Collection[str | None] | None = None,
        progress: dict[str, int] | None = None,
    ) -> None:
        """Atomically overwrite ``days`` (all by default) with ``df``. Those with no rows in ``df`` are cleared."""
        head = self._log.head()
        folder_name = self._log.new_folder()
        day_expr = f"coalesce(CAST({self._day} AS string), '{_NULL_DAY_PARTITION}')"
        partitioned_df = shape(df, [*self._layout, "day"], day=day_expr).hint(
            "rebalance", "day"
        )
        partitioned_df.write.partitionBy("day").parquet(self._folder / folder_name)
        parts = [Part(folder_name, self._folder.partition_sizes(folder_name))]
        if days is not None:
            overwritten_days = {*map(_parse_partition_day, parts[0].sizes), *days}
            for part in head.parts:
                if retained_sizes := {
                    name: size
                    for name, size in part.sizes.items()
                    if _parse_partition_day(name) not in overwritten_days
                }:
                    parts.append(Part(part.folder, retained_sizes))
        self._log.append(head, parts=parts, batches=head.batches | (progress or {}))


def distinct_days(df: DataFrame, column: str) -> list[str | None]:
    """Return the distinct values of a date column. Date cardinality is bounded, so collecting is safe."""
    return [
        row.day
        for row in project(df, day=f"CAST({column} AS string)").distinct().collect()
    ]


def _parse_partition_day(entry: str) -> str | None:
    return None if entry == f"day={_NULL_DAY_PARTITION}" else entry.removeprefix("day=")
