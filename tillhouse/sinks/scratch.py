"""Materialization of intermediate results in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage, and gives Spark accurate size
statistics for choosing between broadcast and shuffle joins.
"""

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import aggregate_by
from tillhouse.sinks.folder import Folder, WorkFolder, unique_name

_scope: ContextVar[WorkFolder | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions may fall back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.conf.get("spark.master").startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created inside the block when the block exits, rather than at application exit."""
    with WorkFolder(spark, shared_folder(spark)) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused scratch path."""
    folder = _scope.get()
    if folder is None:
        folder = WorkFolder(spark, shared_folder(spark))
        folder.remove_at_exit()
    return folder / unique_name(prefix)


def write_table(
    df: DataFrame, target_path: str | None = None, *, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a new Parquet table, to a scratch path by default, and read it back."""
    spark = df.sparkSession
    target_path = target_path or scratch_path(spark, "table")
    df.write.partitionBy(*partition_by).parquet(target_path)
    materialized_df = spark.read.schema(df.schema).parquet(target_path)
    return materialized_df.select(*df.columns) if partition_by else materialized_df


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to scratch storage so it can be reused without recomputation."""
    return write_table(df)


def materialize_measured(df: DataFrame, **aggregations: str) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and return it with the requested global aggregates.

    The aggregates are computed from the materialized table. An ``Observation`` would avoid that small
    job, but makes the session unserializable, which breaks MLlib models.
    """
    materialized_df = write_table(df)
    return (
        materialized_df,
        aggregate_by(materialized_df, **aggregations).first().asDict(),
    )


def materialize_by(
    df: DataFrame, column: str, values: Iterable[str]
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Materialize ``df`` partitioned by ``column``.

    Returns the full table and one DataFrame per requested value, each with its own size statistics.
    """
    spark = df.sparkSession
    folder = Folder(spark, scratch_path(spark, "parts"))
    materialized_df = write_table(df, folder.path, partition_by=[column])

    def read_partition(name: str) -> DataFrame:
        if not folder.holds(name):
            return materialized_df.filter("false")
        return (
            spark.read.schema(materialized_df.schema)
            .option("basePath", folder.path)
            .parquet(folder / name)
        )

    return materialized_df, {
        value: read_partition(f"{column}={value}") for value in values
    }
