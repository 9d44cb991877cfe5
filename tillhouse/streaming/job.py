"""Base classes and helpers for streaming jobs: checkpointing, quarantine and retries."""

import logging
import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import ClassVar, Self

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.schemas import Columns
from tillhouse.sinks.commits import BatchId
from tillhouse.sinks.keyed_table import KeyedTable
from tillhouse.sinks.scratch import scratch_scope
from tillhouse.streaming.warehouse import Warehouse

_log = logging.getLogger(__name__)
_query_start_lock = threading.Lock()

_POLL_SECONDS = 0.05
# State without a watermark outgrows the heap, so store it in RocksDB and checkpoint only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Applied to the query's cloned session. A batch writes to too few partition directories to justify
# a sort, and is cached too briefly to justify compression.
_BATCH_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": 8,
    "spark.sql.inMemoryColumnarStorage.compressed": False,
}


class StreamingJob(ABC):
    """Base class for jobs that process a stream in micro-batches.

    Spark replays the last batch after a failure, so every write in ``process`` uses the batch ID to stay
    idempotent. A job that derives one table from another must write the derived table first, so that a
    replay sees the same input as the original attempt.

    Attributes:
        name: The job's name in the settings, also used as its output name.
        after: The name of a job that must finish first when both run without ``follow``.
        uses_state_store: Whether ``stream`` aggregates. If so, each batch contains the updated groups.
    """

    name: ClassVar[str]
    after: ClassVar[str | None] = None
    uses_state_store: ClassVar[bool] = False

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.settings = warehouse.settings
        self.quarantine = warehouse.quarantine(self.name)

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the input stream. Called on every start."""

    @abstractmethod
    def process(self, rows: DataFrame, batch_id: BatchId) -> None:
        """Write the results of one micro-batch."""

    def state(
        self, name: str, schema: Columns, keys: Sequence[str], **options: str
    ) -> KeyedTable:
        """Return a state table private to this job."""
        return self.warehouse.table(
            f"state/{self.name}/{name}", schema, keys, **options
        )

    def set_aside(self, validated: DataFrame, batch_id: BatchId) -> None:
        """Quarantine the rows that failed validation."""
        self.warehouse.publish(
            validated, {"reason IS NOT NULL": self.quarantine}, batch_id
        )

    def position_path(self) -> str:
        """Return the job's checkpoint location."""
        return self.warehouse.path(f"positions/{self.name}")

    def start(self, follow: bool = False) -> StreamingQuery:
        """Resume from the checkpoint and process the available input, or run indefinitely if ``follow`` is set."""
        trigger = (
            {"processingTime": f"{self.settings.trigger_seconds} seconds"}
            if follow
            else {"availableNow": True}
        )
        mode = "update" if self.uses_state_store else "append"
        writer = self.stream().writeStream.outputMode(mode).foreachBatch(self._on_batch)
        with _session_defaults(
            self.warehouse.spark, _STATE_SETTINGS if self.uses_state_store else {}
        ):
            return writer.trigger(**trigger).start(
                checkpointLocation=self.position_path()
            )

    def catch_up(self) -> Self:
        """Process all input that has arrived since the last run."""
        run_jobs([self])
        return self

    def _on_batch(self, rows: DataFrame, batch_number: int) -> None:
        spark = self.warehouse.spark
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        for key, value in _BATCH_SETTINGS.items():
            rows.sparkSession.conf.set(key, value)
        with scratch_scope(spark):
            self.process(rows, BatchId(query_id, batch_number))


class DetailJob(StreamingJob):
    """Base class for jobs that append valid rows to a JSON output named after the job and quarantine the rest."""

    layout: Columns

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.output = warehouse.output(self.name, self.layout)

    def process(self, rows: DataFrame, batch_id: BatchId) -> None:
        self.publish(rows, batch_id)

    def publish(
        self, validated: DataFrame, batch_id: BatchId, condition: str = "true"
    ) -> None:
        """Quarantine invalid rows and publish the valid rows that match ``condition``."""
        self.warehouse.publish(
            validated,
            {"reason IS NOT NULL": self.quarantine, condition: self.output},
            batch_id,
        )


@contextmanager
def cached(rows: DataFrame, unless: bool = False) -> Iterator[DataFrame]:
    """Temporarily cache a batch that is read several times. Lost blocks are recomputed from the source."""
    try:
        yield rows if unless else rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def _session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs so that a starting query inherits them."""
    with _query_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run_jobs(jobs: Sequence[StreamingJob], follow: bool = False) -> None:
    """Run jobs concurrently until all have finished, restarting any that fail.

    If a job exhausts its retries, its error is raised. On any exit, the remaining jobs are stopped
    and their checkpoints are preserved.
    """
    runners = [_JobRunner(job, follow) for job in jobs]
    try:
        while runners:
            unfinished = set() if follow else {runner.job.name for runner in runners}
            runners = [
                runner
                for runner in runners
                if runner.job.after in unfinished or not runner.has_ended()
            ]
    finally:
        for runner in runners:
            runner.stop()


class _JobRunner:
    """Manages one job's streaming query across retries."""

    def __init__(self, job: StreamingJob, follow: bool):
        self.job, self._follow = job, follow
        self._query: StreamingQuery | None = None
        self._failures = 0
        self._start_at = time.monotonic()

    def has_ended(self) -> bool:
        """Start the job if it is due, wait briefly, and return whether it has finished."""
        if self._query is None:
            if time.monotonic() < self._start_at:
                time.sleep(_POLL_SECONDS)
                return False
            self._query = self.job.start(self._follow)
        try:
            return self._query.awaitTermination(_POLL_SECONDS)
        except StreamingQueryException as error:
            settings = self.job.settings
            self._query, self._failures = None, self._failures + 1
            if self._failures > settings.retries:
                raise
            _log.warning(
                "%s failed; retry %d of %d: %s",
                self.job.name,
                self._failures,
                settings.retries,
                error,
            )
            self._start_at = time.monotonic() + settings.retry_delay_seconds
            return False

    def stop(self) -> None:
        if self._query is not None:
            self._query.stop()
