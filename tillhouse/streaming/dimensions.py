"""Initial load and incremental CDC sync of the dimension tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import project, shape, aggregate_by, union
from tillhouse.operators.keyed import earliest_per_key
from tillhouse.plans.dimensions import (
    DOCUMENT_CHANGE,
    encode_changes,
    transform_dimension_changes,
)
from tillhouse.plans.screening import select_accepted, rejected
from tillhouse.schemas import DIMENSION_KEY, DIMENSION_ROW, DIMENSION_VALUES
from tillhouse.settings import BinaryEncoding, Endpoint
from tillhouse.sinks.commits import BatchId
from tillhouse.sinks.scratch import scratch_path
from tillhouse.sources.tables import read_table
from tillhouse.streaming.job import DetailJob, StreamingJob, cached
from tillhouse.streaming.warehouse import Warehouse


class DimensionSync(StreamingJob):
    """Applies inserts, updates and deletes to the five dimension tables.

    The change with the highest log position is kept for each key, so arrival order does not matter. This job
    also quarantines CDC messages that fail to decode; other consumers of the change log skip them.
    """

    name = "dim_sync"

    def stream(self) -> DataFrame:
        self.warehouse.ensure_dimensions()
        return transform_dimension_changes(self.warehouse.change_stream())

    def position_path(self) -> str:
        """Return a separate checkpoint path per snapshot load, so changes newer than the snapshot are replayed."""
        return f"{super().position_path()}/load-{self.warehouse.dimensions.head.notes['load']}"

    def process(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        table = self.warehouse.dimensions
        with cached(batch_df):
            if self.settings.offsets_as_positions:
                _require_unique_offsets(batch_df)
            self.set_aside(batch_df, batch_id)
            # The snapshot already reflects all changes up to its log position, including deletes.
            table.merge(
                select_accepted(batch_df).filter(
                    f"seq > {table.head.notes['position']}"
                ),
                batch_id,
            )

    def catch_up_and_report(self) -> DataFrame:
        """Process new input and return the rows that were added, removed or changed."""
        table = self.warehouse.dimensions
        join_keys = list(DIMENSION_KEY)
        row_expr = f"struct({', '.join(DIMENSION_VALUES)})"
        version = table.head.version
        before_df = project(table.read(), *join_keys, old=row_expr)
        self.catch_up()
        after_df = project(
            table.read_changes(since=version),
            *join_keys,
            "seq",
            new=f"IF(deleted, NULL, {row_expr})",
        )
        diff_df = after_df.join(before_df, join_keys, "left").filter(
            "NOT (old <=> new)"
        )
        change_type = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
        return project(
            diff_df,
            *join_keys,
            effect=change_type,
            old_name="old.name",
            new_name="new.name",
            seq="seq",
        )


class DimensionFeedJob(DetailJob):
    """Publishes each dimension change as a document to upsert or a key to delete, deduplicating redeliveries."""

    name = "dim_change_feed"
    layout = DOCUMENT_CHANGE

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._published = self.state("published", {"seq": "bigint"}, ["seq"])

    def stream(self) -> DataFrame:
        return transform_dimension_changes(self.warehouse.change_stream())

    def process(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            seq_df = select_accepted(batch_df).select("seq")
            new_df = earliest_per_key(
                select_accepted(batch_df), ["seq"], "msg_id"
            ).join(self._published.lookup(seq_df), "seq", "anti")
            self.publish(union(encode_changes(new_df), rejected(batch_df)), batch_id)
            self._published.merge(seq_df, batch_id)


def dim_bootstrap(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the five dimension tables from the source snapshots, overwriting any stored under ``root``.

    Return the rows of all five in a unified schema, with nulls where a dimension lacks a column. Numeric
    nulls are filled with 0, except in the category tables, whose parents and levels are strings.
    """
    warehouse = Warehouse.over(spark, data_dir, root)
    warehouse.load_dimensions()
    return shape(warehouse.dimensions.read(), DIMENSION_ROW)


def dim_sync(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply the change log to the five dimension snapshots and return the resulting rows.

    An insert or update upserts the full row and a delete removes it. The highest log position takes precedence,
    so a redelivered insert does not restore a deleted row. Invalid records are quarantined.
    """
    job = DimensionSync(Warehouse.over(spark, data_dir, root)).catch_up()
    return shape(job.warehouse.dimensions.read(), DIMENSION_ROW)


def topic_order_sync(
    spark: SparkSession, data_dir: str, root: str | None = None, decoder: str = "python"
) -> DataFrame:
    """Apply the binary CDC topic to the five dimension tables in offset order and return the resulting rows.

    The messages have no log position, so a redelivered record is reapplied and can overwrite a newer change.
    ``last_offset`` is the offset of the last message applied to each row, or null for an untouched snapshot row.
    """
    job = DimensionSync(
        Warehouse.over_binary_topic(
            spark, data_dir, BinaryEncoding(decoder=decoder), root
        )
    ).catch_up()
    return project(
        job.warehouse.dimensions.read(), *DIMENSION_ROW, last_offset="msg_id"
    )


def dim_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dimension upserts and deletes, for syncing a key-value store without full exports.

    Each change emits one row, even if it is a no-op; redeliveries emit none. An upsert contains the
    row as a JSON document in the ``encode_dimension`` format.
    """
    return DimensionFeedJob(Warehouse.over(spark, data_dir)).catch_up().output.read()


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that change when a stopped dimension sync resumes and processes its backlog.

    The sync first processes the change log and stops. The backlog is then written to its second input, and it
    resumes from its checkpoint. Replayed records are no-ops and are not reported.
    """
    input_dir = scratch_path(spark, "inbox")
    warehouse = Warehouse.over(
        spark, data_dir, inputs={"change_messages": Endpoint(f"{input_dir}/*")}
    )
    DimensionSync(warehouse).catch_up()
    read_table(spark, data_dir, "change_backlog").write.parquet(f"{input_dir}/backlog")
    return DimensionSync(warehouse).catch_up_and_report()


def _require_unique_offsets(validated_df: DataFrame) -> None:
    """Raise ``ValueError`` if distinct changes in a batch share an offset, as can happen with multiple partitions."""
    changes_df = select_accepted(validated_df).distinct()
    if (
        not aggregate_by(changes_df, "seq", changes="count(*)")
        .filter("changes > 1")
        .isEmpty()
    ):
        raise ValueError(
            "different changes share an offset, so the offsets give no single order"
        )
