"""Access to a warehouse's input streams and stored outputs."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import extend, project, union
from tillhouse.operators.ranges import RangeIndex
from tillhouse.plans.dimensions import to_source_schema, snapshot_rows
from tillhouse.plans.lookups import (
    Lookup,
    make_goods_path_lookup,
    make_lookup,
    build_location_index,
)
from tillhouse.plans.screening import REJECT
from tillhouse.schemas import (
    CHANGE_RECORD,
    DIMENSION_KEY,
    DIMENSION_ROW,
    DIMENSIONS,
    GOODS,
    SHOPS,
    WIDE_LINE,
    Columns,
    Dimension,
    SourceTable,
    columns,
)
from tillhouse.settings import BinaryEncoding, Endpoint, Settings
from tillhouse.sinks.commits import BatchId, commit_logs
from tillhouse.sinks.json_output import JsonOutput, publish
from tillhouse.sinks.keyed_table import KeyedTable
from tillhouse.sinks.scratch import scratch_path
from tillhouse.sources.binary_changes import decode_binary
from tillhouse.sources.change_messages import decode_json
from tillhouse.sources.changes import as_decoded, route, with_standard_names
from tillhouse.sources.tables import INPUT_SCHEMAS, read_input
from tillhouse.sources.topics import require_single_partition, read_topic


@dataclass(frozen=True)
class Warehouse:
    """Resolves the names in the settings to streams and tables. All reads and writes happen on demand."""

    spark: SparkSession
    settings: Settings

    @classmethod
    def over(
        cls, spark: SparkSession, data_dir: str, root: str | None = None, **settings
    ) -> "Warehouse":
        """Create a warehouse over the tables in ``data_dir``. Without ``root``, it lasts only for this application."""
        return cls(
            spark,
            Settings.for_folder(
                data_dir, root or scratch_path(spark, "warehouse"), **settings
            ),
        )

    @classmethod
    def over_binary_topic(
        cls,
        spark: SparkSession,
        data_dir: str,
        encoding: BinaryEncoding,
        root: str | None = None,
    ) -> "Warehouse":
        """Create a warehouse that reads binary change messages from ``data_dir``, ordered by offset."""
        inputs = {"change_messages": Endpoint(f"{data_dir}/change_binary.parquet")}
        ordering_settings = {"offsets_as_positions": True, "snapshot_position": -1}
        return cls.over(
            spark,
            data_dir,
            root,
            inputs=inputs,
            binary_encoding=encoding,
            **ordering_settings,
        )

    def path(self, name: str) -> str:
        """Return an output's path, which is under the root unless overridden in the settings."""
        return self.settings.outputs.get(name, f"{self.settings.root}/{name}")

    def topic(self, name: str) -> DataFrame:
        """Read the input ``name`` as a stream."""
        return read_topic(self.spark, self.settings.input(name), INPUT_SCHEMAS[name])

    def decoded_change_messages(self) -> DataFrame:
        """Decode the change topic's messages into records. Messages that fail to decode have a ``reason``."""
        encoding = self.settings.binary_encoding
        use_offsets = self.settings.offsets_as_positions
        source = self.settings.input("change_messages")
        messages_df = read_topic(
            self.spark,
            source,
            INPUT_SCHEMAS["change_binary" if encoding else "change_messages"],
        )
        if use_offsets and source.format == "kafka":
            messages_df = require_single_partition(messages_df)
        return (
            decode_binary(messages_df, encoding, use_offsets)
            if encoding
            else decode_json(messages_df, use_offsets)
        )

    def change_records(self, *tables: SourceTable) -> DataFrame:
        """Return the stream of change records for ``tables``."""
        return route(self.change_stream(), tables).select(*CHANGE_RECORD)

    def change_stream(self) -> DataFrame:
        """Return all change records with their ``msg_id``. Undecodable messages have a ``reason`` and no table."""
        streams = (
            [self.decoded_change_messages()]
            if "change_messages" in self.settings.inputs
            else []
        )
        if "change_log" in self.settings.inputs or not streams:
            streams.append(as_decoded(self.topic("change_log")))
        return with_standard_names(union(*streams), self.settings.source_tables)

    def places(self) -> RangeIndex:
        """Build the range index that maps client IP addresses to province and city."""
        return build_location_index(
            read_input(self.spark, "ip_ranges", self.settings.input("ip_ranges"))
        )

    def source_snapshots(
        self, dimensions: Sequence[Dimension] = DIMENSIONS
    ) -> DataFrame:
        """Read and union the source database's snapshots of ``dimensions``."""

        def load_snapshot(dimension: Dimension) -> DataFrame:
            snapshot_df = read_input(
                self.spark,
                dimension.snapshot_name,
                self.settings.input(dimension.snapshot_name),
            )
            return snapshot_rows(
                snapshot_df, dimension, self.settings.snapshot_position
            )

        return union(*map(load_snapshot, dimensions))

    def table(
        self, name: str, schema: Columns, keys: Sequence[str], **options: str
    ) -> KeyedTable:
        """Return the keyed table ``name``, which is empty until its first write."""
        threshold_bytes = self.settings.narrow_above_bytes
        return KeyedTable(
            self.spark,
            self.path(name),
            schema,
            keys,
            small_bytes=threshold_bytes,
            **options,
        )

    def output(self, name: str, schema: Columns) -> JsonOutput:
        """Return the JSON output ``name``."""
        return JsonOutput(
            self.spark, self.path(name), schema, self.settings.forward.get(name)
        )

    def quarantine(self, job_name: str) -> JsonOutput:
        """Return the output that holds a job's rejected records."""
        return self.output(f"rejects/{job_name}", REJECT)

    def publish(
        self, df: DataFrame, routes: dict[str, JsonOutput], batch_id: BatchId
    ) -> None:
        """Append each row to the output of its first matching route. Idempotent per batch."""
        publish(df, routes, batch_id, self.path("staging"))

    def obsolete_folders(self) -> list[str]:
        """List the folders that are not referenced by the latest version of any table."""
        path_patterns = [
            *(self.settings.root + "/*" * depth for depth in (1, 2, 3)),
            *self.settings.outputs.values(),
        ]
        return sorted(
            {
                folder
                for log in commit_logs(self.spark, path_patterns)
                for folder in log.obsolete_folders()
            }
        )

    @cached_property
    def dimensions(self) -> KeyedTable:
        """The five dimension tables, stored one per section and committed atomically to stay consistent.

        At equal log positions, decoded log records take precedence over messages, and earlier messages over later ones.
        """
        schema = DIMENSION_ROW | columns("seq bigint, msg_id bigint")
        order_by = "seq DESC, msg_id NULLS FIRST"
        return self.table(
            "dimensions",
            schema,
            list(DIMENSION_KEY),
            order=order_by,
            section="dim_name",
        )

    @cached_property
    def lines(self) -> KeyedTable:
        """The table of current wide order lines.

        A restatement increases ``revision``, so redeliveries cannot overwrite it. A repair increases ``repair``,
        so it can restore a row from an earlier log position.
        """
        schema = WIDE_LINE | columns("seq bigint, revision int, repair bigint")
        return self.table(
            "order_detail_current",
            schema,
            ["ogId"],
            order="repair DESC, seq DESC, revision DESC",
        )

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Read one stored dimension table with its source column names."""
        return to_source_schema(self.dimensions.read(dimension.name), dimension)

    def load_dimensions(self) -> None:
        """Overwrite the dimension tables with the source snapshots."""
        self.replace_dimensions(
            self.source_snapshots(), self.settings.snapshot_position
        )

    def replace_dimensions(self, df: DataFrame, position: int) -> None:
        """Overwrite the dimensions with their state as of a log position. The sync resumes after that position."""
        load_number = self.dimensions.head.notes.get("load", 0) + 1
        self.dimensions.replace(
            extend(df, msg_id="NULL"), position=position, load=load_number
        )

    def ensure_dimensions(self) -> None:
        """Load the dimension tables unless an earlier run has done so."""
        if not self.dimensions.head.version:
            self.load_dimensions()

    def whole_lookup(self) -> Lookup:
        """Build a lookup over all rows in the current version of the dimensions."""
        snapshot = self.dimensions.pinned()
        return make_lookup(
            {dimension.name: snapshot.read(dimension.name) for dimension in DIMENSIONS}
        )

    def newest_lookup(
        self, dimensions: Sequence[Dimension], facts_df: DataFrame, goods_id_expr: str
    ) -> Lookup:
        """Build a lookup over the current dimensions for cached messages whose goods ID is ``goods_id_expr``."""
        snapshot = self.dimensions.pinned()
        tables = {
            GOODS.name: self.needed_rows(snapshot, GOODS, facts_df, goods_id_expr)
        }
        if SHOPS in dimensions:
            tables[SHOPS.name] = self.needed_rows(
                snapshot, SHOPS, tables[GOODS.name], "shopId"
            )
        other_tables = {
            dim.name: snapshot.read(dim.name)
            for dim in dimensions
            if dim.name not in tables
        }
        return (
            make_lookup(tables | other_tables)
            if snapshot.is_small(GOODS.name)
            else make_goods_path_lookup(tables | other_tables, "msg_id")
        )

    def needed_rows(
        self,
        table: KeyedTable,
        dimension: Dimension,
        facts_df: DataFrame,
        *foreign_keys: str,
    ) -> DataFrame:
        """Read a dimension from ``table``: in full if small, else the rows matching ``foreign_keys`` in ``facts_df``.

        This lets a small batch scan a large dimension instead of shuffling it.
        """
        if table.is_small(dimension.name):
            return table.read(dimension.name)
        keys_df = project(
            facts_df, dim_key=f"explode(array({', '.join(foreign_keys)}))"
        )
        return table.lookup(keys_df, dimension.name)
