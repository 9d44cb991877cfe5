"""Warehouse configuration: inputs, outputs and job options."""

import tomllib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from tillhouse.schemas import DIMENSIONS, SOURCE_TABLES

TOPICS = ("change_log", "access_log", "cart_events", "comment_events")
LOOKUP_TABLES = ("ip_ranges", *(dimension.snapshot_name for dimension in DIMENSIONS))
CORE_JOBS = (
    "dim_sync",
    "dwd_order",
    "dwd_order_detail",
    "dwd_goods",
    "dwd_cart",
    "dwd_comments",
    "dwd_click_log",
)
JSON_OUTPUTS = (
    *CORE_JOBS[1:],
    "change_records",
    "cart_adds_once",
    "dim_change_feed",
    "order_detail_change_feed",
)
_QUARANTINES = tuple(
    f"rejects/{job}" for job in ("dim_sync", "order_current", *JSON_OUTPUTS[:-1])
)


@dataclass(frozen=True)
class Endpoint:
    """A Spark source or sink: a path, a Kafka topic or a database table.

    ``options`` are passed unchanged to the Spark connector named by ``format``.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def limits_batches(self) -> bool:
        """Whether a rate limit such as ``maxFilesPerTrigger`` splits a backlog into multiple micro-batches."""
        return any(
            name.lower().startswith("max") and name.lower().endswith("pertrigger")
            for name in self.options
        )


@dataclass(frozen=True)
class BinaryEncoding:
    """The Protocol Buffers message type and field names used to decode change records.

    Attributes:
        descriptor_path: A descriptor set generated by ``protoc --include_imports --descriptor_set_out``.
            Defaults to the shop's built-in message definition.
        decoder: ``connector`` parses in the JVM and requires spark-protobuf. ``python`` requires only the
            ``protobuf`` package on the executors, but parses one message at a time and is much slower.
    """

    descriptor_path: str | None = None
    message: str = "shop.RowChange"
    seq: str = "seq"
    table: str = "tableName"
    event: str = "eventType"
    columns: str = "columns"
    decoder: str = "connector"

    def __post_init__(self) -> None:
        _validate_names("decoder", [self.decoder], ("connector", "python"))


@dataclass(frozen=True)
class Settings:
    """Configuration for a single warehouse.

    Attributes:
        root: Shared directory for outputs, tables and checkpoints.
        inputs: The ``TOPICS`` and ``LOOKUP_TABLES`` required by the enabled jobs. Change records are read
            already decoded from ``change_log``, as raw messages from ``change_messages``, or from both.
        outputs: Directory overrides for outputs stored outside ``root``. Must be on the same file system.
        forward: Kafka topics that receive a copy of a JSON output.
        source_tables: Database names of the source tables, where they differ from the defaults.
        binary_encoding: The encoding of ``change_messages``. Defaults to JSON.
        offsets_as_positions: Order ``change_messages`` by offset, for messages without a log position.
            They must then be the only change source and come from a single partition.
        snapshot_position: The log position at which the snapshots were taken; -1 means before offset 0.
        time_zone: The time zone used to format event times in the outputs.
        legacy: Preserve three bugs that older consumers may rely on; see ``legacy_output_diff``.
        goods_event_type: Add an ``eventType`` field to the goods output so consumers can identify deletes.
        line_feed: Also append every change to the order line table to the ``order_detail_change_feed`` output.
        trigger_seconds: The interval at which a running job processes new input and checkpoints its progress.
        retries: Maximum number of restarts of a failed job before the run fails.
        narrow_above_bytes: The stored size above which a batch reads only the rows it references.
        payment_minutes: The payment timeout for unpaid orders.
        order_wait_minutes: Maximum commit time difference for joining an order line to its order.
        alert_min_errors: Minimum number of server errors in an hour required to raise an alert.
        alert_min_rate: Minimum request error rate required to raise an alert.
    """

    root: str
    inputs: Mapping[str, Endpoint]
    jobs: Sequence[str] = CORE_JOBS
    outputs: Mapping[str, str] = field(default_factory=dict)
    forward: Mapping[str, Endpoint] = field(default_factory=dict)
    source_tables: Mapping[str, str] = field(default_factory=dict)
    binary_encoding: BinaryEncoding | None = None
    offsets_as_positions: bool = False
    snapshot_position: int = 0
    time_zone: str = "UTC"
    legacy: bool = False
    goods_event_type: bool = False
    line_feed: bool = False
    trigger_seconds: float = 5
    retries: int = 5
    retry_delay_seconds: float = 5
    narrow_above_bytes: int = 10 * 2**20
    payment_minutes: int = 15
    order_wait_minutes: int = 10
    alert_min_errors: int = 3
    alert_min_rate: float = 0.1

    def __post_init__(self) -> None:
        _validate_names(
            "input", self.inputs, (*TOPICS, "change_messages", *LOOKUP_TABLES)
        )
        _validate_names(
            "source table", self.source_tables, [table.name for table in SOURCE_TABLES]
        )
        _validate_names(
            "JSON output to forward", self.forward, (*JSON_OUTPUTS, *_QUARANTINES)
        )
        if self.offsets_as_positions:
            topic = self.input("change_messages")
            has_multiple_sources = "change_log" in self.inputs or (
                topic.format == "kafka" and "," in topic.location
            )
            if has_multiple_sources or topic.format == "text":
                raise ValueError(
                    "offsets give a single order only if all changes come from one topic that has them"
                )

    def change_inputs(self) -> list[Endpoint]:
        """Return the configured sources of change records."""
        return [
            self.inputs[name]
            for name in ("change_log", "change_messages")
            if name in self.inputs
        ]

    def input(self, name: str) -> Endpoint:
        """Return the endpoint for the named input. Only inputs that are used need to be configured."""
        if name not in self.inputs:
            raise ValueError(f"the settings name no input {name!r}")
        return self.inputs[name]

    @classmethod
    def for_folder(cls, data_dir: str, root: str, **overrides) -> "Settings":
        """Create settings that read each input from ``<name>.parquet`` in ``data_dir``."""
        inputs = {
            name: Endpoint(f"{data_dir}/{name}.parquet")
            for name in (*TOPICS, *LOOKUP_TABLES)
        }
        if overrides.get("offsets_as_positions"):
            del inputs["change_log"]
        return cls(root, inputs | overrides.pop("inputs", {}), **overrides)

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        """Load settings from a TOML file whose keys match this class's attributes."""
        with open(path, "rb") as file:
            config = tomllib.load(file)
        for section in ("inputs", "forward"):
            config[section] = {
                name: Endpoint(**entry)
                for name, entry in config.get(section, {}).items()
            }
        if "binary_encoding" in config:
            config["binary_encoding"] = BinaryEncoding(**config["binary_encoding"])
        return cls(**config)


def _validate_names(kind: str, names: Iterable[str], allowed: Sequence[str]) -> None:
    for name in names:
        if name not in allowed:
            raise ValueError(
                f"unknown {kind} {name!r}; expected one of {', '.join(allowed)}"
            )
