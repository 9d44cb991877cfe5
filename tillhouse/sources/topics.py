"""Streaming sources: Kafka topics and file streams."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import extend, project
from tillhouse.schemas import Columns, ddl
from tillhouse.settings import Endpoint

_OFFSET_BITS = 48


def read_topic(spark: SparkSession, source: Endpoint, schema: Columns) -> DataFrame:
    """Read ``source`` as a streaming DataFrame with the given ``schema``.

    Kafka records and lines of ``text`` files are converted to messages with an ID, an arrival time and a
    payload. Files in other formats must already contain the columns. Without a checkpoint, a Kafka topic
    is read from its latest offsets unless the ``startingOffsets`` option overrides this.
    """
    reader = spark.readStream.format(source.format).options(**source.options)
    if source.format == "kafka":
        return kafka_messages(
            reader.option("subscribe", source.location).load(), schema
        )
    if source.format == "text":
        lines_df = reader.load(_to_glob(source.location))
        line_id_expr = "xxhash64(_metadata.file_path, value)"
        return _to_messages(
            lines_df, schema, line_id_expr, "_metadata.file_modification_time"
        )
    return reader.schema(ddl(schema)).load(_to_glob(source.location)).select(*schema)


def kafka_messages(df: DataFrame, schema: Columns) -> DataFrame:
    """Convert Kafka records to messages, packing the partition and offset into the message ID."""
    return _to_messages(
        df,
        schema,
        f"shiftleft(CAST(partition AS bigint), {_OFFSET_BITS}) + offset",
        "timestamp",
    )


def require_single_partition(messages_df: DataFrame) -> DataFrame:
    """Add a check that fails the batch if any Kafka message comes from a partition other than 0."""
    error_expr = "raise_error('the offsets of several partitions give no single order')"
    return extend(
        messages_df,
        msg_id=f"IF(shiftright(msg_id, {_OFFSET_BITS}) = 0, msg_id, {error_expr})",
    )


def _to_messages(
    df: DataFrame, schema: Columns, msg_id: str, received_at: str
) -> DataFrame:
    if "msg_id" not in schema:
        raise ValueError("encoded change records belong in the input 'change_messages'")
    payload_col, sql_type = list(schema.items())[-1]
    return project(
        df,
        msg_id=msg_id,
        received_at=received_at,
        **{payload_col: f"CAST(value AS {sql_type})"},
    )


def _to_glob(path: str) -> str:
    """Build a glob matching exactly ``path``, since file streams only accept a single file as a pattern."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]" if path[-1].isalnum() else path
