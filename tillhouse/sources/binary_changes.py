"""Decoding change records from Protocol Buffers messages."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.protobuf.functions import from_protobuf

from tillhouse.frames import extend
from tillhouse.functions.numbers import integer
from tillhouse.settings import BinaryEncoding
from tillhouse.sinks.folder import Folder
from tillhouse.sources.change_messages import to_change_records

_CONNECTOR = "org.apache.spark.sql.protobuf.ProtobufDataToCatalyst"
_COLUMNS_TYPE = "map<string,string>"
# Message schema of the shop's CDC topic, used when no descriptor file is configured.
_SHOP_DESCRIPTORS = """
file {
  name: "change.proto" package: "shop" syntax: "proto3"
  message_type {
    name: "RowChange"
    field { name: "commitMillis" number: 1 type: TYPE_INT64 label: LABEL_OPTIONAL }
    field { name: "tableName" number: 2 type: TYPE_STRING label: LABEL_OPTIONAL }
    field { name: "eventType" number: 3 type: TYPE_STRING label: LABEL_OPTIONAL }
    field {
      name: "columns" number: 4 type: TYPE_MESSAGE label: LABEL_REPEATED type_name: ".shop.RowChange.ColumnsEntry"
    }
    nested_type {
      name: "ColumnsEntry" options { map_entry: true }
      field { name: "key" number: 1 type: TYPE_STRING label: LABEL_OPTIONAL }
      field { name: "value" number: 2 type: TYPE_STRING label: LABEL_OPTIONAL }
    }
  }
}
"""


def decode_binary(
    messages_df: DataFrame, encoding: BinaryEncoding, by_offset: bool = False
) -> DataFrame:
    """Decode Protobuf messages into change records. Rejected payloads are Base64-encoded in ``raw``.

    Each message requires a table, an event type and a nonzero sequence number, unless ``by_offset``
    substitutes the message offset. Enum event types are mapped to their lowercase names. The descriptor
    is validated for these fields before any stream starts. Both decoders only deserialize; casting
    and record validation run in Spark.
    """
    descriptors = message_descriptors(messages_df.sparkSession, encoding)
    allowed_types = {
        encoding.table: ("text", "enum"),
        encoding.event: ("text", "enum"),
        encoding.columns: ("map of text",),
    }
    if not by_offset:
        allowed_types[encoding.seq] = ("integer", "text")
    field_types = _validate_field_types(descriptors, encoding.message, allowed_types)
    if encoding.decoder == "python":
        message_column = _parse_in_python(descriptors, encoding, field_types)
    else:
        message_column = _parse_in_connector(
            messages_df.sparkSession, descriptors, encoding
        )
    seq, table, event = (
        f"string(message.`{name}`)"
        for name in (encoding.seq, encoding.table, encoding.event)
    )
    decoded_expr = f"""struct(
        {"msg_id" if by_offset else f"nullif({integer(seq)}, 0)"} AS seq,
        nullif({table}, '') AS src_table,
        nullif({f"lower({event})" if field_types[encoding.event] == "enum" else event}, '') AS event_type,
        coalesce(CAST(message.`{encoding.columns}` AS {_COLUMNS_TYPE}), map()) AS cols)"""
    decoded_df = extend(
        messages_df.withColumn("message", message_column), decoded=decoded_expr
    )
    return to_change_records(decoded_df, raw="base64(body)", reason="'envelope'")


def message_descriptors(spark: SparkSession, encoding: BinaryEncoding) -> bytes:
    """Return the serialized ``FileDescriptorSet`` for ``encoding``."""
    if encoding.descriptor_path is None:
        from google.protobuf import descriptor_pb2, text_format

        return text_format.Parse(
            _SHOP_DESCRIPTORS, descriptor_pb2.FileDescriptorSet()
        ).SerializeToString()
    folder, _, file_name = encoding.descriptor_path.rpartition("/")
    return Folder(spark, folder or ".").read(file_name)


def _validate_field_types(
    descriptors: bytes, message_name: str, allowed_types: dict[str, tuple[str, ...]]
) -> dict[str, str]:
    """Validate the required fields against ``allowed_types`` and return each field's type."""
    from google.protobuf import descriptor_pb2, descriptor_pool

    pool = descriptor_pool.DescriptorPool()
    for file_proto in descriptor_pb2.FileDescriptorSet.FromString(descriptors).file:
        pool.Add(file_proto)
    try:
        fields = pool.FindMessageTypeByName(message_name).fields_by_name
    except KeyError:
        raise ValueError(f"the descriptor has no message {message_name!r}") from None

    def get_field_type(field) -> str:
        if field.message_type and field.message_type.GetOptions().map_entry:
            return (
                "map of text"
                if all(
                    get_field_type(subfield) == "text"
                    for subfield in field.message_type.fields
                )
                else "other"
            )
        integer_types = (
            field.CPPTYPE_INT32,
            field.CPPTYPE_INT64,
            field.CPPTYPE_UINT32,
            field.CPPTYPE_UINT64,
        )
        scalar_type = {field.TYPE_STRING: "text", field.TYPE_ENUM: "enum"}.get(
            field.type, "other"
        )
        return (
            "other"
            if field.is_repeated
            else "integer" if field.cpp_type in integer_types else scalar_type
        )

    field_types = {
        name: get_field_type(fields[name]) if name in fields else "absent"
        for name in allowed_types
    }
    for name, field_type in field_types.items():
        if field_type not in allowed_types[name]:
            raise ValueError(
                f"{message_name} needs a field {name!r} of the kind {' or '.join(allowed_types[name])}"
            )
    return field_types


def _parse_in_connector(
    spark: SparkSession, descriptors: bytes, encoding: BinaryEncoding
) -> Column:
    if not getattr(spark._jvm, "org.apache.spark.util.Utils").classIsLoadable(
        _CONNECTOR
    ):
        raise ValueError(
            'add the spark-protobuf connector to the session, or choose decoder = "python"'
        )
    options = {"mode": "PERMISSIVE", "emit.default.values": "true"}
    return from_protobuf(
        "body", encoding.message, options=options, binaryDescriptorSet=descriptors
    )


def _parse_in_python(
    descriptors: bytes, encoding: BinaryEncoding, field_types: dict[str, str]
) -> Column:
    message_name = encoding.message
    columns_field = encoding.columns
    scalar_fields = [name for name in field_types if name != columns_field]
    record_type = pa.struct(
        {
            **dict.fromkeys(scalar_fields, pa.string()),
            columns_field: pa.map_(pa.string(), pa.string()),
        }
    )

    @F.arrow_udf(
        ", ".join(
            [
                *(f"`{name}` string" for name in scalar_fields),
                f"`{columns_field}` {_COLUMNS_TYPE}",
            ]
        )
    )
    def parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
        from google.protobuf.message import DecodeError

        # Decode maps as repeated entries (their wire format); otherwise entries with unknown fields are dropped.
        def clear_map_entry_options(message_protos) -> None:
            for message_proto in message_protos:
                message_proto.options.ClearField("map_entry")
                clear_map_entry_options(message_proto.nested_type)

        pool = descriptor_pool.DescriptorPool()
        for file_proto in descriptor_pb2.FileDescriptorSet.FromString(descriptors).file:
            clear_map_entry_options(file_proto.message_type)
            pool.Add(file_proto)
        message_descriptor = pool.FindMessageTypeByName(message_name)
        message_class = message_factory.GetMessageClass(message_descriptor)
        enum_types = (
            message_descriptor.fields_by_name[name].enum_type for name in scalar_fields
        )
        enum_names = [
            {value.number: value.name for value in enum.values} if enum else {}
            for enum in enum_types
        ]

        def parse_message(body: bytes | None) -> tuple | None:
            try:
                message = message_class.FromString(body or b"")
            except DecodeError:
                return None
            values = (getattr(message, name) for name in scalar_fields)
            string_values = (
                str(names.get(value, value))
                for names, value in zip(enum_names, values, strict=True)
            )
            return *string_values, list(
                {
                    entry.key: entry.value for entry in getattr(message, columns_field)
                }.items()
            )

        for batch in batches:
            yield pa.array(
                [parse_message(body) for body in batch.to_pylist()], record_type
            )

    return parse_batches("body")
