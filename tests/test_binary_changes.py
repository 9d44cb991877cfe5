"""Tests for the binary CDC topic. All messages, including the corrupt ones, are synthetic."""

from dataclasses import replace

import pytest
from google.protobuf import descriptor_pb2, message_factory, text_format
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_shop
from tests.shop import (
    Shop,
    encode_binary_change,
    minute_to_datetime,
    encode_protobuf_field,
)
from tests.support import assert_same_rows, rows, run_duckdb_query
from tillhouse.settings import BinaryEncoding, Endpoint, Settings
from tillhouse.sources.binary_changes import decode_binary
from tillhouse.sources.tables import MESSAGE
from tillhouse.sources.topics import require_single_partition, kafka_messages
from tillhouse.streaming.details import source_change_binary
from tillhouse.streaming.dimensions import DimensionSync, topic_order_sync
from tillhouse.streaming.warehouse import Warehouse

DESCRIPTOR_TEXT = """
file {
  name: "row.proto" syntax: "proto3"
  enum_type { name: "Kind" value { name: "INSERT" number: 0 } value { name: "DELETE" number: 1 } }
  message_type {
    name: "Row"
    field { name: "offset" number: 1 type: TYPE_INT64 }
    field { name: "source" number: 2 type: TYPE_STRING }
    field { name: "kind" number: 3 type: TYPE_ENUM type_name: ".Kind" }
    field { name: "cells" number: 4 type: TYPE_MESSAGE label: LABEL_REPEATED type_name: ".Row.CellsEntry" }
    field { name: "tags" number: 5 type: TYPE_STRING label: LABEL_REPEATED }
    nested_type {
      name: "CellsEntry" options { map_entry: true }
      field { name: "key" number: 1 type: TYPE_STRING }
      field { name: "value" number: 2 type: TYPE_STRING }
    }
  }
}
"""
DESCRIPTOR_SET = text_format.Parse(DESCRIPTOR_TEXT, descriptor_pb2.FileDescriptorSet())


@pytest.fixture
def encoding(tmp_path):
    (tmp_path / "row.desc").write_bytes(DESCRIPTOR_SET.SerializeToString())
    return BinaryEncoding(
        str(tmp_path / "row.desc"),
        "Row",
        "offset",
        "source",
        "kind",
        "cells",
        decoder="python",
    )


def create_messages_df(spark, bodies):
    messages = [(msg_id, None, body) for msg_id, body in enumerate(bodies)]
    return spark.createDataFrame(
        messages, "msg_id bigint, received_at timestamp, body binary"
    )


def test_protobuf_changes_round_trip(spark, encoding):
    message_class = message_factory.GetMessages(DESCRIPTOR_SET.file)["Row"]
    full_message = message_class(
        offset=2**62 + 1, source="goods", kind="INSERT", cells={"名": "😀"}
    ).SerializeToString()
    minimal_message = message_class(
        offset=2, source="goods", kind="DELETE"
    ).SerializeToString()
    decoded_df = decode_binary(
        create_messages_df(
            spark, [full_message, minimal_message, full_message[:-2], b"\xff", None]
        ),
        encoding,
    )
    assert [
        (row.seq, row.event_type, row.cols, row.reason)
        for row in decoded_df.orderBy("msg_id").collect()
    ] == [
        (2**62 + 1, "insert", {"名": "😀"}, None),
        (2, "delete", {}, None),
        *[(None, None, None, "envelope")] * 3,
    ]
    assert decoded_df.filter("msg_id = 3").first().raw == "/w=="


@pytest.mark.parametrize(
    "fault",
    [{"message": "Other"}, {"seq": "absent"}, {"table": "tags"}, {"columns": "source"}],
)
def test_rejects_incompatible_descriptor_before_reading_messages(
    spark, encoding, fault
):
    with pytest.raises(ValueError, match=next(iter(fault.values()))):
        decode_binary(create_messages_df(spark, []), replace(encoding, **fault))


def test_handles_duplicate_fields_unknown_fields_and_invalid_utf8(spark, tmp_path):
    shop = Shop()
    base_message = encode_binary_change("users", "update", {"a": "old", "b": "1"})
    extra_fields = (
        encode_protobuf_field(
            4, encode_protobuf_field(1, "a") + encode_protobuf_field(9, "unknown")
        )
        + encode_protobuf_field(2, "goods")
        + encode_protobuf_field(9, "?")
    )
    for body in (
        base_message + extra_fields,
        base_message + encode_protobuf_field(4, encode_protobuf_field(1, b"\xff")),
        encode_protobuf_field(2, "goods"),
    ):
        shop.message("change_binary", body)
    assert rows(source_change_binary(spark, shop.write(tmp_path))) == [
        (1, True, 1, "goods", "update", ["a", "b"], ["", "1"]),
        (2, False, *[None] * 5),
        (3, False, *[None] * 5),
    ]


def test_offset_based_sync_matches_equivalent_change_log(spark, tmp_path):
    shop = generate_edge_case_shop(seed=1)
    records = [
        (0, "goods", "delete", {"goodsId": "10"}, minute_to_datetime(0)),
        *shop.tables["change_log"][:150],
    ]
    records = [
        record
        for record in records
        if not record[0] or (record[3] or {}).get("goodsId") not in ("10", "010")
    ]
    shop.tables["change_log"] = [
        (offset + 1, *record[1:]) for offset, record in enumerate(records)
    ]
    shop.tables["change_binary"] = [
        (offset, minute_to_datetime(0), encode_binary_change(*record[1:4]))
        for offset, record in enumerate(records)
    ]
    expected_sql = """SELECT * EXCLUDE (seq, deleted), nullif(seq, 0) - 1 FROM dimension_log
                  QUALIFY seq = max(seq) OVER (PARTITION BY dim_name, dim_key) AND NOT deleted"""
    assert_same_rows(
        topic_order_sync(spark, shop.write(tmp_path)),
        run_duckdb_query(str(tmp_path), expected_sql),
    )


def test_rejects_offsets_without_total_ordering(spark, tmp_path):
    for source in (Endpoint("logs", "text"), Endpoint("one,other", "kafka")):
        with pytest.raises(ValueError, match="single order"):
            Settings("root", {"change_messages": source}, offsets_as_positions=True)
    kafka_df = spark.range(2).selectExpr(
        "id AS partition", "5L AS offset", "now() AS timestamp", "binary('') AS value"
    )
    with pytest.raises(Exception, match="no single order"):
        require_single_partition(kafka_messages(kafka_df, MESSAGE)).collect()

    shop = Shop()
    shop.tables["change_binary"] = [
        (
            0,
            minute_to_datetime(0),
            encode_binary_change("org", "delete", {"orgId": key}),
        )
        for key in "12"
    ]
    settings = Warehouse.over_binary_topic(
        spark, shop.write(tmp_path), BinaryEncoding(decoder="python")
    ).settings
    with pytest.raises(StreamingQueryException, match="no single order"):
        DimensionSync(Warehouse(spark, replace(settings, retries=0))).catch_up()
