"""Tests for source connectors and codecs. The malformed messages are synthetic."""

import random
import re
from datetime import datetime
from itertools import product
from unittest.mock import MagicMock

import pytest

from tests.shop import Shop, log_line
from tests.support import rows
from tillhouse.frames import extend
from tillhouse.plans.dimensions import decode_dump
from tillhouse.schemas import GOODS, SOURCE_TABLES
from tillhouse.settings import Endpoint
from tillhouse.sources.access_log import split_lines
from tillhouse.sources.change_messages import decode_json
from tillhouse.sources.changes import with_validity
from tillhouse.sources.tables import MESSAGE, read_input
from tillhouse.sources.topics import kafka_messages
from tillhouse.stages.messages import parse_access_log_extended, url_query_params
from tillhouse.streaming.details import ClickJob
from tillhouse.streaming.warehouse import Warehouse


def create_messages_df(spark, bodies):
    records = [(msg_id, None, body) for msg_id, body in enumerate(bodies)]
    return spark.createDataFrame(
        records, "msg_id bigint, received_at timestamp, body string"
    )


def test_unquoted_numbers_preserve_original_text(spark):
    columns = '{"a":12500000.50,"b":"1.50","c":[1.5],"d":null}'
    body = (
        '{"seq":"5","tableName":"goods","eventType":"update","columns":' + columns + "}"
    )
    record = decode_json(create_messages_df(spark, [body])).first()
    assert record.cols == {"a": "12500000.50", "b": "1.50", "c": "[1.5]", "d": None}

    doc_prefix = '{"goodsId":1,"shopId":2,"goodsCatId":3,"shopPrice":'
    docs = [("goods", "1", doc_prefix + suffix) for suffix in ("12500000.5}", "1e3}")]
    decoded_df = decode_dump(
        spark.createDataFrame(docs, "dim_name string, dim_key string, doc string")
    )
    assert rows(decoded_df.select("status", "shopPrice", "reason")) == [
        ("ok", 12500000.5, None),
        ("rejected", None, "number"),
    ]


def is_valid_number(text, sql_type):
    if sql_type == "double":
        return bool(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text or ""))
    limit = 2 ** {"int": 31, "bigint": 63}[sql_type]
    return bool(re.fullmatch("[+-]?[0-9]+", text or "")) and -limit <= int(text) < limit


def test_validation_ignores_field_order_and_text_fields(spark):
    rng = random.Random(5)
    boundaries = [
        sign * (2**bits + offset)
        for sign in (1, -1)
        for bits in (31, 63)
        for offset in (-100, -1, 0, 1, 10**8)
    ]
    texts = [
        *map(str, boundaries),
        "0" * 30 + "7",
        "-02147483648",
        "-0",
        "+00",
        "1.50",
        "1,2",
        "1.",
        "",
        "-",
        None,
    ]
    records, expected = [], []
    for table, text, shuffled in product(SOURCE_TABLES, texts, (False, True)):
        for name, sql_type in table.numbers.items():
            json_like_text = f'1,"{name}":"1"'
            cols = {
                field: "1" if field in table.numbers else json_like_text
                for field in table.fields
            } | {name: text}
            entries = (
                rng.sample(list(cols.items()), len(cols))
                if shuffled
                else list(cols.items())
            )
            records.append((len(records), table.name, "update", entries))
            expected.append((len(expected), is_valid_number(text, sql_type)))
    input_df = spark.createDataFrame(
        records,
        "seq bigint, src_table string, event_type string, entries array<struct<name:string,text:string>>",
    )
    validated_df = with_validity(
        extend(input_df, cols="map_from_entries(entries)"), SOURCE_TABLES
    )
    assert rows(validated_df.select("seq", "sound")) == expected


def test_split_lines_matches_reference_regex_on_fuzzed_input(spark):
    rng = random.Random(5)
    quoted = r'"((?:[^"\\]|\\.)*)"'
    pattern = re.compile(
        rf"(?as)(\S+) (\S+) (\S+) \[([^\]]+)\] {quoted} \d\d\d (\d+|-) {quoted} {quoted}"
    )
    lines = []
    for _ in range(5000):
        line = 'us ad lo [ti me] "GET /a H" 200 15 "re f" "ag e"'
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(line) + 1)
            line = (
                line[:pos]
                + rng.choice(['"', "\\", '\\"', "\\\\", " ", "]", "\n", ']"', "  "])
                + line[pos:]
            )
        lines.append(line)
    parsed_df = split_lines(
        create_messages_df(spark, lines).withColumnRenamed("body", "log_line")
    ).filter("well_formed")
    assert rows(
        parsed_df.select(
            "msg_id", "uid", "address", "logname", "logged", "bytes", "referer", "agent"
        )
    ) == [
        (msg_id, *match.group(1, 2, 3, 4, 6, 7, 8))
        for msg_id, match in enumerate(map(pattern.fullmatch, lines))
        if match
    ]


def test_undecodable_messages_keep_raw_body_and_reject_reason(spark):
    bodies = [
        '{"seq":1',
        '{"seq":1,"tableName":"goods","eventType":"update","columns":[]}',
    ]
    assert rows(
        decode_json(create_messages_df(spark, bodies)).select("msg_id", "reason", "raw")
    ) == [
        (0, "json", bodies[0]),
        (1, "envelope", bodies[1]),
    ]


def test_kafka_records_are_converted_to_messages(spark):
    kafka_df = spark.sql(
        "SELECT 2 AS partition, 5L AS offset, timestamp_seconds(0) AS timestamp, binary('中') AS value"
    )
    assert rows(kafka_messages(kafka_df, MESSAGE)) == [
        ((2 << 48) + 5, datetime(1970, 1, 1), "中")
    ]


def test_jdbc_read_is_partitioned_by_key_range(spark):
    mock_spark = MagicMock()
    table_df = spark.sql(
        "SELECT 3 goods_id, 'x' goods_name, 1 shop_id, 2 goods_cat_id, 1.5 shop_price, 1 unused"
    )
    mock_spark.read.load.side_effect = [spark.sql("SELECT 3, 900"), table_df]
    source = Endpoint(
        "shop.goods", "jdbc", {"url": "jdbc:made-up", "numPartitions": "4"}
    )
    loaded_df = read_input(mock_spark, "src_goods", source)
    assert dict(loaded_df.dtypes) == GOODS.snapshot_columns
    assert mock_spark.read.load.call_args.kwargs == {
        "format": "jdbc",
        "url": "jdbc:made-up",
        "dbtable": "shop.goods",
        "numPartitions": "4",
        "partitionColumn": "goods_id",
        "lowerBound": "3",
        "upperBound": "900",
    }


def test_reads_topic_from_plain_text_log_files(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "access.log").write_text(
        f"{log_line(0)}\n{log_line(0)}\njunk\n"
    )
    inputs = {"access_log": Endpoint(str(tmp_path / "logs"), "text")}
    job = ClickJob(
        Warehouse.over(spark, Shop.with_catalogue().write(tmp_path), inputs=inputs)
    ).catch_up()
    assert rows(job.output.read().select("province", "city")) == [("甲省", "乙市")] * 2
    assert rows(job.quarantine.read().select("reason", "raw")) == [("format", "junk")]


def test_log_fields_and_query_params_are_selectable(spark, tmp_path):
    shop = Shop()
    shop.message("access_log", log_line(0) + ' "a=1" "-"')
    shop.hit(0, "/?a=1&b=2&a=3")
    data_dir = shop.write(tmp_path)
    assert rows(parse_access_log_extended(spark, data_dir, ["cookie", "addr"])) == [
        (1, "a=1", None)
    ]
    assert rows(url_query_params(spark, data_dir, "a")) == [(2, "a", "3", None)]
    with pytest.raises(ValueError, match="unknown log fields: colour"):
        parse_access_log_extended(spark, data_dir, ["colour"])
