"""Builder for small input datasets. All names, addresses and messages in the tests are synthetic."""

import json
from collections import defaultdict
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import TABLES
from tillhouse.schemas import ORDERS
from tillhouse.sources.tables import INPUT_SCHEMAS

START_TIME = datetime(2024, 3, 4, tzinfo=UTC)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(11,2)": pa.decimal128(11, 2),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
}


def minute_to_datetime(minute: float) -> datetime:
    return START_TIME + timedelta(minutes=minute)


def format_minute(minute: float) -> str:
    return f"{minute_to_datetime(minute):%Y-%m-%d %H:%M:%S}"


def millis(minute: float) -> int:
    return round(minute_to_datetime(minute).timestamp() * 1000)


def log_line(
    minute: float,
    url: str = "/",
    user: str = "-",
    address: str = "10.0.0.1",
    status: int = 200,
    referer: str = "-",
    agent: str = "Browser/1.0",
    offset: int = 0,
    method: str = "GET",
    size: str = "10",
) -> str:
    local_time = minute_to_datetime(minute).astimezone(
        timezone(timedelta(minutes=offset))
    )
    request = f"{method} {url} HTTP/1.1"
    return f'{user} {address} - [{local_time:%d/%b/%Y:%H:%M:%S %z}] "{request}" {status} {size} "{referer}" "{agent}"'


def encode_protobuf_field(field_number: int, payload: bytes | str) -> bytes:
    """Encode a length-delimited Protocol Buffers field. The payload must be smaller than 16 kB."""
    data = payload.encode() if isinstance(payload, str) else payload
    length_varint = (
        [len(data)] if len(data) < 128 else [len(data) & 127 | 128, len(data) >> 7]
    )
    return bytes([field_number << 3 | 2, *length_varint]) + data


def encode_binary_change(table: str, event_type: str, cols: dict | None) -> bytes:
    """Encode a message for the binary CDC topic, omitting null columns."""
    entries = (
        encode_protobuf_field(1, name) + encode_protobuf_field(2, value)
        for name, value in (cols or {}).items()
        if value is not None
    )
    return (
        encode_protobuf_field(2, table)
        + encode_protobuf_field(3, event_type)
        + b"".join(encode_protobuf_field(4, entry) for entry in entries)
    )


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[sql_type])
            for name, sql_type in INPUT_SCHEMAS[table].items()
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


class Shop:
    """Builder for input table rows. Times are minutes after ``START_TIME``, and log positions increment by 10."""

    def __init__(self) -> None:
        self.tables: dict[str, list[tuple]] = defaultdict(list)
        self.seq = 0

    @classmethod
    def with_catalogue(cls) -> "Shop":
        """Create a builder seeded with goods 7 (category path 1 > 2 > 3), sold by shop 5 in city 11, region 10."""
        shop = cls()
        shop.tables["src_goods"].append((7, "Kettle", 5, 3, 20))
        shop.tables["src_goods_cats"] += [
            (1, 0, "Home", 1),
            (2, 1, "Kitchen", 2),
            (3, 2, "Kettles", 3),
        ]
        shop.tables["src_shops"].append((5, 11, "North", "North Ltd"))
        shop.tables["src_org"] += [(10, 0, "Region", 1), (11, 10, "City", 2)]
        shop.tables["src_shop_cats"] += [
            (21, 0, "Top shelf", 1),
            (22, 21, "Low shelf", 2),
        ]
        shop.tables["ip_ranges"].append((10 << 24, (10 << 24) + 255, "甲省乙市"))
        return shop

    def change(
        self, table: str, event_type: str, minute: float = 0, **fields: object
    ) -> int:
        self.seq += 10
        cols = {
            name: None if value is None else str(value)
            for name, value in fields.items()
        }
        self.tables["change_log"].append(
            (self.seq, table, event_type, cols, minute_to_datetime(minute))
        )
        return self.seq

    def order(
        self, event_type: str, order_id: object, minute: float = 0, **fields: object
    ) -> int:
        empty_row = {
            name: "" if sql_type == "string" else 0
            for name, sql_type in ORDERS.fields.items()
        }
        defaults = {
            "orderId": order_id,
            "dataFlag": 1,
            "createTime": format_minute(minute),
        }
        return self.change(
            "orders", event_type, minute, **empty_row | defaults | fields
        )

    def line(
        self, event_type: str, line_id: object, minute: float = 0, **fields: object
    ) -> int:
        defaults = {
            "ogId": line_id,
            "orderId": 1,
            "goodsId": 7,
            "goodsNum": 1,
            "goodsPrice": "2.50",
        }
        return self.change("order_goods", event_type, minute, **defaults | fields)

    def goods(
        self, event_type: str, goods_id: object, minute: float = 0, **fields: object
    ) -> int:
        defaults = {
            "goodsId": goods_id,
            "goodsName": "Kettle",
            "shopId": 5,
            "goodsCatId": 3,
            "shopPrice": 20,
        }
        return self.change("goods", event_type, minute, **defaults | fields)

    def message(
        self, topic: str, payload: str | bytes | dict | None, minute: float = 0
    ) -> int:
        body = (
            json.dumps(payload, ensure_ascii=False)
            if isinstance(payload, dict)
            else payload
        )
        msg_id = len(self.tables[topic]) + 1
        self.tables[topic].append((msg_id, minute_to_datetime(minute), body))
        return msg_id

    def hit(self, minute: float, url: str = "/", **log_fields: object) -> int:
        return self.message("access_log", log_line(minute, url, **log_fields), minute)

    def cart(self, minute: float, **fields: object) -> int:
        defaults = {
            "goodsId": "7",
            "userId": "1",
            "count": 1,
            "guid": "g",
            "addTime": millis(minute),
            "ip": "10.0.0.1",
        }
        return self.message("cart_events", defaults | fields, minute)

    def review(self, minute: float, **fields: object) -> int:
        defaults = {
            "userId": "1",
            "goodsId": "7",
            "starScore": 5,
            "timestamp": millis(minute),
        }
        return self.message("comment_events", defaults | fields, minute)

    def write(self, output_dir: Path) -> str:
        for table in TABLES:
            write_rows(output_dir / f"{table}.parquet", table, self.tables[table])
        return str(output_dir)
