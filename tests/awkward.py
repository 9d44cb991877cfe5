"""Generate a small shop dataset full of edge cases. The malformed records are synthetic and intentional.

Ids come from small ranges and timestamps from a coarse grid, so that ties, cycles, duplicate keys and
events exactly on a deadline are common. The date range spans a daylight saving time transition.
"""

import json
import random
from decimal import Decimal

from tests.shop import Shop, encode_binary_change, log_line, format_minute
from tillhouse.schemas import DIMENSIONS

_DAY = 24 * 60
_EDGE_CASE_NAMES = ["甲", "乙 ", "", None, 'say "hi"\n\\', "😀/é"]
_BAD_NUMBERS = ["", " 3", "1,299.00", "N/A", None, "1e3", "3\n", "1."]
_EVENT_TYPES = (
    ["insert"] * 6 + ["update"] * 8 + ["delete", "delete", "replace", "DELETE"]
)
_IP_ADDRESSES = [
    "10.0.0.0",
    "10.0.0.9",
    "10.0.15.255",
    "010.0.16.0",
    "10.0.40.1",
    "10.0.0.256",
    "2001:db8::1",
    "-",
]
_URLS = [
    "/",
    "/list/3?campaign=New+User&campaign=%C3%89t%C3%A9",
    "/search?kw=+Red++%E9%9E%8B+&x",
    "/search?kw=red+%E9%9E%8B#kw=no",
    "/search?kw=%zz&=1&&kw2=%ff%e4%b8",
    "/search?kw",
    "/go?g=https%3A%2F%2Fme%40Far.test%3A81%2Fa&r=plain",
    "/goods/007",
    "/goods/3/reviews",
    "/a#b?c",
    "/a?",
    "*",
    "/two words",
]
_MEDIA = ["[]", '["a.jpg"]', '[1,"b.MP4"]', ["c.mp4"], '["d.mp4"', '["e.mp4"]]', None]
_REFERERS = [
    "-",
    "",
    "https://www.mall.example/",
    "HTTP://Seek.test?q",
    "app://a@b.test:80/",
    "https://",
    'x\\" \\"y',
]


def generate_edge_case_shop(seed: int) -> Shop:
    return _EdgeCaseShopGenerator(seed).build()


class _EdgeCaseShopGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.shop = Shop()

    def build(self) -> Shop:
        self.snapshots()
        for minute in sorted(self.minute() for _ in range(1400)):
            self.pick(
                [self.order] * 3
                + [self.line] * 3
                + [self.goods] * 3
                + [self.small_dimension] * 2
            )(minute + self.pick([0, 0, 0, 0, -10, -_DAY]))
        self.large_baskets()
        self.disorder_log()
        self.backlog()
        self.dump()
        self.hits()
        self.events()
        self.binary_topic()
        return self.shop

    def minute(self) -> int:
        day = self.pick([0, 1, 3, 4, 6, 7, 8, 10, 22])
        return day * _DAY + self.pick([0, 120, 420]) + 5 * self.random.randrange(10)

    def number(self, *values: object) -> object:
        """Pick one of ``values``, occasionally adding a leading zero or returning a malformed number instead."""
        value = self.pick(values)
        draw = self.random.random()
        return (
            self.pick(_BAD_NUMBERS)
            if draw < 0.01
            else f"0{value}" if draw < 0.03 else value
        )

    def snapshots(self) -> None:
        tables = self.shop.tables
        name = lambda: self.pick(_EDGE_CASE_NAMES)
        parents = {
            1: 0,
            2: 1,
            3: 2,
            4: 2,
            5: 4,
            6: 7,
            7: 6,
            8: None,
            9: 9,
            10: 0,
            11: 10,
            12: 11,
        }
        for table in ("src_goods_cats", "src_org", "src_shop_cats"):
            tables[table] += [
                (node, parent, name(), self.pick([1, 3, None]))
                for node, parent in parents.items()
            ]
        tables["src_shops"] += [
            (key, self.pick([2, 3, 5, 6, 12, 1, 99, None]), name(), name())
            for key in range(1, 7)
        ]
        for key in range(1, 11):
            price = self.pick([Decimal("2.50"), Decimal(0), None])
            tables["src_goods"].append(
                (
                    key,
                    name(),
                    self.pick([1, 2, 3, 9, None]),
                    self.pick([3, 5, 6, 12, 2]),
                    price,
                )
            )
        base_ip = 10 << 24
        ip_ranges = [
            (0, 20000, "甲省乙市"),
            (5, 9, "丙市丁区"),
            (4000, 4096, None),
            (4095, 4095, "戊市"),
            (9, 3, "省"),
        ]
        tables["ip_ranges"] += [
            (base_ip + low, base_ip + high, location)
            for low, high, location in ip_ranges
        ]
        tables["ip_ranges"] += [
            (i, i, location)
            for i, location in enumerate(["甲省", "省省甲", "市", "", "甲省省"])
        ]

    def order(self, minute: int) -> None:
        self.shop.order(
            self.pick(_EVENT_TYPES),
            self.number(*range(minute // 500 + 4, minute // 500 + 10)),
            minute,
            userId=self.number(1, 1, 2, 3, 4, 5, 6, 7),
            orderStatus=self.number(-2, -2, -2, -1, -3, 0, 1, 2, 2),
            isPay=self.number(0, 1),
            isRefund=self.pick([0, 0, 0, 1]),
            orderSrc=self.number(0, 1),
            dataFlag=self.pick([1, 1, 1, -1]),
            payRand=self.pick([2**31 - 1] * 20 + [2**31]),
            goodsMoney=self.pick(["2.50", "2.51", "5"]),
            realTotalMoney=self.number("0.10", "0.20", "0.3", "-4", "+17.25"),
            commissionFee=self.pick(["1.00", "0"]),
            settlementId=self.pick([0, 1]),
            createTime=self.pick(
                [format_minute(minute)] * 9
                + ["0000-00-00 00:00:00", "2024-02-30 00:00:00", None]
            ),
            receiveTime=self.pick([format_minute(0), format_minute(minute), ""]),
            userName=self.pick(_EDGE_CASE_NAMES),
        )

    def line(self, minute: int) -> None:
        self.shop.line(
            self.pick(_EVENT_TYPES),
            self.number(*range(1, 150)),
            minute,
            orderId=self.number(*range(minute // 500 + 3, minute // 500 + 10)),
            goodsId=self.number(1, 1, 1, 2, 2, 3, 4, 5, 11, 12),
            goodsNum=self.number(1, 2, 0, -1),
            goodsPrice=self.number("2.50", "2.50", "0", "0.0005", "12500000.50"),
        )

    def goods(self, minute: int) -> None:
        self.shop.goods(
            self.pick(_EVENT_TYPES),
            self.number(*[1] * 8, *range(2, 12)),
            minute,
            goodsName=self.pick(["甲", "甲", *_EDGE_CASE_NAMES]),
            shopId=self.number(1, 1, 1, 2, 3, 9),
            goodsCatId=self.number(3, 3, 3, 5, 6, 12, 12, 2),
            shopPrice=self.number("2.5", "2.50", "3"),
            shopCatId1=self.number(1, 2, 99),
            shopCatId2=self.number(2, 3),
            goodsStock=self.number(-1, 4, 5, 6),
            warnStock=self.number(5),
        )

    def small_dimension(self, minute: int) -> None:
        table = self.pick(["shops"] * 6 + ["org", "goods_cats", "shop_cats", "Shops"])
        key = (
            self.pick([1] * 10 + [2, 3, 4])
            if table == "shops"
            else self.pick([2, 3, 4, 6, 13])
        )
        fields = {
            name: self.pick(_EDGE_CASE_NAMES)
            for name in ("shopName", "shopCompany", "orgName", "catName", "catSort")
        }
        fields |= dict.fromkeys(("shopId", "orgId", "catId"), self.number(key))
        fields |= {
            "areaId": self.number(2, 3, 5, 12, 99),
            "parentId": self.number(key - 1, key - 1, 10, 0),
        }
        self.shop.change(
            table,
            self.pick(["update"] * 20 + _EVENT_TYPES),
            minute,
            **fields,
            orgLevel=2,
        )

    def large_baskets(self) -> None:
        for order_id, goods in (
            (901, range(1, 90)),
            (902, range(3, 160, 2)),
            (903, [*range(1, 5), *range(100, 170)]),
        ):
            for goods_id in goods:
                self.shop.line(
                    "insert",
                    order_id * 1000 + goods_id,
                    22 * _DAY,
                    orderId=order_id,
                    goodsId=goods_id,
                )

    def disorder_log(self) -> None:
        change_log = self.shop.tables["change_log"]
        for index in self.random.sample(range(len(change_log)), 12):
            seq, table, event_type, _, commit_time = change_log[index]
            change_log[index] = (
                seq,
                table,
                event_type,
                self.pick([None, {}]),
                commit_time,
            )
        change_log += self.random.sample(change_log, 80)
        self.random.shuffle(change_log)

    def backlog(self) -> None:
        for seq, table, event_type, cols, _ in self.random.sample(
            self.shop.tables["change_log"], 90
        ):
            backlog_seq = self.pick(
                [seq, str(seq), self.shop.seq + self.random.randrange(1, 9)]
            )
            envelope = {
                "seq": backlog_seq,
                "tableName": table,
                "eventType": event_type,
                "columns": cols,
            }
            self.shop.message("change_backlog", envelope)
        prefix = '{"seq":99999,"tableName":"users","eventType":"update"'
        irregular_columns = ',"columns":{"b":1.5,"a":[1,"x"],"b":2.5,"c":{"d":1.5}}}'
        for suffix in (
            "",
            ',"columns":[]}',
            ',"columns":"{}"}',
            "} x",
            irregular_columns,
        ):
            self.shop.message("change_backlog", prefix + suffix)
        for body in (
            None,
            "",
            "[]",
            '{"seq":1.5,"tableName":"a","eventType":"b"}',
            '{"seq":1,"tableName":"a"}',
        ):
            self.shop.message("change_backlog", body)

    def dump(self) -> None:
        for dimension in DIMENSIONS:
            for row in self.shop.tables[dimension.snapshot_name]:
                row_json = json.dumps(
                    dict(zip(dimension.fields, row, strict=False)),
                    default=self.pick([float, str]),
                )
                key = self.pick([str(row[0])] * 9 + [f"0{row[0]}"])
                doc = self.pick([row_json] * 5 + [None, row_json[:-1], "{}"])
                self.shop.tables["dim_cache"].append((dimension.name, key, doc))
        self.shop.tables["dim_cache"].append(("users", "1", "{}"))

    def hits(self) -> None:
        for _ in range(900):
            minute = self.minute() + self.pick([0, 0, 0, 1 / 60, 59 / 60])
            line = log_line(
                minute,
                self.pick(
                    [
                        self.pick(_URLS),
                        f"/goods/{self.random.randint(1, 8)}{self.pick(['', '?a=1', '#top'])}",
                    ]
                ),
                user=self.pick(
                    ["-", "-", "u01", "guest", *(f"u{user}" for user in range(1, 11))]
                ),
                address=self.pick(_IP_ADDRESSES),
                status=self.pick([200] * 6 + [302, 404, 500]),
                referer=self.pick(_REFERERS),
                agent=self.pick(
                    ["Browser/1.0", "-", "", "two\nlines", 'a \\"quoted\\" ]\\" \\\\']
                ),
                offset=self.pick([0, 480, -300, 330]),
                method=self.pick(["GET"] * 5 + ["POST"]),
                size=self.pick(["10", "-", "007", "9" * 20]),
            )
            malformed = [
                f'{line} "a=\\"b\\"" "-"',
                line[:-1],
                f"{line}\n",
                line.replace("/Mar/", "/mar/"),
                None,
                "",
            ]
            self.shop.message(
                "access_log",
                self.pick([line] * 60 + malformed),
                minute + self.pick([0, 1, 1, 60, 90, -5]),
            )
        for second in range(70):
            self.shop.hit(
                59.5 + second // 2 * 4 / 60, f"/goods/{second}", address="10.0.0.77"
            )

    def events(self) -> None:
        for _ in range(300):
            self.shop.cart(
                self.minute() + self.pick([0, 0, 0.01]),
                goodsId=self.number(1, 1, "2", 3, 4, 5, 12),
                userId=self.number(1, "1", 2, 3, 4, 5, 6, 7, 10, ""),
                count=self.number(1, "2", 0, -1, None),
                guid=self.pick(
                    [
                        None,
                        "",
                        "3",
                        *(f"d{self.random.randrange(900)}" for _ in range(9)),
                    ]
                ),
                ip=self.pick([*_IP_ADDRESSES, None]),
            )
        order_lines = [
            row[3]
            for row in self.shop.tables["change_log"]
            if row[1] == "order_goods" and row[3]
        ]
        for cols in self.random.choices(order_lines[:150], k=300):
            self.shop.review(
                self.minute(),
                userId=self.pick(["1", "1", 2, 3, None]),
                orderGoodsId=cols["ogId"],
                goodsId=cols["goodsId"],
                starScore=self.number(1, "2", 3, 4, 5, 5, 0, 6),
                comments=self.pick([*_EDGE_CASE_NAMES, "tab\tbell\u0007 unit\u001f"]),
                assetsViedoJSON=self.pick(_MEDIA),
            )
        for topic in ("cart_events", "comment_events"):
            bodies = [row[2] for row in self.random.sample(self.shop.tables[topic], 20)]
            first = bodies[0]
            malformed = [
                None,
                "",
                "null",
                f"[{first}]",
                first[:-1],
                first + first,
                first.replace('"', "'"),
            ]
            for body in (
                *bodies,
                *malformed,
                f' {first[:-1]}, "goodsId": "3"}} ',
                first.replace(": 17", ": -17"),
            ):
                self.shop.message(topic, body, self.minute())

    def binary_topic(self) -> None:
        for _, table, event_type, cols, _ in self.shop.tables["change_log"][:400]:
            body = encode_binary_change(table, event_type, cols)
            self.shop.message(
                "change_binary",
                self.pick([body] * 30 + [body[:-1], b"", b"\xff", None]),
            )
