"""Test every exact report against hand-computed results on a small shop dataset."""

from datetime import date

import pyarrow as pa
import pytest

from tests.shop import Shop, millis, minute_to_datetime, format_minute
from tests.support import assert_same_rows, run_in_parallel
from tillhouse import catalog

MON, TUE, WED = (date(2024, 3, day) for day in (4, 5, 6))


def at(minute):
    return minute_to_datetime(minute).replace(tzinfo=None)


def build_small_shop():
    shop = Shop.with_catalogue()
    shop.tables["src_goods"] += [(8, "Pan", 5, 3, 10), (9, "Stray", 99, 2, 1)]
    first_order = {
        "userId": 1,
        "goodsMoney": 15,
        "realTotalMoney": 15,
        "createTime": format_minute(5),
    }
    shop.order("insert", 1, 5, **first_order, orderStatus=-2)
    shop.line("insert", 1, 5, goodsNum=2)
    shop.line("insert", 2, 5, goodsId=8, goodsPrice=10)
    shop.order("update", 1, 10, **first_order, orderStatus=1, isPay=1)
    shop.order(
        "update",
        1,
        70,
        **first_order,
        orderStatus=2,
        isPay=1,
        receiveTime=format_minute(70),
        commissionFee=3,
    )
    shop.goods("update", 7, 100, shopPrice=25, goodsStock=2, warnStock=5)
    shop.goods("update", 7, 200, shopPrice=25, goodsStock=9, warnStock=5)
    shop.order(
        "insert",
        2,
        1440,
        userId=2,
        isPay=1,
        goodsMoney="12.51",
        realTotalMoney="12.5",
        orderSrc=1,
    )
    shop.line("insert", 3, 1440, orderId=2)
    shop.line("insert", 4, 1440, orderId=2, goodsId=8, goodsPrice=10)
    shop.line("update", 5, 1440, orderId=3, goodsNum=4)
    shop.order(
        "insert", 4, 2880, userId=1, orderStatus=-2, goodsMoney=7, realTotalMoney=7
    )
    shop.tables["change_log"].append(shop.tables["change_log"][-1])
    shop.hit(
        0,
        "/search?kw=Red++Pot&campaign=Spring",
        user="u1",
        referer="https://Seek.test/x",
    )
    shop.hit(1, "/goods/7", user="u1")
    shop.hit(1, "/goods/8", address="9.9.9.9", status=404)
    shop.hit(1.5, "/goods/8", address="9.9.9.9", status=500)
    shop.cart(2, count=2)
    shop.cart(3, userId="2")
    shop.cart(3, userId="3", goodsId="8", guid="h", ip="9.9.9.9")
    shop.review(100, orderGoodsId="1")
    shop.review(110, orderGoodsId="1", starScore=2)
    shop.review(
        120,
        orderGoodsId="1",
        userId="2",
        starScore=4,
        assetsViedoJSON='["a.MP4"]',
        timestamp=millis(105),
    )
    doc = '{{"goodsId":{},"goodsName":"{}","shopId":5,"goodsCatId":3,"shopPrice":{}}}'
    cached = {
        "7": doc.format(7, "Kettle", 20),
        "8": doc.format(8, "Pan", 10),
        "77": None,
    }
    shop.tables["dim_cache"] += [("goods", *entry) for entry in cached.items()]
    return shop


_EXPECTED_BY_CHANNEL = {
    0: (1, 1, 1, 3, 15.0),
    1: (1, 1, 1, 2, 12.5),
    None: (2, 2, 1, 5, 27.5),
}
EXPECTED = {
    "order_daily_metrics": [
        (MON, 0, 0, 1, 1, 15.0, 15.0, 1, 15.0, 0, 0.0),
        (TUE, 1, 0, 1, 1, 12.5, 12.5, 1, 12.5, 0, 0.0),
        (WED, 0, 0, 1, 1, 7.0, 7.0, 0, 0.0, 0, 0.0),
    ],
    "category_sales_rollup": [
        (0, None, None, None, 5, 3, 9, 37.5, None),
        (1, 1, None, None, 5, 3, 9, 37.5, 1.0),
        (2, 1, 2, None, 5, 3, 9, 37.5, 1.0),
        (3, 1, 2, 3, 5, 3, 9, 37.5, 1.0),
    ],
    "region_sales_cube": [
        (week, region, channel, *measures)
        for week in (MON, None)
        for region in (10, None)
        for channel, measures in _EXPECTED_BY_CHANNEL.items()
    ],
    "top_goods_per_category": [
        (1, 1, 7, "Kettle", 7, 17.5, 7 / 9),
        (1, 2, 8, "Pan", 2, 20.0, 2 / 9),
    ],
    "shop_scorecard": [(5, "North", 2, 1, 3, 9, 37.5, 3, 11 / 3)],
    "shop_commission_settlement": [(0, 5, 1, 15.0, 3.0)],
    "org_subtree_sales": [
        (10, "Region", 2, 0.0, 37.5, 3),
        (11, "City", 1, 37.5, 37.5, 3),
    ],
    "order_line_reconciliation": [
        (2, "amount", 2, 12.5, 12.51),
        (3, "no_order", 1, 10.0, None),
        (4, "no_lines", 0, None, 7.0),
    ],
    "customer_rfm": [(1, 1, 1, 15.0, 1, 1, 3), (2, 0, 1, 12.5, 3, 1, 1)],
    "buyer_cohort_retention": [(MON, 0, 2, 2, 34.5, 1.0)],
    "user_device_groups": [("1", "1", 2, 1), ("2", "1", 2, 1), ("3", "3", 1, 1)],
    "order_lifecycle": [
        (1, at(5), at(10), at(10), at(70), None, 3600, 2, False),
        (2, at(1440), at(1440), None, None, None, None, 0, False),
        (4, at(2880), None, None, None, None, None, -2, False),
    ],
    "order_status_transitions": [
        (-2, 1, 1, 1, 300.0, 300, 1.0),
        (1, 2, 1, 1, 3600.0, 3600, 1.0),
    ],
    "order_status_daily_snapshot": [
        *[(day, 2, 1, 15.0) for day in (MON, TUE, WED)],
        *[(day, 0, 1, 12.5) for day in (TUE, WED)],
        (WED, -2, 1, 7.0),
    ],
    "goods_low_stock_spells": [(7, 60, at(100), at(200), "restock", 1, 2)],
    "price_change_effect": [(60, 7, at(100), 20.0, 25.0, 2, 1)],
    "goods_bought_together": [(7, 1, 8, 2, 2 / 3, 1.0), (8, 1, 7, 2, 1.0, 1.0)],
    "frequent_goods_bundles": [("7,8", 2, 2, True)],
    "cart_abandonment": [
        (1, "1", "7", at(2), False, 1, 180),
        (2, "2", "7", at(3), False, 2, 1437 * 60),
        (3, "3", "8", at(3), True, None, None),
    ],
    "purchase_funnel": [(MON, 1, 1, 1, 1, 1.0)],
    "order_referer_attribution": [
        (1, 1, 15.0, 1, "seek.test", "seek.test"),
        (2, 2, 12.5, 0, None, None),
        (4, 1, 7.0, 1, "seek.test", "seek.test"),
    ],
    "cart_province_flows": [
        ("", "10", 1, 1, 1, 10.0, 1.0),
        ("甲省", "10", 2, 1, 3, 75.0, 1.0),
    ],
    "review_purchase_check": [
        (1, "verified", 1),
        (2, "repeat", 1),
        (3, "other_user", 1),
    ],
    "goods_rating_summary": [(7, "Kettle", 2, 1, 0, 1, 3.0, 1, 1)],
    "traffic_hourly_by_province": [
        (at(0), "", 2, 1, 1, 20, 1, 1),
        (at(0), "甲省", 2, 1, 1, 20, 0, 0),
    ],
    "traffic_source_quality": [
        ("direct", "", 1, 1, 1, 1.0, 0.0),
        ("seek.test", "spring", 1, 1, 0, 0.0, 1.0),
    ],
    "page_flow": [
        ("entry", "/search", 1, 0.5),
        ("entry", "/goods", 1, 0.5),
        ("/search", "/goods", 1, 1.0),
        ("/goods", "/goods", 1, 1 / 3),
        ("/goods", "exit", 2, 2 / 3),
    ],
    "top_search_terms": [(MON, 1, "red pot", 1, 1)],
    "scraper_bursts": [("9.9.9.9", 2, at(1.5), at(1.5), 2, 1)],
    "dim_integrity_audit": [
        ("goods", 9, "no_shop", "99"),
        ("goods", 9, "short_path", "2"),
    ],
    "dim_cache_drift": [
        ("goods", "7", "stale"),
        ("goods", "77", "extra"),
        ("goods", "9", "missing"),
    ],
    "legacy_output_diff": [
        ("dwd_click_log", msg_id, "responseStatus", status, "0")
        for msg_id, status in enumerate(["200", "200", "404", "500"], 1)
    ],
    "change_sequence_anomalies": [(110, "order_goods", 5, "update_missing", None)],
    "change_log_profile": [
        (MON, "orders", "insert", 1, 0, 0, 10, 10),
        (MON, "orders", "update", 2, 0, 0, 40, 50),
        (TUE, "orders", "insert", 1, 0, 0, 80, 80),
        (WED, "orders", "insert", 2, 1, 0, 120, 120),
    ],
    "change_schema_drift": [
        ("order_goods", "goodsPrice", 5, 0, 0, 0, 2, 3, 0, 20, 110, 4)
    ],
    "change_field_audit": [(70, "goodsStock", "goods", 7, 60, at(200), "2", "9")],
    "topic_lateness_profile": [
        ("access_log", MON, 4, 0, 0, 0, 0),
        ("cart_events", MON, 3, 0, 0, 0, 0),
        ("comment_events", MON, 3, 1, 0, 900_000, 1),
    ],
    "stream_user_profile": [
        (1, at(0), at(2880), 2, 1, 1, 2, 2, 15.0),
        (2, at(3), at(1440), 2, 0, 1, 1, 1, 12.5),
        (3, at(3), at(3), 1, 0, 1, 0, 0, 0.0),
    ],
}
PARAMETERS = {
    "frequent_goods_bundles": {"min_baskets": 2},
    "scraper_bursts": {"min_hits": 2},
}
# For reports with many rows, compare only a filtered subset.
ROW_FILTERS = {
    "dim_cache_drift": "dim_name = 'goods'",
    "change_log_profile": "src_table = 'orders'",
    "change_schema_drift": "field = 'goodsPrice'",
    "change_field_audit": "src_table = 'goods'",
}


@pytest.fixture(scope="module")
def reports(request, spark, tmp_path_factory):
    data_dir = build_small_shop().write(tmp_path_factory.mktemp("small"))

    def run_report(name):
        result_df = catalog.queries()[name](spark, data_dir, **PARAMETERS.get(name, {}))
        return result_df.filter(ROW_FILTERS.get(name, "true")).toArrow()

    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if "reports" in item.fixturenames
    ]
    return run_in_parallel(run_report, selected)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_rows(reports, name):
    actual = reports[name].result()
    assert_same_rows(
        actual,
        pa.table(
            list(map(list, zip(*EXPECTED[name], strict=True))), actual.column_names
        ),
    )
