"""Tests for warehouse job business rules and job execution, using hand-built cases."""

import time

import pytest
from pyspark.errors import StreamingQueryException

from tests.feed import IncrementalFeed
from tests.shop import Shop, minute_to_datetime
from tests.support import assert_meets_specification, rows
from tillhouse.frames import shape
from tillhouse.maintenance.carts import dwd_cart_backfill
from tillhouse.maintenance.dimensions import dim_point_in_time, encode_dimension
from tillhouse.maintenance.feeds import cdc_latest_per_key
from tillhouse.maintenance.order_lines import replay_rejects, restate
from tillhouse.plans.dimensions import decode_dump
from tillhouse.plans.order_lines import line_dimensions
from tillhouse.plans.shop_data import ShopData
from tillhouse.schemas import DIMENSION_ROW, GOODS
from tillhouse.settings import Endpoint
from tillhouse.streaming.details import (
    CommentJob,
    GoodsJob,
    OrderJob,
    OrderLineJob,
    dwd_click_log,
    dwd_goods,
)
from tillhouse.streaming.dimensions import DimensionSync, dim_bootstrap, dim_sync
from tillhouse.streaming.orders import OrderTimeoutJob
from tillhouse.streaming.warehouse import Warehouse


def test_order_lines_join_dimensions_as_of_their_log_position(spark, tmp_path):
    shop = Shop.with_catalogue()
    shop.line("insert", 1)
    shop.change("org", "delete", orgId=10)
    shop.goods("update", 7, goodsName=None)
    shop.line("insert", 2)
    shop.change("shops", "delete", shopId=5)
    shop.line("insert", 3)
    padded_id_seq = shop.line("insert", 4, goodsId="007")
    shop.change("goods_cats", "delete", catId=1)
    missing_category_seq = shop.line("update", 2, goodsNum=9)
    shop.change("goods", "delete", goodsId=7)
    shop.change("order_goods", "delete", ogId=1)

    job = OrderLineJob(Warehouse.over(spark, shop.write(tmp_path))).catch_up()
    output_df = job.output.read().select(
        "ogId", "goodsName", "goodsFirstCatName", "shopId", "cityName", "regionId"
    )
    assert rows(output_df) == [
        (1, "Kettle", "Home", 5, "City", 10),
        (2, None, "Home", 5, "City", 0),
        (3, None, "Home", 0, "", 0),
    ]
    assert rows(job.warehouse.lines.read().select("ogId", "goodsNum")) == [
        (2, 1),
        (3, 1),
    ]
    rejects_df = job.quarantine.read().selectExpr(
        "position", "reason", "record.cols['ogId']"
    )
    assert rows(rejects_df) == [
        (padded_id_seq, "goods", "4"),
        (missing_category_seq, "category", "2"),
    ]


def test_redelivered_change_does_not_mask_later_update_with_same_values(
    spark, tmp_path
):
    feed = IncrementalFeed(spark, tmp_path, "change_log")
    feed.shop.goods("update", 7, goodsName="Urn")
    feed.shop.goods("update", 7, goodsName="Pot")
    OrderLineJob(feed.deliver()).catch_up()
    feed.shop.tables["change_log"].append(feed.shop.tables["change_log"][0])
    feed.shop.goods("update", 7, goodsName="Urn")
    feed.shop.line("insert", 1)
    feed.shop.goods("update", 7, goodsName="Jug")
    assert rows(
        OrderLineJob(feed.deliver()).catch_up().output.read().select("goodsName")
    ) == [("Urn",)]


def test_each_review_batch_joins_latest_goods_dimension(spark, tmp_path):
    feed = IncrementalFeed(
        spark, tmp_path, "change_log", "comment_events", time_zone="Asia/Shanghai"
    )
    feed.shop.review(0)
    CommentJob(feed.deliver()).catch_up()
    feed.shop.goods("update", 7, goodsName="Urn")
    feed.shop.review(1)
    DimensionSync(feed.deliver()).catch_up()
    output_df = (
        CommentJob(feed.warehouse)
        .catch_up()
        .output.read()
        .select("createTime", "goodsName")
    )
    assert rows(output_df) == [
        ("2024-03-04 08:00:00", "Kettle"),
        ("2024-03-04 08:01:00", "Urn"),
    ]


def test_legacy_mode_preserves_three_known_bugs(spark, tmp_path):
    shop = Shop.with_catalogue()
    shop.hit(4 * 60 + 30, status=404, offset=480)
    shop.goods("update", 7, shopCatId1=21, shopCatId2=22)
    input_dir = shop.write(tmp_path)
    clicks_df = dwd_click_log(spark, input_dir, legacy=True)
    assert rows(clicks_df.select("responseStatus", "requestDateTime")) == [
        (0, "2024-03-03 16:30:00")
    ]
    assert rows(
        dwd_goods(spark, input_dir, legacy=True).select("shopCatId1", "shopCatName2")
    ) == [("22", "Top shelf")]


def test_goods_can_be_published_with_their_event_type(spark, tmp_path):
    shop = Shop.with_catalogue()
    shop.goods("delete", 7)
    job = GoodsJob(
        Warehouse.over(spark, shop.write(tmp_path), goods_event_type=True)
    ).catch_up()
    assert rows(job.output.read().select("goodsId", "eventType")) == [(7, "delete")]


def test_dimension_sync_quarantines_malformed_and_invalid_messages(spark, tmp_path):
    shop = Shop.with_catalogue()
    shop.message("change_backlog", '{"seq":')
    shop.message(
        "change_backlog",
        {
            "seq": 40,
            "tableName": "shops",
            "eventType": "update",
            "columns": {"shopId": 5},
        },
    )
    inputs = {
        "change_messages": Endpoint(f"{shop.write(tmp_path)}/change_backlog.parquet")
    }
    rejects_df = (
        DimensionSync(Warehouse.over(spark, str(tmp_path), inputs=inputs))
        .catch_up()
        .quarantine.read()
    )
    assert rows(rejects_df.select("position", "reason", "raw", "record.src_table")) == [
        (1, "json", '{"seq":', None),
        (40, "number", None, "shops"),
    ]


def test_dimension_export_round_trips(spark, awkward_dir):
    imported_df = decode_dump(encode_dimension(spark, awkward_dir)).filter(
        "status = 'ok' AND id = dim_key"
    )
    assert_meets_specification(
        shape(imported_df, DIMENSION_ROW, dim_key="bigint(id)"), "dim_sync", awkward_dir
    )


def test_order_timeout_is_triggered_by_unrelated_events_and_retracted_by_late_data(
    spark, tmp_path
):
    feed = IncrementalFeed(spark, tmp_path, "change_log")

    def run_timeout_job():
        return rows(
            OrderTimeoutJob(feed.deliver())
            .catch_up()
            .table.read()
            .select("orderId", "outcome")
        )

    feed.shop.order("insert", 1, 0, orderStatus=-2)
    feed.shop.order("insert", 2, 0, orderStatus=-2)
    feed.shop.change("users", "update", 15)
    assert run_timeout_job() == []
    feed.shop.change("users", "update", 16)
    assert run_timeout_job() == [(1, "open"), (2, "open")]
    feed.shop.order("update", 1, 15, isPay=1)
    feed.shop.order("update", 2, 17, isPay=1)
    assert run_timeout_job() == [(2, "paid_late")]


def test_follow_mode_processes_new_input_using_source_table_mapping(spark, tmp_path):
    feed = IncrementalFeed(
        spark,
        tmp_path,
        "change_log",
        trigger_seconds=0.2,
        source_tables={"goods": "shop_items"},
    )
    feed.shop.goods("insert", 8)
    query = DimensionSync(feed.deliver()).start(follow=True)
    try:
        query.processAllAvailable()
        feed.shop.change(
            "shop_items", "insert", goodsId=9, shopId=5, goodsCatId=3, shopPrice=1
        )
        feed.deliver()
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(feed.warehouse.dimension(GOODS)) == [
        (7, "Kettle", 5, 3, 20.0),
        (9, None, 5, 3, 1.0),
    ]


def test_failing_job_raises_after_exhausting_retries(spark, tmp_path):
    attempt_times = []

    class FailingJob(OrderJob):
        def process(self, df, batch):
            attempt_times.append(time.monotonic())
            raise RuntimeError("made-up failure")

    with pytest.raises(StreamingQueryException, match="made-up failure"):
        FailingJob(
            Warehouse.over(
                spark, Shop().write(tmp_path), retries=2, retry_delay_seconds=1
            )
        ).catch_up()
    assert len(attempt_times) == 3
    assert attempt_times[2] - attempt_times[1] >= 1


def test_reload_drops_keys_deleted_from_source(spark, tmp_path):
    shop = Shop.with_catalogue()
    root = str(tmp_path / "warehouse")
    dim_bootstrap(spark, shop.write(tmp_path / "before"), root)
    shop.tables["src_goods"] = [(8, "Urn", None, None, None)]
    goods_df = dim_bootstrap(spark, shop.write(tmp_path / "after"), root).filter(
        "dim_name = 'goods'"
    )
    assert rows(goods_df.select("dim_key", "shopId", "shopPrice")) == [(8, 0, 0.0)]


def test_dimension_sync_resumes_after_point_in_time_restore(spark, tmp_path):
    shop = Shop.with_catalogue()
    root = str(tmp_path / "warehouse")
    shop.goods("update", 7, 99, goodsName="Committed out of order")
    shop.change("users", "update", 10)
    shop.goods("update", 7, 20, goodsName="Later")
    input_dir = shop.write(tmp_path)

    def get_goods_name(dimensions_df):
        return dimensions_df.filter("dim_name = 'goods'").first()["name"]

    assert get_goods_name(dim_sync(spark, input_dir, root)) == "Later"
    assert (
        get_goods_name(
            dim_point_in_time(
                spark, input_dir, minute_to_datetime(10).isoformat(), root
            )
        )
        == "Committed out of order"
    )
    assert get_goods_name(dim_sync(spark, input_dir, root)) == "Later"


def test_replay_rejects_is_idempotent(spark, tmp_path):
    shop = Shop.with_catalogue()
    shop.line("insert", 1, goodsId=8)
    shop.tables["change_log"] *= 2
    shop.line("insert", 2, goodsId=9)
    shop.goods("insert", 8, goodsName="Late")
    input_dir = shop.write(tmp_path)
    job = OrderLineJob(Warehouse.over(spark, input_dir)).catch_up()
    lookup = ShopData(spark, input_dir).lookup()
    for _ in range(2):
        assert rows(
            replay_rejects(job.warehouse, lookup).select("ogId", "recovered")
        ) == [(1, True), (2, False)]
        assert rows(job.output.read().select("ogId", "goodsName", "regionName")) == [
            (1, "Late", "Region")
        ]


def test_redelivery_does_not_overwrite_restatement(spark, tmp_path):
    feed = IncrementalFeed(spark, tmp_path, "change_log")
    feed.shop.line("insert", 1)
    feed.shop.goods("update", 7, goodsName="Urn")
    table = OrderLineJob(feed.deliver()).catch_up().warehouse.lines
    lookup = ShopData(spark, feed.shop.write(tmp_path / "today")).lookup(
        *line_dimensions()
    )
    assert rows(restate(table, lookup)) == [(1, "goodsName", "Kettle", "Urn")]

    feed.shop.tables["change_log"].append(feed.shop.tables["change_log"][0])
    OrderLineJob(feed.deliver()).catch_up()
    assert rows(table.read().select("ogId", "goodsName")) == [(1, "Urn")]


def test_single_day_backfill_preserves_other_days(spark, tmp_path):
    shop = Shop.with_catalogue()
    root = str(tmp_path / "warehouse")
    shop.cart(10)
    shop.cart(24 * 60)
    dwd_cart_backfill(spark, shop.write(tmp_path / "before"), root=root)
    shop.goods("update", 7, 5, shopPrice=30)
    stored_df = dwd_cart_backfill(
        spark, shop.write(tmp_path / "after"), days=["2024-03-05"], root=root
    )
    assert rows(stored_df.select("msg_id", "goodsPrice")) == [(1, 20.0), (2, 30.0)]


def test_log_compaction_preserves_full_records(spark, tmp_path):
    shop = Shop()
    output_dir = str(tmp_path / "compacted")
    shop.goods("insert", 7)
    shop.goods("update", "007", goodsName="Urn")
    cdc_latest_per_key(spark, shop.write(tmp_path), output_dir)
    stored_df = spark.read.parquet(output_dir).selectExpr(
        "src_table", "cols['goodsName']", "changes"
    )
    assert rows(stored_df) == [("goods", "Urn", 2)]
