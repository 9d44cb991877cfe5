"""Tests for as-of jobs (batch boundaries, reloads, late-arriving dimensions) and their downstream feeds and archive."""

import pytest

from tests.awkward import generate_edge_case_shop
from tests.feed import IncrementalFeed
from tests.shop import Shop, minute_to_datetime, format_minute
from tests.support import rows, fetch_duckdb_rows
from tillhouse.maintenance.archive import archive_outputs, archive_table
from tillhouse.maintenance.exports import EXPORTED_TABLES, changes_since
from tillhouse.streaming.details import (
    GoodsJob,
    OrderJob,
    OrderLineJob,
    late_dimension_repair,
)
from tillhouse.streaming.dimensions import DimensionFeedJob, DimensionSync
from tillhouse.streaming.job import run_jobs


def test_stock_updates_do_not_create_history_versions(spark, tmp_path):
    feed = IncrementalFeed(spark, tmp_path, "change_log")
    for batch in range(4):
        for stock in range(3):
            feed.shop.goods("update", 7, goodsStock=10 * batch + stock)
        job = OrderLineJob(feed.deliver()).catch_up()
        assert job.history.periods.keys_where("dim_name = 'goods'").count() == 1


def test_late_dimension_change_is_reported_and_order_lines_are_repaired(
    spark, tmp_path
):
    feed, source = (
        IncrementalFeed(spark, tmp_path, "change_log", line_feed=True),
        Shop(),
    )
    source.line("insert", 1)
    late_seqs = [source.goods("update", 7, goodsName="Urn")]
    source.line("insert", 2)
    source.goods("update", 7, goodsStock=5)
    source.line("insert", 3)
    late_seqs += [
        source.goods("insert", 8, goodsName="Pan"),
        source.change("goods", "delete", goodsId=7),
    ]
    source.line("insert", 4, goodsId=8)
    retracted_seqs = [source.line("update", 1, goodsNum=9), source.line("insert", 5)]
    change_log, replica, progress = source.tables["change_log"], {}, {}

    def process_batch(records):
        nonlocal progress
        feed.shop.tables["change_log"] += records
        changes_df, progress = (
            OrderLineJob(feed.deliver()).catch_up().store.feed.read_after(progress)
        )
        for _, action, *line in rows(
            changes_df.select("seq", "action", "ogId", "goodsName", "goodsNum")
        ):
            replica[line[0]] = tuple(line) if action == "upsert" else None
        stored_rows = rows(
            feed.warehouse.lines.read().select("ogId", "goodsName", "goodsNum")
        )
        assert sorted(filter(None, replica.values())) == stored_rows
        return stored_rows

    expected_initial = [
        (1, "Kettle", 9),
        (2, "Kettle", 1),
        (3, "Kettle", 1),
        (5, "Kettle", 1),
    ]
    expected_repaired = [
        (1, "Kettle", 1),
        (2, "Urn", 1),
        (3, "Kettle", 1),
        (4, "Pan", 1),
    ]
    assert (
        process_batch([record for record in change_log if record[0] not in late_seqs])
        == expected_initial
    )
    assert (
        process_batch([record for record in change_log if record[0] in late_seqs])
        == expected_repaired
    )
    progress_before_replay = progress
    assert (
        process_batch(change_log) == expected_repaired
        and progress == progress_before_replay
    )
    job = OrderLineJob(feed.warehouse)
    assert rows(job.history.late.read().select("seq", "published")) == [
        (seq, source.seq) for seq in late_seqs
    ]
    assert rows(job.store.rejects().select("position", "reason")) == [
        (seq, "goods") for seq in retracted_seqs
    ]


def test_late_dimension_repair_reports_added_changed_and_removed_rows(
    spark, awkward_dir, tmp_path
):
    shop = generate_edge_case_shop(seed=1)
    cutoff = minute_to_datetime(4 * 24 * 60)
    delayed_tables = [dimension.name for dimension in OrderLineJob.dimensions]
    shop.tables["change_log"] = [
        row
        for row in shop.tables["change_log"]
        if row[1] not in delayed_tables or row[4] < cutoff
    ]
    before, after = (
        {
            row[0]: row
            for row in fetch_duckdb_rows(data_dir, "SELECT * FROM order_detail_current")
        }
        for data_dir in (shop.write(tmp_path), awkward_dir)
    )
    expected = {("removed", key, *[None] * 19) for key in before.keys() - after}
    expected |= {
        ("changed" if row[0] in before else "added", *row)
        for row in {*after.values()} - {*before.values()}
    }
    assert {row[0] for row in expected} == {"added", "changed", "removed"}
    actual = rows(late_dimension_repair(spark, awkward_dir, cutoff.isoformat()))
    assert set(actual) == expected and len(actual) == len(expected)


def test_dimension_reload_applies_to_new_order_lines_and_goods(spark, tmp_path):
    feed = IncrementalFeed(spark, tmp_path, "change_log")
    feed.warehouse.load_dimensions()
    feed.shop.line("insert", 1)
    feed.shop.goods("insert", 20)
    feed.shop.change("org", "update", orgId=11, parentId=10, orgName="Town", orgLevel=2)
    run_jobs([OrderLineJob(feed.deliver()), GoodsJob(feed.warehouse)])

    feed.shop.tables["src_goods"] = [(7, "Urn", 5, 3, 20), (8, "Pan", 6, 3, 10)]
    feed.shop.tables["src_shops"] = [(6, 11, "South", "South Ltd")]
    feed.shop.write(tmp_path)
    feed.warehouse.load_dimensions()
    feed.shop.line("insert", 2)
    feed.shop.line("insert", 3, goodsId=8)
    feed.shop.goods("insert", 21)
    feed.shop.goods("insert", 22, shopId=6)
    feed.shop.tables["change_log"].append(feed.shop.tables["change_log"][0])
    run_jobs(
        [
            line_job := OrderLineJob(feed.deliver()),
            goods_job := GoodsJob(feed.warehouse),
        ]
    )
    assert rows(
        line_job.output.read().select("ogId", "goodsName", "shopName", "cityName")
    ) == [
        *[(1, "Kettle", "North", "City")] * 2,
        (2, "Urn", "", ""),
        (3, "Pan", "South", "Town"),
    ]
    assert rows(goods_job.output.read().select("goodsId", "shopName")) == [
        (20, "North"),
        (21, ""),
        (22, "South"),
    ]


def test_exports_and_change_feed_are_incremental(spark, tmp_path):
    feed = IncrementalFeed(spark, tmp_path, "change_log")
    feed.shop.line("insert", 1)
    feed.shop.goods("insert", 8)
    job_classes = [DimensionSync, DimensionFeedJob, OrderLineJob]
    run_jobs([job_class(feed.deliver()) for job_class in job_classes])
    (snapshot_df, dimension_cursor), (_, line_cursor) = (
        changes_since(feed.warehouse, name) for name in EXPORTED_TABLES
    )
    _, progress = DimensionFeedJob(feed.warehouse).output.read_after({})
    assert snapshot_df.count() == 10

    delete_seq = feed.shop.change("goods", "delete", goodsId=8)
    update_seq = feed.shop.goods("update", 7, shopPrice="2" + "0" * 23, goodsName=None)
    feed.shop.line("delete", 1)
    run_jobs([job_class(feed.deliver()) for job_class in job_classes])
    expected_json = '{"goodsCatId":3,"goodsId":7,"shopId":5,"shopPrice":2.0E23}'
    expected = [
        (delete_seq, "goods", "8", "delete", None),
        (update_seq, "goods", "7", "upsert", expected_json),
    ]
    assert (
        rows(changes_since(feed.warehouse, "dimensions", dimension_cursor)[0])
        == expected
    )
    assert (
        rows(DimensionFeedJob(feed.warehouse).output.read_after(progress)[0])
        == expected
    )
    line_changes_df, _ = changes_since(
        feed.warehouse, "order_detail_current", line_cursor
    )
    assert rows(line_changes_df.select("action", "ogId", "orderId")) == [
        ("delete", 1, None)
    ]

    feed.warehouse.load_dimensions()
    with pytest.raises(ValueError, match="has been reloaded"):
        changes_since(feed.warehouse, "dimensions", dimension_cursor)


def test_archived_lines_move_to_earliest_order_date_partition(spark, tmp_path):
    feed = IncrementalFeed(spark, tmp_path, "change_log")

    def run_and_archive():
        run_jobs([OrderJob(feed.deliver()), OrderLineJob(feed.warehouse)])
        archive_outputs(feed.warehouse)
        lines_df = archive_table(feed.warehouse, "dwd_order_detail").read()
        return rows(lines_df.selectExpr("ogId", "day(event_day)")), len(
            lines_df.inputFiles()
        )

    feed.shop.line("insert", 1)
    assert run_and_archive() == ([(1, None)], 1)
    feed.shop.order("insert", 1, createTime=format_minute(24 * 60))
    assert run_and_archive() == ([(1, 5)], 1)
    feed.shop.order("insert", 1)
    feed.shop.line("insert", 2)
    assert run_and_archive() == run_and_archive() == ([(1, 4), (2, 4)], 1)
    assert archive_table(feed.warehouse, "dwd_order").read().count() == 2
