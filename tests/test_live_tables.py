"""A late record must cause a live table to read and write only the affected rows."""

from collections import Counter

import pytest

from tests.feed import IncrementalFeed
from tillhouse.sinks.keyed_table import KeyedTable
from tillhouse.streaming.orders import LineOrderJoinJob
from tillhouse.streaming.traffic import TrendingGoodsJob, VisitorSessionsJob


def measure_catch_up_cost(job):
    """Run the job and return (rows read, rows written), asserting that every lookup uses the leading key column."""
    row_counts, lookup_keys = Counter(), set()
    original_lookup = KeyedTable.lookup
    original_merge = KeyedTable.merge

    def spy_lookup(table, keys_df, *args):
        matched_df = original_lookup(table, keys_df, *args)
        row_counts["read"] += matched_df.count()
        lookup_keys.add((table.keys[0], keys_df.columns[0]))
        return matched_df

    def spy_merge(table, updates_df, *args, **kwargs):
        row_counts["written"] += updates_df.count()
        original_merge(table, updates_df, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(KeyedTable, "lookup", spy_lookup)
        patch.setattr(KeyedTable, "merge", spy_merge)
        job.catch_up()
    assert all(sort_key == lookup_key for sort_key, lookup_key in lookup_keys)
    return row_counts["read"], row_counts["written"]


def test_late_hit_rewrites_only_adjacent_sessions(spark, tmp_path):
    feed = IncrementalFeed(spark, tmp_path, "access_log")
    for hour in range(200):
        for user in range(1, 6):
            feed.shop.hit(60 * hour, user=f"u{user}")
    VisitorSessionsJob(feed.deliver()).catch_up()
    feed.shop.hit(90, user="u1")
    for user in range(1, 6):
        feed.shop.hit(60 * 201, user=f"u{user}")
    job = VisitorSessionsJob(feed.deliver())
    assert measure_catch_up_cost(job) == (2, 8)
    assert job.table.read().count() == 1004


def test_late_view_updates_daily_ranking_incrementally(spark, tmp_path):
    feed = IncrementalFeed(spark, tmp_path, "access_log")
    for goods_id in range(1, 600):
        feed.shop.hit(goods_id % 2 * 24 * 60, f"/goods/{goods_id}")
    TrendingGoodsJob(feed.deliver()).catch_up()
    feed.shop.hit(0, "/goods/500", user="u1")
    job = TrendingGoodsJob(feed.deliver())
    # One item's audience row is read twice and written once. That day's top 10 are read, retracted and rewritten.
    assert measure_catch_up_cost(job) == (2 + 10, 1 + 2 * 10)
    assert (
        job.table.read().filter("day(view_day) = 4 AND trend_rank = 1").first().goodsId
        == 500
    )


def test_late_order_looks_up_its_lines_by_key(spark, tmp_path):
    feed = IncrementalFeed(spark, tmp_path, "change_log")
    for line_id in range(1000):
        feed.shop.line("insert", line_id, orderId=line_id // 2)
    LineOrderJoinJob(feed.deliver()).catch_up()
    feed.shop.order("insert", 3)
    job = LineOrderJoinJob(feed.deliver())
    # Reads two index entries, their lines and the order; writes the order and those lines.
    assert measure_catch_up_cost(job) == (2 + 2 + 1, 1 + 2)
    assert job.table.read().filter("matched").count() == 2
