"""Tests for sketch-based approximations and iterative scores against exact results."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest

from tests.support import rows, fetch_duckdb_rows
from tillhouse.reports.goods import goods_navigation_rank
from tillhouse.reports.sketches import (
    approx_category_audience_overlap,
    approx_heavy_hitters,
    approx_order_value_quantiles,
    approx_visitor_reach,
    reach_between,
)

GEOLOCATED_HITS_SQL = "SELECT instant::DATE, province, visitor FROM hits JOIN client_places ON ip = address"


def near(estimate, exact, scale=None):
    return abs(estimate - exact) <= max(2, 0.05 * (scale or exact))


def test_daily_and_weekly_reach(spark, data_dir):
    visits = defaultdict(list)
    for day, province, visitor in fetch_duckdb_rows(data_dir, GEOLOCATED_HITS_SQL):
        visits[day, province].append(visitor)
        visits[day, None].append(visitor)
    actual = rows(approx_visitor_reach(spark, data_dir))
    assert Counter(row[:2] for row in actual) == Counter(visits.keys())
    for day, province, hits, visitors, visitors_7d in actual:
        weekly_visitors = {
            visitor
            for days_ago in range(7)
            for visitor in visits.get((day - timedelta(days_ago), province), ())
        }
        assert hits == len(visits[day, province])
        assert near(visitors, len(set(visits[day, province])))
        assert near(visitors_7d, len(weekly_visitors))


def test_stored_sketches_support_arbitrary_date_ranges(spark, sample_dir, tmp_path):
    approx_visitor_reach(spark, sample_dir, target=str(tmp_path / "summaries"))
    reach_df = reach_between(
        spark.read.parquet(str(tmp_path / "summaries")), "2024-02-10", "2024-03-01"
    )
    date_range_sql = (
        "FROM hits WHERE instant::DATE BETWEEN '2024-02-10' AND '2024-03-01'"
    )
    [(hits, visitors)] = fetch_duckdb_rows(
        sample_dir, f"SELECT count(*), count(DISTINCT visitor) {date_range_sql}"
    )
    total_row = reach_df.filter("province IS NULL").first()
    assert total_row.hits == hits
    assert near(total_row.visitors, visitors)


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    amounts_by_group = defaultdict(list)
    orders_sql = """SELECT date_trunc('week', created)::DATE, orderSrc, realTotalMoney
                FROM placed_orders WHERE created NOTNULL"""
    for week, channel, amount in fetch_duckdb_rows(data_dir, orders_sql):
        amounts_by_group[week, channel].append(amount)
    actual = rows(approx_order_value_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (*group, len(amounts)) for group, amounts in amounts_by_group.items()
    ]
    for week, channel, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = [
                rank
                for rank, value in enumerate(amounts_by_group[week, channel], 1)
                if value == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )


def test_heavy_hitters_include_frequent_items_and_exclude_rare_items(spark, data_dir):
    hits = fetch_duckdb_rows(data_dir, "SELECT address, path, referer FROM hits")
    exact_counts = Counter(
        pair
        for hit in hits
        for pair in zip(("address", "path", "referer"), hit, strict=True)
    )
    estimated_counts = {
        (field, item): count
        for field, item, count in rows(approx_heavy_hitters(spark, data_dir))
    }
    assert estimated_counts.keys() >= {
        key
        for key, count in exact_counts.items()
        if key[1] is not None and count >= 0.005 * len(hits)
    }
    for key, estimate in estimated_counts.items():
        assert key[1] is not None
        assert exact_counts[key] >= 0.004 * len(hits)
        assert abs(estimate - exact_counts[key]) <= 0.001 * len(hits)


def test_audience_overlaps(spark, data_dir):
    audiences = defaultdict(set)
    views_sql = "SELECT goodsFirstCatId, visitor FROM hits JOIN goods_paths USING (goodsId) WHERE goodsFirstCatId NOTNULL"
    for category, visitor in fetch_duckdb_rows(data_dir, views_sql):
        audiences[category].add(visitor)
    actual = rows(approx_category_audience_overlap(spark, data_dir))
    assert [row[:2] for row in actual] == list(combinations(audiences, 2))
    for a, b, size_a, size_b, overlap in actual:
        assert near(size_a, len(audiences[a])) and near(size_b, len(audiences[b]))
        assert near(
            overlap,
            len(audiences[a] & audiences[b]),
            scale=len(audiences[a] | audiences[b]),
        )
        assert 0 <= overlap <= min(size_a, size_b)


def test_navigation_rank_matches_reference_pagerank(spark, data_dir):
    transitions = fetch_duckdb_rows(
        data_dir,
        """SELECT CASE WHEN instant - lag(instant) OVER own <= INTERVAL 30 MINUTE
                       THEN nullif(lag(goodsId) OVER own, goodsId) END, goodsId
           FROM hits WHERE userId NOTNULL AND goodsId NOTNULL
           WINDOW own AS (PARTITION BY userId ORDER BY instant, msg_id)""",
    )
    goods_ids = sorted({target for _, target in transitions})
    sources, targets = np.searchsorted(
        goods_ids,
        [transition for transition in transitions if transition[0] is not None],
    ).T
    in_degrees, out_degrees = (
        np.bincount(nodes, minlength=len(goods_ids)) for nodes in (targets, sources)
    )
    scores = np.full(len(goods_ids), 1 / len(goods_ids))
    for _ in range(300):
        contributions = np.bincount(
            targets, 0.85 * scores[sources] / out_degrees[sources], len(goods_ids)
        )
        scores = contributions + (1 - contributions.sum()) / len(goods_ids)

    actual = rows(goods_navigation_rank(spark, data_dir))
    assert [row[:3] for row in actual] == list(
        zip(goods_ids, in_degrees, out_degrees, strict=True)
    )
    assert [row[3] for row in actual] == pytest.approx(scores, rel=0.001)
    assert sum(row[3] for row in actual) == pytest.approx(1)
