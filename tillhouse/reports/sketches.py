"""Approximate reports that use mergeable, bounded-size sketches where exact aggregation is too expensive."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import extend, project, aggregate_by, union
from tillhouse.functions.times import epoch_to_date, truncate_to_week
from tillhouse.operators.keyed import join_skewed
from tillhouse.plans.lookups import with_client_location
from tillhouse.plans.shop_data import ShopData
from tillhouse.sinks.scratch import materialize, write_table

# Sketches of 2^14 entries have a standard error of about 0.8%.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 10_000


def visitor_summaries(shop: ShopData) -> DataFrame:
    """Return the hit count and a HyperLogLog sketch of visitors per day and province."""
    return aggregate_by(
        with_client_location(shop.hits(), shop.places(), "address"),
        f"{epoch_to_date('second')} AS visit_day",
        "client.province AS province",
        hits="count(*)",
        sketch=f"hll_sketch_agg(visitor, {_SKETCH_BITS})",
    )


def reach_between(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Return hits and estimated distinct visitors per province for a date range. A null province marks the total."""
    in_range = summaries.filter(summaries.visit_day.between(first_day, last_day))
    exploded = extend(in_range, province="explode(array(province, NULL))")
    return aggregate_by(
        exploded,
        "province",
        hits="sum(hits)",
        visitors="hll_sketch_estimate(hll_union_agg(sketch))",
    )


def approx_visitor_reach(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate daily and trailing seven-day distinct visitors, per province and overall.

    Distinct counts are not additive, but their sketches can be merged. The daily summaries are written to
    ``target``, so ``reach_between`` can query any other date range without rescanning the access log.
    """
    summaries = write_table(visitor_summaries(ShopData(spark, data_dir)), target)
    daily = union(
        summaries,
        aggregate_by(
            summaries, "visit_day", hits="sum(hits)", sketch="hll_union_agg(sketch)"
        ),
    )
    rolling_7d = aggregate_by(
        extend(daily, age="explode(sequence(0, 6))"),
        "visit_day + age AS visit_day",
        "province",
        hits="max(IF(age = 0, hits, NULL))",
        visitors="max(IF(age = 0, hll_sketch_estimate(sketch), NULL))",
        visitors_7d="hll_sketch_estimate(hll_union_agg(sketch))",
    )
    return rolling_7d.filter("hits IS NOT NULL")


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile order value per week and channel.

    Each estimate is the value of an actual order, with a relative rank error of at most 1/10,000.
    """
    weekly = aggregate_by(
        ShopData(spark, data_dir).dated_orders("orderSrc", "realTotalMoney"),
        f"{truncate_to_week('created')} AS week_start",
        "orderSrc",
        orders="count(*)",
        quantiles=f"approx_percentile(realTotalMoney, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
    )
    return extend(
        weekly, p50="quantiles[0]", p90="quantiles[1]", p99="quantiles[2]"
    ).drop("quantiles")


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the IP addresses, paths and referers with at least ``min_share`` of all hits, in a single pass.

    The frequent-items sketch has an error below 5% of ``min_share``. The threshold is 10% below ``min_share``,
    so there are no false negatives and any false positives are close to qualifying.
    """
    threshold = 0.9 * min_share
    max_items_tracked = ceil(60 / min_share)
    unpivot_expr = "stack(3, 'address', address, 'path', path, 'referer', referer) AS (field, item)"
    sketches = aggregate_by(
        project(ShopData(spark, data_dir).hits(), unpivot_expr),
        "field",
        total="count(*)",
        frequent=f"approx_top_k(item, {ceil(2 / threshold)}, {max_items_tracked})",
    )
    items = project(sketches, "field", "total", "inline(frequent) AS (item, hits)")
    return items.filter(f"item IS NOT NULL AND hits >= {threshold}D * total").drop(
        "total"
    )


def approx_category_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate audience sizes and overlap for each pair of top-level categories using theta sketches.

    Views are aggregated to one sketch per category first, so only the few root categories need to be paired.
    """
    shop = ShopData(spark, data_dir)
    goods = shop.goods_by_top_category().filter("goodsFirstCatId IS NOT NULL")
    views = join_skewed(shop.goods_views(), goods, ["goodsId"])
    sketch = f"theta_sketch_agg(visitor, {_SKETCH_BITS})"
    audiences = materialize(
        aggregate_by(views, "goodsFirstCatId AS cat", sketch=sketch)
    )
    root_categories = aggregate_by(audiences, cats="sort_array(collect_list(cat))")
    indexed = project(root_categories, "cats", "posexplode(cats) AS (earlier, cat_b)")
    pairs = project(indexed, "cat_b", cat_a="explode(slice(cats, 1, earlier))")
    estimates = project(
        pairs.join(audiences.toDF("cat_a", "a"), "cat_a").join(
            audiences.toDF("cat_b", "b"), "cat_b"
        ),
        "cat_a",
        "cat_b",
        visitors_a="theta_sketch_estimate(a)",
        visitors_b="theta_sketch_estimate(b)",
        visitors_both="theta_sketch_estimate(theta_intersection(a, b))",
    )
    return extend(
        estimates, visitors_both="least(visitors_both, visitors_a, visitors_b)"
    )
