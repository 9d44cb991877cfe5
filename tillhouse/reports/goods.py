"""Product reports: stock levels, price changes, market basket analysis and co-views."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import extend, project, shape, aggregate_by, union
from tillhouse.functions.numbers import integer
from tillhouse.functions.times import DAY, HOUR
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.keyed import join_skewed
from tillhouse.operators.ordered import (
    aggregate_as_of,
    with_lag_lead,
    with_running_aggregates,
)
from tillhouse.operators.pagerank import compute_pagerank
from tillhouse.operators.similarity import similar_sets
from tillhouse.plans.sessions import BURST_BUCKET, IDLE_SECONDS
from tillhouse.plans.shop_data import ShopData
from tillhouse.schemas import GOODS, LINES
from tillhouse.sinks.scratch import materialize


def goods_low_stock_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive changes in which a product's stock was at or below its warning level.

    A restock or a delete ends a period. Other records without valid stock values are skipped.
    """
    shop = ShopData(spark, data_dir)
    changes = project(
        shop.changes(GOODS, "commit_time", "cols"),
        "goodsId",
        "seq",
        "commit_time",
        deleted="event_type = 'delete'",
        stock=integer("cols['goodsStock']"),
        warning=integer("cols['warnStock']"),
    )
    stock_levels = (
        extend(changes, low="NOT deleted AND stock <= warning")
        .filter("low IS NOT NULL")
        .distinct()
    )
    # In descending order, the running minimum tags each low-stock record with the record that ends its period.
    bucket_expr = shop.log_stretch()
    end_agg = (
        "min",
        "IF(low, NULL, struct(seq, commit_time, IF(deleted, 'delete', 'restock') AS cause))",
    )
    periods = aggregate_by(
        with_running_aggregates(
            stock_levels,
            ["goodsId"],
            "seq DESC",
            bucket_expr and f"-{bucket_expr}",
            ending=end_agg,
        ).filter("low"),
        "goodsId",
        "ending",
        start_seq="min(seq)",
        started_at="min_by(commit_time, seq)",
        changes="count(*)",
        min_stock="min(stock)",
    )
    columns = [
        "goodsId",
        "start_seq",
        "started_at",
        "ended_at",
        "ended_by",
        "changes",
        "min_stock",
    ]
    return shape(
        periods, columns, ended_at="ending.commit_time", ended_by="ending.cause"
    )


def price_change_effect(
    spark: SparkSession, data_dir: str, hours: int = 72
) -> DataFrame:
    """Return each price change with the units sold in the ``hours`` before and after it.

    Placed lines are counted by commit time, and a sale at the time of the change counts as after it. The
    windows of nearby changes can overlap, in which case a line counts toward each.
    """
    shop = ShopData(spark, data_dir)
    goods_changes = shop.changes(GOODS, "shopPrice", "committed")
    prices = union(
        extend(goods_changes, shopPrice="IF(event_type = 'delete', NULL, shopPrice)")
        .drop("event_type")
        .distinct(),
        project(shop.snapshots(GOODS), "seq", "shopPrice", goodsId="dim_key"),
    )
    lagged = with_lag_lead(
        prices, ["goodsId"], "seq", "struct(shopPrice)", shop.log_stretch()
    )
    price_changes = project(
        lagged.filter("previous.shopPrice != shopPrice"),
        "seq",
        "goodsId",
        changed_at="timestamp_seconds(committed)",
        old_price="previous.shopPrice",
        new_price="shopPrice",
    )
    # Units sold in a window are the difference between the running totals just before its two boundaries.
    boundaries = extend(materialize(price_changes), side="explode(array(-1, 0, 1))")
    boundaries = extend(
        boundaries, at=f"unix_seconds(changed_at) + side * {hours * HOUR} - 1"
    )
    sales = extend(
        shop.placed(LINES, "goodsId", "goodsNum", "committed"), at="committed"
    )
    running_totals = aggregate_as_of(
        boundaries, sales, ["goodsId"], f"at div {DAY}", sold=("sum", "goodsNum")
    ).fillna(0, "sold")
    return aggregate_by(
        running_totals,
        *price_changes.columns,
        units_before="sum(CASE side WHEN -1 THEN -sold WHEN 0 THEN sold END)",
        units_after="sum(CASE side WHEN 0 THEN -sold WHEN 1 THEN sold END)",
    )


def goods_bought_together(
    spark: SparkSession, data_dir: str, partners: int = 5, min_baskets: int = 2
) -> DataFrame:
    """Return the products most often ordered together with each product, with confidence and lift.

    A basket is the set of products in an order's current lines. Confidence is the share of a product's baskets
    that also contain the other product. Lift divides that by the other product's share of all baskets.
    """
    baskets = _build_baskets(spark, data_dir, min_baskets)
    supports = baskets.supports()
    pairs = baskets.top_partners(partners).join(supports, "item")
    return project(
        join_skewed(
            pairs, project(supports, other="item", other_support="support"), ["other"]
        ),
        goodsId="item",
        pair_rank="rank",
        other_goodsId="other",
        together="together",
        confidence="together / support",
        lift=f"together / support / (other_support / {baskets.count})",
    )


def frequent_goods_bundles(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Find all frequent itemsets of two or more products that appear in at least ``min_baskets`` orders.

    These are candidates for bundles. An itemset is ``maximal`` if it has no frequent proper superset.
    """
    itemsets = _build_baskets(spark, data_dir, min_baskets).frequent_sets()
    subsets = project(
        itemsets,
        items="explode(transform(items, item -> array_remove(items, item)))",
        maximal="false",
    )
    return project(
        itemsets.join(subsets.distinct(), "items", "left"),
        bundle="array_join(CAST(items AS array<string>), ',')",
        goods="size(items)",
        baskets="together",
        maximal="maximal IS NULL",
    )


def approx_similar_goods(
    spark: SparkSession, data_dir: str, threshold: float = 0.4, min_audience: int = 5
) -> DataFrame:
    """Find pairs of products viewed by largely the same signed-in users, with no false negatives.

    These can be recommended as substitutes. The score is Jaccard similarity: the number of users who viewed
    both, divided by the number who viewed either.
    """
    audiences = project(
        ShopData(spark, data_dir).signed_in_views(), owner="goodsId", element="userId"
    )
    return similar_sets(audiences, threshold, min_audience).toDF(
        "goods_a", "goods_b", "shared_users", "similarity"
    )


def count_goods_transitions(views: DataFrame) -> DataFrame:
    """Count transitions from a ``source`` product to a ``target`` product. Other views have a null ``source``."""
    bucket_exprs = (BURST_BUCKET, f"second div {HOUR}")
    lagged = with_lag_lead(
        views, ["userId"], "second, msg_id", "struct(goodsId, second)", *bucket_exprs
    )
    is_transition = (
        f"previous.goodsId != goodsId AND second - previous.second <= {IDLE_SECONDS}"
    )
    return aggregate_by(
        lagged,
        f"IF({is_transition}, previous.goodsId, NULL) AS source",
        "goodsId AS target",
        weight="count(*)",
    )


def goods_navigation_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each product's centrality in the graph of signed-in users' product page transitions.

    A transition is two consecutive views of different products within thirty minutes. The score is PageRank
    over the transitions, accurate to the relative error ``tolerance``.
    """
    transition_counts = materialize(
        count_goods_transitions(ShopData(spark, data_dir).signed_in_views())
    )
    edges = transition_counts.filter("source IS NOT NULL")
    endpoints = union(
        project(
            transition_counts,
            node="target",
            came="IF(source IS NULL, 0, weight)",
            went="0L",
        ),
        project(edges, node="source", went="weight"),
    )
    nodes = aggregate_by(endpoints, "node", moves_in="sum(came)", moves_out="sum(went)")
    scores = compute_pagerank(nodes, edges, damping, tolerance)
    return nodes.join(scores, "node").toDF("goodsId", "moves_in", "moves_out", "score")


def _build_baskets(spark: SparkSession, data_dir: str, min_baskets: int) -> Baskets:
    lines = ShopData(spark, data_dir).current(LINES, "orderId", "goodsId")
    return Baskets.of(project(lines, item="goodsId", basket="orderId"), min_baskets)
