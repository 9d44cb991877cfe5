"""Sales reports by day, category, region, organisation and shop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.frames import extend, project, shape, aggregate_by, union
from tillhouse.functions.money import money_to_double, money_sum, total
from tillhouse.functions.numbers import parse_canonical_id
from tillhouse.functions.times import epoch_to_date, truncate_to_week
from tillhouse.operators.graphs import ancestors
from tillhouse.operators.keyed import join_skewed, top_n_per_key
from tillhouse.plans.dimensions import tree_nodes
from tillhouse.plans.shop_data import ShopData
from tillhouse.schemas import GOODS, LINES, ORDERS, ORG, RECEIVED, SHOPS, SOFT_DELETED
from tillhouse.sinks.scratch import materialize, write_table

_CATEGORY_LEVELS = ("goodsFirstCatId", "goodsSecondCatId", "goodsThirdCatId")


def order_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, buyers, revenue, payments and refunds by creation date, channel and payment type.

    Each order is counted once, in its current state, and soft-deleted orders are excluded. Orders without a
    valid creation time are grouped under a null date.
    """
    fields = (
        "created",
        "orderSrc",
        "payType",
        "userId",
        "order_amount",
        "isPay",
        "isRefund",
        "dataFlag",
    )
    return aggregate_by(
        ShopData(spark, data_dir)
        .current(ORDERS, *fields)
        .filter(f"dataFlag != {SOFT_DELETED}"),
        f"{epoch_to_date('created')} AS order_day",
        "orderSrc",
        "payType",
        orders="count(*)",
        buyers="count(DISTINCT userId)",
        amount=total("order_amount"),
        avg_amount=f"{total('order_amount')} / count(*)",
        paid_orders="count_if(isPay = 1)",
        paid_amount=total("IF(isPay = 1, order_amount, NULL)"),
        refunded_orders="count_if(isRefund = 1)",
        refunded_amount=total("IF(isRefund = 1, order_amount, NULL)"),
    )


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales to the three category levels and a grand total, with each row's share of its parent.

    Order lines use the category hierarchy as of the sale, so a reparented category appears under each of its
    parents.
    """
    lines = ShopData(spark, data_dir).wide_lines(
        *_CATEGORY_LEVELS, "orderId", "goodsNum", "amount"
    )
    rollup = lines.rollup(*_CATEGORY_LEVELS).agg(
        F.count("*").alias("lines"),
        F.count_distinct("orderId").alias("orders"),
        F.sum("goodsNum").alias("units"),
        F.expr(total("amount")).alias("amount"),
    )
    rollup = materialize(
        extend(
            rollup.filter("lines > 0"),
            path=f"array_compact(array({', '.join(_CATEGORY_LEVELS)}))",
        )
    )
    children = extend(
        rollup, parent="IF(size(path) > 0, slice(path, 1, size(path) - 1), NULL)"
    )
    return shape(
        children.join(
            project(rollup, parent="path", parent_amount="amount"), "parent", "left"
        ),
        [
            "depth",
            *_CATEGORY_LEVELS,
            "lines",
            "orders",
            "units",
            "amount",
            "parent_share",
        ],
        depth="size(path)",
        parent_share="try_divide(amount, parent_amount)",
    )


def region_sales_cube(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build a cube of paid sales by week, shop region and channel. A null dimension marks a total.

    A built-in cube with three distinct counts would expand every order line 32 times. Pre-aggregating to
    the orders, buyers and shops at the finest grain leaves far fewer rows, each expanded only 8 times.
    """
    shop = ShopData(spark, data_dir)
    dimensions = ("week_start", "regionId", "orderSrc")
    orders = shop.current(ORDERS, "created", "orderSrc", "userId", "isPay", "dataFlag")
    paid_orders = orders.filter(
        f"isPay = 1 AND dataFlag != {SOFT_DELETED} AND created IS NOT NULL"
    )
    lines = shop.wide_lines("orderId", "regionId", "shopId", "goodsNum", "amount")
    members = project(
        join_skewed(
            lines,
            extend(paid_orders, week_start=truncate_to_week("created")),
            ["orderId"],
        ),
        *dimensions,
        """stack(3, 'order', orderId, goodsNum, amount, 'buyer', userId, NULL, NULL, 'shop', shopId, NULL, NULL)
           AS (kind, member, units, amount)""",
    )
    sums = {"units": "sum(units)", "amount": money_sum("amount")}
    cells = aggregate_by(members, *dimensions, "kind", "member", **sums)
    for dimension in dimensions:
        cells = extend(cells, **{dimension: f"explode(array({dimension}, NULL))"})
    cube = aggregate_by(
        aggregate_by(cells, *dimensions, "kind", "member", **sums),
        *dimensions,
        orders="count_if(kind = 'order')",
        buyers="count_if(kind = 'buyer')",
        shops="count_if(kind = 'shop' AND member != 0)",
        units="sum(units)",
        amount=total("amount"),
    )
    return write_table(cube, target)


def top_goods_per_category(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by units sold in each top-level category.

    Ties are broken by the lower ID. The name comes from the product's latest order line. The share is relative
    to all units sold in the category, including products outside the top N.
    """
    category = "goodsFirstCatId"
    lines = ShopData(spark, data_dir).wide_lines(
        category, "goodsId", "goodsName", "goodsNum", "amount"
    )
    measures = {
        "goodsName": "max_by(goodsName, ogId)",
        "units": "sum(goodsNum)",
        "amount": total("amount"),
    }
    goods_sales = materialize(aggregate_by(lines, category, "goodsId", **measures))
    top_goods = top_n_per_key(
        goods_sales, [category], "units DESC, goodsId", top_n, "sales_rank"
    )
    joined = top_goods.join(
        aggregate_by(goods_sales, category, all_units="sum(units)"), category
    )
    return project(
        joined,
        category,
        "sales_rank",
        "goodsId",
        *measures,
        unit_share="try_divide(units, all_units)",
    )


def shop_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product count, views, cart adds, sales and ratings for each current shop.

    Events are attributed to the product's current shop. They are pre-aggregated per product so that best
    sellers do not skew the join.
    """
    shop = ShopData(spark, data_dir)
    tables = shop.dimension_tables(GOODS, SHOPS)
    rated = shop.reviews().filter("starScore BETWEEN 1 AND 5")
    events = union(
        project(shop.goods_views(), "goodsId", views="1"),
        project(shop.cart_adds(), goodsId=parse_canonical_id("goodsId"), cart_adds="1"),
        project(
            shop.current(LINES, "goodsId", "goodsNum", "amount"),
            "goodsId",
            units="goodsNum",
            amount="amount",
        ),
        project(
            rated, goodsId=parse_canonical_id("goodsId"), reviews="1", stars="starScore"
        ),
    )
    sums = {name: f"sum({name})" for name in events.columns if name != "goodsId"} | {
        "amount": money_sum("amount")
    }
    goods = project(tables[GOODS.name], "shopId", goodsId="dim_key")
    goods_stats = goods.join(aggregate_by(events, "goodsId", **sums), "goodsId", "left")
    shops = project(tables[SHOPS.name], shopId="dim_key", shopName="name")
    shop_stats = shops.join(
        aggregate_by(goods_stats, "shopId", goods="count(*)", **sums), "shopId", "left"
    ).fillna(0)
    amount = f"coalesce({money_to_double('amount')}, 0)"
    return extend(
        shop_stats, amount=amount, avg_stars="try_divide(stars, reviews)"
    ).drop("stars")


def shop_commission_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each received order's commission to its shops pro rata by line amount, and total per settlement.

    Shop 0 represents unknown shops and is allocated the fees of orders without lines, so that totals reconcile.
    """
    shop = ShopData(spark, data_dir)
    orders = shop.current(
        ORDERS, "settlementId", "commissionFee", "orderStatus", "dataFlag"
    )
    received = orders.filter(f"orderStatus = {RECEIVED} AND dataFlag != {SOFT_DELETED}")
    lines = shop.wide_lines("orderId", "shopId", "amount").filter(
        f"{money_to_double('amount')} > 0"
    )
    shop_sales = materialize(
        aggregate_by(lines, "orderId", "shopId", amount=money_sum("amount"))
    )
    fees = materialize(
        received.join(
            aggregate_by(shop_sales, "orderId", whole=total("amount")),
            "orderId",
            "left",
        )
    )
    shares = union(
        extend(
            join_skewed(shop_sales, fees, ["orderId"]),
            share=f"{money_to_double('amount')} / whole",
        ),
        extend(fees.filter("whole IS NULL"), shopId="0L", share="1D"),
    )
    commission = "sum(commissionFee * share)"
    return aggregate_by(
        shares,
        "settlementId",
        "shopId",
        orders="count(*)",
        amount=total("amount"),
        commission=commission,
    )


def org_subtree_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organisation's direct sales and its total including all descendants.

    Order lines are attributed to the shop's area as of the sale and rolled up through the current hierarchy.
    An order is counted once per organisation, even if the hierarchy contains a cycle.
    """
    shop = ShopData(spark, data_dir)
    orgs = shop.dimension_tables(ORG)[ORG.name]
    closure = project(
        ancestors(tree_nodes(orgs)), "distance", areaId="node", orgId="ancestor"
    )
    area_sales = aggregate_by(
        shop.wide_lines("areaId", "orderId", "amount"),
        "areaId",
        "orderId",
        amount=money_sum("amount"),
    )
    org_sales = aggregate_by(
        join_skewed(area_sales, closure, ["areaId"]),
        "orgId",
        own_amount=total("IF(distance = 0, amount, NULL)"),
        total_amount=total("amount"),
        total_orders="count(DISTINCT orderId)",
    )
    subtrees = project(orgs, orgId="dim_key", orgName="name").join(
        aggregate_by(closure, "orgId", orgs="count(*)"), "orgId"
    )
    return subtrees.join(org_sales, "orgId", "left").fillna(0)
