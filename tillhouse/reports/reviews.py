"""Review rating and purchase verification reports."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import compute_once, extend, project, aggregate_by
from tillhouse.functions.json_text import parse_json_array
from tillhouse.functions.numbers import parse_canonical_id
from tillhouse.functions.times import parse_timestamp
from tillhouse.operators.keyed import join_skewed, latest_per_key
from tillhouse.plans.shop_data import ShopData
from tillhouse.schemas import GOODS, LINES, ORDERS, RECEIVED
from tillhouse.sinks.scratch import materialize


def with_purchase_verification(reviews: DataFrame, shop: ShopData) -> DataFrame:
    """Add the referenced order line's ``ogId`` and ``orderId``, plus ``doubt``: the first failed check, or null."""
    lines = shop.current(LINES, "orderId", "goodsId").withColumnRenamed(
        "goodsId", "sold"
    )
    orders = shop.current(
        ORDERS, "userId", "orderStatus", "receiveTime"
    ).withColumnRenamed("userId", "buyer")
    joined = join_skewed(
        extend(reviews, ogId=parse_canonical_id("orderGoodsId")),
        lines,
        ["ogId"],
        "left",
    )
    is_received = f"orderStatus = {RECEIVED} AND {parse_timestamp('receiveTime')} * 1000 <= timestamp"
    reason = f"""CASE WHEN orderId IS NULL THEN 'no_line'
                     WHEN NOT (goodsId <=> string(sold)) THEN 'other_goods'
                     WHEN buyer IS NULL THEN 'no_order'
                     WHEN NOT (userId <=> string(buyer)) THEN 'other_user'
                     WHEN NOT coalesce({is_received}, false) THEN 'not_received' END"""
    return project(
        join_skewed(joined, orders, ["orderId"], "left"),
        *reviews.columns,
        "ogId",
        "orderId",
        doubt=reason,
    )


def review_purchase_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase verification result for each review.

    Only the buyer's first review of a received order line is ``verified``; later ones are marked ``repeat``.
    Other reviews report the first failed check: the line exists, the product matches, the order exists, the
    reviewer is the buyer, and the order was received by the time of the review.
    """
    shop = ShopData(spark, data_dir)
    checked = with_purchase_verification(shop.reviews(), shop)
    checked = materialize(
        checked.select("msg_id", "timestamp", "ogId", "orderId", "doubt")
    )
    earliest = aggregate_by(
        checked.filter("doubt IS NULL"),
        "ogId",
        msg_id="min_by(msg_id, struct(timestamp, msg_id))",
    )
    flagged = checked.join(
        project(earliest, "msg_id", verified="'verified'"), "msg_id", "left"
    )
    return project(
        flagged,
        "msg_id",
        verdict="coalesce(doubt, verified, 'repeat')",
        orderId="orderId",
    )


def goods_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ratings and media per product, using the latest review per user and order line.

    Ratings outside 1 to 5 and products that no longer exist are excluded. A malformed media list counts as empty.
    """
    shop = ShopData(spark, data_dir)
    rated = compute_once(
        shop.reviews().filter("starScore BETWEEN 1 AND 5"),
        media=parse_json_array("assetsViedoJSON"),
    )
    ratings = project(
        rated,
        "userId",
        "orderGoodsId",
        "timestamp",
        "msg_id",
        "starScore",
        goodsId=parse_canonical_id("goodsId"),
        has_media="size(media) > 0",
        has_video="exists(media, url -> lower(right(url, 4)) = '.mp4')",
    )
    summary = aggregate_by(
        latest_per_key(
            ratings, ["goodsId", "userId", "orderGoodsId"], "timestamp", "msg_id"
        ),
        "goodsId",
        reviews="count(*)",
        positive="count_if(starScore >= 4)",
        neutral="count_if(starScore = 3)",
        negative="count_if(starScore <= 2)",
        avg_stars="avg(starScore)",
        with_media="count_if(has_media)",
        with_video="count_if(has_video)",
    )
    return shop.dimension(GOODS).select("goodsId", "goodsName").join(summary, "goodsId")
