"""Customer journey reports, from referral through product views and cart adds to orders."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import compute_once, extend, project, aggregate_by, union
from tillhouse.functions.money import double_to_money, total
from tillhouse.functions.numbers import parse_canonical_id
from tillhouse.functions.text import literal
from tillhouse.functions.times import DAY, HOUR, epoch_to_date
from tillhouse.functions.urls import extract_url_host
from tillhouse.operators.keyed import join_skewed
from tillhouse.operators.ordered import aggregate_as_of
from tillhouse.plans.carts import CART_DIMENSIONS, transform_carts
from tillhouse.plans.screening import select_accepted
from tillhouse.plans.shop_data import ShopData
from tillhouse.schemas import LINES, ORDERS
from tillhouse.sinks.scratch import materialize
from tillhouse.sources.access_log import SHOP_HOST

_JOURNEY_KEYS = ("userId", "goodsId")


def cart_abandonment(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Match each signed-in cart add to the user's first order of that product within ``hours``, if any.

    An unmatched add is abandoned. Orders are taken as originally placed and matched by ``createTime``, and
    one order can match several adds.
    """
    shop = ShopData(spark, data_dir)
    # Negate the timestamps so that the as-of aggregation looks forward, to orders at or after each add.
    cart_adds = project(
        shop.cart_adds().filter("userId != '' AND goodsId != ''"),
        "msg_id",
        *_JOURNEY_KEYS,
        buyer=parse_canonical_id("userId"),
        goods=parse_canonical_id("goodsId"),
        at="-(addTime div 1000)",
    )
    purchases = join_skewed(
        shop.placed(LINES, "orderId", "goodsId"),
        shop.dated_orders("userId"),
        ["orderId"],
    )
    purchases = extend(purchases, buyer="userId", goods="goodsId", at="-created")
    with_next_order = aggregate_as_of(
        materialize(cart_adds),
        purchases,
        ["buyer", "goods"],
        f"at div {DAY}",
        next=("min", "struct(created, orderId)"),
    )
    return project(
        extend(
            with_next_order, next=f"IF(next.created + at <= {hours * HOUR}, next, NULL)"
        ),
        "msg_id",
        *_JOURNEY_KEYS,
        added_at="timestamp_seconds(-at)",
        abandoned="next IS NULL",
        orderId="next.orderId",
        seconds_to_order="next.created + at",
    )


def purchase_funnel(spark: SparkSession, data_dir: str, hours: int = 168) -> DataFrame:
    """Compute the view, cart, order and payment funnel by the date a user first viewed a product.

    Stages must occur in sequence for the same user and product, with the order placed within ``hours`` of the
    first view. Payment status comes from the order's current state.
    """
    shop = ShopData(spark, data_dir)
    window_end = f"started + {hours * HOUR}"
    viewed = materialize(
        aggregate_by(shop.signed_in_views(), *_JOURNEY_KEYS, started="min(second)")
    )

    cart_adds = project(
        shop.cart_adds(),
        userId=parse_canonical_id("userId"),
        goodsId=parse_canonical_id("goodsId"),
        added="addTime div 1000",
    )
    adds_in_window = join_skewed(cart_adds, viewed, _JOURNEY_KEYS).filter(
        f"added BETWEEN started AND {window_end}"
    )
    carted = materialize(
        aggregate_by(adds_in_window, *_JOURNEY_KEYS, "started", added="min(added)")
    )

    insert_seq = "IF(event_type = 'insert', seq, NULL)"
    orders = aggregate_by(
        shop.changes(ORDERS, "userId", "created", "isPay"),
        "orderId",
        userId=f"min_by(userId, {insert_seq})",
        created=f"min_by(created, {insert_seq})",
        paid="max_by(event_type != 'delete' AND isPay = 1, seq)",
    )
    purchases = join_skewed(
        shop.placed(LINES, "orderId", "goodsId"), orders, ["orderId"]
    )
    purchases_in_window = join_skewed(purchases, carted, _JOURNEY_KEYS).filter(
        f"created BETWEEN added AND {window_end}"
    )
    ordered = aggregate_by(
        purchases_in_window, *_JOURNEY_KEYS, "started", paid="max(paid)"
    )

    stages = union(
        extend(viewed, stage="1"), extend(carted, stage="2"), extend(ordered, stage="3")
    )
    daily_counts = aggregate_by(
        stages,
        f"{epoch_to_date('started')} AS start_day",
        viewed="count_if(stage = 1)",
        carted="count_if(stage = 2)",
        ordered="count_if(stage = 3)",
        paid="count_if(paid)",
    )
    return extend(daily_counts, conversion="paid / viewed")


def order_referer_attribution(
    spark: SparkSession, data_dir: str, hours: int = 168, shop_host: str = SHOP_HOST
) -> DataFrame:
    """Attribute each order to its first-touch and last-touch referers within a lookback window of ``hours``.

    A touch is a signed-in hit with an external referer. Redelivered log lines are deduplicated, and timestamp
    ties go to the host that sorts first.
    """
    shop = ShopData(spark, data_dir)
    lookback_seconds = hours * HOUR
    referrals = project(
        shop.hits(like="u%"),
        "userId",
        "second",
        host=f"lower({extract_url_host('referer')})",
    )
    external_referrals = referrals.filter(
        f"userId IS NOT NULL AND host != {literal(shop_host)}"
    ).distinct()
    touches = aggregate_by(
        external_referrals, "userId", "second", hosts="count(*)", host="min(host)"
    )
    # Ascending time order gives the touch count and the last touch; descending order gives the first touch.
    touches = extend(
        extend(touches, direction="explode(array(1, -1))"), at="direction * second"
    )
    orders = materialize(shop.dated_orders("userId", "realTotalMoney"))
    boundaries_expr = f"""stack(3, 'order', 1, created, 'before', 1, created - {lookback_seconds} - 1, 'start', -1, {lookback_seconds} - created)
               AS (mark, direction, at)"""
    boundary_stats = aggregate_as_of(
        project(orders, "*", boundaries_expr),
        touches,
        ["userId", "direction"],
        f"at div {DAY}",
        so_far=("sum", "hosts"),
        nearest=("max", "struct(at, host)"),
    )
    attributed = aggregate_by(
        boundary_stats,
        "orderId",
        "userId",
        "realTotalMoney",
        touches="coalesce(sum(CASE mark WHEN 'order' THEN so_far WHEN 'before' THEN -so_far END), 0)",
        first_host="max(IF(mark = 'start', nearest.host, NULL))",
        last_host="max(IF(mark = 'order', nearest.host, NULL))",
    )
    return extend(
        attributed,
        **{
            name: f"IF(touches > 0, {name}, NULL)"
            for name in ("first_host", "last_host")
        },
    )


def cart_province_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cart adds by client province and shop province. An empty string means unknown.

    Adds are enriched as in ``dwd_cart``. Only positive quantities contribute to the units and cart value.
    """
    shop = ShopData(spark, data_dir)
    carts = select_accepted(
        transform_carts(shop.cart_adds(), shop.lookup(*CART_DIMENSIONS), shop.places())
    )
    flows = aggregate_by(
        compute_once(
            carts, amount=double_to_money("goodsPrice", times="greatest(count, 0)")
        ),
        "clientProvince",
        "shopProvinceId",
        adds="count(*)",
        devices="count(DISTINCT nullif(guid, ''))",
        units="sum(greatest(count, 0))",
        cart_value=total("amount"),
    )
    return extend(
        flows, add_share="adds / sum(adds) OVER (PARTITION BY clientProvince)"
    )
