"""Order payment risk scoring and demand forecasting."""

from statistics import mean

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import extend, project, aggregate_by
from tillhouse.functions.numbers import floor_div
from tillhouse.functions.times import DAY, HOUR, to_epoch_seconds
from tillhouse.models import DEFAULT_CUTOFF
from tillhouse.plans.shop_data import ShopData
from tillhouse.schemas import LINES, ORDERS, UNPAID
from tillhouse.sinks.scratch import materialize_measured

_ORDER_CODES = (
    "orderSrc",
    "payType",
    "deliverType",
    "orderType",
    "isInvoice",
    "isFromCart",
)
_ORDER_FEATURES = {
    **{name: f"string({name})" for name in _ORDER_CODES},
    "day_part": f"string(pmod(committed, {DAY}) div {6 * HOUR})",
    "free_delivery": "string(deliverMoney = 0)",
    "uses_points": "string(useScore > 0)",
    "log_value": "log1p(greatest(realTotalMoney, 0))",
}
_HASHED_FEATURES = 2**12
_DAYS_PER_WEEK = 7


def order_payment_risk(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability of non-payment for each order placed unpaid on or after ``cutoff``.

    Trains a logistic regression on earlier orders, using only features available at order time.
    """
    fields = (
        *_ORDER_CODES,
        "committed",
        "deliverMoney",
        "useScore",
        "realTotalMoney",
        "orderStatus",
    )
    orders = aggregate_by(
        ShopData(spark, data_dir).changes(
            ORDERS, *fields, "isPay", events=["insert", "update"]
        ),
        "orderId",
        placed=f"min_by(struct({', '.join(fields)}), IF(event_type = 'insert', seq, NULL))",
        unpaid="NOT any(isPay = 1)",
    )
    initially_unpaid = orders.select("orderId", "unpaid", "placed.*").filter(
        f"orderStatus = {UNPAID}"
    )
    examples, class_counts = materialize_measured(
        project(
            initially_unpaid,
            "orderId",
            "unpaid",
            train=f"committed < {to_epoch_seconds(cutoff)}",
            **_ORDER_FEATURES,
        ),
        unpaid="count_if(train AND unpaid)",
        paid="count_if(train AND NOT unpaid)",
    )
    if not (class_counts["unpaid"] and class_counts["paid"]):
        base_rate = (class_counts["unpaid"] + 1) / (
            class_counts["unpaid"] + class_counts["paid"] + 2
        )
        return project(
            examples.filter("NOT train"), "orderId", "unpaid", risk=f"{base_rate}D"
        )

    hasher = FeatureHasher(
        inputCols=list(_ORDER_FEATURES),
        outputCol="features",
        numFeatures=_HASHED_FEATURES,
    )
    features_df = extend(hasher.transform(examples), label="double(unpaid)")
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(features_df.filter("train"))
    scored = model.transform(features_df.filter("NOT train"))
    return scored.select(
        "orderId", "unpaid", vector_to_array("probability")[1].alias("risk")
    )


def category_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Return forecast and actual order line counts per top-level category for the seven days from ``cutoff``.

    The forecast is the category's historical share of order lines times the shop-wide median for that
    weekday. Pooling reduces noise for small categories, and the median is robust to promotion spikes.
    """
    shop = ShopData(spark, data_dir)
    first_day = to_epoch_seconds(cutoff) // DAY
    order_lines = shop.placed(LINES, "goodsId", "committed")
    line_counts = aggregate_by(
        order_lines,
        "goodsId",
        f"{floor_div('committed', DAY)} AS day",
        lines="count(*)",
    )
    goods = shop.goods_by_top_category().filter("goodsFirstCatId IS NOT NULL")
    daily_demand, metrics = materialize_measured(
        aggregate_by(
            line_counts.join(goods, "goodsId"),
            "goodsFirstCatId",
            "day",
            actual="sum(lines)",
        ),
        lines=f"coalesce(sum(IF(day < {first_day}, actual, NULL)), 1)",
    )
    history = daily_demand.filter(f"day < {first_day}")
    shares = aggregate_by(
        history, "goodsFirstCatId", share=f"sum(actual) / {metrics['lines']}"
    )
    forecast_values = ", ".join(
        f"({first_day + offset}L, {total}D)"
        for offset, total in enumerate(_forecast_next_week(history, first_day))
    )
    return project(
        project(shares, "*", f"inline(array({forecast_values})) AS (day, level)").join(
            daily_demand, ["goodsFirstCatId", "day"], "left"
        ),
        "goodsFirstCatId",
        forecast_day="date_from_unix_date(int(day))",
        actual="coalesce(actual, 0)",
        forecast="share * level",
    )


def _forecast_next_week(history: DataFrame, first_day: int) -> list[float]:
    """Forecast seven daily totals from weekday medians. Weekdays with no history use the mean of the other medians."""
    daily_totals = aggregate_by(history, "day", lines="sum(actual)")
    medians = dict(
        aggregate_by(
            daily_totals,
            f"pmod(day - {first_day}, {_DAYS_PER_WEEK}) AS ahead",
            level="median(lines)",
        ).collect()
    )
    return [
        medians.get(offset, mean(medians.values() or [0]))
        for offset in range(_DAYS_PER_WEEK)
    ]
