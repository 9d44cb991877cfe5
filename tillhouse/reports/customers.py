"""Customer reports: RFM scores, cohort retention and shared-device groups."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import extend, project, shape, aggregate_by
from tillhouse.functions.money import MONEY_TYPE, money_to_double, money_sum, total
from tillhouse.functions.times import epoch_to_date, truncate_to_week
from tillhouse.operators.graphs import linked_groups
from tillhouse.operators.keyed import join_skewed
from tillhouse.operators.ordered import with_running_aggregates
from tillhouse.plans.shop_data import ShopData
from tillhouse.schemas import ORDERS, SOFT_DELETED
from tillhouse.sinks.scratch import materialize, materialize_measured


def buyer_measures(shop: ShopData) -> tuple[DataFrame, int]:
    """Return each buyer's ``recency_days``, ``frequency``, ``monetary`` and exact ``spent``, plus the buyer count.

    Only paid orders that were neither refunded nor deleted are included.
    """
    orders = shop.current(
        ORDERS, "userId", "created", "order_amount", "isPay", "isRefund", "dataFlag"
    )
    buyers = aggregate_by(
        orders.filter(
            f"isPay = 1 AND isRefund = 0 AND dataFlag != {SOFT_DELETED} AND created IS NOT NULL"
        ),
        "userId",
        last_day=f"max(unix_date({epoch_to_date('created')}))",
        frequency="count(*)",
        spent=money_sum("order_amount"),
    )
    buyers, stats = materialize_measured(
        buyers, buyers="count(*)", today="coalesce(max(last_day), 0)"
    )
    columns = ["userId", "recency_days", "frequency", "monetary", "spent"]
    rfm = shape(
        buyers,
        columns,
        recency_days=f"{stats['today']} - last_day",
        monetary=money_to_double("spent"),
    )
    return rfm, stats["buyers"]


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value from 1 to 5 by the share of buyers ranked lower.

    Recency is measured from the latest purchase date across all buyers. Ties get the same score.
    """
    buyers, buyer_count = buyer_measures(ShopData(spark, data_dir))
    # The exact decimal amount breaks ties between sums that round to the same double.
    sort_keys = {
        "r_score": ("-recency_days", "NULL"),
        "f_score": ("frequency", "NULL"),
        "m_score": ("monetary", "spent"),
    }
    stack_args = ", ".join(
        f"'{name}', double({approx}), CAST({exact} AS {MONEY_TYPE})"
        for name, (approx, exact) in sort_keys.items()
    )
    unpivoted = project(
        buyers, "*", f"stack({len(sort_keys)}, {stack_args}) AS (measure, rough, exact)"
    )
    unpivoted = extend(unpivoted, merit="struct(rough, exact)")
    # Rank only distinct values, using log-scale buckets to handle any value range.
    value_counts = aggregate_by(unpivoted, "measure", "merit", tied="count(*)")
    bucket_expr = "floor(1000 * signum(merit.rough) * log1p(abs(merit.rough)))"
    ranks = with_running_aggregates(
        value_counts, ["measure"], "merit", bucket_expr, up_to=("sum", "tied")
    )
    score_exprs = {
        name: f"int(max(IF(measure = '{name}', 1 + 5 * (up_to - tied) div {buyer_count}, NULL)))"
        for name in sort_keys
    }
    return aggregate_by(
        join_skewed(unpivoted, ranks, ["measure", "merit"]),
        *buyers.drop("spent").columns,
        **score_exprs,
    )


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many buyers in each weekly cohort order again in each later week.

    A buyer's cohort is the week of their first placed order. Weeks without orders are zero-filled, up
    to the last week in the data.
    """
    orders = ShopData(spark, data_dir).dated_orders("userId", "order_amount")
    weekly = aggregate_by(
        orders,
        "userId",
        f"{truncate_to_week('created')} AS week",
        amount=money_sum("order_amount"),
    )
    cohorts = extend(weekly, cohort_week="min(week) OVER (PARTITION BY userId)")
    activity, stats = materialize_measured(
        aggregate_by(
            cohorts,
            "cohort_week",
            "week",
            active_buyers="count(*)",
            amount=total("amount"),
        ),
        last_week="coalesce(max(unix_date(week)), 0)",
    )
    offsets_expr = f"explode(sequence(0, int(({stats['last_week']} - unix_date(cohort_week)) div 7)))"
    week_spine = project(
        activity.filter("week = cohort_week"),
        "cohort_week",
        week_offset=offsets_expr,
        cohort_size="active_buyers",
    )
    filled = (
        extend(week_spine, week="cohort_week + 7 * week_offset")
        .join(activity, ["cohort_week", "week"], "left")
        .fillna(0)
    )
    return extend(filled.drop("week"), retention="active_buyers / cohort_size")


def user_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of accounts linked by shared devices in cart events.

    These groups indicate households or account rings. The group ID is the lexicographically smallest account
    ID, and an account with no links forms its own group.
    """
    return device_groups(ShopData(spark, data_dir).cart_adds())


def device_groups(cart_adds: DataFrame) -> DataFrame:
    """Return each account in ``cart_adds`` with its group's ID, account count and device count."""
    user_devices = materialize(
        project(
            cart_adds.filter("userId != ''"), node="userId", mark="nullif(guid, '')"
        ).distinct()
    )
    components = join_skewed(
        user_devices,
        linked_groups(user_devices.filter("mark IS NOT NULL")),
        ["node"],
        "left",
    )
    assignments = project(
        components, "mark", userId="node", group_id="coalesce(root, node)"
    )
    group_sizes = aggregate_by(
        assignments,
        "group_id",
        group_users="count(DISTINCT userId)",
        group_devices="count(DISTINCT mark)",
    )
    members = join_skewed(
        assignments.drop("mark").distinct(), group_sizes, ["group_id"]
    )
    return members.select("userId", "group_id", "group_users", "group_devices")
