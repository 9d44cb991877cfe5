"""Order lifecycle and status transition reports."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import extend, project, shape, aggregate_by
from tillhouse.functions.money import money_to_double, money_sum, apply_sign
from tillhouse.functions.times import epoch_to_date
from tillhouse.operators.ordered import with_lag_lead
from tillhouse.plans.shop_data import ShopData
from tillhouse.schemas import CANCELLED, IN_DELIVERY, ORDERS, RECEIVED, REFUSED
from tillhouse.sinks.scratch import materialize_measured

_MILESTONES = {
    "placed_at": "event_type = 'insert'",
    "paid_at": "isPay = 1",
    "shipped_at": f"orderStatus = {IN_DELIVERY}",
    "received_at": f"orderStatus = {RECEIVED}",
    "aborted_at": f"orderStatus IN ({CANCELLED}, {REFUSED})",
}


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with the time it first reached each milestone.

    Reverting to an earlier status does not clear a milestone. Deleted orders are included and flagged.
    """
    changes = ShopData(spark, data_dir).changes(
        ORDERS, "commit_time", "isPay", "orderStatus"
    )
    milestone_aggs = {
        name: f"min_by(commit_time, IF(event_type != 'delete' AND {condition}, seq, NULL))"
        for name, condition in _MILESTONES.items()
    }
    orders = aggregate_by(
        changes,
        "orderId",
        **milestone_aggs,
        last_status="max_by(orderStatus, IF(event_type != 'delete', seq, NULL))",
        deleted="max_by(event_type = 'delete', seq)",
    )
    output_columns = [
        "orderId",
        *_MILESTONES,
        "delivery_seconds",
        "last_status",
        "deleted",
    ]
    return shape(
        orders,
        output_columns,
        delivery_seconds="unix_seconds(received_at) - unix_seconds(shipped_at)",
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status transitions and measure the time spent in the previous status.

    The duration runs from the first of a series of consecutive records with the same status to the record that
    changes it. It can be negative because commit times are not monotonic.
    """
    shop = ShopData(spark, data_dir)
    seq_bucket = shop.log_stretch()
    state = "struct(orderStatus, committed)"
    records = shop.changes(
        ORDERS, "orderStatus", "committed", events=["insert", "update"]
    ).drop("event_type")
    with_previous = with_lag_lead(
        records.distinct(), ["orderId"], "seq", state, seq_bucket
    )
    status_starts = with_previous.filter(
        "NOT (previous.orderStatus <=> orderStatus)"
    ).select(*records.columns)
    transitions = with_lag_lead(
        status_starts, ["orderId"], "seq", state, seq_bucket
    ).filter("previous IS NOT NULL")
    transition_stats = aggregate_by(
        extend(transitions, stay="committed - previous.committed"),
        "previous.orderStatus AS from_status",
        "orderStatus AS to_status",
        transitions="count(*)",
        orders="count(DISTINCT orderId)",
        avg_seconds="avg(stay)",
        max_seconds="max(stay)",
    )
    return extend(
        transition_stats,
        share="transitions / sum(transitions) OVER (PARTITION BY from_status)",
    )


def order_status_daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day order count and amount for each status.

    To avoid expanding every order to one row per day, status entries and exits are aggregated into daily
    deltas and only their running totals are forward-filled. Each window partition has at most one row per day.
    """
    changes = ShopData(spark, data_dir).changes(
        ORDERS, "committed", "orderStatus", "order_amount"
    )
    state = "struct(seq, IF(event_type = 'delete', NULL, orderStatus) AS status, order_amount AS money)"
    daily = aggregate_by(
        changes,
        "orderId",
        f"unix_date({epoch_to_date('committed')}) AS day",
        state=f"max({state})",
    )
    order_window = "OVER (PARTITION BY orderId ORDER BY day)"
    order_states = extend(
        extend(daily, state=f"max(state) {order_window}"),
        old=f"lag(state) {order_window}",
    )
    retraction = f"old.status, -1, {apply_sign('old.money', '-1')}"
    delta_expr = f"stack(2, state.status, 1, state.money, {retraction}) AS (orderStatus, orders, amount)"
    deltas = project(order_states, "day", delta_expr)
    deltas, metrics = materialize_measured(
        aggregate_by(
            deltas,
            "day",
            "orderStatus",
            orders="sum(orders)",
            amount=money_sum("amount"),
        ),
        last_day="coalesce(max(day), 0)",
    )
    status_window = "OVER (PARTITION BY orderStatus ORDER BY day)"
    totals = extend(
        deltas.filter("orderStatus IS NOT NULL"),
        orders=f"sum(orders) {status_window}",
        amount=money_sum("amount", status_window),
        last_day=f"lead(day - 1, 1, {metrics['last_day']}) {status_window}",
    )
    days = extend(
        totals.filter("orders > 0"),
        day="explode(sequence(day, last_day))",
        amount=money_to_double("amount"),
    )
    return project(
        days,
        "date_from_unix_date(day) AS snapshot_day",
        "orderStatus",
        "orders",
        "amount",
    )
