"""Streaming jobs that maintain order and order line tables.

Commit times are not monotonic and records can be late or duplicated, so no watermark can safely
finalize a result. These jobs store their state in keyed tables, look up only the keys affected by
each batch, and update earlier results.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import extend, project, shape, aggregate_by, union
from tillhouse.functions.money import MONEY_TYPE, money_to_double, money_sum, apply_sign
from tillhouse.functions.times import MINUTE, epoch_to_date, truncate_to_hour
from tillhouse.operators.keyed import earliest_per_key, join_skewed
from tillhouse.plans.facts import typed_changes
from tillhouse.plans.orders import transform_orders
from tillhouse.plans.screening import select_accepted
from tillhouse.schemas import CANCELLED, LINES, ORDERS, UNPAID, columns
from tillhouse.sinks.commits import BatchId
from tillhouse.sinks.scratch import materialize
from tillhouse.sources.changes import CHANGE_EVENTS
from tillhouse.streaming.job import StreamingJob, cached
from tillhouse.streaming.warehouse import Warehouse

_FIRST_WINS, _LAST_WINS = "seq", "seq DESC"


class CurrentOrdersJob(StreamingJob):
    """Maintains the latest state of each order."""

    name = "order_current"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.table = warehouse.table(
            self.name, {**ORDERS.fields, "seq": "bigint"}, ["orderId"], order=_LAST_WINS
        )

    def stream(self) -> DataFrame:
        return transform_orders(self.warehouse.change_records(ORDERS), CHANGE_EVENTS)

    def process(self, rows: DataFrame, batch_id: BatchId) -> None:
        with cached(rows):
            self.set_aside(rows, batch_id)
            self.table.merge(select_accepted(rows), batch_id)


class OrderTimeoutJob(StreamingJob):
    """Tracks orders that were still unpaid at their payment deadline, and their outcomes.

    The event-time clock is the maximum commit time seen in the log, so records from any table advance it.
    """

    name = "dwd_order_timeout"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        order_schema = columns("orderId bigint, userId bigint, realTotalMoney double")
        self.table = warehouse.table(
            self.name,
            order_schema
            | columns("deadline timestamp, outcome string, closed_at timestamp"),
            ["orderId"],
        )
        event_schema = order_schema | columns(
            "seq bigint, committed bigint, event_type string, due bigint, closing string"
        )
        self._events = self.state("events", event_schema, ["orderId", "seq"])

    def stream(self) -> DataFrame:
        commit_times = project(
            self.warehouse.change_stream().filter("reason IS NULL"),
            committed="unix_seconds(commit_time)",
        )
        return union(
            self._placings_and_closings(self.warehouse.change_records(ORDERS)),
            commit_times,
        )

    def process(self, rows: DataFrame, batch_id: BatchId) -> None:
        with cached(rows):
            new_events = rows.filter("orderId IS NOT NULL")
            prev_commit_time = self.table.head.notes.get("clock", 0)
            max_commit_time = max(
                prev_commit_time,
                rows.selectExpr("coalesce(max(committed), 0)").first()[0],
            )
            newly_due = self._events.keys_where(
                f"due >= {prev_commit_time} AND due < {max_commit_time}"
            )
            affected_ids = union(newly_due, new_events).select("orderId")
            timed_out = self._timed_out(
                union(self._events.lookup(affected_ids), new_events), max_commit_time
            )
            self.table.revise(
                self.table.lookup(affected_ids),
                timed_out,
                batch_id,
                clock=max_commit_time,
            )
            self._events.merge(new_events, batch_id)

    def _placings_and_closings(self, records: DataFrame) -> DataFrame:
        """Return order inserts and closing events. Unpaid inserts get a ``due`` deadline in epoch seconds."""
        changes = typed_changes(
            records,
            ORDERS,
            "userId",
            "realTotalMoney",
            "committed",
            "orderStatus",
            "isPay",
        )
        closing_expr = f"""CASE WHEN event_type = 'delete' THEN 'deleted' WHEN isPay = 1 THEN 'paid_late'
                           WHEN orderStatus = {CANCELLED} THEN 'cancelled' END"""
        timeout_seconds = self.settings.payment_minutes * MINUTE
        due_expr = f"IF(event_type = 'insert' AND orderStatus = {UNPAID}, committed + {timeout_seconds}, NULL)"
        return extend(changes, due=due_expr, closing=closing_expr).filter(
            "event_type = 'insert' OR closing IS NOT NULL"
        )

    @staticmethod
    def _timed_out(events: DataFrame, max_commit_time: int) -> DataFrame:
        inserts = earliest_per_key(
            events.filter("event_type = 'insert'"), ["orderId"], "seq"
        )
        past_due = project(
            inserts.filter(f"due < {max_commit_time}"),
            "orderId",
            "userId",
            "realTotalMoney",
            "due",
            placed="seq",
        )
        with_first_close = aggregate_by(
            join_skewed(
                events.select("orderId", "seq", "committed", "closing"),
                past_due,
                ["orderId"],
            ),
            *past_due.columns,
            close="min(IF(seq > placed AND closing IS NOT NULL, struct(seq, committed, closing), NULL))",
        )
        return extend(
            with_first_close.filter("close IS NULL OR close.committed > due"),
            deadline="timestamp_seconds(due)",
            outcome="coalesce(close.closing, 'open')",
            closed_at="timestamp_seconds(close.committed)",
        )


class LineOrderJoinJob(StreamingJob):
    """Joins each inserted order line to its order to add the buyer and channel.

    A line is written immediately and updated if its order arrives in a later batch.
    """

    name = "order_line_join"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._line = columns(
            "ogId bigint, orderId bigint, goodsId bigint, amount double, line_time timestamp"
        )
        self._header = columns("userId bigint, orderSrc int, payType int")
        self.table = warehouse.table(
            self.name,
            {**self._line, "matched": "boolean", **self._header, "seq": "bigint"},
            ["ogId"],
        )
        order_schema = (
            columns("orderId bigint, seq bigint, committed bigint") | self._header
        )
        self._orders = self.state(
            "orders", order_schema, ["orderId"], order=_FIRST_WINS
        )
        self._lines_by_order = self.state(
            "lines", columns("orderId bigint, ogId bigint"), ["orderId", "ogId"]
        )

    def stream(self) -> DataFrame:
        inserts = self.warehouse.change_records(ORDERS, LINES).filter(
            "event_type = 'insert'"
        )
        lines = typed_changes(
            inserts, LINES, "orderId", "goodsId", "amount", "commit_time"
        )
        orders = typed_changes(inserts, ORDERS, "committed", *self._header)
        normalized_lines = extend(
            lines, amount=money_to_double("amount"), line_time="commit_time"
        )
        return union(normalized_lines.select("seq", *self._line), orders)

    def process(self, rows: DataFrame, batch_id: BatchId) -> None:
        with cached(rows):
            new_orders = rows.filter("ogId IS NULL")
            new_lines = rows.filter("ogId IS NOT NULL")
            self._orders.merge(new_orders, batch_id)
            pending_lines = self._lines_by_order.lookup(new_orders.select("orderId"))
            stored = self.table.lookup(union(new_lines, pending_lines).select("ogId"))
            lines = materialize(
                earliest_per_key(
                    union(new_lines, stored).select("seq", *self._line), ["ogId"], "seq"
                )
            )
            self.table.merge(
                self._joined(lines, self._orders.lookup(lines.select("orderId"))),
                batch_id,
            )
            self._lines_by_order.merge(new_lines, batch_id)

    def _joined(self, lines: DataFrame, orders: DataFrame) -> DataFrame:
        in_window = f"abs(committed - unix_seconds(line_time)) <= {self.settings.order_wait_minutes * MINUTE}"
        joined = extend(
            join_skewed(lines, orders.drop("seq"), ["orderId"], "left"),
            matched=f"({in_window}) IS TRUE",
        )
        return extend(
            joined, **{name: f"IF(matched, {name}, NULL)" for name in self._header}
        )


class OrderDashboardJob(StreamingJob):
    """Maintains order counts, distinct buyers and amounts per hour and channel.

    Distinct buyer counts are not additive across batches, so the job stores hourly totals per buyer
    and updates the overall totals with deltas computed for the buyers in each batch.
    """

    name = "order_dashboard"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        key_schema = columns("order_day date, orderSrc int, hour_start timestamp")
        metrics = columns(f"orders bigint, amount {MONEY_TYPE}")
        self.table = warehouse.table(
            self.name,
            key_schema | metrics | columns("buyers bigint, new_buyers bigint"),
            list(key_schema),
        )
        self._buyers = self.state(
            "buyers",
            {**key_schema, "userId": "bigint", **metrics},
            [*key_schema, "userId"],
        )
        order_schema = columns(
            "orderId bigint, seq bigint, created bigint, orderSrc int, userId bigint"
        )
        self._orders = self.state(
            "orders",
            order_schema | {"order_amount": MONEY_TYPE},
            ["orderId"],
            order=_FIRST_WINS,
        )

    def stream(self) -> DataFrame:
        fields = ("created", "orderSrc", "userId", "order_amount")
        return typed_changes(
            self.warehouse.change_records(ORDERS), ORDERS, *fields, events=["insert"]
        )

    def process(self, rows: DataFrame, batch_id: BatchId) -> None:
        with cached(rows):
            net_changes = self._orders.net_effect(rows).filter("created IS NOT NULL")
            hourly = extend(
                net_changes,
                order_day=epoch_to_date("created"),
                hour_start=truncate_to_hour("created"),
            )
            aggs = {
                "orders": "sum(weight)",
                "amount": money_sum(apply_sign("order_amount", "weight")),
            }
            deltas = materialize(aggregate_by(hourly, *self._buyers.keys, **aggs))
            self.table.merge(
                self.table.plus(self._effect_on_totals(deltas), "orders"), batch_id
            )
            self._buyers.merge(self._buyers.plus(deltas, "orders"), batch_id)
            self._orders.merge(rows, batch_id)

    def _effect_on_totals(self, deltas: DataFrame) -> DataFrame:
        buyer_day_key = ("order_day", "orderSrc", "userId")
        stored = project(
            self._buyers.lookup(deltas.select(*buyer_day_key)),
            *self._buyers.keys,
            stored="orders",
        )
        buyer_hours = aggregate_by(
            union(stored, deltas),
            *self._buyers.keys,
            before="count(stored) > 0",
            after="sum(coalesce(stored, orders)) > 0",
            orders="sum(orders)",
            amount=money_sum("amount"),
        )

        def flag_first_active_hour(is_active: str) -> str:
            return f"int(hour_start <=> min(IF({is_active}, hour_start, NULL)) OVER (PARTITION BY {', '.join(buyer_day_key)}))"

        new_buyers_delta = (
            f"{flag_first_active_hour('after')} - {flag_first_active_hour('before')}"
        )
        return shape(
            buyer_hours,
            self.table.layout,
            buyers="int(after) - int(before)",
            new_buyers=new_buyers_delta,
        )

    def dashboard(self) -> DataFrame:
        """Return the hourly totals with running totals for each day."""
        running_window = "OVER (PARTITION BY order_day, orderSrc ORDER BY hour_start)"
        return project(
            extend(self.table.read(), day_amount=money_sum("amount", running_window)),
            "hour_start",
            "orderSrc",
            "orders",
            "buyers",
            f"{money_to_double('amount')} AS amount",
            day_orders=f"sum(orders) {running_window}",
            day_buyers=f"sum(new_buyers) {running_window}",
            day_amount=money_to_double("day_amount"),
        )


class NetSalesJob(StreamingJob):
    """Maintains line counts, units and amounts per goods ID, retracting a changed line's previous contribution."""

    name = "goods_net_sales"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        totals_schema = columns(
            f"goodsId bigint, lines bigint, units bigint, amount {MONEY_TYPE}"
        )
        self.table = warehouse.table(self.name, totals_schema, ["goodsId"])
        line_schema = columns(
            f"ogId bigint, seq bigint, goodsId bigint, goodsNum bigint, amount {MONEY_TYPE}"
        )
        self._lines = self.state("lines", line_schema, ["ogId"], order=_LAST_WINS)

    def stream(self) -> DataFrame:
        changes = typed_changes(
            self.warehouse.change_records(LINES), LINES, "goodsId", "goodsNum", "amount"
        )
        return extend(changes, deleted="event_type = 'delete'")

    def process(self, rows: DataFrame, batch_id: BatchId) -> None:
        with cached(rows):
            net_changes = self._lines.net_effect(rows)
            aggs = {"lines": "sum(weight)", "units": "sum(weight * goodsNum)"}
            deltas = materialize(
                aggregate_by(
                    net_changes,
                    "goodsId",
                    **aggs,
                    amount=money_sum(apply_sign("amount", "weight")),
                )
            )
            self.table.merge(self.table.plus(deltas, "lines"), batch_id)
            self._lines.merge(rows, batch_id)

    def totals(self) -> DataFrame:
        """Return the stored totals with their exact amounts converted to doubles."""
        return extend(self.table.read(), amount=money_to_double("amount"))


def order_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of every order that exists at the end of the log.

    Unlike ``dwd_order``, this applies updates and deletes. An update without a prior insert creates the order.
    Malformed records are quarantined and not applied.
    """
    return CurrentOrdersJob(Warehouse.over(spark, data_dir)).catch_up().table.read()


def stream_order_timeout(
    spark: SparkSession, data_dir: str, minutes: int = 15
) -> DataFrame:
    """Return the orders that were not paid, cancelled or deleted within ``minutes`` of being placed.

    Only includes orders that were placed unpaid and whose deadline precedes the log's maximum commit time.
    ``outcome`` is the type of the first closing event, or ``open`` if there is none.
    """
    return (
        OrderTimeoutJob(Warehouse.over(spark, data_dir, payment_minutes=minutes))
        .catch_up()
        .table.read()
    )


def stream_order_line_join(
    spark: SparkSession, data_dir: str, minutes: int = 10
) -> DataFrame:
    """Return each inserted line, with its order's buyer and channel if committed within ``minutes`` of the order.

    Either side may arrive first. Unmatched lines are kept with ``matched`` set to false.
    """
    job = LineOrderJoinJob(Warehouse.over(spark, data_dir, order_wait_minutes=minutes))
    return job.catch_up().table.read().drop("seq")


def stream_order_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts, distinct buyers and amounts per hour and channel, with daily running totals.

    Each order is counted once, using its values at insert, in the hour of its ``createTime``. Buyers are
    deduplicated per hour and per day.
    """
    return OrderDashboardJob(Warehouse.over(spark, data_dir)).catch_up().dashboard()


def stream_goods_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net sales per goods ID after applying all order line updates and deletes.

    An update replaces a line's contribution and may move it to another goods ID. Goods with no lines are omitted.
    """
    return NetSalesJob(Warehouse.over(spark, data_dir)).catch_up().totals()
