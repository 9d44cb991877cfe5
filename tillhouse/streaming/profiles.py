"""Streaming user profiles built from clicks, cart events, orders and reviews."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import extend, project, aggregate_by, union
from tillhouse.functions.money import MONEY_TYPE, money_sum, apply_sign, total
from tillhouse.functions.numbers import floor_div
from tillhouse.functions.text import regex_full_match
from tillhouse.functions.times import DAY
from tillhouse.plans.facts import typed_changes
from tillhouse.schemas import ORDERS, columns
from tillhouse.sinks.commits import BatchId
from tillhouse.sinks.scratch import materialize
from tillhouse.sources.access_log import hits
from tillhouse.sources.events import parse_carts, parse_reviews
from tillhouse.streaming.job import StreamingJob, cached
from tillhouse.streaming.warehouse import Warehouse

# Sentinel day and second for orders without a valid creation time, since key columns cannot be null.
_MISSING_TIMESTAMP = -(2**62)
_COUNT_COLUMNS = ("goods_views", "cart_adds", "reviews", "orders")
_USER_DAY_KEY = ["userId", "day"]


class UserProfileJob(StreamingJob):
    """Maintains each user's first and last event times, active days, event counts and paid amount.

    Profiles are rolled up from daily aggregates, and each batch rewrites only the affected days. Hits, cart
    adds and reviews are append-only. Orders can be updated or deleted, so their daily aggregates are
    recomputed from the user's current order totals per second of creation time.
    """

    name = "user_profiles"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        count_schema = dict.fromkeys(_COUNT_COLUMNS, "bigint")
        profile_schema = columns(
            "userId bigint, first_seen timestamp, last_seen timestamp, active_days bigint"
        )
        self.table = warehouse.table(
            self.name,
            profile_schema | count_schema | {"paid_amount": "double"},
            ["userId"],
        )
        daily_schema = columns(
            f"userId bigint, day bigint, of_orders boolean, first bigint, last bigint, paid {MONEY_TYPE}"
        )
        self._days = self.state(
            "days", daily_schema | count_schema, [*_USER_DAY_KEY, "of_orders"]
        )
        per_second_schema = columns(
            f"userId bigint, day bigint, second bigint, orders bigint, paid {MONEY_TYPE}"
        )
        self._seconds = self.state(
            "seconds", per_second_schema, [*_USER_DAY_KEY, "second"]
        )
        order_schema = columns(
            f"orderId bigint, seq bigint, userId bigint, second bigint, paid {MONEY_TYPE}"
        )
        self._orders = self.state("orders", order_schema, ["orderId"], order="seq DESC")

    def stream(self) -> DataFrame:
        def to_user_events(
            messages: DataFrame, millis_col: str, count_col: str
        ) -> DataFrame:
            valid = messages.filter(
                f"reason IS NULL AND {regex_full_match('userId', '[1-9][0-9]{0,17}')}"
            )
            return project(
                valid,
                userId="bigint(userId)",
                second=f"{millis_col} div 1000",
                **{count_col: "1"},
            )

        user_hits = hits(
            self.warehouse.topic("access_log").filter("log_line LIKE 'u%'")
        ).filter("userId IS NOT NULL")
        fields = ("userId", "created", "isPay", "order_amount")
        orders = typed_changes(self.warehouse.change_records(ORDERS), ORDERS, *fields)
        return union(
            project(
                user_hits, "userId", "second", goods_views="int(goodsId IS NOT NULL)"
            ),
            to_user_events(
                parse_carts(self.warehouse.topic("cart_events")), "addTime", "cart_adds"
            ),
            to_user_events(
                parse_reviews(self.warehouse.topic("comment_events")),
                "timestamp",
                "reviews",
            ),
            project(
                orders,
                "orderId",
                "seq",
                "userId",
                second="created",
                paid="IF(isPay = 1, order_amount, NULL)",
                deleted="event_type = 'delete'",
            ),
        )

    def process(self, rows: DataFrame, batch_id: BatchId) -> None:
        with cached(rows):
            orders = rows.filter("orderId IS NOT NULL")
            per_second_updates = materialize(self._revised_seconds(orders))
            daily_updates = materialize(
                union(
                    self._event_days(rows.filter("orderId IS NULL")),
                    self._order_days(per_second_updates),
                )
            )
            self.table.merge(self._profiles(daily_updates), batch_id)
            self._days.merge(daily_updates, batch_id)
            self._seconds.merge(per_second_updates, batch_id)
            self._orders.merge(orders, batch_id)

    def _event_days(self, events: DataFrame) -> DataFrame:
        aggs = {
            "first": "min(first)",
            "last": "max(last)",
            **{name: f"sum({name})" for name in _COUNT_COLUMNS[:-1]},
        }
        deltas = aggregate_by(
            extend(events, day=floor_div("second", DAY), first="second", last="second"),
            *_USER_DAY_KEY,
            **aggs,
        )
        stored = self._days.lookup(project(deltas, *_USER_DAY_KEY, of_orders="false"))
        return aggregate_by(
            union(stored, deltas),
            *_USER_DAY_KEY,
            **aggs,
            of_orders="false",
            deleted="false",
        )

    def _revised_seconds(self, orders: DataFrame) -> DataFrame:
        deltas = aggregate_by(
            self._orders.net_effect(orders),
            "userId",
            f"coalesce({floor_div('second', DAY)}, {_MISSING_TIMESTAMP}) AS day",
            f"coalesce(second, {_MISSING_TIMESTAMP}) AS second",
            orders="sum(weight)",
            paid=money_sum(apply_sign("paid", "weight")),
        )
        return self._seconds.plus(deltas, "orders")

    def _order_days(self, per_second_updates: DataFrame) -> DataFrame:
        unchanged = self._seconds.lookup(
            per_second_updates.select(*_USER_DAY_KEY)
        ).join(per_second_updates, self._seconds.keys, "anti")
        order_time_expr = f"IF(orders > 0, nullif(second, {_MISSING_TIMESTAMP}), NULL)"
        return aggregate_by(
            union(per_second_updates.drop("deleted"), unchanged),
            *_USER_DAY_KEY,
            first=f"min({order_time_expr})",
            last=f"max({order_time_expr})",
            orders="sum(orders)",
            paid=money_sum("paid"),
            of_orders="true",
            deleted="sum(orders) = 0",
        )

    def _profiles(self, daily_updates: DataFrame) -> DataFrame:
        unchanged = self._days.lookup(daily_updates.select("userId")).join(
            daily_updates, self._days.keys, "anti"
        )
        return aggregate_by(
            union(daily_updates, extend(unchanged, deleted="false")),
            "userId",
            first_seen="timestamp_seconds(min(first))",
            last_seen="timestamp_seconds(max(last))",
            active_days="count(DISTINCT IF(first IS NULL, NULL, day))",
            **{name: f"coalesce(sum({name}), 0)" for name in _COUNT_COLUMNS},
            paid_amount=total("paid"),
            deleted="every(deleted)",
        )


def stream_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's profile, built from their signed-in hits, cart adds, reviews and current orders.

    Redelivered event messages are not deduplicated. Order updates and deletes are reflected in the profile.
    Orders without a valid creation time count towards the totals, but not the first/last seen times or active days.
    """
    return UserProfileJob(Warehouse.over(spark, data_dir)).catch_up().table.read()
