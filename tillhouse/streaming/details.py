"""Six jobs that publish denormalized detail records, and one that publishes decoded CDC records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import project, shape, union
from tillhouse.functions.json_text import to_json_line
from tillhouse.functions.numbers import parse_canonical_id
from tillhouse.functions.times import to_epoch_seconds
from tillhouse.plans.carts import CART_DIMENSIONS, transform_carts
from tillhouse.plans.clicks import transform_clicks
from tillhouse.plans.comments import transform_comments
from tillhouse.plans.dimensions import current_rows
from tillhouse.plans.goods import (
    GOODS_DIMENSIONS,
    SHELF_REFERENCES,
    SHOP_REFERENCE,
    transform_goods,
)
from tillhouse.plans.order_lines import (
    GOODS_REFERENCE,
    line_dimensions,
    transform_lines,
)
from tillhouse.plans.orders import transform_orders
from tillhouse.plans.screening import to_validated_messages
from tillhouse.plans.shop_data import ShopData
from tillhouse.schemas import (
    CHANGE_RECORD,
    GOODS,
    LINES,
    ORDERS,
    SHOP_CATS,
    SHOPS,
    WIDE_CART,
    WIDE_CLICK,
    WIDE_COMMENT,
    WIDE_GOODS,
    WIDE_LINE,
    Dimension,
    columns,
)
from tillhouse.settings import BinaryEncoding, Endpoint
from tillhouse.sinks.commits import BatchId
from tillhouse.sinks.scratch import scratch_path
from tillhouse.sources.changes import FIELD_LISTS, record_predicate, route
from tillhouse.sources.events import parse_carts, parse_reviews
from tillhouse.streaming.dimensions import DimensionSync
from tillhouse.streaming.history import AsOfJoinJob, Span
from tillhouse.streaming.job import DetailJob, cached
from tillhouse.streaming.line_store import (
    LINE_CHANGE_SCHEMA,
    SCREENED_FIELDS,
    OrderLineStore,
    diff_order_lines,
)
from tillhouse.streaming.warehouse import Warehouse


class OrderJob(DetailJob):
    """Publishes newly inserted orders."""

    name = "dwd_order"
    layout = ORDERS.fields

    def stream(self) -> DataFrame:
        return transform_orders(self.warehouse.change_records(ORDERS))


class OrderLineJob(AsOfJoinJob):
    """Enriches order lines once, then publishes inserts to the output and merges all changes into the keyed table."""

    name = "dwd_order_detail"
    layout = WIDE_LINE
    facts, dimensions = LINES, line_dimensions()

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.store = OrderLineStore(warehouse, self.name)

    def widen(self, facts_df: DataFrame, span: Span, batch_id: BatchId) -> None:
        with cached(self._screen(facts_df, span)) as validated_df:
            self.publish(validated_df, batch_id, "event_type = 'insert'")
            self.store.apply(
                validated_df,
                self.history.late,
                lambda df: self._screen(df, *Span.each(df, "true")),
                batch_id,
            )

    def _screen(self, facts_df: DataFrame, span: Span) -> DataFrame:
        goods_df = self.history.needed(GOODS, facts_df, GOODS_REFERENCE)
        history = self.history.within(
            span, goods=goods_df, shops=self.history.needed(SHOPS, goods_df, "shopId")
        )
        lookup = (
            history.at("seq")
            if self.history.periods.is_small(GOODS.name)
            else history.goods_paths_at("seq")
        )
        return transform_lines(facts_df, lookup, SCREENED_FIELDS)


class GoodsJob(AsOfJoinJob):
    """Publishes every goods change, including deletes."""

    name = "dwd_goods"
    layout = WIDE_GOODS
    facts, dimensions = GOODS, GOODS_DIMENSIONS

    def __init__(self, warehouse: Warehouse):
        if warehouse.settings.goods_event_type:
            self.layout = {**WIDE_GOODS, "eventType": "string"}
        super().__init__(warehouse)

    def widen(self, facts_df: DataFrame, span: Span, batch_id: BatchId) -> None:
        history = self.history.within(
            span,
            shops=self.history.needed(SHOPS, facts_df, SHOP_REFERENCE),
            shop_cats=self.history.needed(
                SHOP_CATS, facts_df, *SHELF_REFERENCES.values()
            ),
        )
        self.publish(
            transform_goods(facts_df, history.at("seq"), self.settings.legacy), batch_id
        )


class CartJob(DetailJob):
    """Publishes add-to-cart events. They have no log position, so each batch uses the latest dimensions."""

    name = "dwd_cart"
    layout = WIDE_CART
    after = DimensionSync.name

    def stream(self) -> DataFrame:
        self.warehouse.ensure_dimensions()
        self._places = self.warehouse.places().stored()
        return parse_carts(self.warehouse.topic("cart_events"))

    def process(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df, unless=self.warehouse.dimensions.is_small(GOODS.name)):
            lookup = self.warehouse.newest_lookup(
                CART_DIMENSIONS, batch_df, parse_canonical_id("goodsId")
            )
            self.publish(
                transform_carts(
                    batch_df, lookup, self._places, self.settings.time_zone
                ),
                batch_id,
            )


class CommentJob(DetailJob):
    """Publishes reviews enriched with the latest goods dimension."""

    name = "dwd_comments"
    layout = WIDE_COMMENT
    after = DimensionSync.name

    def stream(self) -> DataFrame:
        self.warehouse.ensure_dimensions()
        return parse_reviews(self.warehouse.topic("comment_events"))

    def process(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df, unless=self.warehouse.dimensions.is_small(GOODS.name)):
            lookup = self.warehouse.newest_lookup(
                [GOODS], batch_df, parse_canonical_id("goodsId")
            )
            self.publish(
                transform_comments(batch_df, lookup, self.settings.time_zone), batch_id
            )


class TracedCommentJob(CommentJob):
    """Extends ``CommentJob`` with a lineage table mapping each published JSON line to its source message."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.ledger = warehouse.table(
            f"ledgers/{self.name}", columns("msg_id bigint, message string"), ["msg_id"]
        )

    def publish(
        self, validated_df: DataFrame, batch_id: BatchId, condition: str = "true"
    ) -> None:
        with cached(validated_df):
            super().publish(validated_df, batch_id, condition)
            published_df = validated_df.filter(f"reason IS NULL AND {condition}")
            self.ledger.merge(
                project(
                    published_df, msg_id="position", message=to_json_line(self.layout)
                ),
                batch_id,
            )


class ClickJob(DetailJob):
    """Publishes access log requests."""

    name = "dwd_click_log"
    layout = WIDE_CLICK

    def stream(self) -> DataFrame:
        ip_index = self.warehouse.places().stored()
        return transform_clicks(
            self.warehouse.topic("access_log"),
            ip_index,
            self.settings.time_zone,
            self.settings.legacy,
        )


class DecodeJob(DetailJob):
    """Publishes the CDC topic's messages as decoded records."""

    name = "change_records"
    layout = {"msg_id": "bigint", **CHANGE_RECORD}

    def stream(self) -> DataFrame:
        return to_validated_messages(
            self.warehouse.decoded_change_messages(), self.layout
        )

    def outcomes(self) -> DataFrame:
        """Return one row per message, with a ``valid`` flag and the decoded fields if decoding succeeded."""
        decoded_df = project(
            self.output.read(),
            "msg_id",
            valid="true",
            seq="seq",
            tableName="src_table",
            eventType="event_type",
            **FIELD_LISTS,
        )
        return union(
            decoded_df,
            project(self.quarantine.read(), msg_id="position", valid="false"),
        )


def dwd_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inserted order as a typed record of 51 fields.

    Updates and deletes are excluded because consumers sum these records. Inserts are not deduplicated. A
    record with any invalid numeric field is quarantined; string fields are not validated.
    """
    return OrderJob(Warehouse.over(spark, data_dir)).catch_up().output.read()


def dwd_order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each inserted order line with its point-in-time goods, categories, shop, city and region.

    Later dimension changes are not applied retroactively. A line is quarantined if its goods or any category
    level did not exist at its log position. An unmatched shop, city or region yields zeros and empty strings
    for that level and all subsequent ones.
    """
    return OrderLineJob(Warehouse.over(spark, data_dir)).catch_up().output.read()


def order_detail_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyed table of enriched order lines after applying all inserts, updates and deletes.

    The run that publishes new lines also writes this table. A delete needs only the key, any other event
    type is an upsert, and a rejected record leaves the existing row unchanged.
    """
    return shape(
        OrderLineJob(Warehouse.over(spark, data_dir)).catch_up().warehouse.lines.read(),
        WIDE_LINE,
    )


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order line job once and return the rows from both sinks, labeled by the ``sink`` column."""
    job = OrderLineJob(Warehouse.over(spark, data_dir)).catch_up()
    sinks = {
        "dwd_order_detail": job.output.read(),
        "order_detail_current": job.warehouse.lines.read(),
    }
    return union(
        *(
            shape(df, ["sink", *WIDE_LINE], sink=f"'{name}'")
            for name, df in sinks.items()
        )
    )


def order_detail_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyed order line table's upserts and deletes, for syncing an external replica.

    Each accepted record emits one row, even if it is a no-op; redeliveries emit none. A delete
    contains only the order line ID.
    """
    job = OrderLineJob(Warehouse.over(spark, data_dir, line_feed=True)).catch_up()
    return shape(job.store.feed.read(), LINE_CHANGE_SCHEMA)


def late_dimension_repair(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-02-26 00:00:00"
) -> DataFrame:
    """Return the stored order lines that are added, removed or changed by late-arriving dimension records.

    To simulate a lagging feed, dimension records committed at or after ``cutoff`` are delivered after all
    other records. The order line job detects that they are late and repairs its table.
    """
    log_df = ShopData(spark, data_dir).log()
    input_dir = scratch_path(spark, "inbox")
    is_late = f"{record_predicate(OrderLineJob.dimensions)} AND commit_time >= timestamp_seconds({to_epoch_seconds(cutoff)})"
    warehouse = Warehouse.over(
        spark, data_dir, inputs={"change_log": Endpoint(f"{input_dir}/*")}
    )
    route(log_df, [LINES, *OrderLineJob.dimensions]).filter(
        f"NOT ({is_late})"
    ).write.parquet(f"{input_dir}/timely")
    before_df = OrderLineJob(warehouse).catch_up().warehouse.lines.read()
    log_df.filter(is_late).write.parquet(f"{input_dir}/late")
    return diff_order_lines(
        before_df, OrderLineJob(warehouse).catch_up().warehouse.lines.read()
    )


def dwd_goods(spark: SparkSession, data_dir: str, legacy: bool = False) -> DataFrame:
    """Enrich each goods change with its point-in-time shop, categories, city and region.

    Deletes and redeliveries are published like inserts. A record requires a numeric ID and three category
    levels; its other fields are passed through as raw strings.
    """
    return (
        GoodsJob(Warehouse.over(spark, data_dir, legacy=legacy))
        .catch_up()
        .output.read()
    )


def dwd_cart(spark: SparkSession, data_dir: str, time_zone: str = "UTC") -> DataFrame:
    """Enrich each add-to-cart event with its goods, categories, shop and client location.

    Lookups use the current dimensions, so the price is the latest one rather than the price at event time.
    If any lookup has no match, the event is kept with all enrichment fields empty.
    """
    warehouse = _build_current_warehouse(CART_DIMENSIONS, spark, data_dir, time_zone)
    return CartJob(warehouse).catch_up().output.read()


def dwd_comments(
    spark: SparkSession, data_dir: str, time_zone: str = "UTC"
) -> DataFrame:
    """Enrich each review with its goods name and shop.

    The lookup uses the current goods dimension. Unmatched reviews are kept, with an empty name and shop ID 0.
    """
    return (
        CommentJob(_build_current_warehouse([GOODS], spark, data_dir, time_zone))
        .catch_up()
        .output.read()
    )


def sink_json_stream(
    spark: SparkSession, data_dir: str, time_zone: str = "UTC"
) -> DataFrame:
    """Return the exact JSON line that consumers receive for each review.

    All detail outputs share this format: keys in code point order, no whitespace, null fields omitted, and
    only quotes, backslashes and control characters escaped.
    """
    return (
        TracedCommentJob(_build_current_warehouse([GOODS], spark, data_dir, time_zone))
        .catch_up()
        .ledger.read()
    )


def dwd_click_log(
    spark: SparkSession, data_dir: str, time_zone: str = "UTC", legacy: bool = False
) -> DataFrame:
    """Enrich each access log request with its province, city and normalized timestamp.

    Lines with an unrecognized format or invalid timestamp are quarantined. A ``-`` placeholder becomes null,
    or 0 for the byte count.
    """
    return (
        ClickJob(Warehouse.over(spark, data_dir, time_zone=time_zone, legacy=legacy))
        .catch_up()
        .output.read()
    )


def source_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the backlog's JSON messages into CDC records, flagging those that fail to decode.

    A message requires an integer log position, a table and an event type. Its columns, if present, must be a
    JSON object and are returned as arrays of names and values, sorted by name.
    """
    inputs = {"change_messages": Endpoint(f"{data_dir}/change_backlog.parquet")}
    return (
        DecodeJob(Warehouse.over(spark, data_dir, inputs=inputs)).catch_up().outcomes()
    )


def source_change_binary(
    spark: SparkSession,
    data_dir: str,
    descriptor_path: str | None = None,
    decoder: str = "python",
) -> DataFrame:
    """Decode the binary CDC topic's messages into records, flagging those that fail to decode.

    The messages have no log position, so their offset is used as ``seq``. A message is valid if it is well-formed
    and specifies a table and an event type. The output schema matches ``source_change_stream``.
    """
    warehouse = Warehouse.over_binary_topic(
        spark, data_dir, BinaryEncoding(descriptor_path, decoder=decoder)
    )
    return DecodeJob(warehouse).catch_up().outcomes()


def _build_current_warehouse(
    dimensions: Sequence[Dimension], spark: SparkSession, data_dir: str, time_zone: str
) -> Warehouse:
    """Build a warehouse with ``dimensions`` preloaded as if the sync had processed the entire change log."""
    shop = ShopData(spark, data_dir)
    warehouse = Warehouse.over(spark, data_dir, time_zone=time_zone)
    warehouse.replace_dimensions(
        current_rows(shop.dimension_changes(*dimensions)), shop.position_at()
    )
    return warehouse
