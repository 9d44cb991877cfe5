"""Stages that read and parse the three text topics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import extend, project, union
from tillhouse.functions.times import (
    format_epoch_seconds,
    extract_log_month_name,
    extract_log_offset_minutes,
)
from tillhouse.functions.urls import extract_url_host
from tillhouse.plans.clicks import (
    EXTENDED_FIELDS,
    parse_extended_requests,
    select_extended_fields,
    query_parameters,
)
from tillhouse.plans.shop_data import ShopData
from tillhouse.sources.events import CART_FIELDS, REVIEW_FIELDS
from tillhouse.sources.tables import MESSAGE
from tillhouse.streaming.warehouse import Warehouse


def source_text_stream(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream the raw click, cart and review topics to a Parquet archive and return its contents."""
    warehouse = Warehouse.over(spark, data_dir, root)
    topics = ("access_log", "cart_events", "comment_events")
    messages_df = union(
        *(
            extend(warehouse.topic(topic).toDF(*MESSAGE), topic=f"'{topic}'")
            for topic in topics
        )
    )
    archive_path = warehouse.path("raw_messages")
    checkpoint_path = warehouse.path("positions/raw_messages")
    writer = messages_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", checkpoint_path
    )
    writer.start(archive_path, "parquet").awaitTermination()
    return spark.read.schema(messages_df.schema).parquet(archive_path)


def parse_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each add-to-cart event into its six fields."""
    return ShopData(spark, data_dir).cart_adds().select("msg_id", *CART_FIELDS)


def parse_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each review into its eight fields."""
    return ShopData(spark, data_dir).reviews().select("msg_id", *REVIEW_FIELDS)


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each access log request into its fields."""
    fields = [name for name in EXTENDED_FIELDS if name not in ("cookie", "addr")]
    return select_extended_fields(ShopData(spark, data_dir).hits(), fields)


def parse_access_log_extended(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = EXTENDED_FIELDS
) -> DataFrame:
    """Parse ``fields`` from the access log lines that include the cookie and address headers."""
    return parse_extended_requests(
        ShopData(spark, data_dir).table("access_log"), fields
    )


def url_query_params(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Return each request's decoded query parameters, optionally filtered by ``name``.

    A repeated parameter keeps its last value, and a value with a malformed escape is null. ``target_host`` is
    set for parameters that contain URLs.
    """
    return query_parameters(ShopData(spark, data_dir).hits(like="%?%"), name)


def referer_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the host from each request's referer."""
    return project(
        ShopData(spark, data_dir).hits(),
        "msg_id",
        "referer",
        referDomain=extract_url_host("referer"),
    )


def format_log_time(
    spark: SparkSession, data_dir: str, time_zone: str = "UTC"
) -> DataFrame:
    """Return each request's timestamp, both as logged and formatted in ``time_zone``."""
    requests_df = ShopData(spark, data_dir).hits()
    return project(
        requests_df,
        "msg_id",
        requestTime="logged",
        requestDateTime=format_epoch_seconds("second", time_zone),
    )


def format_epoch_millis(
    spark: SparkSession, data_dir: str, time_zone: str = "UTC"
) -> DataFrame:
    """Return each cart and review event time, both in epoch milliseconds and formatted in ``time_zone``."""
    shop = ShopData(spark, data_dir)
    events_df = union(
        project(shop.cart_adds(), "'cart_events' AS topic", "msg_id", millis="addTime"),
        project(
            shop.reviews(), "'comment_events' AS topic", "msg_id", millis="timestamp"
        ),
    )
    return extend(
        events_df, time_text=format_epoch_seconds("millis div 1000", time_zone)
    )


def log_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's timestamp with its day, hour and month in the logged UTC offset."""
    return project(
        ShopData(spark, data_dir).hits(),
        "msg_id",
        day_of_month="int(left(logged, 2))",
        hour_of_day="int(substr(logged, 13, 2))",
        month_name=extract_log_month_name("logged"),
        offset_minutes=extract_log_offset_minutes("logged"),
        request_time="timestamp_seconds(second)",
    )
