"""Stages that route CDC records and cast their fields to typed columns."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import extend, project, shape
from tillhouse.functions.json_text import to_json_line
from tillhouse.functions.text import literal
from tillhouse.plans.dimensions import dimension_changes
from tillhouse.plans.goods import with_passthrough_fields
from tillhouse.plans.orders import transform_orders
from tillhouse.plans.screening import select_accepted
from tillhouse.plans.shop_data import ShopData
from tillhouse.schemas import DIMENSIONS, GOODS, LINES, ORDERS, SOURCE_TABLES
from tillhouse.sources.changes import (
    CHANGE_EVENTS,
    FIELD_LISTS,
    route,
    row_key,
    filter_valid_records,
    typed_fields,
)


def cdc_route_table(
    spark: SparkSession, data_dir: str, table: str = LINES.name
) -> DataFrame:
    """Return the CDC records whose source table name matches ``table`` exactly."""
    return _flatten_records(
        ShopData(spark, data_dir).log().filter(f"src_table = {literal(table)}")
    )


def cdc_route_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CDC records for the five dimension tables."""
    return _flatten_records(route(ShopData(spark, data_dir).log(), DIMENSIONS))


def cdc_inserts_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order and order line inserts, including duplicates."""
    return _flatten_records(
        route(ShopData(spark, data_dir).log(), [ORDERS, LINES], ["insert"])
    )


def cdc_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify dimension CDC records as upserts or deletes. Other event types are ignored."""
    records_df = _flatten_records(
        route(ShopData(spark, data_dir).log(), DIMENSIONS, CHANGE_EVENTS)
    )
    return extend(records_df, action="IF(event_type = 'delete', 'delete', 'upsert')")


def project_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each valid order insert and update to 51 typed fields."""
    orders_df = select_accepted(
        transform_orders(ShopData(spark, data_dir).log(), ["insert", "update"])
    )
    return shape(orders_df, ["seq", *ORDERS.fields])


def project_order_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each valid order line record to five typed fields. Non-key fields are null for deletes."""
    lines_df = filter_valid_records(ShopData(spark, data_dir).log(), [LINES], events=())
    fields = typed_fields(LINES)
    values = {
        name: f"IF(event_type = 'delete', NULL, {sql})"
        for name, sql in fields.items()
        if name != LINES.key
    }
    return project(lines_df, "seq", "event_type", **fields | values)


def project_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each goods record with a valid ID to its own 35 fields and three category foreign keys."""
    goods_df = extend(
        route(ShopData(spark, data_dir).log(), [GOODS]), goodsId=row_key(GOODS)
    )
    fields_df = with_passthrough_fields(
        goods_df.filter("goodsId IS NOT NULL"), "goodsCatId", "shopCatId1", "shopCatId2"
    )
    return fields_df.drop("src_table", "cols", "commit_time")


def project_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each valid dimension insert and update to a typed row."""
    return (
        dimension_changes(ShopData(spark, data_dir).log())
        .filter("NOT deleted")
        .drop("deleted")
    )


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each inserted order in the wire format of the JSON outputs."""
    return project(
        select_accepted(transform_orders(ShopData(spark, data_dir).log())),
        "seq",
        message=to_json_line(ORDERS.fields),
    )


def _flatten_records(records_df: DataFrame) -> DataFrame:
    """Flatten CDC records into metadata columns, a numeric row key, and arrays of field names and values."""
    metadata_cols = ("seq", "src_table", "event_type", "commit_time")
    return project(
        records_df, *metadata_cols, row_key=row_key(*SOURCE_TABLES), **FIELD_LISTS
    )
