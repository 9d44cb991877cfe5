"""Stages that load a single dimension or apply the sync's upserts and deletes separately."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import extend, shape
from tillhouse.plans.dimensions import dimension_changes, to_source_schema
from tillhouse.plans.shop_data import ShopData
from tillhouse.schemas import (
    DIMENSION_ROW,
    GOODS,
    GOODS_CATS,
    ORG,
    SHOP_CATS,
    SHOPS,
    Dimension,
)
from tillhouse.streaming.warehouse import Warehouse


def load_dim_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the goods snapshot, filling numeric nulls with 0."""
    return _load_snapshot(spark, data_dir, GOODS)


def load_dim_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shop snapshot, filling numeric nulls with 0."""
    return _load_snapshot(spark, data_dir, SHOPS)


def load_dim_goods_cats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the goods category snapshot, with parent and level as strings."""
    return _load_snapshot(spark, data_dir, GOODS_CATS)


def load_dim_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the organization snapshot, filling numeric nulls with 0."""
    return _load_snapshot(spark, data_dir, ORG)


def load_dim_shop_cats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shop category snapshot, with parent and sort order as strings."""
    return _load_snapshot(spark, data_dir, SHOP_CATS)


def dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only CDC inserts and updates to the dimension tables and return the latest row per key."""
    return _load_and_merge(spark, data_dir, "NOT deleted")


def dim_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only CDC deletes to the dimension tables and return the remaining snapshot rows."""
    return _load_and_merge(spark, data_dir, "deleted")


def _load_snapshot(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    return to_source_schema(ShopData(spark, data_dir).snapshots(dimension), dimension)


def _load_and_merge(spark: SparkSession, data_dir: str, condition: str) -> DataFrame:
    warehouse = Warehouse.over(spark, data_dir)
    warehouse.load_dimensions()
    changes_df = dimension_changes(ShopData(spark, data_dir).log()).filter(condition)
    warehouse.dimensions.merge(extend(changes_df, msg_id="NULL"))
    return shape(warehouse.dimensions.read(), DIMENSION_ROW)
