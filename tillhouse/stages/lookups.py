"""Stages that run each detail job lookup in isolation. Unmatched rows get nulls unless noted otherwise."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import extend, project, aggregate_by, union
from tillhouse.functions.numbers import parse_canonical_id
from tillhouse.functions.places import extract_city, parse_ipv4, extract_province
from tillhouse.operators.ranges import RangeIndex
from tillhouse.plans.carts import CART_DIMENSIONS, GOODS_DETAILS, with_goods_details
from tillhouse.plans.goods import (
    CATEGORY_REFERENCE,
    SHOP_REFERENCE,
    shop_category_columns,
    with_shop_categories,
)
from tillhouse.plans.lookups import (
    CATEGORY_HOPS,
    SHOP_HOPS,
    hop_columns,
    with_category_path,
    with_shop_path,
)
from tillhouse.plans.order_lines import GOODS_REFERENCE
from tillhouse.plans.shop_data import ShopData
from tillhouse.schemas import GOODS, GOODS_CATS, LINES, ORG, SHOP_CATS, SHOPS
from tillhouse.sources.changes import route

_GOODS_ROW = {
    "goodsId": "goods.id",
    "goodsName": "goods.name",
    "shopId": "goods.shopId",
    "goodsCatId": "goods.goodsCatId",
    "shopPrice": "goods.shopPrice",
}


def lookup_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current goods row for each add-to-cart event."""
    shop = ShopData(spark, data_dir)
    lookup = shop.lookup(GOODS)
    return project(
        lookup(shop.cart_adds(), GOODS, parse_canonical_id("goodsId"), "goods"),
        "msg_id",
        **_GOODS_ROW
    )


def lookup_current_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the goods version as of each order line record's log position."""
    shop = ShopData(spark, data_dir)
    lookup = shop.history(GOODS).at("seq")
    return project(
        lookup(route(shop.log(), [LINES]), GOODS, GOODS_REFERENCE, "goods"),
        "seq",
        **_GOODS_ROW
    )


def lookup_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current shop for each goods record."""
    shop = ShopData(spark, data_dir)
    lookup = shop.lookup(SHOPS)
    joined_df = lookup(route(shop.log(), [GOODS]), SHOPS, SHOP_REFERENCE, "shop")
    return project(
        joined_df,
        "seq",
        **hop_columns({"shop": "shop"}),
        shopCompany="shop.shopCompany",
        areaId="shop.areaId"
    )


def lookup_category_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current three-level category hierarchy for each goods record."""
    shop = ShopData(spark, data_dir)
    joined_df = with_category_path(
        route(shop.log(), [GOODS]), shop.lookup(GOODS_CATS), CATEGORY_REFERENCE
    )
    return project(joined_df, "seq", **hop_columns(CATEGORY_HOPS))


def lookup_org_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current shop, city and region for each goods record."""
    shop = ShopData(spark, data_dir)
    joined_df = with_shop_path(
        route(shop.log(), [GOODS]), shop.lookup(SHOPS, ORG), SHOP_REFERENCE
    )
    return project(joined_df, "seq", **hop_columns(SHOP_HOPS))


def lookup_shop_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the two current shop categories for each goods record, leaving them empty if unmatched."""
    shop = ShopData(spark, data_dir)
    joined_df = with_shop_categories(route(shop.log(), [GOODS]), shop.lookup(SHOP_CATS))
    return project(joined_df, "seq", **shop_category_columns())


def lookup_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return goods details for each add-to-cart event if all seven lookups match, otherwise only defaults."""
    shop = ShopData(spark, data_dir)
    enriched_df = with_goods_details(shop.cart_adds(), shop.lookup(*CART_DIMENSIONS))
    return enriched_df.select("msg_id", "complete", *GOODS_DETAILS)


def lookup_ip_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the range and location of each client IP in click and cart events, or null if no range matches.

    Events are aggregated by IP first, so a high-volume address such as a crawler's is looked up only once.
    If ranges overlap, the one with the highest start address takes precedence.
    """
    shop = ShopData(spark, data_dir)
    events_df = union(
        project(shop.hits(), ip="address", hit="1"),
        project(shop.cart_adds(), "ip", cart_add="1"),
    )
    ip_counts_df = aggregate_by(
        events_df.filter("ip IS NOT NULL"),
        "ip",
        hits="count(hit)",
        cart_adds="count(cart_add)",
    )
    range_index = RangeIndex.of(
        shop.table("ip_ranges"), "ip_start", "ip_end", "struct(ip_start, place)"
    )
    joined_df = range_index.attach(
        extend(ip_counts_df, ip_number=parse_ipv4("ip")), "ip_number", "found"
    )
    return project(joined_df, "ip", "ip_number", "found.*", "hits", "cart_adds")


def split_province_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each IP range's location string into province and city.

    The string is split at the province suffix, falling back to the city suffix. The city is empty if the
    location has no second part.
    """
    ranges_df = ShopData(spark, data_dir).table("ip_ranges")
    return project(
        ranges_df,
        "ip_start",
        "ip_end",
        province=extract_province("place"),
        city=extract_city("place"),
    )
