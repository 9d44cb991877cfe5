"""Add-to-cart events enriched with goods, categories, shop, and shop and client locations."""

from pyspark.sql import DataFrame

from tillhouse.frames import extend
from tillhouse.functions.numbers import parse_canonical_id
from tillhouse.functions.times import format_epoch_seconds
from tillhouse.operators.ranges import RangeIndex
from tillhouse.plans.lookups import (
    Lookup,
    with_category_path,
    with_client_location,
    with_shop_path,
)
from tillhouse.plans.screening import to_validated_messages
from tillhouse.schemas import GOODS, GOODS_CATS, ORG, SHOPS, WIDE_CART

CART_DIMENSIONS = (GOODS, GOODS_CATS, SHOPS, ORG)

_ENRICHED_COLUMNS = {
    "goodsName": "goods.name",
    "goodsCat3": "third.name",
    "goodsCat2": "second.name",
    "goodsCat1": "first.name",
    "shopId": "shop.id",
    "shopName": "shop.name",
    "shopProvinceId": "region.id",
    "shopProvinceName": "region.name",
    "shopCityId": "city.id",
    "shopCityName": "city.name",
}
GOODS_DETAILS = ("goodsPrice", *_ENRICHED_COLUMNS)


def with_goods_details(carts: DataFrame, lookup: Lookup) -> DataFrame:
    """Add ``GOODS_DETAILS``, using defaults unless all seven lookups match, as flagged by ``complete``."""
    enriched = lookup(carts, GOODS, parse_canonical_id("goodsId"), "goods")
    enriched = with_shop_path(
        with_category_path(enriched, lookup, "goods.goodsCatId"), lookup, "goods.shopId"
    )
    return extend(
        extend(enriched, complete="first IS NOT NULL AND region IS NOT NULL"),
        goodsPrice="IF(complete, goods.shopPrice, 0)",
        **{name: _if_complete(sql) for name, sql in _ENRICHED_COLUMNS.items()},
    )


def transform_carts(
    carts: DataFrame,
    lookup: Lookup,
    location_index: RangeIndex,
    time_zone: str = "UTC",
    *passthrough_cols: str,
) -> DataFrame:
    """Transform parsed cart messages into 19 output fields, preceded by any ``passthrough_cols``.

    Enrichment is all or nothing: if any dimension lookup misses, the client location is left empty too.
    """
    return to_validated_messages(
        with_client_location(with_goods_details(carts, lookup), location_index, "ip"),
        [*passthrough_cols, *WIDE_CART],
        addTime=format_epoch_seconds("addTime div 1000", time_zone),
        clientProvince=_if_complete("client.province"),
        clientCity=_if_complete("client.city"),
    )


def _if_complete(value: str) -> str:
    return f"IF(complete, CAST({value} AS string), '')"
