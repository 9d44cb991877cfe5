"""Goods changes enriched with shop, categories, shop categories, city and region."""

from pyspark.sql import DataFrame

from tillhouse.frames import compute_once, extend
from tillhouse.functions.numbers import integer, parse_canonical_id
from tillhouse.plans.lookups import (
    CATEGORY_HOPS,
    SHOP_HOPS,
    Lookup,
    hop_columns,
    text_or_empty,
    with_category_path,
    with_shop_path,
)
from tillhouse.plans.screening import to_validated_records
from tillhouse.schemas import GOODS, GOODS_CATS, ORG, SHOP_CATS, SHOPS, WIDE_GOODS
from tillhouse.sources.changes import field_text, route

GOODS_DIMENSIONS = (GOODS_CATS, SHOPS, ORG, SHOP_CATS)

SHOP_REFERENCE = parse_canonical_id("cols['shopId']")
CATEGORY_REFERENCE = parse_canonical_id("cols['goodsCatId']")
SHELF_REFERENCES = {
    "shelf1": parse_canonical_id("cols['shopCatId1']"),
    "shelf2": parse_canonical_id("cols['shopCatId2']"),
}

_LOOKUP_COLUMNS = {
    name: sql
    for name, sql in hop_columns(CATEGORY_HOPS | SHOP_HOPS, defaults=True).items()
    if name != "shopId"
}
_PASSTHROUGH_FIELDS = tuple(
    name
    for name in WIDE_GOODS
    if name not in ("goodsId", *_LOOKUP_COLUMNS) and not name.startswith("shopCat")
)


def validate_goods(records: DataFrame, lookup: Lookup) -> DataFrame:
    """Return goods records of any event type with their category path, ``goodsId`` and reject ``reason``."""
    goods = extend(route(records, [GOODS]), goodsId=integer("cols['goodsId']"))
    with_categories = with_category_path(goods, lookup, CATEGORY_REFERENCE)
    return extend(
        with_categories,
        reason="CASE WHEN goodsId IS NULL THEN 'number' WHEN first IS NULL THEN 'category' END",
    )


def with_passthrough_fields(goods: DataFrame, *extra_fields: str) -> DataFrame:
    """Add the passthrough fields and any ``extra_fields`` as unvalidated strings."""
    return compute_once(
        goods,
        **{
            name: field_text(GOODS, name)
            for name in (*_PASSTHROUGH_FIELDS, *extra_fields)
        },
    )


def with_shop_categories(goods: DataFrame, lookup: Lookup) -> DataFrame:
    """Add the two shop-defined categories as ``shelf1`` and ``shelf2``."""
    for alias, join_key in SHELF_REFERENCES.items():
        goods = lookup(goods, SHOP_CATS, join_key, alias)
    return goods


def shop_category_columns(legacy: bool = False) -> dict[str, str]:
    """Return expressions for the four shop category fields. Legacy mode swaps the two levels."""
    column_exprs = {}
    for level, alias in enumerate(
        ("shelf2", "shelf1") if legacy else ("shelf1", "shelf2"), start=1
    ):
        column_exprs[f"shopCatId{level}"] = text_or_empty(alias, "id")
        column_exprs[f"shopCatName{level}"] = text_or_empty(alias)
    return column_exprs


def transform_goods(
    records: DataFrame, lookup: Lookup, legacy: bool = False
) -> DataFrame:
    """Transform each goods record into 50 output fields plus ``eventType``."""
    with_shop = with_shop_path(validate_goods(records, lookup), lookup, SHOP_REFERENCE)
    enriched = with_passthrough_fields(with_shop_categories(with_shop, lookup))
    lookup_exprs = _LOOKUP_COLUMNS | shop_category_columns(legacy)
    return to_validated_records(
        enriched, [*WIDE_GOODS, "eventType"], **lookup_exprs, eventType="event_type"
    )
