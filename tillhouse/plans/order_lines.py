"""Order lines enriched with the goods, category, shop, city and region dimensions."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tillhouse.frames import compute_once, extend
from tillhouse.functions.numbers import parse_canonical_id
from tillhouse.operators.keyed import latest_per_key
from tillhouse.plans.facts import LINE_AMOUNT
from tillhouse.plans.lookups import (
    CATEGORY_HOPS,
    SHOP_HOPS,
    Lookup,
    hop_columns,
    id_or_zero,
    text_or_empty,
    with_category_path,
    with_shop_path,
)
from tillhouse.plans.screening import select_accepted, to_validated_records
from tillhouse.schemas import GOODS, GOODS_CATS, LINES, ORG, SHOPS, WIDE_LINE, Dimension
from tillhouse.sources.changes import route, typed_fields, with_validity

GOODS_REFERENCE = parse_canonical_id("cols['goodsId']")

_SOURCE_COLUMNS = {**typed_fields(LINES), "amount": LINE_AMOUNT}
_GOODS_COLUMNS = {"goodsName": "goods.name", **hop_columns(CATEGORY_HOPS)}
_SHOP_COLUMNS = {
    **hop_columns(SHOP_HOPS, defaults=True),
    "areaId": id_or_zero("shop", "areaId"),
    "shopCompany": text_or_empty("shop", "shopCompany"),
}


def line_dimensions(fields: Iterable[str] = WIDE_LINE) -> tuple[Dimension, ...]:
    """Return the dimensions required to validate an order line and populate ``fields``."""
    return (
        (GOODS, GOODS_CATS, SHOPS, ORG)
        if _SHOP_COLUMNS.keys() & set(fields)
        else (GOODS, GOODS_CATS)
    )


def enrich_lines(
    lines: DataFrame, lookup: Lookup, goods_key: str, fields: Iterable[str] = WIDE_LINE
) -> DataFrame:
    """Add the dimension columns, and set ``missing`` when a required lookup has no match.

    The goods row and all three category levels are required. An unmatched shop, city or region defaults to
    zeros and empty strings from that join onward. The shop joins are skipped unless ``fields`` requires them.
    """
    joined = with_category_path(
        lookup(lines, GOODS, goods_key, "goods"), lookup, "goods.goodsCatId"
    )
    columns = dict(
        _GOODS_COLUMNS,
        missing="CASE WHEN goods IS NULL THEN 'goods' WHEN first IS NULL THEN 'category' END",
    )
    if SHOPS in line_dimensions(fields):
        joined = with_shop_path(joined, lookup, "goods.shopId")
        columns = columns | _SHOP_COLUMNS
    return extend(joined, **columns).drop(
        "goods", *CATEGORY_HOPS.values(), *SHOP_HOPS.values()
    )


def transform_lines(
    records: DataFrame, lookup: Lookup, fields: Iterable[str] = WIDE_LINE
) -> DataFrame:
    """Validate and enrich order line changes, selecting ``fields``, ``seq`` and ``event_type``.

    ``fields`` may include ``amount``. A delete needs only its key, so it is accepted even if the goods row it
    references no longer exists.
    """
    lines = with_validity(route(records, [LINES]), [LINES])
    reason_expr = (
        "CASE WHEN NOT sound THEN 'number' WHEN event_type != 'delete' THEN missing END"
    )
    validated = extend(
        enrich_lines(lines, lookup, GOODS_REFERENCE, fields), reason=reason_expr
    )
    typed = compute_once(
        validated,
        **{name: _SOURCE_COLUMNS[name] for name in fields if name in _SOURCE_COLUMNS}
    )
    return to_validated_records(typed, [*fields, "seq", "event_type"])


def current_wide_lines(validated: DataFrame) -> DataFrame:
    """Return the latest accepted record per line, excluding deleted lines. All other event types are upserts."""
    return (
        latest_per_key(select_accepted(validated), ["ogId"], "seq")
        .filter("event_type != 'delete'")
        .drop("event_type")
    )
