"""Referential integrity and reconciliation checks across warehouse tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import diff_columns, extend, project, aggregate_by, union
from tillhouse.functions.money import money_to_double, differ_by_at_least, money_sum
from tillhouse.functions.numbers import parse_canonical_id
from tillhouse.plans.clicks import status_and_time_columns
from tillhouse.plans.dimensions import current_rows, decode_dump
from tillhouse.plans.goods import (
    validate_goods,
    shop_category_columns,
    with_shop_categories,
)
from tillhouse.plans.lookups import make_lookup, with_category_path
from tillhouse.plans.shop_data import ShopData
from tillhouse.schemas import (
    DIMENSION_KEY,
    DIMENSION_VALUES,
    GOODS,
    GOODS_CATS,
    LINES,
    ORDERS,
    ORG,
    SHOP_CATS,
    SHOPS,
)


def dim_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current dimension rows whose foreign keys cause facts to lose attributes or be rejected.

    Reports goods with a missing shop or category or a category path that is not exactly three levels deep,
    shops with a missing organisation, and orphaned hierarchy nodes. ``ref`` is the foreign key value checked.
    """
    tables = ShopData(spark, data_dir).dimension_tables()
    lookup = make_lookup(tables)

    def select_violations(
        df: DataFrame, problem_expr: str, foreign_key: str
    ) -> DataFrame:
        return project(
            df, *DIMENSION_KEY, problem=problem_expr, ref=f"string({foreign_key})"
        ).filter("problem IS NOT NULL")

    goods = tables[GOODS.name]
    shops = tables[SHOPS.name]
    category_paths = lookup(
        with_category_path(goods, lookup, "goodsCatId"),
        GOODS_CATS,
        "first.parent",
        "found",
    )
    path_problem_expr = """CASE WHEN third IS NULL THEN 'no_category' WHEN first IS NULL THEN 'short_path'
                          WHEN found IS NOT NULL THEN 'deep_path' END"""
    violations = [
        select_violations(category_paths, path_problem_expr, "goodsCatId"),
        select_violations(
            lookup(goods, SHOPS, "shopId", "found"),
            "IF(found IS NULL, 'no_shop', NULL)",
            "shopId",
        ),
        select_violations(
            lookup(shops, ORG, "areaId", "found"),
            "IF(found IS NULL, 'no_org', NULL)",
            "areaId",
        ),
    ]
    for dim in (GOODS_CATS, SHOP_CATS, ORG):
        children = lookup(
            tables[dim.name].filter("parentId NOT IN ('', '0')"),
            dim,
            parse_canonical_id("parentId"),
            "found",
        )
        violations.append(
            select_violations(
                children, "IF(found IS NULL, 'no_parent', NULL)", "parentId"
            )
        )
    return union(*violations)


def dim_cache_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys for which a dump of the serving store differs from the current dimensions.

    Each key is classified as ``missing``, ``extra``, ``unreadable`` or ``stale`` (any field differs) in the dump.
    """
    shop = ShopData(spark, data_dir)
    values_expr = f"struct({', '.join(DIMENSION_VALUES)})"
    expected = project(
        current_rows(shop.dimension_changes()),
        "dim_name",
        dim_key="string(dim_key)",
        truth=values_expr,
    )
    cached = project(
        decode_dump(shop.table("dim_cache")),
        *DIMENSION_KEY,
        "status",
        "id",
        cached=values_expr,
    )
    drift_expr = """CASE WHEN status IS NULL THEN 'missing' WHEN truth IS NULL THEN 'extra'
                    WHEN status != 'ok' THEN 'unreadable'
                    WHEN NOT (id <=> dim_key AND cached <=> truth) THEN 'stale' END"""
    joined = expected.join(cached, list(DIMENSION_KEY), "full")
    return project(joined, *DIMENSION_KEY, drift=drift_expr).filter("drift IS NOT NULL")


def order_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with no header, no lines, or a line total that does not match the header amount.

    Current rows are compared as exact decimals, and differences of one cent or more are reported.
    """
    shop = ShopData(spark, data_dir)
    line_totals = aggregate_by(
        shop.current(LINES, "orderId", "amount"),
        "orderId",
        lines="count(*)",
        amount=money_sum("amount"),
    )
    headers = extend(
        shop.current(ORDERS, "goodsMoney", "goods_amount"), has_header="true"
    )
    return project(
        line_totals.join(headers, "orderId", "full"),
        "orderId",
        problem=f"""CASE WHEN has_header IS NULL THEN 'no_order' WHEN lines IS NULL THEN 'no_lines'
                         WHEN {differ_by_at_least("amount", "goods_amount", "0.01")} THEN 'amount' END""",
        lines="coalesce(lines, 0)",
        line_money=money_to_double("amount"),
        goodsMoney="goodsMoney",
    ).filter("problem IS NOT NULL")


def legacy_output_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value in the click and goods outputs that differs in legacy mode.

    Legacy mode reproduces three bugs: the response status is always 0, 12:xx is parsed as 00:xx,
    and the two shop categories are swapped.
    """
    shop = ShopData(spark, data_dir)
    lookup = shop.history(GOODS_CATS, SHOP_CATS).at("seq")
    goods = with_shop_categories(
        validate_goods(shop.log(), lookup).filter("reason IS NULL"), lookup
    )

    def diff_with_legacy(
        job: str,
        df: DataFrame,
        position_col: str,
        build_exprs: Callable[..., dict[str, str]],
    ) -> DataFrame:
        new_exprs = build_exprs(legacy=False)
        legacy_exprs = build_exprs(legacy=True)
        expr_pairs = {name: (new_exprs[name], legacy_exprs[name]) for name in new_exprs}
        return diff_columns(
            df,
            [f"'{job}' AS job", f"{position_col} AS position"],
            expr_pairs,
            "new_value",
            "legacy_value",
        )

    return union(
        diff_with_legacy(
            "dwd_click_log", shop.hits(), "msg_id", status_and_time_columns
        ),
        diff_with_legacy(
            "dwd_goods",
            goods.select("seq", "shelf1", "shelf2").distinct(),
            "seq",
            shop_category_columns,
        ),
    )
