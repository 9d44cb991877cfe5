"""Build derived dimension tables, and restore, export and import the dimensions."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import extend, project, shape
from tillhouse.operators.graphs import ancestors
from tillhouse.operators.ordered import with_running_aggregates
from tillhouse.operators.temporal import build_versions
from tillhouse.plans.dimensions import (
    DUMP_ROW,
    current_rows,
    decode_dump,
    encode_dump,
    to_source_schema,
    tree_nodes,
)
from tillhouse.plans.lookups import (
    CATEGORY_HOPS,
    SHOP_HOPS,
    DimensionHistory,
    hop_columns,
    make_lookup,
    with_category_path,
    with_shop_path,
)
from tillhouse.plans.shop_data import ShopData
from tillhouse.schemas import (
    DIMENSION_ROW,
    DIMENSION_VALUES,
    GOODS,
    GOODS_CATS,
    ORG,
    SHOP_CATS,
    SHOPS,
)
from tillhouse.sinks.scratch import materialize, write_table
from tillhouse.streaming.warehouse import Warehouse

_PLACEMENT_DIMENSIONS = (GOODS, GOODS_CATS, SHOPS, ORG)
_DESCRIPTIVE_COLUMNS = [
    name
    for name in DIMENSION_VALUES
    if name not in ("shopId", "goodsCatId", "areaId", "parentId")
]


def dim_goods_wide(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Denormalize current goods with their category path, shop, city and region, null from a failed lookup onward.

    Consumers need one join instead of six. ``complete`` indicates whether every lookup matched.
    """
    tables = ShopData(spark, data_dir).dimension_tables(*_PLACEMENT_DIMENSIONS)
    lookup = make_lookup(tables)
    enriched_df = with_shop_path(
        with_category_path(tables[GOODS.name], lookup, "goodsCatId"), lookup, "shopId"
    )
    wide_df = project(
        enriched_df,
        goodsId="dim_key",
        goodsName="name",
        shopPrice="shopPrice",
        **hop_columns(CATEGORY_HOPS | SHOP_HOPS),
        complete="first IS NOT NULL AND region IS NOT NULL",
    )
    return write_table(wide_df, target)


def dim_goods_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of the goods dimension, with validity ranges in log positions.

    A new version starts when the name, shop, category or price changes or a deleted row is reinserted. Stock
    updates are ignored. ``valid_to`` is exclusive, and null for the current version.
    """
    shop = ShopData(spark, data_dir)
    log_bucket, (key, *value_columns) = shop.log_stretch(), GOODS.fields
    versions_df = build_versions(
        to_source_schema(shop.dimension_changes(GOODS), GOODS, "seq", "deleted"),
        [key],
        value_columns,
        log_bucket,
    )
    numbered_df = with_running_aggregates(
        versions_df.filter("NOT deleted"),
        [key],
        "seq",
        log_bucket,
        version=("sum", "1"),
    )
    output_columns = [key, "version", "valid_from", "valid_to", *value_columns]
    return write_table(
        shape(numbered_df, output_columns, version="int(version)", valid_from="seq"),
        target,
    )


def goods_placement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log position ranges over which each product's top category, shop, city and region were unchanged.

    Moving or deleting a category, shop or organisation splits the ranges of all goods below it. Ids are null
    from a failed lookup onward.
    """
    shop = ShopData(spark, data_dir)
    log_bucket = shop.log_stretch()
    # Keep only the foreign keys, so that renames and price changes do not create new versions.
    null_exprs = {
        name: f"CAST(NULL AS {DIMENSION_VALUES[name]})" for name in _DESCRIPTIVE_COLUMNS
    }
    changes_df = extend(shop.dimension_changes(*_PLACEMENT_DIMENSIONS), **null_exprs)
    history = DimensionHistory.of(changes_df, _PLACEMENT_DIMENSIONS, log_bucket)
    intervals_df = with_category_path(
        history.timelines[GOODS.name].periods,
        history.during,
        "IF(deleted, NULL, goodsCatId)",
    )
    intervals_df = with_shop_path(
        intervals_df, history.during, "IF(deleted, NULL, shopId)"
    )
    placement_exprs = {
        "goodsFirstCatId": "first.id",
        "shopId": "shop.id",
        "cityId": "city.id",
        "regionId": "region.id",
    }
    placements_df = project(
        intervals_df, "seq", "deleted", goodsId="dim_key", **placement_exprs
    )
    versions_df = build_versions(
        placements_df, ["goodsId"], list(placement_exprs), log_bucket
    ).filter("NOT deleted")
    return shape(
        versions_df,
        ["goodsId", "valid_from", "valid_to", *placement_exprs],
        valid_from="seq",
    )


def hierarchy_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the closure table of the category and organisation hierarchies, handling cycles and any depth.

    Each node is its own ancestor at distance 0. A root is a node with no matching parent row, so a path that
    leads into a cycle has no root.
    """
    current_df = current_rows(
        ShopData(spark, data_dir).dimension_changes(GOODS_CATS, SHOP_CATS, ORG)
    )
    closure_df = ancestors(materialize(tree_nodes(current_df)))
    return project(
        closure_df,
        "tree AS dim_name",
        "node AS node_id",
        "ancestor AS ancestor_id",
        "distance",
        "is_root",
    )


def dim_point_in_time(
    spark: SparkSession,
    data_dir: str,
    moment: str = "2024-02-26 00:00:00",
    root: str | None = None,
) -> DataFrame:
    """Restore the five dimension tables to a point in time. A sync started on ``root`` resumes from there.

    The log is replayed up to the last position committed by ``moment``, so the result is a state that
    actually existed in the source, even when commit times are out of order.
    """
    shop = ShopData(spark, data_dir)
    warehouse = Warehouse.over(spark, data_dir, root)
    cutoff_seq = shop.position_at(moment)
    warehouse.replace_dimensions(
        current_rows(shop.dimension_changes().filter(f"seq <= {cutoff_seq}")),
        cutoff_seq,
    )
    return shape(warehouse.dimensions.read(), DIMENSION_ROW)


def encode_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the current dimensions as one JSON document per key, to load or repair a key-value store.

    The table is partitioned by dimension and uses the format that ``decode_dimension`` imports.
    """
    current_df = current_rows(ShopData(spark, data_dir).dimension_changes())
    return write_table(encode_dump(current_df), target, partition_by=["dim_name"])


def decode_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Import a key-value dump of the dimensions as typed rows, partitioned by status and dimension.

    Invalid rows are quarantined in the ``status=rejected`` partition with their document and rejection reason.
    """
    decoded_df = decode_dump(ShopData(spark, data_dir).table("dim_cache"))
    return shape(
        write_table(decoded_df, target, partition_by=["status", "dim_name"]), DUMP_ROW
    )
