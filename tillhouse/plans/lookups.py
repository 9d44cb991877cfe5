"""Current and point-in-time dimension lookups for facts.

A lookup adds the matching row as one struct column, with ``id``, ``name`` and the dimension's
other fields. The struct is null on a miss, which distinguishes a missing row from a row with a null
name and makes every later lookup in a chain miss too.

These joins use no hints. Each dimension is read from its own files, so Spark broadcasts it if its
measured size is under ``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles and splits
the partitions skewed by best-selling goods.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.frames import extend, project, quoted
from tillhouse.functions.numbers import parse_canonical_id
from tillhouse.functions.places import extract_city, parse_ipv4, extract_province
from tillhouse.operators.keyed import left_join_skewed, join_salted
from tillhouse.operators.ranges import RangeIndex
from tillhouse.operators.temporal import TemporalTable, find_hot_keys, build_versions
from tillhouse.schemas import (
    DIMENSION_KEY,
    DIMENSION_VALUES,
    GOODS,
    GOODS_CATS,
    ORG,
    SHOPS,
    Dimension,
)
from tillhouse.sinks.scratch import materialize, materialize_by

# lookup(facts, dimension, join_key, alias) adds the row whose ID equals the expression ``join_key``.
Lookup = Callable[[DataFrame, Dimension, str, str], DataFrame]

CATEGORY_HOPS = {
    "goodsThirdCat": "third",
    "goodsSecondCat": "second",
    "goodsFirstCat": "first",
}
SHOP_HOPS = {"shop": "shop", "city": "city", "region": "region"}


def make_lookup(tables: Mapping[str, DataFrame]) -> Lookup:
    """Create a lookup against one snapshot of the dimensions, given as a DataFrame per dimension name."""

    def lookup(
        facts: DataFrame, dimension: Dimension, join_key: str, alias: str
    ) -> DataFrame:
        dimension_rows = project(tables[dimension.name], **{alias: _row(dimension)})
        return left_join_skewed(facts, dimension_rows, join_key, f"{alias}.id")

    return lookup


def make_goods_path_lookup(tables: Mapping[str, DataFrame], salt_expr: str) -> Lookup:
    """Like ``make_lookup``, for lookup chains that start at a goods table too large to broadcast.

    The goods are pre-joined with their category and shop paths, so the facts are shuffled only once.
    The facts are read twice in order to salt hot goods keys by ``salt_expr``.
    """
    goods = project(tables[GOODS.name], _goods="dim_key", goods=_row(GOODS))
    if SHOPS.name in tables:
        goods = _with_goods_paths(goods, make_lookup(tables))
    paths = project(
        goods, "_goods", _paths=f"struct({quoted(goods.drop('_goods').columns)})"
    )

    def join_paths(facts: DataFrame, join_key: str) -> DataFrame:
        return join_salted(
            extend(facts, _goods=join_key), paths, ["_goods"], salt_expr, "left"
        ).drop("_goods")

    return _make_prejoined_lookup(join_paths)


@dataclass(frozen=True)
class DimensionHistory:
    """The full version history of a set of dimensions."""

    timelines: Mapping[str, TemporalTable]

    @classmethod
    def of(
        cls,
        changes: DataFrame,
        dimensions: Sequence[Dimension],
        bucket_expr: str | None,
    ) -> "DimensionHistory":
        """Compute and materialize the validity periods of ``changes``, which include the snapshots."""
        periods = build_versions(
            changes, list(DIMENSION_KEY), list(DIMENSION_VALUES), bucket_expr
        )
        all_periods, periods_by_dimension = materialize_by(
            periods, "dim_name", [dimension.name for dimension in dimensions]
        )
        return cls.of_periods(all_periods, periods_by_dimension, dimensions)

    @classmethod
    def of_periods(
        cls,
        all_periods: DataFrame,
        periods_by_dimension: Mapping[str, DataFrame],
        dimensions: Sequence[Dimension],
    ) -> "DimensionHistory":
        """Build the history from materialized validity periods, given both combined and by dimension name."""
        hot_keys = find_hot_keys(all_periods, list(DIMENSION_KEY))
        skewed_dimensions = {
            row.dim_name for row in hot_keys.select("dim_name").distinct().collect()
        }
        if skewed_dimensions:
            hot_keys = materialize(hot_keys)

        def build_timeline(dimension: Dimension) -> TemporalTable:
            dim_hot_keys = (
                hot_keys.filter(f"dim_name = '{dimension.name}'")
                if dimension.name in skewed_dimensions
                else None
            )
            return TemporalTable(
                periods_by_dimension[dimension.name],
                "dim_key",
                _row(dimension),
                dim_hot_keys,
            )

        return cls(
            {dimension.name: build_timeline(dimension) for dimension in dimensions}
        )

    def at(self, position: str) -> Lookup:
        """Return a lookup as of each fact's log position, given by the expression ``position``."""

        def lookup(
            facts: DataFrame, dimension: Dimension, join_key: str, alias: str
        ) -> DataFrame:
            return self.timelines[dimension.name].at(facts, join_key, position, alias)

        return lookup

    def goods_paths_at(self, position: str) -> Lookup:
        """Like ``at``, for lookup chains that start at a goods table too large to broadcast.

        The goods periods are pre-joined with their category and shop paths, and split wherever a joined
        row changes, so the facts are shuffled only once.
        """
        periods = self.timelines[GOODS.name].periods.filter("NOT deleted")
        path_periods = _with_goods_paths(
            project(periods, "dim_key", "seq", "valid_to", goods=_row(GOODS)),
            self.during,
        )
        row_expr = (
            f"struct({quoted(path_periods.drop('dim_key', 'seq', 'valid_to').columns)})"
        )
        materialized = materialize(
            extend(path_periods, deleted="false", initial="false")
        )
        timeline = TemporalTable(
            materialized,
            "dim_key",
            row_expr,
            materialize(find_hot_keys(materialized, ["dim_key"])),
        )
        return _make_prejoined_lookup(
            lambda facts, join_key: timeline.at(facts, join_key, position, "_paths")
        )

    def during(
        self, facts: DataFrame, dimension: Dimension, join_key: str, alias: str
    ) -> DataFrame:
        """Look up a dimension over each fact's validity period, splitting the period wherever the row changes."""
        return self.timelines[dimension.name].during(facts, join_key, alias)


def with_category_path(facts: DataFrame, lookup: Lookup, category_id: str) -> DataFrame:
    """Add the category as ``third``, its parent as ``second`` and its grandparent as ``first``.

    Levels are derived by following parent links, because the source's level column is unreliable.
    """
    facts = lookup(facts, GOODS_CATS, category_id, "third")
    facts = lookup(facts, GOODS_CATS, "third.parent", "second")
    return lookup(facts, GOODS_CATS, "second.parent", "first")


def with_shop_path(facts: DataFrame, lookup: Lookup, shop_id: str) -> DataFrame:
    """Add the ``shop``, its area's organisation as ``city`` and the parent organisation as ``region``."""
    facts = lookup(facts, SHOPS, shop_id, "shop")
    facts = lookup(facts, ORG, "shop.areaId", "city")
    return lookup(facts, ORG, "city.parent", "region")


def id_or_zero(alias: str, field: str = "id") -> str:
    """Return SQL for a numeric field of a lookup result, or 0 on a miss."""
    return f"IF({alias} IS NULL, 0, {alias}.{field})"


def text_or_empty(alias: str, field: str = "name") -> str:
    """Return SQL for a field of a lookup result as a string, empty on a miss. Nulls in matched rows stay null."""
    return f"IF({alias} IS NULL, '', CAST({alias}.{field} AS string))"


def hop_columns(hops: Mapping[str, str], defaults: bool = False) -> dict[str, str]:
    """Return ``<prefix>Id`` and ``<prefix>Name`` expressions for each lookup in ``hops``.

    Misses are null, or 0 and an empty string if ``defaults`` is set.
    """
    column_exprs = {}
    for prefix, alias in hops.items():
        column_exprs[f"{prefix}Id"] = id_or_zero(alias) if defaults else f"{alias}.id"
        column_exprs[f"{prefix}Name"] = (
            text_or_empty(alias) if defaults else f"{alias}.name"
        )
    return column_exprs


def build_location_index(ip_ranges: DataFrame) -> RangeIndex:
    """Build an index from IP address to province and city. Locations are parsed once per range, not per hit."""
    location = f"struct({extract_province('place')} AS province, {extract_city('place')} AS city)"
    return RangeIndex.of(ip_ranges, "ip_start", "ip_end", location)


def with_client_location(
    facts: DataFrame, location_index: RangeIndex, ip_address: str
) -> DataFrame:
    """Add ``client``: the ``province`` and ``city`` of an IP address, both empty if it is unknown."""
    return location_index.attach(
        facts,
        parse_ipv4(ip_address),
        "client",
        default="struct('' AS province, '' AS city)",
    )


def _with_goods_paths(goods: DataFrame, lookup: Lookup) -> DataFrame:
    return with_shop_path(
        with_category_path(goods, lookup, "goods.goodsCatId"), lookup, "goods.shopId"
    )


def _make_prejoined_lookup(join_paths: Callable[[DataFrame, str], DataFrame]) -> Lookup:
    """Create a lookup where the goods join adds all pre-joined rows from ``_paths`` and other lookups are no-ops."""

    def lookup(
        facts: DataFrame, dimension: Dimension, join_key: str, _alias: str
    ) -> DataFrame:
        return (
            join_paths(facts, join_key).select("*", "_paths.*").drop("_paths")
            if dimension is GOODS
            else facts
        )

    return lookup


def _row(dimension: Dimension) -> str:
    fields = [
        f"{parse_canonical_id(name)} AS parent" if name == "parentId" else name
        for name in dimension.attributes
    ]
    return f"struct(dim_key AS id, name, {', '.join(fields)})"
