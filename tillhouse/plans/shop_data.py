"""Access to the shop's stored data as cleaned input tables for batch jobs and reports."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import project, union
from tillhouse.functions.text import literal
from tillhouse.functions.times import to_epoch_seconds
from tillhouse.operators.keyed import latest_per_key
from tillhouse.operators.ordered import position_bucket
from tillhouse.operators.ranges import RangeIndex
from tillhouse.plans.dimensions import (
    current_rows,
    dimension_changes,
    to_source_schema,
    snapshot_rows,
)
from tillhouse.plans.facts import first_inserts, typed_changes
from tillhouse.plans.lookups import (
    DimensionHistory,
    Lookup,
    make_lookup,
    build_location_index,
    with_category_path,
)
from tillhouse.plans.order_lines import (
    current_wide_lines,
    line_dimensions,
    transform_lines,
)
from tillhouse.schemas import (
    DIMENSIONS,
    GOODS,
    GOODS_CATS,
    ORDERS,
    WIDE_LINE,
    Dimension,
    SourceTable,
)
from tillhouse.sinks.scratch import materialize_by
from tillhouse.sources.access_log import goods_views, hits
from tillhouse.sources.changes import CHANGE_EVENTS
from tillhouse.sources.events import parse_carts, parse_reviews
from tillhouse.sources.tables import read_table


@dataclass(frozen=True)
class ShopData:
    """Reader for a directory of input tables stored as ``<name>.parquet``.

    Methods for orders and lines take the fields to select, as ``typed_changes`` does.

    A *current* row is a key's state at the end of the change log. A *placed* row is a key's first insert.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self.folder, name)

    def log(self) -> DataFrame:
        """Return all change records, including invalid ones."""
        return self.table("change_log")

    def log_stretch(self) -> str | None:
        """Return the expression that buckets log positions for the operators in ``ordered``."""
        return position_bucket(self.log())

    def position_at(self, as_of: str | None = None) -> int:
        """Return the last committed log position, optionally as of an ISO timestamp, or 0 if there is none."""
        log = (
            self.log().filter(
                f"commit_time <= timestamp_seconds({to_epoch_seconds(as_of)})"
            )
            if as_of
            else self.log()
        )
        return log.selectExpr("coalesce(max(seq), 0)").first()[0]

    def hits(self, like: str | None = None) -> DataFrame:
        """Return parsed hits. The optional ``like`` pattern prefilters raw lines to reduce parsing cost."""
        lines = self.table("access_log")
        return hits(lines.filter(f"log_line LIKE {literal(like)}") if like else lines)

    def goods_views(self) -> DataFrame:
        """Return the product page views."""
        return goods_views(self.table("access_log"))

    def signed_in_views(self) -> DataFrame:
        """Return the product page views of signed-in users, timestamped in epoch seconds."""
        views = goods_views(self.table("access_log").filter("log_line LIKE 'u%'"))
        return views.filter("userId IS NOT NULL").select(
            "msg_id", "userId", "goodsId", "second"
        )

    def cart_adds(self) -> DataFrame:
        """Parse the cart messages and return the valid ones."""
        return parse_carts(self.table("cart_events")).filter("reason IS NULL")

    def reviews(self) -> DataFrame:
        """Parse the review messages and return the valid ones."""
        return parse_reviews(self.table("comment_events")).filter("reason IS NULL")

    def places(self) -> RangeIndex:
        """Build the range index that maps client IP addresses to province and city."""
        return build_location_index(self.table("ip_ranges"))

    def changes(
        self, table: SourceTable, *fields: str, events: Sequence[str] = CHANGE_EVENTS
    ) -> DataFrame:
        """Return a table's valid change records of the types in ``events``, including redeliveries."""
        return typed_changes(self.log(), table, *fields, events=events)

    def current(self, table: SourceTable, *fields: str) -> DataFrame:
        """Return the latest state of each order or line, excluding deleted rows."""
        latest = latest_per_key(self.changes(table, *fields), [table.key], "seq")
        return latest.filter("event_type != 'delete'").drop("seq", "event_type")

    def placed(self, table: SourceTable, *fields: str) -> DataFrame:
        """Return the first insert of each order or line."""
        return first_inserts(self.log(), table, *fields).drop("seq")

    def dated_orders(self, *fields: str) -> DataFrame:
        """Return the placed orders that have a valid creation time, ``created``."""
        return self.placed(ORDERS, "created", *fields).filter("created IS NOT NULL")

    def snapshots(self, *dimensions: Dimension) -> DataFrame:
        """Return the snapshots as changes at position 0. Defaults to all five dimensions."""
        return union(
            *(
                snapshot_rows(self.table(dim.snapshot_name), dim)
                for dim in dimensions or DIMENSIONS
            )
        )

    def dimension_changes(self, *dimensions: Dimension) -> DataFrame:
        """Return the snapshots at position 0 and all later changes. Defaults to all five dimensions."""
        return union(
            self.snapshots(*dimensions),
            dimension_changes(self.log(), dimensions or DIMENSIONS),
        )

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Return a dimension's current rows with its source column names."""
        return to_source_schema(
            current_rows(self.dimension_changes(dimension)), dimension
        )

    def dimension_tables(self, *dimensions: Dimension) -> dict[str, DataFrame]:
        """Return the current dimensions by name, computed in one pass over the log and materialized for reuse."""
        current_dims = current_rows(self.dimension_changes(*dimensions))
        return materialize_by(
            current_dims, "dim_name", [dim.name for dim in dimensions or DIMENSIONS]
        )[1]

    def lookup(self, *dimensions: Dimension) -> Lookup:
        """Build a lookup against the current dimensions."""
        return make_lookup(self.dimension_tables(*dimensions))

    def history(self, *dimensions: Dimension) -> DimensionHistory:
        """Return the version history of the given dimensions for point-in-time lookups by log position."""
        return DimensionHistory.of(
            self.dimension_changes(*dimensions), dimensions, self.log_stretch()
        )

    def goods_by_top_category(self) -> DataFrame:
        """Return each current product's ID, name and ``goodsFirstCatId`` (null if the category path is incomplete)."""
        tables = self.dimension_tables(GOODS, GOODS_CATS)
        enriched = with_category_path(
            tables[GOODS.name], make_lookup(tables), "goodsCatId"
        )
        return project(
            enriched, goodsId="dim_key", goodsName="name", goodsFirstCatId="first.id"
        )

    def wide_lines(self, *fields: str) -> DataFrame:
        """Return the state of the wide order line table after replaying the full log, with each row's ``seq``."""
        columns = list(dict.fromkeys(("ogId", *(fields or WIDE_LINE))))
        lookup = self.history(*line_dimensions(columns)).at("seq")
        return current_wide_lines(transform_lines(self.log(), lookup, columns))
