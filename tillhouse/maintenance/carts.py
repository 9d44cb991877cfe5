"""Backfill daily partitions of enriched cart events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import extend, project
from tillhouse.functions.times import DAY, epoch_to_date
from tillhouse.operators.ordered import aggregate_as_of
from tillhouse.plans.carts import CART_DIMENSIONS, transform_carts
from tillhouse.plans.screening import (
    REJECT,
    select_accepted,
    rejected,
    to_validated_messages,
)
from tillhouse.plans.shop_data import ShopData
from tillhouse.schemas import WIDE_CART, columns
from tillhouse.sinks.daily_table import DailyTable
from tillhouse.sinks.scratch import materialize
from tillhouse.sources.events import parse_carts
from tillhouse.streaming.warehouse import Warehouse

_NAME = "dwd_cart_backfill"
_ORIGIN_SCHEMA = columns("msg_id bigint, add_day date, cut_seq bigint")


def dwd_cart_backfill(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[str] | None = None,
    time_zone: str = "UTC",
    root: str | None = None,
) -> DataFrame:
    """Backfill enriched add-to-cart events for ``days`` (default: all), with point-in-time prices and names.

    Cart events have no log position, so each uses the last position committed as of its event time.
    Invalid messages belong to no partition, so each run overwrites their quarantine table. Returns
    the full stored table.
    """
    shop = ShopData(spark, data_dir)
    warehouse = Warehouse.over(spark, data_dir, root)
    carts_df = extend(
        parse_carts(shop.table("cart_events")),
        at="addTime div 1000",
        add_day=epoch_to_date("addTime div 1000"),
    )
    if days is not None:
        carts_df = carts_df.filter(
            carts_df.reason.isNotNull() | carts_df.add_day.isin(*days)
        )
    carts_df = materialize(carts_df)
    warehouse.table(f"rejects/{_NAME}", REJECT, ["position"]).replace(
        rejected(to_validated_messages(carts_df))
    )

    commits_df = project(shop.log(), "seq", at="unix_seconds(commit_time)")
    sequenced_df = aggregate_as_of(
        carts_df.filter("reason IS NULL"),
        commits_df,
        [],
        f"at div {DAY}",
        cut_seq=("max", "seq"),
    )
    lookup = shop.history(*CART_DIMENSIONS).at("cut_seq")
    enriched_df = transform_carts(
        extend(sequenced_df, cut_seq="coalesce(cut_seq, 0)"),
        lookup,
        shop.places(),
        time_zone,
        *_ORIGIN_SCHEMA,
    )
    table = DailyTable(
        spark, warehouse.path(_NAME), _ORIGIN_SCHEMA | WIDE_CART, "add_day"
    )
    table.rebuild(select_accepted(enriched_df), days)
    return table.read()
