"""Maintenance jobs for the input feeds: log compaction, the audit trail and the dead-letter table."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import extend, project, aggregate_by, union
from tillhouse.operators.keyed import earliest_per_key, latest_per_key
from tillhouse.operators.ordered import with_lag_lead
from tillhouse.plans.dimensions import transform_dimension_changes
from tillhouse.plans.goods import validate_goods
from tillhouse.plans.order_lines import transform_lines
from tillhouse.plans.orders import transform_orders
from tillhouse.plans.screening import (
    rejected,
    to_validated_messages,
    to_validated_records,
)
from tillhouse.plans.shop_data import ShopData
from tillhouse.schemas import GOODS, GOODS_CATS, SOURCE_TABLES
from tillhouse.sinks.scratch import write_table
from tillhouse.sources.access_log import parse_lines
from tillhouse.sources.changes import as_decoded, keyed_changes
from tillhouse.sources.events import parse_carts, parse_reviews


def cdc_latest_per_key(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compact the CDC log to the latest change per key, including deletes, to bootstrap new consumers.

    The table stores full records, partitioned by source table. The returned DataFrame omits ``cols``.
    """
    changes_df = keyed_changes(ShopData(spark, data_dir).log(), SOURCE_TABLES)
    keys = ["src_table", "row_key"]
    # Count separately, so that only candidates for the latest record are shuffled with all their fields.
    counts_df = aggregate_by(
        changes_df, *keys, changes="count(DISTINCT seq)", first_seq="min(seq)"
    )
    compacted_df = latest_per_key(changes_df, keys, "seq").join(counts_df, keys)
    return write_table(compacted_df, target, partition_by=["src_table"]).drop("cols")


def change_field_audit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a field-level audit trail of old and new values, partitioned by source table.

    Each insert or update is compared with its key's previous change, unless that was a delete. All fields
    are compared as exact strings, and missing fields are treated as null.
    """
    shop = ShopData(spark, data_dir)
    keys = ["src_table", "row_key"]
    changes_df = earliest_per_key(
        keyed_changes(shop.log(), SOURCE_TABLES), ["seq"], "event_type"
    )
    lagged_df = with_lag_lead(
        changes_df, keys, "seq", "struct(seq, event_type, cols)", shop.log_stretch()
    )
    old_entries = "map_entries(previous.cols)"
    new_entries = "map_entries(cols)"
    changed_fields_df = project(
        lagged_df.filter("event_type != 'delete' AND previous.event_type != 'delete'"),
        "*",
        field=f"explode(array_union(array_except({old_entries}, {new_entries}).key, array_except({new_entries}, {old_entries}).key))",
    )
    audit_df = project(
        changed_fields_df,
        "seq",
        "field",
        *keys,
        previous_seq="previous.seq",
        changed_at="commit_time",
        old_value="previous.cols[field]",
        new_value="cols[field]",
    )
    return write_table(
        audit_df.filter("NOT (old_value <=> new_value)"),
        target,
        partition_by=["src_table"],
    )


def warehouse_rejects(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the core jobs' rejected records and rejection reasons to a dead-letter table partitioned by job.

    The table stores full CDC records. The returned DataFrame includes raw text for messages only.
    """
    shop = ShopData(spark, data_dir)
    log_df = shop.log()
    lookup = shop.history(GOODS, GOODS_CATS).at("seq")
    validated_by_job = {
        "dim_sync": transform_dimension_changes(as_decoded(log_df)),
        "dwd_order": transform_orders(log_df),
        "order_detail_current": transform_lines(log_df, lookup, fields=[]),
        "dwd_goods": to_validated_records(validate_goods(log_df, lookup), []),
        "dwd_cart": to_validated_messages(parse_carts(shop.table("cart_events"))),
        "dwd_comments": to_validated_messages(
            parse_reviews(shop.table("comment_events"))
        ),
        "dwd_click_log": to_validated_messages(parse_lines(shop.table("access_log"))),
    }
    rejected_df = union(
        *(extend(rejected(df), job=f"'{job}'") for job, df in validated_by_job.items())
    )
    return write_table(rejected_df, target, partition_by=["job"]).select(
        "job", "position", "reason", "raw"
    )
