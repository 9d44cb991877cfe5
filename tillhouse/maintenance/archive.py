"""Compact the detail outputs' small JSON batches into typed tables partitioned by day."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import extend, project, aggregate_by, union
from tillhouse.functions.times import epoch_to_date, parse_timestamp
from tillhouse.operators.keyed import join_skewed
from tillhouse.schemas import columns
from tillhouse.sinks.daily_table import DailyTable, distinct_days
from tillhouse.sinks.json_output import JsonOutput
from tillhouse.sinks.scratch import materialize, scratch_scope
from tillhouse.streaming import app
from tillhouse.streaming.details import OrderJob, OrderLineJob
from tillhouse.streaming.warehouse import Warehouse

# Event-time field of each output. Order lines have none and inherit their order's date.
_TIME_FIELDS = {
    "dwd_order": "createTime",
    "dwd_goods": "modifyTime",
    "dwd_cart": "addTime",
    "dwd_comments": "createTime",
    "dwd_click_log": "requestDateTime",
}
ARCHIVED_OUTPUTS = (*_TIME_FIELDS, OrderLineJob.name)
_ORDER_DAY_SCHEMA = columns("orderId bigint, order_day date")


def archive_table(warehouse: Warehouse, output_name: str) -> DailyTable:
    """Return an output's archive table, which holds its records partitioned by ``event_day``."""
    schema = {**_get_output(warehouse, output_name).layout, "event_day": "date"}
    return DailyTable(
        warehouse.spark, warehouse.path(f"archive/{output_name}"), schema, "event_day"
    )


def archive_outputs(warehouse: Warehouse) -> None:
    """Archive the batches that have been published since the last run.

    Affected partitions are rewritten in full, so small files do not accumulate. Rows and progress
    are committed atomically, so a run can be interrupted at any point.
    """
    for output_name in _TIME_FIELDS:
        table = archive_table(warehouse, output_name)
        new_df, progress = _get_output(warehouse, output_name).read_after(
            table.progress
        )
        if progress != table.progress:
            with scratch_scope(warehouse.spark):
                new_df = materialize(_with_event_day(new_df, output_name))
                affected_days = distinct_days(new_df, "event_day")
                table.rebuild(
                    union(table.read(affected_days), new_df), affected_days, progress
                )
    with scratch_scope(warehouse.spark):
        _archive_lines(warehouse)


def detail_output_archive(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the core jobs, archive their six outputs by day, and count each day's rows, distinct rows and nulls.

    Records without a valid timestamp and order lines without an order date go to the null partition.
    """
    warehouse = Warehouse.over(spark, data_dir, root)
    app.run(warehouse)
    archive_outputs(warehouse)
    return profile_archive(warehouse)


def profile_archive(warehouse: Warehouse) -> DataFrame:
    """Count the rows, distinct rows and null values per archived output and day."""
    profiles = []
    for output_name in ARCHIVED_OUTPUTS:
        archive_df = archive_table(warehouse, output_name).read()
        fields = [
            f"`{column}`" for column in archive_df.columns if column != "event_day"
        ]
        null_count_expr = f"{len(fields)} - size(array_compact(array({', '.join(f'string({field})' for field in fields)})))"
        profiles.append(
            aggregate_by(
                aggregate_by(archive_df, "event_day", *fields, copies="count(*)"),
                f"'{output_name}' AS output_name",
                "event_day",
                row_count="sum(copies)",
                distinct_rows="count(*)",
                null_values=f"sum(copies * ({null_count_expr}))",
            )
        )
    return union(*profiles)


def _archive_lines(warehouse: Warehouse) -> None:
    """Archive new order lines under their earliest order date, and move archived lines if an earlier date arrives."""
    table = archive_table(warehouse, OrderLineJob.name)
    order_days = warehouse.table(
        "archive/order_days", _ORDER_DAY_SCHEMA, ["orderId"], order="order_day"
    )
    orders_df, orders_progress = _get_output(warehouse, OrderJob.name).read_after(
        order_days.head.notes
    )
    lines_df, lines_progress = _get_output(warehouse, OrderLineJob.name).read_after(
        table.progress
    )
    if (orders_progress, lines_progress) == (order_days.head.notes, table.progress):
        return
    dated_orders_df = _with_event_day(orders_df, OrderJob.name).filter(
        "event_day IS NOT NULL"
    )
    new_days_df = materialize(
        aggregate_by(dated_orders_df, "orderId", order_day="min(event_day)")
    )

    def with_earliest_day(df: DataFrame, days_df: DataFrame) -> DataFrame:
        joined_df = join_skewed(df, days_df, ["orderId"], "left")
        return extend(joined_df, event_day="least(event_day, order_day)").drop(
            "order_day"
        )

    undated_df = extend(lines_df, event_day="CAST(NULL AS date)")
    new_lines_df = materialize(
        with_earliest_day(
            with_earliest_day(
                undated_df, order_days.lookup(lines_df.select("orderId"))
            ),
            new_days_df,
        )
    )
    candidate_days = [
        None,
        *distinct_days(
            union(order_days.lookup(new_days_df.select("orderId")), new_days_df),
            "order_day",
        ),
    ]
    lines_to_move_df = join_skewed(
        table.read(candidate_days), new_days_df, ["orderId"]
    ).filter("event_day IS NULL OR order_day < event_day")
    affected_days = distinct_days(
        union(
            new_lines_df,
            project(lines_to_move_df, event_day="explode(array(event_day, order_day))"),
        ),
        "event_day",
    )
    table.rebuild(
        union(with_earliest_day(table.read(affected_days), new_days_df), new_lines_df),
        affected_days,
        lines_progress,
    )
    order_days.merge(new_days_df, **orders_progress)


def _get_output(warehouse: Warehouse, output_name: str) -> JsonOutput:
    return app.JOBS[output_name](warehouse).output


def _with_event_day(df: DataFrame, output_name: str) -> DataFrame:
    return extend(
        df, event_day=epoch_to_date(parse_timestamp(_TIME_FIELDS[output_name]))
    )
