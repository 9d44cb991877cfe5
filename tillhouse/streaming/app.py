"""Single entry point for running the warehouse jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import extend, aggregate_by, union
from tillhouse.schemas import DIMENSIONS
from tillhouse.settings import TOPICS, Endpoint
from tillhouse.sinks.folder import Folder
from tillhouse.sinks.scratch import scratch_path
from tillhouse.sources.tables import read_table
from tillhouse.streaming import carts, details, dimensions, orders, profiles, traffic
from tillhouse.streaming.job import DetailJob, StreamingJob, run_jobs
from tillhouse.streaming.warehouse import Warehouse

JOBS: dict[str, type[StreamingJob]] = {
    job.name: job
    for job in (
        dimensions.DimensionSync,
        details.OrderJob,
        details.OrderLineJob,
        details.GoodsJob,
        details.CartJob,
        details.CommentJob,
        details.ClickJob,
        details.DecodeJob,
        dimensions.DimensionFeedJob,
        orders.CurrentOrdersJob,
        orders.OrderTimeoutJob,
        orders.LineOrderJoinJob,
        orders.OrderDashboardJob,
        orders.NetSalesJob,
        carts.CartDedupJob,
        traffic.VisitorSessionsJob,
        traffic.ErrorAlertsJob,
        traffic.TrendingGoodsJob,
        profiles.UserProfileJob,
    )
}


def enabled_jobs(warehouse: Warehouse) -> list[StreamingJob]:
    """Instantiate the jobs enabled in the settings, in the configured order."""
    if unknown_jobs := set(warehouse.settings.jobs) - JOBS.keys():
        raise ValueError(
            f"unknown jobs {sorted(unknown_jobs)}; expected some of {', '.join(JOBS)}"
        )
    return [JOBS[name](warehouse) for name in warehouse.settings.jobs]


def run(warehouse: Warehouse, follow: bool = False) -> None:
    """Run the enabled jobs on all available input, or continuously until stopped if ``follow`` is set."""
    run_jobs(enabled_jobs(warehouse), follow)


def row_counts(warehouse: Warehouse) -> DataFrame:
    """Count the active rows in each dimension table, the keyed order line table and each enabled JSON output."""
    outputs = {
        f"dim_{dimension.name}": warehouse.dimensions.read(dimension.name)
        for dimension in DIMENSIONS
    }
    outputs["order_detail_current"] = warehouse.lines.read()
    outputs |= {
        job.name: job.output.lines()
        for job in enabled_jobs(warehouse)
        if isinstance(job, DetailJob)
    }
    return union(
        *(
            aggregate_by(df, output_name=f"'{name}'", row_count="count(*)")
            for name, df in outputs.items()
        )
    )


def warehouse_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the warehouse on the first half of every input, stop, restart on the rest, and count rows.

    This exercises checkpoint recovery: the twelve outputs must match those of an uninterrupted run.
    """
    staging_dir, input_dir = (
        Folder(spark, scratch_path(spark, label)) for label in ("waiting", "inbox")
    )
    for topic in TOPICS:
        df = read_table(spark, data_dir, topic)
        position_col = df.columns[0]
        median = df.selectExpr(
            f"coalesce(approx_percentile({position_col}, 0.5), 0)"
        ).first()[0]
        extend(df, half=f"IF({position_col} <= {median}, 1, 2)").write.partitionBy(
            "half"
        ).parquet(staging_dir / topic)
    warehouse = Warehouse.over(
        spark,
        data_dir,
        inputs={topic: Endpoint(input_dir / f"{topic}/*") for topic in TOPICS},
    )
    for half in (1, 2):
        for topic in TOPICS:
            if staging_dir.holds(f"{topic}/half={half}"):
                input_dir.adopt(staging_dir / f"{topic}/half={half}", f"{topic}/{half}")
        run(Warehouse(spark, warehouse.settings))
    return row_counts(warehouse)
