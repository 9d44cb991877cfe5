"""Streaming jobs for site traffic. Late hits are never dropped; they update the stored results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.frames import extend, project, aggregate_by, union
from tillhouse.functions.times import DAY, HOUR, MINUTE, epoch_to_date
from tillhouse.operators.keyed import deduplicate_stream, top_n_per_key
from tillhouse.plans.sessions import IDLE_SECONDS, build_session_fragments, with_session
from tillhouse.schemas import columns
from tillhouse.sinks.commits import BatchId
from tillhouse.sinks.keyed_table import covering_ranges
from tillhouse.sinks.scratch import materialize
from tillhouse.sources.access_log import goods_views, hits
from tillhouse.streaming.job import StreamingJob
from tillhouse.streaming.warehouse import Warehouse

_HIT_STRUCT_EXPR = "struct(second, msg_id, path)"
_HIT_TYPE = "struct<second:bigint,msg_id:bigint,path:string>"


class VisitorSessionsJob(StreamingJob):
    """Maintains each visitor's sessions by merging new hits with stored sessions within the idle timeout."""

    name = "visitor_sessions"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        schema = columns(
            "visitor string, started bigint, ended bigint, hits bigint, goods_views bigint"
        )
        schema |= {"first_hit": _HIT_TYPE, "last_hit": _HIT_TYPE}
        self.table = warehouse.table(self.name, schema, ["started", "visitor"])

    def stream(self) -> DataFrame:
        return hits(self.warehouse.topic("access_log")).select(
            "visitor", "second", "msg_id", "path", "goodsId"
        )

    def process(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        boundary_aggs = {
            "first_hit": f"min({_HIT_STRUCT_EXPR})",
            "last_hit": f"max({_HIT_STRUCT_EXPR})",
        }
        fragments_df = materialize(
            build_session_fragments(
                batch_df, hits="count(*)", goods_views="count(goodsId)", **boundary_aggs
            )
        )
        existing_df = self.table.lookup(self._keys_near(fragments_df))
        sessions_df = aggregate_by(
            with_session(union(existing_df, fragments_df)),
            "visitor",
            "session",
            started="min(started)",
            ended="max(ended)",
            hits="sum(hits)",
            goods_views="sum(goods_views)",
            first_hit="min(first_hit)",
            last_hit="max(last_hit)",
        )
        self.table.revise(existing_df, sessions_df, batch_id)

    def _keys_near(self, fragments_df: DataFrame) -> DataFrame:
        """Return the keys of stored sessions within the idle timeout of a new fragment from the same visitor.

        The scan is pruned to the batch's time ranges, so one late hit does not force a read of every day since.
        """
        bounds_df = project(
            fragments_df,
            near="visitor",
            low=f"started - {IDLE_SECONDS}",
            high=f"ended + {IDLE_SECONDS}",
        )
        time_ranges = (
            covering_ranges(bounds_df, f"low div {DAY}", "low", "high")
            if self.table.head.parts
            else []
        )
        scan_filter = (
            " OR ".join(
                f"ended >= {low} AND started <= {high}" for low, high in time_ranges
            )
            or "false"
        )
        join_condition = F.expr("visitor = near AND ended >= low AND started <= high")
        return (
            self.table.keys_where(scan_filter, "ended")
            .join(bounds_df, join_condition, "semi")
            .drop("ended")
        )

    def sessions(self) -> DataFrame:
        """Return the stored sessions with start and end timestamps and entry and exit paths."""
        return project(
            self.table.read(),
            "visitor",
            started_at="timestamp_seconds(started)",
            ended_at="timestamp_seconds(ended)",
            hits="hits",
            goods_views="goods_views",
            entry_path="first_hit.path",
            exit_path="last_hit.path",
        )


class ErrorAlertsJob(StreamingJob):
    """Maintains alerts for one-hour sliding windows that meet the error thresholds. Late hits may retract an alert."""

    name = "error_alerts"
    uses_state_store = True

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        schema = columns(
            "window_start timestamp, hits bigint, errors bigint, error_rate double"
        )
        self.table = warehouse.table(self.name, schema, ["window_start"])

    def stream(self) -> DataFrame:
        hits_df = project(
            hits(self.warehouse.topic("access_log")),
            "status",
            instant="timestamp_seconds(second)",
        )
        window_expr = f"window(instant, '{HOUR} seconds', '{15 * MINUTE} seconds')"
        return aggregate_by(
            hits_df,
            window_expr,
            hits="count(*)",
            errors="count_if(status BETWEEN 500 AND 599)",
        )

    def process(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        alert_condition = f"errors >= {self.settings.alert_min_errors} AND errors >= {self.settings.alert_min_rate}BD * hits"
        updates_df = extend(
            batch_df,
            window_start="window.start",
            error_rate="errors / hits",
            deleted=f"NOT ({alert_condition})",
        )
        self.table.merge(updates_df, batch_id)


class TrendingGoodsJob(StreamingJob):
    """Maintains each day's top ten goods by day-over-day growth in unique visitors.

    The goods in a batch are ranked against the stored top ten. A day is fully recomputed only when
    late views for the previous day reduce the growth of one of its top ten.
    """

    name = "trending_goods"
    uses_state_store = True
    places = 10

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        schema = columns(
            "view_day date, trend_rank int, goodsId bigint, visitors bigint, previous_visitors bigint, growth bigint"
        )
        self.table = warehouse.table(self.name, schema, ["view_day", "trend_rank"])
        state_schema = columns("view_day date, goodsId bigint, visitors bigint")
        self._audiences = self.state("audiences", state_schema, ["view_day", "goodsId"])

    def stream(self) -> DataFrame:
        views_df = goods_views(self.warehouse.topic("access_log"))
        return deduplicate_stream(
            project(views_df, "goodsId", "visitor", view_day=epoch_to_date("second"))
        )

    def process(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        increments_df = materialize(
            aggregate_by(batch_df, *self._audiences.keys, visitors="count(*)")
        )
        keys = self._audiences.keys
        affected_keys_df = project(
            increments_df,
            view_day="explode(array(view_day, view_day + 1))",
            goodsId="goodsId",
        ).distinct()
        updated_df = materialize(self._growth(affected_keys_df, increments_df))
        existing_df = self.table.lookup(updated_df.select("view_day"))
        recompute_days_df = (
            existing_df.join(project(updated_df, *keys, now="growth"), keys)
            .filter("now < growth")
            .select("view_day")
        )
        unchanged_df = union(
            existing_df.drop("trend_rank"),
            self._growth(recompute_days_df.distinct(), increments_df),
        ).join(updated_df, keys, "anti")
        candidates_df = union(updated_df, unchanged_df.distinct()).filter("growth > 0")
        self.table.revise(
            existing_df,
            top_n_per_key(
                candidates_df,
                ["view_day"],
                "growth DESC, goodsId",
                self.places,
                "trend_rank",
            ),
            batch_id,
        )
        self._audiences.merge(self._audiences.plus(increments_df, "visitors"), batch_id)

    def _growth(self, keys_df: DataFrame, increments_df: DataFrame) -> DataFrame:
        """Compute daily visitor growth for ``keys_df`` (days or day/goods pairs) after adding ``increments_df``."""
        lookup_keys_df = extend(
            keys_df, view_day="explode(array(view_day - 1, view_day))"
        )
        stored_df = self._audiences.lookup(lookup_keys_df)
        visitor_counts_df = aggregate_by(
            union(stored_df, increments_df),
            *self._audiences.keys,
            visitors="sum(visitors)",
        )
        previous_day_window = "OVER (PARTITION BY goodsId ORDER BY view_day RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
        with_previous_df = extend(
            visitor_counts_df,
            previous_visitors=f"coalesce(sum(visitors) {previous_day_window}, 0)",
        )
        return extend(with_previous_df, growth="visitors - previous_visitors").join(
            keys_df, keys_df.columns, "semi"
        )


def stream_visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's sessions, split on more than 30 minutes of inactivity.

    Sessions can span midnight and have no maximum duration. A late hit can extend a session or merge two.
    """
    return VisitorSessionsJob(Warehouse.over(spark, data_dir)).catch_up().sessions()


def stream_error_alerts(
    spark: SparkSession, data_dir: str, min_errors: int = 3, min_rate: float = 0.1
) -> DataFrame:
    """Return the one-hour windows, sliding every 15 minutes, in which server errors meet both thresholds.

    Each hit counts in the four windows containing its event time, however late it arrives.
    """
    warehouse = Warehouse.over(
        spark, data_dir, alert_min_errors=min_errors, alert_min_rate=min_rate
    )
    return ErrorAlertsJob(warehouse).catch_up().table.read()


def stream_trending_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten goods by day-over-day growth in unique visitors.

    Only goods with positive growth are ranked, and ties are broken by ascending goods ID.
    """
    return TrendingGoodsJob(Warehouse.over(spark, data_dir)).catch_up().table.read()
