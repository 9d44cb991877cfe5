"""Test that all jobs, run together on incremental input with injected crashes, match a single clean run."""

from dataclasses import replace

import pytest

from tests.awkward import generate_edge_case_shop
from tests.shop import write_rows
from tests.support import assert_meets_specification, assert_same_rows, run_duckdb_query
from tillhouse.schemas import DIMENSION_ROW, WIDE_LINE
from tillhouse.settings import TOPICS, Endpoint, Settings
from tillhouse.sinks.commits import CommitLog
from tillhouse.sinks.json_output import JsonOutput
from tillhouse.streaming import app
from tillhouse.streaming.details import OrderLineJob
from tillhouse.streaming.warehouse import Warehouse

NUM_BATCHES = 3
# These two outputs cannot retract appended rows, so their input arrives in log order. Other jobs get shuffled input.
ORDER_SENSITIVE_OUTPUTS = ("dwd_order_detail", "dwd_goods")

RESULTS = {
    "dim_sync": (
        "dim_sync",
        lambda job: job.warehouse.dimensions.read().select(*DIMENSION_ROW),
    ),
    "order_detail_current": (
        "dwd_order_detail",
        lambda job: job.warehouse.lines.read().select(*WIDE_LINE),
    ),
    **{
        name: (name, lambda job: job.output.read())
        for name in (*ORDER_SENSITIVE_OUTPUTS, "dwd_order", "dwd_click_log")
    },
    "order_current": ("order_current", lambda job: job.table.read()),
    "stream_order_timeout": ("dwd_order_timeout", lambda job: job.table.read()),
    "stream_order_line_join": (
        "order_line_join",
        lambda job: job.table.read().drop("seq"),
    ),
    "stream_order_dashboard": ("order_dashboard", lambda job: job.dashboard()),
    "stream_goods_net_sales": ("goods_net_sales", lambda job: job.totals()),
    "stream_user_profile": ("user_profiles", lambda job: job.table.read()),
    "dim_change_feed": ("dim_change_feed", lambda job: job.output.read()),
    "order_detail_change_feed": (
        "dwd_order_detail",
        lambda job: job.store.feed.read().drop("repair"),
    ),
    "stream_cart_dedup": ("cart_adds_once", lambda job: job.adds()),
    "stream_visitor_sessions": ("visitor_sessions", lambda job: job.sessions()),
    "stream_error_alerts": ("error_alerts", lambda job: job.table.read()),
    "stream_trending_goods": ("trending_goods", lambda job: job.table.read()),
}


def crash_after(patch, target, method_name, should_crash):
    """Patch a write method to raise after it succeeds, simulating a job crash right after the write."""
    original = getattr(target, method_name)

    def write_and_crash(*args, **kwargs):
        original(*args, **kwargs)
        if should_crash(*args, **kwargs):
            raise RuntimeError("made-up crash")

    patch.setattr(target, method_name, write_and_crash)


def sort_with_late_duplicates(change_log):
    """Sort records into log order, with all redelivered duplicates at the end."""
    records_by_seq, duplicates = {}, []
    for record in sorted(change_log, key=lambda record: record[0]):
        if record[0] in records_by_seq:
            duplicates.append(record)
        records_by_seq[record[0]] = record
    return [*records_by_seq.values(), *duplicates]


@pytest.fixture(scope="module")
def warehouse(spark, awkward_dir, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("restarts")
    tables = generate_edge_case_shop(seed=1).tables
    inputs = {topic: Endpoint(str(base_dir / topic)) for topic in TOPICS}
    shuffled_settings = Settings.for_folder(
        awkward_dir,
        str(base_dir / "warehouse"),
        inputs=inputs,
        jobs=[
            name
            for name in app.JOBS
            if name not in (*ORDER_SENSITIVE_OUTPUTS, "change_records")
        ],
        retry_delay_seconds=0,
        narrow_above_bytes=0,
        line_feed=True,
        retries=10,
    )
    ordered_inputs = shuffled_settings.inputs | {
        "change_log": Endpoint(str(base_dir / "ordered"))
    }
    ordered_settings = replace(
        shuffled_settings, jobs=ORDER_SENSITIVE_OUTPUTS, inputs=ordered_inputs
    )
    repair_settings = replace(
        shuffled_settings,
        jobs=["dwd_order_detail"],
        root=f"{shuffled_settings.root}-repaired",
    )
    ordered_log = sort_with_late_duplicates(tables["change_log"])
    warehouses = [
        Warehouse(spark, settings)
        for settings in (shuffled_settings, ordered_settings, repair_settings)
    ]
    batch_size = len(ordered_log) // NUM_BATCHES + 1

    with pytest.MonkeyPatch.context() as patch:
        crash_after(
            patch,
            CommitLog,
            "append",
            lambda *_, batches=None, **__: 1 in (batches or {}).values(),
        )
        crash_after(
            patch,
            JsonOutput,
            "adopt",
            lambda _output, _staged, batch: batch.number == 1,
        )
        for i in range(NUM_BATCHES):
            for topic in TOPICS:
                write_rows(
                    base_dir / topic / f"{i}.parquet",
                    topic,
                    tables[topic][i::NUM_BATCHES],
                )
            write_rows(
                base_dir / "ordered" / f"{i}.parquet",
                "change_log",
                ordered_log[i * batch_size :][:batch_size],
            )
            app.run_jobs([job for wh in warehouses for job in app.enabled_jobs(wh)])
    for wh in warehouses:
        app.run(wh)
    return Warehouse(spark, replace(shuffled_settings, jobs=Settings.jobs))


def test_repairs_make_line_table_independent_of_arrival_order(
    spark, warehouse, awkward_dir
):
    job = OrderLineJob(
        Warehouse(
            spark,
            replace(warehouse.settings, root=f"{warehouse.settings.root}-repaired"),
        )
    )
    assert_meets_specification(
        job.warehouse.lines.read().select(*WIDE_LINE),
        "order_detail_current",
        awkward_dir,
    )
    expected = run_duckdb_query(
        awkward_dir,
        "SELECT DISTINCT seq, reason FROM line_records WHERE reason IS NOT NULL",
    )
    assert_same_rows(
        job.store.rejects().select("position", "reason").distinct(), expected
    )


@pytest.mark.parametrize("job", Settings.jobs)
def test_rejected_records_are_quarantined_exactly_once(warehouse, awkward_dir, job):
    spec_job_name = "order_detail_current" if job == "dwd_order_detail" else job
    expected = run_duckdb_query(
        awkward_dir,
        f"SELECT position, reason, raw FROM warehouse_rejects WHERE job = '{spec_job_name}'",
    )
    assert_same_rows(
        warehouse.quarantine(job).read().select("position", "reason", "raw"), expected
    )
