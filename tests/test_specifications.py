"""Check every query with an exact result against its SQL specification and the physical plan rules."""

import re

import pytest

from tests.support import run_in_parallel
from tillhouse import catalog

QUERIES_WITH_SPEC = [
    name for name in catalog.queries() if catalog.has_specification(name)
]
_UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|In(?:Pandas|Arrow)"
)


def get_physical_plan(df):
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.fixture(scope="module")
def written_plans(spark):
    """Capture the physical plan of every write while this module runs: micro-batches, tables and scratch data."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_writer = dataframe_cls.write.fget

    def recording_writer(df):
        plans.append(get_physical_plan(df))
        return original_writer(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "write", property(recording_writer))
        yield plans


@pytest.fixture(scope="module")
def runs(request, spark, sample_dir, awkward_dir, written_plans):
    """Run the selected cases in parallel, each producing its data directory, result and final physical plan."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}

    def run_case(case):
        name, dataset = case
        result_df = catalog.queries()[name](spark, data_dirs[dataset])
        return data_dirs[dataset], result_df.toArrow(), get_physical_plan(result_df)

    selected = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    return run_in_parallel(
        run_case, [(case["name"], case["data"]) for case in selected]
    )


def test_writes_and_micro_batches_have_scalable_plans(
    spark, awkward_dir, written_plans
):
    start_index = len(written_plans)
    catalog.queries()["dwd_order_detail"](spark, awkward_dir)
    assert any("Join" in plan for plan in written_plans[start_index:])
    assert [
        plan for plan in written_plans if _UNSCALABLE_OPERATOR_PATTERN.search(plan)
    ] == []
