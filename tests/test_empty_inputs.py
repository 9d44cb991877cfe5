"""Tests that every query handles empty input tables."""

import pytest

from tests.shop import Shop
from tests.support import run_in_parallel, rows
from tillhouse import catalog


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = Shop().write(tmp_path_factory.mktemp("empty"))
    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    return run_in_parallel(
        lambda name: rows(catalog.queries()[name](spark, data_dir)), selected_queries
    )


@pytest.mark.parametrize("name", catalog.queries())
def test_empty_inputs_produce_empty_result(results, name):
    actual = results[name].result()
    if name == "warehouse_app":
        assert [count for _, count in actual] == [0] * 12
    else:
        assert actual == []
