"""Tests for the CLI, settings files and query catalog."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.shop import Shop
from tests.support import rows
from tillhouse import catalog
from tillhouse.cli import main
from tillhouse.settings import LOOKUP_TABLES, TOPICS, Endpoint, Settings
from tillhouse.streaming import app

PROJECT_ROOT = Path(__file__).parents[1]


@pytest.fixture
def tillhouse(spark, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its stdout lines."""

    def run_command(*args):
        main(list(map(str, args)))
        return [" ".join(line.split()) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_runs_repairs_and_maintains_warehouse_from_settings_file(tillhouse, tmp_path):
    shop = Shop.with_catalogue()
    shop.line("insert", 1)
    shop.line("insert", 2, goodsId=8)
    shop.goods("insert", 8)
    shop.goods("update", 7, goodsName="Urn")
    data_dir = shop.write(tmp_path / "data")
    settings_path = tmp_path / "warehouse.toml"
    inputs_toml = "\n".join(
        f'{name}.location = "{data_dir}/{name}.parquet"'
        for name in (*TOPICS, *LOOKUP_TABLES)
    )
    settings_path.write_text(f"""
        root = "{tmp_path}/warehouse"
        jobs = ["dim_sync", "dwd_order_detail"]
        outputs.dwd_order_detail = "{tmp_path}/lines"
        [inputs]
        {inputs_toml}
    """)

    tillhouse("run", settings_path, "--once")
    assert {"dim_goods 2", "dwd_order_detail 1", "order_detail_current 1"} <= set(
        tillhouse("status", settings_path)
    )
    assert tillhouse("replay", settings_path) == ["recovered 1"]
    assert len(list((tmp_path / "lines").glob("*/batch-*"))) == 2
    assert tillhouse("restate", settings_path) == ["goodsName 1"]
    assert tillhouse("obsolete", settings_path) == []
    assert tillhouse(
        "export",
        settings_path,
        "order_detail_current",
        tmp_path / "export",
        "--since",
        1,
    ) == ["2"]
    assert pq.read_table(tmp_path / "export")["goodsName"].to_pylist() == ["Urn"]

    tillhouse("bootstrap", settings_path)
    assert "dim_goods 1" in tillhouse("status", settings_path)
    assert [
        Path(directory).parent.name
        for directory in tillhouse("obsolete", settings_path)
    ] == ["dimensions"] * 2


def test_query_command_accepts_parameters_and_writes_output(tillhouse, spark, tmp_path):
    shop = Shop()
    for address in ("10.0.0.1", "10.0.0.1", "10.0.0.2"):
        shop.hit(0, address=address)
    tillhouse(
        "query",
        "scraper_bursts",
        shop.write(tmp_path),
        "min_hits=2",
        "--output",
        tmp_path / "result",
    )
    assert rows(
        spark.read.parquet(str(tmp_path / "result")).select("ip", "peak_hits")
    ) == [("10.0.0.1", 2)]


def test_queries_are_listed_with_their_parameters(tillhouse):
    assert "scraper_bursts min_hits=30" in tillhouse("list")


def test_example_settings_define_all_inputs():
    settings = Settings.from_file(str(PROJECT_ROOT / "examples" / "warehouse.toml"))
    assert set(settings.inputs) == {*TOPICS, *LOOKUP_TABLES, "change_messages"} - {
        "change_log"
    }
    assert set(settings.jobs) <= app.JOBS.keys()


def test_settings_reject_unknown_table_and_output_names():
    with pytest.raises(ValueError, match="unknown source table 'order'"):
        Settings("root", {}, source_tables={"order": "shop_orders"})
    with pytest.raises(
        ValueError, match="unknown JSON output to forward 'dwd_order_timeout'"
    ):
        Settings("root", {}, forward={"dwd_order_timeout": Endpoint("topic", "kafka")})


def test_all_queries_and_jobs_are_documented():
    query_docs = (PROJECT_ROOT / "docs" / "queries.md").read_text()
    readme = (PROJECT_ROOT / "README.md").read_text()
    assert [name for name in catalog.queries() if f"`{name}`" not in query_docs] == []
    assert [name for name in app.JOBS if f"`{name}`" not in readme] == []
