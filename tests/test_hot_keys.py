"""Skew tests: a key that holds half of all rows must not end up in a single task."""

from collections import Counter

import pytest

from tests.shop import Shop
from tillhouse.frames import project, aggregate_by
from tillhouse.operators.keyed import (
    ROWS_PER_SALT_SETTING,
    left_join_skewed,
    join_skewed,
    latest_per_key,
)
from tillhouse.operators.ordered import (
    position_bucket,
    with_lag_lead,
    with_running_aggregates,
)
from tillhouse.operators.temporal import TemporalTable, find_hot_keys, build_versions
from tillhouse.plans.carts import CART_DIMENSIONS, with_goods_details
from tillhouse.plans.lookups import make_goods_path_lookup
from tillhouse.plans.shop_data import ShopData
from tillhouse.sinks.scratch import materialize

ROWS = 60_000
# Lower the thresholds so that Spark plans this small dataset as it would terabytes of data.
LARGE_DATA_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(scope="module")
def log(spark):
    """Return a skewed change log with one snapshot row at position 0 and all other positions far from it."""
    session = spark.newSession()
    for setting, value in LARGE_DATA_CONF.items():
        session.conf.set(setting, value)
    ids_df = session.range(0, ROWS, 1, 8)
    return project(
        ids_df,
        key="IF(id % 2 = 0, 0, id)",
        seq="IF(id = 0, 0, id + 9000000000)",
        value="hash(id)",
    )


def get_max_task_share(df):
    """Return the fraction of rows produced by the largest task in the final stage."""
    sizes = Counter(
        row.task for row in project(df, "*", task="spark_partition_id()").collect()
    ).values()
    assert sum(sizes) == ROWS
    return max(sizes) / ROWS


def build_version_history(log_df):
    return build_versions(
        project(log_df, "*", deleted="false"),
        ["key"],
        ["value"],
        position_bucket(log_df),
    )


def test_plain_join_with_aggregate_sends_hot_key_to_one_task(log):
    assert (
        get_max_task_share(
            log.join(aggregate_by(log, "key", changes="count(*)"), "key")
        )
        >= 0.5
    )


def test_skew_joins_let_spark_split_hot_key(log):
    counts_df = aggregate_by(log, "key", changes="count(*)")
    assert get_max_task_share(join_skewed(log, counts_df, ["key"])) < 0.2
    assert (
        get_max_task_share(
            left_join_skewed(log, counts_df.toDF("id", "changes"), "key", "id")
        )
        < 0.2
    )


def test_skewed_cart_adds_are_salted_without_adaptive_execution(spark, tmp_path):
    session = spark.newSession()
    for setting, value in {
        **LARGE_DATA_CONF,
        "spark.sql.adaptive.enabled": "false",
        ROWS_PER_SALT_SETTING: "1000",
    }.items():
        session.conf.set(setting, value)
    tables = ShopData(session, Shop.with_catalogue().write(tmp_path)).dimension_tables(
        *CART_DIMENSIONS
    )
    carts_df = project(
        session.range(ROWS), msg_id="id", goodsId="string(IF(id % 2 = 0, 7, id + 7))"
    )
    enriched_df = with_goods_details(carts_df, make_goods_path_lookup(tables, "msg_id"))
    assert (
        get_max_task_share(
            enriched_df.filter("complete = (goodsId = '7')").select("msg_id")
        )
        < 0.2
    )


def test_window_operators_distribute_hot_key(log):
    bucket = position_bucket(log)
    assert (
        get_max_task_share(with_lag_lead(log, ["key"], "seq", "struct(value)", bucket))
        < 0.2
    )
    assert (
        get_max_task_share(
            with_running_aggregates(log, ["key"], "seq", bucket, total=("sum", "value"))
        )
        < 0.2
    )
    assert get_max_task_share(build_version_history(log)) < 0.2


def test_as_of_join_distributes_key_with_many_facts_and_versions(log):
    versions_df = materialize(build_version_history(log))
    temporal_table = TemporalTable(
        versions_df, "key", "value", find_hot_keys(versions_df, ["key"])
    )
    joined_df = temporal_table.at(log, "key", "seq", "found")
    assert get_max_task_share(joined_df.filter("found <=> value")) < 0.2


def test_latest_per_key_applies_group_limit_before_shuffle(log, capsys):
    latest_per_key(log, ["key"], "seq").explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan
