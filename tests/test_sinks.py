import random
from datetime import date
from pathlib import Path

import pytest

from tests.support import rows
from tillhouse.schemas import columns
from tillhouse.settings import Endpoint
from tillhouse.sinks import scratch
from tillhouse.sinks.commits import BatchId, CommitLog
from tillhouse.sinks.daily_table import DailyTable
from tillhouse.sinks.folder import Folder
from tillhouse.sinks.json_output import JsonOutput, publish
from tillhouse.sinks.keyed_table import KeyedTable

SCHEMA = columns("key bigint, seq bigint, value string")


def changes(spark, records):
    return spark.createDataFrame(
        records, "key bigint, seq bigint, value string, deleted boolean"
    )


def open_table(spark, path):
    return KeyedTable(spark, str(path), SCHEMA, ["key"], order="seq DESC")


def test_merge_keeps_latest_row_per_key_with_out_of_order_and_duplicate_changes(
    spark, tmp_path
):
    rng = random.Random(3)
    change_log = [
        (rng.randrange(25), seq, rng.choice("xy"), rng.random() < 0.3)
        for seq in range(150)
    ]
    latest_by_key = {
        key: (key, seq, value, deleted) for key, seq, value, deleted in change_log
    }
    shuffled_changes = rng.sample(change_log * 2, 300)
    for batch_number in range(10):
        open_table(spark, tmp_path).merge(
            changes(spark, shuffled_changes[batch_number::10]),
            BatchId("s", batch_number),
        )

    table = open_table(spark, tmp_path)
    active_rows = sorted(row[:3] for row in latest_by_key.values() if not row[3])
    assert rows(table.read()) == active_rows
    assert rows(table.lookup(spark.range(5, 9).toDF("key"))) == [
        row for row in active_rows if 5 <= row[0] < 9
    ]
    assert rows(table.lookup(spark.sql("SELECT 'x' AS value"))) == [
        row for row in active_rows if row[2] == "x"
    ]
    assert len(table.head.parts) == 3
    assert len(CommitLog(Folder(spark, str(tmp_path))).obsolete_folders()) == 8


@pytest.mark.parametrize("clusters", [3, 100])
def test_lookup_finds_sparse_keys(spark, tmp_path, clusters):
    records = [
        (key * 10**6 + offset, 1, "x", False)
        for key in range(-100, 100)
        for offset in range(3)
    ]
    lookup_keys = [(key * 10**6 + 1,) for key in range(-clusters, clusters, 2)]
    table = open_table(spark, tmp_path)
    table.merge(changes(spark, records))
    matched_df = table.lookup(
        spark.createDataFrame([*lookup_keys, (None,), (7,)], "key bigint")
    )
    assert rows(matched_df.select("key")) == lookup_keys


def test_batch_is_applied_once_per_stream(spark, tmp_path):
    table = open_table(spark, tmp_path)
    table.merge(changes(spark, [(1, 1, "first", False)]), BatchId("a", 0))
    table.merge(changes(spark, [(1, 2, "repeat", False)]), BatchId("a", 0))
    table.merge(changes(spark, [(2, 3, "other stream", False)]), BatchId("b", 0))
    assert rows(table.read()) == [(1, 1, "first"), (2, 3, "other stream")]


def test_reads_are_isolated_from_later_and_failed_writes(spark, tmp_path):
    table = open_table(spark, tmp_path)
    assert rows(table.read()) == []
    table.replace(changes(spark, [(1, 1, "old", False)]))
    snapshot_df = table.read()
    pinned_table = table.pinned()
    table.replace(changes(spark, [(2, 1, "new", False)]))
    with pytest.raises(Exception, match="made-up failure"):
        table.merge(
            spark.range(3).selectExpr(
                "id AS key", "9 AS seq", "raise_error('made-up failure') AS value"
            )
        )
    assert rows(snapshot_df) == rows(pinned_table.read()) == [(1, 1, "old")]
    assert rows(open_table(spark, tmp_path).read()) == [(2, 1, "new")]


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer, second_writer = (
        CommitLog(Folder(spark, str(tmp_path))) for _ in range(2)
    )
    stale_head = second_writer.head()
    first_writer.append(first_writer.head(), notes={"by": "one"})
    with pytest.raises(FileExistsError):
        second_writer.append(stale_head, notes={"by": "other"})
    assert second_writer.head().notes == {"by": "one"}


def test_rebuild_overwrites_only_selected_partitions(spark, tmp_path):
    def create_daily_df(*records):
        return spark.createDataFrame(
            [(date(2024, 3, day), text) for day, text in records],
            "on date, text string",
        )

    table = DailyTable(spark, str(tmp_path), columns("on date, text string"), "on")
    table.rebuild(create_daily_df((1, "a"), (2, "b"), (3, "c")))
    untouched_partition = table.folders()["2024-03-01"]
    table.rebuild(create_daily_df((2, "again")), ["2024-03-02", "2024-03-03"])
    assert rows(table.read()) == rows(create_daily_df((1, "a"), (2, "again")))
    assert table.folders()["2024-03-01"] == untouched_partition


def test_publish_routes_rows_and_is_idempotent(spark, tmp_path):
    even, small = (
        JsonOutput(spark, str(tmp_path / name), {"id": "bigint"})
        for name in ("even", "small")
    )
    for _ in range(2):
        publish(
            spark.range(6),
            {"id % 2 = 0": even, "id < 4": small},
            BatchId("s", 0),
            str(tmp_path / "staging"),
        )
    assert rows(even.read()) == [(0,), (2,), (4,)]
    assert rows(small.lines()) == [('{"id":1}',), ('{"id":3}',)]
    assert not any((tmp_path / "staging").iterdir())


def test_published_lines_are_forwarded(spark, tmp_path):
    fake_topic = Endpoint("lines", "text", {"path": str(tmp_path / "copy")})
    output = JsonOutput(spark, str(tmp_path / "output"), {"id": "bigint"}, fake_topic)
    for number in (0, 1, 1):
        publish(
            spark.range(number, number + 1),
            {"true": output},
            BatchId("s", number),
            str(tmp_path / "staging"),
        )
    assert (
        rows(spark.read.text(str(tmp_path / "copy")))
        == rows(output.lines())
        == [('{"id":0}',), ('{"id":1}',)]
    )


def test_scratch_scope_removes_only_its_own_data(spark):
    unscoped_df = scratch.materialize(spark.range(2))
    with scratch.scratch_scope(spark):
        scoped_path = Path(
            scratch.materialize(spark.range(2)).inputFiles()[0].removeprefix("file:")
        )
        assert scoped_path.exists()
    assert not scoped_path.exists()
    assert unscoped_df.count() == 2


def test_write_table_fails_if_target_exists(spark, tmp_path):
    scratch.write_table(spark.range(1), str(tmp_path / "table"))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        scratch.write_table(spark.range(1), str(tmp_path / "table"))
