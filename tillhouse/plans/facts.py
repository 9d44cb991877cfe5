"""Narrow, typed views of the change log for aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.frames import project
from tillhouse.functions.money import money
from tillhouse.functions.times import parse_timestamp
from tillhouse.operators.keyed import earliest_per_key
from tillhouse.schemas import LINES, ORDERS, SourceTable
from tillhouse.sources.changes import (
    CHANGE_EVENTS,
    field_text,
    filter_valid_records,
    typed_fields,
)

LINE_AMOUNT = money(
    field_text(LINES, "goodsPrice"), times=typed_fields(LINES)["goodsNum"]
)

_DERIVED = {
    "amount": LINE_AMOUNT,
    "order_amount": money(field_text(ORDERS, "realTotalMoney")),
    "goods_amount": money(field_text(ORDERS, "goodsMoney")),
    "created": parse_timestamp(field_text(ORDERS, "createTime")),
    "committed": "unix_seconds(commit_time)",
}


def typed_changes(
    records: DataFrame,
    table: SourceTable,
    *fields: str,
    events: Sequence[str] = CHANGE_EVENTS
) -> DataFrame:
    """Select ``seq``, ``event_type``, the key and ``fields`` from a table's valid changes, including redeliveries.

    Besides table and change record columns, a field may be ``committed`` (the commit time in seconds),
    ``created`` (an order's ``createTime`` in seconds, null if it is invalid), or one of three exact
    amounts: a line's ``amount`` (quantity times price), and an order's ``order_amount`` (its
    ``realTotalMoney``) and ``goods_amount`` (its ``goodsMoney``).
    """
    field_exprs = typed_fields(table) | _DERIVED
    valid_records = filter_valid_records(records, [table], events)
    return project(
        valid_records,
        "seq",
        "event_type",
        **{name: field_exprs.get(name, name) for name in (table.key, *fields)}
    )


def first_inserts(records: DataFrame, table: SourceTable, *fields: str) -> DataFrame:
    """Return each key's earliest valid insert by log position, as ``seq``, the key and ``fields``."""
    inserts = typed_changes(records, table, *fields, events=("insert",))
    return earliest_per_key(inserts.drop("event_type"), [table.key], "seq")
