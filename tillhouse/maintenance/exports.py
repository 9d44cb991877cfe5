"""Export incremental changes from keyed tables to keep external replicas in sync."""

from pyspark.sql import DataFrame

from tillhouse.frames import extend, shape
from tillhouse.plans.dimensions import encode_changes
from tillhouse.schemas import WIDE_LINE
from tillhouse.streaming.warehouse import Warehouse

EXPORTED_TABLES = ("dimensions", "order_detail_current")


def changes_since(
    warehouse: Warehouse, table_name: str, version: int = 0
) -> tuple[DataFrame, int]:
    """Return each key's net upsert or delete since ``version``, and the version to pass to the next call.

    Version 0 exports the full table. Unlike the feeds, the export includes restatements. Dimension rows are
    encoded as key-value documents. A reload writes no tombstones for the keys it drops, so a replica that
    predates one must resync from version 0.
    """
    table = dict(
        zip(EXPORTED_TABLES, (warehouse.dimensions, warehouse.lines), strict=True)
    )[table_name].pinned()
    if 0 < version < table.head.loaded_version:
        raise ValueError(
            f"{table_name} has been reloaded since version {version}; export it from version 0"
        )
    changes_df = table.read_changes(since=version)
    if table_name == "dimensions":
        return encode_changes(changes_df), table.head.version
    value_exprs = {
        column: f"IF(deleted, NULL, {column})"
        for column in WIDE_LINE
        if column not in table.keys
    }
    actions_df = extend(changes_df, action="IF(deleted, 'delete', 'upsert')")
    return (
        shape(actions_df, ["seq", "action", *WIDE_LINE], **value_exprs),
        table.head.version,
    )
