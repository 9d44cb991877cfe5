"""Replay, restate and export enriched order lines."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import diff_columns, extend, project, shape
from tillhouse.functions.numbers import format_double
from tillhouse.functions.text import literal
from tillhouse.operators.keyed import earliest_per_key
from tillhouse.plans.lookups import Lookup
from tillhouse.plans.order_lines import line_dimensions, transform_lines, enrich_lines
from tillhouse.plans.screening import select_accepted
from tillhouse.plans.shop_data import ShopData
from tillhouse.schemas import LINES, WIDE_LINE
from tillhouse.sinks.commits import BatchId
from tillhouse.sinks.keyed_table import KeyedTable
from tillhouse.sinks.scratch import materialize, write_table
from tillhouse.sources.changes import typed_fields
from tillhouse.streaming.details import OrderLineJob
from tillhouse.streaming.warehouse import Warehouse

_ENRICHED_COLUMNS = [name for name in WIDE_LINE if name not in LINES.fields]


def replay_rejects(warehouse: Warehouse, lookup: Lookup) -> DataFrame:
    """Retry quarantined order line inserts, publish those that ``lookup`` can now enrich, and return all outcomes.

    Recovered lines are committed to a ledger before publishing, and each ledger commit is published
    as one batch. This makes the replay idempotent: no line is appended twice, and the next run
    completes an interrupted one.
    """
    job = OrderLineJob(warehouse)
    ledger = warehouse.table(
        f"ledgers/{job.name}_replay", {**WIDE_LINE, "seq": "bigint"}, ["seq"]
    )

    def publish_last_commit() -> None:
        batch_id = BatchId("replay", ledger.head.version)
        if batch_id.number and not job.output.holds(batch_id):
            warehouse.publish(
                ledger.read_changes(since=batch_id.number - 1),
                {"true": job.output},
                batch_id,
            )

    rejected_df = job.quarantine.read().filter(
        "reason IN ('goods', 'category') AND record.event_type = 'insert'"
    )
    records_df = materialize(
        earliest_per_key(rejected_df.select("record.*", "reason"), ["seq"], "reason")
    )
    publish_last_commit()
    ledger.merge(
        select_accepted(
            transform_lines(
                records_df.drop("reason").join(ledger.read(), "seq", "anti"), lookup
            )
        )
    )
    publish_last_commit()

    detail_columns = ("goodsName", "goodsFirstCatId", "shopId", "regionId")
    outcomes_df = records_df.join(
        ledger.read().select("seq", *detail_columns), "seq", "left"
    )
    output_columns = ["seq", "ogId", "goodsId", "reason", "recovered", *detail_columns]
    return shape(
        outcomes_df,
        output_columns,
        **typed_fields(LINES),
        recovered="goodsFirstCatId IS NOT NULL",
    )


def restate(table: KeyedTable, lookup: Lookup) -> DataFrame:
    """Re-enrich the stored order lines, upsert those that differ, and return every changed value.

    Lines whose goods or categories no longer exist are left unchanged.
    """
    stored_df = extend(table.read(), old=f"struct({', '.join(_ENRICHED_COLUMNS)})")
    enriched_df = enrich_lines(stored_df, lookup, "goodsId").filter("missing IS NULL")
    changed_df = materialize(
        enriched_df.filter(f"NOT (old <=> struct({', '.join(_ENRICHED_COLUMNS)}))")
    )
    table.merge(extend(changed_df, revision="revision + 1"))
    column_pairs = {name: (f"old.{name}", name) for name in _ENRICHED_COLUMNS}
    return diff_columns(changed_df, ["ogId"], column_pairs, "old_value", "new_value")


def to_cells(lines_df: DataFrame, family: str = "detail") -> DataFrame:
    """Unpivot enriched order lines into string cells for a wide-column store, omitting null values."""
    string_exprs = {
        name: format_double(name) if data_type == "double" else f"string({name})"
        for name, data_type in WIDE_LINE.items()
    }
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in string_exprs.items())
    unpivoted_df = project(
        lines_df,
        "CAST(ogId AS string) AS rowKey",
        f"{literal(family)} AS family",
        f"stack({len(WIDE_LINE)}, {stack_args}) AS (qualifier, cell_value)",
    )
    return unpivoted_df.filter("cell_value IS NOT NULL")


def order_detail_reject_replay(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Retry order line inserts that were rejected for a missing dimension row, using the current dimensions.

    Returns one row per rejected log position, with the original reason and whether it has been recovered.
    Recovered lines are appended to the detail output, and the others stay in quarantine.
    """
    warehouse = OrderLineJob(Warehouse.over(spark, data_dir, root)).catch_up().warehouse
    return replay_rejects(
        warehouse, ShopData(spark, data_dir).lookup(*line_dimensions())
    )


def order_detail_restatement(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Restate the order line table with the current dimensions, building it first if it does not exist.

    Returns the old and new value, as strings, of every field changed by renames and reorganisations.
    """
    shop = ShopData(spark, data_dir)
    table = Warehouse.over(spark, data_dir, root).lines
    if not table.head.version:
        table.replace(extend(shop.wide_lines(), revision="0", repair="NULL"))
    return restate(table, shop.lookup(*line_dimensions()))


def order_detail_cells(
    spark: SparkSession,
    data_dir: str,
    family: str = "detail",
    target: str | None = None,
) -> DataFrame:
    """Export the current enriched order lines as one string cell per line and column.

    The row key is the order line id. Null values are omitted, while empty strings are kept.
    """
    return write_table(to_cells(ShopData(spark, data_dir).wide_lines(), family), target)
