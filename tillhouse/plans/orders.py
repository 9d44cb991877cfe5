"""Order headers as typed records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.frames import compute_once, extend
from tillhouse.plans.screening import to_validated_records
from tillhouse.schemas import ORDERS
from tillhouse.sources.changes import route, typed_fields, with_validity


def transform_orders(
    records: DataFrame, events: Sequence[str] = ("insert",)
) -> DataFrame:
    """Return the 51 order fields with ``seq`` and ``deleted``, rejecting records with invalid numeric values.

    Only inserts are included by default, because downstream aggregations would double-count updated orders.
    """
    typed = compute_once(
        with_validity(route(records, [ORDERS], events), [ORDERS]),
        **typed_fields(ORDERS)
    )
    validated = extend(typed, reason="IF(sound, NULL, 'number')")
    return to_validated_records(
        validated, [*ORDERS.fields, "seq", "deleted"], deleted="event_type = 'delete'"
    )
