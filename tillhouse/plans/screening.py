"""The shared schema for job results: accepted and rejected rows in one DataFrame.

A *validated* DataFrame has the output columns followed by the ``REJECT`` columns. ``reason`` is null for
accepted rows. Keeping both together lets a single pass over the input feed the output and the quarantine.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tillhouse.frames import shape
from tillhouse.schemas import CHANGE_RECORD, ddl

REJECT = {
    "position": "bigint",
    "reason": "string",
    "raw": "string",
    "record": f"struct<{ddl(CHANGE_RECORD)}>",
}


def to_validated_messages(
    df: DataFrame, columns: Iterable[str] = (), /, **exprs: str
) -> DataFrame:
    """Project parsed messages to the validated schema. Rejected rows keep their ``msg_id`` and raw text."""
    return shape(
        df,
        [*columns, *REJECT],
        **exprs,
        position="msg_id",
        record=f"CAST(NULL AS {REJECT['record']})",
    )


def to_validated_records(
    df: DataFrame, columns: Iterable[str], /, **exprs: str
) -> DataFrame:
    """Project change records to the validated schema. Rejected rows keep their ``seq`` and the full record."""
    reject_exprs = {
        "position": "seq",
        "raw": "CAST(NULL AS string)",
        "record": f"IF(reason IS NULL OR seq IS NULL, NULL, struct({', '.join(CHANGE_RECORD)}))",
    }
    return shape(df, [*columns, *REJECT], **reject_exprs | exprs)


def select_accepted(validated: DataFrame) -> DataFrame:
    """Return the accepted rows with only the output columns."""
    return validated.filter("reason IS NULL").drop(*REJECT)


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rejected rows in the quarantine schema."""
    return validated.filter("reason IS NOT NULL").select(*REJECT)
