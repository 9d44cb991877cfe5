"""Sessionization over pre-aggregated fragments, which avoids sorting every hit of a hot key such as a crawler.

Hits in the same 30-minute tumbling window cannot be more than thirty minutes apart. They are first
aggregated into one *fragment*, which leaves at most 48 rows to sort per visitor and day.
"""

from pyspark.sql import DataFrame

from tillhouse.frames import extend, aggregate_by
from tillhouse.functions.numbers import floor_div
from tillhouse.functions.times import MINUTE

IDLE_SECONDS = 30 * MINUTE
TIME_BUCKET = floor_div("second", IDLE_SECONDS)
# The finest bucket for the sort order "second, msg_id". It splits even a burst of duplicate log lines.
BURST_BUCKET = "struct(second, shiftright(msg_id, 16))"


def build_session_fragments(hits: DataFrame, /, **aggregates: str) -> DataFrame:
    """Group hits by visitor and 30-minute window into ``started``, ``ended`` (epoch seconds) and ``aggregates``."""
    return aggregate_by(
        hits,
        "visitor",
        f"{TIME_BUCKET} AS slot",
        started="min(second)",
        ended="max(second)",
        **aggregates,
    )


def with_session(intervals: DataFrame) -> DataFrame:
    """Add ``session``, the start of each interval's session in epoch seconds. Intervals may overlap."""
    window_spec = "PARTITION BY visitor ORDER BY started"
    max_prev_end = f"max(ended) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    session_starts = extend(
        intervals,
        session=f"IF(started - {max_prev_end} <= {IDLE_SECONDS}, NULL, started)",
    )
    return extend(session_starts, session=f"max(session) OVER ({window_spec})")
