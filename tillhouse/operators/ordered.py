"""Window functions for keys with too many rows for one task.

``PARTITION BY key ORDER BY position`` sorts all rows of a key in one task. These operators split the
sort order into range *buckets*, such as hours or ranges of log positions. Each bucket of a key is its
own window partition, and only its first and last rows are combined with those of other buckets.

A bucket is defined by a SQL expression that must be non-null and non-decreasing in the sort order.
"""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import DataFrame

from tillhouse.frames import extend, project, quoted, aggregate_by, union
from tillhouse.operators.keyed import join_salted

BUCKET_ROWS_SETTING = "spark.tillhouse.minStretchRows"
_DEFAULT_BUCKET_ROWS = 50_000

_COMBINE = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
}


def position_bucket(df: DataFrame, position_col: str = "seq") -> str | None:
    """Build an expression that splits the range of ``position_col`` into about sqrt(n) equal-width buckets.

    This balances bucket size against bucket count. Returns None if the data is small enough for a
    single window. The width is derived from the interquartile range of the positions, so neither
    snapshots at position 0 nor outliers can inflate it.
    """
    quartiles_expr = (
        f"approx_percentile(nullif({position_col}, 0), array(0.25, 0.75), 100)"
    )
    row_count, quartiles = df.selectExpr("count(*)", quartiles_expr).first()
    min_rows = int(
        df.sparkSession.conf.get(BUCKET_ROWS_SETTING, str(_DEFAULT_BUCKET_ROWS))
    )
    if row_count <= min_rows or quartiles is None:
        return None
    num_buckets = row_count // max(isqrt(row_count), min_rows) + 1
    return (
        f"({position_col} div {2 * (quartiles[1] - quartiles[0]) // num_buckets + 1})"
    )


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value_expr: str,
    *bucket_exprs: str | None,
) -> DataFrame:
    """Add ``previous`` and ``following`` columns with the lag and lead of the struct ``value_expr`` per key.

    ``order`` must be unique within a key. Multiple ``bucket_exprs`` are nested, finest first. Rows with
    both neighbours resolved stay in their finest bucket, and only boundary rows move to the next level.
    """
    levels = [bucket_expr for bucket_expr in bucket_exprs if bucket_expr]
    df = extend(df, _value=value_expr)
    window = _over_clause([*keys, *levels[:1]], order)
    df = extend(
        df, previous=f"lag(_value) {window}", following=f"lead(_value) {window}"
    )
    for level in range(1, len(levels) + 1):
        resolved_bucket = (
            f"IF(previous IS NULL OR following IS NULL, NULL, {levels[0]})"
        )
        window = _over_clause([*keys, "_settled", *levels[level : level + 1]], order)
        df = extend(
            extend(df, _settled=resolved_bucket),
            previous=f"coalesce(previous, lag(_value) {window})",
            following=f"coalesce(following, lead(_value) {window})",
        )
    return df.drop("_value", "_settled")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    bucket_expr: str | None,
    /,
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add running aggregates per key, up to and including the current row.

    Each aggregate is a function (``sum``, ``min`` or ``max``) and its input expression. The carry from
    preceding buckets is computed on the last row of each bucket and then applied to the whole bucket.
    """
    running_frame = "ROWS UNBOUNDED PRECEDING"
    if bucket_expr is None:
        window = _over_clause(keys, order, running_frame)
        return extend(
            df,
            **{
                name: f"{func}({expr}) {window}"
                for name, (func, expr) in aggregates.items()
            },
        )

    partition_cols = [*keys, "_stretch"]
    partial_df = extend(
        extend(df, _stretch=bucket_expr),
        _last=f"lead(false, 1, true) {_over_clause(partition_cols, order)}",
        **{
            name: f"{func}({expr}) {_over_clause(partition_cols, order, running_frame)}"
            for name, (func, expr) in aggregates.items()
        },
    )
    preceding_window = _over_clause(
        [*keys, "_inner"],
        "_stretch",
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    )
    carry_exprs = {
        f"_{name}": f"IF(_last, {func}({name}) {preceding_window}, NULL)"
        for name, (func, _) in aggregates.items()
    }
    carry_df = extend(
        extend(partial_df, _inner="IF(_last, NULL, _stretch)"), **carry_exprs
    )
    total_exprs = {
        name: _COMBINE[func].format(
            name, f"max(_{name}) {_over_clause(partition_cols)}"
        )
        for name, (func, _) in aggregates.items()
    }
    return extend(carry_df, **total_exprs).drop(
        "_stretch", "_last", "_inner", *carry_exprs
    )


def aggregate_as_of(
    query_points: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    bucket_expr: str,
    /,
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add point-in-time aggregates to each query point, covering its key's events at or before that time.

    Both DataFrames hold their time in the ``at`` column. This avoids a range join, which would pair
    every query point of a hot key with all of its events. ``query_points`` should be materialized.
    """
    join_keys = [*keys, "at"]
    query_markers = project(query_points, *join_keys, _asked="true")
    event_values = project(
        events, *join_keys, **{name: expr for name, (_, expr) in aggregates.items()}
    )
    agg_exprs = {name: f"{func}({name})" for name, (func, _) in aggregates.items()}
    timeline = aggregate_by(
        union(query_markers, event_values),
        *join_keys,
        _asked="max(_asked)",
        **agg_exprs,
    )
    running_df = with_running_aggregates(
        timeline,
        keys,
        "at",
        bucket_expr,
        **{name: (func, name) for name, (func, _) in aggregates.items()},
    )
    return join_salted(
        query_points,
        running_df.filter("_asked").drop("_asked"),
        join_keys,
        quoted(query_points.columns),
        "left",
    )


def _over_clause(partition_by: Sequence[str], order: str = "", frame: str = "") -> str:
    return f"OVER (PARTITION BY {', '.join(partition_by)} {order and f'ORDER BY {order}'} {frame})"
