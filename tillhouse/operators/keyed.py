"""Per-key row selection, deduplication and skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import extend, project, aggregate_by

ROWS_PER_SALT_SETTING = "spark.tillhouse.rowsPerSalt"
_DEFAULT_ROWS_PER_SALT = 20_000
_MAX_SALTED_KEYS = 10_000
_MAX_SALTS = 10_000


def latest_per_key(df: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Return the last row for each key, sorted by the ``order`` expressions."""
    return earliest_per_key(df, keys, *(f"{expr} DESC" for expr in order))


def earliest_per_key(df: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Return the first row for each key, sorted by the ``order`` expressions."""
    return top_n_per_key(df, keys, ", ".join(order), 1, "_rank").drop("_rank")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: str, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows for each key, numbered from 1 in ``rank_col``.

    Spark plans this as a ``WindowGroupLimit`` before the shuffle, so each task emits at most
    ``limit`` rows per key and no single task receives all rows of a hot key.
    """
    ranked = extend(
        df,
        **{
            rank_col: f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
        },
    )
    return ranked.filter(f"{rank_col} <= {limit}")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row in the micro-batch where it first appears. The query must run in update mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task. Partial aggregation combines
    duplicates before the shuffle, and a row is new if all of its copies have the same batch timestamp.
    """
    timestamped = extend(stream, _batch="current_timestamp()")
    distinct_rows = aggregate_by(
        timestamped, *stream.columns, _new="min(_batch) = max(_batch)"
    )
    return distinct_rows.filter("_new").drop("_new")


def join_skewed(
    skewed_df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames in a way that lets adaptive query execution (AQE) split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. An aggregation on the same keys, before or after the join,
    prevents this. Adding the hash of the keys as a join key forces dedicated shuffles. The join keys
    must have the same types on both sides.
    """
    left, right = (
        project(df, "*", _spread=f"xxhash64({', '.join(keys)})")
        for df in (skewed_df, other_df)
    )
    return left.join(right, [*keys, "_spread"], how).drop("_spread")


def join_salted(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting hot keys with a hash of the ``salt_by`` expressions.

    AQE detects skew by compressed size, so it misses large numbers of identical rows. This join uses
    row counts instead, which reads ``skewed_df`` twice, and replicates a key's ``other_df`` rows once
    per salt. Only the hottest keys are broadcast and salted; the rest fall back to ``join_skewed``.
    """
    rows_per_salt = int(
        skewed_df.sparkSession.conf.get(
            ROWS_PER_SALT_SETTING, str(_DEFAULT_ROWS_PER_SALT)
        )
    )
    key_hash = f"xxhash64({', '.join(keys)})"
    hot_keys = aggregate_by(skewed_df, f"{key_hash} AS _key", _rows="count(*)").filter(
        f"_rows > {rows_per_salt}"
    )
    hottest_keys = hot_keys.orderBy(F.desc("_rows"), "_key").limit(_MAX_SALTED_KEYS)
    salt_counts = F.broadcast(
        project(
            hottest_keys,
            "_key",
            _salts=f"least(_rows DIV {rows_per_salt} + 1, {_MAX_SALTS})",
        )
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return project(
            project(df, "*", _key=key_hash).join(salt_counts, "_key", "left"),
            "*",
            _salt=salt_expr,
        ).drop("_key", "_salts")

    salted_df = add_salt(skewed_df, f"pmod(xxhash64({salt_by}), coalesce(_salts, 1))")
    replicated_df = add_salt(other_df, "explode(sequence(0L, coalesce(_salts, 1) - 1))")
    return join_skewed(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def left_join_skewed(
    skewed_df: DataFrame, other_df: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Left join like ``join_skewed`` on two integer expressions, ``left_key`` and ``right_key``.

    Their bitwise complements replace the hash as the second join key.
    """
    condition = F.expr(f"_reference = {right_key} AND ~_reference = ~({right_key})")
    return (
        project(skewed_df, "*", _reference=left_key)
        .join(other_df, condition, "left")
        .drop("_reference")
    )
