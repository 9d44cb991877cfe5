"""DataFrame transformation helpers that take SQL expression strings."""

from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.schemas import Columns

_COLUMNS_PER_GENERATOR = 13


def quoted(names: Iterable[str]) -> str:
    """Return comma-separated column names, backtick-quoted to escape reserved words."""
    return ", ".join(f"`{name}`" for name in names)


def project(df: DataFrame, /, *kept: str, **computed: str) -> DataFrame:
    """Select the ``kept`` columns followed by the ``computed`` columns."""
    return df.selectExpr(
        *kept, *(f"{sql} AS `{name}`" for name, sql in computed.items())
    )


def extend(df: DataFrame, /, **computed: str) -> DataFrame:
    """Add or replace columns using the SQL expressions in ``computed``."""
    return df.withColumns({name: F.expr(sql) for name, sql in computed.items()})


def shape(df: DataFrame, columns: Iterable[str], /, **computed: str) -> DataFrame:
    """Select ``columns`` in order, using the expression in ``computed`` where one is given."""
    return df.selectExpr(
        *(f"{computed.get(name, f'`{name}`')} AS `{name}`" for name in columns)
    )


def aggregate_by(df: DataFrame, /, *keys: str, **measures: str) -> DataFrame:
    """Group by ``keys`` and aggregate ``measures``. Each key is a column name or ``expression AS name``."""
    aggregates = (F.expr(f"{sql} AS `{name}`") for name, sql in measures.items())
    return df.groupBy(*map(F.expr, keys)).agg(*aggregates)


def compute_once(df: DataFrame, /, **computed: str) -> DataFrame:
    """Add expensive columns, ensuring that each is evaluated only once per row.

    Predicate pushdown inlines projected expressions into the filter, so Spark would otherwise
    re-parse a message for every field the filter tests. It does not inline generator expressions.
    Codegen also emits a separate method per generator, which keeps the code for many columns within
    the JVM's method size limit for compilation.
    """
    for names in batched(computed, _COLUMNS_PER_GENERATOR):
        df = df.selectExpr(
            "*", f"stack(1, {', '.join(map(computed.get, names))}) AS ({quoted(names)})"
        )
    return df


def union(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def diff_columns(
    df: DataFrame,
    keys: Iterable[str],
    pairs: Mapping[str, tuple[str, str]],
    left: str,
    right: str,
) -> DataFrame:
    """Unpivot ``pairs`` into one row per mismatched ``field``, with string values in ``left`` and ``right``."""
    stack_args = ", ".join(
        f"'{name}', CAST({a} AS string), CAST({b} AS string)"
        for name, (a, b) in pairs.items()
    )
    unpivoted_df = project(
        df, *keys, f"stack({len(pairs)}, {stack_args}) AS (field, {left}, {right})"
    )
    return unpivoted_df.filter(f"NOT ({left} <=> {right})")


def empty(spark: SparkSession, schema: Columns) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_exprs = {
        name: f"CAST(NULL AS {sql_type})" for name, sql_type in schema.items()
    }
    return project(spark.range(0), **null_exprs).filter("false")
