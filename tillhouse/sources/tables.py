"""Batch sources: files and database tables, read with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import project
from tillhouse.schemas import CHANGE_RECORD, DIMENSIONS, columns, ddl
from tillhouse.settings import Endpoint

MESSAGE = columns("msg_id bigint, received_at timestamp, body string")
INPUT_SCHEMAS = {
    "change_log": CHANGE_RECORD,
    "change_backlog": MESSAGE,
    "change_messages": MESSAGE,
    "change_binary": MESSAGE | {"body": "binary"},
    "cart_events": MESSAGE,
    "comment_events": MESSAGE,
    "access_log": columns("msg_id bigint, received_at timestamp, log_line string"),
    "ip_ranges": columns("ip_start bigint, ip_end bigint, place string"),
    "dim_cache": columns("dim_name string, dim_key string, doc string"),
    **{dimension.snapshot_name: dimension.snapshot_columns for dimension in DIMENSIONS},
}

_DEFAULT_CONNECTIONS = "8"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input ``name`` from a directory of ``<name>.parquet`` tables."""
    return read_input(spark, name, Endpoint(f"{data_dir}/{name}.parquet"))


def read_input(spark: SparkSession, name: str, source: Endpoint) -> DataFrame:
    """Read the input ``name`` from files of any format, or from a database table if the format is ``jdbc``."""
    schema = INPUT_SCHEMAS[name]
    if source.format != "jdbc":
        return (
            spark.read.format(source.format)
            .options(**source.options)
            .schema(ddl(schema))
            .load(source.location)
        )
    df = _read_database(spark, source, key=next(iter(schema)))
    return project(
        df,
        **{
            column: f"CAST({column} AS {sql_type})"
            for column, sql_type in schema.items()
        },
    )


def _read_database(spark: SparkSession, source: Endpoint, key: str) -> DataFrame:
    """Read a JDBC table over ``numPartitions`` connections, range-partitioned on the numeric column ``key``."""
    options = {"numPartitions": _DEFAULT_CONNECTIONS, **source.options}
    bounds_query = (
        f"SELECT MIN({key}) AS low, MAX({key}) AS high FROM {source.location}"
    )
    lower_bound, upper_bound = spark.read.load(
        format="jdbc", query=bounds_query, **options
    ).first()
    if lower_bound is not None:
        options |= {
            "partitionColumn": key,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
        }
    return spark.read.load(format="jdbc", dbtable=source.location, **options)
