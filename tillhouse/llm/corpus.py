"""DataFrame utilities shared by the corpus operators.

Results computed separately from their documents are keyed by ``DOCUMENT_KEY_EXPRS``: the ``doc_id`` and a
``digest`` of the text. Rows that match on both are treated as the same document. Rows with different
text remain distinct even if their IDs are equal or null.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.frames import project, quoted, aggregate_by
from tillhouse.llm.arrays import SLICE_BYTES, release_memory, iter_slices
from tillhouse.operators.keyed import join_salted
from tillhouse.sinks.scratch import scratch_path

TEXT_EXPR = "coalesce(CAST(text AS string), '')"
DOCUMENT_KEY_EXPRS = {
    "doc_id": "CAST(doc_id AS bigint)",
    "digest": f"xxhash64({TEXT_EXPR})",
}

BROADCAST_BYTES_SETTING = "spark.tillhouse.maxLookupBytes"
_DEFAULT_BROADCAST_BYTES = 16 << 20
_BYTES_PER_FIELD = 16
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_keyed_text(docs_df: DataFrame) -> DataFrame:
    """Select the document key columns and the text, replacing null text with an empty string."""
    return project(docs_df, **DOCUMENT_KEY_EXPRS, text=TEXT_EXPR)


def make_unique_column_name(df: DataFrame, name: str = "result") -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def in_fold(num_folds: int, fold: int) -> str:
    """Return a SQL predicate for fold membership, based on the CRC-32 of ``doc_id``. Null IDs match no fold."""
    return f"(crc32(CAST(CAST(doc_id AS string) AS binary)) % {num_folds} <=> {fold})"


def map_texts(
    func: Callable[[pa.Array], pa.Array], sql_type: str, slice_bytes: int = SLICE_BYTES
) -> Column:
    """Return an Arrow UDF column that applies ``func`` to the texts in slices of bounded size."""

    def apply(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_slices(texts, slice_bytes)]
        )
        release_memory()
        return results

    return F.arrow_udf(apply, sql_type)(F.expr(TEXT_EXPR))


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as compressed Parquet, in shared scratch storage by default, and release its shuffle files."""
    spark = df.sparkSession
    path = path or scratch_path(spark, "corpus")
    with _override_conf(spark, _SHUFFLE_CLEANUP, "true"):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def total(df: DataFrame, expression: str) -> int:
    """Return the sum of an integer expression over all rows."""
    return aggregate_by(df, total=f"coalesce(sum({expression}), 0)").first().total


def sum_counts(
    df: DataFrame,
    count_batch: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray | int]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum counts into an array of the given ``shape``. ``count_batch`` returns each batch's flat indices and counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(math.prod(shape), np.int64)
        for batch in batches:
            np.add.at(counts, *count_batch(batch))
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "n": counts[counts != 0]}
        )

    sparse_totals = aggregate_by(
        df.mapInArrow(count_partition, "cell bigint, n bigint"), "cell", n="sum(n)"
    ).toArrow()
    totals = np.zeros(shape, np.int64)
    totals.flat[sparse_totals["cell"].to_numpy()] = sparse_totals["n"].to_numpy()
    return totals


def compute_bucket_count(
    spark: SparkSession, total_size: float, bucket_size: int
) -> int:
    """Return a bucket count that keeps the expected size within ``bucket_size`` and gives every core work."""
    return max(
        2 * spark.sparkContext.defaultParallelism, math.ceil(total_size / bucket_size)
    )


def is_small(stored: DataFrame) -> bool:
    """Return whether a materialized table is small enough to broadcast (under ``spark.tillhouse.maxLookupBytes``)."""
    size_exprs = [str(_BYTES_PER_FIELD * len(stored.columns))]
    for name, sql_type in stored.dtypes:
        if sql_type.startswith(("string", "binary", "array")):
            length_expr = f"coalesce(octet_length(CAST(`{name}` AS string)), 0)"
            size_exprs.append(
                f"4 * {length_expr}" if sql_type.startswith("array") else length_expr
            )
    max_bytes = int(
        stored.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
        )
    )
    return total(stored, " + ".join(size_exprs)) < max_bytes


def lookup(
    df: DataFrame,
    stored: DataFrame,
    join_keys: Sequence[str],
    salt_expr: str,
    how: str = "inner",
) -> DataFrame:
    """Join a materialized table, broadcasting it if it ``is_small`` and otherwise salting hot keys by ``salt_expr``."""
    if is_small(stored):
        return df.join(F.broadcast(stored), list(join_keys), how)
    return join_salted(df, stored, join_keys, salt_expr, how)


def attach(docs_df: DataFrame, results_df: DataFrame, output: str) -> DataFrame:
    """Left join the materialized ``results_df`` on the document key as the struct ``output``, null if unmatched."""
    left_key, right_key, struct_col = (
        make_unique_column_name(docs_df, name)
        for name in ("_document", "_subject", "_facts")
    )
    fields = quoted(
        name for name in results_df.columns if name not in DOCUMENT_KEY_EXPRS
    )
    key_fields = ", ".join(
        f"{sql} AS {name}" for name, sql in DOCUMENT_KEY_EXPRS.items()
    )
    left_df = project(docs_df, "*", **{left_key: f"struct({key_fields})"})
    right_df = project(
        results_df,
        **{
            right_key: f"struct({quoted(DOCUMENT_KEY_EXPRS)})",
            struct_col: f"struct({fields})",
        },
    )
    joined_df = left_df.join(
        F.broadcast(right_df) if is_small(results_df) else right_df,
        F.col(left_key) == F.col(right_key),
        "left",
    )
    return joined_df.drop(left_key, right_key, output).withColumnRenamed(
        struct_col, output
    )


def sample_labels(labels_df: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Return ``(doc_id, label)`` for a deterministic sample of at most ``limit`` IDs, with a broadcast hint.

    Null IDs and labels other than 0 and 1 are ignored. Conflicting labels for an ID resolve to the maximum.
    """
    typed_df = project(
        labels_df,
        doc_id=DOCUMENT_KEY_EXPRS["doc_id"],
        label=f"try_cast(`{label_col}` AS int)",
    )
    valid_df = aggregate_by(
        typed_df.filter("doc_id IS NOT NULL AND label IN (0, 1)"),
        "doc_id",
        label="max(label)",
    )
    return F.broadcast(valid_df.orderBy(F.xxhash64("doc_id")).limit(limit))


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(name, previous_value)
