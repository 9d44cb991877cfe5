"""Five-stage pipeline that turns raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last preserve the input schema. Null texts are treated as empty, so the first stage filters them out. Null ids
and extra columns pass through, duplicate rows are deduplicated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import store, make_unique_column_name
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.lines import drop_common_lines
from tillhouse.llm.packing import bucket_chunks, chunk_documents
from tillhouse.llm.queries import read_corpus_table
from tillhouse.llm.repetition import measure_repetition
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.sinks.scratch import scratch_path, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short or too repetitive."""
    metrics_col = make_unique_column_name(docs)
    return (
        measure_repetition(docs, output=metrics_col)
        .filter(F.col(metrics_col).kept)
        .drop(metrics_col)
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents. Keep all rows and recompute ``n_chars`` for modified ones."""
    result_col = make_unique_column_name(docs)
    result = F.col(result_col)
    new_values = {"text": result.text, "n_chars": F.length(result.text)}
    updates = {
        column: F.when(result.n_dropped > 0, value).otherwise(F.col(column))
        for column, value in new_values.items()
        if column in docs.columns
    }
    return (
        drop_common_lines(docs, output=result_col).withColumns(updates).drop(result_col)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk documents into sequences of power-of-two lengths, with their token ids, bucket and batch."""
    sequences = bucket_chunks(chunk_documents(docs))
    return sequences.withColumns(
        {"ids_crc32": F.crc32("ids"), "offset": F.lit(0).cast("bigint")}
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training sequences from the documents in ``sf_dir``, materializing each stage as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        output_path = scratch_path(spark, name)
        with scratch_scope(spark):
            docs = store(stage(spark, docs, sf_dir), output_path)
    return docs
