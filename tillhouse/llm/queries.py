"""Run the corpus operators on a directory of tables with production settings, returning digests instead of text."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import extend, project
from tillhouse.llm.class_model import ClassModel
from tillhouse.llm.corpus import in_fold
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.lines import drop_common_lines
from tillhouse.llm.packing import bucket_chunks, chunk_documents
from tillhouse.llm.passages import remove_repeated_passages
from tillhouse.llm.quality import QualityModel
from tillhouse.llm.repetition import measure_repetition
from tillhouse.llm.simhash import group_near_duplicates
from tillhouse.llm.suffixes import remove_duplicate_substrings
from tillhouse.llm.toxicity import ToxicityModel


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_specification(name: str) -> str:
    """Return the reference DuckDB SQL for query ``name``. Only available for queries expressible in SQL."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def cotrained_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out one fifth of the labels from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(5, 0)
    model = QualityModel.train(
        docs, read_corpus_table(spark, data_dir, "labels").filter(f"NOT {held_out}")
    )
    return project(
        model.score(docs),
        "doc_id",
        "quality.*",
        predicted="CAST(quality.kept AS int)",
        held_out=held_out,
    )


def power_of_two_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into unpadded sequences of up to 2048 tokens, one row per chunk with a token ID checksum."""
    chunks = extend(
        chunk_documents(read_corpus_table(spark, data_dir)), ids_crc32="crc32(ids)"
    ).drop("ids")
    output_cols = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "bucket",
        "batch",
    )
    return project(bucket_chunks(chunks), *output_cols)


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a class bigram model trained with one seventh held out."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(7, 2)
    model = ClassModel.train(docs.filter(f"NOT {held_out}"))
    return project(
        model.score(docs),
        "doc_id",
        held_out=held_out,
        n_tokens="fluency.n_tokens",
        n_known="fluency.n_known",
        train_tokens=f"{model.train_tokens}L",
        **{name: f"fluency.{name}" for name in ("base_score", "score", "perplexity")},
    )


def compression_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out one fifth of the labels from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(5, 0)
    model = ToxicityModel.train(
        docs, read_corpus_table(spark, data_dir, "labels").filter(f"NOT {held_out}")
    )
    return project(model.score(docs), "doc_id", f"{held_out} AS held_out", "toxicity.*")


def seed_extend_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing all occurrences of repeated passages of 35 or more words."""
    deduplicated = remove_repeated_passages(read_corpus_table(spark, data_dir))
    return project(
        deduplicated,
        "doc_id",
        "passages.n_words",
        "passages.n_removed",
        kept_sha256="sha2(passages.text, 256)",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing 50-byte substrings that appear in an earlier document."""
    return project(
        remove_duplicate_substrings(read_corpus_table(spark, data_dir)),
        "doc_id",
        "copies.n_bytes",
        "copies.n_removed",
        n_spans="CAST(size(copies.spans) AS bigint)",
        kept_sha256="sha2(copies.kept, 256)",
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    return project(
        group_near_duplicates(read_corpus_table(spark, data_dir)),
        "doc_id",
        fingerprint="lower(lpad(hex(near.fingerprint), 16, '0'))",
        component_id="near.component_id",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document fall in benchmark 10-grams, and which benchmark items match."""
    return project(
        find_contamination(
            read_corpus_table(spark, data_dir),
            read_corpus_table(spark, data_dir, "benchmark"),
        ),
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        n_items="CAST(size(contamination.items) AS bigint)",
        items_sha256="sha2(array_join(contamination.items, ','), 256)",
        contaminated="contamination.contaminated",
    )


def bloom_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after dropping lines that appear in ten or more documents."""
    deduplicated = drop_common_lines(read_corpus_table(spark, data_dir))
    return project(
        deduplicated,
        "doc_id",
        "lines.n_lines",
        "lines.n_dropped",
        kept_sha256="sha2(lines.text, 256)",
    )


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return measure_repetition(read_corpus_table(spark, data_dir)).select(
        "doc_id", "repetition.*"
    )
