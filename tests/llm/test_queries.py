"""Test the corpus queries against their SQL specifications, on empty tables, and as an end-to-end pipeline."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import plain
from tests.llm.corpora import create_documents_df, prose
from tests.support import assert_same_rows, run_in_parallel
from tillhouse.llm import queries
from tillhouse.llm.corpus import store

_QUERIES_WITH_SPEC = [
    queries.seed_extend_dedup,
    queries.benchmark_decontamination,
    queries.bloom_line_dedup,
]
_ALL_QUERIES = [
    *_QUERIES_WITH_SPEC,
    queries.cotrained_quality,
    queries.power_of_two_packing,
    queries.class_model_scores,
    queries.compression_toxicity,
    queries.suffix_array_dedup,
    queries.simhash_near_dedup,
    queries.repetition_rules,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", _QUERIES_WITH_SPEC)
def test_query_matches_sql_specification(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{sample_dir}/{name}.parquet'"
            )
        expected = connection.sql(
            queries.get_specification(query.__name__)
        ).to_arrow_table()
    actual_df = query(spark, sample_dir)
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, expected)


def test_empty_tables_give_empty_results(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    for query, future in run_in_parallel(
        lambda query: query(spark, str(tmp_path)).toArrow(), _ALL_QUERIES
    ).items():
        assert (
            len(future.result()) == 0 and "doc_id" in future.result().column_names
        ), query


def test_each_pipeline_stage_produces_expected_output(spark, odd, tmp_path):
    rng = random.Random(11)
    question = prose(rng, 12)
    clean_text = prose(rng, 80)
    pq.write_table(
        pa.table({"item_id": [1], "text": [question]}), tmp_path / "benchmark.parquet"
    )
    docs = create_documents_df(
        spark, [*odd, (2000, f"{prose(rng, 50)} {question}"), (2001, clean_text)]
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs
        docs = store(stage(spark, docs, str(tmp_path)))
        assert name == "packing" or docs.dtypes == input_df.dtypes
        outputs[name] = sorted(
            docs.toArrow().to_pylist(), key=lambda row: row.get("place", 0)
        )

    def get_docs(stage_name):
        return [(row["doc_id"], row["text"]) for row in outputs[stage_name]]

    assert not any(
        plain.repetition(text)["base_failed"] for _, text in get_docs("quality_rules")
    )
    expected = [
        row["text"] for row in plain.remove_common_lines(get_docs("quality_rules"), 10)
    ]
    assert [(row["text"], row["n_chars"]) for row in outputs["line_dedup"]] == [
        (text, len(text)) for text in expected
    ]
    cluster_ids = plain.find_connected_components(
        [plain.simhash(text) for text in expected], 2
    )
    assert len(get_docs("near_dedup")) == len(set(cluster_ids)) < len(cluster_ids)
    assert (
        get_docs("decontamination")
        == [doc for doc in get_docs("near_dedup") if doc[0] != 2000]
        != get_docs("near_dedup")
    )
    assert (2001, clean_text) in get_docs("decontamination")
    packed_doc_ids = [row["doc_id"] for row in outputs["packing"] if row["start"] == 0]
    assert sorted(packed_doc_ids, key=str) == sorted(
        (doc_id for doc_id, _ in get_docs("decontamination")), key=str
    )
