"""Test line deduplication and its Bloom filters."""

import numpy as np
import pyarrow as pa

from tests.llm import plain
from tests.llm.corpora import as_if_huge, create_documents_df, results
from tillhouse.llm.bloom import TwiceSeen, may_repeat
from tillhouse.llm.lines import drop_common_lines


def test_line_dedup_matches_reference_on_edge_cases(spark, odd):
    docs = create_documents_df(spark, odd)
    actual = results(docs, drop_common_lines(docs))
    assert actual == plain.remove_common_lines(odd, 10)
    assert sum(row["n_dropped"] for row in actual) > 30


def test_keeps_first_occurrence_with_broadcast_disabled(spark, odd):
    docs = create_documents_df(as_if_huge(spark), odd)
    deduped_df = drop_common_lines(
        docs, min_documents=2, min_chars=3, keep_first=True, max_filter_bytes=0
    )
    assert results(docs, deduped_df) == plain.remove_common_lines(
        odd, 2, min_chars=3, keep_first=True
    )


def test_threshold_counts_distinct_documents(spark):
    corpus = [(doc_id, "ten\nnine\nnine\nÉ") for doc_id in range(9)] + [
        (0, "ten\nnine\nnine\nÉ"),
        (9, "TEN \né"),
    ]
    docs = create_documents_df(spark, corpus)
    assert [row["text"] for row in results(docs, drop_common_lines(docs))] == [
        "nine\nnine\nÉ"
    ] * 10 + ["é"]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    values = np.random.default_rng(1).integers(-(2**63), 2**63, 50_000)
    duplicates = values[:1000]
    unique_values = values[1000:]
    hashes_df = spark.createDataFrame(
        pa.table({"hash": np.concatenate([values, duplicates])})
    ).repartition(5)
    bloom_filter = TwiceSeen.of(hashes_df, 51_000)
    folded_filter = bloom_filter.folded(1 << 20)
    assert may_repeat(duplicates, folded_filter).all()
    assert may_repeat(unique_values, folded_filter).mean() < 0.02
    candidates = set(
        bloom_filter.suspects(hashes_df, "hash").toArrow()["hash"].to_pylist()
    )
    assert candidates >= set(duplicates) and len(candidates) < 2000
