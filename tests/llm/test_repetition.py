"""Tests for repetition metrics against a brute-force reference, and for the repetition filter rules."""

import random

import pytest

from tests.llm import plain
from tests.llm.corpora import (
    create_documents_df,
    prose,
    results,
    load_sample_documents,
    collect_labeled_rows,
)
from tillhouse.llm.queries import repetition_rules
from tillhouse.llm.repetition import RepetitionRules, measure_repetition


def test_metrics_match_reference_on_edge_cases_and_sample(spark, odd, sample_dir):
    corpus = odd + load_sample_documents(sample_dir)
    docs_df = create_documents_df(spark, corpus).coalesce(1)
    for (_, text), actual in zip(
        corpus, results(docs_df, measure_repetition(docs_df)), strict=True
    ):
        expected = plain.repetition(text)
        within_limits = all(
            expected[name] <= limit
            for name, limit in RepetitionRules().limits().items()
        )
        assert actual == pytest.approx(
            expected | {"kept": within_limits and not expected["base_failed"]}
        )


def test_coverage_rules_reject_repetitive_text_that_passes_base_rules(spark):
    rng = random.Random(7)
    repetitive_text = " ".join(
        f"{prose(rng, 5)} buy cheap wares online today" for _ in range(20)
    )
    docs_df = create_documents_df(
        spark, [(1, repetitive_text), (2, prose(rng, 20)), (3, prose(rng, 19))]
    )
    actual = [
        (row["base_failed"], row["kept"])
        for row in results(docs_df, measure_repetition(docs_df))
    ]
    assert actual == [(False, False), (False, True), (True, False)]


def test_keeps_high_quality_documents(spark, large_sample_dir):
    labeled_rows = collect_labeled_rows(
        repetition_rules(spark, large_sample_dir), large_sample_dir
    )
    kept_flags = [
        row["kept"] for row in labeled_rows if row["quality"] and not row["base_failed"]
    ]
    assert sum(kept_flags) > 0.99 * len(kept_flags)
