"""Tests for word-level passage and byte-level substring deduplication against a brute-force reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.corpora import (
    as_if_huge,
    create_documents_df,
    prose,
    results,
    load_sample_documents,
)
from tillhouse.llm.passages import remove_repeated_passages
from tillhouse.llm.suffixes import (
    compute_longest_previous_factors,
    find_previous_smaller,
    remove_duplicate_substrings,
    build_suffix_array,
)

_BYTES_STRATEGY = st.lists(st.sampled_from([0, 1, 255]), min_size=12, max_size=80).map(
    bytes
)
_HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)


def test_passage_dedup_matches_reference_on_edge_cases(session, odd):
    docs_df = create_documents_df(session, odd)
    assert results(docs_df, remove_repeated_passages(docs_df)) == plain.passages(
        odd, 35
    )


def test_substring_dedup_matches_reference_on_edge_cases(session, odd):
    docs_df = create_documents_df(session, odd)
    assert results(
        docs_df, remove_duplicate_substrings(docs_df)
    ) == plain.remove_later_duplicates(odd, 50)


def test_substring_dedup_matches_reference_on_sample(spark, sample_dir):
    corpus = load_sample_documents(sample_dir)
    docs_df = create_documents_df(spark, corpus)
    assert results(
        docs_df, remove_duplicate_substrings(docs_df)
    ) == plain.remove_later_duplicates(corpus, 50)


@pytest.mark.parametrize(("min_words", "seed_words"), [(1, 8), (11, 2)])
def test_passage_dedup_matches_reference_when_all_seeds_are_frequent(
    spark, min_words, seed_words
):
    rng = random.Random(2)
    corpus = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 50))))
        for doc_id in range(40)
    ]
    docs_df = create_documents_df(as_if_huge(spark), corpus)
    assert results(
        docs_df, remove_repeated_passages(docs_df, min_words, seed_words)
    ) == plain.passages(corpus, min_words)


def test_substring_dedup_matches_reference_when_all_seeds_are_frequent(spark):
    rng = random.Random(3)
    corpus = [
        (rng.randrange(30), "".join(rng.choices("ab", k=rng.randint(0, 200))))
        for _ in range(60)
    ]
    docs_df = create_documents_df(as_if_huge(spark), corpus)
    assert results(
        docs_df, remove_duplicate_substrings(docs_df, 13)
    ) == plain.remove_later_duplicates(corpus, 13)


def test_keeps_repeated_passage_below_min_length(spark):
    rng = random.Random(4)
    short_passage = prose(rng, 34)
    long_passage = prose(rng, 35)
    docs_df = create_documents_df(
        spark,
        [
            (1, f"p {short_passage} q"),
            (2, f"r {short_passage} s"),
            (3, f"t {long_passage} u {long_passage}"),
        ],
    )
    actual = results(docs_df, remove_repeated_passages(docs_df))
    assert [row["n_removed"] for row in actual] == [0, 0, 70]
    assert actual[2]["text"] == "t u"


@_HYPOTHESIS_SETTINGS
@given(_BYTES_STRATEGY, st.integers(1, 12))
def test_suffix_array_is_sorted_up_to_depth(data, depth):
    starts = np.arange(len(data) - depth + 1)
    prefixes = [
        data[start : start + depth]
        for start in build_suffix_array(np.frombuffer(data, np.uint8), starts, depth)
    ]
    assert prefixes == sorted(data[start : start + depth] for start in starts)


@_HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 9), max_size=70))
def test_previous_smaller_values(values):
    expected = [
        max((index for index in range(end) if values[index] < value), default=-1)
        for end, value in enumerate(values)
    ]
    assert find_previous_smaller(np.array(values, np.int64)).tolist() == expected


@_HYPOTHESIS_SETTINGS
@given(_BYTES_STRATEGY, st.integers(1, 12))
def test_longest_previous_factors(data, depth):
    starts = np.arange(len(data) - depth + 1)
    expected = [
        max(
            n
            for n in range(depth + 1)
            if not n or data.find(data[start : start + n]) < start
        )
        for start in starts
    ]
    assert (
        compute_longest_previous_factors(
            np.frombuffer(data, np.uint8), starts, starts, depth
        ).tolist()
        == expected
    )
