"""Tests for SimHash near-duplicate grouping and Hamming distance search against a brute-force reference."""

import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import plain
from tests.llm.corpora import create_documents_df, results, load_sample_documents
from tests.support import rows
from tillhouse.llm.hamming import (
    CandidateEstimator,
    allocate_thresholds,
    partition_bits_by_correlation,
    find_near_pairs,
)
from tillhouse.llm.queries import simhash_near_dedup
from tillhouse.llm.simhash import drop_near_duplicates, group_near_duplicates


def _compute_expected_groups(corpus):
    fingerprints = [plain.simhash(text) for _, text in corpus]
    groups = plain.find_connected_components(fingerprints, 2)
    id_group_pairs = [
        (doc_id, group)
        for (doc_id, _), group in zip(corpus, groups, strict=True)
        if doc_id is not None
    ]
    min_id_by_group = {
        group: doc_id for doc_id, group in sorted(id_group_pairs, reverse=True)
    }
    return [
        (fingerprint, min_id_by_group.get(group))
        for fingerprint, group in zip(fingerprints, groups, strict=True)
    ]


def test_groups_match_reference_on_edge_cases(session, odd):
    docs_df = create_documents_df(session, odd)
    actual = results(docs_df, group_near_duplicates(docs_df))
    assert [
        (row["fingerprint"] % 2**64, row["component_id"]) for row in actual
    ] == _compute_expected_groups(odd)


def test_groups_match_reference_on_sample(spark, sample_dir):
    corpus = load_sample_documents(sample_dir)
    expected = [
        (doc[0], f"{fingerprint:016x}", component_id)
        for doc, (fingerprint, component_id) in zip(
            corpus, _compute_expected_groups(corpus), strict=True
        )
    ]
    assert rows(simhash_near_dedup(spark, sample_dir)) == expected


def test_deduplication_keeps_one_row_per_group(spark, odd):
    docs_df = create_documents_df(spark, odd)
    deduplicated_df = drop_near_duplicates(docs_df)
    groups = plain.find_connected_components(
        [plain.simhash(text) for _, text in odd], 2
    )
    expected = _compute_expected_groups(odd)
    row_indices = deduplicated_df.toArrow()["place"].to_pylist()
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(groups[index] for index in row_indices) == sorted(set(groups))
    assert all(odd[index][0] == expected[index][1] for index in row_indices)


@pytest.mark.parametrize(
    ("max_distance", "partitions", "bucket_rows"), [(2, 2, 60), (3, 4, 256)]
)
def test_finds_all_near_pairs_in_dense_cluster(
    spark, max_distance, partitions, bucket_rows
):
    rng = random.Random(5)
    center = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), 13)]
    fingerprints = {
        center ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 5)))
        for _ in range(400)
    }
    fingerprints |= {rng.getrandbits(64) for _ in range(100)}
    fingerprints |= {value ^ 1 << rng.randrange(64) for value in fingerprints}
    signed_fingerprints = sorted(value - (value >> 63 << 64) for value in fingerprints)
    pairs_df = find_near_pairs(
        spark.createDataFrame(pa.table({"fingerprint": signed_fingerprints})),
        max_distance,
        partitions,
        bucket_rows,
    )
    expected = {
        (high, low)
        for low, high in combinations(signed_fingerprints, 2)
        if ((low ^ high) % 2**64).bit_count() <= max_distance
    }
    assert set(rows(pairs_df)) == expected


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(6).exponential(size=(50, 4, 5)).cumsum(axis=2)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 4), repeat=4)
        if sum(allocation) == 3 - 4 + 1
    ]
    for row_costs, thresholds in zip(costs, allocate_thresholds(costs, 3), strict=True):
        assert tuple(thresholds) == min(
            valid_allocations,
            key=lambda allocation: row_costs[range(4), np.add(allocation, 1)].sum(),
        )


def test_threshold_allocation_skips_partition_where_fingerprint_is_frequent():
    histograms = np.full((8, 256), 4000)
    histograms[:4] = np.eye(256)[0] * 256 * 4000
    costs = CandidateEstimator([range(32), range(32, 64)], histograms).work(
        np.array([0]), 2
    )
    assert allocate_thresholds(costs, 2).tolist() == [[-1, 2]]


def test_correlated_bits_share_a_partition():
    bits = np.arange(64)
    partitions = partition_bits_by_correlation(
        (bits[:, None] % 4 == bits % 4) * -0.9, 4
    )
    assert sorted(map(sorted, partitions)) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]


def test_dropping_few_duplicates_does_not_shuffle_documents(spark):
    docs_df = create_documents_df(
        spark,
        [(3, "a b c d"), (1, "a b c d"), (2, "quite other words here"), (4, None)],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (
        "hashpartitioning"
        not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 2, 4]
