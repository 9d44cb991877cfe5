"""Hamming distance self-join on 64-bit fingerprints, using the general pigeonhole principle (Qin et al., 2018).

The bits are grouped into m partitions, each with a threshold of at least -1. If the thresholds sum to
``max_distance - m + 1``, then two fingerprints within ``max_distance`` are within the threshold in at least
one partition. Any such allocation finds every pair, so each fingerprint uses the one with the lowest
estimated cost. It then probes an index of all fingerprints, and the candidates are verified.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.frames import extend, project, aggregate_by, union
from tillhouse.llm.corpus import compute_bucket_count, lookup, store, sum_counts
from tillhouse.operators.keyed import join_skewed

FINGERPRINT_BITS = 64
_HISTOGRAM_BITS = 8
_QUERIES_PER_TASK = 200_000
_BUCKET_KEYS = ["mask", "key"]
_PROBE_SCHEMA = "fingerprint bigint, mask bigint, target bigint"


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


@dataclass(frozen=True)
class CandidateEstimator:
    """Estimates candidate counts from histograms over the 8-bit groups of each partition."""

    partitions: Sequence[Sequence[int]]
    histograms: np.ndarray

    def work(self, fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
        """Return the cost (probes plus expected candidates) by fingerprint, partition and threshold (starting at -1)."""
        index_size = self.histograms[0].sum()
        values = np.arange(1 << _HISTOGRAM_BITS)
        at_distance = (
            np.bitwise_count(values[:, None] ^ values)[:, None, :]
            == np.arange(max_distance + 1)[:, None]
        )
        groups = zip(
            self.histograms,
            _iter_bit_group_values(fingerprints, self.partitions),
            strict=True,
        )
        costs = np.zeros((len(fingerprints), len(self.partitions), max_distance + 2))
        for partition_idx, partition in enumerate(self.partitions):
            distance_probs = np.zeros((len(fingerprints), max_distance + 1))
            distance_probs[:, 0] = 1
            for _ in batched(partition, _HISTOGRAM_BITS):
                histogram, group_values = next(groups)
                distance_probs = _convolve(
                    distance_probs,
                    (at_distance @ histogram / max(index_size, 1))[group_values],
                )
            probe_counts = [
                comb(len(partition), distance) for distance in range(max_distance + 1)
            ]
            costs[:, partition_idx, 1:] = np.cumsum(
                index_size * distance_probs + probe_counts, axis=1
            )
        return costs


def find_near_pairs(
    fingerprints_df: DataFrame,
    max_distance: int,
    num_partitions: int,
    max_bucket_rows: int = 256,
) -> DataFrame:
    """Return all pairs ``(node, root)`` within ``max_distance``, with ``root < node``.

    The input is a materialized table of distinct ``fingerprint`` values. The output may contain duplicate pairs.
    An index bucket with more than ``max_bucket_rows`` fingerprints is not scanned. Instead, it is split
    repeatedly by applying the pigeonhole principle to its remaining bits until the sub-buckets are small enough.
    No pairs are missed, and no probe matches more than ``max_bucket_rows`` candidates.
    """
    partitions = partition_bits_by_correlation(
        _compute_bit_correlation(fingerprints_df), num_partitions
    )
    masks = [_bits_to_mask(partition) for partition in partitions]
    probes_df = _generate_probes(
        fingerprints_df,
        CandidateEstimator(
            partitions, _compute_histograms(fingerprints_df, partitions)
        ),
        max_distance,
    )
    index_df = project(
        fingerprints_df,
        "fingerprint",
        mask=f"explode({_to_sql_array(masks)})",
        target="fingerprint",
    )
    pair_dfs = []
    while True:
        probes_df, index_df = (
            extend(df, key="target & mask") for df in (probes_df, index_df)
        )
        bucket_sizes_df = aggregate_by(index_df, *_BUCKET_KEYS, size="count(*)")
        oversized_df = store(
            bucket_sizes_df.filter(
                f"size > {max(max_bucket_rows, 1 << max_distance)}"
            ).drop("size")
        )
        masks = [row.mask for row in oversized_df.select("mask").distinct().collect()]
        if not masks:
            return union(
                *pair_dfs, _verify_candidates(probes_df, index_df, max_distance)
            )
        pair_dfs.append(
            store(
                _verify_candidates(
                    probes_df,
                    lookup(index_df, oversized_df, _BUCKET_KEYS, "fingerprint", "anti"),
                    max_distance,
                )
            )
        )
        refined_masks_sql = ", ".join(
            f"{mask}L, {_to_sql_array(_refine_mask(mask, max_distance + 1))}"
            for mask in masks
        )
        probes_df, index_df = (
            store(lookup(df, oversized_df, _BUCKET_KEYS, "fingerprint", "semi"))
            for df in (probes_df, index_df)
        )
        # Flipped bits use up a probe's distance budget, so fewer sub-partitions are needed to guarantee an exact match on one.
        num_parts_expr = f"{max_distance + 1} - bit_count(fingerprint ^ target)"
        probes_df = extend(
            probes_df,
            mask=f"explode(slice(map({refined_masks_sql})[mask], 1, {num_parts_expr}))",
        )
        index_df = extend(index_df, mask=f"explode(map({refined_masks_sql})[mask])")


def partition_bits_by_correlation(
    correlation: np.ndarray, num_partitions: int
) -> list[list[int]]:
    """Build evenly sized partitions by greedily adding the bit most correlated with the current partition.

    This concentrates skew in a few partitions, which a fingerprint can avoid by giving them a low threshold.
    """
    affinity = np.abs(correlation) * (1 - np.eye(len(correlation)))
    unassigned_bits = list(range(len(correlation)))
    partitions = []
    for remaining_partitions in range(num_partitions, 0, -1):
        partition: list[int] = []
        for _ in range(len(unassigned_bits) // remaining_partitions):
            scores = affinity[
                np.ix_(unassigned_bits, partition or unassigned_bits)
            ].sum(axis=1)
            partition.append(unassigned_bits.pop(int(scores.argmax())))
        partitions.append(partition)
    return partitions


def allocate_thresholds(costs: np.ndarray, max_distance: int) -> np.ndarray:
    """Find each fingerprint's minimum-cost thresholds by dynamic programming over the partitions.

    A threshold of t consumes t + 1 from a total budget of ``max_distance + 1``.
    """
    num_fingerprints, num_partitions, _ = costs.shape
    budget = max_distance + 1
    min_costs = np.full((num_fingerprints, budget + 1), np.inf)
    min_costs[:, 0] = 0
    choices = np.zeros((num_partitions, num_fingerprints, budget + 1), np.int64)
    for partition in range(num_partitions):
        for spent in range(budget, -1, -1):
            option_costs = min_costs[:, spent::-1] + costs[:, partition, : spent + 1]
            choices[partition, :, spent], min_costs[:, spent] = option_costs.argmin(
                axis=1
            ), option_costs.min(axis=1)
    thresholds = np.empty((num_fingerprints, num_partitions), np.int64)
    remaining_budget = np.full(num_fingerprints, budget)
    for partition in reversed(range(num_partitions)):
        allocated = choices[partition, np.arange(num_fingerprints), remaining_budget]
        thresholds[:, partition], remaining_budget = (
            allocated - 1,
            remaining_budget - allocated,
        )
    return thresholds


def _generate_probes(
    fingerprints_df: DataFrame, estimator: CandidateEstimator, max_distance: int
) -> DataFrame:
    """Generate every ``target`` within the allocated threshold for each fingerprint and partition."""

    def enumerate_targets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            thresholds = allocate_thresholds(
                estimator.work(fingerprints, max_distance), max_distance
            )
            for partition, partition_thresholds in zip(
                estimator.partitions, thresholds.T, strict=True
            ):
                for distance in range(partition_thresholds.max() + 1):
                    queries = fingerprints[partition_thresholds >= distance]
                    mask = np.full(len(queries), _bits_to_mask(partition))
                    for flipped_bits in combinations(partition, distance):
                        yield pa.record_batch(
                            {
                                "fingerprint": queries,
                                "mask": mask,
                                "target": queries ^ _bits_to_mask(flipped_bits),
                            }
                        )

    # Each 8-byte fingerprint expands to dozens of rows, so partitioning by file split would make tasks far too large.
    num_tasks = compute_bucket_count(
        fingerprints_df.sparkSession, estimator.histograms[0].sum(), _QUERIES_PER_TASK
    )
    return fingerprints_df.repartition(num_tasks, "fingerprint").mapInArrow(
        enumerate_targets, _PROBE_SCHEMA
    )


def _verify_candidates(
    probes_df: DataFrame, index_df: DataFrame, max_distance: int
) -> DataFrame:
    queries_df = project(probes_df, *_BUCKET_KEYS, node="fingerprint")
    candidates_df = project(index_df, *_BUCKET_KEYS, root="fingerprint")
    match_condition = f"root < node AND bit_count(node ^ root) <= {max_distance}"
    return (
        join_skewed(queries_df, candidates_df, _BUCKET_KEYS)
        .filter(match_condition)
        .select("node", "root")
    )


def _compute_bit_correlation(fingerprints_df: DataFrame) -> np.ndarray:
    def count_cooccurrences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        bits = np.column_stack(
            [unpack_bits(batch["fingerprint"].to_numpy()), np.ones(len(batch))]
        )
        return (
            np.arange((FINGERPRINT_BITS + 1) ** 2),
            (bits.T @ bits).astype(np.int64).ravel(),
        )

    counts = sum_counts(
        fingerprints_df,
        count_cooccurrences,
        (FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1),
    )
    joint_probs = counts[:FINGERPRINT_BITS, :FINGERPRINT_BITS] / max(
        counts[FINGERPRINT_BITS, FINGERPRINT_BITS], 1
    )
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal()).clip(1e-9)
    return covariance / np.outer(stddev, stddev)


def _compute_histograms(
    fingerprints_df: DataFrame, partitions: Sequence[Sequence[int]]
) -> np.ndarray:
    def count_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, int]:
        groups = enumerate(
            _iter_bit_group_values(batch["fingerprint"].to_numpy(), partitions)
        )
        return (
            np.concatenate(
                [
                    group_values + np.int64(group_idx << _HISTOGRAM_BITS)
                    for group_idx, group_values in groups
                ]
            ),
            1,
        )

    num_groups = sum(-(-len(partition) // _HISTOGRAM_BITS) for partition in partitions)
    return sum_counts(fingerprints_df, count_batch, (num_groups, 1 << _HISTOGRAM_BITS))


def _iter_bit_group_values(
    fingerprints: np.ndarray, partitions: Sequence[Sequence[int]]
) -> Iterator[np.ndarray]:
    bits = unpack_bits(fingerprints)
    for partition in partitions:
        for group in batched(partition, _HISTOGRAM_BITS):
            yield np.packbits(bits[:, group], axis=1, bitorder="little")[:, 0]


def _convolve(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Convolve two independent distance distributions row by row to get the distribution of their sum."""
    return np.column_stack(
        [
            (left[:, : distance + 1] * right[:, distance::-1]).sum(axis=1)
            for distance in range(left.shape[1])
        ]
    )


def _refine_mask(mask: int, num_parts: int) -> list[int]:
    """Extend ``mask`` with each sub-partition of the unmasked bits. Near pairs match exactly on at least one sub-partition."""
    unmasked_bits = [bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1]
    return sorted(
        {
            mask | _bits_to_mask(unmasked_bits[part::num_parts])
            for part in range(num_parts)
        }
    )


def _bits_to_mask(bits: Sequence[int]) -> int:
    return int.from_bytes(sum(1 << bit for bit in bits).to_bytes(8), signed=True)


def _to_sql_array(masks: Sequence[int]) -> str:
    return f"array({', '.join(f'{mask}L' for mask in masks)})"
