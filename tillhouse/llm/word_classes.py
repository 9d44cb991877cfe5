"""Word clustering with the exchange algorithm (Kneser and Ney, 1993) over distributed bigram counts.

In each pass, Spark counts how often every word precedes and follows each class. Each word in turn is then
reassigned to the class that maximizes the likelihood of a class bigram model, while its neighbours keep
their classes from the previous pass, as in Uszkoreit and Brants (2008). Only the word-by-class count
matrix, whose size is fixed by the settings, is collected to the driver.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.corpus import sum_counts

_CONVERGENCE_THRESHOLD = 0.01


def cluster_words(
    bigrams: DataFrame, counts: np.ndarray, num_classes: int, max_passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's class and the class-to-class transition counts.

    ``bigrams`` is a materialized table ``(left, right, n)`` whose word ids index into ``counts``. The last
    word is the text boundary marker and the only member of the extra class ``num_classes``. Iteration
    stops early once the reassigned words account for at most 1% of the tokens.
    """
    frequency_order = np.argsort(-counts[:-1], kind="stable")
    assigned = np.full(len(counts), num_classes)
    assigned[frequency_order] = np.arange(len(frequency_order)) % num_classes
    shape = (len(counts), 2 * (num_classes + 1))
    context_counts = sum_counts(
        bigrams, partial(_count_contexts, assigned=assigned), shape
    )
    for _ in range(max_passes):
        previous = assigned
        assigned = run_exchange_pass(
            context_counts, assigned, frequency_order[counts[frequency_order] > 0]
        )
        context_counts = sum_counts(
            bigrams, partial(_count_contexts, assigned=assigned), shape
        )
        if counts[assigned != previous].sum() <= _CONVERGENCE_THRESHOLD * counts.sum():
            break
    return assigned, _sum_by_class(context_counts, assigned)[:, : num_classes + 1]


def run_exchange_pass(
    context_counts: np.ndarray, assigned: np.ndarray, word_ids: np.ndarray
) -> np.ndarray:
    """Move each of ``word_ids`` in turn to the class with the highest likelihood gain and return the assignments."""
    assigned = assigned.copy()
    totals = _sum_by_class(context_counts, assigned)[:-1].astype(float)
    for word_id in word_ids:
        context_ids = np.flatnonzero(context_counts[word_id])
        word_counts = context_counts[word_id, context_ids]
        totals[assigned[word_id], context_ids] -= word_counts
        pair_counts = totals[:, context_ids]
        class_counts = totals.sum(axis=1)
        gains = (
            (_n_log_n(pair_counts + word_counts) - _n_log_n(pair_counts)).sum(axis=1)
            - _n_log_n(class_counts + word_counts.sum())
            + _n_log_n(class_counts)
        )
        assigned[word_id] = gains.argmax()
        totals[assigned[word_id], context_ids] += word_counts
    return assigned


def _count_contexts(
    bigrams: pa.RecordBatch, assigned: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return flat indices and counts for a matrix with one row per word: following classes, then preceding classes."""
    left, right, n = (
        bigrams[name].to_numpy().astype(np.int64) for name in ("left", "right", "n")
    )
    width = assigned[-1] + 1
    flat_indices = np.concatenate(
        [2 * left * width + assigned[right], (2 * right + 1) * width + assigned[left]]
    )
    return flat_indices, np.tile(n, 2)


def _sum_by_class(context_counts: np.ndarray, assigned: np.ndarray) -> np.ndarray:
    totals = np.zeros((assigned[-1] + 1, context_counts.shape[1]), np.int64)
    np.add.at(totals, assigned, context_counts)
    return totals


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
