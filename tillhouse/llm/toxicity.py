"""Compression-based toxicity scoring: a window is suspect if a toxic zstandard dictionary compresses it better.

Toxic texts consist mostly of ordinary words, so dictionaries trained independently to compress each class
end up nearly identical, and their difference is noise. The two dictionaries are trained contrastively
instead. The toxic dictionary holds word prefixes that are far more frequent in toxic texts. The ordinary
dictionary holds the benign words that those prefixes would also compress. These words are included in
both dictionaries, so that ordinary windows compress to the same length with either.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import extend, project, aggregate_by
from tillhouse.llm.arrays import (
    Words,
    to_binary_array,
    changes,
    lower_ascii,
    offsets_to_parent_indices,
    pack_rows,
    sliced,
    make_struct_array,
    segment_sum,
    unpack_rows,
)
from tillhouse.llm.corpus import select_keyed_text, sample_labels, map_texts, store
from tillhouse.llm.logistic import Logistic
from tillhouse.operators.keyed import earliest_per_key

# Keep windows below the size at which zstandard entropy-codes literals, which would obscure dictionary matches.
_WINDOW_BYTES = 48
# Padding that always compresses, so that zstandard does not discard a small gain and emit a raw block.
_PADDING = bytes(24)
_SEPARATOR = b"\x01"
_GAIN_THRESHOLDS = (1, 2, 3, 4, 5, 7)
_FRAGMENT_BYTES = (5, 6, 7, 8, 9, 10, 12)
_MAX_WORD_LENGTH = 40
_MAX_VOCAB_SIZE = 300_000
_MIN_EVIDENCE = 12
_MIN_ODDS_RATIO = 10
_NUM_FOLDS = 3
_RESULT_SCHEMA = "score double, predicted int, n_windows bigint, n_suspect_windows bigint, max_gain bigint"


@dataclass(frozen=True)
class Dictionaries:
    """Raw contents of the toxic and ordinary zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    @classmethod
    def train(
        cls, words: pa.Array, counts: np.ndarray, max_bytes: int
    ) -> "Dictionaries":
        """Train dictionaries of up to ``max_bytes`` from each word's ordinary and toxic document ``counts``."""
        space = pa.scalar(b" ", pa.large_binary())
        padded_words = pc.binary_join_element_wise(space, space, to_binary_array(words))
        toxic_prefixes = _select_toxic_prefixes(padded_words, counts)
        toxic_content = _build_dictionary_content(toxic_prefixes, max_bytes // 4)
        frequency_order = np.argsort(-counts[:, 0], kind="stable")[
            : np.count_nonzero(counts[:, 0])
        ]
        benign_words = padded_words.take(frequency_order[:max_bytes]).to_pylist()
        gains = _compute_compressed_lengths(
            benign_words, _SEPARATOR * len(toxic_content)
        ) - _compute_compressed_lengths(benign_words, toxic_content)
        excluded_prefixes = tuple(toxic_prefixes)
        false_positives = [
            word
            for word, gain in zip(benign_words, gains, strict=True)
            if gain > 0 and not word.startswith(excluded_prefixes)
        ]
        shared_content = _build_dictionary_content(
            false_positives, max_bytes - len(toxic_content)
        )
        return cls(
            toxic=toxic_content + shared_content,
            ordinary=_SEPARATOR * len(toxic_content) + shared_content,
        )

    def gains(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes saved per window by the toxic dictionary over the ordinary one, and per-text offsets."""
        words = Words(lower_ascii(texts))
        data, word_offsets = words.spaced()
        window_ids = (
            word_offsets[:-1] - word_offsets[words.offsets][words.owners]
        ) // _WINDOW_BYTES
        window_starts = np.flatnonzero(changes(window_ids) | changes(words.owners))
        buffer = b" " + data.tobytes()
        bounds = word_offsets[np.append(window_starts, len(words))].tolist()
        windows = [buffer[start : end + 1] for start, end in pairwise(bounds)]
        return _compute_compressed_lengths(
            windows, self.ordinary
        ) - _compute_compressed_lengths(windows, self.toxic), np.searchsorted(
            window_starts, words.offsets
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier that calibrates the compression gains of two dictionaries into a probability."""

    dictionaries: Dictionaries
    calibration: Logistic

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        max_labelled: int = 8000,
        dictionary_bytes: int = 1 << 15,
    ) -> "ToxicityModel":
        """Train on the full texts of a sample of at most ``max_labelled`` rows of ``labels``.

        Near-duplicates are counted once. The weight of each gain threshold is calibrated by
        cross-validation, on texts held out from dictionary training. Null labels are ignored. With
        fewer than two classes, all texts get about the same score.
        """
        sample_df = _deduplicate_sample(
            select_keyed_text(docs).join(
                sample_labels(labels, label, max_labelled), "doc_id"
            )
        )
        words, counts = _count_document_frequencies(sample_df)
        total_counts = counts.sum(axis=1)
        fold_dictionaries = [
            Dictionaries.train(words, total_counts - counts[:, fold], dictionary_bytes)
            for fold in range(_NUM_FOLDS)
        ]

        def extract_out_of_fold_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in sliced(batches):
                for fold, dictionaries in enumerate(fold_dictionaries):
                    held_out = batch.filter(pc.field("fold") == fold)
                    features = _build_gain_features(
                        *dictionaries.gains(held_out["text"])
                    )
                    yield held_out.select(["digest", "label"]).append_column(
                        "evidence", pack_rows(features)
                    )

        feature_table = (
            sample_df.mapInArrow(
                extract_out_of_fold_features,
                "digest bigint, label int, evidence binary",
            )
            .toArrow()
            .sort_by("digest")
        )
        features = unpack_rows(feature_table["evidence"], 2 * len(_GAIN_THRESHOLDS) + 1)
        calibration = Logistic.fit(
            features, feature_table["label"].to_numpy(), ridge=0.5
        )
        return cls(
            Dictionaries.train(words, total_counts, dictionary_bytes), calibration
        )

    def score(self, docs: DataFrame, output: str = "toxicity") -> DataFrame:
        """Add the struct column ``output``, computed from all windows of each text without a shuffle.

        Its fields are ``score`` (the probability of toxicity), ``predicted`` (1 if ``score >= 0.5``),
        ``n_windows``, ``n_suspect_windows`` (those with a positive gain) and ``max_gain`` in bytes.
        The score depends only on the text. Null and empty texts are scored as having no windows.
        """
        predict = partial(
            _predict_toxicity,
            dictionaries=self.dictionaries,
            calibration=self.calibration,
        )
        return docs.withColumn(output, map_texts(predict, _RESULT_SCHEMA))


def _predict_toxicity(
    texts: pa.Array, dictionaries: Dictionaries, calibration: Logistic
) -> pa.StructArray:
    gains, offsets = dictionaries.gains(texts)
    scores = calibration.chances(_build_gain_features(gains, offsets))
    max_gains = np.zeros(len(texts), np.int64)
    np.maximum.at(max_gains, offsets_to_parent_indices(offsets), gains)
    return make_struct_array(
        score=scores,
        predicted=(scores >= 0.5).astype(np.int32),
        n_windows=np.diff(offsets),
        n_suspect_windows=segment_sum(gains > 0, offsets),
        max_gain=max_gains,
    )


def _deduplicate_sample(labelled_df: DataFrame) -> DataFrame:
    """Drop most near-duplicates by keeping one text per label and five-word-shingle MinHash, and assign folds."""
    tokenized_df = extend(labelled_df, words=r"split(text, '\\s+')")
    hashed_df = extend(
        tokenized_df,
        signature="array_min(transform(words, (word, i) -> xxhash64(slice(words, i + 1, 5))))",
    )
    deduplicated_df = earliest_per_key(
        hashed_df.drop("words"), ["signature", "label"], "digest"
    )
    return store(
        project(
            deduplicated_df,
            "digest",
            "text",
            "label",
            fold=f"pmod(signature, {_NUM_FOLDS})",
        )
    )


def _count_document_frequencies(sample_df: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Return the sample's most frequent words and their document frequencies by fold and label."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            words = Words(lower_ascii(batch["text"]))
            word_ids, unique_words = words.encoded()
            doc_word_pairs = np.sort(words.owners << 32 | word_ids)
            doc_word_pairs = doc_word_pairs[changes(doc_word_pairs)]
            counts = np.zeros((2 * _NUM_FOLDS, len(unique_words)), np.int64)
            groups = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
            np.add.at(
                counts, (groups[doc_word_pairs >> 32], doc_word_pairs & 0xFFFFFFFF), 1
            )
            yield pa.record_batch(
                [unique_words.cast(pa.binary()), *counts], ["word", *count_columns]
            )

    count_columns = [f"n{group}" for group in range(2 * _NUM_FOLDS)]
    partial_counts_df = sample_df.mapInArrow(
        count_partition,
        ", ".join(["word binary", *(f"{name} bigint" for name in count_columns)]),
    )
    counts_df = aggregate_by(
        partial_counts_df.filter(f"length(word) <= {_MAX_WORD_LENGTH}"),
        "word",
        **{n: f"sum({n})" for n in count_columns},
    )
    table = (
        counts_df.orderBy(F.expr(" + ".join(count_columns)).desc(), F.xxhash64("word"))
        .limit(_MAX_VOCAB_SIZE)
        .toArrow()
    )
    return to_binary_array(table["word"]), np.column_stack(
        [table[name].to_numpy() for name in count_columns]
    ).reshape(-1, _NUM_FOLDS, 2)


def _select_toxic_prefixes(padded_words: pa.Array, counts: np.ndarray) -> list[bytes]:
    """Return the word prefixes that indicate toxic texts, in descending order of log-likelihood ratio."""
    prior = (counts[:, 1].sum() + 1) / (counts.sum() + 2)
    candidates: list[tuple[float, bytes]] = []
    for length in _FRAGMENT_BYTES:
        is_long_enough = pc.binary_length(padded_words).to_numpy() >= length
        prefixes = pc.binary_slice(
            padded_words.filter(is_long_enough), 0, length
        ).dictionary_encode()
        ordinary_counts, toxic_counts = (
            np.bincount(prefixes.indices.to_numpy(), class_counts)
            for class_counts in counts[is_long_enough].T
        )
        toxic_rate = (
            (toxic_counts + prior) / (toxic_counts + ordinary_counts + 1)
        ).clip(1e-9, 1 - 1e-9)
        llr = toxic_counts * np.log(toxic_rate / prior) + ordinary_counts * np.log(
            (1 - toxic_rate) / (1 - prior)
        )
        is_significant = (llr >= _MIN_EVIDENCE) & (
            toxic_rate / (1 - toxic_rate) >= _MIN_ODDS_RATIO * prior / (1 - prior)
        )
        candidates += zip(
            llr[is_significant],
            prefixes.dictionary.filter(is_significant).to_pylist(),
            strict=True,
        )
    redundant_prefixes = {
        prefix[:length] for _, prefix in candidates for length in range(len(prefix))
    }
    return [
        prefix
        for _, prefix in sorted(candidates, reverse=True)
        if prefix not in redundant_prefixes
    ]


def _build_dictionary_content(entries: list[bytes], max_bytes: int) -> bytes:
    """Pack the leading entries into ``max_bytes``, in reverse order because matches near the end cost least."""
    return (_SEPARATOR.join(reversed(entries)) + _SEPARATOR * 8)[-max_bytes:]


def _compute_compressed_lengths(windows: list[bytes], content: bytes) -> np.ndarray:
    """Return the compressed length of each window, using ``content`` as the dictionary."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=min(_FRAGMENT_BYTES),
        search_log=5,
        hash_log=16,
        chain_log=16,
        window_log=max(17, len(content).bit_length() + 1),
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return np.array([len(compress(window + _PADDING)) for window in windows], np.int64)


def _build_gain_features(gains: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build per-text features: the count and fraction of windows reaching each threshold, and the window count."""
    threshold_counts = np.column_stack(
        [segment_sum(gains >= threshold, offsets) for threshold in _GAIN_THRESHOLDS]
    )
    num_windows = np.diff(offsets)[:, None]
    return np.hstack(
        [
            np.log1p(threshold_counts),
            4 * np.sqrt(threshold_counts / (num_windows + 4)),
            np.log1p(num_windows) / 4,
        ]
    )
