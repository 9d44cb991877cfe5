"""Class-based bigram language model (Brown et al., 1992) for perplexity scoring.

``P(word | previous) = P(class | previous class) * P(word | class)``. A text is tokenized into ASCII-lowercased
words followed by one end-of-sequence (EOS) token. Every training word is counted and has its own emission
probability. Clustering operates on *units*: each frequent word is its own unit, and all other words are
bucketed by suffix. This also assigns a class to out-of-vocabulary words.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import extend, project, aggregate_by
from tillhouse.llm.arrays import (
    Words,
    to_binary_array,
    fold,
    lower_ascii,
    mix64,
    sliced,
    make_struct_array,
    unpack,
)
from tillhouse.llm.corpus import (
    DOCUMENT_KEY_EXPRS,
    attach,
    select_keyed_text,
    lookup,
    store,
    sum_counts,
)
from tillhouse.llm.word_classes import cluster_words

_SUFFIX_BYTES = 2
_SUFFIX_UNITS = 1024
_MAX_BROADCAST_WORD_LENGTH = 64
_ROWS_PER_TASK = 1 << 20
_EMISSION_PRIOR = 0.5
_PARTIAL_SCORE_SCHEMA = (
    "doc_id bigint, digest bigint, n_tokens bigint, n_known bigint, base_score double, score double, "
    "rare array<struct<word: binary, times: bigint>>"
)


@dataclass(frozen=True)
class ClassModel:
    """A trained model. ``vocabulary`` is a materialized ``(word, n)`` table; the settings bound all other fields' sizes."""

    vocabulary: DataFrame
    frequent: pa.Table
    unit_classes: np.ndarray
    unit_tokens: np.ndarray
    unit_words: np.ndarray
    class_bigrams: np.ndarray

    @classmethod
    def train(
        cls,
        docs_df: DataFrame,
        classes: int = 48,
        clustered_words: int = 4096,
        passes: int = 6,
        broadcast_words: int = 200_000,
    ) -> "ClassModel":
        """Count all tokens and bigrams in ``docs_df`` and cluster the units into ``classes`` classes.

        The ``clustered_words`` most frequent words each get their own unit. For scoring, counts of the
        ``broadcast_words`` most frequent words are broadcast and the rest are joined; this split does not
        affect the result. A null text contributes only an EOS token. Duplicate rows are not deduplicated.
        """
        texts_df = select_keyed_text(docs_df).select("text")
        partial_word_counts_df = texts_df.mapInArrow(
            _count_words, "word binary, n bigint"
        )
        vocabulary_df = store(aggregate_by(partial_word_counts_df, "word", n="sum(n)"))
        short_words_df = vocabulary_df.filter(
            f"length(word) <= {_MAX_BROADCAST_WORD_LENGTH}"
        )
        frequent_words = (
            short_words_df.orderBy(F.desc("n"), "word")
            .limit(max(broadcast_words, clustered_words))
            .toArrow()
        )
        top_words = pa.array(
            frequent_words["word"][:clustered_words].to_pylist(), pa.large_binary()
        )

        num_units = len(top_words) + _SUFFIX_UNITS + 1
        partial_pair_counts_df = texts_df.mapInArrow(
            lambda batches: _count_bigrams(batches, top_words), "pair bigint, n bigint"
        )
        pair_counts_df = aggregate_by(partial_pair_counts_df, "pair", n="sum(n)")
        bigrams_df = store(
            project(
                pair_counts_df,
                left=f"pair DIV {num_units}",
                right=f"pair % {num_units}",
                n="n",
            )
        )
        token_counts = sum_counts(
            bigrams_df,
            lambda batch: (batch["right"].to_numpy(), batch["n"].to_numpy()),
            (num_units,),
        )
        word_counts = sum_counts(
            vocabulary_df,
            lambda batch: (_map_words_to_units(batch["word"], top_words), 1),
            (num_units,),
        )
        word_counts[-1] = token_counts[-1] > 0
        unit_classes, class_bigrams = cluster_words(
            bigrams_df, token_counts, classes, passes
        )
        return cls(
            vocabulary_df,
            frequent_words,
            unit_classes,
            token_counts,
            word_counts,
            class_bigrams,
        )

    @property
    def train_tokens(self) -> int:
        """Total number of training tokens, including EOS tokens."""
        return int(self.unit_tokens.sum())

    def classes_of(self, words: Sequence[str]) -> list[int]:
        """Return the class of each word, including out-of-vocabulary words."""
        top_words = to_binary_array(self.frequent["word"])[
            : len(self.unit_classes) - _SUFFIX_UNITS - 1
        ]
        return self.unit_classes[
            _map_words_to_units(lower_ascii(pa.array(words, pa.string())), top_words)
        ].tolist()

    def transitions(self) -> np.ndarray:
        """Return ``P(class | previous class)``, interpolated with class frequencies using Witten-Bell smoothing."""
        class_counts = self.class_bigrams.sum(axis=0) + 1
        num_successors = np.maximum(np.count_nonzero(self.class_bigrams, axis=1), 1)[
            :, None
        ]
        smoothed = (
            self.class_bigrams + num_successors * class_counts / class_counts.sum()
        )
        return smoothed / smoothed.sum(axis=1, keepdims=True)

    def emission_totals(self) -> np.ndarray:
        """Return each class's normalizer for smoothed word counts, reserving mass for one unknown word."""
        token_counts, word_counts = (
            np.bincount(self.unit_classes, counts)
            for counts in (self.unit_tokens, self.unit_words)
        )
        return np.append((token_counts + _EMISSION_PRIOR * (word_counts + 1))[:-1], 1)

    def score(self, docs_df: DataFrame, output: str = "fluency") -> DataFrame:
        """Add a struct column with each text's ``score`` (log10 probability) and per-token ``perplexity``.

        ``output`` also contains ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, the log10
        probability under an add-one unigram model. A null or empty text is scored on its EOS token alone. Scores
        do not depend on document IDs and are finite even if the model was trained on an empty corpus.
        """
        partial_scores_df = store(
            extend(
                self._score_frequent(select_keyed_text(docs_df)),
                row="monotonically_increasing_id()",
            )
        )
        known_rare_df = lookup(
            project(partial_scores_df, "row", "inline(rare)"),
            self.vocabulary,
            ["word"],
            "row",
        )
        corrections_df = aggregate_by(
            known_rare_df,
            "row",
            more_known="sum(times)",
            more_base="sum(times * log10(n + 1))",
            more_score=f"sum(times * log10(n / {_EMISSION_PRIOR}D + 1))",
        )
        scores_df = aggregate_by(
            partial_scores_df.drop("rare").join(corrections_df, "row", "left"),
            *DOCUMENT_KEY_EXPRS,
            n_tokens="max(n_tokens)",
            n_known="max(n_known + coalesce(more_known, 0))",
            base_score="max(base_score + coalesce(more_base, 0))",
            score="max(score + coalesce(more_score, 0))",
        )
        return attach(
            docs_df,
            store(extend(scores_df, perplexity="pow(10, -score / n_tokens)")),
            output,
        )

    def _score_frequent(self, texts_df: DataFrame) -> DataFrame:
        """Compute partial scores that treat non-broadcast words as unknown, and list those words in ``rare``."""
        frequent_broadcast = texts_df.sparkSession.sparkContext.broadcast(self.frequent)
        unit_classes = self.unit_classes
        eos_count = int(self.unit_tokens[-1])
        log_transition_weights = np.log10(self.transitions() / self.emission_totals())
        log_base_total = np.log10(self.train_tokens + self.unit_words.sum() + 1)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            frequent_words = to_binary_array(frequent_broadcast.value["word"])
            frequent_counts = np.append(frequent_broadcast.value["n"].to_numpy(), 0)
            top_words = frequent_words[: len(unit_classes) - _SUFFIX_UNITS - 1]
            for batch in sliced(batches):
                words = Words(lower_ascii(batch["text"]))
                word_ids, distinct_words = words.encoded()
                counts = frequent_counts[
                    pc.index_in(distinct_words, frequent_words).fill_null(-1).to_numpy()
                ]
                class_ids = unit_classes[
                    _build_unit_sequence(words, word_ids, distinct_words, top_words)
                ]
                transition_scores = np.add.reduceat(
                    log_transition_weights[class_ids[:-1], class_ids[1:]],
                    words.offsets[:-1] + np.arange(len(batch)),
                )
                known_counts, base_scores, emission_scores = (
                    np.bincount(words.owners, values[word_ids], len(batch))
                    for values in (
                        counts > 0,
                        np.log10(counts + 1),
                        np.log10(counts + _EMISSION_PRIOR),
                    )
                )
                yield pa.record_batch(
                    {
                        **{name: batch[name] for name in DOCUMENT_KEY_EXPRS},
                        "n_tokens": words.counts + 1,
                        "n_known": known_counts.astype(np.int64) + (eos_count > 0),
                        "base_score": base_scores
                        + np.log10(eos_count + 1)
                        - (words.counts + 1) * log_base_total,
                        "score": transition_scores + emission_scores,
                        "rare": _count_words_per_text(
                            words, word_ids, distinct_words, counts == 0
                        ),
                    }
                )

        return texts_df.mapInArrow(score_batches, _PARTIAL_SCORE_SCHEMA)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        word_ids, distinct_words = Words(lower_ascii(batch["text"])).encoded()
        return pa.table(
            {"word": distinct_words.cast(pa.binary()), "n": np.bincount(word_ids)}
        )

    for counts in fold(map(count_batch, sliced(batches)), _sum_by_key, _ROWS_PER_TASK):
        yield from counts.to_batches()


def _count_bigrams(
    batches: Iterator[pa.RecordBatch], top_words: pa.Array
) -> Iterator[pa.RecordBatch]:
    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        words = Words(lower_ascii(batch["text"]))
        unit_ids = _build_unit_sequence(words, *words.encoded(), top_words)
        pairs, counts = np.unique(
            unit_ids[:-1] * (len(top_words) + _SUFFIX_UNITS + 1) + unit_ids[1:],
            return_counts=True,
        )
        return pa.table({"pair": pairs, "n": counts})

    for counts in fold(map(count_batch, sliced(batches)), _sum_by_key, _ROWS_PER_TASK):
        yield from counts.to_batches()


def _sum_by_key(counts: pa.Table) -> pa.Table:
    keys = counts.column(0).combine_chunks().dictionary_encode()
    totals = np.bincount(keys.indices.to_numpy(), counts["n"].to_numpy()).astype(
        np.int64
    )
    return pa.table([keys.dictionary, totals], counts.column_names)


def _map_words_to_units(words: pa.Array, top_words: pa.Array) -> np.ndarray:
    """Map each word to its index in ``top_words``, falling back to a suffix hash bucket numbered after them."""
    data, offsets = unpack(words)
    suffixes = np.zeros(len(words), np.int64)
    for offset_from_end in range(1, _SUFFIX_BYTES + 1):
        suffixes = (
            suffixes << 8
            | data[np.maximum(offsets[1:] - offset_from_end, offsets[:-1])]
        )
    indices = pc.index_in(to_binary_array(words), top_words).fill_null(-1).to_numpy()
    return np.where(
        indices >= 0,
        indices,
        len(top_words) + (mix64(suffixes) % _SUFFIX_UNITS).astype(np.int64),
    )


def _build_unit_sequence(
    words: Words, word_ids: np.ndarray, distinct_words: pa.Array, top_words: pa.Array
) -> np.ndarray:
    """Concatenate the unit IDs of all texts, with the boundary unit before, between and after them."""
    return np.insert(
        _map_words_to_units(distinct_words, top_words)[word_ids],
        words.offsets,
        len(top_words) + _SUFFIX_UNITS,
    )


def _count_words_per_text(
    words: Words, word_ids: np.ndarray, distinct_words: pa.Array, word_mask: np.ndarray
) -> pa.ListArray:
    """Return each text's occurrence counts for the words selected by ``word_mask``."""
    pairs, counts = np.unique(
        (words.owners << 32 | word_ids)[word_mask[word_ids]], return_counts=True
    )
    entries = make_struct_array(
        word=distinct_words.take(pairs & 0xFFFFFFFF).cast(pa.binary()), times=counts
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(pairs >> 32, np.arange(len(words.offsets))), entries
    )
