"""Two separate feature views of a document, each a fixed-length vector.

The *content* view uses only the words: their identity, shape and repetition. The *metadata* view uses no
word features, only the document's metadata columns and text statistics: size, line length, whitespace
and compressed size.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillhouse.llm import arrays
from tillhouse.llm.arrays import Words
from tillhouse.llm.corpus import DOCUMENT_KEY_EXPRS, TEXT_EXPR

_WORD_SLOTS = 128
_LENGTH_SLOTS = 16
_CATALOGUE_SLOTS = 64
_STEPS = 16
_BYTE_CLASSES = (
    range(ord("a"), ord("z") + 1),
    range(ord("A"), ord("Z") + 1),
    b"0123456789",
    b".,;:'\"",
    range(128, 256),
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
FEATURE_DIMS = {
    "content": _WORD_SLOTS + 2 * _NUM_BYTE_CLASSES**2 + _LENGTH_SLOTS + 3,
    "metadata": _CATALOGUE_SLOTS + 4 * _STEPS,
}


def map_view_features(
    docs: DataFrame,
    metadata_columns: Sequence[str],
    func: Callable[[Mapping[str, np.ndarray]], pa.Array],
    sql_type: str,
) -> Column:
    """Return a column computed by applying ``func`` to both feature views, in slices of bounded size."""

    def process_batch(texts: pa.Array, *bucket_arrays: pa.Array) -> pa.Array:
        results = []
        for text_slice in arrays.iter_slices(texts):
            words = Words(texts[text_slice])
            metadata_buckets = [
                buckets[text_slice].to_numpy() for buckets in bucket_arrays
            ]
            results.append(
                func(
                    {
                        "content": _content_features(words),
                        "metadata": _metadata(
                            texts[text_slice], words, metadata_buckets
                        ),
                    }
                )
            )
        return pa.concat_arrays(results)

    return F.arrow_udf(process_batch, sql_type)(
        F.expr(TEXT_EXPR), *(_hash_feature(docs, name) for name in metadata_columns)
    )


def extract_view_features(
    docs: DataFrame, metadata_columns: Sequence[str]
) -> DataFrame:
    """Return ``doc_id``, a pseudo-random hash ``lot`` and one packed feature vector per view."""

    def pack_features(features: Mapping[str, np.ndarray]) -> pa.Array:
        return arrays.make_struct_array(
            **{name: arrays.pack_rows(matrix) for name, matrix in features.items()}
        )

    views = map_view_features(
        docs, metadata_columns, pack_features, "content binary, metadata binary"
    ).alias("views")
    keys = F.expr(f"{DOCUMENT_KEY_EXPRS['doc_id']} AS doc_id"), F.expr(
        f"xxhash64(doc_id, {TEXT_EXPR}) AS lot"
    )
    return docs.select(*keys, views).select("doc_id", "lot", "views.*")


def _hash_feature(docs: DataFrame, column_name: str) -> Column:
    """Return the hash bucket of a metadata column. Numeric values are first binned by order of magnitude."""
    value = F.col(f"`{column_name}`")
    if isinstance(docs.select(value).schema[0].dataType, NumericType):
        value = F.floor(F.log2(F.abs(value.cast("double")) + 1))
    return F.pmod(
        F.xxhash64(F.lit(column_name), value.cast("string")), F.lit(_CATALOGUE_SLOTS)
    )


def _content_features(words: Words) -> np.ndarray:
    word_ids, unique_words = words.encoded()
    data, offsets = arrays.unpack(unique_words)
    byte_to_class = np.zeros(256, np.int64)
    for class_id, byte_values in enumerate(_BYTE_CLASSES, 1):
        byte_to_class[list(byte_values)] = class_id
    first_class, middle_class, last_class = (
        byte_to_class[data[positions]]
        for positions in (
            offsets[:-1],
            (offsets[:-1] + offsets[1:]) // 2,
            offsets[1:] - 1,
        )
    )
    num_texts = len(words.counts)

    def build_histogram(bins: np.ndarray, num_bins: int) -> np.ndarray:
        return np.bincount(
            words.owners * num_bins + bins[word_ids], minlength=num_texts * num_bins
        ).reshape(num_texts, num_bins)

    counts = [
        build_histogram(
            (arrays.hash_each(unique_words) % _WORD_SLOTS).astype(np.int64), _WORD_SLOTS
        ),
        build_histogram(
            first_class * _NUM_BYTE_CLASSES + middle_class, _NUM_BYTE_CLASSES**2
        ),
        build_histogram(
            first_class * _NUM_BYTE_CLASSES + last_class, _NUM_BYTE_CLASSES**2
        ),
        build_histogram(np.minimum(np.diff(offsets), _LENGTH_SLOTS) - 1, _LENGTH_SLOTS),
    ]
    word_hashes = arrays.mix64(word_ids)
    ngram_hashes = arrays.mix64(~words.owners)
    for shift in range(3):
        in_same_text = words.owners[shift:] == words.owners[: len(words.owners[shift:])]
        ngram_hashes = (
            ngram_hashes[: len(in_same_text)] * arrays.ROLLING_BASE
            + word_hashes[shift:]
        )
        is_new = arrays.is_first_occurrence(
            pa.array(ngram_hashes[in_same_text]).dictionary_encode().indices.to_numpy()
        )
        counts.append(
            np.bincount(
                words.owners[shift:][in_same_text][~is_new], minlength=num_texts
            )
        )
    return np.sqrt(np.column_stack(counts) / np.maximum(words.counts, 1)[:, None])


def _metadata(
    texts: pa.Array, words: Words, metadata_buckets: Sequence[np.ndarray]
) -> np.ndarray:
    _, offsets = arrays.unpack(texts)
    sizes = np.diff(offsets) + 1
    line_counts = np.diff(
        np.searchsorted(words.line_offsets(), arrays.lengths_to_offsets(sizes))
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed_sizes = np.array(
        [len(compress(text)) for text in arrays.to_binary_array(texts).to_pylist()]
    )
    whitespace_bytes = sizes - arrays.segment_sum(
        words.ends - words.starts, words.offsets
    )
    scaled_stats = (
        np.log2(sizes) / 20,
        np.log2(sizes / line_counts) / 12,
        2.5 * whitespace_bytes / sizes,
        compressed_sizes / sizes,
    )
    # Piecewise-linear encoding of each statistic, scaled to roughly [0, 1], lets a linear model fit nonlinear effects.
    encoded_stats = [
        np.clip(_STEPS * stat[:, None] - np.arange(_STEPS), 0, 1)
        for stat in scaled_stats
    ]
    bucket_counts = np.zeros((len(texts), _CATALOGUE_SLOTS))
    for buckets in metadata_buckets:
        bucket_counts[np.arange(len(texts)), buckets] += 1
    return np.hstack([bucket_counts, *encoded_stats])
