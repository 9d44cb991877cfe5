"""Remove boilerplate lines shared by many documents, such as menus, notices and licence texts."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import aggregate_by
from tillhouse.llm.arrays import (
    changes,
    hash_each,
    lengths_to_offsets,
    concat_ranges,
    sliced,
)
from tillhouse.llm.bloom import TwiceSeen, may_repeat
from tillhouse.llm.corpus import (
    DOCUMENT_KEY_EXPRS,
    TEXT_EXPR,
    attach,
    select_keyed_text,
    lookup,
    store,
    total,
    make_unique_column_name,
)

_WHITE_SPACE = " \t\n\v\f\r"
_CANDIDATE_SCHEMA = (
    "doc_id bigint, digest bigint, hash bigint, key string, places array<int>"
)
_DOCUMENT_ORDER = "struct(doc_id IS NULL AS anonymous, doc_id, digest)"


class _LineKeys(NamedTuple):
    """The distinct line keys of each text in a batch, with the line positions where they occur."""

    owners: np.ndarray
    hashes: np.ndarray
    keys: pa.DictionaryArray
    places: np.ndarray
    place_offsets: np.ndarray


def drop_common_lines(
    docs_df: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
    max_filter_bytes: int = 1 << 26,
    output: str = "lines",
) -> DataFrame:
    """Add a copy of each text without the lines whose key occurs in at least ``min_documents`` documents.

    Texts are split on newlines. A line's key is its whitespace-trimmed, ASCII-lowercased text; keys
    shorter than ``min_chars`` code points are never dropped. With ``keep_first``, a key's first
    occurrence in the document with the lowest ID is kept. ``output`` contains ``n_lines``, ``n_dropped``
    and the remaining ``text``.

    Bloom filters identify candidate duplicate keys, and only those are shuffled and counted by their
    exact text. The filter is broadcast if it fits in ``max_filter_bytes`` and joined otherwise.

    A null or empty text counts as one empty line. Rows with the same ID and text count as one document
    and get the same result. Null IDs sort last, and ties on ID are broken by the text hash.
    """
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2")
    candidates_df = store(
        _find_candidate_lines(select_keyed_text(docs_df), min_chars, max_filter_bytes)
    )
    key_docs_df = candidates_df.select("key", *DOCUMENT_KEY_EXPRS).distinct()
    doc_counts_df = aggregate_by(
        key_docs_df, "key", documents="count(*)", first=f"min({_DOCUMENT_ORDER})"
    )
    common_keys_df = store(
        doc_counts_df.filter(f"documents >= {min_documents}").select(
            "key", *["first"] * keep_first
        )
    )
    drop_positions_expr = (
        f"IF({_DOCUMENT_ORDER} = first, slice(places, 2, size(places)), places)"
        if keep_first
        else "places"
    )
    common_lines_df = lookup(candidates_df, common_keys_df, ["key"], "doc_id, digest")
    drop_positions_df = store(
        aggregate_by(
            common_lines_df,
            *DOCUMENT_KEY_EXPRS,
            places=f"flatten(collect_set({drop_positions_expr}))",
        )
    )
    return _remove_lines(
        attach(
            docs_df,
            drop_positions_df,
            positions_col := make_unique_column_name(docs_df, "_dropped"),
        ),
        positions_col,
        output,
    )


def _find_candidate_lines(
    texts_df: DataFrame, min_chars: int, max_filter_bytes: int
) -> DataFrame:
    """Return one row per document and line key that the Bloom filter flags as a possible duplicate."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            yield pa.record_batch(
                {"hash": _extract_line_keys(batch["text"], min_chars).hashes}
            )

    hashes_df = store(texts_df.select("text").mapInArrow(hash_lines, "hash bigint"))
    duplicate_filter = TwiceSeen.of(hashes_df, total(hashes_df, "1"))
    folded_filter = duplicate_filter.folded(max_filter_bytes)
    filter_broadcast = texts_df.sparkSession.sparkContext.broadcast(folded_filter)

    def probe_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            line_keys = _extract_line_keys(batch["text"], min_chars)
            candidate_indices = np.arange(len(line_keys.hashes))
            if filter_broadcast.value is not None:
                candidate_indices = candidate_indices[
                    may_repeat(line_keys.hashes, filter_broadcast.value)
                ]
            counts = np.diff(line_keys.place_offsets)[candidate_indices]
            positions = line_keys.places[
                concat_ranges(line_keys.place_offsets[candidate_indices], counts)
            ]
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(line_keys.owners[candidate_indices])
                        for name in DOCUMENT_KEY_EXPRS
                    },
                    "hash": line_keys.hashes[candidate_indices],
                    "key": line_keys.keys.take(candidate_indices).cast(pa.string()),
                    "places": pa.ListArray.from_arrays(
                        lengths_to_offsets(counts), positions.astype(np.int32)
                    ),
                }
            )

    candidates_df = texts_df.mapInArrow(probe_filter, _CANDIDATE_SCHEMA)
    return (
        duplicate_filter.suspects(candidates_df, "doc_id, digest")
        if folded_filter is None
        else candidates_df
    ).drop("hash")


def _extract_line_keys(texts: pa.Array, min_chars: int) -> _LineKeys:
    lines = pc.split_pattern(texts, "\n")
    doc_indices = pc.list_parent_indices(lines).to_numpy()
    encoded_keys = pc.dictionary_encode(
        pc.ascii_lower(pc.ascii_trim(lines.flatten(), _WHITE_SPACE))
    )
    key_ids = encoded_keys.indices.to_numpy()
    eligible_indices = np.flatnonzero(
        pc.utf8_length(encoded_keys.dictionary).to_numpy()[key_ids] >= min_chars
    )
    doc_key_pairs = doc_indices * len(encoded_keys.dictionary) + key_ids
    sorted_indices = eligible_indices[
        np.argsort(doc_key_pairs[eligible_indices], kind="stable")
    ]
    group_starts = np.flatnonzero(changes(doc_key_pairs[sorted_indices]))
    first_indices = sorted_indices[group_starts]
    return _LineKeys(
        owners=doc_indices[first_indices],
        hashes=hash_each(encoded_keys.dictionary).view(np.int64)[
            key_ids[first_indices]
        ],
        keys=encoded_keys.take(first_indices),
        places=sorted_indices - lines.offsets.to_numpy()[doc_indices[sorted_indices]],
        place_offsets=np.append(group_starts, len(sorted_indices)),
    )


def _remove_lines(docs_df: DataFrame, positions_col: str, output: str) -> DataFrame:
    """Remove the lines listed in the struct ``positions_col`` and replace that column with the ``output`` struct."""
    lines_col = make_unique_column_name(docs_df, "_lines")
    lines = F.col(lines_col)
    drop_positions = F.coalesce(
        F.col(positions_col).places, F.array().cast("array<int>")
    )
    keep_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), drop_positions
    )
    result = F.struct(
        F.size(lines).cast("bigint").alias("n_lines"),
        F.size(drop_positions).cast("bigint").alias("n_dropped"),
        F.array_join(
            F.transform(keep_positions, lambda position: lines[position]), "\n"
        ).alias("text"),
    )
    return (
        docs_df.withColumn(lines_col, F.split(F.expr(TEXT_EXPR), "\n"))
        .withColumn(output, result)
        .drop(lines_col, positions_col)
    )
