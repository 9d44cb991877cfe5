"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import extend, project, aggregate_by
from tillhouse.llm.arrays import (
    Words,
    fold,
    hash_spans,
    lower_ascii,
    lengths_to_offsets,
    concat_ranges,
)
from tillhouse.llm.corpus import (
    DOCUMENT_KEY_EXPRS,
    attach,
    select_keyed_text,
    lookup,
    map_texts,
    store,
    make_unique_column_name,
)
from tillhouse.llm.hamming import FINGERPRINT_BITS, unpack_bits, find_near_pairs
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.keyed import earliest_per_key

_SEED = 42
_SLICE_BYTES = 1 << 19
_EDGES_PER_TASK = 1 << 19
_BYTE_COUNTER_LIMIT = 255


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    partitions: int | None = None,
    output: str = "near",
) -> DataFrame:
    """Add each document's fingerprint and connected component, linking fingerprints within ``max_distance`` bits.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, after
    lowercasing A-Z. A text with fewer than ``shingle_words`` words is a single shingle. Fingerprints are
    deduplicated before the search. ``partitions`` tunes search performance and never affects the result.

    ``output`` contains ``fingerprint`` (signed), ``component_id`` (the group's smallest ID) and ``is_first``,
    which is true for one document per group: the one with the smallest ID, with ties broken by the
    smallest text hash. Null IDs sort last; a group with only null IDs has a null ``component_id``.
    Null, empty and blank texts have fingerprint 0 and are matched as usual. Duplicate rows get the same result.
    """
    return attach(
        docs,
        store(
            _assign_groups(docs, shingle_words, max_distance, partitions).drop("copies")
        ),
        output,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group: its first document, even if that row is duplicated.

    Only documents with rows to drop are joined back to the corpus, and only duplicate rows are ranked.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    duplicates = store(
        groups.filter("NOT is_first OR copies > 1").select(
            *DOCUMENT_KEY_EXPRS, "fingerprint", "is_first"
        )
    )
    marker_col = make_unique_column_name(docs)
    marked_docs = attach(docs, duplicates, marker_col)
    unique_docs = marked_docs.filter(F.col(marker_col).isNull()).drop(marker_col)
    if duplicates.filter("is_first").isEmpty():
        return unique_docs
    duplicated_first_docs = marked_docs.filter(F.col(marker_col).is_first)
    rows = duplicated_first_docs.select(
        F.struct("*").dropFields(marker_col).alias("row"),
        F.col(marker_col).fingerprint.alias("fingerprint"),
    )
    return unique_docs.union(
        earliest_per_key(rows, ["fingerprint"], "xxhash64(CAST(row AS string))").select(
            "row.*"
        )
    )


def _assign_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    partitions: int | None = None,
) -> DataFrame:
    """Return each document's ``fingerprint``, ``component_id``, ``is_first`` flag and row count (``copies``)."""
    fingerprint = map_texts(
        partial(fingerprints_of, shingle_words=shingle_words), "bigint", _SLICE_BYTES
    )
    row_fingerprints = select_keyed_text(docs).select(
        *DOCUMENT_KEY_EXPRS, fingerprint.alias("fingerprint")
    )
    doc_fingerprints = store(
        aggregate_by(
            row_fingerprints, *DOCUMENT_KEY_EXPRS, "fingerprint", copies="count(*)"
        )
    )
    distinct_fingerprints = store(doc_fingerprints.select("fingerprint").distinct())
    edges = store(
        find_near_pairs(
            distinct_fingerprints, max_distance, partitions or max_distance // 2 + 1
        )
    )
    components = connected_components(
        edges.mapInArrow(_contract_edges, "node bigint, root bigint")
    )
    docs_with_roots = lookup(
        doc_fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "doc_id, digest",
        "left",
    )
    sort_key = "struct(doc_id IS NULL AS anonymous, doc_id, digest)"
    members = store(extend(docs_with_roots, root="coalesce(root, fingerprint)"))
    first_docs = store(aggregate_by(members, "root", first=f"min({sort_key})"))
    return project(
        lookup(members, first_docs, ["root"], "doc_id, digest"),
        *DOCUMENT_KEY_EXPRS,
        "fingerprint",
        "copies",
        component_id="first.doc_id",
        is_first=f"{sort_key} = first",
    )


def fingerprints_of(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute the SimHash fingerprint of each text."""
    words = Words(lower_ascii(texts))
    data, word_offsets = words.spaced()
    shingle_widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - shingle_widths + 1, 0)
    shingle_starts = concat_ranges(words.offsets[:-1], shingle_counts)
    hashes = hash_spans(
        data,
        word_offsets[shingle_starts],
        word_offsets[shingle_starts + np.repeat(shingle_widths, shingle_counts)] - 1,
        _SEED,
    )
    majority_bits = (
        2 * _count_set_bits(hashes, shingle_counts) > shingle_counts[:, None]
    )
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def _count_set_bits(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Count the set bits at each position for each list of hashes, adding eight one-byte counters at a time."""
    chunk_counts = -(-lengths // _BYTE_COUNTER_LIMIT)
    chunk_starts = np.repeat(
        lengths_to_offsets(lengths)[:-1], chunk_counts
    ) + _BYTE_COUNTER_LIMIT * concat_ranges(0, chunk_counts)
    counters = np.add.reduceat(unpack_bits(hashes).view(np.uint64), chunk_starts).view(
        np.uint8
    )
    prefix_sums = np.vstack(
        [
            np.zeros((1, FINGERPRINT_BITS), np.int64),
            np.cumsum(counters, axis=0, dtype=np.int64),
        ]
    )
    return np.diff(prefix_sums[lengths_to_offsets(chunk_counts)], axis=0)


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into star graphs with the same connectivity, to reduce passes over the full graph."""
    for star_edges in fold(map(pa.table, batches), _build_star_edges, _EDGES_PER_TASK):
        yield from star_edges.to_batches()


def _build_star_edges(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [links["node"].to_numpy(), links["root"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_leaf = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})
