"""Build training sequences by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into chunks according to the binary representation of its token count, and each
chunk becomes one sequence. Batches are drawn from buckets of equal-length sequences, so no sequence
needs padding or crosses a document boundary.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.frames import extend, project, aggregate_by
from tillhouse.llm.arrays import lengths_to_offsets, pack, sliced
from tillhouse.llm.corpus import compute_bucket_count, select_keyed_text, lookup, store
from tillhouse.llm.tokens import Encoder

_CHUNK_SCHEMA = "doc_id bigint, digest bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
_SLICE_BYTES = 1 << 22
_CHUNKS_PER_SHARD = 100_000


def chunk_documents(
    docs_df: DataFrame,
    encoder: Encoder | None = None,
    max_length: int = 2048,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and return one row per chunk of token IDs.

    Chunks of ``max_length`` come first, then one for each set bit of the remainder, longest first. The
    columns are ``doc_id``, the text's ``digest``, ``start`` (the chunk's token offset in the document),
    ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).

    A null or empty text yields one chunk containing only ``eos_id``. Null document IDs are preserved,
    duplicate rows are each chunked separately, and other columns are dropped.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    encoder = encoder or Encoder(docs_df.sparkSession)

    def generate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, _SLICE_BYTES):
            token_ids, offsets = encoder.encode(batch["text"])
            doc_tokens = np.diff(offsets) + 1
            doc_indices, lengths = compute_chunk_lengths(doc_tokens, max_length)
            chunk_offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "digest": batch["digest"].take(doc_indices),
                    "start": chunk_offsets[:-1]
                    - lengths_to_offsets(doc_tokens)[doc_indices],
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": pack(
                        np.insert(token_ids, offsets[1:], eos_id), chunk_offsets
                    ).cast(pa.binary()),
                }
            )

    return select_keyed_text(docs_df).mapInArrow(generate_chunks, _CHUNK_SCHEMA)


def compute_chunk_lengths(
    token_counts: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's index into ``token_counts`` and its length, in chunk order."""
    powers = max_length >> np.arange(max_length.bit_length())
    chunk_counts = token_counts[:, None] // powers
    chunk_counts[:, 1:] &= 1
    doc_indices, power_indices = np.nonzero(chunk_counts)
    return np.repeat(doc_indices, chunk_counts[doc_indices, power_indices]), np.repeat(
        powers[power_indices], chunk_counts[doc_indices, power_indices]
    )


def bucket_chunks(chunks_df: DataFrame, batch_tokens: int = 1 << 19) -> DataFrame:
    """Bucket chunks by length, number them in a deterministic pseudo-random order and assign them to batches.

    ``chunks_df`` is the output of ``chunk_documents``, with or without ``ids``. Adds ``bucket`` (log2 of
    the length), ``sequence_id`` (consecutive from 0, longest sequences first) and ``batch`` (zero-based
    within the bucket). Every batch except the last in each bucket holds ``batch_tokens`` tokens.

    Each bucket is numbered in shards of bounded size, offset by the cumulative count of the preceding
    shards, so no task processes a whole bucket. Every bucket has enough shards for all shuffle
    partitions. Shards are contiguous ranges of the sort order, so numbering is independent of cluster size.
    """
    spark = chunks_df.sparkSession
    materialized_df = store(chunks_df)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(
        num_partitions,
        compute_bucket_count(spark, materialized_df.count(), _CHUNKS_PER_SHARD),
    )
    hash_expr = "xxhash64(doc_id, digest, start)"
    sharded_df = extend(
        materialized_df,
        _shard=f"shiftright({hash_expr}, {64 - (num_shards - 1).bit_length()})",
    )
    shard_sizes_df = aggregate_by(sharded_df, "length", "_shard", size="count(*)")
    shard_offsets_df = project(
        shard_sizes_df,
        "length",
        "_shard",
        _first_overall="sum(size) OVER (ORDER BY length DESC, _shard) - size",
        _first_in_bucket="sum(size) OVER (PARTITION BY length ORDER BY _shard) - size",
    )
    ranked_df = extend(
        lookup(sharded_df, store(shard_offsets_df), ["length", "_shard"], hash_expr),
        _place=f"row_number() OVER (PARTITION BY length, _shard ORDER BY {hash_expr}, doc_id, start) - 1",
    )
    return project(
        ranked_df,
        *(
            f"`{name}`"
            for name in chunks_df.columns
            if name not in ("digest", "bucket", "sequence_id", "batch")
        ),
        bucket="bit_count(length - 1)",
        sequence_id="_first_overall + _place",
        batch=f"(_first_in_bucket + _place) DIV greatest(1, {batch_tokens} DIV length)",
    )
