"""Test power-of-two packing with a round trip through the tokenizer."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import create_documents_df, load_sample_documents
from tillhouse.llm.packing import compute_chunk_lengths, bucket_chunks, chunk_documents
from tillhouse.llm.queries import power_of_two_packing
from tillhouse.llm.tokens import WORD_TOKENIZER_FILE, Encoder


def _get_tokenizer_path(filename=WORD_TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def _ids(corpus, path):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for _, text in corpus], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]


def _split_into_chunks(token_ids, max_length):
    start = 0
    while start < len(token_ids):
        length = min(max_length, 1 << (len(token_ids) - start).bit_length() - 1)
        yield start, length, len(token_ids), token_ids[start : start + length].tobytes()
        start += length


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_chunks_cover_each_token_exactly_once_on_edge_cases(spark, odd, name):
    encoder = Encoder(
        spark, _get_tokenizer_path(name), by_word=name == WORD_TOKENIZER_FILE
    )
    chunks = (
        chunk_documents(create_documents_df(spark, odd), encoder, max_length=256)
        .drop("digest")
        .toArrow()
        .to_pylist()
    )
    encoded = zip(odd, _ids(odd, _get_tokenizer_path(name)), strict=True)
    expected = Counter(
        (doc_id, *chunk)
        for (doc_id, _), ids in encoded
        for chunk in _split_into_chunks(ids, 256)
    )
    assert Counter(tuple(chunk.values()) for chunk in chunks) == expected


def test_sequences_are_numbered_and_batched_by_length(session, odd):
    sequences = bucket_chunks(
        chunk_documents(create_documents_df(session, odd), max_length=64),
        batch_tokens=256,
    ).toArrow()
    sorted_rows = sequences.sort_by("sequence_id").to_pylist()
    assert [row["sequence_id"] for row in sorted_rows] == list(range(len(sorted_rows)))
    batches = defaultdict(list)
    for row in sorted_rows:
        assert row["length"] == 2 ** row["bucket"]
        batches[row["length"]].append(row["batch"])
    assert list(batches) == [64, 32, 16, 8, 4, 2, 1]
    assert all(
        batch_ids == [i * length // 256 for i in range(len(batch_ids))]
        for length, batch_ids in batches.items()
    )


def test_checksums_match_reference_on_sample_data(spark, sample_dir):
    corpus = load_sample_documents(sample_dir)
    actual_df = power_of_two_packing(spark, sample_dir).select(
        "doc_id", "start", "length", "doc_tokens", "ids_crc32"
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        (doc_id, start, length, n_tokens, zlib.crc32(data))
        for (doc_id, _), ids in zip(
            corpus, _ids(corpus, _get_tokenizer_path()), strict=True
        )
        for start, length, n_tokens, data in _split_into_chunks(ids, 2048)
    ]


def test_chunk_lengths_follow_binary_decomposition():
    doc_indices, lengths = compute_chunk_lengths(np.array([1, 8, 21]), 8)
    assert list(zip(doc_indices, lengths, strict=True)) == [
        (0, 1),
        (1, 8),
        (2, 8),
        (2, 8),
        (2, 4),
        (2, 1),
    ]


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        chunk_documents(create_documents_df(spark, []), max_length=1000)


def test_sequence_ids_are_independent_of_partition_count(spark, odd):
    def collect_sequences(n_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        sequences = bucket_chunks(
            chunk_documents(create_documents_df(session, odd)), batch_tokens=4096
        )
        return sequences.toArrow().sort_by("sequence_id").to_pylist()

    assert collect_sequences(2) == collect_sequences(300)
