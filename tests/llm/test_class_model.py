"""Test the class-based language model against a brute-force reference and on held-out texts."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.corpora import create_documents_df, results, load_sample_documents
from tillhouse.llm.class_model import ClassModel
from tillhouse.llm.queries import class_model_scores

_END_TOKEN = " "


def _tokenize(text):
    return [*plain.words(plain.lower(text)), _END_TOKEN]


def _compute_unigram_baseline(tokens, counts):
    denominator = counts.total() + len(counts) + 1
    return {
        "n_tokens": len(tokens),
        "n_known": sum(token in counts for token in tokens),
        "base_score": sum(
            math.log10((counts[token] + 1) / denominator) for token in tokens
        ),
    }


def test_scores_match_reference_on_edge_cases(session, odd):
    train_docs = odd[::2]
    model = ClassModel.train(
        create_documents_df(session, train_docs),
        classes=5,
        clustered_words=20,
        passes=1,
        broadcast_words=50,
    )
    vocabulary = sorted(
        {token for _, text in odd for token in _tokenize(text)} - {_END_TOKEN}
    )
    classes = dict(zip(vocabulary, model.classes_of(vocabulary), strict=True)) | {
        _END_TOKEN: 5
    }
    counts = Counter(token for _, text in train_docs for token in _tokenize(text))
    bigrams = Counter(
        (classes[a], classes[b])
        for _, text in train_docs
        for a, b in pairwise([_END_TOKEN, *_tokenize(text)])
    )
    assert model.class_bigrams.tolist() == [
        [bigrams[i, j] for j in range(6)] for i in range(6)
    ]
    transitions = model.transitions()
    assert (
        transitions.sum(axis=1) == pytest.approx(np.ones(6)) and transitions.min() > 0
    )
    class_totals = [
        0.5 + sum(n + 0.5 for word, n in counts.items() if classes[word] == i)
        for i in range(5)
    ]

    def compute_probability(prev_token, token):
        emission_prob = (
            1
            if token == _END_TOKEN
            else (counts[token] + 0.5) / class_totals[classes[token]]
        )
        return transitions[classes[prev_token], classes[token]] * emission_prob

    docs = create_documents_df(session, odd)
    for (_, text), actual in zip(odd, results(docs, model.score(docs)), strict=True):
        tokens = _tokenize(text)
        score = sum(
            math.log10(compute_probability(*pair))
            for pair in pairwise([_END_TOKEN, *tokens])
        )
        expected_scores = {"score": score, "perplexity": 10 ** (-score / len(tokens))}
        assert actual == pytest.approx(
            _compute_unigram_baseline(tokens, counts) | expected_scores
        )


def test_exchange_clustering_recovers_parts_of_speech(spark):
    rng = random.Random(8)
    word_classes = [
        ["the", "a", "my"],
        ["cat", "dog", "hen", "owl"],
        ["sees", "likes", "fears"],
    ]
    texts = [
        " ".join(rng.choice(word_classes[class_id]) for class_id in (0, 1, 2, 0, 1))
        for _ in range(300)
    ]
    model = ClassModel.train(
        create_documents_df(spark, list(enumerate(texts))), classes=3
    )
    assert sorted(sorted(set(model.classes_of(words))) for words in word_classes) == [
        [0],
        [1],
        [2],
    ]


def test_outperforms_unigram_baseline_on_held_out_texts(spark, sample_dir):
    corpus = load_sample_documents(sample_dir)
    scored_rows = (
        class_model_scores(spark, sample_dir).toArrow().sort_by("doc_id").to_pylist()
    )
    tokenized_rows = [
        (_tokenize(text), row)
        for (_, text), row in zip(corpus, scored_rows, strict=True)
    ]
    counts = Counter(
        token
        for tokens, row in tokenized_rows
        if not row["held_out"]
        for token in tokens
    )
    for tokens, row in tokenized_rows:
        expected = _compute_unigram_baseline(tokens, counts) | {
            "train_tokens": counts.total()
        }
        assert {name: row[name] for name in expected} == pytest.approx(expected)
    held_out = [row for row in scored_rows if row["held_out"]]
    assert 0.1 < len(held_out) / len(scored_rows) < 0.2
    assert sum(row["score"] > row["base_score"] for row in held_out) > 0.9 * len(
        held_out
    )
