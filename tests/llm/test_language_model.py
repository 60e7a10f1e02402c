"""Tests for the attention model using a token-by-token reference, finite differences and held-out synthetic text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlehouse.llm.attention import AttentionModel, ModelConfig, build_context_windows
from candlehouse.llm.batches import Ragged
from candlehouse.llm.language_model import score_documents
from candlehouse.llm.queries import language_model_scores
from candlehouse.llm.word_model import count_words, score_words
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    make_documents_df,
    split_lowercase_words,
    token_ids,
)

SHAPE = ModelConfig(width=4, window=6, stride=4, classes=3)
VOCABULARY_SIZE = 7
WORD_COUNT_COLUMNS = ("n_tokens", "n_known", "train_tokens")


@pytest.fixture
def model():
    model = AttentionModel.untrained(
        SHAPE, 0, np.arange(VOCABULARY_SIZE), np.arange(VOCABULARY_SIZE) % SHAPE.classes
    )
    rng = np.random.default_rng(1)
    for weight in model.weights.values():
        weight += rng.normal(0, 0.5, weight.shape)
    return model


def make_ragged(*documents):
    return Ragged.from_lengths(np.concatenate(documents), list(map(len, documents)))


def score_token_by_token(model, ids):
    def softmax(logits):
        return np.exp(logits) / np.exp(logits).sum()

    weights = model.weights
    overlap = SHAPE.window - SHAPE.stride
    log_prob = 0
    padded_ids = [model.end_id] * (overlap + 1) + ids
    for position, token in enumerate(ids):
        stride_offset = position % SHAPE.stride
        context = weights["embedding"][
            padded_ids[position - stride_offset : position + overlap + 1]
        ]
        attention = softmax(
            context @ (context[-1] @ weights["query"])
            + weights["position"][stride_offset, : len(context)]
        )
        hidden = context[-1] + attention @ context @ weights["value"]
        class_probs = softmax(weights["output"] @ hidden + weights["bias"][:, 0])
        log_prob += (
            np.log10(class_probs[model.token_class[token]])
            + model.log10_in_class[token]
        )
    return log_prob


def word_scores_by_brute_force(rows, training_texts):
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_lowercase_words(text), None]
    )
    for doc_id, text in rows:
        tokens = [*split_lowercase_words(text), None]
        log_count_sum = math.fsum(math.log10(counts[token] + 1) for token in tokens)
        base_score = log_count_sum - len(tokens) * math.log10(
            counts.total() + len(counts) + 1
        )
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), counts.total(), round(base_score, 4)


def test_overlapping_windows_score_each_token_once():
    documents = make_ragged(
        *(np.arange(1, length + 1) + 100 * length for length in range(1, 15))
    )
    windows = build_context_windows(documents, SHAPE, filler=0)
    assert (
        windows.ids[:, -SHAPE.stride :][windows.scored].tolist()
        == documents.values.tolist()
    )
    assert all(
        set(ids // 100) <= {0, row + 1} for ids, row in zip(windows.ids, windows.rows)
    )


def test_batched_masked_attention_matches_token_by_token_scoring(model):
    documents = [
        np.random.default_rng(length).integers(VOCABULARY_SIZE, size=length).tolist()
        for length in (1, 4, 5, 23)
    ]
    expected = [score_token_by_token(model, ids) for ids in documents]
    assert model.log10_probabilities(make_ragged(*documents)) == pytest.approx(
        expected, rel=1e-4
    )


def test_next_token_probabilities_sum_to_one(model):
    prefix = [3, 1, 4, 1, 5]
    scores = model.log10_probabilities(
        make_ragged(prefix, *([*prefix, token] for token in range(VOCABULARY_SIZE)))
    )
    assert (10 ** (scores[1:] - scores[0])).sum() == pytest.approx(1, rel=1e-4)


def test_gradients_match_finite_differences(model):
    documents = make_ragged([3, 1, 4, 1, 5, 2, 6, 5, 3], [2, 6])
    windows = build_context_windows(documents, SHAPE, model.end_id)
    tokens, gradients = model.gradients(windows.ids, windows.scored)
    assert tokens.tolist() == list(range(VOCABULARY_SIZE))
    for name, weight in model.weights.items():
        for index in np.ndindex(weight.shape):
            losses = []
            for delta in (0.01, -0.02, 0.01):
                weight[index] += delta
                losses.append(
                    -model.log10_probabilities(documents).sum() * math.log(10)
                )
            assert gradients[name][index] == pytest.approx(
                (losses[0] - losses[1]) / 0.02, abs=5e-3
            )


def test_word_scores_are_exact_when_most_words_are_joined(spark, planned_as_large):
    training_rows = EDGE_CASE_DOCUMENTS[3:]
    scores_df = score_words(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS),
        count_words(make_documents_df(spark, training_rows)),
        50,
    )
    expected = word_scores_by_brute_force(
        EDGE_CASE_DOCUMENTS, [text for _, text in training_rows]
    )
    assert collect_multiset(
        scores_df, "key.doc_id", *WORD_COUNT_COLUMNS, F.round("base_score", 4)
    ) == Counter(expected)


@pytest.mark.parametrize("trains", ["doc_id > 0", "false"])
def test_edge_case_scores_are_finite_and_depend_only_on_text(spark, encoder, trains):
    rows = score_documents(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), F.expr(trains), encoder
    ).collect()
    assert Counter(
        (row.doc_id, row.held_out, row.n_subwords) for row in rows
    ) == Counter(
        (doc_id, trains == "false" or (doc_id or 0) <= 0, len(token_ids(text)))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert all(-math.inf < row.score < 0 for row in rows)
    scores = {row.doc_id: row.score for row in rows}
    assert (scores[-5], scores[-2]) == pytest.approx((scores[-4], scores[-1]), rel=1e-5)


def test_learns_word_order_without_training_on_held_out_text(spark, encoder):
    rng = random.Random(0)
    phrases = ["red fox runs", "old dog sleeps", "blue bird sings", "small fish swims"]
    texts = [" ".join(rng.choices(phrases, k=300)) for _ in range(801)]
    reversed_text = " ".join(reversed(texts[0].split()))
    rows = [*enumerate(texts), *((-i, reversed_text) for i in range(1, 801))]
    scores_df = score_documents(
        make_documents_df(spark, rows), F.expr("doc_id > 0"), encoder
    )
    reversed_row, unseen_row = (
        scores_df.filter("doc_id IN (-1, 0)").orderBy("doc_id").collect()
    )
    assert unseen_row.base_score == pytest.approx(reversed_row.base_score)
    assert 2 * unseen_row.score > unseen_row.base_score > reversed_row.score


def test_outperforms_subword_unigram_baseline_on_held_out_sample(
    spark, sample_dir, sample_documents
):
    held_out_ids = {
        doc_id
        for doc_id, _ in sample_documents
        if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    training_texts = [
        text for doc_id, text in sample_documents if doc_id not in held_out_ids
    ]
    rows = language_model_scores(spark, sample_dir).collect()
    word_scores = (
        (
            row.doc_id,
            *(row[name] for name in WORD_COUNT_COLUMNS),
            round(row.base_score, 4),
        )
        for row in rows
    )
    assert Counter(word_scores) == Counter(
        word_scores_by_brute_force(sample_documents, training_texts)
    )
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids

    counts = Counter(token for text in training_texts for token in token_ids(text))
    tokens = [
        token
        for doc_id, text in sample_documents
        if doc_id in held_out_ids
        for token in token_ids(text)
    ]
    unigram_score = sum(math.log10(counts[token] + 1) for token in tokens) - len(
        tokens
    ) * math.log10(counts.total())
    assert sum(row.score for row in rows if row.held_out) > 0.95 * unigram_score
