"""Tests for MinHash signatures and clustering against exact Jaccard similarity. All texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from candlehouse.llm import tiles
from candlehouse.llm.groups import find_connected_components
from candlehouse.llm.minhash import MinHash
from candlehouse.llm.scratch import staging
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    make_documents_df,
    component_ids_by_brute_force,
    generate_text,
    make_shingles,
    replace_words,
)


def shingle_set(text):
    return set(make_shingles(re.findall(r"[^\W_]+", (text or "").casefold()), 5))


def jaccard(left, right):
    intersection_size = len(left & right)
    return (
        intersection_size / (len(left) + len(right) - intersection_size)
        if left or right
        else 1.0
    )


def clusters_by_brute_force(rows):
    component_ids = component_ids_by_brute_force(
        rows, [shingle_set(text) for _, text in rows], lambda a, b: jaccard(a, b) >= 0.8
    )
    return Counter(zip((doc_id for doc_id, _ in rows), component_ids))


def test_signature_similarity_approximates_jaccard_similarity(spark):
    text = generate_text(600, "original")
    minhash = MinHash()
    pairs = [
        (text, replace_words(text, *range(0, 600, step)))
        for step in (1, 6, 10, 20, 50, 200)
    ]
    pairs += [
        (text, text.upper()),
        (None, ""),
        ("...", None),
        (None, "word"),
        ("two words", "words two"),
    ]
    signatures_df = spark.createDataFrame(pairs, "a string, b string").select(
        *(minhash.signature(c).alias(c) for c in "ab")
    )
    estimates = [
        similarity
        for (similarity,) in signatures_df.select(minhash.likeness("a", "b")).collect()
    ]
    assert estimates == pytest.approx(
        [jaccard(*map(shingle_set, pair)) for pair in pairs], abs=0.12
    )
    assert estimates[-5:] == [1, 1, 1, 0, 0]


def test_clustering_is_transitive_and_applies_exact_threshold(spark, planned_as_large):
    chain_rows = [
        (doc_id, replace_words(generate_text(400, "chain"), *range(0, 60 * doc_id, 10)))
        for doc_id in range(6)
    ]
    # Replacing one word in 49 gives a similarity of exactly 0.8; one in 48 falls just below it.
    borderline_rows = [
        (size + 100 * position, replace_words(generate_text(size, size), position))
        for size in (48, 49)
        for position in (20, 99)
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *chain_rows, *borderline_rows]
    expected = clusters_by_brute_force(rows)
    assert {(5, 0), (9949, 2049), (9948, 9948)} <= set(expected)
    assert (
        collect_multiset(MinHash().classes(make_documents_df(spark, rows))) == expected
    )


def test_sample_corpus_clusters_match_brute_force(spark, sample_documents):
    assert collect_multiset(
        MinHash().classes(make_documents_df(spark, sample_documents))
    ) == clusters_by_brute_force(sample_documents)


def test_group_spanning_many_tiles_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_MEMBERS", 16)
    rng = random.Random(1)
    points = [
        *(rng.randrange(10) for _ in range(60)),
        *(rng.randrange(400) for _ in range(120)),
    ]

    def build_adjacency_matrix(items):
        values = np.array(items.to_pylist(), int)
        return np.abs(values[:, None] - values) <= 3

    rows = [(node, str(point)) for node, point in enumerate(points)]
    members_df = spark.createDataFrame(rows, "node bigint, item string").selectExpr(
        "7L AS group", "*"
    )
    with staging(spark) as stage:
        actual = collect_multiset(
            find_connected_components(
                stage(
                    tiles.build_similarity_edges(
                        members_df, build_adjacency_matrix, stage
                    )
                )
            )
        )
    component_ids = component_ids_by_brute_force(
        rows, points, lambda a, b: abs(a - b) <= 3
    )
    assert actual == Counter(
        (node, parent) for node, parent in enumerate(component_ids) if node != parent
    )


def test_empty_input_returns_no_clusters(spark):
    assert MinHash().classes(make_documents_df(spark, [])).isEmpty()
