"""Tests for SimHash grouping and its Golay code against all-pairs comparisons. All texts are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from candlehouse.llm import golay, simhash
from candlehouse.llm.groups import find_connected_components
from candlehouse.llm.queries import near_duplicate_groups
from candlehouse.llm.scratch import staging
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_retained_documents,
    collect_multiset,
    make_documents_df,
    split_lowercase_words,
    component_ids_by_brute_force,
    generate_text,
    make_shingles,
    replace_words,
)

NEAR_DUPLICATES = [
    (doc_id, replace_words(generate_text(400, "original"), 7 * doc_id))
    for doc_id in range(50)
]
# Document 60 has two shingles, so the majority vote ties on every bit where their hashes differ.
DOCUMENTS = [*EDGE_CASE_DOCUMENTS, *NEAR_DUPLICATES, (60, "just four small words")]


def reference_simhash(text):
    hashes = np.array(
        [
            xxh64_intdigest(b" ".join(shingle), 42)
            for shingle in make_shingles(split_lowercase_words(text), 3)
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def groups_by_brute_force(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    component_ids = component_ids_by_brute_force(
        rows, fingerprints, lambda a, b: (a ^ b).bit_count() <= 2
    )
    return [
        (doc_id, f"{fingerprint:016x}", group_id)
        for (doc_id, _), fingerprint, group_id in zip(rows, fingerprints, component_ids)
    ]


def test_words_within_hamming_distance_two_share_a_fuzzy_hash():
    words = np.random.default_rng(0).integers(2**golay.WORD_BITS, size=3000)
    hashes = golay.fuzzy_hashes(words)
    assert set((hashes >= 0).sum(axis=1)) == {1, 6}
    assert (hashes == golay.decode(words)[:, None]).any(axis=1).all()
    for bit_a, bit_b in combinations(range(golay.WORD_BITS + 1), 2):
        neighbor_hashes = golay.fuzzy_hashes(
            words ^ (1 << bit_a | 1 << bit_b) % 2**golay.WORD_BITS
        )
        assert (
            (
                (hashes[:, :, None] == neighbor_hashes[:, None, :])
                & (neighbor_hashes[:, None, :] >= 0)
            )
            .any(axis=(1, 2))
            .all()
        )


def test_edge_case_groups_match_brute_force(spark, planned_as_large):
    expected = groups_by_brute_force(DOCUMENTS)
    assert (
        len({fingerprint for _, fingerprint, group_id in expected if group_id == 0}) > 3
    )
    assert collect_multiset(
        simhash.simhash_groups(make_documents_df(spark, DOCUMENTS))
    ) == Counter(expected)


def test_sample_corpus_groups_match_brute_force(spark, sample_dir, sample_documents):
    assert collect_multiset(near_duplicate_groups(spark, sample_dir)) == Counter(
        groups_by_brute_force(sample_documents)
    )


@pytest.mark.parametrize("distance", [1, 2, 3, 4])
def test_dense_and_sparse_fingerprint_components_match_brute_force(spark, distance):
    rng = random.Random(distance)

    def flip_random_bits(fingerprint, num_bits, positions):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    dense_cluster = {
        flip_random_bits(0, rng.randrange(1, 10), range(43, 63)) for _ in range(150)
    }
    centers = [rng.getrandbits(63) for _ in range(100)]
    fingerprints = sorted(
        {
            *dense_cluster,
            *centers,
            *(
                flip_random_bits(center, rng.randrange(1, 6), range(63))
                for center in centers
            ),
        }
    )
    component_ids = component_ids_by_brute_force(
        [(fingerprint, "") for fingerprint in fingerprints],
        fingerprints,
        lambda a, b: (a ^ b).bit_count() <= distance,
    )
    with staging(spark) as stage:
        edges_df = simhash.build_fingerprint_edges(
            spark.createDataFrame(zip(fingerprints), "node bigint"), distance, stage
        )
        actual = collect_multiset(find_connected_components(stage(edges_df)))
    assert actual == Counter(
        pair for pair in zip(fingerprints, component_ids) if pair[0] != pair[1]
    )


def test_chain_spanning_many_tasks_forms_one_component(spark, monkeypatch):
    monkeypatch.setattr("candlehouse.llm.groups.LINKS_PER_TASK", 10)
    edges_df = spark.range(40, numPartitions=4).selectExpr(
        "id AS left", "id + 1 AS right"
    )
    assert collect_multiset(find_connected_components(edges_df)) == Counter(
        (node, 0) for node in range(1, 41)
    )


def test_deduplication_retains_one_row_per_group(spark):
    groups = groups_by_brute_force(DOCUMENTS)
    documents_df = make_documents_df(spark, DOCUMENTS)
    representatives = {
        row
        for row, (doc_id, _, group_id) in zip(DOCUMENTS, groups)
        if doc_id == group_id
    }
    assert_retained_documents(
        simhash.drop_near_duplicates(documents_df), documents_df, representatives
    )


def test_rejects_unsupported_hamming_distance(spark):
    with pytest.raises(ValueError, match="bit distance"), staging(spark) as stage:
        simhash.build_fingerprint_edges(spark.range(1).toDF("node"), 5, stage)
