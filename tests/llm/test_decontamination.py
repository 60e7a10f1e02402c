"""Tests for spaced-seed decontamination against a brute-force window comparison. All texts are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pyarrow.parquet as pq
import pytest

from candlehouse.llm.decontamination import (
    MatchConfig,
    contamination_report,
    drop_contaminated,
    find_overlaps,
)
from candlehouse.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_retained_documents,
    collect_multiset,
    make_documents_df,
    generate_text,
    make_shingles,
    replace_words,
)

ITEM = generate_text(40, "item")
SHORT_ITEM = generate_text(9, "short item")
NAMELESS_ITEM = generate_text(13, "nameless item")
BENCHMARK = [
    (3, ITEM),
    (1, ITEM),
    (2, SHORT_ITEM),
    (None, NAMELESS_ITEM),
    (4, None),
    (5, ""),
    (6, "one"),
]
# Maps each contaminated document to its longest overlap: (length in words, benchmark item ID).
CONTAMINATION_CASES = {
    (1, f"{generate_text(30_000, 'filler')}\n{ITEM}"): (40, 1),
    (2, ITEM.upper().replace(" ", ",\n ")): (40, 1),
    (3, replace_words(ITEM, *range(3, 40, 7))): (40, 1),
    (4, " ".join(ITEM.split()[5:18])): (13, 1),
    (None, replace_words(SHORT_ITEM, 4)): (9, 2),
    (901, NAMELESS_ITEM): (13, None),
}
NEAR_MISSES = [
    (7, replace_words(ITEM, *range(0, 40, 4))),
    (8, replace_words(SHORT_ITEM, 2, 4)),
]
# A passage split across two adjacent rows must not match in either row.
NEAR_MISSES += [(9, " ".join(ITEM.split()[:10])), (10, " ".join(ITEM.split()[10:20]))]
CLEAN_DOCUMENTS = [*EDGE_CASE_DOCUMENTS, *NEAR_MISSES]


def overlaps_by_brute_force(doc_words, item_words, config):
    window_size = min(len(item_words), config.window)
    max_substitutions = config.substitutions * window_size // config.window
    for shift in range(-len(doc_words), len(item_words)):
        covered = [False] * len(doc_words)
        for start in range(
            max(-shift, 0),
            min(len(doc_words), len(item_words) - shift) - window_size + 1,
        ):
            if (
                sum(
                    doc_words[i] != item_words[i + shift]
                    for i in range(start, start + window_size)
                )
                <= max_substitutions
            ):
                covered[start : start + window_size] = [True] * window_size
        for is_covered, positions in groupby(
            range(len(doc_words)), covered.__getitem__
        ):
            first, *rest = positions
            if is_covered:
                yield first, first + shift, 1 + len(rest)


@pytest.mark.parametrize(
    "matching",
    [
        MatchConfig(),
        MatchConfig(window=10, substitutions=3),
        MatchConfig(substitutions=0),
    ],
)
def test_at_least_one_seed_matches_under_any_allowed_substitutions(matching):
    word_hashes = np.random.default_rng(0).integers(
        2**64, size=matching.window, dtype=np.uint64
    )
    seeds = np.array(matching.seeds(word_hashes, matching.window))[:, 0]
    for positions in combinations(range(matching.window), matching.substitutions):
        mutated_hashes = word_hashes + np.isin(np.arange(matching.window), positions)
        assert (
            np.array(matching.seeds(mutated_hashes, matching.window))[:, 0] == seeds
        ).any()


def test_overlaps_match_brute_force_on_small_vocabulary(spark, planned_as_large):
    rng = random.Random(0)
    config = MatchConfig(window=7, substitutions=2, shortest_item=5)
    documents = [
        (doc_id, " ".join(rng.choices("abcd", k=rng.randrange(60))))
        for doc_id in range(40)
    ]
    items = [(size, " ".join(rng.choices("abcd", k=size))) for size in range(5, 16)]
    expected = Counter(
        (doc_id, item_id, *overlap)
        for doc_id, text in documents
        for item_id, item in items
        for overlap in overlaps_by_brute_force(text.split(), item.split(), config)
    )
    overlaps_df = find_overlaps(
        make_documents_df(spark, documents),
        make_documents_df(spark, items, "item_id"),
        config,
    )
    assert len(expected) > 100
    assert collect_multiset(overlaps_df) == expected


def test_reports_and_drops_contaminated_documents_and_retains_edge_cases(spark):
    documents_df = make_documents_df(
        spark, [*CLEAN_DOCUMENTS, *CONTAMINATION_CASES, *CONTAMINATION_CASES]
    )
    benchmark_df = make_documents_df(spark, BENCHMARK, "item_id")
    contaminated_rows = [
        (doc_id, True, 1, *overlap)
        for (doc_id, _), overlap in CONTAMINATION_CASES.items()
    ]
    clean_rows = [(doc_id, False, 0, 0, None) for doc_id, _ in CLEAN_DOCUMENTS]
    assert collect_multiset(
        contamination_report(documents_df, benchmark_df)
    ) == Counter(clean_rows + contaminated_rows + contaminated_rows)
    assert_retained_documents(
        drop_contaminated(documents_df, benchmark_df), documents_df, CLEAN_DOCUMENTS
    )


def test_empty_benchmark_retains_all_documents(spark):
    documents_df = make_documents_df(spark, NEAR_MISSES)
    assert_retained_documents(
        drop_contaminated(documents_df, make_documents_df(spark, [], "item_id")),
        documents_df,
        NEAR_MISSES,
    )


def test_flags_all_exact_overlaps_in_sample_corpus(spark, sample_dir, sample_documents):
    def extract_ngrams(text, size):
        return set(make_shingles(re.findall(r"[^\W_]+", (text or "").casefold()), size))

    def find_overlapping_doc_ids(size):
        items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
        benchmark_ngrams = set().union(*(extract_ngrams(item, size) for item in items))
        return {
            (doc_id,)
            for doc_id, text in sample_documents
            if extract_ngrams(text, size) & benchmark_ngrams
        }

    flagged_ids = set(
        collect_multiset(
            benchmark_contamination(spark, sample_dir).filter("contaminated"), "doc_id"
        )
    )
    assert (
        set()
        < find_overlapping_doc_ids(13)
        <= flagged_ids
        <= find_overlapping_doc_ids(4)
    )
