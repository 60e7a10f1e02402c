"""End-to-end corpus pipeline tests and empty-input tests for every query. All texts and insults are synthetic."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from candlehouse.llm import queries
from candlehouse.llm.scratch import materialize, staging
from candlehouse.runtime import get_scratch_folder
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_retained_documents,
    collect_multiset,
    make_documents_df,
    generate_text,
    replace_words,
    token_ids,
)

BENCHMARK_ITEM = generate_text(30, "item")
CLEAN_DOCUMENTS = [(doc_id, generate_text(60, doc_id)) for doc_id in range(400)]
TOXIC_DOCUMENTS = [
    (doc_id, f"{generate_text(60, doc_id)} you grobnik snarfwit")
    for doc_id in range(400, 440)
]
DUPLICATE_DOCUMENTS = [
    (500, CLEAN_DOCUMENTS[0][1].replace(" ", "\n")),
    (501, CLEAN_DOCUMENTS[0][1]),
]
CONTAMINATED_DOCUMENTS = [
    (600, f"{generate_text(200, 'leak')} {replace_words(BENCHMARK_ITEM, 10, 20)}")
]
# Edge-case documents that duplicate the words of a document with a lower ID.
EDGE_CASE_DUPLICATES = [
    row for row in EDGE_CASE_DOCUMENTS if row[0] in (-4, -3, -1)
] + [EDGE_CASE_DOCUMENTS[5], EDGE_CASE_DOCUMENTS[9]]


def write_corpus(spark, corpus_dir, documents, labels, benchmark):
    tables = {
        "documents": make_documents_df(spark, documents),
        "labels": spark.createDataFrame(labels, "doc_id bigint, toxic int"),
        "benchmark": make_documents_df(spark, benchmark, "item_id"),
        "pages": make_documents_df(spark, [], "page_id").withColumnRenamed(
            "text", "url"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty-corpus"), [], [], [])


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    expected_rows = Counter(
        [
            *CLEAN_DOCUMENTS,
            *TOXIC_DOCUMENTS,
            *DUPLICATE_DOCUMENTS,
            *CONTAMINATED_DOCUMENTS,
            *EDGE_CASE_DOCUMENTS,
        ]
    )
    labels = [(doc_id, int(doc_id >= 400)) for doc_id in range(0, 440, 2)]
    corpus_dir = write_corpus(
        spark, tmp_path, list(expected_rows.elements()), labels, [(1, BENCHMARK_ITEM)]
    )
    original_df = documents_df = queries.read_corpus_table(
        spark, corpus_dir, "documents"
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), dropped_rows in zip(
        filter_stages,
        (
            TOXIC_DOCUMENTS,
            DUPLICATE_DOCUMENTS + EDGE_CASE_DUPLICATES,
            CONTAMINATED_DOCUMENTS,
        ),
        strict=True,
    ):
        documents_df, expected_rows = materialize(
            stage(spark, documents_df, corpus_dir)
        ), expected_rows - Counter(dropped_rows)
        assert_retained_documents(documents_df, original_df, expected_rows.elements())
    packed_chunks = pack(spark, documents_df, corpus_dir).collect()
    token_counts = Counter(
        (row.doc_id, token)
        for row in packed_chunks
        for token in np.frombuffer(row.token_ids, "<u4").tolist()
    )
    assert token_counts == Counter(
        (doc_id, token)
        for doc_id, text in expected_rows.elements()
        for token in token_ids(text)
    )


def test_packs_most_of_sample_corpus_without_duplicates(
    spark, sample_dir, sample_documents
):
    texts_by_id = dict(sample_documents)
    packed_texts = [
        texts_by_id[doc_id]
        for (doc_id,) in collect_multiset(
            corpus_pipeline.run(spark, sample_dir), "doc_id"
        )
    ]
    assert (
        0.7 * len(texts_by_id)
        < len(packed_texts)
        == len(set(packed_texts))
        < len(set(texts_by_id.values()))
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_groups,
        queries.packed_pieces,
        queries.token_file_index,
        queries.url_verdicts,
        queries.benchmark_contamination,
        queries.language_model_scores,
        queries.toxicity_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_staging_writes_to_scratch_directory_and_cleans_up_on_exit(spark):
    with staging(spark) as stage:
        staged_file = Path(
            stage(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )
        assert staged_file.exists()
        assert staged_file.is_relative_to(get_scratch_folder(spark))
    assert not staged_file.exists()
