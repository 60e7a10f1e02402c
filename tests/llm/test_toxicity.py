"""Tests for the positive-unlabeled toxicity classifier on held-out text. All texts and insults are synthetic."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from candlehouse.llm.queries import toxicity_scores
from candlehouse.llm.toxicity import (
    drop_toxic,
    risk_gradient,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_retained_documents,
    collect_multiset,
    make_documents_df,
    generate_words,
)

INSULTS = ("grobnik", "snarfwit", "blurgh", "quaxle")


def document(doc_id):
    """Generate a (doc_id, text) row. Every tenth document contains three insults with varying suffixes."""
    rng = random.Random(doc_id)
    words = generate_words(80, doc_id)
    for position in rng.sample(range(80), 3 * (doc_id % 10 == 0)):
        words[position] = rng.choice(INSULTS) + words[position][:2]
    return doc_id, " ".join(words)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int").selectExpr(
        "*", "'clash' AS text", "0 AS key"
    )


TRAINING_DOCUMENTS = list(map(document, range(1000, 3000)))
HELD_OUT_DOCUMENTS = list(map(document, range(3000, 3500)))
# Only a third of the toxic documents are labeled positive; the rest remain unlabeled.
CONFIRMED_TOXIC_LABELS = [
    (doc_id, 1) for doc_id, _ in TRAINING_DOCUMENTS if doc_id % 30 == 0
]


def test_model_learns_from_positive_labels_only(spark, planned_as_large):
    toxic_duplicates = [(10_000 + i, TRAINING_DOCUMENTS[20][1]) for i in range(1000)]
    edge_case_labels = [
        CONFIRMED_TOXIC_LABELS[0],
        (CONFIRMED_TOXIC_LABELS[1][0], 0),
        (1001, None),
        (None, 1),
        (77_777, 1),
    ]
    labels_df = make_labels_df(
        spark,
        [
            *CONFIRMED_TOXIC_LABELS,
            *edge_case_labels,
            *((doc_id, 1) for doc_id, _ in toxic_duplicates),
        ],
    )
    training_df = make_documents_df(
        spark, [*TRAINING_DOCUMENTS, *toxic_duplicates, *EDGE_CASE_DOCUMENTS]
    )
    model = train_toxicity_model(
        training_df, labels_df, prior=0.1, sample_rows=50, shard_rows=700
    )

    documents_df = make_documents_df(spark, [*HELD_OUT_DOCUMENTS, *EDGE_CASE_DOCUMENTS])
    scores_df = score_toxicity(documents_df, model)
    expected = [
        *((doc_id, int(doc_id % 10 == 0)) for doc_id, _ in HELD_OUT_DOCUMENTS),
        *((row[0], 0) for row in EDGE_CASE_DOCUMENTS),
    ]
    assert collect_multiset(
        scores_df.where("score BETWEEN 0 AND 1"), "doc_id", "predicted"
    ) == Counter(expected)
    assert_retained_documents(
        drop_toxic(documents_df, model),
        documents_df,
        [*(row for row in HELD_OUT_DOCUMENTS if row[0] % 10), *EDGE_CASE_DOCUMENTS],
    )


@pytest.mark.parametrize(
    "labels", [[], [(900, 0)], [(-5, 1)]], ids=["none", "clean", "without text"]
)
def test_retains_all_documents_without_usable_positive_examples(spark, labels):
    documents_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    model = train_toxicity_model(documents_df, make_labels_df(spark, labels))
    assert_retained_documents(
        drop_toxic(documents_df, model), documents_df, EDGE_CASE_DOCUMENTS
    )


@pytest.mark.parametrize(
    "margins", [[1.0, -1.0, 0.5, 2.0, -1.0], [4.0, 3.0, -4.0, -3.0, -2.0]]
)
def test_non_negative_risk_gradient_matches_finite_differences(margins):
    is_positive, prior = np.arange(5) < 2, 0.3

    def compute_risks(logits):
        probs = 1 / (1 + np.exp(-logits))
        return (
            prior * (1 - probs[is_positive]).mean(),
            probs[~is_positive].mean() - prior * probs[is_positive].mean(),
        )

    def compute_objective(logits):
        positive_risk, negative_risk = compute_risks(logits)
        return positive_risk + negative_risk if negative_risk >= 0 else -negative_risk

    margins = np.array(margins)
    expected = [
        (compute_objective(margins + delta) - compute_objective(margins - delta)) / 2e-6
        for delta in 1e-6 * np.eye(5)
    ]
    assert (compute_risks(margins)[1] < 0) == (margins[0] == 4)
    assert risk_gradient(margins, is_positive, prior) == pytest.approx(
        expected, abs=1e-8
    )


def test_classification_error_is_low_on_held_out_sample(
    spark, sample_dir, sample_documents
):
    scores_pdf = toxicity_scores(spark, sample_dir).toPandas()
    expected_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
        for doc_id, _ in sample_documents
    }
    assert dict(zip(scores_pdf["doc_id"], scores_pdf["held_out"])) == expected_held_out
    labeled_pdf = scores_pdf[scores_pdf["held_out"]].merge(
        pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    )
    assert (labeled_pdf["predicted"] != labeled_pdf["toxic"]).sum() <= labeled_pdf[
        "toxic"
    ].sum() / 2
