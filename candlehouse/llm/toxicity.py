"""Positive-unlabelled (PU) toxicity classifier, trained only on confirmed toxic documents and unlabelled text.

Training uses no negative examples. Given the class prior p (the fraction of toxic text), the negative risk is
estimated as the risk on unlabelled text minus p times the risk on toxic text, and is constrained to be non-negative.
See Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017).

The model is linear. Its features (`cues`) are words and word prefixes that are far more frequent in the toxic
examples than in the unlabelled ones. Weights are non-negative, so benign words cannot offset abusive ones. The
unlabelled corpus is partitioned into shards of bounded size, one classifier is fitted per shard, and their parameters
are averaged.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlehouse.llm.batches import (
    Ragged,
    sum_partition_arrays,
    to_sparse_batch,
    map_texts,
    broadcast_with_code,
    split_batches,
    sanitize_text,
)
from candlehouse.llm.documents import document_key
from candlehouse.llm.groups import keep_first_per_group
from candlehouse.llm.scratch import StageFn, broadcast_if_small, staging
from candlehouse.llm.words import NormalizedWords, shingle_hashes
from candlehouse.operators.lookup import join_dimension

THRESHOLD = 0.5
SAMPLE_ROWS = 50_000
SHARD_ROWS = 100_000
FALLBACK_PRIOR = 0.05

_CLUSTER_SHINGLE_WORDS = 5
_STEM_LENGTHS = range(3, 9)
# Feature selection limits: the most frequent features in toxic examples are candidates, and the top-ranked are kept.
_CANDIDATES, _CUES = 100_000, 4096
_MIN_EVIDENCE = 4
_MIN_PRECISION = 0.3
# A feature's value is the square root of its count per 300 words. Adding 100 words avoids inflating short texts.
_USUAL_WORDS, _ADDED_WORDS = 300, 100
_COUNTING_SLICE_BYTES = 1 << 20
_STEPS, _STEP_SIZE, _RIDGE = 300, 0.05, 0.01


class ToxicityModel(NamedTuple):
    """Feature hashes and weights. A text with no matching features (e.g. null or empty) is scored by the bias alone."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a score between 0 and 1 that depends only on the text. Higher means more toxic."""
        broadcast_model = broadcast_with_code(spark, self)

        def score_batch(texts: pa.Array) -> pa.Array:
            vocabulary, weights, bias = broadcast_model.value
            indices, values = _compute_feature_values(texts, vocabulary)
            return pa.array(
                _sigmoid(indices.sums(weights[indices.values] * values) + bias)
            )

        return map_texts(score_batch, text, "double")


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    sample_rows: int = SAMPLE_ROWS,
    shard_rows: int = SHARD_ROWS,
) -> ToxicityModel:
    """Train with the documents marked 1 in `labels` (`doc_id`, `toxic`) as positives and all documents as unlabelled.

    Positives are hash-sampled to at most about `sample_rows`; the unlabelled text is not sampled. Exact and near
    duplicates count once. `prior` is the fraction of toxic text. It defaults to the fraction of positive labels (the
    only use of negative labels), or to `FALLBACK_PRIOR` if there are no negative labels.

    Label rows with a null are ignored, and conflicting labels resolve to 1. Without positives, every score is 0.
    """
    texts = documents.select("doc_id", sanitize_text().alias("text"))
    with staging(documents.sparkSession) as stage:
        members, clusters = _cluster_near_duplicates(texts, labels, stage)
        count_exprs = (F.count("*"), F.count_if("toxic"), F.count_if(~F.col("toxic")))
        num_clusters, num_toxic, num_clean = clusters.agg(*count_exprs).first()
        sampled_keys = stage(
            clusters.filter(
                F.col("toxic") & (_uniform_hash("first") * num_toxic < sample_rows)
            ).select("first")
        )
        if not (num_sampled := sampled_keys.count()):
            return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)
        prior = prior or (
            num_toxic / (num_toxic + num_clean) if num_clean else FALLBACK_PRIOR
        )
        duplicates = join_dimension(
            members, stage(clusters.filter("size > 1")), ["family"], "key"
        ).filter("size > 1")
        unlabelled = keep_first_per_group(texts, duplicates)
        positives = stage(
            unlabelled.join(
                broadcast_if_small(sampled_keys),
                document_key() == F.col("first"),
                "left_semi",
            )
        )
        vocabulary = _select_features(
            positives, unlabelled, num_sampled / num_clusters, prior
        )
        shards = _vectorize_texts(unlabelled, vocabulary).repartition(
            math.ceil(num_clusters / shard_rows)
        )
        parameters = (
            _fit_shards(
                _vectorize_texts(positives, vocabulary).toArrow(),
                shards,
                len(vocabulary),
                prior,
            )
            / num_clusters
        )
        return ToxicityModel(vocabulary, parameters[:-1], float(parameters[-1]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, `score` and `predicted` label (1 if the score is at least 0.5, else 0)."""
    scored = documents.select(
        "doc_id", model.score(documents.sparkSession).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter to rows that score below 0.5, preserving all columns. Does not shuffle."""
    return documents.filter(model.score(documents.sparkSession) < THRESHOLD)


def risk_gradient(
    margins: np.ndarray, is_toxic: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the PU risk with respect to each example's margin, under the sigmoid loss.

    If the estimated risk on clean text is below zero, the model is overfitting, so the returned gradient makes a
    descent step increase that risk instead.
    """
    probabilities = _sigmoid(margins)
    toxic_weights = is_toxic * prior / is_toxic.sum()
    clean_weights = ~is_toxic / (~is_toxic).sum() - toxic_weights
    weights = (
        clean_weights - toxic_weights
        if clean_weights @ probabilities >= 0
        else -clean_weights
    )
    return weights * probabilities * (1 - probabilities)


def _cluster_near_duplicates(
    texts: DataFrame, labels: DataFrame, stage: StageFn
) -> tuple[DataFrame, DataFrame]:
    """Return the cluster assignments (`key`, `family`) and each cluster's `size`, representative key and label.

    The cluster ID (`family`) is the minimum shingle hash, which near duplicates usually share and unrelated texts
    almost never do.
    """

    def compute_minhash(batch: pa.Array) -> pa.Array:
        shingles = shingle_hashes(batch, _CLUSTER_SHINGLE_WORDS)
        min_hashes = np.full(len(batch), np.iinfo(np.int64).max)
        np.minimum.at(min_hashes, shingles.rows(), shingles.values.view(np.int64))
        return pa.array(min_hashes)

    members = stage(
        texts.select(
            document_key(), map_texts(compute_minhash, "text", "bigint").alias("family")
        )
    )
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.expr("any(toxic = 1) AS toxic"))
    )
    labelled = (
        members.groupBy("key", "family")
        .count()
        .join(doc_labels, F.col("key.doc_id") == F.col("doc_id"), "left")
    )
    representative_key = F.min_by(
        "key", F.struct(F.expr("toxic IS NOT TRUE"), "key")
    ).alias("first")
    clusters = labelled.groupBy("family").agg(
        F.sum("count").alias("size"), representative_key, F.max("toxic").alias("toxic")
    )
    return members, stage(clusters)


def _uniform_hash(column: str) -> Column:
    """Hash a column to a deterministic pseudo-random value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(column), 11) / 2**53


def _select_features(
    positives: DataFrame, unlabelled: DataFrame, positive_ratio: float, prior: float
) -> np.ndarray:
    """Select the top features by the Poisson log-likelihood ratio of their count among toxic examples."""

    def extract_distinct_features(batch: pa.Array) -> pa.Array:
        row_indices, features = _extract_features(NormalizedWords(batch))
        return _group_by_row(row_indices, features, len(batch)).distinct()[0].to_lists()

    occurrences = positives.select(
        F.explode(map_texts(extract_distinct_features, "text", "array<bigint>")).alias(
            "feature"
        )
    )
    feature_counts = occurrences.groupBy("feature").count().filter("count > 1")
    most_frequent = (
        feature_counts.orderBy(F.desc("count"), "feature").limit(_CANDIDATES).toArrow()
    )
    candidates, observed = (column.to_numpy() for column in most_frequent.columns)
    # Toxic text is a subset of the unlabelled text, so a feature's true enrichment cannot exceed 1 / prior.
    expected = np.maximum(
        _document_frequencies(unlabelled, candidates) * positive_ratio, observed * prior
    )
    enrichment = observed / expected
    log_likelihood_ratio = observed * np.log(enrichment) - observed + expected
    is_informative = (
        (enrichment > 1)
        & (enrichment * prior >= _MIN_PRECISION)
        & (log_likelihood_ratio >= _MIN_EVIDENCE)
    )
    return candidates[is_informative][
        np.argsort(-log_likelihood_ratio[is_informative], kind="stable")[:_CUES]
    ]


def _document_frequencies(texts: DataFrame, features: np.ndarray) -> np.ndarray:
    """Count the texts that contain each feature."""
    broadcast_features = broadcast_with_code(texts.sparkSession, features)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(broadcast_features.value))
        for batch in split_batches(batches, "text", _COUNTING_SLICE_BYTES):
            indices, _ = _count_features(
                NormalizedWords(batch["text"]), broadcast_features.value
            )
            counts += np.bincount(indices.values, minlength=len(counts))
        yield to_sparse_batch(counts)

    return sum_partition_arrays(texts.select("text"), count_partition, len(features))


def _vectorize_texts(texts: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Convert texts to sparse feature vectors over the vocabulary."""

    def vectorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            indices, values = _compute_feature_values(batch["text"], vocabulary)
            yield pa.record_batch(
                {
                    "cues": indices.to_lists(),
                    "values": Ragged(values, indices.offsets).to_lists(),
                }
            )

    return texts.select("text").mapInArrow(
        vectorize_partition, "cues array<bigint>, values array<double>"
    )


def _fit_shards(
    positives: pa.Table, shards: DataFrame, num_features: int, prior: float
) -> np.ndarray:
    """Fit each unlabelled partition against the positives, and sum the parameters weighted by partition size."""
    broadcast_positives = broadcast_with_code(shards.sparkSession, positives)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = pa.concat_tables(
            [
                broadcast_positives.value,
                *(
                    pa.table(batch).cast(broadcast_positives.value.schema)
                    for batch in batches
                ),
            ]
        )
        is_toxic = np.arange(len(examples)) < len(broadcast_positives.value)
        if not is_toxic.all():
            yield to_sparse_batch(
                (~is_toxic).sum()
                * _minimise_risk(examples, is_toxic, num_features, prior)
            )

    return sum_partition_arrays(shards, fit_partition, num_features + 1)


def _minimise_risk(
    examples: pa.Table, is_toxic: np.ndarray, num_features: int, prior: float
) -> np.ndarray:
    """Minimise the PU risk with full-batch Adam and non-negative weights. The last parameter is the bias."""
    indices, values = (
        Ragged.from_lists(examples[name].combine_chunks())
        for name in ("cues", "values")
    )
    row_indices = indices.rows()
    parameters = np.append(np.zeros(num_features), np.log(prior / (1 - prior)))
    first_moment = np.zeros(num_features + 1)
    second_moment = np.zeros(num_features + 1)
    for step in range(1, _STEPS + 1):
        margins = (
            np.bincount(
                row_indices, parameters[indices.values] * values.values, len(is_toxic)
            )
            + parameters[-1]
        )
        margin_gradient = risk_gradient(margins, is_toxic, prior)
        weight_gradient = np.bincount(
            indices.values, margin_gradient[row_indices] * values.values, num_features
        )
        gradient = np.append(
            weight_gradient + _RIDGE / is_toxic.sum() * parameters[:-1],
            margin_gradient.sum(),
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        parameters -= (
            _STEP_SIZE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters


def _extract_features(words: NormalizedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and word prefix."""
    groups = [words.hashes(), *map(words.beginnings, _STEM_LENGTHS)]
    return np.concatenate([group.rows() for group in groups]), np.concatenate(
        [group.values for group in groups]
    ).view("i8")


def _group_by_row(row_indices: np.ndarray, values: np.ndarray, num_rows: int) -> Ragged:
    return Ragged.from_lengths(
        values[np.argsort(row_indices, kind="stable")],
        np.bincount(row_indices, minlength=num_rows),
    )


def _count_features(
    words: NormalizedWords, vocabulary: np.ndarray
) -> tuple[Ragged, np.ndarray]:
    """Return the vocabulary indices of each text's features, and their occurrence counts."""
    row_indices, features = _extract_features(words)
    indices = (
        pc.index_in(features, value_set=pa.array(vocabulary)).fill_null(-1).to_numpy()
    )
    packed_keys, counts = np.unique(
        (row_indices << 32 | indices)[indices >= 0], return_counts=True
    )
    return (
        _group_by_row(packed_keys >> 32, packed_keys & 0xFFFFFFFF, len(words.counts)),
        counts,
    )


def _compute_feature_values(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[Ragged, np.ndarray]:
    """Return the vocabulary indices of each text's features, and their length-normalized values."""
    words = NormalizedWords(texts)
    indices, counts = _count_features(words, vocabulary)
    return indices, np.sqrt(
        counts * _USUAL_WORDS / (words.counts[indices.rows()] + _ADDED_WORDS)
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
