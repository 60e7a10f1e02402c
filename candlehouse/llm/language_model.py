"""Train a causal self-attention model on a whole corpus, and score documents with it.

Training runs for one epoch, with documents hash-partitioned into phases of increasing size. In each phase, every task
trains its own model replica on its partition, and the replicas' updates are averaged, weighted by token count.
The first phase is small, so that all replicas share a common representation before most of the data is used.
"""

import copy
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlehouse.llm.attention import AttentionModel, ModelConfig, Trainer
from candlehouse.llm.batches import (
    Ragged,
    sum_partition_arrays,
    to_sparse_batch,
    broadcast_with_code,
    split_batches,
    sanitize_text,
)
from candlehouse.llm.documents import KEY_TYPE, document_key
from candlehouse.llm.scratch import materialize
from candlehouse.llm.subwords import ENCODING_SLICE_BYTES, SubwordEncoder
from candlehouse.llm.word_model import count_words, score_words

DEFAULT_MODEL_CONFIG = ModelConfig()

# Each phase's relative share of the documents, and its learning rate.
_TRAINING_PHASES = ((1, 0.02), (7, 0.02), (24, 0.01))
_NO_PHASE = -1
# Approximate minimum per replica, because averaging many short runs trains worse than one long run.
_TOKENS_PER_REPLICA = 1_000_000
_TRAINING_SLICE_BYTES = 4 << 20
_CONTEXT_BUCKETS = 61
_CLUSTERING_STEPS = 20


def score_documents(
    documents: DataFrame,
    is_train: Column,
    encoder: SubwordEncoder,
    config: ModelConfig = DEFAULT_MODEL_CONFIG,
) -> DataFrame:
    """Train on the rows where `is_train` is true, and score all rows. Rows where it is false or null are held out.

    Each row has `doc_id`, `held_out`, the columns of `word_model.score_words`, `score` (the model's log10 probability
    of the text's tokens plus the end token) and `n_subwords` (the number of those tokens). A null or empty text is
    scored as the end token alone. A score depends only on the text, and duplicate rows are preserved. Without training
    rows, the model stays close to uniform.
    """
    corpus = EncodedCorpus.of(documents, is_train, encoder)
    scores = corpus.score(corpus.train(config)).dropDuplicates(["key"])
    baseline = score_words(documents, count_words(documents.filter(is_train)))
    metric_cols = baseline.drop("key").columns
    return baseline.join(scores, "key").select(
        "key.doc_id", "held_out", *metric_cols, "score", "n_subwords"
    )


@dataclass(frozen=True)
class EncodedCorpus:
    """Documents as subword ids, tokenised once and stored partitioned by training phase."""

    rows: DataFrame
    encoder: SubwordEncoder

    @classmethod
    def of(
        cls, documents: DataFrame, is_train: Column, encoder: SubwordEncoder
    ) -> "EncodedCorpus":
        encoder_bc = broadcast_with_code(documents.sparkSession, encoder)

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "text", ENCODING_SLICE_BYTES):
                yield batch.drop_columns("text").append_column(
                    "ids", encoder_bc.value.encode(batch["text"]).to_binary()
                )

        phase_by_bucket = [
            phase
            for phase, (shares, _) in enumerate(_TRAINING_PHASES)
            for _ in range(shares)
        ]
        assigned_phase = F.get(
            F.lit(phase_by_bucket),
            F.pmod(F.hash(document_key()), F.lit(len(phase_by_bucket))),
        )
        phase = F.when(is_train, assigned_phase).otherwise(_NO_PHASE).alias("phase")
        texts = documents.select(document_key(), phase, sanitize_text().alias("text"))
        return cls(
            materialize(
                texts.mapInArrow(
                    encode_batches, f"key {KEY_TYPE}, phase int, ids binary"
                ),
                "phase",
            ),
            encoder,
        )

    def train(self, config: ModelConfig = DEFAULT_MODEL_CONFIG) -> AttentionModel:
        """Fit a model to the training documents."""
        context_counts = self._context_counts()
        token_classes = _cluster_tokens(context_counts, config.classes)
        model = AttentionModel.untrained(
            config, self.encoder.end_id, context_counts.sum(axis=1), token_classes
        )
        tokens_per_share = int(context_counts.sum()) // sum(
            shares for shares, _ in _TRAINING_PHASES
        )
        for phase, (shares, learning_rate) in enumerate(_TRAINING_PHASES):
            num_replicas = max(tokens_per_share * shares // _TOKENS_PER_REPLICA, 1)
            phase_docs = (
                self.rows.filter(F.col("phase") == phase)
                .select("ids")
                .coalesce(num_replicas)
            )
            _train_phase(model, phase_docs, self.encoder.dtype, learning_rate)
        return model

    def score(self, model: AttentionModel) -> DataFrame:
        """Return each document's `key`, `held_out` flag, `score` and `n_subwords`."""
        model_bc = broadcast_with_code(self.rows.sparkSession, model)
        dtype = self.encoder.dtype

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "ids"):
                ids = Ragged.from_binary(batch["ids"], dtype)
                held_out = batch["phase"].to_numpy() == _NO_PHASE
                columns = [
                    batch["key"],
                    held_out,
                    model_bc.value.log10_probabilities(ids),
                    ids.lengths,
                ]
                yield pa.record_batch(
                    columns, names=["key", "held_out", "score", "n_subwords"]
                )

        return self.rows.mapInArrow(
            score_batches,
            f"key {KEY_TYPE}, held_out boolean, score double, n_subwords bigint",
        )

    def _context_counts(self) -> np.ndarray:
        """Count training tokens by the bucket of the preceding token. The table size is bounded by the vocabulary."""
        table_size = self.encoder.size * _CONTEXT_BUCKETS
        dtype = self.encoder.dtype

        def count_contexts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(table_size, np.int64)
            for batch in split_batches(batches, "ids"):
                ids = Ragged.from_binary(batch["ids"], dtype).values.astype(np.int32)
                np.add.at(
                    counts,
                    ids * _CONTEXT_BUCKETS + np.roll(ids, 1) % _CONTEXT_BUCKETS,
                    1,
                )
            yield to_sparse_batch(counts)

        train_docs = self.rows.filter(F.col("phase") != _NO_PHASE).select("ids")
        return sum_partition_arrays(train_docs, count_contexts, table_size).reshape(
            -1, _CONTEXT_BUCKETS
        )


def _cluster_tokens(context_counts: np.ndarray, num_classes: int) -> np.ndarray:
    """Cluster tokens with similar preceding contexts, using k-means with a cross-entropy objective."""
    token_counts = context_counts.sum(axis=1)
    seen_ids = np.flatnonzero(token_counts)
    features = context_counts[seen_ids]
    centroids = context_counts[np.argsort(-token_counts, kind="stable")[:num_classes]]
    labels = np.arange(len(token_counts)) % num_classes
    for _ in range(_CLUSTERING_STEPS):
        smoothed = centroids + 0.1
        labels[seen_ids] = (
            features @ np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).T
        ).argmax(axis=1)
        centroids = np.eye(num_classes)[labels[seen_ids]].T @ features
    return labels


def _train_phase(
    model: AttentionModel, documents: DataFrame, dtype: np.dtype, learning_rate: float
) -> None:
    """Train one replica per partition, and update the model in place to their token-weighted mean."""
    model_bc = broadcast_with_code(documents.sparkSession, model)

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(copy.deepcopy(model_bc.value), learning_rate)
        num_tokens = 0
        for batch in split_batches(batches, "ids", _TRAINING_SLICE_BYTES):
            ids = Ragged.from_binary(batch["ids"], dtype)
            trainer.learn(ids)
            num_tokens += len(ids.values)
        # An extra element after the weight deltas holds the token count, the denominator of the weighted mean.
        yield to_sparse_batch(
            num_tokens
            * np.append(
                _flatten_weights(trainer.model) - _flatten_weights(model_bc.value), 1
            )
        )

    sizes = [weight.size for weight in model.weights.values()]
    sums = sum_partition_arrays(documents, train_replica, sum(sizes) + 1)
    for weight, delta in zip(
        model.weights.values(), np.split(sums / max(sums[-1], 1), np.cumsum(sizes))
    ):
        weight += delta.reshape(weight.shape)


def _flatten_weights(model: AttentionModel) -> np.ndarray:
    return np.concatenate(
        [weight.ravel() for weight in model.weights.values()], dtype=np.float64
    )
