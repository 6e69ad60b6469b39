"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Training uses iterative parameter mixing. In each round, every shard runs per-example updates from
the same initial state, and the resulting states are averaged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm import words
from orderloom.llm.frames import temp_column_name, stored, text_or_empty
from orderloom.llm.tasks import apply_arrow_udf, ship_library, iter_slices, values

QUALITY_THRESHOLD = 0.3

_BIAS_SLOT = 0
_REPEATED_WORD_MARKER = 1


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    ``max_examples`` caps the number of labelled ids used, and therefore the broadcast size; larger
    inputs are sampled by hash. ``alpha`` and ``beta`` control the per-coordinate learning rate.
    """

    max_examples: int = 200_000
    slots: int = 2**18
    longest_ngram: int = 2
    rounds: int = 2
    passes_per_round: int = 3
    shard_bytes: int = 8 * 2**20
    alpha: float = 10.0
    beta: float = 1.0
    l1: float = 1e-3
    l2: float = 1e-2


class _SparseVectors(NamedTuple):
    """Concatenated sparse vectors. Each begins at its offset in ``starts``, with the bias term."""

    slots: np.ndarray
    amounts: np.ndarray
    starts: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    longest_ngram: int

    def score(self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD) -> DataFrame:
        """Add ``score``, the probability that ``text`` is good, and the ``predicted`` label.

        The label is 1 if the score is at least ``threshold``. Scoring uses the full text and no
        other column; null or empty texts are scored by the bias alone. All rows are preserved,
        including duplicates, and existing columns with the output names are overwritten.
        """
        scored = docs.withColumn("score", self._score_column(docs))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def keep_good(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, with their columns unchanged."""
        score_col = temp_column_name()
        scored = docs.withColumn(score_col, self._score_column(docs))
        return scored.filter(F.col(score_col) >= threshold).drop(score_col)

    def _score_column(self, docs: DataFrame) -> Column:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_slice(texts: pa.Array) -> pa.Array:
            weights = broadcast_model.value.weights
            slots, features, starts = _vectorize(
                texts, len(weights), broadcast_model.value.longest_ngram
            )
            return pa.array(
                _sigmoid(np.add.reduceat(weights[slots] * features, starts))
            )

        return apply_arrow_udf(
            docs.sparkSession, score_slice, "double", text_or_empty().cast("binary")
        )


def fit(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on the documents whose ``doc_id`` has a ``label`` of 1 (good) or 0 in ``labels``.

    Other labels and null ids are ignored, multiple labels for an id are averaged, and documents are
    deduplicated. With no training examples, every score is 0.5. The model does not depend on row
    order or partitioning.
    """
    examples = _build_training_examples(
        docs, _sample_labels(labels, config.max_examples)
    )
    n_examples, total_bytes = examples.select(
        F.count("*"), F.sum(F.length("text") + 1)
    ).first()

    state = np.zeros((2, config.slots))
    if n_examples:
        n_shards = min(n_examples, math.ceil(total_bytes / config.shard_bytes))
        sharded = examples.withColumn("shard", F.pmod("turn", F.lit(n_shards)))
        for _ in range(config.rounds):
            state = state + _sum_shard_updates(sharded, state, config) / n_shards
    return QualityModel(_compute_weights(*state, config), config.longest_ngram)


def _sample_labels(labels: DataFrame, sample_size: int) -> DataFrame:
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    # Pre-filter by hash so the input to the sort and limit stays proportional to the sample size.
    hash_fraction = F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) / 2**40
    prefiltered = mean_labels.filter(
        hash_fraction < 2 * sample_size / max(mean_labels.count(), 1)
    )
    return prefiltered.orderBy(hash_fraction, "doc_id").limit(sample_size)


def _build_training_examples(docs: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    """Return the distinct sampled rows as (turn, text, label); ``turn`` is a hash of id and text.

    Duplicates of a row would all land in the same shard. They can be detected from the hashes
    alone, so the texts are shuffled for deduplication only when needed.
    """
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    labelled = texts.join(F.broadcast(sampled_labels), "doc_id")
    examples = stored(
        labelled.select(F.xxhash64("doc_id", "text").alias("turn"), "text", "label")
    )
    n_rows, n_distinct = examples.select(F.count("*"), F.count_distinct("turn")).first()
    return examples if n_rows == n_distinct else stored(examples.distinct())


def _sum_shard_updates(
    examples: DataFrame, state: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Run one training round on every shard and return the sum of the state updates."""
    ship_library(examples.sparkSession)
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        z, n = (
            _run_ftrl(shard.sort_by("turn"), broadcast_state.value, config)
            - broadcast_state.value
        )
        updated_slots = np.flatnonzero(z)
        return pa.table(
            {"slot": updated_slots, "z": z[updated_slots], "n": n[updated_slots]}
        )

    updates = examples.groupBy("shard").applyInArrow(
        train_shard, "slot bigint, z double, n double"
    )
    by_slot = updates.groupBy("slot").agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
    sums = stored(by_slot).toArrow()
    broadcast_state.unpersist()
    total_update = np.zeros_like(state)
    total_update[:, sums["slot"].to_numpy()] = (
        sums["z"].to_numpy(),
        sums["n"].to_numpy(),
    )
    return total_update


def _run_ftrl(shard: pa.Table, state: np.ndarray, config: TrainingConfig) -> np.ndarray:
    """Run FTRL-Proximal (McMahan et al., 2013) on one shard and return the updated state.

    ``z`` accumulates adjusted gradients and ``n`` accumulates squared gradients.
    """
    texts = shard["text"].combine_chunks()
    examples = []
    for chunk in iter_slices(texts):
        slots, features, starts = _vectorize(
            texts[chunk], config.slots, config.longest_ngram
        )
        examples += zip(np.split(slots, starts[1:]), np.split(features, starts[1:]))

    z, n = state = state.copy()
    for _ in range(config.passes_per_round):
        for (slots, features), label in zip(examples, shard["label"].to_numpy()):
            old_z, old_n = z[slots], n[slots]
            weights = _compute_weights(old_z, old_n, config)
            gradient = (_sigmoid((weights * features).sum()) - label) * features
            n[slots] = new_n = old_n + gradient**2
            z[slots] = (
                old_z + gradient - (new_n**0.5 - old_n**0.5) / config.alpha * weights
            )
    return state


def _compute_weights(
    z: np.ndarray, n: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    soft_thresholded = z - np.clip(z, -config.l1, config.l1)
    return -soft_thresholded / ((config.beta + np.sqrt(n)) / config.alpha + config.l2)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _vectorize(texts: pa.Array, n_slots: int, longest_ngram: int) -> _SparseVectors:
    """Return the L2-normalized hashed n-gram counts of each text, plus a bias term of 1.

    Case is preserved and punctuation is tokenized separately. A word that repeats the previous one
    is replaced by a marker, so repetition is learned as a shared feature rather than per word.
    """
    tokens = words.split(values(texts), words.BY_SPACE_AND_PUNCTUATION)
    text_indices = np.repeat(np.arange(len(texts)), tokens.counts)
    hashes = tokens.hashes()
    hashes[1:][
        (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
    ] = _REPEATED_WORD_MARKER

    entries = [np.arange(len(texts)) * n_slots + _BIAS_SLOT]
    for length in range(1, longest_ngram + 1):
        ngrams = words.hash_ngrams(hashes, tokens.counts, length)
        entries.append(
            ngrams.owners * n_slots + (ngrams.hashes % (n_slots - 1)).view(np.int64) + 1
        )
    flat_indices, counts = np.unique(np.concatenate(entries), return_counts=True)
    rows, slots = np.divmod(flat_indices, n_slots)
    starts = np.flatnonzero(slots == _BIAS_SLOT)
    norms = np.sqrt(np.maximum(np.add.reduceat(counts**2, starts) - 1, 1))
    features = counts / norms[rows]
    features[starts] = 1
    return _SparseVectors(slots, features, starts)
