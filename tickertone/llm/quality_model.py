"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal (McMahan et al., 2013)."""

import math
import string
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.frames import utf8_bytes
from tickertone.operators.groups import max_row_per_group

# Corresponds to a probability of 0.73, so an untrained model rejects no documents.
_PRIOR_LOG_ODDS = 1.0

# Number of blocks each shard's optimizer state is split into for averaging on the executors.
_STATE_BLOCKS = 64

_UPPER = string.ascii_uppercase.encode()
_LOWER = string.ascii_lowercase.encode()
_SIGNS = string.punctuation.encode()
_OTHER_LETTERS = _LOWER + bytes(range(0x80, 0x100))
_WORD_TRANSLATION_TABLE = bytes.maketrans(_UPPER + _SIGNS, _LOWER + b" " * len(_SIGNS))
_PUNCTUATION_TRANSLATION_TABLE = bytes.maketrans(
    _UPPER + b"123456789" + _OTHER_LETTERS,
    b"A" * 26 + b"0" * 9 + b" " * len(_OTHER_LETTERS),
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TrainingSettings:
    """Feature hashing and training hyperparameters.

    Training samples up to ``max_examples`` labelled documents by a seeded hash and splits them into ``shards`` tasks.
    Each of the ``mixings`` rounds trains every shard for ``passes`` epochs and then averages their optimizer states.
    """

    hash_bits: int = 20
    max_ngram: int = 2
    max_examples: int = 20_000
    shards: int = 4
    mixings: int = 3
    passes: int = 2
    alpha: float = 15.0
    beta: float = 1.0
    l1: float = 0.1
    l2: float = 0.001
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """One weight per hash bucket, followed by the intercept. Model size is independent of corpus size."""

    weights: np.ndarray
    settings: TrainingSettings


def train_quality_model(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> QualityModel:
    """Train a classifier on ``labels`` (``doc_id``, ``label`` 0 or 1), using only each document's full ``text``.

    Null labels and null or unmatched ids are ignored. For duplicate ids, labels are averaged and the maximum text is
    used. With no training examples, all weights are zero. Training is deterministic.
    """
    mean_labels = labels.groupBy("doc_id").agg(F.avg("label").alias("label")).dropna()
    matched_labels = mean_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).withColumn("draw", F.xxhash64(F.lit(settings.seed), "doc_id"))
    sampled_labels = F.broadcast(
        matched_labels.orderBy("draw").limit(settings.max_examples)
    )
    texts = docs.select("doc_id", utf8_bytes().alias("text")).join(
        sampled_labels, "doc_id"
    )
    sharded = max_row_per_group(texts, ["draw"], ["text"]).withColumn(
        "shard", F.pmod("draw", F.lit(settings.shards))
    )
    # Persist to avoid reshuffling between rounds. Extra partitions make it unlikely that two shards share a task.
    examples = sharded.repartition(4 * settings.shards, "shard").persist()

    state = np.zeros((2, 2**settings.hash_bits + 1), np.float32)
    try:
        for _ in range(settings.mixings):
            state = _train_and_average_shards(examples, state, settings)
    finally:
        examples.unpersist()
    return QualityModel(_compute_ftrl_weights(*state, settings), settings)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the predicted probability of label 1 for the full ``text``. Requires no shuffle.

    Null, empty and blank texts get the intercept-only score. Rows are scored independently, so duplicates and null
    ids are preserved, and empty input gives empty output. All columns are kept, but an existing ``score`` is replaced.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    settings = model.settings

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        vectors = (hash_ngrams(text, settings) for text in texts.to_pylist())
        return pa.array(
            [
                _predict_probability(weights.value[buckets] @ values)
                for buckets, values in vectors
            ],
            pa.float64(),
        )

    return docs.withColumn("score", score(utf8_bytes()))


def hash_ngrams(
    text: bytes, settings: TrainingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse feature vector: distinct hash buckets and the square roots of their relative frequencies.

    N-grams are built from lowercased words and, separately, from the pattern of capitals, digits and punctuation.
    Repeated n-grams also increment one shared bucket, so the model learns repetition regardless of which words repeat.
    """
    ngram_hashes = []
    for namespace, table in enumerate(
        (_WORD_TRANSLATION_TABLE, _PUNCTUATION_TRANSLATION_TABLE), start=1
    ):
        tokens = np.fromiter(map(zlib.crc32, text.translate(table).split()), np.uint64)
        hashes = np.full(len(tokens) + 1, namespace << 32, np.uint64)
        for offset in range(settings.max_ngram):
            hashes = (hashes[:-1] + tokens[offset:]) * _HASH_MULTIPLIER
            ngram_hashes.append(hashes)
    longest_ngrams = np.sort(ngram_hashes[settings.max_ngram - 1])
    ngram_hashes.append(
        np.zeros(np.count_nonzero(longest_ngrams[1:] == longest_ngrams[:-1]), np.uint64)
    )
    ngram_buckets = (
        np.concatenate(ngram_hashes) >> np.uint64(64 - settings.hash_bits)
    ).astype(np.int32)
    buckets, counts = np.unique(ngram_buckets, return_counts=True)
    values = np.append(np.sqrt(counts / max(len(ngram_buckets), 1)), 1).astype(
        np.float32
    )
    return np.append(buckets, np.int32(-1)), values


def _train_and_average_shards(
    examples: DataFrame, state: np.ndarray, settings: TrainingSettings
) -> np.ndarray:
    """Train each shard starting from ``state`` (sums of adjusted and squared gradients) and average the results."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        z, n = local_state = broadcast_state.value.copy()
        shard = shard.sort_by("draw")
        vectors = [hash_ngrams(text.as_py(), settings) for text in shard["text"]]
        for (buckets, values), label in (
            list(zip(vectors, shard["label"].to_pylist())) * settings.passes
        ):
            z_old, n_old = z[buckets], n[buckets]
            weights = _compute_ftrl_weights(z_old, n_old, settings)
            gradient = (_predict_probability(weights @ values) - label) * values
            n[buckets] = n_new = n_old + gradient**2
            z[buckets] = (
                z_old
                + gradient
                - (np.sqrt(n_new) - np.sqrt(n_old)) / settings.alpha * weights
            )
        blocks = [
            block.tobytes()
            for block in np.array_split(local_state.ravel(), _STATE_BLOCKS)
        ]
        return pa.table({"block": range(_STATE_BLOCKS), "state": blocks})

    def average_blocks(blocks: pa.Table) -> pa.Table:
        mean = np.mean(
            [
                np.frombuffer(block, np.float32)
                for block in sorted(blocks["state"].to_pylist())
            ],
            axis=0,
        )
        return pa.table({"block": blocks["block"][:1], "state": [mean.tobytes()]})

    shard_states = examples.groupBy("shard").applyInArrow(
        train_shard, "block long, state binary"
    )
    averaged = (
        shard_states.groupBy("block")
        .applyInArrow(average_blocks, shard_states.schema)
        .toArrow()
        .sort_by("block")
    )
    broadcast_state.destroy()
    if not averaged.num_rows:
        return state
    return np.frombuffer(b"".join(averaged["state"].to_pylist()), np.float32).reshape(
        state.shape
    )


def _compute_ftrl_weights(
    z: np.ndarray, n: np.ndarray, settings: TrainingSettings
) -> np.ndarray:
    soft_thresholded = np.copysign(np.maximum(np.abs(z) - settings.l1, 0), z)
    return -soft_thresholded / (
        (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
    )


def _predict_probability(margin: float) -> float:
    return (1 + math.tanh((_PRIOR_LOG_ODDS + float(margin)) / 2)) / 2
