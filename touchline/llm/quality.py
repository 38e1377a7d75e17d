"""A fastText-style document quality classifier using supervised subword embeddings.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). Words, word bigrams and
character n-grams are hashed to rows of an embedding table. A document's embeddings are mean-pooled
and fed to a softmax layer. Both layers are trained by stochastic gradient descent on a bounded
sample of labelled documents; scoring is one pass over the corpus without a shuffle.
"""

import zlib
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tasks import select_id_and_text, map_text_batches, sanitise_text
from touchline.plans.lineage import materialize

CHAR_NGRAM_SIZES = (3, 4)

# An odd multiplier for hash mixing, and the bucket reserved for bigrams that repeat the same word.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_REPEATED_WORD = 0


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training the classifier.

    The sample consists of the labelled documents with the lowest id hashes, capped at `max_documents` and
    a total of `max_text_bytes`; texts are never truncated. Small samples are trained for more than `epochs`
    passes to reach `min_steps` updates. The learning rate decays linearly to zero.
    """

    max_documents: int = 4000
    max_text_bytes: int = 32 * 2**20
    buckets: int = 2**18
    dimensions: int = 8
    epochs: int = 3
    min_steps: int = 4000
    learning_rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A trained classifier: embedding table, softmax weights and biases for labels 0 and 1, and sample size."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    examples: int

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1. Text that is null or has no words is scored from the biases alone.

        Pooling and the output layer are both linear, so one weight per bucket is broadcast instead of the full table.
        """
        bucket_weights = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        broadcast_weights = SparkSession.active().sparkContext.broadcast(bucket_weights)
        return map_text_batches(
            text,
            partial(
                _predict_probabilities,
                broadcast_weights,
                float(self.bias[1] - self.bias[0]),
            ),
            "double",
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and a quality `score` from 0 to 1 for the full text of each input row.

    The score depends only on the text, and null is treated as empty. Null and duplicate ids are
    preserved, other columns are ignored, and an empty input yields no rows.
    """
    return select_id_and_text(docs).select("doc_id", model.score("text").alias("score"))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model on the documents labelled 0 or 1 in `labels` (`doc_id`, `label`).

    Other labels, null ids and labels without a matching document are ignored. Conflicting labels are
    averaged, and duplicate examples count once. With no training examples, every score is 0.5.
    """
    texts, targets = _collect_training_sample(docs, labels, config)
    return _fit_sgd(
        [_build_feature_bag(text, config.buckets) for text in texts], targets, config
    )


def _collect_training_sample(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[list[str], list[float]]:
    targets = (
        labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("target"))
    )
    candidates = targets.join(docs.select("doc_id"), "doc_id", "left_semi").withColumn(
        "draw", F.xxhash64("doc_id")
    )
    sampled_targets = materialize(
        candidates.orderBy("draw").limit(config.max_documents)
    )
    examples = docs.select("doc_id", sanitise_text("text").alias("text")).join(
        F.broadcast(sampled_targets), "doc_id"
    )
    examples_with_size = examples.selectExpr(
        "xxhash64(draw, text) AS draw", "octet_length(text) AS size", "text", "target"
    )
    sample = materialize(
        examples_with_size.where(F.col("size") <= config.max_text_bytes).distinct()
    )
    sizes = (
        sample.select("draw", "size")
        .orderBy("draw")
        .limit(config.max_documents)
        .collect()
    )
    num_within_budget = np.searchsorted(
        np.cumsum([row.size for row in sizes]), config.max_text_bytes, side="right"
    )
    if not num_within_budget:
        return [], []
    rows = (
        sample.where(F.col("draw") <= sizes[num_within_budget - 1].draw)
        .toArrow()
        .sort_by("draw")
    )
    return rows["text"].to_pylist(), rows["target"].to_pylist()


def _fit_sgd(
    bags: list[tuple[np.ndarray, np.ndarray]],
    targets: list[float],
    config: TrainingConfig,
) -> QualityModel:
    """Minimise the cross-entropy loss with SGD, one document per step."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((config.buckets, config.dimensions), np.float32)
    output_weights = rng.normal(
        0, config.dimensions**-0.5, (config.dimensions, 2)
    ).astype(np.float32)
    bias = np.zeros(2, np.float32)
    epochs = max(config.epochs, -(-config.min_steps // len(bags))) if bags else 0
    order = [index for _ in range(epochs) for index in rng.permutation(len(bags))]
    for step, index in enumerate(order):
        lr = config.learning_rate * (1 - step / len(order))
        bucket_ids, weights = bags[index]
        vectors = embeddings.take(bucket_ids, axis=0)
        pooled = weights @ vectors
        logits = pooled @ output_weights + bias
        exp_logits = np.exp(logits - logits.max())
        error = (
            np.float32([1 - targets[index], targets[index]])
            - exp_logits / exp_logits.sum()
        )
        # Mean pooling shrinks each embedding's gradient by the text length. Rescale the update so that the
        # pooled vector moves equally far for long and short texts.
        if len(bucket_ids):
            embeddings[bucket_ids] = vectors + np.outer(
                weights / (weights @ weights), lr * (output_weights @ error)
            )
        output_weights += np.outer(pooled, lr / 10 * error)
        bias += lr / 10 * error
    return QualityModel(embeddings, output_weights, bias, len(bags))


class _Features(NamedTuple):
    """Hashed features for a batch of texts. Subword buckets are stored once per distinct word."""

    word_text: np.ndarray
    word_entry: np.ndarray
    subword_entry: np.ndarray
    subword_bucket: np.ndarray
    pair_text: np.ndarray
    pair_bucket: np.ndarray


def _extract_features(texts: pa.Array, num_buckets: int) -> _Features:
    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (
            (hashes * _HASH_MULTIPLIER >> 32) * np.uint64(num_buckets - 1) >> 32
        ).astype(np.intp) + 1

    tokens = pc.ascii_split_whitespace(texts)
    non_empty = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(non_empty).dictionary_encode()
    text_indices = pc.list_parent_indices(tokens).filter(non_empty).to_numpy()
    word_ids = words.indices.to_numpy()
    vocabulary = (
        words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
    )
    word_hashes = np.fromiter(map(zlib.crc32, vocabulary), np.uint64, len(vocabulary))
    ngram_word_ids, ngram_hashes = _hash_char_ngrams(vocabulary)

    same_text = text_indices[:-1] == text_indices[1:]
    first = word_ids[:-1][same_text]
    second = word_ids[1:][same_text]
    bigram_buckets = np.where(
        first == second,
        _REPEATED_WORD,
        to_buckets(word_hashes[first] * _HASH_MULTIPLIER + word_hashes[second]),
    )
    subword_word_ids = np.concatenate([np.arange(len(vocabulary)), ngram_word_ids])
    subword_buckets = to_buckets(np.concatenate([word_hashes, ngram_hashes]))
    return _Features(
        text_indices,
        word_ids,
        subword_word_ids,
        subword_buckets,
        text_indices[1:][same_text],
        bigram_buckets,
    )


def _hash_char_ngrams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of every character n-gram, using spaces as word boundary markers."""
    code_points = np.frombuffer(
        b" ".join([b"", *words, b""]).decode().encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    is_word_char = code_points != ord(" ")
    char_word_ids = np.cumsum(~is_word_char) - 1
    ngram_word_ids, ngram_hashes = [], []
    hashes = code_points[:-1] * _HASH_MULTIPLIER + code_points[1:]
    within_word = np.ones(len(code_points) - 1, bool)
    for size in range(3, max(CHAR_NGRAM_SIZES) + 1):
        hashes = hashes[:-1] * _HASH_MULTIPLIER + code_points[size - 1 :]
        within_word = within_word[:-1] & is_word_char[size - 2 : -1]
        if size in CHAR_NGRAM_SIZES:
            ngram_word_ids.append(char_word_ids[: len(hashes)][within_word])
            ngram_hashes.append(hashes[within_word])
    return np.concatenate(ngram_word_ids), np.concatenate(ngram_hashes)


def _build_feature_bag(text: str, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct feature buckets and their mean-pooling weights."""
    features = _extract_features(pa.array([text], pa.string()), num_buckets)
    bucket_ids, inverse = np.unique(
        np.concatenate([features.subword_bucket, features.pair_bucket]),
        return_inverse=True,
    )
    counts = np.concatenate(
        [
            np.bincount(features.word_entry)[features.subword_entry],
            np.ones(len(features.pair_bucket)),
        ]
    )
    return bucket_ids.astype(np.int32), (
        np.bincount(inverse, counts) / max(counts.sum(), 1)
    ).astype(np.float32)


def _predict_probabilities(
    leanings: Broadcast, bias: float, texts: pa.Array
) -> np.ndarray:
    weights = leanings.value
    features = _extract_features(texts, len(weights))

    def sum_by_text(
        subword_weights: np.ndarray | None, bigram_weights: np.ndarray | None
    ) -> np.ndarray:
        word_weights = np.bincount(features.subword_entry, subword_weights)[
            features.word_entry
        ]
        return np.bincount(features.word_text, word_weights, len(texts)) + np.bincount(
            features.pair_text, bigram_weights, len(texts)
        )

    logits = (
        sum_by_text(weights[features.subword_bucket], weights[features.pair_bucket])
        / np.maximum(sum_by_text(None, None), 1)
        + bias
    )
    return 0.5 + 0.5 * np.tanh(logits / 2)
