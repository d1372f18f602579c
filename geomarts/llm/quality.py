"""A document quality classifier based on learned subword embeddings.

Each word and each of its character n-grams is hashed to an embedding. A document is represented by
the mean of these embeddings, and a softmax layer predicts its class (Joulin et al., "Bag of tricks
for efficient text classification", 2017). The embeddings and output layer are trained jointly with
stochastic gradient descent (SGD).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.llm.batches import map_column, map_texts
from geomarts.llm.hashing import to_code_points, mix64, rolling_hashes
from geomarts.llm.tables import row_as_struct

MIN_QUALITY_SCORE = 0.5

# Sentinel for a word equal to the previous one. Mean pooling cannot otherwise capture such repeats.
_REPEATED_WORD = "\x00repeated"


@dataclass(frozen=True)
class SubwordFeaturizer:
    """Extracts hashed word and character n-gram features, preserving case and punctuation."""

    buckets: int = 1 << 18
    ngram_lengths: tuple[int, ...] = (2, 3, 4)

    def of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash bucket of every feature in `words`."""
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64) + 2
        code_points = to_code_points("".join(f"<{word}>" for word in words.to_pylist()))
        word_idx = np.repeat(np.arange(len(lengths)), lengths)
        starts = np.cumsum(lengths) - lengths
        char_offsets = (np.arange(len(code_points)) - starts[word_idx]).astype(
            np.uint64
        )

        feature_word_idx = [np.arange(len(lengths))]
        hashes = [np.add.reduceat(mix64(code_points + (char_offsets << 32)), starts)]
        for length in self.ngram_lengths:
            ngram_hashes = rolling_hashes(code_points, length)
            within_word = word_idx[: len(ngram_hashes)] == word_idx[length - 1 :]
            feature_word_idx.append(word_idx[: len(ngram_hashes)][within_word])
            hashes.append(ngram_hashes[within_word])
        buckets = (mix64(np.concatenate(hashes)) >> 32) * self.buckets >> 32
        return np.concatenate(feature_word_idx), buckets.astype(np.int32)

    def bag(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's distinct feature buckets and their relative frequencies."""
        words, _, word_ids = _words(pa.array([text]))
        feature_word_idx, buckets = self.of_words(words)
        counts = np.bincount(word_ids, minlength=len(words))[feature_word_idx]
        unique_buckets, inverse = np.unique(buckets[counts > 0], return_inverse=True)
        return unique_buckets, np.bincount(inverse, counts[counts > 0]) / max(
            counts.sum(), 1
        )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, plus the text index and word index of each occurrence."""
    word_lists = pc.utf8_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    non_empty = pc.not_equal(word_lists.flatten(), "")
    encoded = word_lists.flatten().filter(non_empty).dictionary_encode()
    text_idx = pc.list_parent_indices(word_lists).filter(non_empty).to_numpy()
    ids = np.array(encoded.indices)
    ids[1:][(ids[1:] == ids[:-1]) & (text_idx[1:] == text_idx[:-1])] = len(
        encoded.dictionary
    )
    sentinel = pa.array([_REPEATED_WORD], pa.large_string())
    return pa.concat_arrays([encoded.dictionary, sentinel]), text_idx, ids


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier with one embedding per hash bucket and a softmax output layer."""

    subwords: SubwordFeaturizer
    embeddings: np.ndarray
    output: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality, or 0.5 if it has no words.

        The output layer is linear, so logits are computed per distinct word and then averaged.
        """
        words, text_idx, word_ids = _words(texts)
        word_idx, buckets = self.subwords.of_words(words)

        def sum_per_text(weights: np.ndarray | None) -> np.ndarray:
            return np.bincount(
                text_idx, np.bincount(word_idx, weights)[word_ids], len(texts)
            )

        logit_sums = [
            sum_per_text(logits[buckets]) for logits in self.output @ self.embeddings.T
        ]
        return _softmax(np.array(logit_sums) / np.maximum(sum_per_text(None), 1))[1]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Up to `max_examples` labelled documents are used, untruncated."""

    max_examples: int = 4_000
    dimensions: int = 8
    steps: int = 20_000
    learning_rate: float = 1.0
    seed: int = 0
    subwords: SubwordFeaturizer = SubwordFeaturizer()

    def descend(
        self, examples: Sequence[tuple[np.ndarray, np.ndarray, int]]
    ) -> QualityModel:
        """Run SGD on (buckets, frequencies, label) examples with linear learning rate decay."""
        rng = np.random.default_rng(self.seed)
        embeddings = np.zeros((self.subwords.buckets, self.dimensions), np.float32)
        output = rng.standard_normal((2, self.dimensions), np.float32)
        sample_indices = (
            rng.integers(len(examples), size=self.steps) if examples else []
        )
        for step, sample_idx in enumerate(sample_indices):
            buckets, frequencies, label = examples[sample_idx]
            vectors = embeddings.take(buckets, axis=0)
            doc_embedding = frequencies @ vectors
            error = _softmax(output @ doc_embedding)
            error[label] -= 1
            error *= self.learning_rate * (1 - step / self.steps)
            embeddings[buckets] = vectors - np.outer(frequencies, error @ output)
            output -= np.outer(error, doc_embedding)
        return QualityModel(self.subwords, embeddings, output)


def is_held_out() -> Column:
    """Flag the third of the documents held out for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a model on the documents labelled 0 or 1 in `label_col`, using only text features.

    Samples the `training.max_examples` labelled documents with the lowest `doc_id` hashes. Feature
    extraction is distributed, while SGD runs in a single task. Ids are deduplicated by taking the
    minimum label and text. With no examples, the model scores every document 0.5.
    """
    sample_hash = F.xxhash64("doc_id", F.lit(training.seed))
    sampled_labels = (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_col).cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(sample_hash, "doc_id")
        .limit(training.max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    features = map_texts(
        "text", training.subwords.bag, "struct<buckets:array<int>,shares:array<double>>"
    )
    examples = (
        labelled_docs.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("doc_id", "label", features.alias("bag"))
        .selectExpr(
            "doc_id",
            "label",
            "bag.buckets",
            "CAST(bag.shares AS array<float>) AS shares",
        )
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = training.descend(
            [
                (
                    buckets.values.to_numpy(),
                    frequencies.values.to_numpy(),
                    label.as_py(),
                )
                for batch in batches
                for buckets, frequencies, label in zip(
                    batch["buckets"], batch["shares"], batch["label"]
                )
            ]
        )
        yield pa.record_batch(
            {"weights": [np.vstack([model.embeddings, model.output]).tobytes()]}
        )

    sorted_examples = examples.repartition(1).sortWithinPartitions("doc_id")
    weight_rows = sorted_examples.mapInArrow(fit_partition, "weights binary").collect()
    if not weight_rows:
        return training.descend([])
    weights = np.frombuffer(weight_rows[0].weights, np.float32).reshape(
        -1, training.dimensions
    )
    return QualityModel(training.subwords, weights[:-2], weights[-2:])


def _score(docs: DataFrame, model: QualityModel) -> Column:
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return map_column("text", lambda texts: model_bc.value.scores(texts), "double")


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality `score` from 0 to 1 for the full `text`. Null or blank text scores 0.5.

    Rows are scored independently, including duplicates, with no shuffle. An existing `score` column
    is overwritten and all other columns are preserved.
    """
    return docs.withColumn("score", _score(docs, model))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows whose text scores at least `min_score`, with their columns unchanged."""
    scored = docs.select(
        row_as_struct(docs).alias("row"), _score(docs, model).alias("score")
    )
    return scored.filter(F.col("score") >= min_score).select("row.*")
