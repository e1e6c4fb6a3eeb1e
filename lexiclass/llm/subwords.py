"""Text classification with supervised subword embeddings.

Every word and every character n-gram inside it has a learned vector, found by
hashing. A document is the average of its vectors, and a softmax layer turns
that average into class probabilities. Vectors and layer are trained together
by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

BUCKET_BITS = 18
DIMENSIONS = 8
EPOCHS = 5
LEARNING_RATE = 20.0
# A model is fitted on about this many labelled documents, chosen by hash.
TRAINING_DOCUMENTS = 3000
# The bucket of a word that repeats the one before it.
AGAIN = 0
# Bytes of a long text handled at a time, which bounds a task's memory.
BLOCK = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TextClassifier:
    """A trained network, folded into one weight per bucket and class.

    Averaging and the output layer are linear, so the output for a class is
    the average of one number per feature, plus a constant.
    """

    classes: list
    weights: np.ndarray
    bias: np.ndarray


def text_buckets(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of all features of a text: its words and their n-grams of four bytes.

    An n-gram may begin or end with the white space around its word. A word's
    hash is the sum of the hashes of the n-grams that start in it. A word that
    repeats the one before it is only that: one special feature.
    """
    data = np.frombuffer(f" {text or ''}   ".encode("utf-8", "replace"), np.uint8)
    for at in range(0, len(data) - 3, BLOCK):
        part = np.maximum(data[at:at + BLOCK + 3], 32).astype(np.uint32)
        grams = part[:-3] | part[1:-2] << 8 | part[2:-1] << 16 | part[3:] << 24
        space = part == 32
        hashes = grams.astype(np.uint64) * MIX
        starts = np.flatnonzero(space[:-4] & ~space[1:-3]) + 1
        words = np.add.reduceat(hashes ^ (hashes >> np.uint64(29)), starts) if len(starts) else hashes[:0]
        again = np.append(False, words[1:] == words[:-1])[:len(words)]
        buckets = (words * MIX >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        buckets[again] = AGAIN
        yield buckets
        within = ~(space[1:-2] | space[2:-1])
        if again.any():
            within[starts[0]:] &= np.repeat(~again, np.diff(starts, append=len(hashes)))
        yield (hashes[within] >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, doc_id: str = "doc_id",
                    text: str = "text", documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """About ``documents`` labelled texts (text, label), chosen by a hash of the id.

    Of several labels for one id the largest counts.
    """
    usable = labels.where(F.col(label).isNotNull()).select(doc_id, label)
    share = min(1.0, documents / max(usable.count(), 1))
    chosen = (usable.where(F.pmod(F.xxhash64(doc_id), F.lit(1_000_000)) < share * 1_000_000)
              .groupBy(doc_id).agg(F.max(label).alias(label)))
    return (docs.select(doc_id, text).join(F.broadcast(chosen), doc_id)
            .select(F.col(text).alias("text"), F.col(label).alias("label")))


def training_features(labelled: DataFrame) -> pa.Table:
    """Bucket ids with their shares of each document, and its label."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("label")):
                found, counts = np.unique(np.concatenate(
                    [np.array([], np.int64), *text_buckets(text.as_py())]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([found.astype(np.int32)], pa.list_(pa.int32())),
                     pa.array([(counts / max(counts.sum(), 1)).astype(np.float32)], pa.list_(pa.float32())),
                     pa.array([label.as_py()], batch.schema.field("label").type)],
                    ["buckets", "shares", "label"])

    label_type = labelled.schema["label"].dataType.simpleString()
    return labelled.select("text", "label").mapInArrow(
        features, f"buckets array<int>, shares array<float>, label {label_type}").toArrow()


def fit_classifier(labelled: DataFrame, seed: int = 7) -> TextClassifier:
    """Train on (text, label) rows, few enough for Spark's driver to hold.

    ``sample_labelled`` bounds them. Without rows the model knows no classes.
    """
    table = training_features(labelled)
    buckets, shares, labels = (table[name].combine_chunks() for name in table.column_names)
    offsets = buckets.offsets.to_numpy()
    ids, weights, labels = buckets.flatten().to_numpy(), shares.flatten().to_numpy(), labels.to_pylist()
    classes = sorted(set(labels))
    # A fixed order of the documents, whatever order Spark returned them in.
    order = sorted(range(len(labels)), key=lambda d: (
        classes.index(labels[d]), np.sort(ids[offsets[d]:offsets[d + 1]]).tobytes()))

    random = np.random.default_rng(seed)
    embeddings = random.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output = np.zeros((DIMENSIONS, len(classes)), np.float32)
    bias = np.zeros(len(classes), np.float32)
    for epoch in range(EPOCHS):
        rate = LEARNING_RATE * (1 - epoch / EPOCHS)
        for d in random.permutation(np.array(order, int)):
            own = slice(offsets[d], offsets[d + 1])
            rows, share = ids[own], weights[own]
            average = share @ embeddings[rows]
            error = np.exp(average @ output + bias - np.max(average @ output + bias))
            error /= error.sum()
            error[classes.index(labels[d])] -= 1
            step = output @ error
            output -= 0.01 * rate * np.outer(average, error)
            bias -= 0.001 * rate * error
            embeddings[rows] -= rate * share[:, None] * step
    return TextClassifier(classes, embeddings @ output, bias)


def text_scorer(model: TextClassifier):
    """A function from texts to their class probabilities, one row per text."""
    def logits(text: str | None) -> np.ndarray:
        total, features = 0.0, 0
        for buckets in text_buckets(text):
            total = total + model.weights[buckets].sum(axis=0, dtype=float)
            features += len(buckets)
        return model.bias + total / max(features, 1)

    def score(texts: list[str | None]) -> np.ndarray:
        rows = np.array([logits(text) for text in texts]).reshape(len(texts), len(model.classes))
        rows = np.exp(rows - rows.max(axis=1, initial=-np.inf, keepdims=True))
        return rows / rows.sum(axis=1, keepdims=True)

    return score


def classify(docs: DataFrame, model: TextClassifier, into: str, text: str = "text") -> DataFrame:
    """Add the class probabilities of every whole text to its row.

    The new column holds one number per class of the model, in its order. A
    null or empty text gets what the model says without any feature. A column
    that already has the name ``into`` is replaced.
    """
    kept = docs.drop(into)

    def probabilities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = text_scorer(model)
        for batch in batches:
            found = score(batch.column(text).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(found), pa.list_(pa.float64()))],
                [*batch.schema.names, into])

    return kept.mapInArrow(probabilities, StructType(
        [*kept.schema.fields, StructField(into, ArrayType(DoubleType()))]))
