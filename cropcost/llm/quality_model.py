"""A quality classifier: logistic regression over hashed word n-grams.

Texts become runs of letters and digits and runs of other visible characters,
with their case. Each run and each pair of neighbours is hashed to one of
``dimensions`` features; a pair of equal runs counts as "a word repeated",
whatever the word. A text's score is the sparse dot product of its feature
shares with the weights, so a text of any length costs one pass.

The weights come from follow-the-regularised-leader updates over a bounded
sample of the labelled texts (``max_examples``, drawn by a hash of the id, so
the same labels give the same model). Everything else covers all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropcost.llm import frames, textscan

MAX_EXAMPLES = 20_000
ACCEPT_FROM = 0.3
_PAIR, _REPEAT = np.uint64(0xD6E8FEB86659FD93), np.uint64(1)


@dataclass(frozen=True)
class Model:
    weights: np.ndarray
    bias: float


def features(column: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all n-grams of each text, and where each text's begin; repeats are kept."""
    texts = textscan.texts_of(column)
    words = textscan.spans(texts, textscan.WORD_OR_SYMBOL)
    single = textscan.hashes(texts, words)
    pair = textscan.mix(single[:-1] * _PAIR + single[1:])
    pair[single[:-1] == single[1:]] = _REPEAT
    last = words.first[1:-1]
    both = np.empty(2 * len(single), np.uint64)
    both[0::2] = single
    both[1:-1:2] = pair
    # The last word of a text has no neighbour and counts twice instead.
    alone = np.append(last[last > 0], len(single)) - 1 if len(single) else np.zeros(0, np.int64)
    both[2 * alone + 1] = single[alone]
    return (both & np.uint64(dimensions - 1)).astype(np.int64), 2 * words.first


def _sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_examples(
    examples: list[tuple[float, np.ndarray, np.ndarray]],
    dimensions: int,
    epochs: int = 4,
    rate: float = 0.5,
    smooth: float = 0.1,
    l1: float = 0.02,
    l2: float = 0.1,
) -> Model:
    """Follow-the-regularised-leader over (label, feature numbers, shares), one example at a time."""
    z, n = np.zeros(dimensions + 1), np.zeros(dimensions + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((smooth + np.sqrt(n[at])) / rate + l2)

    for _ in range(epochs):
        for label, at, share in examples:
            w = weights(at)
            gradient = (_sigmoid(w @ share) - label) * share
            step = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / rate
            z[at] += gradient - step * w
            n[at] += gradient**2
    w = weights(slice(None)).astype(np.float32)
    return Model(w[:-1], float(w[-1]))


def train(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = 1 << 20,
) -> Model:
    """Fit a model on documents that have a label 0 or 1.

    Rows without id or label are left out; an id labelled twice takes its
    largest label. Without any example every text scores 0.5.
    """
    sample = (
        labels.select(F.col(doc_id).alias("id"), F.col(label).cast("double").alias("label")).dropna()
        .groupBy("id").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(max_examples)
    )
    # At most max_examples rows of two numbers.
    chosen = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(sample), "id")

    def collect_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textscan.chunks(batches, "text"):
            found, first = features(batch.column("text"), dimensions)
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(found, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), lists], ["id", "label", "found"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            for y, found in zip(batch.column("label").to_pylist(), batch.column("found"), strict=True):
                at, count = np.unique(found.values.to_numpy(), return_counts=True)
                share = count / max(1.0, np.sqrt((count**2.0).sum()))
                examples.append((y, np.append(at, dimensions).astype(np.int32), np.append(share, 1.0).astype(np.float32)))
        model = fit_examples(examples, dimensions)
        at = np.flatnonzero(model.weights)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(at, dimensions)), pa.array(np.append(model.weights[at], np.float32(model.bias)))], ["at", "weight"]
        )

    id_type = chosen.schema["id"].dataType
    kinds = T.StructType([
        T.StructField("id", id_type), T.StructField("label", T.DoubleType()), T.StructField("found", T.ArrayType(T.IntegerType())),
    ])
    # One task sees the bounded sample, in the order of the ids.
    ordered = frames.map_batches(chosen, collect_features, kinds).repartition(1).sortWithinPartitions(F.xxhash64("id"), "id")
    learned = frames.map_batches(ordered, fit, "at bigint, weight float").toPandas()
    weights = np.zeros(dimensions + 1, np.float32)
    weights[learned["at"].to_numpy()] = learned["weight"].to_numpy()
    return Model(weights[:-1], float(weights[-1]))


def score_texts(column: pa.Array, model: Model) -> np.ndarray:
    """The probability of label 1 for each text; empty and null texts get that of a text without features."""
    found, first = features(column, len(model.weights))
    owner = np.repeat(np.arange(len(column)), np.diff(first))
    # The length of the count vector, from each text's features in order.
    order = np.argsort(owner * len(model.weights) + found)
    key = (owner * len(model.weights) + found)[order]
    begins = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    counts = np.diff(np.append(begins, len(key)))
    length = np.sqrt(np.bincount(owner[order[begins]], counts.astype(float) ** 2, len(column)))
    total = np.bincount(owner, model.weights[found], len(column))
    return _sigmoid(total / np.maximum(length, 1) + model.bias)


def add_score(docs: DataFrame, model: Model, into: str, text: str = "text") -> DataFrame:
    """Append each document's score from 0 to 1; all rows and columns pass through."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return frames.add_by_texts(
        docs, text, into, T.DoubleType(), lambda batch: pa.array(score_texts(batch.column(text), shared.value), pa.float64())
    )


def keep_good(docs: DataFrame, model: Model, accept_from: float = ACCEPT_FROM, text: str = "text") -> DataFrame:
    """The documents that score at least ``accept_from``, with their columns as they are."""
    into = frames.free_name(docs, "score")
    return add_score(docs, model, into, text).where(F.col(into) >= accept_from).drop(into)
