"""Text quality classifier: learned vectors of words and character runs.

A document is the average of the vectors of its hashed features: its words and
its runs of three and five bytes, with case and punctuation as written. A
softmax layer turns the average into the probability of each class. Vectors
and layer are trained together by stochastic gradient descent in numpy, on at
most ``TRAINING_ROWS`` labelled documents, taken by the hash of their id.

As the output layer is linear, scoring needs one number per feature, so the
trained model is a small table that every task holds. NULL and empty texts
have no features and get the share of good documents in training. Repeated
rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stancekit.llm import text as tx

BUCKETS = 1 << 17
DIMENSIONS = 12
EPOCHS = 8
RATE = 2.0
TRAINING_ROWS = 4000
RUN_BYTES = (3, 5)
GOOD = 0.3


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every feature of some texts, and the row each belongs to."""
    prefix = tx.prefix_hashes(data)
    starts, ends = tx.spans(tx.NON_SPACE_BYTES[data], offsets)
    found = [tx.span_hashes(prefix, starts, ends)]
    rows = [tx.rows_of(tx.row_bounds(starts, offsets))]
    row_of_byte = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    for width in RUN_BYTES:
        n = max(0, len(data) - width + 1)
        at = np.flatnonzero(row_of_byte[:n] == row_of_byte[width - 1 :])
        found.append(tx.span_hashes(prefix, at, at + width) + np.uint64(width))
        rows.append(row_of_byte[at])
    return (np.concatenate(found) >> np.uint64(40)).astype(np.int64) % BUCKETS, np.concatenate(rows)


def training_features(labelled: DataFrame) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Label, feature buckets and their shares for each (text, label) row."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_pylist()
            for lo, hi, data, offsets in tx.chunks(batch.column(0)):
                bucket, row = features(data, offsets)
                out = []
                for i in range(hi - lo):
                    ids, counts = np.unique(bucket[row == i], return_counts=True)
                    share = (counts / max(counts.sum(), 1)).astype(np.float32)
                    out.append((labels[lo + i], ids.astype(np.int32).tobytes(), share.tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.binary(), pa.binary()))],
                    ["label", "ids", "shares"])

    rows = labelled.mapInArrow(extract, "label int, ids binary, shares binary").collect()
    return sorted(((r["label"], np.frombuffer(r["ids"], np.int32), np.frombuffer(r["shares"], np.float32))
                   for r in rows), key=lambda x: (x[0], x[1].tobytes()))


def train(examples: list[tuple[int, np.ndarray, np.ndarray]], seed: int = 11) -> tuple[np.ndarray, float]:
    """Fit vectors and softmax layer; returns each feature's pull towards label 1, and the bias.

    Without examples of both classes every text scores the share of label 1 (a half without any).
    """
    labels = np.array([e[0] for e in examples])
    share = (labels.sum() + 1) / (len(labels) + 2)
    prior = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return np.zeros(BUCKETS, np.float32), prior
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = rng.uniform(-0.1, 0.1, (DIMENSIONS, 2)).astype(np.float32), np.array([0, prior], np.float32)
    steps, step = EPOCHS * len(examples), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(examples)):
            label, ids, shares = examples[i]
            rate = np.float32(RATE * (1 - step / steps))
            step += 1
            hidden = shares @ vectors[ids]
            scores = hidden @ layer + bias
            chance = np.exp(scores - scores.max())
            error = chance / chance.sum()
            error[label] -= 1
            pull = layer @ error
            layer -= rate * np.outer(hidden, error)
            bias -= np.float32(0.01) * rate * error
            vectors[ids] -= rate * np.outer(shares, pull)
    return vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0])


def fit_quality_model(labelled: DataFrame, limit: int = TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Train on at most ``limit`` rows of (doc_id, text, label); labels other than 0 and 1 are left out."""
    usable = labelled.filter(F.col("label").isin(0, 1)).select(
        tx.input_text(labelled).alias("text"), F.col("label").cast("int").alias("label"))
    return train(training_features(usable.limit(limit)))


def quality_score(model: tuple[np.ndarray, float]):
    """A column function: the probability that a text is good."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def score(text: pa.Array) -> pa.Array:
        pull, bias = shared.value
        parts = [np.zeros(0)]
        for lo, hi, data, offsets in tx.chunks(text):
            bucket, row = features(data, offsets)
            n = np.maximum(np.bincount(row, minlength=hi - lo), 1)
            parts.append(1 / (1 + np.exp(-bias - np.bincount(row, pull[bucket], hi - lo) / n)))
        return pa.array(np.concatenate(parts), pa.float64())

    return score


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """All documents with ``score`` and ``predicted``, which replace columns of those names."""
    scored = tx.with_fields(docs, F.struct(quality_score(model)(tx.input_text(docs)).alias("score")), ["score"])
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a model that never saw the labels of the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    chosen = labels.filter(~held_out & F.col("label").isin(0, 1)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    model = fit_quality_model(docs.join(F.broadcast(chosen), "doc_id"))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
