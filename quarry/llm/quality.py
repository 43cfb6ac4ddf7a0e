"""Document quality: a supervised classifier on learned subword vectors.

A text is the average of learned vectors: one for each word, each pair of
neighbouring words and each run of three to five bytes, all found by hash in
one table.  In a pair, a word that repeats its neighbour counts as "the same
again", so repetition is one feature whatever the word.  A softmax layer on
the average gives the score.  Table and layer are trained together by
stochastic gradient descent in numpy.

Training reads a bounded sample of labelled documents.  Scoring covers every
whole text: as average and layer are linear, each table row is folded into
one number beforehand, and a score is a mean of looked-up numbers.

Defined cases: a null or empty text has no features and scores by the
layer's bias; labels other than 0 and 1 are ignored, and of several labels
for one id the lowest counts; without any usable label every score is 0.5;
empty tables give no rows; other columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.hashing import mix, range_hashes, text_bytes, word_ranges
from quarry.sources.tables import read_table

BUCKET_BITS = 18
RUNS = (3, 4, 5)
#: bytes as they are (case matters for quality), white space as separators
RAW_WORDS = np.arange(256, dtype=np.uint8)
RAW_WORDS[0] = 255
RAW_WORDS[[9, 10, 11, 12, 13, 32]] = 0
PIECE = 1 << 20


def _bucket(hashes: np.ndarray, kind: int) -> np.ndarray:
    """Hash buckets of one kind of feature (kinds share the table)."""
    return ((hashes * np.uint64(2 * kind + 0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each kind of feature, the table rows of all its occurrences in a
    text column, and where those of each text start and stop."""
    data, rows = text_bytes(texts)
    start, end = word_ranges(RAW_WORDS[data], rows)
    words = range_hashes(data, start, end)
    first = np.searchsorted(start, rows)
    yield _bucket(words, 0), first[:-1], first[1:]
    again = np.where(words[1:] == words[:-1], np.uint64(1), words[:-1] * np.uint64(3) + words[1:])
    yield _bucket(mix(again), 1), first[:-1], np.maximum(first[:-1], first[1:] - 1)
    run = data.astype(np.uint64) + np.uint64(1)
    for k in range(2, RUNS[-1] + 1):
        run = run[:-1] * np.uint64(0x100000001B3) + data[k - 1 :]
        if k in RUNS:
            yield _bucket(run, k), rows[:-1], np.maximum(rows[:-1], rows[1:] - k + 1)


def _pieces(texts: pa.Array) -> Iterator[pa.Array]:
    """Slices of a text column with about ``PIECE`` bytes each."""
    size = max(1, int(len(texts) * PIECE / max(texts.nbytes, 1)))
    for at in range(0, len(texts), size):
        yield texts.slice(at, size)


def train(texts: pa.Array, labels: np.ndarray, size: int = 8, epochs: int = 5, rate: float = 0.5, seed: int = 7):
    """Fit vectors and layer; returns the number for each table row and the
    bias, of which a text's mean makes the log odds of label 1."""
    documents: list[list] = [[] for _ in range(len(texts))]
    at = 0
    for part in _pieces(texts):
        for rows, start, stop in features(part):
            for i in range(len(part)):
                documents[at + i].append(rows[start[i] : stop[i]])
        at += len(part)
        for i in range(at - len(part), at):
            found, counts = np.unique(np.concatenate(documents[i]), return_counts=True)
            documents[i] = [found, (counts / max(1, counts.sum())).astype(np.float32)]
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (1 << BUCKET_BITS, size)).astype(np.float32)
    layer, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    share = np.maximum(np.bincount(labels, minlength=2), 1)
    weight = (len(labels) / (2 * share)) ** 0.5  # part of the way to equal classes
    steps, step = epochs * len(labels), 0
    for _ in range(epochs):
        for i in rng.permutation(len(labels)):
            found, part = documents[i]
            pace = rate * (1 - step / steps)
            step += 1
            mean = part @ vectors[found]
            z = mean @ layer + bias
            p = np.exp(z - z.max())
            error = p / p.sum()
            error[labels[i]] -= 1
            error *= weight[labels[i]] * pace
            back = layer @ error
            layer -= np.outer(mean, error)
            bias -= error * 0.1
            # a document's share of the step is spread over its features
            vectors[found] -= np.outer(part * (1 / max(float(part @ part), 1e-3)) ** 0.5, back)
    return (vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0])


def score_texts(texts: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    scores = []
    for part in _pieces(texts):
        total, count = np.zeros(len(part)), np.zeros(len(part))
        for rows, start, stop in features(part):
            sums = np.concatenate([[0.0], np.cumsum(weights[rows], dtype=np.float64)])
            some = stop > start
            total[some] += sums[stop[some]] - sums[start[some]]
            count += stop - start
        scores.append(1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + bias, -50, 50))))
    return np.concatenate(scores) if scores else np.zeros(0)


class QualityModel(NamedTuple):
    """What scoring needs: a number for each table row, and the bias."""

    weights: np.ndarray
    bias: float


def fit(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 2000,
    max_chars: int = 200_000,
    max_total: int = 32_000_000,
) -> QualityModel:
    """Train on ``labels`` (doc_id and ``label``, 0 or 1) joined to
    ``documents``.  At most ``max_rows`` labelled documents are used, drawn by
    a hash of their id, none with over ``max_chars`` characters, and
    ``max_total`` characters in all: that bounds the memory of training,
    whatever the size of the corpus.  One task trains; the driver gets the
    model only."""
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.min(label).cast("int").alias("label"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = documents.select("doc_id", "text").where(F.length("text") <= max_chars)
    sample = texts.join(known, "doc_id").orderBy("doc_id", "text").limit(max_rows)
    so_far = F.sum(F.length("text")).over(Window.orderBy("doc_id", "text").rowsBetween(Window.unboundedPreceding, 0))
    sample = sample.select("text", "label", so_far.alias("total")).where(F.col("total") <= max_total)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if sum(map(len, rows)):
            found = pa.Table.from_batches(rows)
            weights, bias = train(found["text"].combine_chunks(), found["label"].to_numpy())
            yield pa.record_batch([pa.array([weights.tobytes()]), pa.array([bias])], ["weights", "bias"])

    model = sample.select("text", "label").coalesce(1).mapInArrow(learn, "weights binary, bias double").first()
    if model is None:
        return QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0)
    return QualityModel(np.frombuffer(model["weights"], np.float32), model["bias"])


def with_quality_score(documents: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """``documents`` with ``score``: how likely label 1 is, from 0 to 1."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(texts, *shared.value), pa.float64())

    return documents.withColumn("score", F.arrow_udf(score, "double")(text_column))


def held_out():
    """A fifth of all ids, kept from training for measuring the model."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def fit_documents(spark: SparkSession, data_dir: str) -> QualityModel:
    labels = read_table(spark, data_dir, "labels", "doc_id", "quality")
    return fit(read_table(spark, data_dir, "documents", "doc_id", "text"), labels.where(~held_out()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, by a model that has not seen the
    labels of the held-out fifth; from 0.3 on a document counts as good."""
    scored = with_quality_score(read_table(spark, data_dir, "documents", "doc_id", "text"), fit_documents(spark, data_dir))
    return scored.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
