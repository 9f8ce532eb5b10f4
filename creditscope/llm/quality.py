"""Text quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader.

Features are words, runs of punctuation and pairs of neighbours, hashed into a
fixed number of places; a word that comes again at once (or after one other) makes the same
feature whatever the word, as repetition is a sign of its own.  A document's score is the sparse dot
product of its feature shares with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditscope.llm.tables import read_table
from creditscope.llm.words import Words, binary_column, mix, slices, words

#: Bound on the labelled documents that a model is fitted on.
TRAINING_DOCUMENTS = 8_000

PLACES = 1 << 18
_SCALE = 10.0          # shares of a document's features add up to this
_EPOCHS = 5
_RATE, _BETA, _L1, _L2 = 0.5, 1.0, 1e-4, 1e-3
_REPEAT = np.uint64(1)


class QualityModel(NamedTuple):
    weights: np.ndarray
    bias: float


def _features(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed places of all features and the offsets of each text in them."""
    h = found.hashes
    places = np.empty(2 * len(h), np.uint32)
    places[0::2] = h % np.uint64(PLACES)
    pair = h.copy()
    pair[1:] = mix(h[1:] * np.uint64(3) + h[:-1])
    for back in (1, 2):
        pair[back:][h[back:] == h[:-back]] = _REPEAT
    inner = found.first[:-1][np.diff(found.first) > 0]
    pair[inner] = mix(h[inner])
    places[1::2] = pair % np.uint64(PLACES)
    return places, 2 * found.first


def _labelled_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different places of each text with their shares."""
    for batch in batches:
        for part in slices(batch):
            places, first = _features(words(part.column("text"), "letters or marks"))
            value, share, sizes = [np.empty(0, np.int64)], [np.empty(0)], [0]
            for low, high in zip(first[:-1], first[1:]):
                place, count = np.unique(places[low:high], return_counts=True)
                value.append(place)
                share.append(_SCALE * count / max(1, high - low))
                sizes.append(len(place))
            at = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("good"), binary_column(np.concatenate(value).astype(np.uint32), at),
                 binary_column(np.concatenate(share).astype(np.float32), at)], ["doc_id", "good", "places", "shares"])


def follow_the_leader(examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = _EPOCHS) -> QualityModel:
    """Weights after ``epochs`` passes over ``(places, shares, label)`` examples, in their order.

    Keeps for every place the sum of its adjusted gradients and of their
    squares; the weight that follows is the best one for all examples so far
    under both penalties.
    """
    z, n = np.zeros(PLACES + 1), np.zeros(PLACES + 1)

    def weights(at):
        pull = np.sign(z[at]) * np.maximum(0, np.abs(z[at]) - _L1)
        return -pull / ((_BETA + np.sqrt(n[at])) / _RATE + _L2)

    for _ in range(epochs):
        for places, shares, label in examples:
            at, x = np.append(places, PLACES), np.append(shares, 1.0)
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            squares = n[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(squares) - np.sqrt(n[at])) / _RATE * w
            n[at] = squares
    final = weights(np.arange(PLACES + 1))
    return QualityModel(final[:-1].astype(np.float32), float(final[-1]))


def _fit(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("order", "ascending"), ("doc_id", "ascending")])
    examples = [(np.frombuffer(p.as_buffer(), np.uint32), np.frombuffer(s.as_buffer(), np.float32), g)
                for p, s, g in zip(rows["places"], rows["shares"], rows["good"].to_pylist())]
    model = follow_the_leader(examples)
    return pa.table({"weights": pa.array([model.weights.tobytes()]), "bias": [model.bias]})


def fit_quality(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit on ``labels.quality`` (1 good, 0 bad) of at most ``most`` documents, chosen by a hash of their ids.

    Labels that are NULL or have no document are ignored.  Without any label
    all scores are 0.5.
    """
    order = F.xxhash64("doc_id")
    chosen = (labels.filter("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.max("quality").cast("int").alias("good"))
              .orderBy(order, "doc_id").limit(most))
    examples = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                .select(F.col("doc_id").cast("long").alias("doc_id"), "text", "good")
                .mapInArrow(_labelled_features, "doc_id long, good int, places binary, shares binary"))
    fitted = (examples.withColumn("order", order).groupBy(F.lit(0).alias("all"))
              .applyInArrow(_fit, "weights binary, bias double").first())
    if fitted is None:
        return QualityModel(np.zeros(PLACES, np.float32), 0.0)
    return QualityModel(np.frombuffer(fitted.weights, np.float32), fitted.bias)


def quality_score(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """Scores from 0 to 1 of a string column."""
    places, first = _features(words(texts, "letters or marks"))
    total = np.concatenate([[0.0], np.cumsum(model.weights[places], dtype=np.float64)])[first]
    mean = np.diff(total) / np.maximum(1, np.diff(first))
    return 1 / (1 + np.exp(-np.clip(model.bias + _SCALE * mean, -35, 35)))


def score_quality(documents: DataFrame, model: QualityModel, out: str = "score",
                  keep: Sequence[str] | None = None) -> DataFrame:
    """``documents``, or their columns ``keep``, with a quality score in column ``out``.

    NULL and empty texts get the score of a text without any sign.
    """
    columns = [c for c in (documents.columns if keep is None else keep) if c != out]
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield part.select(columns).append_column(out, pa.array(quality_score(part.column("text"), shared.value)))

    schema = documents.select(*columns).schema.add(out, "double")
    return documents.select(*dict.fromkeys([*columns, "text"])).mapInArrow(run, schema)


def drop_poor(documents: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The documents that score at least ``least``; columns as they are."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield part.filter(pa.array(quality_score(part.column("text"), shared.value) >= least))

    return documents.mapInArrow(run, documents.schema)


def held_out(doc_id: str = "doc_id"):
    """A third of all ids, kept from training."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 3 == 1


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from labels outside the held-out third."""
    documents = read_table(spark, folder, "documents")
    model = fit_quality(documents, read_table(spark, folder, "labels").filter(~held_out()))
    scored = score_quality(documents, model, keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
