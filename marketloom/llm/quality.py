"""Score text quality by logistic regression on hashed word n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm import arrays
from marketloom.llm.tables import hash_share, identified_texts, prepare_workers

BUCKETS = 1 << 18
# The model learns from about so many labelled texts, chosen by a hash of their id.
TRAINING_TEXTS = 4000
# Texts scored so high or higher are good.
GOOD = 0.3
_REPEATED = np.uint64(1), np.uint64(2)


class Ngrams(NamedTuple):
    """Buckets of the n-grams of a piece and the rows they belong to, row by row."""

    row: np.ndarray
    bucket: np.ndarray


def ngrams(text: pa.Array) -> Ngrams:
    """Words and pairs of words; runs of punctuation are words too.

    A word that repeats the one before it, or the one before that, makes
    the same pair whatever the word is.
    """
    data, offsets = arrays.utf8(pc.utf8_lower(text))
    found = arrays.words(data, offsets, arrays.WORDS_AND_MARKS)
    h, row = found.hash, found.row
    pairs = np.zeros((2, len(h)), np.uint64)
    pairs[0] = h
    if len(h) > 1:
        pairs[1, 1:] = arrays.mix(h[:-1] * np.uint64(3) + h[1:])
        for back in (2, 1):
            again = np.flatnonzero((h[back:] == h[:-back]) & (row[back:] == row[:-back])) + back
            pairs[1, again] = arrays.mix(_REPEATED[back - 1])
    keep = np.ones((len(h), 2), bool)
    keep[:, 1] = np.r_[False, row[1:] == row[:-1]] if len(h) else False
    keep = keep.ravel()
    return Ngrams(np.repeat(row, 2)[keep], (pairs.T.ravel()[keep] >> np.uint64(46)).astype(np.int64))


class QualityModel(NamedTuple):
    """A weight for each bucket; the score is their mean over a text, scaled, and the bias, as a probability."""

    weights: np.ndarray
    bias: float


# Shares of n-grams are small; this brings them near one.
SCALE = 30.0


def train(examples: list[tuple[float, np.ndarray, np.ndarray]], epochs: int = 4, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1, seed: int = 3) -> QualityModel:
    """Follow the regularised leader over (label, buckets, shares of the text).

    Each weight is worked out from its summed gradients when it is needed,
    and stays 0 until they exceed ``l1``.
    """
    rng = np.random.default_rng(seed)
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        rest = z[at] - np.sign(z[at]) * np.minimum(np.abs(z[at]), np.where(at == BUCKETS, 0, l1))
        return -rest / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            label, buckets, shares = examples[i]
            at, x = np.r_[buckets, BUCKETS], np.r_[shares * SCALE, 1.0]
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    w = weights(np.arange(BUCKETS + 1))
    return QualityModel((w[:-1] * SCALE).astype(np.float32), float(w[-1]))


def _examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in arrays.pieces(batches):
        found = ngrams(piece["text"])
        buckets, shares = [], []
        for part in np.split(found.bucket, np.searchsorted(found.row, np.arange(1, piece.num_rows))):
            distinct, n = np.unique(part, return_counts=True)
            buckets.append(distinct.astype(np.int32))
            shares.append((n / max(1, len(part))).astype(np.float32))
        yield pa.RecordBatch.from_arrays([piece["quality"], pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))], ["quality", "buckets", "shares"])


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_TEXTS) -> QualityModel:
    """Learn ``quality`` (0 or 1) of a bounded sample of labelled documents, about ``rows`` of them.

    ``doc_id`` joins texts with labels and draws the sample.  Rows without a label are left
    out, null texts are empty; without any row all texts score 0.5.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    known = labels.filter("quality is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("quality"))
    drawn = known.filter(hash_share("doc_id", "quality") < rows / max(1, known.count()))
    found = identified_texts(documents).join(F.broadcast(drawn), "doc_id").select("quality", "text")
    table = found.mapInArrow(_examples, "quality double, buckets array<int>, shares array<float>").toArrow()
    columns = (table["quality"].to_pylist(), *([x.values.to_numpy() for x in table[c]] for c in ("buckets", "shares")))
    return train(list(zip(*columns, strict=True)))


def _scorer(model: QualityModel) -> Callable:
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in arrays.pieces(batches):
            found = ngrams(piece["text"])
            counts = np.maximum(np.bincount(found.row, minlength=piece.num_rows), 1)
            sums = np.bincount(found.row, model.weights[found.bucket], piece.num_rows)
            scores = 1 / (1 + np.exp(-np.clip(sums / counts + model.bias, -30, 30)))
            yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return score


def score_quality(documents: DataFrame, model: QualityModel, good: float = GOOD) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (probability of good quality) and ``predicted`` (1 from ``good`` on).

    Whole texts are scored; empty and null ones get the score of the bias alone.  Repeated
    rows are scored each; an empty table gives no rows.
    """
    prepare_workers(documents.sparkSession)
    scored = identified_texts(documents).mapInArrow(_scorer(model), "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= good).cast("int"))
