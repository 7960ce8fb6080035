"""Identify languages by averaged embeddings of hashed subwords under a linear softmax."""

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

BUCKETS = 1 << 16
DIMENSIONS = 16
# The model learns from about so many labelled texts of each language, chosen by a hash of their id.
TEXTS_PER_LANGUAGE = 400
# Documents are rejected if their best language is less likely than this.
LEAST_CONFIDENCE = 0.5
UNKNOWN = "und"

_LETTERS = np.full(256, 32, np.uint32)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


class Subwords(NamedTuple):
    """Buckets of the subwords of a piece and the rows they belong to."""

    row: np.ndarray
    bucket: np.ndarray


def subwords(text: pa.Array) -> Subwords:
    """Runs of three and four bytes of the letters of each word, with the blanks around it.

    Every text must begin and end with a blank, so no run crosses into the next.
    """
    data, offsets = arrays.utf8(pc.utf8_lower(text))
    codes = _LETTERS[data]
    three = codes[:-2] | codes[1:-1] << np.uint32(8) | codes[2:] << np.uint32(16)
    four = three[:-1] | codes[3:] << np.uint32(24)
    letter = codes != 32
    at, found = [], []
    for runs, inside in ((three, letter[1:-1]), (four, letter[1:-2] & letter[2:-1])):
        place = np.flatnonzero(inside)
        at.append(place)
        found.append((runs[place] * np.uint32(2654435761)) >> np.uint32(16))
    rows = [np.searchsorted(place, offsets) for place in at]
    row = [np.repeat(np.arange(len(text)), np.diff(r)) for r in rows]
    order = np.argsort(np.concatenate(row), kind="stable")
    return Subwords(np.concatenate(row)[order], np.concatenate(found)[order].astype(np.int64))


class LanguageModel(NamedTuple):
    """Scores of each bucket for each language, and how sharp the probabilities are."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(examples: list[tuple[str, np.ndarray, np.ndarray]], epochs: int = 12, rate: float = 1.0, seed: int = 11) -> LanguageModel:
    """Stochastic gradient descent over (language, buckets, shares of the text); a tenth is kept to set the temperature."""
    rng = np.random.default_rng(seed)
    names = sorted({e[0] for e in examples})
    at = {name: i for i, name in enumerate(names)}
    embedding = rng.normal(0, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights, bias = np.zeros((DIMENSIONS, len(names)), np.float32), np.zeros(len(names), np.float32)
    order = rng.permutation(len(examples))
    kept, learned = order[: len(order) // 10], order[len(order) // 10 :]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(learned):
            name, buckets, share = examples[i]
            mean = share @ embedding[buckets]
            error = _softmax(mean @ weights + bias)
            error[at[name]] -= 1
            back = weights @ error
            weights -= step * np.outer(mean, error)
            bias -= step * 0.1 * error
            embedding[buckets] -= step * 10 * np.outer(share, back)
    scores = embedding @ weights
    if not len(kept):
        return LanguageModel(names, scores, bias, 1.0)
    logits = np.array([share @ scores[buckets] + bias for _, buckets, share in (examples[i] for i in kept)]).reshape(len(kept), len(names))
    truth = np.array([at[examples[i][0]] for i in kept], int)
    tried = np.geomspace(0.25, 8, 21)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-9).sum() for t in tried]
    return LanguageModel(names, scores, bias, float(tried[int(np.argmin(loss))]))


def _examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in arrays.pieces(batches):
        found = subwords(piece["text"])
        buckets, shares = [], []
        for part in np.split(found.bucket, np.searchsorted(found.row, np.arange(1, piece.num_rows))):
            distinct, n = np.unique(part, return_counts=True)
            buckets.append(distinct.astype(np.int32))
            shares.append((n / max(1, len(part))).astype(np.float32))
        yield pa.RecordBatch.from_arrays([piece["lang"], pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))], ["lang", "buckets", "shares"])


def _padded() -> F.Column:
    return F.concat(F.lit(" "), F.coalesce("text", F.lit("")), F.lit(" ")).alias("text")


def fit_languages(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of a bounded sample, about ``per_language`` texts of each language.

    ``doc_id`` only draws the sample.  Rows without a language or a text are left out; without any row the model knows no language.
    """
    prepare_workers(labelled.sparkSession)
    known = labelled.filter("lang is not null and text is not null").select("doc_id", "lang", "text")
    shares = known.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("share"))
    drawn = known.join(F.broadcast(shares), "lang").filter(hash_share("doc_id", "languages") < F.col("share"))
    rows = drawn.select("lang", _padded()).mapInArrow(_examples, "lang string, buckets array<int>, shares array<float>").toArrow()
    columns = (rows["lang"].to_pylist(), *([x.values.to_numpy() for x in rows[c]] for c in ("buckets", "shares")))
    return train(list(zip(*columns, strict=True)))


def _identifier(model: LanguageModel) -> Callable:
    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for piece in arrays.pieces(batches):
            found = subwords(piece["text"])
            lettered = piece["lettered"].to_numpy(zero_copy_only=False) & (len(model.languages) > 0)
            best, score = np.full(piece.num_rows, len(model.languages)), np.zeros(piece.num_rows)
            if lettered.any():
                counts = np.maximum(np.bincount(found.row, minlength=piece.num_rows), 1)
                sums = arrays.row_sums(model.scores[found.bucket], found.row, piece.num_rows)
                likely = _softmax((sums / counts[:, None] + model.bias) / model.temperature)
                best = np.where(lettered, likely.argmax(axis=1), best)
                score = np.where(lettered, likely.max(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.array(names[best], pa.string()), pa.array(score.astype(np.float64))], ["doc_id", "lang_pred", "score"])

    return identify


def identify_languages(documents: DataFrame, model: LanguageModel, least: float = LEAST_CONFIDENCE) -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred``, ``score`` (its probability) and ``rejected``.

    Whole texts are judged.  A null text and one without a letter are ``und`` with
    score 0, and so is all if the model knows no language.  Those, and texts whose score
    is below ``least``, are rejected.  Repeated rows are judged each; an empty table gives no rows.
    """
    prepare_workers(documents.sparkSession)
    texts = identified_texts(documents).select("doc_id", _padded(), F.regexp_like("text", F.lit(r"\p{L}")).alias("lettered"))
    found = texts.mapInArrow(_identifier(model), "doc_id long, lang_pred string, score double")
    return found.withColumn("rejected", F.col("score") < least)
