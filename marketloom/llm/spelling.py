"""Spelling variants of frequent words, found through a reduced alphabet."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.arrays import mix
from marketloom.llm.tables import checkpointed

# Letters are hashed to so many symbols: fewer make fewer neighbours, but more words that look alike.
SYMBOLS = 8
# Words are told from typing errors by their length and how often they occur.
SHORTEST = 6
FEWEST = 5
# A word is a variant of its neighbour if that is so many times as frequent.
DOMINANCE = 5
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# Words whose neighbourhoods are computed at once.
_BATCH = 4096


def word_counts(documents: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """``word`` and ``n``: runs of letters in whole texts, A-Z made small, that are long and frequent enough.

    Null texts have no words.  Only one row of a word leaves each task, however common it is.
    """
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    run = F.lit(f"[a-zÀ-ÿ]{{{shortest},}}")
    words = documents.select(F.explode(F.regexp_extract_all(small, run, F.lit(0))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= fewest)


def reduced_neighbours(words: list[str], symbols: int = SYMBOLS) -> tuple[np.ndarray, list[np.ndarray]]:
    """Hashes of the reduced words, and for each word those of all reduced words within one edit of it.

    Left out are neighbours that have the word in their own neighbourhood: a longer word finds the
    shorter one by deleting a symbol, and of two words with different symbols in one
    place, the one with the smaller symbol finds the other.
    """
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64) % np.uint64(symbols) + np.uint64(1)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes) - sizes
    own, around = np.zeros(len(words), np.int64), [np.zeros(0, np.int64)] * len(words)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        # Reduced words are numbers in base _BASE modulo 2**64, so that one edit is a little arithmetic.
        powers = np.cumprod(np.full(size + 1, _BASE, np.uint64)) * np.uint64(_INVERSE)
        s = letters[starts[rows, None] + np.arange(size)]
        digits = s * powers[:size]
        upto = np.cumsum(digits, axis=1, dtype=np.uint64)
        whole = upto[:, -1:] if size else np.zeros((len(rows), 1), np.uint64)
        own[rows] = mix(whole[:, 0], int(size)).view(np.int64)
        shorter = mix(upto - digits + (whole - upto) * np.uint64(_INVERSE), int(size) - 1)
        # Deleting any one of a run of equal symbols gives the same word.
        first = np.ones(s.shape, bool)
        first[:, 1:] = s[:, 1:] != s[:, :-1]
        more = np.arange(1, symbols, dtype=np.uint64)
        replaced = mix(whole[:, :, None] + more * powers[:size, None], int(size))
        greater = s[:, :, None] + more <= np.uint64(symbols)
        hashes = np.concatenate([own[rows, None].view(np.uint64), shorter, replaced.reshape(len(rows), -1)], axis=1).view(np.int64)
        kept = np.concatenate([np.ones((len(rows), 1), bool), first, greater.reshape(len(rows), -1)], axis=1)
        for row, found in zip(rows, np.split(hashes[kept], np.cumsum(kept.sum(axis=1))[:-1])):
            around[row] = found
    return own, around


def near_words(counts: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """``word``, ``near`` and ``near_n``: all pairs of words that differ by one inserted, deleted or replaced letter, both ways."""

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH):
                part = batch.slice(start, _BATCH)
                own, around = reduced_neighbours(part["word"].to_pylist(), symbols)
                ends = np.cumsum([0, *map(len, around)]).astype(np.int32)
                keys = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(around)))
                yield pa.RecordBatch.from_arrays([part["word"], part["n"], pa.array(own), keys], ["word", "n", "own", "keys"])

    known = counts.select("word", "n").mapInArrow(neighbours, "word string, n long, own long, keys array<long>")
    asked = known.select("word", "n", "own", F.explode(F.array_distinct("keys")).alias("key"))
    found = known.select(F.col("own").alias("key"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    # The words themselves are hashed in each task; their many neighbours need no sorting then.
    met = asked.join(found.hint("shuffle_hash"), "key")
    # Words of one reduced form meet twice.
    once = met.filter((F.col("key") != F.col("own")) | (F.col("word") < F.col("near")))
    pairs = once.filter(F.levenshtein("word", "near", 1) == 1)
    there, back = F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(there, back)))


def _roots(links: DataFrame, steps: int) -> DataFrame:
    """``word`` and ``root``: where the links (``word``, ``form``) end after at most ``steps``; each pass doubles the way covered."""
    roots = checkpointed(links.select("word", F.col("form").alias("root")))
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = checkpointed(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return roots


def spelling_variants(counts: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every row of ``counts`` (``word``, ``n``).

    ``form`` is the most frequent word one letter away (of equally frequent ones the first in code-point
    order), if it is ``dominance`` times as frequent as the word or more; else null.  ``root``
    is where the forms lead in the end, the word itself if it has none.  ``n_near`` counts the words
    one letter away.  Words must be distinct and not null; no words give no rows.

    Letters are hashed to a few symbols.  Each reduced word's neighbours are looked up among the
    reduced words, and the words that meet are compared letter by letter.
    """
    counts = checkpointed(counts.select("word", "n"))
    best = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best"))
    frequent = -F.col("best.col1") >= dominance * F.col("n")
    judged = counts.join(best, "word", "left").select(
        "word",
        F.when(frequent, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.col1")).alias("form_n"),
    )
    judged = checkpointed(judged)
    most, least = counts.agg(F.coalesce(F.max("n"), F.lit(1)), F.coalesce(F.min("n"), F.lit(1))).first()
    # Every step leads to a word that is ``dominance`` times as frequent.
    steps = math.floor(math.log(most / least, dominance)) + 1
    roots = _roots(judged.filter("form is not null"), steps)
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
