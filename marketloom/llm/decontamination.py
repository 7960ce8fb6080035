"""Find benchmark items in documents: sampled random-walk embeddings of windows, then exact edit distance."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm import arrays
from marketloom.llm.tables import identified_texts, prepare_workers

SIMILARITY = 0.8
# Independent random walks.  With 16, over 99 % of the items with as many edits as allowed are found.
WALKS = 16
# Steps of a walk whose words make up the key of a window, in turn for the walks.
SAMPLED_STEPS = [(0, 2, 4, 6), (0, 1, 3, 5), (0, 3, 5, 8), (0, 2, 5, 7)]
# Text of items that one pass over the documents looks for; their keys take some 50 MB.
ITEM_BYTES_PER_PASS = 1 << 20
# Words of documents that are compared with items at once.
_CELLS = 1 << 19
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 20


def allowed_edits(words: int, threshold: float) -> int:
    """How many words of an item may be inserted, deleted or replaced."""
    return int(words * (1 - threshold) + 1e-9)


def run_keys(words: np.ndarray, size: int) -> np.ndarray:
    """A key of the run of ``size`` words that begins at each word."""
    run = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for ahead in range(size if len(run) else 0):
        run = run * _FACTOR + words[ahead : ahead + len(run)]
    return arrays.mix(run, size)


def walk_keys(words: np.ndarray, walk: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the window at each word: its key, the place of the last word in it and how many words it is made of.

    A walk embeds a window as the words that it stands on at each step: after every step it stays or goes on to the next word,
    as a random function of the step and the word says.  So two texts are
    soon in step again after a word that only one of them has, and their embeddings agree in most steps.
    The key samples a few of these.
    """
    steps = SAMPLED_STEPS[walk % len(SAMPLED_STEPS)]
    moves = arrays.mix(words, walk + 1)
    end = len(words) - 1
    at, before = np.arange(len(words)), np.full(len(words), -1)
    key, places = np.zeros(len(words), np.uint64), np.zeros(len(words), np.int8)
    for step in range(steps[-1] + 1):
        if step:
            at = at + (moves >> np.uint64(step) & np.uint64(1)).astype(np.int8).take(at)
            np.minimum(at, end, out=at)
        if step in steps:
            key = key * _FACTOR + words.take(at)
            places += at != before
            before = at
    return arrays.mix(key, walk), at, places


def edits(item: np.ndarray, region: np.ndarray) -> np.ndarray:
    """The least number of words to insert, delete or replace between ``item`` and any part of ``region``.

    Both may have further dimensions in front, for many pairs at once.
    """
    places = np.arange(region.shape[-1] + 1)
    row = np.zeros((*region.shape[:-1], len(places)), np.int64)
    for n in range(item.shape[-1]):
        changed = np.minimum(row[..., 1:] + 1, row[..., :-1] + (region != item[..., n, None]))
        row[..., 0] = n + 1
        row[..., 1:] = changed
        row = np.minimum.accumulate(row - places, axis=-1) + places
    return row.min(axis=-1)


class Lookup(NamedTuple):
    """Keys in ascending order, with the item of each and the word of the item at which its window begins."""

    keys: np.ndarray
    item: np.ndarray
    offset: np.ndarray


class Items(NamedTuple):
    """Benchmark items as word hashes, and what to look up: windows by walk, and by length the items that may have no edit."""

    ids: pa.Array
    words: np.ndarray
    start: np.ndarray
    length: np.ndarray
    allowed: np.ndarray
    walks: list[Lookup]
    whole: dict[int, Lookup]


def _lookup(keys: np.ndarray, item: np.ndarray, offset: np.ndarray) -> Lookup:
    order = np.argsort(keys)
    return Lookup(keys[order], item[order].astype(np.int32), offset[order].astype(np.int32))


def prepare(ids: pa.Array, text: pa.Array, threshold: float) -> Items:
    """The items and the keys of their windows, one at every word for each walk.

    A window whose sampled steps stand on few different words says little.  It
    is left out if the item has better ones in the same walk.
    """
    found = arrays.text_words(text)
    length = np.bincount(found.row, minlength=len(text))
    start = np.cumsum(length) - length
    allowed = np.array([allowed_edits(n, threshold) for n in length.tolist()], np.int64)
    place = np.arange(len(found.row))
    walks = []
    for walk in range(WALKS):
        keys, last, places = walk_keys(found.hash, walk)
        inside = (allowed[found.row] > 0) & (last < (start + length)[found.row])
        best = np.zeros(len(text), np.int8)
        np.maximum.at(best, found.row[inside], places[inside])
        kept = np.flatnonzero(inside & (places == best[found.row]))
        walks.append(_lookup(keys[kept], found.row[kept], (place - start[found.row])[kept]))
    whole = {}
    for size in np.unique(length[(allowed == 0) & (length > 0)]).tolist():
        of_size = np.flatnonzero((allowed == 0) & (length == size))
        whole[size] = _lookup(run_keys(found.hash, size)[start[of_size]], of_size, np.zeros(len(of_size)))
    return Items(ids, found.hash, start, length, allowed, walks, whole)


def _filter(lookup: Lookup) -> np.ndarray:
    """Which first bits of a key occur, to pass over most words of documents at once."""
    seen = np.zeros(1 << _FILTER_BITS, bool)
    seen[lookup.keys >> np.uint64(64 - _FILTER_BITS)] = True
    return seen


def _met(keys: np.ndarray, lookup: Lookup, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places whose key is looked for, with the item and the word at which it would begin."""
    likely = np.flatnonzero(seen[keys >> np.uint64(64 - _FILTER_BITS)])
    low = np.searchsorted(lookup.keys, keys[likely], "left")
    n = np.searchsorted(lookup.keys, keys[likely], "right") - low
    entry = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
    place = np.repeat(likely, n)
    return place, lookup.item[entry].astype(np.int64), place - lookup.offset[entry]


def _matches(found: arrays.Words, items: Items, seen: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, item and the word at which the item would begin, for all windows that share a key with a window of an item."""
    if not len(found.row):
        return (np.zeros(0, np.int64),) * 3
    met = [_met(walk_keys(found.hash, walk)[0], lookup, seen[walk]) for walk, lookup in enumerate(items.walks) if len(lookup.keys)]
    met += [_met(run_keys(found.hash, size), lookup, known) for (size, lookup), known in zip(items.whole.items(), seen[WALKS:])]
    if not met:
        return (np.zeros(0, np.int64),) * 3
    place, item, begin = (np.concatenate(column) for column in zip(*met))
    order = np.lexsort((begin, item, found.row[place]))
    row, item, begin = found.row[place][order], item[order], begin[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (begin[1:] != begin[:-1])
    return row[new], item[new], begin[new]


def _edits_at(found: arrays.Words, cuts: np.ndarray, items: Items, row: np.ndarray, item: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Edits between each item and the passage around the word where it would begin."""
    out = np.zeros(len(row), np.int64)
    length = items.length[item]
    for n in np.unique(length).tolist():
        group = np.flatnonzero(length == n)
        spare = int(items.allowed[item[group[0]]])
        width = n + 2 * spare
        for part in np.array_split(group, -(-len(group) * width // _CELLS)):
            wanted = items.words[items.start[item[part], None] + np.arange(n)]
            at = begin[part, None] + np.arange(-spare, n + spare)
            inside = (at >= cuts[row[part], None]) & (at < cuts[row[part] + 1, None])
            # No word has the hash 0.
            out[part] = edits(wanted, np.where(inside, found.hash[np.clip(at, 0, len(found.hash) - 1)], np.uint64(0)))
    return out


def _searcher(items: Items) -> Callable:
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [_filter(lookup) for lookup in (*items.walks, *items.whole.values())]
        for piece in arrays.pieces(batches):
            found = arrays.text_words(piece["text"])
            cuts = np.searchsorted(found.row, np.arange(piece.num_rows + 1))
            row, item, begin = _matches(found, items, seen)
            n = _edits_at(found, cuts, items, row, item, begin)
            order = np.lexsort((n, item, row))
            order = order[n[order] <= items.allowed[item[order]]]
            row, item, n = row[order], item[order], n[order]
            best = np.ones(len(row), bool)
            best[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1])
            row, item, n = row[best], item[best], n[best]
            columns = [piece["doc_id"].take(pa.array(row)), items.ids.take(pa.array(item)), pa.array(n), pa.array(items.length[item])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "edits", "item_words"])

    return search


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id``, ``item_id``, ``edits`` and ``item_words``.

    An item is found if some passage differs from it in so few words
    (inserted, deleted or replaced) that ``threshold`` of its words remain.  Case and
    punctuation don't count.  At 0.8, items of fewer than five words may have no edit and are found word for word.
    Null items and those without words are never found; null documents hold none.  Repeated documents and items are reported each; empty tables give no rows.

    Candidates share a sampled random-walk embedding with a window of the item and are then compared word by
    word, so nothing is reported wrongly; of items with as many edits as allowed, about one in a hundred may be missed.

    The benchmark is a small table of questions: its items are sent to all tasks, a
    megabyte of text in each pass over the documents.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    texts = identified_texts(documents)
    table = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text")).toArrow()
    schema = "doc_id long, item_id long, edits long, item_words long"
    blocks = arrays.pieces(table.to_batches(), limit=ITEM_BYTES_PER_PASS)
    passes = [texts.mapInArrow(_searcher(prepare(block["item_id"], block["text"], threshold)), schema) for block in blocks]
    return reduce(DataFrame.union, passes) if passes else spark.createDataFrame([], schema)
