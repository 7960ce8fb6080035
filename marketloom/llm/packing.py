"""Pack documents into few sequences of a fixed length by minimum bin slack."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.llm.arrays import pieces
from marketloom.llm.tables import checkpointed, identified_texts, prepare_workers
from marketloom.llm.tokens import word_encoder

SEQUENCE_TOKENS = 4096
END_ID = 1
# Pieces of one length are numbered in so many parts, so that no task holds all of a common length.
LANES = 32
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = f"{PIECES}, sequence_id long, offset long"


class Fill(NamedTuple):
    """A combination of lengths (length -> pieces) that fills ``times`` sequences alike."""

    lengths: dict[int, int]
    times: int


def fullest(counts: np.ndarray, capacity: int) -> dict[int, int]:
    """The largest length there is, with the combination of others that leaves least room.

    Which sums can be reached is kept as the bits of an integer, one state per
    length taken up, longest first; the search ends when the sequence can be filled
    exactly.  ``counts`` has the number of pieces of each length.
    """
    lengths = np.flatnonzero(counts)[::-1].tolist()
    chosen = {lengths[0]: 1}
    room = capacity - lengths[0]
    inside = (1 << room + 1) - 1
    states, steps = [1], []
    for length in lengths:
        if states[-1] >> room & 1:
            break
        left = min(int(counts[length]) - chosen.get(length, 0), room // length)
        part = 1
        while left > 0:
            part = min(part, left)
            states.append((states[-1] | states[-1] << part * length) & inside)
            steps.append((length, part))
            left -= part
            part *= 2
    total = states[-1].bit_length() - 1
    for (length, part), before in zip(reversed(steps), reversed(states[:-1]), strict=True):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + part
            total -= part * length
    return chosen


def plan_fills(counts: np.ndarray, capacity: int) -> list[Fill]:
    """Take the fullest combination again and again until no piece is left.

    While all its lengths last, the same combination stays the fullest, so it is
    taken as often as they allow at once.  The work depends on the number of
    different lengths, not on the number of pieces.
    """
    counts = counts.copy()
    fills = []
    while counts.any():
        chosen = fullest(counts, capacity)
        times = min(int(counts[length]) // n for length, n in chosen.items())
        fills.append(Fill(chosen, times))
        for length, n in chosen.items():
            counts[length] -= n * times
    return fills


def _cutter(path: str, size: int) -> Callable:
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in pieces(batches):
            rows = []
            ids, starts = encoder.ids(batch["text"])
            ids, starts = ids.astype("<u4").tobytes(), (4 * starts).tolist()
            for doc_id, first, last in zip(batch["doc_id"].to_pylist(), starts, starts[1:]):
                data = ids[first:last] + end
                for k, at in enumerate(range(0, len(data), 4 * size)):
                    part = data[at : at + 4 * size]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return cut


def tokenized_pieces(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Documents as token pieces, each with an end id; only those longer than ``size`` are cut."""
    prepare_workers(documents.sparkSession)
    return identified_texts(documents).mapInArrow(_cutter(tokenizer, size), PIECES)


class Places(NamedTuple):
    """Where pieces go by length and number: runs of pieces that fill sequences alike."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    per_sequence: np.ndarray
    offset: np.ndarray


def places(fills: list[Fill]) -> Places:
    """Runs of pieces in ascending order of length and number."""
    taken: dict[int, int] = {}
    runs, sequence = [], 0
    for lengths, times in fills:
        offset = 0
        for length, n in lengths.items():
            runs.append((length, taken.get(length, 0), sequence, n, offset))
            taken[length] = taken.get(length, 0) + n * times
            offset += length * n
        sequence += times
    return Places(*np.array(sorted(runs), np.int64).reshape(-1, 5).T)


def _placer(runs: Places, before: np.ndarray) -> Callable:
    # One sorted key for both: pieces of a length are numbered below 2**48.
    starts = (runs.length << 48) + runs.first

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, lane, number = (batch[c].to_numpy() for c in ("length", "lane", "number"))
            number = number + before[length, lane]
            run = np.searchsorted(starts, (length << 48) + number, "right") - 1
            sequence, within = np.divmod(number - runs.first[run], runs.per_sequence[run])
            found = [pa.array(runs.sequence[run] + sequence), pa.array(runs.offset[run] + within * length)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")), *found], PLACED.replace(",", "").split()[::2])

    return place


def pack(parts: DataFrame, size: int = SEQUENCE_TOKENS, lanes: int = LANES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to token pieces of at most ``size`` tokens.

    The lengths are counted over all pieces, and the counts (one number per length
    and lane, whatever the size of the corpus) give the plan of all sequences.
    Then each piece finds its place by its length and its number among equal ones.
    """
    parts = checkpointed(parts).withColumn("lane", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(lanes)))
    found = parts.groupBy("length", "lane").agg(F.count("*").alias("n")).toPandas()
    counts = np.zeros((size + 1, lanes), np.int64)
    counts[found["length"].to_numpy(np.int64), found["lane"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    runs = places(plan_fills(counts.sum(axis=1), size))
    number = F.row_number().over(Window.partitionBy("length", "lane").orderBy("doc_id", "piece", "start")) - 1
    return parts.withColumn("number", number.cast("long")).mapInArrow(_placer(runs, np.cumsum(counts, axis=1) - counts), PLACED)


def pack_documents(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.

    A document is the ids of its text and an end id; null and empty texts are the end
    id alone.  Only documents longer than ``size`` are cut, into full pieces and a rest.
    Repeated rows are packed each; an empty table gives no rows.
    """
    return pack(tokenized_pieces(documents, tokenizer, size), size)
