"""Arrow text columns seen as NumPy arrays, so that tasks handle whole batches at once."""

from __future__ import annotations

import ctypes
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes that one NumPy pass handles; a longer text is a pass of its own.
PIECE_BYTES = 1 << 20


def release_unused() -> None:
    """Give free memory back to the system: Python workers outlive their tasks, and reserves would add up over the stages of a job."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece has one row or at most ``limit`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop
    release_unused()


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each row begins (one more entry for the end); null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def byte_classes(punctuation: int) -> np.ndarray:
    """Class of each byte: 1 for letters, digits and all beyond ASCII, 0 for white space and controls, else ``punctuation``."""
    classes = np.full(256, punctuation, np.uint8)
    classes[:33] = 0
    classes[127] = 0
    for a, b in (("0", "9"), ("A", "Z"), ("a", "z")):
        classes[ord(a) : ord(b) + 1] = 1
    classes[128:] = 1
    return classes


WORDS_ONLY = byte_classes(0)
WORDS_AND_MARKS = byte_classes(2)

# Scripts that put no spaces between words: Thai and Lao, Burmese, Khmer, Tai scripts, Javanese, Chinese and Japanese.
UNSPACED = [
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x1950, 0x19FF),
    (0x1A20, 0x1AAF),
    (0x1B00, 0x1B7F),
    (0x2E80, 0x312F),
    (0x31A0, 0x31FF),
    (0x3400, 0x4DBF),
    (0x4E00, 0x9FFF),
    (0xA980, 0xA9FF),
    (0xAA60, 0xAADF),
    (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F),
    (0x1AFF0, 0x1B16F),
    (0x20000, 0x3FFFF),
]
_JOINERS = (0x200C, 0x200D)


@cache
def character_classes() -> np.ndarray:
    """Class of each character: 0 between words, 1 within words, 2 a word of its own.

    Symbols such as emoji are words of their own, as are the characters of scripts without spaces.
    """
    classes = np.ones(0x200000, np.uint8)
    for code in range(128, 0x20000):
        kind = unicodedata.category(chr(code))
        if kind == "So":
            classes[code] = 2
        elif (kind[0] in "PZS" or kind in ("Cc", "Cf")) and code not in _JOINERS:
            classes[code] = 0
    for low, high in UNSPACED:
        classes[low : high + 1][classes[low : high + 1] > 0] = 2
    return classes


_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash factor and of its inverse modulo 2**64, n of each at least."""
    if len(_powers[0]) < n:
        size = max(n, PIECE_BYTES + 1)
        tables = []
        for base in (_FACTOR, _INVERSE):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        if size > 8 * PIECE_BYTES:  # for one very long text; not kept
            return tables
        _powers[:] = tables
    return _powers


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit hashes so that every bit depends on all bits."""
    h = values ^ np.uint64(seed * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


class Words(NamedTuple):
    """Words of a piece in text order: row, hash, and first and last byte (end exclusive)."""

    row: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> Words:
    """Split texts where the class of the bytes changes; class 0 lies between words."""
    return split(data, offsets, classes[data], np.zeros(0, np.int64))


def text_words(text: pa.Array) -> Words:
    """Words of a text column in lower case: runs of letters and digits, and single characters of scripts without spaces."""
    data, offsets = utf8(pc.utf8_lower(text))
    kinds = WORDS_ONLY[data]
    first = np.flatnonzero(data >= 0xC0)
    if not len(first):
        return split(data, offsets, kinds, first)
    lead = data[first].astype(np.int64)
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    code = lead & (0x7F >> size)
    for k in range(1, 4):
        longer = size > k
        code[longer] = code[longer] << 6 | data[first[longer] + k] & 0x3F
    found = character_classes()[code]
    kinds[first] = found
    for k in range(1, 4):
        longer = size > k
        kinds[first[longer] + k] = found[longer]
    return split(data, offsets, kinds, first[found == 2])


def split(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray, also: np.ndarray) -> Words:
    """Split texts where ``kinds`` changes from byte to byte, and before the bytes ``also``."""
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none.astype(np.uint64), none, none)
    edge = np.empty(n + 1, bool)
    np.not_equal(kinds[1:], kinds[:-1], out=edge[1:-1])
    edge[0] = edge[n] = True
    edge[offsets] = True
    edge[also] = True
    cuts = np.flatnonzero(edge)
    start, end = cuts[:-1], cuts[1:]
    keep = kinds[start] > 0
    start, end = start[keep], end[keep]
    powers, inverses = _power_tables(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:n], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * inverses[start])
    return Words(np.searchsorted(offsets, start, "right") - 1, hashes, start, end)


def shingles(found: Words, rows: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashes of all runs of ``size`` words; a shorter text is one run of all its words."""
    counts = np.bincount(found.row, minlength=rows)
    n = len(found.row)
    if not n:
        return found.row, found.hash
    run = np.zeros(n, np.uint64)
    first = np.cumsum(counts) - counts
    place = np.arange(n) - first[found.row]
    left = counts[found.row] - place
    for k in range(size):
        ahead = np.zeros(n, np.uint64)
        ahead[: max(0, n - k)] = found.hash[k:]
        run = run * np.uint64(_FACTOR) + np.where(left > k, ahead, np.uint64(0))
    keep = (left >= size) | (place == 0)
    return found.row[keep], mix(run[keep])


def row_sums(values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sum ``values`` (one or more columns) over equal, ascending ``rows``; rows without values get 0."""
    out = np.zeros((n, *values.shape[1:]), values.dtype)
    if len(rows):
        first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
        out[rows[first]] = np.add.reduceat(values, first, axis=0)
    return out
