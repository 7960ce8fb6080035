"""Token ids of whole texts, with a memory of words already seen."""

from __future__ import annotations

import hashlib
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketloom.llm.arrays import Words, row_sums, split, utf8

# Distinct chunks of text that a Python worker remembers (some 40 bytes each); longer ones are encoded each time.
REMEMBERED_CHUNKS = 1_000_000
LONGEST_CHUNK = 100

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# White space parts chunks; rarer kinds stay within a chunk.
_CHUNKS = np.ones(256, np.uint8)
_CHUNKS[[*b" \t\n\v\f\r"]] = 0
# Letters, digits and marks next to each other are words of their own.  An apostrophe may belong to either
# side, and so may characters beyond ASCII, so nothing is cut there.
_KINDS = np.zeros(256, np.uint8)
_KINDS[33:127] = 1
_KINDS[48:58] = 2
_KINDS[97:123] = 3
_KINDS[39] = 0


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def vocabulary_digest(path: str) -> str:
    """Names the version of a tokenizer by the content of its file."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


class KnownChunks:
    """Ids of chunks by the chunk's hash, in a few sorted arrays: a fraction of the memory that dictionaries take."""

    def __init__(self) -> None:
        self.hashes, self.start, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each hash is known, and where it is."""
        if not len(self.hashes):
            return np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return self.hashes[at] == hashes, at

    def add(self, hashes: np.ndarray, size: np.ndarray, ids: np.ndarray) -> None:
        """Take up chunks with ascending, unknown hashes, whose ids follow each other."""
        at = np.searchsorted(self.hashes, hashes)
        self.start = np.insert(self.start, at, np.cumsum(size) - size + len(self.ids))
        self.size = np.insert(self.size, at, size)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.ids = np.concatenate([self.ids, ids])


def _runs(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of runs that begin at ``start`` and have ``size`` places."""
    before = np.cumsum(size) - size
    return np.repeat(start - before, size) + np.arange(size.sum())


def _chunks(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Runs of one kind of characters, and whole words where apostrophes or characters beyond ASCII are in them."""
    kinds = _KINDS[data]
    cuts = (kinds[1:] != kinds[:-1]) & (kinds[1:] > 0) & (kinds[:-1] > 0)
    return split(data, offsets, _CHUNKS[data], np.flatnonzero(cuts) + 1)


class WordEncoder:
    """Encode texts with a ``tokenizers`` file that lower-cases, drops white space and parts letters, digits and marks.

    Such a tokenizer gives a text the ids of its words in a row.  So texts are cut
    where words surely end, a whole batch at once, and each distinct chunk is looked up by a 64-bit hash among those seen before.
    New chunks go through the library, and so do whole texts that hold a special token or a
    control character that may count as white space.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([r"[\x1c-\x1f]", *special])
        self.known = KnownChunks()

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where those of each text begin (one more entry for the end)."""
        texts = pc.fill_null(texts, "")
        apart = pc.match_substring_regex(texts, self.whole).to_numpy(zero_copy_only=False)
        data, offsets = utf8(pc.if_else(pa.array(apart), "", texts) if apart.any() else texts)
        data = _LOWER[data]
        found = _chunks(data, offsets)
        hashes, first, which = np.unique(found.hash, return_index=True, return_inverse=True)
        known, at = self.known.find(hashes)
        start, size, ids = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64), self.known.ids
        start[known], size[known] = self.known.start[at[known]], self.known.size[at[known]]
        if not known.all():
            spans = found.start[first[~known]], found.end[first[~known]]
            text = data.tobytes()
            new = self._encode([text[a:b].decode() for a, b in zip(*spans)])
            sizes = np.fromiter(map(len, new), np.int64, len(new))
            flat = np.fromiter(chain.from_iterable(new), np.uint32, sizes.sum())
            start[~known], size[~known] = np.cumsum(sizes) - sizes + len(ids), sizes
            ids = np.concatenate([ids, flat])
            if len(self.known.hashes) < REMEMBERED_CHUNKS:
                short = spans[1] - spans[0] <= LONGEST_CHUNK
                self.known.add(hashes[~known][short], sizes[short], flat[np.repeat(short, sizes)])
        counts = row_sums(size[which], found.row, len(texts))
        out = ids[_runs(start[which], size[which])]
        if apart.any():
            rows = np.split(out, np.cumsum(counts)[:-1])
            for row, encoded in zip(np.flatnonzero(apart), self._encode(texts.filter(pa.array(apart)).to_pylist()), strict=True):
                rows[row], counts[row] = np.array(encoded, np.uint32), len(encoded)
            out = np.concatenate(rows)
        return out, np.r_[0, np.cumsum(counts)]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker: tasks that follow each other share what it remembers."""
    return WordEncoder(path)
