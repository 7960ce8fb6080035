"""Shards of nearly equal size by histogram sort, with DataFrame functions alone."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.llm.tables import checkpointed, identified_texts

SHARDS = 40
# Each shard is sorted in so many parts, so that no task holds a whole shard.
PARTS = 8
# Bytes by which a boundary may miss its place, as a share of a part.
TOLERANCE = 0.002
# Equal texts stay in one shard if the shard's end then misses its place by this share of a shard at most.
WHOLE_GROUP = 0.1
# What a document takes beside its text.
ROW_BYTES = 16
_KEY_BITS = 62
_ID_BITS = 22
# Candidate boundaries that a round counts over all open ranges.
_PROBES = 1 << 14


class Boundary(NamedTuple):
    """A splitter: rows with a smaller key lie below it, and so many bytes and rows."""

    key: int
    size: int
    rows: int


def _histogram(keyed: DataFrame, shift: int, ranges: list[int], width: int) -> list:
    """Bytes and rows of each range of 2**shift keys, within the open ranges of 2**width keys."""
    if width < _KEY_BITS:
        open_ranges = keyed.sparkSession.createDataFrame([(r,) for r in ranges], "outer long")
        keyed = keyed.withColumn("outer", F.shiftright("key", width)).join(F.broadcast(open_ranges), "outer")
    counted = keyed.groupBy(F.shiftright("key", shift).alias("at")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    return sorted(tuple(r) for r in counted.collect())


def find_boundaries(keyed: DataFrame, shards: int, parts: int = 1, tolerance: float = TOLERANCE) -> list[Boundary]:
    """Splitters that cut rows (``key``, ``size``) into ``shards`` of nearly equal bytes, and each into ``parts``, the start and the end included.

    Every round counts the exact bytes below many candidate keys and
    then only looks between the two candidates around each open splitter, until
    one is near enough or a single key is left between them.
    """
    total = keyed.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    cuts = shards * parts
    targets = {i: total[0] * i / cuts for i in range(1, cuts)}
    found = {0: Boundary(0, 0, 0), cuts: Boundary(1 << _KEY_BITS, *total)}
    width, below = _KEY_BITS, {0: (0, 0)}
    waiting = {i: 0 for i in targets}
    while waiting:
        ranges = sorted(set(waiting.values()))
        shift = max(_ID_BITS if width > _ID_BITS else 0, width - max(1, (_PROBES // len(ranges)).bit_length() - 1))
        at_range: dict[int, list] = {r: [] for r in ranges}
        for at, size, n in _histogram(keyed, shift, ranges, width):
            at_range[at >> (width - shift)].append((at, size, n))
        after, still = {}, {}
        for i, r in waiting.items():
            size, rows = below[r]
            low = high = Boundary(r << width, size, rows)
            for at, more, n in at_range[r]:
                low, high = Boundary(at << shift, size, rows), Boundary((at + 1) << shift, size + more, rows + n)
                if high.size >= targets[i]:
                    break
                size, rows = high.size, high.rows
            near = min(low, high, key=lambda b: abs(b.size - targets[i]))
            # Within a shard, a group may be cut anywhere.
            group = WHOLE_GROUP * (parts if i % parts == 0 else 1)
            slack = (group if shift == _ID_BITS else tolerance) * total[0] / cuts
            if shift == 0 or high.rows - low.rows <= 1 or abs(near.size - targets[i]) <= slack:
                found[i] = near
            else:
                still[i] = low.key >> shift
                after[low.key >> shift] = (low.size, low.rows)
        waiting, below, width = still, after, shift
    return [found[i] for i in range(cuts + 1)]


def _part(boundaries: list[Boundary]) -> F.Column:
    """In which part a key lies: a lookup by its first bits, then a comparison with the few splitters among them."""
    shift = _KEY_BITS - 10
    inner = [b.key for b in boundaries[1:-1]]
    starts = [sum(k <= at << shift for k in inner) for at in range(1 << 10)]
    inside = [[k for k in inner if at << shift < k < (at + 1) << shift] for at in range(1 << 10)]
    at = (F.shiftright("key", shift) + 1).cast("int")
    base = F.element_at(F.expr(f"array({','.join(map(str, starts))})"), at)
    near = F.element_at(F.expr(f"array({','.join('array(' + ','.join(f'{k}L' for k in x) + ')' if x else 'cast(array() as array<bigint>)' for x in inside)})"), at)
    return base + F.size(F.filter(near, lambda k: k <= F.col("key")))


def shard_documents(documents: DataFrame, shards: int = SHARDS, parts: int = PARTS) -> DataFrame:
    """Each document with ``size``, ``text_crc32``, its ``shard`` and its ``slot`` there (gapless from 0), beside ``doc_id`` and ``text``.

    Shards hold nearly equal bytes: UTF-8 text plus 16 a document, null
    texts none.  Documents are sorted by a hash of the text, then of the id, so equal
    texts lie side by side; copies that fill up to a fifth of a shard are never parted, a
    larger group fills as many shards as it takes.  With fewer documents than shards some shards are empty; an
    empty table gives no rows.

    The rows themselves move once, when all boundaries are known.
    """
    texts = identified_texts(documents)
    text_bits, id_bits = F.shiftrightunsigned(F.xxhash64("text"), 64 - _KEY_BITS + _ID_BITS), F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _ID_BITS)
    keyed = texts.withColumn("key", F.shiftleft(text_bits, _ID_BITS).bitwiseOR(id_bits)).withColumn("size", F.octet_length("text").cast("long") + ROW_BYTES)
    boundaries = find_boundaries(checkpointed(keyed.select("key", "size")), shards, parts)
    before = [boundaries[i].rows - boundaries[i - i % parts].rows for i in range(shards * parts)]
    placed = keyed.withColumn("part", _part(boundaries))
    place = F.row_number().over(Window.partitionBy("part").orderBy("key", "doc_id"))
    slot = F.element_at(F.expr(f"array({','.join(f'{n}L' for n in before)})"), F.col("part") + 1) + place - 1
    shard = F.floor(F.col("part") / parts).cast("int")
    return placed.withColumn("text_crc32", F.crc32(F.encode("text", "UTF-8"))).select("doc_id", "text", "size", "text_crc32", shard.alias("shard"), slot.cast("long").alias("slot"))
