"""The trie of all conversations: which openings they share, and how much text is saved by storing those once."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.tables import checkpointed

# A prefix is known by its value as a polynomial over this prime field; its turns' SHA-256 digests are the coefficients.
_PRIME = (1 << 127) - 1
_BASE = 0x5851F42D4C957F2D14057B7EF767814F % _PRIME
ROOT = 1
# Turns of a conversation that one row carries.
SEGMENT = 1024
# Prefixes that a task holds before it hands on what it has counted.
HELD = 400_000
# The children of one node are looked up in so many parts.
SALTS = 32

_SEGMENTS = "conv_id long, first long, ids array<binary>, chars array<long>, parent binary, before long"


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class ZFastTrie:
    """A compacted trie whose nodes are found by hashing.

    A node stands for the part of a path between two branchings, from depth ``top`` (exclusive)
    to ``end``.  Since an item of a path is the identity of the whole prefix that it ends, one
    dictionary finds a node by the prefix at its handle, the two-fattest depth of that part.
    Paths are inserted with values, which :meth:`totals` adds up for all that pass a node, and with
    a note on the path, which comes back with the nodes that were cut from it.
    """

    def __init__(self) -> None:
        self.top, self.end, self.parent, self.paths, self.notes, self.values = [0], [0], [0], [[]], [None], [[]]
        self.handles: dict[bytes, int] = {}
        self.branches: dict[bytes, int] = {}

    def exit_node(self, path: list[bytes]) -> int:
        """The deepest node whose handle lies on ``path``, by fat binary search: one look-up for each halving of the depth."""
        node, low, high = 0, 0, len(path)
        while low < high:
            middle = two_fattest(low, high)
            found = self.handles.get(path[middle - 1])
            if found is None:
                high = middle - 1
            else:
                node, low = found, self.end[found]
        return node

    def _place(self, node: int) -> None:
        top, path = self.top[node], self.paths[node]
        self.handles[path[two_fattest(top, self.end[node]) - 1]] = node
        self.branches[path[top]] = node

    def _add(self, top: int, end: int, parent: int, path: list[bytes], note: tuple) -> int:
        for column, value in zip((self.top, self.end, self.parent, self.paths, self.notes, self.values), (top, end, parent, path, note, [])):
            column.append(value)
        self._place(len(self.top) - 1)
        return len(self.top) - 1

    def _shared(self, node: int, path: list[bytes]) -> int:
        """How far ``path`` follows the node."""
        own, low, high = self.paths[node], self.top[node], min(self.end[node], len(path))
        if high == low or own[high - 1] == path[high - 1]:
            return high
        return low + bisect_left(range(low, high), True, key=lambda i: own[i] != path[i])

    def insert(self, path: list[bytes], note: tuple, value: tuple) -> None:
        node = self.exit_node(path)
        while True:
            shared = self._shared(node, path)
            if shared < self.end[node]:
                # The path leaves within the node: its upper part becomes a node of its own.
                del self.handles[self.paths[node][two_fattest(self.top[node], self.end[node]) - 1]]
                top, self.top[node] = self.top[node], shared
                upper = self._add(top, shared, self.parent[node], self.paths[node], self.notes[node])
                self.parent[node] = upper
                self._place(node)
                node = upper
            if shared < len(path):
                below = self.branches.get(path[shared])
                if below is not None:
                    node = below
                    continue
                node = self._add(shared, len(path), node, path, note)
            self.values[node].append(value)
            return

    def totals(self) -> Iterator[tuple[list[bytes], tuple, int, int, tuple]]:
        """Path, its note, top, end and total value of every node; values are pairs of a least item and numbers to add."""
        totals: list = [None] * len(self.top)
        for node in sorted(range(1, len(self.top)), key=self.end.__getitem__, reverse=True):
            below = [*self.values[node], *([totals[node]] if totals[node] else [])]
            total = _combined(below)
            parent = self.parent[node]
            totals[parent] = _combined([totals[parent], total]) if totals[parent] else total
            yield self.paths[node], self.notes[node], self.top[node], self.end[node], total


def _combined(values: list[tuple]) -> tuple:
    return values[0] if len(values) == 1 else (min(v[0] for v in values), tuple(map(sum, zip(*(v[1] for v in values)))))


def _fingerprints(rows: Iterable[tuple], state: tuple) -> Iterator[tuple]:
    """Conversation, depth, prefix and characters so far of each (conv_id, digest, chars), going on from ``state``, which has the same form."""
    conv, depth, prefix, chars = state
    for at, digest, size in rows:
        if at != conv:
            conv, depth, prefix, chars = at, 0, ROOT, 0
        depth, prefix, chars = depth + 1, (prefix * _BASE + int.from_bytes(digest)) % _PRIME, chars + size
        yield conv, depth, prefix, chars


def _rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[c].to_pylist() for c in columns))


def _key(prefix: int) -> bytes:
    return prefix.to_bytes(16)


def _segments(turns: DataFrame) -> DataFrame:
    """Every conversation as rows of up to ``SEGMENT`` prefixes (``ids``) with the characters up to each.

    Turns are sorted over all tasks, so a long conversation may lie in several.  Each task first says how the last conversation
    in it goes on; from that, one number or two a task, follows where the next one starts.
    """
    digest = F.unhex(F.sha2(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]
    marked = turns.select("conv_id", "turn", "role", digest.alias("digest"), F.char_length("text").cast("long").alias("chars"))
    placed = marked.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "digest", "chars", F.spark_partition_id().alias("part"))
    placed = checkpointed(placed)

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, state = None, None, (None, 0, ROOT, 0)
        for batch in batches:
            if batch.num_rows:
                part = batch["part"][0].as_py()
                first = batch["conv_id"][0].as_py() if first is None else first
                for state in _fingerprints(_rows([batch], "conv_id", "digest", "chars"), state):
                    pass
        if part is not None:
            conv, depth, prefix, chars = state
            yield pa.RecordBatch.from_pydict({"part": [part], "first": [first], "conv_id": [conv], "depth": [depth], "prefix": [_key(prefix)], "chars": [chars]}, schema)

    schema = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("prefix", pa.binary()), ("chars", pa.int64())])
    found = placed.mapInArrow(ends, "part int, first long, conv_id long, depth long, prefix binary, chars long").collect()
    starts, last = {}, (None, 0, ROOT, 0)
    for r in sorted(found, key=lambda r: r["part"]):
        starts[r["part"]] = last
        depth, prefix, chars = r["depth"], int.from_bytes(r["prefix"]), r["chars"]
        if r["first"] == r["conv_id"] == last[0]:
            # One conversation fills the whole task: what came before is put in front.
            prefix = (prefix + (last[2] - ROOT) * pow(_BASE, depth, _PRIME)) % _PRIME
            depth, chars = depth + last[1], chars + last[3]
        last = (r["conv_id"], depth, prefix, chars)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            if not batch.num_rows:
                continue
            state = state or starts[batch["part"][0].as_py()]
            out: dict[str, list] = {name: [] for name in ("conv_id", "first", "ids", "chars", "parent", "before")}
            before = state
            for (conv, _), rows in groupby(_fingerprints(_rows([batch], "conv_id", "digest", "chars"), state), lambda r: (r[0], r[1] // SEGMENT)):
                rows = list(rows)
                fresh = rows[0][1] == 1
                _, depth, prefix, chars = (conv, 0, ROOT, 0) if fresh else before
                # The root is part of every conversation's first segment.
                items = [(conv, 0, ROOT, 0), *rows] if fresh else rows
                before = state = rows[-1]
                values = (conv, items[0][1], [_key(r[2]) for r in items], [r[3] for r in items], None if fresh else _key(prefix), chars)
                for column, value in zip(out.values(), values):
                    column.append(value)
            yield pa.RecordBatch.from_pydict(out, pa.schema([("conv_id", pa.int64()), ("first", pa.int64()), ("ids", pa.list_(pa.binary())), ("chars", pa.list_(pa.int64())), ("parent", pa.binary()), ("before", pa.int64())]))

    return placed.mapInArrow(cut, _SEGMENTS)


def _summed(segments: DataFrame, numbers: list[str]) -> DataFrame:
    """``id``, ``depth``, ``parent``, ``before``, ``least`` and the sums of ``numbers`` of every prefix, over the segments that have it.

    ``least`` holds conv_id, ``total`` and ``fresh`` of the row with the smallest conv_id.  Each task inserts its
    segments into tries and then writes out their edges turn by turn, so that a shared prefix leaves a task once.
    """
    names = ["id", "depth", "parent", "before", "conv_id", "total", "fresh", *numbers]
    schema = pa.schema([(name, pa.binary() if name in ("id", "parent") else pa.int64()) for name in names])

    def expanded(tries: dict[int, ZFastTrie]) -> Iterator[tuple]:
        for first, trie in tries.items():
            for path, (chars, parent, before), top, end, (least, sums) in trie.totals():
                for at in range(top, end):
                    yield path[at], first + at, path[at - 1] if at else parent, chars[at - 1] if at else before, *least, *sums

    def counted(rows: Iterator[tuple]) -> Iterator[tuple]:
        tries: dict[int, ZFastTrie] = {}
        held = 0
        for first, ids, chars, parent, before, conv, total, fresh, *values in rows:
            tries.setdefault(first, ZFastTrie()).insert(ids, (chars, parent, before), ((conv, total, fresh), tuple(values)))
            held += len(ids)
            if held > HELD:
                yield from expanded(tries)
                tries, held = {}, 0
        yield from expanded(tries)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = counted(_rows(batches, "first", "ids", "chars", "parent", "before", "conv_id", "total", "fresh", *numbers))
        while part := list(islice(rows, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)

    kinds = ", ".join(f"{name} {'binary' if name in ('id', 'parent') else 'long'}" for name in names)
    # Every prefix has one depth, parent and number of characters before its last turn.
    same = [F.any_value(name).alias(name) for name in ("depth", "parent", "before")]
    least = F.min(F.struct("conv_id", "total", "fresh")).alias("least")
    return segments.mapInArrow(count, kinds).groupBy("id").agg(*same, least, *(F.sum(n).alias(n) for n in numbers))


def conversation_ends(segments: DataFrame) -> DataFrame:
    """``conv_id`` and the prefix (``id``) that is the whole conversation, with its characters (``total``)."""
    last = F.max(F.struct("first", F.element_at("ids", -1).alias("id"), F.element_at("chars", -1).alias("total")))
    return segments.groupBy("conv_id").agg(last.alias("last")).select("conv_id", "last.id", "last.total")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of all conversations, and the conversations that end at each.

    A node is a distinct sequence of first turns (role and text).  Turns (``conv_id``, ``turn``, ``role``, ``text``) are
    ordered by turn, null first; equal turn numbers go by role and a digest of the text.  ``conversations`` adds conv_ids that may
    have no turns.  Null roles and texts are empty, rows without conv_id are left out, and without conversations there are no nodes.

    Nodes have ``id``, ``conv_id`` (the smallest that begins with the sequence), ``depth``, ``parent_conv_id`` (the parent's conv_id),
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes below it or itself) and ``saved_tokens``: the characters of last turns, its own and those
    of all nodes below, that need not be stored again for each further conversation.  Ends have ``id`` and ``conv_id``.

    Equal conversations are merged first.  The rest is inserted into z-fast tries, one in each task, and the
    prefixes of all tries are merged; so no task holds the conversations of a common opening.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), text("role"), text("text")).filter("conv_id is not null")
    segments = _segments(turns)
    if conversations is not None:
        root = F.lit(_key(ROOT))
        silent = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id is not null").distinct().join(segments.select("conv_id"), "conv_id", "left_anti")
        segments = segments.union(silent.select("conv_id", F.lit(0), F.array(root), F.array(F.lit(0)), F.lit(None), F.lit(0)))
    segments = checkpointed(segments)
    ends = checkpointed(conversation_ends(segments))

    distinct = ends.groupBy("id").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"), F.any_value("total").alias("total"))
    paths = checkpointed(segments.join(distinct.withColumnRenamed("id", "last"), "conv_id"))
    shape = checkpointed(_summed(paths.withColumn("fresh", F.lit(0).cast("long")), ["copies"]))
    # A node belongs to its smallest conversation.  What lies at the end of a path belongs to it, as its own text.
    owned = shape.groupBy("least.conv_id").agg(F.min("before").alias("from"))
    inner = shape.select(F.col("parent").alias("last")).distinct().withColumn("leaf", F.lit(0).cast("long"))
    told = distinct.withColumnRenamed("id", "last").join(owned, "conv_id", "left").join(inner, "last", "left")
    told = told.select("conv_id", F.coalesce("leaf", F.lit(1).cast("long")).alias("leaf"), F.coalesce(F.col("total") - F.col("from"), F.lit(0)).alias("fresh"))
    weighed = paths.join(told, "conv_id").withColumns({"every": F.col("fresh"), "text": F.col("copies") * F.col("total")})
    sums = _summed(weighed, ["copies", "leaf", "every", "text"])
    # All text of the conversations below a node, without the turns above it, less the text of distinct nodes.
    stored = F.col("every") - F.col("least.fresh") + F.col("least.total") - F.col("before")
    nodes = sums.select(
        "id", "least.conv_id", "depth", "parent", F.pmod(F.xxhash64("id"), F.lit(SALTS)).alias("salt"), F.col("copies").alias("n_convs"), F.col("leaf").alias("n_leaves"),
        (F.col("text") - F.col("copies") * F.col("before") - stored).alias("saved_tokens"),
    )
    nodes = checkpointed(nodes)
    # A node may have any number of children; they look up its conv_id in parts.
    families = nodes.filter("parent is not null").groupBy("parent", "salt").agg(F.count("*").alias("n"))
    children = families.groupBy(F.col("parent").alias("id")).agg(F.sum("n").alias("n_children"))
    parents = families.select("parent", "salt").join(nodes.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    nodes = nodes.join(parents, ["parent", "salt"], "left").join(children, "id", "left")
    counts = ["n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"), "n_leaves", "saved_tokens"]
    return nodes.select("id", "conv_id", "depth", "parent_conv_id", *counts), ends.select("id", "conv_id")


def ends_digests(ends: DataFrame) -> DataFrame:
    """``id`` and ``ends_sha256``, the digest of the conv_ids that end there, ascending and joined by commas.

    Conv_ids are sorted and joined over all tasks; for each node one task then hashes those few long strings one by one.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [(key, [str(c) for _, c in rows]) for key, rows in groupby(_rows([batch], "id", "conv_id"), lambda r: r[0])]
                yield pa.RecordBatch.from_pydict({"id": [k for k, _ in found], "first": [int(c[0]) for _, c in found], "ids": [",".join(c) for _, c in found]})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, rows in groupby(_rows(batches, "id", "ids"), lambda r: r[0]):
            state, comma = hashlib.sha256(), ""
            for _, ids in rows:
                state.update(f"{comma}{ids}".encode())
                comma = ","
            yield pa.RecordBatch.from_pydict({"id": [key], "ends_sha256": [state.hexdigest()]})

    joined = ends.repartitionByRange("id", "conv_id").sortWithinPartitions("id", "conv_id").mapInArrow(join, "id binary, first long, ids string")
    return joined.repartition("id").sortWithinPartitions("id", "first").mapInArrow(digest, "id binary, ends_sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`prefix_trie`, each with a digest of the conversations that end there."""
    nodes, ends = prefix_trie(turns, conversations)
    none = F.lit(hashlib.sha256(b"").hexdigest())
    return nodes.join(ends_digests(ends), "id", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", none)).drop("id")
