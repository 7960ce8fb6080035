"""Near-duplicate documents: consistent weighted sampling over TF-IDF shingles, bands, and verified similarity."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm import arrays
from marketloom.llm.components import connected
from marketloom.llm.tables import checkpointed, identified_texts, prepare_workers, sized, text_id

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Bands of samples: with 12 bands of 3, two texts of weighted similarity 0.65 share a band with
# probability 0.98, those of 0.8 with 0.9998, those of 0.2 with 0.09.
BANDS, BAND_SIZE = 12, 3
# Document frequencies are counted by shingle hash in this many slots, at any corpus size.
FREQUENCY_SLOTS = 1 << 16
# Texts of a band that a task compares with each other at once, and shingles at a time.
BLOCK = 256
_COLUMNS = 4096
_ROW_BITS = np.uint64(48)
_HASH_MASK = np.uint64((1 << 48) - 1)
_DRAWS = 1 << 14


def counted_shingles(text: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as row << 48 | hash, ascending, with their counts."""
    rows, hashes = arrays.shingles(arrays.text_words(text), len(text), size)
    keys = np.sort(rows.astype(np.uint64) << _ROW_BITS | hashes >> np.uint64(16))
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.diff(np.r_[first, len(keys)])


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64(FREQUENCY_SLOTS - 1)).astype(np.int64)


def _count_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(FREQUENCY_SLOTS, np.int64)
    for piece in arrays.pieces(batches):
        counts += np.bincount(_slots(counted_shingles(piece["text"])[0]), minlength=FREQUENCY_SLOTS)
    slots = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], ["slot", "n"])


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """1 + ln(documents / documents with the shingle), by slot, over all rows."""
    total = texts.count()
    found = texts.select("text").mapInArrow(_count_slots, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(FREQUENCY_SLOTS)
    counts[found["slot"].to_numpy(np.int64)] = found["n"].to_numpy(np.float64)
    return 1 + np.log((1 + total) / (1 + np.minimum(counts, total)))


class Sampler:
    """Improved consistent weighted sampling.

    Each sample picks one shingle of a text, with a probability in
    proportion to its weight, and two texts pick alike with a probability
    equal to their weighted Jaccard similarity.  The random draws of a
    shingle are looked up by its hash.
    """

    def __init__(self, samples: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        shape = (samples, _DRAWS)
        self.r = rng.gamma(2, 1, shape).astype(np.float32)
        beta = rng.random(shape).astype(np.float32)
        self.beta = beta
        self.base = (np.log(rng.gamma(2, 1, shape)) + self.r * beta - self.r).astype(np.float32)
        self.pick = rng.integers(1, 1 << 62, samples, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def samples(self, hashes: np.ndarray, weights: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """One column per text (its shingles begin at ``first``), one row per sample."""
        logs = np.log(weights).astype(np.float32)
        out = np.empty((len(self.r), len(first)), np.uint64)
        for k, (r, beta, base) in enumerate(zip(self.r, self.beta, self.base, strict=True)):
            draw = (hashes * self.pick[k] >> np.uint64(50)).astype(np.int64)
            scale = r[draw]
            step = np.floor(logs / scale + beta[draw])
            value = base[draw] - scale * step
            least = np.flatnonzero(value == np.repeat(np.minimum.reduceat(value, first), counts))
            chosen = least[np.searchsorted(least, first)]
            out[k] = arrays.mix(hashes[chosen] + step[chosen].astype(np.int64).astype(np.uint64) * self.pick[k], k + 1)
        return out


def _signer(idf: np.ndarray, bands: int, band_size: int) -> Callable:
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(bands * band_size)
        for piece in arrays.pieces(batches):
            keys, counts = counted_shingles(piece["text"])
            rows = (keys >> _ROW_BITS).astype(np.int64)
            lengths = np.bincount(rows, minlength=piece.num_rows)
            full = lengths > 0
            ends = np.zeros(piece.num_rows + 1, np.int64)
            np.cumsum(full * bands, out=ends[1:])
            flat = np.zeros(0, np.int64)
            if full.any():
                first = (np.cumsum(lengths) - lengths)[full]
                picked = sampler.samples(keys & _HASH_MASK, counts * idf[_slots(keys)], first, lengths[full])
                joined = np.zeros((bands, len(first)), np.uint64)
                for k in range(band_size):
                    joined = arrays.mix(joined + picked[k::band_size], k + 1)
                joined += np.arange(bands, dtype=np.uint64)[:, None]
                flat = joined.T.ravel().view(np.int64)
            found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays([piece["doc_id"], piece["text_id"], found], ["doc_id", "text_id", "bands"])

    return sign


def similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of texts row by row; a shingle weighs as often as it occurs."""
    a, m = counted_shingles(left)
    b, n = counted_shingles(right)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    total = [np.bincount((k >> _ROW_BITS).astype(np.int64), w, len(left)) for k, w in ((a, m), (b, n))]
    shared = np.bincount((a[i] >> _ROW_BITS).astype(np.int64), np.minimum(m[i], n[j]), len(left))
    return shared / np.maximum(total[0] + total[1] - shared, 1)


def _verifier(threshold: float) -> Callable:
    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in arrays.pieces(batches):
            alike = similarities(piece["text"], piece["other"]) >= threshold
            yield piece.select(["a", "b"]).filter(pa.array(alike))

    return verify


def _verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Of ``pairs`` (``a``, ``b``), those whose texts are similar enough."""
    joined = pairs.join(texts.toDF("b", "text"), "b").join(texts.toDF("a", "other"), "a")
    return joined.select("a", "b", "text", "other").mapInArrow(_verifier(threshold), "a long, b long")


def near_duplicates(documents: DataFrame, threshold: float = SIMILARITY, bands: int = BANDS, band_size: int = BAND_SIZE) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (smallest doc_id of its class), ``class_size`` and ``kept``.

    Two texts are linked if their five-word shingles have a weighted Jaccard
    similarity of ``threshold`` or more; a class is what links connect, and its
    document of the smallest id is kept (one without an id only if all are).  Words are runs of letters and
    digits in lower case, and single characters of scripts without spaces.  Equal texts are one class, the empty and null ones too; a
    text of fewer than five words is a single shingle.  Rows that repeat a
    doc_id are counted each.  An empty table gives no rows.

    Equal texts are compared once.  In a band that many texts share, all are first
    compared with two of them.  Where texts of a band then still lie in
    different classes, the whole band is compared block by block within tasks, so
    no pairs are written out and no class falls apart.
    """
    return near_duplicate_texts(documents, threshold, bands, band_size).drop("text_id")


def near_duplicate_texts(documents: DataFrame, threshold: float = SIMILARITY, bands: int = BANDS, band_size: int = BAND_SIZE) -> DataFrame:
    """``near_duplicates`` with the ``text_id`` of each row, which tells rows apart that share a doc_id or have none."""
    spark = documents.sparkSession
    prepare_workers(spark)
    texts = identified_texts(documents).withColumn("text_id", text_id())
    idf = inverse_frequencies(texts)
    signed = checkpointed(texts.mapInArrow(_signer(idf, bands, band_size), "doc_id long, text_id long, bands array<long>"))
    distinct = signed.groupBy("text_id").agg(F.first("bands").alias("bands"))
    banded = distinct.select(F.col("text_id").alias("id"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    members = checkpointed(banded.join(shared, "band"))
    compared = texts.join(sized(members.select(F.col("id").alias("text_id")).distinct()), "text_id", "left_semi")
    compared = checkpointed(compared.select("text_id", "text").dropDuplicates(["text_id"]))

    stars = members.select(F.col("low").alias("a"), F.col("id").alias("b")).union(members.select("id", "high"))
    stars = checkpointed(stars.filter("a < b").distinct())
    links = checkpointed(_verified(stars, compared, threshold))
    links = links.union(_links_between_classes(members, connected(links), compared, threshold))
    classes = connected(links)

    labelled = signed.select("doc_id", "text_id").join(classes.toDF("text_id", "class"), "text_id", "left")
    labelled = labelled.select("doc_id", "text_id", F.coalesce("class", "text_id").alias("class"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_id")).alias("first")
    found = labelled.join(labelled.groupBy("class").agg(first, F.count("*").alias("class_size")), "class")
    kept = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_id") == F.col("first.text_id"))
    return found.select("doc_id", F.col("first.doc_id").alias("class_id"), "class_size", kept.alias("kept"), "text_id")


def _linked_block(threshold: float) -> Callable:
    def link(rows: pa.Table) -> pa.Table:
        """Compare all texts of a block with each other, or all of one block with all of another."""
        rows = rows.combine_chunks()
        ids, own = rows["id"].to_numpy(), rows["own"].to_numpy()
        keys, counts = counted_shingles(pa.concat_arrays(rows["text"].chunks))
        total = np.bincount((keys >> _ROW_BITS).astype(np.int64), counts, len(ids))
        # A shingle that occurs three times counts as three features, so shared features are the smaller of two counts.
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        keys = np.repeat(keys, counts)
        _, feature, n = np.unique(arrays.mix(keys & _HASH_MASK, 1) + nth.astype(np.uint64), return_inverse=True, return_counts=True)
        common = np.cumsum(n > 1) - 1
        keep = n[feature] > 1
        row, column = (keys >> _ROW_BITS).astype(np.int64)[keep], common[feature[keep]]
        order = np.argsort(column)
        row, column = row[order], column[order]
        shared = np.zeros((len(ids), len(ids)), np.float32)
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
            part = slice(*np.searchsorted(column, (low, low + _COLUMNS)))
            has = np.zeros((len(ids), _COLUMNS), np.float32)
            has[row[part], column[part] - low] = 1
            shared += has @ has.T
        alike = shared >= threshold * np.maximum(total[:, None] + total - shared, 1)
        if own.min() < own.max():
            alike &= own[:, None] != own
        np.fill_diagonal(alike, True)
        label, before = ids, None
        while before is None or (label != before).any():
            before = label
            label = np.where(alike, before, before.max()).min(axis=1)
        return pa.table({"a": label, "b": ids}).filter(pa.array(label < ids))

    return link


def _links_between_classes(members: DataFrame, classes: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links of texts that share a band but no class yet.

    A band that still holds several classes is dealt into blocks, and each pair of
    blocks is compared at once by a task; only links that join texts are returned.
    """
    placed = members.join(classes, F.col("id") == F.col("node"), "left").select("band", "id", F.coalesce("class", "id").alias("class"))
    mixed = placed.groupBy("band").agg(F.min("class").alias("least"), F.max("class").alias("most"), F.count("*").alias("n"))
    # Of up to three texts all pairs have been compared.
    blocks = mixed.filter("least < most and n > 3").select("band", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    dealt = placed.join(blocks, "band").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
    dealt = dealt.select("band", "id", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    met = dealt.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}).join(texts.toDF("id", "text"), "id")
    return met.select("band", "i", "j", "own", "id", "text").groupBy("band", "i", "j").applyInArrow(_linked_block(threshold), "a long, b long")
