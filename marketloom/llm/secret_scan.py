"""Find secrets in texts: known forms by pattern, unknown ones by the entropy of a sliding window."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame

from marketloom.llm.arrays import pieces
from marketloom.llm.tables import identified_texts, prepare_workers

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
ASSIGNED_LENGTH = 12

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Bits a character that the window of a random string has, by the characters the candidate is made of; the first
# class that fits counts, and the last one fits all. A window of 20 can have 4.32 bits at most. Letters alone need more
# than random small letters always have, as long compound words come close to these; a few of them are still found.
CLASSES = [
    ("hex", re.compile(r"[0-9a-fA-F]+"), 3.0),
    ("small letters with digits", re.compile(r"(?=.*[0-9])[a-z0-9+/_=-]+"), 3.4),
    ("capitals with digits", re.compile(r"(?=.*[0-9])[A-Z0-9+/_=-]+"), 3.3),
    ("letters", re.compile(r"[A-Za-z+/_=-]+"), 3.6),
    ("base64", re.compile(r"[A-Za-z0-9+/_=-]+"), 3.7),
]
# Random by nature, but no secrets: numbers alone, UUIDs, dates with times, paths of words, paths of words and numbers
# in small letters or in capitals, and names of several capitalised words.
ALLOWED = [
    re.compile(p)
    for p in (
        r"[0-9]+",
        r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
        r"\d{4}-\d\d-\d\d[T_-][0-9-]*Z?",
        r"/?([A-Za-z]+[/_-])+[A-Za-z]+",
        r"/?(([a-z]+|[0-9]+)[/_=-]+)+([a-z]+|[0-9]+)?",
        r"/?(([A-Z]+|[0-9]+)[/_=-]+)+([A-Z]+|[0-9]+)?",
        r"[a-z]{0,12}([A-Z][a-z]{2,12}){2,}",
    )
]


def entropy_peak(text: str, window: int = WINDOW) -> float:
    """The highest Shannon entropy, in bits a character, of any ``window`` characters in a row.

    Moving on by one character changes two counts, so each step costs the same.
    """
    counts: dict[str, int] = {}
    terms = [0.0, *(n * log2(n) for n in range(1, window + 1))]
    total, least = 0.0, float("inf")
    for i, c in enumerate(text):
        if i >= window:
            n = counts[text[i - window]]
            counts[text[i - window]] = n - 1
            total += terms[n - 1] - terms[n]
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += terms[n + 1] - terms[n]
        if i >= window - 1:
            least = min(least, total)
    return log2(window) - least / window if len(text) >= window else 0.0


def random_spans(text: str) -> Iterator[tuple[int, int]]:
    """Candidates whose entropy is that of a random string of their class, without the allowed ones."""
    for m in CANDIDATE.finditer(text):
        found = m[0]
        limit = next(bits for _, form, bits in CLASSES if form.fullmatch(found))
        if not any(form.fullmatch(found) for form in ALLOWED) and entropy_peak(found) >= limit:
            yield m.span()


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (0 assign, 1 access, 2 hex) and end of the spans of known forms, in order."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


KINDS = ("assign", "access", "hex", "entropy")


def _joined(spans: Iterable[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        rows = []
        for text in piece["text"].to_pylist():
            known = known_spans(text)
            spans = sorted([*known, *((start, 3, end) for start, end in random_spans(text))])
            kinds = [kind for _, kind, _ in known]
            rows.append((kinds.count(0), kinds.count(1), kinds.count(2), hashlib.sha256(_joined(known).encode()).hexdigest(), _joined(spans)))
        columns = [pa.array(c) for c in zip(*rows, strict=True)]
        yield pa.RecordBatch.from_arrays([piece["doc_id"], *columns], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def scan_secrets(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` and ``spans``.

    Spans of assigned passwords and tokens, access keys and long hexadecimal
    strings are found by pattern, and strings of any other form by entropy.  ``spans`` lists all as
    ``kind:start:end`` in characters, by start, and ``base_sha256`` is the digest
    of such a list of the first three kinds.  Null texts are empty and have no
    spans; repeated rows are scanned each; an empty table gives no rows.
    """
    prepare_workers(documents.sparkSession)
    return identified_texts(documents).mapInArrow(_scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
