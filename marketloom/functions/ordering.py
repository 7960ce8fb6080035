"""Ordering by a listed label order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_rank(c: Column, labels: Sequence[str]) -> Column:
    """1-based position of ``c`` in ``labels`` (exact match), NULL if unlisted."""
    return F.nullif(F.array_position(F.array(*[F.lit(x) for x in labels]), c), F.lit(0)).cast("int")
