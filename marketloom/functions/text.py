"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def slug(c: Column) -> Column:
    """Lower-case, turning '/' and ' ' into '_': 'Changes/Growth' gives 'changes_growth'."""
    return F.translate(F.lower(c), "/ ", "__")


def slug_text(text: str) -> str:
    """The same rule for a Python string (used to name output columns)."""
    return text.lower().replace("/", "_").replace(" ", "_")
