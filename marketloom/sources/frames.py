"""The daily-frame vendor: landed bar rows to the raw bar layout."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.dates import calendar_date
from marketloom.functions.numeric import to_price, to_volume

MEASURES = ["open", "high", "low", "close", "adjusted_close", "volume"]


def frame_bars(frames: DataFrame) -> DataFrame:
    """Rename and cast landed frame rows into the raw bar layout, row for row.

    price_date is the calendar date of ``bar_date`` (no zone shift); the
    prices become DECIMAL(38,18) of each double's shortest decimal form
    and volume a BIGINT, NaN giving NULL.  Both close and adjusted close
    are kept.  ``bar_date`` stays so copies can still be told apart.
    """
    return frames.select(
        "run_id",
        "symbol",
        "fetched_at",
        calendar_date(F.col("bar_date")).alias("price_date"),
        to_price(F.col("open")).alias("open"),
        to_price(F.col("high")).alias("high"),
        to_price(F.col("low")).alias("low"),
        to_price(F.col("close")).alias("close"),
        to_price(F.col("adj_close")).alias("adjusted_close"),
        to_volume(F.col("volume")).alias("volume"),
        # The time of day is not part of the raw layout, but two rows that
        # differ only there are still distinct landed rows.
        F.col("bar_date"),
    )


def normalize_price_frames(frames: DataFrame) -> DataFrame:
    """:func:`frame_bars` with rows landed twice collapsed to one.

    Rows that differ in any landed value, the bar's time of day included,
    all stay.
    """
    return frame_bars(frames).dropDuplicates().drop("bar_date")


def restrict_history(
    bars: DataFrame,
    symbols: Sequence[str],
    start: date | None = date(2000, 1, 1),
    key: str = "symbol",
    date_col: str = "price_date",
) -> DataFrame:
    """Keep the listed entities (exact match) from ``start`` on; None keeps every date."""
    cond = F.col(key).isin(list(symbols))
    if start is not None:
        cond = cond & (F.col(date_col) >= F.lit(start))
    return bars.filter(cond)


def values_differ(cols: Sequence[str] = MEASURES) -> F.Column:
    """Over a group of bars: whether two of them differ in any value, a missing one included.

    Bars are told apart by a 64-bit hash of all values, so that grouping them moves
    and holds two numbers a bar.  A hash skips missing values, hence the flags.
    """
    values = F.xxhash64(*cols, *[F.col(c).isNull() for c in cols])
    return F.min(values) != F.max(values)
