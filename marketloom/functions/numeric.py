"""Numeric casts and guarded arithmetic.

Prices are stored as DECIMAL(38,18) and computed on as DOUBLE.  Casting a
double to a decimal in Spark goes through the double's shortest decimal
form, so 87.292621 stays 87.292621 rather than its binary expansion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

PRICE = DecimalType(38, 18)


def to_price(c: Column) -> Column:
    """DECIMAL(38,18) of a double or numeric text; NaN and overflow give NULL."""
    return c.try_cast(PRICE)


def to_volume(c: Column) -> Column:
    """Whole-number BIGINT of a double; NaN gives NULL."""
    return c.try_cast(LongType())


def ratio_minus_one(current: Column, previous: Column) -> Column:
    """current / previous - 1; NULL when either is NULL or previous is 0."""
    return F.try_divide(current, previous) - F.lit(1.0)


def safe_log(c: Column) -> Column:
    """Natural log; NULL for zero or negative input instead of -inf/NaN."""
    return F.when(c > 0, F.log(c))


# Numeric text accepted as a decimal observation value: optional sign,
# digits with an optional fractional part, or a bare fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def is_decimal_text(c: Column) -> Column:
    return c.rlike(DECIMAL_TEXT) & c.try_cast(PRICE).isNotNull()


def number_block(number: Column) -> Column:
    """The block of 64 consecutive integers that holds ``number``."""
    return F.shiftright(number, 6)


def distinct_in_block(number: Column) -> Column:
    """Aggregate: how many different integers of one :func:`number_block` there are, counted as the bits of one number."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), number.bitwiseAND(F.lit(63)).cast("int"))
    return F.bit_count(F.bit_or(bit))
