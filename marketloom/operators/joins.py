"""Join sides and how they are allowed to be broadcast.

Dimension tables read from Parquet need no hint: Spark's planner knows
their file size and broadcasts them only below
``spark.sql.autoBroadcastJoinThreshold``, falling back to a shuffle join
above it; adaptive execution re-checks the real size of shuffled sides at
run time.  An explicit broadcast is used only for sides whose size has a
proven bound that does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calendar_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a side whose size is bounded by the calendar.

    Use only for frames with at most one row per calendar day or month
    (a date dimension, a month spine, one entity's daily series): a
    century of days is under 40,000 rows whatever the data volume.
    """
    return F.broadcast(df)
