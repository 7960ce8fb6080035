"""Small steps that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.session import shared_folder, ship_package

# Rows of one or two numbers that are sent to every executor (about 32 MB); larger sides are joined by a shuffle.
BROADCAST_ROWS = 2_000_000

# Rows that a Python worker is sent at once: whole texts are some kilobytes each, and both sides hold a few batches.
BATCH_ROWS = 1000


def prepare_workers(spark: SparkSession) -> None:
    """Let Python workers import this package, and send them texts in small batches from now on in this session."""
    ship_package(spark)
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(rows)) <= BATCH_ROWS:
        spark.conf.set(rows, BATCH_ROWS)


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the cluster's shared folder, where a lost executor takes nothing along."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def sized(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if it has few enough rows; it must be cheap to count."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def identified_texts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, null as the empty text: other columns can't clash with those of an operator."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def salted(column: str, salts: int) -> F.Column:
    """One of ``salts`` numbers that deals the rows of a large group out to as many tasks."""
    return F.pmod(F.xxhash64(column), F.lit(salts)).cast("int")


def salts_met() -> F.Column:
    """Aggregate of ``salt`` (at most 63 of them): which ones a group has, as bits."""
    return F.bit_or(F.expr("shiftleft(1L, salt)"))


def each_salt(met: str, salts: int) -> F.Column:
    """One row for each salt in the bits of :func:`salts_met`, so that a group's one result can be joined by key and salt."""
    return F.explode(F.filter(F.sequence(F.lit(0), F.lit(salts - 1)), lambda s: F.getbit(F.col(met), s) == 1))


def text_id() -> F.Column:
    """A number that stands for a text, null as the empty one; among a billion texts, two share one with a chance of 3 %."""
    return F.xxhash64(F.coalesce(F.col("text"), F.lit("")))


def hash_share(column: str, seed: str) -> F.Column:
    """An even number from 0 to 1 that only depends on the value and the seed; for samples that repeat."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(column)), F.lit(1 << 30)) / F.lit(float(1 << 30))
