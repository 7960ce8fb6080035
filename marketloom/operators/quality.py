"""Data-quality checks as one-row-per-check DataFrames.

Every check returns rows of (check_name, table_name, observed, expected,
passed).  Each is one aggregation over its table, so a whole report is a
handful of scans however large the tables grow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.numeric import distinct_in_block, number_block

REPORT_COLUMNS = ["check_name", "table_name", "observed", "expected", "passed"]


def _report(agg: DataFrame, check_name: str, table_name: str, expected: int) -> DataFrame:
    return agg.select(
        F.lit(check_name).alias("check_name"),
        F.lit(table_name).alias("table_name"),
        F.col("observed").cast("long").alias("observed"),
        F.lit(expected).cast("long").alias("expected"),
        (F.col("observed").cast("long") == F.lit(expected).cast("long")).alias("passed"),
    )


def count_check(df: DataFrame, condition: Column, check_name: str, table_name: str, expected: int = 0) -> DataFrame:
    """Rows satisfying ``condition`` (NULL counts as not satisfied)."""
    return _report(df.agg(F.count_if(F.coalesce(condition, F.lit(False))).alias("observed")), check_name, table_name, expected)


def check_keys_not_null(df: DataFrame, cols: Sequence[str], check_name: str, table_name: str) -> DataFrame:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return count_check(df, cond, check_name, table_name)


def check_market_keys(fact_market: DataFrame) -> DataFrame:
    """Market fact rows with a NULL date_key, asset_key or source; 0 expected."""
    return check_keys_not_null(fact_market, ["date_key", "asset_key", "source"], "market_keys_not_null", "curated.fact_market")


def check_macro_keys(fact_macro: DataFrame) -> DataFrame:
    """Macro fact rows with a NULL date_key or macro_series_key; 0 expected."""
    return check_keys_not_null(fact_macro, ["date_key", "macro_series_key"], "macro_keys_not_null", "curated.fact_macro")


def check_positive(df: DataFrame, col: str = "adjusted_close", table_name: str = "curated.fact_market") -> DataFrame:
    """Rows whose value is zero or negative; NULL passes."""
    return count_check(df, F.col(col) <= 0, "adjusted_close_positive", table_name)


def check_row_count(df: DataFrame, expected: int, check_name: str, table_name: str) -> DataFrame:
    return _report(df.agg(F.count(F.lit(1)).alias("observed")), check_name, table_name, expected)


def check_unique(df: DataFrame, cols: Sequence[str], table_name: str) -> DataFrame:
    """Key values held by more than one row (rows with a NULL key part skipped)."""
    keyed = df
    for c in cols:
        keyed = keyed.filter(F.col(c).isNotNull())
    repeats = keyed.groupBy(*cols).count().filter("count > 1")
    return _report(repeats.agg(F.count(F.lit(1)).alias("observed")), "unique:" + ",".join(cols), table_name, 0)


def check_foreign_key(fact: DataFrame, col: str, dim: DataFrame, dim_col: str, fact_name: str, dim_name: str) -> DataFrame:
    """Fact rows whose non-NULL key is absent from the dimension."""
    keys = fact.select(F.col(col).alias("_k")).filter(F.col("_k").isNotNull())
    orphans = keys.join(dim.select(F.col(dim_col).alias("_k")).distinct(), "_k", "left_anti")
    return _report(orphans.agg(F.count(F.lit(1)).alias("observed")), f"fk:{col}->{dim_name}", fact_name, 0)


def check_not_null(df: DataFrame, cols: Sequence[str], table_name: str) -> DataFrame:
    """One row per column: its NULL count, 0 expected (one scan for all columns)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("col"), F.col(c).alias("observed")) for c in cols])).alias("s")
    ).select(F.col("s.col").alias("col"), F.col("s.observed").alias("observed"))
    return stacked.select(
        F.concat(F.lit("not_null:"), F.col("col")).alias("check_name"),
        F.lit(table_name).alias("table_name"),
        F.col("observed").cast("long").alias("observed"),
        F.lit(0).cast("long").alias("expected"),
        (F.col("observed") == 0).alias("passed"),
    )


def union_reports(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class QualityGateFailed(RuntimeError):
    """The report was written, but at least one check failed."""


def key_violations(df: DataFrame, key: Sequence[str]) -> tuple[int, int]:
    """(rows with a NULL key part, key values held by more than one row) in one pass."""
    null_cond = F.lit(False)
    for c in key:
        null_cond = null_cond | F.col(c).isNull()
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.count_if(null_cond).alias("nulls"))
    row = per_key.agg(F.sum("nulls").alias("nulls"), F.count_if(F.col("n") > 1).alias("repeats")).first()
    return int(row["nulls"] or 0), int(row["repeats"] or 0)


class KeyCheckFailed(RuntimeError):
    """A load's key check refused the new table version."""


def keys_are_valid(df: DataFrame, key: Sequence[str]) -> bool:
    """Whether every key part is present and every key unique.

    One part of the key is a date or an integer.  Its values are counted as the bits of one number
    for each block of 64, so that one row is shuffled for each block, not for each key.
    """
    kinds = dict(df.dtypes)
    counted = next(c for c in key if kinds[c] in ("date", "int", "bigint"))
    number = F.unix_date(counted) if kinds[counted] == "date" else F.col(counted)
    others = [c for c in key if c != counted]
    blocks = df.groupBy(*others, number_block(number).alias("_block")).agg(F.count(F.lit(1)).alias("n"), distinct_in_block(number).alias("values"))
    complete = F.lit(True)
    for c in (*others, "_block"):
        complete = complete & F.col(c).isNotNull()
    return blocks.filter(~(complete & F.coalesce(F.col("n") == F.col("values"), F.lit(False)))).isEmpty()


def require_valid_keys(df: DataFrame, key: Sequence[str], table: str) -> None:
    """Raise unless every key part is present and every key unique; faults are counted only if there are any."""
    if not keys_are_valid(df, key):
        nulls, repeats = key_violations(df, key)
        raise KeyCheckFailed(f"{table}: {nulls} rows with a NULL key, {repeats} repeated keys {list(key)}")
