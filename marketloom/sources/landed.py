"""Landed feed tables, read with declared schemas.

A fetch run asks one vendor for a list of keys (symbols or series ids);
whatever the vendor answered lands in that feed's table tagged with the
run id.  ``fetch_runs`` logs every run.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FEED_FRAMES = "price_frames"
FEED_PRICE_PAYLOADS = "price_payloads"
FEED_MACRO_PAYLOADS = "macro_payloads"

FETCH_RUNS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("feed", StringType()),
        StructField("started_at", TimestampNTZType()),
        StructField("start_date", DateType()),
        StructField("requested", ArrayType(StringType())),
    ]
)

PRICE_FRAMES = StructType(
    [
        StructField("symbol", StringType()),
        StructField("bar_date", TimestampNTZType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("adj_close", DoubleType()),
        StructField("volume", DoubleType()),
        StructField("run_id", LongType()),
        StructField("fetched_at", TimestampNTZType()),
    ]
)

PRICE_PAYLOADS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("symbol", StringType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("body", StringType()),
    ]
)

MACRO_PAYLOADS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("series_id", StringType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("body", StringType()),
    ]
)

ASSET_CATALOG = StructType(
    [
        StructField("symbol", StringType()),
        StructField("asset_name", StringType()),
        StructField("asset_type", StringType()),
        StructField("added_at", TimestampNTZType()),
    ]
)

SERIES_CATALOG = StructType(
    [
        StructField("series_id", StringType()),
        StructField("series_name", StringType()),
        StructField("category", StringType()),
        StructField("frequency", StringType()),
        StructField("units", StringType()),
        StructField("change_transform", StringType()),
        StructField("added_at", TimestampNTZType()),
    ]
)

RUN_LANDINGS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("landed_at", TimestampNTZType()),
        StructField("rows_landed", LongType()),
    ]
)

SCHEMAS = {
    "fetch_runs": FETCH_RUNS,
    "price_frames": PRICE_FRAMES,
    "price_payloads": PRICE_PAYLOADS,
    "macro_payloads": MACRO_PAYLOADS,
    "asset_catalog": ASSET_CATALOG,
    "series_catalog": SERIES_CATALOG,
}


def read_landed_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table, ``<folder>/<name>.parquet``, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_run_landings(spark: SparkSession, folder: str) -> DataFrame:
    """When each fetch run had landed in full, and with how many rows."""
    return spark.read.schema(RUN_LANDINGS).parquet(f"{folder.rstrip('/')}/run_landings.parquet")


@dataclass
class Landed:
    """The six landed inputs of one warehouse load."""

    fetch_runs: DataFrame
    price_frames: DataFrame
    price_payloads: DataFrame
    macro_payloads: DataFrame
    asset_catalog: DataFrame
    series_catalog: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Landed:
        return cls(**{name: read_landed_table(spark, folder, name) for name in SCHEMAS})

    def of_runs(self, runs: DataFrame) -> Landed:
        """What the given runs (``run_id``) landed, with both catalogues whole.

        The range of their ids reaches the scans, which skip files and row groups of other runs.
        """
        low, high = runs.agg(F.min("run_id"), F.max("run_id")).first()
        kept = F.broadcast(runs.select("run_id"))  # one number for each fetch run

        def part(df: DataFrame) -> DataFrame:
            return df.filter(F.col("run_id").between(low, high)).join(kept, "run_id", "left_semi").select(df.columns)

        feeds = ("fetch_runs", FEED_FRAMES, FEED_PRICE_PAYLOADS, FEED_MACRO_PAYLOADS)
        return replace(self, **{name: part(getattr(self, name)) for name in feeds})
