"""Staging and star-schema operators.

Two facts of different grain (daily market bars, monthly macro values)
share one date dimension.  Dimensions are insert-if-absent: existing
members keep their surrogate keys and attributes forever, and new
members are numbered after the current maximum.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.dates import date_key, date_parts
from marketloom.operators.joins import calendar_broadcast
from marketloom.session import shared_folder
from marketloom.sources.frames import MEASURES

# Vendor tags of the two price feeds in the staging table.
SOURCE_FRAMES = "yahoo"
SOURCE_JSON = "tiingo"

STAGING_KEY = ["source", "symbol", "price_date"]


def conform_source(raw: DataFrame, source: str) -> DataFrame:
    """Tag a raw price table with its vendor and drop the load time."""
    return raw.select(F.lit(source).alias("source"), "symbol", "price_date", *MEASURES)


def stage_market_prices(raw_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Union of both vendors' raw tables, tagged by source and never reconciled."""
    parts = [conform_source(df, src) for src, df in raw_by_source.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_dates(df: DataFrame, date_col: str) -> DataFrame:
    """full_date: the distinct non-NULL dates of one column."""
    return df.select(F.col(date_col).alias("full_date")).filter(F.col("full_date").isNotNull()).distinct()


def insert_if_absent(target: DataFrame | None, batch: DataFrame, on: Sequence[str]) -> DataFrame:
    """Add batch rows whose key is unseen; existing rows always win.

    Within the batch the first row per key (in no particular order) is
    taken, as a conflicting insert would be skipped.
    """
    batch = batch.dropDuplicates(list(on))
    if target is None:
        return batch
    return target.unionByName(batch.join(target.select(*on), list(on), "left_anti"))


def order_by_date(df: DataFrame, date_col: str, *then: str) -> DataFrame:
    """Ascending date order for output, then by further columns; ties stay in no particular order."""
    return df.orderBy(F.col(date_col).asc(), *then)


def build_date_dimension(dates: DataFrame) -> DataFrame:
    """date_key, full_date, year, month, day, quarter for each given date."""
    d = F.col("full_date")
    return dates.select(date_key(d).alias("date_key"), d, *date_parts(d))


def conform_date_dimension(existing: DataFrame | None, *dated: DataFrame) -> DataFrame:
    """The date dimension with every unseen date of ``dated`` added.

    Each frame in ``dated`` has one column ``full_date``.  Existing rows
    are never changed or removed; the result is one row per date seen so
    far (not a dense calendar).
    """
    dates = dated[0]
    for d in dated[1:]:
        dates = dates.unionByName(d)
    dates = dates.filter(F.col("full_date").isNotNull()).distinct()
    if existing is None:
        return build_date_dimension(dates)
    new = dates.join(calendar_broadcast(existing.select("full_date")), "full_date", "left_anti")
    return existing.unionByName(build_date_dimension(new))


def first_entries(catalog: DataFrame, key: str, order: Sequence[F.Column]) -> DataFrame:
    """The earliest catalogue entry of each key, by ``order``.

    A catalogue holds a handful of entries per key, so the per-key window
    is small whatever the catalogue's size.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return catalog.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def consecutive_numbers(df: DataFrame, order: Sequence[str], out: str, offset: int = 0) -> DataFrame:
    """Adds ``out`` = offset + 1, 2, … in ``order``; ``order`` must make the order total.

    The rows are never gathered in one task: they
    are range-partitioned and sorted by ``order`` and checkpointed to the
    shared folder (so every pass sees the same layout, even after a lost
    executor); one small job counts each partition's rows, and a row's
    number is its rank inside its partition plus the rows of all earlier
    partitions.
    """
    cols = [F.col(c).asc_nulls_last() for c in order]
    shared_folder(df.sparkSession)  # checkpoints go to the cluster's shared folder
    parts = df.repartitionByRange(*cols).sortWithinPartitions(*cols).withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = sorted((r["_part"], r["n"]) for r in parts.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    starts, running = [], offset
    for part, n in counts:
        starts.append((part, running))
        running += n
    start_df = df.sparkSession.createDataFrame(starts or [(0, offset)], "_part int, _start long")
    ranked = parts.withColumn("_rank", F.row_number().over(Window.partitionBy("_part").orderBy(*cols)))
    return (
        ranked.join(F.broadcast(start_df), "_part")
        .withColumn(out, (F.col("_start") + F.col("_rank")).cast("int"))
        .drop("_part", "_rank", "_start")
    )


def assign_surrogate_keys(
    existing: DataFrame | None, members: DataFrame, natural_key: str, key_col: str, order: Sequence[str]
) -> DataFrame:
    """Existing members unchanged, plus unseen members numbered after the maximum key.

    New members are numbered 1, 2, … in ``order`` (which must make the
    order total) and offset by the current maximum, so keys never change
    once given.
    """
    if existing is None:
        return consecutive_numbers(members, order, key_col)
    offset = existing.agg(F.max(key_col)).first()[0] or 0
    new = members.join(existing.select(natural_key), natural_key, "left_anti")
    numbered = consecutive_numbers(new, order, key_col, offset)
    return existing.unionByName(numbered.select(*existing.columns))


def seed_asset_dimension(existing: DataFrame | None, catalog: DataFrame) -> DataFrame:
    """asset_key, symbol, asset_name, asset_type from the asset catalogue.

    Only each symbol's earliest entry counts (ties: smallest name, NULL
    last); later restatements never update a member.  Names and types are
    copied exactly.
    """
    first = first_entries(
        catalog.filter(F.col("symbol").isNotNull()),
        "symbol",
        [F.col("added_at").asc(), F.col("asset_name").asc_nulls_last()],
    )
    keyed = assign_surrogate_keys(existing, first, "symbol", "asset_key", ["added_at", "symbol"])
    return keyed.select("asset_key", "symbol", "asset_name", "asset_type")


MACRO_SERIES_REQUIRED = ["series_id", "series_name", "category", "frequency"]


def macro_series_entries(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(admissible, quarantined) earliest entries of the series catalogue.

    Each series' earliest entry (ties: smallest name) decides; an entry
    missing a required attribute (frequency in practice) is quarantined
    and its series left out.
    """
    first = first_entries(
        catalog.filter(F.col("series_id").isNotNull()),
        "series_id",
        [F.col("added_at").asc(), F.col("series_name").asc_nulls_last()],
    )
    complete = F.lit(True)
    for c in MACRO_SERIES_REQUIRED:
        complete = complete & F.col(c).isNotNull()
    return first.filter(complete), first.filter(~complete)


def seed_macro_series_dimension(existing: DataFrame | None, catalog: DataFrame) -> DataFrame:
    """macro_series_key, series_id, series_name, category, frequency."""
    admissible, _ = macro_series_entries(catalog)
    keyed = assign_surrogate_keys(existing, admissible, "series_id", "macro_series_key", ["added_at", "series_id"])
    return keyed.select("macro_series_key", "series_id", "series_name", "category", "frequency")


def load_fact_market(staged: DataFrame, dim_date: DataFrame, dim_asset: DataFrame) -> DataFrame:
    """date_key, asset_key, source, the measures and the symbol for every staged row of a known symbol.

    Symbols missing from the asset dimension drop silently.  A staged date
    missing from the date dimension keeps a NULL date_key, which the
    load's key check then refuses.
    """
    assets = F.broadcast(dim_asset.select("asset_key", "symbol"))  # one row a symbol; the staged rows stay where they are
    dates = calendar_broadcast(dim_date.select("date_key", F.col("full_date").alias("price_date")))
    return (
        staged.join(assets, "symbol", "inner")
        .join(dates, "price_date", "left")
        .select("date_key", "asset_key", "source", *MEASURES, "symbol")
    )


def load_fact_macro(raw: DataFrame, dim_date: DataFrame, dim_series: DataFrame) -> DataFrame:
    """date_key, macro_series_key, value and series_id for every observation of a known series."""
    series = dim_series.select("macro_series_key", "series_id")
    dates = calendar_broadcast(dim_date.select("date_key", F.col("full_date").alias("observation_date")))
    return (
        raw.join(series, "series_id", "inner")
        .join(dates, "observation_date", "left")
        .select("date_key", "macro_series_key", "value", "series_id")
    )


def market_history(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_asset: DataFrame,
    symbols: Sequence[str] | None,
    source: str | None,
) -> DataFrame:
    """full_date, symbol, source, adjusted_close for listed symbols of one vendor.

    ``None`` lists every symbol or every vendor.  The listed symbols are
    turned into their asset keys first, so the filter reaches the fact
    scan (Parquet statistics skip row groups of other assets).
    """
    assets = dim_asset.select("asset_key", "symbol")
    if symbols is not None:
        assets = assets.filter(F.col("symbol").isin(list(symbols)))
        keys = [r.asset_key for r in assets.select("asset_key").collect()]
        fact = fact.filter(F.col("asset_key").isin(keys))
    if source is not None:
        fact = fact.filter(F.col("source") == source)
    return (
        fact.join(assets, "asset_key", "inner")
        .join(calendar_broadcast(dim_date.select("date_key", "full_date")), "date_key", "inner")
        .select("full_date", "symbol", "source", "adjusted_close")
    )


def macro_history(fact: DataFrame, dim_date: DataFrame, dim_series: DataFrame) -> DataFrame:
    """full_date, series_id, value for every macro fact row."""
    return (
        fact.join(dim_series.select("macro_series_key", "series_id"), "macro_series_key", "inner")
        .join(calendar_broadcast(dim_date.select("date_key", "full_date")), "date_key", "inner")
        .select("full_date", "series_id", "value")
    )


def whole_history(market: DataFrame, macro: DataFrame) -> DataFrame:
    """full_date, source, entity, value: both star queries' rows in one layout."""
    prices = market.select("full_date", "source", F.col("symbol").alias("entity"), F.col("adjusted_close").alias("value"))
    return prices.union(macro.select("full_date", F.lit("macro"), "series_id", "value"))
