"""The whole warehouse run: raw → staging → both stars → checks.

Steps, in order, each writing one table version at most:

1-3. replay the three feeds' new runs into their raw tables
4.   stage both price vendors (key-checked)
5.   conform the date dimension (insert if absent)
6.   seed the asset dimension (insert if absent)
7.   load the market fact (key-checked)
8.   seed the macro-series dimension (insert if absent)
9.   load the macro fact (key-checked)

then the four post-load checks.

Raw, staging and fact tables are cut into the same buckets of symbols or series, so rows are
shuffled once, on their way into the raw tables.
A refresh rebuilds the buckets that hold a symbol or series which a new run requested or a new
catalogue entry made known; it neither reads nor writes the others, and writes nothing when nothing is new.  Completed steps are recorded in a
progress table; a restarted run with the same load time skips them.
Every step is also safe to redo: replays resume from their position,
dimension seeds add only unseen members, buckets are rebuilt from the table
before them, and new runs count as taken up only when the last step is done, so a crash inside a write never changes the outcome.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from marketloom.operators import quality as q
from marketloom.operators import warehouse as wh
from marketloom.plans import ingest
from marketloom.session import shared_folder
from marketloom.sources import fs
from marketloom.sources.landed import FEED_FRAMES, FEED_MACRO_PAYLOADS, FEED_PRICE_PAYLOADS, Landed
from marketloom.sources.tables import Warehouse

STAGING = "staging.market_prices"
DIM_DATE = "curated.dim_date"
DIM_ASSET = "curated.dim_asset"
DIM_SERIES = "curated.dim_macro_series"
FACT_MARKET = "curated.fact_market"
FACT_MACRO = "curated.fact_macro"
SERIES_QUARANTINE = "quarantine.series_catalog"
REPORT = "audit.post_load_checks"
STATUS = "audit.refresh_status"
PROGRESS = "_progress/refresh"
# Runs that staging and facts have taken up, and what the last refresh loaded anew.
REFRESHED_RUNS = "audit.refreshed_runs"
REFRESHED_ASSETS = "audit.refreshed_assets"
SOURCES = {FEED_FRAMES: wh.SOURCE_FRAMES, FEED_PRICE_PAYLOADS: wh.SOURCE_JSON}

DIM_DATE_SCHEMA = StructType(
    [
        StructField("date_key", IntegerType()),
        StructField("full_date", DateType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day", IntegerType()),
        StructField("quarter", IntegerType()),
    ]
)
DIM_ASSET_SCHEMA = StructType(
    [
        StructField("asset_key", IntegerType()),
        StructField("symbol", StringType()),
        StructField("asset_name", StringType()),
        StructField("asset_type", StringType()),
    ]
)
DIM_SERIES_SCHEMA = StructType(
    [
        StructField("macro_series_key", IntegerType()),
        StructField("series_id", StringType()),
        StructField("series_name", StringType()),
        StructField("category", StringType()),
        StructField("frequency", StringType()),
    ]
)
STEPS = [
    "ingest_frames",
    "ingest_price_payloads",
    "ingest_macro_payloads",
    "stage_market_prices",
    "conform_date_dimension",
    "seed_asset_dimension",
    "load_fact_market",
    "seed_macro_series_dimension",
    "load_fact_macro",
]


class RefreshStopped(RuntimeError):
    """Raised by a stop hook to interrupt a refresh (used to test restarts)."""


@dataclass
class Star:
    """The curated tables of a built warehouse."""

    staging: DataFrame
    dim_date: DataFrame
    dim_asset: DataFrame
    dim_series: DataFrame
    fact_market: DataFrame
    fact_macro: DataFrame
    raw_macro: DataFrame

    @classmethod
    def read(cls, warehouse: Warehouse) -> Star:
        return cls(
            staging=warehouse.read(STAGING),
            dim_date=warehouse.read(DIM_DATE, DIM_DATE_SCHEMA),
            dim_asset=warehouse.read(DIM_ASSET, DIM_ASSET_SCHEMA),
            dim_series=warehouse.read(DIM_SERIES, DIM_SERIES_SCHEMA),
            fact_market=warehouse.read(FACT_MARKET),
            fact_macro=warehouse.read(FACT_MACRO),
            raw_macro=warehouse.read(ingest.RAW_TABLES[FEED_MACRO_PAYLOADS], ingest.RAW_MACRO),
        )


def create_layer_tables(warehouse: Warehouse) -> None:
    """Create the raw, staging and curated tables, empty, where missing."""
    from pyspark.sql.types import DecimalType, LongType

    price = DecimalType(38, 18)
    measures = [
        StructField("open", price),
        StructField("high", price),
        StructField("low", price),
        StructField("close", price),
        StructField("adjusted_close", price),
        StructField("volume", LongType()),
    ]
    schemas = {
        STAGING: StructType(
            [StructField("source", StringType()), StructField("symbol", StringType()), StructField("price_date", DateType()), *measures]
        ),
        DIM_DATE: DIM_DATE_SCHEMA,
        DIM_ASSET: DIM_ASSET_SCHEMA,
        DIM_SERIES: DIM_SERIES_SCHEMA,
        FACT_MARKET: StructType(
            [StructField("date_key", IntegerType()), StructField("asset_key", IntegerType()), StructField("source", StringType()), *measures]
        ),
        FACT_MACRO: StructType(
            [StructField("date_key", IntegerType()), StructField("macro_series_key", IntegerType()), StructField("value", price)]
        ),
    }
    schemas |= {table: ingest.RAW_SCHEMAS[feed] for feed, table in ingest.RAW_TABLES.items()}
    for table, schema in schemas.items():
        if not warehouse.exists(table):
            empty = warehouse.spark.createDataFrame([], schema)
            if table in (DIM_DATE, DIM_ASSET, DIM_SERIES):
                warehouse.write(table, empty)
            else:
                warehouse.write_buckets(table, empty, F.lit(0), None)


def _open_run(warehouse: Warehouse, load_time: datetime) -> tuple[int, set[str]]:
    """Number of the refresh to run and the steps it has done.

    That is the last refresh if it was stopped and had the same load time,
    else a new one, which looks at all that has landed since.
    """
    path = f"{warehouse.root}/{PROGRESS}"
    names = [n for n in fs.list_names(warehouse.spark, path) if n.endswith(".json") and not n.startswith(".")]
    last = max((int(n.split("-")[0]) for n in names), default=0)
    records = [json.loads(fs.read_text(warehouse.spark, f"{path}/{n}")) for n in names if int(n.split("-")[0]) == last]
    done = {r["step"] for r in records if r["load_time"] == load_time.isoformat()}
    return (last, done) if done and done != set(STEPS) else (last + 1, set())


def _mark_done(warehouse: Warehouse, number: int, load_time: datetime, step: str) -> None:
    path = f"{warehouse.root}/{PROGRESS}"
    fs.mkdirs(warehouse.spark, path)
    record = json.dumps({"step": step, "load_time": load_time.isoformat()})
    fs.write_text(warehouse.spark, f"{path}/{number:06d}-{STEPS.index(step):02d}-{step}.json", record)


def record_outcome(warehouse: Warehouse, table: str, report: DataFrame, fail: bool) -> None:
    """Write ``status``, ``checks`` and ``failed_checks`` of a check report; then raise if ``fail`` and any failed."""
    label = F.concat_ws(" ", "table_name", "check_name")
    failed = F.array_sort(F.collect_list(F.when(~F.col("passed"), label)))
    outcome = report.agg(F.count("*").alias("checks"), failed.alias("failed_checks"))
    status = F.when(F.size("failed_checks") > 0, "failed").otherwise("success").alias("status")
    warehouse.write(table, outcome.select(status, "checks", "failed_checks"))
    found = warehouse.read(table).first()
    if fail and found.failed_checks:
        raise q.QualityGateFailed(f"{len(found.failed_checks)} checks failed: {', '.join(found.failed_checks)}")


def requested_keys(warehouse: Warehouse, landed: Landed, *feeds: str) -> DataFrame:
    """feed, key: what accepted runs requested that staging and facts have not taken up yet."""
    applied = warehouse.read(ingest.APPLIED_TABLE, ingest.APPLIED).filter("accepted").filter(F.col("feed").isin(*feeds))
    known = warehouse.read(REFRESHED_RUNS, ingest.APPLIED)
    new = applied.join(known, ["feed", "run_id"], "left_anti").select("run_id")
    runs = landed.fetch_runs.join(new, "run_id", "left_semi")
    return runs.select("feed", F.explode("requested").alias("key")).filter("key is not null").distinct()


def _buckets(warehouse: Warehouse, table: str, *keys: DataFrame) -> list[int] | None:
    """Buckets of ``table`` that hold any of the keys; None, for all buckets, if there is no such table yet."""
    if not warehouse.exists(table):
        return None
    return sorted({b for k in keys for b in ingest.touched_buckets(k, k.columns[0])})


def stage_step(warehouse: Warehouse, landed: Landed) -> None:
    """Stage the symbols that new runs of either vendor requested."""
    buckets = _buckets(warehouse, STAGING, requested_keys(warehouse, landed, *SOURCES).select("key"))
    if buckets == []:
        return
    raw = {source: warehouse.read_buckets(ingest.RAW_TABLES[feed], buckets, ingest.RAW_PRICES) for feed, source in SOURCES.items()}
    warehouse.write_buckets(
        STAGING,
        wh.stage_market_prices(raw),
        ingest.key_bucket("symbol"),
        buckets,
        check=lambda w: q.require_valid_keys(w, wh.STAGING_KEY, STAGING),
        sort_within=["symbol", "source", "price_date"],
        placed=True,
    )


def _write_grown(warehouse: Warehouse, table: str, existing: DataFrame | None, dim: DataFrame, **options) -> None:
    """Write a dimension, unless it has no new members."""
    shared_folder(warehouse.spark)
    dim = dim.checkpoint()
    if existing is None or dim.count() > existing.count():
        warehouse.write(table, dim, **options)


def date_dimension_step(warehouse: Warehouse, landed: Landed) -> None:
    """Add the dates of what this refresh staged and of the series that new runs requested."""
    raw_macro = ingest.RAW_TABLES[FEED_MACRO_PAYLOADS]
    existing = warehouse.read(DIM_DATE)
    # Without a date dimension, all dates are new.
    touched = lambda table, *feeds: None if existing is None else _buckets(warehouse, table, requested_keys(warehouse, landed, *feeds).select("key"))
    staged = warehouse.read_buckets(STAGING, touched(STAGING, *SOURCES))
    observed = warehouse.read_buckets(raw_macro, touched(raw_macro, FEED_MACRO_PAYLOADS), ingest.RAW_MACRO)
    dim = wh.conform_date_dimension(existing, wh.distinct_dates(staged, "price_date"), wh.distinct_dates(observed, "observation_date"))
    # Keys are unique by construction: a date enters only if unseen.
    _write_grown(warehouse, DIM_DATE, existing, dim, sort_within=["full_date"])


def asset_dimension_step(warehouse: Warehouse, landed: Landed) -> None:
    existing = warehouse.read(DIM_ASSET)
    _write_grown(warehouse, DIM_ASSET, existing, wh.seed_asset_dimension(existing, landed.asset_catalog))


def _unloaded(warehouse: Warehouse, dimension: str, fact: str) -> tuple[DataFrame, int]:
    """Members that joined a dimension after its fact was last written, and the greatest key now; keys only grow."""
    members = warehouse.read(dimension)
    key = members.columns[0]
    loaded = (warehouse.current(fact) or {}).get("greatest_key", 0)
    return members.filter(F.col(key) > loaded), members.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]


def fact_market_step(warehouse: Warehouse, landed: Landed) -> None:
    """Load the symbols that new runs requested or that the asset dimension has gained."""
    requested = requested_keys(warehouse, landed, *SOURCES)
    gained, greatest = _unloaded(warehouse, DIM_ASSET, FACT_MARKET)
    assets = warehouse.read(DIM_ASSET).select("asset_key", F.col("symbol").alias("key"))
    source = F.when(F.col("feed") == FEED_FRAMES, wh.SOURCE_FRAMES).otherwise(wh.SOURCE_JSON).alias("source")
    both = F.explode(F.array(*map(F.lit, SOURCES.values()))).alias("source")
    loaded = requested.join(assets, "key").select(source, "asset_key").union(gained.select(both, "asset_key")).distinct()
    warehouse.write(REFRESHED_ASSETS, loaded.coalesce(1))
    buckets = _buckets(warehouse, FACT_MARKET, requested.select("key"), gained.select("symbol"))
    if buckets == []:
        return
    fact = wh.load_fact_market(warehouse.read_buckets(STAGING, buckets), warehouse.read(DIM_DATE), warehouse.read(DIM_ASSET))
    warehouse.write_buckets(
        FACT_MARKET,
        fact,
        ingest.key_bucket("symbol"),
        buckets,
        columns=[c for c in fact.columns if c != "symbol"],
        check=lambda w: q.require_valid_keys(w, ["date_key", "asset_key", "source"], FACT_MARKET),
        properties={"greatest_key": greatest},
        sort_within=["asset_key", "source", "date_key"],
        placed=True,
    )


def series_dimension_step(warehouse: Warehouse, landed: Landed) -> None:
    """Add new series; entries that lack a required attribute are set aside instead."""
    existing = warehouse.read(DIM_SERIES)
    _, quarantined = wh.macro_series_entries(landed.series_catalog)
    set_aside = warehouse.read(SERIES_QUARANTINE)
    if set_aside is None or quarantined.count() != set_aside.count():
        warehouse.write(SERIES_QUARANTINE, quarantined)
    _write_grown(warehouse, DIM_SERIES, existing, wh.seed_macro_series_dimension(existing, landed.series_catalog))


def fact_macro_step(warehouse: Warehouse, landed: Landed) -> None:
    """Load the series that new runs requested or that the series dimension has gained."""
    gained, greatest = _unloaded(warehouse, DIM_SERIES, FACT_MACRO)
    requested = requested_keys(warehouse, landed, FEED_MACRO_PAYLOADS)
    buckets = _buckets(warehouse, FACT_MACRO, requested.select("key"), gained.select("series_id"))
    if buckets == []:
        return
    raw = warehouse.read_buckets(ingest.RAW_TABLES[FEED_MACRO_PAYLOADS], buckets, ingest.RAW_MACRO)
    fact = wh.load_fact_macro(raw, warehouse.read(DIM_DATE), warehouse.read(DIM_SERIES))
    warehouse.write_buckets(
        FACT_MACRO,
        fact,
        ingest.key_bucket("series_id"),
        buckets,
        columns=[c for c in fact.columns if c != "series_id"],
        check=lambda w: q.require_valid_keys(w, ["date_key", "macro_series_key"], FACT_MACRO),
        properties={"greatest_key": greatest},
        sort_within=["macro_series_key", "date_key"],
        placed=True,
    )


def take_up_runs(warehouse: Warehouse) -> None:
    """Note that staging and facts hold all applied runs, and drop what no table uses any more."""
    applied, known = warehouse.read(ingest.APPLIED_TABLE, ingest.APPLIED), warehouse.read(REFRESHED_RUNS, ingest.APPLIED)
    if not warehouse.exists(REFRESHED_RUNS) or applied.count() > known.count():
        warehouse.write(REFRESHED_RUNS, applied)
    for table in (STAGING, DIM_DATE, DIM_ASSET, DIM_SERIES, FACT_MARKET, FACT_MACRO, REFRESHED_RUNS, REFRESHED_ASSETS):
        warehouse.release_superseded(table)


def refresh_market(warehouse: Warehouse, landed: Landed, load_time: datetime) -> None:
    """The market half of a refresh: both price feeds, staging, dates, assets and the market fact."""
    for feed in SOURCES:
        ingest.replay_feed(warehouse, landed, feed, load_time)
    for step in (stage_step, date_dimension_step, asset_dimension_step, fact_market_step):
        step(warehouse, landed)
    take_up_runs(warehouse)


def expected_series_count(landed: Landed) -> int:
    admissible, _ = wh.macro_series_entries(landed.series_catalog)
    return admissible.count()


def post_load_checks(star: Star, expected_series: int) -> DataFrame:
    return q.union_reports(
        [
            q.check_market_keys(star.fact_market),
            q.check_macro_keys(star.fact_macro),
            q.check_positive(star.fact_market),
            q.check_row_count(star.dim_series, expected_series, "macro_series_count", "curated.dim_macro_series"),
        ]
    )


def build_warehouse(
    warehouse: Warehouse,
    landed: Landed,
    load_time: datetime,
    stop: Callable[[str, str], None] | None = None,
) -> None:
    """Run steps 1-9; a run that was stopped goes on where it was.

    ``stop(step, phase)`` is called before a step (``"start"``), inside
    its table write (``"write"``) and after it (``"done"``); raising
    there simulates a crash.
    """
    number, done = _open_run(warehouse, load_time)

    def hook(step: str, phase: str) -> None:
        if stop:
            stop(step, phase)

    def run(step: str, body: Callable[[], None]) -> None:
        if step in done:
            return
        hook(step, "start")
        body()
        hook(step, "write")
        _mark_done(warehouse, number, load_time, step)
        hook(step, "done")

    run("ingest_frames", lambda: ingest.replay_feed(warehouse, landed, FEED_FRAMES, load_time))
    run("ingest_price_payloads", lambda: ingest.replay_feed(warehouse, landed, FEED_PRICE_PAYLOADS, load_time))
    run("ingest_macro_payloads", lambda: ingest.replay_feed(warehouse, landed, FEED_MACRO_PAYLOADS, load_time))
    run("stage_market_prices", lambda: stage_step(warehouse, landed))
    run("conform_date_dimension", lambda: date_dimension_step(warehouse, landed))
    run("seed_asset_dimension", lambda: asset_dimension_step(warehouse, landed))
    run("load_fact_market", lambda: fact_market_step(warehouse, landed))
    run("seed_macro_series_dimension", lambda: series_dimension_step(warehouse, landed))
    run("load_fact_macro", lambda: fact_macro_step(warehouse, landed))
    take_up_runs(warehouse)


def refresh_warehouse(
    warehouse: Warehouse,
    landed: Landed,
    load_time: datetime,
    stop: Callable[[str, str], None] | None = None,
    fail_on_check: bool = False,
) -> DataFrame:
    """Build the warehouse, then write and return the four post-load checks.

    The checks never undo a write.  The run's outcome is recorded in the status
    table; with ``fail_on_check`` the run then raises if any check failed.
    """
    build_warehouse(warehouse, landed, load_time, stop)
    report = post_load_checks(Star.read(warehouse), expected_series_count(landed))
    warehouse.write(REPORT, report.coalesce(1))
    written = warehouse.read(REPORT)
    record_outcome(warehouse, STATUS, written, fail_on_check)
    return written
