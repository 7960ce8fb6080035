"""Warehouse jobs: staging, both stars, star queries, checks and whole runs.

Analytical jobs read a warehouse built from the landed folder.  Building
it is the expensive part, so a built warehouse is reused by later jobs
of the same session as long as the landed files are unchanged.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.operators import quality as q
from marketloom.operators import warehouse as wh
from marketloom.plans import ingest
from marketloom.plans import refresh as rf
from marketloom.session import new_warehouse_root
from marketloom.sources import fs
from marketloom.sources.landed import SCHEMAS, Landed, read_run_landings
from marketloom.sources.tables import Warehouse

# Symbols of the target fund and the volatility index.
TARGET_SYMBOL = "BRDX"
INDEX_SYMBOL = "^VLTX"

# Warehouse roots built from a landed folder, by the folder's contents.
# The tables are files in the shared folder, so a later session reopens
# the same warehouse instead of rebuilding it.
_BUILT: dict[tuple, str] = {}


def _fingerprint(spark: SparkSession, landed_dir: str) -> tuple:
    return tuple((name, *fs.list_versions(spark, f"{landed_dir.rstrip('/')}/{name}.parquet")) for name in sorted(SCHEMAS))


def built_warehouse(spark: SparkSession, landed_dir: str, load_time: datetime | None = None) -> tuple[Warehouse, Landed]:
    """A warehouse refreshed from ``landed_dir`` (reused while the landings are unchanged)."""
    key = (landed_dir, load_time, _fingerprint(spark, landed_dir))
    landed = Landed.read(spark, landed_dir)
    root = _BUILT.get(key)
    if root is not None and fs.exists(spark, root):
        return Warehouse(spark, root), landed
    warehouse = Warehouse(spark, new_warehouse_root(spark, "warehouse"))
    rf.build_warehouse(warehouse, landed, load_time or ingest.default_load_time(landed))
    _BUILT[key] = warehouse.root
    return warehouse, landed


def star(spark: SparkSession, landed_dir: str) -> rf.Star:
    warehouse, _ = built_warehouse(spark, landed_dir)
    return rf.Star.read(warehouse)


def stage_market_prices(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Both vendors' raw prices unioned into the key-checked staging table."""
    return star(spark, landed_dir).staging


def conform_date_dimension(spark: SparkSession, landed_dir: str) -> DataFrame:
    """One row per staged price date and raw macro date, keyed yyyymmdd."""
    return star(spark, landed_dir).dim_date


def seed_asset_dimension(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Asset dimension of a new warehouse, seeded from the catalogue with stable keys in list order."""
    warehouse = Warehouse(spark, new_warehouse_root(spark, "assets"))
    rf.asset_dimension_step(warehouse, Landed.read(spark, landed_dir))
    return warehouse.read(rf.DIM_ASSET)


def seed_macro_series_dimension(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Macro-series dimension of a new warehouse, seeded from the catalogue; incomplete entries go to its quarantine table."""
    warehouse = Warehouse(spark, new_warehouse_root(spark, "series"))
    rf.series_dimension_step(warehouse, Landed.read(spark, landed_dir))
    return warehouse.read(rf.DIM_SERIES)


def load_fact_market(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Market fact: staged bars of catalogued symbols under surrogate keys."""
    return star(spark, landed_dir).fact_market


def load_fact_macro(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Macro fact: raw observations of catalogued series under surrogate keys."""
    return star(spark, landed_dir).fact_macro


def market_history(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Frame-vendor adjusted closes of the target fund and the volatility index."""
    s = star(spark, landed_dir)
    return wh.market_history(s.fact_market, s.dim_date, s.dim_asset, [TARGET_SYMBOL, INDEX_SYMBOL], wh.SOURCE_FRAMES)


def macro_history(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Every macro observation by date and series id."""
    s = star(spark, landed_dir)
    return wh.macro_history(s.fact_macro, s.dim_date, s.dim_series)


ORDERED_HISTORY = "results.ordered_history"


def export_ordered_history(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Every price and macro observation in date order, also written as files that follow each other in time.

    Entities are a further sort key, so that a date with many rows is spread over several files.
    """
    s = star(spark, landed_dir)
    market = wh.market_history(s.fact_market, s.dim_date, s.dim_asset, None, None)
    history = wh.whole_history(market, wh.macro_history(s.fact_macro, s.dim_date, s.dim_series))
    warehouse, _ = built_warehouse(spark, landed_dir)
    warehouse.write(ORDERED_HISTORY, wh.order_by_date(history, "full_date", "source", "entity"))
    return wh.order_by_date(warehouse.read(ORDERED_HISTORY), "full_date")


def check_market_keys(spark: SparkSession, landed_dir: str) -> DataFrame:
    return q.check_market_keys(star(spark, landed_dir).fact_market)


def check_macro_keys(spark: SparkSession, landed_dir: str) -> DataFrame:
    return q.check_macro_keys(star(spark, landed_dir).fact_macro)


def check_positive_prices(spark: SparkSession, landed_dir: str) -> DataFrame:
    return q.check_positive(star(spark, landed_dir).fact_market)


def check_series_count(spark: SparkSession, landed_dir: str) -> DataFrame:
    _, landed = built_warehouse(spark, landed_dir)
    return q.check_row_count(
        star(spark, landed_dir).dim_series, rf.expected_series_count(landed), "macro_series_count", "curated.dim_macro_series"
    )


def unique_key_checks(s: rf.Star) -> DataFrame:
    return q.union_reports(
        [
            q.check_unique(s.staging, ["source", "symbol", "price_date"], rf.STAGING),
            q.check_unique(s.dim_date, ["date_key"], rf.DIM_DATE),
            q.check_unique(s.dim_date, ["full_date"], rf.DIM_DATE),
            q.check_unique(s.dim_asset, ["asset_key"], rf.DIM_ASSET),
            q.check_unique(s.dim_asset, ["symbol"], rf.DIM_ASSET),
            q.check_unique(s.fact_market, ["date_key", "asset_key", "source"], rf.FACT_MARKET),
            q.check_unique(s.dim_series, ["macro_series_key"], rf.DIM_SERIES),
            q.check_unique(s.dim_series, ["series_id"], rf.DIM_SERIES),
            q.check_unique(s.fact_macro, ["date_key", "macro_series_key"], rf.FACT_MACRO),
        ]
    )


def foreign_key_checks(s: rf.Star) -> DataFrame:
    return q.union_reports(
        [
            q.check_foreign_key(s.fact_market, "date_key", s.dim_date, "date_key", rf.FACT_MARKET, rf.DIM_DATE),
            q.check_foreign_key(s.fact_market, "asset_key", s.dim_asset, "asset_key", rf.FACT_MARKET, rf.DIM_ASSET),
            q.check_foreign_key(s.fact_macro, "date_key", s.dim_date, "date_key", rf.FACT_MACRO, rf.DIM_DATE),
            q.check_foreign_key(s.fact_macro, "macro_series_key", s.dim_series, "macro_series_key", rf.FACT_MACRO, rf.DIM_SERIES),
        ]
    )


def not_null_checks(s: rf.Star) -> DataFrame:
    return q.union_reports(
        [
            q.check_not_null(s.staging, ["source", "symbol", "price_date"], rf.STAGING),
            q.check_not_null(s.dim_date, ["date_key", "full_date", "year", "month", "day", "quarter"], rf.DIM_DATE),
            q.check_not_null(s.dim_asset, ["asset_key", "symbol"], rf.DIM_ASSET),
            q.check_not_null(s.fact_market, ["date_key", "asset_key", "source"], rf.FACT_MARKET),
            q.check_not_null(s.dim_series, ["macro_series_key", "series_id", "series_name", "category", "frequency"], rf.DIM_SERIES),
            q.check_not_null(s.fact_macro, ["date_key", "macro_series_key"], rf.FACT_MACRO),
        ]
    )


def check_unique_keys(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Repeated key values per primary and unique key of staging and curated tables."""
    return unique_key_checks(star(spark, landed_dir))


def check_foreign_keys(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Orphaned fact rows per fact-to-dimension reference."""
    return foreign_key_checks(star(spark, landed_dir))


def check_not_null(spark: SparkSession, landed_dir: str) -> DataFrame:
    """NULL count per required column of the staging and curated tables."""
    return not_null_checks(star(spark, landed_dir))


def all_checks(s: rf.Star, expected_series: int) -> DataFrame:
    return q.union_reports(
        [
            q.check_market_keys(s.fact_market),
            q.check_macro_keys(s.fact_macro),
            q.check_positive(s.fact_market),
            q.check_row_count(s.dim_series, expected_series, "macro_series_count", "curated.dim_macro_series"),
            unique_key_checks(s),
            foreign_key_checks(s),
            not_null_checks(s),
        ]
    )


GATE_REPORT = "audit.quality_gate"
GATE_VERDICT = "audit.quality_gate_verdict"
GATE_OUTCOME = "audit.quality_gate_outcome"


def run_quality_gate(warehouse: Warehouse, landed: Landed) -> DataFrame:
    """Write the full check report, then the verdict: one row, ``passed`` only if every check did."""
    report = all_checks(rf.Star.read(warehouse), rf.expected_series_count(landed))
    warehouse.write(GATE_REPORT, report.coalesce(1))
    written = warehouse.read(GATE_REPORT)
    warehouse.write(GATE_VERDICT, written.agg(F.bool_and("passed").alias("passed")))
    return written


def enforce_quality_gate(warehouse: Warehouse) -> None:
    """Record the outcome of the gate's last report, then raise an error that names every failed check, if any."""
    rf.record_outcome(warehouse, GATE_OUTCOME, warehouse.read(GATE_REPORT), fail=True)


def quality_gate(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Every warehouse check in one report, with the verdict recorded beside it.

    Schedulers that must stop on a bad verdict call :func:`enforce_quality_gate` next.
    """
    return run_quality_gate(*built_warehouse(spark, landed_dir))


def quality_gate_outcome(spark: SparkSession, landed_dir: str) -> DataFrame:
    """What the enforcing job recorded (status, checks, failed_checks), read after it has ended, well or not."""
    warehouse, landed = built_warehouse(spark, landed_dir)
    if not warehouse.exists(GATE_REPORT):
        run_quality_gate(warehouse, landed)
    try:
        enforce_quality_gate(warehouse)
    except q.QualityGateFailed:
        pass
    return warehouse.read(GATE_OUTCOME)


def create_layer_tables(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Load the raw tables, create the layers' other tables where missing, and list all nine with columns and rows."""
    landed = Landed.read(spark, landed_dir)
    warehouse = Warehouse(spark, new_warehouse_root(spark, "layers"))
    when = ingest.default_load_time(landed)
    for feed in ingest.RAW_TABLES:
        ingest.replay_feed(warehouse, landed, feed, when)
    rf.create_layer_tables(warehouse)
    return layer_report(warehouse)


def layer_report(warehouse: Warehouse) -> DataFrame:
    """table_name, column_names and total_rows of the tables of all three layers."""
    names = [*ingest.RAW_TABLES.values(), rf.STAGING, rf.DIM_DATE, rf.DIM_ASSET, rf.FACT_MARKET, rf.DIM_SERIES, rf.FACT_MACRO]
    tables = [(name, warehouse.read(name)) for name in names]
    rows = [(name, table.columns, table.count()) for name, table in tables]
    return warehouse.spark.createDataFrame(rows, "table_name string, column_names array<string>, total_rows long")


def landed_by(landed: Landed, run_landings: DataFrame, when: datetime) -> Landed:
    """The runs that had landed in full by ``when``, and the catalogue entries of that time."""
    at = F.lit(when).cast("timestamp_ntz")
    entries = {name: getattr(landed, name).filter(F.col("added_at") <= at) for name in ("asset_catalog", "series_catalog")}
    return replace(landed.of_runs(run_landings.filter(F.col("landed_at") <= at)), **entries)


def marked_fact(warehouse: Warehouse) -> DataFrame:
    """The market fact with ``refreshed``: whether the last refresh loaded the row's asset anew from its vendor."""
    loaded = warehouse.read(rf.REFRESHED_ASSETS).withColumn("refreshed", F.lit(True))
    fact = warehouse.read(rf.FACT_MARKET)
    return fact.join(loaded, ["source", "asset_key"], "left").select(*fact.columns, F.coalesce("refreshed", F.lit(False)).alias("refreshed"))


def incremental_refresh(spark: SparkSession, landed_dir: str, last_refresh: datetime = datetime(2025, 4, 1)) -> DataFrame:
    """Bring a warehouse that was last refreshed at ``last_refresh`` up to date, and show which facts that loaded anew."""
    landed = Landed.read(spark, landed_dir)
    warehouse = Warehouse(spark, new_warehouse_root(spark, "incremental"))
    when = ingest.default_load_time(landed)
    rf.refresh_warehouse(warehouse, landed_by(landed, read_run_landings(spark, landed_dir), last_refresh), when)
    rf.refresh_warehouse(warehouse, landed, when)
    return marked_fact(warehouse)


def refresh_warehouse(spark: SparkSession, landed_dir: str, load_time: datetime | None = None) -> DataFrame:
    """Whole warehouse run into a new warehouse folder; returns the post-load checks."""
    landed = Landed.read(spark, landed_dir)
    warehouse = Warehouse(spark, new_warehouse_root(spark, "refresh"))
    report = rf.refresh_warehouse(warehouse, landed, load_time or ingest.default_load_time(landed))
    # Later jobs of this session over the same landings read this warehouse.
    _BUILT.setdefault((landed_dir, load_time, _fingerprint(spark, landed_dir)), warehouse.root)
    return report


def resume_refresh_warehouse(
    spark: SparkSession,
    landed_dir: str,
    load_time: datetime | None = None,
    stops: tuple[tuple[str, str], ...] = (
        ("ingest_price_payloads", "write"),
        ("curated.dim_asset", "commit"),
        ("load_fact_market", "done"),
        ("curated.fact_macro", "commit"),
    ),
) -> DataFrame:
    """Run the warehouse refresh through a series of crashes, restarting each time.

    Each entry of ``stops`` crashes one attempt: ``(step, phase)`` at a step
    boundary (``start``, ``write`` or ``done``), or ``(table, "commit")``
    inside a table write after its files exist but before its commit.
    The final tables and report equal one uninterrupted run.
    """
    landed = Landed.read(spark, landed_dir)
    warehouse = Warehouse(spark, new_warehouse_root(spark, "resume-refresh"))
    when = load_time or ingest.default_load_time(landed)
    pending = list(stops)

    def at_step(step: str, phase: str) -> None:
        if pending and pending[0] == (step, phase):
            pending.pop(0)
            raise rf.RefreshStopped(f"stopped at {step}/{phase}")

    def at_commit(table: str, _path: str) -> None:
        if pending and pending[0] == (table, "commit"):
            pending.pop(0)
            raise rf.RefreshStopped(f"stopped inside the write of {table}")

    warehouse.before_commit_hook = at_commit
    while True:
        try:
            return rf.refresh_warehouse(warehouse, landed, when, stop=at_step)
        except rf.RefreshStopped:
            continue
