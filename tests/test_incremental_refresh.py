"""A standing warehouse takes up new runs and catalogue entries alone, and equals one built from scratch."""

from datetime import date, datetime

from helpers import frame_row, macro_body, new_folder, price_body, run_row, write_landed
from pyspark.sql import functions as F

from marketloom.jobs import warehouse as jw
from marketloom.plans import ingest
from marketloom.plans import refresh as rf
from marketloom.sources.landed import RUN_LANDINGS, Landed
from marketloom.sources.tables import Warehouse

LOAD, CUT = datetime(2026, 1, 1), datetime(2024, 6, 1)
SYMBOLS = [f"S{i:02d}" for i in range(12)]
CATALOG = [(s, f"Name of {s}", "Equity", datetime(2023, 1, 1, 0, i)) for i, s in enumerate(SYMBOLS)]
# One asset and one series become known only after the first refresh; one series entry lacks its frequency.
CATALOG[5] = ("S05", "Late entry", None, datetime(2024, 7, 1))
SERIES = [
    ("M1", "Rate", "Policy", "Monthly", "Percent", "difference", datetime(2023, 1, 1)),
    ("M2", "Prices", "Inflation", "Monthly", "Index", "log_growth", datetime(2024, 8, 1)),
    ("M3", "Jobs", "Labour", None, "Thousands", "log_growth", datetime(2023, 1, 3)),
]
RUNS = [
    (run_row(1, "price_frames", datetime(2024, 1, 1), SYMBOLS), datetime(2024, 1, 1)),
    (run_row(2, "price_payloads", datetime(2024, 1, 2), ["S00", "S01"]), datetime(2024, 1, 2)),
    (run_row(3, "macro_payloads", datetime(2024, 1, 3), ["M1", "M2", "M3"]), datetime(2024, 1, 3)),
    (run_row(4, "price_frames", datetime(2024, 5, 1), ["S03"]), datetime(2024, 5, 1)),
    # Landed late: it started before run 4, whose rows of S03 stay, but S04 gets its rows.
    (run_row(5, "price_frames", datetime(2024, 4, 1), ["S03", "S04"]), datetime(2024, 9, 1)),
    (run_row(6, "macro_payloads", datetime(2024, 9, 1), ["M1"]), datetime(2024, 9, 1)),
    # Never landed in full as far as the log knows.
    (run_row(7, "price_payloads", datetime(2024, 9, 2), ["S01", "S02"]), None),
]
FRAMES = [frame_row(s, date(2020, 1, d), 10.0 + d, 1) for s in SYMBOLS for d in (2, 3)]
FRAMES += [frame_row("S03", date(2020, 1, 4), 44.0, 4), frame_row("S03", date(2020, 1, 5), 55.0, 5), frame_row("S04", date(2020, 1, 6), 66.0, 5)]
PRICES = [(2, "S00", LOAD, price_body([("2020-01-02", 1.0)])), (2, "S01", LOAD, price_body([("2020-01-02", 2.0)])), (7, "S01", LOAD, price_body([("2020-02-02", 3.0)]))]
MACRO = [(3, "M1", LOAD, macro_body([("2020-01-01", "1")])), (3, "M2", LOAD, macro_body([("2020-01-01", "2")])), (6, "M1", LOAD, macro_body([("2020-03-01", "9")]))]


def landed_folder(spark, tmp_path, since=0):
    """The landed tables; with ``since``, rows of earlier runs are gone."""
    rows = {"price_frames": [r for r in FRAMES if r[8] >= since], "price_payloads": [r for r in PRICES if r[0] >= since], "macro_payloads": [r for r in MACRO if r[0] >= since]}
    folder = write_landed(spark, new_folder(tmp_path), fetch_runs=[r for r, _ in RUNS], asset_catalog=CATALOG, series_catalog=SERIES, **rows)
    landings = [(r[0], at, 1) for r, at in RUNS if at]
    spark.createDataFrame(landings, RUN_LANDINGS).write.parquet(f"{folder}/run_landings.parquet")
    return folder


def contents(warehouse):
    return {name: sorted(map(tuple, warehouse.read(name).collect())) for name in (rf.STAGING, rf.DIM_DATE, rf.DIM_ASSET, rf.DIM_SERIES, rf.FACT_MARKET, rf.FACT_MACRO)}


def test_refresh_reads_new_landings_and_leaves_other_files(spark, tmp_path):
    landed = Landed.read(spark, landed_folder(spark, tmp_path))
    landings = spark.createDataFrame([(r[0], at, 1) for r, at in RUNS if at], RUN_LANDINGS)
    standing, clean = Warehouse(spark, str(tmp_path / "standing")), Warehouse(spark, str(tmp_path / "clean"))
    rf.refresh_warehouse(standing, jw.landed_by(landed, landings, CUT), LOAD)
    before = {t: standing.current(t)["buckets"] for t in (rf.STAGING, rf.FACT_MARKET, rf.FACT_MACRO)}
    # The landings of the first refresh are gone by now, so nothing can have read them again.
    rf.refresh_warehouse(standing, Landed.read(spark, landed_folder(spark, tmp_path, since=5)), LOAD)
    rf.refresh_warehouse(clean, landed, LOAD)
    assert contents(standing) == contents(clean)

    touched = {rf.STAGING: ["S01", "S02", "S03", "S04"], rf.FACT_MARKET: ["S01", "S02", "S03", "S04", "S05"], rf.FACT_MACRO: ["M1", "M2"]}
    for table, keys in touched.items():
        buckets = {str(b) for b in ingest.touched_buckets(spark.createDataFrame([(k,) for k in keys], "key string"), "key")}
        now = standing.current(table)["buckets"]
        assert {b for b in now if now[b] != before[table].get(b)} == buckets & set(now)
        assert table == rf.FACT_MACRO or set(now) - buckets

    tables = [*ingest.RAW_TABLES.values(), *contents(standing), rf.SERIES_QUARANTINE]
    versions = {t: standing.current(t)["version"] for t in tables}
    rf.refresh_warehouse(standing, landed, LOAD)
    assert versions == {t: standing.current(t)["version"] for t in tables}
    assert standing.read(rf.REFRESHED_ASSETS).count() == 0


def test_refreshed_facts_are_marked(spark, tmp_path):
    found = jw.incremental_refresh(spark, landed_folder(spark, tmp_path), CUT)
    keys = {s: i + 1 for i, s in enumerate(x for x in SYMBOLS if x != "S05")} | {"S05": 12}
    marked = {(r.asset_key, r.source) for r in found.filter("refreshed").collect()}
    assert marked == {(keys["S03"], "yahoo"), (keys["S04"], "yahoo"), (keys["S05"], "yahoo"), (keys["S01"], "tiingo")}
    closes = {r.date_key: float(r.close) for r in found.filter(F.col("asset_key") == keys["S03"]).collect()}
    assert closes == {20200104: 44.0}
    assert found.count() == 2 * 10 + 1 + 1 + 2


def test_seeds_fill_their_tables_and_nine_tables_have_names(spark, tmp_path, monkeypatch):
    folder = landed_folder(spark, tmp_path)
    made = []
    monkeypatch.setattr(jw, "new_warehouse_root", lambda _, label: made.append(str(tmp_path / label)) or made[-1])
    assert jw.seed_asset_dimension(spark, folder).count() == 12
    assert jw.seed_macro_series_dimension(spark, folder).count() == 2
    assets, series = (Warehouse(spark, root) for root in made)
    assert assets.read("curated.dim_asset").count() == 12
    assert [r.series_id for r in series.read("curated.dim_macro_series").orderBy("macro_series_key").collect()] == ["M1", "M2"]
    assert [r.series_id for r in series.read(rf.SERIES_QUARANTINE).collect()] == ["M3"]

    report = {r.table_name: r.total_rows for r in jw.create_layer_tables(spark, folder).collect()}
    layers = Warehouse(spark, made[-1])
    raw = {"raw.yahoo_prices": 22, "raw.tiingo_prices": 2, "raw.fred_observations": 2}
    curated = ["staging.market_prices", "curated.dim_date", "curated.dim_asset", "curated.fact_market", "curated.dim_macro_series", "curated.fact_macro"]
    assert report == raw | dict.fromkeys(curated, 0)
    assert {name: layers.read(name).count() for name in report} == report
    versions = {name: layers.current(name)["version"] for name in report}
    rf.create_layer_tables(layers)
    assert versions == {name: layers.current(name)["version"] for name in report}


def test_enforcing_the_gate_leaves_its_report_alone(spark, tmp_path):
    folder = landed_folder(spark, tmp_path)
    warehouse, _ = jw.built_warehouse(spark, folder)
    report = jw.quality_gate(spark, folder)
    assert warehouse.read(jw.GATE_VERDICT).first().passed
    before = warehouse.current(jw.GATE_REPORT)
    outcome = jw.quality_gate_outcome(spark, folder).first()
    assert (outcome.status, outcome.checks, outcome.failed_checks) == ("success", report.count(), [])
    assert warehouse.current(jw.GATE_REPORT) == before
