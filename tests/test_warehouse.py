"""Staging, dimensions, facts and checks on small hand-built tables."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from helpers import frame_row, new_folder, run_row, write_landed

from marketloom.jobs import warehouse as jw
from marketloom.operators import quality as q
from marketloom.operators import warehouse as wh
from marketloom.plans import ingest
from marketloom.plans import refresh as rf
from marketloom.sources.landed import Landed
from marketloom.sources.tables import Warehouse

CATALOG = [
    ("AAA", "Alpha Fund", "ETF", datetime(2023, 1, 1, 0, 0)),
    ("^IDX", "Index", "Index", datetime(2023, 1, 1, 0, 2)),
    ("BBB", None, None, datetime(2023, 1, 1, 0, 1)),
    ("AAA", "Alpha Fund (restated)", "ETF", datetime(2023, 6, 1)),
]
SERIES = [
    ("S1", "Rate", "Monetary Policy", "Monthly", "Percent", "difference", datetime(2023, 1, 1)),
    ("S2", "Prices", "Inflation", None, "Index", "log_growth", datetime(2023, 1, 2)),
    ("S1", "Rate (renamed)", "Monetary Policy", "Monthly", "Percent", "difference", datetime(2023, 5, 1)),
]


def test_asset_dimension_keys_are_stable(spark):
    catalog = spark.createDataFrame(CATALOG, "symbol string, asset_name string, asset_type string, added_at timestamp_ntz")
    dim = wh.seed_asset_dimension(None, catalog)
    assert sorted(tuple(r) for r in dim.collect()) == [
        (1, "AAA", "Alpha Fund", "ETF"),
        (2, "BBB", None, None),
        (3, "^IDX", "Index", "Index"),
    ]
    more = catalog.unionByName(
        spark.createDataFrame(
            [("CCC", "Gamma", "Equity", datetime(2024, 1, 1)), ("AAA", "Other", "ETF", datetime(2024, 1, 2))],
            catalog.schema,
        )
    )
    again = wh.seed_asset_dimension(dim, more)
    assert sorted(tuple(r) for r in again.collect()) == sorted([*[tuple(r) for r in dim.collect()], (4, "CCC", "Gamma", "Equity")])


def test_series_dimension_quarantines_missing_frequency(spark):
    catalog = spark.createDataFrame(
        SERIES,
        "series_id string, series_name string, category string, frequency string, units string, change_transform string, added_at timestamp_ntz",
    )
    dim = wh.seed_macro_series_dimension(None, catalog)
    assert [tuple(r) for r in dim.collect()] == [(1, "S1", "Rate", "Monetary Policy", "Monthly")]
    _, quarantined = wh.macro_series_entries(catalog)
    assert [r.series_id for r in quarantined.collect()] == ["S2"]


def test_date_dimension_only_grows(spark):
    d = spark.createDataFrame([(date(2020, 2, 29),), (date(2020, 3, 1),)], "full_date date")
    dim = wh.conform_date_dimension(None, d)
    assert sorted(r.date_key for r in dim.collect()) == [20200229, 20200301]
    again = wh.conform_date_dimension(dim, spark.createDataFrame([(date(2020, 3, 1),), (date(2021, 1, 1),)], "full_date date"))
    assert sorted(r.date_key for r in again.collect()) == [20200229, 20200301, 20210101]


def _fact(spark, rows):
    return spark.createDataFrame(rows, "date_key int, asset_key int, source string, adjusted_close decimal(38,18)")


def test_checks_catch_planted_defects(spark):
    fact = _fact(spark, [(1, 1, "yahoo", Decimal(0)), (2, 1, "yahoo", Decimal(-1)), (3, 1, "yahoo", None), (4, None, "yahoo", Decimal(5))])
    assert q.check_positive(fact).first().observed == 2
    assert q.check_market_keys(fact).first().observed == 1
    dim = spark.createDataFrame([(1,), (2,), (3,)], "date_key int")
    fk = q.check_foreign_key(fact, "date_key", dim, "date_key", "curated.fact_market", "curated.dim_date").first()
    assert (fk.check_name, fk.observed, fk.passed) == ("fk:date_key->curated.dim_date", 1, False)
    dup = _fact(spark, [(1, 1, "yahoo", None), (1, 1, "yahoo", None), (1, 1, "tiingo", None)])
    assert q.check_unique(dup, ["date_key", "asset_key", "source"], "t").first().observed == 1
    series = spark.createDataFrame([(i,) for i in range(6)], "k int")
    assert not q.check_row_count(series, 7, "macro_series_count", "t").first().passed
    nulls = {r.check_name: r.observed for r in q.check_not_null(fact, ["date_key", "asset_key"], "t").collect()}
    assert nulls == {"not_null:date_key": 0, "not_null:asset_key": 1}


def test_duplicate_staging_key_fails_and_keeps_old_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    raw = spark.createDataFrame([("AAA", date(2020, 1, 1), None, None, None, None, Decimal(1), 1, None)], "symbol string, price_date date, open decimal(38,18), high decimal(38,18), low decimal(38,18), close decimal(38,18), adjusted_close decimal(38,18), volume bigint, ingested_at timestamp_ntz")
    good = wh.stage_market_prices({"yahoo": raw, "tiingo": raw})
    warehouse.write(rf.STAGING, good, check=lambda w: q.require_valid_keys(w, wh.STAGING_KEY, rf.STAGING))
    assert warehouse.read(rf.STAGING).count() == 2  # same key from both vendors: two rows
    bad = wh.stage_market_prices({"yahoo": raw.unionByName(raw)})
    with pytest.raises(q.KeyCheckFailed):
        warehouse.write(rf.STAGING, bad, check=lambda w: q.require_valid_keys(w, wh.STAGING_KEY, rf.STAGING))
    assert warehouse.read(rf.STAGING).count() == 2


def test_refresh_drops_unknown_symbols_but_keeps_their_dates(spark, tmp_path):
    runs = [run_row(1, "price_frames", datetime(2024, 1, 1), ["AAA", "ZZZ"])]
    frames = [frame_row("AAA", date(2020, 1, 2), 10.0, 1), frame_row("ZZZ", date(2020, 1, 3), 5.0, 1)]
    folder = write_landed(spark, new_folder(tmp_path), fetch_runs=runs, price_frames=frames, asset_catalog=CATALOG, series_catalog=SERIES)
    landed = Landed.read(spark, folder)
    warehouse = Warehouse(spark, str(tmp_path / "wh2"))
    report = {r.check_name: (r.observed, r.expected, r.passed) for r in rf.refresh_warehouse(warehouse, landed, datetime(2026, 1, 1)).collect()}
    assert report["macro_series_count"] == (1, 1, True)
    star = rf.Star.read(warehouse)
    assert star.fact_market.count() == 1
    assert sorted(r.date_key for r in star.dim_date.collect()) == [20200102, 20200103]
    gate = jw.all_checks(star, 1).collect()
    assert all(r.passed for r in gate), [r for r in gate if not r.passed]


def _tables(warehouse):
    star = rf.Star.read(warehouse)
    out = {}
    for name in ["staging", "dim_date", "dim_asset", "dim_series", "fact_market", "fact_macro"]:
        df = getattr(star, name)
        out[name] = sorted(map(tuple, df.collect()))
    return out


def test_resumed_refresh_equals_clean_run(spark, tmp_path):
    runs = [run_row(1, "price_frames", datetime(2024, 1, 1), ["AAA", "^IDX"]), run_row(2, "price_frames", datetime(2024, 2, 1), ["AAA"])]
    frames = [frame_row("AAA", date(2020, 1, 2), 10.0, 1), frame_row("^IDX", date(2020, 1, 2), 20.0, 1), frame_row("AAA", date(2020, 1, 3), 11.0, 2)]
    folder = write_landed(spark, new_folder(tmp_path), fetch_runs=runs, price_frames=frames, asset_catalog=CATALOG, series_catalog=SERIES)
    landed = Landed.read(spark, folder)
    when = datetime(2026, 1, 1)
    clean = Warehouse(spark, str(tmp_path / "clean"))
    clean_report = sorted(map(tuple, rf.refresh_warehouse(clean, landed, when).collect()))

    resumed = Warehouse(spark, str(tmp_path / "resumed"))
    stops = [("seed_asset_dimension", "write"), ("curated.fact_market", "commit"), ("load_fact_macro", "start")]

    def at_step(step, phase):
        if stops and stops[0] == (step, phase):
            stops.pop(0)
            raise rf.RefreshStopped(step)

    def at_commit(table, _path):
        if stops and stops[0] == (table, "commit"):
            stops.pop(0)
            raise rf.RefreshStopped(table)

    resumed.before_commit_hook = at_commit
    attempts = 0
    while True:
        attempts += 1
        try:
            report = rf.refresh_warehouse(resumed, landed, when, stop=at_step)
            break
        except rf.RefreshStopped:
            continue
    assert attempts == 4
    assert sorted(map(tuple, report.collect())) == clean_report
    assert _tables(resumed) == _tables(clean)
    # the whole-run job restarts through its own crashes too
    assert sorted(map(tuple, jw.resume_refresh_warehouse(spark, folder, when).collect())) == clean_report


def test_consecutive_numbers_are_exact_across_partitions(spark):
    df = spark.range(0, 3000).selectExpr("cast(id * 7919 % 3000 as string) AS k", "cast(id % 11 as int) AS t").repartition(5)
    out = wh.consecutive_numbers(df, ["t", "k"], "n", offset=100).collect()
    ordered = sorted(out, key=lambda r: (r.t, r.k))
    assert [r.n for r in ordered] == list(range(101, 101 + 3000))


def test_second_refresh_takes_up_late_runs_and_new_entries(spark, tmp_path):
    runs = [run_row(1, "price_frames", datetime(2024, 1, 1), ["AAA", "^IDX"]), run_row(2, "price_frames", datetime(2024, 2, 1), ["AAA"])]
    frames = [frame_row("AAA", date(2020, 1, 2), 10.0, 1), frame_row("^IDX", date(2020, 1, 2), 20.0, 1), frame_row("AAA", date(2020, 1, 3), 11.0, 2)]
    when = datetime(2026, 1, 1)
    before = write_landed(spark, new_folder(tmp_path), fetch_runs=runs[1:], price_frames=frames[2:], asset_catalog=CATALOG[:1], series_catalog=SERIES)
    after = write_landed(spark, new_folder(tmp_path), fetch_runs=runs, price_frames=frames, asset_catalog=CATALOG, series_catalog=SERIES)
    standing, clean = Warehouse(spark, str(tmp_path / "standing")), Warehouse(spark, str(tmp_path / "clean"))
    rf.refresh_warehouse(standing, Landed.read(spark, before), when)
    rf.refresh_warehouse(standing, Landed.read(spark, after), when)
    rf.refresh_warehouse(clean, Landed.read(spark, after), when)
    assert _tables(standing) == _tables(clean)


def test_failed_check_leaves_report_and_status_and_ends_the_run(spark, tmp_path):
    runs = [run_row(1, "price_frames", datetime(2024, 1, 1), ["AAA"])]
    frames = [frame_row("AAA", date(2020, 1, 2), 10.0, 1, adj=0.0)]
    folder = write_landed(spark, new_folder(tmp_path), fetch_runs=runs, price_frames=frames, asset_catalog=CATALOG, series_catalog=SERIES)
    landed, warehouse = Landed.read(spark, folder), Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(q.QualityGateFailed, match="adjusted_close_positive"):
        rf.refresh_warehouse(warehouse, landed, datetime(2026, 1, 1), fail_on_check=True)
    assert warehouse.read(rf.REPORT).count() == 4
    assert warehouse.read(rf.STATUS).first().status == "failed"
    outcome = jw.quality_gate_outcome(spark, folder).first()
    assert (outcome.status, outcome.failed_checks) == ("failed", [f"{rf.FACT_MARKET} adjusted_close_positive"])


def test_staging_and_facts_are_written_without_a_shuffle(spark, tmp_path, monkeypatch):
    days = [date(2020, 1, d) for d in (2, 3, 6)]
    runs = [run_row(1, "price_frames", datetime(2024, 1, 1), ["AAA", "BBB"])]
    frames = [frame_row(s, d, 10.0, 1) for s in ("AAA", "BBB") for d in days]
    folder = write_landed(spark, new_folder(tmp_path), fetch_runs=runs, price_frames=frames, asset_catalog=CATALOG, series_catalog=SERIES)
    landed, warehouse = Landed.read(spark, folder), Warehouse(spark, str(tmp_path / "placed"))
    for feed in ingest.RAW_TABLES:
        ingest.replay_feed(warehouse, landed, feed, datetime(2026, 1, 1))
    shuffled = []
    frame = type(landed.fetch_runs)
    monkeypatch.setattr(frame, "repartition", lambda self, *cols: shuffled.append(cols) or self)
    for step in (rf.stage_step, rf.date_dimension_step, rf.asset_dimension_step, rf.fact_market_step, rf.series_dimension_step, rf.fact_macro_step):
        step(warehouse, landed)
    assert not shuffled
    assert warehouse.read(rf.STAGING).count() == 6
    known = {r[0] for r in CATALOG}
    assert warehouse.read(rf.FACT_MARKET).count() == 3 * len(known & {"AAA", "BBB"}) > 0


def test_keys_are_checked_by_blocks_of_days(spark):
    days = [date(1969, 12, 31), date(1970, 1, 1), date(1970, 3, 5), date(2024, 2, 29)]
    rows = [(s, d, int(d.strftime("%Y%m%d"))) for s in ("AAA", "BBB") for d in days]
    valid = lambda extra, key: q.keys_are_valid(spark.createDataFrame(rows + extra, "symbol string, day date, number int"), key)
    for part in ("day", "number"):
        assert valid([], ["symbol", part])
        assert not valid([rows[0]], ["symbol", part])
        assert not valid([(None, days[0], 1)], ["symbol", part])
        assert not valid([("AAA", None, None)], ["symbol", part])
