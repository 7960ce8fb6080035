"""Run replays against a brute-force, one-run-at-a-time replay in plain Python."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

from helpers import frame_row, new_folder, run_row, write_landed
from marketloom.operators import replay as rp
from marketloom.plans import ingest
from marketloom.sources.landed import Landed
from marketloom.sources.tables import Warehouse

LOAD = datetime(2026, 1, 1)
D = [date(2020, 1, 1) + timedelta(days=i) for i in range(10)]


def _frames_case():
    runs = [
        run_row(10, "price_frames", datetime(2024, 3, 1), ["AAA", "BBB"]),
        run_row(11, "price_frames", datetime(2024, 1, 1), ["AAA", "CCC"]),  # lands late in file order
        run_row(12, "price_frames", datetime(2024, 4, 1), ["AAA", "CCC"]),  # rejected: conflicting date
        run_row(13, "price_frames", datetime(2024, 5, 1), ["BBB", "ZZZ"]),  # BBB answers nothing
        run_row(14, "macro_payloads", datetime(2024, 6, 1), ["S1"]),  # another feed
    ]
    frames = [
        # run 10: AAA two days, BBB one day; one row landed twice
        frame_row("AAA", D[0], 10.0, 10), frame_row("AAA", D[1], 11.0, 10), frame_row("AAA", D[1], 11.0, 10),
        frame_row("BBB", D[0], 5.0, 10),
        # run 12: AAA repeats a date with a different value -> whole run rejected
        frame_row("AAA", D[2], 12.0, 12), frame_row("AAA", D[2], 12.5, 12), frame_row("CCC", D[2], 1.0, 12),
        # run 13: only a symbol that was not requested... and nothing for BBB
        frame_row("ZZZ", D[3], float("nan"), 13, volume=float("nan")),
        # run 11 (older) lands last; same date twice with the same values but another hour
        frame_row("AAA", D[0], 9.0, 11), frame_row("CCC", D[0], 3.0, 11), frame_row("CCC", D[0], 3.0, 11, hour=4),
    ]
    return runs, frames


def brute_force_frames(runs, frames):
    table = {}
    for run_id, feed, started, _start, requested in sorted(runs, key=lambda r: (r[2], r[0])):
        if feed != "price_frames":
            continue
        cells = defaultdict(set)
        for sym, ts, o, h, lo, c, adj, vol, rid, _f in frames:
            if rid == run_id:
                def dec(x):
                    return None if x != x else Decimal(repr(x))
                cells[(sym, ts.date())].add((dec(o), dec(h), dec(lo), dec(c), dec(adj), None if vol != vol else int(vol)))
        if any(len(v) > 1 for v in cells.values()):
            continue
        for sym in set(requested):
            table[sym] = {d: next(iter(v)) for (s, d), v in cells.items() if s == sym}
    return sorted((s, d, *vals) for s, days in table.items() for d, vals in days.items())


def _rows(df):
    return sorted(
        (r.symbol, r.price_date, r.open, r.high, r.low, r.close, r.adjusted_close, r.volume)
        for r in df.collect()
    )


def test_load_counts_and_audit(spark, tmp_path):
    runs, frames = _frames_case()
    folder = write_landed(spark, new_folder(tmp_path), fetch_runs=runs, price_frames=frames)
    landed = Landed.read(spark, folder)
    landing = rp.frames_landing(landed.fetch_runs, landed.price_frames)
    counts = sorted((r.run_id, r.key, r.rows_loaded) for r in rp.load_counts(landing).collect())
    assert counts == [(10, "AAA", 2), (10, "BBB", 1), (11, "AAA", 1), (11, "CCC", 1), (13, "BBB", 0), (13, "ZZZ", 1)]
    audit = {r.run_id: (r.accepted, r.requested_keys, r.landed_keys, r.rows_loaded) for r in rp.fetch_run_audit(landing).collect()}
    assert audit == {10: (True, 2, 2, 3), 11: (True, 2, 2, 2), 12: (False, 2, 2, 0), 13: (True, 2, 1, 1)}


def test_failed_commit_leaves_previous_version(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    first = spark.createDataFrame([(1, "a")], "k int, v string")
    warehouse.write("t", first)

    def refuse(_df):
        raise ValueError("refused")

    try:
        warehouse.write("t", spark.createDataFrame([(2, "b")], "k int, v string"), check=refuse)
    except ValueError:
        pass
    assert [tuple(r) for r in warehouse.read("t").collect()] == [(1, "a")]
    # a crash between writing and committing is invisible too
    warehouse.before_commit_hook = lambda *_: (_ for _ in ()).throw(RuntimeError("crash"))
    try:
        warehouse.write("t", spark.createDataFrame([(3, "c")], "k int, v string"))
    except RuntimeError:
        pass
    warehouse.before_commit_hook = None
    assert [tuple(r) for r in warehouse.read("t").collect()] == [(1, "a")]


def test_later_commits_rewrite_only_touched_buckets(spark, tmp_path):
    symbols = [f"S{i:03d}" for i in range(40)]
    runs = [run_row(1, "price_frames", datetime(2024, 1, 1), symbols), run_row(2, "price_frames", datetime(2024, 2, 1), ["S007"])]
    frames = [frame_row(s, D[0], 1.0 + i, 1) for i, s in enumerate(symbols)] + [frame_row("S007", D[1], 99.0, 2)]
    folder = write_landed(spark, new_folder(tmp_path), fetch_runs=runs, price_frames=frames)
    landed = Landed.read(spark, folder)
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    table = ingest.replay_feed(warehouse, landed, "price_frames", LOAD, runs_per_commit=1)
    first, second = warehouse.commits(ingest.RAW_TABLES["price_frames"])[-2:]
    changed = {b for b, path in second["buckets"].items() if first["buckets"].get(b) != path}
    assert changed == {str(ingest.touched_buckets(spark.createDataFrame([("S007",)], "key string"), "key")[0])}
    assert len(second["buckets"]) == len(first["buckets"]) > 1
    got = {(r.symbol, r.price_date): r.close for r in table.collect()}
    assert len(got) == 40 and got[("S007", D[1])] == Decimal(99)


def test_superseded_versions_of_this_run_are_released(spark, tmp_path):
    runs, frames = _frames_case()
    folder = write_landed(spark, new_folder(tmp_path), fetch_runs=runs, price_frames=frames)
    landed = Landed.read(spark, folder)
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    table = ingest.replay_feed(warehouse, landed, "price_frames", LOAD, runs_per_commit=1)
    name = ingest.RAW_TABLES["price_frames"]
    current = warehouse.current(name)
    kept = [v for v in (tmp_path / "wh" / name).iterdir() if v.name.startswith("v")]
    for v in kept:
        assert any(p.startswith(str(v)) for p in current["buckets"].values()) or str(v) == current["path"]
    assert _rows(table) == brute_force_frames(runs, frames)


def test_landed_rows_stay_where_they_are_when_keys_are_won(spark, tmp_path):
    runs, frames = _frames_case()
    folder = write_landed(spark, new_folder(tmp_path), fetch_runs=runs, price_frames=frames)
    landed = Landed.read(spark, folder)
    landing = rp.frames_landing(landed.fetch_runs, landed.price_frames)
    winners = rp.won_keys(landing).checkpoint()
    replayed = rp.replay(landing, LOAD, None, winners)
    assert "SortMergeJoin" not in replayed._jdf.queryExecution().executedPlan().toString()
    # A date's bars are told apart by two numbers, not by the extremes of every value.
    assert landing.key_stats._jdf.queryExecution().optimizedPlan().toString().count("min(") == 1
    assert _rows(replayed) == brute_force_frames(runs, frames)


def test_every_run_becomes_visible_by_itself_without_a_write_of_its_own(spark, tmp_path):
    runs, frames = _frames_case()
    folder = write_landed(spark, new_folder(tmp_path), fetch_runs=runs, price_frames=frames)
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    name = ingest.RAW_TABLES["price_frames"]
    in_order = sorted((r for r in runs if r[1] == "price_frames"), key=lambda r: (r[2], r[0]))
    folders = set()

    def look(done, phase):
        if done:
            assert _rows(warehouse.read(name, ingest.RAW_PRICES)) == brute_force_frames(in_order[:done], frames)
            applied = warehouse.read(ingest.APPLIED_TABLE, ingest.APPLIED)
            assert {r.run_id for r in applied.collect()} == {r[0] for r in in_order[:done]}
        folders.update(v.name for v in (tmp_path / "wh" / name).iterdir() if v.name.startswith("v"))

    ingest.replay_feed(warehouse, Landed.read(spark, folder), "price_frames", LOAD, runs_per_commit=1, stop=look)
    assert len(folders) == 1 and len(warehouse.commits(name)) >= len(in_order) == 4
    counts = sorted((r.run_id, r.key, r.rows_loaded) for r in warehouse.read(ingest.LOAD_COUNTS_TABLE).collect())
    assert counts == [(10, "AAA", 2), (10, "BBB", 1), (11, "AAA", 1), (11, "CCC", 1), (13, "BBB", 0), (13, "ZZZ", 1)]
    # Rows that later runs replaced are gone from the files as well.
    files = spark.read.parquet(*warehouse.current(name)["buckets"].values())
    assert files.count() == len(brute_force_frames(runs, frames))


def test_frame_dates_are_counted_and_conflicts_found_without_shuffling_bars(spark, tmp_path):
    old = date(1969, 12, 31)
    frames = [frame_row("AAA", old, 1.0, 1), frame_row("AAA", old, 1.0, 1), frame_row("AAA", D[0], 1.0, 1), frame_row("BBB", D[0], 1.0, 1)]
    frames += [frame_row(None, D[0], 1.0, 2), frame_row(None, D[0], 2.0, 2)]
    runs = [run_row(n, "price_frames", datetime(2024, n, 1), ["AAA"]) for n in (1, 2)]
    landed = Landed.read(spark, write_landed(spark, new_folder(tmp_path), fetch_runs=runs, price_frames=frames))
    stats = rp.frames_landing(landed.fetch_runs, landed.price_frames).key_stats
    assert {tuple(r) for r in stats.collect()} == {(1, "AAA", 2, False), (1, "BBB", 1, False), (2, None, 1, True)}
    assert "bit_or" in stats._jdf.queryExecution().optimizedPlan().toString()
