"""Risk measures, price periods, coverage and as-of levels against plain loops."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from helpers import macro_body, new_folder, run_row, write_landed

from marketloom.operators import replay as rp
from marketloom.operators import risk
from marketloom.sources.landed import Landed

DAILY = "symbol string, full_date date, daily_return double"


def returns(seed, symbols, days):
    rng = random.Random(seed)
    start = date(2019, 11, 20)
    return [(s, start + timedelta(days=d), rng.choice([None, 0.0, rng.gauss(0, 0.02)])) for s in symbols for d in range(0, days, rng.randint(1, 4))]


@pytest.mark.parametrize("decay", [0.94, 0.2])
def test_ewma_equals_the_loop_over_all_days(spark, decay):
    rows = returns(1, ["A", "B", "C"], 900) + [("D", date(2020, 1, d), r) for d, r in ((1, 0.1), (2, None), (3, -0.2))]
    expected, v = {}, {}
    for s, day, r in sorted(rows, key=lambda x: x[:2]):
        if r is not None:
            v[s] = decay * v[s] + (1 - decay) * r * r if s in v else r * r
            expected[s, day] = math.sqrt(21 * v[s])
    found = {(r.symbol, r.full_date): r.volatility for r in risk.ewma_volatility(spark.createDataFrame(rows, DAILY), decay).collect()}
    assert found == pytest.approx(expected, rel=1e-10)
    if decay == 0.94:
        assert [round(found["D", date(2020, 1, d)], 6) for d in (1, 3)] == [0.458258, 0.497795]


def test_percentiles_of_any_window_come_from_the_same_summaries(spark):
    rows = returns(2, ["A", "B"], 800)
    month = lambda d: d.year * 12 + d.month
    last = lambda m: date((m - 1) // 12 + (m % 12 == 0 and 0), (m - 1) % 12 + 1, 28)
    spine = sorted({(s, month(d)) for s, d, _ in rows})
    ends = [(s, (last(m) + timedelta(days=4)).replace(day=1) - timedelta(days=1)) for s, m in spine]
    sketches = risk.monthly_sketches(spark.createDataFrame(rows, DAILY), spark.createDataFrame(ends, "symbol string, month_end date")).persist()
    asked = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    for months in (1, 12, 40):
        found = risk.rolling_percentiles(sketches, months, asked).collect()
        assert len(found) == len(ends)
        for r in found:
            inside = sorted(x for s, d, x in rows if s == r.symbol and x is not None and 0 <= month(r.month_end) - month(d) < months)
            assert r.n == len(inside)
            assert [r[p] for p in asked] == [inside[math.ceil(round(q * r.n, 9)) - 1] for q in asked.values()]


def test_best_periods_equal_a_search_over_all_cuts():
    rng = np.random.default_rng(4)
    for _ in range(60):
        x = rng.choice([0.0, 0.01, 0.5], 9) + rng.normal(0, 0.002, 9)
        penalty = rng.choice([1e-6, 2.5e-5, 1e-3])
        spans = lambda cuts: zip((0, *cuts), (*cuts, len(x)))
        cost = lambda cuts: sum(((x[a:b] - x[a:b].mean()) ** 2).sum() + penalty for a, b in spans(cuts))
        best = min((cuts for k in range(9) for cuts in combinations(range(1, 9), k)), key=cost)
        assert risk.best_periods(x, penalty) == [0, *best]
    assert risk.best_periods(np.full(5000, 0.3), 2.5e-5) == [0]
    assert risk.best_periods(np.r_[np.zeros(3000), 0.02 * np.ones(1), np.zeros(10), np.ones(2000)], 2.5e-5) == [0, 3000, 3001, 3011]


def test_price_periods_by_symbol(spark):
    rows = [("A", date(2020, 1, 1) + timedelta(days=2 * i), math.log(2.0) if i >= 6 else 0.0) for i in range(10)] + [("B", date(2020, 1, 1), 0.1)]
    found = risk.price_periods(spark.createDataFrame(rows, "symbol string, full_date date, x double"), 2.5e-5)
    got = sorted((r.symbol, r.first_date, r.last_date, r.days, round(r.price_ratio, 9)) for r in found.collect())
    assert got == [("A", date(2020, 1, 1), date(2020, 1, 11), 6, 1.0), ("A", date(2020, 1, 13), date(2020, 1, 19), 4, 2.0), ("B", date(2020, 1, 1), date(2020, 1, 1), 1, round(math.exp(0.1), 9))]


def test_coverage_totals_equal_separate_counts(spark):
    rng = random.Random(6)
    rows = list({(rng.choice(["x", "y"]), rng.choice("ABCDE"), date(rng.choice([2019, 2020]), 1, rng.randint(1, 9))): None for _ in range(120)})
    rows = [(*r, rng.choice([None, 1.0])) for r in rows]
    types = {"A": "ETF", "B": None, "C": "ETF", "D": "Equity"}
    expected = defaultdict(list)
    for source, symbol, day, close in rows:
        for keep in range(8):
            key = tuple(v if keep >> i & 1 else "all" for i, v in enumerate((source, types.get(symbol), day.year)))
            expected[key].append((symbol, day, close))
    staged = spark.createDataFrame(rows, "source string, symbol string, price_date date, adjusted_close double")
    found = risk.coverage_cube(staged, spark.createDataFrame(list(types.items()), "symbol string, asset_type string")).collect()
    flags = lambda r: tuple("all" if a else v for a, v in ((r.all_sources, r.source), (r.all_types, r.asset_type), (r.all_years, r.year)))
    assert {flags(r): (r.symbols, r.dates, r.bars, r.missing_closes) for r in found} == {
        k: (len({s for s, _, _ in v}), len({d for _, d, _ in v}), len(v), sum(c is None for *_, c in v)) for k, v in expected.items()
    }
    assert len(found) == len(expected)


def test_levels_of_a_day_come_from_the_latest_run_by_then(spark, tmp_path):
    at = datetime
    runs = [
        run_row(1, "macro_payloads", at(2024, 1, 5, 23), ["S1", "S2"]),
        run_row(2, "macro_payloads", at(2024, 2, 1, 9), ["S1"]),
        run_row(3, "macro_payloads", at(2024, 2, 1, 10), ["S1"]),  # the later run of the day
        run_row(4, "macro_payloads", at(2024, 3, 1), ["S1", "S2"]),  # rejected: its answer is no object
        run_row(5, "macro_payloads", at(2024, 4, 1), ["S2"]),  # inserted nothing
    ]
    # Answers made up for the test.
    bodies = {(1, "S1"): [("2023-12-01", "1")], (1, "S2"): [("2023-11-01", "7"), ("2023-12-01", ".")], (2, "S1"): [("2024-01-01", "2")], (3, "S1"): [("2024-01-01", "3")], (4, "S1"): [("2024-01-01", "9")]}
    answers = [(r, s, at(2024, 1, 1), macro_body(b)) for (r, s), b in bodies.items()] + [(4, "S2", at(2024, 1, 1), "[]")]
    landed = Landed.read(spark, write_landed(spark, new_folder(tmp_path), fetch_runs=runs, macro_payloads=answers))
    days = [date(2024, 1, 4), date(2024, 1, 5), date(2024, 1, 31), date(2024, 2, 1), date(2024, 3, 9), date(2024, 4, 1)]
    landing = rp.macro_payloads_landing(landed.fetch_runs, landed.macro_payloads)
    found = {r.day: (r.S1, r.S2) for r in rp.levels_by_day(landing, spark.createDataFrame([(d,) for d in days], "day date"), ["S1", "S2"]).collect()}
    assert [found[d] for d in days] == [(None, None), (1, 7), (1, 7), (3, 7), (3, 7), (3, None)]
