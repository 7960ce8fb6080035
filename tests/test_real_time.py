"""Forecasts over 26 years of made-up history: split, ridge, and what was known at the time."""

import math
import random
from datetime import date, datetime

import numpy as np
import pytest
from helpers import frame_row, macro_body, new_folder, run_row, write_landed

from marketloom.jobs import models, timeseries
from marketloom.operators import features as ft
from marketloom.operators import replay as rp
from marketloom.plans.real_time import known_values, real_time_forecasts
from marketloom.sources.landed import Landed

MONTHS = [(1998 + m // 12, m % 12 + 1) for m in range(321)]
FETCHED = [datetime(2024, 8, 5), datetime(2024, 11, 20)]
SYMBOLS = ["BRDX", "^VLTX"]
CATALOG = [(s, s, "ETF", datetime(2020, 1, 1)) for s in SYMBOLS]
SERIES = [(s, s, "Macro", "Monthly", "x", t, datetime(2020, 1, 1)) for s, t in ft.CORE_TRANSFORMS.items()]


def landed_tables():
    """Two runs a feed; the second one revises every value and adds the months since."""
    runs, frames, answers = [], [], []
    for n, at in enumerate(FETCHED):
        rng = random.Random(3)
        runs += [run_row(10 + n, "price_frames", at, SYMBOLS), run_row(20 + n, "macro_payloads", at, ft.CORE_SERIES)]
        months = [m for m in MONTHS if m < (at.year, at.month)]
        for symbol in SYMBOLS:
            price = 100.0
            for year, month in months:
                for day in (5, 12, 19, 26):
                    price *= math.exp(rng.gauss(0.002, 0.02))
                    frames.append(frame_row(symbol, date(year, month, day), price, 10 + n, adj=price * (1 + 0.001 * n * day)))
        for series in ft.CORE_SERIES:
            values = [(f"{y}-{m:02d}-01", f"{50 + 10 * rng.random() + n:.3f}") for y, m in months]
            answers.append((20 + n, series, at, macro_body(values)))
    return {"fetch_runs": runs, "price_frames": frames, "macro_payloads": answers, "asset_catalog": CATALOG, "series_catalog": SERIES}


def fitted(table, feature_month):
    """The ridge forecast of one month from all months before it, by least squares with the penalty as further rows."""
    fit, last = table[table.month_end < feature_month], table[table.month_end == feature_month]
    x, y = fit[ft.SPECIFICATIONS["Levels"]].to_numpy(), fit[ft.TARGET].to_numpy()
    mean, scale = x.mean(axis=0), x.std(axis=0)
    rows = np.vstack([(x - mean) / scale, np.eye(x.shape[1])])
    weights = np.linalg.lstsq(rows, np.r_[y - y.mean(), np.zeros(x.shape[1])], rcond=None)[0]
    return len(fit), y.mean() + (last[ft.SPECIFICATIONS["Levels"]].to_numpy()[0] - mean) / scale @ weights


def test_forecasts_use_what_was_known_and_match_the_monthly_table(spark, tmp_path):
    tables = landed_tables()
    folder = write_landed(spark, new_folder(tmp_path), **tables)
    table = timeseries.build_monthly_dataset(spark, folder).toPandas()
    splits = timeseries.chronological_split(spark, folder).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in splits} == {"train": 254, "test": 64}

    found = {r.month_end: r for r in models.real_time_forecast(spark, folder).collect()}
    assert sorted(found) == [date(2024, 8, 31), date(2024, 9, 30), date(2024, 10, 31), date(2024, 11, 30)]
    now = found[date(2024, 11, 30)]
    # The last month has all features but no target yet, so the month before it is fitted too.
    assert (now.feature_month, now.n_fit, now.actual) == (date(2024, 9, 30), 318, None)
    before = found[date(2024, 10, 31)]
    assert (before.feature_month, before.n_fit) == (date(2024, 7, 31), 316)
    assert before.actual == pytest.approx(table.set_index("month_end").spy_return[date(2024, 8, 31)])

    # Without the second runs, the earlier rows stay and the monthly table gives their forecast.
    first = {k: [r for r in v if k not in ("fetch_runs", "price_frames", "macro_payloads") or r[8 if k == "price_frames" else 0] % 10 == 0] for k, v in tables.items()}
    earlier = write_landed(spark, new_folder(tmp_path), **first)
    alone = real_time_forecasts(Landed.read(spark, earlier), *SYMBOLS).collect()
    assert [(r.month_end, r.n_fit) for r in alone] == [(date(2024, 8, 31), 316)]
    assert alone[0].prediction == pytest.approx(before.prediction)
    history = timeseries.build_monthly_dataset(spark, earlier).toPandas()
    n, prediction = fitted(history, date(2024, 6, 30))
    rolling = models.rolling_origin_ridge(spark, earlier).toPandas().set_index("month_end").loc[date(2024, 6, 30)]
    assert (rolling.n_fit, rolling.prediction) == (n, pytest.approx(prediction))


def test_only_runs_known_at_a_month_end_give_rows_to_move(spark, tmp_path):
    days = [datetime(2024, 8, d) for d in (5, 12, 19)]
    runs = [run_row(n, "macro_payloads", at, ["S1"]) for n, at in enumerate(days)]
    answers = [(n, "S1", at, macro_body([("2024-01-01", str(n)), ("2024-02-01", "7")])) for n, at in enumerate(days)]
    landed = Landed.read(spark, write_landed(spark, new_folder(tmp_path), fetch_runs=runs, macro_payloads=answers))
    landing = rp.macro_payloads_landing(landed.fetch_runs, landed.macro_payloads)
    known = spark.createDataFrame([("S1", date(2024, 8, 31), 2), ("S1", date(2024, 9, 30), 2)], "key string, month_end date, run_id long")
    values = known_values(landing, known, ["S1"])
    plan = values._jdf.queryExecution().optimizedPlan().toString()
    # Rows of other runs are sorted out before copies are looked for.
    assert plan.index("Aggregate [run_id") < plan.index("Join LeftSemi")
    assert sorted((r.month_end.month, r.date.month, r.value) for r in values.collect()) == [(8, 1, 2.0), (8, 2, 7.0), (9, 1, 2.0), (9, 2, 7.0)]
