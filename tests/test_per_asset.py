"""Per-symbol and rolling-origin ridge against NumPy brute force on the sf0.01 tables."""

import numpy as np
import pytest

from marketloom.jobs import models as jm
from marketloom.jobs import timeseries as jt
from marketloom.operators import features as ft
from marketloom.operators import models as md

LEVELS = ft.SPECIFICATIONS["Levels"]


def _ridge_predict(x_fit, y_fit, x_new, alpha=1.0):
    mu = x_fit.mean(axis=0)
    sd = x_fit.std(axis=0)
    sd[sd == 0] = 1.0
    z = (x_fit - mu) / sd
    zc = z - z.mean(axis=0)
    w = np.linalg.solve(zc.T @ zc + alpha * np.eye(z.shape[1]), zc.T @ (y_fit - y_fit.mean()))
    b = y_fit.mean() - z.mean(axis=0) @ w
    return ((x_new - mu) / sd) @ w + b


def test_ridge_per_asset_matches_brute_force(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r.symbol: r for r in jm.ridge_per_asset(spark, folder).collect()}
    tables = jm.per_asset_tables(spark, folder).toPandas()
    checked = 0
    for symbol, g in tables.groupby("symbol"):
        g = g.sort_values("month_end")
        if len(g) < 2:
            assert symbol not in got
            continue
        train, test = g[g.split == "train"], g[g.split == "test"]
        pred = _ridge_predict(train[LEVELS].to_numpy(float), train[ft.TARGET].to_numpy(float), test[LEVELS].to_numpy(float))
        err = test[ft.TARGET].to_numpy(float) - pred
        r = got[symbol]
        assert (r.n_train, r.n_test) == (len(train), len(test))
        assert r.RMSE == pytest.approx(np.sqrt(np.mean(err**2)), abs=1e-9)
        assert r.MAE == pytest.approx(np.mean(np.abs(err)), abs=1e-9)
        checked += 1
    assert checked == len(got) > 0


def test_rolling_origin_matches_brute_force(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    data = jt.build_monthly_dataset(spark, folder).toPandas().sort_values("month_end").reset_index(drop=True)
    got = {str(r.month_end): r for r in jm.rolling_origin_ridge(spark, folder).collect()}
    n_train = int(np.floor(0.8 * len(data)))
    assert len(got) == len(data) - n_train
    x = data[LEVELS].to_numpy(float)
    y = data[ft.TARGET].to_numpy(float)
    for m in range(n_train, len(data)):
        r = got[str(data.month_end[m])]
        assert r.n_fit == m
        assert r.prediction == pytest.approx(_ridge_predict(x[:m], y[:m], x[m : m + 1])[0], abs=1e-8)


def test_return_percentiles_within_rank_tolerance(spark, data_dir):
    from marketloom.jobs import analytics

    folder = f"{data_dir}/sf0.01"
    got = {r.symbol: r for r in analytics.approx_return_quantiles(spark, folder).collect()}
    daily = jt.market(spark, folder).daily.toPandas().dropna()
    assert set(got) == set(daily.symbol)
    for symbol, g in daily.groupby("symbol"):
        values = np.sort(g.daily_return.to_numpy())
        n = len(values)
        r = got[symbol]
        assert r.n == n
        for q, v in [(0.01, r.p01), (0.05, r.p05), (0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
            ranks = np.nonzero(values == v)[0] + 1
            target = np.ceil(q * n)
            assert ranks.size and np.min(np.abs(ranks - target)) <= max(0.01 * n, 1), (symbol, q)


@pytest.mark.parametrize("parts", [1, 5])
def test_one_network_is_the_same_however_its_rows_are_divided(spark, parts):
    rng = np.random.default_rng(3)
    table = rng.normal(0, 1, (400, 4))
    rows = spark.createDataFrame(table.tolist(), "a double, b double, c double, y double").repartition(parts)
    expected = md.train_network(table[:, :3], table[:, 3], epochs=12)
    found = md.train_network_distributed(rows, ["a", "b", "c"], "y", epochs=12)
    assert md.flatten(found) == pytest.approx(md.flatten(expected), abs=1e-9)


def test_pooled_network_splits_all_symbols_at_one_date(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r.symbol: r for r in jm.pooled_network(spark, folder, epochs=5).collect()}
    tables = jm.per_asset_tables(spark, folder).toPandas()
    dates = sorted(tables.month_end.unique())
    train = tables.month_end.isin(dates[: int(0.8 * len(dates))])
    x = tables[LEVELS].to_numpy(float)
    scale = np.where(np.ptp(x[train], axis=0) == 0, 1.0, x[train].std(axis=0))
    z, y = (x - x[train].mean(axis=0)) / scale, tables[ft.TARGET].to_numpy(float)
    error = np.abs(y - md.forward(md.train_network(z[train], y[train], epochs=5), z))
    assert set(got) == set(tables.symbol[~train])
    for symbol, r in got.items():
        own = (tables.symbol == symbol).to_numpy()
        assert (r.n_train, r.n_test) == (sum(own & train), sum(own & ~train))
        assert r.MAE == pytest.approx(error[own & ~train].mean(), rel=1e-6)
        assert r.MAE <= r.RMSE * (1 + 1e-12) and r.R2 <= 1
