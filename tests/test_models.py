"""Ridge against the closed form and the worked example; the network's
gradients against finite differences; metrics against the formulas."""

import numpy as np
import pytest

from marketloom.operators import models as md
from marketloom.operators import features as ft
from marketloom.plans import forecast as fc


def _one_feature(spark, n=6):
    rows = [(f"2020-{m:02d}-28", float(m), float(m)) for m in range(1, n + 1)]
    return spark.createDataFrame(rows, "month_end string, x double, target_next_month_return double").selectExpr(
        "to_date(month_end) AS month_end", "x", "target_next_month_return"
    )


def test_worked_ridge_example(spark):
    p = fc.prepare(_one_feature(spark), {"One": ["x"]})
    stats = {r.feature: (r.mean, r.scale) for r in p.stats.collect()}
    assert stats["x"][0] == pytest.approx(2.5) and stats["x"][1] == pytest.approx(1.118034, abs=1e-6)
    fits = fc.ridge_fits(p)
    coefs, b = fits["One"]
    assert coefs["x"] == pytest.approx(0.894427, abs=1e-6) and b == pytest.approx(2.5)
    preds = fc.ridge_predictions(p, fits).filter("split = 'test'").orderBy("month_end").collect()
    assert [round(r.prediction, 6) for r in preds] == [4.5, 5.3]
    m = md.regression_metrics(fc.ridge_predictions(p, fits).filter("split = 'test'"), "actual", "prediction").first()
    assert (round(m.RMSE, 6), round(m.MAE, 6), round(m.R2, 6)) == (0.608276, 0.6, -0.48)


def test_ridge_matches_numpy_closed_form(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(40, 3)) * [1.0, 10.0, 0.1] + [5.0, -3.0, 0.0]
    y = x @ [0.3, -0.02, 4.0] + rng.normal(scale=0.1, size=40)
    df = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], "a double, b double, c double, y double")
    w, b = md.fit_ridge(df, ["a", "b", "c"], "y", alpha=1.0)
    xc = x - x.mean(axis=0)
    want = np.linalg.solve(xc.T @ xc + np.eye(3), xc.T @ (y - y.mean()))
    assert np.allclose(w, want, atol=1e-8)
    assert b == pytest.approx(y.mean() - x.mean(axis=0) @ want)


def test_grouped_ridge_and_constant_label(spark):
    rows = [("g1", float(i), 2.0 * i + 1.0) for i in range(8)] + [("g2", float(i), 3.0) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    out = {(r.g, r.term): r.coefficient for r in md.fit_ridge_grouped(df, ["x"], "y", ["g"]).collect()}
    xs = np.arange(8.0)
    xc = xs - xs.mean()
    assert out[("g1", "x")] == pytest.approx((xc @ (2 * xs + 1 - (2 * xs + 1).mean())) / (xc @ xc + 1))
    assert out[("g2", "x")] == pytest.approx(0.0) and out[("g2", md.INTERCEPT)] == pytest.approx(3.0)


def test_r2_for_constant_actuals(spark):
    df = spark.createDataFrame([("a", 1.0, 1.0), ("a", 1.0, 1.0), ("b", 1.0, 1.0), ("b", 1.0, 2.0)], "g string, y double, p double")
    got = {r.g: r.R2 for r in md.regression_metrics(df, "y", "p", ["g"]).collect()}
    assert got == {"a": 1.0, "b": 0.0}


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(12, 4))
    y = rng.normal(size=12)
    params = md.init_network(4)
    _, grads = md.gradients(params, x, y)
    eps = 1e-6
    for k in range(len(params)):
        flat = params[k].ravel()
        for idx in [0, flat.size - 1]:
            old = flat[idx]
            flat[idx] = old + eps
            up = np.mean((md.forward(params, x) - y) ** 2)
            flat[idx] = old - eps
            down = np.mean((md.forward(params, x) - y) ** 2)
            flat[idx] = old
            assert grads[k].ravel()[idx] == pytest.approx((up - down) / (2 * eps), rel=1e-4, abs=1e-7)


def test_network_training_reduces_loss_and_spark_forward_matches(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(30, 3))
    y = x @ [0.5, -0.2, 0.1]
    before = np.mean((md.forward(md.init_network(3), x) - y) ** 2)
    params = md.train_network(x, y, epochs=200)
    after = np.mean((md.forward(params, x) - y) ** 2)
    assert after < before
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double")
    got = [r.p for r in df.select(md.network_expression(params, ["a", "b", "c"]).alias("p")).collect()]
    assert np.allclose(got, md.forward(params, x), atol=1e-10)
    assert md.unflatten(md.flatten(params), 3)[0].shape == (3, 16)


def test_comparison_runs_end_to_end(spark):
    rows = []
    rng = np.random.default_rng(3)
    for m in range(30):
        vals = rng.normal(size=len(ft.ALL_FEATURES) + 1)
        rows.append((f"{2000 + m // 12}-{m % 12 + 1:02d}-28", *map(float, vals)))
    schema = "month_end string, " + ", ".join(f"{c} double" for c in ft.ALL_FEATURES) + f", {ft.TARGET} double"
    df = spark.createDataFrame(rows, schema).withColumn("month_end", __import__("pyspark.sql.functions", fromlist=["to_date"]).to_date("month_end"))
    c = fc.compare(df, epochs=20)
    metrics = c.metrics().collect()
    assert len(metrics) == 6
    for r in metrics:
        assert np.isfinite(r.RMSE) and r.MAE <= r.RMSE + 1e-12 and r.R2 <= 1.0
    table = c.prediction_table()
    assert table.count() == 6 and len(table.columns) == 8


def test_results_csv_round_trip(spark, tmp_path):
    from datetime import date

    from marketloom.operators import reports as rp
    from marketloom.sources.tables import Warehouse

    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    metrics = spark.createDataFrame([("Levels", "Ridge regression", 0.1, 0.05, -0.2)], rp.METRICS_SCHEMA)
    first = rp.publish_results_csv(warehouse, "results.model_metrics", metrics)
    second = rp.publish_results_csv(warehouse, "results.model_metrics", metrics)
    assert first != second
    back = rp.read_results_csv(spark, second, rp.METRICS_SCHEMA).collect()
    assert [tuple(r) for r in back] == [("Levels", "Ridge regression", 0.1, 0.05, -0.2)]
    preds = spark.createDataFrame([(date(2020, 1, 31), 0.01, 0.02)], "date date, actual_return double, levels_ridge_prediction double")
    path = rp.publish_results_csv(warehouse, "results.predictions", preds)
    assert rp.read_results_csv(spark, path, rp.predictions_schema(preds.columns)).first().date == date(2020, 1, 31)

