"""Model jobs: scaling, ridge, the network, metrics, per-asset and rolling fits, reports."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from marketloom.session import ship_package
from marketloom.jobs.timeseries import build_monthly_dataset, core_transforms, market, macro
from marketloom.jobs.warehouse import INDEX_SYMBOL, TARGET_SYMBOL, built_warehouse
from marketloom.operators import features as ft
from marketloom.operators import models as md
from marketloom.operators import reports as rp
from marketloom.operators.joins import calendar_broadcast
from marketloom.plans import forecast as fc
from marketloom.plans.real_time import real_time_forecasts
from marketloom.sources.landed import Landed

SPEC_ORDER = list(ft.SPECIFICATIONS)

_COMPARISONS: dict[tuple, fc.Comparison] = {}


def comparison(spark: SparkSession, landed_dir: str) -> fc.Comparison:
    """The fitted comparison of the target's forecasting table (fitted once per warehouse)."""
    warehouse, _ = built_warehouse(spark, landed_dir)
    key = (id(spark), warehouse.root)
    if key not in _COMPARISONS:
        _COMPARISONS[key] = fc.compare(build_monthly_dataset(spark, landed_dir))
    return _COMPARISONS[key]


def fit_scaler(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Mean and population deviation of every feature over the training months."""
    return comparison(spark, landed_dir).prepared.stats.select("feature", "mean", "scale")


def apply_scaler(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Every feature of every month standardised with the training statistics."""
    return fc.scaled_long(comparison(spark, landed_dir).prepared)


def fit_ridge(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Ridge coefficients and intercept of each specification."""
    c = comparison(spark, landed_dir)
    return fc.ridge_coefficients(c.prepared, c.ridge)


def predict_ridge(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Ridge prediction of every month for each specification."""
    c = comparison(spark, landed_dir)
    return c.predictions.filter(F.col("model") == fc.MODEL_RIDGE).select("specification", "month_end", "split", "prediction")


def fit_mlp(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Trained network weights per specification, with the training error."""
    c = comparison(spark, landed_dir)
    train = c.predictions.filter((F.col("model") == fc.MODEL_NETWORK) & (F.col("split") == "train"))
    loss = train.groupBy("specification").agg(F.avg((F.col("actual") - F.col("prediction")) ** 2).alias("train_mse"))
    weights = spark.createDataFrame(
        [(s, len(md.flatten(w)), md.flatten(w)) for s, w in c.networks.items()],
        "specification string, parameters int, weights array<double>",
    )
    return weights.join(loss, "specification").select("specification", "parameters", "train_mse", "weights")


def predict_mlp(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Network prediction of every month for each specification."""
    c = comparison(spark, landed_dir)
    return c.predictions.filter(F.col("model") == fc.MODEL_NETWORK).select("specification", "month_end", "split", "prediction")


def regression_metrics(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Test-period RMSE, MAE and R² of each specification's ridge forecast."""
    c = comparison(spark, landed_dir)
    test = c.predictions.filter((F.col("model") == fc.MODEL_RIDGE) & (F.col("split") == "test"))
    return md.regression_metrics(test, "actual", "prediction", ["specification"])


def compare_specifications(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Six rows: each feature set with ridge and the network, test-period metrics.

    The metrics are written as a header CSV next to the warehouse and read back from there.
    """
    warehouse, _ = built_warehouse(spark, landed_dir)
    path = rp.publish_results_csv(warehouse, "results.model_metrics", comparison(spark, landed_dir).metrics())
    return rp.read_results_csv(spark, path, rp.METRICS_SCHEMA)


def prediction_table(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Test-month predictions of all six pairs beside the actual next-month return."""
    warehouse, _ = built_warehouse(spark, landed_dir)
    table = comparison(spark, landed_dir).prediction_table()
    rp.publish_results_csv(warehouse, "results.predictions", table)
    return table


def publish_model_results(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Write metrics and predictions as CSV and read the metrics back typed."""
    warehouse, _ = built_warehouse(spark, landed_dir)
    c = comparison(spark, landed_dir)
    metrics_path = rp.publish_results_csv(warehouse, "results.model_metrics", c.metrics())
    table = c.prediction_table()
    predictions_path = rp.publish_results_csv(warehouse, "results.predictions", table)
    predictions = rp.read_results_csv(spark, predictions_path, rp.predictions_schema(table.columns))
    if predictions.filter(F.col("date").isNull()).limit(1).count():
        raise ValueError("prediction dates did not parse back as dates")
    return rp.read_results_csv(spark, metrics_path, rp.METRICS_SCHEMA)


def metric_matrix(spark: SparkSession, landed_dir: str, metric: str = "RMSE") -> DataFrame:
    """Specification × model table of one metric, in report order."""
    return rp.metric_matrix(comparison(spark, landed_dir).metrics(), metric, SPEC_ORDER, fc.MODELS, ["ridge", "neural"])


def error_by_model(spark: SparkSession, landed_dir: str, specification: str = "Levels") -> DataFrame:
    """RMSE and MAE of each model for one specification."""
    return rp.error_by_model(comparison(spark, landed_dir).metrics(), specification)


def actual_vs_predicted(spark: SparkSession, landed_dir: str, spec_slug: str = "levels") -> DataFrame:
    """Actual and predicted returns per test date and model for one specification."""
    return rp.actual_vs_predicted(comparison(spark, landed_dir).prediction_table(), spec_slug, ["ridge", "neural"])


def value_range(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Smallest and largest actual or ridge-predicted return: a shared axis."""
    cols = ["actual_return", "levels_ridge_prediction", "changes_growth_ridge_prediction", "combined_ridge_prediction"]
    return rp.value_range(comparison(spark, landed_dir).prediction_table(), cols)


def ordered_metric_report(spark: SparkSession, landed_dir: str) -> DataFrame:
    """All metrics in report order, unlisted labels last."""
    return rp.ordered_metric_report(comparison(spark, landed_dir).metrics(), SPEC_ORDER, fc.MODELS)


# ------------------------------------------------------ per-asset and rolling


_PER_ASSET: dict[tuple, DataFrame] = {}


def per_asset_tables(spark: SparkSession, landed_dir: str) -> DataFrame:
    """symbol, month_end, split, Levels features, target for every symbol.

    One row per symbol and month, checkpointed once per warehouse: the
    per-symbol fits read it several times.
    """
    warehouse, _ = built_warehouse(spark, landed_dir)
    key = (id(spark), warehouse.root)
    if key not in _PER_ASSET:
        block = market(spark, landed_dir)
        lagged = macro(spark, landed_dir, core_transforms(spark, landed_dir)).lagged
        wide = ft.wide_macro_features(lagged)
        data = ft.per_symbol_dataset(block.features, wide, ft.SPECIFICATIONS["Levels"])
        _PER_ASSET[key] = ft.chronological_split(data, key="symbol").checkpoint()
    return _PER_ASSET[key]


def ridge_per_asset(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Each symbol's own Levels ridge: split, scaling, fit and test errors per symbol.

    Everything is grouped by symbol and stays wide: one aggregation gives
    every symbol's training means and deviations, scaled features are
    column expressions, one more aggregation gives each symbol's ridge
    sums, and each symbol's small system is solved on the executors.
    """
    features = ft.SPECIFICATIONS["Levels"]
    data = per_asset_tables(spark, landed_dir)
    counts = data.groupBy("symbol").agg(
        F.count_if(F.col("split") == "train").cast("int").alias("n_train"),
        F.count_if(F.col("split") == "test").cast("int").alias("n_test"),
    ).filter("n_train + n_test >= 2")
    data = data.join(counts.select("symbol"), "symbol", "left_semi")
    stats = data.filter(F.col("split") == "train").groupBy("symbol").agg(
        *[F.avg(c).alias(f"mean_{c}") for c in features],
        *[F.stddev_pop(c).alias(f"sd_{c}") for c in features],
    )
    scale = {c: F.when(F.col(f"sd_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"sd_{c}")) for c in features}
    scaled = data.join(stats, "symbol", "left").select(
        "symbol", "month_end", "split", ft.TARGET, *[((F.col(c) - F.col(f"mean_{c}")) / scale[c]).alias(c) for c in features]
    )
    coefs = md.fit_ridge_grouped(scaled.filter(F.col("split") == "train"), features, ft.TARGET, ["symbol"])
    terms = [*features, md.INTERCEPT]
    wide = coefs.groupBy("symbol").pivot("term", terms).agg(F.first("coefficient"))
    wide = wide.select("symbol", *[F.col(f"`{t}`").alias(f"w_{i}") for i, t in enumerate(terms)])
    prediction = F.col(f"w_{len(features)}")
    for i, c in enumerate(features):
        prediction = prediction + F.col(f"w_{i}") * F.col(c)
    preds = scaled.filter(F.col("split") == "test").join(wide, "symbol").select("symbol", ft.TARGET, prediction.alias("prediction"))
    metrics = md.regression_metrics(preds, ft.TARGET, "prediction", ["symbol"])
    return counts.join(metrics, "symbol", "inner").select("symbol", "n_train", "n_test", "RMSE", "MAE", "R2")


MLP_ASSET_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("n_train", IntegerType()),
        StructField("n_test", IntegerType()),
        StructField("RMSE", DoubleType()),
        StructField("MAE", DoubleType()),
        StructField("R2", DoubleType()),
    ]
)


def _metrics(y: np.ndarray, p: np.ndarray) -> tuple[float, float, float]:
    e = y - p
    sst = float(np.sum((y - y.mean()) ** 2))
    sse = float(np.sum(e**2))
    r2 = 1.0 - sse / sst if sst > 0 else (1.0 if sse == 0 else 0.0)
    return float(np.sqrt(np.mean(e**2))), float(np.mean(np.abs(e))), r2


def mlp_per_asset(spark: SparkSession, landed_dir: str, epochs: int = md.EPOCHS) -> DataFrame:
    """Each symbol's own network on its Levels table, with its test errors.

    Symbols train in parallel, one ``applyInPandas`` group each; a group
    is one symbol's monthly table.
    """
    ship_package(spark)
    features = ft.SPECIFICATIONS["Levels"]
    data = per_asset_tables(spark, landed_dir).select(
        "symbol", "month_end", "split", F.array(*features).alias("x"), F.col(ft.TARGET).alias("y")
    )

    def train(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month_end")
        x = np.vstack(pdf["x"].to_numpy()).astype(float)
        y = pdf["y"].to_numpy(dtype=float)
        is_train = (pdf["split"] == "train").to_numpy()
        if is_train.sum() < 1 or (~is_train).sum() < 1:
            return pd.DataFrame(columns=[f.name for f in MLP_ASSET_SCHEMA.fields])
        mean = x[is_train].mean(axis=0)
        scale = x[is_train].std(axis=0)
        scale[scale == 0] = 1.0
        z = (x - mean) / scale
        params = md.train_network(z[is_train], y[is_train], epochs=epochs)
        rmse, mae, r2 = _metrics(y[~is_train], md.forward(params, z[~is_train]))
        return pd.DataFrame(
            [[pdf["symbol"].iloc[0], int(is_train.sum()), int((~is_train).sum()), rmse, mae, r2]],
            columns=[f.name for f in MLP_ASSET_SCHEMA.fields],
        )

    return data.groupBy("symbol").applyInPandas(train, MLP_ASSET_SCHEMA)


def pooled_network(spark: SparkSession, landed_dir: str, epochs: int = md.EPOCHS) -> DataFrame:
    """One network for the months of all symbols, with its errors on each symbol's later months.

    All symbols are split at one date, so none is trained on months in which another is tested.
    """
    ship_package(spark)
    features = ft.SPECIFICATIONS["Levels"]
    data = per_asset_tables(spark, landed_dir).drop("split")
    months = ft.chronological_split(data.select("month_end").distinct())
    data = data.join(calendar_broadcast(months), "month_end")
    train = data.filter(F.col("split") == "train")
    moments = [f(c).alias(f"{name}_{c}") for c in features for name, f in (("mean", F.avg), ("sd", F.stddev_pop), ("low", F.min), ("high", F.max))]
    stats = train.agg(F.count("*").alias("n"), *moments).first()
    if not stats.n:
        return spark.createDataFrame([], "symbol string, n_train long, n_test long, RMSE double, MAE double, R2 double")
    scale = {c: 1.0 if stats[f"low_{c}"] == stats[f"high_{c}"] else stats[f"sd_{c}"] for c in features}
    scaled = data.select("symbol", "split", ft.TARGET, *[((F.col(c) - stats[f"mean_{c}"]) / scale[c]).alias(c) for c in features])
    network = md.train_network_distributed(scaled.filter(F.col("split") == "train"), features, ft.TARGET, epochs)
    tested = scaled.filter(F.col("split") == "test").withColumn("prediction", md.network_expression(network, features))
    counts = scaled.groupBy("symbol").agg(F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "test").alias("n_test"))
    return counts.join(md.regression_metrics(tested, ft.TARGET, "prediction", ["symbol"]), "symbol").select("symbol", "n_train", "n_test", "RMSE", "MAE", "R2")


ROLLING_SCHEMA = StructType(
    [
        StructField("month_end", StringType()),
        StructField("n_fit", IntegerType()),
        StructField("actual", DoubleType()),
        StructField("prediction", DoubleType()),
    ]
)


def rolling_origin_ridge(spark: SparkSession, landed_dir: str, alpha: float = md.RIDGE_ALPHA) -> DataFrame:
    """Refit the Levels ridge before each test month on all earlier months.

    Expanding-window sums of x, y, x·xᵀ and x·y come from one running
    window over the month-ordered table (one row per month); each test
    month's scaling and ridge follow from its sums without revisiting
    earlier rows.  Values are shifted by their overall means first so the
    sums stay well conditioned.
    """
    ship_package(spark)
    features = ft.SPECIFICATIONS["Levels"]
    d = len(features)
    dataset = build_monthly_dataset(spark, landed_dir)
    data = ft.chronological_split(dataset)
    means = data.agg(*[F.avg(c).alias(c) for c in features]).first().asDict()
    x = [(F.col(c) - F.lit(means[c])) for c in features]
    y = F.col(ft.TARGET)
    before = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, -1)
    running = [F.count(F.lit(1)).over(before).alias("n"), F.sum(y).over(before).alias("sy")]
    running += [F.sum(x[i]).over(before).alias(f"sx_{i}") for i in range(d)]
    running += [F.sum(x[i] * y).over(before).alias(f"sxy_{i}") for i in range(d)]
    running += [F.sum(x[i] * x[j]).over(before).alias(f"sxx_{i}_{j}") for i in range(d) for j in range(i, d)]
    rows = data.select(
        F.col("month_end").cast("string").alias("month_end"),
        "split",
        y.alias("actual"),
        F.array(*x).alias("x"),
        *running,
    ).filter(F.col("split") == "test")

    def solve(batches):
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                n = float(rec["n"])
                xm = np.asarray(rec["x"], dtype=float)
                if n < 1:
                    out.append([rec["month_end"], 0, rec["actual"], None])
                    continue
                sx = np.array([rec[f"sx_{i}"] for i in range(d)])
                sxy = np.array([rec[f"sxy_{i}"] for i in range(d)])
                sxx = np.zeros((d, d))
                for i in range(d):
                    for j in range(i, d):
                        sxx[i, j] = sxx[j, i] = rec[f"sxx_{i}_{j}"]
                mu = sx / n
                ybar = rec["sy"] / n
                cov = sxx / n - np.outer(mu, mu)
                var = np.clip(np.diag(cov).copy(), 0.0, None)
                scale = np.sqrt(var)
                scale[var <= 1e-14 * (1.0 + mu**2)] = 1.0
                cz = cov / np.outer(scale, scale)
                cxy = (sxy / n - mu * ybar) / scale
                w = np.linalg.solve(n * cz + alpha * np.eye(d), n * cxy)
                out.append([rec["month_end"], int(n), rec["actual"], float(ybar + ((xm - mu) / scale) @ w)])
            yield pd.DataFrame(out, columns=["month_end", "n_fit", "actual", "prediction"])

    solved = rows.mapInPandas(solve, ROLLING_SCHEMA)
    return solved.select(F.to_date("month_end").alias("month_end"), "n_fit", "actual", "prediction")


def real_time_forecast(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The target fund's next-month return as forecast at every month end, beside what it came to be."""
    ship_package(spark)
    forecasts = real_time_forecasts(Landed.read(spark, landed_dir), TARGET_SYMBOL, INDEX_SYMBOL)
    returns = market(spark, landed_dir).monthly.filter(F.col("symbol") == TARGET_SYMBOL)
    actual = returns.select(F.last_day(F.add_months("month_end", -1)).alias("feature_month"), F.col("monthly_return").alias("actual"))
    return forecasts.join(actual, "feature_month", "left").select("month_end", "feature_month", "n_fit", "prediction", "actual")
