"""Forecast comparison: three feature sets × ridge and the network.

All specifications share one chronological split of one forecasting
table and one set of scaling statistics fitted on the training months.
The forecasting table is checkpointed to the shared folder once, so the
split, the scaler and every fit read it without recomputing its
lineage (and survive a lost executor).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from marketloom.session import ship_package
from marketloom.functions.text import slug_text
from marketloom.operators import features as ft
from marketloom.operators import models as md

MODEL_RIDGE = "Ridge regression"
MODEL_NETWORK = "Neural network"
MODELS = [MODEL_RIDGE, MODEL_NETWORK]
# Short model names used in prediction column names.
MODEL_SLUGS = {MODEL_RIDGE: "ridge", MODEL_NETWORK: "neural"}


@dataclass
class Prepared:
    """The forecasting table split and standardised with training statistics."""

    dataset: DataFrame  # month_end, features…, target
    split: DataFrame  # month_end, split
    stats: DataFrame  # feature, mean, scale
    scaled: DataFrame  # month_end, split, scaled features…, target
    specifications: Mapping[str, Sequence[str]] = field(default_factory=lambda: ft.SPECIFICATIONS)
    features: Sequence[str] = field(default_factory=lambda: list(ft.ALL_FEATURES))


def prepare(dataset: DataFrame, specifications: Mapping[str, Sequence[str]] = ft.SPECIFICATIONS) -> Prepared:
    features = list(dict.fromkeys(f for fs in specifications.values() for f in fs))
    split = ft.chronological_split(dataset.select("month_end")).select("month_end", "split")
    with_split = dataset.join(split, "month_end")
    long = ft.to_long(with_split, ["month_end", "split"], features)
    stats = ft.fit_scaler(long.filter(F.col("split") == "train"))
    # The statistics are one row per feature: fetch them as parameters and
    # scale with plain column arithmetic.
    params = {r.feature: (r.mean, r.scale) for r in stats.collect()}
    scaled = with_split.select(
        "month_end",
        "split",
        *[((F.col(c) - F.lit(params[c][0])) / F.lit(params[c][1])).alias(c) for c in features],
        ft.TARGET,
    )
    return Prepared(dataset, split, stats, scaled, specifications, features)


def scaled_long(p: Prepared) -> DataFrame:
    """month_end, split, feature, scaled_value (17 rows per month)."""
    return ft.to_long(p.scaled, ["month_end", "split"], list(p.features), "feature", "scaled_value")


def ridge_fits(p: Prepared, alpha: float = md.RIDGE_ALPHA) -> dict[str, tuple[dict[str, float], float]]:
    """Per specification: {feature: coefficient}, intercept — one aggregation for all."""
    features = list(p.features)
    moments = md.moment_sums(p.scaled.filter(F.col("split") == "train"), features, ft.TARGET).first().asDict()
    fits = {}
    for spec, cols in p.specifications.items():
        idx = [features.index(c) for c in cols]
        sub = {"n": moments["n"], "sy": moments["sy"], "syy": moments["syy"]}
        for a, i in enumerate(idx):
            sub[f"sx_{a}"] = moments[f"sx_{i}"]
            sub[f"sxy_{a}"] = moments[f"sxy_{i}"]
            for b in range(a, len(idx)):
                lo, hi = sorted((i, idx[b]))
                sub[f"sxx_{a}_{b}"] = moments[f"sxx_{lo}_{hi}"]
        w, b0 = md.solve_ridge(sub, len(cols), alpha)
        fits[spec] = (dict(zip(cols, w.tolist())), b0)
    return fits


def ridge_coefficients(p: Prepared, fits: Mapping[str, tuple[dict[str, float], float]]) -> DataFrame:
    rows = []
    for spec, (coefs, b0) in fits.items():
        rows += [(spec, term, float(c)) for term, c in coefs.items()]
        rows.append((spec, md.INTERCEPT, float(b0)))
    return p.scaled.sparkSession.createDataFrame(rows, "specification string, term string, coefficient double")


def _scored(p: Prepared, exprs: Mapping[str, F.Column], model: str) -> DataFrame:
    parts = [
        p.scaled.select(
            F.lit(spec).alias("specification"),
            F.lit(model).alias("model"),
            "month_end",
            "split",
            expr.alias("prediction"),
            F.col(ft.TARGET).alias("actual"),
        )
        for spec, expr in exprs.items()
    ]
    out = parts[0]
    for q in parts[1:]:
        out = out.unionByName(q)
    return out


def ridge_predictions(p: Prepared, fits: Mapping[str, tuple[dict[str, float], float]]) -> DataFrame:
    """specification, model, month_end, split, prediction, actual for every month."""
    return _scored(p, {s: md.linear_prediction(c, b) for s, (c, b) in fits.items()}, MODEL_RIDGE)


NETWORK_SCHEMA = StructType(
    [StructField("specification", StringType()), StructField("weights", ArrayType(DoubleType()))]
)


def network_fits(p: Prepared, epochs: int = md.EPOCHS) -> dict[str, list[np.ndarray]]:
    """Per specification: trained network parameters.

    Each specification's training rows form one group, trained by
    ``applyInPandas`` in parallel with the others; only the weights
    (16·d + 161 numbers) come back.  A monthly table has at most twelve
    rows per year.
    """
    ship_package(p.scaled.sparkSession)
    train = p.scaled.filter(F.col("split") == "train")
    parts = [
        train.select(F.lit(spec).alias("specification"), F.array(*[F.col(c) for c in cols]).alias("x"), F.col(ft.TARGET).alias("y"), "month_end")
        for spec, cols in p.specifications.items()
    ]
    rows = parts[0]
    for q in parts[1:]:
        rows = rows.unionByName(q)

    def train_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month_end")
        x = np.vstack(pdf["x"].to_numpy()).astype(float)
        y = pdf["y"].to_numpy(dtype=float)
        params = md.train_network(x, y, epochs=epochs)
        return pd.DataFrame({"specification": [pdf["specification"].iloc[0]], "weights": [md.flatten(params)]})

    trained = rows.groupBy("specification").applyInPandas(train_group, NETWORK_SCHEMA).collect()
    return {r.specification: md.unflatten(r.weights, len(p.specifications[r.specification])) for r in trained}


def network_predictions(p: Prepared, nets: Mapping[str, list[np.ndarray]]) -> DataFrame:
    return _scored(p, {s: md.network_expression(w, p.specifications[s]) for s, w in nets.items()}, MODEL_NETWORK)


@dataclass
class Comparison:
    prepared: Prepared
    ridge: dict
    networks: dict
    predictions: DataFrame  # specification, model, month_end, split, prediction, actual

    def metrics(self) -> DataFrame:
        """specification, model, RMSE, MAE, R2 over the test months."""
        test = self.predictions.filter(F.col("split") == "test")
        return md.regression_metrics(test, "actual", "prediction", ["specification", "model"])

    def prediction_table(self) -> DataFrame:
        """date, actual_return and one <spec>_<model>_prediction column per pair."""
        test = self.predictions.filter(F.col("split") == "test")
        names = [f"{slug_text(s)}_{MODEL_SLUGS[m]}_prediction" for s in self.prepared.specifications for m in MODELS]
        labelled = test.withColumn(
            "column",
            F.concat(
                F.translate(F.lower("specification"), "/ ", "__"),
                F.lit("_"),
                F.when(F.col("model") == MODEL_RIDGE, F.lit("ridge")).otherwise(F.lit("neural")),
                F.lit("_prediction"),
            ),
        )
        wide = labelled.groupBy(F.col("month_end").alias("date")).pivot("column", names).agg(F.first("prediction"))
        actual = test.select(F.col("month_end").alias("date"), F.col("actual").alias("actual_return")).distinct()
        return actual.join(wide, "date").select("date", "actual_return", *names)


def compare(dataset: DataFrame, epochs: int = md.EPOCHS, specifications: Mapping[str, Sequence[str]] = ft.SPECIFICATIONS) -> Comparison:
    p = prepare(dataset, specifications)
    ridge = ridge_fits(p)
    nets = network_fits(p, epochs)
    preds = ridge_predictions(p, ridge).unionByName(network_predictions(p, nets))
    return Comparison(p, ridge, nets, preds)
