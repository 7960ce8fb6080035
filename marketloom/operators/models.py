"""Forecast models: ridge regression, a small ReLU network, error metrics.

Ridge is fitted from sufficient statistics: one aggregation computes, per
group, the row count and the sums of x, y, x·xᵀ, x·y; only those sums
(a d×d matrix per group, d ≤ 17) leave the executors and a tiny linear
system is solved per group.  The network trains per group inside
``applyInPandas``: a group is one monthly forecasting table (at most
twelve rows per year of history), and Spark runs the groups in parallel.
One network for many symbols trains on all their rows where they lie.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from marketloom.session import ship_package

RIDGE_ALPHA = 1.0
INTERCEPT = "(intercept)"

# ------------------------------------------------------------------ ridge


def _pairs(d: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(d) for j in range(i, d)]


def moment_sums(df: DataFrame, features: Sequence[str], label: str, group: Sequence[str] = ()) -> DataFrame:
    """Per group: n, Σx_i, Σy, Σx_i·x_j (i ≤ j), Σx_i·y, Σy² — one aggregation."""
    d = len(features)
    x = [F.col(c).cast("double") for c in features]
    y = F.col(label).cast("double")
    aggs = [F.count(F.lit(1)).cast("double").alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    aggs += [F.sum(x[i]).alias(f"sx_{i}") for i in range(d)]
    aggs += [F.sum(x[i] * y).alias(f"sxy_{i}") for i in range(d)]
    aggs += [F.sum(x[i] * x[j]).alias(f"sxx_{i}_{j}") for i, j in _pairs(d)]
    return df.groupBy(*group).agg(*aggs)


def solve_ridge(moments: dict, d: int, alpha: float = RIDGE_ALPHA) -> tuple[np.ndarray, float]:
    """Coefficients and intercept minimising Σ(y - Xw - b)² + alpha·Σw².

    The intercept is not penalised: the system is solved on centred sums.
    A constant label gives zero coefficients and the label as intercept.
    """
    n = moments["n"]
    sx = np.array([moments[f"sx_{i}"] for i in range(d)], dtype=float)
    sxy = np.array([moments[f"sxy_{i}"] for i in range(d)], dtype=float)
    sxx = np.zeros((d, d))
    for i, j in _pairs(d):
        sxx[i, j] = sxx[j, i] = moments[f"sxx_{i}_{j}"]
    mean_x = sx / n
    mean_y = moments["sy"] / n
    gram = sxx - n * np.outer(mean_x, mean_x)
    cross = sxy - n * mean_x * mean_y
    w = np.linalg.solve(gram + alpha * np.eye(d), cross)
    return w, float(mean_y - mean_x @ w)


def fit_ridge(df: DataFrame, features: Sequence[str], label: str, alpha: float = RIDGE_ALPHA) -> tuple[np.ndarray, float]:
    """Ridge over all rows of ``df`` (one aggregation, one small solve)."""
    row = moment_sums(df, features, label).first().asDict()
    return solve_ridge(row, len(features), alpha)


def fit_ridge_grouped(
    df: DataFrame, features: Sequence[str], label: str, group: Sequence[str], alpha: float = RIDGE_ALPHA
) -> DataFrame:
    """group…, term, coefficient — one ridge per group, solved on the executors.

    The per-group sums are one row per group; ``mapInPandas`` solves
    each row's small system where it lies.
    """
    ship_package(df.sparkSession)
    d = len(features)
    moments = moment_sums(df, features, label, group)
    key_fields = [moments.schema[g] for g in group]
    schema = StructType([*key_fields, StructField("term", StringType()), StructField("coefficient", DoubleType())])

    def solve(batches):
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                w, b = solve_ridge(rec, d, alpha)
                keys = {g: rec[g] for g in group}
                out += [{**keys, "term": f, "coefficient": float(c)} for f, c in zip(features, w)]
                out.append({**keys, "term": INTERCEPT, "coefficient": b})
            yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return moments.mapInPandas(solve, schema)


def linear_prediction(coefficients: dict[str, float], intercept: float) -> Column:
    """intercept + Σ coefficient · column, as one column expression."""
    expr = F.lit(float(intercept))
    for name, c in coefficients.items():
        expr = expr + F.lit(float(c)) * F.col(name)
    return expr


# ---------------------------------------------------------------- metrics


def regression_metrics(df: DataFrame, actual: str, predicted: str, group: Sequence[str] = ()) -> DataFrame:
    """group…, RMSE, MAE, R2 of predictions against actuals.

    R2 = 1 - Σe² / Σ(y - ȳ)², the mean taken over the same rows; when all
    actuals are equal it is 1 for a perfect fit and 0 otherwise.
    """
    e = F.col(actual) - F.col(predicted)
    stats = df.groupBy(*group).agg(
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("MAE"),
        F.sum(e * e).alias("sse"),
        (F.var_pop(actual) * F.count(F.lit(1))).alias("sst"),
    )
    r2 = (
        F.when(F.col("sst") > 0, F.lit(1.0) - F.col("sse") / F.col("sst"))
        .when(F.col("sse") == 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
    return stats.select(*group, F.sqrt("mse").alias("RMSE"), "MAE", r2.alias("R2"))


# -------------------------------------------------------------------- mlp

HIDDEN = (16, 8)
EPOCHS = 500
LEARNING_RATE = 1e-3
WEIGHT_DECAY = 1e-4
SEED = 42


def init_network(d: int, hidden: Sequence[int] = HIDDEN, seed: int = SEED) -> list[np.ndarray]:
    """Weights and biases of d → hidden… → 1, uniform in ±1/sqrt(fan_in)."""
    rng = np.random.RandomState(seed)
    params = []
    sizes = [d, *hidden, 1]
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        bound = 1.0 / np.sqrt(fan_in)
        params.append(rng.uniform(-bound, bound, size=(fan_in, fan_out)))
        params.append(rng.uniform(-bound, bound, size=fan_out))
    return params


def forward(params: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    h = x
    layers = len(params) // 2
    for k in range(layers):
        h = h @ params[2 * k] + params[2 * k + 1]
        if k < layers - 1:
            h = np.maximum(h, 0.0)
    return h[:, 0]


def gradients(params: list[np.ndarray], x: np.ndarray, y: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean squared error and its gradient for every parameter."""
    layers = len(params) // 2
    acts = [x]
    pre = []
    h = x
    for k in range(layers):
        z = h @ params[2 * k] + params[2 * k + 1]
        pre.append(z)
        h = np.maximum(z, 0.0) if k < layers - 1 else z
        acts.append(h)
    n = x.shape[0]
    err = acts[-1][:, 0] - y
    loss = float(np.mean(err**2))
    delta = (2.0 / n) * err[:, None]
    grads: list[np.ndarray] = [None] * len(params)
    for k in range(layers - 1, -1, -1):
        grads[2 * k] = acts[k].T @ delta
        grads[2 * k + 1] = delta.sum(axis=0)
        if k > 0:
            delta = (delta @ params[2 * k].T) * (pre[k - 1] > 0)
    return loss, grads


def train_network(
    x: np.ndarray,
    y: np.ndarray,
    hidden: Sequence[int] = HIDDEN,
    epochs: int = EPOCHS,
    lr: float = LEARNING_RATE,
    weight_decay: float = WEIGHT_DECAY,
    seed: int = SEED,
) -> list[np.ndarray]:
    """Full-batch Adam on mean squared error; weight decay added to each gradient."""
    return descend(init_network(x.shape[1], hidden, seed), lambda params: gradients(params, x, y)[1], epochs, lr, weight_decay)


def descend(
    params: list[np.ndarray],
    slope: Callable[[list[np.ndarray]], list[np.ndarray]],
    epochs: int = EPOCHS,
    lr: float = LEARNING_RATE,
    weight_decay: float = WEIGHT_DECAY,
) -> list[np.ndarray]:
    """Adam steps from ``params`` along the gradients that ``slope`` gives for the present weights."""
    m = [np.zeros_like(p) for p in params]
    v = [np.zeros_like(p) for p in params]
    b1, b2, eps = 0.9, 0.999, 1e-8
    for t in range(1, epochs + 1):
        grads = slope(params)
        for i, g in enumerate(grads):
            g = g + weight_decay * params[i]
            m[i] = b1 * m[i] + (1 - b1) * g
            v[i] = b2 * v[i] + (1 - b2) * g * g
            m_hat = m[i] / (1 - b1**t)
            v_hat = v[i] / (1 - b2**t)
            params[i] = params[i] - lr * m_hat / (np.sqrt(v_hat) + eps)
    return params


def train_network_distributed(rows: DataFrame, features: Sequence[str], target: str, epochs: int = EPOCHS, seed: int = SEED) -> list[np.ndarray]:
    """The network that :func:`train_network` gives for all ``rows``, which stay where they are.

    Every step is a small Spark job: each partition sums the gradient over its
    rows, and only those sums (some hundred numbers each) reach the driver.  A lost executor
    costs the step at hand, not the training.
    """
    d = len(features)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                table = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
                yield pa.RecordBatch.from_pydict({"n": [batch.num_rows], "cells": [table.astype(float).tobytes()]})

    columns = [F.col(c).cast("double") for c in (*features, target)]
    packed = rows.select(*columns).mapInArrow(pack, "n long, cells binary").persist()
    total = packed.agg(F.sum("n")).first()[0]

    def slope(params: list[np.ndarray]) -> list[np.ndarray]:
        def part(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            summed = np.zeros(sum(p.size for p in params))
            for batch in batches:
                for cells in batch["cells"]:
                    table = np.frombuffer(cells.as_buffer(), float).reshape(-1, d + 1)
                    summed += len(table) / total * np.array(flatten(gradients(params, table[:, :d], table[:, d])[1]))
            yield pa.RecordBatch.from_pydict({"gradient": [summed.tobytes()]})

        sums = packed.select("cells").mapInArrow(part, "gradient binary").collect()
        return unflatten(np.sum([np.frombuffer(r.gradient) for r in sums], axis=0), d)

    try:
        return descend(init_network(d, seed=seed), slope, epochs)
    finally:
        packed.unpersist()


def flatten(params: list[np.ndarray]) -> list[float]:
    return [float(v) for p in params for v in np.ravel(p)]


def unflatten(flat: Sequence[float], d: int, hidden: Sequence[int] = HIDDEN) -> list[np.ndarray]:
    sizes = [d, *hidden, 1]
    out, pos = [], 0
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        out.append(np.array(flat[pos : pos + fan_in * fan_out]).reshape(fan_in, fan_out))
        pos += fan_in * fan_out
        out.append(np.array(flat[pos : pos + fan_out]))
        pos += fan_out
    return out


def network_expression(params: list[np.ndarray], features: Sequence[str]) -> Column:
    """The network's forward pass over Arrow batches of the feature columns.

    As one SQL expression, every unit of a layer would repeat the whole layer before it.
    """

    @F.pandas_udf("double")
    def score(*columns: pd.Series) -> pd.Series:
        return pd.Series(forward(params, np.column_stack(columns)))

    return score(*[F.col(c).cast("double") for c in features])
