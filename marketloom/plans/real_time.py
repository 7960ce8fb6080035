"""Forecasts made with what was known at the time.

The monthly forecasting table changes whenever a series is fetched again: values are
revised, histories grow.  Here every month end gets the table as it stood then.  Which run supplied
each series at each month end is found for all months at once; the rows of those runs are then dealt out by month end,
and each table, a few series bounded by the calendar, is built and fitted in one group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.operators import features as ft
from marketloom.operators import models as md
from marketloom.operators import replay as rp
from marketloom.operators import warehouse as wh
from marketloom.operators.timeseries import TRADING_DAYS_PER_MONTH
from marketloom.sources.landed import Landed

# Names of the rows that carry the first and the last month of all macro series.
_SPINE = "months of all series"


def known_values(landing: rp.FeedLanding, known: DataFrame, keys: list[str]) -> DataFrame:
    """month_end, key, date, value of the listed keys, as the runs of ``known`` inserted them.

    Most runs are followed by another one before the month ends.  Their rows are left where they are.
    """
    value = F.col("adjusted_close" if "adjusted_close" in landing.value_columns else "value").cast("double")
    rows = landing.rows.select("run_id", F.col(landing.key).alias("key"), F.col(landing.date).alias("date"), value.alias("value"))
    known = known.filter(F.col("key").isin(keys))
    latest = F.broadcast(known.select("run_id", "key").distinct())  # at most one a key and month
    rows = rows.filter(F.col("key").isin(keys)).join(latest, ["run_id", "key"], "left_semi").dropDuplicates(["run_id", "key", "date"])
    return known.join(rows, ["run_id", "key"]).select("month_end", "key", "date", "value")


def snapshots(landed: Landed, target: str, index: str) -> DataFrame:
    """month_end, key, date, value: what the forecasting table of every month end is made of.

    Months run from the first fetch run's to the last one's.  Only members of the dimensions count.
    """
    until = landed.fetch_runs.agg(F.max(F.to_date("started_at"))).scalar()
    prices = rp.frames_landing(landed.fetch_runs, landed.price_frames)
    macro = rp.macro_payloads_landing(landed.fetch_runs, landed.macro_payloads)
    assets = landed.asset_catalog.select(F.col("symbol").alias("key"))
    series = wh.macro_series_entries(landed.series_catalog)[0].select(F.col("series_id").alias("key"))
    known_series = rp.runs_as_known(macro, until).join(series, "key", "left_semi")
    spans = macro.rows.groupBy("run_id", F.col("series_id").alias("key")).agg(F.min("observation_date").alias("low"), F.max("observation_date").alias("high"))
    spine = known_series.join(spans, ["run_id", "key"]).groupBy("month_end").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    spine = spine.select("month_end", F.lit(_SPINE).alias("key"), F.explode(F.array("low", "high")).alias("date"), F.lit(0.0).alias("value"))
    known_assets = rp.runs_as_known(prices, until).join(assets, "key", "left_semi")
    levels = known_values(macro, known_series, ft.CORE_SERIES)
    return known_values(prices, known_assets, [target, index]).filter("value is not null").unionByName(levels).unionByName(spine)


def _growth(x: pd.Series) -> pd.Series:
    previous = x.shift(1)
    return x / previous.where(previous != 0) - 1


def monthly_table(values: dict[str, pd.Series], target: str, index: str) -> pd.DataFrame:
    """The features and the target of :func:`marketloom.operators.features.monthly_dataset`, from series by date; NULLs are kept."""
    of_month = lambda s: s.groupby(s.index.to_period("M"))
    calendar = values[target].reindex(values[target].index.union(values[index].index))
    months = pd.period_range(calendar.index[0], calendar.index[-1], freq="M")
    table = pd.DataFrame(index=months)
    table["spy_return"] = _growth(of_month(calendar).last().reindex(months))
    table["spy_volatility"] = of_month(_growth(calendar)).std() * np.sqrt(TRADING_DAYS_PER_MONTH)
    table["vix"] = of_month(values[index]).last()
    spine = pd.period_range(values[_SPINE].index.min(), values[_SPINE].index.max(), freq="M")
    for series in ft.CORE_SERIES:
        level = of_month(values[series]).last().reindex(spine).ffill()
        if ft.CORE_TRANSFORMS[series] == "log_growth":
            level_log = np.log(level.where(level > 0))
            change = level_log - level_log.shift(1)
        else:
            change = level - level.shift(1)
        table[f"lag_level_{series}"], table[f"lag_change_{series}"] = level.shift(1), change.shift(1)
    table = table[table.index.isin(spine)]
    table[ft.TARGET] = table["spy_return"].shift(-1)
    return table


def forecast(table: pd.DataFrame, features: list[str], alpha: float) -> tuple[pd.Period, int, float] | None:
    """Feature month, months fitted and prediction: ridge on all months before the latest one with all features."""
    known = table.dropna(subset=ft.ALL_FEATURES)
    fit = known.iloc[:-1].dropna(subset=[ft.TARGET])
    if len(fit) < 2:
        return None
    x, y = fit[features].to_numpy(), fit[ft.TARGET].to_numpy()
    mean, scale = x.mean(axis=0), x.std(axis=0)
    scale[np.ptp(x, axis=0) == 0] = 1.0
    z = (x - mean) / scale
    weights = np.linalg.solve(z.T @ z + alpha * np.eye(len(features)), z.T @ (y - y.mean()))
    return known.index[-1], len(fit), float(y.mean() + (known[features].to_numpy()[-1] - mean) / scale @ weights)


def real_time_forecasts(landed: Landed, target: str, index: str, alpha: float = md.RIDGE_ALPHA) -> DataFrame:
    """month_end, feature_month, n_fit, prediction: next month's return of ``target``, as forecast at every month end.

    Runs that started after a month end never change its row.  Months in which a needed series had no data, or
    with fewer than two months to learn from, have none.
    """
    features, needed = ft.SPECIFICATIONS["Levels"], {target, index, *ft.CORE_SERIES}

    def predict(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf["date"] = pd.to_datetime(pdf["date"])
        values = {key: rows.set_index("date")["value"].sort_index() for key, rows in pdf.groupby("key")}
        found = forecast(monthly_table(values, target, index), features, alpha) if needed <= set(values) else None
        rows = [(pdf["month_end"].iloc[0], found[0].end_time.date(), *found[1:])] if found else []
        return pd.DataFrame(rows, columns=["month_end", "feature_month", "n_fit", "prediction"])

    return snapshots(landed, target, index).groupBy("month_end").applyInPandas(predict, "month_end date, feature_month date, n_fit int, prediction double")
