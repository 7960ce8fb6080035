"""Risk measures over daily returns, and where two price series part."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.dates import month_end
from marketloom.operators.timeseries import TRADING_DAYS_PER_MONTH

# Weight of the previous variance in the exponentially weighted one.
DECAY = 0.94
# Items a quantile sketch keeps; the rank error is then about 0.3 % of the values, and none below so many.
SKETCH_SIZE = 1000


def ewma_volatility(daily: DataFrame, decay: float = DECAY, periods: int = TRADING_DAYS_PER_MONTH) -> DataFrame:
    """symbol, full_date, volatility for every non-NULL ``daily_return``: sqrt(periods · v).

    v is the squared return at a symbol's first return, then ``decay`` · v + (1 - ``decay``) · squared return.
    This recurrence is computed as a prefix scan: each block of dates is summed up
    by itself, the blocks' sums are chained, and each block's rows start from what came before.
    So the days of one symbol need not pass through one task.
    """
    # A block has so few days that decay**-days stays a number.
    unit = "year" if decay**366 > 1e-200 else "month"
    block = ["symbol", F.trunc("full_date", unit).alias("block")]
    squares = daily.filter(F.col("daily_return").isNotNull()).select(*block, "full_date", (F.col("daily_return") ** 2).alias("square"))
    so_far = Window.partitionBy("symbol", "block").orderBy("full_date")
    rank = F.row_number().over(so_far)
    ranked = squares.withColumn("k", rank)
    faded = F.pow(F.lit(decay), F.col("k"))
    summed = ranked.withColumn("own", faded * F.sum((1 - decay) * F.col("square") / faded).over(so_far.rowsBetween(Window.unboundedPreceding, 0)))

    last = lambda c: F.max_by(c, "k")
    ends = summed.groupBy("symbol", "block").agg(F.max("k").alias("k"), last("own").alias("own"), F.min_by("square", "k").alias("first"))
    chain = ends.groupBy("symbol").agg(F.array_sort(F.collect_list(F.struct("block", "k", "own", "first"))).alias("blocks"))
    # The first return counts in full: as if its square had been the variance before.
    start = F.array(F.col("blocks")[0]["first"])
    before = F.aggregate("blocks", start, lambda v, b: F.array_append(v, F.element_at(v, -1) * F.pow(F.lit(decay), b["k"]) + b["own"]))
    carried = chain.select("symbol", F.inline(F.arrays_zip(F.col("blocks.block").alias("block"), F.slice(before, 1, F.size("blocks")).alias("carry"))))
    variance = F.col("own") + F.col("carry") * faded
    return summed.join(carried, ["symbol", "block"]).select("symbol", "full_date", F.sqrt(periods * variance).alias("volatility"))


def monthly_sketches(daily: DataFrame, spine: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """symbol, month_end, sketch: a mergeable summary of each month's non-NULL returns, NULL for a month without any."""
    months = daily.filter(F.col("daily_return").isNotNull()).groupBy("symbol", month_end(F.col("full_date")).alias("month_end"))
    return spine.join(months.agg(F.kll_sketch_agg_double("daily_return", F.lit(size)).alias("sketch")), ["symbol", "month_end"], "left")


def rolling_percentiles(sketches: DataFrame, months: int, percentiles: dict[str, float], size: int = SKETCH_SIZE) -> DataFrame:
    """symbol, month_end, n and the named percentiles of the returns in the ``months`` up to each month.

    Only the stored summaries are read, so any number of months can be asked for.
    """
    window = Window.partitionBy("symbol").orderBy("month_end").rowsBetween(1 - months, 0)
    # Months without returns have no sketch; windows of such months alone give no row.
    merged = sketches.withColumn("some", F.count("sketch").over(window)).withColumn("merged", F.kll_merge_agg_double("sketch", F.lit(size)).over(window))
    names = list(percentiles)
    values = F.kll_sketch_get_quantile_double("merged", F.array(*(F.lit(percentiles[n]) for n in names)))
    found = merged.filter("some > 0").select("symbol", "month_end", F.kll_sketch_get_n_double("merged").alias("n"), values.alias("q"))
    return found.select("symbol", "month_end", "n", *(F.col("q")[i].alias(n) for i, n in enumerate(names)))


def best_periods(x: np.ndarray, penalty: float) -> list[int]:
    """Starts of the consecutive periods that minimise squared deviations from their means plus ``penalty`` each.

    Of equally good cuts the one with fewer periods is taken, then the one whose last period starts first.  A start is given up
    once it can't be best any more: with a further cut, what lies before it would do at least as well.
    """
    x = x - x.mean()
    sums, squares = np.r_[0.0, np.cumsum(x)], np.r_[0.0, np.cumsum(x * x)]
    best, count, came = np.zeros(len(x) + 1), np.zeros(len(x) + 1, int), np.zeros(len(x) + 1, int)
    starts = np.zeros(1, int)
    slack = 1e-9 * penalty
    for end in range(1, len(x) + 1):
        within = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = best[starts] + np.maximum(within, 0)
        near = starts[total <= total.min() + slack]
        came[end] = near[np.argmin(count[near])]
        best[end], count[end] = total.min() + penalty, count[came[end]] + 1
        starts = np.r_[starts[total <= best[end] + slack], end]
    cuts, end = [], len(x)
    while end:
        end = int(came[end])
        cuts.append(end)
    return cuts[::-1]


def price_periods(ratios: DataFrame, penalty: float) -> DataFrame:
    """symbol, first_date, last_date, days, price_ratio: periods over which a symbol's ``x`` (the log of a ratio) keeps one level.

    ``ratios`` has one row per symbol and date, so a symbol's series is bounded by the calendar.
    """

    def cut(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("full_date", ignore_index=True)
        x, starts = pdf["x"].to_numpy(), best_periods(pdf["x"].to_numpy(), penalty)
        spans = list(zip(starts, [*starts[1:], len(x)]))
        dates = pdf["full_date"]
        rows = [(pdf["symbol"][0], dates[a], dates[b - 1], b - a, float(np.exp(x[a:b].mean()))) for a, b in spans]
        return pd.DataFrame(rows, columns=["symbol", "first_date", "last_date", "days", "price_ratio"])

    return ratios.groupBy("symbol").applyInPandas(cut, "symbol string, first_date date, last_date date, days long, price_ratio double")


def coverage_cube(staged: DataFrame, assets: DataFrame) -> DataFrame:
    """Symbols, dates, bars and missing closes for every combination and subtotal of source, asset_type and year.

    Bars are first reduced to one row per symbol and year, and dates to one row per type and
    day; only those few rows are repeated for the subtotals.
    """
    typed = staged.join(assets.select("symbol", "asset_type"), "symbol", "left").withColumn("year", F.year("price_date"))
    by = ["source", "asset_type", "year"]
    totals = [F.grouping(c).cast("boolean").alias(name) for c, name in zip(by, ["all_sources", "all_types", "all_years"])]
    bars = typed.groupBy(*by, "symbol").agg(F.count("*").alias("bars"), F.count_if(F.col("adjusted_close").isNull()).alias("missing"))
    counted = bars.cube(*by).agg(*totals, F.count_distinct("symbol").alias("symbols"), F.sum("bars").alias("bars"), F.sum("missing").alias("missing_closes"))
    days = typed.select(*by, "price_date").distinct().cube(*by).agg(*totals, F.count_distinct("price_date").alias("dates"))
    keys = [*by, "all_sources", "all_types", "all_years"]
    days = days.withColumnsRenamed({k: f"{k}_" for k in keys})
    same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"{k}_")) for k in keys))
    return counted.join(days, same).select(*keys, "symbols", "dates", "bars", "missing_closes")
