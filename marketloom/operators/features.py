"""Monthly forecasting features built from the two stars.

Market block (per symbol and month): monthly return, realised volatility
and the volatility index's month-end level.  Macro block (per series and
month, on one spine shared by all series): the previous month's filled
level and change.  The forecasting table puts the target's market block
next to the core series' macro block and adds next month's return.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.dates import month_end
from marketloom.operators import timeseries as ts
from marketloom.operators.joins import calendar_broadcast
from marketloom.operators.warehouse import first_entries

# The seven core macro series, in feature order, with the change each one
# takes: differences for rates and the jobless share, log growth for the
# index levels, payrolls and money supply.
CORE_SERIES = ["PRATE01", "CPIDX01", "UNEMP01", "BYLD10", "IOUTP01", "NFJOB01", "MSUP02"]
CORE_TRANSFORMS = {
    "PRATE01": "difference",
    "CPIDX01": "log_growth",
    "UNEMP01": "difference",
    "BYLD10": "difference",
    "IOUTP01": "log_growth",
    "NFJOB01": "log_growth",
    "MSUP02": "log_growth",
}
MARKET_FEATURES = ["spy_return", "spy_volatility", "vix"]
LEVEL_FEATURES = [f"lag_level_{s}" for s in CORE_SERIES]
CHANGE_FEATURES = [f"lag_change_{s}" for s in CORE_SERIES]
ALL_FEATURES = MARKET_FEATURES + LEVEL_FEATURES + CHANGE_FEATURES
TARGET = "target_next_month_return"
# Feature sets compared by the forecasts, in report order.
SPECIFICATIONS = {
    "Levels": MARKET_FEATURES + LEVEL_FEATURES,
    "Changes/Growth": MARKET_FEATURES + CHANGE_FEATURES,
    "Combined": ALL_FEATURES,
}


class MissingSeries(RuntimeError):
    """A symbol or series the features need has no data."""


@dataclass
class MarketBlock:
    prices: DataFrame  # symbol, full_date, price (non-NULL)
    calendars: DataFrame  # symbol, full_date
    spine: DataFrame  # symbol, month_end
    month_close: DataFrame  # symbol, month_end, month_close
    daily: DataFrame  # symbol, full_date, daily_return
    monthly: DataFrame  # symbol, month_end, monthly_return
    volatility: DataFrame  # symbol, month_end, volatility
    features: DataFrame  # symbol, month_end, monthly_return, volatility, index_level
    months: DataFrame  # all columns of the monthly series above


def market_block(history: DataFrame, index_symbol: str) -> MarketBlock:
    """All market time series of every symbol in ``history`` (one vendor's rows).

    The priced calendar is shuffled by symbol once; the daily window, the
    monthly aggregation (last close and return deviation in one pass),
    the dense month spine and the monthly window all run inside that
    partitioning, one after the other and without a join.
    """
    prices = ts.priced_dates(history)
    calendar = ts.calendar_prices(prices, index_symbol)
    daily = ts.daily_returns(calendar)
    monthly_aggs = daily.groupBy("symbol", month_end(F.col("full_date")).alias("month_end")).agg(
        ts.last_non_null("price", "full_date").alias("month_close"),
        ts.realized_volatility("daily_return").alias("volatility"),
    )
    months = ts.period_returns(ts.dense_months(monthly_aggs, ["month_close", "volatility"]), "month_close")
    index_level = calendar_broadcast(
        monthly_aggs.filter(F.col("symbol") == index_symbol).select("month_end", F.col("month_close").alias("index_level"))
    )
    columns = ["symbol", "month_end", "month_close", "monthly_return", "volatility", "index_level"]
    levelled = months.join(index_level, "month_end", "left").select(*columns)
    return MarketBlock(
        prices=prices,
        calendars=calendar.select("symbol", "full_date"),
        spine=months.select("symbol", "month_end"),
        month_close=months.select("symbol", "month_end", "month_close"),
        daily=daily.select("symbol", "full_date", "daily_return"),
        monthly=months.select("symbol", "month_end", "monthly_return"),
        volatility=months.select("symbol", "month_end", "volatility"),
        features=levelled.drop("month_close"),
        months=levelled,
    )


def series_transforms(series_catalog: DataFrame) -> DataFrame:
    """series_id, change_transform from each series' earliest catalogue entry."""
    first = first_entries(
        series_catalog.filter(F.col("series_id").isNotNull()),
        "series_id",
        [F.col("added_at").asc(), F.col("series_name").asc_nulls_last()],
    )
    return first.select("series_id", "change_transform")


@dataclass
class MacroBlock:
    levels: DataFrame  # series_id, month_end, level
    filled: DataFrame  # series_id, month_end, filled_level
    changes: DataFrame  # series_id, month_end, change
    lagged: DataFrame  # series_id, month_end, lag_level, lag_change


def macro_block(history: DataFrame, transforms: DataFrame) -> MacroBlock:
    """Resample, fill, change, lag — in that order — on the shared month spine.

    After resampling, each series' transform is attached once and the
    fill, change and lag are successive windows over the same series
    partitioning, so they share one exchange.
    """
    levels = ts.month_end_levels(history)
    w = Window.partitionBy("series_id").orderBy("month_end")
    w_fill = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chain = (
        levels.join(transforms.select("series_id", "change_transform"), "series_id", "left")
        .withColumn("filled_level", F.last("level", ignorenulls=True).over(w_fill))
        .withColumn("change", ts.change_expr(F.col("filled_level"), F.lag("filled_level").over(w), F.col("change_transform")))
        .withColumn("lag_level", F.lag("filled_level").over(w))
        .withColumn("lag_change", F.lag("change").over(w))
    )
    return MacroBlock(
        levels=levels,
        filled=chain.select("series_id", "month_end", "filled_level"),
        changes=chain.select("series_id", "month_end", "change"),
        lagged=chain.select("series_id", "month_end", "lag_level", "lag_change"),
    )


def wide_macro_features(lagged: DataFrame, series: Sequence[str] = CORE_SERIES) -> DataFrame:
    """month_end, lag_level_<id>…, lag_change_<id>… for the listed series.

    One row per spine month, pivoted after reducing to months, so the
    pivot is calendar-sized whatever the number of series.
    """
    wide = (
        lagged.filter(F.col("series_id").isin(list(series)))
        .groupBy("month_end")
        .pivot("series_id", list(series))
        .agg(F.first("lag_level").alias("lag_level"), F.first("lag_change").alias("lag_change"))
    )
    cols = [F.col(f"{s}_lag_level").alias(f"lag_level_{s}") for s in series]
    cols += [F.col(f"{s}_lag_change").alias(f"lag_change_{s}") for s in series]
    return wide.select("month_end", *cols)


def require_present(history: DataFrame, key: str, wanted: Sequence[str], what: str) -> None:
    """Raise if any wanted key has no rows (one small aggregate)."""
    present = {r[0] for r in history.filter(F.col(key).isin(list(wanted))).select(key).distinct().collect()}
    missing = [w for w in wanted if w not in present]
    if missing:
        raise MissingSeries(f"no {what} data for {missing}")


def monthly_dataset(market: DataFrame, macro_wide: DataFrame, symbol: str) -> DataFrame:
    """month_end, the 17 features and the target for one symbol.

    Months present in both blocks are kept; the target is the next kept
    month's return, taken after the join, and rows with any NULL among
    the 18 value columns are dropped.  The table has one row per month,
    so its ordering window is calendar-sized.
    """
    block = market.filter(F.col("symbol") == symbol).select(
        "month_end",
        F.col("monthly_return").alias("spy_return"),
        F.col("volatility").alias("spy_volatility"),
        F.col("index_level").alias("vix"),
    )
    joined = block.join(macro_wide, "month_end", "inner")
    with_target = ts.lead_values(joined, "spy_return", TARGET, key=None)
    return with_target.select("month_end", *ALL_FEATURES, TARGET).na.drop(how="any", subset=ALL_FEATURES + [TARGET])


def per_symbol_dataset(market: DataFrame, macro_wide: DataFrame, features: Sequence[str]) -> DataFrame:
    """symbol, month_end, market block renamed as the target's, macro features, target.

    The same table as :func:`monthly_dataset` for every symbol at once,
    windowed per symbol.
    """
    block = market.select(
        "symbol",
        "month_end",
        F.col("monthly_return").alias("spy_return"),
        F.col("volatility").alias("spy_volatility"),
        F.col("index_level").alias("vix"),
    )
    joined = block.join(calendar_broadcast(macro_wide), "month_end", "inner")
    with_target = ts.lead_values(joined, "spy_return", TARGET, key="symbol")
    return with_target.na.drop(how="any", subset=[*ALL_FEATURES, TARGET]).select("symbol", "month_end", *features, TARGET)


def chronological_split(df: DataFrame, order: str = "month_end", fraction: float = 0.8, key: str | None = None) -> DataFrame:
    """Adds ``split``: the first floor(fraction · n) rows by ``order`` are 'train'.

    Rows are counted, never sampled.  With ``key`` the split is per key.
    """
    part = Window.partitionBy(key) if key else Window.partitionBy()
    rank = F.row_number().over(part.orderBy(order))
    n = F.count(F.lit(1)).over(part)
    return df.withColumn("split", F.when(rank <= F.floor(n * F.lit(fraction)), F.lit("train")).otherwise(F.lit("test")))


def to_long(df: DataFrame, ids: Sequence[str], features: Sequence[str], name: str = "feature", value: str = "value") -> DataFrame:
    """Unpivot feature columns into (ids…, feature, value) rows."""
    return df.unpivot(list(ids), list(features), name, value)


def fit_scaler(train_long: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """group…, feature, mean, scale: population deviation, 1 where it is 0."""
    return train_long.groupBy(*group, "feature").agg(
        F.avg("value").alias("mean"),
        F.when(F.stddev_pop("value") == 0, F.lit(1.0)).otherwise(F.stddev_pop("value")).alias("scale"),
    )


def apply_scaler(long: DataFrame, stats: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Adds scaled_value = (value - mean) / scale using the given statistics."""
    joined = long.join(stats, [*group, "feature"], "inner")
    return joined.withColumn("scaled_value", (F.col("value") - F.col("mean")) / F.col("scale"))
