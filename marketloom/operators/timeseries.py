"""Long time-series operators: calendars, month spines, resampling, returns,
volatility, forward fill, changes and lags.

Series stay long — one row per (entity, date) — and every positional
operation is a window partitioned by the entity and ordered by date.
Each window partition holds one entity's history (at most one row per
calendar day), so work spreads across entities and no partition grows
with the number of entities.  Months are labelled by their last day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.dates import month_end, month_ends_between
from marketloom.functions.numeric import ratio_minus_one, safe_log
from marketloom.operators.joins import calendar_broadcast

# Realised volatility scales the monthly deviation of daily returns by
# the square root of this many trading days (not annualised).
TRADING_DAYS_PER_MONTH = 21


def priced_dates(history: DataFrame, key: str = "symbol", date_col: str = "full_date", value: str = "adjusted_close") -> DataFrame:
    """key, date, price (DOUBLE): rows with a non-NULL value only."""
    return history.filter(F.col(value).isNotNull()).select(key, date_col, F.col(value).cast("double").alias("price"))


def pivot_last(
    long: DataFrame,
    index: str,
    column: str,
    value: str,
    values: Sequence[str],
    order_by: str | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Long to wide: one row per ``index`` with a column per listed value.

    NULL values are dropped first, so an index row exists only where some
    listed column has a value.  With ``order_by``, a cell holding several
    values keeps the one latest by that column; otherwise any one (for
    keys that allow one value per cell).  ``names`` renames the columns.
    """
    rows = long.filter(F.col(value).isNotNull() & F.col(column).isin(list(values)))
    agg = F.max_by(value, order_by) if order_by else F.first(value)
    wide = rows.groupBy(index).pivot(column, list(values)).agg(agg)
    if names:
        for v, n in zip(values, names, strict=True):
            wide = wide.withColumnRenamed(v, n)
    return wide


def index_bounds(prices: DataFrame, index_entity: str, key: str = "symbol", date_col: str = "full_date") -> tuple:
    """(first, last) priced date of the index entity: one small aggregate."""
    row = prices.filter(F.col(key) == index_entity).agg(F.min(date_col).alias("f"), F.max(date_col).alias("l")).first()
    return (row["f"], row["l"]) if row is not None else (None, None)


def spine_from_bounds(bounds: DataFrame, index_first, index_last, key: str = "symbol") -> DataFrame:
    """key, month_end from per-key first/last dates widened by the index's span."""
    first, last = F.col("first"), F.col("last")
    if index_first is not None:
        first = F.least(first, F.lit(index_first))
        last = F.greatest(last, F.lit(index_last))
    return bounds.select(key, F.explode(month_ends_between(first, last)).alias("month_end"))


def dense_months(monthly: DataFrame, values: Sequence[str], key: str = "symbol") -> DataFrame:
    """key, month_end and ``values`` for every month from the key's first to its last; added months hold NULL."""
    following = F.lead("month_end").over(Window.partitionBy(key).orderBy("month_end"))
    until = F.coalesce(F.add_months(following, -1), F.col("month_end"))
    spread = monthly.withColumn("_until", until).withColumn("_month", F.explode(month_ends_between(F.col("month_end"), F.col("_until"))))
    own = F.col("_month") == F.col("month_end")
    return spread.select(key, F.col("_month").alias("month_end"), *[F.when(own, F.col(v)).alias(v) for v in values])


def calendar_prices(prices: DataFrame, index_entity: str, key: str = "symbol", date_col: str = "full_date") -> DataFrame:
    """key, date, price (NULL on borrowed index dates), hash-partitioned by key.

    Each entity's calendar is its own priced dates plus every index date
    in its month span.  The index dates are one row per trading day and
    are broadcast; the union is shuffled once by entity, after which the
    daily window, the monthly aggregates and the month spine all reuse
    that partitioning without another exchange.
    """
    i_first, i_last = index_bounds(prices, index_entity, key, date_col)
    bounds = prices.groupBy(key).agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    spine = spine_from_bounds(bounds.filter(F.col(key) != index_entity), i_first, i_last, key)
    index_dates = calendar_broadcast(
        prices.filter(F.col(key) == index_entity).select(date_col, month_end(F.col(date_col)).alias("month_end"))
    )
    borrowed = spine.join(index_dates, "month_end", "inner").select(key, date_col, F.lit(None).cast("double").alias("price"))
    both = prices.select(key, date_col, "price").unionByName(borrowed).repartition(key)
    return both.groupBy(key, date_col).agg(F.max("price").alias("price"))


def daily_returns(calendar: DataFrame, key: str = "symbol", date_col: str = "full_date", price: str = "price") -> DataFrame:
    """Adds daily_return = p(t) / p(t') - 1 over each entity's calendar.

    t' is the previous calendar date.  Prices are never carried forward:
    a date where the entity has no price makes that date's and the next
    date's return NULL, as does a zero previous price.
    """
    w = Window.partitionBy(key).orderBy(date_col)
    return calendar.withColumn("daily_return", ratio_minus_one(F.col(price), F.lag(price).over(w)))


def last_non_null(value: str, order: str) -> F.Column:
    """Aggregate: ``value`` at the latest ``order`` among rows where it is not NULL.

    The ordering column is masked where the value is NULL, so a NULL on
    the period's last date never hides an earlier value.
    """
    return F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order)))


def realized_volatility(returns: str = "daily_return", periods: int = TRADING_DAYS_PER_MONTH) -> F.Column:
    """Aggregate: sample deviation of the returns × sqrt(periods); NULL below two returns."""
    return F.stddev_samp(returns) * F.sqrt(F.lit(float(periods)))


def period_returns(series: DataFrame, value: str, key: str = "symbol", period: str = "month_end", out: str = "monthly_return") -> DataFrame:
    """Adds ``out`` = value / previous period's value - 1 (no filling of gaps)."""
    w = Window.partitionBy(key).orderBy(period)
    return series.withColumn(out, ratio_minus_one(F.col(value), F.lag(value).over(w)))


def lead_values(series: DataFrame, value: str, out: str, key: str | None = "symbol", order: str = "month_end", n: int = 1) -> DataFrame:
    """Adds ``out`` = ``value`` of the n-th following row of the same key."""
    w = (Window.partitionBy(key) if key else Window.partitionBy()).orderBy(order)
    return series.withColumn(out, F.lead(value, n).over(w))


# ---------------------------------------------------------------- macro


def shared_month_spine(history: DataFrame, date_col: str = "full_date") -> tuple:
    """(first, last) month ends over every series: the shared macro spine."""
    row = history.agg(F.min(date_col).alias("first"), F.max(date_col).alias("last")).first()
    return row["first"], row["last"]


def month_end_levels(history: DataFrame, key: str = "series_id", date_col: str = "full_date", value: str = "value") -> DataFrame:
    """key, month_end, level: each series' last value per month on the shared spine.

    The spine runs from the earliest observation month of any series to
    the latest of any; every series in the input gets every spine month,
    NULL where it has no observation.
    """
    first, last = shared_month_spine(history, date_col)
    series = history.select(key).distinct()
    if first is None:
        return history.sparkSession.createDataFrame([], "series_id string, month_end date, level double")
    spine = series.select(key, F.explode(month_ends_between(F.lit(first), F.lit(last))).alias("month_end"))
    monthly = (
        history.filter(F.col(value).isNotNull())
        .groupBy(key, month_end(F.col(date_col)).alias("month_end"))
        .agg(F.max_by(F.col(value).cast("double"), date_col).alias("level"))
    )
    return spine.join(monthly, [key, "month_end"], "left")


def forward_fill(df: DataFrame, value: str, out: str, key: str = "series_id", order: str = "month_end") -> DataFrame:
    """Adds ``out``: ``value`` if present, else the latest earlier non-NULL value."""
    w = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.last(value, ignorenulls=True).over(w))


def first_difference(x: F.Column, previous: F.Column) -> F.Column:
    return x - previous


def log_growth(x: F.Column, previous: F.Column) -> F.Column:
    """ln x - ln previous; NULL when either is zero or negative."""
    return safe_log(x) - safe_log(previous)


def change_expr(x: F.Column, previous: F.Column, transform: F.Column) -> F.Column:
    """Log growth where ``transform`` is 'log_growth', else the difference."""
    return F.when(transform == "log_growth", log_growth(x, previous)).otherwise(first_difference(x, previous))


def changes(filled: DataFrame, transforms: DataFrame, key: str = "series_id", order: str = "month_end", value: str = "filled_level") -> DataFrame:
    """key, month_end, change: difference or log growth per the series' transform.

    ``transforms`` holds key, change_transform; a series without one is
    differenced.  NULL in the first month or next to a NULL level.
    """
    w = Window.partitionBy(key).orderBy(order)
    with_t = filled.join(transforms, key, "left")
    change = change_expr(F.col(value), F.lag(value).over(w), F.col("change_transform"))
    return with_t.select(key, order, change.alias("change"))


def lag_features(df: DataFrame, cols: Sequence[tuple[str, str]], key: str = "series_id", order: str = "month_end", n: int = 1) -> DataFrame:
    """key, order and each ``(column, name)`` shifted n rows later (previous month's value)."""
    w = Window.partitionBy(key).orderBy(order)
    return df.select(key, order, *[F.lag(c, n).over(w).alias(name) for c, name in cols])
