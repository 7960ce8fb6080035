"""Time-series and feature jobs over a warehouse built from the landed folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.jobs.warehouse import INDEX_SYMBOL, TARGET_SYMBOL, built_warehouse, star
from marketloom.operators import features as ft
from marketloom.operators import timeseries as ts
from marketloom.operators import warehouse as wh
from marketloom.plans import refresh as rf


def vendor_history(spark: SparkSession, landed_dir: str, source: str = wh.SOURCE_FRAMES) -> DataFrame:
    """full_date, symbol, source, adjusted_close of every symbol of one vendor."""
    s = star(spark, landed_dir)
    return wh.market_history(s.fact_market, s.dim_date, s.dim_asset, None, source)


_MONTHLY: dict[tuple, DataFrame] = {}


def daily_block(spark: SparkSession, landed_dir: str) -> ft.MarketBlock:
    """The frame vendor's market block for every symbol, for reports that use daily series."""
    return ft.market_block(vendor_history(spark, landed_dir), INDEX_SYMBOL)


def market(spark: SparkSession, landed_dir: str) -> ft.MarketBlock:
    """The frame vendor's market block for every symbol, for monthly reports.

    Its monthly part (one row per symbol and month) feeds many reports, so
    it is checkpointed to the shared folder once per warehouse.
    """
    warehouse, _ = built_warehouse(spark, landed_dir)
    block = daily_block(spark, landed_dir)
    key = (id(spark), warehouse.root)
    if key not in _MONTHLY:
        _MONTHLY[key] = block.months.checkpoint()
    months = _MONTHLY[key]
    block.spine = months.select("symbol", "month_end")
    block.month_close = months.select("symbol", "month_end", "month_close")
    block.monthly = months.select("symbol", "month_end", "monthly_return")
    block.volatility = months.select("symbol", "month_end", "volatility")
    block.features = months.select("symbol", "month_end", "monthly_return", "volatility", "index_level")
    return block


def macro(spark: SparkSession, landed_dir: str, transforms: DataFrame | None = None) -> ft.MacroBlock:
    s = star(spark, landed_dir)
    _, landed = built_warehouse(spark, landed_dir)
    history = wh.macro_history(s.fact_macro, s.dim_date, s.dim_series)
    return ft.macro_block(history, transforms if transforms is not None else ft.series_transforms(landed.series_catalog))


def pivot_last(spark: SparkSession, landed_dir: str) -> DataFrame:
    """One row per date with the target fund's and the index's adjusted close."""
    s = star(spark, landed_dir)
    history = wh.market_history(s.fact_market, s.dim_date, s.dim_asset, [TARGET_SYMBOL, INDEX_SYMBOL], wh.SOURCE_FRAMES)
    ft.require_present(history.filter(F.col("adjusted_close").isNotNull()), "symbol", [TARGET_SYMBOL, INDEX_SYMBOL], "price")
    wide = ts.pivot_last(
        history.withColumn("adjusted_close", F.col("adjusted_close").cast("double")),
        "full_date",
        "symbol",
        "adjusted_close",
        [TARGET_SYMBOL, INDEX_SYMBOL],
        names=["target_close", "index_close"],
    )
    return wide.select("full_date", "target_close", "index_close")


def month_spine(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Every month end of every symbol from its first to its last calendar month."""
    return market(spark, landed_dir).spine


def resample_month_last(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Last non-NULL adjusted close of every symbol in every spine month."""
    return market(spark, landed_dir).month_close.select("symbol", "month_end", "month_close")


def daily_returns(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Daily simple returns on each symbol's calendar joined with the index's."""
    return daily_block(spark, landed_dir).daily


def monthly_returns(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Month-over-month returns from month-end closes, gaps not filled."""
    return market(spark, landed_dir).monthly


def realized_volatility(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Sample deviation of each month's daily returns times sqrt(21)."""
    return market(spark, landed_dir).volatility.select("symbol", "month_end", "volatility")


def monthly_asset_features(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Return, volatility and index level per symbol and month."""
    return market(spark, landed_dir).features


def lead_target(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Next spine month's return per symbol and month: the forecast label."""
    monthly = market(spark, landed_dir).monthly
    return ts.lead_values(monthly, "monthly_return", ft.TARGET).select("symbol", "month_end", ft.TARGET)


def macro_month_end_levels(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Each series' last value per month on the spine shared by all series."""
    return macro(spark, landed_dir).levels.select("series_id", "month_end", "level")


def forward_fill_macro(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Each series' level carried forward without limit over the shared spine."""
    return macro(spark, landed_dir).filled


def macro_changes(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Monthly difference or log growth of each filled series, per its catalogue entry."""
    return macro(spark, landed_dir).changes


def lag_macro_features(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Previous month's filled level and change of every series."""
    return macro(spark, landed_dir).lagged


def macro_fill_extent(spark: SparkSession, landed_dir: str) -> DataFrame:
    """How far each series is carried past its last real observation."""
    block = macro(spark, landed_dir)
    both = block.levels.join(block.filled, ["series_id", "month_end"])
    spine_end = both.agg(F.max("month_end")).first()[0]
    per = both.groupBy("series_id").agg(
        F.min(F.when(F.col("level").isNotNull(), F.col("month_end"))).alias("first_month"),
        F.max(F.when(F.col("level").isNotNull(), F.col("month_end"))).alias("last_month"),
    )
    counted = both.join(per, "series_id").groupBy("series_id", "first_month", "last_month").agg(
        F.count_if(F.col("month_end") > F.col("last_month")).cast("int").alias("carried_months"),
        F.count_if(
            (F.col("month_end") >= F.col("first_month")) & F.col("level").isNull() & F.col("filled_level").isNotNull()
        ).cast("int").alias("filled_months"),
    )
    return counted.select(
        "series_id", "first_month", "last_month", F.lit(spine_end).alias("spine_end"), "carried_months", "filled_months"
    )


def core_transforms(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Catalogue transforms, with the core series' transforms fixed."""
    _, landed = built_warehouse(spark, landed_dir)
    fixed = spark.createDataFrame(list(ft.CORE_TRANSFORMS.items()), "series_id string, fixed string")
    return (
        ft.series_transforms(landed.series_catalog)
        .join(fixed, "series_id", "full")
        .select("series_id", F.coalesce("fixed", "change_transform").alias("change_transform"))
    )


def join_market_macro(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Target fund's market block beside the representative series' lagged block."""
    features = market(spark, landed_dir).features.filter(F.col("symbol") == TARGET_SYMBOL)
    lagged = macro(spark, landed_dir).lagged.filter(F.col("series_id") == ft.CORE_SERIES[0])
    return features.join(lagged, "month_end", "inner").select(
        "month_end", "monthly_return", "volatility", "index_level", "lag_level", "lag_change"
    )


_DATASETS: dict[tuple, DataFrame] = {}


def build_monthly_dataset(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The monthly forecasting table of the target fund, checkpointed for reuse."""
    warehouse, _ = built_warehouse(spark, landed_dir)
    key = (id(spark), warehouse.root)
    if key not in _DATASETS:
        s = rf.Star.read(warehouse)
        history = wh.market_history(s.fact_market, s.dim_date, s.dim_asset, [TARGET_SYMBOL, INDEX_SYMBOL], wh.SOURCE_FRAMES)
        ft.require_present(history.filter(F.col("adjusted_close").isNotNull()), "symbol", [TARGET_SYMBOL, INDEX_SYMBOL], "price")
        macro_hist = wh.macro_history(s.fact_macro, s.dim_date, s.dim_series)
        ft.require_present(macro_hist, "series_id", ft.CORE_SERIES, "macro")
        mk = ft.market_block(history, INDEX_SYMBOL)
        mc = ft.macro_block(macro_hist, core_transforms(spark, landed_dir))
        dataset = ft.monthly_dataset(mk.features, ft.wide_macro_features(mc.lagged), TARGET_SYMBOL)
        _DATASETS[key] = dataset.checkpoint()
    return _DATASETS[key]


def chronological_split(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Earliest 80 percent of forecasting months train, the rest test."""
    return ft.chronological_split(build_monthly_dataset(spark, landed_dir).select("month_end")).select("month_end", "split")
