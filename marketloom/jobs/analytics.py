"""Analytical reports: return distributions, cross-asset views, vendor coverage
and data vintages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.jobs.timeseries import daily_block, market
from marketloom.jobs.warehouse import TARGET_SYMBOL, built_warehouse, star
from marketloom.operators import replay as rp
from marketloom.operators import risk
from marketloom.operators import warehouse as wh
from marketloom.operators.features import CORE_SERIES
from marketloom.operators.joins import calendar_broadcast
from marketloom.operators.peers import nearest_peers
from marketloom.plans import ingest
from marketloom.session import ship_package
from marketloom.sources.landed import FEED_FRAMES, Landed

# Percentiles of the daily-return report, and the sketch accuracy: with
# 10,000 the rank error is at most n / 10,000.
RETURN_PERCENTILES = [0.01, 0.05, 0.5, 0.95, 0.99]
PERCENTILE_ACCURACY = 10_000
# Relative gap between the two vendors' adjusted closes worth reporting.
VENDOR_GAP_THRESHOLD = 0.005


def approx_return_quantiles(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per symbol: exact return count and approximate daily-return percentiles.

    ``percentile_approx`` keeps a mergeable sketch per symbol, so the work
    is partially aggregated before the shuffle.
    """
    daily = daily_block(spark, landed_dir).daily.filter(F.col("daily_return").isNotNull())
    q = F.percentile_approx("daily_return", RETURN_PERCENTILES, PERCENTILE_ACCURACY)
    agg = daily.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    names = ["p01", "p05", "p50", "p95", "p99"]
    return agg.select("symbol", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def volatility_by_asset_type(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Mean and largest monthly volatility, and asset count, per asset type and month."""
    vol = market(spark, landed_dir).volatility.filter(F.col("volatility").isNotNull())
    assets = star(spark, landed_dir).dim_asset.select("symbol", "asset_type")
    return (
        vol.join(assets, "symbol", "inner")
        .groupBy("asset_type", "month_end")
        .agg(
            F.count(F.lit(1)).alias("assets"),
            F.avg("volatility").alias("mean_volatility"),
            F.max("volatility").alias("max_volatility"),
        )
    )


def return_correlation_with_target(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Pearson correlation of each symbol's monthly returns with the target's.

    The target's monthly series is one row per month, so it is broadcast
    to every symbol's rows.
    """
    all_months = market(spark, landed_dir).monthly
    monthly = all_months.filter(F.col("monthly_return").isNotNull())
    target = calendar_broadcast(
        monthly.filter(F.col("symbol") == TARGET_SYMBOL).select("month_end", F.col("monthly_return").alias("t"))
    )
    pairs = monthly.filter(F.col("symbol") != TARGET_SYMBOL).join(target, "month_end", "inner")
    agg = pairs.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("months"),
        F.corr("monthly_return", "t").alias("c"),
        F.stddev_pop("monthly_return").alias("sd_s"),
        F.stddev_pop("t").alias("sd_t"),
    )
    symbols = all_months.filter(F.col("symbol") != TARGET_SYMBOL).select("symbol").distinct()
    ok = (F.col("months") >= 2) & (F.col("sd_s") > 0) & (F.col("sd_t") > 0)
    return symbols.join(agg, "symbol", "left").select(
        "symbol", F.coalesce("months", F.lit(0)).cast("long").alias("months"), F.when(ok, F.col("c")).alias("correlation")
    )


def price_coverage(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per vendor and symbol: staged span, bar count, NULL closes, missing trading days.

    A vendor's calendar is every date it staged for any symbol; each
    calendar date gets its rank, so the trading days inside a span are a
    difference of two ranks.
    """
    staged = star(spark, landed_dir).staging
    calendar = staged.select("source", "price_date").distinct()
    ranked = calendar_broadcast(
        calendar.withColumn("pos", F.row_number().over(Window.partitionBy("source").orderBy("price_date")))
    )
    spans = staged.groupBy("source", "symbol").agg(
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        F.count_if(F.col("adjusted_close").isNull()).alias("null_closes"),
    )
    first = ranked.select("source", F.col("price_date").alias("first_date"), F.col("pos").alias("first_pos"))
    last = ranked.select("source", F.col("price_date").alias("last_date"), F.col("pos").alias("last_pos"))
    return (
        spans.join(first, ["source", "first_date"])
        .join(last, ["source", "last_date"])
        .select(
            "source",
            "symbol",
            "first_date",
            "last_date",
            "bars",
            "null_closes",
            (F.col("last_pos") - F.col("first_pos") + 1 - F.col("bars")).cast("long").alias("missing_days"),
        )
    )


def _relative_gap(price: Column, other: Column) -> Column:
    return F.abs(price.cast("double") - other.cast("double")) / other.cast("double")


def vendor_price_discrepancies(spark: SparkSession, landed_dir: str, threshold: float = VENDOR_GAP_THRESHOLD) -> DataFrame:
    """Symbol-days where the two vendors' adjusted closes differ by more than ``threshold``."""
    staged = star(spark, landed_dir).staging.filter(F.col("adjusted_close") > 0)
    y = staged.filter(F.col("source") == wh.SOURCE_FRAMES).select("symbol", "price_date", F.col("adjusted_close").alias("yahoo_adjusted_close"))
    t = staged.filter(F.col("source") == wh.SOURCE_JSON).select("symbol", "price_date", F.col("adjusted_close").alias("tiingo_adjusted_close"))
    rel = _relative_gap(F.col("yahoo_adjusted_close"), F.col("tiingo_adjusted_close"))
    return (
        y.join(t, ["symbol", "price_date"], "inner")
        .withColumn("rel_diff", rel)
        .filter(F.col("rel_diff") > threshold)
        .select("symbol", "price_date", "yahoo_adjusted_close", "tiingo_adjusted_close", "rel_diff")
    )


def vendor_reconciled_prices(spark: SparkSession, landed_dir: str, threshold: float = VENDOR_GAP_THRESHOLD) -> DataFrame:
    """One adjusted close per symbol and date: the frame vendor's if it is above zero, else the JSON vendor's."""

    def usable(source: str) -> Column:
        return F.max(F.when((F.col("source") == source) & (F.col("adjusted_close") > 0), F.col("adjusted_close")))

    staged = star(spark, landed_dir).staging
    prices = staged.groupBy("symbol", "price_date").agg(usable(wh.SOURCE_FRAMES).alias("frames"), usable(wh.SOURCE_JSON).alias("json"))
    has_frames, has_json = F.col("frames").isNotNull(), F.col("json").isNotNull()
    return prices.select(
        "symbol",
        "price_date",
        F.coalesce("frames", "json").alias("adjusted_close"),
        F.when(has_frames, F.lit(wh.SOURCE_FRAMES)).when(has_json, F.lit(wh.SOURCE_JSON)).alias("source"),
        (has_frames.cast("int") + has_json.cast("int")).alias("usable_vendors"),
        F.coalesce(_relative_gap(F.col("frames"), F.col("json")) > threshold, F.lit(False)).alias("disputed"),
    )


def warehouse_lineage(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per feed and key: the run behind its present rows, how many reach a fact, and how many dates are lost."""
    landed = Landed.read(spark, landed_dir)
    assets = wh.seed_asset_dimension(None, landed.asset_catalog).select(F.col("symbol").alias("key"))
    series = wh.seed_macro_series_dimension(None, landed.series_catalog).select(F.col("series_id").alias("key"))
    frames = rp.lineage(rp.frames_landing(landed.fetch_runs, landed.price_frames), assets)
    payloads = rp.lineage(rp.price_payloads_landing(landed.fetch_runs, landed.price_payloads), assets)
    macro = rp.lineage(rp.macro_payloads_landing(landed.fetch_runs, landed.macro_payloads), series)
    return frames.unionByName(payloads).unionByName(macro)


def real_time_macro_levels(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Each macro series as it was known at every month end, beside today's value of the same date."""
    landed = Landed.read(spark, landed_dir)
    levels = rp.levels_as_known(rp.macro_payloads_landing(landed.fetch_runs, landed.macro_payloads))
    return levels.withColumnRenamed("key", "series_id")


def macro_revisions(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Every value change of a series between consecutive accepted fetches of it.

    Consecutive fetches come from a window over each series' accepted
    requests (one row per run and series); observations of a fetch are
    joined to those of the previous fetch on (series, date).
    """
    landed = Landed.read(spark, landed_dir)
    landing = rp.macro_payloads_landing(landed.fetch_runs, landed.macro_payloads)
    requests = rp.run_requests(landing).filter("accepted").withColumnRenamed("key", "series_id")
    order = Window.partitionBy("series_id").orderBy("started_at", "run_id")
    pairs = requests.select("series_id", "run_id", F.lag("run_id").over(order).alias("previous_run_id")).filter(
        F.col("previous_run_id").isNotNull()
    )
    obs = landing.rows.select("run_id", "series_id", "observation_date", "value").dropDuplicates(
        ["run_id", "series_id", "observation_date"]
    )
    new = obs.join(pairs, ["run_id", "series_id"], "inner").withColumnRenamed("value", "new_value")
    old = obs.select(
        F.col("run_id").alias("previous_run_id"), "series_id", "observation_date", F.col("value").alias("previous_value")
    )
    return (
        new.join(old, ["previous_run_id", "series_id", "observation_date"], "inner")
        .filter(F.col("new_value") != F.col("previous_value"))
        .select(
            "series_id",
            "observation_date",
            "run_id",
            "previous_run_id",
            "previous_value",
            "new_value",
            (F.col("new_value") - F.col("previous_value")).cast("decimal(38,18)").alias("revision"),
        )
    )


def asof_macro_prices(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Every daily price beside the core macro levels that had been fetched by that day.

    The levels of a day are found once and handed to all prices of that day.
    """
    warehouse, landed = built_warehouse(spark, landed_dir)
    prices = warehouse.read(ingest.RAW_TABLES[FEED_FRAMES]).select("symbol", "price_date", "adjusted_close")
    landing = rp.macro_payloads_landing(landed.fetch_runs, landed.macro_payloads)
    days = rp.levels_by_day(landing, prices.select(F.col("price_date").alias("day")), CORE_SERIES)
    levels = calendar_broadcast(days.select(F.col("day").alias("price_date"), *(F.col(k).alias(f"level_{k}") for k in CORE_SERIES)))
    return prices.join(levels, "price_date", "left").select(*prices.columns, *(f"level_{k}" for k in CORE_SERIES))


def coverage_cube(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Stored price history by vendor, asset type and year, with every subtotal."""
    s = star(spark, landed_dir)
    return risk.coverage_cube(s.staging, s.dim_asset)


def ewma_volatility(spark: SparkSession, landed_dir: str, decay: float = risk.DECAY) -> DataFrame:
    """Daily volatility of every symbol that weighs recent returns most."""
    return risk.ewma_volatility(daily_block(spark, landed_dir).daily, decay)


SKETCHES = "results.return_sketches"


def return_sketches(spark: SparkSession, landed_dir: str, months: int = 12) -> DataFrame:
    """Rolling return percentiles of every symbol, answered from one stored summary per symbol and month."""
    warehouse, _ = built_warehouse(spark, landed_dir)
    if not warehouse.exists(SKETCHES):
        block = daily_block(spark, landed_dir)
        warehouse.write(SKETCHES, risk.monthly_sketches(block.daily, block.spine), sort_within=["symbol", "month_end"])
    return risk.rolling_percentiles(warehouse.read(SKETCHES), months, dict(zip(["p01", "p05", "p50", "p95", "p99"], RETURN_PERCENTILES)))


def price_breaks(spark: SparkSession, landed_dir: str, threshold: float = VENDOR_GAP_THRESHOLD) -> DataFrame:
    """Periods over which both vendors' adjusted closes of a symbol keep one ratio."""
    staged = star(spark, landed_dir).staging.filter(F.col("adjusted_close") > 0)
    close = lambda source: F.max(F.when(F.col("source") == source, F.col("adjusted_close").cast("double")))
    both = staged.groupBy("symbol", F.col("price_date").alias("full_date")).agg(close(wh.SOURCE_FRAMES).alias("a"), close(wh.SOURCE_JSON).alias("b"))
    ship_package(spark)
    return risk.price_periods(both.select("symbol", "full_date", F.log(F.col("a") / F.col("b")).alias("x")).filter("x is not null"), threshold**2)


def nearest_assets(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The ten assets whose monthly returns move most closely with each asset's: substitutes and hidden duplicates."""
    ship_package(spark)
    return nearest_peers(market(spark, landed_dir).monthly)
