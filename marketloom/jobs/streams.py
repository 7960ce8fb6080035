"""Streaming jobs: raw tables kept current from landed rows read as streams.

Each job reads one landed table as a stream (in file order, a bounded
number of bytes per micro-batch), runs it to the end of what has landed
(``availableNow``), then applies the runs still held back — at that
point every landed row has arrived — and returns the raw table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.dates import month_end
from marketloom.plans import ingest
from marketloom.plans import refresh as rf
from marketloom.session import new_warehouse_root
from marketloom.sources.landed import FEED_FRAMES, FEED_MACRO_PAYLOADS, FEED_PRICE_PAYLOADS, Landed
from marketloom.sources.tables import Warehouse
from marketloom.streaming import landings as ls
from marketloom.streaming.facts import MarketFactStream

MONTH_END_TABLE = "stream.month_end_closes"


def run_landing_stream(
    spark: SparkSession,
    landed_dir: str,
    feed: str,
    load_time: datetime | None = None,
    warehouse: Warehouse | None = None,
    on_update=None,
    batch_bytes: int = ls.BATCH_BYTES,
) -> Warehouse:
    landed = Landed.read(spark, landed_dir)
    warehouse = warehouse or Warehouse(spark, new_warehouse_root(spark, f"stream-{feed}"))
    stream = ls.LandingStream(
        warehouse, feed, landed.fetch_runs, load_time or ingest.default_load_time(landed), on_update=on_update
    )
    query = ls.start(stream, ls.landed_stream(spark, landed_dir, feed, batch_bytes), f"{warehouse.root}/_checkpoints/{feed}")
    query.awaitTermination()
    stream.apply(final=True)
    if on_update is not None and not warehouse.exists(MONTH_END_TABLE):
        on_update(spark.createDataFrame([], "key string"))
    return warehouse


def stream_price_landings(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Frame-vendor raw table maintained from the stream of landed frame rows."""
    warehouse = run_landing_stream(spark, landed_dir, FEED_FRAMES)
    return warehouse.read(ingest.RAW_TABLES[FEED_FRAMES], ingest.RAW_PRICES)


def stream_quarantine(warehouse: Warehouse, feed: str) -> DataFrame | None:
    """Invalid answers the stream of ``feed`` set aside, with their bodies."""
    name = ls.QUARANTINE_TABLE.format(feed=feed)
    return warehouse.read(name) if warehouse.exists(name) else None


def stream_payload_landings(spark: SparkSession, landed_dir: str) -> DataFrame:
    """JSON-vendor raw table maintained from the stream of landed answers."""
    warehouse = run_landing_stream(spark, landed_dir, FEED_PRICE_PAYLOADS)
    return warehouse.read(ingest.RAW_TABLES[FEED_PRICE_PAYLOADS], ingest.RAW_PRICES)


def stream_macro_landings(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Raw macro observation table maintained from the stream of landed answers."""
    warehouse = run_landing_stream(spark, landed_dir, FEED_MACRO_PAYLOADS)
    return warehouse.read(ingest.RAW_TABLES[FEED_MACRO_PAYLOADS], ingest.RAW_MACRO)


def stream_fact_market(spark: SparkSession, landed_dir: str, load_time: datetime | None = None) -> DataFrame:
    """Market fact maintained from the streams of both price vendors, with the runs that have landed in full."""
    warehouse = Warehouse(spark, new_warehouse_root(spark, "stream-facts"))
    stream = MarketFactStream(warehouse, landed_dir, load_time or ingest.default_load_time(Landed.read(spark, landed_dir)))
    stream.start().awaitTermination()
    stream.apply()  # runs that landed nothing need no batch
    return warehouse.read(rf.FACT_MARKET)


def month_end_closes(raw: DataFrame) -> DataFrame:
    """symbol, month_end, month_close: latest non-NULL adjusted close of each month."""
    return (
        raw.filter(F.col("adjusted_close").isNotNull())
        .groupBy("symbol", month_end(F.col("price_date")).alias("month_end"))
        .agg(F.max_by(F.col("adjusted_close").cast("double"), "price_date").alias("month_close"))
    )


def stream_month_end_closes(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Month-end closes kept current as frame rows stream in; late bars correct old months.

    After each applied batch of runs only the symbols those runs
    requested are recomputed from the raw table.
    """
    warehouse = Warehouse(spark, new_warehouse_root(spark, "stream-month-end"))
    schema = "symbol string, month_end date, month_close double"

    def refresh(keys: DataFrame) -> None:
        raw = warehouse.read(ingest.RAW_TABLES[FEED_FRAMES], ingest.RAW_PRICES)
        symbols = keys.withColumnRenamed("key", "symbol")
        fresh = month_end_closes(raw.join(symbols, "symbol", "left_semi"))
        previous = warehouse.read(MONTH_END_TABLE, spark.createDataFrame([], schema).schema)
        kept = previous.join(symbols, "symbol", "left_anti")
        warehouse.write(MONTH_END_TABLE, kept.unionByName(fresh))

    run_landing_stream(spark, landed_dir, FEED_FRAMES, warehouse=warehouse, on_update=refresh)
    return warehouse.read(MONTH_END_TABLE)
