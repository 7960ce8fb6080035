"""Keep the market fact current while both price vendors' landings arrive as one stream.

Each micro-batch

1. files its rows by fetch run, in folders of their own, so a repeated batch replaces its own rows;
2. adds them to the number of rows that have arrived for each open run;
3. applies the runs that have now landed in full, in one refresh of the warehouse.

A refresh reads the rows of those runs only and rebuilds the symbols they requested, so the
cost of a batch doesn't grow with what has arrived before.  The fact table changes in one
commit: readers never see part of a run.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marketloom.plans import ingest
from marketloom.plans import refresh as rf
from marketloom.session import shared_folder
from marketloom.sources import fs
from marketloom.sources.landed import MACRO_PAYLOADS, SCHEMAS, Landed, read_run_landings
from marketloom.sources.tables import Warehouse
from marketloom.streaming.landings import BATCH_BYTES, landed_stream

ARRIVALS_TABLE = "stream.arrivals"
ARRIVALS = StructType(
    [StructField("feed", StringType()), StructField("run_id", LongType()), StructField("arrived", LongType()), StructField("last_batch", LongType())]
)


class MarketFactStream:
    """The stream's state: a warehouse, and the landed rows of every run filed beside it.

    ``landed_dir`` also holds the run log, the catalogues and ``run_landings``, which are read again for every batch.
    A run without a ``run_landings`` row waits; rows that arrive after a run was applied are filed but not applied.
    """

    def __init__(self, warehouse: Warehouse, landed_dir: str, load_time: datetime, batch_bytes: int = BATCH_BYTES):
        self.warehouse, self.landed_dir, self.load_time, self.batch_bytes = warehouse, landed_dir, load_time, batch_bytes

    def _filed(self, feed: str) -> str:
        return f"{self.warehouse.root}/stream.landed/{feed}"

    def source(self) -> DataFrame:
        """Both feeds as one stream of (``feed``, ``run_id``, one column for each feed's rows)."""
        spark, parts = self.warehouse.spark, []
        for feed in rf.SOURCES:
            rows = landed_stream(spark, self.landed_dir, feed, self.batch_bytes)
            columns = [F.struct(*rows.columns) if f == feed else F.lit(None).cast(SCHEMAS[f]) for f in rf.SOURCES]
            parts.append(rows.select(F.lit(feed).alias("feed"), "run_id", *(c.alias(f) for f, c in zip(rf.SOURCES, columns))))
        return parts[0].union(parts[1])

    def start(self, available_now: bool = True) -> StreamingQuery:
        """Start or go on where the last query of this warehouse stopped."""
        writer = self.source().writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.warehouse.root}/_checkpoints/facts")
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for feed in rf.SOURCES:
                rows = batch.filter(F.col("feed") == feed).select(f"{feed}.*").withColumn("batch", F.lit(batch_id))
                writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                writer.partitionBy("run_id", "batch").parquet(self._filed(feed))
            self._count(batch.groupBy("feed", "run_id").agg(F.count("*").alias("n")), batch_id)
        finally:
            batch.unpersist()
        self.apply()

    def _count(self, arrived: DataFrame, batch_id: int) -> None:
        before = self.warehouse.read(ARRIVALS_TABLE, ARRIVALS)
        # A batch that was stopped and comes again has been counted already.
        more = F.when(F.coalesce("last_batch", F.lit(-1)) < batch_id, F.coalesce("n", F.lit(0))).otherwise(F.lit(0))
        counts = before.join(arrived, ["feed", "run_id"], "full").select(
            "feed",
            "run_id",
            (F.coalesce("arrived", F.lit(0)) + more).cast("long").alias("arrived"),
            F.when(F.col("n").isNotNull(), F.lit(batch_id)).otherwise(F.col("last_batch")).cast("long").alias("last_batch"),
        )
        self.warehouse.write(ARRIVALS_TABLE, counts.coalesce(1))
        self.warehouse.release_superseded(ARRIVALS_TABLE)

    def apply(self) -> None:
        """Refresh the market fact with the runs that have landed in full since the last refresh."""
        spark, warehouse = self.warehouse.spark, self.warehouse
        landed = Landed.read(spark, self.landed_dir)
        expected = landed.fetch_runs.filter(F.col("feed").isin(*rf.SOURCES)).join(read_run_landings(spark, self.landed_dir), "run_id")
        arrived = warehouse.read(ARRIVALS_TABLE, ARRIVALS).select("feed", "run_id", "arrived")
        complete = expected.join(arrived, ["feed", "run_id"], "left").filter(F.coalesce("arrived", F.lit(0)) >= F.col("rows_landed"))
        shared_folder(spark)
        complete = complete.select(landed.fetch_runs.columns).checkpoint()
        taken_up = warehouse.read(rf.REFRESHED_RUNS, ingest.APPLIED).select("run_id")
        new = complete.select("feed", "run_id").join(taken_up, "run_id", "left_anti").collect()  # the batch's newly landed runs
        if not new and warehouse.exists(rf.FACT_MARKET):
            return
        rows = {feed: self._rows(feed, [r["run_id"] for r in new if r["feed"] == feed]) for feed in rf.SOURCES}
        landed = replace(landed, fetch_runs=complete, macro_payloads=spark.createDataFrame([], MACRO_PAYLOADS), **rows)
        rf.refresh_market(warehouse, landed, self.load_time)

    def _rows(self, feed: str, runs: list[int]) -> DataFrame:
        """What has arrived for the given runs."""
        spark, root = self.warehouse.spark, self._filed(feed)
        folders = [path for path in (f"{root}/run_id={r}" for r in runs) if fs.exists(spark, path)]
        if not folders:
            return spark.createDataFrame([], SCHEMAS[feed])
        return spark.read.schema(SCHEMAS[feed]).option("basePath", root).parquet(*folders).select(SCHEMAS[feed].fieldNames())
