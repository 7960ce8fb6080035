"""Keep the raw tables current while landings arrive as a stream.

Landed rows arrive in any order: a run's rows may be split across
micro-batches and runs may land after later-started runs.  Each
micro-batch (``foreachBatch``, checkpointed by Structured Streaming):

1. appends its rows to a landing log (a versioned table bucketed by batch
   id, sorted by run), so a replayed batch replaces its own bucket and a
   crashed attempt's files are never read;
2. re-summarises only the runs it touched (rows per key, rejection
   flags), reading just those runs' rows of the log;
3. marks runs complete once every requested key has landed.  Frames don't
   say how many rows a key has, so runs of that feed wait until the stream
   has caught up with all that landed, and are summarised once, then.  Rows
   arriving later for an applied run re-open it, so late data is never dropped;
4. for the keys requested by newly completed runs, recomputes the
   latest accepted run among all complete runs and swaps those keys'
   rows in the raw table, reading only the runs that supply them,
   rewriting only the key buckets that hold them
   and committing the new version atomically.

A batch takes files up to a number of bytes, not a number of files: what it costs to log,
summarise and commit a batch hardly depends on its rows, so many small files must not mean many batches.

Because step 4 chooses winners by ``(started_at, run_id)`` over every
complete run, late runs fall into place; once everything has arrived
the table equals the batch replay of the same landings.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from marketloom.operators import replay as rp
from marketloom.plans import ingest
from marketloom.session import shared_folder
from marketloom.sources import fs
from marketloom.sources.landed import FEED_FRAMES, SCHEMAS
from marketloom.sources.tables import Warehouse

LOG_TABLE = "stream.{feed}.log"
QUARANTINE_TABLE = "stream.{feed}.quarantine"
SUMMARY_TABLE = "stream.{feed}.run_summaries"
APPLIED_TABLE = "stream.{feed}.applied_runs"
# Landed bytes that one micro-batch takes up; it always takes at least one file.
BATCH_BYTES = 2 * 1024**3


@dataclass
class LandingStream:
    """State and settings of one feed's streaming load."""

    warehouse: Warehouse
    feed: str
    fetch_runs: DataFrame
    load_time: datetime
    on_update: Callable[[DataFrame], None] | None = None  # receives the replaced keys

    @property
    def log_name(self) -> str:
        return LOG_TABLE.format(feed=self.feed)

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def log(self) -> DataFrame | None:
        """Every landed row received so far (sorted by run, so run filters prune)."""
        if not self.warehouse.exists(self.log_name):
            return None
        return self.warehouse.read_buckets(self.log_name, None, SCHEMAS[self.feed])

    def landing(self, rows: DataFrame) -> rp.FeedLanding:
        if self.feed == FEED_FRAMES:
            return rp.frames_landing(self.fetch_runs, rows)
        if self.feed == "price_payloads":
            return rp.price_payloads_landing(self.fetch_runs, rows)
        return rp.macro_payloads_landing(self.fetch_runs, rows)

    # -------------------------------------------------------------- batches

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """One micro-batch: log it, summarise touched runs, apply completed runs."""
        rows = batch.select(*SCHEMAS[self.feed].fieldNames())
        # The log is a table bucketed by batch id: a replayed batch commits a
        # new folder for its bucket, and a crashed attempt's folder is never
        # read.  Rows are sorted by run so Parquet statistics prune run filters.
        self.warehouse.write_buckets(self.log_name, rows, F.lit(batch_id), [batch_id], sort_within=["run_id"])
        if self.feed != FEED_FRAMES:
            # Invalid answers are set aside as they arrive, with their bodies.
            invalid = self.landing(rows).quarantine()
            self.warehouse.write_buckets(
                QUARANTINE_TABLE.format(feed=self.feed), invalid, F.lit(batch_id), [batch_id], sort_within=["run_id"]
            )
        shared_folder(self.spark)
        touched = rows.select("run_id").distinct().checkpoint()
        if not touched.isEmpty():
            if self.feed != FEED_FRAMES:
                self._summarise(touched)
            self._reopen(touched)
        if self.feed != FEED_FRAMES:
            self.apply(final=False)
        self.release()

    def release(self) -> None:
        """Drop table versions this stream wrote and no longer reads."""
        for name in (
            self.log_name,
            QUARANTINE_TABLE.format(feed=self.feed),
            SUMMARY_TABLE.format(feed=self.feed),
            APPLIED_TABLE.format(feed=self.feed),
            ingest.RAW_TABLES[self.feed],
        ):
            self.warehouse.release_superseded(name)

    def _reopen(self, runs: DataFrame) -> None:
        """Rows arrived for runs already applied: apply them again from the log."""
        name = APPLIED_TABLE.format(feed=self.feed)
        applied = self.warehouse.read(name)
        if applied is not None and not applied.join(runs, "run_id", "left_semi").isEmpty():
            self.warehouse.write(name, applied.join(runs, "run_id", "left_anti"))

    def _summarise(self, runs: DataFrame) -> None:
        log = self.log().join(F.broadcast(runs), "run_id", "left_semi")  # one number for each fetch run
        fresh = self.landing(log).key_stats
        name = SUMMARY_TABLE.format(feed=self.feed)
        previous = self.warehouse.read(name)
        if previous is not None:
            fresh = previous.join(runs, "run_id", "left_anti").unionByName(fresh)
        self.warehouse.write(name, fresh)

    def apply(self, final: bool) -> None:
        """Apply every newly complete run (all runs with ``final``)."""
        summaries = self.warehouse.read(SUMMARY_TABLE.format(feed=self.feed))
        if summaries is None and not final:
            return
        runs = rp.feed_runs(self.fetch_runs, self.feed)
        if final:
            complete = runs.select("run_id")
        else:
            requested = runs.select("run_id", F.explode(F.array_distinct("requested")).alias("key"))
            landed = summaries.select("run_id", "key", F.lit(True).alias("landed"))
            status = requested.join(landed, ["run_id", "key"], "left").groupBy("run_id").agg(
                F.bool_and(F.col("landed").isNotNull()).alias("all_landed")
            )
            complete = status.filter("all_landed").select("run_id")
        applied_name = APPLIED_TABLE.format(feed=self.feed)
        applied = self.warehouse.read(applied_name, StructType([StructField("run_id", LongType())]))
        shared_folder(self.spark)
        complete = complete.checkpoint()
        newly = complete.join(applied, "run_id", "left_anti").checkpoint()
        if newly.isEmpty():
            return
        log = self.log()
        rows = log if log is not None else self.spark.createDataFrame([], SCHEMAS[self.feed])
        if self.feed == FEED_FRAMES and log is not None:
            # Runs that rows have reached since they were last applied are among the new ones.
            self._summarise(newly)
            summaries = self.warehouse.read(SUMMARY_TABLE.format(feed=self.feed))
        landing = self.landing(rows).restricted_to(complete)
        if summaries is not None:
            landing.key_stats = summaries.join(complete, "run_id", "left_semi").select("run_id", "key", "rows", "faulty")
        affected = (
            runs.join(newly, "run_id", "left_semi")
            .select(F.explode(F.array_distinct("requested")).alias("key"))
            .distinct()
        )
        winners = rp.latest_accepted_runs(landing).join(affected, "key", "left_semi").checkpoint()
        landing = self.landing(rows.join(F.broadcast(winners.select("run_id").distinct()), "run_id", "left_semi"))
        table = ingest.RAW_TABLES[self.feed]
        schema = ingest.RAW_SCHEMAS[self.feed]
        # Only the buckets holding affected keys are read and rewritten.
        replaced = ingest.touched_buckets(affected, "key")
        existing = self.warehouse.read_buckets(table, replaced, schema)
        new = replay_keys(landing, self.load_time, existing, affected, winners).select(*schema.fieldNames())
        self.warehouse.write_buckets(table, new, ingest.key_bucket(landing.key), replaced, sort_within=[landing.key, landing.date])
        self.warehouse.write(applied_name, applied.unionByName(newly.select("run_id")).distinct())
        if self.on_update is not None:
            self.on_update(affected)


def replay_keys(landing: rp.FeedLanding, load_time: datetime, existing: DataFrame, keys: DataFrame, winners: DataFrame) -> DataFrame:
    """``existing`` with the rows of ``keys`` replaced by those of ``winners``, the run (``key``, ``run_id``) that supplies each key.

    Both have one row a key at most and are sent to the rows.
    """
    keys = F.broadcast(keys.withColumnRenamed("key", landing.key))
    winners = F.broadcast(winners.withColumnRenamed("key", landing.key))
    fresh = (
        landing.rows.join(winners, ["run_id", landing.key], "left_semi")
        .dropDuplicates([landing.key, landing.date])
        .select(*landing.table_columns)
        .withColumn("ingested_at", F.lit(load_time).cast("timestamp_ntz"))
    )
    kept = existing.join(keys, landing.key, "left_anti")
    return kept.select(*fresh.columns).unionByName(fresh)


def start(
    stream: LandingStream,
    source: DataFrame,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming load of ``source`` (a streaming DataFrame)."""
    writer = source.writeStream.foreachBatch(stream.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landed_stream(spark: SparkSession, landed_dir: str, feed: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The landed table of ``feed`` read as an unbounded stream in file order, ``batch_bytes`` at a time.

    A landing folder gains files as vendors answer; a landing that is a
    single file is matched by a one-file pattern, since a file source
    watches folders or patterns.
    """
    path = f"{landed_dir.rstrip('/')}/{feed}.parquet"
    if not fs.is_dir(spark, path):
        path = path[:-1] + "[t]"
    return spark.readStream.schema(SCHEMAS[feed]).option("maxBytesPerTrigger", batch_bytes).parquet(path)
