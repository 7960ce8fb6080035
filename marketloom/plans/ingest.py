"""Ingest jobs: replay landed fetch runs into the raw tables.

Each job applies one feed's pending runs, those not yet listed in the table of
applied runs, however late they landed.  Only their landings are read: a table
says which run supplied each key's present rows, and that decides between old and new.
By default all pending runs go into one commit; ``runs_per_commit``
commits after every N runs instead: the rows of all runs are written together, and
each commit makes those of its runs visible.  Runs are listed as applied after their
commit; a replay that stops in between applies them once more, which
leaves the same rows.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DecimalType, LongType, StringType, StructField, StructType, TimestampNTZType

from marketloom.operators import replay as rp
from marketloom.sources.landed import FEED_FRAMES, FEED_MACRO_PAYLOADS, FEED_PRICE_PAYLOADS, Landed
from marketloom.session import shared_folder
from marketloom.sources.payloads import quarantine_rows
from marketloom.sources.tables import SINCE, UNTIL, Warehouse

RAW_TABLES = {
    FEED_FRAMES: "raw.yahoo_prices",
    FEED_PRICE_PAYLOADS: "raw.tiingo_prices",
    FEED_MACRO_PAYLOADS: "raw.fred_observations",
}
APPLIED_TABLE = "audit.applied_runs"
APPLIED = StructType([StructField("feed", StringType()), StructField("run_id", LongType()), StructField("accepted", BooleanType())])
KEY_RUNS_TABLE = "audit.key_runs"
KEY_RUNS = StructType(
    [StructField("feed", StringType()), StructField("key", StringType()), StructField("started_at", TimestampNTZType()), StructField("run_id", LongType())]
)
LOAD_COUNTS_TABLE = "audit.load_counts"
QUARANTINE_TABLE = "quarantine.payloads"

_PRICE = DecimalType(38, 18)
RAW_PRICES = StructType(
    [
        StructField("symbol", StringType()),
        StructField("price_date", DateType()),
        StructField("open", _PRICE),
        StructField("high", _PRICE),
        StructField("low", _PRICE),
        StructField("close", _PRICE),
        StructField("adjusted_close", _PRICE),
        StructField("volume", LongType()),
        StructField("ingested_at", TimestampNTZType()),
    ]
)
RAW_MACRO = StructType(
    [
        StructField("series_id", StringType()),
        StructField("observation_date", DateType()),
        StructField("value", _PRICE),
        StructField("ingested_at", TimestampNTZType()),
    ]
)
RAW_SCHEMAS = {FEED_FRAMES: RAW_PRICES, FEED_PRICE_PAYLOADS: RAW_PRICES, FEED_MACRO_PAYLOADS: RAW_MACRO}
LOAD_COUNTS = StructType(
    [
        StructField("feed", StringType()),
        StructField("run_id", LongType()),
        StructField("key", StringType()),
        StructField("rows_loaded", LongType()),
    ]
)


# Raw tables are hash-bucketed by key so a replay rewrites only the
# buckets holding the keys its runs requested.  A bucket should stay a
# comfortable task: raw rows are at most one per key and day, so 64
# buckets hold tens of millions of rows each before this needs raising.
RAW_BUCKETS = 64


def key_bucket(key: str, buckets: int = RAW_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def touched_buckets(keys: DataFrame, key: str, buckets: int = RAW_BUCKETS) -> list[int]:
    """Distinct buckets of a set of keys (at most ``buckets`` values)."""
    return sorted(r[0] for r in keys.select(key_bucket(key, buckets)).distinct().collect())


class ReplayStopped(RuntimeError):
    """Raised by a stop hook to interrupt a replay (used to test restarts)."""


def landing_for(landed: Landed, feed: str) -> rp.FeedLanding:
    if feed == FEED_FRAMES:
        return rp.frames_landing(landed.fetch_runs, landed.price_frames)
    if feed == FEED_PRICE_PAYLOADS:
        return rp.price_payloads_landing(landed.fetch_runs, landed.price_payloads)
    if feed == FEED_MACRO_PAYLOADS:
        return rp.macro_payloads_landing(landed.fetch_runs, landed.macro_payloads)
    raise ValueError(f"unknown feed {feed!r}")


def default_load_time(landed: Landed) -> datetime:
    """Load time used when the caller gives none: the newest landing's fetch time.

    Deriving it from the data makes a replay of the same landings
    reproducible, which restarts rely on.
    """
    latest = (
        landed.price_frames.select("fetched_at")
        .unionByName(landed.price_payloads.select("fetched_at"))
        .unionByName(landed.macro_payloads.select("fetched_at"))
        .agg(F.max("fetched_at"))
        .first()[0]
    )
    return latest or datetime(1970, 1, 1)


def replay_feed(
    warehouse: Warehouse,
    landed: Landed,
    feed: str,
    load_time: datetime,
    *,
    runs_per_commit: int | None = None,
    stop: Callable[[int, str], None] | None = None,
) -> DataFrame:
    """Apply the feed's pending runs to its raw table and return the table.

    ``stop(applied_batches, phase)`` is called before each commit
    (phase ``"write"``) and after it (phase ``"committed"``); raising
    there simulates a crash at that point.
    """
    table = RAW_TABLES[feed]
    schema = RAW_SCHEMAS[feed]
    shared_folder(warehouse.spark)
    applied = warehouse.read(APPLIED_TABLE, APPLIED).filter(F.col("feed") == feed)
    pending = rp.pending_runs(landed.fetch_runs.filter(F.col("feed") == feed), applied).checkpoint()
    waiting = pending.count()
    if not waiting:
        if not warehouse.exists(table):
            warehouse.write_buckets(table, landed_empty(landed, schema), key_bucket(schema.fieldNames()[0]), None)
        return warehouse.read(table, schema)
    landing = landing_for(landed.of_runs(pending), feed)
    # Parse each landed answer once and summarise each (run, key) once;
    # every batch, the load counts and the quarantine reuse them.
    cached = [landing.key_stats.persist()]
    landing.key_stats = cached[0]
    if landing.parsed is not None:
        cached.append(landing.parsed.persist())
        landing.parsed = cached[1]
        _add_quarantined(warehouse, feed, landing.quarantine(), pending)
    try:
        if runs_per_commit and runs_per_commit < waiting:
            _apply_in_steps(warehouse, landing, pending, runs_per_commit, load_time, stop)
        else:
            _apply_at_once(warehouse, landing, pending, load_time, stop)
    finally:
        for df in cached:
            df.unpersist()
    for name in (table, APPLIED_TABLE, KEY_RUNS_TABLE, LOAD_COUNTS_TABLE, QUARANTINE_TABLE):
        warehouse.release_superseded(name)
    return warehouse.read(table, schema)


def _apply_at_once(
    warehouse: Warehouse, landing: rp.FeedLanding, pending: DataFrame, load_time: datetime, stop: Callable[[int, str], None] | None
) -> None:
    """Apply all pending runs in one commit."""
    feed, table, schema = landing.feed, RAW_TABLES[landing.feed], RAW_SCHEMAS[landing.feed]
    key_runs = warehouse.read(KEY_RUNS_TABLE, KEY_RUNS)
    winners = rp.won_keys(landing, key_runs.filter(F.col("feed") == feed)).checkpoint()
    fresh_table = not warehouse.exists(table)
    replaced = None if fresh_table else sorted({*touched_buckets(winners, "key"), *warehouse.unfinished_buckets(table)})
    warehouse.write(LOAD_COUNTS_TABLE, _counts_of_others(warehouse, feed, pending).unionByName(_counts(landing)))
    if fresh_table or replaced:
        existing = None if fresh_table else warehouse.read_buckets(table, replaced, schema)
        warehouse.write_buckets(
            table,
            rp.replay(landing, load_time, existing, winners, copies=True).select(*schema.fieldNames()),
            key_bucket(landing.key),
            replaced,
            properties={"load_time": load_time.isoformat()},
            sort_within=[landing.key, landing.date],
            distinct=[landing.key, landing.date],
            before_commit=(lambda _path: stop(0, "write")) if stop else None,
        )
        won = winners.select(F.lit(feed).alias("feed"), "key", "started_at", "run_id")
        warehouse.write(KEY_RUNS_TABLE, key_runs.join(won, ["feed", "key"], "left_anti").select(won.columns).unionByName(won))
    warehouse.write(APPLIED_TABLE, warehouse.read(APPLIED_TABLE, APPLIED).unionByName(_verdicts(landing)).distinct())
    if stop:
        stop(1, "committed")


def _apply_in_steps(
    warehouse: Warehouse, landing: rp.FeedLanding, pending: DataFrame, size: int, load_time: datetime, stop: Callable[[int, str], None] | None
) -> None:
    """Apply the pending runs in order of their start, with a commit after every ``size`` of them.

    All tables are written before the first commit, so that a further run costs four small files
    and no Spark job.  In the end, rows that later runs replaced are dropped.
    """
    feed, table, schema = landing.feed, RAW_TABLES[landing.feed], RAW_SCHEMAS[landing.feed]
    # Run metadata only: one row per fetch run.
    number = F.row_number().over(Window.orderBy("started_at", "run_id"))
    steps = pending.select("run_id", F.ceil(number / size).alias("step")).checkpoint()
    last = steps.agg(F.max("step")).first()[0]
    key_runs = warehouse.read(KEY_RUNS_TABLE, KEY_RUNS)
    held, others = key_runs.filter(F.col("feed") == feed), key_runs.filter(F.col("feed") != feed)
    turns = rp.key_turns(landing, steps, held).checkpoint()
    fresh_table = not warehouse.exists(table)
    replaced = None if fresh_table else sorted({*touched_buckets(turns, "key"), *warehouse.unfinished_buckets(table)})
    existing = None if fresh_table else warehouse.read_buckets(table, replaced, schema)
    outdated = touched_buckets(turns.filter(F.col(UNTIL).isNotNull()).select("key").union(turns.join(held, "key", "left_semi").select("key")), "key")
    layout = {"properties": {"load_time": load_time.isoformat()}, "sort_within": [landing.key, landing.date]}

    def added(previous: DataFrame, rows: DataFrame) -> DataFrame:
        since = rows.join(steps, "run_id").select(*rows.columns, F.col("step").alias(SINCE), F.lit(None).cast("long").alias(UNTIL))
        return previous.unionByName(since, allowMissingColumns=True)

    supplied = turns.withColumn("feed", F.lit(feed)).unionByName(rp.until_replaced(held, turns, "key"), allowMissingColumns=True)
    count = warehouse.write_steps(LOAD_COUNTS_TABLE, added(_counts_of_others(warehouse, feed, pending), _counts(landing)), last)
    rows = rp.replay_steps(landing, load_time, existing, turns)
    distinct = [landing.key, landing.date, SINCE]
    replace = warehouse.write_steps(table, rows, last, bucket=key_bucket(landing.key), replaced=replaced, distinct=distinct, **layout)
    supply = warehouse.write_steps(KEY_RUNS_TABLE, supplied.unionByName(others, allowMissingColumns=True), last)
    apply = warehouse.write_steps(APPLIED_TABLE, added(warehouse.read(APPLIED_TABLE, APPLIED), _verdicts(landing)), last)
    for step in range(1, last + 1):
        count(step)
        if stop:
            stop(step - 1, "write")
        replace(step)
        supply(step)
        apply(step)
        if stop:
            stop(step, "committed")
    if outdated:
        warehouse.write_buckets(table, warehouse.read_buckets(table, outdated, schema), key_bucket(landing.key), outdated, **layout)


def landed_empty(landed: Landed, schema: StructType) -> DataFrame:
    return landed.fetch_runs.sparkSession.createDataFrame([], schema)


def _counts(landing: rp.FeedLanding) -> DataFrame:
    return rp.load_counts(landing).select(*LOAD_COUNTS.fieldNames())


def _counts_of_others(warehouse: Warehouse, feed: str, runs: DataFrame) -> DataFrame:
    """The load-count report without ``runs``, which are counted anew when they are applied again."""
    previous = warehouse.read(LOAD_COUNTS_TABLE, LOAD_COUNTS)
    return previous.join(runs.select("run_id", F.lit(feed).alias("feed")), ["feed", "run_id"], "left_anti").select(previous.columns)


def _verdicts(landing: rp.FeedLanding) -> DataFrame:
    return rp.run_verdicts(landing).select(F.lit(landing.feed).alias("feed"), "run_id", "accepted")


QUARANTINE_SCHEMA = StructType(
    [
        StructField("feed", StringType()),
        StructField("run_id", LongType()),
        StructField("key", StringType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("reason", StringType()),
        StructField("body", StringType()),
    ]
)


def _add_quarantined(warehouse: Warehouse, feed: str, rows: DataFrame, runs: DataFrame) -> None:
    """Put the invalid answers of ``runs`` in the quarantine table, once however often they are replayed."""
    previous = warehouse.read(QUARANTINE_TABLE, QUARANTINE_SCHEMA)
    again = runs.select(F.lit(feed).alias("feed"), "run_id")
    kept = previous.join(again, ["feed", "run_id"], "left_anti").select(previous.columns)
    warehouse.write(QUARANTINE_TABLE, kept.unionByName(rows.select(*QUARANTINE_SCHEMA.fieldNames())))


def quarantine_payloads(warehouse: Warehouse, landed: Landed) -> DataFrame:
    """Write every invalid landed JSON answer, with its body, to the quarantine table."""
    warehouse.write(QUARANTINE_TABLE, quarantine_rows(landed.price_payloads, landed.macro_payloads))
    return warehouse.read(QUARANTINE_TABLE)
