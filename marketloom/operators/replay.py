"""Replaying fetch runs into keyed raw tables.

A fetch run asks a vendor for a list of keys.  Applied in
``(started_at, run_id)`` order, a run is either rejected and changes
nothing, or accepted: it deletes every row of each key it requested and
inserts its own rows for those keys (none if nothing landed).

Applying runs one by one is therefore equivalent to a single pass: each
key ends with exactly the rows of the *latest accepted run that
requested it*, and keys no pending run requested keep their old rows.
This module computes that end state declaratively:

1. per (run, key): how many rows the run would insert and whether the
   run's data breaks a rejection rule (one aggregation, map-side
   combined, over the landed rows);
2. run verdicts, then per key the latest accepted requesting run
   (metadata-sized: one row per run and requested key);
3. the landed rows of those winning (run, key) pairs, deduplicated on
   the table key, unioned with the untouched old rows.

Late-landed runs fall into place by their start time, wherever they are
in the files.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.dates import month_end, month_ends_between
from marketloom.functions.numeric import distinct_in_block, number_block
from marketloom.sources import payloads as pl
from marketloom.sources.frames import MEASURES, frame_bars, values_differ
from marketloom.sources.landed import FEED_FRAMES, FEED_MACRO_PAYLOADS, FEED_PRICE_PAYLOADS
from marketloom.sources.tables import SINCE, UNTIL


@dataclass
class FeedLanding:
    """Everything a replay needs to know about one feed's landings.

    ``runs``       run_id, started_at, requested — the feed's fetch runs
    ``key_stats``  run_id, key, rows, faulty — one row per landed (run, key):
                   rows the run would insert for that key and whether its
                   data breaks a rejection rule
    ``rows``       run_id, key, date and value columns of every insertable
                   landed row (copies allowed; removed after selection)
    """

    feed: str
    key: str
    date: str
    value_columns: list[str]
    runs: DataFrame
    key_stats: DataFrame
    rows: DataFrame
    # JSON feeds: every landed answer parsed once (verdict, flattened
    # values, body kept only when invalid); key_stats, rows and the
    # quarantine all derive from it.
    parsed: DataFrame | None = None

    def restricted_to(self, runs: DataFrame) -> FeedLanding:
        """The same landing seen through a subset of its runs (``run_id``)."""

        def of(df: DataFrame) -> DataFrame:
            return df.join(runs.select("run_id"), "run_id", "left_semi").select(df.columns)

        parsed = of(self.parsed) if self.parsed is not None else None
        return FeedLanding(self.feed, self.key, self.date, self.value_columns, of(self.runs), of(self.key_stats), of(self.rows), parsed)

    def quarantine(self) -> DataFrame | None:
        """Invalid landed answers with their bodies, one per (run, key)."""
        if self.parsed is None:
            return None
        return (
            self.parsed.select(F.lit(self.feed).alias("feed"), "run_id", F.col(self.key).alias("key"), "fetched_at", "reason", "body")
            .dropDuplicates(["run_id", "key"])
            .filter(F.col("reason").isNotNull())
        )

    @property
    def table_columns(self) -> list[str]:
        return [self.key, self.date, *self.value_columns]


def feed_runs(fetch_runs: DataFrame, feed: str) -> DataFrame:
    return fetch_runs.filter(F.col("feed") == feed).select("run_id", "started_at", "requested")


def frames_landing(fetch_runs: DataFrame, price_frames: DataFrame) -> FeedLanding:
    """Replay inputs of the daily-frame vendor.

    A run is rejected when one symbol's frame holds a calendar date twice
    with different values.  Dates are counted as bits, 64 to a number, so that bars
    need not be shuffled; only frames with more bars than dates have their values compared.
    """
    bars = frame_bars(price_frames)
    frame = F.struct("run_id", F.col("symbol").alias("key")).alias("frame")
    day = F.unix_date("price_date")
    blocks = bars.groupBy(frame, number_block(day).alias("block")).agg(F.count(F.lit(1)).alias("bars"), distinct_in_block(day).alias("dates"))
    # A missing date counts as one date.
    counts = blocks.groupBy("frame").agg(F.sum("bars").alias("bars"), F.sum(F.coalesce("dates", F.lit(1))).alias("rows"))
    repeated = F.broadcast(counts.filter("bars > rows").select("frame"))  # one row a run and symbol at most
    per_date = bars.withColumn("frame", frame).join(repeated, "frame", "left_semi").groupBy("frame", "price_date").agg(values_differ().alias("conflict"))
    conflicts = per_date.filter("conflict").select("frame", F.lit(True).alias("conflict")).distinct()
    key_stats = counts.join(conflicts, "frame", "left").select("frame.*", "rows", F.coalesce("conflict", F.lit(False)).alias("faulty"))
    rows = bars.select("run_id", F.col("symbol"), "price_date", *MEASURES)
    return FeedLanding(FEED_FRAMES, "symbol", "price_date", MEASURES, feed_runs(fetch_runs, FEED_FRAMES), key_stats, rows)


def _parsed(classified: DataFrame, key: str, values: str) -> DataFrame:
    return classified.select(
        "run_id", key, "fetched_at", "reason", "valid", "elements", values, F.when(~F.col("valid"), F.col("body")).alias("body")
    )


def price_payloads_landing(fetch_runs: DataFrame, price_payloads: DataFrame) -> FeedLanding:
    """Replay inputs of the JSON price vendor: any invalid body rejects its run."""
    classified = _parsed(pl.classify_price_payloads(price_payloads), "symbol", "bars")
    key_stats = classified.select(
        "run_id",
        F.col("symbol").alias("key"),
        F.coalesce(F.col("elements"), F.lit(0)).alias("rows"),
        (~F.col("valid")).alias("faulty"),
    ).dropDuplicates(["run_id", "key"])
    rows = classified.select("run_id", "symbol", pl.exploded("bars").alias("b")).select("run_id", "symbol", "b.*")
    return FeedLanding(
        FEED_PRICE_PAYLOADS,
        "symbol",
        "price_date",
        MEASURES,
        feed_runs(fetch_runs, FEED_PRICE_PAYLOADS),
        key_stats,
        rows,
        classified,
    )


def macro_payloads_landing(fetch_runs: DataFrame, macro_payloads: DataFrame) -> FeedLanding:
    """Replay inputs of the macro-series service: any invalid body rejects its run."""
    classified = _parsed(pl.classify_macro_payloads(macro_payloads), "series_id", "observations")
    key_stats = classified.select(
        "run_id",
        F.col("series_id").alias("key"),
        F.coalesce(F.size("observations").cast("long"), F.lit(0)).alias("rows"),
        (~F.col("valid")).alias("faulty"),
    ).dropDuplicates(["run_id", "key"])
    rows = classified.select("run_id", "series_id", pl.exploded("observations").alias("o")).select("run_id", "series_id", "o.*")
    return FeedLanding(
        FEED_MACRO_PAYLOADS,
        "series_id",
        "observation_date",
        ["value"],
        feed_runs(fetch_runs, FEED_MACRO_PAYLOADS),
        key_stats,
        rows,
        classified,
    )


def run_verdicts(landing: FeedLanding) -> DataFrame:
    """run_id, started_at, requested, accepted — one row per fetch run of the feed."""
    faulty = landing.key_stats.filter("faulty").select("run_id").distinct().withColumn("_rejected", F.lit(True))
    return (
        landing.runs.join(faulty, "run_id", "left")
        .withColumn("accepted", F.col("_rejected").isNull())
        .drop("_rejected")
    )


def run_requests(landing: FeedLanding) -> DataFrame:
    """run_id, started_at, accepted, key — one row per run and distinct requested key."""
    return (
        run_verdicts(landing)
        .select("run_id", "started_at", "accepted", F.explode(F.array_distinct("requested")).alias("key"))
        .filter(F.col("key").isNotNull())
    )


def latest_accepted_runs(landing: FeedLanding) -> DataFrame:
    """key, run_id: the latest accepted run (by started_at, run_id) requesting each key."""
    return (
        run_requests(landing)
        .filter("accepted")
        .groupBy("key")
        .agg(F.max(F.struct("started_at", "run_id")).alias("w"))
        .select("key", F.col("w.run_id").alias("run_id"))
    )


def replay(
    landing: FeedLanding, load_time: datetime, existing: DataFrame | None = None, winners: DataFrame | None = None, *, copies: bool = False
) -> DataFrame:
    """The raw table after applying the landing's runs to ``existing``.

    Output columns: key, date, value columns, ingested_at.  ``winners`` are the keys
    that get new rows and their runs, as :func:`won_keys` gives them; without it, all keys of the landing.
    With ``copies``, rows that landed twice are left in for a writer that drops them.
    """
    winners = (won_keys(landing) if winners is None else winners).select(F.col("key").alias(landing.key), "run_id")
    fresh = landing.rows.join(F.broadcast(winners), ["run_id", landing.key], "left_semi")  # one row a key; the landed rows stay where they are
    fresh = fresh.select(*landing.table_columns)
    fresh = stamp_ingested_at(fresh if copies else fresh.dropDuplicates([landing.key, landing.date]), load_time)
    return fresh if existing is None else replace_by_key(existing.select(fresh.columns), fresh, winners.select(landing.key), landing.key)


def won_keys(landing: FeedLanding, held: DataFrame | None = None) -> DataFrame:
    """key, started_at, run_id: the latest accepted run of the landing that requested each key.

    ``held`` (same columns) says which run supplied each key's present rows.  Keys whose
    run started later are left out, so a run that landed late leaves alone what later runs have replaced since.
    """
    latest = run_requests(landing).filter("accepted").groupBy("key").agg(F.max(F.struct("started_at", "run_id")).alias("w"))
    return (latest if held is None else _not_before(latest, held)).select("key", "w.*")


def _not_before(runs: DataFrame, held: DataFrame) -> DataFrame:
    """``runs`` (key, w) without those that started before the run which supplied the key's present rows."""
    present = held.select("key", F.struct("started_at", "run_id").alias("h"))
    return runs.join(present, "key", "left").filter(F.col("h").isNull() | (F.col("w") >= F.col("h"))).drop("h")


def key_turns(landing: FeedLanding, steps: DataFrame, held: DataFrame) -> DataFrame:
    """key, started_at, run_id, _since, _until: which run supplies each key's rows from which step on, and until which.

    ``steps`` (run_id, step) says in which step a run is applied, in the order of their start.  ``_until`` is NULL
    for a key's last run.  ``held`` as in :func:`won_keys`.
    """
    requests = run_requests(landing).filter("accepted").join(steps, "run_id")
    latest = requests.groupBy("key", F.col("step").alias(SINCE)).agg(F.max(F.struct("started_at", "run_id")).alias("w"))
    following = F.lead(SINCE).over(Window.partitionBy("key").orderBy(SINCE))
    return _not_before(latest, held).select("key", "w.*", SINCE, following.alias(UNTIL))


def until_replaced(rows: DataFrame, turns: DataFrame, key: str) -> DataFrame:
    """Adds ``_until``: the step in which a run first replaces the rows of their key, NULL if none does."""
    first = turns.groupBy(F.col("key").alias(key)).agg(F.min(SINCE).alias(UNTIL))
    return rows.join(F.broadcast(first), key, "left").select(*rows.columns, UNTIL)


def replay_steps(landing: FeedLanding, load_time: datetime, existing: DataFrame | None, turns: DataFrame) -> DataFrame:
    """The rows of :func:`replay` after every step of ``turns``, with the steps that add and remove a row; copies are left in."""
    turn = F.broadcast(turns.select(F.col("key").alias(landing.key), "run_id", SINCE, UNTIL))  # one row a run and requested key
    fresh = landing.rows.join(turn, ["run_id", landing.key])
    fresh = stamp_ingested_at(fresh.select(*landing.table_columns, SINCE, UNTIL), load_time)
    return fresh if existing is None else fresh.unionByName(until_replaced(existing, turns, landing.key), allowMissingColumns=True)


def load_counts(landing: FeedLanding) -> DataFrame:
    """feed, run_id, key, rows_loaded for every accepted run and requested key.

    A requested key with nothing landed (or only empty answers) counts 0;
    rejected runs give no rows.
    """
    requests = run_requests(landing).filter("accepted")
    stats = landing.key_stats.select("run_id", "key", "rows")
    return requests.join(stats, ["run_id", "key"], "left").select(
        F.lit(landing.feed).alias("feed"),
        "run_id",
        "key",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows_loaded"),
    )


def fetch_run_audit(landing: FeedLanding) -> DataFrame:
    """Per fetch run of the feed: verdict, requested and landed keys, rows loaded."""
    requests = run_requests(landing)
    stats = landing.key_stats.select("run_id", "key", "rows", F.lit(True).alias("landed"))
    per_key = requests.join(stats, ["run_id", "key"], "left")
    summary = per_key.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("requested_keys"),
        F.count_if(F.col("landed").isNotNull()).cast("int").alias("landed_keys"),
        F.sum(F.coalesce(F.col("rows"), F.lit(0))).alias("loadable"),
    )
    return (
        run_verdicts(landing)
        .join(summary, "run_id", "left")
        .select(
            "run_id",
            F.lit(landing.feed).alias("feed"),
            "started_at",
            "accepted",
            F.coalesce("requested_keys", F.lit(0)).cast("int").alias("requested_keys"),
            F.coalesce("landed_keys", F.lit(0)).cast("int").alias("landed_keys"),
            F.when(F.col("accepted"), F.coalesce("loadable", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("rows_loaded"),
        )
    )


def inserted_rows(landing: FeedLanding) -> DataFrame:
    """run_id, started_at, key, date and values that accepted runs inserted for the keys they requested."""
    requests = run_requests(landing).filter("accepted").drop("accepted")
    rows = landing.rows.withColumnsRenamed({landing.key: "key", landing.date: "date"})
    return rows.dropDuplicates(["run_id", "key", "date"]).join(requests, ["run_id", "key"])


def lineage(landing: FeedLanding, catalogued: DataFrame) -> DataFrame:
    """feed, key, run_id, started_at, raw_rows, fact_rows, lost_dates: where each key's present rows come from.

    The present rows are those of the latest accepted run that requested the
    key.  Dates that only earlier runs inserted are lost.  ``catalogued`` has one
    row for each ``key`` of the dimension; rows of other keys reach no fact.
    """
    last = run_requests(landing).filter("accepted").groupBy("key").agg(F.max(F.struct("started_at", "run_id")).alias("last"))
    dates = inserted_rows(landing).groupBy("key", "date").agg(F.max(F.struct("started_at", "run_id")).alias("newest"))
    rows = dates.join(last, "key").groupBy("key").agg(
        F.count_if(F.col("newest") == F.col("last")).alias("present"), F.count_if(F.col("newest") != F.col("last")).alias("lost")
    )
    known = catalogued.select("key", F.lit(True).alias("known"))
    present = F.coalesce("present", F.lit(0)).cast("long")
    return last.join(rows, "key", "left").join(known, "key", "left").select(
        F.lit(landing.feed).alias("feed"),
        "key",
        "last.run_id",
        "last.started_at",
        present.alias("raw_rows"),
        F.when(F.col("known"), present).otherwise(F.lit(0)).cast("long").alias("fact_rows"),
        F.coalesce("lost", F.lit(0)).cast("long").alias("lost_dates"),
    )


def runs_as_known(landing: FeedLanding, until: F.Column) -> DataFrame:
    """key, month_end, run_id: the latest accepted run that had requested each key by every month end up to ``until``."""
    requests = run_requests(landing).filter("accepted")
    monthly = requests.groupBy("key", month_end(F.to_date("started_at")).alias("month_end")).agg(F.max(F.struct("started_at", "run_id")).alias("run"))
    since = requests.groupBy("key").agg(F.min(F.to_date("started_at")).alias("since")).withColumn("until", until)
    spine = since.select("key", F.explode(month_ends_between(F.col("since"), F.col("until"))).alias("month_end"))
    so_far = Window.partitionBy("key").orderBy("month_end")
    return spine.join(monthly, ["key", "month_end"], "left").select(
        "key", "month_end", F.last("run.run_id", ignorenulls=True).over(so_far).alias("run_id")
    )


def levels_as_known(landing: FeedLanding) -> DataFrame:
    """key, month_end, run_id, known_date, known_value, current_value: each key's latest value as known at every month end.

    Months run from the key's first accepted run to the last accepted run of any
    key.  ``current_value`` is what the key's latest run gives for the same date.
    """
    value = landing.value_columns[0]
    requests = run_requests(landing).filter("accepted").drop("accepted")
    inserted = inserted_rows(landing)
    known = inserted.groupBy("run_id", "key").agg(F.max(F.struct("date", value)).alias("known"))
    latest = runs_as_known(landing, requests.agg(F.max(F.to_date("started_at"))).scalar())
    current = inserted.join(latest_accepted_runs(landing), ["key", "run_id"]).select(
        "key", F.col("date").alias("known_date"), F.col(value).alias("current_value")
    )
    return (
        latest.join(known, ["key", "run_id"], "left")
        .select("key", "month_end", "run_id", F.col("known.date").alias("known_date"), F.col(f"known.{value}").alias("known_value"))
        .join(current, ["key", "known_date"], "left")
        .select("key", "month_end", "run_id", "known_date", "known_value", "current_value")
    )


def levels_by_day(landing: FeedLanding, days: DataFrame, keys: list[str]) -> DataFrame:
    """One row per day of ``days`` (``day``) with a column for each key: its latest value as known on that day.

    An accepted run counts from the day on which it started until the next one that requested the key, also
    if it inserted nothing.  Runs and days make a timeline that is as long as the calendar.
    """
    value = landing.value_columns[0]
    requests = run_requests(landing).filter("accepted").filter(F.col("key").isin(keys))
    known = inserted_rows(landing).groupBy("run_id", "key").agg(F.max(F.struct("date", value)).alias("known"))
    runs = requests.join(known, ["run_id", "key"], "left").select(
        "key", F.to_date("started_at").alias("day"), F.struct("started_at", "run_id").alias("run"), F.struct(f"known.{value}").alias("level")
    )
    # A struct around the level tells a run without values from a day without runs.
    latest = [F.max_by("level", F.when(F.col("key") == k, F.col("run"))).alias(k) for k in keys]
    timeline = days.select("day").distinct().join(runs.groupBy("day").agg(*latest), "day", "full")
    so_far = Window.orderBy("day")
    return timeline.select("day", *(F.last(k, ignorenulls=True).over(so_far)[value].alias(k) for k in keys))


def pending_runs(runs: DataFrame, applied: DataFrame) -> DataFrame:
    """run_id, started_at of the ``runs`` that are not in ``applied``, whenever they started."""
    return runs.select("run_id", "started_at").join(applied.select("run_id"), "run_id", "left_anti").select("run_id", "started_at")


def replace_by_key(target: DataFrame, batch: DataFrame, requested: DataFrame, key: str) -> DataFrame:
    """Delete every row of each requested key, then insert the batch.

    Keys come from the request, not the batch, so a requested key whose
    batch is empty loses its rows; keys not requested stay as they are.
    ``requested`` has one column named ``key``.  Only these keys are sent around, not the rows.
    """
    keys = F.broadcast(requested.select(F.col(requested.columns[0]).alias(key)).distinct())
    kept = target.join(keys, key, "left_anti")
    return kept.unionByName(batch.join(keys, key, "left_semi"))


def stamp_ingested_at(df: DataFrame, at: datetime | None = None) -> DataFrame:
    """Adds ``ingested_at``: the given load time, or the job's local time (one value per run)."""
    value = F.lit(at).cast("timestamp_ntz") if at is not None else F.localtimestamp()
    return df.withColumn("ingested_at", value)
