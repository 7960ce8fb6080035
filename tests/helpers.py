"""Builders of small landed folders for tests."""

from __future__ import annotations

import json
import uuid
from datetime import date, datetime

from marketloom.sources.landed import SCHEMAS

T0 = datetime(2024, 1, 1)


def write_landed(spark, folder: str, **tables) -> str:
    """Write the given landed tables (lists of tuples) as ``<name>.parquet`` folders.

    Tables not given are written empty.  A table given as a list of lists
    is written as several files, one per inner list, in that order.
    """
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        parts = rows if rows and isinstance(rows[0], list) else [rows]
        for i, part in enumerate(parts):
            df = spark.createDataFrame(part, schema).coalesce(1)
            df.write.mode("append" if i else "overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def new_folder(tmp_path) -> str:
    return str(tmp_path / f"landed-{uuid.uuid4().hex[:8]}")


def frame_row(symbol, day: date, close, run_id, fetched=T0, hour=0, volume=1000.0, adj=None):
    """One landed daily bar; every price derives from ``close``."""
    ts = datetime(day.year, day.month, day.day, hour)
    adj = close * 0.98 if adj is None else adj
    return (symbol, ts, close, close, close, close, adj, volume, run_id, fetched)


def run_row(run_id, feed, started, requested, start_date=None):
    return (run_id, feed, started, start_date, list(requested))


def price_body(bars) -> str:
    """A JSON array answer; each bar is (date, close) or a dict of fields."""
    out = []
    for b in bars:
        if isinstance(b, dict):
            out.append(b)
        else:
            d, c = b
            out.append(
                {
                    "date": f"{d}T00:00:00.000Z",
                    "close": c,
                    "high": c,
                    "low": c,
                    "open": c,
                    "volume": 100,
                    "adjClose": c,
                    "adjHigh": c,
                    "divCash": 0.0,
                }
            )
    return json.dumps(out)


def macro_body(obs) -> str:
    """A JSON object answer with ``observations`` of (date, value text)."""
    return json.dumps(
        {"count": len(obs), "observations": [{"realtime_start": "x", "realtime_end": "x", "date": d, "value": v} for d, v in obs]}
    )
