"""The streamed market fact between batches, after a crash and after a restart."""

from datetime import date, datetime, timedelta

import pytest
from helpers import frame_row, new_folder, price_body, run_row, write_landed
from pyspark.errors import StreamingQueryException

from marketloom.plans import ingest
from marketloom.plans import refresh as rf
from marketloom.sources.landed import PRICE_FRAMES, RUN_LANDINGS
from marketloom.sources.tables import Warehouse
from marketloom.streaming.facts import MarketFactStream

D = [date(2020, 1, 1) + timedelta(days=i) for i in range(6)]
LOAD = datetime(2026, 1, 1)
CATALOG = [("AAA", "Alpha", "ETF", datetime(2023, 1, 1)), ("BBB", "Beta", None, datetime(2023, 1, 2))]


def facts(warehouse):
    assets = {r.asset_key: r.symbol for r in warehouse.read(rf.DIM_ASSET).collect()}
    return sorted((assets[r.asset_key], r.source, r.date_key, float(r.close)) for r in warehouse.read(rf.FACT_MARKET).collect())


def test_runs_appear_whole_once_they_have_landed(spark, tmp_path):
    runs = [
        run_row(1, "price_frames", datetime(2024, 1, 1), ["AAA", "BBB"]),
        run_row(2, "price_frames", datetime(2024, 2, 1), ["AAA"]),
        run_row(3, "price_payloads", datetime(2024, 2, 2), ["AAA"]),
        run_row(4, "price_frames", datetime(2024, 3, 1), ["BBB"]),  # not in the landing log
    ]
    # Run 2 lands first; run 1 is split over two files and its last row comes after a restart.
    first, second, last = [frame_row("AAA", D[2], 2.0, 2), frame_row("AAA", D[0], 1.0, 1)], [frame_row("BBB", D[0], 1.5, 1), frame_row("BBB", D[5], 9.0, 4)], [frame_row("BBB", D[1], 1.6, 1)]
    answers = [(3, "AAA", LOAD, price_body([("2020-01-04", 3.0)])), (3, "AAA", LOAD, price_body([("2020-01-04", 3.0)]))]
    folder = write_landed(spark, new_folder(tmp_path), fetch_runs=runs, price_frames=[first, second], price_payloads=answers, asset_catalog=CATALOG)
    spark.createDataFrame([(1, LOAD, 3), (2, LOAD, 1), (3, LOAD, 2)], RUN_LANDINGS).write.parquet(f"{folder}/run_landings.parquet")

    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    seen = []

    class Watched(MarketFactStream):
        def process(self, batch, batch_id):
            super().process(batch, batch_id)
            seen.append(facts(self.warehouse))

    # The first attempt dies between writing and committing the fact table.
    crashes = ["once"]

    def crash(table, _path):
        if table == rf.FACT_MARKET and crashes:
            raise RuntimeError(crashes.pop())

    warehouse.before_commit_hook = crash
    with pytest.raises(StreamingQueryException):
        Watched(warehouse, folder, LOAD).start().awaitTermination()
    assert not warehouse.exists(rf.FACT_MARKET)
    Watched(warehouse, folder, LOAD).start().awaitTermination()
    landed = [("AAA", "tiingo", 20200104, 3.0), ("AAA", "yahoo", 20200103, 2.0)]
    assert seen[0] == seen[-1] == landed
    version = warehouse.current(rf.FACT_MARKET)["version"]

    spark.createDataFrame(last, PRICE_FRAMES).coalesce(1).write.mode("append").parquet(f"{folder}/price_frames.parquet")
    again = Warehouse(spark, warehouse.root)
    MarketFactStream(again, folder, LOAD).start().awaitTermination()
    assert facts(again) == sorted([*landed, ("BBB", "yahoo", 20200101, 1.5), ("BBB", "yahoo", 20200102, 1.6)])
    assert again.current(rf.FACT_MARKET)["version"] == version + 1
    assert {r.run_id for r in again.read(ingest.APPLIED_TABLE).collect()} == {1, 2, 3}


def test_small_files_are_taken_up_by_one_refresh(spark, tmp_path):
    runs = [run_row(i, "price_frames", datetime(2024, 1, i), ["AAA"]) for i in (1, 2, 3)]
    files = [[frame_row("AAA", D[i], float(i), i)] for i in (2, 3, 1)]
    folder = write_landed(spark, new_folder(tmp_path), fetch_runs=runs, price_frames=files, asset_catalog=CATALOG)
    spark.createDataFrame([(i, LOAD, 1) for i in (1, 2, 3)], RUN_LANDINGS).write.parquet(f"{folder}/run_landings.parquet")
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    MarketFactStream(warehouse, folder, LOAD).start().awaitTermination()
    assert len(warehouse.commits(rf.FACT_MARKET)) == 1
    assert facts(warehouse) == [("AAA", "yahoo", 20200104, 3.0)]
