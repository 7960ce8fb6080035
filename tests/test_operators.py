"""General operators: keyed replace, insert-if-absent, markers, load stamps, empty layers."""

from datetime import date, datetime

from marketloom.operators import replay as rp
from marketloom.operators import warehouse as wh
from marketloom.plans import ingest
from marketloom.plans import refresh as rf
from marketloom.sources.payloads import drop_missing_marker
from marketloom.sources.tables import Warehouse


def test_replace_by_key_takes_keys_from_the_request(spark):
    target = spark.createDataFrame([("SPY", 1), ("SPY", 2), ("QQQ", 3)], "symbol string, v int")
    batch = spark.createDataFrame([("SPY", 9)], "symbol string, v int")
    out = rp.replace_by_key(target, batch, spark.createDataFrame([("SPY",)], "key string"), "symbol")
    assert sorted(map(tuple, out.collect())) == [("QQQ", 3), ("SPY", 9)]
    empty = spark.createDataFrame([], "symbol string, v int")
    out = rp.replace_by_key(target, empty, spark.createDataFrame([("SPY",)], "key string"), "symbol")
    assert sorted(map(tuple, out.collect())) == [("QQQ", 3)]


def test_insert_if_absent_never_updates(spark):
    target = spark.createDataFrame([("SPY", "old")], "symbol string, name string")
    batch = spark.createDataFrame([("SPY", "new"), ("QQQ", "q")], "symbol string, name string")
    out = wh.insert_if_absent(target, batch, ["symbol"])
    assert sorted(map(tuple, out.collect())) == [("QQQ", "q"), ("SPY", "old")]


def test_marker_and_stamp(spark):
    df = spark.createDataFrame([("1",), (".",), (None,)], "v string")
    assert sorted((r.v is None, r.v) for r in drop_missing_marker(df, "v").collect()) == [(False, "1"), (True, None)]
    at = datetime(2026, 5, 1, 12)
    assert {r.ingested_at for r in rp.stamp_ingested_at(df, at).collect()} == {at}
    assert rp.stamp_ingested_at(df).select("ingested_at").distinct().count() == 1


def test_layer_tables_are_created_empty(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "layers"))
    rf.create_layer_tables(warehouse)
    for table in [*ingest.RAW_TABLES.values(), rf.STAGING, rf.DIM_DATE, rf.DIM_ASSET, rf.DIM_SERIES, rf.FACT_MARKET, rf.FACT_MACRO]:
        assert warehouse.read(table).count() == 0, table
    assert wh.order_by_date(spark.createDataFrame([(date(2020, 1, 2),), (date(2020, 1, 1),)], "d date"), "d").first().d == date(2020, 1, 1)
