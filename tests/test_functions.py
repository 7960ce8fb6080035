from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from marketloom.functions.dates import date_key, date_parts, month_ends_between
from marketloom.functions.numeric import is_decimal_text, ratio_minus_one, safe_log, to_price, to_volume
from marketloom.functions.ordering import label_rank
from marketloom.functions.text import slug, slug_text


def test_date_key_and_parts(spark):
    row = spark.createDataFrame([(date(2020, 2, 29),)], "d date").select(
        date_key(F.col("d")).alias("k"), *date_parts(F.col("d"))
    ).first()
    assert (row.k, row.year, row.month, row.day, row.quarter) == (20200229, 2020, 2, 29, 1)


def test_month_ends_step_over_month_starts(spark):
    row = spark.createDataFrame([(date(2020, 2, 29), date(2020, 5, 2))], "a date, b date").select(
        month_ends_between(F.col("a"), F.col("b")).alias("m")
    ).first()
    assert row.m == [date(2020, 2, 29), date(2020, 3, 31), date(2020, 4, 30), date(2020, 5, 31)]


def test_price_cast_keeps_shortest_decimal_and_nan_is_null(spark):
    df = spark.createDataFrame([(87.292621, 258064143.0), (float("nan"), float("nan")), (0.1, 3.0)], "p double, v double")
    rows = df.select(to_price(F.col("p")).alias("p"), to_volume(F.col("v")).alias("v")).collect()
    assert rows[0].p == Decimal("87.292621") and rows[0].v == 258064143
    assert rows[1].p is None and rows[1].v is None
    assert rows[2].p == Decimal("0.1")


def test_guarded_arithmetic(spark):
    df = spark.createDataFrame([(110.0, 100.0), (1.0, 0.0), (None, 1.0), (0.0, 2.0)], "a double, b double")
    rows = df.select(ratio_minus_one(F.col("a"), F.col("b")).alias("r"), safe_log(F.col("a")).alias("l")).collect()
    assert abs(rows[0].r - 0.1) < 1e-12
    assert rows[1].r is None and rows[2].r is None
    assert rows[3].l is None


def test_decimal_text(spark):
    df = spark.createDataFrame([("4.99",), ("-0.50",), (".",), ("abc",), ("1e5",), (".5",)], "v string")
    got = [r.ok for r in df.select(is_decimal_text(F.col("v")).alias("ok")).collect()]
    assert got == [True, True, False, False, False, True]


def test_slug_and_label_rank(spark):
    df = spark.createDataFrame([("Changes/Growth",), ("Levels",), ("Other",)], "s string")
    rows = df.select(slug(F.col("s")).alias("slug"), label_rank(F.col("s"), ["Levels", "Changes/Growth"]).alias("r")).collect()
    assert [r.slug for r in rows] == ["changes_growth", "levels", "other"]
    assert [r.r for r in rows] == [2, 1, None]
    assert slug_text("Combined") == "combined"
