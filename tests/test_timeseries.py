"""Hand-worked market-gap and macro fill/change/lag cases."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from marketloom.operators import features as ft
from marketloom.operators import timeseries as ts

# (date, target close, index close); None means no row for that symbol.
GAPS = [
    (date(2020, 1, 30), 100.0, 15.0),
    (date(2020, 1, 31), 110.0, 16.0),
    (date(2020, 2, 3), 121.0, 17.0),
    (date(2020, 2, 4), None, 18.0),
    (date(2020, 2, 5), 100.0, 19.0),
    (date(2020, 2, 28), 90.0, None),
    (date(2020, 4, 1), 99.0, 30.0),
    (date(2020, 4, 2), 108.9, 31.0),
]


def _history(spark):
    rows = []
    for d, t, i in GAPS:
        if t is not None:
            rows.append((d, "TGT", "yahoo", t))
        if i is not None:
            rows.append((d, "IDX", "yahoo", i))
    # a NULL close on a date must not hide an earlier value of the month
    rows.append((date(2020, 4, 30), "IDX", "yahoo", None))
    return spark.createDataFrame(rows, "full_date date, symbol string, source string, adjusted_close double")


def approx(v, want):
    return (v is None and want is None) or (v is not None and want is not None and abs(v - want) < 1e-6)


def test_daily_returns_on_union_calendar_without_filling(spark):
    block = ft.market_block(_history(spark), "IDX")
    got = {r.full_date: r.daily_return for r in block.daily.filter("symbol = 'TGT'").collect()}
    want = [None, 0.1, 0.1, None, None, -0.1, 0.1, 0.1]
    assert [d for d, *_ in GAPS] == sorted(got)
    for (d, *_), w in zip(GAPS, want):
        assert approx(got[d], w), (d, got[d], w)


def test_monthly_features_on_dense_spine(spark):
    block = ft.market_block(_history(spark), "IDX")
    got = {r.month_end: r for r in block.features.filter("symbol = 'TGT'").collect()}
    assert sorted(got) == [date(2020, 1, 31), date(2020, 2, 29), date(2020, 3, 31), date(2020, 4, 30)]
    expect = {
        date(2020, 1, 31): (None, None, 16.0),
        date(2020, 2, 29): (-0.181818, 0.648074, 19.0),
        date(2020, 3, 31): (None, None, None),
        date(2020, 4, 30): (None, 0.0, 31.0),
    }
    for m, (ret, vol, vix) in expect.items():
        r = got[m]
        assert approx(r.monthly_return, ret) and approx(r.volatility, vol) and approx(r.index_level, vix), (m, r)


def test_pivot_drops_all_missing_dates(spark):
    wide = ts.pivot_last(_history(spark), "full_date", "symbol", "adjusted_close", ["TGT", "IDX"], names=["t", "i"])
    assert wide.count() == len(GAPS)
    row = wide.filter(F.col("full_date") == date(2020, 2, 4)).first()
    assert row.t is None and row.i == 18.0


def _macro(spark):
    rows = [
        (date(2020, 1, 1), "RATE", 1.5),
        (date(2020, 2, 1), "RATE", 1.25),
        (date(2020, 3, 1), "RATE", 0.5),
        (date(2020, 1, 1), "CPI", 100.0),
        (date(2020, 3, 1), "CPI", 110.0),
        (date(2020, 4, 1), "CPI", 121.0),
        (date(2020, 4, 15), "CPI", 121.0),
    ]
    return spark.createDataFrame(rows, "full_date date, series_id string, value double")


def test_macro_fill_change_and_lag(spark):
    transforms = spark.createDataFrame([("RATE", "difference"), ("CPI", "log_growth")], "series_id string, change_transform string")
    block = ft.macro_block(_macro(spark), transforms)
    lag = {(r.series_id, r.month_end): (r.lag_level, r.lag_change) for r in block.lagged.collect()}
    months = [date(2020, 1, 31), date(2020, 2, 29), date(2020, 3, 31), date(2020, 4, 30)]
    want_rate = [(None, None), (1.5, None), (1.25, -0.25), (0.5, -0.75)]
    want_cpi = [(None, None), (100.0, None), (100.0, 0.0), (110.0, 0.095310)]
    for m, wr, wc in zip(months, want_rate, want_cpi):
        assert approx(lag[("RATE", m)][0], wr[0]) and approx(lag[("RATE", m)][1], wr[1]), m
        assert approx(lag[("CPI", m)][0], wc[0]) and approx(lag[("CPI", m)][1], wc[1]), m
    assert len(lag) == 8  # the lag does not extend the spine


def test_log_growth_of_zero_is_null(spark):
    rows = [(date(2020, 1, 1), "X", 0.0), (date(2020, 2, 1), "X", 5.0)]
    block = ft.macro_block(
        spark.createDataFrame(rows, "full_date date, series_id string, value double"),
        spark.createDataFrame([("X", "log_growth")], "series_id string, change_transform string"),
    )
    assert [r.change for r in block.changes.orderBy("month_end").collect()] == [None, None]


@pytest.mark.parametrize("n,train", [(6, 4), (318, 254), (2, 1), (1, 0)])
def test_chronological_split_counts(spark, n, train):
    df = spark.range(n).select(F.date_add(F.lit(date(2000, 1, 31)), F.col("id").cast("int") * 31).alias("month_end"))
    split = ft.chronological_split(df)
    assert split.filter("split = 'train'").count() == train
    first_test = split.filter("split = 'test'").agg(F.min("month_end")).first()[0]
    last_train = split.filter("split = 'train'").agg(F.max("month_end")).first()[0]
    assert first_test is None or last_train is None or last_train < first_test


def test_missing_months_are_added_in_the_same_pass(spark):
    rows = [("AAA", date(2019, 12, 31), 1.0), ("AAA", date(2020, 3, 31), 2.0), ("BBB", date(2020, 2, 29), None)]
    dense = ts.dense_months(spark.createDataFrame(rows, "symbol string, month_end date, close double"), ["close"])
    expected = [*rows, ("AAA", date(2020, 1, 31), None), ("AAA", date(2020, 2, 29), None)]
    assert sorted(map(tuple, dense.collect()), key=str) == sorted(expected, key=str)
    assert "Join" not in dense._jdf.queryExecution().optimizedPlan().toString()
