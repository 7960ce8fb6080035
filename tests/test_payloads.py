from decimal import Decimal

from helpers import macro_body, price_body

from marketloom.sources import payloads as pl

# Every body below is made up for the test, including the broken ones.
PRICE_CASES = {
    "ok": price_body([("2020-01-02", 10.5), ("2020-01-03", 11.0)]),
    "empty": "[]",
    "truncated": price_body([("2020-01-02", 10.5)])[:-5],
    "error_object": '{"detail": "Error: ticker not found"}',
    "no_adjclose": '[{"date": "2020-01-02T00:00:00.000Z", "open": 1, "high": 1, "low": 1, "close": 1, "volume": 5}]',
    "null_adjclose": '[{"date": "2020-01-02T00:00:00.000Z", "open": 1, "high": 1, "low": 1, "close": 1, "volume": 5, "adjClose": null}]',
    "dup_date": price_body([("2020-01-02", 10.5), ("2020-01-02", 10.6)]),
}
EXPECTED_PRICE = {
    "ok": (True, None, 2),
    "empty": (True, None, 0),
    "truncated": (False, "unparsable", None),
    "error_object": (False, "wrong_shape", None),
    "no_adjclose": (False, "missing_field", 1),
    "null_adjclose": (True, None, 1),
    "dup_date": (False, "duplicate_date", 2),
}

MACRO_CASES = {
    "ok": macro_body([("2020-01-01", "1.5"), ("2020-02-01", "."), ("2020-03-01", "0.5")]),
    "misspelt": '{"observation": [{"date": "2020-01-01", "value": "1"}]}',
    "no_value": '{"observations": [{"date": "2020-01-01"}]}',
    "bad_value": macro_body([("2020-01-01", "n/a")]),
    "dup_date": macro_body([("2020-01-01", "1"), ("2020-01-01", "2")]),
    "array": "[1, 2]",
    "not_json": "<html>",
}
EXPECTED_MACRO = {
    "ok": (True, None, 3),
    "misspelt": (False, "wrong_shape", None),
    "no_value": (False, "missing_field", 1),
    "bad_value": (False, "bad_value", 1),
    "dup_date": (False, "duplicate_date", 2),
    "array": (False, "wrong_shape", None),
    "not_json": (False, "unparsable", None),
}


def _frame(spark, cases, key):
    rows = [(i, name, None, body) for i, (name, body) in enumerate(cases.items())]
    return spark.createDataFrame(rows, f"run_id long, {key} string, fetched_at timestamp_ntz, body string")


def test_price_answers_are_classified_by_first_broken_rule(spark):
    out = pl.classify_price_payloads(_frame(spark, PRICE_CASES, "symbol")).collect()
    got = {r.symbol: (r.valid, r.reason, r.elements) for r in out}
    assert got == EXPECTED_PRICE


def test_macro_answers_are_classified_by_first_broken_rule(spark):
    out = pl.classify_macro_payloads(_frame(spark, MACRO_CASES, "series_id")).collect()
    got = {r.series_id: (r.valid, r.reason, r.elements) for r in out}
    assert got == EXPECTED_MACRO


def test_price_bars_keep_json_number_text_and_ignore_extra_fields(spark):
    body = '[{"date":"2020-01-02T00:00:00.000Z","open":1.10,"high":2.123456789012345678,"low":0.5,"close":1.5,"volume":7,"adjClose":null,"divCash":0.1}]'
    df = spark.createDataFrame([(1, "AAA", None, body), (1, "AAA", None, body)], "run_id long, symbol string, fetched_at timestamp_ntz, body string")
    rows = pl.parse_price_payloads(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert str(r.price_date) == "2020-01-02"
    assert r.open == Decimal("1.1") and r.high == Decimal("2.123456789012345678")
    assert r.adjusted_close is None and r.volume == 7


def test_macro_markers_dropped_and_id_from_landed_row(spark):
    df = _frame(spark, {"SER1": MACRO_CASES["ok"], "SER2": MACRO_CASES["bad_value"]}, "series_id")
    rows = sorted(pl.parse_macro_payloads(df).collect(), key=lambda r: r.observation_date)
    assert [(r.series_id, str(r.observation_date), r.value) for r in rows] == [
        ("SER1", "2020-01-01", Decimal("1.5")),
        ("SER1", "2020-03-01", Decimal("0.5")),
    ]


def test_validate_gives_one_row_per_distinct_answer(spark):
    prices = _frame(spark, {"A": PRICE_CASES["ok"]}, "symbol")
    prices = prices.unionByName(prices)
    macro = _frame(spark, {"S": MACRO_CASES["misspelt"]}, "series_id")
    rows = pl.validate_landed_payloads(prices, macro).collect()
    assert sorted((r.feed, r.key, r.valid, r.reason) for r in rows) == [
        ("macro_payloads", "S", False, "wrong_shape"),
        ("price_payloads", "A", True, None),
    ]
    quarantined = pl.quarantine_rows(prices, macro).collect()
    assert [(q.key, q.reason) for q in quarantined] == [("S", "wrong_shape")]
    assert quarantined[0].body == MACRO_CASES["misspelt"]
