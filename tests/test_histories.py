"""Histories across fetch runs and vendors, on a small landed folder with hand-worked results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from helpers import T0, frame_row, macro_body, price_body, run_row, write_landed

from marketloom.jobs import analytics, warehouse
from marketloom.operators import reports

D1, D2, D3 = date(2024, 1, 2), date(2024, 1, 3), date(2024, 1, 4)
ASSETS = [("A", "Alpha Fund", "ETF", T0), ("B", "Beta Fund", "ETF", T0)]
SERIES = [("RATE", "Policy rate", "rates", "monthly", "percent", "difference", T0)]


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """A is replaced once and priced by both vendors, B only by the second, C is in no catalogue."""
    return write_landed(
        spark,
        str(tmp_path_factory.mktemp("histories")),
        fetch_runs=[
            run_row(1, "price_frames", datetime(2024, 1, 10), ["A", "C", None]),
            run_row(2, "price_frames", datetime(2024, 1, 20), ["A"]),
            run_row(3, "price_payloads", datetime(2024, 1, 20), ["A", "B", "NONE"]),
            run_row(4, "macro_payloads", datetime(2024, 1, 15), ["RATE"]),
            run_row(5, "macro_payloads", datetime(2024, 3, 31, 23), ["RATE"]),
        ],
        price_frames=[
            *(frame_row("A", d, 10.0, 1, adj=10.0) for d in (D1, D2)),
            frame_row("C", D1, 3.0, 1, adj=3.0),
            *(frame_row("A", d, 20.0, 2, adj=a) for d, a in ((D2, 20.0), (D2, 20.0), (D3, 0.0))),
        ],
        price_payloads=[(3, "A", T0, price_body([(D2, 21.0), (D3, 22.0)])), (3, "B", T0, price_body([(D1, 5.0)]))],
        macro_payloads=[
            (4, "RATE", T0, macro_body([("2023-12-01", "1"), ("2024-01-01", "2")])),
            (5, "RATE", T0, macro_body([("2024-01-01", "2.5"), ("2024-02-01", "."), ("2024-03-01", "4")])),
        ],
        asset_catalog=ASSETS,
        series_catalog=SERIES,
    )


def rows(df):
    return {tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect()}


def test_reconciled_prices_take_the_first_usable_vendor(spark, landed):
    assert rows(analytics.vendor_reconciled_prices(spark, landed)) == {
        ("A", D2, 20.0, "yahoo", 2, True),
        ("A", D3, 22.0, "tiingo", 1, False),
        ("B", D1, 5.0, "tiingo", 1, False),
        ("C", D1, 3.0, "yahoo", 1, False),
    }


def test_lineage_names_the_last_run_and_lost_dates(spark, landed):
    found = {(r.feed, r.key): (r.run_id, r.raw_rows, r.fact_rows, r.lost_dates) for r in analytics.warehouse_lineage(spark, landed).collect()}
    assert found == {
        ("price_frames", "A"): (2, 2, 2, 1),
        ("price_frames", "C"): (1, 1, 0, 0),
        ("price_payloads", "A"): (3, 2, 2, 0),
        ("price_payloads", "B"): (3, 1, 1, 0),
        ("price_payloads", "NONE"): (3, 0, 0, 0),
        ("macro_payloads", "RATE"): (5, 2, 2, 1),
    }


def test_macro_levels_ignore_later_releases(spark, landed):
    assert rows(analytics.real_time_macro_levels(spark, landed)) == {
        ("RATE", date(2024, 1, 31), 4, date(2024, 1, 1), 2.0, 2.5),
        ("RATE", date(2024, 2, 29), 4, date(2024, 1, 1), 2.0, 2.5),
        ("RATE", date(2024, 3, 31), 5, date(2024, 3, 1), 4.0, 4.0),
    }


def test_exported_history_is_in_date_order(spark, landed):
    found = warehouse.export_ordered_history(spark, landed)
    dates = [r.full_date for r in found.collect()]
    assert dates == sorted(dates)
    assert rows(found) == {
        (D2, "yahoo", "A", 20.0),
        (D3, "yahoo", "A", 0.0),
        (D2, "tiingo", "A", 21.0),
        (D3, "tiingo", "A", 22.0),
        (D1, "tiingo", "B", 5.0),
        (date(2024, 1, 1), "macro", "RATE", 2.5),
        (date(2024, 3, 1), "macro", "RATE", 4.0),
    }
    files = sorted(found.inputFiles())
    in_files = [r.full_date for f in files for r in spark.read.parquet(f).collect()]
    assert in_files == dates


METRICS = [("Levels", "Ridge", 0.2, 0.1, 0.5), ("Levels", "Net", 0.3, 0.2, 0.4), ("Other", "Ridge", 0.4, 0.3, 0.3), ("Levels", "New", 0.1, 0.1, 0.9)]


def test_metric_reports(spark):
    metrics = spark.createDataFrame(METRICS, reports.METRICS_SCHEMA)
    matrix = reports.metric_matrix(metrics, "RMSE", ["Levels", "Growth"], ["Ridge", "Net"], ["ridge", "net"])
    assert [tuple(r) for r in matrix.collect()] == [(1, "Levels", 0.2, 0.3), (2, "Growth", None, None)]
    with pytest.raises(reports.DuplicateReportRow):
        reports.metric_matrix(metrics.union(metrics), "RMSE", ["Levels"], ["Ridge"], ["ridge"])
    assert rows(reports.error_by_model(metrics, "Other")) == {("Ridge", 0.4, 0.3)}
    ordered = reports.ordered_metric_report(metrics, ["Levels"], ["Net", "Ridge"]).collect()
    assert [(r.specification, r.model) for r in ordered] == [("Levels", "Net"), ("Levels", "Ridge"), ("Levels", "New"), ("Other", "Ridge")]


def test_prediction_reports(spark):
    table = spark.createDataFrame([(D1, 0.5, 0.1, None), (D2, -0.2, 0.7, 0.3)], "date date, actual_return double, a_ridge_prediction double, a_net_prediction double")
    assert rows(reports.actual_vs_predicted(table, "a", ["ridge", "net"])) == {
        (D1, "ridge", 0.5, 0.1), (D1, "net", 0.5, None), (D2, "ridge", -0.2, 0.7), (D2, "net", -0.2, 0.3)
    }
    assert rows(reports.value_range(table, ["actual_return", "a_ridge_prediction"])) == {(-0.2, 0.7)}
