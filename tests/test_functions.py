"""Column expressions on small hand-made rows, edge cases included."""

from __future__ import annotations

import datetime as dt

from stockcast.functions import buckets
from stockcast.functions.dates import calendar_parts, whole_days
from stockcast.functions.metrics import error_metrics, pearson
from stockcast.functions.text import blank_to_null, clean_code, pad_zip, strip_ws, title_case


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_title_case(spark):
    rows = [("  pozo-hondo d'agua",), ("\tSÃO josé dos campos\n",), ("embu-guaçu",), (None,), ("",), ("a--b",)]
    got = _one(spark, rows, "c string", title_case(strip_ws("c")))
    assert got == ["Pozo-Hondo D'Agua", "São José Dos Campos", "Embu-Guaçu", None, "", "A--B"]


def test_strip_and_placeholders(spark):
    rows = [(" x ",), (" y\t\r\n",), ("nan",), ("None",), ("  ",), ("NaN",), (None,), ("a\nb",)]
    got = _one(spark, rows, "c string", blank_to_null("c"))
    assert got == ["x", "y", None, None, None, "NaN", None, "a\nb"]


def test_codes_and_zips(spark):
    assert _one(spark, [(" Delivered ",), ("DELIVERED",), (None,)], "c string", clean_code("c")) == \
        ["delivered", "delivered", None]
    assert _one(spark, [("1037",), ("123456",), (" 12 ",), ("01037",), (None,)], "c string", pad_zip("c")) == \
        ["01037", "123456", "00012", "01037", None]


def test_whole_days(spark):
    rows = [(dt.datetime(2018, 1, 1, 23, 0), dt.datetime(2018, 1, 2, 1, 0)),
            (dt.datetime(2018, 1, 2, 1, 0), dt.datetime(2018, 1, 1, 23, 0)),
            (dt.datetime(2018, 1, 1, 0, 0), dt.datetime(2018, 1, 3, 0, 0)),
            (dt.datetime(2018, 1, 1, 0, 0), None)]
    got = _one(spark, rows, "a timestamp_ntz, b timestamp_ntz", whole_days("a", "b"))
    assert got == [0, -1, 2, None]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.datetime(2017, 1, 1, 13, 5),)], "t timestamp_ntz")
    r = df.select(*calendar_parts("t", "p")).first()
    assert (r.p_year, r.p_month, r.p_day, r.p_dayofweek, r.p_quarter, r.p_week, r.p_hour) == \
        (2017, 1, 1, 6, 1, 52, 13)


def test_right_closed_bins(spark):
    rows = [(v,) for v in [None, 0.0, 0.5, 100.0, 100.01, 500.0, 500.01]]
    got = _one(spark, rows, "v double", buckets.right_closed("v", buckets.PRICE_BINS))
    assert got == [None, None, "low_ticket", "low_ticket", "mid_ticket", "mid_ticket", "high_ticket"]


def test_error_metrics_skip_missing_and_zero_actuals(spark):
    rows = [(1.0, 0.0), (3.0, 2.0), (None, 5.0), (4.0, None)]
    r = spark.createDataFrame(rows, "prediction double, actual double").agg(*error_metrics()).first()
    assert r.mae == 1.0 and r.rmse == 1.0 and r.mape == 50.0
    none = spark.createDataFrame([(1.0, 0.0)], "prediction double, actual double").agg(*error_metrics()).first()
    assert none.mape is None


def test_pearson_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, None)], "a double, b double")
    r = df.agg(pearson("a", "b").alias("c"), pearson("b", "b").alias("d")).first()
    assert r.c is None and abs(r.d - 1.0) < 1e-12


def test_error_metrics_rounding(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 3.0)], "prediction double, actual double")
    r = df.agg(*error_metrics(digits=4)).first()
    assert r.mae == 1.5 and r.rmse == round((2.5) ** 0.5, 4) and r.mape == 50.0
