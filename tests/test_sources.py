"""File sources and sinks: CSV and JSON round trips, type coercion, the
filled feature table."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from stockcast import jobs
from stockcast.operators import cleaning, panel
from stockcast.sources import files
from stockcast.sources.tables import load_tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_csv_round_trip(spark, sf_small):
    tables = load_tables(spark, sf_small, ["orders", "order_items", "order_reviews", "products"])
    out = tempfile.mkdtemp(prefix="stockcast-csv-")
    counts = files.write_csv_tables(tables, out, null_value=r"\N")
    back = files.read_csv_dataset(spark, out, {n: n for n in tables}, null_value=r"\N")
    for name, df in tables.items():
        assert counts[name] == df.count()
        assert _rows(back[name]) == _rows(df), name


def test_json_summary_round_trip(spark):
    df = spark.createDataFrame([("r1", (1.5, 2.25), True)],
                               "run_id string, selected struct<validation_mape:double,backtest_mape:double>, ok boolean")
    back = files.json_summary(df, os.path.join(tempfile.mkdtemp(prefix="stockcast-json-"), "s"))
    assert back.first().selected.backtest_mape == 2.25 and back.schema == df.schema


def test_coerce_types(spark):
    # Made-up raw text values, some of them deliberately unparsable.
    df = spark.createDataFrame([("2018-01-02 03:04:05", "2.9", "x"), ("garbage", "abc", "y")],
                               "ts string, num string, other string")
    out = cleaning.coerce_types(df, ["ts", "missing"], ["num"]).collect()
    assert out[0].ts == dt.datetime(2018, 1, 2, 3, 4, 5) and out[0].num == 2.9
    assert out[1].ts is None and out[1].num is None and out[1].other == "y"


def test_filled_feature_table_counts_months(spark, sf_small):
    t = jobs._panel_inputs(spark, sf_small)
    demand = panel.monthly_demand(t["orders"], t["order_items"], t["products"], t["category_translation"],
                                  t["order_payments"])
    filled = panel.feature_table(demand, fill_gaps=True)
    per_cat = filled.groupBy("product_category_name").agg(F.count("*").alias("n"),
                                                          F.count_distinct("year_month").alias("m"))
    assert per_cat.where(F.col("n") != F.col("m")).count() == 0
    assert filled.count() >= panel.feature_table(demand).count()
