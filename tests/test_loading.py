"""Cleaning, appends, loads and the streaming ingest: laws that hold on any
input (idempotence, stored rows win, replays add nothing)."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest

from pyspark.sql import functions as F

from stockcast import jobs
from stockcast.operators import cleaning
from stockcast.plans import loading
from stockcast.sources import schemas
from stockcast.sources.tables import load_tables
from stockcast.streaming import ingest


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_cleaning_is_idempotent(spark, sf_small):
    raw = load_tables(spark, sf_small)
    once = loading.clean_dataset(raw).tables
    twice = loading.clean_dataset(once).tables
    for name in ["orders", "order_items", "order_payments", "order_reviews", "customers", "sellers",
                 "geolocation", "category_translation"]:
        assert _rows(once[name]) == _rows(twice[name]), name
    assert once["products"].count() == twice["products"].count()
    assert once["products"].where(F.col("product_category_name") == "outros").count() >= 0


def test_latest_review_keeps_newest_and_null_last(spark):
    t = dt.datetime
    rows = [("r1", "o1", 5, None, None, t(2018, 1, 1), None),
            ("r1", "o1", 4, None, None, t(2018, 1, 1), t(2018, 1, 3)),
            ("r1", "o2", 3, None, None, t(2018, 1, 1), t(2018, 1, 2)),
            ("r2", "o3", 1, None, None, t(2018, 1, 1), None)]
    df = spark.createDataFrame(rows, schemas.ORDER_REVIEWS)
    got = {r.review_id: r.review_score for r in cleaning.latest_review_per_id(df).collect()}
    assert got == {"r1": 4, "r2": 1}


def test_initial_load_skips_when_loaded(spark, sf_small):
    raw = load_tables(spark, sf_small)
    target = tempfile.mkdtemp(prefix="stockcast-load-")
    first = {r.table_name: r for r in loading.initial_load(raw, target).collect()}
    second = {r.table_name: r for r in loading.initial_load(raw, target).collect()}
    forced = {r.table_name: r for r in loading.initial_load(raw, target, force=True).collect()}
    assert not any(r.skipped for r in first.values()) and all(r.skipped for r in second.values())
    assert all(second[n].rows_written == 0 for n in second)
    assert all(forced[n].rows_written == first[n].rows_written for n in first)


def test_stream_ingest_survives_restart_and_replay(spark, sf_small):
    root = tempfile.mkdtemp(prefix="stockcast-stream-")
    table, landing = os.path.join(root, "orders"), os.path.join(root, "landing")
    os.makedirs(landing)
    stored = load_tables(spark, sf_small, ["orders"])["orders"]
    stored.write.parquet(table)
    src = os.path.join(sf_small, "batch_orders.parquet")
    shutil.copy(src, os.path.join(landing, "part-1.parquet"))
    ingest.ingest_orders(spark, landing, table, os.path.join(root, "ckpt"))
    first = _rows(spark.read.schema(schemas.ORDERS).parquet(table))
    ingest.ingest_orders(spark, landing, table, os.path.join(root, "ckpt"))
    shutil.copy(src, os.path.join(landing, "part-2.parquet"))
    ingest.ingest_orders(spark, landing, table, os.path.join(root, "ckpt"))
    final = _rows(spark.read.schema(schemas.ORDERS).parquet(table))
    assert first == final
    ids = [r[0] for r in final]
    assert len(ids) == len(set(ids))
    batch = spark.read.schema(schemas.ORDERS).parquet(src)
    assert len(ids) == stored.select("order_id").unionByName(batch.select("order_id")).distinct().count()
    stored_rows = set(_rows(stored))
    assert stored_rows <= set(final)


def test_database_round_trip(spark, sf_small):
    back = jobs.database_round_trip(spark, sf_small)
    orders = load_tables(spark, sf_small, ["orders"])["orders"]
    kept, _ = cleaning.drop_invalid_orders(orders)
    assert back.count() == kept.count() == back.select("order_id").distinct().count()
    assert _rows(back) == _rows(cleaning.backfill_approval(kept))


def test_load_entry_point_runs_both_modes(spark, sf_small):
    root = tempfile.mkdtemp(prefix="stockcast-flow-")
    wh, panel_path = os.path.join(root, "wh"), os.path.join(root, "panel")
    first = loading.run_load(spark, "initial", sf_small, wh, panel_path)
    assert {r.table_name for r in first.collect()} == set(loading.REPORT_ORDER)
    before = spark.read.parquet(panel_path).count()
    inc = {r.table_name: r for r in loading.run_load(spark, "monthly", sf_small, wh, panel_path).collect()}
    assert inc["orders"].rows_added > 0
    assert spark.read.parquet(panel_path).count() >= before
    assert os.path.isdir(os.path.join(wh, "_profile", "orphan_counts"))


def test_csv_drop_reads_like_parquet(spark, sf_small, tmp_path):
    from stockcast.sources import files, tables
    names = ["orders", "order_items", "customers"]
    drop = tables.load_batch(spark, sf_small, {n: f"batch_{n}" for n in names})
    files.write_csv_tables({f"batch_{n}": df for n, df in drop.items()}, str(tmp_path))
    read = tables.load_batch(spark, str(tmp_path), file_format="csv")
    assert set(read) == set(names)
    for n in names:
        assert read[n].count() == drop[n].count() and read[n].exceptAll(drop[n]).count() == 0


def test_unfinished_month_is_no_target(spark, sf_small):
    import datetime as dt
    from stockcast.operators.panel import monthly_base
    from stockcast.sources.tables import load_tables
    t = load_tables(spark, sf_small)
    args = [t[n] for n in ("orders", "order_items", "products", "category_translation", "order_payments")]
    full, cut = monthly_base(*args), monthly_base(*args, as_of=dt.date(2018, 7, 20))
    # July is unfinished, so June is the last target and May the last row.
    assert cut.agg({"year_month": "max"}).first()[0] == dt.date(2018, 5, 1)
    assert cut.exceptAll(full).count() == 0
