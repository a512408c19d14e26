"""Report tables, model choice and run outputs on small hand-made rows whose
results are worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from stockcast import jobs
from stockcast.operators import arima, master, panel, profile, reports, selection
from stockcast.operators.cleaning import CATEGORY
from stockcast.plans import forecast
from stockcast.session import scratch_path

JAN, FEB = dt.date(2018, 1, 1), dt.date(2018, 2, 1)
PREDICTIONS = "year_month date, dataset string, model_family string, model string, category string, actual double, prediction double"
CHAMPIONS = "category string, model_family string, model string, validation_mae double, backtest_mae double, selected boolean"
SEARCH = ("category string, order string, p int, d int, q int, mae double, rmse double, mape double, "
          "stability_penalty double, objective_value double, valid_model boolean")


@pytest.fixture(scope="module")
def chosen(spark):
    return spark.createDataFrame([
        (JAN, "validation", "naive", "lag_1", "toys", 10.0, 12.0),
        (FEB, "validation", "naive", "lag_1", "toys", 20.0, 16.0),
        (JAN, "validation", "arima", "ARIMA(0,1,0)", "books", 5.0, 5.5),
    ], PREDICTIONS)


@pytest.fixture(scope="module")
def search(spark):
    return spark.createDataFrame([
        ("toys", "ARIMA(0,0,0)", 0, 0, 0, 8.0, 9.0, 40.0, 0.0, 8.0, True),
        ("toys", "ARIMA(1,0,0)", 1, 0, 0, 4.0, 5.0, 20.0, 0.0, 4.0, True),
        ("toys", "ARIMA(0,1,0)", 0, 1, 0, 4.0, 6.0, 30.0, 0.0, 4.0, True),
        ("books", "ARIMA(0,0,0)", 0, 0, 0, 2.0, 2.0, 10.0, 0.0, 2.0, True),
        ("books", "ARIMA(1,0,0)", 1, 0, 0, None, None, None, None, 10_001.0, False),
    ], SEARCH)


def test_monthly_totals_and_drilldown(chosen):
    totals = {r.year_month: r for r in reports.actual_vs_predicted(chosen).collect()}
    assert (totals[JAN].actual_total, totals[JAN].predicted_total, totals[JAN].categories) == (15.0, 17.5, 2)
    assert (totals[FEB].actual_total, totals[FEB].predicted_total, totals[FEB].categories) == (20.0, 16.0, 1)
    [toys] = reports.category_drilldown(chosen, "toys").collect()
    assert (toys.model, toys.first_month, toys.last_month, toys.n) == ("lag_1", JAN, FEB, 2)
    assert toys.mae == pytest.approx(3.0) and toys.mape == pytest.approx(20.0)


def test_wins_and_comparison_with_base(spark, chosen):
    champions = spark.createDataFrame([
        ("toys", "naive", "lag_1", 3.0, 1.0, True), ("toys", "arima", "ARIMA(0,1,0)", 9.0, 1.0, False),
        ("games", "naive", "ma_2", 5.0, 1.0, True), ("books", "arima", "ARIMA(0,1,0)", 0.5, 1.0, True),
        ("music", "naive", "lag_1", 4.0, 1.0, True)], CHAMPIONS)
    wins = {r.model_family: r for r in reports.wins_by_family(champions).collect()}
    assert (wins["naive"].categories, wins["naive"].share_pct, wins["naive"].mean_validation_mae) == (3, 75.0, 4.0)
    assert (wins["arima"].categories, wins["arima"].share_pct) == (1, 25.0)
    base = spark.createDataFrame([("validation", "lag_1", 7.0, 8.0, 50.0), ("validation", "broken", 1e9, 1e9, 1e9)],
                                 "dataset string, model string, mae double, rmse double, mape double")
    both = {r.source: r for r in reports.base_vs_selected(base, selection.per_category_metrics(chosen)).collect()}
    assert both["base"].mae == 7.0
    assert both["selected"].mae == pytest.approx((3.0 + 0.5) / 2)


def test_selected_predictions_are_the_winners_rows(spark):
    champions = spark.createDataFrame([("toys", "naive", "lag_1", 3.0, 1.0, True),
                                       ("books", "arima", "ARIMA(0,1,0)", 0.5, 1.0, True)], CHAMPIONS)
    rules = spark.createDataFrame([
        (JAN, "validation", "lag_1", "toys", 10.0, 12.0), (JAN, "validation", "ma_2", "toys", 10.0, 11.0),
        (JAN, "train", "lag_1", "toys", 9.0, 9.0), (JAN, "validation", "lag_1", "books", 5.0, 1.0),
    ], f"year_month date, dataset string, model string, {CATEGORY} string, actual double, prediction double")
    rolling = spark.createDataFrame([
        ("books", "validation", 0, 1, 0, JAN, 5.0, 5.5), ("books", "validation", 1, 1, 0, JAN, 5.0, 6.0),
        ("toys", "validation", 0, 1, 0, JAN, 10.0, 2.0),
    ], "category string, dataset string, p int, d int, q int, year_month date, actual double, prediction double")
    got = selection.selected_predictions(champions, rules, rolling).collect()
    assert {(r.category, r.model, r.prediction) for r in got} == {("toys", "lag_1", 12.0), ("books", "ARIMA(0,1,0)", 5.5)}
    assert len(got) == 2


def test_hyperparameter_tables(search):
    effect = selection.hyperparameter_effect(search)
    values = {(r.category, r.hyperparameter, r.value): r.mae for r in effect.collect()}
    assert values["toys", "p", 0] == 6.0 and values["toys", "p", 1] == 4.0 and values["toys", "d", 1] == 4.0
    assert values["books", "p", 1] is None
    best = {r.hyperparameter: r.value for r in selection.best_hyperparameter_value(effect).where("best").collect()}
    # p: 0 averages (6 + 2) / 2 = 4, 1 has 4, so the smaller value wins; d: 0 averages (6 + 2) / 2 = 4, 1 has 4.
    assert best == {"p": 0, "d": 0, "q": 0}
    trials = {r.category: r.order for r in selection.best_trial_by_mae(search).collect()}
    assert trials == {"toys": "ARIMA(0,1,0)", "books": "ARIMA(0,0,0)"}


def test_catalog_roles(spark, search):
    metrics = spark.createDataFrame([("validation", "naive", "lag_1", "toys", 1.0, 1.0, 1.0),
                                     ("validation", "naive", "ma_2", "toys", 2.0, 2.0, 2.0)],
                                    "dataset string, model_family string, model string, category string, mae double, rmse double, mape double")
    rolling = spark.createDataFrame([("toys", "backtest", 1, 1, 1, JAN, 10.0, 13.0), ("toys", "backtest", 0, 1, 1, JAN, 10.0, 10.0)],
                                    "category string, dataset string, p int, d int, q int, year_month date, actual double, prediction double")
    rows = selection.model_catalog(metrics, rolling, search).collect()
    assert {(r.dataset, r.model, r.mae) for r in rows if r.role == "base"} == {("validation", "lag_1", 1.0), ("backtest", "ARIMA(1,1,1)", 3.0)}
    assert len(rows) == 2 + 1 + 5


def test_final_fit_of_a_random_walk(spark):
    months = [dt.date(2017, m, 1) for m in range(1, 13)]
    demand = [3, 5, 4, 8, 9, 7, 12, 11, 15, 14, 18, 20]
    rows = [(m, c, y * k, float(n * k)) for c, k in (("toys", 1), ("books", 2)) for m, y, n in zip(months, demand, [*demand[1:], 23])]
    split = panel.temporal_split(spark.createDataFrame(rows, f"year_month date, {CATEGORY} string, demand long, demand_next_month double"))
    best = spark.createDataFrame([("toys", 0, 1, 0), ("books", 0, 1, 0)], "category string, p int, d int, q int")
    final = arima.final_fit(split, best)
    got = {r.category: r for r in final.collect()}
    assert got["toys"].forecast == pytest.approx(23.0) and got["books"].forecast == pytest.approx(46.0)
    assert (got["toys"].n_obs, got["toys"].last_month, got["toys"].forecast_month) == (13, JAN, FEB)
    assert final.rdd.getNumPartitions() > 1
    shares = arima.coefficient_importance(final).groupBy("category").sum("proxy_importance_share_pct").collect()
    assert [r[1] for r in shares] == [pytest.approx(100.0)] * 2


def test_one_review_per_order(spark):
    reviews = spark.createDataFrame([("a", "o1", 1, None, "late"), ("b", "o1", 5, "ok", None), ("c", None, 3, None, None), ("d", "o2", 4, None, None)],
                                    "review_id string, order_id string, review_score int, review_comment_title string, review_comment_message string")
    got = {r.order_id: (r.review_id, r.review_score, r.review_comment_title) for r in master.one_review_per_order(reviews).collect()}
    assert got == {"o1": ("b", 5, "ok"), "o2": ("d", 4, None)}


def test_columns_without_values_keep_their_row(spark):
    df = spark.createDataFrame([(1.0, None, "x", None), (3.0, None, "x", None)], "a double, b double, s string, t string")
    got = {r.column_name: r for r in profile.describe_columns(df, ["a", "b"], ["s", "t"]).collect()}
    assert (got["a"]["count"], got["a"]["mean"], got["a"].distinct_count) == (2, 2.0, None)
    assert (got["b"]["count"], got["b"]["mean"]) == (0, None)
    assert (got["t"]["count"], got["t"].distinct_count, got["t"].top) == (0, 0, None)
    boxes = {r.column_name: r for r in profile.box_stats({"a": df["a"], "b": df["b"]}, {"a": df, "b": df}).collect()}
    assert (boxes["a"].n, boxes["b"].n, boxes["b"]["median"], boxes["b"].outliers) == (2, 0, None, 0)


def test_run_log_keeps_every_run(spark):
    metrics = spark.createDataFrame([("validation", "lag_1", 1.0, 2.0, 3.0)], "dataset string, model string, mae double, rmse double, mape double")
    path = scratch_path(spark, "log")
    first = forecast.log_run(spark, path, "one", {"order": "(1,1,1)"}, metrics, {"table": "somewhere"})
    forecast.log_run(spark, path, "two", {}, metrics, {})
    assert {(r.kind, r.key, r.value) for r in first.collect()} == {
        ("param", "order", "(1,1,1)"), ("artifact", "table", "somewhere"), ("metric", "validation.lag_1.mae", "1.0"),
        ("metric", "validation.lag_1.rmse", "2.0"), ("metric", "validation.lag_1.mape", "3.0")}
    assert {r.run_id for r in spark.read.parquet(path).select("run_id").distinct().collect()} == {"one", "two"}


def test_master_table_holds_cleaned_rows(spark, sf_small):
    table = jobs.build_master_table(spark, sf_small)
    assert table.count() > 0
    assert table.where("order_status = 'delivered' AND order_delivered_customer_date IS NULL").count() == 0
    assert table.where(f"{CATEGORY} IS NULL").count() == 0
    assert table.groupBy("order_id", "order_item_id").count().where("count > 1").count() == 0


def test_gap_filling_spreads_categories(spark):
    cells = spark.createDataFrame([(JAN, "toys", 4), (dt.date(2018, 3, 1), "books", 6)], f"year_month date, {CATEGORY} string, demand long")
    filled = panel.fill_missing_months(cells)
    got = {(r.year_month.month, r[CATEGORY]): r.demand for r in filled.collect()}
    assert got == {(1, "toys"): 4, (2, "toys"): 0, (3, "toys"): 0, (1, "books"): 0, (2, "books"): 0, (3, "books"): 6}
    assert "Window" not in filled._jdf.queryExecution().executedPlan().toString()
    assert panel.fill_missing_months(cells.where("demand > 99")).count() == 0


def test_rows_added_are_reported(spark, sf_small):
    new = jobs.append_new_rows(spark, sf_small)
    root = spark.conf.get("spark.checkpoint.dir")
    stores = [os.path.join(root, d, "_rows_added") for d in os.listdir(root) if d.startswith("items_store-")]
    assert any(spark.read.parquet(s).first().rows_added == new.count() for s in stores if os.path.exists(s))
