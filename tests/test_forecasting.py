"""Naive rules, scoring, inventory impact, ARIMA wiring and champion
selection on a small published demand panel and on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockcast.operators import arima, naive, reports, selection

# Monthly demand of three categories (2016-10, then 2017-01 to 2018-07); the
# 21st number is only the last row's target.
GOLDEN = {
    "beleza_saude": [36, 78, 141, 189, 167, 259, 230, 265, 331, 350, 317, 516, 422, 556, 589, 599, 613, 667, 786,
                     692, 762],
    "cama_mesa_banho": [5, 39, 137, 231, 226, 309, 312, 489, 425, 444, 433, 786, 465, 675, 575, 636, 595, 593, 646,
                        507, 550],
    "esporte_lazer": [17, 55, 132, 162, 181, 252, 242, 321, 371, 401, 414, 532, 426, 568, 559, 636, 516, 448, 369,
                      407, 429],
}
MONTHS = [dt.date(2016, 10, 1)] + [dt.date(2017 + (m - 1) // 12, (m - 1) % 12 + 1, 1) for m in range(1, 20)]


@pytest.fixture(scope="module")
def golden(spark):
    rows = []
    for cat, ys in GOLDEN.items():
        for i, month in enumerate(MONTHS):
            rows.append((month, cat, ys[i], float(ys[i]), ys[i], float(ys[i + 1])))
    return spark.createDataFrame(
        rows, "year_month date, product_category_name string, total_orders long, total_revenue double, "
              "demand long, demand_next_month double")


def _metrics(golden):
    return {(r.dataset, r.model, r.category): r for r in naive.evaluate_naive(naive.naive_forecasts(golden)).collect()}


def test_lag1_and_rules_match_published_values(golden):
    m = _metrics(golden)
    expected_mae = {
        ("lag_1", "beleza_saude"): 46.0, ("lag_1", "cama_mesa_banho"): 51.4, ("lag_1", "esporte_lazer"): 70.6,
        ("ma_2", "beleza_saude"): 70.5, ("ma_2", "cama_mesa_banho"): 20.2, ("ma_2", "esporte_lazer"): 91.4,
        ("wma_3", "beleza_saude"): 73.733333, ("wma_3", "cama_mesa_banho"): 35.833333,
        ("wma_3", "esporte_lazer"): 94.333333, ("ma_3", "beleza_saude"): 85.133333,
        ("ma_3", "cama_mesa_banho"): 42.4, ("ma_3", "esporte_lazer"): 105.4,
        ("lag_2", "beleza_saude"): 95.0, ("lag_2", "cama_mesa_banho"): 52.6, ("lag_2", "esporte_lazer"): 115.8,
    }
    for (rule, cat), mae in expected_mae.items():
        assert m[("validation", rule, cat)].mae == pytest.approx(mae, abs=1e-5)
    assert m[("validation", "lag_1", "beleza_saude")].rmse == pytest.approx(60.765122, abs=1e-5)
    assert m[("validation", "lag_1", "cama_mesa_banho")].mape == pytest.approx(8.482972, abs=1e-5)
    assert m[("validation", "lag_1", "esporte_lazer")].mape == pytest.approx(14.712107, abs=1e-5)
    for cat, mae in [("beleza_saude", 82.0), ("cama_mesa_banho", 91.0), ("esporte_lazer", 30.0)]:
        assert m[("backtest", "lag_1", cat)].mae == pytest.approx(mae)


def test_best_rule_and_contribution(golden):
    metrics = naive.evaluate_naive(naive.naive_forecasts(golden))
    best = {r.category: r.model for r in naive.best_naive_rule(metrics).collect()}
    assert best == {"beleza_saude": "lag_1", "cama_mesa_banho": "ma_2", "esporte_lazer": "lag_1"}
    share = {(r.model, r.category): r.proxy_importance_share_pct
             for r in reports.naive_contribution(metrics).where("dataset = 'validation'").collect()}
    assert share[("ma_2", "cama_mesa_banho")] == pytest.approx(55.947400, abs=1e-5)
    assert share[("ma_2", "beleza_saude")] == 0.0


def test_inventory_summary(golden):
    rows = {r.product_category_name: r for r in
            reports.inventory_impact_summary(reports.inventory_impact(golden)).collect()}
    assert (rows["beleza_saude"].total_overstock_units, rows["beleza_saude"].total_stockout_units) == (272, 998)
    assert (rows["cama_mesa_banho"].total_overstock_units, rows["cama_mesa_banho"].total_stockout_units) == (683, 1228)
    assert (rows["esporte_lazer"].total_overstock_units, rows["esporte_lazer"].total_stockout_units) == (392, 804)
    assert rows["beleza_saude"].avg_error_units == pytest.approx(-36.3)
    assert rows["cama_mesa_banho"].avg_error_units == pytest.approx(-27.25)


def test_windows_need_full_history(spark):
    rows = [(dt.date(2018, m, 1), "solo", m, float(m + 1)) for m in range(1, 4)]
    base = spark.createDataFrame(rows, "year_month date, product_category_name string, demand long, "
                                       "demand_next_month double")
    f = {(r.year_month.month, r.model): r.prediction for r in naive.naive_forecasts(base).collect()}
    assert f[(1, "ma_2")] is None and f[(2, "ma_2")] == 1.5
    assert f[(2, "wma_3")] is None and f[(3, "wma_3")] == pytest.approx((1 + 4 + 9) / 6)
    assert f[(3, "seasonal_12")] is None and f[(1, "lag_1")] == 1.0


def test_candidate_scores_flag_missing_predictions(spark):
    rows = [("c", "a", 1.0, 2.0), ("c", "a", 3.0, 2.0), ("c", "b", None, 2.0), ("c", "b", 5.0, 2.0),
            ("c", "x", 2_000_000.0, 2.0)]
    df = spark.createDataFrame(rows, "product_category_name string, model string, prediction double, actual double")
    df = df.withColumn("dataset", F.lit("validation"))
    s = {r.model: r for r in naive.candidate_scores(df).collect()}
    assert s["a"].valid_model and s["a"].objective_value == pytest.approx(1.0 + 0.1 * 1.0)
    assert not s["b"].valid_model and s["b"].objective_value == 10_001.0
    assert not s["x"].valid_model


def test_rolling_closed_forms_and_voided_fits(spark, golden):
    split = golden.withColumn(
        "dataset", F.when(F.col("year_month") <= "2017-12-01", "train")
        .when(F.col("year_month") <= "2018-05-01", "validation").otherwise("backtest"))
    raw = arima.rolling_forecasts_raw(split, [(0, 1, 0), (0, 0, 0)]).collect()
    lag1 = {(r.product_category_name, r.year_month): r.prediction
            for r in naive.naive_forecasts(golden).where("model = 'lag_1'").collect()}
    for r in raw:
        assert r.fit_ok
        if (r.p, r.d, r.q) == (0, 1, 0):
            assert r.prediction == pytest.approx(lag1[(r.category, r.year_month)])
    means = [r for r in raw if (r.p, r.d, r.q) == (0, 0, 0) and r.category == "beleza_saude"
             and r.year_month == dt.date(2018, 1, 1)]
    assert means[0].prediction == pytest.approx(sum(GOLDEN["beleza_saude"][:14]) / 14)
    short = split.where(F.col("year_month") >= "2018-01-01")
    assert arima.rolling_forecasts_raw(short, [(0, 1, 0)]).count() == 0


def test_holdout_never_negative_and_aligned(spark, golden):
    split = golden.withColumn(
        "dataset", F.when(F.col("year_month") <= "2017-12-01", "train")
        .when(F.col("year_month") <= "2018-05-01", "validation").otherwise("backtest"))
    rows = arima.holdout_forecasts(split, (0, 1, 0)).collect()
    assert len(rows) == 3 * 7
    last_train = {cat: ys[MONTHS.index(dt.date(2017, 12, 1))] for cat, ys in GOLDEN.items()}
    for r in rows:
        assert r.prediction >= 0
        if r.dataset == "validation":
            assert r.prediction == pytest.approx(last_train[r.category])


def test_champion_naive_wins_ties_and_missing_backtest(spark):
    best_naive = spark.createDataFrame([("a", "lag_1", 10.0), ("b", "ma_2", 20.2)],
                                       "category string, model string, validation_mae double")
    naive_metrics = spark.createDataFrame(
        [("backtest", "naive", "lag_1", "a", 10.0, 0.0, 0.0), ("backtest", "naive", "ma_2", "b", 69.5, 0.0, 0.0)],
        "dataset string, model_family string, model string, category string, mae double, rmse double, mape double")
    best_arima = spark.createDataFrame(
        [("a", "ARIMA(1,1,0)", 10.0, 10.0), ("b", "ARIMA(0,1,0)", 1.0, None)],
        "category string, order string, validation_mae double, backtest_mae double")
    ch = {(r.category, r.model_family): r for r in
          selection.select_champion(best_naive, naive_metrics, best_arima).collect()}
    assert ch[("a", "naive")].selected and not ch[("a", "arima")].selected
    assert ch[("b", "naive")].selection_score == pytest.approx(0.6 * 20.2 + 0.3 * 69.5)
    assert ch[("b", "arima")].selection_score == 1.0 and ch[("b", "arima")].selected
    assert ch[("b", "arima")].consistency_penalty is None


def test_next_month_forecast_uses_the_whole_known_series(spark, golden):
    from stockcast.plans.forecast import next_month_forecast
    champions = spark.createDataFrame(
        [("beleza_saude", "naive", "lag_1", True), ("cama_mesa_banho", "naive", "ma_2", True),
         ("cama_mesa_banho", "arima", "ARIMA(0,1,0)", False), ("esporte_lazer", "arima", "ARIMA(0,1,0)", True)],
        "category string, model_family string, model string, selected boolean")
    final = spark.createDataFrame([("esporte_lazer", "ARIMA(0,1,0)", dt.date(2018, 9, 1), 429.0)],
                                  "category string, order string, forecast_month date, forecast double")
    got = {r.category: r for r in next_month_forecast(golden, champions, final).collect()}
    assert got["beleza_saude"].forecast == 762.0 and got["beleza_saude"].forecast_month == dt.date(2018, 9, 1)
    assert got["cama_mesa_banho"].forecast == pytest.approx((507 + 550) / 2)
    assert got["esporte_lazer"].model == "ARIMA(0,1,0)" and got["esporte_lazer"].forecast == 429.0
    assert len(got) == 3


def test_appended_target_alignment_reproduces_published_search_scores(spark, golden):
    split = golden.withColumn(
        "dataset", F.when(F.col("year_month") <= "2017-12-01", "train")
        .when(F.col("year_month") <= "2018-05-01", "validation").otherwise("backtest"))
    raw = arima.rolling_forecasts_raw(split, [(0, 1, 0), (1, 1, 0), (1, 0, 0)], alignment="appended_targets")
    scores = {(r.category, r.p, r.d, r.q): r.mae
              for r in arima.order_search(raw).collect()}
    assert scores[("esporte_lazer", 0, 1, 0)] == pytest.approx(95.4)
    assert scores[("beleza_saude", 1, 1, 0)] == pytest.approx(89.459827, abs=1e-5)
    assert scores[("cama_mesa_banho", 1, 1, 0)] == pytest.approx(59.217209, abs=1e-5)
    assert scores[("esporte_lazer", 1, 1, 0)] == pytest.approx(107.193255, abs=1e-5)
    assert scores[("beleza_saude", 1, 0, 0)] == pytest.approx(64.877, abs=1e-3)
