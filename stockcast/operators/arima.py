"""ARIMA forecasting distributed over (category, split, order).

Each category's series is one row holding its months in order (the panel has
one row per month, so a series is bounded by the time span, not by the order
volume). The series rows are fanned out over the order grid and the splits,
hash-partitioned on (category, order) so the CPU-heavy fits spread over all
executors, and fitted with the NumPy kernel inside ``mapInPandas``. Every
result is a long DataFrame; scoring, selection and reports are ordinary
Spark aggregations.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockcast.operators import arima_kernel
from stockcast.operators.cleaning import CATEGORY
from stockcast.operators.naive import score_candidates

# The searched orders: p in 0..2, d in 0..1, q in 0..2.
ORDER_GRID = [(p, d, q) for p in range(3) for d in range(2) for q in range(3)]
TEST_SPLITS = ["validation", "backtest"]


def order_label(p, d, q) -> F.Column:
    return F.format_string("ARIMA(%d,%d,%d)", p, d, q)


def series_table(split_panel: DataFrame, cat: str = CATEGORY) -> DataFrame:
    """One row per category with its months, demands, targets and split
    labels in month order."""
    return (split_panel.groupBy(F.col(cat).alias("category"))
            .agg(F.sort_array(F.collect_list(F.struct(
                "year_month", F.col("demand").cast("double").alias("demand"),
                F.col("demand_next_month").cast("double").alias("target"), "dataset"))).alias("series")))


def _grid_column(orders: list[tuple[int, int, int]]) -> F.Column:
    return F.array(*[F.struct(F.lit(p).alias("p"), F.lit(d).alias("d"), F.lit(q).alias("q"))
                     for p, d, q in orders])


ROLLING_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()), T.StructField("dataset", T.StringType()),
    T.StructField("p", T.IntegerType()), T.StructField("d", T.IntegerType()),
    T.StructField("q", T.IntegerType()), T.StructField("year_month", T.DateType()),
    T.StructField("actual", T.DoubleType()), T.StructField("prediction", T.DoubleType()),
    T.StructField("fit_ok", T.BooleanType()),
])


def _unpack_series(series) -> tuple[list, np.ndarray, np.ndarray, list]:
    months = [s["year_month"] for s in series]
    demand = np.array([s["demand"] for s in series], dtype=float)
    target = np.array([np.nan if s["target"] is None else s["target"] for s in series], dtype=float)
    splits = [s["dataset"] for s in series]
    return months, demand, target, splits


ALIGNMENTS = ("contiguous", "appended_targets")


def _histories(demand: np.ndarray, target: np.ndarray, idx: list[int], alignment: str) -> list[np.ndarray]:
    """The history each test row is forecast from.

    ``contiguous``: every month up to and including the row. ``appended_targets``
    reproduces an older scheme that starts from the months before the split
    and then appends each row's target, so the split's first month never
    enters the history.
    """
    if alignment == "contiguous":
        return [demand[: i + 1] for i in idx]
    base = list(demand[: idx[0]])
    out = []
    for i in idx:
        out.append(np.asarray(base, float))
        base.append(target[i])
    return out


def _rolling_batches(min_history: int, alignment: str = "contiguous", log: bool = False):
    def run(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                months, demand, target, splits = _unpack_series(row.series)
                idx = [i for i, s in enumerate(splits) if s == row.dataset]
                if not idx:
                    continue
                histories = _histories(demand, target, idx, alignment)
                if len(histories[0]) < min_history:
                    continue
                preds = arima_kernel.forecasts_over(histories, row.p, row.d, row.q, log)
                if preds is None:
                    out.append((row.category, row.dataset, row.p, row.d, row.q, None, None, None, False))
                    continue
                for i, pred in zip(idx, preds):
                    out.append((row.category, row.dataset, row.p, row.d, row.q, months[i],
                                None if np.isnan(target[i]) else float(target[i]), pred, True))
            yield pd.DataFrame(out, columns=ROLLING_SCHEMA.fieldNames())
    return run


def _tasks(split_panel: DataFrame, orders, splits, cat: str) -> DataFrame:
    series = series_table(split_panel, cat)
    tasks = (series.select("category", "series", F.explode(_grid_column(orders)).alias("o"))
             .select("category", "series", F.col("o.p").alias("p"), F.col("o.d").alias("d"),
                     F.col("o.q").alias("q"))
             .select("*", F.explode(F.array(*[F.lit(s) for s in splits])).alias("dataset")))
    n = int(split_panel.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tasks.repartition(n, "category", "p", "d", "q", "dataset")


def rolling_forecasts_raw(split_panel: DataFrame, orders=None, min_history: int = 8,
                          cat: str = CATEGORY, alignment: str = "contiguous", log: bool = False) -> DataFrame:
    """One-step forecasts refitted after each month, for every (category,
    split, order). A split whose first history is shorter than
    ``min_history`` gets no rows; a failed fit voids its whole (category,
    split, order) and leaves one marker row with ``fit_ok`` false. See
    :func:`_histories` for ``alignment``; ``log`` fits ``log1p`` demand."""
    if alignment not in ALIGNMENTS:
        raise ValueError(f"alignment must be one of {ALIGNMENTS}")
    tasks = _tasks(split_panel, orders or ORDER_GRID, TEST_SPLITS, cat)
    return tasks.mapInPandas(_rolling_batches(min_history, alignment, log), ROLLING_SCHEMA)


def rolling_forecasts(split_panel: DataFrame, orders=None, min_history: int = 8,
                      cat: str = CATEGORY, alignment: str = "contiguous", log: bool = False) -> DataFrame:
    """The forecast rows of :func:`rolling_forecasts_raw` (voided fits dropped)."""
    raw = rolling_forecasts_raw(split_panel, orders, min_history, cat, alignment, log)
    return raw.where(F.col("fit_ok")).drop("fit_ok")


def order_search(raw_rolling: DataFrame, dataset: str = "validation") -> DataFrame:
    """Score every order once on ``dataset``: metrics, stability penalty,
    validity and objective. A voided fit is invalid with NULL metrics."""
    rows = raw_rolling.where(F.col("dataset") == dataset)
    by = ["category", "p", "d", "q"]
    ok = score_candidates(rows.where(F.col("fit_ok")), by)
    voided = (rows.where(~F.col("fit_ok")).select(*by).distinct()
              .select(*by, *[F.lit(None).cast("double").alias(c)
                             for c in ["mae", "rmse", "mape", "stability_penalty"]],
                      F.lit(False).alias("valid_model"), F.lit(10_001.0).alias("objective_value")))
    out = ok.unionByName(voided)
    return out.select("category", order_label(F.col("p"), F.col("d"), F.col("q")).alias("order"),
                      "p", "d", "q", "mae", "rmse", "mape", "stability_penalty", "objective_value",
                      "valid_model")


def best_order(search: DataFrame, rolling: DataFrame) -> DataFrame:
    """Best valid order per category by (objective, MAE, RMSE, p, d, q),
    with that order's backtest metrics from the rolling forecasts."""
    w = Window.partitionBy("category").orderBy("objective_value", "mae", "rmse", "p", "d", "q")
    best = (search.where(F.col("valid_model")).withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") == 1)
            .select("category", "order", "p", "d", "q", F.col("objective_value").alias("validation_objective"),
                    F.col("mae").alias("validation_mae")))
    bt = rolling.where(F.col("dataset") == "backtest")
    e = F.col("prediction") - F.col("actual")
    bt_metrics = (bt.join(best.select("category", "p", "d", "q"), ["category", "p", "d", "q"], "left_semi")
                  .groupBy("category")
                  .agg(F.avg(F.abs(e)).alias("backtest_mae"), F.sqrt(F.avg(e * e)).alias("backtest_rmse"),
                       (100.0 * F.avg(F.when(F.col("actual") != 0, F.abs(e / F.col("actual"))))).alias("backtest_mape")))
    return best.join(bt_metrics, "category", "left")


HOLDOUT_SCHEMA = T.StructType([
    T.StructField("year_month", T.DateType()), T.StructField("dataset", T.StringType()),
    T.StructField("model_family", T.StringType()), T.StructField("model", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("actual", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()),
])


def _months_between(a: dt.date, b: dt.date) -> int:
    return (a.year - b.year) * 12 + (a.month - b.month)


def _holdout_batches(order, min_train: int, alignment: str = "contiguous", clip: bool = True):
    p, d, q = order
    label = f"ARIMA({p},{d},{q})"
    # Row m is forecast at horizon (m + 1) - last; the older scheme used the
    # horizon m - last while still scoring against month m + 1.
    shift = 0 if alignment == "contiguous" else -1

    def run(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                months, demand, target, splits = _unpack_series(row.series)
                history = [i for i, s in enumerate(splits) if s == "train"]
                if len(history) < min_train:
                    continue
                for split in TEST_SPLITS:
                    test = [i for i, s in enumerate(splits) if s == split]
                    if not test:
                        continue
                    model = arima_kernel.fit(demand[history], p, d, q)
                    last = months[history[-1]]
                    if model is not None:
                        steps = [_months_between(months[i], last) + shift for i in test]
                        fc = arima_kernel.forecast(model, max(steps) + 1)
                        if np.all(np.isfinite(fc)):
                            for i, h in zip(test, steps):
                                v = max(float(fc[h]), 0.0) if clip else float(fc[h])
                                out.append((months[i], split, "arima", label, row.category,
                                            None if np.isnan(target[i]) else float(target[i]), v))
                    history += test
            yield pd.DataFrame(out, columns=HOLDOUT_SCHEMA.fieldNames())
    return run


def holdout_forecasts(split_panel: DataFrame, order=(1, 1, 1), min_train: int = 6,
                      cat: str = CATEGORY, alignment: str = "contiguous", clip: bool = True) -> DataFrame:
    """Fit once on train and forecast every validation month ahead (a
    multi-step forecast); refit on train + validation for the backtest.
    Row m predicts month m + 1; with ``clip`` negative forecasts become 0."""
    if alignment not in ALIGNMENTS:
        raise ValueError(f"alignment must be one of {ALIGNMENTS}")
    series = series_table(split_panel, cat)
    n = int(split_panel.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Dealt by a hash: a shuffle on the grouping's own key would be left out, and its small partitions merged.
    return (series.repartition(n, F.xxhash64("category"))
            .mapInPandas(_holdout_batches(tuple(order), min_train, alignment, clip), HOLDOUT_SCHEMA))


FINAL_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()), T.StructField("order", T.StringType()),
    T.StructField("p", T.IntegerType()), T.StructField("d", T.IntegerType()), T.StructField("q", T.IntegerType()),
    T.StructField("n_obs", T.IntegerType()), T.StructField("terms", T.ArrayType(T.StringType())),
    T.StructField("coefficients", T.ArrayType(T.DoubleType())), T.StructField("last_month", T.DateType()),
    T.StructField("forecast_month", T.DateType()), T.StructField("forecast", T.DoubleType()),
])


def _final_batches(log: bool = False):
    def run(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                months, demand, target, _ = _unpack_series(row.series)
                # The whole known series: every month's demand, then the last target.
                y = np.append(demand, target[-1]) if len(target) and not np.isnan(target[-1]) else demand
                last = months[-1]
                nxt = dt.date(last.year + (last.month // 12), last.month % 12 + 1, 1)
                if len(y) > len(demand):
                    last, nxt = nxt, dt.date(nxt.year + (nxt.month // 12), nxt.month % 12 + 1, 1)
                model = arima_kernel.fit(np.log1p(np.maximum(y, 0.0)) if log else y, row.p, row.d, row.q)
                if model is None:
                    continue
                params = model.named_params()
                fc = float(arima_kernel.forecast(model, 1)[0])
                fc = float(np.expm1(fc)) if log else fc
                out.append((row.category, f"ARIMA({row.p},{row.d},{row.q})", row.p, row.d, row.q, len(y),
                            [k for k, _ in params], [float(v) for _, v in params], last, nxt,
                            fc if np.isfinite(fc) else None))
            yield pd.DataFrame(out, columns=FINAL_SCHEMA.fieldNames())
    return run


def final_fit(split_panel: DataFrame, best: DataFrame, cat: str = CATEGORY, log: bool = False) -> DataFrame:
    """Refit each category's best order on its whole series (including the
    last known target) and forecast the month beyond the data. With ``log``
    the coefficients are those of log(1 + demand); forecasts are in orders."""
    series = series_table(split_panel, cat)
    n = int(split_panel.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = series.join(best.select("category", "p", "d", "q"), "category").repartition(n, "category", "p", "d", "q")
    return tasks.mapInPandas(_final_batches(log), FINAL_SCHEMA)


def coefficient_importance(final: DataFrame) -> DataFrame:
    """Each fitted term's share of the summed absolute coefficients, typed
    autoregressive, moving average, variance, constant or other. The variance
    term is on the data's scale and usually dominates."""
    terms = final.select("category", "order", F.posexplode(F.arrays_zip("terms", "coefficients")).alias("pos", "t"))
    term = F.col("t.terms")
    kind = (F.when(term.startswith("ar."), "autoregressive").when(term.startswith("ma."), "moving_average")
            .when(term == "sigma2", "variance").when(term == "const", "constant").otherwise("other"))
    w = Window.partitionBy("category")
    out = terms.select("category", F.lit("full_series").alias("dataset_scope"), "order", term.alias("term"),
                       kind.alias("component_type"), F.col("t.coefficients").alias("coefficient"),
                       F.abs(F.col("t.coefficients")).alias("abs_coefficient"))
    total = F.sum("abs_coefficient").over(w)
    return out.withColumn("proxy_importance_share_pct",
                          F.when(total > 0, 100.0 * F.col("abs_coefficient") / total).otherwise(F.lit(0.0)))
