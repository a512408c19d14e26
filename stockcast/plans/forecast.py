"""Forecast experiments: naive rules, ARIMA order search, champion selection,
report tables, the run summary, the run log and the model store.

The rolling ARIMA forecasts are the only expensive step. They are computed
once per run and written to the work folder (a reliable checkpoint), so every
report reads the stored predictions instead of refitting.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockcast.operators import arima, naive, panel, reports, selection
from stockcast.operators.cleaning import CATEGORY
from stockcast.session import cut_lineage

ACCEPTANCE_MAPE = 25.0


@dataclass
class ForecastRun:
    """All tables of one forecast experiment over a monthly panel."""

    base: DataFrame
    train_end: dt.date = panel.TRAIN_END
    val_end: dt.date = panel.VAL_END
    categories: list[str] | None = None
    log: bool = False  # fit ARIMA orders to log(1 + demand)
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])

    @cached_property
    def split_panel(self) -> DataFrame:
        scoped = panel.scope_series(self.base, self.categories)
        return panel.temporal_split(scoped, self.train_end, self.val_end)

    @cached_property
    def naive_forecasts(self) -> DataFrame:
        scoped = panel.scope_series(self.base, self.categories)
        return naive.naive_forecasts(scoped, None, self.train_end, self.val_end)

    @cached_property
    def naive_metrics(self) -> DataFrame:
        return naive.evaluate_naive(self.naive_forecasts)

    @cached_property
    def best_naive(self) -> DataFrame:
        return naive.best_naive_rule(self.naive_metrics)

    @cached_property
    def rolling_raw(self) -> DataFrame:
        return cut_lineage(arima.rolling_forecasts_raw(self.split_panel, log=self.log))

    @cached_property
    def rolling(self) -> DataFrame:
        return self.rolling_raw.where(F.col("fit_ok")).drop("fit_ok")

    @cached_property
    def search(self) -> DataFrame:
        return arima.order_search(self.rolling_raw)

    @cached_property
    def best_arima(self) -> DataFrame:
        return arima.best_order(self.search, self.rolling)

    @cached_property
    def champions(self) -> DataFrame:
        return selection.select_champion(self.best_naive, self.naive_metrics, self.best_arima)

    @cached_property
    def selected(self) -> DataFrame:
        return selection.selected_predictions(self.champions, self.naive_forecasts, self.rolling)

    @cached_property
    def selected_metrics(self) -> DataFrame:
        return selection.per_category_metrics(self.selected)

    @cached_property
    def catalog(self) -> DataFrame:
        return selection.model_catalog(self.naive_metrics, self.rolling, self.search)

    @cached_property
    def final_fit(self) -> DataFrame:
        return arima.final_fit(self.split_panel, self.best_arima, log=self.log)

    def next_month_forecast(self) -> DataFrame:
        """Each category's forecast for the first month beyond the data, made
        by its chosen model from the whole known series."""
        return next_month_forecast(self.base, self.champions, self.final_fit)

    def report_tables(self) -> dict[str, DataFrame]:
        """Every report of the run, by name."""
        effect = selection.hyperparameter_effect(self.search)
        contribution = reports.naive_contribution(self.naive_metrics)
        base_summary = reports.summarize_metrics(self.catalog.where(F.col("role") == "base"),
                                                 ["dataset", "model_family", "model"])
        return {
            "naive_metrics": self.naive_metrics,
            "naive_contribution": contribution,
            "importance_rollup": reports.importance_rollup(contribution),
            "order_search": self.search,
            "hyperparameter_effect": effect,
            "best_hyperparameter_value": selection.best_hyperparameter_value(effect),
            "best_trial_by_mae": selection.best_trial_by_mae(self.search),
            "coefficient_importance": arima.coefficient_importance(self.final_fit),
            "champions": self.champions,
            "selected_predictions": self.selected,
            "model_catalog": self.catalog,
            "base_summary": base_summary,
            "base_vs_selected": reports.base_vs_selected(base_summary, self.selected_metrics),
            "actual_vs_predicted": reports.actual_vs_predicted(self.selected),
            "wins_by_family": reports.wins_by_family(self.champions),
            "leaderboard": reports.model_leaderboard(reports.summarize_metrics(self.catalog)),
        }

    def write_reports(self, root: str) -> DataFrame:
        """Write every report table as Parquet under ``root``; rows per table."""
        spark = self.base.sparkSession
        rows = []
        for name, df in self.report_tables().items():
            path = os.path.join(root, name)
            df.write.mode("overwrite").parquet(path)
            rows.append((name, path, spark.read.parquet(path).count()))
        return spark.createDataFrame(rows, "table_name string, path string, rows bigint")


def known_series(base: DataFrame, cat: str = CATEGORY) -> DataFrame:
    """Every known (month, demand) of each category: the panel's months plus
    the month after the last one, whose demand is the last row's target."""
    last = base.groupBy(cat).agg(F.max_by(F.struct("year_month", "demand_next_month"), "year_month").alias("_l"))
    extra = last.select(F.add_months(F.col("_l.year_month"), 1).alias("year_month"), cat,
                        F.col("_l.demand_next_month").cast("long").alias("demand"))
    return base.select("year_month", cat, F.col("demand").cast("long")).unionByName(extra)


def next_month_forecast(base: DataFrame, champions: DataFrame, final: DataFrame,
                        cat: str = CATEGORY) -> DataFrame:
    """The chosen model's forecast for the month after the last known one.

    A naive winner applies its rule at the last known month; an ARIMA winner
    uses its order refitted on the whole known series."""
    rule_fc = naive.latest_forecasts(known_series(base, cat), cat)
    win = champions.where(F.col("selected")).select("category", "model_family", "model")
    naive_part = win.where(F.col("model_family") == "naive").join(rule_fc, ["category", "model"])
    arima_part = (win.where(F.col("model_family") == "arima")
                  .join(final.select("category", F.col("order").alias("model"), "forecast_month", "forecast"),
                        ["category", "model"]))
    return naive_part.unionByName(arima_part).select("category", "model_family", "model", "forecast_month",
                                                     "forecast")


# --- run summary -------------------------------------------------------------------

def run_summary(selected_metrics: DataFrame, naive_metrics: DataFrame, run_id: str,
                base_rule: str = "lag_1", target_mape: float = ACCEPTANCE_MAPE) -> DataFrame:
    """One nested row: selected-model and naive MAPE per split, backtest RMSE,
    the gain in points (4 dp) and whether backtest MAPE is under the target.

    The headline selected MAPE is the mean over models of each model's mean
    over its categories; the plain per-category mean is reported beside it,
    as the two differ once categories share a winner.
    """
    per_model = (selected_metrics.groupBy("dataset", "model")
                 .agg(F.avg("mape").alias("mape"), F.avg("rmse").alias("rmse"))
                 .groupBy("dataset").agg(F.avg("mape").alias("mape"), F.avg("rmse").alias("rmse")))
    per_cat = selected_metrics.groupBy("dataset").agg(F.avg("mape").alias("mape_cat"))
    base = (naive_metrics.where(F.col("model") == base_rule).groupBy("dataset")
            .agg(F.avg("mape").alias("naive_mape")))
    j = per_model.join(per_cat, "dataset", "full").join(base, "dataset", "full")

    def pick(col: str, ds: str):
        return F.max(F.when(F.col("dataset") == ds, F.col(col)))

    one = j.agg(pick("mape", "validation").alias("sv"), pick("mape", "backtest").alias("sb"),
                pick("mape_cat", "validation").alias("cv"), pick("mape_cat", "backtest").alias("cb"),
                pick("rmse", "backtest").alias("rb"),
                pick("naive_mape", "validation").alias("nv"), pick("naive_mape", "backtest").alias("nb"))

    def r4(c: str):
        return F.bround(F.col(c), 4)

    return one.select(
        F.lit(run_id).alias("run_id"),
        F.struct(r4("sv").alias("validation_mape"), r4("sb").alias("backtest_mape"),
                 r4("rb").alias("backtest_rmse"), r4("cv").alias("validation_mape_per_category"),
                 r4("cb").alias("backtest_mape_per_category")).alias("selected"),
        F.struct(r4("nv").alias("validation_mape"), r4("nb").alias("backtest_mape")).alias("naive"),
        F.bround(F.col("nb") - F.col("sb"), 4).alias("backtest_gain_points"),
        F.coalesce(F.col("sb") < target_mape, F.lit(False)).alias("meets_target"))


# --- fixed-order hold-out experiment -------------------------------------------------

def fixed_arima_experiment(base: DataFrame, order=(1, 1, 1), base_rule: str = "lag_1") -> dict[str, DataFrame]:
    """Hold-out ARIMA of one order against the base rule, with per-category
    metrics and their means per split."""
    split = panel.temporal_split(base)
    held = arima.holdout_forecasts(split, order)
    rule = (naive.naive_forecasts(base).where((F.col("model") == base_rule)
                                              & F.col("dataset").isin("validation", "backtest"))
            .select("year_month", "dataset", F.lit("naive").alias("model_family"), "model",
                    F.col(CATEGORY).alias("category"), "actual", "prediction"))
    preds = held.unionByName(rule)
    metrics = selection.per_category_metrics(preds)
    return {"predictions": preds, "metrics": metrics, "summary": reports.summarize_metrics(metrics)}


# --- run log and model store -------------------------------------------------------

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("logged_at", T.TimestampNTZType()),
    T.StructField("kind", T.StringType()), T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])


def log_run(spark: SparkSession, log_path: str, run_id: str, params: dict[str, object],
            metrics: DataFrame, artifacts: dict[str, str]) -> DataFrame:
    """Append a run's parameters, per-split metrics and artifact paths to the
    run log as long (run_id, kind, key, value) rows; returns this run's rows.

    ``metrics`` has (dataset, model, mae, rmse, mape); each number becomes one
    row keyed ``dataset.model.metric``.
    """
    now = dt.datetime.now().replace(microsecond=0)
    fixed = ([(run_id, now, "param", k, str(v)) for k, v in params.items()]
             + [(run_id, now, "artifact", k, v) for k, v in artifacts.items()])
    metric_rows = (metrics.unpivot(["dataset", "model"], ["mae", "rmse", "mape"], "metric", "v")
                   .select(F.lit(run_id).alias("run_id"), F.lit(now).cast("timestamp_ntz").alias("logged_at"),
                           F.lit("metric").alias("kind"),
                           F.concat_ws(".", "dataset", "model", "metric").alias("key"),
                           F.col("v").cast("string").alias("value")))
    rows = spark.createDataFrame(fixed, RUN_LOG_SCHEMA).unionByName(metric_rows)
    rows.write.mode("append").parquet(log_path)
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(log_path).where(F.col("run_id") == run_id)


def model_table(run: ForecastRun) -> DataFrame:
    """One row per category: chosen family and model, ARIMA order and
    coefficients (from the final fit), whether they are of log(1 + demand),
    scores and split dates."""
    win = run.champions.where(F.col("selected"))
    coefs = run.final_fit.select("category", "p", "d", "q", "terms", "coefficients", "forecast_month", "forecast")
    out = win.join(coefs, "category", "left")
    is_arima = F.col("model_family") == "arima"
    return out.select(
        "category", "model_family", "model",
        F.when(is_arima, F.col("p")).alias("p"), F.when(is_arima, F.col("d")).alias("d"),
        F.when(is_arima, F.col("q")).alias("q"),
        F.when(is_arima, F.col("terms")).alias("terms"),
        F.when(is_arima, F.col("coefficients")).alias("coefficients"),
        (is_arima & F.lit(run.log)).alias("log"),
        "validation_mae", "backtest_mae", "selection_score",
        F.lit(run.train_end).alias("train_end"), F.lit(run.val_end).alias("val_end"),
        F.lit(run.run_id).alias("run_id"))


def model_store(run: ForecastRun, path: str, tree_model=None, tree_path: str | None = None) -> DataFrame:
    """Persist the per-category model table (and a fitted tree pipeline when
    given) and read the table back."""
    table = model_table(run)
    table.write.mode("overwrite").parquet(path)
    if tree_model is not None and tree_path:
        tree_model.write().overwrite().save(tree_path)
    return run.base.sparkSession.read.parquet(path)
