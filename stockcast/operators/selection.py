"""Champion selection between the best naive rule and the best ARIMA order,
and the report tables built on the searched orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.metrics import error_metrics
from stockcast.operators.arima import order_label
from stockcast.operators.cleaning import CATEGORY

# Weights of the champion score: validation MAE, backtest MAE, and their gap.
VALIDATION_WEIGHT = 0.6
BACKTEST_WEIGHT = 0.3
CONSISTENCY_WEIGHT = 0.0


def select_champion(best_naive: DataFrame, naive_metrics: DataFrame, best_arima: DataFrame,
                    w_val: float = VALIDATION_WEIGHT, w_bt: float = BACKTEST_WEIGHT,
                    w_gap: float = CONSISTENCY_WEIGHT) -> DataFrame:
    """Two candidates per category (one without a valid ARIMA order), scored
    0.6 x validation MAE + 0.3 x backtest MAE + 0 x |gap|, or the present MAE
    alone when the other is missing. The lowest score wins; naive wins ties.

    The backtest weight makes the reported backtest partly in-sample; set it to
    0 to keep the backtest out of the choice.
    """
    bt = (naive_metrics.where(F.col("dataset") == "backtest")
          .select("category", "model", F.col("mae").alias("backtest_mae")))
    naive = (best_naive.join(bt, ["category", "model"], "left")
             .select("category", F.lit("naive").alias("model_family"), "model", "validation_mae", "backtest_mae"))
    arima = best_arima.select("category", F.lit("arima").alias("model_family"), F.col("order").alias("model"),
                              "validation_mae", "backtest_mae")
    cands = naive.unionByName(arima)
    v, b = F.col("validation_mae"), F.col("backtest_mae")
    gap = F.abs(v - b)
    score = (F.when(v.isNotNull() & b.isNotNull(), w_val * v + w_bt * b + w_gap * gap)
             .when(v.isNotNull(), v).otherwise(b))
    cands = cands.withColumn("consistency_penalty", gap).withColumn("selection_score", score)
    w = Window.partitionBy("category").orderBy(F.col("selection_score").asc_nulls_last(),
                                               F.when(F.col("model_family") == "naive", 0).otherwise(1))
    return (cands.withColumn("selected", F.row_number().over(w) == 1)
            .select("category", "model_family", "model", "validation_mae", "backtest_mae",
                    "consistency_penalty", "selection_score", "selected"))


def selected_predictions(champions: DataFrame, naive_forecasts: DataFrame, rolling: DataFrame,
                         cat: str = CATEGORY) -> DataFrame:
    """Validation and backtest prediction rows of each category's winner."""
    win = champions.where(F.col("selected")).select("category", "model_family", "model")
    naive_rows = (naive_forecasts.where(F.col("dataset").isin("validation", "backtest"))
                  .select("year_month", "dataset", F.lit("naive").alias("model_family"), "model",
                          F.col(cat).alias("category"), "actual", "prediction"))
    arima_rows = rolling.select("year_month", "dataset", F.lit("arima").alias("model_family"),
                                order_label(F.col("p"), F.col("d"), F.col("q")).alias("model"),
                                "category", "actual", "prediction")
    return naive_rows.unionByName(arima_rows).join(win, ["category", "model_family", "model"], "left_semi") \
        .select("year_month", "dataset", "model_family", "model", "category", "actual", "prediction")


def per_category_metrics(preds: DataFrame) -> DataFrame:
    """EV1 per (dataset, family, model, category)."""
    return (preds.groupBy("dataset", "model_family", "model", "category").agg(*error_metrics()))


def model_catalog(naive_metrics: DataFrame, rolling: DataFrame, search: DataFrame,
                  base_rule: str = "lag_1", base_order: tuple[int, int, int] = (1, 1, 1)) -> DataFrame:
    """Base catalog (the base rule and the base ARIMA order) and optimized
    catalog (other rules, every searched order on validation), with one label
    spelling and a role column."""
    p0, d0, q0 = base_order
    naive_rows = naive_metrics.select(
        F.when(F.col("model") == base_rule, "base").otherwise("optimized").alias("role"),
        "dataset", "model_family", "model", "category", "mae", "rmse", "mape")
    base_arima = (rolling.where((F.col("p") == p0) & (F.col("d") == d0) & (F.col("q") == q0))
                  .groupBy("dataset", "category").agg(*error_metrics())
                  .select(F.lit("base").alias("role"), "dataset", F.lit("arima").alias("model_family"),
                          F.lit(f"ARIMA({p0},{d0},{q0})").alias("model"), "category", "mae", "rmse", "mape"))
    searched = search.select(F.lit("optimized").alias("role"), F.lit("validation").alias("dataset"),
                             F.lit("arima").alias("model_family"), F.col("order").alias("model"),
                             "category", "mae", "rmse", "mape")
    return naive_rows.unionByName(base_arima).unionByName(searched)


def hyperparameter_effect(search: DataFrame) -> DataFrame:
    """Mean metrics and objective per category for each value of p, d and q."""
    long = search.select("category", "mae", "rmse", "mape", "objective_value",
                         F.explode(F.array(*[F.struct(F.lit(h).alias("hyperparameter"), F.col(h).alias("value"))
                                             for h in ("p", "d", "q")])).alias("h"))
    return (long.groupBy("category", F.col("h.hyperparameter").alias("hyperparameter"),
                         F.col("h.value").cast("int").alias("value"))
            .agg(F.avg("mae").alias("mae"), F.avg("rmse").alias("rmse"), F.avg("mape").alias("mape"),
                 F.avg("objective_value").alias("objective_value")))


def best_hyperparameter_value(effect: DataFrame, max_mae: float = 5_000.0) -> DataFrame:
    """Effects averaged over categories; the lowest-MAE value of each
    hyperparameter is marked best (ties to the smaller value)."""
    agg = (effect.where(F.col("mae") < max_mae).groupBy("hyperparameter", "value")
           .agg(F.avg("mae").alias("mae"), F.avg("rmse").alias("rmse"), F.avg("mape").alias("mape")))
    w = Window.partitionBy("hyperparameter").orderBy(F.col("mae").asc_nulls_last(), "value")
    return agg.withColumn("best", F.row_number().over(w) == 1)


def best_trial_by_mae(search: DataFrame, max_mae: float = 5_000.0) -> DataFrame:
    """The lowest-MAE searched order per category (ties by p, d, q)."""
    w = Window.partitionBy("category").orderBy("mae", "p", "d", "q")
    return (search.where(F.col("mae") < max_mae).withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") == 1)
            .select("category", "order", "p", "d", "q", "mae", "rmse", "mape", "objective_value"))
