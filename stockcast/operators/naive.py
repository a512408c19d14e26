"""Naive next-month forecasting rules and their scoring.

All rules are window expressions over one category's months, so the work is
a single sort per category of the (small) panel. Every candidate is scored
once; choosing the best is an ordinary ranking, not a search.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.metrics import error_metrics, is_finite, pairs
from stockcast.operators.cleaning import CATEGORY
from stockcast.operators.panel import TRAIN_END, VAL_END, temporal_split

# The eight naive rules, in reporting order.
RULES = ["lag_1", "lag_2", "lag_3", "ma_2", "ma_3", "ma_6", "wma_3", "seasonal_12"]
# The rules scored by default, in tie-break order.
DEFAULT_RULES = ["lag_1", "ma_2", "wma_3", "ma_3", "lag_2"]

# Validity limits for a candidate's forecasts.
MAX_ABS_PREDICTION = 1_000_000.0
MAX_MAE = 10_000.0
INVALID_OBJECTIVE = 10_001.0
STABILITY_WEIGHT = 0.10


def rule_columns(cat: str = CATEGORY, value: str = "demand") -> dict[str, Column]:
    """Each rule's forecast of y(t+1) made at row t. Windows must be full."""
    w = Window.partitionBy(cat).orderBy("year_month")
    y = F.col(value).cast("double")

    def full_mean(n: int) -> Column:
        frame = w.rowsBetween(1 - n, 0)
        return F.when(F.count(y).over(frame) == n, F.avg(y).over(frame))

    return {
        "lag_1": y,
        "lag_2": F.lag(y, 1).over(w),
        "lag_3": F.lag(y, 2).over(w),
        "ma_2": full_mean(2),
        "ma_3": full_mean(3),
        "ma_6": full_mean(6),
        "wma_3": (F.lag(y, 2).over(w) + 2 * F.lag(y, 1).over(w) + 3 * y) / 6,
        "seasonal_12": F.lag(y, 11).over(w),
    }


def naive_forecasts(base: DataFrame, rules: list[str] | None = None,
                    train_end: dt.date = TRAIN_END, val_end: dt.date = VAL_END,
                    cat: str = CATEGORY) -> DataFrame:
    """Long table of rule forecasts: one row per (month, category, rule)."""
    rules = rules or RULES
    exprs = rule_columns(cat)
    wide = base.select("year_month", cat, F.col("demand_next_month").cast("double").alias("actual"),
                       *[exprs[r].alias(r) for r in rules])
    long = wide.unpivot(["year_month", cat, "actual"], rules, "model", "prediction")
    return (temporal_split(long, train_end, val_end)
            .select("year_month", cat, "model", "dataset", "actual", "prediction"))


def latest_forecasts(series: DataFrame, cat: str = CATEGORY) -> DataFrame:
    """Each rule's forecast for the month after a category's last one in ``series``."""
    exprs = rule_columns(cat)
    wide = series.select("year_month", cat, *[exprs[r].alias(r) for r in RULES])
    last = wide.groupBy(F.col(cat).alias("category")).agg(F.max_by(F.struct("year_month", *RULES), "year_month").alias("r"))
    return (last.select("category", F.add_months("r.year_month", 1).alias("forecast_month"), *[F.col(f"r.{r}") for r in RULES])
            .unpivot(["category", "forecast_month"], RULES, "model", "forecast"))


def evaluate_predictions(preds: DataFrame, by: list[str]) -> DataFrame:
    """MAE, RMSE and MAPE per group, over pairs with both values present;
    groups without a pair are left out."""
    return (preds.groupBy(*by)
            .agg(pairs("prediction", "actual").alias("n"), *error_metrics())
            .where(F.col("n") > 0))


def evaluate_naive(forecasts: DataFrame, rules: list[str] | None = None,
                   cat: str = CATEGORY) -> DataFrame:
    """Metrics per (dataset, category, rule) for the chosen rules."""
    rules = rules or DEFAULT_RULES
    scored = evaluate_predictions(forecasts.where(F.col("model").isin(rules)), ["dataset", cat, "model"])
    return scored.select("dataset", F.lit("naive").alias("model_family"), "model",
                         F.col(cat).alias("category"), "mae", "rmse", "mape")


def rule_rank(rules: list[str]) -> Column:
    """Position of the model in ``rules`` (for tie breaks)."""
    expr = None
    for i, r in enumerate(rules):
        expr = F.when(F.col("model") == r, i) if expr is None else expr.when(F.col("model") == r, i)
    return expr.otherwise(len(rules))


def best_naive_rule(metrics: DataFrame, rules: list[str] | None = None,
                    dataset: str = "validation") -> DataFrame:
    """The rule with the lowest MAE per category; ties to the earlier rule."""
    rules = rules or DEFAULT_RULES
    w = Window.partitionBy("category").orderBy(F.col("mae").asc_nulls_last(), rule_rank(rules))
    return (metrics.where((F.col("dataset") == dataset) & F.col("model").isin(rules))
            .withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("category", "model", F.col("mae").alias("validation_mae")))


def score_candidates(preds: DataFrame, by: list[str], weight: float = STABILITY_WEIGHT) -> DataFrame:
    """Validity, stability penalty and objective of each candidate's forecasts.

    A candidate is invalid when any prediction is missing or not finite, any
    exceeds the absolute limit, or its MAE or RMSE is not finite or its MAE is
    above the limit. An undefined MAPE is allowed. Objective = MAE + weight x
    population std of the predictions, or a fixed penalty when invalid.
    """
    p = F.col("prediction")
    bad = p.isNull() | F.isnan(p) | (F.abs(p) == F.lit(float("inf")))
    scored = preds.groupBy(*by).agg(
        F.count_if(bad).alias("_bad"),
        F.max(F.when(~bad, F.abs(p))).alias("_maxabs"),
        *error_metrics(),
        F.stddev_pop(F.when(~bad, p)).alias("stability_penalty"),
    )
    valid = F.coalesce(
        (F.col("_bad") == 0)
        & (F.coalesce(F.col("_maxabs"), F.lit(0.0)) <= MAX_ABS_PREDICTION)
        & is_finite("mae") & is_finite("rmse") & (F.col("mae") <= MAX_MAE),
        F.lit(False))
    return (scored.withColumn("valid_model", valid)
            .withColumn("objective_value",
                        F.when(F.col("valid_model"), F.col("mae") + weight * F.col("stability_penalty"))
                        .otherwise(F.lit(INVALID_OBJECTIVE)))
            .drop("_bad", "_maxabs"))


def candidate_scores(forecasts: DataFrame, cat: str = CATEGORY, dataset: str = "validation") -> DataFrame:
    """Validation scores of every naive rule per category."""
    scored = score_candidates(forecasts.where(F.col("dataset") == dataset), [cat, "model"])
    return scored.select(F.col(cat).alias("category"), "model", "mae", "rmse", "mape",
                         "stability_penalty", "objective_value", "valid_model")
