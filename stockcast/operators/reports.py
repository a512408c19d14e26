"""Report tables over forecasts, metrics, champions and the panel.

Report operators take any table with the right columns, so the same code
summarises naive, ARIMA and tree results. All of them aggregate small
per-category tables; none touches fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.metrics import error_metrics, pairs
from stockcast.operators.cleaning import CATEGORY

MAX_LEADERBOARD_MAE = 10_000.0
MAX_REPORT_MAE = 5_000.0


def pooled_metrics(forecasts: DataFrame) -> DataFrame:
    """MAE, RMSE, MAPE per (dataset, model) over all categories' pairs."""
    return (forecasts.groupBy("dataset", "model")
            .agg(pairs("prediction", "actual").alias("n"), *error_metrics())
            .where(F.col("n") > 0)
            .select("dataset", "model", "n", "mae", "rmse", "mape"))


def summarize_metrics(metrics: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Unweighted mean of per-category metrics per (dataset, family, model)."""
    by = by or ["dataset", "model_family", "model"]
    return (metrics.groupBy(*by)
            .agg(F.count("*").alias("categories"), F.avg("mae").alias("mae"),
                 F.avg("rmse").alias("rmse"), F.avg("mape").alias("mape")))


def naive_contribution(metrics: DataFrame, base_model: str = "lag_1") -> DataFrame:
    """Each rule's MAE gain over the base rule per (dataset, category), and
    its share of the summed positive gains."""
    w = Window.partitionBy("dataset", "category")
    base = F.max(F.when(F.col("model") == base_model, F.col("mae"))).over(w)
    ok = F.col("base_mae").isNotNull() & (F.col("base_mae") != 0)
    out = (metrics.withColumn("base_mae", base)
           .withColumn("delta_mae_vs_baseline", F.when(ok, F.col("base_mae") - F.col("mae")))
           .withColumn("improvement_pct_vs_baseline",
                       F.when(ok, 100.0 * F.col("delta_mae_vs_baseline") / F.col("base_mae")))
           .withColumn("positive_improvement",
                       F.when(F.col("delta_mae_vs_baseline") > 0, F.col("delta_mae_vs_baseline"))
                       .otherwise(F.lit(0.0))))
    total = F.sum("positive_improvement").over(w)
    out = out.withColumn("proxy_importance_share_pct",
                         F.when(total > 0, 100.0 * F.col("positive_improvement") / total).otherwise(F.lit(0.0)))
    return out.select("dataset", "model", "category", "mae", "base_mae", "delta_mae_vs_baseline",
                      "improvement_pct_vs_baseline", "positive_improvement", "proxy_importance_share_pct")


def importance_rollup(contribution: DataFrame) -> DataFrame:
    """Rules ranked by their mean share of improvement across categories."""
    agg = (contribution.groupBy("dataset", "model")
           .agg(F.count("*").alias("categories"),
                F.avg("proxy_importance_share_pct").alias("mean_share_pct"),
                F.avg("delta_mae_vs_baseline").alias("mean_delta_mae")))
    w = Window.partitionBy("dataset").orderBy(F.col("mean_share_pct").desc_nulls_last(), F.col("model"))
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def model_leaderboard(summary: DataFrame, k: int = 12, max_mae: float = MAX_LEADERBOARD_MAE) -> DataFrame:
    """The ``k`` lowest-MAE models per dataset (a top-k report)."""
    w = Window.partitionBy("dataset").orderBy(F.col("mae"), F.col("model"))
    return (summary.where(F.col("mae").isNotNull() & (F.col("mae") <= max_mae))
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("dataset", "rank", "model_family", "model", "mae", "rmse", "mape"))


def inventory_impact(base: DataFrame) -> DataFrame:
    """Over- or under-stock when next month's stock equals this month's demand.

    Revenue per unit is the cell's revenue per order.
    """
    err = F.col("prediction") - F.col("demand_next_month")
    return (base.withColumn("prediction", F.col("demand").cast("double"))
            .withColumn("error_units", err)
            .withColumn("impact_type", F.when(F.col("error_units") > 0, "overstock")
                        .when(F.col("error_units") < 0, "stockout").otherwise("exact"))
            .withColumn("impact_revenue",
                        F.when(F.col("total_orders") != 0,
                               F.col("error_units") * F.col("total_revenue") / F.col("total_orders"))))


def inventory_impact_summary(impact: DataFrame, cat: str = CATEGORY) -> DataFrame:
    e = F.col("error_units")
    return (impact.groupBy(cat)
            .agg(F.avg(e).alias("avg_error_units"),
                 F.coalesce(F.sum(F.when(e > 0, e)), F.lit(0.0)).alias("total_overstock_units"),
                 F.coalesce(F.sum(F.when(e < 0, -e)), F.lit(0.0)).alias("total_stockout_units"),
                 F.avg("impact_revenue").alias("avg_impact_revenue"),
                 F.sum("impact_revenue").alias("total_impact_revenue"),
                 F.count("*").alias("observations")))


def actual_vs_predicted(selected: DataFrame) -> DataFrame:
    """Chosen models' actual and predicted demand summed per dataset and month."""
    return (selected.groupBy("dataset", "year_month")
            .agg(F.sum("actual").cast("double").alias("actual_total"),
                 F.sum("prediction").cast("double").alias("predicted_total"),
                 F.count("*").alias("categories")))


def category_drilldown(selected: DataFrame, category: str) -> DataFrame:
    """One category's chosen model, date range and errors per dataset."""
    one = selected.where(F.col("category") == F.lit(category))
    return (one.groupBy("dataset")
            .agg(F.first("model_family").alias("model_family"), F.first("model").alias("model"),
                 F.min("year_month").alias("first_month"), F.max("year_month").alias("last_month"),
                 pairs("prediction", "actual").alias("n"), *error_metrics()))


def wins_by_family(champions: DataFrame) -> DataFrame:
    """Categories won per model family, with shares and the winners' mean
    validation MAE."""
    winners = champions.where(F.col("selected"))
    agg = (winners.groupBy("model_family")
           .agg(F.count_distinct("category").alias("categories"),
                F.avg("validation_mae").alias("mean_validation_mae")))
    total = F.sum("categories").over(Window.partitionBy())
    return agg.select("model_family", "categories",
                      (100.0 * F.col("categories") / total).alias("share_pct"), "mean_validation_mae")


def base_vs_selected(base_summary: DataFrame, selected_metrics: DataFrame,
                     max_mae: float = MAX_REPORT_MAE) -> DataFrame:
    """Base models' and selected models' mean metrics per dataset, stacked."""
    sel = (selected_metrics.groupBy("dataset")
           .agg(F.avg("mae").alias("mae"), F.avg("rmse").alias("rmse"), F.avg("mape").alias("mape"))
           .select(F.lit("selected").alias("source"), "dataset", F.lit("selected").alias("model"),
                   "mae", "rmse", "mape"))
    base = base_summary.select(F.lit("base").alias("source"), "dataset", "model", "mae", "rmse", "mape")
    return base.unionByName(sel).where(F.col("mae") < max_mae)
