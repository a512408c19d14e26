"""Named jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder with one Parquet file per raw table (see
:mod:`stockcast.sources.tables`). Jobs read the whole tables and compose the
operators; where a job must also write (a panel, cleaned tables, a run log),
it writes under the session's work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.functions.text import clean_code
from stockcast.operators import (arima, cleaning, logistics, master, naive, nowcast, panel, profile, quality,
                                 reports, revisions, selection, trees)
from stockcast.operators import features as features_ops
from stockcast.operators.cleaning import CATEGORY
from stockcast.plans import boosted, forecast, loading, monthly_drop, monthly_forecast, order_updates
from stockcast.plans import forecast_replay as replay
from stockcast.session import scratch_path, work_root
from stockcast.sources import batch as batch_checks
from stockcast.sources import jdbc, schemas, warehouse
from stockcast.sources.files import json_summary, parquet_stage
from stockcast.sources.tables import BATCH_FILES, empty_table, load_batch, load_tables, table_path
from stockcast.streaming import ingest

PANEL_TABLES = ["orders", "order_items", "products", "category_translation", "order_payments"]


def _panel_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return load_tables(spark, data_dir, PANEL_TABLES)


def build_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly panel as a lazy plan (not written)."""
    t = _panel_inputs(spark, data_dir)
    return panel.monthly_base(t["orders"], t["order_items"], t["products"],
                              t["category_translation"], t["order_payments"])


# --- panel -------------------------------------------------------------------

def monthly_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly demand panel per category, written as a Parquet table and read back."""
    return parquet_stage(build_panel(spark, data_dir), scratch_path(spark, "monthly_base"))


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, categories, months and month range of the panel."""
    base = build_panel(spark, data_dir)
    return base.agg(F.count("*").alias("rows"),
                    F.count_distinct(CATEGORY).alias("categories"),
                    F.count_distinct("year_month").alias("months"),
                    F.min("year_month").alias("first_month"),
                    F.max("year_month").alias("last_month"))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train / validation / backtest label of each panel row."""
    return panel.temporal_split(build_panel(spark, data_dir)).select("year_month", CATEGORY, "dataset")


# --- naive forecasts ----------------------------------------------------------

def _forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return naive.naive_forecasts(build_panel(spark, data_dir))


def naive_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight naive next-month forecasts per category and month."""
    return _forecasts(spark, data_dir)


def evaluate_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the default naive rules per dataset and category."""
    return naive.evaluate_naive(_forecasts(spark, data_dir))


def best_naive_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest-validation-MAE naive rule per category."""
    return naive.best_naive_rule(naive.evaluate_naive(_forecasts(spark, data_dir)))


def candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity, stability penalty and objective of every naive rule."""
    return naive.candidate_scores(_forecasts(spark, data_dir))


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled metrics of every naive rule per dataset."""
    return reports.pooled_metrics(_forecasts(spark, data_dir))


def _all_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return naive.evaluate_naive(_forecasts(spark, data_dir), naive.RULES)


def summarize_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per-category metrics of every naive rule per dataset."""
    return reports.summarize_metrics(_all_rule_metrics(spark, data_dir))


def naive_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Improvement of each default rule over lag-1 and its share."""
    return reports.naive_contribution(naive.evaluate_naive(_forecasts(spark, data_dir)))


def importance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules ranked by mean share of improvement over lag-1."""
    contrib = reports.naive_contribution(naive.evaluate_naive(_forecasts(spark, data_dir)))
    return reports.importance_rollup(contrib)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12 lowest-MAE naive rules per dataset."""
    return reports.model_leaderboard(reports.summarize_metrics(_all_rule_metrics(spark, data_dir)))


def inventory_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over- and under-stock of the lag-1 stocking rule per category and month."""
    return reports.inventory_impact(build_panel(spark, data_dir))


def inventory_impact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-category totals of the lag-1 stocking rule's errors."""
    return reports.inventory_impact_summary(reports.inventory_impact(build_panel(spark, data_dir)))


# --- profiling and quality ------------------------------------------------------

def _raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return load_tables(spark, data_dir)


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each raw table, plus the total."""
    return quality.table_shapes(_raw(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts, percentages and types of every raw column."""
    return quality.null_profile(_raw(spark, data_dir))


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact and key duplicates per raw table."""
    return quality.duplicate_profile(_raw(spark, data_dir))


def orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan child rows for the seven checked relations."""
    return quality.orphan_counts(_raw(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of item price, freight, product and seller ids."""
    items = load_tables(spark, data_dir, ["order_items"])["order_items"]
    return profile.describe_columns(items, ["price", "freight_value"], ["product_id", "seller_id"])


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin histograms of item price and freight."""
    items = load_tables(spark, data_dir, ["order_items"])["order_items"]
    return profile.histogram(items, ["price", "freight_value"], 30)


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of item prices on a 200-point grid."""
    items = load_tables(spark, data_dir, ["order_items"])["order_items"]
    return profile.density_curve(items, "price", 200)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of item price, freight and payment value."""
    t = load_tables(spark, data_dir, ["order_items", "order_payments"])
    cols = {"price": F.col("price"), "freight_value": F.col("freight_value"),
            "payment_value": F.col("payment_value")}
    src = {"price": t["order_items"], "freight_value": t["order_items"], "payment_value": t["order_payments"]}
    return profile.box_stats(cols, src)


PANEL_MEASURES = ["total_orders", "total_revenue", "avg_price", "total_freight", "avg_freight",
                  "total_payment", "avg_payment", "demand", "demand_next_month"]


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of the panel's measures."""
    return profile.correlation_matrix(build_panel(spark, data_dir), PANEL_MEASURES)


def review_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows per score with their share."""
    reviews = load_tables(spark, data_dir, ["order_reviews"])["order_reviews"]
    return profile.value_counts(reviews, "review_score", "reviews")


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen largest categories by item rows and by revenue."""
    t = load_tables(spark, data_dir, ["order_items", "products"])
    return profile.top_categories(t["order_items"], t["products"], 15)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item rows and revenue per purchase month, all statuses."""
    t = load_tables(spark, data_dir, ["order_items", "orders"])
    return profile.monthly_trend(t["order_items"], t["orders"])


def seasonality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item rows per calendar month, all twelve listed."""
    t = load_tables(spark, data_dir, ["order_items", "orders"])
    return profile.seasonality_profile(t["order_items"], t["orders"])


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price percentiles per category."""
    t = load_tables(spark, data_dir, ["order_items", "products"])
    return profile.approx_price_quantiles(t["order_items"], t["products"])


def approx_category_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate per-category medians of the product measures."""
    t = load_tables(spark, data_dir, ["products", "category_translation"])
    repaired = cleaning.repair_product_category(t["products"], t["category_translation"])
    return profile.approx_category_medians(repaired)


# --- cleaning rules ---------------------------------------------------------------

def ensure_default_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category table with the default category added when missing."""
    return cleaning.ensure_default_category(load_tables(spark, data_dir, ["category_translation"])
                                            ["category_translation"])


def repair_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with NULL or unknown categories set to the default."""
    t = load_tables(spark, data_dir, ["products", "category_translation"])
    return cleaning.repair_product_category(t["products"], t["category_translation"])


def impute_product_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with missing measures filled by category and overall medians."""
    return cleaning.impute_product_measures(repair_product_category(spark, data_dir))


def conform_product_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product measures cast to integers."""
    products = load_tables(spark, data_dir, ["products"])["products"]
    return cleaning.conform_product_types(products)


def dedupe_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of the place table."""
    return cleaning.dedupe_geolocation(load_tables(spark, data_dir, ["geolocation"])["geolocation"])


def standardize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised customer and seller addresses."""
    t = load_tables(spark, data_dir, ["customers", "sellers"])
    c = cleaning.standardize_address(t["customers"], "customer")
    s = cleaning.standardize_address(t["sellers"], "seller")
    return (c.select(F.lit("customer").alias("party"), F.col("customer_id").alias("party_id"),
                     F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
                     F.col("customer_city").alias("city"), F.col("customer_state").alias("state"))
            .unionByName(s.select(F.lit("seller").alias("party"), F.col("seller_id").alias("party_id"),
                                  F.col("seller_zip_code_prefix").alias("zip_code_prefix"),
                                  F.col("seller_city").alias("city"), F.col("seller_state").alias("state"))))


def normalize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw order status and payment type with its clean code and rows."""
    t = load_tables(spark, data_dir, ["orders", "order_payments"])

    def listing(df: DataFrame, col: str) -> DataFrame:
        return (df.groupBy(F.col(col).alias("raw_value")).agg(F.count("*").alias("rows"))
                .select(F.lit(col).alias("code_kind"), "raw_value",
                        clean_code("raw_value").alias("clean_value"), "rows"))

    return listing(t["orders"], "order_status").unionByName(listing(t["order_payments"], "payment_type"))


def drop_invalid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of delivered orders without a delivery date.

    Writes the remaining orders under the work folder."""
    orders = load_tables(spark, data_dir, ["orders"])["orders"]
    kept, removed = cleaning.drop_invalid_orders(orders)
    parquet_stage(kept, scratch_path(spark, "valid_orders"))
    return removed


def backfill_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with missing approval times filled from the purchase time."""
    orders = load_tables(spark, data_dir, ["orders"])["orders"]
    return cleaning.backfill_approval(orders).select("order_id", "order_status", "order_approved_at")


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows lost by the removal of invalid orders, per child table.

    Writes the remaining child rows under the work folder."""
    t = load_tables(spark, data_dir, ["orders", "order_items", "order_payments", "order_reviews"])
    removed = cleaning.drop_invalid_orders(t["orders"])[1]
    rows = []
    for name in ["order_items", "order_payments", "order_reviews"]:
        kept = parquet_stage(cleaning.cascade_delete(t[name], removed), scratch_path(spark, f"cascade_{name}"))
        before, after = t[name].count(), kept.count()
        rows.append((name, before, before - after, after))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")


def latest_review_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """One review row per review id, the latest answered."""
    return cleaning.latest_review_per_id(load_tables(spark, data_dir, ["order_reviews"])["order_reviews"])


def normalize_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review titles and messages stripped, placeholders set to NULL."""
    reviews = load_tables(spark, data_dir, ["order_reviews"])["order_reviews"]
    return cleaning.normalize_review_text(reviews).select("review_id", "review_comment_title",
                                                          "review_comment_message")


# --- joins and item features -------------------------------------------------------

def delivered_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of delivered orders with their category."""
    t = load_tables(spark, data_dir, ["orders", "order_items", "products"])
    return master.delivered_order_items(t["orders"], t["order_items"], t["products"])


def first_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with its first payment."""
    t = load_tables(spark, data_dir, ["orders", "order_payments"])
    return master.first_payment(t["orders"], t["order_payments"])


def one_review_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """One review per order: the greatest review id."""
    reviews = load_tables(spark, data_dir, ["order_reviews"])["order_reviews"]
    return master.one_review_per_order(cleaning.latest_review_per_id(reviews))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of each order's purchase time."""
    return master.calendar_features(load_tables(spark, data_dir, ["orders"])["orders"])


def delivery_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days to delivery and to estimated delivery."""
    return master.delivery_features(load_tables(spark, data_dir, ["orders"])["orders"])


def value_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, total value and ratios to price per item."""
    t = load_tables(spark, data_dir, ["order_items", "products", "order_payments"])
    return master.value_features(t["order_items"], t["products"], t["order_payments"])


def review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message length and sentiment per review row."""
    return master.review_features(load_tables(spark, data_dir, ["order_reviews"])["order_reviews"])


def segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installment, freight, delivery, weight and price segments per item."""
    t = load_tables(spark, data_dir, ["orders", "order_items", "products", "order_payments"])
    return master.segment_features(t["orders"], t["order_items"], t["products"], t["order_payments"])


def build_master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item-level master table of the cleaned tables with its derived columns, written
    partitioned by purchase year and month and read back."""
    t = loading.clean_dataset(_raw(spark, data_dir)).tables
    table = master.master_table(t["orders"], t["order_items"], t["products"], t["customers"], t["sellers"],
                                t["order_payments"], t["order_reviews"], t["category_translation"])
    return parquet_stage(table, scratch_path(spark, "master_table"), ["purchase_year", "purchase_month"])


# --- cleaning and loading runs --------------------------------------------------------

def clean_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the nine raw tables, write them, pass the gate; rows in and out."""
    raw = _raw(spark, data_dir)
    result = loading.clean_dataset(raw, observe=True)
    root = scratch_path(spark, "cleaned")
    warehouse.write_tables(result.tables, root)
    stored = warehouse.read_warehouse(spark, root)
    loading.quality_gate(stored)
    result.observed_audit(spark).write.mode("overwrite").parquet(f"{root}/_cleaning_audit")
    return loading.rows_in_out(raw, stored)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after each cleaning step."""
    return loading.clean_dataset(_raw(spark, data_dir)).audit


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan and delivered-order checks on the cleaned tables, written under
    the work folder; fails the run when any check fails."""
    return loading.quality_gate(loading.clean_dataset(_raw(spark, data_dir)).tables,
                                scratch_path(spark, "quality_gate"))


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full load of the cleaned tables into a fresh warehouse folder."""
    return loading.initial_load(_raw(spark, data_dir), scratch_path(spark, "warehouse"))


def validate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which expected tables a batch of orders, items and customers holds, with their shapes."""
    sent = {name: BATCH_FILES[name] for name in loading.INCREMENT_KEYS}
    return batch_checks.validate_batch(load_batch(spark, data_dir, sent), mode="monthly")


def append_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch items with keys not stored yet, appended to a copy of the stored items.

    The number of rows added is written beside the table."""
    stored_items = load_tables(spark, data_dir, ["order_items"])["order_items"]
    batch = load_batch(spark, data_dir)
    root = scratch_path(spark, "items_store")
    warehouse.write_tables({"order_items": stored_items}, root, ["order_items"])
    stored = spark.read.parquet(warehouse.table_dir(spark, root, "order_items"))
    new_rows = warehouse.append_new_rows(stored, batch["order_items"], ["order_id", "order_item_id"])
    staging = scratch_path(spark, "items_new")
    added = warehouse.append_to_table(spark, new_rows, root, "order_items", staging)
    report = spark.createDataFrame([("order_items", added)], "table_name string, rows_added bigint")
    report.write.parquet(f"{root}/_rows_added")
    return spark.read.parquet(staging)


def monthly_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mode over a copy of the stored tables: append the batch's unseen
    keys and rebuild the panel."""
    root = scratch_path(spark, "warehouse")
    needed = ["customers", "orders", "order_items", "order_payments", "products", "category_translation"]
    warehouse.write_tables(load_tables(spark, data_dir, needed), root)
    batch = load_batch(spark, data_dir)
    return loading.monthly_increment(spark, root, batch, scratch_path(spark, "monthly_base"))


def apply_monthly_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all tables of the monthly batch to a copy of the stored ones."""
    root = scratch_path(spark, "warehouse")
    warehouse.write_tables(_raw(spark, data_dir), root)
    return monthly_drop.apply_monthly_drop(spark, root, load_batch(spark, data_dir), scratch_path(spark, "monthly_base"))


def demand_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past demand per month and category before and after the monthly batch."""
    t = load_tables(spark, data_dir, ["orders", "order_items", "products", "category_translation"])
    batch = _batch(spark, data_dir, ["orders", "order_items"])
    return revisions.demand_revisions(t["orders"], t["order_items"], batch["orders"], batch["order_items"], t["products"], t["category_translation"])


def demand_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand per month and category with the deliveries still to be expected."""
    t = load_tables(spark, data_dir, ["orders", "order_items", "products", "category_translation"])
    return nowcast.demand_nowcast(t["orders"], t["order_items"], t["products"], t["category_translation"])


def forecast_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive forecasts of early 2018, made with what was known at the time."""
    return replay.forecast_replay(_panel_inputs(spark, data_dir), scratch_path(spark, "forecast_replay"))


def batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the new rows of the monthly batch differ from the stored ones, feature by feature."""
    batch = _batch(spark, data_dir, ["orders", "order_items", "order_payments", "customers"])
    return revisions.batch_drift(load_tables(spark, data_dir, [*batch, "products", "category_translation"]), batch)


def _batch(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    """The named batch tables; absent ones are empty."""
    found = load_batch(spark, data_dir, {name: BATCH_FILES[name] for name in names})
    return {name: found[name] if name in found else empty_table(spark, name) for name in names}


def merge_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring a copy of the stored orders up to date with the monthly batch."""
    root = scratch_path(spark, "warehouse")
    warehouse.write_tables(load_tables(spark, data_dir, PANEL_TABLES), root)
    sent = load_batch(spark, data_dir, {"orders": BATCH_FILES["orders"]})
    return order_updates.merge_order_updates(spark, root, sent, scratch_path(spark, "monthly_base"))


# --- logistics -------------------------------------------------------------------------

def delivery_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance, freight, delivery time and lateness per seller state and customer state."""
    t = load_tables(spark, data_dir, ["orders", "order_items", "customers", "sellers", "geolocation"])
    return logistics.delivery_lanes(t["orders"], t["order_items"], t["customers"], t["sellers"], t["geolocation"])


def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk of each order bought in 2018 to arrive late, learned from the orders before."""
    return logistics.late_delivery_risk(_raw(spark, data_dir), scratch_path(spark, "late_delivery_risk"))


# --- the monthly run -------------------------------------------------------------------

def _monthly_run(spark: SparkSession, data_dir: str) -> monthly_forecast.MonthlyRun:
    return monthly_forecast.load_to_forecast(spark, data_dir, scratch_path(spark, "monthly_run"))


def load_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the raw tables to next month's forecast per category, as of the last complete month."""
    return _monthly_run(spark, data_dir).forecast


def product_demand_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's orders per product, from the forecasts of their categories."""
    return monthly_forecast.product_demand_plan(_monthly_run(spark, data_dir))


def stock_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock to hold per category next month, so that nine months in ten end without a stockout."""
    return monthly_forecast.stock_targets(_monthly_run(spark, data_dir))


# --- ARIMA and champion selection --------------------------------------------------

def _run(spark: SparkSession, data_dir: str) -> forecast.ForecastRun:
    """A forecast run over the written panel, so that no report reads the order tables again."""
    return forecast.ForecastRun(monthly_base(spark, data_dir))


def arima_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step ARIMA forecasts for all 18 orders, refitted every month."""
    return _run(spark, data_dir).rolling


def arima_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation scores of every ARIMA order per category."""
    return _run(spark, data_dir).search


def best_arima_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best valid order per category with its backtest metrics."""
    return _run(spark, data_dir).best_arima


def arima_final_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best order refitted on each whole series, with coefficients and the
    forecast beyond the data."""
    return _run(spark, data_dir).final_fit


def arima_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARIMA(1,1,1) hold-out forecasts per category."""
    return arima.holdout_forecasts(panel.temporal_split(build_panel(spark, data_dir)))


def coefficient_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each fitted ARIMA term in the summed absolute coefficients."""
    return arima.coefficient_importance(_run(spark, data_dir).final_fit)


def hyperparameter_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean validation metrics per category for each value of p, d and q."""
    return selection.hyperparameter_effect(_run(spark, data_dir).search)


def best_hyperparameter_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best value of each ARIMA hyperparameter across categories."""
    return selection.best_hyperparameter_value(selection.hyperparameter_effect(_run(spark, data_dir).search))


def best_trial_by_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest-MAE searched order per category."""
    return selection.best_trial_by_mae(_run(spark, data_dir).search)


def select_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best naive rule against best ARIMA order per category."""
    return _run(spark, data_dir).champions


def selected_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction rows of each category's chosen model."""
    return _run(spark, data_dir).selected


def model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base and optimized model catalogs with one label spelling."""
    return _run(spark, data_dir).catalog


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen models' actual and predicted totals per split and month."""
    return reports.actual_vs_predicted(_run(spark, data_dir).selected)


def category_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen model, date range and errors per split of the category with
    the most delivered orders."""
    run = _run(spark, data_dir)
    top = (run.base.groupBy(CATEGORY).agg(F.sum("demand").alias("d"))
           .orderBy(F.col("d").desc(), CATEGORY).first())
    return reports.category_drilldown(run.selected, top[CATEGORY] if top else "")


def next_month_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's chosen-model forecast for the month after the data."""
    return _run(spark, data_dir).next_month_forecast()


def wins_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories won by each model family."""
    return reports.wins_by_family(_run(spark, data_dir).champions)


def base_vs_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base models' and selected models' mean metrics per split."""
    run = _run(spark, data_dir)
    return run.report_tables()["base_vs_selected"]


def forecast_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole forecast run; writes every report table and returns the
    champions."""
    run = _run(spark, data_dir)
    run.write_reports(scratch_path(spark, f"forecast_run_{run.run_id}"))
    return run.champions


def publish_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested run summary, written as JSON and read back."""
    run = _run(spark, data_dir)
    summary = forecast.run_summary(run.selected_metrics, run.naive_metrics, run.run_id)
    return json_summary(summary, scratch_path(spark, "run_summary"))


def _run_log(spark: SparkSession) -> str:
    """The one log that all runs of a work folder are appended to."""
    return os.path.join(work_root(spark), "run_log")


def fixed_arima_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out ARIMA(1,1,1) against lag-1: mean metrics per split, logged."""
    out = forecast.fixed_arima_experiment(build_panel(spark, data_dir))
    forecast.log_run(spark, _run_log(spark), uuid.uuid4().hex[:12],
                     {"order": "(1,1,1)", "train_end": panel.TRAIN_END, "val_end": panel.VAL_END},
                     out["summary"], {})
    return out["summary"]


def log_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-log rows of a fixed-order ARIMA experiment."""
    out = forecast.fixed_arima_experiment(build_panel(spark, data_dir))
    root = scratch_path(spark, "fixed_arima")
    preds_path = f"{root}/predictions"
    out["predictions"].write.mode("overwrite").parquet(preds_path)
    return forecast.log_run(spark, _run_log(spark), uuid.uuid4().hex[:12],
                            {"order": "(1,1,1)", "train_end": panel.TRAIN_END, "val_end": panel.VAL_END},
                            out["summary"], {"predictions": preds_path})


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-category chosen models with coefficients, scores and split dates,
    stored beside the boosted-tree model trained on the training months."""
    run = _run(spark, data_dir)
    root = scratch_path(spark, "model_store")
    ft = _staged_features(spark, data_dir)
    tree_model = trees.train_boosted_trees(ft.where(F.col("year_month") <= F.lit(panel.TRAIN_END)))
    stored = forecast.model_store(run, f"{root}/categories", tree_model, f"{root}/boosted_trees")
    return stored.withColumn("tree_model_path", F.lit(f"{root}/boosted_trees"))


# --- feature table and boosted trees -------------------------------------------------

def _feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _panel_inputs(spark, data_dir)
    demand = panel.monthly_demand(t["orders"], t["order_items"], t["products"], t["category_translation"],
                                  t["order_payments"])
    return panel.feature_table(demand)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag, rolling, calendar and category-code features per category and month."""
    return _feature_table(spark, data_dir)


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-period volume, variability and lag-1 error per category."""
    return features_ops.category_stats(_feature_table(spark, data_dir))


def filter_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of categories with enough volume and history."""
    ft = _feature_table(spark, data_dir)
    return features_ops.filter_categories(ft, features_ops.category_stats(ft))


def prune_correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features dropped for high correlation with a more important one."""
    return features_ops.prune_correlated(_feature_table(spark, data_dir))


def _staged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table written out once, so that every pass of tree boosting
    reads as many splits as its size asks for."""
    return parquet_stage(_feature_table(spark, data_dir), scratch_path(spark, "feature_table"))


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """One boosted-tree model on the whole feature table; its fitted values."""
    ft = _staged_features(spark, data_dir).cache()
    model = trees.train_boosted_trees(ft)
    trees.save_model(model, scratch_path(spark, "boosted_model"))
    return model.transform(ft).select("year_month", CATEGORY, F.col("demand").cast("double").alias("actual"),
                                      "prediction")


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly walk-forward boosted-tree forecasts beside lag-1."""
    return trees.walk_forward(_staged_features(spark, data_dir).cache())


def model_vs_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-category walk-forward MAPE against lag-1."""
    return trees.model_vs_naive(walk_forward_backtest(spark, data_dir))


def tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split counts per feature of the model trained on the training months."""
    ft = _staged_features(spark, data_dir)
    model = trees.train_boosted_trees(ft.where(F.col("year_month") <= F.lit(panel.TRAIN_END)))
    path = trees.save_model(model, scratch_path(spark, "importance_model"))
    return trees.split_importance(spark, model, path)


def filter_by_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance shares of the features left after pruning; kept at 3% or more."""
    ft = _staged_features(spark, data_dir).cache()
    remaining = [r["feature"] for r in features_ops.prune_correlated(ft).where("kept").collect()]
    model = trees.train_boosted_trees(ft.where(F.col("year_month") <= F.lit(panel.TRAIN_END)))
    path = trees.save_model(model, scratch_path(spark, "importance_model"))
    return features_ops.filter_by_importance(trees.split_importance(spark, model, path), remaining)


def _selection(spark: SparkSession, data_dir: str) -> boosted.SelectionResult:
    return boosted.select_features(_staged_features(spark, data_dir).cache(),
                                   scratch_path(spark, "feature_selection"), min_mean_demand=1.0, min_months=6)


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute Shapley value per feature of the retrained model."""
    return _selection(spark, data_dir).shap


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-selection run: each feature's fate at every step."""
    res = _selection(spark, data_dir)
    kept = F.col("feature").isin(res.kept_features)
    return (res.pruned.join(res.importance.select("feature", "share_pct", F.col("kept").alias("important")),
                            "feature", "left")
            .join(res.shap, "feature", "left")
            .select("feature", "position", F.col("kept").alias("uncorrelated"), "dropped_by", "share_pct",
                    F.coalesce("important", F.lit(False)).alias("important"), kept.alias("selected"),
                    "mean_abs_shap")
            .orderBy("position"))


def boosted_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward boosted trees against lag-1: pooled metrics, with the
    model, importances and run record written under the work folder."""
    res = boosted.boosted_experiment(_staged_features(spark, data_dir).cache(),
                                     scratch_path(spark, "boosted_run"))
    return res.pooled


# --- streaming and database ------------------------------------------------------------

def stream_ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the batch order files into a copy of the stored orders, then
    restart the stream once more (it must add nothing); the final table."""
    root = scratch_path(spark, "orders_stream")
    table = f"{root}/orders"
    load_tables(spark, data_dir, ["orders"])["orders"].write.mode("overwrite").parquet(table)
    source = table_path(data_dir, BATCH_FILES["orders"]).replace(".parquet", "*.parquet")
    for _ in range(2):
        ingest.ingest_orders(spark, source, table, f"{root}/checkpoint")
    return spark.read.schema(schemas.ORDERS).parquet(table)


JDBC_URL_SETTING = "stockcast.jdbc.url"


def _jdbc_url(spark: SparkSession) -> str:
    """The database named by the ``stockcast.jdbc.url`` setting; in local
    mode without it, an embedded Derby database in the work folder."""
    url = spark.conf.get(JDBC_URL_SETTING, None)
    if url:
        return url
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {JDBC_URL_SETTING} to a database reachable from the cluster")
    return f"jdbc:derby:{scratch_path(spark, 'derby')};create=true"


def database_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned orders to a database table in batches and read them
    back in parallel key ranges."""
    orders = load_tables(spark, data_dir, ["orders"])["orders"]
    kept, _ = cleaning.drop_invalid_orders(cleaning.normalize_codes(orders, ["order_status"]))
    cleaned = cleaning.backfill_approval(kept)
    url = _jdbc_url(spark)
    jdbc.replace_table(cleaned, url, "cleaned_orders", "order_id")
    return jdbc.read_by_key_ranges(spark, url, "cleaned_orders", "order_id", schemas.ORDERS)
