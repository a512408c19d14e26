"""The monthly demand panel and its time-series features.

The panel has one row per (month, category). It is built from order items in
two aggregation steps: first per order (the inputs are already partitioned by
order id after the joins, so this step needs no extra shuffle), then per
(month, category) with map-side partial aggregation. A category holding a
large share of all items therefore never lands in one task; only one row per
(order, category) leaves the first step, and one row per task and cell the
second.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.dates import month_start
from stockcast.functions.text import clean_code
from stockcast.operators.cleaning import CATEGORY, DEFAULT_CATEGORY, repair_category_column
from stockcast.session import cut_lineage

MEASURES = ["total_orders", "total_revenue", "avg_price", "total_freight", "avg_freight",
            "total_payment", "avg_payment", "demand"]

TRAIN_END = dt.date(2017, 12, 1)
VAL_END = dt.date(2018, 5, 1)


def _by_category(cat: str = CATEGORY) -> Window:
    return Window.partitionBy(cat).orderBy("year_month")


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Orders whose normalised status is 'delivered' and that have a delivery
    date, with their purchase month."""
    return (orders
            .where((clean_code("order_status") == "delivered")
                   & F.col("order_delivered_customer_date").isNotNull())
            .select("order_id", month_start("order_purchase_timestamp").alias("year_month")))


def first_payments(payments: DataFrame) -> DataFrame:
    """Each order's payment with sequence number 1 (copies collapse to one)."""
    # With the sequence fixed to 1, deduplicating on order_id alone is the
    # same and leaves the rows clustered for the join on order_id.
    return (payments.where(F.col("payment_sequential") == 1)
            .dropDuplicates(["order_id"])
            .select("order_id", "payment_type", "payment_installments", "payment_value"))


def monthly_measures(orders: DataFrame, items: DataFrame, products: DataFrame,
                     translation: DataFrame, payments: DataFrame,
                     default_category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Measures per (year_month, category) before gap filling.

    Distinct item rows of delivered orders (copies share their key); the category of each item's
    product, NULL or unknown (also a missing product) becoming the default;
    the order's first payment repeated on each of its items (so payment totals
    count a multi-item order's payment once per item, as the source does).
    """
    # The category is attached first, so the order-level joins, the key
    # deduplication and the per-order aggregation all run on one partitioning
    # by order_id: two full shuffles of item rows in all (by product, then by
    # order). Rows equal in (order_id, order_item_id) are copies, so
    # deduplicating on the key is exact and lets the scan skip unused columns.
    cats = repair_category_column(products.select("product_id", CATEGORY), translation,
                                  CATEGORY, default_category)
    with_cat = (items.select("order_id", "order_item_id", "product_id", "price", "freight_value")
                .join(cats, on="product_id", how="left")
                .withColumn(CATEGORY, F.coalesce(F.col(CATEGORY), F.lit(default_category))))
    joined = (with_cat.join(delivered_orders(orders), on="order_id", how="inner")
              .dropDuplicates(["order_id", "order_item_id"])
              .join(first_payments(payments).select("order_id", "payment_value"), on="order_id", how="left"))
    per_order = (joined.where(F.col("year_month").isNotNull())
                 .groupBy("order_id", "year_month", CATEGORY)
                 .agg(F.sum("price").alias("sp"), F.count("price").alias("np"),
                      F.sum("freight_value").alias("sf"), F.count("freight_value").alias("nf"),
                      F.sum("payment_value").alias("sv"), F.count("payment_value").alias("nv")))

    def ratio(s: str, n: str) -> Column:
        return F.try_divide(F.sum(s).cast("double"), F.sum(n).cast("double"))

    return (per_order.groupBy("year_month", CATEGORY)
            .agg(F.count("*").alias("total_orders"),
                 F.coalesce(F.sum("sp").cast("double"), F.lit(0.0)).alias("total_revenue"),
                 ratio("sp", "np").alias("avg_price"),
                 F.coalesce(F.sum("sf").cast("double"), F.lit(0.0)).alias("total_freight"),
                 ratio("sf", "nf").alias("avg_freight"),
                 F.coalesce(F.sum("sv").cast("double"), F.lit(0.0)).alias("total_payment"),
                 ratio("sv", "nv").alias("avg_payment"))
            .withColumn("demand", F.col("total_orders")))


def fill_missing_months(monthly: DataFrame, cat: str = CATEGORY,
                        measures: list[str] | None = None, until: dt.date | None = None) -> DataFrame:
    """Every category gets every month from the overall first to last month,
    or to the month ``until``; absent cells are 0 in every measure.

    The cells are checkpointed first, so the facts behind them are scanned once.
    They are then grouped per category into a month -> measures map (a category
    has at most one cell per month, so the map is bounded by the time span).
    The overall first and last month are scalar subqueries over the cells, and
    each category's months are generated from them and looked up in its map.
    Categories stay spread over tasks throughout.
    """
    measures = measures or [c for c in monthly.columns if c not in ("year_month", cat)]
    cells = cut_lineage(monthly)
    first, last = (cells.agg(edge("year_month").alias("m")).scalar() for edge in (F.min, F.max))
    last = F.lit(until) if until else last
    per_cat = (cells.groupBy(cat)
               .agg(F.map_from_entries(F.collect_list(F.struct("year_month", F.struct(*measures)))).alias("_cells"))
               .withColumn("_months", F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))))
    filled = F.transform("_months", lambda m: F.struct(m.alias("year_month"), F.element_at("_cells", m).alias("_m")))
    cell = per_cat.select(cat, F.explode(filled).alias("_c")).select("_c.year_month", cat, "_c._m")

    def zero_if_absent(m: str) -> Column:
        zero = F.lit(0).cast(monthly.schema[m].dataType)
        return F.when(F.col("_m").isNull(), zero).otherwise(F.col(f"_m.{m}")).alias(m)

    return cell.select("year_month", cat, *[zero_if_absent(m) for m in measures])


def next_month_target(monthly: DataFrame, cat: str = CATEGORY) -> DataFrame:
    """Add ``demand_next_month`` (the next row's demand) and drop each
    category's last row."""
    nxt = F.lead("demand").over(_by_category(cat)).cast("double")
    return monthly.withColumn("demand_next_month", nxt).where(F.col("demand_next_month").isNotNull())


def monthly_base(orders: DataFrame, items: DataFrame, products: DataFrame,
                 translation: DataFrame, payments: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """The filled monthly panel with next month's demand as target.

    With ``as_of``, only months that were over by that day count, so an
    unfinished month is neither a row nor a target.
    """
    measures = monthly_measures(orders, items, products, translation, payments)
    if as_of:
        measures = measures.where(F.col("year_month") < F.lit(as_of.replace(day=1)))
    filled = fill_missing_months(measures, CATEGORY, MEASURES)
    return next_month_target(filled).select("year_month", CATEGORY, *MEASURES, "demand_next_month")


def monthly_demand(orders: DataFrame, items: DataFrame, products: DataFrame,
                   translation: DataFrame, payments: DataFrame) -> DataFrame:
    """Demand (distinct delivered orders) per (month, category) for months
    that have orders; no gap filling."""
    return (monthly_measures(orders, items, products, translation, payments)
            .select("year_month", CATEGORY, "demand"))


def temporal_split(df: DataFrame, train_end: dt.date = TRAIN_END, val_end: dt.date = VAL_END,
                   month_col: str = "year_month") -> DataFrame:
    """Add ``dataset``: 'train' up to ``train_end``, 'validation' up to
    ``val_end``, 'backtest' after; by the row's own month."""
    m = F.col(month_col)
    label = (F.when(m <= F.lit(train_end), "train")
             .when(m <= F.lit(val_end), "validation")
             .otherwise("backtest"))
    return df.withColumn("dataset", F.when(m.isNotNull(), label))


def scope_series(df: DataFrame, categories: list[str] | None = None,
                 cat: str = CATEGORY, overall: str = "overall") -> DataFrame:
    """Restrict to the listed categories (empty = all); a table without a
    category column becomes one series named ``overall``."""
    if cat not in df.columns:
        return df.withColumn(cat, F.lit(overall))
    return df.where(F.col(cat).isin(list(categories))) if categories else df


def log_transform(df: DataFrame, col: str) -> DataFrame:
    """``log1p(max(x, 0))``, keeping NULLs; undone by :func:`inverse_log`."""
    x = F.col(col)
    return df.withColumn(col, F.log1p(F.when(x < 0, F.lit(0.0)).otherwise(x)))


def inverse_log(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn(col, F.expm1(F.col(col)))


# --- feature table ------------------------------------------------------------

FEATURES = ["lag_1", "lag_2", "lag_3", "lag_6", "rolling_mean_3", "rolling_mean_6",
            "rolling_std_3", "month_num", "quarter", "is_november", "month_index", "category_enc"]


def encode_category(df: DataFrame, cat: str = CATEGORY, out: str = "category_enc") -> DataFrame:
    """0-based position of the category in ascending byte order.

    The distinct categories are few (bounded by the category table), so the
    code table is ranked in a single window and joined back.
    """
    codes = (df.select(cat).distinct()
             .withColumn(out, (F.row_number().over(Window.orderBy(cat)) - 1).cast("int")))
    return df.join(codes, on=cat, how="left")


def lag_features(df: DataFrame, lags: tuple[int, ...] = (1, 2, 3, 6), cat: str = CATEGORY) -> DataFrame:
    w = _by_category(cat)
    return df.select("*", *[F.lag("demand", k).over(w).alias(f"lag_{k}") for k in lags])


def rolling_features(df: DataFrame, cat: str = CATEGORY) -> DataFrame:
    """Mean of the previous 3 and 6 rows and sample std of the previous 3,
    excluding the current row; partial windows count."""
    w = _by_category(cat)
    return df.select("*",
                     F.avg("demand").over(w.rowsBetween(-3, -1)).alias("rolling_mean_3"),
                     F.avg("demand").over(w.rowsBetween(-6, -1)).alias("rolling_mean_6"),
                     F.stddev_samp("demand").over(w.rowsBetween(-3, -1)).alias("rolling_std_3"))


def month_features(df: DataFrame, base_year: int = 2017) -> DataFrame:
    m = F.col("year_month")
    return df.select("*",
                     F.month(m).alias("month_num"),
                     F.quarter(m).alias("quarter"),
                     (F.month(m) == 11).cast("int").alias("is_november"),
                     ((F.year(m) - base_year) * 12 + F.month(m)).cast("int").alias("month_index"))


def feature_table(demand: DataFrame, start: dt.date = dt.date(2017, 2, 1),
                  base_year: int = 2017, cat: str = CATEGORY, fill_gaps: bool = False) -> DataFrame:
    """Lag, rolling, calendar and category-code features of monthly demand;
    rows from ``start`` with all twelve features present.

    By default months without orders have no row, so a lag counts rows, not
    months; ``fill_gaps`` first gives every category every month (demand 0),
    so lags count months.
    """
    if fill_gaps:
        demand = fill_missing_months(demand.select("year_month", cat, "demand"), cat, ["demand"])
    enc = encode_category(demand, cat)
    feats = month_features(rolling_features(lag_features(enc, cat=cat), cat=cat), base_year)
    out = feats.where(F.col("year_month") >= F.lit(start)).dropna(subset=FEATURES)
    return out.select("year_month", cat, "demand", *FEATURES)
