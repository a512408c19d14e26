"""Category and feature selection for the boosted-tree model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.operators.profile import pairwise_correlations
from stockcast.operators.cleaning import CATEGORY
from stockcast.operators.panel import FEATURES, TRAIN_END

NO_SCORE = 999.0


def category_stats(features: DataFrame, train_end: dt.date = TRAIN_END, cat: str = CATEGORY) -> DataFrame:
    """Per category on training months: months, mean demand, coefficient of
    variation and lag-1 MAPE, each rounded half-to-even to 1 decimal."""
    train = features.where(F.col("year_month") <= F.lit(train_end))
    d, lag = F.col("demand").cast("double"), F.col("lag_1").cast("double")
    usable = lag.isNotNull() & (d != 0)
    agg = train.groupBy(F.col(cat).alias("category")).agg(
        F.count("*").alias("n_months"), F.avg(d).alias("mean"), F.stddev_pop(d).alias("std"),
        F.count(lag).alias("n_lag"),
        F.avg(F.when(usable, F.abs(lag - d) / d)).alias("ape"))
    cv = F.when(F.col("mean") > 0, 100.0 * F.col("std") / F.col("mean")).otherwise(F.lit(NO_SCORE))
    mape = F.when(F.col("n_lag") == 0, F.lit(NO_SCORE)).otherwise(100.0 * F.col("ape"))
    return agg.select("category", F.col("n_months").cast("bigint"),
                      F.bround(F.col("mean"), 1).alias("mean_demand"),
                      F.bround(cv, 1).alias("cv_pct"), F.bround(mape, 1).alias("mape_naive"))


def filter_categories(features: DataFrame, stats: DataFrame, min_mean_demand: float = 50.0,
                      min_months: int = 10, cat: str = CATEGORY) -> DataFrame:
    """All feature rows of categories whose rounded mean demand and number of
    training months reach the limits."""
    passing = (stats.where((F.col("mean_demand") >= min_mean_demand) & (F.col("n_months") >= min_months))
               .select(F.col("category").alias(cat)))
    return features.join(passing, cat, "left_semi").select(*features.columns)


def correlation_pairs(df: DataFrame, cols: list[str]) -> dict[tuple[str, str], float | None]:
    """Pearson correlation of each pair of ``cols``; only the k x k result
    reaches the driver."""
    out = {}
    for r in pairwise_correlations(df, cols).collect():
        out[(r.col_a, r.col_b)] = out[(r.col_b, r.col_a)] = r.correlation
    return out


def prune_correlated(df: DataFrame, ordered_cols: list[str] | None = None, threshold: float = 0.95) -> DataFrame:
    """Walk features in importance order; a feature still kept drops every
    later feature whose absolute correlation with it exceeds ``threshold``. A
    dropped feature drops nothing; a NULL correlation never drops."""
    cols = list(ordered_cols or FEATURES)
    corr = correlation_pairs(df, cols)
    dropped_by: dict[str, str] = {}
    for i, a in enumerate(cols):
        if a in dropped_by:
            continue
        for b in cols[i + 1:]:
            c = corr.get((a, b))
            if b not in dropped_by and c is not None and abs(c) > threshold:
                dropped_by[b] = a
    rows = [(c, i + 1, c not in dropped_by, dropped_by.get(c)) for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(rows, "feature string, position int, kept boolean, dropped_by string")


def filter_by_importance(importance: DataFrame, features: list[str] | None = None,
                         min_pct: float = 3.0) -> DataFrame:
    """Share of each remaining feature in their summed importance; kept when
    the share reaches ``min_pct``."""
    imp = importance.where(F.col("feature").isin(list(features))) if features else importance
    total = F.sum("importance").over(Window.partitionBy())
    share = F.when(total > 0, 100.0 * F.col("importance") / total).otherwise(F.lit(0.0))
    return (imp.select("feature", F.col("importance").cast("double"), share.alias("share_pct"))
            .withColumn("kept", F.col("share_pct") >= min_pct))
