"""Exploratory profiles: summaries, histograms, densities, box plots,
correlations, rankings and trends.

Quantiles of whole columns are exact: values are counted, the counts dealt out
by ranges, and running totals show which ranges hold the wanted ranks, so no
task ever holds a column. ``percentile_approx`` variants save that work where
an error is allowed. Fact rows are pre-aggregated on the narrowest key before any join.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.dates import month_start
from stockcast.functions.metrics import pearson
from stockcast.operators.cleaning import CATEGORY
from stockcast.session import cut_lineage
from stockcast.sources.schemas import PRODUCT_MEASURES


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Long (column_name, v) of the non-NULL values of ``cols``."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], cols, "column_name", "v")
    return long.where(F.col("v").isNotNull())


def _every_column(found: DataFrame, names: list[str]) -> DataFrame:
    """``found`` with a row for each of ``names``, also those without any value."""
    listed = found.sparkSession.createDataFrame([(n,) for n in names], "column_name string")
    return listed.join(found, "column_name", "left")


def value_ranges(values: DataFrame) -> DataFrame:
    """How often each ``v`` of a ``column_name`` occurs (``times``), in order over the partitions ``part``."""
    counts = values.groupBy("column_name", "v").agg(F.count("*").alias("times"))
    return cut_lineage(counts.repartitionByRange("column_name", "v").withColumn("part", F.spark_partition_id()))


def quantiles(ranges: DataFrame, wanted: dict[str, float]) -> DataFrame:
    """``n`` and the named quantiles of each column, from its :func:`value_ranges`.

    A quantile between two ranks is interpolated. Totals of the ranges come
    first; only ranges that hold a wanted rank are then put in order.
    """
    parts = ranges.groupBy("column_name", "part").agg(F.sum("times").alias("held"))
    before = F.sum("held").over(Window.partitionBy("column_name").orderBy("part")) - F.col("held")
    parts = parts.select("*", before.alias("before"), F.sum("held").over(Window.partitionBy("column_name")).alias("n"))
    places = {name: F.lit(share) * (F.col("n") - 1) for name, share in wanted.items()}
    ranks = {name: (F.floor(place), F.ceil(place)) for name, place in places.items()}
    here = reduce(Column.__or__, [(rank >= F.col("before")) & (rank < F.col("before") + F.col("held")) for pair in ranks.values() for rank in pair])
    upto = F.col("before") + F.sum("times").over(Window.partitionBy("column_name", "part").orderBy("v"))
    ordered = ranges.join(F.broadcast(parts.where(here)), ["column_name", "part"]).withColumn("upto", upto)  # a few ranges a column

    def value(rank: Column) -> Column:
        return F.min(F.when(F.col("upto") > rank, F.col("v")))

    found = ordered.groupBy("column_name", "n").agg(*[value(rank).alias(f"{name}_{side}") for name, pair in ranks.items() for side, rank in zip(("low", "high"), pair)])
    between = {name: (1 - (place - F.floor(place))) * F.col(f"{name}_low") + (place - F.floor(place)) * F.col(f"{name}_high") for name, place in places.items()}
    return found.select("column_name", "n", *[column.alias(name) for name, column in between.items()])


def describe_columns(df: DataFrame, numbers: list[str], texts: list[str]) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of number columns;
    count, distinct count, most frequent value (ties to the smallest) and its
    frequency of text columns. A column without values has a row with count 0."""
    values = _values(df, numbers)
    num = (values.groupBy("column_name")
           .agg(F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"), F.min("v").alias("min"), F.max("v").alias("max"))
           .join(quantiles(value_ranges(values), {"p25": 0.25, "p50": 0.5, "p75": 0.75}).drop("n"), "column_name"))
    text_long = (df.select(*texts).unpivot([], texts, "column_name", "t").where(F.col("t").isNotNull())
                 .groupBy("column_name", "t").agg(F.count("*").alias("freq")))
    txt = (text_long.groupBy("column_name")
           .agg(F.sum("freq").alias("count"), F.count("*").alias("distinct_count"),
                F.min_by(F.struct("t", "freq"), F.struct(-F.col("freq"), F.col("t"))).alias("_top"))
           .select("column_name", "count", "distinct_count", F.col("_top.t").alias("top"),
                   F.col("_top.freq").alias("top_freq")))
    none = F.when(F.col("column_name").isin(texts), F.lit(0))
    return _every_column(num.unionByName(txt, allowMissingColumns=True), [*numbers, *texts]).select(
        "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "mean", "std", "min", "p25", "p50", "p75", "max",
        F.coalesce("distinct_count", none).cast("bigint").alias("distinct_count"), "top",
        F.col("top_freq").cast("bigint"))


def histogram(df: DataFrame, cols: list[str], bins: int = 30) -> DataFrame:
    """Equal-width bins between each column's min and max; bin b covers
    [lo + (b-1)w, lo + bw), the last bin also holds the max. Empty bins are
    listed with count 0.

    The per-column bounds are one row per column name, so joining them back is
    a broadcast of a table whose size is fixed by ``cols``.
    """
    vals = _values(df, cols)
    bounds = vals.groupBy("column_name").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    binned = (vals.join(F.broadcast(bounds), "column_name")
              .select("column_name",
                      F.when(F.col("hi") == F.col("lo"), F.lit(1))
                      .otherwise(F.least(F.floor((F.col("v") - F.col("lo")) / width) + 1, F.lit(bins)))
                      .cast("int").alias("bin"))
              .groupBy("column_name", "bin").agg(F.count("*").alias("count")))
    grid = bounds.select("column_name", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(binned, ["column_name", "bin"], "left")
            .select("column_name", "bin",
                    (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
                    (F.col("lo") + F.col("bin") * width).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def density_curve(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid, Scott's bandwidth s n^(-1/5).

    Values are first reduced to (value, multiplicity); each distinct value then
    contributes to the fixed number of grid points, and the per-point sums are
    combined map-side. Work is linear in the distinct values.
    """
    v = F.col(col).cast("double")
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull())
    stats = vals.agg(F.count("v").alias("n"), F.stddev_samp("v").alias("s"),
                     F.min("v").alias("lo"), F.max("v").alias("hi"))
    # Scalar subqueries over one aggregate; Spark merges them into one job.
    n = stats.select(F.col("n").cast("double")).scalar()
    h = stats.select(F.col("s") * F.pow(F.col("n"), F.lit(-0.2))).scalar()
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    start = lo - 3 * h
    step = (hi + 3 * h - start) / F.lit(points - 1)
    distinct = vals.groupBy("v").agg(F.count("*").alias("m"))
    # Each distinct value feeds every grid point: a fixed fan-out of `points`.
    spread = (distinct.select("v", "m", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
              .select("point", (F.col("m") * F.exp(-F.pow((start + F.col("point") * step - F.col("v")) / h, 2) / 2))
                      .alias("k")))
    return (spread.groupBy("point").agg(F.sum("k").alias("ks"))
            .select(F.col("point").cast("int"), (start + F.col("point") * step).alias("x"),
                    (F.col("ks") / (n * h * math.sqrt(2 * math.pi))).alias("density")))


def box_stats(columns: dict[str, Column], sources: dict[str, DataFrame]) -> DataFrame:
    """Quartiles, IQR, whiskers at the last value within 1.5 IQR, and the
    number of values beyond them, for each named column."""
    vals = _union([sources[name].select(F.lit(name).alias("column_name"), expr.cast("double").alias("v"))
                   for name, expr in columns.items()]).where(F.col("v").isNotNull())
    ranges = value_ranges(vals)
    q = quantiles(ranges, {"q1": 0.25, "median": 0.5, "q3": 0.75}).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    w = (ranges.join(F.broadcast(q), "column_name")
         .groupBy("column_name", "n", "q1", "median", "q3", "iqr")
         .agg(F.min(F.when(F.col("v") >= lo, F.col("v"))).alias("lower_whisker"),
              F.max(F.when(F.col("v") <= hi, F.col("v"))).alias("upper_whisker"),
              F.sum(F.when((F.col("v") < lo) | (F.col("v") > hi), F.col("times"))).alias("outliers")))
    return _every_column(w, list(columns)).select(
        "column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "q1", "median", "q3", "iqr",
        "lower_whisker", "upper_whisker", F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"))


def pairwise_correlations(df: DataFrame, cols: list[str], mirrored: bool = False) -> DataFrame:
    """Pearson correlation of each unordered pair of ``cols`` (diagonal
    included), over rows where both are present; with ``mirrored`` every
    ordered pair.

    Each row emits one (pair, x, y) record per column pair - a fan-out fixed
    by the number of columns - and a single four-function aggregation per pair
    runs with map-side partial aggregation. This keeps the aggregation narrow
    (one wide aggregate over all pairs is slow to compile and run).
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    records = F.array(*[F.struct(F.lit(i).alias("k"), F.col(a).cast("double").alias("x"),
                                 F.col(b).cast("double").alias("y")) for i, (a, b) in enumerate(pairs)])
    scored = (df.select(F.explode(records).alias("r")).select("r.*")
              .groupBy("k").agg(pearson("x", "y").alias("correlation")))
    first = F.element_at(F.array(*[F.lit(a) for a, _ in pairs]), F.col("k") + 1)
    second = F.element_at(F.array(*[F.lit(b) for _, b in pairs]), F.col("k") + 1)
    named = scored.select(first.alias("col_a"), second.alias("col_b"), "correlation")
    if not mirrored:
        return named
    both = F.when(F.col("col_a") == F.col("col_b"),
                  F.array(F.struct("col_a", "col_b", "correlation")))
    both = both.otherwise(F.array(F.struct("col_a", "col_b", "correlation"),
                                  F.struct(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"),
                                           "correlation")))
    return named.select(F.explode(both).alias("c")).select("c.*")


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair (diagonal included), over
    rows where both are present; NULL for a constant or too-short pair. Each
    unordered pair is computed once and mirrored."""
    return pairwise_correlations(df, cols, mirrored=True)


def value_counts(df: DataFrame, col: str, count_name: str = "count") -> DataFrame:
    """Rows per non-NULL value with its share of the non-NULL rows."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy())
    return counts.withColumn("share_pct", 100.0 * F.col(count_name) / total)


def item_categories(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: item rows and summed price, with the category as stored
    (NULL when the product is missing). Items are aggregated per product
    before the join, so a hot product becomes one row."""
    per_product = items.groupBy("product_id").agg(F.count("*").alias("rows"), F.sum("price").alias("revenue"))
    return (per_product.join(products.select("product_id", CATEGORY).dropDuplicates(["product_id"]),
                             "product_id", "left"))


def top_categories(items: DataFrame, products: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` largest categories by item rows (NULL category excluded) and
    by summed price (NULL category kept as its own group)."""
    per = item_categories(items, products)
    by_rows = (per.where(F.col(CATEGORY).isNotNull()).groupBy(CATEGORY)
               .agg(F.sum("rows").cast("double").alias("value")).withColumn("ranking", F.lit("items")))
    by_rev = (per.groupBy(CATEGORY).agg(F.sum("revenue").cast("double").alias("value"))
              .where(F.col("value").isNotNull()).withColumn("ranking", F.lit("revenue")))
    w = Window.partitionBy("ranking").orderBy(F.col("value").desc(), F.col(CATEGORY).asc_nulls_last())
    return (by_rows.unionByName(by_rev).withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("ranking", "rank", CATEGORY, "value"))


def _items_per_order(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id").agg(F.count("*").alias("n"), F.sum("price").alias("revenue"))


def monthly_trend(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Item rows and revenue per purchase month, every status counted."""
    joined = _items_per_order(items).join(
        orders.select("order_id", month_start("order_purchase_timestamp").alias("year_month")), "order_id")
    return (joined.where(F.col("year_month").isNotNull()).groupBy("year_month")
            .agg(F.sum("n").cast("bigint").alias("item_rows"),
                 F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue")))


def seasonality_profile(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Item rows per calendar month 1..12, months without items as 0."""
    joined = _items_per_order(items).join(
        orders.select("order_id", F.month("order_purchase_timestamp").alias("month")), "order_id")
    counts = joined.where(F.col("month").isNotNull()).groupBy("month").agg(F.sum("n").alias("item_rows"))
    months = items.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month"))
    return (months.join(counts, "month", "left")
            .select("month", F.coalesce(F.col("item_rows"), F.lit(0)).cast("bigint").alias("item_rows")))


def approx_price_quantiles(items: DataFrame, products: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90 and p99 of item prices per category with bounded memory.

    ``percentile_approx`` keeps a sketch of size about ``accuracy`` per group;
    its rank error is at most n / ``accuracy`` (0.01% of n by default), and
    each result is an actual price of the group.
    """
    cats = products.select("product_id", CATEGORY).dropDuplicates(["product_id"])
    joined = items.select("product_id", F.col("price").cast("double").alias("price")).join(cats, "product_id", "left")
    q = (joined.where(F.col("price").isNotNull()).groupBy(CATEGORY)
         .agg(F.count("price").alias("n"),
              F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy).alias("q")))
    return q.select(CATEGORY, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_category_medians(products: DataFrame, measures: list[str] | None = None,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate median of each product measure per category (rank error at
    most n / ``accuracy``), for imputation when exact medians would buffer too
    much of one category."""
    measures = measures or PRODUCT_MEASURES
    clean = products.select(CATEGORY, *[F.when(~F.isnan(F.col(c)), F.col(c).cast("double")).alias(c)
                                        for c in measures])
    long = clean.unpivot([CATEGORY], measures, "measure", "v")
    return (long.groupBy(CATEGORY, "measure")
            .agg(F.count("v").alias("n"), F.percentile_approx("v", 0.5, accuracy).alias("median_approx")))
