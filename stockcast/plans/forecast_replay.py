"""Past forecasts made again with only what was known on the day of issue.

A forecast judged on today's tables looks better than it was: at the end of a
month many of its orders were still on their way and did not count yet.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.operators.cleaning import CATEGORY
from stockcast.operators.naive import RULES, rule_columns
from stockcast.operators.nowcast import demand_nowcast
from stockcast.operators.panel import monthly_base
from stockcast.plans.monthly_forecast import month_after
from stockcast.sources.files import parquet_stage

ISSUE_MONTHS = [dt.date(2018, month, 1) for month in range(1, 7)]
VERSIONS = ["known", "completed", "final"]


def forecast_replay(tables: dict[str, DataFrame], out_dir: str, issue_months: list[dt.date] = ISSUE_MONTHS) -> DataFrame:
    """What each naive rule would have predicted at the end of each issue month.

    ``prediction_known`` uses the orders delivered by then,
    ``prediction_completed`` adds the deliveries to be expected at that time, and
    ``prediction_final`` uses all that is known today. Writes the panel, the
    predictions and each rule's mean absolute errors under ``out_dir``.
    """
    parts = ("orders", "order_items", "products", "category_translation")
    base = parquet_stage(monthly_base(*[tables[n] for n in parts], tables["order_payments"]), os.path.join(out_dir, "monthly_base"))
    seen = []
    for month in issue_months:
        cutoff = dt.datetime.combine(month_after(month), dt.time())
        seen.append(demand_nowcast(*[tables[n] for n in parts], cutoff).select(F.lit(month).alias("issue_month"), "year_month", CATEGORY, "known_demand", "expected_demand"))
    issues = F.explode(F.array(*[F.lit(month) for month in issue_months]))
    history = (base.select(issues.alias("issue_month"), "year_month", CATEGORY, F.col("demand").alias("final"), "demand_next_month").where("year_month <= issue_month")
               .join(reduce(DataFrame.unionByName, seen), ["issue_month", "year_month", CATEGORY], "left")
               .withColumn("known", F.coalesce("known_demand", F.lit(0))).withColumn("completed", F.coalesce("expected_demand", F.lit(0.0)))
               .withColumn("series", F.struct("issue_month", CATEGORY)))
    predictions = {version: rule_columns("series", version) for version in VERSIONS}
    wide = history.select("issue_month", "year_month", CATEGORY, F.col("demand_next_month").alias("actual"),
                          *[F.struct(F.lit(rule).alias("model"), *[predictions[v][rule].alias(f"prediction_{v}") for v in VERSIONS]).alias(rule) for rule in RULES])
    rows = wide.where("year_month = issue_month").select("issue_month", CATEGORY, "actual", F.explode(F.array(*RULES)).alias("p"))
    result = parquet_stage(rows.select("issue_month", CATEGORY, "p.model", "actual", *[f"p.prediction_{v}" for v in VERSIONS]), os.path.join(out_dir, "predictions"))
    errors = [F.avg(F.abs(F.col(f"prediction_{v}") - F.col("actual"))).alias(f"mae_{v}") for v in VERSIONS]
    result.groupBy("model").agg(*errors).write.parquet(os.path.join(out_dir, "errors"))
    return result
